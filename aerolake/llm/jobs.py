"""Ready-to-run jobs over the text tables: (spark, tables_dir) -> DataFrame.

Each job applies one operator of this package, with production parameters, to
its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (archives, centroids, decontamination, html_text, language_model, pieces, pii, repeated_text, simhash,
                          token_files, toxicity, vector_search)
from aerolake.llm import periodic_runs as runs
from aerolake.llm.storage import stored
from aerolake.session import shared_dir
from aerolake.sources.tables import read_table


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", toxicity.is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with its place."""
    return decontamination.find_items(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by fixed format and by context."""
    return pii.find_personal_data(read_table(spark, tables_dir, "documents"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as pieces of the 32,000-piece model, with the three next best segmentations and
    the SHA-256 of the text that the pieces decode to."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return pieces.encode_and_decode(read_table(spark, tables_dir, "documents"), model_path).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by exact inner product, of every fiftieth vector."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), k=5, query_every=50)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract(read_table(spark, tables_dir, "pages"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a model of the documents not held out."""
    return language_model.score(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that also occur elsewhere."""
    return repeated_text.remove_repeated(read_table(spark, tables_dir, "documents"), length=35).drop("kept")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files and read them back: place, size and checksum of each."""
    return token_files.checksums(token_files.write(
        read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among 16 and its squared distance, with the clusters' inertia and centroid digests."""
    assigned, centres = centroids.cluster(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3)
    total = centres.agg(F.sum("inertia").alias("total"))
    named = centres.crossJoin(total).select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total").alias("inertia"),
                                            F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # at most one row per centroid


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in every text, the longest one, and digests of all runs and of the text without repeats."""
    found = runs.collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.select("*", longest.alias("_longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"), F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to WARC files and read them back: size and digest of each payload, and which page it repeats."""
    pages, path = read_table(spark, tables_dir, "pages"), shared_dir(spark, "archives")
    archives.write(pages, path)
    records = stored(archives.read(spark, path).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload"))
    id_type = pages.schema["page_id"].dataType
    return archives.resolve_revisits(records).select(
        F.col("source_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("first_source_id").cast(id_type).alias("refers_to"))
