"""From raw documents to encoded training text, one stage after another.

Every stage takes the documents its predecessor kept and returns those it
keeps, in the same columns; the last returns their encoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm import decontamination, pieces, pii, simhash, toxicity
from aerolake.llm.storage import stored
from aerolake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.5, learned from the labelled ones among them."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id."""
    return simhash.keep_one_of_each(docs, stored(simhash.near_duplicates(docs, shingle=3, max_bits=2)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, stored(found))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as piece ids, with runners-up to each segmentation."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what a stage keeps is stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
