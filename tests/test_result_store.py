"""Stored results are replaced range by range, and only where something changed."""

import datetime as dt
import glob
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import experiments, result_store
from aerolake.sources.ranges import parse_ranges


def _t(day):
    return dt.datetime(2024, 12, day, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def fleet(spark, tables):
    folder = tables("odd")
    return jobs._fleet(spark, folder), parse_ranges(spark.read.parquet(f"{folder}/device_ranges.parquet"))


def files(store):
    """The data files of every range's folder, with the time they were written."""
    return {os.path.basename(d): {(f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{d}/*.parquet")} for d in glob.glob(f"{store}/results/range_id=*")}


def counts(rows):
    return {r.range_id: r["count"] for r in rows.groupBy("range_id").count().collect()}


def test_precomputed_results_are_replaced(spark, fleet):
    tables, ranges = fleet
    store = tempfile.mkdtemp(prefix="store-")
    for day in (1, 2):
        manifest = {r.range_id: r for r in result_store.refresh_precomputed_results(tables, ranges, _t(day), store).collect()}
        assert manifest.keys() == {r.range_id for r in ranges.filter("loader = 'Precomputed'").collect()}
        assert {i: r.n_rows for i, r in manifest.items() if r.n_rows} == counts(result_store.read_results(spark, store))
        assert {r.updated_at for r in result_store.read_manifest(spark, store).collect()} == {dt.datetime(2024, 12, day)}
    # Readings vanish: the stored results of before must not show.
    empty = replace(tables, readings_v3=tables.readings_v3.limit(0), readings_v4=tables.readings_v4.limit(0),
                    station_readings=tables.station_readings.limit(0))
    assert {(r.n_rows, *r.device_ids) for r in result_store.refresh_precomputed_results(empty, ranges, _t(3), store).collect()} == {(0,)}
    assert result_store.read_results(spark, store).count() == 0


def test_only_changed_ranges_are_refreshed(spark, fleet):
    tables, ranges = fleet
    store = tempfile.mkdtemp(prefix="store-")
    none = spark.createDataFrame([], "range_id long, source_rows long, updated_at timestamp")
    first = {r.range_id: r for r in result_store.refresh_changed_results(tables, ranges, none, _t(1), store).collect()}
    concrete = {r.range_id: r for r in ranges.filter("loader != 'Proxy'").collect()}
    assert first.keys() == concrete.keys() and all(r.refreshed for r in first.values())
    # A range counts once, in its own experiment, however many proxies include it.
    want = counts(experiments.experiment_results(tables, ranges).join(
        ranges.select("range_id", "experiment_id"), ["range_id", "experiment_id"], "left_semi"))
    assert {i: r.n_rows for i, r in first.items() if r.n_rows} == want
    v4 = {r.id: r["count"] for r in tables.readings_v4.groupBy("id").count().collect()}
    for i, r in first.items():
        if concrete[i].kind.startswith("HourlyV4"):
            assert r.source_rows == v4.get(concrete[i].device_id, 0)
        elif concrete[i].kind == "V4Status":
            assert r.source_rows == sum(v4.values())
    before = files(store)

    second = result_store.refresh_changed_results(tables, ranges, result_store.read_manifest(spark, store), _t(2), store).collect()
    assert files(store) == before and {(r.refreshed, r.n_rows, r.updated_at.day) for r in second} == {(False, None, 1)}

    # One device has a repeated row more, and one range is deleted.
    device = next(r.device_id for r in concrete.values() if r.kind == "HourlyV4" and first[r.range_id].n_rows)
    more = replace(tables, readings_v4=tables.readings_v4.unionByName(tables.readings_v4.filter(F.col("id") == device).limit(1)))
    deleted = next(i for i, r in concrete.items() if first[i].n_rows and r.kind.startswith("HourlyV4") and r.device_id != device)
    third = {r.range_id: r for r in result_store.refresh_changed_results(
        more, ranges.filter(F.col("range_id") != deleted), result_store.read_manifest(spark, store), _t(3), store).collect()}
    changed = {i for i, r in concrete.items() if i != deleted and (r.kind == "V4Status" or r.kind.startswith("HourlyV4") and r.device_id == device)}
    assert {i for i, r in third.items() if r.refreshed} == changed and third.keys() == concrete.keys() - {deleted}
    after = files(store)
    assert {name for name in before if before[name] != after[name]} == {f"range_id={i}" for i in changed | {deleted}}
    assert counts(result_store.read_results(spark, store)) == {i: n for i, n in want.items() if i != deleted}
