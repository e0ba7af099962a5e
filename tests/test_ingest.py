"""Parsing of posts and radio messages, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.operators.quality import _approx_median_sql

POSTS = "request_id long, endpoint string, received_at timestamp, body string"
NOON = dt.datetime(2024, 5, 1, 12, 0)


def test_approximate_median_of_an_even_count_is_the_middle(spark):
    found = spark.createDataFrame([(v,) for v in (0.0, 1.0, 1.0, 0.0)], "x double").agg(F.expr(_approx_median_sql("x")))
    assert found.first()[0] == 0.5
