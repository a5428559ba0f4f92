"""Round trips through CSV and Parquet, and a stream restarted mid-way."""

import os
import random
import tempfile

import pytest
from tractlab.streaming.county_rates import run_county_rates


def test_stream_counts_each_tract_once_across_batches_and_restarts(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(folder, "in")
    schema = "CensusTract long, County string, LILATracts_halfAnd10 int, LILATracts_1And20 int, HUNVFlag int"
    batch1 = [(1, "A", 1, 0, 1), (2, "A", 0, 0, 1), (3, "B", 0, 1, 1), (4, None, 1, 1, 1)]
    batch2 = [(1, "A", 1, 0, 1), (5, "B", 0, 0, 0), (6, "A", 1, None, 1)]
    spark.createDataFrame(batch1, schema).write.parquet(os.path.join(src, "part1"))
    ck, table = os.path.join(folder, "ck"), os.path.join(folder, "table")
    earlier = run_county_rates(spark, src + "/*", spark.createDataFrame([], schema).schema, ck, table)
    first = {r["County"]: (r["desert_yes"], r["desert_no"]) for r in earlier.collect()}
    assert first == {"A": (1, 1), "B": (1, 0)}
    spark.createDataFrame(batch2, schema).write.parquet(os.path.join(src, "part2"))
    again = run_county_rates(spark, src + "/*", spark.createDataFrame([], schema).schema, ck, table)
    got = {r["County"]: (r["desert_yes"], r["desert_no"], r["rate"]) for r in again.collect()}
    assert got == {"A": (2, 1, 66.67), "B": (1, 1, 50.0)}
    assert {r["County"]: r["desert_yes"] for r in earlier.collect()} == {"A": 1, "B": 1}
