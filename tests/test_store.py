"""Partitioned writes replace only the partitions they contain, and the
partition listing sees exactly the written values."""

from __future__ import annotations

import os
import tempfile

from microsurvey.sources.store import existing_partitions, write_parquet


def test_dynamic_overwrite_keeps_other_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "table")
    first = spark.createDataFrame([(2022, 1), (2023, 2), (2024, 3)], "year int, v int")
    write_parquet(first, path, ["year"], dynamic=True)
    assert existing_partitions(spark, path, "year") == {"2022", "2023", "2024"}
    again = spark.createDataFrame([(2023, 20), (2023, 21)], "year int, v int")
    write_parquet(again, path, ["year"], dynamic=True)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("year", "v").collect())
    assert rows == [(2022, 1), (2023, 20), (2023, 21), (2024, 3)]
    write_parquet(again, path, ["year"], dynamic=True)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("year", "v").collect()) == rows


def test_listing_a_missing_folder_is_empty(spark):
    assert existing_partitions(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "absent"), "year") == set()
