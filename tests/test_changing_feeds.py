"""Feeds that grow, feeds stored as folders, and CSV lines of unusual shape."""

from __future__ import annotations

import os

import pytest

from profitlens import jobs


def _copy_feed(spark, small_dir, folder, part):
    lines = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet")).where(f"abs(hash(row_id)) % 2 = {part}")
    lines.coalesce(1).write.mode("append").parquet(os.path.join(folder, "order_lines.parquet"))
    return lines.count()


def test_reports_follow_a_feed_that_grows(spark, small_dir, scratch_dir):
    first = _copy_feed(spark, small_dir, scratch_dir, 0)
    counted = lambda: {r[0]: r[1] for r in jobs.table_row_counts(spark, scratch_dir).collect()}
    before = counted()
    second = _copy_feed(spark, small_dir, scratch_dir, 1)
    after = counted()
    assert first in before.values()
    assert first + second in after.values()


def test_a_folder_streams_alike_by_path_and_by_uri(spark, small_dir, scratch_dir):
    _copy_feed(spark, small_dir, scratch_dir, 0)
    by_path = jobs.stream_hourly_ingest_volume(spark, scratch_dir).collect()
    by_uri = jobs.stream_hourly_ingest_volume(spark, f"file://{scratch_dir}").collect()
    assert by_path and sorted(map(str, by_path)) == sorted(map(str, by_uri))
