"""A job with a target folder stores its result there, and a later run replaces it."""

from __future__ import annotations

import os

from profitlens import jobs


def test_second_load_replaces_the_first(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "staging")
    first = jobs.load_staging_csv(spark, small_dir, target).count()
    assert jobs.load_staging_csv(spark, small_dir, target).count() == first > 0
    assert spark.read.parquet(target).where("accepted = 'true'").count() == first


def test_stream_goes_on_where_it_stopped(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "stream")
    first = jobs.stream_staging_ingest(spark, small_dir, target).count()
    assert jobs.stream_staging_ingest(spark, small_dir, target).count() == first > 0
