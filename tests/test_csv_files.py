"""Landed CSV files read from a folder: exact round trip with the landing table."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from profitlens.sources import csv_files


def _write_files(rows, folder):
    by_file = defaultdict(list)
    for file_name, line_no, line in rows:
        by_file[file_name].append((line_no, line))
    names = {}
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        path = os.path.join(folder, f"landed-{i:03d}.csv")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(text for _, text in sorted(lines)) + "\n")
        names[name] = path
    return names


def test_large_files_are_split_and_keep_their_line_numbers(spark, tmp_path):
    texts = {
        "long": "\n".join(f"{i},é" + "x" * (i % 90) + "\r" * (i % 3 == 0) for i in range(9000)) + "\n",
        "gaps": "\ufeffhead\n\n\n" + "\n".join("ab" * (i % 5) for i in range(5000)), "short": "one\n\ntwo", "empty": "",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        split = csv_files.landed_lines(spark, str(tmp_path), whole_bytes=100)
        tasks = split.select("file_name", F.spark_partition_id().alias("task")).distinct()
        assert tasks.where("file_name LIKE '%long.csv'").count() > 20
        got = sorted(map(tuple, split.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = sorted((f, n, line.removeprefix("\ufeff")) for f, n, line in csv_files.landed_lines(spark, str(tmp_path)).collect())
    assert got == whole and len(got) > 14_000
