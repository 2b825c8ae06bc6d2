"""Readers of landed CSV files and spreadsheet exports in a folder.

``landed_lines`` turns files into numbered lines, which ``csv_text`` parses exactly
as it parses the landing table. A small file is read as a whole by one task. A large one is split among
tasks; its lines are counted per split first, and the counts of earlier splits are added to the numbers. ``read_csv_inferred`` reads exports the way a
spreadsheet import tool would, guessing types, and ``conform_staging`` brings
any such table to the typed staging schema with a quarantine for values
that do not convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize
from profitlens.sources import csv_text, imported

#: Size up to which a file is read by one task.
WHOLE_BYTES = 64 * 1024 * 1024


def _numbered(files: DataFrame) -> DataFrame:
    # A final line feed ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        F.col("_file").alias("file_name"),
        F.posexplode(F.split(body, "\n", -1)).alias("_i", "line"),
    ).select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def landed_lines(spark: SparkSession, path: str, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Every line of every text file under ``path``: file_name, 1-based line_no, line (without LF).

    Files over ``whole_bytes`` are read in splits; a byte-order mark at their start is left out.
    """
    files = spark.read.text(path, wholetext=True).where(F.col("_metadata.file_size") <= whole_bytes)
    return _numbered(files.withColumn("_file", F.input_file_name())).unionByName(_split_lines(spark, path, whole_bytes))


def _split_lines(spark: SparkSession, path: str, larger_than: int) -> DataFrame:
    """Numbered lines of large files. A row's place in its split is its place in the task less that of the split's first row."""
    lines = spark.read.text(path, lineSep="\n").where(F.col("_metadata.file_size") > larger_than)
    placed = lines.select(
        F.input_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    splits = placed.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("split")) - F.col("n")
    # One narrow row for each split: small enough to be sent to all tasks even for very large folders.
    splits = materialize(splits.select(F.xxhash64("file_name", "split").alias("id"), (before - F.col("first") + 1).alias("shift")), "file-splits")
    numbered = placed.join(splits, F.xxhash64("file_name", "split") == F.col("id"))
    return numbered.select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def landed_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Numbered lines of CSV files as they land in ``folder``, for the streaming ingest."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _numbered(reader.text(folder, wholetext=True).withColumn("_file", F.input_file_name()))


def load_csv(
    spark: SparkSession, path: str, date_format: str = "yyyy-MM-dd", decimal_separator: str = "."
) -> csv_text.LoadResult:
    """Parse the landed UTF-8 CSV files under ``path`` into staging rows and quarantined lines."""
    parsed = csv_text.parse_landed_lines(landed_lines(spark, path), date_format, decimal_separator)
    return csv_text.LoadResult.from_parsed(parsed)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports with a header, guessing column types; names become lower case."""
    df = spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)
    return df.toDF(*[c.strip().lower() for c in df.columns])


def conform_staging(df: DataFrame) -> imported.LoadResult:
    """Bring a table with the 21 staging columns, of any guessed types, to the staging types."""
    return imported.conform_imported(df)
