"""profitlens: retail sales analytics on Apache Spark.

Loads raw order lines, models them as a star schema (customer, product and
calendar dimensions around a sales fact), checks data quality and reports on
profitability. Every step is a function from DataFrames to DataFrames built
from Spark's own expressions, so Catalyst plans, prunes and distributes it.

Sub-packages:

* ``sources``   - readers for staging feeds (typed Parquet, raw CSV text,
  spreadsheet imports) and the warehouse sinks (refresh, fact layout, views).
* ``functions`` - column expressions shared by every report: exact truncated
  ratios, Sunday-start week numbers, discount bands.
* ``operators`` - reusable DataFrame operators: dense surrogate keys,
  materialisation into the shared checkpoint folder, size-checked joins.
* ``plans``     - the star builders, reporting views, quality checks,
  analyses, approximate summaries and models.
* ``streaming`` - Structured Streaming versions of ingest and the running
  summaries.
* ``jobs``      - one function per named job taking ``(spark, data_dir)``.
"""

__all__ = ["schema"]
