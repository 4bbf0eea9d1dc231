"""quarry: exploratory data analysis on large tables, written as Spark jobs.

The library is a set of plain functions that take a DataFrame (or a
SparkSession and a folder of Parquet tables) and return a lazy DataFrame.
Everything runs on Spark's own expressions, so Catalyst prunes columns,
pushes filters into the scan and plans partial aggregation; Python runs
inside tasks only where a job needs a tokenizer or a sketch that Spark
lacks.

Layout:

- ``functions``: Column helpers (rounding, safe ratios, strict date
  parsing, missing-value tokens).
- ``operators``: reusable DataFrame operators (profiling, filters,
  aggregates, ranking, statistics, distributions, series, dedup,
  sketches).
- ``sources``: table readers and the CSV tokenizer for landed files.
- ``streaming``: exactly-once streaming ingestion into keyed tables.
- ``plans``: the jobs over listings, crime, outbreak and price tables.
"""

__version__ = "0.1.0"
