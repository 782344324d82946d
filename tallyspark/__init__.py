"""tallyspark: batch and streaming jobs over department registers, text corpora
and table snapshots, written as lazy Spark DataFrame transformations.

The package is organised by role:

* ``sources``   - readers and writers (CSV register, text lines, Parquet).
* ``functions`` - column expressions (department numbers, word splitting,
  row rendering, row fingerprints, rounding).
* ``operators`` - DataFrame -> DataFrame transformations (averages, word
  counts, delivery audits, register checks, reconciliation, ordering,
  sketches).
* ``plans``     - the operators bound to a folder of Parquet tables, with
  DuckDB SQL stating what each returns.
* ``jobs``      - end-to-end batch jobs that take input and output paths
  (``python -m tallyspark.jobs``).
* ``llm``       - operators for training corpora.
* ``streaming`` - Structured Streaming versions of the counts and averages
  (``python -m tallyspark.streaming``).
* ``testing``   - a table assertion for tests of Spark jobs.
"""

__version__ = "0.1.0"
