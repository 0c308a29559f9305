"""fraudscope: transaction fraud analytics as Spark DataFrame and Structured Streaming jobs.

Layout:

* ``functions``  column expressions shared by every job (repeatable hashes, guarded ratios).
* ``sources``    declared schemas, table readers and file sinks (Parquet, CSV, JSON Lines).
* ``operators``  DataFrame -> DataFrame building blocks: features, rules, monitoring,
                 evaluation, label versions, models and investigation.
* ``plans``      end-to-end jobs that read the landed tables and compose operators.
* ``streaming``  the same computations kept current over append-only streams.
"""

__version__ = "0.1.0"
