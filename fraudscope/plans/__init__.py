"""End-to-end jobs over the landed tables.

Every job takes ``(spark, data_dir)``: it reads the tables under ``data_dir`` (and, where it
persists results, writes below the shared ``spark.checkpoint.dir``) and returns a DataFrame.
Where a job's result can be stated in SQL, the module carries that SQL as a constant named for
what it computes; it runs unchanged on DuckDB over the same Parquet tables and serves as an
independent check of the Spark plan.
"""
