"""Named queries: functions of `(spark, data_dir)` that run a job on a directory of input tables.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read
back from it. To keep the output, call the job in `vitrine.jobs` or `vitrine.streaming` with your
own paths. The `.sql` files alongside the queries contain the equivalent DuckDB SQL.
"""
