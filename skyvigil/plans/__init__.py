"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains the tables in `skyvigil.schemas`, each as `<name>.parquet`. A query that runs
a job also takes a new `work_dir` for the job's store and outputs. By default it creates one under
`spark.checkpoint.dir` and logs its path.

Each module has a companion `_sql` module with reference implementations in plain DuckDB SQL, which
are not designed to scale. The tests compare the results of the two.
"""
