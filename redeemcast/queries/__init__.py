"""Predefined queries over a directory of tables, using the default folds in `operators.folds`.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new path
under `spark.checkpoint.dir`; call the underlying job directly to choose the path yourself.
The `sql` directory has a plain SQL equivalent of every query that can be expressed in SQL.
"""
