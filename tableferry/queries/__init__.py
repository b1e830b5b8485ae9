"""Predefined jobs for a hospital group's migration, each a function of ``(spark, data_dir)``.

They apply the generic operators and plans to that group's tables. Jobs that write output use a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module is an independent DuckDB SQL reference
implementation of the matching job module, and the tests compare their results.
"""
