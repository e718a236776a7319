"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The queries show how to combine the operators. Side outputs such as quarantined rows and exports are written
to scratch space that lasts for the lifetime of the application. Each module has a matching ``*_sql`` module
with an independent DuckDB SQL reference implementation, which the tests compare against.
"""
