"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

A query module's companion ``<module>_sql`` holds reference implementations in plain DuckDB SQL.
The tests compare their results.
"""
