"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame; any other parameters are
optional keyword arguments. Each query module has a companion ``*_sql`` module with equivalent
DuckDB SQL, and the tests compare their results.
"""
