"""Predefined mood study queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains the study's Parquet tables (see `morrow.sources.tables`). Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL; the tests compare their results.
"""
