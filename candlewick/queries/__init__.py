"""Predefined queries over a directory of input tables; each takes `(spark, data_dir)`.

Each module has a companion `*_sql` module with equivalent DuckDB queries, wherever SQL can
express them. The tests compare the results of the two.
"""
