"""Predefined queries over a folder of shop tables, each a function of ``(spark, data_dir)``.

A query that publishes files writes them to a new scratch folder and returns the written data. To
choose the output folder, call the function in ``shopsignals.jobs`` or ``shopsignals.streaming``.

The ``*_SQL`` constant next to each query is a reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare the two results.
"""
