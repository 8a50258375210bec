"""Batch jobs and reports, organised by pipeline stage.

In each package, the modules operate on DataFrames and stored tables supplied by the caller, and
``queries`` runs them against a data directory as functions of ``(spark, data_dir)``. Queries that
write data use a fresh scratch warehouse. Each ``.sql`` file is the DuckDB reference implementation
of the query with the same name, and the tests compare their results.
"""
