"""Predefined queries over a data directory, each a function of ``(spark, sf_dir)``.

``sf_dir`` contains the tables defined in ``statefold.queries.inputs``. Queries that also write files take
an ``output`` directory, which defaults to a new one under the shared checkpoint directory. The ``*_SQL``
constants are the equivalent DuckDB queries, over views with the same names as the tables.
"""
