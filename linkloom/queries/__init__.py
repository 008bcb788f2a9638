"""Built-in site analysis queries, each a function of ``(spark, folder)``.

``folder`` contains the tables of :mod:`linkloom.sources.tables`. Queries that write output take an
optional ``out_path``, which defaults to a new directory under ``spark.checkpoint.dir``. Queries
about a single search take an optional ``term``.

Where a query can be expressed in plain SQL, its DuckDB reference query is defined next to the
function as ``<NAME>_SQL``. The tests check that both return the same result.
"""

DEFAULT_TERM = "Ondrel_Bay"
