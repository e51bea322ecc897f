"""Predefined queries over a site's tables.

Each query takes a SparkSession and `sf_dir`, the directory containing the tables, and returns a
DataFrame. Queries that run a write job use a new scratch directory; call the job in
`halfstar.plans` directly to set the output path. Where a query can be expressed in plain SQL, the
equivalent statement is defined next to it as `<NAME>_SQL`, and the tests compare their results.
"""
