"""Scalar expression builders that use only Spark's built-in functions.

Each helper takes a column name, or any SQL expression, and returns a SQL string. The result can
be used in ``selectExpr``, ``where``, ``F.expr`` or a view definition, in batch or streaming queries.
"""
