"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns a new one. Transformation rules are also SQL
strings, so the same builders work in ``selectExpr``, ``F.expr`` and stored rules.
"""
