"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings, usually column names, and returns one. Using strings lets
the same logic work in ``selectExpr``, ``F.expr`` and user-written SQL projections.
"""
