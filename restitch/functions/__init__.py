"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. The expressions use only built-in functions, so rows stay in the JVM, and a
projection over hundreds of columns is sent to Spark in one call instead of one call per operator.
"""
