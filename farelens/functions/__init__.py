"""Scalar and aggregate SQL expression builders.

They take and return Spark SQL strings, so one definition works in both the DataFrame API (``selectExpr``, ``where``,
``expr``) and catalog views. None depends on the session time zone or ANSI mode.
"""
