"""Scalar SQL expression builders.

These take and return Spark SQL strings for use in ``selectExpr``, ``where`` and ``expr``. Feature rows are wide, and
a string projection needs one JVM call per column instead of dozens. Results do not depend on the session time zone
or on whether ANSI mode is enabled.
"""
