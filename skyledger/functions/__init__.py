"""Scalar SQL expression builders for flight data.

Each function takes SQL expressions and returns one for use in `selectExpr`, `where`, `F.expr` or a SQL report. They
use only built-in functions and never raise on malformed values, with ANSI mode on or off. SQL strings are used instead
of `Column` objects so that a wide projection costs one JVM call per field rather than dozens.
"""
