"""Scalar SQL expression builders.

Every function here takes and returns Spark SQL expression strings, for use in ``selectExpr``,
``where`` or ``functions.expr``. A report has hundreds of expression nodes, and passing them as
strings takes a few JVM calls in total instead of several per node. Values and column names are
interpolated only through ``sql.literal`` and ``sql.quoted``.
"""
