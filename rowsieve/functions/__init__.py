"""Scalar functions that take and return Spark SQL expression strings.

The results can be passed to ``selectExpr``, ``where`` and ``F.expr`` and are evaluated in the JVM. Using strings
instead of ``Column`` objects keeps plan construction fast on wide tables: an expression over hundreds of columns
takes a single JVM call.
"""
