"""Row-level and aggregate expressions.

Each function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``expr``.
SQL strings compose like Columns and run in generated JVM code, but a projection of seventy
recodes takes seventy calls to Spark instead of thousands.
"""
