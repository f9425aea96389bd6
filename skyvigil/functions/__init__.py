"""Native Spark column expressions, with no Python UDFs.

A `str` argument is a column name or a SQL expression.
"""
