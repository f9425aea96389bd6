"""Helpers that stop Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that downstream filters reuse its result instead of recomputing it.

    Spark inlines a column's expression into every filter that uses it. For parsing or distance
    calculations this repeats work, and can make the generated code too large for the JVM to compile.
    Exploding a one-element array blocks predicate pushdown, as filters cannot move past the generator.
    """
    return explode(array(expr))
