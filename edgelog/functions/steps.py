"""Helpers for chaining derived columns so that each expression is evaluated once."""

from pyspark.sql import DataFrame


def with_derived_columns(rows: DataFrame, **exprs: str) -> DataFrame:
    """Add columns from SQL expressions, each of which may reference earlier ones.

    Columns whose names start with an underscore are temporary and are dropped from the result.
    Aliasing an expression instead of inlining it keeps Spark from recomputing it at every use.
    """
    aliased_exprs = [f"{expression} AS {name}" for name, expression in exprs.items()]
    temp_cols = [name for name in exprs if name.startswith("_")]
    return add_optimization_barrier(
        rows.selectExpr("*", *aliased_exprs).drop(*temp_cols)
    )


def add_optimization_barrier(rows: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator that acts as an optimization barrier.

    Without it, predicate pushdown inlines every derived expression into downstream filters, and
    codegen fuses long expression chains into one method that is too large for the JVM to compile.
    """
    return rows.selectExpr("inline(array(struct(*)))")
