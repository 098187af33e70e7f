"""Helpers that avoid redundant evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark does not eliminate common subexpressions inside higher-order function lambdas.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def case_when(
    *cases: tuple[Column, Column | int], otherwise: Column | int | None = None
) -> Column:
    """Return the value of the first case whose condition is true.

    Equivalent to ``when``, but built from nested ``if`` calls, which are cheaper inside a lambda.
    """
    result = F.lit(otherwise)
    for condition, value in reversed(cases):
        result = F.call_function("if", condition, F.lit(value), result)
    return result


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that a downstream filter can reference without recomputing them.

    Predicate pushdown through a projection inlines the projected expression into the
    filter, but a filter is never pushed below the generator that produces its input.
    """
    fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(fields)))
