"""Helpers for evaluating expensive expressions only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters don't recompute them.

    Catalyst's predicate pushdown inlines projected expressions into the filter, so a page would
    be parsed once per condition. Predicates on generator output can't be pushed down, so this uses
    a generator that yields exactly one row. Filters on other columns are still pushed to the scan.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
