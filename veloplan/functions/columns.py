"""Small column-expression helpers shared by the geometry functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` (a one-element ``transform``).

    Column expressions are trees, so a sub-expression used several times is
    evaluated several times.  Binding it through a lambda variable keeps the
    expression linear in size, which matters inside nested higher-order
    functions over vertices.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)
