"""Small Column helpers shared by the other modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``.

    Spark does not share subexpressions that contain lambda functions, so a
    complex value referenced in several branches would be recomputed for
    each reference. Binding it as the variable of a one-element
    ``transform`` computes it once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
