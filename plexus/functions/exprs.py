"""Small expression combinators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Higher-order function bodies re-evaluate every expression they reference
    for each element, and the optimizer may inline a projected column back
    into them; binding the value to a lambda variable avoids both.
    """
    return F.get(F.transform(F.array(value), body), 0)
