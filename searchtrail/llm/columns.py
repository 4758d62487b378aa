"""Column helpers shared by the operators that run on built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it.

    Inside lambda functions a plain column expression would run again per element.
    """
    return F.transform(F.array(value), use)[0]


def table(values: list[float]) -> Column:
    """A constant array of numbers."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")
