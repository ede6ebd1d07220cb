"""Small column-expression helpers shared by the operators that stay in SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and the controls 9 to 13 part words.
BREAK = r"[ \t-\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text; null counts as empty."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAK), lambda w: w != "")


def numbers(values: list, kind: str) -> Column:
    """A constant array. One string that Spark parses once is far quicker to plan than thousands of literals."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")
