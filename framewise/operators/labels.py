"""The label dictionary: category names numbered in id order.

Detector class ids index this dictionary, so ``label_id`` 0 is the category with
the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.numbering import number_rows


def label_dictionary(categories: DataFrame, start: int = 0) -> DataFrame:
    """``(id int, label string)``: ``start`` plus each category's position by id.

    The vocabulary is counted once (a metadata read for Parquet).
    """
    rows = categories.count()
    numbered = number_rows(categories.select("id", "name"), "id", out="_label_id", start=start, rows=rows)
    return numbered.select(F.col("_label_id").alias("id"), F.col("name").alias("label"))


def lookup_labels(dictionary: DataFrame, names: list[str], ids: list[int]) -> DataFrame:
    """Entries whose label is one of ``names`` (exact) or whose id is one of ``ids``, by id."""
    cond = F.lit(False)
    if names:
        cond = cond | F.col("label").isin(list(names))
    if ids:
        cond = cond | F.col("id").isin([int(i) for i in ids])
    return dictionary.where(cond).orderBy("id")
