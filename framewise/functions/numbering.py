"""Dense row numbers in a sort order, without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tables up to this many rows are numbered as a single value range (one task).
SINGLE_RANGE_ROWS = 50_000
# Upper bound on value ranges: bounds the quantile request and the broadcast offsets table.
MAX_RANGES = 4096


def number_rows(df: DataFrame, order_col: str, out: str = "id", start: int = 0, rows: int | None = None,
                rows_per_range: int = SINGLE_RANGE_ROWS) -> DataFrame:
    """Add ``out`` = ``start`` + the row's 0-based position when ordered by ``order_col``.

    Large tables are cut into value ranges at approximate quantiles (at most
    ``MAX_RANGES``); each range is numbered by its own task and offset by the row
    counts of the ranges below it (a table with one row per range, broadcast with
    that proven bound). Tables of at most ``rows_per_range`` rows are one range. ``order_col`` must be numeric and unique for the numbering to
    be deterministic. ``rows`` may pass a known row count.
    """
    rows = df.count() if rows is None else rows
    buckets = min(MAX_RANGES, max(1, -(-rows // rows_per_range)))
    probs = [i / buckets for i in range(1, buckets)]
    splits = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if buckets > 1 else []
    bucket = F.lit(0)
    for s in splits:
        bucket = bucket + F.when(F.col(order_col) >= F.lit(s), 1).otherwise(0)
    tagged = df.withColumn("_range", bucket)
    local = tagged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)) - 1
    )
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per value range: the running total over ranges is tiny by construction.
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_range", "_pos", "_offset")
    )


def lowest_per_group(keys: DataFrame, group: str, order: str, k: int, bucket_size: int = 4096) -> DataFrame:
    """Rows of ``keys`` whose ``order`` value is among the ``k`` lowest of their ``group``.

    Exact and skew-safe: rows are counted per ``(group, order div bucket_size)``
    with map-side partial aggregation; running totals over those bucket counts
    (a table ``bucket_size`` times smaller) find, per group, the bucket where
    the ``k``-th row falls; only rows of that one bucket are ranked individually.
    A group holding a large share of all rows is thus never sorted in one task.
    ``order`` must be a non-negative integer, unique within its group.
    """
    b = (F.col(order) / F.lit(bucket_size)).cast("long")
    tagged = keys.withColumn("_b", b)
    counts = tagged.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(
            Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).where(F.col("_before") < F.lit(k))
    joined = tagged.join(running.select(group, "_b", "_n", "_before"), [group, "_b"], "inner")
    whole = joined.where(F.col("_before") + F.col("_n") <= F.lit(k))
    edge = joined.where(F.col("_before") + F.col("_n") > F.lit(k))
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(order)))
    cut = ranked.where(F.col("_before") + F.col("_r") <= F.lit(k)).drop("_r")
    return whole.unionByName(cut).drop("_b", "_n", "_before")
