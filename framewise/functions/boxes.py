"""Box expressions.

A box is ``struct<xmin, ymin, xmax, ymax>``; detectors emit the same corners as a
4-element array. Everything here is a native Catalyst expression, so it stays in
whole-stage code generation and its fields can be pruned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORNERS = ("xmin", "ymin", "xmax", "ymax")


def box2d_from_top_left(bbox: Column) -> Column:
    """``[x, y, w, h]`` to corners, in double precision and unrounded.

    Null when the array is null or does not hold exactly four values.
    """
    arr = bbox.cast("array<double>")
    x, y, w, h = (F.get(arr, i) for i in range(4))
    return F.when(
        arr.isNotNull() & (F.size(arr) == 4),
        F.struct(x.alias("xmin"), y.alias("ymin"), (x + w).alias("xmax"), (y + h).alias("ymax")),
    )


def box_from_array(box: Column) -> Column:
    """Corner array ``[xmin, ymin, xmax, ymax]`` to a named struct, values unchanged.

    Null when the array is null or not exactly four long; a null element gives a null field.
    """
    return F.when(
        box.isNotNull() & (F.size(box) == 4),
        F.struct(*[F.get(box, i).alias(n) for i, n in enumerate(CORNERS)]),
    )


def box_to_array(box2d: Column) -> Column:
    """Named struct back to the corner array."""
    return F.when(box2d.isNotNull(), F.array(*[box2d[n] for n in CORNERS]))


def iou_sql(a: str, b: str) -> str:
    """SQL text for the intersection over union of two corner structs, in double."""
    inter_w = f"greatest(0D, least(double({a}.xmax), double({b}.xmax)) - greatest(double({a}.xmin), double({b}.xmin)))"
    inter_h = f"greatest(0D, least(double({a}.ymax), double({b}.ymax)) - greatest(double({a}.ymin), double({b}.ymin)))"
    area_a = f"((double({a}.xmax) - double({a}.xmin)) * (double({a}.ymax) - double({a}.ymin)))"
    area_b = f"((double({b}.xmax) - double({b}.xmin)) * (double({b}.ymax) - double({b}.ymin)))"
    inter = f"({inter_w} * {inter_h})"
    return f"({inter} / ({area_a} + {area_b} - {inter}))"


def union_area_sql(boxes: str) -> str:
    """SQL text for the area of the union of an array of corner structs.

    The distinct x coordinates cut the plane into vertical slabs; in each slab the
    y-intervals of the boxes spanning it are sorted and merged with a running
    maximum, so overlaps count once. Runs per row, inside the JVM.
    """
    xs = f"array_sort(array_distinct(flatten(transform({boxes}, b -> array(b.xmin, b.xmax)))))"
    covered = (
        "aggregate("
        f"array_sort(transform(filter({boxes}, b -> b.xmin <= get(xs, i - 1) AND b.xmax >= get(xs, i)), "
        "b -> named_struct('lo', b.ymin, 'hi', b.ymax))), "
        "named_struct('end', double('-Infinity'), 'len', 0D), "
        "(s, iv) -> named_struct('end', greatest(s.end, iv.hi), "
        "'len', s.len + greatest(0D, iv.hi - greatest(s.end, iv.lo))), "
        "s -> s.len)"
    )
    slabs = (
        "aggregate(sequence(1, size(xs) - 1), 0D, "
        f"(acc, i) -> acc + (get(xs, i) - get(xs, i - 1)) * {covered})"
    )
    return (
        f"(CASE WHEN {boxes} IS NULL OR size({boxes}) = 0 THEN 0D ELSE "
        f"aggregate(array({xs}), 0D, (z, xs) -> CASE WHEN size(xs) < 2 THEN 0D ELSE {slabs} END) END)"
    )
