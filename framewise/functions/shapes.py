"""Model input shapes: the long side scaled to 640, both sides rounded up to 32."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_SIDE = 640
STRIDE = 32


def model_side_sql(side: str, width: str, height: str, target: int = LONG_SIDE, stride: int = STRIDE) -> str:
    """SQL text for ``ceil(side * target / max(width, height) / stride) * stride``.

    Integer ceiling division, so exact multiples never round up by float error.
    """
    num = f"(bigint({side}) * {target})"
    den = f"(greatest(bigint({width}), bigint({height})) * {stride})"
    return f"int((({num} + {den} - 1) div {den}) * {stride})"


def model_shape(width: str = "width", height: str = "height", target: int = LONG_SIDE, stride: int = STRIDE) -> Column:
    """``struct<model_height, model_width, gain>`` for the named size columns."""
    return F.struct(
        F.expr(model_side_sql(height, width, height, target, stride)).alias("model_height"),
        F.expr(model_side_sql(width, width, height, target, stride)).alias("model_width"),
        F.expr(f"{float(target)}D / double(greatest({width}, {height}))").alias("gain"),
    )
