"""Image values and media-time formatting.

An image value is Spark's image struct: ``origin`` (its location), size, channel
count, OpenCV-style ``mode`` and raw ``data``. Built from a path, ``data`` stays
null until pixels are loaded, so no file is touched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# OpenCV type code of 8-bit, three-channel pixels, as Spark's image source reports it.
MODE_8UC3 = 16


def image_from_uri(uri: Column, width: Column | None = None, height: Column | None = None) -> Column:
    """An image value naming a file, with known size and no pixels."""
    return F.struct(
        uri.alias("origin"),
        (width if width is not None else F.lit(None).cast("int")).alias("width"),
        (height if height is not None else F.lit(None).cast("int")).alias("height"),
        F.lit(None).cast("binary").alias("data"),
    )


def image_uri(image: Column) -> Column:
    """The location an image value was made from."""
    return image["origin"]


def rgb_bytes_ok(data: Column, width: Column, height: Column) -> Column:
    """True when ``data`` holds exactly ``height * width * 3`` bytes."""
    return data.isNotNull() & (F.octet_length(data) == width.cast("long") * height.cast("long") * 3)


def image_from_frame(data: Column, width: Column, height: Column) -> Column:
    """Wrap a frame's raw RGB bytes as an image value; null unless the length fits."""
    return F.when(
        rgb_bytes_ok(data, width, height),
        F.struct(
            F.lit(None).cast("string").alias("origin"),
            height.alias("height"),
            width.alias("width"),
            F.lit(3).alias("n_channels"),
            F.lit(MODE_8UC3).alias("mode"),
            data.alias("data"),
        ),
    )


def format_media_time(ts: Column, millis: bool = False) -> Column:
    """``mm:ss`` (minute of the hour, second) or ``mm:ss.SSS``; wraps after an hour."""
    return F.date_format(ts, "mm:ss.SSS" if millis else "mm:ss")
