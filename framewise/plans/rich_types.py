"""Store rich values in one row and read them back typed: matrix, image, masks, boxes."""

from __future__ import annotations

from pyspark.ml.linalg import MatrixUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.functions.media import image_from_frame
from framewise.functions.ndarray import NDARRAY
from framewise.operators import detections as det
from framewise.operators import frames as fr
from framewise.plans.detections import kept_per_frame
from framewise.session import work_dir
from framewise.sources.tables import read_table

BOX = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
IMAGE = T.StructType([
    T.StructField("origin", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()), T.StructField("data", T.BinaryType()),
])
RICH = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("transform", MatrixUDT()),
    T.StructField("image", IMAGE),
    T.StructField("annotations", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("mask", NDARRAY), T.StructField("bbox", BOX),
    ]))),
])


def dense_matrix(rows: int, cols: int, column_major_values) -> F.Column:
    """A Spark ML ``DenseMatrix`` in its stored struct form, built from native columns."""
    return F.struct(
        F.lit(1).cast("tinyint").alias("type"), F.lit(rows).alias("numRows"), F.lit(cols).alias("numCols"),
        F.lit(None).cast("array<int>").alias("colPtrs"), F.lit(None).cast("array<int>").alias("rowIndices"),
        F.array(*[v.cast("double") for v in column_major_values]).alias("values"),
        F.lit(False).alias("isTransposed"),
    )


def rich_type_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per scored frame: its letterbox transform, image value and per-detection masks and boxes.

    ``transform`` is the 2 x 3 matrix mapping frame pixels to model input
    (``[[gain, 0, pad_x], [0, gain, pad_y]]``); each kept detection becomes a
    label, a box in frame pixels and a uint8 mask of ones over the box's pixel
    window. Everything is built natively, written as Parquet, and read back with
    a declared schema in which ``transform`` is typed as a Spark ML matrix.
    """
    out = f"{(out_dir or work_dir(spark, 'rich_types')).rstrip('/')}/rich"
    frames = fr.distinct_frames(read_table(spark, base_dir, "frames"))
    joined = det.with_input_geometry(kept_per_frame(spark, base_dir).join(frames, fr.FRAME_KEY, "inner"))
    scaled = joined.withColumn("kept", F.expr(det.rescale_sql("kept")))
    annotations = F.expr(
        "transform(kept, d -> named_struct("
        "'label', d.label, "
        "'mask', named_struct('dtype', '|u1', "
        "  'shape', array(int(ceil(d.ymax) - floor(d.ymin)), int(ceil(d.xmax) - floor(d.xmin))), "
        "  'data', unhex(repeat('01', int((ceil(d.ymax) - floor(d.ymin)) * (ceil(d.xmax) - floor(d.xmin)))))), "
        "'bbox', named_struct('xmin', d.xmin, 'ymin', d.ymin, 'xmax', d.xmax, 'ymax', d.ymax)))"
    )
    gain, zero = F.col("_gain"), F.lit(0.0)
    rows = scaled.select(
        *fr.FRAME_KEY,
        dense_matrix(2, 3, [gain, zero, zero, gain, F.col("_pad_x"), F.col("_pad_y")]).alias("transform"),
        image_from_frame(F.col("image_data"), F.col("width"), F.col("height")).alias("image"),
        annotations.alias("annotations"),
    )
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(RICH).parquet(out)
