"""Declared schemas of the stored tables.

Jobs read every table with its declared schema instead of inferring one, so a file
with a drifted type fails at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

SEGMENT = T.StructType(
    [T.StructField("start_frame", T.LongType()), T.StructField("end_frame", T.LongType())]
)

CATEGORIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("supercategory", T.StringType()),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("orientation", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

ANNOTATIONS = T.StructType(
    [
        T.StructField("ann_id", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
        T.StructField("iscrowd", T.IntegerType()),
        T.StructField("area", T.DoubleType()),
    ]
)

PHOTOS = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("objects", T.ArrayType(T.StructType([
            T.StructField("label", T.StringType()), T.StructField("bbox", T.ArrayType(T.DoubleType()))]))),
    ]
)

IMAGE_FILES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

VIDEOS = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("uri", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("native_fps", T.DoubleType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("segment", SEGMENT),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("views", T.LongType()),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("image_data", T.BinaryType()),
    ]
)

RAW_DETECTIONS = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("label_id", T.IntegerType()),
        T.StructField("score", T.FloatType()),
        T.StructField("box", T.ArrayType(T.FloatType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("flavor", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("output_schema", T.StringType()),
        T.StructField("pre_processing", T.StringType()),
        T.StructField("post_processing", T.StringType()),
        T.StructField("options", T.MapType(T.StringType(), T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

FEATURE_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.DoubleType()),
        T.StructField("klass", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]
)

TABLES = {
    "categories": CATEGORIES,
    "images": IMAGES,
    "annotations": ANNOTATIONS,
    "image_files": IMAGE_FILES,
    "photos": PHOTOS,
    "videos": VIDEOS,
    "frames": FRAMES,
    "raw_detections": RAW_DETECTIONS,
    "rescored_detections": RAW_DETECTIONS,
    "model_versions": MODEL_VERSIONS,
    "feature_rows": FEATURE_ROWS,
}

# One kept detection inside a frame's prediction list.
PRED = T.StructType(
    [
        T.StructField("box", T.ArrayType(T.IntegerType())),
        T.StructField("label_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)
PREDS = T.ArrayType(PRED)
