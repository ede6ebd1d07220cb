"""Frame tables: deduplication, rate sampling, ranges, counts and manifests.

A decoded video is a table of frames ``(video_id, frame_id, ts, width, height,
image_data)``; frame ids are 0-based source positions and are never renumbered.
Sampling to a lower rate is a predicate on ``frame_id`` and the video's native
rate, so it can be applied to any table keyed by frame (frames, raw detections)
before pixels or candidates are shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from framewise.functions.media import rgb_bytes_ok
from framewise.session import work_dir

FRAME_KEY = ["video_id", "frame_id"]
RATE_SCALE = 10**9  # frame rates are compared as exact multiples of 1e-9 fps


def rate_units(fps: float) -> int:
    """A frame rate as a whole number of billionths of a frame per second."""
    return int(Decimal(str(fps)) * RATE_SCALE)


def native_rate_units(native_fps: Column) -> Column:
    """The stored double rate read as its decimal value (29.97 is 2997/100), in the same units."""
    return (native_fps.cast("decimal(20,9)") * F.lit(RATE_SCALE)).cast("long")


def keep_at_rate_sql(fps: float, frame_id: str = "frame_id", native_units: str = "_native_units") -> str:
    """Frame i is kept when i = 0 or floor(i * fps / native) grows from i - 1 to i.

    Exact integer arithmetic on the rates in billionths; it depends on the frame id
    only, so the answer is the same whichever neighbours were decoded.
    """
    f = rate_units(fps)
    return (
        f"({frame_id} = 0 OR (bigint({frame_id}) * {f}L) div {native_units} "
        f"> (bigint({frame_id} - 1) * {f}L) div {native_units})"
    )


def native_rates(videos: DataFrame) -> DataFrame:
    """``(video_id, _native_units)`` for videos with a known rate."""
    return videos.where(F.col("native_fps").isNotNull()).select(
        "video_id", native_rate_units(F.col("native_fps")).alias("_native_units")
    )


def at_rate(df: DataFrame, videos: DataFrame, fps: float, start: int | None = None,
            end: int | None = None) -> DataFrame:
    """Keep the rows of ``df`` whose frame survives sampling to ``fps``.

    Rows of videos with no known native rate, or not in ``videos``, drop out.
    With ``start`` and ``end`` only ``start < frame_id < end`` is kept.
    ``videos`` may also be the output of :func:`native_rates`, to share one
    size-checked broadcast between several tables.
    """
    if start is not None:
        df = df.where(F.col("frame_id") > F.lit(start))
    if end is not None:
        df = df.where(F.col("frame_id") < F.lit(end))
    rates = videos if "_native_units" in videos.columns else native_rates(videos)
    joined = df.join(rates, "video_id", "inner")
    return joined.where(F.expr(keep_at_rate_sql(fps))).drop("_native_units")


def numbered_rows(frames: DataFrame) -> DataFrame:
    """``frames`` with each row's place in its file, ``_file`` and ``_row``, if it is read from files."""
    try:
        return frames.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return frames


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per ``(video_id, frame_id)``; repeated deliveries are exact copies.

    Surplus copies are found from the keys and each row's place in its file. That
    list is short and is stored first, so that Spark knows its size and usually
    broadcasts it: the pixels are filtered where they are read. Frames that don't
    come from files are deduplicated by a shuffle.
    """
    placed = frames if "_file" in frames.columns else numbered_rows(frames)
    if "_file" not in placed.columns:
        return placed.dropDuplicates(FRAME_KEY)
    copies = placed.groupBy(*FRAME_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("_file", "_row")).alias("_first")
    ).where(F.col("_n") > 1)
    path = work_dir(frames.sparkSession, "frame_copies")
    copies.select(*FRAME_KEY, "_first").write.parquet(path)
    listed = frames.sparkSession.read.schema(copies.select(*FRAME_KEY, "_first").schema).parquet(path)
    return placed.join(listed, FRAME_KEY, "left").where(
        F.col("_first").isNull() | (F.struct("_file", "_row") == F.col("_first"))
    ).drop("_file", "_row", "_first")


def sample_frames(frames: DataFrame, videos: DataFrame, fps: float = 1.0, start: int | None = None,
                  end: int | None = None) -> DataFrame:
    """Frames thinned to ``fps``, each kept frame once, source ids kept.

    The rate predicate runs before deduplication, and neither moves pixels.
    """
    cols = [c for c in ("video_id", "frame_id", "ts", "width", "height", "image_data") if c in frames.columns]
    place = [c for c in ("_file", "_row") if c in numbered_rows(frames).columns]
    return distinct_frames(at_rate(numbered_rows(frames).select(*cols, *place), videos, fps, start, end))


def good_pixels(frames: DataFrame) -> Column:
    """Frames whose bytes are exactly height x width x 3."""
    return rgb_bytes_ok(F.col("image_data"), F.col("width"), F.col("height"))


def frame_counts(frames: DataFrame) -> DataFrame:
    """Per video: distinct frames, first and last id, ids never decoded, bad pixel rows."""
    per_frame = frames.groupBy(*FRAME_KEY).agg(
        F.max(F.when(~good_pixels(frames), 1).otherwise(0)).alias("_bad")
    )
    return per_frame.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"),
        F.sum("_bad").cast("long").alias("bad_pixels"),
    ).select(
        "video_id", "frames", "first_frame", "last_frame",
        (F.col("last_frame") - F.col("first_frame") + 1 - F.col("frames")).alias("missing"),
        "bad_pixels",
    )


def segment_manifest(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Each video with the half-open frame range to process.

    A stored segment is used as is; a null one becomes ``[first, last + 1)`` of the
    decoded ids, or null when the video has no decoded frame.
    """
    spans = frames.groupBy("video_id").agg(
        F.min("frame_id").alias("_first"), F.max("frame_id").alias("_last")
    )
    joined = videos.select("video_id", "uri", "segment").join(spans, "video_id", "left")
    derived = F.when(
        F.col("_first").isNotNull(),
        F.struct(F.col("_first").alias("start_frame"), (F.col("_last") + 1).alias("end_frame")),
    )
    return joined.select(
        "video_id",
        F.struct(F.col("uri").alias("uri")).alias("video"),
        F.coalesce(F.col("segment"), derived).alias("segment"),
    )


def stretches(frames: DataFrame, flag: str, chunk: int = 65536) -> DataFrame:
    """Longest runs of a video's frames, in id order, whose ``flag`` (never null) is true.

    Gives ``(video_id, start_frame, end_frame, frames)`` with the end exclusive. Runs are
    found within chunks of ``chunk`` frame ids; only each chunk's first and last run can
    go on in another chunk, so no task sorts all frames of a long video.
    """
    part = F.floor(F.col("frame_id") / F.lit(chunk)).alias("_part")
    in_part = Window.partitionBy("video_id", "_part").orderBy("frame_id")
    turn = F.coalesce(F.col(flag) != F.lag(flag).over(in_part), F.lit(False)).cast("int")
    runs = (
        frames.select("video_id", "frame_id", flag, part).withColumn("_turn", turn)
        .withColumn("_run", F.sum("_turn").over(in_part))
        .groupBy("video_id", "_part", "_run", flag)
        .agg(F.min("frame_id").alias("start"), F.max("frame_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .withColumn("_edge", (F.col("_run") == 0) | (F.col("_run") == F.max("_run").over(Window.partitionBy("video_id", "_part"))))
    )
    in_video = Window.partitionBy("video_id").orderBy("start")
    # A chunk's last run follows another of the same chunk, which differs, so it always starts anew.
    new = (F.col("_run") > 0) | F.coalesce(F.col(flag) != F.lag(flag).over(in_video), F.lit(True))
    joined = (
        runs.where("_edge").withColumn("_new", new.cast("int")).withColumn("_group", F.sum("_new").over(in_video))
        .where(flag).groupBy("video_id", "_group").agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n"))
    )
    inner = runs.where(~F.col("_edge") & F.col(flag))
    cols = ["video_id", F.col("start").alias("start_frame"), (F.col("last") + 1).alias("end_frame"), F.col("n").alias("frames")]
    return joined.select(*cols).unionByName(inner.select(*cols))
