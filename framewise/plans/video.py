"""Jobs over decoded video frames and the predictions on them.

Sampling to a target rate is a predicate on ``frame_id``; it is applied to both
the frames and the raw detector rows before anything is shuffled, so a 1 fps
analysis of 25 fps video groups only a twenty-fifth of the candidates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from framewise.functions.boxes import union_area_sql
from framewise.functions.media import format_media_time, image_from_frame
from framewise.operators import detections as det
from framewise.operators import frames as fr
from framewise.plans.detections import kept_per_frame
from framewise.schemas import FRAMES
from framewise.session import work_dir
from framewise.sources.datasets import read_dataset, write_dataset
from framewise.sources.tables import read_table

FRAME_KEY = fr.FRAME_KEY
# Class name whose presence marks a frame as showing a person.
PERSON = "person"
log = logging.getLogger("framewise")


def video_view(spark: SparkSession, base_dir: str, fps: float = 1.0, view_name: str = "video_frames") -> DataFrame:
    """Name the decoded frames, thinned to ``fps``, as a view for SQL, and return it.

    Frames whose bytes don't match their size are left out; a video may change its frame size.
    """
    sampled = sample_frames_at_rate(spark, base_dir, fps, view_name=None)
    sampled.where(fr.good_pixels(sampled)).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def sample_frames_at_rate(spark: SparkSession, base_dir: str, fps: float = 1.0, start: int | None = None,
                          end: int | None = None, view_name: str | None = "sampled_frames") -> DataFrame:
    """Frames thinned to ``fps`` with source ids kept, registered as a temporary view."""
    sampled = fr.sample_frames(
        read_table(spark, base_dir, "frames"), read_table(spark, base_dir, "videos"), fps, start, end
    )
    if view_name:
        sampled.createOrReplaceTempView(view_name)
    return sampled


def sampled_with_kept(spark: SparkSession, base_dir: str, fps: float = 1.0, video: int | None = None,
                      start: int | None = None, end: int | None = None,
                      frame_cols: tuple[str, ...] = ("width", "height")) -> DataFrame:
    """Sampled frames left-joined to their kept detections (``kept`` null when none).

    The same rate predicate thins the raw detector rows before they are grouped.
    """
    videos = fr.native_rates(read_table(spark, base_dir, "videos"))
    frames = read_table(spark, base_dir, "frames").select(*FRAME_KEY, *frame_cols)
    raw = read_table(spark, base_dir, "raw_detections")
    if video is not None:
        frames = frames.where(F.col("video_id") == F.lit(video))
        raw = raw.where(F.col("video_id") == F.lit(video))
    sampled = fr.sample_frames(frames, videos, fps, start, end)
    kept = kept_per_frame(spark, base_dir, raw=fr.at_rate(raw, videos, fps, start, end))
    return sampled.join(kept.select(*FRAME_KEY, "kept"), FRAME_KEY, "left")


def _is_person():
    return F.coalesce(F.exists("kept", lambda d: d["label"] == F.lit(PERSON)), F.lit(False))


def person_flags(spark: SparkSession, base_dir: str, fps: float = 1.0, video: int | None = None,
                 start: int | None = None, end: int | None = None,
                 frame_cols: tuple[str, ...] = ()) -> DataFrame:
    """Each sampled frame with ``is_person``: a kept detection is labelled 'person'."""
    joined = sampled_with_kept(spark, base_dir, fps, video, start, end, frame_cols)
    return joined.select(*FRAME_KEY, *frame_cols, _is_person().alias("is_person"))


def count_person_frames(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """How many sampled frames show a person, and how many do not."""
    flags = person_flags(spark, base_dir, fps)
    return flags.groupBy("is_person").agg(F.count(F.lit(1)).alias("count"))


def count_person_frames_sql(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """The flagship count written as SQL over named views, in FROM-first form.

    Registers ``sampled_frames`` (frames at ``fps``) and ``frame_kept`` (kept
    detections per sampled frame) and runs a query whose derived table comes
    first; the label test is ``exists`` over the transformed class names.
    """
    sample_frames_at_rate(spark, base_dir, fps, view_name="sampled_frames")
    kept = sampled_with_kept(spark, base_dir, fps, frame_cols=())
    kept.where(F.col("kept").isNotNull()).select(*FRAME_KEY, "kept").createOrReplaceTempView("frame_kept")
    return spark.sql(
        f"""
        FROM (
            SELECT f.video_id, f.frame_id,
                   coalesce(exists(transform(k.kept, d -> d.label), l -> l = '{PERSON}'), false) AS is_person
            FROM (SELECT DISTINCT video_id, frame_id FROM sampled_frames) f
            LEFT JOIN frame_kept k ON k.video_id = f.video_id AND k.frame_id = f.frame_id
        )
        SELECT is_person, count(*) AS count
        GROUP BY is_person
        """
    )


def find_frames_without_person(spark: SparkSession, base_dir: str, v: int = 77, a: int = 2000, b: int = 3000,
                               n: int = 3, fps: float = 1.0) -> DataFrame:
    """The first ``n`` sampled frames of video ``v`` in ``(a, b)`` with no person."""
    flags = person_flags(spark, base_dir, fps, video=v, start=a, end=b, frame_cols=("ts", "image_data"))
    return (
        flags.where(~F.col("is_person"))
        .orderBy("frame_id")
        .limit(n)
        .select("frame_id", format_media_time(F.col("ts"), millis=True).alias("ts_label"), "image_data")
    )


def person_share_per_video(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """Per video: sampled frames, frames with a person and their share."""
    flags = person_flags(spark, base_dir, fps)
    return flags.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("is_person").cast("long")).alias("person_frames"),
    ).withColumn("share", F.col("person_frames") / F.col("frames"))


def videos_by_person_share(spark: SparkSession, base_dir: str, x: float = 0.3, y: float = 0.6,
                           fps: float = 1.0) -> DataFrame:
    """Videos whose share of person frames lies in ``[x, y]``, with their titles."""
    shares = person_share_per_video(spark, base_dir, fps).where(F.col("share").between(x, y))
    titles = read_table(spark, base_dir, "videos").select("video_id", "title")
    return shares.join(titles, "video_id", "inner").select(
        "video_id", "title", "frames", "person_frames", "share"
    )


def person_area_per_frame(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """Per sampled frame: the area covered by kept person boxes (union) and its share."""
    joined = det.with_input_geometry(sampled_with_kept(spark, base_dir, fps))
    persons = F.expr(
        "CASE WHEN kept IS NULL THEN NULL ELSE "
        + det.rescale_sql("filter(kept, d -> d.label_id = 0)")
        + " END"
    )
    area = F.expr(union_area_sql("_persons"))
    return (
        joined.withColumn("_persons", persons)
        .select(*FRAME_KEY, "width", "height", area.alias("area"))
        .select(
            *FRAME_KEY,
            "area",
            F.least(F.lit(1.0), F.col("area") / (F.col("width").cast("double") * F.col("height"))).alias("share"),
        )
    )


def videos_person_area_share(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """Per video: sampled frames and the mean and largest share of picture covered by people."""
    per_frame = person_area_per_frame(spark, base_dir, fps)
    return per_frame.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.avg(F.coalesce(F.col("share"), F.lit(0.0))).alias("mean_share"),
        F.max("share").alias("max_share"),
    )


def label_frame_counts(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """Per video and class: sampled frames showing the class and its kept detections."""
    joined = sampled_with_kept(spark, base_dir, fps, frame_cols=())
    per_frame_class = joined.where(F.col("kept").isNotNull()).select(
        "video_id",
        F.explode(
            F.expr(
                "transform(array_distinct(transform(kept, d -> named_struct('label_id', d.label_id, 'label', d.label))), "
                "c -> named_struct('label_id', c.label_id, 'label', c.label, "
                "'n', size(filter(kept, d -> d.label_id = c.label_id))))"
            )
        ).alias("c"),
    )
    # The label is a function of label_id; grouping by both keeps a hash aggregate.
    return per_frame_class.groupBy(
        "video_id", F.col("c.label_id").alias("label_id"), F.col("c.label").alias("label")
    ).agg(F.count(F.lit(1)).alias("frames"), F.sum("c.n").cast("long").alias("detections"))


def fit_popularity_on_person_share(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """Least-squares fit of ln(views) on the share of person frames, one row."""
    shares = person_share_per_video(spark, base_dir, fps)
    views = read_table(spark, base_dir, "videos").where(F.col("views") > 0).select("video_id", "views")
    pts = shares.join(views, "video_id").select(
        F.col("share").alias("x"), F.log(F.col("views").cast("double")).alias("y")
    )
    return pts.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("videos"),
        F.when(F.var_pop("x") > 0, F.regr_r2("y", "x")).alias("r2"),
    )


def count_frames_per_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: distinct frames, id span, ids never decoded and frames with bad pixels."""
    return fr.frame_counts(read_table(spark, base_dir, "frames"))


def frame_range_scan(spark: SparkSession, base_dir: str, v: int = 77, a: int = 1000, b: int = 1100) -> DataFrame:
    """Decoded frames of video ``v`` strictly between ``a`` and ``b`` (pushed into the scan)."""
    frames = read_table(spark, base_dir, "frames").where(
        (F.col("video_id") == F.lit(v)) & (F.col("frame_id") > F.lit(a)) & (F.col("frame_id") < F.lit(b))
    )
    return fr.distinct_frames(frames).select("frame_id", "ts", "width", "height", "image_data")


def frames_to_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decoded frame's raw bytes wrapped as an image value (null when malformed)."""
    frames = fr.distinct_frames(read_table(spark, base_dir, "frames"))
    return frames.select(
        *FRAME_KEY, image_from_frame(F.col("image_data"), F.col("width"), F.col("height")).alias("image")
    )


def video_segment_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each video with the half-open frame range to process."""
    return fr.segment_manifest(read_table(spark, base_dir, "videos"), read_table(spark, base_dir, "frames"))


def export_sampled_video_frames(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                fps: float = 5.0, files: int = 4) -> DataFrame:
    """Store every video's frames thinned to ``fps`` as a frame dataset.

    One pass over the pixels writes both outcomes, partitioned by ``part``:
    frames with exact RGB bytes to ``<out_dir>/export/part=frames`` (at most
    ``files`` files) and frames with null or wrong-length pixels to
    ``<out_dir>/export/part=quarantine``, overwriting. Returns the frame dataset
    read back from its folder.
    """
    out_dir = (out_dir or work_dir(spark, "export_sampled_video_frames")).rstrip("/")
    sampled = fr.sample_frames(read_table(spark, base_dir, "frames"), read_table(spark, base_dir, "videos"), fps)
    part = F.when(fr.good_pixels(sampled), "frames").otherwise("quarantine")
    sampled.withColumn("part", part).repartition(files).write.mode("overwrite").partitionBy("part").parquet(
        f"{out_dir}/export"
    )
    try:
        exported = read_dataset(spark, f"{out_dir}/export/part=frames")
    except AnalysisException:  # no frame had exact pixels: nothing was written there
        exported = spark.createDataFrame([], FRAMES)
    log.info("exported %d frames at %s fps to %s", exported.count(), fps, out_dir)
    first = exported.select("video_id", "frame_id", format_media_time(F.col("ts"), millis=True).alias("t"))
    for row in first.orderBy("video_id", "frame_id").limit(5).collect():
        log.info("  video %d frame %d at %s", row.video_id, row.frame_id, row.t)
    return exported


def preview_first_frames(spark: SparkSession, base_dir: str, v: int = 77, n: int = 15, bound: int = 100,
                         exported: DataFrame | None = None) -> DataFrame:
    """The first ``n`` exported frames of video ``v`` below ``bound`` with their media times."""
    if exported is None:
        frames = read_table(spark, base_dir, "frames").where((F.col("video_id") == F.lit(v)) & (F.col("frame_id") < F.lit(bound)))
        sampled = fr.sample_frames(frames, read_table(spark, base_dir, "videos"), 5.0)
        exported = sampled.where(fr.good_pixels(sampled))
    return (
        exported.where((F.col("video_id") == F.lit(v)) & (F.col("frame_id") < F.lit(bound)))
        .orderBy("frame_id")
        .limit(n)
        .select(
            "frame_id",
            format_media_time(F.col("ts")).alias("mm_ss"),
            format_media_time(F.col("ts"), millis=True).alias("mm_ss_sss"),
        )
    )


def person_segments(spark: SparkSession, base_dir: str, fps: float = 1.0) -> DataFrame:
    """The stretches of each video's sampled frames that all show a person, as half-open segments."""
    return fr.stretches(person_flags(spark, base_dir, fps), "is_person")
