"""Jobs over the detector's raw output: suppression, rescaling, packing, naming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.boxes import box_from_array, box_to_array
from framewise.operators import detections as det
from framewise.operators.labels import label_dictionary
from framewise.session import checkpoint_root, work_dir
from framewise.sources.datasets import read_dataset, write_dataset
from framewise.sources.tables import read_table

FRAME_KEY = det.FRAME_KEY


def checked_rows(spark: SparkSession, base_dir: str, model: str = det.DEFAULT_MODEL,
                 version: int = det.DEFAULT_VERSION, raw: DataFrame | None = None) -> DataFrame:
    """The model's raw rows with class names and a validation ``problem`` column."""
    rows = raw if raw is not None else read_table(spark, base_dir, "raw_detections")
    dictionary = label_dictionary(read_table(spark, base_dir, "categories"))
    return det.check_rows(det.model_rows(rows, model, version), dictionary)


def kept_per_frame(spark: SparkSession, base_dir: str, model: str = det.DEFAULT_MODEL,
                   version: int = det.DEFAULT_VERSION, threshold: float = det.SCORE_THRESHOLD,
                   iou: float = det.IOU_THRESHOLD, cap: int = det.MAX_DETECTIONS,
                   raw: DataFrame | None = None) -> DataFrame:
    """Per frame with candidates: ranked kept detections in model-input space."""
    return det.suppress_frames(checked_rows(spark, base_dir, model, version, raw), threshold, iou, cap)


def suppress_overlaps(spark: SparkSession, base_dir: str, model: str = det.DEFAULT_MODEL,
                      version: int = det.DEFAULT_VERSION, threshold: float = det.SCORE_THRESHOLD,
                      iou: float = det.IOU_THRESHOLD, cap: int = det.MAX_DETECTIONS) -> DataFrame:
    """Kept detections per frame after thresholding and per-class NMS, ranked by score."""
    kept = kept_per_frame(spark, base_dir, model, version, threshold, iou, cap)
    return det.explode_kept(kept).select(
        *FRAME_KEY, "rank", "label_id", "score", "xmin", "ymin", "xmax", "ymax"
    )


def name_predicted_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept detections with their class names from the label dictionary."""
    kept = kept_per_frame(spark, base_dir)
    return det.explode_kept(kept).select(*FRAME_KEY, "rank", "label_id", "label")


def rescaled_per_frame(spark: SparkSession, base_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Kept detections per frame mapped to frame pixels (frames absent from ``frames`` drop)."""
    sizes = det.frame_sizes(read_table(spark, base_dir, "frames"))
    return det.rescale_frames(kept_per_frame(spark, base_dir, raw=raw), sizes)


def rescale_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept detections in frame pixels, unrounded and clipped to the frame."""
    return det.explode_kept(rescaled_per_frame(spark, base_dir)).select(
        *FRAME_KEY, "rank", "label_id", "score", "xmin", "ymin", "xmax", "ymax"
    )


def round_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescaled detections as reported: score to 2 places, corners to whole pixels."""
    rescaled = rescaled_per_frame(spark, base_dir)
    rounded = rescaled.select(
        *FRAME_KEY,
        F.expr(
            "transform(kept, d -> named_struct('rank', d.rank, 'label_id', d.label_id, "
            "'score', bround(double(d.score), 2), 'box', array(int(bround(d.xmin, 0)), "
            "int(bround(d.ymin, 0)), int(bround(d.xmax, 0)), int(bround(d.ymax, 0)))))"
        ).alias("kept"),
    )
    return det.explode_kept(rounded).select(*FRAME_KEY, "rank", "label_id", "score", "box")


def predictions(spark: SparkSession, base_dir: str, raw: DataFrame | None = None,
                frames: DataFrame | None = None) -> DataFrame:
    """One row per decoded frame: ``preds`` in rank order, empty when nothing was kept."""
    frames = frames if frames is not None else read_table(spark, base_dir, "frames")
    return det.frame_predictions(kept_per_frame(spark, base_dir, raw=raw), det.frame_sizes(frames))


def pack_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parallel ``boxes``, ``scores`` and ``label_ids`` arrays per decoded frame."""
    return det.pack_predictions(predictions(spark, base_dir))


def unpack_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed arrays turned back into one row per detection."""
    return det.unpack_predictions(pack_detections(spark, base_dir))


def box_array_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row's corner array as a named box, and the array read back from it."""
    raw = read_table(spark, base_dir, "raw_detections")
    return raw.select(
        *FRAME_KEY, "label_id", "score", box_from_array(F.col("box")).alias("box2d")
    ).withColumn("box_back", box_to_array(F.col("box2d")))


def postprocess_raw_detections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the per-frame predictions table and quarantine invalid raw rows.

    One scan and one shuffle of the raw table: per frame, the distinct
    candidates and the distinct invalid rows are gathered together, the result
    is checkpointed (in ``spark.checkpoint.dir``; far smaller than the raw table,
    as low scores and repeats are gone) and both outputs are written from it:
    ``<out_dir>/predictions`` (one row per decoded frame) and
    ``<out_dir>/quarantine`` (invalid rows with the reason), both overwriting.
    Returns the predictions table read back.
    """
    out_dir = out_dir or work_dir(spark, "postprocess_raw_detections")
    checkpoint_root(spark)
    checked = checked_rows(spark, base_dir)
    is_cand = F.col("problem").isNull() & (F.col("score") > F.lit(det.SCORE_THRESHOLD))
    bad = F.struct("model_name", "model_version", "label_id", "score", "box", F.col("problem").alias("reason"))
    grouped = (
        checked.where(is_cand | F.col("problem").isNotNull())
        .groupBy(*FRAME_KEY)
        .agg(
            F.collect_set(F.when(is_cand, det.candidate_struct())).alias("_cands"),
            F.collect_set(F.when(F.col("problem").isNotNull(), bad)).alias("_bad"),
        )
        .checkpoint()
    )
    write_dataset(grouped.select(*FRAME_KEY, F.explode("_bad").alias("b")).select(*FRAME_KEY, "b.*"),
                  f"{out_dir}/quarantine")
    kept = grouped.select(
        *FRAME_KEY,
        F.expr(det.rank_sql(det.nms_sql("sort_array(_cands)", det.IOU_THRESHOLD), det.MAX_DETECTIONS)).alias("kept"),
    )
    sizes = det.frame_sizes(read_table(spark, base_dir, "frames"))
    write_dataset(det.frame_predictions(kept, sizes), f"{out_dir}/predictions")
    return read_dataset(spark, f"{out_dir}/predictions")


def frames_with_label(spark: SparkSession, base_dir: str, label_id: int = 0) -> DataFrame:
    """Decoded frames where class ``label_id`` was kept, with how many such detections."""
    hits = F.size(F.filter("preds", lambda p: p["label_id"] == F.lit(label_id)))
    return (
        predictions(spark, base_dir)
        .select(*FRAME_KEY, hits.cast("int").alias("hits"))
        .where(F.col("hits") > 0)
    )


def preview_scored_frames(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` decoded frames in key order with their predictions.

    The cap applies before scoring: only the chosen frames' raw rows are grouped.
    """
    frames = read_table(spark, base_dir, "frames").select(*FRAME_KEY, "width", "height")
    first = det.frame_sizes(frames).orderBy(*FRAME_KEY).limit(n)
    chosen = first.select(*FRAME_KEY)
    raw = read_table(spark, base_dir, "raw_detections").join(chosen, FRAME_KEY, "left_semi")
    kept = kept_per_frame(spark, base_dir, raw=raw)
    return det.frame_predictions(kept, first).orderBy(*FRAME_KEY)


def kept_score_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Per class: how many kept detections fall in each score band of width ``1 / bins``.

    A monitoring view of the detector: a shift of mass between bands flags a
    drifting model or a changed threshold.
    """
    kept = det.explode_kept(kept_per_frame(spark, base_dir))
    band = F.least(F.floor(F.col("score").cast("double") * bins), F.lit(bins - 1)).cast("int")
    return kept.groupBy("label_id", "label", band.alias("band")).agg(F.count(F.lit(1)).alias("detections")).select(
        "label_id", "label", (F.col("band") / F.lit(float(bins))).alias("score_from"),
        ((F.col("band") + 1) / F.lit(float(bins))).alias("score_to"), "detections",
    )


def detection_funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: how raw rows reduce to kept detections, stage by stage."""
    per_frame = det.funnel_per_frame(checked_rows(spark, base_dir))
    totals = per_frame.groupBy("video_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw", "repeats", "invalid", "low_score", "candidates", "kept")]
    )
    return totals.select(
        "video_id", "raw", "repeats", "invalid", "low_score",
        (F.col("candidates") - F.col("kept")).alias("suppressed"), "kept",
    )


def all_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows of every version of the detector: the current one's and those of the older ones."""
    rows = read_table(spark, base_dir, "raw_detections").unionByName(read_table(spark, base_dir, "rescored_detections"))
    return rows.where(F.col("model_name") == det.DEFAULT_MODEL)


def _kept_by_version(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """Each scored frame and version, with its kept detections (null when there are none) and first arrival."""
    key = [*FRAME_KEY, "model_version"]
    checked = det.check_rows(rows, label_dictionary(read_table(spark, base_dir, "categories")))
    scored = rows.groupBy(*key).agg(F.min("scored_at").alias("first_scored"))
    return scored.join(det.suppress_frames(checked, key=key), key, "left")


def compare_detector_versions(spark: SparkSession, base_dir: str, old: int = 2, new: int = 3) -> DataFrame:
    """Per class: detections that two versions share, and those that only one has, on frames that both scored."""
    rows = all_versions(spark, base_dir).where(F.col("model_version").isin(old, new))

    def boxes(version: int):
        kept = F.first(F.when(F.col("model_version") == version, F.col("kept")), ignorenulls=True)
        return F.transform(kept, lambda d: d.withField("id", d["rank"]))

    frames = _kept_by_version(spark, base_dir, rows).groupBy(*FRAME_KEY).agg(
        F.count("model_version").alias("versions"), boxes(old).alias("was"), boxes(new).alias("now"))
    none = "filter(coalesce(was, now), d -> false)"
    pairs = frames.where((F.col("versions") == len({old, new})) & F.coalesce("was", "now").isNotNull()).select(
        F.expr(f"coalesce(was, {none})").alias("was"), F.expr(f"coalesce(now, {none})").alias("now"))
    one = "'label_id', d.label_id, 'label', {0}, 'was', {1}, 'now', {2}, 'iou', {3}, 'gain', {4}"
    null = "CAST(NULL AS DOUBLE)"
    counted = pairs.select(F.explode(F.expr(f"""concat(
        transform(was, d -> named_struct({one.format('d.label', 1, 0, null, null)})),
        transform(now, d -> named_struct({one.format('d.label', 0, 1, null, null)})),
        transform({det.match_sql('now', 'was')}, d -> named_struct({one.format('CAST(NULL AS STRING)', 0, 0, 'd.iou', 'd.gain')})))
        """)).alias("c")).select("c.*")
    both = F.count("iou")
    return counted.groupBy("label_id").agg(
        F.max("label").alias("label"), both.alias("both"), (F.sum("was") - both).alias("only_old"),
        (F.sum("now") - both).alias("only_new"), F.avg("iou").alias("mean_iou"), F.avg("gain").alias("score_change"))


def detector_drift_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, week and version: kept detections per scored frame and the mix of classes.

    A frame counts in the week (from Monday, UTC) in which the version's first row for it arrived.
    """
    day = F.floor(F.unix_micros("first_scored") / F.lit(86_400_000_000)).cast("int")
    monday = F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    key = ["video_id", "week_start", "model_version"]
    found = _kept_by_version(spark, base_dir, all_versions(spark, base_dir)).select(
        "video_id", monday.alias("week_start"), "model_version",
        F.posexplode_outer(F.transform("kept", lambda d: d["label_id"])).alias("pos", "label_id"))
    # The first detection of a frame, or the row of a frame without any, stands for the frame.
    per_class = found.groupBy(*key, "label_id").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("frames"), F.count("pos").alias("kept"))
    weeks = per_class.groupBy(*key).agg(
        F.sum("frames").alias("frames"), F.sum("kept").alias("kept"),
        F.sort_array(F.collect_list(F.when(F.col("label_id").isNotNull(), F.struct("label_id", "kept")))).alias("mix"))
    return weeks.select(
        *key, "frames", "kept", (F.col("kept") / F.col("frames")).alias("kept_per_frame"),
        F.transform("mix", lambda m: F.struct(m["label_id"].alias("label_id"), (m["kept"] / F.col("kept")).alias("share")))
        .alias("class_mix"))
