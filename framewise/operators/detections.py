"""Detector post-processing as table operations.

Raw detector rows (one candidate box per row) are validated, deduplicated,
thresholded and reduced per frame by greedy per-class non-maximum suppression;
kept boxes are then mapped from the model's padded input space back to frame
pixels, rounded, named and packed into one prediction list per frame.

Scale notes. Validation, the score threshold and the label lookup run map-side
(the label dictionary is a broadcast of bounded size). The only shuffle groups
candidates by ``(video_id, frame_id)``; ``collect_set`` removes repeated
deliveries during the map-side partial aggregation, so copies never cross the
network twice. Suppression is a higher-order ``aggregate`` fold over the frame's
sorted candidates: native, no Python worker, and exact (a suppressed box never
suppresses another). A hot video spreads over its many frames, so grouping by
frame does not concentrate it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.boxes import iou_sql
from framewise.functions.shapes import model_side_sql
from framewise.schemas import PREDS

# Post-processing defaults: the catalog entry whose output is processed, the score a
# candidate must exceed, the IoU above which a box is suppressed, and boxes kept per frame.
DEFAULT_MODEL = "frame_detector"
DEFAULT_VERSION = 3
SCORE_THRESHOLD = 0.25
IOU_THRESHOLD = 0.45
MAX_DETECTIONS = 300

FRAME_KEY = ["video_id", "frame_id"]


def model_rows(raw: DataFrame, model: str = DEFAULT_MODEL, version: int = DEFAULT_VERSION) -> DataFrame:
    """Rows produced by one catalog entry (filter pushed into the scan)."""
    return raw.where((F.col("model_name") == model) & (F.col("model_version") == version))


def problem_expr() -> Column:
    """Why a checked raw row is not a valid candidate, or null when it is valid.

    Needs ``label`` from the dictionary join (null for ids outside it).
    """
    return F.expr(
        """CASE
            WHEN score IS NULL THEN 'null_score'
            WHEN box IS NULL THEN 'null_box'
            WHEN size(box) <> 4 THEN 'box_length'
            WHEN exists(box, v -> v IS NULL) THEN 'null_corner'
            WHEN NOT (get(box, 0) < get(box, 2) AND get(box, 1) < get(box, 3)) THEN 'empty_box'
            WHEN label IS NULL THEN 'unknown_label'
        END"""
    )


def check_rows(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the class name and a ``problem`` column to raw detector rows.

    The dictionary (one row per class of the detector's vocabulary) comes from
    :func:`framewise.operators.labels.label_dictionary`, which broadcasts it after
    a size check; rows keep their order and no shuffle happens here.
    """
    names = dictionary.select(F.col("id").alias("_dict_id"), "label")
    joined = rows.join(names, rows["label_id"] == names["_dict_id"], "left").drop("_dict_id")
    return joined.withColumn("problem", problem_expr())


def candidate_struct() -> Column:
    """Sort-ready candidate: by class, then score falling, then corners rising."""
    return F.struct(
        F.col("label_id"),
        (-F.col("score")).alias("neg_score"),
        F.get("box", 0).alias("xmin"),
        F.get("box", 1).alias("ymin"),
        F.get("box", 2).alias("xmax"),
        F.get("box", 3).alias("ymax"),
        F.col("label"),
    )


def nms_sql(cands: str, iou: float) -> str:
    """Greedy per-class suppression over candidates sorted by class, then score.

    The fold keeps the current class's kept boxes apart from earlier classes, so
    each candidate is compared only with kept boxes of its own class.
    """
    overlap = iou_sql("k", "d")
    return f"""aggregate({cands},
        named_struct('lbl', -1, 'cur', filter({cands}, x -> false), 'done', filter({cands}, x -> false)),
        (acc, d) -> CASE
            WHEN d.label_id <> acc.lbl
                THEN named_struct('lbl', d.label_id, 'cur', array(d), 'done', concat(acc.done, acc.cur))
            WHEN exists(acc.cur, k -> {overlap} > {float(iou)}D) THEN acc
            ELSE named_struct('lbl', acc.lbl, 'cur', concat(acc.cur, array(d)), 'done', acc.done)
        END,
        acc -> concat(acc.done, acc.cur))"""


def rank_sql(kept: str, cap: int) -> str:
    """Order kept boxes by score falling (ties: class, corners), cap and number them."""
    return f"""transform(
        slice(array_sort(transform({kept}, d -> named_struct(
            'neg_score', d.neg_score, 'label_id', d.label_id, 'xmin', d.xmin, 'ymin', d.ymin,
            'xmax', d.xmax, 'ymax', d.ymax, 'label', d.label))), 1, {int(cap)}),
        (d, i) -> named_struct('rank', i, 'label_id', d.label_id, 'score', -d.neg_score,
            'xmin', d.xmin, 'ymin', d.ymin, 'xmax', d.xmax, 'ymax', d.ymax, 'label', d.label))"""


def suppress_frames(
    checked: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    iou: float = IOU_THRESHOLD,
    cap: int = MAX_DETECTIONS,
    key: list[str] = FRAME_KEY,
) -> DataFrame:
    """One row per frame holding candidates: ``kept`` is its ranked detections.

    With more columns in ``key``, such as the model version, one row per frame and their values.

    ``checked`` comes from :func:`check_rows`. Returns ``video_id, frame_id,
    candidates`` (distinct candidates above the threshold) and ``kept``
    (``array<struct<rank, label_id, score, xmin, ymin, xmax, ymax, label>>``).
    """
    cands = checked.where(F.col("problem").isNull() & (F.col("score") > F.lit(threshold)))
    grouped = cands.groupBy(*key).agg(F.sort_array(F.collect_set(candidate_struct())).alias("_cands"))
    return grouped.select(
        *key,
        F.size("_cands").alias("candidates"),
        F.expr(rank_sql(nms_sql("_cands", iou), cap)).alias("kept"),
    )


def match_sql(found: str, known: str, iou: float = 0.5) -> str:
    """Pair boxes of two lists: each of ``found``, in order, takes the free ``known`` box it overlaps most.

    Boxes pair within a ``label_id`` at an overlap of at least ``iou``; ties go to the
    lower ``id``. Both lists hold structs with ``label_id``, ``id``, ``score`` and corners.
    Gives ``array<struct<label_id, iou, gain>>``, ``gain`` being the difference of the scores.
    """
    free = "filter(acc.free, k -> k.label_id = d.label_id AND k.xmin < k.xmax AND k.ymin < k.ymax)"
    best = (f"array_max(transform({free}, k -> "
            f"named_struct('iou', {iou_sql('k', 'd')}, 'neg', -k.id, 'gain', double(d.score) - double(k.score))))")
    return f"""aggregate({found},
        named_struct('free', {known}, 'pairs', CAST(array() AS ARRAY<STRUCT<label_id: INT, iou: DOUBLE, gain: DOUBLE>>)),
        (acc, d) -> get(transform(array({best}), b -> CASE WHEN b.iou >= {float(iou)}D
            THEN named_struct('free', filter(acc.free, k -> k.label_id <> d.label_id OR k.id <> -b.neg),
                'pairs', concat(acc.pairs, array(named_struct('label_id', d.label_id, 'iou', b.iou, 'gain', b.gain))))
            ELSE acc END), 0),
        acc -> acc.pairs)"""


def explode_kept(frames_kept: DataFrame, array_col: str = "kept") -> DataFrame:
    """One row per element of a per-frame detection array, fields flattened."""
    return frames_kept.select(*FRAME_KEY, F.explode(array_col).alias("_d")).select(*FRAME_KEY, "_d.*")


def frame_sizes(frames: DataFrame) -> DataFrame:
    """``(video_id, frame_id, width, height)`` once per frame (pixel bytes pruned)."""
    return frames.select(*FRAME_KEY, "width", "height").dropDuplicates(FRAME_KEY)


def frames_around(frames: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of ``frames`` within the stretch of each video that ``touched`` covers.

    The range of videos is a literal, so the scan skips row groups; ``touched`` is read twice.
    """
    low, high = touched.agg(F.min("video_id"), F.max("video_id")).first()
    stretch = touched.groupBy(F.col("video_id").alias("_video")).agg(F.min("frame_id").alias("_first"), F.max("frame_id").alias("_last"))
    within = (F.col("video_id") == F.col("_video")) & F.col("frame_id").between(F.col("_first"), F.col("_last"))
    return frames.where(F.col("video_id").between(low, high)).join(stretch, within, "left_semi")


def with_input_geometry(df: DataFrame, width: str = "width", height: str = "height") -> DataFrame:
    """Add the letterbox geometry of each frame: ``_gain``, ``_pad_x`` and ``_pad_y``.

    The model input is the frame scaled so its long side is 640, both sides
    rounded up to multiples of 32, with the image centred and padded equally.
    """
    mh = F.expr(model_side_sql(height, width, height)).cast("double")
    mw = F.expr(model_side_sql(width, width, height)).cast("double")
    w = F.col(width).cast("double")
    h = F.col(height).cast("double")
    gain = F.least(mh / h, mw / w)
    return (
        df.withColumn("_gain", gain)
        .withColumn("_pad_x", (mw - w * F.col("_gain")) / 2)
        .withColumn("_pad_y", (mh - h * F.col("_gain")) / 2)
    )


def rescale_sql(kept: str, width: str = "width", height: str = "height") -> str:
    """Map corners from the padded model input back to frame pixels, clipped to the frame.

    Reads the ``_gain``, ``_pad_x`` and ``_pad_y`` columns of :func:`with_input_geometry`.
    """

    def axis(v: str, pad: str, limit: str) -> str:
        return f"least(greatest((double(d.{v}) - {pad}) / _gain, 0D), double({limit}))"

    return f"""transform({kept}, d -> named_struct('rank', d.rank, 'label_id', d.label_id, 'score', d.score,
        'xmin', {axis('xmin', '_pad_x', width)}, 'ymin', {axis('ymin', '_pad_y', height)},
        'xmax', {axis('xmax', '_pad_x', width)}, 'ymax', {axis('ymax', '_pad_y', height)},
        'label', d.label))"""


def rescale_frames(frames_kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join frame sizes (inner: detections of unknown frames drop) and rescale ``kept``.

    Both sides are already hash-partitioned by frame key, so the join adds no
    exchange of its own.
    """
    joined = with_input_geometry(frames_kept.join(sizes, FRAME_KEY, "inner"))
    return joined.withColumn("kept", F.expr(rescale_sql("kept"))).drop("_gain", "_pad_x", "_pad_y")


def round_sql(kept: str) -> str:
    """Scores to 2 decimals and corners to whole pixels, both half to even."""
    return f"""transform({kept}, d -> named_struct(
        'box', array(int(bround(d.xmin, 0)), int(bround(d.ymin, 0)), int(bround(d.xmax, 0)), int(bround(d.ymax, 0))),
        'label_id', d.label_id, 'label', d.label, 'score', bround(double(d.score), 2)))"""


def frame_predictions(frames_kept: DataFrame, sizes: DataFrame, how: str = "right") -> DataFrame:
    """One row per frame of ``sizes``: ``preds`` in rank order, empty when nothing was kept.

    With ``how="inner"`` only frames present on both sides are returned.
    """
    scaled = with_input_geometry(frames_kept.join(sizes, FRAME_KEY, how))
    preds = F.expr(f"CASE WHEN kept IS NULL THEN NULL ELSE {round_sql(rescale_sql('kept'))} END")
    return scaled.select(
        *FRAME_KEY,
        F.coalesce(preds.cast(PREDS), F.array().cast(PREDS)).alias("preds"),
    )


def pack_predictions(preds: DataFrame) -> DataFrame:
    """Parallel arrays per frame: position i of each array is the same detection."""
    return preds.select(
        *FRAME_KEY,
        F.transform("preds", lambda p: p["box"]).alias("boxes"),
        F.transform("preds", lambda p: p["score"]).alias("scores"),
        F.transform("preds", lambda p: p["label_id"]).alias("label_ids"),
    )


def unpack_predictions(packed: DataFrame) -> DataFrame:
    """Inverse of :func:`pack_predictions`: one row per array position."""
    zipped = packed.select(
        *FRAME_KEY, F.posexplode(F.arrays_zip("boxes", "scores", "label_ids")).alias("pos", "_z")
    )
    return zipped.select(
        *FRAME_KEY,
        F.col("pos").cast("int").alias("pos"),
        F.col("_z.boxes").alias("box"),
        F.col("_z.scores").alias("score"),
        F.col("_z.label_ids").alias("label_id"),
    )


def funnel_per_frame(checked: DataFrame, threshold: float = SCORE_THRESHOLD, iou: float = IOU_THRESHOLD,
                     cap: int = MAX_DETECTIONS) -> DataFrame:
    """Per frame: raw rows, distinct rows by outcome, and kept detections.

    Rows equal in all columns but ``scored_at`` are repeats. One shuffle by frame serves both
    groupings; of the rows only candidates are gathered, the others are counted.
    """
    distinct = checked.repartition(*FRAME_KEY).groupBy(*FRAME_KEY, "label_id", "score", "box", "label", "problem").agg(
        F.count(F.lit(1)).alias("times")
    )
    valid, above = F.col("problem").isNull(), F.col("score") > F.lit(threshold)
    grouped = distinct.groupBy(*FRAME_KEY).agg(
        F.sum("times").alias("raw"),
        F.sum(F.col("times") - 1).alias("repeats"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & ~above).alias("low_score"),
        F.sort_array(F.collect_list(F.when(valid & above, candidate_struct()))).alias("_cands"),
    )
    return grouped.select(
        *FRAME_KEY, "raw", "repeats", "invalid", "low_score",
        F.size("_cands").alias("candidates"),
        F.expr(f"size({rank_sql(nms_sql('_cands', iou), cap)})").alias("kept"),
    )
