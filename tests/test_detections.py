import pandas as pd
from pyspark.sql import functions as F

from framewise.operators import detections as det
from framewise.plans import detections as plans
from tests import oracles


def _frame(spark, rows):
    schema = "video_id bigint, frame_id bigint, model_name string, model_version int, label_id int, score float, box array<float>, scored_at timestamp"
    return spark.createDataFrame(rows, schema)


def _checked(spark, rows, n_labels=5):
    dictionary = spark.createDataFrame([(i, f"c{i}") for i in range(n_labels)], "id int, label string")
    return det.check_rows(det.model_rows(_frame(spark, rows)), dictionary)


def test_sequential_suppression_keeps_a_and_c(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, 1, "frame_detector", 3, 2, 0.9, [0.0, 0.0, 10.0, 10.0], t),
        (1, 1, "frame_detector", 3, 2, 0.8, [3.0, 0.0, 13.0, 10.0], t),
        (1, 1, "frame_detector", 3, 2, 0.7, [6.0, 0.0, 16.0, 10.0], t),
    ]
    kept = det.explode_kept(det.suppress_frames(_checked(spark, rows))).orderBy("rank").collect()
    assert [(r.xmin, r.xmax) for r in kept] == [(0.0, 10.0), (6.0, 16.0)]


def test_classes_do_not_suppress_each_other_and_repeats_count_once(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [
        (1, 1, "frame_detector", 3, 1, 0.9, [0.0, 0.0, 10.0, 10.0], t1),
        (1, 1, "frame_detector", 3, 1, 0.9, [0.0, 0.0, 10.0, 10.0], t2),  # repeated delivery
        (1, 1, "frame_detector", 3, 2, 0.8, [0.0, 0.0, 10.0, 10.0], t1),
        (1, 1, "frame_detector", 3, 2, 0.2, [20.0, 0.0, 30.0, 10.0], t1),  # low score
        (1, 1, "frame_detector", 3, 9, 0.8, [40.0, 0.0, 50.0, 10.0], t1),  # unknown class
        (1, 1, "frame_detector", 3, 1, None, [0.0, 0.0, 1.0, 1.0], t1),  # null score
        (1, 1, "frame_detector", 3, 1, 0.7, [5.0, 0.0, 1.0, 1.0], t1),  # swapped corners
        (1, 1, "frame_detector", 3, 1, 0.7, [1.0, 2.0, 3.0], t1),  # three values
        (1, 1, "frame_detector", 3, 1, 0.7, None, t1),
        (1, 1, "other_model", 3, 1, 0.99, [0.0, 0.0, 10.0, 10.0], t1),
    ]
    checked = _checked(spark, rows)
    kept = det.explode_kept(det.suppress_frames(checked)).orderBy("rank").collect()
    assert [(r.rank, r.label_id) for r in kept] == [(0, 1), (1, 2)]
    funnel = det.funnel_per_frame(checked).collect()[0]
    assert (funnel.raw, funnel.repeats, funnel.invalid, funnel.low_score, funnel.candidates, funnel.kept) == (
        9, 1, 5, 1, 2, 2)


def test_cap_keeps_best_scores(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [(1, 1, "frame_detector", 3, 0, 0.3 + i / 100, [i * 20.0, 0.0, i * 20.0 + 10, 10.0], t) for i in range(10)]
    kept = det.explode_kept(det.suppress_frames(_checked(spark, rows), cap=3)).collect()
    assert sorted(round(r.score, 2) for r in kept) == [0.37, 0.38, 0.39]


def test_suppress_overlaps_matches_brute_force(spark, sf001):
    got = plans.suppress_overlaps(spark, sf001).toPandas()
    want = oracles.suppress(oracles.load(sf001, "raw_detections"), len(oracles.label_names(sf001)))
    key = ["video_id", "frame_id", "rank"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(
        got[key + ["label_id"]].astype("int64"), want[key + ["label_id"]].astype("int64")
    )
    for c in ["score", "xmin", "ymin", "xmax", "ymax"]:
        assert (abs(got[c] - want[c]) < 1e-6).all(), c


def test_rescale_uses_real_frame_size(spark):
    sizes = spark.createDataFrame([(1, 1, 1280, 720), (1, 2, 640, 480)], "video_id long, frame_id long, width int, height int")
    kept = spark.sql(
        "SELECT 1L AS video_id, f AS frame_id, array(named_struct('rank', 0, 'label_id', 0, 'score', 0.9F, "
        "'xmin', 0F, 'ymin', 32F, 'xmax', 640F, 'ymax', 400F, 'label', 'person')) AS kept FROM VALUES (1L), (2L) AS t(f)"
    )
    out = {r.frame_id: r for r in det.explode_kept(det.rescale_frames(kept, sizes)).collect()}
    # 1280x720 scales by 0.5 into 640x384 (pad 12 rows): y 32 -> 40, clipped at 720.
    assert (out[1].xmin, out[1].ymin, out[1].xmax, out[1].ymax) == (0.0, 40.0, 1280.0, 720.0)
    # 640x480 is its own model shape: no scaling, clipped to the frame.
    assert (out[2].ymin, out[2].ymax) == (32.0, 400.0)


def test_pack_unpack_roundtrip(spark, sf001):
    rounded = plans.round_detections(spark, sf001)
    unpacked = plans.unpack_detections(spark, sf001)
    a = rounded.select("video_id", "frame_id", F.col("rank").alias("pos"), "box", "score", "label_id")
    assert a.exceptAll(unpacked).count() == 0 and unpacked.exceptAll(a).count() == 0
    packed = plans.pack_detections(spark, sf001)
    assert packed.where("size(boxes) <> size(scores) OR size(scores) <> size(label_ids)").count() == 0
    frames = oracles.load(sf001, "frames")[["video_id", "frame_id"]].drop_duplicates()
    assert packed.count() == len(frames)


def test_rounding_is_half_to_even(spark):
    kept = spark.sql(
        "SELECT 1L AS video_id, 1L AS frame_id, 640 AS width, 640 AS height, array(named_struct('rank', 0, "
        "'label_id', 0, 'score', 0.625F, 'xmin', 2.5F, 'ymin', 3.5F, 'xmax', 10.5F, 'ymax', 11.5F, 'label', 'person')) AS kept"
    )
    sizes = kept.select("video_id", "frame_id", "width", "height")
    preds = det.frame_predictions(kept.drop("width", "height"), sizes).collect()[0].preds
    assert preds[0].box == [2, 4, 10, 12] and preds[0].score == 0.62


def test_funnel_adds_up(spark, sf001):
    f = plans.detection_funnel_counts(spark, sf001).toPandas()
    raw = oracles.load(sf001, "raw_detections")
    raw = raw[(raw.model_name == "frame_detector") & (raw.model_version == 3)]
    assert f["raw"].sum() == len(raw)
    assert (f.raw == f.repeats + f.invalid + f.low_score + f.suppressed + f.kept).all()
    assert f["kept"].sum() == plans.suppress_overlaps(spark, sf001).count()


def test_odd_tables_run(spark, odd):
    assert plans.postprocess_raw_detections(spark, odd).count() >= 0


def test_postprocess_stores_predictions_and_quarantine(spark, sf001, scratch_dir):
    stored = plans.postprocess_raw_detections(spark, sf001, out_dir=scratch_dir)
    want = plans.predictions(spark, sf001)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    invalid = plans.checked_rows(spark, sf001).where("problem IS NOT NULL").select(
        "video_id", "frame_id", "label_id", "score", "box").distinct()
    assert quarantine.count() == invalid.count()
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "null_score", "null_box", "box_length", "null_corner", "empty_box", "unknown_label"}


def test_frames_around_a_batch(spark):
    frames = spark.createDataFrame([(v, f) for v in range(4) for f in range(10)], "video_id long, frame_id long")
    batch = spark.createDataFrame([(1, 3), (1, 5), (3, 0)], frames.schema)
    found = {tuple(r) for r in det.frames_around(frames, batch).collect()}
    assert found == {(1, 3), (1, 4), (1, 5), (3, 0)}
    assert det.frames_around(frames, batch.limit(0)).count() == 0
