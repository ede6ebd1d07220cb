import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framewise.functions.boxes import box_from_array, box_to_array
from framewise.operators import detections as det
from framewise.plans import detections as plans

T0 = dt.datetime(2026, 3, 1)
small = st.integers(min_value=0, max_value=30).map(float)
cand = st.tuples(st.integers(0, 2), st.integers(26, 99).map(lambda s: s / 100), small, small,
                 st.integers(1, 12).map(float), st.integers(1, 12).map(float))


def _dictionary(spark):
    return spark.createDataFrame([(i, f"c{i}") for i in range(3)], "id int, label string")


def _raw(spark, cands):
    rows = [(1, 1, "frame_detector", 3, lbl, s, [x, y, x + w, y + h], T0) for lbl, s, x, y, w, h in cands]
    return spark.createDataFrame(
        rows, "video_id long, frame_id long, model_name string, model_version int, label_id int, score float, "
              "box array<float>, scored_at timestamp")


@settings(max_examples=15, deadline=None)
@given(st.lists(cand, min_size=1, max_size=12))
def test_suppression_is_idempotent(spark, cands):
    once = det.explode_kept(det.suppress_frames(det.check_rows(_raw(spark, cands), _dictionary(spark))))
    kept = [(r.label_id, r.score, r.xmin, r.ymin, r.xmax - r.xmin, r.ymax - r.ymin) for r in once.collect()]
    twice = det.explode_kept(det.suppress_frames(det.check_rows(_raw(spark, kept), _dictionary(spark))))
    key = ["rank", "label_id", "score", "xmin", "ymin", "xmax", "ymax"]
    assert sorted(tuple(r) for r in once.select(key).collect()) == sorted(tuple(r) for r in twice.select(key).collect())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, width=32)), min_size=0, max_size=6))
def test_box_array_round_trip(spark, values):
    df = spark.createDataFrame([(values,)], "box array<float>")
    row = df.select(box_from_array(F.col("box")).alias("b")).select("b", box_to_array(F.col("b")).alias("back")).first()
    if len(values) == 4:
        assert row.back == values
    else:
        assert row.b is None and row.back is None


def test_result_does_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_detections.parquet")
    base = plans.suppress_overlaps(spark, sf001)
    for n in (1, 7, 23):
        shuffled = raw.repartition(n)
        kept = det.explode_kept(plans.kept_per_frame(spark, sf001, raw=shuffled)).select(base.columns)
        assert kept.exceptAll(base).count() == 0 and base.exceptAll(kept).count() == 0


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(st.integers(0, 3), st.sets(st.integers(0, 5000), max_size=60), max_size=4),
       st.integers(1, 40), st.sampled_from([1, 7, 64]))
def test_lowest_per_group_matches_sorting(spark, groups, k, bucket):
    from framewise.functions.numbering import lowest_per_group

    rows = [(g, i) for g, ids in groups.items() for i in ids]
    df = spark.createDataFrame(rows, "g int, i long")
    got = sorted(tuple(r) for r in lowest_per_group(df, "g", "i", k, bucket_size=bucket).collect())
    want = sorted((g, i) for g, ids in groups.items() for i in sorted(ids)[:k])
    assert got == want


def test_numbering_over_several_ranges(spark):
    from framewise.functions.numbering import number_rows

    ids = list(range(0, 3000, 3))
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id long")
    got = number_rows(df, "id", out="n", start=5, rows_per_range=97).orderBy("id").collect()
    assert [r.n for r in got] == list(range(5, 5 + len(ids)))


@settings(max_examples=25, deadline=None)
@given(st.sampled_from([24.0, 25.0, 30.0, 29.97, 23.976, 50.0, 59.94]),
       st.sampled_from([0.5, 1.0, 2.0, 5.0, 12.5, 30.0, 60.0]))
def test_rate_rule_is_exact(spark, native, fps):
    from fractions import Fraction

    from framewise.operators.frames import at_rate

    frames = spark.range(0, 400).select(F.lit(1).cast("long").alias("video_id"), F.col("id").alias("frame_id"))
    videos = spark.createDataFrame([(1, native)], "video_id long, native_fps double")
    got = sorted(r.frame_id for r in at_rate(frames, videos, fps).collect())
    ratio = Fraction(str(fps)) / Fraction(str(native))
    want = [i for i in range(400) if i == 0 or (i * ratio).__floor__() > ((i - 1) * ratio).__floor__()]
    assert got == want


def test_rate_and_shape_examples(spark):
    from framewise.functions.shapes import model_shape
    from framewise.operators.frames import at_rate

    frames = spark.range(0, 30).select(F.lit(1).cast("long").alias("video_id"), F.col("id").alias("frame_id"))
    videos = spark.createDataFrame([(1, 24.0)], "video_id long, native_fps double")
    kept = sorted(r.frame_id for r in at_rate(frames, videos, 5.0).collect())
    assert kept == [0, 5, 10, 15, 20, 24, 29]
    sizes = spark.createDataFrame([(1280, 720), (640, 480), (427, 640)], "width int, height int")
    shapes = [tuple(r.s) for r in sizes.select(model_shape().alias("s")).collect()]
    assert shapes == [(384, 640, 0.5), (480, 640, 1.0), (640, 448, 1.0)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from([0.3, 0.5, 0.7, 0.9]),
                          st.integers(0, 6).map(float), st.integers(0, 6).map(float),
                          st.integers(1, 6).map(float), st.integers(1, 6).map(float)),
                min_size=1, max_size=15),
       st.integers(1, 6))
def test_suppression_matches_brute_force(spark, cands, cap):
    import pandas as pd

    from tests import oracles

    raw = _raw(spark, cands)
    got = det.explode_kept(det.suppress_frames(det.check_rows(raw, _dictionary(spark)), cap=cap))
    got_rows = sorted((r.rank, r.label_id, round(r.score, 6), r.xmin, r.ymin, r.xmax, r.ymax) for r in got.collect())
    pdf = pd.DataFrame(raw.collect(), columns=raw.columns)
    want = oracles.suppress(pdf, 3, cap=cap)
    want_rows = sorted((int(r.rank), int(r.label_id), round(float(r.score), 6), float(r.xmin), float(r.ymin),
                        float(r.xmax), float(r.ymax)) for r in want.itertuples())
    assert got_rows == want_rows
