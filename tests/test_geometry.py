import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framewise.functions.boxes import union_area_sql
from framewise.plans import video
from tests import oracles


def _union_area_grid(boxes, scale=4):
    """Brute force on a fine grid; corners are multiples of 1/scale so it is exact."""
    if not boxes:
        return 0.0
    hi = int(max(max(b[2], b[3]) for b in boxes) * scale) + 1
    grid = np.zeros((hi, hi), dtype=bool)
    for x0, y0, x1, y1 in boxes:
        grid[int(y0 * scale):int(y1 * scale), int(x0 * scale):int(x1 * scale)] = True
    return grid.sum() / scale / scale


coord = st.integers(min_value=0, max_value=40).map(lambda v: v / 4)
box = st.tuples(coord, coord, coord, coord).map(lambda t: (min(t[0], t[2]), min(t[1], t[3]), max(t[0], t[2]), max(t[1], t[3])))


@settings(max_examples=30, deadline=None)
@given(st.lists(box, max_size=7))
def test_union_area_matches_grid(spark, boxes):
    df = spark.createDataFrame(
        [([{"xmin": b[0], "ymin": b[1], "xmax": b[2], "ymax": b[3]} for b in boxes],)],
        "bs array<struct<xmin:double,ymin:double,xmax:double,ymax:double>>",
    )
    got = df.select(F.expr(union_area_sql("bs")).alias("a")).first().a
    assert abs(got - _union_area_grid(boxes)) < 1e-9


def test_person_area_share_in_range_and_zero_without_people(spark, sf001):
    rows = video.person_area_per_frame(spark, sf001).toPandas()
    assert ((rows.share >= 0) & (rows.share <= 1)).all()
    flags = video.person_flags(spark, sf001).toPandas()
    merged = rows.merge(flags, on=["video_id", "frame_id"])
    assert len(merged) == len(rows) == len(flags)
    # Frames with no kept box of class 0 cover nothing.
    kept = video.sampled_with_kept(spark, sf001).toPandas()
    no_class0 = kept[kept.kept.map(lambda k: k is None or all(d["label_id"] != 0 for d in k))]
    assert (rows.set_index(["video_id", "frame_id"]).loc[list(zip(no_class0.video_id, no_class0.frame_id)), "area"] == 0).all()


def _softmax_fit(x, y, classes, c=1.0, iters=60):
    """Newton's method on 0.5|W|^2 + C * sum of log-losses (intercepts unpenalised)."""
    n, d = x.shape
    k = len(classes)
    xb = np.hstack([x, np.ones((n, 1))])
    onehot = (y[:, None] == np.array(classes)[None, :]).astype(float)
    w = np.zeros((d + 1) * k)
    reg = np.kron(np.eye(k), np.diag([1.0] * d + [0.0]))
    for _ in range(iters):
        z = xb @ w.reshape(k, d + 1).T
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        grad = reg @ w + c * ((p - onehot).T @ xb).ravel()
        h = reg.copy()
        for i in range(n):
            s = np.diag(p[i]) - np.outer(p[i], p[i])
            h += c * np.kron(s, np.outer(xb[i], xb[i]))
        w -= np.linalg.solve(h + 1e-12 * np.eye(len(w)), grad)
    return w.reshape(k, d + 1)


def test_softmax_probabilities_reach_the_optimum(spark, sf0001):
    from framewise.plans import models

    fr = oracles.load(sf0001, "feature_rows")
    ok = fr.features.map(lambda f: isinstance(f, (list, np.ndarray)) and len(f) == 4 and not any(v is None or np.isnan(v) for v in f))
    train = fr[ok & (fr.split == "train")]
    x = np.vstack(train.features.map(lambda f: np.asarray(f, float)))
    classes = sorted(train.klass.unique())
    w = _softmax_fit(x, train.klass.to_numpy(), classes)
    got = models.fit_logistic(spark, sf0001).toPandas().set_index("row_id")
    ev = fr[ok & (fr.split == "eval")].set_index("row_id")
    xe = np.hstack([np.vstack(ev.features.map(lambda f: np.asarray(f, float))), np.ones((len(ev), 1))])
    z = xe @ w.T
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    mine = np.vstack(got.loc[ev.index, "probabilities"].map(np.asarray))
    assert np.abs(mine - p).max() < 1e-4


def test_sql_route_of_the_flagship_matches(spark, sf001):
    a = video.count_person_frames(spark, sf001)
    b = video.count_person_frames_sql(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
