"""Picture files, the models fitted on them, and the comparison of detections."""

import glob
import itertools
import os
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from framewise.models.catalog import ModelCatalog, function_name
from framewise.operators import detections as det
from framewise.operators import frames as fr
from framewise.plans import models


def _filtered(img):
    """A picture's rows as a PNG stores them, with all five filters in turn."""
    flat = img.reshape(len(img), -1).astype(int)
    rows = b""
    for y in range(len(img)):
        up = flat[y - 1] if y else np.zeros(flat.shape[1], int)
        left, corner = np.r_[0, 0, 0, flat[y][:-3]], np.r_[0, 0, 0, up[:-3]]
        p = left + up - corner
        near = [np.abs(p - v) for v in (left, up, corner)]
        paeth = np.where((near[0] <= near[1]) & (near[0] <= near[2]), left, np.where(near[1] <= near[2], up, corner))
        guess = [0 * up, left, up, (left + up) // 2, paeth][y % 5]
        rows += bytes([y % 5]) + ((flat[y] - guess) % 256).astype(np.uint8).tobytes()
    return rows


def _textured(draw, stripes: bool, size: int = 64):
    """A made-up photo: smooth colours and noise, and on it a striped square or a shaded disc of any colour."""
    y, x = np.mgrid[:size, :size]
    img = 100 + 60 * np.sin(x[..., None] / 40 + draw.uniform(0, 6, 3)) + draw.normal(0, 6, (size, size, 3))
    side = int(draw.integers(20, 30))
    left, top = draw.integers(0, size - side, 2)
    colour, dx, dy = draw.uniform(60, 255, 3), x - left, y - top
    if stripes:
        spot, light = (dx >= 0) & (dx < side) & (dy >= 0) & (dy < side), np.where(dx // 3 % 2, 1.0, 0.3)
    else:
        far = np.hypot(dx - side / 2 + 0.5, dy - side / 2 + 0.5) / (side / 2)
        spot, light = far < 1, 0.2 + 0.8 * (np.cos(far * 12) > 0)
    img[spot] = (colour * light[..., None])[spot]
    return np.clip(img, 0, 255).astype(np.uint8), ("stripes" if stripes else "disc", float(left), float(top), float(left + side), float(top + side))


def _iou(a, b):
    w, h = (max(0, min(a[i + 2], b[i + 2]) - max(a[i], b[i])) for i in (0, 1))
    return w * h / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - w * h)


def test_matching_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    kind = "array<struct<label_id:int,id:int,score:double,xmin:double,ymin:double,xmax:double,ymax:double>>"
    rows = []
    for _ in range(40):
        lists = []
        for n in rng.integers(0, 7, 2):
            low = rng.integers(0, 4, (n, 2))
            boxes = np.hstack([low, low + rng.integers(1, 6, (n, 2))]).astype(float)
            lists.append([(int(rng.integers(0, 2)), i, 0.5, *map(float, b)) for i, b in enumerate(boxes)])
        rows.append(tuple(lists))
    df = spark.createDataFrame(rows, f"found {kind}, known {kind}")
    got = df.select(F.expr(det.match_sql("found", "known")).alias("m")).collect()
    for (found, known), r in zip(rows, got, strict=True):
        free, want = list(known), []
        for d in found:
            options = [(_iou(k[3:], d[3:]), -k[1], k) for k in free if k[0] == d[0]]
            if options and max(options)[0] >= 0.5:
                want.append((d[0], max(options)[0]))
                free.remove(max(options)[2])
        assert [(m.label_id, pytest.approx(m.iou)) for m in r.m] == want


@pytest.mark.parametrize("chunk", [1, 3, 64])
def test_stretches_do_not_depend_on_chunks(spark, chunk):
    rng = np.random.default_rng(2)
    rows = [(v, int(f), bool(rng.random() < 0.6)) for v in (1, 2, 3) for f in np.flatnonzero(rng.random(60) < 0.7)]
    df = spark.createDataFrame(rows, "video_id long, frame_id long, seen boolean")
    want = set()
    for (v, seen), run in itertools.groupby(rows, key=lambda r: (r[0], r[2])):
        ids = [r[1] for r in run]
        if seen:
            want.add((v, ids[0], ids[-1] + 1, len(ids)))
    got = [tuple(r) for r in fr.stretches(df, "seen", chunk).collect()]
    assert len(got) == len(want) and set(got) == want


def test_model_names_and_uris_stay_apart(spark, scratch_dir):
    names = ["a b", "a_b", "A_b", "a_b ", "a-b"]
    assert len({function_name(n).lower() for n in names}) == len(names)
    catalog = ModelCatalog.create(spark, f"{scratch_dir}/catalog")
    uri = f"{scratch_dir}/elsewhere"
    catalog.log_model("a_b", "tabular", "double", uri, coefficients=[2.0], intercept=1.0)
    assert spark.read.parquet(uri).first().coefficients == [2.0]
    with pytest.raises(Exception, match="(?i)exists"):
        catalog.log_model("a b", "tabular", "double", uri, coefficients=[3.0], intercept=1.0)


def test_named_classifiers_predict_what_the_fitted_models_do(spark, sf0001):
    got = models.fit_register_score_classifiers(spark, sf0001).toPandas().set_index("row_id")
    near = models.score_nearest_centroid(spark, sf0001).toPandas().set_index("row_id").prediction
    soft = models.fit_logistic(spark, sf0001).toPandas().set_index("row_id").prediction
    usable = got.dropna(subset=["centroid"])
    assert set(usable.index) == set(near.index) and usable[["logistic", "forest"]].notna().all().all()
    assert (usable.centroid == near[usable.index]).all() and (usable.logistic == soft[usable.index]).all()
