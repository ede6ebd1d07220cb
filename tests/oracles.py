"""Brute-force implementations, written independently of the library."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd


def load(base_dir: str, table: str) -> pd.DataFrame:
    return duckdb.connect().execute(f"SELECT * FROM '{base_dir}/{table}.parquet'").df()


def label_names(base_dir: str) -> list[str]:
    cats = load(base_dir, "categories").sort_values("id")
    return list(cats["name"])


def iou(a, b) -> float:
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    ua = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / ua


def suppress(raw: pd.DataFrame, n_labels: int, model="frame_detector", version=3, threshold=0.25,
             iou_t=0.45, cap=300) -> pd.DataFrame:
    """Greedy per-class NMS, one frame at a time, in plain Python."""
    rows = raw[(raw.model_name == model) & (raw.model_version == version)]
    seen = set()
    cands = {}
    for r in rows.itertuples(index=False):
        box = None if not isinstance(r.box, (list, np.ndarray)) else list(r.box)
        if pd.isna(r.score) or box is None or len(box) != 4:
            continue
        if any(pd.isna(v) for v in box):
            continue
        if not (box[0] < box[2] and box[1] < box[3]):
            continue
        if not (0 <= r.label_id < n_labels) or not (float(r.score) > threshold):
            continue
        key = (r.video_id, r.frame_id, r.label_id, float(r.score), tuple(float(v) for v in box))
        if key in seen:
            continue
        seen.add(key)
        cands.setdefault((r.video_id, r.frame_id), []).append(key)
    out = []
    for (v, f), items in cands.items():
        kept = []
        by_class = {}
        for it in items:
            by_class.setdefault(it[2], []).append(it)
        for lbl, cl in by_class.items():
            cl.sort(key=lambda t: (-t[3], t[4]))
            mine = []
            for c in cl:
                if all(iou(k[4], c[4]) <= iou_t for k in mine):
                    mine.append(c)
            kept.extend(mine)
        kept.sort(key=lambda t: (-t[3], t[2], t[4]))
        for rank, k in enumerate(kept[:cap]):
            out.append((v, f, rank, k[2], k[3], *k[4]))
    return pd.DataFrame(out, columns=["video_id", "frame_id", "rank", "label_id", "score", "xmin", "ymin", "xmax", "ymax"])


def model_side(side: int, w: int, h: int) -> int:
    m = max(w, h)
    return -(-(side * 640) // (m * 32)) * 32


def sample_keep(i: int, fps_num: int, fps_den: int, nat_num: int, nat_den: int) -> bool:
    """Exact rational form of the rate rule: floor(i*fps/native) grows at i."""
    if i == 0:
        return True
    return (i * fps_num * nat_den) // (fps_den * nat_num) > ((i - 1) * fps_num * nat_den) // (fps_den * nat_num)
