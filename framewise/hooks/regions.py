"""Hooks of a detector for pictures whose objects are painted in flat colours."""

from __future__ import annotations

import numpy as np

from framewise.functions import pixels as px


def colour_regions(options: dict | None = None):
    """Returns ``f(image) -> (colours, boxes)``: each colour of the picture and the box around its pixels.

    Colours on less than ``min_share`` of the pixels (default 0.0002) are left out,
    and so are greys, which don't tell one kind of object from another.
    """
    min_share = float((options or {}).get("min_share", 0.0002))

    def f(image):
        picture = px.to_rgb(image["data"], image["width"], image["height"])
        if picture is None:
            return None, None
        codes = picture.astype(np.int32) @ np.array([65536, 256, 1], dtype=np.int32)
        found, counts = np.unique(codes, return_counts=True)
        colours, boxes = [], []
        for code in found[counts >= min_share * codes.size]:
            rgb = [int(code) >> 16, int(code) >> 8 & 255, int(code) & 255]
            if len(set(rgb)) == 1:
                continue
            spot = codes == code
            ys, xs = np.flatnonzero(spot.any(axis=1)), np.flatnonzero(spot.any(axis=0))
            colours.append(rgb)
            boxes.append([int(xs[0]), int(ys[0]), int(xs[-1]) + 1, int(ys[-1]) + 1])
        return np.array(colours, dtype=np.float64).reshape(-1, 3), boxes

    return f


def region_rows(options: dict | None = None):
    """Returns ``f(colours, boxes)``: the regions themselves, to fit a detector on."""
    return lambda outputs, metas: [{"colours": c.tolist(), "boxes": b} for c, b in zip(outputs, metas)]


def labelled_regions(options: dict | None = None):
    """Returns ``f(outputs, boxes)``: regions of a known class, best first, as parallel arrays.

    A class below 0 stands for no object. Regions need a probability over ``threshold`` (one half).
    """
    threshold = float((options or {}).get("threshold", 0.5))

    def f(outputs, metas):
        out = []
        for (labels, scores), boxes in zip(outputs, metas):
            order = [i for i in np.argsort(-scores, kind="stable") if labels[i] >= 0 and scores[i] > threshold]
            out.append({"boxes": [boxes[i] for i in order], "scores": [round(float(scores[i]), 2) for i in order],
                        "label_ids": [int(labels[i]) for i in order]})
        return out

    return f
