"""Hooks of the detector that knows objects by their textures and outlines."""

from __future__ import annotations

import json

from framewise.functions import pixels as px
from framewise.functions.suppression import unsuppressed


def rgb_picture(options: dict | None = None):
    """Returns ``f(image) -> (pixels, None)``."""
    return lambda image: (px.to_rgb(image["data"], image["width"], image["height"]), None)


def best_windows(options: dict | None = None):
    """Returns ``f(outputs, metas)``: of windows that overlap by more than ``iou`` (0.3) the likeliest, as parallel arrays."""
    options = options or {}
    iou, labels = float(options.get("iou", 0.3)), json.loads(options["labels"])

    def f(outputs, metas):
        out = []
        for boxes, kinds, scores in outputs:
            kept = unsuppressed(boxes, iou)
            out.append({"boxes": boxes[kept].tolist(), "labels": [labels[k - 1] for k in kinds[kept]], "scores": scores[kept].tolist()})
        return out

    return f
