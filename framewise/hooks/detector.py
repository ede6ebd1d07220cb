"""Hooks for frame detectors.

``pre_processing`` letterboxes a frame into the model input and makes the
channels-first float tensor; ``post_processing`` maps the model's boxes back to
frame pixels, applies greedy per-class suppression and packs parallel arrays.
"""

from __future__ import annotations

import numpy as np

from framewise.functions import pixels as px
from framewise.functions.suppression import unsuppressed

LONG_SIDE, STRIDE = 640, 32


def model_shape(h: int, w: int) -> tuple[int, int]:
    m = max(h, w)
    return -(-(h * LONG_SIDE) // (m * STRIDE)) * STRIDE, -(-(w * LONG_SIDE) // (m * STRIDE)) * STRIDE


def pre_processing(options: dict | None = None):
    """Returns ``f(image) -> (tensor, meta)`` for an image dict with width, height and RGB data.

    The tensor is the letterboxed picture channels-first as uint8.
    """

    def f(image):
        if image is None or image.get("data") is None:
            return None, None
        img = px.to_rgb(image["data"], image["width"], image["height"])
        if img is None:
            return None, None
        h, w = img.shape[:2]
        mh, mw = model_shape(h, w)
        gain = min(mh / h, mw / w)
        nh, nw = max(1, round(h * gain)), max(1, round(w * gain))
        top, left = (mh - nh) // 2, (mw - nw) // 2
        ys = np.minimum(((np.arange(nh) + 0.5) * h / nh).astype(np.int64), h - 1)
        xs = np.minimum(((np.arange(nw) + 0.5) * w / nw).astype(np.int64), w - 1)
        # Same picture as ``pixels.letterbox``, built channels-first from the small frame.
        tensor = np.full((3, mh, mw), px.GREY_FILL, dtype=np.uint8)
        small = np.ascontiguousarray(np.transpose(img, (2, 0, 1)))
        tensor[:, top:top + nh, left:left + nw] = small[:, ys][:, :, xs]
        return tensor, {"gain": gain, "left": left, "top": top, "h": h, "w": w}

    return f


def post_processing(options: dict | None = None):
    """Returns ``f(outputs, metas) -> list of {boxes, scores, label_ids}`` in image pixels."""
    opts = options or {}
    threshold, iou, cap = float(opts.get("threshold", 0.25)), float(opts.get("iou", 0.45)), int(opts.get("cap", 300))

    def f(outputs, metas):
        result = []
        for (labels, scores, boxes), meta in zip(outputs, metas):
            cands = sorted(
                (c for c in zip(labels, scores, boxes) if c[1] > threshold), key=lambda c: (c[0], -c[1], c[2])
            )
            kept = [cands[i] for i in unsuppressed([c[2] for c in cands], iou, [c[0] for c in cands])]
            kept.sort(key=lambda c: (-c[1], c[0], c[2]))
            kept = kept[:cap]
            g, left, top, h, w = meta["gain"], meta["left"], meta["top"], meta["h"], meta["w"]
            out_boxes = []
            for _, _, b in kept:
                x0 = min(max((b[0] - left) / g, 0.0), w)
                y0 = min(max((b[1] - top) / g, 0.0), h)
                x1 = min(max((b[2] - left) / g, 0.0), w)
                y1 = min(max((b[3] - top) / g, 0.0), h)
                out_boxes.append([int(np.round(v)) for v in (x0, y0, x1, y1)])
            result.append({
                "boxes": out_boxes,
                "scores": [float(np.round(s, 2)) for _, s, _ in kept],
                "label_ids": [int(lbl) for lbl, _, _ in kept],
            })
        return result

    return f
