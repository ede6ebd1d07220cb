"""Hooks of models that judge whole pictures by their colours."""

from __future__ import annotations

import numpy as np

from framewise.functions import pixels as px

LEVELS = 4


def colour_shares(options: dict | None = None):
    """Returns ``f(image) -> ({"shares": ...}, None)``: the share of pixels in each of ``LEVELS`` cubed colour bins."""

    def f(image):
        picture = px.to_rgb(image["data"], image["width"], image["height"])
        if picture is None:
            return None, None
        red, green, blue = np.moveaxis(picture // np.uint8(256 // LEVELS), 2, 0)
        counts = np.bincount(((red * LEVELS + green) * LEVELS + blue).ravel(), minlength=LEVELS**3)
        return {"shares": counts / counts.sum()}, None

    return f


def person_score(options: dict | None = None):
    """Returns ``f(outputs, metas)``: a person is shown if the probability is over ``threshold`` (one half)."""
    threshold = float((options or {}).get("threshold", 0.5))
    return lambda outputs, metas: [{"is_person": bool(p > threshold), "score": float(p)} for p in outputs]
