"""Gradient histograms of picture windows, which tell textures and outlines whatever their colour.

A picture is summed up once; the histogram of any window then takes a few look-ups, so windows of
all sizes are compared without resizing the picture.
"""

from __future__ import annotations

import numpy as np

# Directions that gradients are sorted into; a gradient and its opposite count as one.
DIRECTIONS = 9
# A window has CELLS by CELLS cells, and a border of one cell around it.
CELLS, GRID = 4, 6
FEATURES = GRID * GRID * DIRECTIONS + 2
# Mean gradient at which the strength features are one.
STRONG = 32.0
# Bounds the memory that the features of a large picture take.
WINDOWS_AT_ONCE = 20_000


def gradient_sums(picture: np.ndarray) -> np.ndarray:
    """Sums of gradient strength by direction over all pixels above and left of each corner: (h + 1) x (w + 1) x DIRECTIONS."""
    p = np.pad(picture.astype(np.float32), ((1, 1), (1, 1), (0, 0)), mode="edge")
    dx, dy = p[1:-1, 2:] - p[1:-1, :-2], p[2:, 1:-1] - p[:-2, 1:-1]
    strength = dx * dx + dy * dy
    channel = strength.argmax(axis=2)[..., None]
    dx, dy, strength = (np.take_along_axis(a, channel, axis=2)[..., 0] for a in (dx, dy, strength))
    place = np.arctan2(dy, dx) % np.pi * (DIRECTIONS / np.pi)
    low = np.floor(place).astype(np.int64)
    share, strength = place - low, np.sqrt(strength)
    h, w = strength.shape
    sums = np.zeros((h + 1, w + 1, DIRECTIONS), np.float32)
    y, x = np.indices((h, w))
    sums[y + 1, x + 1, low % DIRECTIONS] = strength * (1 - share)
    sums[y + 1, x + 1, (low + 1) % DIRECTIONS] += strength * share
    return sums.cumsum(axis=0, dtype=np.float64).cumsum(axis=1)


def window_features(sums: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers per box ``(xmin, ymin, xmax, ymax)``; what lies outside the picture has no gradient."""
    h, w = sums.shape[0] - 1, sums.shape[1] - 1
    steps = np.arange(-1, GRID) / CELLS
    xs = np.clip(np.rint(boxes[:, :1] + (boxes[:, 2:3] - boxes[:, :1]) * steps), 0, w).astype(np.int64)
    ys = np.clip(np.rint(boxes[:, 1:2] + (boxes[:, 3:] - boxes[:, 1:2]) * steps), 0, h).astype(np.int64)
    corners = sums[ys[:, :, None], xs[:, None, :]]
    cells = np.maximum(corners[:, 1:, 1:] - corners[:, :-1, 1:] - corners[:, 1:, :-1] + corners[:, :-1, :-1], 0)
    total = cells.sum(axis=(1, 2, 3))
    inner = cells[:, 1:-1, 1:-1].sum(axis=(1, 2, 3))
    area = np.maximum((boxes[:, 2] - boxes[:, 0]) * (boxes[:, 3] - boxes[:, 1]), 1)
    shares = np.sqrt(cells / np.maximum(total, 1e-6)[:, None, None, None]).reshape(len(boxes), GRID * GRID * DIRECTIONS)
    around = (total - inner) / (area * ((GRID / CELLS) ** 2 - 1))
    strengths = np.minimum(np.stack([inner / area, around], axis=1) / STRONG, 2)
    return np.concatenate([shares, strengths], axis=1).astype(np.float32)


def window_grid(width: int, height: int, shapes: np.ndarray, stride: float = 0.125) -> np.ndarray:
    """Windows of each of the ``shapes`` (width, height) all over a picture, ``stride`` of a side apart."""
    found = [np.zeros((0, 4))]
    for w, h in shapes:
        if w <= width and h <= height:
            x = np.linspace(0, width - w, max(1, round((width - w) / (w * stride)) + 1))
            y = np.linspace(0, height - h, max(1, round((height - h) / (h * stride)) + 1))
            left, top = (a.ravel() for a in np.meshgrid(x, y))
            found.append(np.stack([left, top, left + w, top + h], axis=1))
    return np.concatenate(found)


def search(picture: np.ndarray, shapes: np.ndarray, weights: np.ndarray, least: float = 0.5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that hold an object with a probability over ``least``: boxes, class numbers from 1, probabilities, best first.

    ``weights`` has a row per class, nothing being the first, with a number per feature and a constant.
    """
    sums = gradient_sums(picture)
    windows = window_grid(picture.shape[1], picture.shape[0], shapes)
    found = [(np.zeros((0, 4)), np.zeros(0, np.int64), np.zeros(0))]
    for at in range(0, len(windows) if len(weights) > 1 else 0, WINDOWS_AT_ONCE):
        part = windows[at:at + WINDOWS_AT_ONCE]
        fit = window_features(sums, part) @ weights[:, :-1].T + weights[:, -1]
        chance = np.exp(fit - fit.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        kind = chance[:, 1:].argmax(axis=1) + 1
        score = chance[np.arange(len(part)), kind]
        found.append((part[score > least], kind[score > least], score[score > least]))
    boxes, kinds, scores = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-scores, kind="stable")
    return boxes[order], kinds[order], scores[order]
