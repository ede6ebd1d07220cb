"""Scoring expressions for models whose parameters fit in a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence


def _num(x: float) -> str:
    return f"({float(x)!r}D)"


def features_ok_sql(features: str, n: int) -> str:
    """True when the feature array is present, has ``n`` values and no null."""
    return f"({features} IS NOT NULL AND size({features}) = {n} AND NOT exists({features}, x -> x IS NULL))"


def linear_sql(coefficients: Sequence[float], intercept: float, features: str = "features") -> str:
    """``intercept + sum(coefficients[j] * features[j])``; null for a missing, short or holed array."""
    terms = " + ".join(f"get({features}, {j}) * {_num(c)}" for j, c in enumerate(coefficients))
    body = f"{_num(intercept)} + {terms}" if terms else _num(intercept)
    return f"(CASE WHEN {features_ok_sql(features, len(coefficients))} THEN {body} END)"


def nearest_centroid_sql(centroids: Sequence[tuple[int, Sequence[float]]], features: str = "features") -> str:
    """``struct<distance, klass>`` of the nearest centroid (squared Euclidean; ties to the smaller class)."""
    n = len(centroids[0][1]) if centroids else 0
    options = []
    for klass, centre in centroids:
        dist = " + ".join(
            f"(get({features}, {j}) - {_num(c)}) * (get({features}, {j}) - {_num(c)})" for j, c in enumerate(centre)
        )
        options.append(f"named_struct('distance', {dist}, 'klass', {int(klass)})")
    return f"(CASE WHEN {features_ok_sql(features, n)} THEN array_min(array({', '.join(options)})) END)"


def softmax_sql(classes: Sequence[int], weights: Sequence[Sequence[float]], intercepts: Sequence[float],
                features: str = "features") -> str:
    """The class of the highest linear score, which has the highest probability too (ties to the smaller class)."""
    n = len(weights[0])
    scores = [
        f"named_struct('score', {_num(b)} + {' + '.join(f'get({features}, {j}) * {_num(w)}' for j, w in enumerate(row))}, "
        f"'neg', {-int(k)})" for k, row, b in zip(classes, weights, intercepts)
    ]
    return f"(CASE WHEN {features_ok_sql(features, n)} THEN -array_max(array({', '.join(scores)})).neg END)"


def tree_sql(nodes: dict, node_id: int, features: str, num_classes: int) -> str:
    """One decision tree as nested CASE: a leaf yields its normalised class distribution.

    ``nodes`` maps node id to ``(left, right, feature_index, threshold, class_counts)``;
    continuous splits send ``features[i] <= threshold`` left.
    """
    left, right, index, threshold, counts = nodes[node_id]
    if left < 0:
        total = sum(counts) or 1.0
        return "array(" + ", ".join(_num(c / total) for c in list(counts)[:num_classes]) + ")"
    return (
        f"(CASE WHEN get({features}, {int(index)}) <= {_num(threshold)} "
        f"THEN {tree_sql(nodes, left, features, num_classes)} "
        f"ELSE {tree_sql(nodes, right, features, num_classes)} END)"
    )


def forest_sql(trees: list[dict], features: str, num_features: int, num_classes: int) -> str:
    """``struct<prediction, probabilities>`` of a forest: per-tree class distributions summed,
    normalised, and the most probable class index (ties to the smaller index)."""
    zeros = "array(" + ", ".join("0D" for _ in range(num_classes)) + ")"
    per_tree = ", ".join(tree_sql(t, 0, features, num_classes) for t in trees)
    votes = f"aggregate(array({per_tree}), {zeros}, (acc, t) -> zip_with(acc, t, (a, b) -> a + b))"
    probs = f"transform(_v, v -> v / aggregate(_v, 0D, (s, x) -> s + x))"
    best = "-array_max(transform(_v, (v, i) -> named_struct('v', v, 'neg', -i))).neg"
    body = (
        f"aggregate(array({votes}), CAST(NULL AS STRUCT<prediction: INT, probabilities: ARRAY<DOUBLE>>), "
        f"(ignored, _v) -> named_struct('prediction', {best}, 'probabilities', {probs}))"
    )
    return f"(CASE WHEN {features_ok_sql(features, num_features)} THEN {body} END)"
