"""Batch scoring of images with models described by a spec or a catalog row.

A spec names the model (``name``, ``model.uri``, ``model.flavor``), its output
``schema`` and dotted ``transforms.pre``/``transforms.post`` hooks. Scoring is an
iterator pandas UDF: each Python worker builds the model once, re-batches the
Arrow batches it receives to ``batch_size`` images, runs pre-processing per
image, the model per batch and post-processing per batch.
"""

from __future__ import annotations

import importlib
import json
from dataclasses import dataclass, field
from typing import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from framewise.models.catalog import check_options

DETECTIONS_DDL = "struct<boxes:array<array<int>>,scores:array<double>,label_ids:array<int>>"
DEFAULT_PRE = "hooks.detector.pre_processing"
DEFAULT_POST = "hooks.detector.post_processing"


@dataclass
class ModelSpec:
    name: str
    uri: str
    flavor: str
    output_schema: str = DETECTIONS_DDL
    pre_processing: str | None = DEFAULT_PRE
    post_processing: str | None = DEFAULT_POST
    options: dict[str, str] = field(default_factory=dict)
    parameters: list | dict | None = None  # a linear model's coefficients, then its intercept; else values by name


def load_spec(text: str) -> ModelSpec:
    """Parse a YAML spec (``version``, ``name``, ``model.uri``, ``model.flavor``, ``schema``, ``transforms``)."""
    import yaml

    doc = yaml.safe_load(text)
    model = doc.get("model") or {}
    transforms = doc.get("transforms") or {}
    return ModelSpec(
        name=doc["name"], uri=model.get("uri", ""), flavor=model.get("flavor", "python"),
        output_schema=doc.get("schema") or DETECTIONS_DDL,
        pre_processing=transforms.get("pre"), post_processing=transforms.get("post"),
        options={str(k): str(v) for k, v in (doc.get("options") or {}).items()},
        parameters=doc.get("parameters"),
    )


def dump_spec(spec: ModelSpec) -> str:
    import yaml

    return yaml.safe_dump({
        "version": "1.0", "name": spec.name, "model": {"uri": spec.uri, "flavor": spec.flavor},
        "schema": spec.output_schema,
        "transforms": {"pre": spec.pre_processing, "post": spec.post_processing},
        "options": dict(spec.options), "parameters": spec.parameters,
    }, sort_keys=False)


def spec_from_row(row) -> ModelSpec:
    """A spec from a catalog row."""
    return ModelSpec(row["name"], row["uri"], row["flavor"], row["output_schema"] or DETECTIONS_DDL,
                     row["pre_processing"], row["post_processing"], dict(row["options"] or {}),
                     None if row["coefficients"] is None else [*row["coefficients"], row["intercept"]])


def resolve(dotted: str):
    """Import ``module.attr``; names are tried as given, then inside this package."""
    module, _, attr = dotted.rpartition(".")
    for candidate in (module, f"framewise.{module}"):
        try:
            return getattr(importlib.import_module(candidate), attr)
        except (ImportError, AttributeError):
            continue
    raise ImportError(f"cannot resolve hook {dotted!r}")


def model_factory(spec: ModelSpec):
    """A factory ``f(options) -> batch callable`` for the spec's flavor, resolved on the driver."""
    if spec.flavor == "onnx":
        path = spec.uri

        def onnx_factory(options):
            import numpy as np
            import onnxruntime as ort

            session = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
            name = session.get_inputs()[0].name
            return lambda tensors: list(session.run(None, {name: np.stack(tensors)})[0])

        return onnx_factory
    if spec.flavor == "features":  # what the pre-processing hook returns is the result
        return lambda options: lambda tensors: tensors
    if spec.flavor == "logistic" and spec.parameters:
        *weights, intercept = spec.parameters

        def logistic(options):
            import numpy as np

            return lambda tensors: [1 / (1 + np.exp(-(t["shares"] @ np.array(weights) + intercept))) for t in tensors]

        return logistic
    if spec.flavor == "windows" and spec.parameters:

        def windows(options):
            """Searches pictures for objects by the textures of windows; the shapes to look through are an option."""
            import numpy as np

            from framewise.functions.gradients import FEATURES, search

            weights = np.array(spec.parameters).reshape(-1, FEATURES + 1)
            shapes, least = np.array(json.loads(options["shapes"])).reshape(-1, 2), float(options.get("threshold", 0.5))
            return lambda pictures: [search(p, shapes, weights, least) for p in pictures]

        return windows
    if spec.flavor == "gaussian" and spec.parameters:

        def gaussian(options):
            """Naive Bayes with normal features: the likeliest class of each row and its probability."""
            import numpy as np

            labels, means, variances, shares = (np.array(spec.parameters[k]) for k in ("labels", "means", "variances", "shares"))

            def classify(rows):
                fit = ((rows[:, None, :] - means) ** 2 / variances + np.log(variances)).sum(axis=2)
                weight = np.log(shares) - fit / 2
                chance = np.exp(weight - weight.max(axis=1, keepdims=True))
                best = chance.argmax(axis=1)
                return labels[best], chance.max(axis=1) / chance.sum(axis=1)

            return lambda tensors: [classify(t) for t in tensors]

        return gaussian
    if spec.flavor == "python" and spec.uri.startswith("python:"):
        return resolve(spec.uri.split(":", 1)[1])
    raise ValueError(f"no runtime for model {spec.name!r} of flavor {spec.flavor!r} at {spec.uri}")


def _identity_pre(options):
    return lambda image: (image, None)


def _identity_post(options):
    return lambda outputs, metas: outputs


_LOADED: dict = {}


def image_model(spec: ModelSpec):
    """``spec`` as a function of an image value (``struct<width, height, data, ...>``).

    Images without pixels give a result whose fields are null; results do not depend on
    ``batch_size`` or on partitioning, as each image is scored on its own inputs.
    """
    from pyspark.sql.types import _parse_datatype_string

    check_options(spec.options)
    batch_size = int(spec.options.get("batch_size", 32))
    fields = _parse_datatype_string(spec.output_schema).fieldNames()
    options = dict(spec.options)
    factories = (
        resolve(spec.pre_processing) if spec.pre_processing else _identity_pre,
        model_factory(spec),
        resolve(spec.post_processing) if spec.post_processing else _identity_post,
    )
    key = repr(spec)  # with its parameters: a refitted model is another model

    @pandas_udf(spec.output_schema)
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if key not in _LOADED:  # built once per Python worker
            _LOADED[key] = tuple(f(options) for f in factories)
        pre, model, post = _LOADED[key]
        for frame in batches:
            images = frame.to_dict("records")
            prepared = [pre(img) if img.get("data") is not None else (None, None) for img in images]
            out: list = [None] * len(images)
            live = [i for i, (t, _) in enumerate(prepared) if t is not None]
            for start in range(0, len(live), batch_size):
                idx = live[start:start + batch_size]
                results = post(model([prepared[i][0] for i in idx]), [prepared[i][1] for i in idx])
                for i, r in zip(idx, results):
                    out[i] = r
            yield pd.DataFrame({k: [None if v is None else v[k] for v in out] for k in fields})

    return score


def predict(spec: ModelSpec, image: Column) -> Column:
    """Score an image column with ``spec``, as :func:`image_model` does.

    Use the result as a top-level ``select`` item. It is wrapped as
    ``explode(array(model(image)))``: a generator the optimizer will not copy
    into a filter above it, so filtering on the prediction still runs the model
    once, while filters on other columns still move below it.
    """
    return F.explode(F.array(image_model(spec)(image)))
