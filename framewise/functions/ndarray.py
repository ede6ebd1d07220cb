"""N-dimensional arrays as a plain struct: ``struct<dtype, shape, data>``.

``data`` holds the C-order bytes, so a mask or tensor survives Parquet unchanged
and SQL can read its dtype and shape without decoding it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import types as T

NDARRAY = T.StructType(
    [
        T.StructField("dtype", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("data", T.BinaryType()),
    ]
)


def from_numpy(a: np.ndarray) -> dict:
    a = np.ascontiguousarray(a)
    return {"dtype": a.dtype.str, "shape": [int(s) for s in a.shape], "data": a.tobytes()}


def to_numpy(value) -> np.ndarray | None:
    if value is None:
        return None
    get = value.__getitem__
    return np.frombuffer(bytes(get("data")), dtype=np.dtype(get("dtype"))).reshape(tuple(get("shape")))
