import numpy as np
import pytest
from pyspark.sql import functions as F

from framewise.functions.media import image_from_frame
from framewise.models import serving as sv


def _frames(spark):
    # Made-up frames: a red square on black, and a frame with a blue bar.
    a = np.zeros((48, 64, 3), dtype=np.uint8)
    a[10:20, 30:50, 0] = 255
    b = np.zeros((48, 64, 3), dtype=np.uint8)
    b[0:48, 5:9, 2] = 255
    rows = [(1, 0, 64, 48, a.tobytes()), (1, 1, 64, 48, b.tobytes()), (1, 2, 64, 48, b"\x00")]
    df = spark.createDataFrame(rows, "video_id long, frame_id long, width int, height int, image_data binary")
    return df.select("frame_id", image_from_frame(F.col("image_data"), F.col("width"), F.col("height")).alias("image"))


def _brightness(options):
    return lambda tensors: [{"mean": float(t["shares"].max())} for t in tensors]


def test_batch_size_and_partitioning_do_not_change_results(spark):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    outs = []
    for size, parts in ((1, 1), (2, 3), (64, 2)):
        spec = sv.ModelSpec("t", f"python:{__name__}._brightness", "python", "struct<mean:double>", "hooks.pictures.colour_shares", None,
                            options={"batch_size": str(size)})
        outs.append(_frames(spark).repartition(parts).select("frame_id", sv.predict(spec, F.col("image")).alias("p"))
                    .orderBy("frame_id").collect())
    assert outs[0] == outs[1] == outs[2]
    assert outs[0][0].p.mean == 1 - 200 / 3072 and outs[0][2].p.mean is None


def test_a_model_without_a_runtime_is_an_error():
    with pytest.raises(ValueError, match="no runtime"):
        sv.model_factory(sv.ModelSpec("det", "weights.pt", "pytorch"))


def test_spec_roundtrip_and_hooks():
    spec = sv.ModelSpec("det", "registry://models/det/1", "vision", options={"device": "cpu"})
    back = sv.load_spec(sv.dump_spec(spec))
    assert back == spec
    assert callable(sv.resolve("hooks.detector.pre_processing"))


def _size_vector(options):
    return lambda image: (np.array([image["width"], image["height"]], dtype=np.float32), None)


def _scaled(options):
    return lambda outputs, metas: [{"w2": float(o[0]), "h2": float(o[1])} for o in outputs]


def test_onnx_flavor_scores_in_batches(spark):
    import os
    import sys

    import onnxruntime
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # The sample model bundled with onnxruntime multiplies a fixed [3, 2] input by [[1, 2], [3, 4], [5, 6]].
    path = os.path.join(os.path.dirname(onnxruntime.__file__), "datasets", "mul_1.onnx")
    spec = sv.ModelSpec("scale", path, "onnx", output_schema="struct<w2:double,h2:double>",
                        pre_processing=f"{__name__}._size_vector", post_processing=f"{__name__}._scaled",
                        options={"batch_size": "3"})
    rows = [(w, h, bytes(w * h * 3)) for w, h in ((2, 3), (4, 5), (6, 7))]
    df = spark.createDataFrame(rows, "width int, height int, data binary").coalesce(1)
    got = df.select("width", sv.predict(spec, F.struct("width", "height", "data")).alias("p")).orderBy("width").collect()
    assert [(r.p.w2, r.p.h2) for r in got] == [(2.0, 6.0), (12.0, 20.0), (30.0, 42.0)]
