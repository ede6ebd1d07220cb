import numpy as np
from pyspark.ml.linalg import DenseMatrix, MatrixUDT
from pyspark.sql import types as T

from framewise.functions import ndarray as nd
from framewise.sources.datasets import read_dataset, write_dataset

BOX = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
IMAGE = T.StructType([T.StructField("origin", T.StringType()), T.StructField("width", T.IntegerType()),
                      T.StructField("height", T.IntegerType()), T.StructField("data", T.BinaryType())])
SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mat", MatrixUDT()),
    T.StructField("image", IMAGE),
    T.StructField("annotations", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("mask", nd.NDARRAY), T.StructField("bbox", BOX)]))),
])


def test_matrix_image_mask_and_box_survive_a_dataset(spark, scratch_dir):
    mask = np.random.default_rng(0).integers(0, 2, size=(256, 256), dtype=np.uint8)
    # Made-up row for the test: the image location names no real file.
    row = (
        1,
        DenseMatrix(2, 2, [0.0, 1.0, 2.0, 3.0]),
        {"origin": "s3://bucket/path/to/image.png", "width": None, "height": None, "data": None},
        [{"label": "cat", "mask": nd.from_numpy(mask), "bbox": {"xmin": 1.0, "ymin": 2.0, "xmax": 3.0, "ymax": 4.0}}],
    )
    write_dataset(spark.createDataFrame([row], SCHEMA), f"{scratch_dir}/rich")
    back = read_dataset(spark, f"{scratch_dir}/rich").first()
    assert back.mat.toArray().tolist() == [[0.0, 2.0], [1.0, 3.0]]
    assert back.image.origin == "s3://bucket/path/to/image.png" and back.image.data is None
    a = back.annotations[0]
    assert (nd.to_numpy(a.mask) == mask).all() and a.mask.shape == [256, 256]
    assert (a.bbox.xmin, a.bbox.ymin, a.bbox.xmax, a.bbox.ymax) == (1.0, 2.0, 3.0, 4.0)
    shape = spark.read.parquet(f"{scratch_dir}/rich").selectExpr("annotations[0].mask.shape AS s").first().s
    assert shape == [256, 256]


def test_rich_rows_from_the_tables(spark, sf001, scratch_dir):
    from framewise.plans import detections as dplans
    from framewise.plans.rich_types import rich_type_roundtrip

    back = rich_type_roundtrip(spark, sf001, out_dir=scratch_dir)
    rows = back.collect()
    kept_frames = dplans.rescaled_per_frame(spark, sf001).count()
    assert len(rows) == kept_frames
    for r in rows[:50]:
        m = r.transform.toArray()
        assert m.shape == (2, 3) and m[0, 0] == m[1, 1] > 0 and m[0, 1] == m[1, 0] == 0
        for a in r.annotations:
            mask = nd.to_numpy(a.mask)
            assert mask.shape == (int(np.ceil(a.bbox.ymax) - np.floor(a.bbox.ymin)),
                                  int(np.ceil(a.bbox.xmax) - np.floor(a.bbox.xmin)))
            assert (mask == 1).all()
        if r.image is not None:
            assert len(r.image.data) == r.image.width * r.image.height * 3
