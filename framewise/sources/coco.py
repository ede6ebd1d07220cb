"""COCO annotation exports: read them into tables, and write tables as COCO shards.

A COCO export is one JSON document holding ``images``, ``annotations`` and
``categories`` arrays. A single file, pretty-printed or not, is read in parallel:
it is split where one entry ends and the next begins. Documents under a folder
are read whole, each by one task, and their arrays united; exports written here are
therefore sharded into documents of bounded size (images by image id,
annotations by annotation id, the vocabulary on its own).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.sources.fs import arrow_fs

COCO = T.StructType(
    [
        T.StructField("images", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()), T.StructField("file_name", T.StringType()),
            T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
        ]))),
        T.StructField("annotations", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()), T.StructField("image_id", T.LongType()),
            T.StructField("category_id", T.LongType()), T.StructField("bbox", T.ArrayType(T.DoubleType())),
            T.StructField("iscrowd", T.IntegerType()), T.StructField("area", T.DoubleType()),
        ]))),
        T.StructField("categories", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
            T.StructField("supercategory", T.StringType()),
        ]))),
    ]
)


# What stands between two entries is looked for in so many bytes from the start.
HEAD_BYTES = 1 << 20
# The end of an array of entries, and the name and start of one.
ARRAY_EDGES = r'\}\s*\]|"\w+"\s*:\s*\[\s*\{'


def _entries(spark: SparkSession, path: str) -> DataFrame | None:
    """All entries of the arrays in one file, with the fields of every kind; None if it has no two entries to split between."""
    fs, name = arrow_fs(path)
    if fs.get_file_info(name).type.name != "File":
        return None
    with fs.open_input_stream(name) as f:
        between = re.search(rb"\}\s*,\s*\{", f.read(HEAD_BYTES))
    if between is None:
        return None
    fields = T.StructType([*{f.name: f for array in COCO for f in array.dataType.elementType}.values(), T.StructField("url", T.StringType())])
    pieces = spark.read.option("lineSep", between.group().decode()).text(path).select(F.explode(F.split("value", ARRAY_EDGES)).alias("entry"))
    entry = F.from_json(F.concat(F.lit("{"), "entry", F.lit("}")), fields)
    return pieces.select(entry.alias("e")).select("e.*").where("id is not null")


def read_coco(spark: SparkSession, path: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(images, annotations, categories)`` from the COCO documents under ``path``, a folder or a file.

    Box values that mix integers and decimals are read as doubles by the
    declared schema. ``multi_line=False`` reads one document per line, which
    lets Spark split large files.
    """
    entries = _entries(spark, path) if multi_line else None
    if entries is not None:
        licences = F.col("url").isNotNull()  # they have a name, too
        return (
            entries.where("image_id is null and file_name is not null").select(F.col("id").alias("image_id"), "file_name", "width", "height"),
            entries.where("image_id is not null").select(F.col("id").alias("ann_id"), "image_id", "category_id", "bbox", "iscrowd", "area"),
            entries.where(F.expr("image_id is null and file_name is null and name is not null") & ~licences).select("id", "name", "supercategory").dropDuplicates(["id"]),
        )
    docs = (spark.read.schema(COCO).option("multiLine", multi_line).option("recursiveFileLookup", True)
            .json(path))
    images = docs.select(F.inline("images")).select(F.col("id").alias("image_id"), "file_name", "width", "height")
    annotations = docs.select(F.inline("annotations")).select(
        F.col("id").alias("ann_id"), "image_id", "category_id", "bbox", "iscrowd", "area"
    )
    categories = docs.select(F.inline("categories")).dropDuplicates(["id"])
    return images, annotations, categories


ROWS_PER_DOCUMENT = 100_000


def _write_docs(rows: DataFrame, key: str, field: str, element, path: str, per_doc: int) -> None:
    shards = max(1, -(-rows.count() // per_doc))
    shard = F.pmod(F.xxhash64(key), F.lit(shards))
    docs = rows.withColumn("shard", shard).groupBy("shard").agg(F.collect_list(element).alias(field))
    docs.select("shard", F.to_json(F.struct(field)).alias("value")).write.mode("overwrite").partitionBy(
        "shard").text(path)


def write_coco(images: DataFrame, annotations: DataFrame, categories: DataFrame, path: str,
               per_doc: int = ROWS_PER_DOCUMENT) -> None:
    """Write COCO documents of at most about ``per_doc`` entries each.

    Images are sharded by ``image_id`` into ``<path>/images/shard=<k>/``,
    annotations by ``ann_id`` into ``<path>/annotations/shard=<k>/`` and the
    vocabulary into ``<path>/vocabulary/``. The reader unions all documents, so
    an image with very many annotations is spread over several documents
    instead of making one of them huge.
    """
    _write_docs(images, "image_id", "images",
                F.struct(F.col("image_id").alias("id"), "file_name", "width", "height"), f"{path}/images", per_doc)
    _write_docs(annotations, "ann_id", "annotations",
                F.struct(F.col("ann_id").alias("id"), "image_id", "category_id", "bbox", "iscrowd", "area"),
                f"{path}/annotations", per_doc)
    vocab = categories.agg(F.collect_list(F.struct("id", "name", "supercategory")).alias("categories"))
    vocab.select(F.to_json(F.struct("categories")).alias("value")).coalesce(1).write.mode("overwrite").text(
        f"{path}/vocabulary"
    )
