"""Jobs that build, store, query and summarise annotated image datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.media import image_from_uri, image_uri
from framewise.functions.shapes import model_shape
from framewise.operators import annotations as ann
from framewise.operators.labels import label_dictionary, lookup_labels as lookup_entries
from framewise.session import work_dir
from framewise.sources.datasets import read_dataset, read_path_sql, write_dataset
from framewise.sources.tables import read_table

# Stored datasets and dictionaries are written as this many files.
DATASET_FILES = 4

SPLITS = ("train", "eval", "test")


def _inputs(spark: SparkSession, base_dir: str):
    return (
        read_table(spark, base_dir, "images"),
        read_table(spark, base_dir, "annotations"),
        read_table(spark, base_dir, "categories"),
    )


def build_annotated_image_dataset(spark: SparkSession, base_dir: str, prefix: str = ann.DEFAULT_PREFIX,
                                  out_dir: str | None = None) -> DataFrame:
    """Store one nested row per annotated image under ``<out_dir>/dataset`` (4 files).

    Rejected annotations go to ``<out_dir>/quarantine`` beside it. Returns the
    dataset read back from its folder.
    """
    out_dir = out_dir or work_dir(spark, "annotated_images")
    images, annotations, categories = _inputs(spark, base_dir)
    write_dataset(ann.annotated_images(images, annotations, categories, prefix), f"{out_dir}/dataset",
                  files=DATASET_FILES)
    write_dataset(_rejected(images, annotations, categories), f"{out_dir}/quarantine")
    return read_dataset(spark, f"{out_dir}/dataset")


def _rejected(images: DataFrame, annotations: DataFrame, categories: DataFrame) -> DataFrame:
    classified = ann.classify_annotations(annotations, images, categories)
    return classified.where(F.col("reason").isNotNull()).select("ann_id", "image_id", "category_id", "reason")


def quarantine_bad_annotations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct annotation the dataset build drops, with the first reason that applies."""
    out_dir = out_dir or work_dir(spark, "annotated_images")
    rejected = _rejected(*_inputs(spark, base_dir))
    write_dataset(rejected, f"{out_dir}/quarantine")
    return read_dataset(spark, f"{out_dir}/quarantine")


def _stored_dataset(spark: SparkSession, base_dir: str, dataset_dir: str | None) -> str:
    if dataset_dir is None:
        out_dir = work_dir(spark, "annotated_images")
        build_annotated_image_dataset(spark, base_dir, out_dir=out_dir)
        dataset_dir = f"{out_dir}/dataset"
    return dataset_dir


def lookup_annotated_image(spark: SparkSession, base_dir: str, k: int | None = None,
                           dataset_dir: str | None = None) -> DataFrame:
    """Fetch image ``k`` from the stored dataset by path, with its boxes and names.

    Without ``k`` the smallest stored image id is looked up.
    """
    stored = read_path_sql(spark, _stored_dataset(spark, base_dir, dataset_dir))
    if k is None:
        k = stored.agg(F.min("image_id")).first()[0]
    return stored.where(F.col("image_id") == F.lit(k)).select(
        "image_id",
        "image_path",
        F.transform("annotations", lambda a: a["box2d"]).alias("boxes"),
        F.transform("annotations", lambda a: a["name"]).alias("names"),
    )


def explode_annotations(spark: SparkSession, base_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """The stored dataset flattened to one row per annotation with its list position."""
    return ann.explode_nested(read_dataset(spark, _stored_dataset(spark, base_dir, dataset_dir)))


def category_annotation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category (all of them): distinct valid annotations and images holding one."""
    images, annotations, categories = _inputs(spark, base_dir)
    valid = ann.classify_annotations(annotations, images, categories).where(F.col("reason").isNull())
    counts = valid.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("annotations"), F.countDistinct("image_id").alias("images")
    )
    return categories.select(F.col("id").alias("category_id"), "name").join(counts, "category_id", "left").select(
        "category_id",
        "name",
        F.coalesce("annotations", F.lit(0)).cast("long").alias("annotations"),
        F.coalesce("images", F.lit(0)).cast("long").alias("images"),
    )


def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split and category: annotations and their share, next to the split's totals, to see if splits are comparable.

    Images outside the three splits count nowhere.
    """
    images, annotations, categories = _inputs(spark, base_dir)
    splits = images.where(F.col("split").isin(*SPLITS)).select("image_id", "split").distinct()
    valid = ann.classify_annotations(annotations, images, categories).where(F.col("reason").isNull())
    placed = valid.select("image_id", "category_id").join(splits, "image_id")
    counts = placed.groupBy("split", "category_id").agg(F.count(F.lit(1)).alias("annotations"))
    totals = placed.groupBy("split").agg(
        F.countDistinct("image_id").alias("split_images"), F.count(F.lit(1)).alias("split_annotations"))
    every = categories.select(F.col("id").alias("category_id"), "name", F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split"))
    found = F.coalesce("annotations", F.lit(0)).cast("long")
    return every.join(counts, ["split", "category_id"], "left").join(totals, "split", "left").select(
        "split", "category_id", "name",
        F.coalesce("split_images", F.lit(0)).cast("long").alias("split_images"),
        F.coalesce("split_annotations", F.lit(0)).cast("long").alias("split_annotations"),
        found.alias("annotations"), (found / F.col("split_annotations")).alias("share"),
    )


def image_references(spark: SparkSession, base_dir: str, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """An image value per listed image, made from its path without reading the file."""
    images = ann.distinct_images(read_table(spark, base_dir, "images"))
    uri = F.concat(F.lit(prefix), F.col("file_name"))
    return images.select(
        "image_id", uri.alias("uri"), image_from_uri(uri, F.col("width"), F.col("height")).alias("image")
    ).withColumn("origin_back", image_uri(F.col("image")))


def split_column_roundtrip(spark: SparkSession, base_dir: str, value: str = "eval",
                           out_dir: str | None = None) -> DataFrame:
    """Store ``(image_id, split)``, read it back by path and keep rows whose split is ``value``.

    The same rows are also stored under the column name ``stage`` as a control;
    the job fails if the two disagree.
    """
    out_dir = out_dir or work_dir(spark, "split_roundtrip")
    rows = read_table(spark, base_dir, "images").select("image_id", "split").distinct()
    write_dataset(rows, f"{out_dir}/split")
    write_dataset(rows.withColumnRenamed("split", "stage"), f"{out_dir}/stage")
    by_split = read_dataset(spark, f"{out_dir}/split").where(F.col("split") == F.lit(value))
    by_stage = read_dataset(spark, f"{out_dir}/stage").where(F.col("stage") == F.lit(value))
    control = by_stage.withColumnRenamed("stage", "split")
    if by_split.exceptAll(control).limit(1).count() or control.exceptAll(by_split).limit(1).count():
        raise RuntimeError("rows filtered on 'split' differ from the 'stage' control")
    return by_split


def build_label_dictionary(spark: SparkSession, base_dir: str, start: int = 0,
                           out_dir: str | None = None) -> DataFrame:
    """Number category names in id order from ``start``; store as 4 Parquet files."""
    out_dir = out_dir or work_dir(spark, "label_dictionary")
    write_dataset(label_dictionary(read_table(spark, base_dir, "categories"), start), out_dir, files=DATASET_FILES)
    return read_dataset(spark, out_dir)


def lookup_labels(spark: SparkSession, base_dir: str, names: tuple[str, ...] = ("person", "door"),
                  ids: tuple[int, ...] = (56, 24)) -> DataFrame:
    """Dictionary entries matching a name or an id, ordered by id."""
    return lookup_entries(label_dictionary(read_table(spark, base_dir, "categories")), list(names), list(ids))


def coco_json_roundtrip(spark: SparkSession, base_dir: str, prefix: str = ann.DEFAULT_PREFIX,
                        out_dir: str | None = None, per_doc: int = 100_000) -> DataFrame:
    """Export the listing, annotations and vocabulary as sharded COCO JSON, read it back, build the dataset.

    The result equals :func:`build_annotated_image_dataset` on the stored tables,
    which checks that nothing is lost or altered through the COCO format.
    """
    from framewise.sources.coco import read_coco, write_coco

    out_dir = out_dir or work_dir(spark, "coco_export")
    images, annotations, categories = _inputs(spark, base_dir)
    write_coco(images, annotations, categories, f"{out_dir}/coco", per_doc)
    images2, annotations2, categories2 = read_coco(spark, f"{out_dir}/coco", multi_line=False)
    return ann.annotated_images(images2, annotations2, categories2, prefix)


def inference_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input size per image: long side to 640, both sides up to multiples of 32."""
    images = ann.distinct_images(read_table(spark, base_dir, "images")).where(
        F.col("width").isNotNull() & F.col("height").isNotNull()
    )
    return images.select("image_id", "width", "height", model_shape().alias("s")).select(
        "image_id", "width", "height", "s.model_height", "s.model_width", "s.gain"
    )
