"""Annotated image datasets: one nested row per image, annotations in an array.

Exports repeat rows, carry malformed boxes and point at unknown categories or
images; every annotation is either valid (and nested into its image's row) or
quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.boxes import box2d_from_top_left
from framewise.functions.media import image_from_uri

# Folder prefix that image paths are built with when the caller gives none.
DEFAULT_PREFIX = "data/coco_sample/train_sample/"


def distinct_images(images: DataFrame) -> DataFrame:
    """One row per ``image_id``; repeated listing rows are exact copies."""
    return images.dropDuplicates(["image_id"])


def bbox_ok(bbox: Column) -> Column:
    """Exactly four non-null values with non-negative width and height."""
    return (
        bbox.isNotNull()
        & (F.size(bbox) == 4)
        & ~F.exists(bbox, lambda v: v.isNull())
        & (F.get(bbox, 2) >= 0)
        & (F.get(bbox, 3) >= 0)
    )


def classify_annotations(annotations: DataFrame, images: DataFrame, categories: DataFrame) -> DataFrame:
    """Each distinct annotation with its category ``name`` and a ``reason`` (null when valid).

    Categories are a bounded vocabulary and are broadcast after a size check; the
    image check is a join on ``image_id`` against the distinct listed ids.
    """
    cats = categories.select(F.col("id").alias("_cat_id"), "name")
    image_ids = images.select(F.col("image_id").alias("_img_id")).distinct()
    anns = annotations.dropDuplicates(["ann_id"])
    joined = (
        anns.join(cats, anns["category_id"] == cats["_cat_id"], "left")
        .join(image_ids, anns["image_id"] == image_ids["_img_id"], "left")
    )
    reason = (
        F.when(~bbox_ok(F.col("bbox")) | F.col("bbox").isNull(), "bad_bbox")
        .when(F.col("_cat_id").isNull(), "unknown_category")
        .when(F.col("_img_id").isNull(), "unknown_image")
    )
    return joined.withColumn("reason", reason).drop("_cat_id", "_img_id")


def nest_annotations(valid: DataFrame) -> DataFrame:
    """``(image_id, annotations)``: the image's valid annotations ordered by ``ann_id``.

    ``collect_set`` also drops repeated copies during the map-side partial
    aggregation; the first struct field is ``ann_id``, so sorting orders by it.
    """
    element = F.struct(
        F.col("ann_id"),
        box2d_from_top_left(F.col("bbox")).alias("box2d"),
        F.col("name"),
        F.col("category_id"),
    )
    return valid.groupBy("image_id").agg(F.sort_array(F.collect_set(element)).alias("annotations"))


def annotated_images(images: DataFrame, annotations: DataFrame, categories: DataFrame,
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per image with at least one valid annotation.

    Invalid boxes and unknown categories are dropped before the shuffle; unknown
    images drop out in the join with the listing, which shares the grouping key.
    """
    cats = categories.select(F.col("id").alias("category_id"), "name")
    valid = annotations.where(bbox_ok(F.col("bbox"))).join(cats, "category_id", "inner")
    nested = nest_annotations(valid)
    listing = distinct_images(images).select("image_id", "file_name", "width", "height")
    joined = listing.join(nested, "image_id", "inner")
    path = F.concat(F.lit(prefix), F.col("file_name"))
    return joined.select(
        path.alias("image_path"),
        image_from_uri(path, F.col("width"), F.col("height")).dropFields("data").alias("image"),
        "image_id",
        "annotations",
    )


def explode_nested(dataset: DataFrame) -> DataFrame:
    """One row per element of each image's annotation list, with its position."""
    return dataset.select("image_id", F.posexplode("annotations").alias("pos", "a")).select(
        "image_id",
        F.col("pos").cast("int").alias("pos"),
        "a.ann_id",
        "a.category_id",
        "a.name",
        "a.box2d.xmin",
        "a.box2d.ymin",
        "a.box2d.xmax",
        "a.box2d.ymax",
    )
