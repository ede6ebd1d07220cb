import json
import os

from framewise.plans import annotations
from framewise.sources.coco import read_coco


def test_roundtrip_equals_direct_build(spark, sf001, scratch_dir):
    got = annotations.coco_json_roundtrip(spark, sf001, out_dir=scratch_dir, per_doc=700)
    want = annotations.build_annotated_image_dataset(spark, sf001, out_dir=f"{scratch_dir}/direct")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reads_pretty_printed_export_with_mixed_numbers(spark, scratch_dir):
    # A made-up two-image export; one box mixes integers and decimals.
    doc = {
        "images": [{"id": 70211, "file_name": "000000070211.jpg", "width": 640, "height": 480},
                   {"id": 5, "file_name": "empty.jpg", "width": 10, "height": 10}],
        "annotations": [
            {"id": 1, "image_id": 70211, "category_id": 84, "bbox": [135, 13.05, 95.55, 23.33], "iscrowd": 0},
            {"id": 2, "image_id": 70211, "category_id": 72, "bbox": [325.53, 0, 37.01, 40.62], "iscrowd": 0},
            {"id": 3, "image_id": 70211, "category_id": 999, "bbox": [1, 1, 1, 1], "iscrowd": 0},
        ],
        "categories": [{"id": 84, "name": "book"}, {"id": 72, "name": "tv"}],
    }
    with open(f"{scratch_dir}/export.json", "w") as f:
        json.dump(doc, f, indent=2)
    images, anns, cats = read_coco(spark, f"{scratch_dir}/export.json")
    from framewise.operators.annotations import annotated_images

    rows = annotated_images(images, anns, cats, prefix="").collect()
    assert len(rows) == 1 and rows[0].image_id == 70211
    boxes = [(a.name, a.box2d.xmax, a.box2d.ymax) for a in rows[0].annotations]
    assert boxes == [("book", 230.55, 36.379999999999995), ("tv", 362.53999999999996, 40.62)]


def test_one_large_file_is_read_by_several_tasks(spark, scratch_dir):
    """A made-up export with everything an entry may hold, in three ways of printing."""
    doc = {
        "info": {"description": "made up", "year": 2026}, "licenses": [{"url": "http://x", "id": 1, "name": "open"}, {"url": "http://y", "id": 2, "name": "other"}],
        "images": [{"license": 1, "file_name": f"dir [{i}], {{x}}.jpg", "height": 480, "width": 640, "id": i} for i in range(3000)],
        "annotations": [{"segmentation": {"counts": [1, 2], "size": [3, 4]} if i % 7 == 0 else [[1.5, 2, 3, 4]], "area": i / 2, "iscrowd": i % 2, "image_id": i % 3000,
                         "bbox": [i, 0.5, 3, 4], "category_id": i % 3, "id": i} for i in range(5000)],
        "nothing": [], "categories": [{"supercategory": "s", "id": i, "name": f"c{i}"} for i in range(3)],
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        for i, style in enumerate(({"indent": 4}, {}, {"separators": (",", ":")})):
            for folder in ("one", "whole"):
                os.makedirs(f"{scratch_dir}/{folder}{i}")
                with open(f"{scratch_dir}/{folder}{i}/export.json", "w") as f:
                    json.dump(doc, f, **style)
            one, whole = read_coco(spark, f"{scratch_dir}/one{i}/export.json"), read_coco(spark, f"{scratch_dir}/whole{i}")
            assert one[0].rdd.getNumPartitions() > 4 and whole[0].rdd.getNumPartitions() == 1
            for a, b, n in zip(one, whole, (3000, 5000, 3), strict=True):
                rows = sorted(a.collect())
                assert len(rows) == n and rows == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
