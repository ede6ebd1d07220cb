from framewise.plans import annotations, detections, video


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_have_no_python_nodes(spark, sf0001):
    for df in (
        detections.suppress_overlaps(spark, sf0001),
        detections.postprocess_raw_detections(spark, sf0001),
        video.count_person_frames(spark, sf0001),
        video.person_area_per_frame(spark, sf0001),
        annotations.category_annotation_counts(spark, sf0001),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan[:500]


def test_raw_scan_is_pruned_and_filtered(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(detections.suppress_overlaps(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.split("\n") if "raw_detections.parquet" in line)
    assert "EqualTo(model_name,frame_detector)" in scan and "GreaterThan(score,0.25)" in scan
    assert "scored_at" not in scan
