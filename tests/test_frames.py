from pyspark.sql import functions as F

from framewise.operators import frames as fr
from framewise.plans import video


def test_a_video_that_changes_its_frame_size_keeps_all_frames(spark, scratch_dir):
    # Made-up frames: the second half is larger, and every frame is delivered twice.
    rows = [(1, i, None, 2 + i // 5, 2, bytes((2 + i // 5) * 2 * 3)) for i in range(10)] * 2
    spark.createDataFrame(rows, "video_id long, frame_id long, ts timestamp_ntz, width int, height int, image_data binary").write.parquet(f"{scratch_dir}/frames.parquet")
    spark.createDataFrame([(1, 25.0)], "video_id long, native_fps double").write.parquet(f"{scratch_dir}/videos.parquet")
    video.video_view(spark, scratch_dir, fps=25.0)
    got = spark.sql("SELECT frame_id, width FROM video_frames ORDER BY frame_id").collect()
    assert [tuple(r) for r in got] == [(i, 2 + i // 5) for i in range(10)]


def test_rates_keep_nine_decimals(spark):
    rate = spark.range(1).select(fr.native_rate_units(F.lit(23.976023976)).alias("r")).first().r
    assert rate == 23_976_023_976 == fr.rate_units(23.976023976)
