"""Incremental export of newly decoded frames into the stored 5 fps frame dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from framewise.operators import frames as fr
from framewise.schemas import FRAMES


def start_frame_export(spark: SparkSession, source: str, videos: DataFrame, out_dir: str, checkpoint: str,
                       fps: float = 5.0, max_files: int | None = None, available_now: bool = True,
                       interval: str | None = None) -> list[StreamingQuery]:
    """Append sampled frames with good pixels to ``<out_dir>/frames``, the rest to ``<out_dir>/quarantine``.

    The rate predicate joins the stream with the (static) video manifest; a
    stateful deduplication on the frame key makes every frame land once however
    often or in however many batches it arrives. Both sinks are Parquet file
    sinks, which commit each batch exactly once through their metadata logs, so
    stored rows are never rewritten and a restart resumes where it stopped.
    """
    out_dir = out_dir.rstrip("/")
    reader = spark.readStream.schema(FRAMES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    sampled = fr.at_rate(reader.parquet(source), videos, fps)
    good = fr.good_pixels(sampled)

    def sink(df: DataFrame, name: str):
        w = (df.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
             .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "10 seconds")

    kept = sampled.where(good).dropDuplicates(fr.FRAME_KEY)
    bad = sampled.where(~good | good.isNull())
    return [sink(kept, "frames").start(), sink(bad, "quarantine").start()]


def stored_frames(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(FRAMES).parquet(f"{out_dir.rstrip('/')}/frames")
