import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from framewise.plans import video as vplans


def _split_into_files(table_path: str, dest: str, parts: int, seed: int = 7) -> list[str]:
    """Write a table as ``parts`` shuffled files; a few rows repeat in a later file."""
    t = pq.read_table(table_path)
    df = t.to_pandas().sample(frac=1.0, random_state=seed).reset_index(drop=True)
    repeats = df.sample(n=min(50, len(df)), random_state=seed + 1)
    chunks = [df.iloc[i::parts] for i in range(parts)]
    chunks[-1] = pd.concat([chunks[-1], repeats])
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i, c in enumerate(chunks):
        p = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(c, schema=t.schema, preserve_index=False), p)
        paths.append(p)
    return paths


def _move_in(paths, dest):
    os.makedirs(dest, exist_ok=True)
    for p in paths:
        os.link(p, f"{dest}/{os.path.basename(p)}")


def test_export_with_no_good_pixels_is_empty(spark, scratch_dir):
    import datetime as dt

    from framewise.plans import video as vplans
    from framewise.schemas import FRAMES, VIDEOS

    # Made-up tables: every frame's pixel data is truncated, so all are quarantined.
    base = f"{scratch_dir}/tables"
    spark.createDataFrame(
        [(1, i, dt.datetime(1970, 1, 1), 2, 2, b"\x00") for i in range(10)], FRAMES
    ).write.parquet(f"{base}/frames.parquet")
    spark.createDataFrame(
        [(1, "v.mp4", "t", None, 25.0, 2, 2, None, dt.datetime(2026, 1, 1), None)], VIDEOS
    ).write.parquet(f"{base}/videos.parquet")
    got = vplans.export_sampled_video_frames(spark, base, out_dir=f"{scratch_dir}/out")
    assert got.count() == 0 and got.columns == FRAMES.fieldNames()
    assert spark.read.parquet(f"{scratch_dir}/out/export/part=quarantine").count() == 2  # frames 0 and 5
