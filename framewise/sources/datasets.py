"""Store and reload datasets as Parquet folders.

A dataset is a Parquet folder whose rich values (boxes, images, tensors) are plain
structs and arrays, so they survive a write and read unchanged and SQL can reach
their fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_dataset(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` as Parquet, optionally as exactly ``files`` files.

    ``files`` uses a round-robin repartition, which balances sizes even when the
    rows arrive skewed; leave it unset for large outputs so every task writes.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored dataset back with the schema recorded in its files."""
    return spark.read.parquet(path)


def read_path_sql(spark: SparkSession, path: str) -> DataFrame:
    """Query a stored dataset by its path from SQL, with no view defined first."""
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT * FROM parquet.`{escaped}`")
