"""Read the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly the table's file or folder.

    The streaming file source lists a directory or expands a glob; a bare file
    path is neither, so single-file tables are named through a one-match glob.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the table's declared schema.

    Column pruning and filter pushdown reach the Parquet scan as usual, so a job
    that needs two columns of ``frames`` never reads the pixel bytes.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
