"""From raw documents to packed training sequences, in five stages.

Each stage takes the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import lines, mixing, near, packing, quality
from framewise.session import checkpoint_root, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Texts are measured once; the few rejected rows are then left out by hashes of all they hold.
    """
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]  # others have no hash
    row = F.struct(F.xxhash64(*hashed).alias("a"), F.xxhash64(F.lit(1), *hashed).alias("b"))
    checkpoint_root(spark)
    measured = quality.measure(docs.select(row.alias("whole"), "text", "lang", "source")).drop("text").checkpoint()
    rejected = quality.judge(measured).where("not kept").select("whole").distinct()
    return docs.join(rejected, row == F.col("whole"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut groups of lines that an earlier document has; documents that had nothing else go."""
    left = lines.remove_repeated_chunks(docs).where(F.col("text").rlike(r"[^ \t-\r]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near.keep_one(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixing.in_training_order(mixing.mix_sources(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences with the documents' words; their numbers follow the training order."""
    return packing.packed_texts(packing.in_spans(docs), span="span")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's table is kept in a folder of its own run."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    path = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
