"""Exact nearest vectors by inner product, as tiled matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a shard of candidates and in a block of queries: a tile of scores is their product.
SHARD, QUERIES, FAN_IN = 8192, 1024, 32


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * x), or null if the vector is null or has a null or non-finite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(vector.isNotNull() & (F.size(vector) > 0) & ~odd, F.transform(wide, lambda x: F.floor(x * scale)))


def best_matches(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """For each row of ``vectors`` that ``queries`` selects, the ``k`` other rows with the largest inner product.

    Components count as floor(``scale`` * x), so scores are exact integers; they must fit 64 bits.
    Equal scores go to the smaller key. Vectors that are null, empty, or hold a null or non-finite
    component take no part, and only vectors of one length are compared. Of rows
    that share a key and a length only the one with the smallest vector counts. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Each block of queries meets each shard of candidates in one product and sends on only the
    best ``k`` of each query, which are then merged in rounds of ``FAN_IN`` lists.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), whole_numbers(F.col(vector), scale).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")).where("v is not null and id is not null")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    shards, groups = 1 + counts.n // SHARD, 1 + counts.q // QUERIES
    shard = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def stack(table: pa.Table) -> pa.Table:
        ids, flat = table["id"].to_numpy(), table["v"].combine_chunks()
        matrix = flat.flatten().to_numpy().astype("<i8").reshape(len(ids), -1)
        if len(np.unique(ids)) < len(ids):  # rows that share a key meet here, as the key deals them
            order = np.lexsort((*matrix.T[::-1], ids))
            order = order[np.append(True, np.diff(ids[order]) != 0)]
            ids, matrix = ids[order], matrix[order]
        return pa.table({"part": table["part"][:1], "width": table["width"][:1], "ids": pa.array([ids.astype("<i8").tobytes()], pa.binary()), "matrix": pa.array([matrix.tobytes()], pa.binary())})

    def stacked(some: DataFrame, n: int) -> DataFrame:
        return some.select("id", "v", F.size("v").alias("width"), shard(n).alias("part")).groupBy("part", "width").applyInArrow(stack, "part int, width int, ids binary, matrix binary")

    asked = stacked(rows.where("asks"), groups).select("width", F.col("ids").alias("asking"), F.col("matrix").alias("wanted"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"))
    # Spark takes packed vectors for small and would collect them on the driver to broadcast them, so the merge join is asked for.
    tiles = asked.hint("merge").join(stacked(rows, shards).hint("merge"), ["part", "width"])

    def choose(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, asking = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["asking"], "<i8")
                held, wanted = (np.frombuffer(row[x], "<i8").reshape(-1, row["width"]) for x in ("matrix", "wanted"))
                order = np.argsort(ids, kind="stable")
                ids, held = ids[order], held[order]
                largest = float(np.abs(held).max()) * float(np.abs(wanted).max()) * row["width"]
                exact = np.float64 if largest < 2**53 else np.int64  # doubles are exact up to there, and faster
                scores = (wanted.astype(exact) @ held.astype(exact).T).astype(np.int64)
                free = asking[:, None] != ids[None, :]
                low = np.iinfo(np.int64).min
                scores[~free] = low
                n = min(k, len(ids))
                edge = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n]
                who, what = np.nonzero((scores >= edge[:, None]) & free)
                best = np.lexsort((ids[what], -scores[who, what], who))
                who, what = who[best], what[best]
                few = np.arange(len(who)) - np.searchsorted(who, who) < k
                who, what = who[few], what[few]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asking[who]), pa.array(ids[what]), pa.array(scores[who, what]), pa.array(np.full(len(who), row["part"], np.int32))],
                    ["query_id", "vec_id", "score", "part"])

    found = tiles.mapInArrow(choose, "query_id long, vec_id long, score long, part int")
    while shards > 1:
        shards = -(-shards // FAN_IN)
        found = found.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
