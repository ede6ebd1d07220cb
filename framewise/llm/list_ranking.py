"""Running totals along a linked list whose elements lie anywhere in a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.session import checkpoint_root

# Lists of at most so many elements are followed in one task.
ONE_TASK = 50_000


def totals_before(links: DataFrame, *weights: str, one_task: int = ONE_TASK) -> DataFrame:
    """For each element, the sums of the ``weights`` (long) of all elements before it in its list.

    ``links``: ``id`` (struct of two longs, no value twice), ``next`` (null at the end) and the weights.
    Each round tosses a coin for every element; a tail that follows a head is taken out and its weight
    added to the head's, which shortens the list by a quarter. When ``one_task`` elements are left they
    are followed in one task, and those taken out get their totals from the elements they followed, last
    round first. An empty table gives an empty one.
    """
    checkpoint_root(links.sparkSession)
    left, taken, turn = links.select("id", "next", *weights).checkpoint(), [], 0
    while left.count() > one_task:
        tail = lambda c: F.xxhash64(F.lit(turn), c) % 2 == 0
        follows = ~tail("id") & F.coalesce(tail("next"), F.lit(False)) & F.col("next").isNotNull()
        heads = left.where(follows)
        tails = left.where(tail("id")).select(F.col("id").alias("gone"), F.col("next").alias("then"), *[F.col(w).alias(f"more_{w}") for w in weights])
        met = heads.join(tails, heads.next == tails.gone, "full").select(
            F.coalesce("id", "gone").alias("id"), F.col("then").alias("next"),
            *[(F.coalesce(w, F.lit(0)) + F.col(f"more_{w}")).alias(w) for w in weights],
            F.when(F.col("id").isNotNull(), F.struct("gone", *weights)).alias("taken"),
        )
        left = met.unionByName(left.where(~tail("id") & ~follows), allowMissingColumns=True).checkpoint()
        taken.append(left.where("taken is not null").select(F.col("taken.gone").alias("gone"), F.col("id").alias("after"), *[F.col(f"taken.{w}").alias(f"more_{w}") for w in weights]))
        left, turn = left.drop("taken"), turn + 1

    def follow(table: pa.Table) -> pa.Table:
        """Each turn of the loop doubles how many elements back the sums reach."""
        count = len(table)  # as a place, it stands for no element
        places = lambda c: pa.table([*[pc.struct_field(table[c], f) for f in ("a", "b")], np.arange(count)], ["a", "b", c])
        steps = places("id").join(places("next"), ["a", "b"], join_type="inner", use_threads=False)
        back = np.full(count + 1, count)
        back[steps["id"]] = steps["next"]
        sums = np.array([np.append(table[w], 0) for w in weights])[:, back]
        for _ in range(count.bit_length()):
            sums += sums[:, back]
            back = back[back]
        if len(steps) + table["next"].null_count != count or (back < count).any():
            raise ValueError("Each element must lead to one other or be the last of its list")
        return pa.table([table["id"].combine_chunks(), *map(pa.array, sums[:, :-1])], ["id", *weights])

    schema = left.select("id", *weights).schema
    sums = left.groupBy().applyInArrow(follow, schema)
    for gone in reversed(taken):
        sums = sums.checkpoint()
        late = gone.join(sums, gone.after == sums.id).select(F.col("gone").alias("id"), *[(F.col(w) + F.col(f"more_{w}")).alias(w) for w in weights])
        sums = sums.unionByName(late)
    return sums
