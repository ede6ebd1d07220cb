"""The tree of all beginnings that conversations share, and what storing each beginning once would save.

A node stands for a distinct sequence of first turns. Totals over subtrees come from a tour around
the tree that enters and leaves every node: what a subtree holds lies between the two. The tour is a
linked list, and ``list_ranking`` gives the running totals along it.

A conversation's nodes that no smaller conversation passes form a path downwards. On a path, the tour
first visits what branches off a node and then goes on down, so it leaves all nodes of the path in one
go. Stretches of a path without branches are one element of the list, which makes the list about as long as
there are distinct conversations.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.blocks import NO_KEY
from framewise.llm.list_ranking import ONE_TASK, totals_before
from framewise.session import checkpoint_root

# Long conversations and paths are worked on in parts of about so many rows.
PART = 4096
FIRST = Window.unboundedPreceding


def running(rows: DataFrame, group: str, order: str, values: dict[str, Column], total: Callable, add: Callable) -> DataFrame:
    """Add running totals within each group in ``order``; a group's parts (column ``_part``) are done in parallel."""
    inside = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(FIRST, 0)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(FIRST, -1)
    parts = rows.groupBy(group, "_part").agg(*[total(v).alias(f"_{n}") for n, v in values.items()])
    # Only groups with several parts have rows here.
    before = parts.select(group, "_part", *[total(f"_{n}").over(earlier).alias(f"_{n}") for n in values]).where(F.col(f"_{[*values][0]}").isNotNull())
    found = rows.withColumns({n: total(v).over(inside) for n, v in values.items()}).join(before, [group, "_part"], "left")
    return found.withColumns({n: add(F.col(n), F.coalesce(f"_{n}", F.lit(0))) for n in values}).drop(*[f"_{n}" for n in values])


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn with its depth, and hashes ``a`` and ``b`` of all turns up to it and (``pa``, ``pb``) up to the one before."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_KEY)).alias("conv"), "turn", F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("u"), F.xxhash64(text, role, F.lit(1)).alias("v"),
        F.coalesce(F.floor(F.col("turn") / PART), F.lit(-NO_KEY)).alias("_part"),
    ).checkpoint()  # texts are read once, their hashes several times
    rows = rows.withColumn("order", F.struct("turn", "u", "v"))
    rows = running(rows, "conv", "order", {"depth": F.lit(1)}, F.sum, lambda x, y: x + y)
    rows = rows.withColumns({"own_a": F.xxhash64("depth", "u", "v"), "own_b": F.xxhash64("v", "depth", "u")})
    rows = running(rows, "conv", "order", {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return rows.select("conv", "depth", "size", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("pa"), F.col("b").bitwiseXOR(F.col("own_b")).alias("pb"))


def digests(ends: DataFrame) -> DataFrame:
    """For each node (``a``, ``b``), the SHA-256 of the ascending ids of the conversations that end there, comma-joined.

    Ids are sorted and joined in parts by value, so no task holds a node's whole list.
    """
    least, most, count = ends.agg(F.min("conv"), F.max("conv"), F.count("conv")).first()
    part = F.floor(F.col("conv") / F.lit(max(1.0, (most - least) * PART / count) if count else 1.0))
    parts = ends.groupBy("a", "b", part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[batch[c].to_pylist() for c in ("a", "b", "ids")], strict=True):
                if node == (a, b):
                    sha.update(b",")
                else:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield rows(done)
        yield rows([(*node, sha.hexdigest())] if node else [])

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), x, strict=True)) for x in done], pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

    return parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(digest, "a long, b long, ends_sha256 string")


def siblings_in_parts(paths: DataFrame) -> DataFrame:
    """The paths that branch off a node, with the part (column ``_part``) of its branches that each belongs to.

    There are about as many parts as the square root of all paths. So a node where most conversations branch off has
    neither many branches in a part nor many parts.
    """
    return paths.where("top > 0").withColumn("_part", F.pmod("id.a", F.lit(1 + math.isqrt(paths.count()))))


def tour(nodes: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes with their place on the tour, and the tour's elements as a linked list.

    An element is a stretch of a path, named by its first node, or the way back up a path, named by
    its conversation and -1.
    """
    up = lambda conv: F.struct(F.col(conv).alias("a"), F.lit(-1).cast("long").alias("b"))
    # Siblings follow one another by part and hash; of each part, the last leads to the next part's first.
    branches = siblings_in_parts(paths)
    firsts = branches.groupBy("parent", "_part").agg(F.min("id").alias("first"))
    firsts = firsts.select("parent", "_part", F.lead("first").over(Window.partitionBy("parent").orderBy("_part")).alias("first"))
    following = F.lead("id").over(Window.partitionBy("parent", "_part").orderBy("id"))
    siblings = branches.withColumn("following", following).join(firsts, ["parent", "_part"])
    siblings = siblings.select("parent", "_part", "id", "conv", F.coalesce("following", "first").alias("next"))
    below = siblings.groupBy("parent").agg(F.count("id").alias("branches"), F.min_by("id", F.struct("_part", "id")).alias("branch"), F.max_by("conv", F.struct("_part", "id")).alias("last"))

    steps = Window.partitionBy("conv", "_part").orderBy("depth")
    nodes = nodes.withColumn("_part", F.floor(F.col("depth") / PART)).join(below.withColumnRenamed("parent", "id"), "id", "left")
    heads = nodes.groupBy("conv", "_part").agg(F.min_by("id", "depth").alias("head"))
    heads = heads.select("conv", "_part", F.lead("head").over(Window.partitionBy("conv").orderBy("_part")).alias("head")).where("head is not null")
    nodes = nodes.join(heads, ["conv", "_part"], "left").withColumns({"beside": F.lead("id").over(steps), "begins": F.lag("depth").over(steps).isNull() | F.lag("branch").over(steps).isNotNull()})
    nodes = nodes.withColumn("down", F.coalesce("beside", "head"))
    nodes = nodes.withColumn("n_children", F.coalesce("branches", F.lit(0)) + F.col("down").isNotNull().cast("long"))
    nodes = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long"))
    sums = {f"{w}_before": F.sum(w).over(steps.rowsBetween(FIRST, 0)) - F.col(w) for w in ("leaves", "saved")}
    nodes = nodes.withColumns(sums)
    here = F.last(F.when(F.col("begins"), F.struct("id", "leaves_before", "saved_before")), ignorenulls=True).over(steps.rowsBetween(FIRST, 0))
    nodes = nodes.withColumn("stretch", here)
    nodes = nodes.withColumns({f"{w}_before": F.col(f"{w}_before") - F.col(f"stretch.{w}_before") for w in ("leaves", "saved")})
    nodes = nodes.withColumn("stretch", F.col("stretch.id")).checkpoint()

    weights = [(F.col(w) + F.col(f"{w}_before")).alias(w) for w in ("leaves", "saved")]
    nothing = [F.lit(0).cast("long").alias(w) for w in ("leaves", "saved")]
    stretches = nodes.where("branch is not null or beside is null").select(F.col("stretch").alias("id"), F.coalesce("branch", "down", up("conv")).alias("next"), *weights)
    ways_up = siblings.where("next is not null").select(up("conv").alias("id"), "next", *nothing)
    last_up = nodes.where("last is not null").select(up("last").alias("id"), F.coalesce("down", up("conv")).alias("next"), *nothing)
    end = paths.where("top = 0").select(up("conv").alias("id"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("next"), *nothing)
    return nodes, stretches.unionByName(ways_up).unionByName(last_up).unionByName(end)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, one_task: int = ONE_TASK) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. ``conversations``: all
    ``conv_id``, where some may have no turns. Turns count in the order of ``turn``, null first; those with equal
    numbers by a hash of their content, repeated rows one after another. A null role or text is an empty one, a
    null ``conv_id`` the largest number. Without conversations there are no rows.

    Returns (all long but the digest) ``conv_id``, the smallest conversation that begins so; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, nodes without children in the subtree;
    ``saved_tokens``, the bytes of text that the subtree's conversations needn't repeat; ``ends_sha256``, the
    SHA-256 of the ids of the conversations that end here, ascending and comma-joined. Turns are told apart by 128-bit hashes.
    """
    checkpoint_root(turns.sparkSession)
    ids = (turns if conversations is None else conversations).select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_KEY)).alias("conv")).distinct()
    zero = F.lit(0).cast("long")
    roots = ids.select("conv", *[zero.alias(c) for c in ("depth", "size", "a", "b", "pa", "pb")])
    rows = beginnings(turns).unionByName(roots).checkpoint()

    id, parent = F.struct("a", "b"), F.struct(F.col("pa").alias("a"), F.col("pb").alias("b"))
    nodes = rows.groupBy("a", "b").agg(F.min("conv").alias("conv"), *[F.first(c).alias(c) for c in ("depth", "size", "pa", "pb")], F.count("conv").alias("n_convs"))
    nodes = nodes.select(id.alias("id"), parent.alias("parent"), "conv", "depth", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved")).checkpoint()
    ends = rows.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv", "end.a", "end.b")
    paths = nodes.groupBy("conv").agg(F.min(F.struct("depth", "id", "parent")).alias("t")).select("conv", F.col("t.depth").alias("top"), "t.id", "t.parent").checkpoint()

    placed, links = tour(nodes, paths)
    totals = totals_before(links, "leaves", "saved", one_task=one_task).checkpoint()
    back = totals.where("id.b = -1").select(F.col("id.a").alias("conv"), F.col("leaves").alias("leaves_after"), F.col("saved").alias("saved_after"))
    above = nodes.select(F.col("id").alias("parent"), F.col("conv").alias("above"))
    whole = paths.join(above, "parent", "left").select("conv", "top", F.when(F.col("top") > 0, F.col("above")).alias("above")).join(back, "conv")
    start = totals.select(F.col("id").alias("stretch"), F.col("leaves").alias("leaves_start"), F.col("saved").alias("saved_start"))
    held = lambda w: F.col(f"{w}_after") - F.col(f"{w}_start") - F.col(f"{w}_before")
    found = placed.join(whole, "conv").join(start, "stretch").join(digests(ends).select(id.alias("id"), "ends_sha256"), "id", "left")
    return found.select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > F.col("top"), F.col("conv")).otherwise(F.col("above")).alias("parent_conv_id"),
        "n_convs", "n_children", held("leaves").alias("n_leaves"), held("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
