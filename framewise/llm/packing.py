"""Pack documents into training sequences of a few permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.llm.sqltools import numbers, words
from framewise.session import checkpoint_root

LENGTHS = (2048, 4096, 8192)
PART_ROWS = 2_000
SPANS, SPAN_ROWS = 50, 200
PLACED = ["start", "length", "sequence", "position", "sequence_length"]


def plan(counts: dict[int, int], lengths: tuple[int, ...] = LENGTHS, costs: dict[int, float] | None = None) -> np.ndarray:
    """Best fit, decreasing, for all pieces of a length at a time.

    ``counts``: number of pieces by length, none longer than the largest of ``lengths``.
    Longest first, pieces go where they leave the least room. If they fit nowhere, sequences of
    the length open that costs least for each token they will hold (by default a length costs
    itself), counting on shorter pieces as far as there are any. At last each sequence shrinks to
    the least permitted length that holds its contents.

    The steps, and so the result's size, depend on the number of different lengths, not on that
    of pieces. Columns: piece length, first piece, number of pieces, first sequence, position,
    final sequence length. The pieces of a step go to successive sequences.
    """
    costs = costs or {x: float(x) for x in lengths}
    lengths = tuple(sorted(lengths))
    steps: list[list[int]] = []
    room: list[tuple[int, int, int, int]] = []  # free tokens, first sequence, number of sequences, used tokens
    shorter = sum(x * n for x, n in counts.items())
    free = opened = 0

    def open_for(size: int, left: int) -> tuple[int, int]:
        """The length to open, and how many."""
        best = None
        for c in lengths:
            if c >= size:
                own = min(c // size, left)
                held = own * size + min(c - own * size, max(0, shorter - free) // -(-left // own))
                if best is None or costs[c] / held <= best[0]:
                    best = costs[c] / held, c, -(-left // own)
        return best[1:]

    for size in sorted(counts, reverse=True):
        left, first = counts[size], 0
        shorter -= size * left
        while left:
            at = bisect_left(room, (size,))
            if at == len(room):
                length, n = open_for(size, left)
                insort(room, (length, opened, n, 0))
                opened, free = opened + n, free + length * n
                continue
            gap, begin, n, used = room.pop(at)
            some = min(n, left)
            steps.append([size, first, some, begin, used])
            if some < n:
                insort(room, (gap, begin + some, n - some, used))
            insort(room, (gap - size, begin, some, used + size))
            left, first, free = left - some, first + some, free - size * some
    ends = np.array(sorted((begin, n, used) for _, begin, n, used in room), np.int64).reshape(-1, 3)
    # A step's sequences may have parted later: cut it wherever their contents differ.
    out = []
    for size, first, n, begin, used in steps:
        a, b = np.searchsorted(ends[:, 0], [begin, begin + n], "right")
        for start, count, full in ends[max(0, a - 1) : b]:
            low, high = max(begin, start), min(begin + n, start + count)
            if low < high:
                out.append([size, first + low - begin, high - low, low, used, lengths[bisect_left(lengths, full)]])
    return np.array(sorted(out), np.int64).reshape(-1, 6)


def stride(n: int) -> int:
    """A step that visits all of ``n`` places once, neighbours far apart."""
    return next(x for x in range(max(1, round(n * 0.618)), n + 2) if gcd(x, n) == 1)


def pack_documents(docs: DataFrame, size: str, key: str = "doc_id", lengths: tuple[int, ...] = LENGTHS,
                   begin: str | None = None, span: str | None = None) -> DataFrame:
    """Place every document of ``size`` tokens into a sequence; see ``plan``.

    Adds, replacing columns of these names: ``start`` and ``length``, the part of the document;
    ``sequence``, ``position`` in it, and ``sequence_length``. A document longer than the largest
    of ``lengths`` is cut into pieces of that length and a rest, one row each. Rows whose
    size is null or below 1 take no place and are left out. Only the number of pieces of each
    length reaches the driver.

    ``begin``: the column that says where in its document a row's part begins, if documents are
    cut already; ``start`` counts from there. Pieces are numbered in an order in which no two
    different ones tie, so a task that runs again gives each the same place.

    ``span``: a column of small whole numbers. Only documents of one span share sequences, and
    sequences are numbered span after span, so that training meets the spans in their order.
    Within a span they are mixed: the plan begins with the longest documents.
    """
    most = max(lengths)
    n = F.col(size).cast("long")
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]  # others have no hash
    spans = (F.col(span) if span else F.lit(0)).cast("int")
    pieces = (
        docs.where(n > 0).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in PLACED]).alias("whole"), n.alias("n"), F.xxhash64(key).alias("rank"), F.col(key).alias("key"),
                              (F.col(begin) if begin else F.lit(0)).cast("long").alias("begin"), F.xxhash64(*hashed).alias("digest"), spans.alias("span"))
        .withColumn("start", F.explode(F.sequence(F.col("begin"), F.col("begin") + F.col("n") - 1, F.lit(most).cast("long"))))
        .withColumn("length", F.least(F.col("begin") + F.col("n") - F.col("start"), F.lit(most)))
    )
    counts: dict[int, dict[int, int]] = {}
    for r in pieces.groupBy("span", "length").count().collect():
        counts.setdefault(r.span, {})[r.length] = r["count"]
    plans, keys, opened = [np.zeros((0, 6), np.int64)], [np.zeros(0, np.int64)], [0]
    for at in sorted(counts):
        steps = plan(counts[at], lengths)
        steps[:, 3] += opened[-1]
        opened.append(int((steps[:, 3] + steps[:, 2]).max()))
        plans.append(steps)
        keys.append(((at * (most + 1) + steps[:, 0]) << 40) + steps[:, 1])
    steps, keys, opened = np.concatenate(plans), np.concatenate(keys), np.array(opened)
    strides = np.array([stride(int(n)) for n in np.diff(opened)], np.int64)
    # Number the pieces of a length in parts of bounded size, so that a common length fills no task.
    shares = numbers([1 + max((c.get(x, 0) for c in counts.values()), default=0) // PART_ROWS for x in range(most + 1)], "int")
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("rank", "start"), F.get(shares, F.col("length").cast("int"))))
    checkpoint_root(docs.sparkSession)
    sums = dealt.groupBy("span", "length", "part").count()
    before = sums.select(F.struct("span", "length", "part").alias("at"), (F.sum("count").over(Window.partitionBy("span", "length").orderBy("part")) - F.col("count")).alias("before")).checkpoint()
    order = Window.partitionBy("span", "length", "part").orderBy("rank", "key", "start", "digest")
    numbered = dealt.join(before, F.struct("span", "length", "part") == F.col("at")).select(
        "whole", "span", "start", "length", (F.row_number().over(order) - 1 + F.col("before")).alias("number"))

    def place(batches):
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            group = batch["span"].to_numpy().astype(np.int64) * (most + 1) + length
            at = np.searchsorted(keys, (group << 40) + number, "right") - 1
            planned = steps[at, 3] + number - steps[at, 1]
            own = np.searchsorted(opened, planned, "right") - 1
            mixed = opened[own] + (planned - opened[own]) * strides[own] % (opened[own + 1] - opened[own])
            columns = [batch["whole"], batch["start"], batch["length"], pa.array(mixed), pa.array(steps[at, 4]), pa.array(steps[at, 5])]
            yield pa.RecordBatch.from_arrays(columns, ["whole", *PLACED])

    schema = T.StructType([numbered.schema["whole"]])
    for c in PLACED:
        schema = schema.add(c, "long")
    return numbered.mapInArrow(place, schema).select("whole.*", *PLACED)


def in_spans(stored: DataFrame, most: int = SPANS, least_rows: int = SPAN_ROWS) -> DataFrame:
    """Add ``span``: which of up to ``most`` equal stretches, in the order in which the table was written, a row lies in.

    ``stored`` must be read from files that Spark wrote: their names and the rows' places in them
    give the order back. A stretch has ``least_rows`` rows or more, so that its sequences fill well.
    """
    part = lambda i: F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-(\d+).*-c(\d+)", i).try_cast("int"), F.lit(0))
    counts = {(r.part, r.file): r["count"] for r in stored.groupBy(part(1).alias("part"), part(2).alias("file")).count().collect()}
    files = 1 + max((f for _, f in counts), default=0)  # of one task
    before, total = [], 0
    for p in range(1 + max((p for p, _ in counts), default=0)):
        for f in range(files):
            before.append(total)
            total += counts.get((p, f), 0)
    spans = min(most, max(1, total // least_rows))
    place = F.get(numbers(before, "bigint"), part(1) * files + part(2)) + F.col("_metadata.row_index")
    return stored.withColumn("span", F.floor(place * spans / max(1, total)).cast("int"))


def packed_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", lengths: tuple[int, ...] = LENGTHS,
                 span: str | None = None) -> DataFrame:
    """One row per sequence: ``sequence``, ``sequence_length``, ``used``, and its ``pieces`` by position, each with key, start, length and text.

    A document counts its words and one end mark; a null or empty text is an end mark only.
    ``span``: see ``pack_documents``.
    """
    most = max(lengths)
    counted = docs.select(F.col(key).alias("key"), words(F.col(text)).alias("words"), (F.col(span) if span else F.lit(0)).alias("span"))
    begins = F.sequence(F.lit(0), F.size("words"), F.lit(most))
    # Texts are cut first, so that a long one doesn't travel whole with each of its pieces.
    cut = counted.withColumn("begin", F.explode(begins)).select(
        "key", "span", F.col("begin").cast("long").alias("begin"), F.least(F.size("words") + 1 - F.col("begin"), F.lit(most)).alias("n"),
        F.array_join(F.slice("words", F.col("begin") + 1, F.lit(most)), " ").alias("text"))
    # Places are found from keys alone. Equal pieces, which repeated documents have, share one stored text.
    same = ["code", "span", "begin", "n", "digest"]
    cut = cut.select("*", F.xxhash64("key").alias("code"), F.xxhash64("text").alias("digest"))
    placed = pack_documents(cut.select("key", *same), "n", "key", lengths, "begin", "span").drop("key")
    return (
        cut.dropDuplicates(same).join(placed, same)
        .select("sequence", "sequence_length", "length", F.struct("position", F.col("key").alias(key), F.col("begin").alias("start"), "length", "text").alias("piece"))
        .groupBy("sequence", "sequence_length").agg(F.sum("length").alias("used"), F.sort_array(F.collect_list("piece")).alias("pieces"))
    )
