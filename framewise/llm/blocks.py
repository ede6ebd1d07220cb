"""Questions about keys that many documents hold, answered without a row per key.

Documents are dealt into blocks of a few megabytes. A block sends each distinct
key it holds once, packed into one NumPy array per bucket of keys; a bucket sees
every block's keys, settles them and sends packed answers back. However often a
key occurs, it reaches its bucket once per block, so no hot key fills a task.
All tables move through Spark shuffles and are rebuilt if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
ASKED = "_bucket int, _from int, keys binary, marks binary, texts array<binary>"
ANSWERED = "_block int, keys binary, marks binary"
NO_KEY = (1 << 63) - 1


def in_blocks(docs: DataFrame, text: str, key: str, block_bytes: int = BLOCK_BYTES, mark: Column | None = None) -> tuple[DataFrame, int]:
    """Deal rows into blocks, and say how many there are, which follows the size of the texts.

    Columns: ``_block``, ``key`` (a null key becomes the largest number), ``text``, ``mark`` if given, and
    ``row``, which holds the whole row but its text, so that no column's name can clash.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    size = docs.agg(F.sum(F.octet_length(text).cast("long") + 64)).first()[0] or 0
    blocks = 1 + size // block_bytes
    return docs.select(
        F.pmod(F.xxhash64(key, F.octet_length(text)), F.lit(blocks)).cast("int").alias("_block"),
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
        F.col(text).cast("string").alias("text"),
        *([] if mark is None else [mark.alias("mark")]),
        F.struct(*rest).alias("row"),
    ), blocks


def rows_again(found: DataFrame, docs: DataFrame, text: str, *more: str) -> DataFrame:
    """The columns of ``docs`` in their order, with the text that ``found`` has, then ``more``; these replace columns of their name."""
    own = [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c not in more]
    return found.select(*own, *more)


def planes(numbers: np.ndarray) -> bytes:
    """First all lowest bytes, then the next ones: the shuffle's compression finds what they have in common."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def numbers(packed: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(packed, np.uint8).reshape(size, -1).T.copy().reshape(-1).view(dtype)


def steps(keys: np.ndarray) -> bytes:
    """Keys as differences, which are small in a sorted array; any order comes back the same."""
    return planes(np.diff(keys, prepend=np.zeros(1, np.uint64)))


def pack(block: int, keys: np.ndarray, marks: np.ndarray, buckets: int, bucket: np.ndarray | None = None,
         texts: list[bytes] | None = None) -> pa.Table:
    """One row for each bucket that any of the ``keys`` fall into. ``marks``: one 64-bit number for each key."""
    where = (keys % np.uint64(buckets)).astype(np.int64) if bucket is None else bucket
    order = np.argsort(where, kind="stable")
    used, cuts = np.unique(where[order], return_index=True)
    parts = np.split(order, cuts[1:]) if len(used) else []
    return pa.table({
        "_bucket": pa.array(used, pa.int32()),
        "_from": pa.array([block] * len(used), pa.int32()),
        "keys": pa.array([steps(keys[p]) for p in parts], pa.binary()),
        "marks": pa.array([planes(marks[p]) for p in parts], pa.binary()),
        "texts": pa.array([texts and [texts[i] for i in p] for p in parts], pa.list_(pa.binary())),
    })


def unpack(table: pa.Table, dtype: type = np.int64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of packed rows, their marks, and the row each came from."""
    keys = [np.cumsum(numbers(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
    marks = [numbers(x, dtype) for x in table["marks"].to_pylist()]
    rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, dtype), *marks]), rows


def replies(table: pa.Table, keys: np.ndarray, marks: np.ndarray, rows: np.ndarray) -> pa.Table:
    """Send ``keys`` with ``marks`` back to the blocks whose rows asked for them; ``rows`` must be in order."""
    cuts = np.searchsorted(rows, np.arange(table.num_rows + 1))
    parts = [(table["_from"][i].as_py(), slice(cuts[i], cuts[i + 1])) for i in range(table.num_rows) if cuts[i] < cuts[i + 1]]
    return pa.table({
        "_block": pa.array([b for b, _ in parts], pa.int32()),
        "keys": pa.array([steps(keys[p]) for _, p in parts], pa.binary()),
        "marks": pa.array([planes(marks[p]) for _, p in parts], pa.binary()),
    })


def smallest(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key, in order, with its smallest mark."""
    order = np.lexsort((marks, keys))
    keys, marks = keys[order], marks[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return keys[new], marks[new]


def find(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The position of each wanted key among sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def number(table: pa.Table) -> int:
    return table["_block"][0].as_py()


def shared(blocked: DataFrame, holders: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], buckets: int) -> DataFrame:
    """For each block, the keys it holds that at least two holders have.

    ``holders(table)`` gives a block's keys and the holder of each as a 64-bit number.
    """
    def ask(table: pa.Table) -> pa.Table:
        keys, who = holders(table)
        order = np.lexsort((who, keys))
        keys, who = keys[order], who[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        many = np.zeros(len(keys), bool)
        many[1:] = ~new[1:] & (who[1:] != who[:-1])
        count = np.add.reduceat(many, np.flatnonzero(new)) if len(keys) else many
        return pack(number(table), keys[new], np.minimum(count, 1).astype(np.uint8), buckets)

    def settle(table: pa.Table) -> pa.Table:
        keys, marks, rows = unpack(table, np.uint8)
        _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
        many = (count + np.bincount(at, marks, len(count)))[at] > 1 if len(keys) else np.zeros(0, bool)
        return replies(table, keys[many], marks[many], rows[many])

    asked = blocked.groupBy("_block").applyInArrow(ask, ASKED)
    return asked.groupBy("_bucket").applyInArrow(settle, ANSWERED)


def meet(blocked: DataFrame, answers: DataFrame, act: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Give each block's documents together with the answers sent to it to ``act``."""
    def both(table: pa.Table, answered: pa.Table) -> pa.Table | Iterator[pa.Table]:
        return act(table, answered)

    return blocked.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(both, schema)
