"""Store tokenized documents with a fixed number of bits for each id, and read them back.

A stored table holds one row per block of documents, in ascending order of their keys:

- ``part``, ``block``: the block's place; parts and the blocks within them follow the order
- ``keys``, ``counts``: key and number of ids of each document, as packed 64-bit integers
- ``bits``: bits per id, the least that the vocabulary needs
- ``ids``: all ids of the block, lowest bit first, one after the other without gaps

Since every id has the same width, ``unpack`` reads any range of a block on its own.
"""

from __future__ import annotations

import os
import sys
import types
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.llm import tokens
from framewise.llm.blocks import NO_KEY, find

STORED = "part int, block int, keys binary, counts binary, bits int, ids binary"
# Words whose ids a worker remembers: bounds its memory to some tens of MB.
REMEMBERED = 1_500_000
JOINED = 512


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(each.astype(np.uint8).reshape(-1), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop`` (exclusive) of a block, without reading the others."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    each = np.unpackbits(data, bitorder="little")[start * bits - first * 8 :][: (stop - start) * bits].reshape(-1, bits)
    return (each.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class WordIds:
    """Token ids of words, each encoded once per worker.

    The tokenizer must treat white space as a mere gap between words, so that a text's ids are its words' ids in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, and how many each has. Many words go through the tokenizer as one text."""
        ids, owners = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(words), JOINED):
            some = words[i : i + JOINED]
            begins = np.cumsum([0, *(len(w) + 1 for w in some)])
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            ids.append(np.array(found.ids, np.uint32))
            owners.append(i + np.searchsorted(begins, at, "right") - 1)
        return np.concatenate(ids), np.bincount(np.concatenate(owners), minlength=len(words))

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(words) > REMEMBERED:
            self.forget()
        ids, sizes = self.encode(words)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.ids = hashes[order], np.concatenate([self.ids, ids])
        self.starts, self.sizes = np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        data, offsets = tokens.text_bytes(column)
        starts, ends, first = tokens.word_spans(data, offsets)
        known, one, at = np.unique(tokens.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        for again in (False, True):
            new = np.flatnonzero(find(known, self.hashes) < 0)
            if again and len(new):  # what was known was forgotten to make room
                new = np.arange(len(known))
                self.forget()
            if len(new):
                self.learn(known[new], [data[starts[i] : ends[i]].tobytes().decode() for i in one[new]])
        where = find(known, self.hashes)[at]
        sizes = self.sizes[where]
        ends_at = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[where] - ends_at + sizes, sizes) + np.arange(ends_at[-1] if len(sizes) else 0)]
        return ids, np.diff(np.append(0, ends_at)[first])


def word_ids(path: str) -> WordIds:
    """This worker's ``WordIds``. Tasks get fresh copies of this module, so it is kept among the process's modules."""
    kept = sys.modules.setdefault("_framewise_word_ids", types.ModuleType("_framewise_word_ids"))
    if path not in vars(kept):
        vars(kept)[path] = WordIds(path)
    return vars(kept)[path]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode every text, add ``end_id``, and store the ids at ``path`` in ascending order of ``key``.

    Null and empty texts have only the end id. A null key counts as the largest number;
    rows of one key stay next to each other.
    """
    def encode(batches):
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        size = Tokenizer.from_file(tokenizer).get_vocab_size()
        bits, part = max(1, max(size - 1, end_id).bit_length()), TaskContext.get().partitionId()
        for block, batch in enumerate(tokens.portions(batches, "text")):
            ids, counts = word_ids(tokenizer).of(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            row = {"part": [part], "block": [block], "keys": [batch["key"].to_numpy().astype("<i8").tobytes()],
                   "counts": [(counts + 1).astype("<i8").tobytes()], "bits": [bits], "ids": [pack(ids, bits)]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("bits", pa.int32()), ("ids", pa.binary())]))

    slim = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).cast("string").alias("text"))
    slim.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(encode, STORED).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the document's ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(STORED).parquet(path)
    sized = stored.select("part", "block", "counts").mapInArrow(total, "part int, block int, n long")
    running = Window.partitionBy("part").orderBy("block")
    parts = sized.groupBy("part").agg(F.sum("n").alias("all"))  # one row for each part
    before = parts.select("part", (F.sum("all").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("all")).alias("before"))
    starts = sized.withColumn("inner", F.sum("n").over(running) - F.col("n")).join(before, "part").select(
        F.col("part").alias("p"), F.col("block").alias("b"), (F.col("before") + F.col("inner")).alias("start"))
    summed = stored.mapInArrow(checksums, "part int, block int, key long, inner long, n_tokens long, ids_crc32 long")
    return summed.join(starts, (F.col("part") == F.col("p")) & (F.col("block") == F.col("b"))).select(
        "key", (F.col("start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def total(batches):
    for batch in batches:
        sums = [int(np.frombuffer(x, "<i8").sum()) for x in batch["counts"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["part"], batch["block"], pa.array(sums, pa.int64())], ["part", "block", "n"])


def checksums(batches):
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], "<i8")
            ends = np.cumsum(counts)
            ids = memoryview(unpack(row["ids"], row["bits"], 0, int(ends[-1]))).cast("B")
            sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
            one = lambda x: pa.array(np.full(len(counts), x, np.int32))
            yield pa.RecordBatch.from_arrays(
                [one(row["part"]), one(row["block"]), pa.array(np.frombuffer(row["keys"], "<i8")), pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                ["part", "block", "key", "inner", "n_tokens", "ids_crc32"])
