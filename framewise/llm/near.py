"""Find documents whose sets of word n-grams are nearly the same."""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm import tokens
from framewise.llm.blocks import NO_KEY
from framewise.llm.components import components

TILE_ROWS, TILE_BYTES = 1024, 16 << 20
COLUMNS = 4096


def choose_bands(threshold: float, recall: float = 0.9999, hashes: int = 80) -> tuple[int, int]:
    """Bands and rows of MinHash values that find a pair at ``threshold`` with probability ``recall``.

    Of the choices with at most ``hashes`` values, the one with most rows, which brings the fewest unlike pairs.
    """
    def bands(rows: int) -> int:
        return ceil(log(1 - recall) / log(1 - threshold**rows)) if threshold < 1 else 1

    return max(((bands(r), r) for r in range(1, 33) if r == 1 or bands(r) * r <= hashes), key=lambda x: x[1])


def distinct_texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    """One row per different text: ``node`` (its digest), ``copies``, the smallest ``key``, ``text``, and that document's whole ``row``.

    Texts without a word are no copies of each other.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    own = F.when(whole.rlike(r"[^ \t-\r]"), whole).otherwise(F.concat(F.lit(" "), F.coalesce(F.col(key).cast("string"), F.lit(""))))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    place = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    return (
        docs.select(F.unhex(F.substring(F.sha2(own, 256), 1, 32)).alias("node"), place.alias("key"), rest.alias("row"))
        .groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min_by("row", "key").alias("row"), F.min("key").alias("key"))
        .select("node", "copies", "key", F.coalesce(F.col(f"row.`{text}`"), F.lit("")).alias("text"), "row")
    )


def links(texts: DataFrame, words: int, threshold: float, recall: float) -> DataFrame:
    """``node``, ``links`` (documents linked to it, copies counted) and ``root`` (a linked node, or itself), some rows per linked node.

    ``texts``: see ``distinct_texts``. Texts that agree in a band of MinHash values meet in a tile,
    where their full n-gram sets are intersected as matrix products. A tile gives one row per
    text, never one per pair. Large bands are cut into tiles that hold every two of their parts.
    """
    bands, rows = choose_bands(threshold, recall)
    seeds = tokens.mix(np.arange(1, bands * rows + 1))

    def sign(batches):
        for batch in tokens.portions(batches, "text"):
            runs, first = tokens.shingles(batch["text"], words)
            full = np.flatnonzero(np.diff(first))
            least = np.stack([np.minimum.reduceat((runs ^ s) * (s | np.uint64(1)), first[full]) for s in seeds]) if len(full) else np.zeros((len(seeds), 0), np.uint64)
            marks = np.zeros((bands, len(full)), np.uint64)
            for i, value in enumerate(least):
                marks[i // rows] = tokens.mix(marks[i // rows] + value + np.uint64(i))
            taken = batch.take(pa.array(full))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * bands, pa.int32()), pa.array((marks.T.reshape(-1) | np.uint64(1)).view(np.int64)))
            sizes = np.diff(np.append(0, np.cumsum([len(x) for x in taken["text"].cast(pa.binary()).to_pylist()])))
            yield pa.RecordBatch.from_arrays([taken["node"], pa.array(sizes, pa.int64()), lists], ["node", "bytes", "marks"])

    signed = texts.select("node", "text").mapInArrow(sign, "node binary, bytes long, marks array<long>").checkpoint()
    buckets = (
        signed.select("node", "bytes", F.explode("marks").alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("n > 1")
        # Bands that hold the same texts would find the same pairs: one is enough.
        .groupBy("n", "bytes", "members").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.greatest(F.ceil(F.col("n") / TILE_ROWS), F.ceil(F.col("bytes") / TILE_BYTES)).cast("int").alias("parts"))
    )
    met = (
        signed.select("node", F.posexplode("marks").alias("band", "bucket")).join(buckets, "bucket")
        .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("band", "bucket", "parts"))).alias("met"))
    )
    part = F.pmod(F.xxhash64("node"), F.col("m.parts")).cast("int")
    tiles = (
        texts.select("node", "copies", "text").join(met, "node")
        .select("node", "copies", "text", F.col("met.band").alias("bands"), F.col("met.bucket").alias("buckets"), F.explode("met").alias("m"))
        .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("m.parts") - 1)))
        .select("node", "copies", "text", "bands", "buckets", "part", F.col("m.band").alias("band"), F.col("m.bucket").alias("bucket"),
                F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        n, band = table.num_rows, table["band"][0].as_py()
        runs, first = tokens.shingles(table["text"], words)
        sizes = np.diff(first)
        _, column, count = np.unique(runs, return_inverse=True, return_counts=True)
        useful = count[column] > 1
        owner, column = np.repeat(np.arange(n), sizes)[useful], np.unique(column[useful], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((n, n), np.float32)
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [begin, begin + COLUMNS])
            held = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - begin)), np.float32)
            held[owner[a:b], column[a:b] - begin] = 1
            common += held @ held.T
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        part = table["part"].to_numpy()
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= part[:, None] != part[None, :]
        # A pair that meets in several bands counts in the first.
        place = {b: i for i, b in enumerate(sorted({b for x in table["bands"].to_pylist() for b in x if b < band}))}
        marks = np.zeros((len(place), n), np.int64)
        for i, (at, to) in enumerate(zip(table["bands"].to_pylist(), table["buckets"].to_pylist(), strict=True)):
            for b, mark in zip(at, to, strict=True):
                if b < band:
                    marks[place[b], i] = mark
        for row in marks:
            linked &= (row[:, None] != row[None, :]) | (row[:, None] == 0)
        total = linked @ table["copies"].to_numpy().astype(np.float64)
        root, before = np.arange(n), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1, initial=n))
            root = root[root]
        some = pa.array(np.flatnonzero(total > 0))
        nodes = table["node"].combine_chunks()
        return pa.table({"node": nodes.take(some), "links": pa.array(total.astype(np.int64)).take(some), "root": nodes.take(pa.array(root)).take(some)})

    return tiles.groupBy("bucket", "low", "high").applyInArrow(compare, "node binary, links long, root binary")


def grouped(texts: DataFrame, words: int, threshold: float, recall: float) -> DataFrame:
    """``node``, ``links`` and ``root`` for every text with a link, one row each; linked texts share their root."""
    found = links(texts, words, threshold, recall).checkpoint()
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node")


def classes(docs: DataFrame, text: str, key: str, words: int, threshold: float, recall: float) -> DataFrame:
    """``distinct_texts`` with ``links`` and ``class_key``, the smallest key among texts joined by links."""
    texts = distinct_texts(docs, text, key)
    near = grouped(texts, words, threshold, recall).checkpoint()
    keys = texts.select("node", "key").join(near, "node").groupBy("root").agg(F.min("key").alias("class_key"))
    return texts.join(near.join(keys, "root").select("node", "links", "class_key"), "node", "left").select(
        "node", "copies", "key", "row", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class_key", "key").alias("class_key"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per document: its ``key``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word n-grams is
    ``threshold`` or more; ``n_links`` counts a document's links, equal texts included.
    Documents joined by links, also through others, share a class, named by its smallest key.
    A text of fewer words has one n-gram, the whole of it. Null texts and texts without a word
    link to nothing. A pair at the threshold is found with probability ``recall``, more similar
    ones more surely; nothing unlike is ever linked. Null keys are named by the largest number.
    """
    found = classes(docs.select(key, text), text, key, words, threshold, recall).select("node", "class_key", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    whole = F.coalesce(F.col(text), F.lit(""))
    own = F.when(whole.rlike(r"[^ \t-\r]"), whole).otherwise(F.concat(F.lit(" "), F.coalesce(F.col(key).cast("string"), F.lit(""))))
    return docs.select(F.col(key), F.unhex(F.substring(F.sha2(own, 256), 1, 32)).alias("node")).join(found, "node").select(
        F.col(key), F.col("class_key").alias("class_id"), "n_links")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class (see ``near_duplicates``) the document with the smallest key stays."""
    return classes(docs, text, key, words, threshold, recall).where(F.col("key") == F.col("class_key")).select("row.*")
