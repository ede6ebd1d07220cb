"""Remove passages that an earlier document already has, down to a window of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from framewise.llm import blocks, tokens

# Any two positions, moved on by the same number of at most PERIOD - 1 words, both come to
# positions that are in COVER modulo PERIOD: its differences cover every residue.
PERIOD, COVER = 7, (0, 1, 3)


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 13,
                             block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Drop every word inside a run of ``window`` words that also begins in a document with a smaller key.

    Runs are judged on the texts as given. Anchors, which are shorter runs at the
    positions of a difference cover, tell where two documents can share a run: any
    shared run holds an anchor that both documents hash. Around shared anchors the
    whole runs are hashed, and each run's smallest key decides.

    Returns the rows of ``docs`` with ``text`` as the kept words joined by one space,
    and ``n_words`` and ``n_removed`` (long). Null and empty texts have no words and
    come back empty. A null key counts as the largest. Rows that share a key never
    remove each other's words. ``window`` must exceed the cover's period.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be more than {PERIOD} words")
    blocked, n = blocks.in_blocks(docs, text, key, block_bytes)

    def words(table: pa.Table):
        data, offsets = tokens.text_bytes(table["text"])
        starts, ends, first = tokens.word_spans(data, offsets)
        return data, offsets, starts, ends, first, tokens.hash_spans(data, starts, ends)

    def owners(table: pa.Table, first: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.repeat(table["key"].to_numpy(), np.diff(first))[at]

    def anchors(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, runs = tokens.windows(hashes, first, window - PERIOD + 1)
        place = at - np.repeat(first[:-1], np.diff(first))[at]
        kept = np.isin(place % PERIOD, COVER)
        return at[kept], runs[kept]

    def holders(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        *_, first, hashes = words(table)
        at, runs = anchors(first, hashes)
        return runs, owners(table, first, at)

    def ask(table: pa.Table, answered: pa.Table) -> pa.Table:
        if not table.num_rows or not answered.num_rows:
            return blocks.pack(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), n)
        *_, first, hashes = words(table)
        at, runs = anchors(first, hashes)
        known = np.sort(blocks.unpack(answered, np.uint8)[0])
        hits = np.cumsum(np.bincount(at[blocks.find(runs, known) >= 0] + 1, minlength=len(hashes) + PERIOD + 1))
        at, runs = tokens.windows(hashes, first, window)
        near = hits[at + PERIOD] > hits[at]
        return blocks.pack(blocks.number(table), *blocks.smallest(runs[near], owners(table, first, at[near])), n)

    def settle(table: pa.Table) -> pa.Table:
        keys, marks, rows = blocks.unpack(table)
        known, least = blocks.smallest(keys, marks)
        least = least[blocks.find(keys, known)] if len(keys) else marks
        earlier = least < marks
        return blocks.replies(table, keys[earlier], least[earlier], rows[earlier])

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        data, offsets, starts, ends, first, hashes = words(table)
        at, runs = tokens.windows(hashes, first, window)
        own = owners(table, first, at)
        known, least = blocks.smallest(runs, own)
        theirs, marks = blocks.smallest(*blocks.unpack(answered)[:2])
        least[blocks.find(theirs, known)] = marks
        begins = at[least[blocks.find(runs, known)] < own] if len(at) else at
        cover = np.bincount(begins, minlength=len(hashes) + 1) - np.bincount(begins + window, minlength=len(hashes) + 1)
        gone = np.cumsum(cover)[: len(hashes)] > 0
        removed = np.append(0, np.cumsum(gone))[first]
        return pa.table({
            "text": tokens.join_kept(data, offsets, starts, ends, first, ~gone, b" "),
            "row": table["row"],
            "n_words": np.diff(first),
            "n_removed": np.diff(removed),
        })

    asked = blocks.meet(blocked, blocks.shared(blocked, holders, n), ask, blocks.ASKED)
    answers = asked.groupBy("_bucket").applyInArrow(settle, blocks.ANSWERED)
    schema = T.StructType([T.StructField("text", T.StringType()), blocked.schema["row"]]).add("n_words", "long").add("n_removed", "long")
    return blocks.rows_again(blocks.meet(blocked, answers, remove, schema), docs, text, "n_words", "n_removed")
