"""Remove groups of lines that other documents already have."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from framewise.llm import blocks, tokens


def boundaries(keys: np.ndarray, row: np.ndarray, spacing: int) -> np.ndarray:
    """Which of the rolling hashes ``keys`` are the least of any ``spacing`` successive ones in their text (``row``).

    The choice depends on nearby lines only, so equal passages have equal boundaries, wherever they lie.
    """
    chosen = np.bincount(row, minlength=1)[row] < spacing if len(row) else np.zeros(0, bool)
    if len(keys) >= spacing:
        least = np.lib.stride_tricks.sliding_window_view(keys, spacing).min(axis=1)
        same = row[: len(least)] == row[spacing - 1 :]
        for i in range(spacing):
            chosen[i : i + len(least)] |= same & (keys[i : i + len(least)] == least)
    return chosen


def remove_repeated_chunks(docs: DataFrame, text: str = "text", key: str = "doc_id", context: int = 2, spacing: int = 2,
                           block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    r"""Keep only the first copy of every run of ``context + spacing - 1`` or more lines that occurs twice or more in all texts.

    A hash rolls over ``context`` successive lines; where it is the least of ``spacing`` neighbours, a chunk of
    ``context`` lines begins. Chunks found twice or more are extended line by line in both
    directions, so a shared run goes from its first line to its last. Shorter runs go if a chunk
    lies in them in both texts; with a ``spacing`` of 1 one begins at every line. Only lines that hold a word count; empty
    ones go with the line before them, those at a text's start with its first line. The copy in
    the document with the smallest key stays, there the first; a later one in the same text goes
    if it doesn't overlap the first. Copies go only after their bytes were compared; chunks that
    differ under one hash all stay.

    Returns the rows of ``docs`` with their kept lines joined by ``\n`` as ``text``, and
    ``n_lines`` and ``n_removed`` (long). Null texts become empty; an empty text is one
    empty line. A null key counts as the largest. Rows that share a key are each judged
    against other keys and within themselves.
    """
    blocked, n = blocks.in_blocks(docs, text, key, block_bytes)

    def chunks(table: pa.Table):
        """All lines as spans, the lines with a word, and of each chunk: the first of these, row, hash."""
        data, offsets = tokens.text_bytes(table["text"])
        lines = starts, ends, first = tokens.line_spans(data, offsets)
        words = np.append(0, np.cumsum(~tokens.SPACE[data]))
        full = np.flatnonzero(words[ends] > words[starts])
        bounds = np.searchsorted(full, first)
        at, keys = tokens.windows(tokens.hash_spans(data, starts[full], ends[full]), bounds, context)
        return data, offsets, lines, full, at, np.searchsorted(bounds, at, "right") - 1, keys

    def holders(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        *_, row, keys = chunks(table)
        keys = keys[boundaries(keys, row, spacing)]
        return keys, np.arange(len(keys))

    def ask(table: pa.Table, answered: pa.Table) -> pa.Table:
        if not table.num_rows or not answered.num_rows:
            return blocks.pack(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), n)
        data, _, (starts, ends, _), full, at, row, keys = chunks(table)
        known = np.sort(blocks.unpack(answered, np.uint8)[0])
        owner = table["key"].to_numpy()[row]
        least: dict[tuple[int, bytes], int] = {}
        shared = boundaries(keys, row, spacing) & (blocks.find(keys, known) >= 0)
        reached = shared.copy()
        for step in range(1, min(spacing, len(keys))):  # the next chunks of a shared run begin no further away
            same = row[step:] == row[:-step]
            reached[step:] |= same & shared[:-step]
            reached[:-step] |= same & shared[step:]
        for i in np.flatnonzero(np.isin(keys, keys[reached])):  # whatever has such a hash here is compared
            chunk = int(keys[i]), b"\n".join(data[starts[x] : ends[x]].tobytes() for x in full[at[i] : at[i] + context])
            least[chunk] = min(least.get(chunk, blocks.NO_KEY), int(owner[i]))
        return blocks.pack(blocks.number(table), np.array([k for k, _ in least], np.uint64), np.array([*least.values()], np.int64), n,
                           texts=[b for _, b in least])

    def settle(table: pa.Table) -> pa.Table:
        keys, marks, rows = blocks.unpack(table)
        texts: dict[int, bytes] = {}
        differ = set()
        for k, chunk in zip(keys.tolist(), (x for part in table["texts"] for x in part), strict=True):
            if texts.setdefault(k, chunk.as_py()) != chunk.as_py():
                differ.add(k)
        known, least = blocks.smallest(keys, marks)
        same = ~np.isin(keys, np.array([*differ], np.uint64))
        return blocks.replies(table, keys[same], least[blocks.find(keys[same], known)], rows[same])

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        data, offsets, (starts, ends, first), full, at, row, keys = chunks(table)
        known, least = blocks.smallest(*blocks.unpack(answered)[:2])
        found = blocks.find(keys, known)
        at, row, found = at[found >= 0], row[found >= 0], found[found >= 0]
        order = np.lexsort((at, found, row))
        new = np.append(True, (np.diff(found[order]) != 0) | (np.diff(row[order]) != 0))[: len(order)]
        again = np.zeros(len(at), bool)  # the row had this chunk before
        again[order] = at[order] - at[order][np.flatnonzero(new)][np.cumsum(new) - 1] >= context
        gone = at[again | (least[found] < table["key"].to_numpy()[row])]
        cover = np.bincount(gone, minlength=len(full) + 1) - np.bincount(gone + context, minlength=len(full) + 1)
        # A line goes with the last line with a word up to it, or else with its text's first one, if there is any.
        bounds = np.searchsorted(full, first)
        leader = np.searchsorted(full, np.arange(len(starts)), "right") - 1
        leader = np.maximum(leader, np.repeat(np.where(np.diff(bounds) > 0, bounds[:-1], len(full)), np.diff(first)))
        dropped = np.cumsum(cover)[leader] > 0
        return pa.table({
            "text": tokens.join_kept(data, offsets, starts, ends, first, ~dropped, b"\n"),
            "row": table["row"],
            "n_lines": np.diff(first),
            "n_removed": np.diff(np.append(0, np.cumsum(dropped))[first]),
        })

    asked = blocks.meet(blocked, blocks.shared(blocked, holders, n), ask, blocks.ASKED)
    answers = asked.groupBy("_bucket").applyInArrow(settle, blocks.ANSWERED)
    schema = T.StructType([T.StructField("text", T.StringType()), blocked.schema["row"]]).add("n_lines", "long").add("n_removed", "long")
    return blocks.rows_again(blocks.meet(blocked, answers, remove, schema), docs, text, "n_lines", "n_removed")
