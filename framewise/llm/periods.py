"""Find passages that repeat themselves back to back, and keep one copy of what they repeat.

A run is a longest stretch of words in which every word equals the one a period before it,
and which holds its shortest period at least twice. Texts of a slice are searched together
with NumPy. Periods below ``DIRECT`` words are found by comparing the words with themselves,
shifted. Longer ones are found at scales that double: at scale t, a synchronising set picks
about every (t / 2)th position by hashes of t words, so that equal stretches of 2 t words have
the same picked positions. Two picked positions with equal stretches, 4 t to 8 t words apart,
propose their distance as a period. Regions with a far shorter period have no picked positions;
where two of them with the same repeated words meet, they propose the periods that fit both.
Every proposal is then extended as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.llm import blocks, tokens

DIRECT = 16
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
NOT_PICKED = np.uint64((1 << 64) - 1)


def window_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For every power of two up to ``longest``, a hash of that many words from each position on; those past the end are unique."""
    levels = [words]
    while 2 << (len(levels) - 1) <= longest:
        half, last = 1 << (len(levels) - 1), levels[-1]
        past = tokens.mix(np.arange(half, dtype=np.uint64) + np.uint64(half << 32))
        levels.append(tokens.mix(tokens.mix(last) ^ (np.append(last[half:], past) * np.uint64(tokens.BASE))))
    return levels


def alike(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, or with ``back`` those before."""
    moved = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        size = 1 << k
        i, j = (a - moved - size, b - moved - size) if back else (a + moved, b + moved)
        moved += np.where((i >= 0) & (levels[k][np.maximum(i, 0)] == levels[k][np.maximum(j, 0)]), size, 0)
    return moved


def distinct(runs: np.ndarray) -> np.ndarray:
    """One row (start, end, period) for each stretch, with its shortest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]
    return runs[new]


def short_periods(words: np.ndarray) -> np.ndarray:
    """All runs with a period below ``DIRECT``."""
    found = [np.zeros((0, 3), np.int64)]
    for q in range(1, min(DIRECT, len(words))):
        same = np.concatenate([[False], words[q:] == words[:-q], [False]])
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = end - start >= q
        found.append(np.stack([start[long], end[long] + q, np.full(long.sum(), q)], axis=1))
    return distinct(np.concatenate(found))


def synchronised(levels: list[np.ndarray], k: int, runs: np.ndarray) -> np.ndarray:
    """Positions picked at scale 2^k: where the least hash of the next 2^k + 1 windows comes first or last.

    Windows inside a run whose period is at most a third of them don't count.
    """
    size = 1 << k
    rank = levels[k]
    flat = runs[(runs[:, 2] <= size // 3) & (runs[:, 1] - runs[:, 0] >= size)]
    if len(flat):
        n = len(rank) + 1
        inside = np.cumsum(np.bincount(flat[:, 0], minlength=n) - np.bincount(flat[:, 1] - size + 1, minlength=n))[:-1] > 0
        rank = np.where(inside, NOT_PICKED, rank)
    least = rank
    for half in (1 << i for i in range(k)):
        least = np.minimum(least[:-half], least[half:])
    last = rank[size:]
    least = np.minimum(least[: len(last)], last)
    return np.flatnonzero(((least == rank[: len(last)]) | (least == last)) & (least != NOT_PICKED))


def equal_contexts(levels: list[np.ndarray], k: int, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of picked positions that are 4 to 8 times 2^k words apart and begin with the same 2^(k + 1) words."""
    context = levels[k + 1][at]
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    for step in range(1, len(at)):
        apart = at[step:] - at[:-step]
        near = (context[step:] == context[:-step]) & (apart < 8 << k)
        if not near.any():
            return
        near &= apart >= 4 << k
        yield at[:-step][near], apart[near]


def meeting_regions(levels: list[np.ndarray], k: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Periods of 4 to 8 times 2^k words across the point where two regions repeat the same few words, out of step."""
    size = 1 << k
    flat = runs[(runs[:, 2] <= size // 3) & (runs[:, 1] - runs[:, 0] >= 4 * size - 1)]
    flat = flat[np.lexsort((flat[:, 0], flat[:, 2]))]
    a, b = flat[:-1], flat[1:]
    meet = (a[:, 2] == b[:, 2]) & (b[:, 0] - a[:, 1] <= 1) & (b[:, 0] >= a[:, 0])
    a, b = a[meet], b[meet]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    period = a[:, 2]
    pair = np.repeat(np.arange(len(a)), period)
    shift = np.arange(len(pair)) - np.repeat(np.cumsum(period) - period, period)
    begin, other = a[pair, 1] - period[pair], b[pair, 0] + shift
    same = alike(levels, begin, other) >= period[pair]
    pair, step = pair[same], (other - begin)[same] % period[pair[same]]
    period = period[pair]
    first = 4 * size + (step - 4 * size) % period
    most = np.minimum(8 * size, np.minimum(a[pair, 1] - a[pair, 0], b[pair, 1] - b[pair, 0]) + 2)
    count = np.maximum(0, -(-(most - first) // period))
    each = np.repeat(np.arange(len(pair)), count)
    nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    return (a[pair, 1] - period - 1)[each], first[each] + nth * period[each]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, end, period), ordered by start and end.

    ``words``: 64-bit hashes of texts' words, each text followed by a number that occurs once.
    ``longest``: the number of words in the longest text.
    """
    runs = short_periods(words)
    if longest < 2 * DIRECT:
        return runs
    levels = window_hashes(words, longest)
    k = (DIRECT // 4).bit_length() - 1
    while 8 << k <= longest:
        proposed = [*equal_contexts(levels, k, synchronised(levels, k, runs)), meeting_regions(levels, k, runs)]
        at, period = (np.concatenate(x) for x in zip(*proposed, strict=True))
        before, after = alike(levels, at, at + period, back=True), alike(levels, at, at + period)
        found = np.stack([at - before, at + after + period, period], axis=1)[before + after >= period]
        runs = distinct(np.concatenate([runs, found]))
        k += 1
    return runs


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Keep each run's first period only.

    Runs of at least ``least`` words count; a word goes if any run holds it after the run's first
    period. Returns the rows of ``docs`` with the kept words, joined by one space, as ``text``, and
    the columns ``n_words`` (long) and ``runs``: start (word number from 0), length and period of
    each run, by start and period. They replace columns of their name. Null texts count as empty;
    texts without words have no runs. Rows are judged alone, so repeated rows give repeated results.
    No row is moved. Memory grows with the longest text: about 200 bytes a word. Words are compared
    as 64-bit hashes within a text.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.col(f"`{text}`").cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *rest).alias("row"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.portions(batches, "text"):
            data, offsets = tokens.text_bytes(batch["text"])
            starts, ends, first = tokens.word_spans(data, offsets)
            sizes = np.diff(first)
            place = np.arange(len(starts)) + np.repeat(np.arange(len(sizes)), sizes)
            words = tokens.mix(np.arange(len(starts) + len(sizes), dtype=np.uint64) + np.uint64(1 << 63))
            words[place] = tokens.hash_spans(data, starts, ends)
            runs = find_runs(words, int(sizes.max(initial=0)))
            runs = runs[runs[:, 1] - runs[:, 0] >= least]
            n = len(words) + 1
            gone = np.cumsum(np.bincount(runs[:, 0] + runs[:, 2], minlength=n) - np.bincount(runs[:, 1], minlength=n))[place] > 0
            begins = first[:-1] + np.arange(len(sizes))
            owner = np.searchsorted(begins, runs[:, 0], "right") - 1
            order = np.lexsort((runs[:, 2], runs[:, 0]))
            runs, owner = runs[order], owner[order]
            listed = pa.StructArray.from_arrays([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], ["start", "length", "period"])
            bounds = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                tokens.join_kept(data, offsets, starts, ends, first, ~gone, b" "), batch["row"],
                pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(bounds, listed),
            ], ["text", "row", "n_words", "runs"])

    schema = T.StructType([T.StructField("text", T.StringType()), packed.schema["row"]]).add("n_words", "long").add("runs", T.DataType.fromDDL(RUNS))
    return blocks.rows_again(packed.mapInArrow(collapse, schema), docs, text, "n_words", "runs")
