"""Score texts with a context tree over bytes, learned from the texts marked for training.

Context-tree weighting: every context of up to ``depth`` preceding bytes has an estimate of the
next byte, made of eight binary choices with Krichevsky-Trofimov counts. At each context the
estimate is weighed against those of its longer contexts by how well either coded the training
texts, which averages over all trees in proportion to their probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.llm import blocks, tokens

END = 255  # no UTF-8 text has this byte
WORD = np.uint64(1 << 63)  # marks the keys of words; the bare mark is the end
PORTION = 2 << 20
TOP = "level int, node long, zeros double, ones double, inner double"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, moved up by 8, where it is exact to 12 digits."""
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that Krichevsky-Trofimov estimates gave to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log probability, and the weight of its own estimate, given that of its longer contexts."""
    own = log_estimate(zeros, ones)
    both = np.logaddexp(own, inner) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


class Level:
    """The nodes for one of a byte's eight bits, at contexts of 2 to ``depth`` bytes.

    ``keys`` hold a context, its nearest byte first, and the byte that follows.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, level: int):
        context, byte = (keys >> np.uint64(8)).astype(np.int64), (keys & np.uint64(255)).astype(np.int64)
        self.bit, self.before = (byte >> (7 - level)) & 1, byte >> (8 - level)
        self.nodes, below = {}, None
        for d in range(depth, 1, -1):
            node, first, at = np.unique(((context >> (8 * (depth - d))) << level) | self.before, return_index=True, return_inverse=True)
            ones = np.bincount(at, counts * self.bit, len(node))
            zeros = np.bincount(at, counts, len(node)) - ones
            inner = log_estimate(zeros, ones) if below is None else np.bincount(at[below[0]], below[1], len(node))
            total, weight = weigh(zeros, ones, inner)
            if below is None:
                total, weight = inner, np.ones(len(node))
            self.nodes[d], below = (zeros, ones, weight, at), (first, total)
        self.near = ((context[first] >> (8 * (depth - 1))) << level) | self.before[first]
        self.top = zeros, ones, total

    def chances(self, top: dict[int, np.ndarray], level: int) -> np.ndarray:
        """The probability of each key's bit. ``top``: rows of the shorter contexts' nodes by level."""
        rows = top[level]
        total, weight = weigh(*rows[:, 1:].T)
        node = rows[:, 0].astype(np.int64)
        root, at = np.unique(node & ((1 << level) - 1), return_inverse=True)
        sums = [np.bincount(at, x, len(root)) for x in (rows[:, 1], rows[:, 2], total)]
        shallow = [(sums[0], sums[1], weigh(*sums)[1], np.searchsorted(root, self.before)),
                   (rows[:, 1], rows[:, 2], weight, np.searchsorted(node, self.near)[self.nodes[2][3]])]
        chance = np.full(len(self.bit), 0.5)
        for zeros, ones, share, where in [*(self.nodes[d] for d in sorted(self.nodes, reverse=True)), shallow[1], shallow[0]]:
            own = (np.where(self.bit == 1, ones[where], zeros[where]) + 0.5) / (zeros + ones + 1)[where]
            chance = share[where] * own + (1 - share[where]) * chance
        return chance


def contexts(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of each text and for its end, and where each text's begin. Texts start after ``depth`` end bytes."""
    padded = np.concatenate([np.full(depth, END, np.uint8), np.insert(data, np.repeat(offsets[1:], depth), END)])
    size = len(padded) - depth
    keys = padded[depth - 1 : depth - 1 + size].astype(np.uint64)
    for back in [*range(2, depth + 1), 0]:
        keys <<= np.uint64(8)
        keys |= padded[depth - back : depth - back + size]
    # Of the end bytes after a text, the first is told, the others only part texts.
    spare = (offsets[1:] + np.arange(len(offsets) - 1) * depth)[:, None] + np.arange(1, depth)
    return np.delete(keys, spare.reshape(-1)), offsets + np.arange(len(offsets))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def score_texts(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id", depth: int = 5, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Score every text by the documents for which ``training`` holds (null counts as true).

    Capitals A to Z count as small letters. Adds, replacing columns of these names:

    - ``score``: log10 probability of the text's bytes and its end by the context tree
    - ``bits_per_byte``: the same as code length
    - ``n_tokens``: words and one end; ``n_known``: those that a training text has
    - ``train_tokens``: tokens of all training texts
    - ``base_score``: log10 probability by token counts, one added to each

    Null texts count as empty. Without a training text every choice is even. Blocks of
    documents ask for their distinct contexts and words, so what is gathered grows with the
    texts, and no model has to fit one machine.
    """
    added = ["score", "bits_per_byte", "n_tokens", "n_known", "train_tokens", "base_score"]
    blocked, n = blocks.in_blocks(docs, text, key, block_bytes, F.coalesce(training, F.lit(True)))

    def parts(table: pa.Table):
        """Portions of a block: its rows, words, contexts, and where each text's begin."""
        for batch in tokens.portions(table.to_batches(), "text", PORTION):
            data, offsets = tokens.text_bytes(batch["text"])
            data = tokens.LOWER[data]
            starts, ends, first = tokens.word_spans(data, offsets)
            yield batch, tokens.hash_spans(data, starts, ends) | WORD | np.uint64(1), first, *contexts(data, offsets, depth)

    def ask(table: pa.Table) -> pa.Table:
        words, grams = [], []
        for batch, hashes, first, keys, begins in parts(table):
            train = batch["mark"].to_numpy(zero_copy_only=False)
            words += [tokens.count(hashes, np.repeat(train, np.diff(first))), (np.array([WORD]), np.array([train.sum()]))]
            grams.append(tokens.count(keys, np.repeat(train, np.diff(begins))))
        (words, known), (grams, counts) = merged(words), merged(grams)
        # Contexts that share their two nearest bytes meet in one bucket, with all that is below them.
        near = n + (tokens.mix(grams >> np.uint64(8 * depth - 8)) % np.uint64(n)).astype(np.int64)
        bucket = np.concatenate([(words % np.uint64(n)).astype(np.int64), near])
        return blocks.pack(blocks.number(table), np.concatenate([words, grams]), np.concatenate([known, counts]), n, bucket)

    def top(table: pa.Table) -> pa.Table:
        """What shorter contexts need to know of those in this bucket. For words, at level -1: tokens, and distinct ones."""
        keys, counts = merged([blocks.unpack(table)[:2]])
        if table["_bucket"][0].as_py() < n:
            rows = [(np.full(1, -1), np.zeros(1), np.array([counts.sum()]), np.array([(counts > 0).sum()]), np.zeros(1))]
        else:
            rows = []
            for level in range(8):
                found = Level(keys, counts, depth, level)
                node, at = np.unique(found.near, return_inverse=True)
                rows.append((np.full(len(node), level), node, *(np.bincount(at, x, len(node)) for x in found.top)))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
        kinds = [pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        return pa.table([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds, strict=True)], ["level", "node", "zeros", "ones", "inner"])

    def settle(table: pa.Table, tops: pa.Table) -> pa.Table:
        if not table.num_rows:
            return blocks.replies(table, *(np.zeros(0, np.int64),) * 3)
        keys, counts, rows = blocks.unpack(table)
        every, total = merged([(keys, counts)])
        if table["_bucket"][0].as_py() < n:
            value = total.astype(np.float64)
        else:
            told = tops["tops"].combine_chunks().flatten()
            told = np.stack([told.field(c).to_numpy().astype(np.float64) for c in ("level", "node", "zeros", "ones", "inner")], axis=1)
            told = told[np.lexsort((told[:, 1], told[:, 0]))]
            by_level = {x: told[told[:, 0] == x, 1:] for x in range(8)}
            value = sum(np.log10(Level(every, total, depth, x).chances(by_level, x)) for x in range(8))
            value = value.astype(np.float32).astype(np.float64)  # seven digits travel in half the space
        return blocks.replies(table, keys, value[np.searchsorted(every, keys)], rows)

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        told, values = blocks.unpack(answered, np.float64)[:2]
        order = np.argsort(told)
        told, values = told[order], values[order]
        known = tokens.Lookup(told, values)
        end = values[np.searchsorted(told, WORD)]
        out = []
        for batch, hashes, first, keys, begins in parts(table):
            seen = known[hashes]
            sums = lambda x, at: np.diff(np.append(0, np.cumsum(x))[at])
            out.append(pa.table({
                "text": batch["text"], "row": batch["row"],
                "score": sums(known[keys], begins),
                "n_bytes": np.diff(begins),
                "n_tokens": np.diff(first) + 1,
                "n_known": sums((seen > 0).astype(np.int64), first) + int(end > 0),
                "counted": sums(np.log10(seen + 1), first) + np.log10(end + 1),
            }))
        return pa.concat_tables(out)

    asked = blocked.groupBy("_block").applyInArrow(ask, blocks.ASKED)
    tops = asked.groupBy("_bucket").applyInArrow(top, TOP).groupBy("level", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "inner")])
    # At most 256 contexts of one byte with 255 nodes each.
    told = tops.where("level >= 0").agg(F.collect_list(F.struct("*")).alias("tops")).select("tops", F.explode(F.sequence(F.lit(n), F.lit(2 * n - 1))).alias("_bucket"))
    answers = asked.groupBy("_bucket").cogroup(told.groupBy("_bucket")).applyInArrow(settle, blocks.ANSWERED)
    schema = T.StructType([T.StructField("text", T.StringType()), blocked.schema["row"]])
    for c, kind in (("score", "double"), ("n_bytes", "long"), ("n_tokens", "long"), ("n_known", "long"), ("counted", "double")):
        schema = schema.add(c, kind)
    scored = blocks.meet(blocked, answers, score, schema)
    total = lambda c: F.coalesce(tops.where("level = -1").agg(F.sum(c)).scalar(), F.lit(0.0))
    found = (
        scored.withColumn("train_tokens", total("zeros").cast("long"))
        .withColumn("bits_per_byte", -F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes"))
        .withColumn("base_score", F.col("counted") - F.col("n_tokens") * F.log10(F.col("train_tokens") + total("ones") + 1))
    )
    return blocks.rows_again(found, docs, text, *added)
