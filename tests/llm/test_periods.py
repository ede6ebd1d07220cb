"""Runs of repeated words against a direct search."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from framewise.llm import periods, tokens


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    """Start, length and shortest period of every longest stretch that holds its period twice."""
    found: dict = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def search(texts: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    flat = [x for i, t in enumerate(texts) for x in [*t, 1_000_000 + i]]
    got = periods.find_runs(tokens.mix(np.array(flat, np.uint64)), max(map(len, texts)))
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [[(int(s - b), int(e - s), int(p)) for s, e, p in got if b <= s < c] for b, c in zip(begins, begins[1:], strict=False)]


pieces = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 12))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(pieces, max_size=4), min_size=1, max_size=3))
def test_repeated_pieces(parts):
    texts = [[x for unit, times in text for x in unit * times][:700] for text in parts]
    assert search(texts) == [runs_by_definition(t) for t in texts]


def test_words_with_many_runs():
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [fibonacci[-1], [i.bit_count() % 2 for i in range(700)], [0] * 300, ([0] * 99 + [1]) * 2, ([1] + [0] * 99) * 2,
             ([0, 1] * 40 + [0]) * 2, [0, 1] * 100 + [1, 0] * 90, []]
    assert search(texts) == [runs_by_definition(t) for t in texts]


def test_documents_lose_what_repeats(spark, docs, rows, empty):
    draw = random.Random(5)
    phrase = [f"w{draw.randrange(1000)}" for _ in range(40)]
    more = [(100, " ".join(phrase * 3), None, None, None), (101, "a\n b\t" * 9 + "c", None, None, None), (102, "x y z " * 3 + "x y", None, None, None)]
    found = periods.collapse_runs(docs.union(spark.createDataFrame(more, docs.schema)))
    assert found.columns == ["doc_id", "text", "source", "row", "n_words", "runs"]
    expected = []
    for d, t, *_ in [*rows, *more]:
        words = (t or "").encode().split()
        if len(words) < 3000:  # the direct search is slow
            runs = [r for r in runs_by_definition(words) if r[1] >= 12]
            gone = {i for s, n, p in runs for i in range(s + p, s + n)}
            expected.append((d, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), tuple(runs)))
    got = [(r.doc_id, r.text, r.n_words, tuple(tuple(x) for x in r.runs)) for r in found.collect()]
    assert len(got) == len(rows) + len(more)
    got = [g for g in got if g[2] < 3000]
    assert Counter(got) == Counter(expected)
    kept = {g[0]: g[1] for g in got}
    assert kept[100] == " ".join(phrase) and kept[101] == "a b c" and kept[102] == "x y z x y z x y z x y"
    assert periods.collapse_runs(empty).count() == 0
