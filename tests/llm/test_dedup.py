"""Passage, line and near-duplicate removal against direct versions of their definitions."""

import random
from collections import Counter

import pytest

from framewise.llm import lines, near, substrings

LAST = (1 << 63) - 1


def words(text):
    return (text or "").encode().split()


def test_passages_match_a_direct_search(docs, rows):
    first: dict = {}
    for d, t, *_ in rows:
        w, d = words(t), LAST if d is None else d
        for i in range(len(w) - 12):
            run = tuple(w[i : i + 13])
            first[run] = min(first.get(run, LAST), d)
    expected = []
    for d, t, *_ in rows:
        w = words(t)
        gone = set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < (LAST if d is None else d):
                gone.update(range(i, i + 13))
        expected.append((d, b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    assert any(x[3] for x in expected)
    for size in (2_000, 1 << 23):
        found = substrings.remove_repeated_passages(docs, block_bytes=size)
        assert found.columns == ["doc_id", "text", "source", "row", "n_words", "n_removed"]
        got = [(r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()]
        assert Counter(got) == Counter(expected)


def test_repeated_lines_go_but_for_the_first(spark):
    shared = "\n".join(f"line {i} of a passage" for i in range(40))
    texts = {1: shared, 2: "own start\n" + shared + "\nown end", 3: "a\nb\nc", 4: None, 5: "", 6: shared + "\n" + shared}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in lines.remove_repeated_chunks(docs, block_bytes=500).collect()}
    assert got[1].text == shared.split("\n", 1)[0] + got[1].text[len("line 0 of a passage"):]
    left = "\n".join(got[d].text for d in texts)
    for line in shared.split("\n")[8:-8]:  # away from the passage's ends, boundaries agree
        assert left.count(line + "\n") == 1
    assert got[2].text.startswith("own start") and got[2].text.endswith("own end")
    assert (got[3].text, got[4].text, got[5].text) == ("a\nb\nc", "", "")
    assert all(got[d].n_lines == (texts[d] or "").count("\n") + 1 for d in texts)


@pytest.mark.parametrize("spacing", [1, 2, 4])
def test_exact_copies_and_short_passages_go_whole(spark, spacing):
    passages = {n: [f"passage {n} has line {i}" for i in range(n)] for n in range(spacing + 1, 9)}
    own = lambda d: [f"document {d} alone has line {i}" for i in range(3)]
    texts = {n: "\n".join([*own(n), *p, *own(-n)]) for n, p in passages.items()}
    expected = dict(texts)
    for n, p in passages.items():
        texts[10 + n] = "\n".join([*own(10 + n), "", *p, "", *own(-10 - n)])
        expected[10 + n] = "\n".join([*own(10 + n), "", *own(-10 - n)])
        texts[20 + n], expected[20 + n] = texts[n], ""
        texts[30 + n], expected[30 + n] = "\n" + "\n".join(p) + "\n\n", ""
    texts[50] = expected[50] = "one line\n\n" + passages[6][1] + "\nanother line"  # a single shared line is no run
    texts[51], expected[51] = "x\ny\nx\ny\nx\ny", "x\ny"
    texts[52], expected[52] = "z\nz\nz", "z\nz\nz"
    texts |= {60 + i: " \n" * i for i in range(20)}
    expected |= {60 + i: " \n" * i for i in range(20)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for size in (300, 1 << 23):
        got = lines.remove_repeated_chunks(docs, spacing=spacing, block_bytes=size).collect()
        assert {r.doc_id: r.text for r in got} == expected
        assert all(r.n_lines == texts[r.doc_id].count("\n") + 1 for r in got)


def test_shared_runs_match_a_direct_search(spark):
    draw = random.Random(11)
    texts = [[f"{draw.choice('abcdefghijkl')}{draw.choice('xyz')}" for _ in range(draw.randint(0, 14))] for _ in range(150)]
    firsts: dict = {}
    for size in (2, 3):
        for d, t in enumerate(texts):
            for i in range(len(t) - size + 1):
                firsts.setdefault(tuple(t[i : i + size]), (d, i))

    def left(d: int, size: int) -> list[str]:
        """The lines of a document outside runs of ``size`` lines that came before."""
        t, gone = texts[d], set()
        for i in range(len(t) - size + 1):
            first, at = firsts[tuple(t[i : i + size])]
            if first < d or i - at >= size:
                gone.update(range(i, i + size))
        return [x for i, x in enumerate(t) if i not in gone]

    docs = spark.createDataFrame([(d, "\n".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    found = {spacing: {r.doc_id: r.text.split("\n") if r.text else [] for r in lines.remove_repeated_chunks(docs, spacing=spacing, block_bytes=400).collect()} for spacing in (1, 2)}
    assert found[1] == {d: left(d, 2) for d in range(len(texts))}
    within = lambda few, many: all(x in iter_many for iter_many in [iter(many)] for x in few)  # in order
    assert all(within(left(d, 2), found[2][d]) and within(found[2][d], left(d, 3)) for d in range(len(texts)) if len(set(texts[d])) == len(texts[d]))


def test_chunks_that_only_share_a_hash_stay(spark, monkeypatch):
    from framewise.llm import tokens

    real = tokens.hash_spans
    monkeypatch.setattr(tokens, "hash_spans", lambda data, starts, ends: real(data, starts, ends) % 7)
    texts = [(i, f"first {i}\nsecond {i}\nthird {i}") for i in range(30)]
    got = lines.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == texts


def test_near_duplicates_match_a_direct_comparison(docs, rows):
    def grams(text):
        w = words(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for _, t, *_ in rows]
    keys = [LAST if r[0] is None else r[0] for r in rows]
    linked = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    classes = []
    for i in range(len(rows)):
        seen, todo = set(), [i]
        while todo:
            x = todo.pop()
            if x not in seen:
                seen.add(x)
                todo += linked[x]
        classes.append(min(keys[x] for x in seen))
    got = Counter((r.doc_id, r.class_id, r.n_links) for r in near.near_duplicates(docs).collect())
    assert got == Counter((rows[i][0], classes[i], len(linked[i])) for i in range(len(rows)))
    kept = near.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == set(classes) - {LAST}


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near, "TILE_ROWS", 8)
    base = [f"w{i}" for i in range(100)]
    texts = [(i, " ".join([*base[:i], "other", *base[i + 1 :]])) for i in range(40)]  # any two share over 80 %
    got = near.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_empty_tables(empty):
    assert substrings.remove_repeated_passages(empty).count() == 0
    assert lines.remove_repeated_chunks(empty).count() == 0
    assert near.near_duplicates(empty).count() == 0
    assert near.keep_one(empty).count() == 0
