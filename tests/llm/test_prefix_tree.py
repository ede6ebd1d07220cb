"""The tree of shared beginnings and running totals along lists, against direct versions."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from framewise.llm import list_ranking, prefix_tree


def tree_by_definition(talks: dict[int, list[tuple[str, str]]]) -> dict:
    below, members, leaves, saved, found = defaultdict(set), defaultdict(list), {}, {}, {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        found[min(members[node]), len(node)] = (above, len(members[node]), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize(("part", "one_task"), [(4096, 50_000), (3, 20)])
def test_tree_matches_its_definition(spark, monkeypatch, part, one_task):
    """Invented conversations; small parts make every group one of several parts."""
    monkeypatch.setattr(prefix_tree, "PART", part)
    draw = random.Random(part)
    word = lambda: draw.choice(["yes", "no", "é", "", None])
    talks = {c: [(draw.choice(["user", None]), word()) for _ in range(draw.choice([1, 2, 3, 5, 20]))] for c in range(60)}
    talks |= {c: [("user", "hello")] * 3 for c in range(100, 130)} | {200: talks[7] + talks[8], 201: [], 202: [], 203: [("x", "same")] * 40}
    rows = [(c, i if i else None, r, t, "extra") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {(r[0], r[1]): tuple(r[2:]) for r in prefix_tree.prefix_tree(turns, ids, one_task).collect()}
    assert got == tree_by_definition({c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()})


def test_ties_nulls_and_no_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", "a"), (2, 5, "user", "a"), (None, None, None, None)]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_tree.prefix_tree(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 2, ((1 << 63) - 1, 1): 1}
    assert prefix_tree.prefix_tree(spark.createDataFrame([], schema)).count() == 0


def test_texts_are_read_once(spark):
    """Depths and hashes of beginnings take several passes over the turns, none of which needs their text."""
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, None, None), (2, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    found = prefix_tree.beginnings(turns)
    assert "octet_length" not in found._jdf.queryExecution().toString()
    assert sorted((r.conv, r.depth, r.size) for r in found.collect()) == [(1, 1, 1), (1, 2, 0), (2, 1, 1)]


def test_branches_of_a_common_beginning_are_dealt_out(spark):
    """Thousands of conversations may go on differently after the same greeting."""
    paths = spark.range(2500).selectExpr("id AS conv", "1L AS top", "struct(xxhash64(id) AS a, id AS b) AS id", "struct(7L AS a, 7L AS b) AS parent")
    sizes = [r["count"] for r in prefix_tree.siblings_in_parts(paths).groupBy("parent", "_part").count().collect()]
    assert sum(sizes) == 2500 and len(sizes) <= 51 and max(sizes) < 100


def test_totals_along_lists(spark):
    draw = random.Random(4)
    ids = draw.sample(range(10_000), 500)
    lists = [ids[:300], ids[300:499], ids[499:]]
    weight = {i: draw.randrange(9) for i in ids}
    links = [((i, -i), None if j is None else (j, -j), weight[i], 1) for one in lists for i, j in zip(one, [*one[1:], None], strict=True)]
    table = spark.createDataFrame(links, "id struct<a:long,b:long>, next struct<a:long,b:long>, w long, n long")
    expected = {i: (sum(weight[x] for x in one[:k]), k) for one in lists for k, i in enumerate(one)}
    for one_task in (1000, 100):
        assert {r.id.a: (r.w, r.n) for r in list_ranking.totals_before(table, "w", "n", one_task=one_task).collect()} == expected


def test_lists_without_an_end_are_refused(spark):
    """Such input is an error of the caller's; totals along it would mean nothing."""
    schema = "id struct<a:long,b:long>, next struct<a:long,b:long>, w long"
    for links in ([((1, 1), (2, 2), 1), ((2, 2), (1, 1), 1)], [((1, 1), (3, 3), 1), ((2, 2), None, 1)]):
        with pytest.raises(PythonException, match="lead to one other"):
            list_ranking.totals_before(spark.createDataFrame(links, schema), "w").collect()
