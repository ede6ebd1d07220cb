"""Language model, search, token storage, mixing and packing."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from framewise.llm import language_model, packing, search, token_files


def context_tree(train: list[bytes], tests: list[bytes], depth: int) -> list[float]:
    """The definition, node by node."""
    nodes, longer, known = defaultdict(lambda: [0, 0]), defaultdict(set), {}

    def bits(text):
        text = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(text)):
            for j in range(8):
                yield text[i - depth : i][::-1], (j, text[i] >> (8 - j)), (text[i] >> (7 - j)) & 1

    for text in train:
        for context, place, bit in bits(text):
            for d in range(depth + 1):
                nodes[context[:d], place][bit] += 1
                if d:
                    longer[context[: d - 1], place].add(context[:d])
    own = lambda n: math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.lgamma(sum(n) + 1) - math.log(math.pi)

    def weighted(context, place):
        if (context, place) not in known:
            n = nodes.get((context, place), [0, 0])
            inner = sum(weighted(c, place) for c in longer.get((context, place), ()))
            known[context, place] = own(n) if len(context) == depth else np.logaddexp(own(n), inner) - math.log(2)
        return known[context, place]

    scores = []
    for text in tests:
        score = 0.0
        for context, place, bit in bits(text):
            for d in range(depth, -1, -1):
                n = nodes.get((context[:d], place), [0, 0])
                here = (n[bit] + 0.5) / (sum(n) + 1)
                share = 1 if d == depth else math.exp(own(n) - math.log(2) - weighted(context[:d], place))
                chance = share * here + (1 - share) * (chance if share < 1 else 0)
            score += math.log10(chance)
        scores.append(score)
    return scores


def test_scores_match_the_definition(spark, docs, rows, empty):
    short = [(i, (t or "")[:150] if i % 4 else t and t[:150]) for i, (_, t, *_) in enumerate(rows)]
    table = spark.createDataFrame(short, "doc_id long, text string")
    found = language_model.score_texts(table, F.col("doc_id") % 3 != 0, depth=3, block_bytes=1000).orderBy("doc_id").collect()
    texts = [(t or "").encode().lower() for _, t in short]
    expected = context_tree([t for i, t in enumerate(texts) if i % 3], texts, 3)
    assert [r.score for r in found] == pytest.approx(expected, rel=1e-6)
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for r, t in zip(found, texts, strict=True):
        each = [counts[w] for w in [*t.split(), None]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(each), sum(c > 0 for c in each), n)
        assert r.base_score == pytest.approx(sum(math.log10((c + 1) / (n + v + 1)) for c in each))
    assert language_model.score_texts(docs, F.lit(None).cast("boolean")).count() == len(rows)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("shard", [8192, 30])
def test_search_matches_all_products(spark, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "FAN_IN", 2)
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.integers(-2, 3, 4) / 8]) for i in range(200)]  # many ties
    odd = [(1000, None), (1050, [1.0, None, 0.0, 0.0]), (1100, [float("nan"), 0.0, 0.0, 0.0]), (1150, [float("inf"), 0.0, 0.0, 0.0]), (1200, []), (1250, [1.0])]
    again = [*vectors[:60], vectors[50], (100, [9.0] * 4)]  # repeated rows, and another vector of a query's key
    got = search.best_matches(spark.createDataFrame(vectors + odd + again, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    expected = set()
    for q in range(0, 200, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        expected |= {(q, n, i, scores[i]) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_search_broadcasts_no_vectors(spark, scratch_dir):
    spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") / 200, F.lit(0.5)).alias("embedding")).write.parquet(f"{scratch_dir}/vectors")
    found = search.best_matches(spark.read.parquet(f"{scratch_dir}/vectors"), F.col("vec_id") % 50 == 0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.where("query_id = 50 and rank = 1").first().vec_id == 199


def test_stored_tokens_come_back(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(50, "İstanbul ΣΑΣ 　x don't\u0085WE'LL 12 <|endoftext|>x e ́")], "doc_id long, text string")
    some = docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(odd)
    token_files.write_tokens(some, f"{scratch_dir}/tokens", file, end_id=2)
    got = {r.key: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect()}
    start, tokenizer = 0, Tokenizer.from_file(file)
    for r in some.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert got.pop(r.doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_any_range_of_packed_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for a, b in ((0, 1000), (37, 901), (5, 6), (999, 1000)):
        assert (token_files.unpack(packed, bits, a, b) == ids[a:b]).all()


@pytest.mark.parametrize("lengths", [(2048, 4096, 8192), (16, 50)])
def test_packing_places_every_token_once(spark, docs, rows, empty, lengths):
    sizes = [(i, (i * 7919) % 61 - 1) for i in range(3000)] + [(5000, 20_000), (5001, None)]
    got = packing.pack_documents(spark.createDataFrame(sizes, "doc_id long, n int"), "n", lengths=lengths).toPandas()
    assert got.groupby("doc_id").length.sum().to_dict() == {d: n for d, n in sizes if n and n > 0}
    got = got.sort_values(["sequence", "position"])
    inner = got.groupby("sequence").length
    assert (inner.cumsum() - got.length == got.position).all()
    used, given = inner.sum(), got.groupby("sequence").sequence_length.agg(["min", "max"])
    assert (given["min"] == given["max"]).all() and (used <= given["min"]).all()
    assert all(g == min(x for x in lengths if x >= u) for u, g in zip(used, given["min"], strict=True))
    assert used.sum() / given["min"].sum() > 0.97
    texts = packing.packed_texts(docs, lengths=lengths).collect()
    assert sum(r.used for r in texts) == sum(len((t or "").encode().split()) + 1 for _, t, *_ in rows)
    pieces = sorted((p.doc_id, p.start, p.text) for r in texts for p in r.pieces if p.doc_id is not None and p.doc_id != 3)
    whole = defaultdict(list)
    for d, _, t in pieces:
        whole[d] += t.split(" ") if t else []
    assert whole == {d: [w.decode() for w in (t or "").encode().split()] for d, t, *_ in rows if d is not None and d != 3}
    assert packing.packed_texts(empty).count() == 0


def test_places_do_not_depend_on_the_order_of_rows(spark):
    pieces = [(1, 16 * i, 16) for i in range(50)]
    same_key = [(7, " ".join([f"w{i}"] * 15)) for i in range(50)]
    places = []
    for step in (1, -1):
        cut = spark.createDataFrame(pieces[::step], "doc_id long, begin long, n long").coalesce(1)
        found = packing.pack_documents(cut, "n", lengths=(16, 50), begin="begin").collect()
        assert all(r.start == r.begin for r in found)
        texts = packing.packed_texts(spark.createDataFrame(same_key[::step], "doc_id long, text string").coalesce(1), lengths=(16, 50)).collect()
        places.append((sorted((r.start, r.sequence, r.position) for r in found), sorted((p.text, r.sequence, p.position) for r in texts for p in r.pieces)))
    assert places[0] == places[1]
