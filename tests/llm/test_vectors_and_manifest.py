"""The dataset manifest, nearest neighbours and whitening against brute force on small made-up rows."""

import hashlib
import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import bit_codes, merkle, vectors, whitening

ODD = [None, [], [0.0, 0.0, 0.0], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0, 2.0]]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_tree(nodes, fanout):
    """The root of ``nodes`` and each one's siblings on the way there."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + fanout, len(nodes))) for s in range(0, len(nodes), fanout)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    proofs[leaf] += "".join(nodes[k] for k in run if k != j)
        nodes, below = [sha("".join(nodes[j] for j in run)) for run in runs], [sum((below[j] for j in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 2), (16, 2)])
def test_manifest_equals_trees_built_by_hand(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "FANOUT", fanout)
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", fanout**levels)
    sizes = {None: 1, "": 2, "a": 47, "b": 16, "z": 5, "é": 29, "漢": 9}
    rows = [(i, s, None if i % 7 == 0 else f"Text é {i // 2}", "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, node string").repartition(5)
    found = {r.doc_id: r for r in merkle.manifest(docs, merkle.digest("doc_id", "text")).withColumn("up", merkle.folded("leaf", "proof")).collect()}
    assert len(found) == len(rows)

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    trees = [list(own) for _, own in groupby(rows, key=lambda r: r[1])]
    built = [brute_tree([leaf(r) for r in own], fanout) for own in trees]
    root, above = brute_tree([b[0] for b in built], fanout)
    for own, (subroot, proofs), top in zip(trees, built, above):
        for row, proof in zip(own, proofs):
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root, r.up) == (leaf(row), subroot, root, root)
            assert "".join(s.others for s in r.proof) == proof + top


def test_manifest_shows_changes_and_takes_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, "b", "")], "doc_id long, source string, text string")
    found = merkle.manifest(docs, merkle.digest("text"), keep={"changed": merkle.digest(F.concat("text", F.lit("!")))})
    rows = found.select("root", merkle.folded("leaf", "proof").alias("same"), merkle.folded("changed", "proof").alias("other"), "changed").collect()
    assert len(rows) == 5 and all(r.same == r.root for r in rows)
    assert sum(r.other == r.root for r in rows) == 1  # the null text, which a suffix leaves null
    assert merkle.manifest(docs.limit(0), merkle.digest("text")).collect() == []
    alone = merkle.manifest(docs.where("doc_id = 2"), merkle.digest("text")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []


def vector_frame(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    listed = [(i, None if v is None else [None if c is None else float(c) for c in v], None, None) for i, v in enumerate(rows)]
    return spark.createDataFrame(listed, "vec_id long, embedding array<float>, code string, x string")


def test_neighbours_equal_an_exact_search(spark, monkeypatch):
    monkeypatch.setattr(bit_codes, "INDEX_BLOCK", 150)
    monkeypatch.setattr(bit_codes, "QUERY_BLOCK", 20)
    random = np.random.default_rng(3)
    points = (random.standard_normal((600, 24)) * random.uniform(0.2, 3, (600, 1)) + 1).astype(np.float32)
    points[100:160] = points[100]  # copies tie
    rows = bit_codes.usable(vector_frame(spark, [*points, *[v and v * 8 for v in ODD]]), "embedding")
    index = bit_codes.build(rows, "vec_id", "embedding")
    found = bit_codes.search(index, index.codes.where("id % 10 = 0").select("id", "vector"), 20).collect()
    assert len(found) == 60 * 20
    hits = 0
    for query in range(0, 600, 10):
        scores = (points.astype(float) * points[query].astype(float)).sum(1)
        order = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], rtol=1e-12)
        hits += len(set(order) & {r.vec_id for r in own})
        if query == 100:
            assert [r.vec_id for r in own] == order
    assert hits >= 0.99 * len(found)


def test_neighbours_of_few_or_no_vectors(spark):
    assert bit_codes.build(bit_codes.usable(vector_frame(spark, ODD[:6]), "embedding"), "vec_id", "embedding") is None
    index = bit_codes.build(bit_codes.usable(vector_frame(spark, [[1, 2], [1, 2], [3, 4], None]), "embedding"), "vec_id", "embedding")
    found = bit_codes.search(index, index.codes.select("id", "vector"), 20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 2, 11.0), (0, 1, 5.0), (1, 2, 11.0), (1, 0, 5.0), (2, 0, 11.0), (2, 1, 11.0)]


def test_whitening_equals_a_full_decomposition(spark):
    random = np.random.default_rng(4)
    points = (random.standard_normal((300, 40)) * np.linspace(3, 0.5, 40)).astype(np.float32)
    points[50:90] = points[50]  # a distinct vector counts once
    whole = whitening.whole_vectors(vector_frame(spark, [*points, *ODD]).drop("x"), "embedding")
    model = whitening.fit(whole)
    rows = whitening.whiten(whole, model, "vec_id").collect()
    x = np.floor(256 * points.astype(float))
    fit = np.unique(x, axis=0)
    values, vectors_ = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(0)) @ vectors_[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.zeros((300, 4))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (len(fit), sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(0))))
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    assert len(rows) == 1200
    assert np.allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-9)


def test_whitening_of_few_or_flat_vectors(spark):
    whole = whitening.whole_vectors(vector_frame(spark, [[1, 2], [3, 6], [1, 2]]).drop("x"), "embedding")
    rows = whitening.whiten(whole, whitening.fit(whole), "vec_id").collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in rows) == [(0, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    equal = whitening.whole_vectors(vector_frame(spark, [[1, 2], [1, 2]]).drop("x"), "embedding")
    assert whitening.whiten(equal, whitening.fit(equal), "vec_id").collect() == []
    assert whitening.fit(whitening.whole_vectors(vector_frame(spark, ODD[:2]).drop("x"), "embedding")) is None


def test_deviations_beyond_long(spark):
    x, count = np.array([[1 << 39, 0], [3, 4]]), 1 << 26
    apart, squares = whitening.deviations(x, count, [0, 0])
    assert apart[0, 0] == count << 39 and squares == [None, 25 << 52]


def test_vectors_of_the_usual_length(spark):
    rows, length = vectors.same_length(vector_frame(spark, [[1], [1, 2], [3, 4], [5, 6, 7]]), "embedding")
    assert length == 2 and rows.count() == 2
