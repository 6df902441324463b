"""The Merkle manifest, whitening and toxicity scores against plain Python on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import merkle, toxicity, whitening

# ---------------------------------------------------------------- Merkle manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and every node's siblings, level by level."""
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for own, place in zip(steps, places, strict=True):
            run = runs[place // 8]
            own.append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
        nodes, places = [digest(*run) for run in runs], [p // 8 for p in places]
    return nodes[0], steps


def test_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, "é", None, "")], "id bigint, a string, b string, c string")
    assert row.select(merkle.row_digest(*(F.col(c) for c in row.columns))).first()[0] == digest("1:7", "2:é", "-", "0:")


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 8, "a": 9, "b": 65, "B": 700, "é": 3, "long": 2, "x": 1, "y": 1}  # two levels of groups
    rows = [(i, lang, f"t{i}", "x") for lang, n in sizes.items() for i in random.Random(str(lang)).sample(range(-(10**6), 10**6), n)]
    leaves = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, root_ string").withColumn("leaf", F.sha2("text", 256))
    got = {(r.lang, r.doc_id): r for r in merkle.add_proofs(leaves, "lang", "doc_id").withColumn("again", merkle.folded(F.col("leaf"), F.col("steps"))).withColumn("proof", merkle.proof_digest(F.col("steps"))).collect()}
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    members = {lang: sorted((i, t) for i, x, t, _ in rows if x == lang) for lang in sizes}
    trees = {lang: plain_tree([digest(t) for _, t in members[lang]]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    for lang, above in zip(order, upper, strict=True):
        for (i, _), steps in zip(members[lang], trees[lang][1], strict=True):
            row = got[lang, i]
            assert (row.subroot, row.root, row.again) == (trees[lang][0], root, root)
            assert [tuple(s) for s in row.steps] == steps + above
            assert row.proof == digest(*(b + a for b, a in steps + above))


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    seen = merkle.add_proofs(rows, "lang", "doc_id").withColumn("seen", F.when(F.col("doc_id") == 5, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")))
    wrong = seen.where(merkle.folded(F.col("seen"), F.col("steps")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [5]


def test_manifest_of_no_row_one_row_and_equal_rows(spark):
    leaves = spark.createDataFrame([(1, None, "d")], "doc_id bigint, lang string, leaf string")
    assert merkle.add_proofs(leaves.limit(0), "lang", "doc_id").count() == 0
    only = merkle.add_proofs(leaves, "lang", "doc_id").first()
    assert (only.root, only.subroot, only.steps) == ("d", "d", [])
    twice = merkle.add_proofs(leaves.unionByName(leaves), "lang", "doc_id").collect()
    assert [r.root for r in twice] == [digest("d", "d")] * 2


# ---------------------------------------------------------------- whitening


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(3)
    values = np.array([9, 9 - 1e-7, 9 - 2e-7, 4, 4, 1, 1e-3, 0], whitening.WIDE)
    turn = np.linalg.qr(rng.normal(size=(8, 8)))[0].astype(whitening.WIDE)
    for _ in range(3):  # orthogonal to extended precision
        turn = turn @ (3 * np.eye(8) - turn.T @ turn) / 2
    found, vectors = whitening.eigenvectors((turn * values) @ turn.T)
    assert np.abs(found - values).max() < 1e-17
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-17
    single = [0, 1, 2, 5, 6, 7]
    assert np.abs(np.abs((vectors * turn).sum(0))[single] - 1).max() < 1e-14


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, n string")


def test_whitening_counts_equal_vectors_once_and_drops_unusable_ones(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0.2] + 8).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate([*good, *[good[0]] * 40])]
    odd = [(900, None, 1, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], 1, "x"), (902, [float("nan")] * 5, 1, "x"), (903, [float("inf")] * 5, 1, "x"), (904, [1.0], 1, "x"), (905, [], 1, "x")]
    vectors = whitening.whole_vectors(embeddings(spark, rows + odd))
    got = whitening.whiten(vectors, whitening.fit_whitening(vectors)).toPandas()
    x = np.floor(256 * np.array([r[1] for r in rows]))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x - fit.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(100))
    assert np.abs(table.values * np.sign((table.values * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(got[got.vec_id == 0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {len(fit)}
    exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(0), strict=True)) for v in x]
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == exact


def test_whitening_without_vectors_and_without_variance(spark):
    nothing = whitening.whole_vectors(embeddings(spark, [(1, None, 1, "x")]))
    assert whitening.whiten(nothing, whitening.fit_whitening(nothing)).count() == 0
    equal = whitening.whole_vectors(embeddings(spark, [(i, [1.0, 2.0], 1, "x") for i in range(3)]))
    rows = whitening.whiten(equal, whitening.fit_whitening(equal)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in rows] == [(1, 0, None, 0.0)] * 6


def test_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(10**9, np.array([0], np.int64), np.ones((1, 1)), np.ones(1))
    assert model.deviations(np.array([[2], [3], [4], [10**6]])) == [4 * 10**18, 9 * 10**18, None, None]


# ---------------------------------------------------------------- toxicity


@pytest.fixture(scope="module")
def posts():
    """Made-up texts; every fifth holds a few words that stand in for insults, in changing forms."""
    rng = random.Random(9)
    rows = []
    for i in range(900):
        words = [rng.choice("abcdefgh") + rng.choice(["ola", "erit", "unde", "imas"]) * rng.randint(1, 2) for _ in range(rng.choice([5, 40, 300]))]
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Grumbl", "skronk"]) + rng.choice(["", "s", "ed", "ing", "erei", "é"]))
        rows.append((i, " ".join(words), int(i % 5 == 0), "x"))
    return rows


def test_toxic_posts_are_found_and_others_left_alone(spark, posts):
    docs = spark.createDataFrame(posts, "doc_id bigint, text string, truth int, score string")
    labels = docs.where("doc_id % 3 = 0 and doc_id < 600").select("doc_id", F.col("truth").alias("toxic"))
    model = toxicity.train_toxicity(docs.where("doc_id < 600"), labels.unionByName(labels))
    held = toxicity.score_texts(docs.where("doc_id >= 600"), model, keep=("truth",)).toPandas()
    assert held[held.truth == 1].predicted.mean() > 0.9
    assert held[held.truth == 0].predicted.mean() < 0.02
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?!"), (4, "skronking " + "ola " * 400_000 + "grumbled skronks"), (5, "GRUMBLS skronk grumbl skronked")], "doc_id bigint, text string")
    scores = {r.doc_id: (r.score, r.predicted) for r in toxicity.score_texts(odd, model).collect()}
    assert scores[1] == scores[2] == scores[3] and scores[1][1] == 0
    assert scores[4][1] == scores[5][1] == 1


def test_toxicity_without_rows_or_confirmed_texts(spark, posts):
    docs = spark.createDataFrame(posts[:4], "doc_id bigint, text string, truth int, score string")
    labels = spark.createDataFrame([(0, None), (1, 0), (99, 1)], "doc_id bigint, toxic int")
    for rows, known in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        scored = toxicity.score_texts(rows, toxicity.train_toxicity(rows, known)).collect()
        assert len(scored) == rows.count() and all((r.score, r.predicted) == (0.0, 0) for r in scored)


def test_one_confirmed_text_is_enough_to_train(spark, posts):
    docs = spark.createDataFrame(posts[:1], "doc_id bigint, text string, truth int, score string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([(0, 1)], "doc_id bigint, toxic int"))
    assert toxicity.score_texts(docs, model).count() == 1
