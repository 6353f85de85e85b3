import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import language_id, toxicity
from txnrisk.llm.vector_search import ByteIndexes, nearest, nearest_embeddings
from txnrisk.llm.words import NO_LETTER, Words


def test_held_out_languages(spark, data_dir):
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01")
    real = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(real.where("lang is not null"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() == real.count() and right > 0.97


def test_words_of_mixed_text():
    # Made-up text of three kinds of words.
    made = random.Random(2)
    kinds = {"aa": ["kado", "kelo", "kimu"], "bb": ["zorre", "zatte", "zulle"], "cc": ["éni", "éto", "éra"]}
    texts = [(" ".join(made.choices(w, k=40)), lang) for lang, w in kinds.items() for _ in range(30)]
    tagger = language_id.fit(texts, chains=300, rounds=60)
    words = Words(pa.array(["Kado kelo, kimu! zatte zulle zorre - éni éto"]), lower=True, gaps=NO_LETTER)
    assert [tagger.languages[k] for k in tagger.word_probabilities(words).argmax(axis=1)] == ["aa"] * 3 + ["bb"] * 3 + ["cc"] * 2


def test_forward_backward_equals_all_paths():
    made = np.random.default_rng(3)
    emit, trans = made.normal(size=(1, 4, 3)), made.normal(size=(3, 3))
    state, pairs = np.zeros((4, 3)), np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(emit[0, t, k] for t, k in enumerate(path)) + sum(trans[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            state[t, k] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    total = state[0].sum()
    got = language_id.forward_backward(emit, np.array([4]), trans)
    assert np.allclose(got[0][0], state / total) and np.allclose(got[1], pairs / total)


@pytest.mark.parametrize("operator", ["toxicity", "language"])
def test_odd_rows(documents, spark, operator):
    docs = documents([None, "", "123 ...", "word", "w " * 9000, "— € 🙂"])
    if operator == "toxicity":
        model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
        rows = toxicity.score(docs, model).collect()
        assert all(0 <= r.score <= 1 and r.predicted == 0 for r in rows)
    else:
        rows = language_id.identify(docs, language_id.train(docs)).orderBy("doc_id").collect()
        assert [r.lang_pred for r in rows] == ["und"] * 3 + ["en"] * 2 + ["und"]
    assert len(rows) == 6


def test_toxic_texts_go(documents, spark):
    # Made-up insults in every second text.
    docs = documents([("you zorgwit " if i % 2 else "a kind word ") * 3 + f"x{i}" for i in range(60)] + [None])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).where("doc_id < 40")
    kept = toxicity.without_toxic(docs, toxicity.train(docs, labels))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 60, 2), 60]


def test_held_out_toxicity(spark, data_dir):
    found = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    table = {(r.toxic, r.predicted): r["count"] for r in
             found.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert table[1, 1] / (table[1, 1] + table[1, 0]) > 0.8
    assert table.get((0, 1), 0) / (table[0, 0] + table.get((0, 1), 0)) < 0.02


def test_indexes_find_every_code_within_the_radius():
    codes = np.random.default_rng(0).integers(0, 256, (3000, 4), dtype=np.uint8)
    index = ByteIndexes(codes)
    for radius in range(0, 14):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(axis=1) <= radius)
        assert index.within(codes[5], radius).tolist() == expected.tolist()


def exact(rows, k):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = np.array(sorted(good))
    unit = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = unit @ unit.T
    return {int(i): [int(j) for j in ids[np.lexsort((ids, -near[r]))] if j != i][:k] for r, i in enumerate(ids)}


def test_recall_of_embeddings(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    expected = exact(rows, 5)
    got = {}
    for r in nearest_embeddings(spark, path).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {i for i in expected if i % 50 == 0}
    assert np.mean([len({*got[i]} & {*expected[i]}) / 5 for i in got]) > 0.95


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [2.0, 0.0]),
            (6, [1.0, 0.0]), (7, [0.0, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (10, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    got = [(r.rank, r.vec_id, r.score) for r in nearest(vectors, vectors.where("id = 0")).orderBy("rank").collect()]
    assert got == [(1, 5, 1.0), (2, 6, 1.0), (3, 7, 0.0)]
