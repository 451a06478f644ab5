"""Held-out accuracy of the trained models, and their behaviour without training data."""

from __future__ import annotations

import pytest

from ledgerlens.llm import language_id, toxicity


def test_toxicity_on_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    scored = toxicity.document_toxicity(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    rows = scored.filter("held_out and toxic is not null").select("predicted", "toxic").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) / len(toxic) > 0.8 and sum(clean) / len(clean) < 0.01


def test_toxicity_uses_all_expressions_however_many(spark):
    # Made-up texts: "foul" words mark the toxic ones.
    texts = [(i, f"a foul{i % 3} remark number {i % 5} from foul{i % 2} people", 1) for i in range(40)]
    texts += [(i, f"a kind{i % 3} remark number {i % 7} from kind{i % 2} people", 0) for i in range(40, 120)]
    texts += [(120, None, None), (121, "", None), (122, texts[0][1], None), (123, "foul0 people and kind1 people", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scores = []
    for limit in (toxicity.MAX_EXPRESSIONS, 3):
        model = toxicity.fit(docs.filter("toxic is not null"), min_evidence=5, limit=limit)
        scores.append({r.doc_id: r.score for r in toxicity.score_texts(docs, model, ["doc_id"]).select("row.doc_id", "score").collect()})
    assert len(scores[0]) == 124 and len(set(scores[0].values())) > 3
    assert scores[1] == pytest.approx(scores[0], abs=1e-9)


def test_toxicity_without_labels_gives_one_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {r.score for r in toxicity.score_texts(docs, toxicity.fit_on_labels(docs, labels), ["doc_id"]).collect()}
    assert len(scores) == 1


def test_languages_on_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = language_id.document_languages(spark, path).join(
        spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.98


def test_texts_without_letters_are_undetermined(spark):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr")], "text string, lang string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 34!"), (4, "the dog"), (5, "chiens")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.fit(train)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(train.limit(0))).collect()} == {"und"}
