"""Input columns named like the operators' own, and tables without labels. All texts are made up for the tests."""

from __future__ import annotations

import zlib

import corpus_pipeline
from ledgerlens.llm import line_dedup, sharding, toxicity

NAMES = ("_id", "_key", "_places", "row_number", "_bucket", "_place", "row", "place", "score")


def _documents(spark, texts):
    rows = [(i, text, *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{n} string' for n in NAMES)}")


def test_columns_survive(spark):
    docs = _documents(spark, ["a line that stands in two documents, word for word, again"] * 2 + [None, ""])
    before = {r.doc_id: tuple(r[n] for n in NAMES) for r in docs.collect()}
    deduplicated, sharded = line_dedup.remove_repeated_lines(docs), sharding.assign_shards(docs, ["doc_id"], shards=2)
    assert deduplicated.columns == [*docs.columns, "n_removed"] and sharded.columns == [*docs.columns, "shard", "slot"]
    for found in (deduplicated, sharded):
        assert {r.doc_id: tuple(r[n] for n in NAMES) for r in found.collect()} == before
    assert sorted((r.shard, r.slot) for r in sharded.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_without_labels_of_both_kinds_no_document_goes(spark):
    docs = _documents(spark, ["some text", "another", None])
    for labels in ([], [(0, 1), (1, 1)], [(0, 0)], [(0, None)]):
        labels = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert toxicity.drop_toxic(docs, labels).count() == 3


def test_pipeline_on_a_small_corpus(spark, workdir):
    """Toxic documents, repeated lines, near copies and benchmark passages go; the rest is encoded."""
    def words(seed, n):
        return [f"w{zlib.crc32(f'{seed} {k}'.encode()) % 10 ** 6}" for k in range(n)]

    texts, labels = {}, {}
    for i in range(400):
        toxic = i % 4 == 0
        texts[i] = " ".join(words(i, 30) + (["vile", "scum", "filth"] * 4 if toxic else words(-i - 1, 12)))
        labels[i] = int(toxic)
    shared = " ".join(words("line", 20))
    texts |= {1001: f"{shared}\n{' '.join(words('a', 40))}", 1002: f"{shared}\n{' '.join(words('b', 40))}",
              1003: "\n".join(" ".join(words(f"copy {k}", 2)) for k in range(60)),  # lines too short to go
              1005: " ".join(words("c", 20) + words("exam", 15)), 1006: None}
    texts[1004] = texts[1003].replace(words("copy 3", 2)[1], "changed")
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, t in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words("exam", 15)))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    ids = {r.doc_id: len(r.ids) for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(ids) == {i for i in range(400) if i % 4} | {1001, 1002, 1003, 1006}
    assert ids[1001] > 1.3 * ids[1002] > 0 and ids[1006] == 0  # the shared line stays in the first document only


def test_pipeline_on_empty_tables(spark, workdir):
    for table, columns in {"documents": "doc_id long, text string, lang string, source string, n_chars long",
                           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{workdir}/{table}.parquet")
    assert corpus_pipeline.run(spark, workdir).collect() == []
