"""Vocabulary audit of sources, against SQL and plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from ledgerlens.llm import source_audit


def _documents() -> list[tuple]:
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Lo", "mi", "tá", "ß", "ou") for b in ("an", "e", "ULO", "x", "ine", "ž")]
    out = []
    for i in range(400):
        source = rng.choice(["a", "a", "a", "b", "c", None, "É", ""])
        favoured = words[ord((source or "z")[0]) % 7:][:12] if source != "a" else words
        out.append((i, rng.choice(["de", "en", None]), source,
                    " ".join(rng.choice(favoured if rng.random() < 0.7 else words) + rng.choice(["", "1", "-"])
                             for _ in range(rng.randrange(40)))))
    return out + [(900, "en", "empty", None), (901, "en", "blank", ""), (902, "fr", "a", "une seule"), (903, "fr", "b", "fois"),
                  (904, "it", "alone", "solo"), (905, "en", "c", "MI " * 30_000), (905, "en", "c", "MI")]


@pytest.mark.parametrize("block", [source_audit.SOURCE_BLOCK, 2])
def test_audit_equals_sql(spark, monkeypatch, block):
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", block)
    rows = _documents()
    docs = spark.createDataFrame([(*r, 3, "x") for r in rows],
                                 "doc_id long, lang string, source string, text string, rank int, term string")
    got = sorted(tuple(r) for r in source_audit.audit_sources(docs).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, lang VARCHAR, source VARCHAR, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    expected = sorted(con.execute(source_audit.SOURCE_AUDIT_SQL).fetchall())
    assert got == expected
    assert ("fr", "a", "pair", "b", 0, 1) in got and len({r[4] for r in got}) > 50


def test_bitmaps_equal_a_sum_over_terms():
    rng = np.random.default_rng(2)
    for terms in (1, 7, 64):
        counts = rng.integers(0, 4, (5, terms)) * rng.integers(0, 10 ** 10, (5, 1))
        totals = [int(n) for n in counts.sum(1) + 2 * terms]
        postings = [[{"source": str(s), "n": int(counts[s, t])} for s in range(5) if counts[s, t]] for t in range(terms)]
        shares = [[1 + 10 ** 9 * (int(n) + 2) // total for n in row] for row, total in zip(counts, totals)]
        expected = [[sum((p - q) ** 2 // (p + q) for p, q in zip(shares[a], shares[b])) for b in range(3, 5)] for a in range(3)]
        assert source_audit.joint_divergence(
            postings, *({str(s): totals[s] for s in side} for side in (range(3), range(3, 5)))).tolist() == expected


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert source_audit.audit_sources(empty).collect() == []
