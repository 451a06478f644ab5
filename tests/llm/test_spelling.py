"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import collections
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import spelling


def _near(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced character apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    letters = "aabbcÉé×"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(5, 9))) for _ in range(120)]
    words += ["interna" + "b" * k for k in range(0, 60, 7)] + ["x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    out = []
    for i in range(400):
        chosen = [words[min(int(rng.expovariate(0.06)), len(words) - 1)] for _ in range(rng.randrange(0, 60))]
        out.append((i, " ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in chosen)))
    return out + [(400, None), (401, ""), (402, "1234 -- "), (403, " ".join(words[-3:] * 9)),
                  (404, "chainaa " * 7 + "chainab " * 40 + "chainbb " * 300), (403, "aabbaabb " * 70_000)]


TEXTS = _texts()


def _expected(slip: int | None) -> set[tuple]:
    counts = collections.Counter()
    for i, text in TEXTS:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            if slip and (h := zlib.crc32(f"{i}:{run}".encode())) % slip == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("slip", [None, 7])
def test_variants_equal_all_pairs(spark, slip):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], "doc_id long, text string, n int, word string")
    got = spelling.spelling_variants(docs, slip=slip).collect()
    expected = _expected(slip)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(r.root != r.form for r in got if r.form) and any(len(r.word) > 2000 and r.form is None for r in got)


def test_scan_over_slices_and_blocks(monkeypatch):
    rng = random.Random(8)
    words = sorted({(g, "".join(rng.choice("abc") for _ in range(rng.choice((4, 5))))) for g in range(9) for _ in range(80)})
    group = np.array([g for g, _ in words])
    short = np.array([len(w) == 4 for _, w in words])
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    a, b = spelling.one_edit_apart(pa.array([w for _, w in words]), group, short)
    expected = {(i, j) for i, (g, x) in enumerate(words) if len(x) == 4
                for j, (h, y) in enumerate(words) if g == h and _near(x, y)}
    assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected


def test_slices_end_with_groups(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_CELLS", 50)
    halves = [h for h, n in (("aaa", 1), ("aab", 30), ("abb", 2), ("bbb", 9)) for _ in range(n)]
    table = pa.table({"size": pa.array([6] * 42, pa.int32()), "side": pa.array([0] * 42, pa.int32()), "half": halves})
    slices = [rows.column("half").to_pylist() for rows, _ in spelling._whole_groups(iter(table.to_batches(max_chunksize=4)))]
    assert sum(slices, []) == halves and len(slices) > 1
    assert all(x[-1] != y[0] for x, y in zip(slices, slices[1:]))


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(empty).collect() == []
