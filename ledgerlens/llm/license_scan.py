"""License scanning with ordered signature rules.

Texts are reduced to lower-case words with one blank between them, so a rule
matches whatever punctuation or line break stands between its words.  A rule
has keywords that all its matches contain; only texts with all of them are
searched with its expression.  Where detections overlap, the rule with the
smallest priority goes first, and a detection that lies inside the words of an
earlier one is left out.  Detections of ``always`` rules are never left out.

A null text has no words.  Positions are words, counted from 0, with the end
exclusive.  Further columns of the input are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """An expression over words with single blanks, what it means, and how sure a match is."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    weight: float
    always: bool = False


# Label: names of a license in running text.  An alternative in brackets may be left out.
LICENSE_NAMES = {
    "afl": "academic free license",
    "agpl": "(gnu )?affero general public license",
    "apache": "apache (software |public )?license",
    "artistic": "artistic license",
    "beerware": "beer ?ware license",
    "boost": "boost software license",
    "bsd": r"(new |modified |simplified |revised |\d clause )?bsd (\d clause |style )?license",
    "business-source": "business source license",
    "cc-by": r"creative commons attribution( \d \d)?( international| unported)? license",
    "cc-by-nc": r"(cc by nc|creative commons attribution non ?commercial)( \d \d)?( international| unported)? license",
    "cc-by-nc-nd": r"(cc by nc nd|creative commons attribution non ?commercial no ?derivatives)( \d \d)? license",
    "cc-by-nc-sa": r"(cc by nc sa|creative commons attribution non ?commercial share ?alike)( \d \d)? license",
    "cc-by-nd": r"(cc by nd|creative commons attribution no ?derivatives)( \d \d)?( international| unported)? license",
    "cc-by-sa": r"(cc by sa|creative commons attribution share ?alike)( \d \d)?( international| unported)? license",
    "cc0": "(creative commons |cc ?)(zero|0) (universal )?license",
    "cddl": "common development and distribution license",
    "cecill": "cecill( [abc])? license",
    "cpl": "common public license",
    "ecl": "educational community license",
    "elastic": "elastic license",
    "epl": "eclipse public license",
    "eupl": "european union public license",
    "gfdl": "gnu free documentation license",
    "gpl": "gnu (general )?public license",
    "isc": "isc license",
    "json": "json license",
    "lgpl": "(gnu )?(lesser|library) general public license",
    "libpng": "libpng license",
    "lppl": "latex project public license",
    "mit": "(mit|expat|x11) license",
    "mpl": "mozilla public license",
    "ms-pl": "microsoft public license",
    "ms-rl": "microsoft reciprocal license",
    "mulan": "mulan (permissive software|psl) license",
    "ncsa": "(university of illinois )?ncsa (open source )?license",
    "odbl": "open (data commons open )?database license",
    "odc-by": "open data commons attribution license",
    "ofl": "(sil )?open font license",
    "openssl": "openssl license",
    "osl": "open software license",
    "php": "php license",
    "postgresql": "postgresql license",
    "psf": "(python software foundation|psf) license",
    "qpl": "q public license",
    "ruby": "ruby license",
    "sspl": "server side public license",
    "unicode": "unicode license",
    "upl": "universal permissive license",
    "vim": "vim license",
    "w3c": "w3c software (notice and )?license",
    "wtfpl": "do what the fuck you want to public license",
    "zlib": "zlib (libpng )?license",
    "zpl": "zope public license",
}

# Label: words that stand only in the text or notice of this license.
LICENSE_SENTENCES = {
    "apache": "you may not use this file except in compliance with the license",
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc0": "dedicated the work to the public domain by waiving all of his or her rights",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "lgpl": "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib": "this software is provided as is without any express or implied warranty in no event",
}

# Priority, weight, words before the name and words after it.
VERSION = r"(?: version| v)? ?v?\d+(?: \d+)*(?: or later| only)?"
FORMS = (
    (2, 0.95, "(?:licensed|released|distributed|published|available|covered|provided) (?:under|by) "
              "(?:the terms of )?(?:the |an? )?(?:terms of the )?", f"(?:{VERSION})?"),
    (3, 0.85, "", VERSION),
    (4, 0.7, "", ""),
)

# Phrases whose every place is reported.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def signature_rules() -> tuple[Rule, ...]:
    """All rules: phrases, license tags, sentences, and every license name in each of its forms."""
    rules = [Rule(label, words, (words,), 5, 0.6, True) for label, words in PHRASES.items()]
    for label, words in LICENSE_SENTENCES.items():
        rules.append(Rule(label, words, (words,), 1, 1.0))
    for label, name in LICENSE_NAMES.items():
        tag = label.replace("-", " ")
        rules.append(Rule(label, rf"spdx license identifier {tag}(?: \d+)*(?: or later| only)?",
                          ("spdx license identifier", tag), 0, 1.0))
        name = name.replace("license", "licen[cs]e")
        # The longest word outside brackets tells most about the name.
        fixed = re.findall(r"(?<![^ ])\w+(?![^ ])", re.sub(r"\([^()]*(\([^()]*\)[^()]*)*\)\??", " ", name))
        keywords = ("licen", *sorted(fixed, key=len)[-1:])
        rules += [Rule(label, before + name.replace("(", "(?:") + after, keywords, priority, weight)
                  for priority, weight, before, after in FORMS]
    return tuple(sorted(rules, key=lambda r: (r.priority, r.label)))


# Bytes of words stay, with A-Z in lower case; all other ASCII characters become blanks.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 0x20 for c in range(256)).lower()


class Detection(NamedTuple):
    """Words from ``start`` to ``-back``; the longer of two that start together sorts first."""

    priority: int
    start: int
    back: int
    rule: Rule


def outermost(detections: list[Detection]) -> list[Detection]:
    """Leave out detections inside the words of one of smaller priority, or of equal priority that is longer or listed first."""
    kept: list[Detection] = []
    for priority, level in groupby(sorted(detections, key=lambda d: d[:3]), key=lambda d: d.priority):
        reached, stay = -1, []
        for d in sorted(kept + list(level), key=lambda d: (d.start, d.back, d.priority)):
            if d.priority < priority or -d.back > reached:
                stay.append(d)
            reached = max(reached, -d.back)
        kept = stay
    return kept


def scan_words(text: str | None, rules: list[tuple[Rule, re.Pattern]]) -> tuple[int, list[dict]]:
    """Number of words and the detections that stay, in order of their start."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = b" " + b" ".join(found) + b" "
    has: dict[str, bool] = {}
    hits = []
    for rule, pattern in rules:
        for word in rule.keywords:
            if word not in has:
                has[word] = word.encode() in line
            if not has[word]:
                break
        else:
            hits += [(rule, *m.span()) for m in pattern.finditer(line)]
    if not hits:
        return len(found), []
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts = np.searchsorted(blanks, [h[1] for h in hits]) - 1
    ends = np.searchsorted(blanks, [h[2] for h in hits])
    found_at = [Detection(rule.priority, start, -end, rule) for (rule, _, _), start, end in
                zip(hits, starts.tolist(), ends.tolist())]
    kept = [d for d in found_at if d.rule.always] + outermost([d for d in found_at if not d.rule.always])
    return len(found), [{"label": d.rule.label, "start": d.start, "end": -d.back, "weight": d.rule.weight,
                         "phrase": d.rule.always} for d in sorted(kept, key=lambda d: (d.start, -d.back, d.rule.label))]


DETECTION = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("weight", pa.float64()),
                       ("phrase", pa.bool_())])


def find_licenses(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Detections in every text: doc_id, n_words and detections (label, start, end, weight, phrase).

    ``phrase`` marks the detections of ``always`` rules.  Every text is scanned
    where it is read; nothing is shuffled.
    """
    rules = rules or signature_rules()

    def run(batches):
        ready = [(r, re.compile(rf"(?<= ){r.pattern}(?= )".encode())) for r in rules]
        for batch in batches:
            results = [scan_words(text.as_py(), ready) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in results], pa.int64()),
                 pa.array([d for _, d in results], pa.list_(DETECTION))], names=["doc_id", "n_words", "detections"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
             "detections array<struct<label:string,start:long,end:long,weight:double,phrase:boolean>>")


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """License labels of every document.

    One row per document: doc_id, n_words, n_base (places of the phrases),
    first_word and last_word (where the first and last of them start, null
    without any), base_labels (of the phrases), labels (of all detections) and
    score (weight of the surest detection, 0 without any).
    """
    found = find_licenses(spark.read.parquet(f"{path}/documents.parquet"))
    base = F.filter("detections", lambda d: d["phrase"])

    def listed(detections: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["start"])).alias("last_word"),
        listed(base).alias("base_labels"), listed(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"))
