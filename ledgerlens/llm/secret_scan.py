"""Secret scanning with a trigram index over the documents.

From each rule's regular expression a Boolean query is derived: alternatives,
each a set of trigrams that any match must contain.  Documents are indexed by
the trigrams that some rule asks for, the postings of each alternative are
intersected, and only the documents left are searched with the rule's
expression.  A rule that has a match without any trigram is searched for in
every document.

Null texts count as empty.  Spans are in code points, with the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as node
from re import _parser as parser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and how long the given group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Rules in the order in which spans of equal start are listed.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}"),
)
GAP = "\0"  # stands for text that a pattern leaves open
WIDEST_CLASS = 8


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which every match contains one completely; empty if there is no such list."""
    def spell(items) -> set[str]:
        """All spellings of a sequence of pattern parts, with gaps."""
        found = {""}
        for kind, value in items:
            if kind is node.LITERAL:
                parts = {chr(value).lower()}
            elif kind is node.IN and len(value) <= WIDEST_CLASS and all(k is node.LITERAL for k, _ in value):
                parts = {chr(v).lower() for _, v in value}
            elif kind is node.SUBPATTERN:
                parts = spell(value[-1])
            elif kind is node.BRANCH:
                parts = set().union(*(spell(branch) for branch in value[1]))
            elif kind is node.MAX_REPEAT and value[1] == 1:
                parts = spell(value[2]) | ({""} if value[0] == 0 else set())
            elif kind is node.MAX_REPEAT and value[0] > 0:
                parts = {part + GAP for part in spell(value[2])}
            else:
                parts = {GAP}
            found = {a + b for a, b in product(found, parts)}
        return found

    sets = {frozenset(piece[i:i + 3] for piece in text.split(GAP) for i in range(len(piece) - 2))
            for text in spell(parser.parse(pattern))}
    least = [s for s in sets if not any(other < s for other in sets)]
    return [] if frozenset() in sets else sorted(least, key=sorted)


def _trigram_finder(trigrams: set[str]) -> str:
    """An expression whose first group is, at any position, the trigram that begins there."""
    def quoted(text: str) -> str:
        return "".join(c if c.isalnum() or ord(c) > 127 else f"\\x{ord(c):02x}" for c in text)

    heads = sorted({t[0] for t in trigrams})
    return "(?=(" + "|".join(
        f"{quoted(h)}(?:{'|'.join(quoted(t[1:]) for t in sorted(trigrams) if t[0] == h)})" for h in heads) + "))"


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Texts that satisfy the trigram query of a rule: text_key and the kinds to search for."""
    asked = [(rule.kind, f"{rule.kind}-{i}", trigram, len(needed)) for rule in rules
             for i, needed in enumerate(trigram_query(rule.pattern)) for trigram in sorted(needed)]
    finder = _trigram_finder({a[2] for a in asked})
    postings = docs.select("text_key", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(finder), F.lit(1)))).alias("trigram"))
    queries = docs.sparkSession.createDataFrame(asked, "kind string, alternative string, trigram string, needed int")
    return postings.distinct().join(F.broadcast(queries), "trigram").groupBy(
        "text_key", "kind", "alternative").agg(F.count("*").alias("n"), F.first("needed").alias("needed")).filter(
        "n = needed").groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, number: int) -> F.Column:
    """Matches of a rule as structs (start, number, end, kind), from the texts between the matches."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("secret"))
    empty = F.expr("named_struct('at', 0, 'found', "
                   "cast(array() as array<struct<start:int,number:int,end:int,kind:string>>))")

    def add(done: F.Column, part: F.Column) -> F.Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(part["secret"]) >= rule.least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    spans = F.aggregate(parts, empty, add, lambda done: done["found"])
    return F.when(F.regexp_like("text", pattern), spans).otherwise(empty["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of all secrets in every text: doc_id and spans, sorted by start, then by order of the rules."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    indexed = docs.join(candidates(docs, rules), "text_key", "left")
    found = []
    for number, rule in enumerate(rules):
        spans = _spans(rule, number)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        found.append(F.coalesce(spans, F.expr("cast(array() as array<struct<start:int,number:int,end:int,kind:string>>)")))
    return indexed.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{path}/documents.parquet"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["number"] < len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
