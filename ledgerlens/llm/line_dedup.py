"""Removal of lines that repeat, exactly or nearly, within and across documents.

Lines are compared in lower case with only letters and digits kept.  A line's
fingerprint is a SimHash of four blocks: each different word votes on the bits of one
block only, chosen by its hash, so an edited word disturbs at most the two
blocks of its old and new form, and most lines with a few edits share a block.  The
first and the last words are two more blocks, of which one edit leaves one as it is.
Lines of up to 24 words have too few words for a SimHash.  Their blocks are parts of
the word sequence, as many as edits cannot all change, so that similar ones always
share a block.  Lines
that share a block are compared by edit similarity over words with the first
line of that block, which links a group of any size without listing its pairs.
Lines that stay apart from it are then compared with the others of the block.
A crowded block, such as that of a common passage, is split first: its lines meet
only if they also share a word that is rare in the block, as similar lines must.
Of every connected group of lines, the
occurrence in the smallest doc_id (and there the first) stays.

Only lines of ten words or more are compared by edits; of shorter ones only exact
repeats go.  Lines of under 16 characters, such as headings, recur in clean text and
stay.  In scripts written without spaces every character counts as a word.  All steps
are DataFrame operations.

Null texts stay null.  Rows equal in doc_id and text are treated as one row and
keep the same lines.  A text whose lines all repeat becomes empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize

LEAST_WORDS = 10  # of lines that are compared by edits
LEAST_LENGTH = 16  # characters of the words, with one space between them, of lines that may go
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
SIMILARITY = 0.8
BLOCKS = 4
SHORT_WORDS = 24  # of lines whose blocks are parts of the word sequence
LEAST_VOTES = 3  # words that a block needs to tell lines apart
CROWD = 16  # lines from which a block is split
CELL_LINES = 1_000  # lines of a block that meet as many others in one cell; a larger block has several cells
LANES = 0x0101010101010101  # eight counters of 8 bits in a long
MOST_VOTES = 120  # different words; of longer lines a half, quarter, ... by hash votes, so that counters do not overflow


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that may be compared: doc_id, text_key, place in the text, line_key and words."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    spaced = F.when(F.octet_length("line") > F.length("line"), F.regexp_replace("line", UNSPACED, " $1 ")).otherwise(F.col("line"))
    words = F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")
    return lines.filter(F.length("line") >= LEAST_LENGTH // 2).select(
        "doc_id", "text_key", "place", words.alias("words")).withColumn("line_key", F.xxhash64("words"))


def _block(votes: str, number: int) -> F.Column:
    """SimHash of the words among ``votes`` that vote in one block; null with too few of them.

    Four longs hold 32 counters; counter k of long i counts the words whose hash
    has bit i + 8 k set.  A bit of the result says whether most words have it.
    """
    mine = F.filter(votes, lambda h: h.bitwiseAND(F.lit(BLOCKS - 1)) == number)
    start = F.expr("named_struct('n', 0L, 'c0', 0L, 'c1', 0L, 'c2', 0L, 'c3', 0L)")
    counted = F.aggregate(mine, start, lambda done, h: F.struct(
        (done["n"] + 1).alias("n"),
        *((done[f"c{i}"] + F.shiftrightunsigned(h, i + 2).bitwiseAND(F.lit(LANES))).alias(f"c{i}") for i in range(4))))

    def majority(done: F.Column) -> F.Column:
        bits = F.lit(0).cast("long")
        for i in range(4):
            over = done[f"c{i}"] + (F.lit(63).cast("long") - F.floor(done["n"] / 2)) * LANES
            bits = bits.bitwiseOR(F.shiftleft(F.shiftrightunsigned(over, 6).bitwiseAND(F.lit(LANES)), i))
        return F.when(done["n"] >= LEAST_VOTES, F.xxhash64(F.lit(number), bits))

    return F.aggregate(F.array(counted), F.lit(None).cast("long"), lambda _, done: majority(done))


def _parts(words: int) -> list[tuple[int, int, int]]:
    """Parts of a line of so many words that meet those of similar short lines: name, start and length.

    A short line is cut into more parts than a similar line has edits to it.  The
    longer of two lines looks for the parts of the shorter one.  In the first part without an edit
    whose predecessors have one each, the edits before and after it bound how far it can have moved.
    """
    edits, found = int(words * (1 - SIMILARITY) + 1e-9), set()
    for other in range(max(LEAST_WORDS, words - edits), min(words, SHORT_WORDS) + 1):
        count, more = other // 4 + 1, words - other
        cuts = [other * i // count for i in range(count + 1)]
        places = {(i, move) for i in range(edits + 1)
                  for move in range(max(-i, more - edits + i), min(i, more + edits - i) + 1)}
        for i, move in places | ({(i, 0) for i in range(count)} if other == words else set()):
            if 0 <= cuts[i] + move <= words - cuts[i + 1] + cuts[i]:
                found.add((other * 10 + i, cuts[i] + move + 1, cuts[i + 1] - cuts[i]))
    return sorted(found)


def _sequence_blocks() -> F.Column:
    """Blocks from the order of the words: parts of a short line, both ends of a longer one."""
    most = int(SHORT_WORDS / SIMILARITY)
    table = F.expr("array(%s)" % ", ".join(
        "array(%s)" % ", ".join("struct(%d as name, %d as start, %d as length)" % part for part in _parts(n))
        for n in range(LEAST_WORDS, most + 1)))
    size = F.length("spelling")
    parts = F.when(size.between(LEAST_WORDS, most), F.transform(
        F.get(table, size - LEAST_WORDS), lambda p: F.xxhash64(p["name"], F.substring("spelling", p["start"], p["length"]))))
    half = SHORT_WORDS // 2
    ends = F.when(size > SHORT_WORDS, F.array(F.xxhash64(F.lit(-1), F.substring("spelling", 1, half)),
                                              F.xxhash64(F.lit(-2), F.substring("spelling", -half, half))))
    return F.concat(F.coalesce(parts, F.array().cast("array<bigint>")), F.coalesce(ends, F.array().cast("array<bigint>")))


def spelled_lines(docs: DataFrame) -> DataFrame:
    """Different lines: line_key, first occurrence, number of occurrences, and a spelling to compare.

    The spelling has one character per word, so that edits count words.
    """
    # UTF-16 code units from 0x1000 on, below the surrogates: always four hexadecimal digits.
    unit = F.transform("words", lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xC800)) + 0x1000))
    length = F.when(F.size("words") >= LEAST_WORDS, LEAST_LENGTH).otherwise(F.length(F.array_join("words", " ")))
    # The length limit is applied to the groups: as a filter on lines it would make Spark split every line twice.
    return _lines(docs).select(
        "line_key", F.struct("doc_id", "place", "text_key").alias("at"),
        F.decode(F.unhex(F.array_join(unit, "")), "UTF-16BE").alias("spelling"), length.alias("length")).groupBy("line_key").agg(
        F.min("at").alias("at"), F.count("*").alias("n"), F.first("spelling").alias("spelling"),
        F.first("length").alias("length")).filter(F.col("length") >= LEAST_LENGTH).drop("length")


def with_blocks(lines: DataFrame) -> DataFrame:
    """Spelled lines with one more column, the ``blocks`` in which similar lines meet."""
    size = F.length("spelling")
    long = lines.withColumn("votes", F.when(size > SHORT_WORDS, F.transform(
        F.array_distinct(F.split("spelling", "")), lambda w: F.xxhash64(w))))
    every = F.greatest(F.lit(1), F.pow(F.lit(2), F.ceil(F.log2(F.size("votes") / MOST_VOTES)))).cast("long")
    long = long.withColumn("every", F.when(F.size("votes") > 0, every).otherwise(1))
    # A similar line can have more different words and so a lower rate; near such a step both rates count.
    near = F.size("votes") + size / 4 > F.col("every") * MOST_VOTES
    long = long.withColumn("fewer", F.when(near, F.filter("votes", lambda h: F.pmod(F.shiftright(h, 34), 2 * F.col("every")) == 0)))
    long = long.withColumn("votes", F.when(F.col("every") > 1, F.filter(
        "votes", lambda h: F.pmod(F.shiftright(h, 34), F.col("every")) == 0)).otherwise(F.col("votes")))
    blocks = [F.when(F.size(votes).between(1, 2 * MOST_VOTES - 1), _block(votes, b)) for votes in ("votes", "fewer") for b in range(BLOCKS)]
    found = F.array_distinct(F.concat(F.array_compact(F.array(*blocks)), _sequence_blocks()))
    return long.select(*lines.columns, found.alias("blocks"))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Different lines with their spelling and the blocks in which similar ones meet."""
    return with_blocks(spelled_lines(docs))


def _shared(blocks: DataFrame) -> DataFrame:
    """Blocks (block, line_key) of several lines, with their number ``n`` and the ``first`` of them."""
    lines = Window.partitionBy("block")
    return blocks.select("block", "line_key", F.count("*").over(lines).alias("n"),
                         F.min("line_key").over(lines).alias("first")).filter("n > 1")


def _with_spelling(meetings: DataFrame, lines: DataFrame) -> DataFrame:
    """``meetings`` (rows of lines in blocks) with each line's spelling, looked up once per line."""
    rest = F.struct(*[c for c in meetings.columns if c != "line_key"])
    return meetings.groupBy("line_key").agg(F.collect_list(rest).alias("_at")).join(
        lines.select("line_key", "spelling"), "line_key").select("line_key", "spelling", F.inline("_at"))


def shared_blocks(lines: DataFrame, similarity: float = SIMILARITY, crowd: int = CROWD) -> DataFrame:
    """Blocks in which lines meet: block, line_key, n and first.

    Blocks of over ``crowd`` lines are split by words.  A similar line lacks at
    most as many of a line's different words as a line of that length may have
    edits, so among one more than that, the rarest in the block, it has one.
    It also has about the same length: lengths are cut into steps of that
    ratio, and a line meets those of its own step and of one neighbouring step.
    """
    # The outer form keeps Spark from testing for empty arrays first, which would work the blocks out twice.
    blocks = lines.select("line_key", F.explode_outer("blocks").alias("block")).filter("block is not null")
    found = materialize(_shared(blocks), "line-blocks")
    crowded = _with_spelling(found.filter(F.col("n") > crowd), lines)
    # The longer of two lines lacks no more than there are edits; the shorter one lacks fewer, as some edits insert.
    most_edits = F.floor(F.length("spelling") * (1 - similarity) + 1e-9)
    words = crowded.select("block", "line_key", most_edits.alias("edits"), F.length("spelling").alias("length"),
                           F.explode(F.array_distinct(F.split("spelling", ""))).alias("word"))
    words = words.withColumn("holders", F.count("*").over(Window.partitionBy("block", "word")))
    rank = F.row_number().over(Window.partitionBy("block", "line_key").orderBy("holders", "word"))
    parts = words.withColumn("rank", rank).filter("rank <= edits + 1 and holders > 1")
    step = F.floor(F.log("length") / F.log(F.lit(1 / similarity)) + 1e-9)
    parts = parts.select("block", "word", "line_key", F.explode(F.array(step, step + 1)).alias("step"))
    return found.filter(F.col("n") <= crowd).unionByName(
        _shared(parts.select(F.xxhash64("block", "word", "step").alias("block"), "line_key")))


def _alike(a: str, b: str, similarity: float) -> F.Column:
    """Whether two spellings are similar by edits.

    Two cheaper tests come first: neither the lengths nor the number of words that the other
    line lacks can differ by more than the edits.
    """
    edits = F.floor(F.greatest(F.length(a), F.length(b)) * (1 - similarity) + 1e-9).cast("int")
    lacking = F.length(F.call_function("translate", F.col(a), F.col(b), F.lit("")))
    return (F.abs(F.length(a) - F.length(b)) <= edits) & (lacking <= edits) & (
        F.call_function("levenshtein", F.col(a), F.col(b), edits) >= 0)  # -1: more edits than that


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY, most: int = CELL_LINES) -> DataFrame:
    """Links (a, b) between line keys that connect all similar lines sharing a block.

    Every line is compared with the first line of its blocks.  A line that this
    leaves unconnected with a block's first line then meets all lines of the
    block that it is not connected with, in cells of about ``most`` by ``most``
    lines.  The comparison is part of the join, so that only similar pairs leave it.
    """
    def each(number: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    def own(number: str) -> F.Column:
        return F.pmod(F.xxhash64("line_key"), F.col(number))

    spelled = lines.select("line_key", "spelling")
    near = materialize(shared_blocks(lines, similarity).withColumn("parts", F.ceil(F.col("n") / most)), "line-meetings")
    pairs = near.filter("first <> line_key").select(F.col("first").alias("a"), F.col("line_key").alias("b")).distinct()
    pairs = pairs.join(spelled.toDF("a", "spelling_a"), "a").join(spelled.toDF("b", "spelling_b"), "b")
    links = materialize(pairs.filter(_alike("spelling_a", "spelling_b", similarity)).select("a", "b"), "line-links")
    groups = connected_components(links)
    near = near.join(groups.toDF("line_key", "component"), "line_key", "left").join(
        groups.toDF("first", "home"), "first", "left").select(
        "block", "line_key", "parts", F.coalesce("component", "line_key").alias("component"),
        F.coalesce("home", "first").alias("home"))
    near = materialize(near, "line-groups")
    sizes = near.filter("component <> home").groupBy("block").agg(F.ceil(F.count("*") / most).alias("groups"))
    near = materialize(_with_spelling(near.join(sizes, "block"), lines), "line-rest")
    rest = near.filter("component <> home").select(
        "block", each("parts").alias("part"), own("groups").alias("group"), F.col("line_key").alias("a"),
        F.col("component").alias("of_a"), F.col("spelling").alias("spelling_a"))
    others = near.select(
        "block", own("parts").alias("part"), each("groups").alias("group"), F.col("line_key").alias("b"),
        F.col("component").alias("of_b"), "home", F.col("spelling").alias("spelling_b"))
    # Two lines of the rest meet twice, of which one is enough; the first line was compared with all.
    met = rest.join(others, ["block", "part", "group"]).filter(
        F.expr("of_a <> of_b and (of_b = home or a < b)") & _alike("spelling_a", "spelling_b", similarity))
    return links.union(met.select("a", "b").distinct())


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Places of the lines to remove: doc_id, text_key and places, one row per text with such lines."""
    lines = with_blocks(materialize(spelled_lines(docs), "lines"))  # blocks are worked out once, where they are read
    groups = connected_components(similar_lines(lines, similarity))
    keyed = lines.select("line_key", "at", "n").join(groups.toDF("line_key", "component"), "line_key", "left").filter(
        "n > 1 or component is not null").withColumn("component", F.coalesce("component", "line_key"))
    first = keyed.groupBy("component").agg(F.min("at").alias("kept"))
    repeats = keyed.join(first, "component").select("line_key", "kept")
    here = _lines(docs).select("line_key", "doc_id", "place", "text_key")
    return here.join(repeats, "line_key").filter(F.struct("doc_id", "place", "text_key") != F.col("kept")).groupBy(
        "doc_id", "text_key").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without repeated lines, with one more column n_removed (in place of one of that name)."""
    repeats = repeated_lines(docs, similarity).toDF("_id", "_key", "_places")
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("i")))
    kept = F.array_join(F.transform(F.filter(lines, lambda x: ~F.array_contains("_places", x["i"])), lambda x: x["line"]), "\n")
    # As one column, the rows' own columns cannot clash with those of the repeats.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "n_removed"]).alias("row"), "doc_id", "text")
    joined = rows.join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row"), "_places").select(
        "row.*", F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere: doc_id, text and n_removed."""
    return remove_repeated_lines(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
