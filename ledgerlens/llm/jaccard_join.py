"""Exact similarity join of documents on word shingles, with set relations to skip work.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more.  The join works in four steps:

1. Documents with equal sets share one signature and are joined as one set.
2. An inverted index over all shingles counts in how many different sets each
   occurs.  A set can only link when at least 80 % of its shingles occur
   elsewhere, which drops nearly all of them at once.
3. Each remaining set enters the index lists of its rarest shingles (enough of
   them that two similar sets meet in a list) under its size block and the
   next, so blocks of lists whose sizes cannot match are skipped.  The first
   set of a list leads it; every other set of the list joins the leader's
   family.  Two similar sets always meet in some family.
4. In a family, sets similar to the leader are linked to it at once and need
   no comparison with each other.  The answers of any other set are derived
   from the leader's: only the shingles in which the two differ are looked up.
   One link per connected pair of groups is put out, never all pairs.

A family of any size is cut into cells of bounded size, each with the leader in
it.  Sets similar to the leader are then done; only the others meet the cells
that they were not in.

Shingles are 64-bit hashes; the index keeps 40 bits of each besides its bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.wordhash import NON_SPACE, mix, shingle_sets, slices, words
from ledgerlens.session import materialize

SHINGLE = 5
PERCENT = 80  # link when 100 * intersection >= PERCENT * union
FAMILY_SETS = 5_000  # sets of a family that are compared at a time


def _signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit signature per set, equal for equal sets (0 for an empty one)."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    ends = np.cumsum(counts)
    sums = total[ends] - total[ends - counts]
    return np.where(counts > 0, mix(sums + counts.astype(np.uint64)), np.uint64(0)).view(np.int64)


def document_sets(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """Per document: doc_id, n_shingles and sig, which is equal for equal shingle sets."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, counts = shingle_sets(words(part.column("text"), NON_SPACE), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(_signatures(hashes, counts))],
                    names=["doc_id", "n_shingles", "sig"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, sig long")


def _ragged(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary values of consecutive runs of ``counts`` items of ``data``."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts),
                                 [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _index_blocks(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Shingles of every slice of documents, packed by bucket of the shingle's hash.

    Each row holds, for one slice and bucket, the signatures and sizes of the
    sets, how many of their shingles fall in the bucket, and 40 bits of each.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, counts = shingle_sets(words(part.column("text"), NON_SPACE), width)
                sigs = _signatures(hashes, counts)
                _, firsts = np.unique(sigs, return_index=True)  # copies within the slice count once
                keep = np.zeros(len(sigs), bool)
                keep[firsts] = True
                keep &= counts > 0
                owner = np.repeat(np.arange(len(sigs)), counts)
                hashes, owner = hashes[keep[owner]], owner[keep[owner]]
                bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                hashes, owner, bucket = hashes[order], owner[order], bucket[order]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                rows = []
                for k in range(buckets):
                    own, tokens = owner[cuts[k]:cuts[k + 1]], hashes[cuts[k]:cuts[k + 1]]
                    if len(own):
                        at = np.flatnonzero(np.diff(own, prepend=-1))
                        rows.append((k, sigs[own[at]].tobytes(), counts[own[at]].astype(np.uint32).tobytes(),
                                     np.diff(at, append=len(own)).astype(np.uint32).tobytes(),
                                     tokens.astype(np.uint32).tobytes(), (tokens >> np.uint64(32)).astype(np.uint8).tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[0] for r in rows], pa.int32()),
                         *(pa.array([r[i] for r in rows], pa.binary()) for i in range(1, 6))],
                        names=["bucket", "sigs", "sizes", "runs", "low", "high"])

    return docs.select("text").mapInArrow(
        run, "bucket int, sigs binary, sizes binary, runs binary, low binary, high binary")


def _shared_in_bucket(blocks: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket, the shingles that occur in two sets or more, by set, with their number of sets."""
    def joined(name, kind):
        return np.frombuffer(b"".join(blocks[name]), kind)

    sigs, runs = joined("sigs", np.int64), joined("runs", np.uint32)
    sizes = np.repeat(joined("sizes", np.uint32), runs)
    tokens = joined("low", np.uint32).astype(np.uint64) | (joined("high", np.uint8).astype(np.uint64) << np.uint64(32))
    owner = np.repeat(sigs, runs)
    order = np.lexsort((owner, tokens))
    tokens, owner, sizes = tokens[order], owner[order], sizes[order]
    fresh = np.ones(len(tokens), bool)
    fresh[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner, sizes = tokens[fresh], owner[fresh], sizes[fresh]
    new = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]))
    spread = np.diff(new, append=len(tokens))
    spread = np.repeat(spread, spread)
    shared = spread > 1
    tokens, owner, sizes, spread = tokens[shared], owner[shared], sizes[shared], spread[shared]
    order = np.argsort(owner, kind="stable")
    tokens, owner, sizes, spread = tokens[order], owner[order], sizes[order], spread[order]
    at = np.flatnonzero(np.diff(owner, prepend=~owner[:1]))
    # A shingle's rarity and its identity in one number that sorts rarest first.
    packed = (np.minimum(spread, 0xFFFFFF).astype(np.uint64) << np.uint64(40)) | tokens
    counts = np.diff(at, append=len(owner))
    cuts = np.concatenate([[0], np.cumsum(counts)])
    return pd.DataFrame({"sig": owner[at], "size": sizes[at].astype(np.int64), "n_shared": counts,
                         "bucket": np.int32(blocks["bucket"].iloc[0]),
                         "shingles": [packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _candidate_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets with enough shingles that occur elsewhere: sig, size, tokens and list keys.

    tokens are the shared shingles as sorted 64-bit numbers; keys name the index
    lists that the set enters.
    """
    buckets = max(32, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = _index_blocks(docs, width, buckets).groupBy("bucket").applyInPandas(
        _shared_in_bucket, "sig long, size long, n_shared long, bucket int, shingles binary")
    gathered = shared.groupBy("sig").agg(
        F.first("size").alias("size"), F.sum("n_shared").alias("n_shared"),
        F.collect_list(F.struct("bucket", "shingles")).alias("parts")).filter(
        F.col("n_shared") * 100 >= F.col("size") * percent)

    def run(batches):
        for batch in batches:
            out = []
            for sig, size, n_shared, parts in zip(*(batch.column(c).to_pylist() for c in ("sig", "size", "n_shared", "parts"))):
                packed = np.concatenate([np.frombuffer(p["shingles"], np.uint64) for p in parts])
                home = np.repeat(np.array([p["bucket"] for p in parts], np.uint64), [len(p["shingles"]) // 8 for p in parts])
                tokens = mix((packed & np.uint64((1 << 40) - 1)) | (home << np.uint64(40)))
                rare = np.lexsort((tokens, packed >> np.uint64(40)))
                prefix = size - -(-percent * size // 100) + 1 - (size - n_shared)
                block = int(np.log(size) / np.log(100 / percent) + 1e-9)
                lists = np.concatenate([mix(tokens[rare[:prefix]] + np.uint64(b)) for b in (block, block + 1)])
                out.append((sig, size, np.sort(tokens).tobytes(), lists.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()),
                 pa.array([r[2] for r in out], pa.binary()), pa.array([r[3] for r in out], pa.list_(pa.int64()))],
                names=["sig", "size", "tokens", "lists"])

    return gathered.mapInArrow(run, "sig long, size long, tokens binary, lists array<long>")


def family_links(sizes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect the similar sets of one family; the first set leads it.

    ``sets`` are sorted token arrays, ``sizes`` the full set sizes (a set may
    have further tokens that no other set has).
    """
    n, lengths = len(sets), np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    members, listed = np.repeat(np.arange(n), lengths)[order], tokens[order]

    def holders(some: np.ndarray) -> np.ndarray:
        """How many of the tokens each set has, from their index lists."""
        a, b = np.searchsorted(listed, some), np.searchsorted(listed, some, "right")
        run = b - a
        at = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run) + np.repeat(a, run)
        return np.bincount(members[at], minlength=n)

    def similar(i: int, overlap: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (sizes[i] + sizes - overlap)

    leader, with_leader = sets[0], holders(sets[0])
    group = np.arange(n)
    near = np.flatnonzero(similar(0, with_leader))
    group[near] = 0
    links = [(0, int(k)) for k in near if k]
    for i in np.flatnonzero(group):
        more, less = np.setdiff1d(sets[i], leader, True), np.setdiff1d(leader, sets[i], True)
        if len(more) + len(less) < len(sets[i]):
            overlap = with_leader + holders(more) - holders(less)
        else:
            overlap = holders(sets[i])
        for other in np.flatnonzero(similar(i, overlap)):
            if group[other] != group[i]:
                links.append((int(i), int(other)))
                group[group == group[other]] = group[i]
    return links


def _family_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links within cells of families; ``rows`` (cell, leader, sig, size, tokens) lie sorted by cell.

    The links of a leader come as (leader, other).
    """
    def run(batches):
        def emit(family):
            family.sort(key=lambda r: (r[2] != r[1], r[2]))
            found = family_links(np.array([r[3] for r in family]), [np.frombuffer(r[4], np.uint64) for r in family], percent)
            return [(family[i][2], family[j][2]) for i, j in found]

        family, links = [], []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("cell", "leader", "sig", "size", "tokens"))):
                if family and family[0][0] != row[0]:
                    links += emit(family)
                    family = []
                family.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
            links = []
        links = emit(family) if family else []
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _similar_sets(candidates: DataFrame, percent: int, most: int) -> DataFrame:
    """Links (a, b) that connect all similar candidate sets, comparing about ``most`` sets of a family at a time."""
    def compared(cells: DataFrame) -> DataFrame:
        rows = cells.join(candidates.select("sig", "size", "tokens"), "sig").select("cell", "leader", "sig", "size", "tokens")
        return _family_links(rows.repartition("cell").sortWithinPartitions("cell"), percent)

    def each(number: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    lists = candidates.select("sig", F.explode("lists").alias("list"))
    leaders = lists.groupBy("list").agg(F.min("sig").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    pairs = materialize(lists.join(leaders, "list").select("leader", "sig").distinct(), "families")
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / most).alias("parts"))
    own = F.array(F.pmod(F.xxhash64("sig"), F.col("parts")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    placed = pairs.join(parts, "leader").select(
        "leader", "sig", "parts", F.explode(F.when(F.col("sig") == F.col("leader"), everywhere).otherwise(own)).alias("part"))
    links = materialize(compared(placed.select(F.xxhash64("leader", "part").alias("cell"), "leader", "sig")), "family-links")
    cut = placed.filter("parts > 1")
    if cut.isEmpty():
        return links
    done = links.select(F.col("a").alias("leader"), F.col("b").alias("sig"))
    rest = materialize(cut.filter("sig <> leader").join(done, ["leader", "sig"], "left_anti"), "family-rest")
    groups = rest.groupBy("leader").agg(F.ceil(F.count("*") / most).alias("groups"))
    rest = rest.join(groups, "leader").withColumn("group", F.pmod(F.xxhash64("sig"), F.col("groups")))
    meeting = rest.select("leader", "sig", "group", each("parts").alias("part")).unionByName(
        cut.join(groups, "leader").select("leader", "sig", "part", each("groups").alias("group")))
    meeting = meeting.select(F.xxhash64("leader", "part", "group").alias("cell"), "leader", "sig").distinct()
    return links.union(compared(meeting))


def similar_documents(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT, most: int = FAMILY_SETS) -> DataFrame:
    """Group documents connected by similar shingle sets.

    Returns per row of ``docs``: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id reachable over links, its own included.
    ``most`` bounds how many sets a task compares at a time and does not change
    the result.  Only doc_id and text are read.  A null or empty text, or one of white space
    alone, has an empty set and links with nothing.
    """
    sets = materialize(document_sets(docs, width), "shingle-sets")
    candidates = materialize(_candidate_sets(docs, width, percent), "similar-candidates")
    groups = connected_components(_similar_sets(candidates, percent, most))
    classes = sets.filter("n_shingles > 0").groupBy("sig").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(groups.withColumnRenamed("v", "sig"), "sig", "left").select(
        "sig", "first_id", F.coalesce("component", "sig").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("sig", "component_id")
    return sets.join(named, "sig", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of every group of similar documents; columns as they were."""
    extra = similar_documents(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_similarity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole documents table."""
    return similar_documents(spark.read.parquet(f"{path}/documents.parquet"))
