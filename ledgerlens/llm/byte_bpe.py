"""Byte-level BPE encoding and decoding, with every distinct word encoded once.

Texts are cut into pre-tokens by the usual pattern (contractions, letters,
numbers, other characters, white space).  Every slice of texts keeps its
pre-tokens by position as numbers into a list of its distinct ones; only the
distinct ones are shuffled, by hash, so a word that occurs in many slices is
encoded once.  The ids go back to their slice, which reassembles the id
sequence of every text by position.  Decoding joins ids with the token-byte
table, whose size is the vocabulary's.

The slices are cut twice from the same input, once for the words and once for
the positions, and matched by a checksum of their texts.  The input should
therefore be a stored table (or a plan with a stable row order); a slice whose
words are missing raises an error instead of giving a partial result.

A null text counts as empty and has no tokens; a null doc_id becomes -1.  Special tokens are plain text.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.characters import LETTER, OTHER, SPACE, character_classes, code_points
from ledgerlens.llm.wordhash import mix, slices

# The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SLICE_BYTES = 4 << 20
END = b"\xff"  # never part of UTF-8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: lines of base64 bytes and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def pre_tokens(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of the joined texts begin, as the pattern would split each text."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = character_classes()[codes]
    head = np.zeros(n + 1, bool)  # first characters of texts
    head[starts] = True
    begins = head[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters stands apart; if it is a blank, it joins them.
    before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~head[1:n])
    begins[before] = True
    begins[before[codes[before] == 0x20] + 1] = False
    # A lone apostrophe that begins a pre-token takes a contraction's letters with it.
    quote = np.flatnonzero((codes == 0x27) & begins)
    for ending in CONTRACTIONS:
        width = len(ending)
        fits = quote[quote + width < n]
        same = np.ones(len(fits), bool)
        for k, letter in enumerate(ending, 1):
            same &= (codes[fits + k] == ord(letter)) & ~head[fits + k]
        found = fits[same]
        begins[found + 1] = False
        after = found[found + width + 1 < n] + width + 1
        begins[after[(kind[after] == LETTER)]] = True
        quote = np.setdiff1d(quote, found, True)
    return np.flatnonzero(begins)


def _slice_words(batch: pa.RecordBatch, buckets: int):
    """Cut one slice of texts into pre-tokens.

    Returns the slice's checksum, the joined text, start, length and bucket of
    every distinct pre-token in the order in which they are sent, the number of
    each pre-token by position, and the first pre-token of every text.  Numbers
    count a bucket's words from the most frequent on, so most are small.
    """
    joined, codes, starts = code_points(batch.column("text"))
    ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
    begin = pre_tokens(codes, starts)
    length = np.diff(begin, append=len(codes))
    if len(begin):
        powers = np.cumprod(np.full(int(length.max()), _STEP, np.uint64))
        at = np.arange(len(codes)) - np.repeat(begin, length)
        hashes = mix(np.add.reduceat(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[at], begin))
    else:
        hashes = np.zeros(0, np.uint64)
    distinct, first, inverse, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((-count, bucket))
    in_bucket = np.arange(len(order)) - np.searchsorted(bucket[order], bucket[order])
    number = np.empty(len(order), np.uint32)
    number[order] = in_bucket * buckets + bucket[order]
    content = np.concatenate([ids, starts.astype(np.uint64), hashes])
    check = int((mix(content + np.arange(len(content), dtype=np.uint64) * _STEP)).sum().view(np.int64))
    first = first[order]
    return check, joined, begin[first], length[first], bucket[order], number[inverse], np.searchsorted(begin, starts)


def _distinct_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Distinct pre-tokens of every slice, packed by bucket of their hash."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                check, joined, first, length, bucket, _, _ = _slice_words(part, buckets)
                spelled = [joined[a:a + n].encode("utf-8", "replace") for a, n in zip(first.tolist(), length.tolist())]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                rows = [(k, zlib.compress(END.join(spelled[cuts[k]:cuts[k + 1]]), 1))
                        for k in range(buckets) if cuts[k] < cuts[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([check] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32()),
                     pa.array([r[1] for r in rows], pa.binary())], names=["slice", "bucket", "words"])

    return docs.select("doc_id", "text").mapInArrow(run, "slice long, bucket int, words binary")


def _encode_words(words: DataFrame, ranks) -> DataFrame:
    """Encode every distinct word of a bucket once; per slice, its words' id counts and ids."""
    def run(blocks: pa.Table) -> pa.Table:
        coder = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        counts, ids = [], []
        for packed in blocks.column("words"):
            found = []
            for word in zlib.decompress(packed.as_py()).split(END):
                if word not in known:
                    known[word] = coder.encode_ordinary(word.decode("utf-8"))
                found.append(known[word])
            counts.append(_pack(np.array([len(i) for i in found])))
            ids.append(_pack(np.array([i for word_ids in found for i in word_ids])))
        nothing = pa.nulls(len(ids), pa.binary())
        return pa.table([blocks.column("slice"), blocks.column("bucket"), nothing, nothing,
                         pa.array(counts, pa.binary()), pa.array(ids, pa.binary())], names=BLOCK_COLUMNS)

    return words.groupBy("bucket").applyInArrow(run, BLOCK_SCHEMA)


BLOCK_SCHEMA = "slice long, bucket int, doc_ids binary, firsts binary, counts binary, numbers binary"
BLOCK_COLUMNS = ["slice", "bucket", "doc_ids", "firsts", "counts", "numbers"]


def _positions(docs: DataFrame, buckets: int) -> DataFrame:
    """Per slice, its documents and the word numbers of all pre-tokens by position."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                check, _, _, _, _, number, firsts = _slice_words(part, buckets)
                ids = part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([check], pa.int64()), pa.array([-1], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                     pa.array([firsts.astype(np.int64).tobytes()], pa.binary()), pa.nulls(1, pa.binary()),
                     pa.array([_pack(number)], pa.binary())], names=BLOCK_COLUMNS)

    return docs.select("doc_id", "text").mapInArrow(run, BLOCK_SCHEMA)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed byte planes."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i] + lengths[i] - 1 of all i, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text: doc_id and ids, one row per row of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    buckets = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    words = _encode_words(_distinct_words(docs, buckets), spark.sparkContext.broadcast(ranks))

    def assemble(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket").to_pylist()
        texts = [r for r in rows if r["bucket"] < 0]
        sent = list({r["bucket"]: r for r in rows if r["bucket"] >= 0}.values())  # equal slices send equal words
        counts = [_unpack(r["counts"]).astype(np.int64) for r in sent]
        offset = np.zeros(buckets + 1, np.int64)
        for r, c in zip(sent, counts):
            offset[r["bucket"] + 1] += len(c)
        offset = np.cumsum(offset)
        length = np.concatenate([*counts, np.zeros(0, np.int64)])
        start = np.cumsum(length) - length
        ids = np.concatenate([*(_unpack(r["numbers"]) for r in sent), np.zeros(0, np.uint32)])
        out = []
        for r in texts:
            number = _unpack(r["numbers"]).astype(np.int64)
            word = offset[number % buckets] + number // buckets
            if len(word) and (not len(length) or word.max() >= len(length)):
                raise ValueError("the words of a slice are missing: read the texts from a stored table")
            ends = np.concatenate([[0], np.cumsum(length[word])])[np.frombuffer(r["firsts"], np.int64)]
            flat = pa.array(ids[_ranges(start[word], length[word])].astype(np.int32))
            out.append(pa.table([pa.array(np.frombuffer(r["doc_ids"], np.int64)),
                                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat)], names=["doc_id", "ids"]))
        return pa.concat_tables(out)

    return _positions(docs, buckets).union(words).groupBy("slice").applyInArrow(assemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with its column ids turned back into the bytes of the text, as column decoded."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: b for b, i in ranks.items()})

    def run(batches):
        for batch in batches:
            spell = shared.value.__getitem__
            text = [b"".join(map(spell, ids.values.to_numpy().tolist())) for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(text, pa.binary()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded bytes.

    The folder of the rank file defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = decode(encode(spark.read.parquet(f"{path}/documents.parquet"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
