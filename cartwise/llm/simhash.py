"""Near-duplicate documents by SimHash fingerprints, compared bit by bit in slices.

A fingerprint has 64 bits; two documents are linked when at most ``max_bits`` of them
differ.  Fingerprints that close agree on ``blocks - max_bits`` of ``blocks`` bit blocks,
so they are brought together once per choice of that many blocks, and no link is lost.
Inside a group they are compared as bit planes: one machine word holds one bit of 64
fingerprints, and carry-save counters add up 64 distances at a time.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.grouping import components, spread, tiles
from cartwise.session import checkpointed

BITS = 64
# A seed of 42 is that of Spark's own xxhash64().
SEED = 42
ROWS_PER_TILE = 4096


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """SimHash of the word shingles of a text, with A-Z lower-cased.

    Words are separated by ASCII white space.  A text of fewer words than a shingle is one
    shingle; a text without words gives 0.  A bit is set if more than half of the
    shingles' XXH64 values have it set; repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    size = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])], np.uint64)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits that more than half of the values have, counted in blocks of bounded size."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.add.reduce(np.unpackbits(part, axis=1), axis=0, dtype=np.uint16)
    bits = np.packbits(counts * 2 > len(hashes))
    return int.from_bytes(bits.tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = 4) -> DataFrame:
    """``docs`` with the long column ``fingerprint`` (the 64 bits, signed)."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(x, words_per_shingle) for x in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text)))


def planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all values, packed 64 to a word and padded with zeros."""
    width = -(-len(values) // BITS) * BITS
    padded = np.zeros(width, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1).view(np.uint64)


def within(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """A boolean matrix: which values of ``left`` and ``right`` differ in ``max_bits`` bits or fewer.

    The counters start so that they overflow at ``max_bits + 1``; a block whose distances
    have all overflowed is left at once.
    """
    vertical = planes(right)
    digits = max(1, int(max_bits).bit_length())
    start = (1 << digits) - 1 - max_bits
    ones = ~np.uint64(0)
    out = np.zeros((len(left), len(right)), bool)
    for at in range(0, len(left), 256):
        block = left[at:at + 256]
        shape = (len(block), vertical.shape[1])
        counters = [np.full(shape, ones if start >> k & 1 else np.uint64(0)) for k in range(digits)]
        over = np.zeros(shape, np.uint64)
        set_bits = np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(bool)
        for bit in range(BITS):
            carry = vertical[bit][None, :] ^ np.where(set_bits[:, bit], ones, np.uint64(0))[:, None]
            for k in range(digits):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if bit % 8 == 7 and (over == ones).all():
                break
        near = np.unpackbits((~over).view(np.uint8), axis=1).astype(bool)
        out[at:at + 256] = near[:, :len(right)]
    return out


def block_keys(value: Column, max_bits: int, blocks: int) -> Column:
    """An array of (choice, bits) for every choice of ``blocks - max_bits`` blocks."""
    width = [BITS // blocks + (k < BITS % blocks) for k in range(blocks)]
    masks = [((1 << w) - 1) << sum(width[:k]) for k, w in enumerate(width)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum(masks[k] for k in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def _links(max_bits: int):
    """Per tile, each value with the smallest value it is linked to directly or not."""
    def run(batches):
        for batch in batches:
            a, b = [], []
            for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
                values = np.array(left + right, np.int64)
                n = len(left) if right else 0
                near = within(values[:n or None].view(np.uint64), values[n:].view(np.uint64), max_bits)
                for i, j in forest(*np.nonzero(near), offset=n):
                    a.append(int(values[i]))
                    b.append(int(values[j]))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def forest(rows: np.ndarray, cols: np.ndarray, offset: int = 0) -> list[tuple[int, int]]:
    """Links that join the same items as all given pairs do: one per item at most.

    ``cols`` count from ``offset``.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    out = []
    last = None
    for i, j in zip(rows.tolist(), (cols + offset).tolist()):
        if i == j:
            continue
        if i != last:
            top, last = root(i), i
        other = root(j)
        if other != top:
            low, high = min(top, other), max(top, other)
            parent[high] = low
            out.append((i, j))
            top = low
    return out


def _grouped(docs: DataFrame, doc_id: str, text: str, words_per_shingle: int, max_bits: int, blocks: int) -> DataFrame:
    """One row per document: doc_id, content (a hash of its text), fingerprint and component."""
    if not 0 <= max_bits < blocks <= BITS:
        raise ValueError("blocks must be more than max_bits and at most 64")
    marked = checkpointed(
        fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                                 F.xxhash64(F.col(text)).alias("content")), words_per_shingle=words_per_shingle)
        .drop("text"))
    distinct = marked.select("fingerprint").distinct()
    keyed = distinct.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits, blocks)).alias("key"))
    met = tiles(keyed.select("fingerprint", "key.choice", "key.bits"), ["choice", "bits"], F.col("fingerprint"),
                ROWS_PER_TILE)
    links = spread(met.select("left", "right").distinct()).mapInArrow(_links(max_bits), "a long, b long")
    return marked.join(components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "content", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 4,
                    max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` among the documents reachable over links, the
    document itself included.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Rows without a ``doc_id`` take part; a group in which no row has one has a
    null ``component_id``.  Equal fingerprints are merged before the search, so copies are
    never paired.
    """
    member = _grouped(docs, doc_id, text, words_per_shingle, max_bits, blocks)
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(smallest, "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 4,
                         max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id.

    Rows without an id come last; repeated rows count as one.  All columns are kept.
    """
    member = _grouped(docs, doc_id, text, words_per_shingle, max_bits, blocks)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    first = checkpointed(
        member.groupBy("component", "doc_id", "content").agg(F.count("*").alias("copies"))
        .groupBy("component").agg(F.min(F.struct(rank.alias("rank"), "copies")).alias("best"))
        .select(F.col("best.rank.doc_id").alias("first_id"), F.col("best.rank.content").alias("first_content"),
                F.col("best.copies").alias("copies")))
    # Packed, so that no column of ``docs`` can clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("content"))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("first_content"))
    single = rows.join(first.where("copies = 1"), same, "left_semi")
    repeated = rows.join(first.where("copies > 1"), same, "left_semi").dropDuplicates(["id", "content"])
    return single.unionByName(repeated).select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint as 16 hex digits, and group id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
