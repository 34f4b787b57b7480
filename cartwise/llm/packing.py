"""Packing of tokenised documents into training sequences of fixed length.

Best fit, decreasing: the longest documents are placed first, each into the open sequence
with the smallest gap that holds it.  It runs in synchronous rounds, one per length.
Documents of equal length are interchangeable, so a round needs only the number of
documents of that length and the number of open sequences per gap: a sweep over the sorted
gaps gives the successor of the length, conflicts are settled by rank, and the gaps shrink.
The counts (at most one per length) are all that reaches the driver; Spark tokenises,
ranks the documents within their length and looks up each one's place.
"""

from __future__ import annotations

import base64
import bisect
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.session import checkpointed

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
# How the vocabulary cuts a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS_PER_RANKING = 20_000


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level vocabulary in a rank file; built once per Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: END_OF_TEXT_ID})


def token_pieces(docs: DataFrame, max_tokens: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise whole documents and cut those longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (the token ids, little-endian, 4 bytes each).  Each document
    ends with ``end_id``; a null text counts as empty and gives that id alone.  All
    pieces but the first are full.  ``tokenizer_dir`` (by default the environment variable
    TOKENIZER_DIR) holds the rank file; the driver reads it and Spark sends it along.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def run(batches):
        encoder = encoding(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for key, content in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = encoder.encode_to_numpy(content or "", allowed_special="all").astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    cut = [0, *range(total % max_tokens or max_tokens, total, max_tokens), total]
                    rows += [(key, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cut, cut[1:]))]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where best fit puts ``counts[length]`` documents of each length, in runs.

    A run (length, first rank, documents, first sequence, documents per sequence, offset) puts
    the documents from that rank on into consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    runs, opened = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(order, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(order, length)
            if at == len(order):
                each = size // length
                first, number, gap = opened, -(-left // each), size
                opened += number
            else:
                gap = order[at]
                each = gap // length
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    order.pop(at)
            full = min(number, left // each)
            if full:
                runs.append((length, rank, full * each, first, each, size - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number:
                if left:
                    runs.append((length, rank, left, first + full, each, size - gap))
                    leave(gap - left * length, first + full, 1)
                    full, left = full + 1, 0
                leave(gap, first + full, number - full)
    return runs


def pack(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as best fit needs.

    ``pieces`` has doc_id, piece and length (1 to ``max_tokens``), should be a stored table, as
    it is read twice, and keeps its other columns.  Sequences are filled without gaps from 0.
    """
    total = pieces.count()
    parts = max(1, -(-total // ROWS_PER_RANKING))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = checkpointed(dealt.groupBy("length", "_part").agg(F.count("*").alias("_rows")))
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    runs = best_fit_plan(lengths, max_tokens)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, ["length", "_part"])
        .withColumn("_rank", F.col("_row") + F.col("_before")))
    plan = pieces.sparkSession.createDataFrame(
        runs, "length long, _first long, _number long, _sequence long, _each long, _at long")
    # The plan has at most a few runs per pair of a length and a gap, whatever the number of documents.
    step = F.col("_rank") - F.col("_first")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((step >= 0) & (step < F.col("_number")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(step / F.col("_each")))
        .withColumn("offset", F.col("_at") + step % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1,024 tokens."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_texts(docs: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Tokenise and pack ``docs``; the ids themselves are reduced to their CRC-32."""
    pieces = token_pieces(docs, max_tokens).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(checkpointed(pieces), max_tokens)
