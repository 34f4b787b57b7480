"""Benchmark passages in documents, found by latent semantic search and verified word by word.

Passages are TF-IDF vectors over hashed words.  A randomised singular value decomposition of
the passages of all documents gives a small latent space in which windows of every document are compared
with all benchmark passages by cosine.  Candidates are confirmed by their longest common
subsequence with the passage: a copy keeps most of its words in order, or fewer if the end of the
passage, where the answer stands, is there.  A rewritten passage may keep fewer still, if it
has its answer and lies near the passage in the latent space.  Windows with enough
of a passage's words for a copy are candidates whatever their cosine.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartwise.functions.frames import union_all
from cartwise.session import checkpointed

SIGNS = ".,;:!?()[]{}<>|\"'`*#$%&"
# Thai, Lao, Khmer, Burmese, Japanese and Chinese are written without blanks: each character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]")
BUCKETS = 1 << 16
RANK = 64
# The latent space is fitted on passages of so many words, so many of them at once.
FIT_WORDS = 48
FIT_AT_ONCE = 4096
# Products of a sparse matrix take so many of its values at a time.
MULTIPLIED_AT_ONCE = 4096
MIN_COSINE = 0.4
MIN_SHARED = 0.8
MIN_SHARED_WITH_ANSWER = 0.6
MIN_SHARED_REWRITTEN = 0.4
# With fewer words than this, so small a share may be chance.
MIN_WORDS_REWRITTEN = 16
# A rewritten passage still has so many words of its rarer half.
MIN_RARE_REWRITTEN = 2
ANSWER_SHARE = 0.25
# Window lengths in words; a passage is compared with windows of the nearest length, a quarter apart.
WINDOWS = [8, 12, 16, 21, 28, 37, 49, 64]
LONGEST_PASSAGE = WINDOWS[-1]
WORDS_AT_ONCE = 20000
CHECKED_AT_ONCE = 20000
COMPARED_AT_ONCE = 1000
PASSAGES_AT_ONCE = 64
CACHED_WORDS = 600_000
# The benchmark is searched for in blocks of about so many words, each sent to every task.
BENCHMARK_WORDS_AT_ONCE = 500_000
# A matrix with a row per bucket is added up in Spark in so many slices.
SLICES = 64


class Buckets(dict):
    """The hash bucket of a word without the signs around it, BUCKETS for signs alone; a bounded number is kept."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(SIGNS)
        bucket = zlib.crc32(bare.encode("utf-8", "surrogatepass")) % BUCKETS if bare else BUCKETS
        if len(self) < CACHED_WORDS:
            self[word] = bucket
        return bucket

    def of(self, words: Collection[str]) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return found[found < BUCKETS].astype(np.uint16)


BUCKET = Buckets()


def buckets_of(text: str | None) -> np.ndarray:
    """The buckets of the words of a text, lower-cased and without the signs around them, in order."""
    text = text or ""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return BUCKET.of(text.lower().split())


def coded(texts: DataFrame, key: str) -> DataFrame:
    """The texts as ``words``, two bytes per word, beside their ``key``."""
    def run(batches):
        for batch in batches:
            words = [buckets_of(text).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(words, pa.binary())], names=[key, "words"])

    rows = texts.select(F.col(key).cast("long").alias(key), "text")
    return checkpointed(rows.mapInArrow(run, f"{key} long, words binary"))


def _words(batches):
    for batch in batches:
        for words in batch["words"]:
            yield np.frombuffer(words.as_buffer(), np.uint16)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and in how many of them each bucket occurs: BUCKETS numbers, whatever the corpus."""
    def run(batches):
        counts, rows = np.zeros(BUCKETS, np.int64), 0
        for words in _words(batches):
            counts[words] += 1  # a bucket given twice counts once
            rows += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], rows))],
                                         names=["bucket", "documents"])

    found = docs.select("words").mapInArrow(run, "bucket long, documents long").groupBy("bucket").agg(
        F.sum("documents").alias("documents")).toArrow()
    buckets, numbers = found["bucket"].to_numpy(), found["documents"].to_numpy()
    out = np.zeros(BUCKETS)
    out[buckets[buckets >= 0]] = numbers[buckets >= 0]
    return int(numbers[buckets < 0].sum()), out


@dataclass(frozen=True)
class Space:
    """A latent space: the weighted coordinates of each bucket, with mean 0 over running text, and the weights."""

    coordinates: np.ndarray
    weights: np.ndarray

    def cosines(self, windows: np.ndarray, used: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The cosine of each window (a row of buckets, of which those ``used`` count) with its row of unit ``vectors``."""
        out = np.empty(len(windows), np.float32)
        for at in range(0, len(windows), COMPARED_AT_ONCE):
            part = slice(at, at + COMPARED_AT_ONCE)
            sums = np.einsum("ijk,ij->ik", self.coordinates[windows[part]], used[part].astype(np.float32))
            out[part] = np.einsum("ik,ik->i", unit(sums), vectors[part])
        return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _passages(batches):
    """The passages of all texts, about FIT_AT_ONCE at a time: their buckets one after another, and their sizes."""
    def together(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(texts), np.concatenate([
            np.minimum(FIT_WORDS, len(words) - np.arange(0, len(words), FIT_WORDS)) for words in texts])

    waiting, count = [], 0
    for words in _words(batches):
        for at in range(0, len(words), FIT_WORDS * FIT_AT_ONCE):
            waiting.append(words[at:at + FIT_WORDS * FIT_AT_ONCE])
            count += -(-len(waiting[-1]) // FIT_WORDS)
            if count >= FIT_AT_ONCE:
                yield together(waiting)
                waiting, count = [], 0
    if waiting:
        yield together(waiting)


def _add_products(total: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, factor: np.ndarray) -> None:
    """Add a sparse matrix times ``factor`` to ``total``; ``rows`` ascend.

    Rows with equally many values are multiplied together, as one stack of small dense products.
    """
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    sizes = np.diff(np.r_[starts, len(rows)])
    by_size = np.argsort(sizes, kind="stable")
    for group in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        for at in range(0, len(group), step := max(1, MULTIPLIED_AT_ONCE // sizes[group[0]])):
            first = starts[group[at:at + step]]
            places = first[:, None] + np.arange(sizes[group[0]])
            total[rows[first]] += np.matmul(values[places][:, None, :], factor.take(columns[places], axis=0))[:, 0]


def _add_back(total: np.ndarray, buckets: np.ndarray, sizes: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> None:
    """Add A'(A B) to ``total``, where A holds the weighted unit vectors of some passages and B is the basis."""
    order = np.argsort(buckets, kind="stable")
    buckets, passages = buckets[order], np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[order]
    # A word given twice counts twice.
    first = np.flatnonzero(np.r_[True, (buckets[1:] != buckets[:-1]) | (passages[1:] != passages[:-1])])
    times = np.diff(np.r_[first, len(buckets)])
    buckets, passages = buckets[first], passages[first]
    values = weights[buckets] * times
    squares = np.bincount(passages, values * values, len(sizes))
    values = (values / np.sqrt(np.where(squares > 0, squares, 1))[passages]).astype(np.float32)
    images = np.zeros((len(sizes), basis.shape[1]), np.float32)
    order = np.argsort(passages, kind="stable")
    _add_products(images, passages[order], buckets[order], values[order], basis)
    _add_products(total, buckets, passages, values, images)


def _back_product(texts: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'(A B) for the weighted passage matrix A and a basis B; Spark adds up what its tasks find."""
    shared = texts.sparkSession.sparkContext.broadcast((weights, basis))
    shape = BUCKETS // SLICES, basis.shape[1]

    def multiply(batches):
        total = np.zeros((BUCKETS, shape[1]), np.float32)
        for buckets, sizes in _passages(batches):
            _add_back(total, buckets, sizes, *shared.value)
        for k in range(SLICES):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([total[k * shape[0]:(k + 1) * shape[0]].tobytes()])],
                                             names=["slice", "part"])

    def add(batches):
        sums = {}
        for batch in batches:
            for k, part in zip(batch["slice"].to_pylist(), batch["part"].to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(part, np.float32)
        for k, part in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part.tobytes()])], names=["slice", "part"])

    schema = "slice long, part binary"
    out = np.zeros(basis.shape, np.float32)
    for row in texts.select("words").mapInArrow(multiply, schema).repartition("slice").mapInArrow(add, schema).toLocalIterator():
        out[row["slice"] * shape[0]:(row["slice"] + 1) * shape[0]] = np.frombuffer(row["part"], np.float32).reshape(shape)
    shared.destroy()
    return out


def _orthonormal(rows: np.ndarray) -> np.ndarray:
    """Columns that span the same space, by way of the small product of ``rows`` with itself."""
    for _ in range(2):  # the second pass removes the rounding error of the first
        values, turn = np.linalg.eigh((rows.T @ rows).astype(np.float64))
        rows = rows @ (turn / np.sqrt(np.maximum(values, max(values.max(), 1e-30) * 1e-7))).astype(np.float32)
    return rows


def fit_space(docs: DataFrame, items: DataFrame, rank: int = RANK) -> Space:
    """A randomised SVD of the TF-IDF passages of all documents and the benchmark.

    ``docs`` and ``items`` hold coded texts.  The matrix is multiplied twice with a random basis, in
    Spark; only matrices of fixed size, BUCKETS by ``rank``, come back.  Coordinates are
    scaled by the singular values, so that common words don't drown the others.
    """
    total, frequency = document_frequencies(docs)
    # Words that no document holds can't help to find a passage.
    weights = np.where(frequency > 0, np.log((total + 1) / (frequency + 1)) + 0.1, 0)
    # Each task returns a matrix of fixed size, so there are no more tasks than can run at once.
    texts = docs.select("words").unionByName(items.select("words")).coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    basis = np.random.default_rng(0).standard_normal((BUCKETS, rank), np.float32)
    basis = _orthonormal(_back_product(texts, weights, basis))
    product = _back_product(texts, weights, basis)
    # With B'(A'A B) = M, the product times the root of M's inverse is a root of A'A as far as this rank goes.
    values, turn = np.linalg.eigh((basis.T @ product).astype(np.float64))
    root = product @ (turn / np.sqrt(np.maximum(values, max(values.max(), 1e-12) * 1e-6))).astype(np.float32)
    values, turn = np.linalg.eigh((root.T @ root).astype(np.float64))
    coordinates = root @ (turn / np.maximum(values, max(values.max(), 1e-12) * 1e-6)).astype(np.float32)
    coordinates *= weights[:, None].astype(np.float32)
    coordinates -= ((frequency / max(frequency.sum(), 1)) @ coordinates).astype(np.float32)
    return Space(coordinates, weights)


class Passage:
    """A benchmark passage, as buckets, ready for longest-common-subsequence checks with one bit per word."""

    def __init__(self, item_id: int, buckets: list[int], weights: np.ndarray):
        self.item_id, self.size = item_id, len(buckets)
        # A copy may miss so many words, so it holds at least ``needed`` of the rarer half.
        by_rarity = sorted(buckets, key=lambda bucket: (-weights[bucket], bucket))
        self.rare = sorted(set(by_rarity[:-(-self.size // 2)]))
        may_miss = int((1 - MIN_SHARED_WITH_ANSWER) * self.size + 1e-9)
        self.needed = max(1, -(-self.size // 2) - may_miss)
        self.needed_words = self.size - may_miss
        # The last word has the lowest bit: read backwards, the lowest bits tell whether the end is there.
        self.bits: dict[int, int] = {}
        for k, bucket in enumerate(reversed(buckets)):
            self.bits[bucket] = self.bits.get(bucket, 0) | 1 << k
        self.answer = max(1, round(self.size * ANSWER_SHARE))


class Group:
    """Passages that are compared with windows of one length."""

    def __init__(self, length: int, parts: list[Passage], space: Space, min_cosine: float):
        self.length, self.step, self.parts, self.min_cosine = length, length // 4, parts, min_cosine
        sums = [sum(space.coordinates[bucket] * bits.bit_count() for bucket, bits in part.bits.items()) for part in parts]
        self.vectors = unit(np.stack(sums))
        self.needed = np.array([part.needed for part in parts])
        self.needed_words = np.array([part.needed_words for part in parts])
        self.sizes = np.array([part.size for part in parts])
        # What a window must have to be looked at more closely: rarer words, and words of the passage at all.
        rewritten = self.sizes >= MIN_WORDS_REWRITTEN
        self.least_rare = np.where(rewritten, np.minimum(self.needed, MIN_RARE_REWRITTEN), self.needed).astype(np.uint16)
        self.least_words = np.where(rewritten, MIN_SHARED_REWRITTEN * self.sizes, self.needed_words)
        self.full = np.array([(1 << part.size) - 1 for part in parts], np.uint64)
        self.answers = np.array([(1 << part.answer) - 1 for part in parts], np.uint64)
        # Row 0 stands for all words that are in none of the passages.
        words = sorted({bucket for part in parts for bucket in part.bits})
        self.codes = np.zeros(BUCKETS, np.int32)
        self.codes[words] = np.arange(1, len(words) + 1)
        self.bits = np.zeros((len(words) + 1, len(parts)), np.uint64)
        self.rare = np.zeros((len(words) + 1, len(parts)), bool)
        for column, part in enumerate(parts):
            self.bits[self.codes[list(part.bits)], column] = list(part.bits.values())
            self.rare[self.codes[part.rare], column] = True
        self.any_rare = self.rare.any(axis=1)

    def shares(self, matches: np.ndarray, columns: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The share of each passage in its longest common subsequence with a window, or 0 if that proves no copy.

        ``matches`` has a row per window and, for each of its words, the places in the passage as bits;
        ``near`` tells which windows may be rewritten passages.
        """
        full = self.full[columns]
        row = full.copy()
        for match in matches.T[::-1]:
            both = row & match
            row = (row + both | row - both) & full
        share = 1 - np.bitwise_count(row) / self.sizes[columns]
        answered = row & self.answers[columns] == 0
        enough = np.where(near, MIN_SHARED_REWRITTEN, MIN_SHARED_WITH_ANSWER)
        return np.where((share >= MIN_SHARED) | (share >= enough) & answered, share, 0)

    def copies(self, buckets: np.ndarray, space: Space, sizes: np.ndarray):
        """Copies of the passages in windows near them in the latent space or with enough of their words.

        ``buckets`` holds pieces of text of the given ``sizes`` one after another; windows stay within
        a piece.  Word counts come first, as they are cheap: most windows share too little with any
        passage.  Yields the piece, where the verified words begin, the share found, and the passage.
        """
        length, step = self.length, self.step
        ends = np.cumsum(sizes)
        counts = -(-np.maximum(1, sizes - length + step) // step)
        piece = np.repeat(np.arange(len(sizes)), counts)
        starts = (np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)) * step + (ends - sizes)[piece]
        # A window is verified with one step more on either side.
        low = np.maximum(starts - step, (ends - sizes)[piece])
        high = np.minimum(starts + length + step, ends[piece])
        codes = self.codes[buckets]
        is_rare = self.any_rare[codes]
        rare_before = np.concatenate([[0], np.cumsum(is_rare)])
        kept = np.flatnonzero(rare_before[high] - rare_before[low] >= self.least_rare.min())
        piece, starts, low, high = piece[kept], starts[kept], low[kept], high[kept]
        # Differences of the running counts are right even if those overflow.
        running = np.zeros((rare_before[-1] + 1, len(self.parts)), np.uint16)
        np.cumsum(self.rare[codes[is_rare]], axis=0, dtype=np.uint16, out=running[1:])
        rare = running[rare_before[high]] - running[rare_before[low]]
        rows, columns = np.nonzero(rare >= self.least_rare)
        reach = np.arange(length + 2 * step)
        for at in range(0, len(rows), CHECKED_AT_ONCE):
            row, column = rows[at:at + CHECKED_AT_ONCE], columns[at:at + CHECKED_AT_ONCE]
            places = low[row, None] + reach
            words = np.where(places < high[row, None], codes[np.minimum(places, len(codes) - 1)], 0)
            matches = self.bits[words, column[:, None]]
            held = np.count_nonzero(matches, axis=1)
            checked = np.flatnonzero(held >= self.least_words[column])
            row, column, matches, held = row[checked], column[checked], matches[checked], held[checked]
            inside = starts[row, None] + np.arange(length)
            used = inside < ends[piece[row], None]
            near = space.cosines(buckets[np.minimum(inside, len(buckets) - 1)], used, self.vectors[column]) > self.min_cosine
            near &= self.sizes[column] >= MIN_WORDS_REWRITTEN
            share = np.where(near | (held >= self.needed_words[column]), self.shares(matches, column, near), 0)
            for k in np.flatnonzero(share):
                r, c = row[k], column[k]
                yield int(piece[r]), int(low[r]), float(share[k]), self.parts[c]


def passage_groups(items: list[tuple[int, np.ndarray]], space: Space, min_cosine: float = MIN_COSINE) -> list[Group]:
    """The passages by window length; long ones are cut into parts of equal size."""
    by_length: dict[int, list[Passage]] = {}
    for item_id, words in items:
        buckets = words.tolist()
        size = -(-len(buckets) // max(1, -(-len(buckets) // LONGEST_PASSAGE)))
        if len(buckets) >= 5:
            for at in range(0, len(buckets), size):
                part = Passage(item_id, buckets[at:at + size], space.weights)
                nearest = min(WINDOWS, key=lambda n: max(n / part.size, part.size / n))
                by_length.setdefault(nearest, []).append(part)
    return [Group(length, parts[at:at + PASSAGES_AT_ONCE], space, min_cosine) for length, parts in sorted(by_length.items())
            for at in range(0, len(parts), PASSAGES_AT_ONCE)]


def search(texts: list[np.ndarray], space: Space, groups: list[Group]) -> list[tuple[int, int, float, int]]:
    """The passages in coded ``texts``: position of the text, item_id, share found and first word of the best window.

    Texts are searched together in blocks of about WORDS_AT_ONCE words; longer ones are cut with an overlap.
    """
    found: dict[tuple[int, int], tuple[float, int]] = {}
    block: list[tuple[int, int, np.ndarray]] = []

    def finish() -> None:
        sizes = np.array([len(piece) for _, _, piece in block])
        buckets = np.concatenate([piece for _, _, piece in block])
        begins = np.cumsum(sizes) - sizes
        for group in groups:
            for number, low, share, part in group.copies(buckets, space, sizes):
                text, offset, _ = block[number]
                if share > found.get((text, part.item_id), (0, 0))[0]:
                    found[text, part.item_id] = share, offset + low - int(begins[number])
        block.clear()

    waiting = 0
    for number, buckets in enumerate(texts):
        for at in range(0, len(buckets), WORDS_AT_ONCE):
            block.append((number, at, buckets[at:at + WORDS_AT_ONCE + 2 * LONGEST_PASSAGE]))
            waiting += len(block[-1][2])
            if waiting >= WORDS_AT_ONCE:
                finish()
                waiting = 0
    if block:
        finish()
    return [(text, item_id, share, word) for (text, item_id), (share, word) in found.items()]


def _search_block(docs: DataFrame, items: DataFrame, space: Space, min_cosine: float) -> DataFrame:
    """Search coded documents for the coded passages of one block of the benchmark."""
    coded_items = [(row.item_id, np.frombuffer(row.words, np.uint16)) for row in items.collect()]
    shared = docs.sparkSession.sparkContext.broadcast((space, passage_groups(coded_items, space, min_cosine)))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared", pa.float64()), ("word", pa.int64())])

    def run(batches):
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = [(ids[text], *rest) for text, *rest in search(list(_words([batch])), *shared.value)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    found = checkpointed(docs.mapInArrow(run, "doc_id long, item_id long, shared double, word long"))
    shared.destroy()
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Every benchmark passage that a document contains.

    Returns one row per document and passage: ``doc_id``, ``item_id``, ``shared`` (the part of the
    passage's words found in order) and ``word`` (where the best window begins).  Passages of
    fewer than five words can't be told from chance and are not searched; passages longer
    than LONGEST_PASSAGE words are searched by parts.  Windows above ``min_cosine`` may be rewritten
    passages; with 1 only copies are found.  Null texts hold nothing.  The benchmark is
    the query set: every task gets it, in blocks of about BENCHMARK_WORDS_AT_ONCE words.
    """
    items = coded(benchmark.select("item_id", "text").where("text is not null").distinct(), "item_id")
    docs = coded(docs.select("doc_id", "text"), "doc_id")
    space = fit_space(docs, items)
    size = items.agg(F.coalesce(F.sum(F.length("words") / 2), F.lit(0))).first()[0]
    blocks = max(1, -(-int(size) // BENCHMARK_WORDS_AT_ONCE))
    block = F.pmod(F.xxhash64("words"), F.lit(blocks))
    return union_all([_search_block(docs, items.where(block == k), space, min_cosine) for k in range(blocks)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage; rows without an id are kept."""
    found = checkpointed(find_passages(docs, benchmark).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark passages found in the documents."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
