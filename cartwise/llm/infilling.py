"""Fill-in-the-middle training texts, made with piece tables.

A document is split into prefix, middle and suffix, which change places, so that a model
learns to write the middle last.  Texts are not copied while that happens: a document is a
list of descriptors (buffer, first byte, end) over two buffers that never change, its text
and the marks.  Cutting splits a descriptor, an arrangement permutes them, the inverse
permutation restores the document, and hashes read the descriptors one after another.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Piece = tuple[bytes, int, int]

MARKS = b"<P><M><S>"
# The descriptors of the marks of prefix, middle and suffix.
MARK_PIECES: list[Piece] = [(MARKS, 0, 3), (MARKS, 3, 6), (MARKS, 6, 9)]
# Which part stands first, second and third.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"

BYTES_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 500
LETTER = np.zeros(256, bool)
LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def _is_character_start(values: np.ndarray) -> np.ndarray:
    return values & 0xC0 != 0x80


def unit_starts(text: bytes) -> np.ndarray:
    """Whether each byte of a UTF-8 text begins a unit: a run of the letters A-Z and a-z, or one other character."""
    values = np.frombuffer(text, np.uint8)
    letter = LETTER[values]
    starts = _is_character_start(values)
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def unit_place(starts: np.ndarray, number: int) -> int:
    """The byte at which a unit begins, counted from 0; the end of the text for one past the last."""
    for at in range(0, len(starts), BYTES_AT_ONCE):
        block = starts[at:at + BYTES_AT_ONCE]
        here = np.count_nonzero(block)
        if number < here:
            return at + int(np.flatnonzero(block)[number])
        number -= here
    return len(starts)


def cut(pieces: list[Piece], place: int) -> list[Piece]:
    """Split the descriptor that covers a place, counted in bytes over all of them; an empty part stays a descriptor."""
    done = []
    for k, (buffer, start, end) in enumerate(pieces):
        if place <= end - start:
            return [*done, (buffer, start, start + place), (buffer, start + place, end), *pieces[k + 1:]]
        place -= end - start
        done.append(pieces[k])
    raise ValueError("the place is behind the end")


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its mark."""
    return [piece for k in ARRANGEMENTS[form] for piece in (MARK_PIECES[k], parts[k])]


def original(output: bytes, form: str) -> list[Piece]:
    """The descriptors of the document that was arranged into ``output``."""
    if form == PLAIN:
        return [(output, 0, len(output))]
    order = ARRANGEMENTS[form]
    places = [output.index(MARKS[slice(*MARK_PIECES[k][1:])]) for k in order]
    found = [(output, start + 3, end) for start, end in zip(places, [*places[1:], len(output)])]
    return [found[order.index(part)] for part in range(3)]


def characters(piece: Piece) -> int:
    buffer, start, end = piece
    return int(np.count_nonzero(_is_character_start(np.frombuffer(buffer, np.uint8, end - start, start)))) if end > start else 0


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(buffer)[start:end] for buffer, start, end in pieces)


def sha256(pieces: list[Piece]) -> str:
    digest = hashlib.sha256()
    for buffer, start, end in pieces:
        digest.update(memoryview(buffer)[start:end])
    return digest.hexdigest()


def _slices(batches):
    """Small parts of the batches, so that few texts are copied at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def choose(text: bytes, key: str, arranged_percent: int, suffix_first_percent: int) -> tuple[int, str, list[Piece]]:
    """Cut a text at two places drawn from a hash of ``key``: its number of units, the form and prefix, middle, suffix."""
    draws = hashlib.sha256(key.encode()).digest()
    first, second, third, fourth = (int.from_bytes(draws[at:at + 4], "big") for at in (0, 4, 8, 12))
    starts = unit_starts(text)
    units = int(np.count_nonzero(starts))
    whole = [(text, 0, len(text))]
    if not text or third % 100 >= arranged_percent or any(text.find(MARKS[a:b]) >= 0 for _, a, b in MARK_PIECES):
        return units, PLAIN, whole
    low, high = sorted((first % (units + 1), second % (units + 1)))
    parts = cut(cut(whole, unit_place(starts, high)), unit_place(starts, low))
    return units, "spm" if fourth % 100 < suffix_first_percent else "psm", parts


def fill_in_middle(docs: DataFrame, seed: int = 1, arranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange documents (``doc_id``, ``text``) for fill-in-the-middle training.

    Returns one row per input row: ``doc_id``, ``n`` (units of the text), ``form`` (plain, psm or
    spm), ``prefix_chars`` and ``middle_chars`` (null if plain), ``output`` and ``output_sha256``.
    Of a hundred documents, ``arranged_percent`` are rearranged, of these ``suffix_first_percent``
    with the suffix first; the choice and both cuts depend on the seed and the id alone, so
    repeated rows give the same.  Empty texts, and those that hold one of the marks, stay plain.
    A null text counts as empty, a null id is drawn like an empty one.  Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary()), ("output_sha256", pa.string())])

    def run(batches):
        for batch in _slices(batches):
            rows = []
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                drawn = f"{seed}:{'' if key is None else key}"
                units, form, parts = choose(text or b"", drawn, arranged_percent, suffix_first_percent)
                sizes = [None, None] if form == PLAIN else [characters(part) for part in parts[:2]]
                pieces = parts if form == PLAIN else arrange(parts, form)
                rows.append((key, units, form, *sizes, joined(pieces), sha256(pieces)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary, "
                                 "output_sha256 string").withColumn("output", F.col("output").cast("string"))


def restore(examples: DataFrame) -> DataFrame:
    """The documents behind rows of :func:`fill_in_middle`, from ``output`` and ``form`` alone.

    ``output`` is replaced by ``text`` and its hash ``restored_sha256``; other columns stay.
    """
    kept = [name for name in examples.columns if name not in ("output", "text", "restored_sha256")]

    def run(batches):
        for batch in _slices(batches):
            found = [original(output, form) for output, form in zip(batch["_output"].to_pylist(), batch["_form"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(kept))), pa.array([joined(pieces) for pieces in found], pa.binary()),
                 pa.array([sha256(pieces) for pieces in found], pa.string())], names=[*kept, "text", "restored_sha256"])

    schema = examples.select(*kept).schema.add("text", "binary").add("restored_sha256", "string")
    rows = examples.select(*kept, F.col("output").cast("binary").alias("_output"), F.col("form").alias("_form"))
    return rows.mapInArrow(run, schema).withColumn("text", F.col("text").cast("string"))


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with hashes of the output and of the text restored from it."""
    examples = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return restore(examples).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
