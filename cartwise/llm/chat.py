"""Conversations as token sequences with a loss mask over what the assistant says.

Turns are rendered as ``<|turn|>role<|text|>text<|end|>``.  The marks are tokens of their own,
so no token reaches over the border of a text.  A conversation is rendered whole and encoded
once, with the place of each token; the sorted spans of the assistant's texts are then looked
up among the sorted token places by binary search.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNED_ROLE = "assistant"
# A conversation longer than this is encoded in parts of whole turns.
CHARACTERS_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 500


def escape(text: str) -> str:
    r"""A text without control strings: they all begin with ``<|``, which becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=1)
def tokenizer(vocabulary: str) -> Tokenizer:
    """The vocabulary with a token for each mark; built once per Python worker."""
    built = Tokenizer.from_str(vocabulary)
    built.add_special_tokens(list(MARKS))
    return built


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The turns (role, text) as one string, and where the learned texts begin and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a rendered string holds."""
    return [tuple(map(unescape, turn.removesuffix(END).split(TEXT))) for turn in formatted.split(TURN)[1:]]


def encode(encoder: Tokenizer, formatted: str, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, the first character of each, and the runs of tokens (first, end) inside the sorted ``spans``."""
    encoded = encoder.encode(formatted, add_special_tokens=False)
    places = np.array(encoded.offsets, np.int64).reshape(-1, 2)
    # Several tokens may share a character; all of them have the same place.
    runs = np.stack([np.searchsorted(places[:, 0], spans[:, 0]), np.searchsorted(places[:, 1], spans[:, 1], "right")], axis=1)
    return np.array(encoded.ids, np.int32), places, runs[runs[:, 0] < runs[:, 1]]


def format_conversations(conversations: DataFrame, tokenizer_dir: str | None = None,
                         characters_at_once: int = CHARACTERS_AT_ONCE) -> DataFrame:
    """Render and encode conversations (``conv_id``, ``turn``, ``role``, ``text``; one row per turn).

    Returns ``conv_id``, ``part``, ``formatted``, ``ids`` (the token ids), ``learned`` (the runs of tokens
    the loss covers, as first and end position) and ``learned_places`` (the same runs in characters
    of ``formatted``).  Turns are ordered by ``turn``, nulls first; ties by role and text, and repeated rows
    stay.  A null text or role counts as empty; a null ``conv_id`` is a conversation of its own.
    Other columns are ignored.

    Spark sorts the turns by conversation and a task reads them one after another, so a
    conversation may be longer than memory: beyond ``characters_at_once`` it comes in several rows of
    whole turns, numbered by ``part``, one directly after the other.  The tokens are the same
    as in one piece.  ``tokenizer_dir`` (by default the environment variable TOKENIZER_DIR) holds the
    vocabulary; the driver reads it and Spark sends it along.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = conversations.sparkSession.sparkContext.broadcast(file.read())
    run_type = pa.list_(pa.int64())
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("ids", pa.list_(pa.int32())),
                        ("learned", pa.list_(run_type)), ("learned_places", pa.list_(run_type))])

    def parts(batches) -> Iterator[tuple[int | None, int, list[tuple[str, str]]]]:
        """Runs of turns of one conversation, in the order of the rows."""
        turns, size, number, current = [], 0, 0, None
        for batch in batches:
            for key, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if turns and (key != current or size >= characters_at_once):
                    yield current, number, turns
                    number = number + 1 if key == current else 0
                    turns, size = [], 0
                current = key
                turns.append((role or "", text or ""))
                size += len(turns[-1][1])
        if turns:
            yield current, number, turns

    def run(batches):
        encoder = tokenizer(vocabulary.value)
        rows, size = [], 0
        for key, number, turns in parts(batches):
            formatted, spans = render(turns)
            ids, places, runs = encode(encoder, formatted, spans)
            learned_places = np.stack([places[runs[:, 0], 0], places[runs[:, 1] - 1, 1]], axis=1)
            rows.append((key, number, formatted, ids, runs.tolist(), learned_places.tolist()))
            size += len(formatted)
            if len(rows) >= ROWS_AT_ONCE or size >= characters_at_once:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, part int, formatted string, ids array<int>, learned array<array<long>>, "
             "learned_places array<array<long>>")


@dataclass
class Summary:
    """Running figures of one conversation."""

    conv_id: int | None
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0
    turns: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    loss: "hashlib._Hash" = field(default_factory=hashlib.sha256)

    def add(self, formatted: str, places: list[list[int]]) -> None:
        self.formatted_chars += len(formatted)
        for role, text in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        for start, end in places:
            text = unescape(formatted[start:end])
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: their turns and the text under the loss mask, as counts and hashes.

    ``formatted`` comes from :func:`format_conversations`; the parts of a conversation must still follow one another.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches):
        open_one = None
        for batch in batches:
            done = []
            columns = (batch[name].to_pylist() for name in ("conv_id", "part", "formatted", "learned_places"))
            for key, part, text, places in zip(*columns):
                if part == 0:
                    if open_one:
                        done.append(open_one.row())
                    open_one = Summary(key)
                open_one.add(text, places)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if open_one:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(open_one.row(), schema)], schema=schema)

    return formatted.select("conv_id", "part", "formatted", "learned_places").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
