"""Exact nearest-neighbour search between packed blocks of vectors.

Every vector is packed once into a row that holds a block of them.  Each block of queries meets
each block of items in a cross join that reads both sides where they lie, so neither disk nor
shuffle ever holds a copy of a vector per block it is compared with.  A float32 matrix product
screens a pair of blocks; what may be near enough is measured again in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distances equal after rounding to this many decimals tie and go to the smaller id.
TIE_DIGITS = 9
# Added to limits of distance, so that ties and rounding lose nothing.
MARGIN = 1e-6
# A task holds so many blocks of items, and compares so many blocks of queries with them.
ITEM_BLOCKS_PER_TASK = 64
QUERY_BLOCKS_PER_TASK = 32
# Squares up to this size can be added in float32.
FLOAT32_SQUARES = 1e30
MEASURED_AT_ONCE = 16384


def single_precision(rows: DataFrame) -> bool:
    """Whether the column ``vec`` is stored in float32."""
    return rows.schema["vec"].dataType.elementType == T.FloatType()


def pack(rows: DataFrame, columns: Sequence[str], rows_per_block: int, list_col: str | None = None) -> DataFrame:
    """The vectors of each partition in blocks of one length: a row per block, its ``columns`` as arrays.

    Vectors with components that are null or not finite have no distance to others and are left
    out.  With ``list_col``, rows of a partition are sorted by it, and the block keeps the center and radius
    of each list in it; otherwise the whole block counts as one list.
    """
    kinds = {name: rows.schema[name].dataType for name in columns}
    single = single_precision(rows)

    def block(part: pa.Table, vectors: np.ndarray, squares: np.ndarray) -> dict:
        exact = vectors.astype(np.float64)
        lists = part[list_col].to_numpy() if list_col else np.zeros(len(part))
        starts = np.r_[0, np.flatnonzero(np.diff(lists)) + 1]
        centers = np.add.reduceat(exact, starts, axis=0) / np.diff(np.r_[starts, len(part)])[:, None]
        away = np.sqrt(((exact - np.repeat(centers, np.diff(np.r_[starts, len(part)]), axis=0)) ** 2).sum(1))
        return {"length": pa.array([vectors.shape[1]], pa.int32()),
                "vectors": pa.array([vectors.tobytes()], pa.binary()), "squares": pa.array([squares.tobytes()], pa.binary()),
                "starts": pa.array([starts.astype(np.int64).tobytes()], pa.binary()),
                "centers": pa.array([centers.tobytes()], pa.binary()),
                "radii": pa.array([np.maximum.reduceat(away, starts).tobytes()], pa.binary()),
                **{name: pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part[name].combine_chunks())
                   for name in columns}}

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        lengths = pc.list_value_length(table["vec"]).to_numpy()
        for length in np.unique(lengths):
            of_length = table.take(pa.array(np.flatnonzero(lengths == length)))
            values = pc.list_flatten(of_length["vec"]).to_numpy().astype(np.float32 if single else np.float64)
            vectors = values.reshape(len(of_length), int(length))
            squares = (vectors.astype(np.float64) ** 2).sum(1)
            finite = np.flatnonzero(np.isfinite(squares))
            for own in np.array_split(finite, math.ceil(len(finite) / rows_per_block) or 1):
                if not len(own):
                    continue
                yield pa.RecordBatch.from_pydict(block(of_length.take(pa.array(own)), vectors[own], squares[own]))

    fields = ("length int, vectors binary, squares binary, starts binary, centers binary, radii binary, "
              + ", ".join(f"`{name}` array<{kind.simpleString()}>" for name, kind in kinds.items()))
    return (rows.where("vec is not null").mapInArrow(run, fields)
            .withColumn("number", F.monotonically_increasing_id()))


def dealt(blocks: DataFrame, parts: int) -> DataFrame:
    """``blocks`` over ``parts`` partitions; neighbours in number go to different ones."""
    # The number holds the partition in its upper bits and the place there in the lower 33.
    place = F.shiftright("number", 33) + F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    return blocks.repartitionById(parts, F.pmod(place, F.lit(parts)).cast("int"))


class BestLists:
    """The nearest items so far of each query of one block."""

    def __init__(self, vectors: np.ndarray, squares: np.ndarray, k: int, skip_rows: np.ndarray, skip_items: np.ndarray):
        self.vectors, self.squares, self.k = vectors, squares, k
        order = np.argsort(skip_items, kind="stable")
        self.skip_rows, self.skip_items = skip_rows[order], skip_items[order]
        self.limits = np.full(len(vectors), np.inf)
        self.rows, self.items, self.distances = np.zeros(0, np.int64), None, np.zeros(0)

    def skipped(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of the pairs that are not candidates."""
        first = np.searchsorted(self.skip_items, items, "left")
        count = np.searchsorted(self.skip_items, items, "right") - first
        columns = np.repeat(np.arange(len(items)), count)
        return self.skip_rows[np.arange(len(columns)) + np.repeat(first - np.cumsum(count) + count, count)], columns

    def near(self, rows: np.ndarray, vectors: np.ndarray, squares: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries (out of ``rows``) and items that may be within the limits, or among the ``k`` nearest where there is no limit yet."""
        own = self.squares[rows]
        largest = own + squares.max()
        kind = np.float32 if largest.max() < FLOAT32_SQUARES else np.float64
        # Half of (|q|^2 - distance^2), and how far rounding can move it.
        score = self.vectors[rows].astype(kind, copy=False) @ vectors.astype(kind, copy=False).T
        score -= (squares / 2).astype(kind)
        error = (vectors.shape[1] + 8) * 1.2e-7 * largest + 1e-8 * np.sqrt(largest) + 1e-16
        if len(self.skip_rows):
            place = np.full(len(self.vectors), -1)
            place[rows] = np.arange(len(rows))
            skip, columns = self.skipped(items)
            here = place[skip] >= 0
            score[place[skip[here]], columns[here]] = -np.inf
        least = (own - (self.limits[rows] + MARGIN) ** 2) / 2 - error
        fresh = np.flatnonzero(np.isinf(self.limits[rows]))
        if len(fresh) and len(items) > self.k:
            kth = np.partition(score[fresh], len(items) - self.k, axis=1)[:, len(items) - self.k]
            least[fresh] = kth - 2 * error[fresh]
        found, columns = np.nonzero(score >= np.maximum(least, np.finfo(kind).min).astype(kind)[:, None])
        return rows[found], columns

    def meet(self, vectors: np.ndarray, squares: np.ndarray, items: np.ndarray, starts: np.ndarray, centers: np.ndarray,
             radii: np.ndarray) -> None:
        """Take in the items of a block, leaving out queries too far from a list to have a neighbour in it."""
        every = np.arange(len(self.vectors))
        if np.isinf(self.limits).all():
            return self.take(*self.near(every, vectors, squares, items), vectors, items)
        away = np.stack([np.sqrt(((self.vectors - center) ** 2).sum(1)) for center in centers], axis=1)
        wanted = away - radii <= self.limits[:, None] + MARGIN
        ends = np.r_[starts[1:], len(items)]
        if 2 * (wanted.sum(0) * (ends - starts)).sum() > len(self.vectors) * len(items):
            return self.take(*self.near(every, vectors, squares, items), vectors, items)
        for number in np.flatnonzero(wanted.any(0)):
            part = slice(starts[number], ends[number])
            rows, columns = self.near(np.flatnonzero(wanted[:, number]), vectors[part], squares[part], items[part])
            self.take(rows, columns, vectors[part], items[part])

    def take(self, rows: np.ndarray, columns: np.ndarray, vectors: np.ndarray, items: np.ndarray) -> None:
        """Measure pairs by differences in double precision and keep the ``k`` nearest of each query."""
        if not len(rows):
            return
        distances = np.empty(len(rows))
        for at in range(0, len(rows), MEASURED_AT_ONCE):
            part = slice(at, at + MEASURED_AT_ONCE)
            apart = self.vectors[rows[part]].astype(np.float64) - vectors[columns[part]]
            distances[part] = np.sqrt((apart * apart).sum(1))
        rows, distances = np.concatenate([self.rows, rows]), np.concatenate([self.distances, distances])
        found = items[columns] if self.items is None else np.concatenate([self.items, items[columns]])
        order = np.lexsort((found, np.round(distances, TIE_DIGITS), rows))
        starts = np.flatnonzero(np.r_[True, np.diff(rows[order]) != 0])
        place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
        order, place = order[place < self.k], place[place < self.k]
        self.rows, self.items, self.distances = rows[order], found[order], distances[order]
        last = place == self.k - 1
        self.limits[self.rows[last]] = np.minimum(self.limits[self.rows[last]], self.distances[last])

    def only_limits(self) -> None:
        """Forget the items found so far, but not how near they are."""
        self.rows, self.items, self.distances = np.zeros(0, np.int64), None, np.zeros(0)


def search(queries: DataFrame, items: DataFrame, query_cols: Sequence[str], item_col: str, k: int, single: tuple[bool, bool],
           self_col: str | None = None, skip_col: str | None = None, same_table: bool = False) -> DataFrame:
    """The ``k`` nearest items of every query among the items of each task: (``query_cols``, ``item_col``, distance).

    Both sides are :func:`dealt` blocks; ``single`` tells which of them hold float32 vectors.  ``skip_col``
    holds each query's items that are not candidates.  Where the queries are themselves items
    (``same_table``), the other queries of a block give the first limits.
    """
    def vectors_of(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
        squares = np.frombuffer(row[f"{prefix}squares"].as_buffer(), np.float64)
        kind = np.float32 if single[prefix == "i_"] else np.float64
        return np.ndarray((len(squares), row[f"{prefix}length"].as_py()), kind, row[f"{prefix}vectors"].as_buffer()), squares

    def begin(row: dict) -> BestLists:
        vectors, squares = vectors_of(row, "q_")
        kind = row[f"i_{item_col}"].values.to_numpy().dtype
        rows, skipped = [np.zeros(0, np.int64)], [np.zeros(0, kind)]
        if self_col is not None:
            rows.append(np.arange(len(vectors)))
            skipped.append(row[f"q_{self_col}"].values.to_numpy())
        if skip_col is not None:
            lists = row[f"q_{skip_col}"].values
            rows.append(np.repeat(np.arange(len(vectors)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
            skipped.append(pc.list_flatten(lists).to_numpy())
        best = BestLists(vectors.copy(), squares.copy(), k, np.concatenate(rows), np.concatenate(skipped))
        if same_table:
            own = row[f"q_{self_col}"].values.to_numpy()
            best.take(*best.near(np.arange(len(own)), vectors, squares, own), vectors, own)
            best.only_limits()
        return best

    def listed(best: BestLists, names: dict[str, pa.Array]):
        if best.items is not None:
            yield pa.RecordBatch.from_pydict({
                **{name: values.take(pa.array(best.rows)) for name, values in names.items()},
                item_col: pa.array(best.items), "distance": pa.array(best.distances)})

    def run(batches):
        number, best, names = None, None, {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                if row["q_number"].as_py() != number:
                    if best is not None:
                        yield from listed(best, names)
                    number, best = row["q_number"].as_py(), begin(row)
                    names = {name: pa.concat_arrays([row[f"q_{name}"].values]) for name in query_cols}
                if row["q_length"] == row["i_length"]:
                    vectors, squares = vectors_of(row, "i_")
                    starts = np.frombuffer(row["i_starts"].as_buffer(), np.int64)
                    centers = np.ndarray((len(starts), vectors.shape[1]), np.float64, row["i_centers"].as_buffer())
                    best.meet(vectors, squares, row[f"i_{item_col}"].values.to_numpy(), starts, centers,
                              np.frombuffer(row["i_radii"].as_buffer(), np.float64))
        if best is not None:
            yield from listed(best, names)

    left = queries.select(*[F.col(name).alias(f"q_{name}") for name in queries.columns if name not in ("starts", "centers", "radii")])
    right = items.select(*[F.col(name).alias(f"i_{name}") for name in items.columns if name != "number"])
    fields = [T.StructField(name, queries.schema[name].dataType.elementType) for name in query_cols]
    fields += [T.StructField(item_col, items.schema[item_col].dataType.elementType), T.StructField("distance", T.DoubleType())]
    return left.hint("shuffle_replicate_nl").crossJoin(right).mapInArrow(run, T.StructType(fields))


def meet_all(queries: DataFrame, items: DataFrame, query_blocks: int, item_blocks: int, **how) -> DataFrame:
    """:func:`search` with all blocks of both sides, dealt so that a task holds a bounded number of them."""
    item_parts = math.ceil(item_blocks / ITEM_BLOCKS_PER_TASK)
    enough = math.ceil(2 * queries.sparkSession.sparkContext.defaultParallelism / item_parts)
    query_parts = max(math.ceil(query_blocks / QUERY_BLOCKS_PER_TASK), min(query_blocks, enough))
    return search(dealt(queries, query_parts), dealt(items, item_parts), **how)
