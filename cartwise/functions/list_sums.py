"""Scores summed over lists that many customers share.

A neighbour's purchases or the products nearest to one that was bought are lists that count for many
customers.  Customers are dealt into blocks, and a list is sent once to every block that
needs it, not once for every customer; no row is made per customer, list and product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.blocks import TIE_DIGITS

# Customers per block: more of them share a list when only their best products are returned.
CUT_BLOCK, WHOLE_BLOCK = 32768, 8192
# So many entries of lists are added up at a time.
ENTRIES_AT_ONCE = 1 << 20


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def _added(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, amounts, len(distinct))


def summed_lists(customers: DataFrame, lists: DataFrame, top: int | None = None, first: int | None = None,
                 tie_digits: int = TIE_DIGITS) -> DataFrame:
    """Per customer and product, the sum of ``weight * amount`` over the customer's lists: (customer_id, product_id, score, partial).

    ``customers``, a stored table, as it is read three times, has customer_id, part, parts, sources, weights and own: the lists
    that count, how much, and the ascending products that are no candidates.  ``lists`` has source, items, amounts and whole.  With
    ``first``, only so many candidates of each list count, and a list that holds fewer without being ``whole`` gives a row
    with its source as the product and no score.  An item without an amount takes its place and adds nothing.
    With ``top``, only a customer's best products are returned.  Customers given in several ``parts`` get all
    products of each, marked ``partial``, to be added up.
    """
    size = WHOLE_BLOCK if top is None else CUT_BLOCK
    blocks = max(math.ceil(customers.count() / size), customers.sparkSession.sparkContext.defaultParallelism)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, parts = left["customer_id"].to_numpy(), left["parts"].to_numpy()
        found: list[tuple] = []
        if len(left) and len(right):
            found = list(scores(left, right, parts))
        columns = [np.concatenate(column) if found else np.zeros(0, kind)
                   for column, kind in zip(zip(*found) if found else ((),) * 3, (np.int64, np.int64, np.float64))]
        return pa.table({"customer_id": pa.array(ids[columns[0]], pa.int64()), "product_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64(), from_pandas=True),
                         "partial": pa.array(parts[columns[0]] > 1, pa.bool_())})

    def scores(left: pa.Table, right: pa.Table, parts: np.ndarray):
        names, order = np.unique(right["source"].to_numpy(), return_index=True)
        whole = right["whole"].to_numpy()
        items, lengths = _flat(right["items"])
        amounts = _flat(right["amounts"])[0]
        starts = np.cumsum(lengths) - lengths
        products, items = np.unique(items, return_inverse=True)
        many = max(1, len(products))

        own, count = _flat(left["own"])
        place = np.minimum(np.searchsorted(products, own), many - 1)
        listed = products[place] == own if len(products) else np.zeros(len(own), bool)
        taken = (np.repeat(np.arange(len(left)), count) * many + place)[listed]

        sources, count = _flat(left["sources"])
        weights, who = _flat(left["weights"])[0], np.repeat(np.arange(len(left)), count)
        place = np.minimum(np.searchsorted(names, sources), len(names) - 1)
        known = names[place] == sources
        sources, weights, who, lists_of = sources[known], weights[known], who[known], order[place[known]]
        ends = np.cumsum(lengths[lists_of])

        def best(keys: np.ndarray, sums: np.ndarray):
            row, product = np.divmod(keys, many)
            if top is not None:
                ranked = np.lexsort((product, -np.round(sums, tie_digits), row))
                row, product, sums = row[ranked], product[ranked], sums[ranked]
                begin = np.flatnonzero(np.r_[True, np.diff(row) != 0])[:len(row)]
                keep = (np.arange(len(row)) - np.repeat(begin, np.diff(np.r_[begin, len(row)])) < top) | (parts[row] > 1)
                row, product, sums = row[keep], product[keep], sums[keep]
            return row, products[product], sums

        at, keys, sums = 0, np.zeros(0, np.int64), np.zeros(0)
        while at < len(who):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + ENTRIES_AT_ONCE, "right")))
            of = lists_of[at:end]
            size = lengths[of]
            begin = np.cumsum(size) - size
            entry = np.repeat(starts[of] - begin, size) + np.arange(size.sum())
            key = np.repeat(who[at:end] * many, size) + items[entry]
            mine = taken[np.searchsorted(taken, who[at] * many):np.searchsorted(taken, (who[end - 1] + 1) * many)]
            free = np.ones(len(key), bool)
            if len(mine):
                free = mine[np.minimum(np.searchsorted(mine, key), len(mine) - 1)] != key
            if first is not None:
                so_far = np.r_[0, np.cumsum(free)]
                short = np.flatnonzero((so_far[begin + size] - so_far[begin] < first) & ~whole[of])
                yield who[at:end][short], sources[at:end][short], np.full(len(short), np.nan)
                free &= so_far[1:] - np.repeat(so_far[begin], size) <= first
            amount = amounts[entry] * np.repeat(weights[at:end], size)
            free &= ~np.isnan(amount)
            keys, sums = _added(np.r_[keys, key[free]], np.r_[sums, amount[free]])
            # The last customer may have more lists to come.
            done = len(keys) if end == len(who) else int(np.searchsorted(keys, who[end] * many))
            yield best(keys[:done], sums[:done])
            at, keys, sums = end, keys[done:], sums[done:]

    left = customers.withColumn("block", F.pmod(F.xxhash64("customer_id", "part"), F.lit(blocks)).cast("int"))
    wanted = left.select(F.col("block").alias("for_block"), F.explode("sources").alias("source")).repartition("source").distinct()
    # Spread by hand: few bytes make much work, and merged partitions would leave it to few tasks.
    left, right = left.repartition(3 * blocks, "block"), wanted.join(lists, "source").repartition(3 * blocks, "for_block")
    return left.groupBy("block").cogroup(right.groupBy("for_block")).applyInArrow(
        run, "customer_id bigint, product_id bigint, score double, partial boolean")
