"""Vector expressions and the blocked nearest-neighbour kernel.

Vectors are ``array<float>`` as stored and ``array<double>`` when computed.
Exact k-nearest search is quadratic, so it never becomes a row per pair:
:func:`nearest` compares packed blocks of both sides (:mod:`cartwise.functions.blocks`),
and :func:`block_search` compares the two sides of each group.  Tasks emit only each query's best
``k``, and a per-query window merges them.  Pairs to skip (bought products, the query itself) are
removed inside the task before the limit, so exclusion always comes before the cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.blocks import TIE_DIGITS, meet_all, pack, single_precision
from cartwise.functions.ranking import top_k

# Rows per corpus block and per query block; a block pair's distance matrix is
# at most QUERY_BLOCK_ROWS x BLOCK_ROWS doubles (32 MiB), whatever the table
# sizes.  Smaller query blocks spread a small corpus over more tasks.
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024


def similarity_from_distance(distance: Column) -> Column:
    """Display score of a Euclidean distance: ``max(0, 1 - d / 2)``."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - distance / 2.0)


def _blocks(n_rows: int, block_rows: int) -> int:
    return max(1, math.ceil(n_rows / block_rows))


def _topk_kernel(query_cols: list[str], item_col: str, k: int, self_col: str | None,
                 has_skip: bool, with_rank: bool):
    """Per block pair: exact top-k of each query among the block's items."""

    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out_cols = query_cols + [item_col, "distance"] + (["rank"] if with_rank else [])
        if left.empty or right.empty:
            return pd.DataFrame({c: [] for c in out_cols})
        q = np.stack(left["_vec"].to_numpy()).astype(np.float64)
        c = np.stack(right["_vec"].to_numpy()).astype(np.float64)
        items = right[item_col].to_numpy()
        m, n = q.shape[0], c.shape[0]
        d2 = (q * q).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2.0 * (q @ c.T)
        np.maximum(d2, 0.0, out=d2)
        if self_col is not None:
            d2[left[self_col].to_numpy()[:, None] == items[None, :]] = np.inf
        if has_skip:
            index = {v: i for i, v in enumerate(items)}
            for row, skip in enumerate(left["_skip"].to_numpy()):
                if skip is not None and len(skip):
                    cols = [index[s] for s in skip if s in index]
                    if cols:
                        d2[row, cols] = np.inf
        approx = np.sqrt(d2)
        # Shortlist by the fast expansion, widened by 1e-6 so near-ties survive,
        # then rank on distances recomputed from differences.
        kk = min(k, n)
        kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
        bound = np.where(np.isfinite(kth), kth + 1e-6, np.inf)
        r, cc = np.nonzero((approx <= bound[:, None]) & np.isfinite(approx))
        exact = np.empty(len(r))
        for lo in range(0, len(r), 65536):
            hi = lo + 65536
            exact[lo:hi] = np.sqrt(((q[r[lo:hi]] - c[cc[lo:hi]]) ** 2).sum(1))
        order = np.lexsort((items[cc], np.round(exact, TIE_DIGITS), r))
        r, cc, exact = r[order], cc[order], exact[order]
        starts = np.r_[0, np.nonzero(np.diff(r))[0] + 1] if len(r) else np.zeros(0, dtype=int)
        pos = np.arange(len(r)) - np.repeat(starts, np.diff(np.r_[starts, len(r)]))
        keep = pos < k
        r, cc, exact, pos = r[keep], cc[keep], exact[keep], pos[keep]
        out = {col: left[col].to_numpy()[r] for col in query_cols}
        out[item_col] = items[cc]
        out["distance"] = exact
        if with_rank:
            out["rank"] = (pos + 1).astype(np.int32)
        return pd.DataFrame(out)

    return kernel


def spread(left: DataFrame, right: DataFrame, keys: Sequence[str], n_groups: int) -> tuple[DataFrame, DataFrame]:
    """Hash both sides of a cogroup into ``n_groups`` partitions.

    The kernels are heavy in computation but light in bytes, so adaptive
    execution would merge their input into a few tasks; an explicit partition
    count keeps about one full block pair per task.
    """
    n = max(1, int(n_groups))
    return left.repartition(n, *keys), right.repartition(n, *keys)


def block_search(left: DataFrame, right: DataFrame, keys: Sequence[str], k: int, query_cols: Sequence[str],
                 item_col: str, item_type: T.DataType, self_col: str | None = None, has_skip: bool = False,
                 merge: bool = True, n_groups: int = 1) -> DataFrame:
    """Top-``k`` nearest items per query within each group of ``keys``, merged per query.

    ``left`` has ``keys``, ``query_cols``, ``_vec`` (and ``_skip`` when
    ``has_skip``); ``right`` has ``keys``, ``item_col`` and ``_vec``.  A query
    that meets several groups gets its groups' lists merged by a per-query
    window unless ``merge`` is off (one group per query): then the kernel's own
    ranks are final.
    """
    query_cols = list(query_cols)
    fields = [left.schema[col] for col in query_cols] + [
        T.StructField(item_col, item_type), T.StructField("distance", T.DoubleType())]
    if not merge:
        fields.append(T.StructField("rank", T.IntegerType()))
    kernel = _topk_kernel(query_cols, item_col, int(k), self_col, has_skip, not merge)
    if not has_skip:
        left = left.withColumn("_skip", F.lit(None).cast(T.ArrayType(item_type)))
    left, right = spread(left, right, keys, n_groups)
    result = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
              .applyInPandas(kernel, T.StructType(fields)))
    if not merge:
        return result
    return top_k(result, query_cols, [F.round("distance", TIE_DIGITS), F.col(item_col)], int(k))


def nearest(queries: DataFrame, corpus: DataFrame, k: int, query_cols: Sequence[str], item_col: str,
            skip: DataFrame | None = None, skip_cols: Sequence[str] = (), self_col: str | None = None,
            block_rows: int = BLOCK_ROWS, query_block_rows: int | None = None) -> DataFrame:
    """Exact ``k`` nearest corpus items of every query by Euclidean distance.

    ``queries`` has ``query_cols`` and ``vec``; ``corpus`` has ``item_col`` and
    ``vec``.  Only vectors of equal length meet.  ``skip`` lists pairs
    (``skip_cols`` + ``item_col``) that are not candidates, and ``self_col``
    names a query column whose value is never its own neighbour.  Ties within
    1e-9 go to the smaller item id.  Returns ``query_cols``, ``item_col``,
    ``distance`` (double, from differences) and ``rank`` 1..k.
    """
    query_cols, skip_cols = list(query_cols), list(skip_cols)
    q, c = queries.select(*query_cols, "vec"), corpus.select(item_col, "vec")
    sizes = dict(q.select(F.lit("q").alias("side")).unionByName(c.select(F.lit("c").alias("side")))
                 .groupBy("side").count().collect())
    query_rows = query_block_rows or min(block_rows, QUERY_BLOCK_ROWS)
    n_qb, n_cb = _blocks(sizes.get("q", 0), query_rows), _blocks(sizes.get("c", 0), block_rows)
    if skip is not None:
        skips = skip.groupBy(*skip_cols).agg(F.collect_set(item_col).alias("_skip"))
        q = q.join(skips, skip_cols, "left")
    # The rows are dealt evenly, so few partitions hold more than a block, and none holds two.
    found = meet_all(
        pack(q.repartition(n_qb), [name for name in q.columns if name != "vec"], 2 * query_rows),
        pack(c.repartition(n_cb), [item_col], 2 * block_rows), n_qb, n_cb, query_cols=query_cols, item_col=item_col, k=int(k),
        single=(single_precision(q), single_precision(c)), self_col=self_col, skip_col=None if skip is None else "_skip")
    return top_k(found, query_cols, [F.round("distance", TIE_DIGITS), F.col(item_col)], int(k))
