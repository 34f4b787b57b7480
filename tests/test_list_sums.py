"""Scores summed over shared lists, against plain sums."""

import numpy as np
import pytest

from cartwise.functions import list_sums
from cartwise.functions.list_sums import summed_lists
from cartwise.operators.purchases import purchase_lists
from cartwise.operators.recommend import ScoreTables

CUSTOMERS = "customer_id bigint, part int, parts int, sources array<bigint>, weights array<double>, own array<bigint>"


@pytest.mark.parametrize("top,first,at_once", [(None, None, 7), (3, None, 1 << 20), (None, 2, 7), (2, 3, 1)])
def test_sums_equal_plain_sums(spark, monkeypatch, top, first, at_once):
    monkeypatch.setattr(list_sums, "ENTRIES_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    lists = {s: [(int(p), float(rng.integers(1, 9))) for p in rng.permutation(12)[:6]] for s in range(8)}
    customers = [(c, 0, 1, rng.permutation(10)[:c % 5].tolist(), rng.integers(1, 4, c % 5).astype(float).tolist(),
                  sorted(rng.permutation(12)[:c % 4].tolist())) for c in range(30)]
    expected, short = {}, set()
    for customer, _, _, sources, weights, own in customers:
        sums = {}
        for source, weight in zip(sources, weights):
            free = [(p, amount) for p, amount in lists.get(source, []) if p not in own]
            if first is not None and source in lists and source % 2 and len(free) < first:
                short.add((customer, source))
            for p, amount in free[:first]:
                sums[p] = sums.get(p, 0) + weight * amount
        expected |= {(customer, p): x for p, x in sorted(sums.items(), key=lambda item: (-item[1], item[0]))[:top]}
    given = spark.createDataFrame([(s, [p for p, _ in row], [x for _, x in row], s % 2 == 0) for s, row in lists.items()],
                                  "source bigint, items array<bigint>, amounts array<double>, whole boolean")
    rows = summed_lists(spark.createDataFrame(customers, CUSTOMERS), given, top, first).collect()
    assert {(r.customer_id, r.product_id): r.score for r in rows if r.score is not None} == expected
    assert {(r.customer_id, r.product_id) for r in rows if r.score is None} == short


def test_purchase_lists_count_copies_once(spark):
    rows = [(1, 5, 9, 2), (1, 5, 9, 2), (2, 5, 9, 1), (3, 5, 4, 1), (4, 6, 9, 3)]
    lists = purchase_lists(spark.createDataFrame(rows, "purchase_id bigint, customer_id bigint, product_id bigint, quantity int"))
    assert {r.customer_id: (r["items"], r.amounts) for r in lists.collect()} == {5: ([4, 9], [1.0, 3.0]), 6: ([9], [3.0])}


def test_score_tables_store_no_more_than_the_longest_list(spark, sf_dir):
    from cartwise.sources.tables import Shop
    shop = Shop(spark, sf_dir)
    tables = ScoreTables(shop.customers, shop.customer_embeddings, shop.purchases, shop.product_embeddings, shop.products, longest=4)
    for scores in (tables.cf, tables.content):
        assert scores.groupBy("customer_id").count().agg({"count": "max"}).first()[0] == 4
    with pytest.raises(ValueError):
        tables.lists("cf", 5)
