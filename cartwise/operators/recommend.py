"""Recommenders for every customer at once: collaborative, content, hybrid and popular.

Each strategy first builds a table of candidate scores per (customer,
product), independent of the list length, and then cuts per-customer lists
from it with a window limit.  Popularity lists are at most ``top_n`` rows and
are the only tables broadcast.

Lists carry an explicit ``rank``: the position the customer sees, which for
topped-up lists need not follow the score order.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.list_sums import summed_lists
from cartwise.functions.ranking import top_k
from cartwise.session import checkpointed
from cartwise.functions.vectors import TIE_DIGITS, nearest, similarity_from_distance
from cartwise.operators.analytics import popular_products
from cartwise.operators.neighbors import customer_knn, product_neighbors
from cartwise.operators.purchases import distinct_purchases, purchase_lists, purchased_product_ids

STRATEGIES = ("cf", "content", "hybrid", "popular")
REC_COLUMNS = ("customer_id", "rank", "product_id", "score", "reason")

# Distance offset that keeps an identical neighbour's weight finite (1000 per unit).
DISTANCE_OFFSET = 0.001

# How many times longer the neighbour lists get of products whose list a customer has used up.
DEEPER = 4

# The lists of so many bought products are added up in one task; larger accounts are spread over several.
OWN_PRODUCTS = 5000

# The longest list that hybrid recommendations of up to 20 products are blended from.
LONGEST_LIST = 40


def _score_order(tie_digits: int):
    return [F.round("score", tie_digits).desc(), F.col("product_id")]


def popular_list(purchases: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` best sellers: (rank, product_id, purchase_count), at most ``top_n`` rows."""
    return popular_products(purchases, top_n)


def for_each_customer(customers: DataFrame, pop: DataFrame, top_n: int, score) -> DataFrame:
    """Give every customer the same popularity list.

    Customers are multiplied by ranks 1..top_n and equi-joined to the list,
    which is broadcast: it never has more than ``top_n`` rows.
    """
    ranks = customers.select("customer_id").withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(int(top_n)))))
    return ranks.join(F.broadcast(pop), "rank").select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "product_id", score.alias("score"),
        F.lit("popular").alias("reason"))


# ------------------------------------------------------------ collaborative

def cf_scores(customer_embeddings: DataFrame, purchases: DataFrame, k_similar_customers: int = 20,
              neighbor_search: str = "exact", probes: int = 10, lists: int = 100,
              customers: DataFrame | None = None, top: int | None = None, tie_digits: int = TIE_DIGITS) -> DataFrame:
    """Products bought by a customer's nearest neighbours and never by the customer.

    ``score = sum over neighbours v of quantity(v, p) / (d(u, v) + 0.001)``.
    With ``top``, only each customer's best products are returned.  With
    ``neighbor_search="ivf"`` the neighbours come from the IVF index (``probes``
    of ``lists`` lists searched, exact distances), which bounds the work per
    customer when the customer table is too large for exact search.  With
    ``customers``, only their neighbours are searched, exactly.
    """
    if customers is not None:
        vectors = customer_embeddings.select("customer_id", F.col("embedding").alias("vec"))
        queries = vectors.join(customers, "customer_id", "left_semi").withColumnRenamed("customer_id", "query_id")
        knn = nearest(queries, vectors, k_similar_customers, ["query_id"], "customer_id", self_col="query_id")
    elif neighbor_search == "exact":
        knn = customer_knn(customer_embeddings, k_similar_customers)
    elif neighbor_search == "ivf":
        from cartwise.operators.ivf import ivf_customer_knn
        knn = ivf_customer_knn(customer_embeddings, probes=probes, k=k_similar_customers, lists=lists)
    else:
        raise ValueError(f"neighbor_search must be 'exact' or 'ivf', got {neighbor_search!r}")
    edges = knn.select(
        F.col("query_id").alias("customer_id"), F.col("customer_id").alias("neighbor_id"), "distance")
    lists = checkpointed(purchase_lists(purchases))
    near = knn.groupBy(F.col("query_id").alias("customer_id")).agg(F.collect_list(F.struct(
        "customer_id", (F.lit(1.0) / (F.col("distance") + F.lit(DISTANCE_OFFSET))).alias("weight"))).alias("near"))
    own = lists.select("customer_id", F.col("items").alias("own"))
    queries = checkpointed(near.join(own, "customer_id", "left").select(
        "customer_id", F.lit(0).alias("part"), F.lit(1).alias("parts"), F.col("near.customer_id").alias("sources"),
        F.col("near.weight").alias("weights"), F.coalesce("own", F.array().cast("array<bigint>")).alias("own")))
    return summed_lists(queries, lists.withColumnRenamed("customer_id", "source").withColumn("whole", F.lit(True)),
                        top, tie_digits=tie_digits).drop("partial")


def exclude_purchased(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Drop candidate (customer, product) pairs the customer already bought."""
    return candidates.join(purchased_product_ids(purchases), ["customer_id", "product_id"], "left_anti")


def popular_backfill(scores: DataFrame, purchases: DataFrame, top_n: int = 5, tie_digits: int = TIE_DIGITS) -> DataFrame:
    """Top ``top_n`` scored products per customer, topped up with best sellers.

    A list of ``m < top_n`` rows takes the first ``top_n - m`` best sellers,
    then drops those already listed or bought, and appends the rest: lists can
    stay short and appended scores (raw counts) can exceed those above them.
    """
    head = top_k(scores, ["customer_id"], _score_order(tie_digits), top_n).select(
        "customer_id", "rank", "product_id", "score", F.lit("customers_like_you").alias("reason"))
    sizes = head.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("m"))
    pop = popular_list(purchases, top_n).select(F.col("rank").alias("pop_rank"), "product_id",
                                                F.col("purchase_count").cast("double").alias("score"))
    wanted = (sizes.where(F.col("m") < F.lit(int(top_n)))
              .withColumn("pop_rank", F.explode(F.sequence(F.lit(1), F.lit(int(top_n)) - F.col("m")))))
    extra = (wanted.join(F.broadcast(pop), "pop_rank")
             .join(head.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
             .join(purchased_product_ids(purchases), ["customer_id", "product_id"], "left_anti"))
    extra = top_k(extra, ["customer_id"], [F.col("pop_rank")], None, "_pos").select(
        "customer_id", (F.col("m") + F.col("_pos")).cast("int").alias("rank"), "product_id", "score",
        F.lit("popular").alias("reason"))
    return head.unionByName(extra)


def popular_fallback(customers: DataFrame, scores: DataFrame, purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Best-seller lists (score = raw count) for customers without any collaborative score."""
    served = customers.select("customer_id").join(scores.select("customer_id").distinct(), "customer_id",
                                                  "left_anti")
    pop = popular_list(purchases, top_n)
    return for_each_customer(served, pop, top_n, F.col("purchase_count").cast("double"))


def recommend_popular(customers: DataFrame, purchases: DataFrame, limit: int = 5) -> DataFrame:
    """The same best sellers for every customer, scored as count / 100."""
    pop = popular_list(purchases, limit)
    return for_each_customer(customers, pop, limit, F.col("purchase_count") / F.lit(100.0))


def enrich_recommendations(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Add name, category and price (as a double); rows of missing products are kept with NULLs."""
    catalog = products.select("product_id", "name", "category", F.col("price").cast("double").alias("price"))
    return recs.join(catalog, "product_id", "left").select(*REC_COLUMNS, "name", "category", "price")


def cf_lists(customers: DataFrame, scores: DataFrame, purchases: DataFrame, top_n: int,
             tie_digits: int = TIE_DIGITS) -> DataFrame:
    """Collaborative lists for every customer from a table of cf scores."""
    known = scores.join(customers.select("customer_id"), "customer_id", "left_semi")
    return popular_backfill(known, purchases, top_n, tie_digits).unionByName(
        popular_fallback(customers, scores, purchases, top_n))


def recommend_cf(customers: DataFrame, customer_embeddings: DataFrame, purchases: DataFrame,
                 products: DataFrame, top_n: int = 5, similarity_threshold: float = 0.1,
                 k_similar_customers: int = 20, scores: DataFrame | None = None) -> DataFrame:
    """Collaborative recommendations for every customer, enriched.

    ``similarity_threshold`` is accepted for compatibility and has no effect.
    """
    del similarity_threshold
    if scores is None:
        scores = cf_scores(customer_embeddings, purchases, k_similar_customers)
    return enrich_recommendations(cf_lists(customers, scores, purchases, top_n), products)


# ------------------------------------------------------------------ content

def content_scores(purchases: DataFrame, product_embeddings: DataFrame, min_similarity: float = 0.1,
                   per_seed: int = 20, slack: int = 8, customers: DataFrame | None = None,
                   neighbors: DataFrame | None = None, top: int | None = None, tie_digits: int = TIE_DIGITS) -> DataFrame:
    """Summed similarity of unbought products to each customer's bought products.

    For each bought product with a vector (a seed), its ``per_seed`` nearest
    products the customer never bought each add ``max(0, 1 - d/2)`` when that
    reaches ``min_similarity``.

    Exclusion must come before the limit.  Each seed's neighbour list is
    computed once, ``per_seed + slack`` deep, and shared by all customers.
    Where a customer owns so many of them that fewer than ``per_seed`` are
    left, the seed gets longer and longer lists until enough are, so
    the result is exact.  With ``customers``, only their purchases and the
    neighbours of those products are searched.  ``neighbors`` gives ready
    lists of every product's ``per_seed + slack`` nearest others.  With
    ``top``, only each customer's best products are returned.
    """
    depth = per_seed + slack
    vecs = product_embeddings.select("product_id", F.col("embedding").alias("vec"))
    bought = purchased_product_ids(purchases)
    if customers is not None:
        bought = checkpointed(bought.join(customers, "customer_id", "left_semi"))
    seeds = bought.select(F.col("product_id").alias("seed"))

    def search(wanted: DataFrame, k: int) -> DataFrame:
        queries = vecs.withColumnRenamed("product_id", "query_id").join(
            wanted.select(F.col("seed").alias("query_id")), "query_id", "left_semi")
        return nearest(queries, vecs, k, ["query_id"], "product_id", self_col="query_id")

    def listed(found: DataFrame, k: int) -> DataFrame:
        near = found.groupBy(F.col("query_id").alias("source")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "product_id", "distance"))).alias("near"))
        sim = similarity_from_distance
        return near.select("source", F.col("near.product_id").alias("items"), F.transform(
            "near", lambda x: F.when(sim(x["distance"]) >= F.lit(min_similarity), sim(x["distance"]))).alias("amounts"),
            (F.size("near") < F.lit(k)).alias("whole"))

    if neighbors is None:
        neighbors = product_neighbors(product_embeddings, depth) if customers is None else search(seeds, depth)
    lists = checkpointed(listed(neighbors, depth))
    own = bought.groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("own"))
    size, most = F.size("own"), max(1, OWN_PRODUCTS)
    parts = F.ceil(size / F.lit(most)).cast("int")
    queries = checkpointed(own.select("customer_id", "own", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
                           .withColumn("sources", F.slice("own", F.col("part") * most + 1, F.lit(most)))
                           .withColumn("weights", F.transform("sources", lambda _: F.lit(1.0))))
    found = None
    while True:
        scores = checkpointed(summed_lists(queries, lists, top, per_seed, tie_digits))
        short = scores.where("score is null")
        waiting = short.select("customer_id").distinct()
        done = scores.where("score is not null").join(waiting, "customer_id", "left_anti")
        found = done if found is None else found.unionByName(done)
        if short.isEmpty():
            break
        depth *= DEEPER
        deeper = checkpointed(listed(search(short.select(F.col("product_id").alias("seed")), depth), depth))
        queries = checkpointed(queries.join(waiting, "customer_id", "left_semi"))
        lists = lists.join(deeper, "source", "left_anti").unionByName(deeper)
    added = found.where("partial").groupBy("customer_id", "product_id").agg(F.sum("score").alias("score"))
    if top is not None:
        added = top_k(added, ["customer_id"], _score_order(tie_digits), top).drop("rank")
    return found.where("not partial").drop("partial").unionByName(added)


def content_lists(customers: DataFrame, scores: DataFrame, purchases: DataFrame, products: DataFrame,
                  top_n: int, tie_digits: int = TIE_DIGITS) -> DataFrame:
    """Content lists for every customer; customers left without one get best sellers."""
    known = scores.join(customers.select("customer_id"), "customer_id", "left_semi")
    head = top_k(known, ["customer_id"], _score_order(tie_digits), top_n, "_pos")
    kept = head.join(products.select("product_id"), "product_id", "left_semi")
    kept = top_k(kept, ["customer_id"], [F.col("_pos")], None).select(
        "customer_id", "rank", "product_id", "score", F.lit("content_based").alias("reason"))
    served = customers.select("customer_id").join(kept.select("customer_id").distinct(), "customer_id",
                                                  "left_anti")
    fallback = for_each_customer(served, popular_list(purchases, top_n), top_n, F.col("purchase_count").cast("double"))
    return kept.unionByName(fallback)


def recommend_content(customers: DataFrame, purchases: DataFrame, product_embeddings: DataFrame,
                      products: DataFrame, top_n: int = 5, min_similarity: float = 0.1,
                      scores: DataFrame | None = None) -> DataFrame:
    """Content recommendations for every customer, enriched."""
    if scores is None:
        scores = content_scores(purchases, product_embeddings, min_similarity)
    return enrich_recommendations(content_lists(customers, scores, purchases, products, top_n), products)


# ------------------------------------------------------------------- hybrid

def check_weights(cf_weight: float, content_weight: float) -> None:
    """Weights must be non-negative and sum to 1 within 0.01."""
    if cf_weight < 0 or content_weight < 0:
        raise ValueError("weights must be non-negative")
    if abs(cf_weight + content_weight - 1.0) > 0.01:
        raise ValueError(f"weights must sum to 1, got {cf_weight + content_weight}")


def blend(cf: DataFrame, content: DataFrame, top_n: int, cf_weight: float, content_weight: float,
          tie_digits: int = TIE_DIGITS) -> DataFrame:
    """Weighted sum of two lists' raw scores per product (a missing side counts 0), top ``top_n``."""
    check_weights(cf_weight, content_weight)
    parts = (cf.select("customer_id", "product_id", (F.col("score") * cf_weight).alias("score"))
             .unionByName(content.select("customer_id", "product_id",
                                         (F.col("score") * content_weight).alias("score"))))
    summed = parts.groupBy("customer_id", "product_id").agg(F.sum("score").alias("score"))
    return top_k(summed, ["customer_id"], _score_order(tie_digits), top_n).select(
        "customer_id", "rank", "product_id", "score", F.lit("hybrid").alias("reason"))


class ScoreTables:
    """Candidate score tables shared by every strategy and list length.

    The collaborative and content scores do not depend on the list length, so
    they are computed once and checkpointed when several lists are cut.  They
    hold each customer's ``longest`` best products, the most a list can have.
    """

    def __init__(self, customers: DataFrame, customer_embeddings: DataFrame, purchases: DataFrame,
                 product_embeddings: DataFrame, products: DataFrame, k_similar_customers: int = 20,
                 min_similarity: float = 0.1, materialize: bool = True, neighbor_search: str = "exact",
                 product_neighbors: DataFrame | None = None, tie_digits: int = TIE_DIGITS, longest: int = LONGEST_LIST):
        self.customers = customers
        self.customer_embeddings = customer_embeddings
        # Every strategy reads the purchases several times: de-duplicate them
        # once and cut the lineage there.  The copy stays hash-partitioned by
        # purchase id, so later de-duplication needs no shuffle.
        self.purchases = checkpointed(distinct_purchases(purchases))
        self.product_embeddings = product_embeddings
        self.products = products
        self.k = k_similar_customers
        self.min_similarity = min_similarity
        self.materialize = materialize
        self.neighbor_search = neighbor_search
        self.product_neighbors = product_neighbors
        self.tie_digits = tie_digits
        self.longest = longest
        self._cf = None
        self._content = None
        self._only: DataFrame | None = None

    def for_customers(self, customers: DataFrame) -> ScoreTables:
        """The same tables with lists for the given customers alone; nobody else is scored."""
        part = copy(self)
        part.customers = part._only = customers.select("customer_id")
        part._cf = part._content = None
        return part

    def with_history(self, purchases: DataFrame, customer_embeddings: DataFrame) -> ScoreTables:
        """The same tables over other purchases (each given once) and other customer vectors."""
        part = copy(self)
        part.purchases, part.customer_embeddings = purchases, customer_embeddings
        part._cf = part._content = None
        return part

    @property
    def cf(self) -> DataFrame:
        if self._cf is None:
            self._cf = cf_scores(self.customer_embeddings, self.purchases, self.k, self.neighbor_search, customers=self._only,
                                 top=self.longest, tie_digits=self.tie_digits)
            if self.materialize:
                self._cf = checkpointed(self._cf)
        return self._cf

    @property
    def content(self) -> DataFrame:
        if self._content is None:
            self._content = content_scores(self.purchases, self.product_embeddings, self.min_similarity,
                                           customers=self._only, neighbors=self.product_neighbors,
                                           top=self.longest, tie_digits=self.tie_digits)
            if self.materialize:
                self._content = checkpointed(self._content)
        return self._content

    def check_length(self, top_n: int) -> None:
        if top_n > self.longest:
            raise ValueError(f"lists of {top_n} products need score tables with longest={top_n} or more, not {self.longest}")

    def cf_lists(self, top_n: int) -> DataFrame:
        self.check_length(top_n)
        return enrich_recommendations(cf_lists(self.customers, self.cf, self.purchases, top_n, self.tie_digits), self.products)

    def content_lists(self, top_n: int) -> DataFrame:
        self.check_length(top_n)
        return enrich_recommendations(
            content_lists(self.customers, self.content, self.purchases, self.products, top_n, self.tie_digits), self.products)

    def hybrid_lists(self, top_n: int, cf_weight: float = 0.6, content_weight: float = 0.4) -> DataFrame:
        check_weights(cf_weight, content_weight)
        return blend(self.cf_lists(2 * top_n), self.content_lists(2 * top_n), top_n, cf_weight, content_weight,
                     self.tie_digits)

    def popular_lists(self, top_n: int) -> DataFrame:
        return recommend_popular(self.customers, self.purchases, top_n)

    def lists(self, strategy: str, limit: int) -> DataFrame:
        check_request(strategy, limit)
        if strategy == "cf":
            out = self.cf_lists(limit)
        elif strategy == "content":
            out = self.content_lists(limit)
        elif strategy == "hybrid":
            out = self.hybrid_lists(limit)
        else:
            out = self.popular_lists(limit)
        return out.select(*REC_COLUMNS)


def check_request(strategy: str, limit: int) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if not isinstance(limit, int) or not 1 <= limit <= 20:
        raise ValueError(f"limit must be an integer from 1 to 20, got {limit!r}")


def recommend_hybrid(tables: ScoreTables, top_n: int = 5, cf_weight: float = 0.6,
                     content_weight: float = 0.4) -> DataFrame:
    """Blend of collaborative and content lists of length ``2 * top_n``, fallbacks included."""
    return tables.hybrid_lists(top_n, cf_weight, content_weight)


def recommend(tables: ScoreTables, strategy: str = "hybrid", limit: int = 5) -> DataFrame:
    """One strategy and list length for all customers, as (customer_id, rank, product_id, score, reason)."""
    return tables.lists(strategy, limit)


def compare_strategies(tables: ScoreTables, limit: int = 3) -> DataFrame:
    """Per customer and strategy: the listed product ids in rank order, mean score and length."""
    lists = None
    for strategy in ("cf", "content", "hybrid"):
        one = tables.lists(strategy, limit).withColumn("strategy", F.lit(strategy))
        lists = one if lists is None else lists.unionByName(one)
    summary = lists.groupBy("customer_id", "strategy").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("_items"),
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).cast("int").alias("list_length"))
    grid = tables.customers.select("customer_id").withColumn(
        "strategy", F.explode(F.array(*[F.lit(s) for s in ("cf", "content", "hybrid")])))
    return grid.join(summary, ["customer_id", "strategy"], "left").select(
        "customer_id", "strategy",
        F.coalesce(F.transform("_items", lambda x: x["product_id"]),
                   F.array().cast("array<bigint>")).alias("product_ids"),
        F.coalesce("mean_score", F.lit(0.0)).alias("mean_score"),
        F.coalesce("list_length", F.lit(0)).cast("int").alias("list_length"))


def product_page_recommendations(tables: ScoreTables, limit: int = 5) -> DataFrame:
    """Hybrid lists with every catalog column, as product pages show them."""
    recs = tables.lists("hybrid", limit)
    return recs.join(tables.products, "product_id", "left").select(
        "customer_id", "rank", "product_id", F.col("score").alias("recommendation_score"),
        F.col("reason").alias("recommendation_reason"), "name", "category", "price", "description",
        "image_url", "stock_quantity", "created_at", "updated_at")


# ------------------------------------------------- the same results as DuckDB SQL
# Brute force in DuckDB: every pair is ranked, no shortcuts.

_BOUGHT = "(SELECT DISTINCT customer_id, product_id FROM purchases)"
_INTER = ("(SELECT customer_id, product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM purchases) "
          "GROUP BY customer_id, product_id)")


def _pop_sql(n: int) -> str:
    return f"""(SELECT row_number() OVER (ORDER BY purchase_count DESC, product_id) AS pop_rank, product_id,
       purchase_count FROM (SELECT product_id, count(*) AS purchase_count FROM (SELECT DISTINCT * FROM purchases)
       GROUP BY product_id) ORDER BY purchase_count DESC, product_id LIMIT {n})"""


def cf_scores_sql(k: int = 20) -> str:
    from cartwise.operators.neighbors import knn_sql
    knn = knn_sql("customer_embeddings", "customer_id", "customer_embeddings", "customer_id", k, True)
    return f"""SELECT n.query_id AS customer_id, i.product_id, sum(i.q / (n.distance + 0.001)) AS score
FROM ({knn}) n JOIN {_INTER} i ON i.customer_id = n.customer_id
WHERE NOT EXISTS (SELECT 1 FROM {_BOUGHT} b WHERE b.customer_id = n.query_id AND b.product_id = i.product_id)
GROUP BY n.query_id, i.product_id"""


def backfill_sql(scores: str, n: int) -> str:
    return f"""WITH cf AS ({scores}),
head AS (SELECT customer_id, product_id, score,
                row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rank
         FROM cf QUALIFY rank <= {n}),
m AS (SELECT customer_id, count(*) AS m FROM head GROUP BY customer_id),
pop AS {_pop_sql(n)},
extra AS (SELECT m.customer_id, m.m, pop.pop_rank, pop.product_id, CAST(pop.purchase_count AS DOUBLE) AS score
          FROM m JOIN pop ON pop.pop_rank <= {n} - m.m
          WHERE NOT EXISTS (SELECT 1 FROM head h WHERE h.customer_id = m.customer_id AND h.product_id = pop.product_id)
            AND NOT EXISTS (SELECT 1 FROM {_BOUGHT} b WHERE b.customer_id = m.customer_id
                            AND b.product_id = pop.product_id))
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, score, 'customers_like_you' AS reason FROM head
UNION ALL
SELECT customer_id, CAST(m + row_number() OVER (PARTITION BY customer_id ORDER BY pop_rank) AS INTEGER) AS rank,
       product_id, score, 'popular' AS reason FROM extra"""


def fallback_sql(served: str, n: int, score: str = "CAST(pop.purchase_count AS DOUBLE)") -> str:
    return f"""SELECT c.customer_id, CAST(pop.pop_rank AS INTEGER) AS rank, pop.product_id, {score} AS score,
       'popular' AS reason FROM ({served}) c JOIN {_pop_sql(n)} pop ON TRUE"""


def enrich_sql(recs: str) -> str:
    return f"""SELECT r.customer_id, r.rank, r.product_id, r.score, r.reason, p.name, p.category,
       CAST(p.price AS DOUBLE) AS price FROM ({recs}) r LEFT JOIN products p USING (product_id)"""


def cf_lists_sql(n: int, k: int = 20) -> str:
    scores = cf_scores_sql(k)
    known = f"SELECT * FROM ({scores}) WHERE customer_id IN (SELECT customer_id FROM customers)"
    served = f"SELECT customer_id FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM ({scores}))"
    return f"SELECT * FROM ({backfill_sql(known, n)}) UNION ALL {fallback_sql(served, n)}"


def content_scores_sql(min_similarity: float = 0.1, per_seed: int = 20) -> str:
    return f"""WITH v AS (SELECT product_id, CAST(embedding AS DOUBLE[]) AS v FROM product_embeddings),
seeds AS (SELECT b.customer_id, b.product_id AS seed FROM {_BOUGHT} b JOIN v USING (product_id)),
cand AS (SELECT s.customer_id, s.seed, c.product_id, list_distance(sv.v, c.v) AS d
         FROM seeds s JOIN v sv ON sv.product_id = s.seed JOIN v c ON len(c.v) = len(sv.v)
         WHERE NOT EXISTS (SELECT 1 FROM {_BOUGHT} x WHERE x.customer_id = s.customer_id
                           AND x.product_id = c.product_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, seed ORDER BY round(d, 9), product_id) AS rn
      FROM cand)
SELECT customer_id, product_id, sum(greatest(0.0, 1.0 - d / 2)) AS score FROM r
WHERE rn <= {per_seed} AND greatest(0.0, 1.0 - d / 2) >= {min_similarity}
GROUP BY customer_id, product_id"""


def content_lists_sql(n: int) -> str:
    return f"""WITH sc AS ({content_scores_sql()}),
top AS (SELECT customer_id, product_id, score,
               row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rk
        FROM sc WHERE customer_id IN (SELECT customer_id FROM customers) QUALIFY rk <= {n}),
kept AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY rk) AS INTEGER) AS rank,
                product_id, score, 'content_based' AS reason
         FROM top WHERE product_id IN (SELECT product_id FROM products))
SELECT * FROM kept UNION ALL
{fallback_sql("SELECT customer_id FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM kept)", n)}"""


def hybrid_lists_sql(n: int, cf_weight: float = 0.6, content_weight: float = 0.4) -> str:
    return f"""WITH parts AS (SELECT customer_id, product_id, score * {cf_weight} AS score FROM ({cf_lists_sql(2 * n)})
  UNION ALL SELECT customer_id, product_id, score * {content_weight} FROM ({content_lists_sql(2 * n)})),
s AS (SELECT customer_id, product_id, sum(score) AS score FROM parts GROUP BY customer_id, product_id)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)
       AS INTEGER) AS rank, product_id, score, 'hybrid' AS reason
FROM s QUALIFY rank <= {n}"""


CF_SCORES_SQL = cf_scores_sql()

EXCLUDE_PURCHASED_SQL = f"""
SELECT c.customer_id, p.product_id FROM customers c JOIN {_pop_sql(10)} p ON TRUE
WHERE NOT EXISTS (SELECT 1 FROM {_BOUGHT} b WHERE b.customer_id = c.customer_id AND b.product_id = p.product_id)
"""

POPULAR_FALLBACK_SQL = fallback_sql(
    f"SELECT customer_id FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM ({CF_SCORES_SQL}))", 5)

POPULAR_BACKFILL_SQL = backfill_sql(CF_SCORES_SQL, 5)

RECOMMEND_POPULAR_SQL = fallback_sql("SELECT customer_id FROM customers", 5, "pop.purchase_count / 100.0")

ENRICH_RECOMMENDATIONS_SQL = enrich_sql(RECOMMEND_POPULAR_SQL)

RECOMMEND_CF_SQL = enrich_sql(cf_lists_sql(5))

RECOMMEND_CONTENT_SQL = enrich_sql(content_lists_sql(5))

RECOMMEND_HYBRID_SQL = hybrid_lists_sql(5)

RECOMMEND_SQL = RECOMMEND_HYBRID_SQL

COMPARE_STRATEGIES_SQL = f"""
WITH l AS (SELECT *, 'cf' AS strategy FROM ({cf_lists_sql(3)})
           UNION ALL SELECT *, 'content' FROM ({content_lists_sql(3)})
           UNION ALL SELECT *, 'hybrid' FROM ({hybrid_lists_sql(3)})),
g AS (SELECT c.customer_id, s.strategy FROM customers c, (VALUES ('cf'), ('content'), ('hybrid')) s(strategy)),
a AS (SELECT customer_id, strategy, list(product_id ORDER BY rank) AS product_ids, avg(score) AS mean_score,
             count(*) AS n FROM l GROUP BY customer_id, strategy)
SELECT g.customer_id, g.strategy, coalesce(a.product_ids, []::BIGINT[]) AS product_ids,
       coalesce(a.mean_score, 0.0) AS mean_score, CAST(coalesce(a.n, 0) AS INTEGER) AS list_length
FROM g LEFT JOIN a USING (customer_id, strategy)
"""

PRODUCT_PAGE_RECOMMENDATIONS_SQL = f"""
SELECT r.customer_id, r.rank, r.product_id, r.score AS recommendation_score, r.reason AS recommendation_reason,
       p.name, p.category, p.price, p.description, p.image_url, p.stock_quantity, p.created_at, p.updated_at
FROM ({hybrid_lists_sql(5)}) r LEFT JOIN products p USING (product_id)
"""
