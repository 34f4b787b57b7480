"""Source-schema rules: NOT NULL, CHECK, length, keys, uniqueness, references, vector size.

Row rules of a table are evaluated in one pass (reference checks through
left joins with the parents' distinct ids) and exploded into findings; key
and uniqueness rules are aggregations.  Findings are (table_name, rule, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.sources.schemas import PRIMARY_KEYS

EMBEDDING_DIM = 128

# Column rules of the source schema, per table.
NOT_NULL = {
    "products": ("name", "category", "price"),
    "customers": ("email", "name"),
    "purchases": ("customer_id", "product_id", "quantity", "total_amount"),
    "model_versions": ("name", "dimension"),
    "product_embeddings": ("embedding", "model_version_id"),
    "customer_embeddings": ("embedding", "model_version_id"),
}
# CHECK rules as (column, comparison, bound): the row breaks the rule when "column comparison bound".
CHECKS = {
    "products": (("price", "<", 0),),
    "purchases": (("quantity", "<=", 0), ("total_amount", "<", 0)),
    "model_versions": (("dimension", "<=", 0),),
}

MAX_LENGTH = {
    "products": {"name": 255, "category": 100, "image_url": 500},
    "customers": {"name": 255, "email": 255},
}
# (child table, column) -> (parent table, parent key)
REFERENCES = {
    ("purchases", "customer_id"): ("customers", "customer_id"),
    ("purchases", "product_id"): ("products", "product_id"),
    ("product_embeddings", "product_id"): ("products", "product_id"),
    ("customer_embeddings", "customer_id"): ("customers", "customer_id"),
    ("product_embeddings", "model_version_id"): ("model_versions", "id"),
    ("customer_embeddings", "model_version_id"): ("model_versions", "id"),
}
VECTOR_TABLES = ("product_embeddings", "customer_embeddings")


def _breaks(column: str, op: str, bound) -> Column:
    return F.col(column) < bound if op == "<" else F.col(column) <= bound


def _row_findings(name: str, table: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    key = PRIMARY_KEYS[name]
    rows = table
    checks: list[Column] = []
    for col in NOT_NULL.get(name, ()):
        checks.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    for col, op, bound in CHECKS.get(name, ()):
        checks.append(F.when(_breaks(col, op, bound), F.lit(f"check:{col}")))
    for col, limit in MAX_LENGTH.get(name, {}).items():
        checks.append(F.when(F.length(col) > limit, F.lit(f"length:{col}")))
    for (child, col), (parent, parent_key) in REFERENCES.items():
        if child != name:
            continue
        flag = f"_has_{col}"
        ids = tables[parent].select(F.col(parent_key).alias(col)).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(ids, col, "left")
        checks.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"foreign_key:{col}")))
    if name in VECTOR_TABLES:
        checks.append(F.when(F.size("embedding") != EMBEDDING_DIM, F.lit("dimension")))
    found = rows.select(F.col(key).cast("string").alias("key"), F.explode(F.array(*checks)).alias("rule"))
    return found.where(F.col("rule").isNotNull()).select(F.lit(name).alias("table_name"), "rule", "key")


def _key_findings(name: str, table: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[name]
    repeated = (table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    return repeated.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                           F.col(key).cast("string").alias("key"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table, rule, key) finding over the six stored tables, once each."""
    parts = []
    for name in PRIMARY_KEYS:
        parts.append(_row_findings(name, tables[name], tables))
        parts.append(_key_findings(name, tables[name]))
    emails = (tables["customers"].where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    parts.append(emails.select(F.lit("customers").alias("table_name"), F.lit("unique:email").alias("rule"),
                               F.col("email").alias("key")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


# Rules a purchase must pass to enter the clean snapshot, in the order they are reported;
# each is (rule, column, test) with test one of "conflict", "null", "<=0", "<0", "unknown".
PURCHASE_RULES = (
    ("conflicting_copies", "_versions", "conflict"),
    ("not_null:customer_id", "customer_id", "null"),
    ("not_null:product_id", "product_id", "null"),
    ("not_null:quantity", "quantity", "null"),
    ("not_null:total_amount", "total_amount", "null"),
    ("check:quantity", "quantity", "<=0"),
    ("check:total_amount", "total_amount", "<0"),
    ("foreign_key:customer_id", "_has_customer", "unknown"),
    ("foreign_key:product_id", "_has_product", "unknown"),
)
PRODUCT_RULES = (
    ("not_null:name", "name", "null"),
    ("not_null:category", "category", "null"),
    ("not_null:price", "price", "null"),
    ("check:price", "price", "<0"),
)
CUSTOMER_RULES = (
    ("not_null:email", "email", "null"),
    ("not_null:name", "name", "null"),
)


def _test(column: str, test: str) -> Column:
    c = F.col(column)
    return {"conflict": c > 1, "null": c.isNull(), "<=0": c <= 0, "<0": c < 0, "unknown": c.isNull()}[test]


def _first_rule(rules) -> Column:
    """The name of the first rule a row breaks, NULL when it passes all."""
    expr = None
    for name, column, test in rules:
        cond = _test(column, test)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def check_snapshot(products: DataFrame, customers: DataFrame, purchases: DataFrame) -> dict[str, DataFrame]:
    """Split each table into clean rows and quarantined (table_name, key, rule) findings.

    Exact copies of a purchase collapse to one; purchase ids whose rows differ
    fail as a whole.  Reference checks use the tables as read.
    """
    cols = purchases.columns
    copies = purchases.groupBy("purchase_id").agg(F.count_distinct(F.struct(*cols)).alias("_versions"))
    cust = customers.select("customer_id").distinct().withColumn("_has_customer", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    rows = (purchases.dropDuplicates().join(copies, "purchase_id")
            .join(cust, "customer_id", "left").join(prod, "product_id", "left"))
    rows = rows.withColumn("_rule", _first_rule(PURCHASE_RULES))
    p_rule = _first_rule(PRODUCT_RULES)
    c_rule = _first_rule(CUSTOMER_RULES)
    checked_products = products.withColumn("_rule", p_rule)
    checked_customers = customers.withColumn("_rule", c_rule)

    def quarantine(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.where(F.col("_rule").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"), F.col("_rule").alias("rule"))

    return {
        "purchases": rows.where(F.col("_rule").isNull()).select(*cols),
        "products": checked_products.where(F.col("_rule").isNull()).drop("_rule"),
        "customers": checked_customers.where(F.col("_rule").isNull()).drop("_rule"),
        "quarantine": quarantine(rows, "purchases", "purchase_id")
        .unionByName(quarantine(checked_products, "products", "product_id"))
        .unionByName(quarantine(checked_customers, "customers", "customer_id")),
    }


# ------------------------------------------------- the same results as DuckDB SQL

def _violations_sql() -> str:
    parts = []
    for t, cols in NOT_NULL.items():
        k = PRIMARY_KEYS[t]
        for c in cols:
            parts.append(f"SELECT '{t}', 'not_null:{c}', CAST({k} AS VARCHAR) FROM {t} WHERE {c} IS NULL")
    for t, rules in CHECKS.items():
        for c, op, bound in rules:
            parts.append(f"SELECT '{t}', 'check:{c}', CAST({PRIMARY_KEYS[t]} AS VARCHAR) FROM {t} "
                         f"WHERE {c} {op} {bound}")
    for t, limits in MAX_LENGTH.items():
        for c, n in limits.items():
            parts.append(f"SELECT '{t}', 'length:{c}', CAST({PRIMARY_KEYS[t]} AS VARCHAR) FROM {t} "
                         f"WHERE length({c}) > {n}")
    for (child, c), (parent, pk) in REFERENCES.items():
        parts.append(f"SELECT '{child}', 'foreign_key:{c}', CAST({PRIMARY_KEYS[child]} AS VARCHAR) FROM {child} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
    for t in VECTOR_TABLES:
        parts.append(f"SELECT '{t}', 'dimension', CAST({PRIMARY_KEYS[t]} AS VARCHAR) FROM {t} "
                     f"WHERE len(embedding) <> {EMBEDDING_DIM}")
    for t, k in PRIMARY_KEYS.items():
        parts.append(f"SELECT '{t}', 'primary_key', CAST({k} AS VARCHAR) FROM {t} WHERE {k} IS NOT NULL "
                     f"GROUP BY {k} HAVING count(*) > 1")
    parts.append("SELECT 'customers', 'unique:email', email FROM customers WHERE email IS NOT NULL "
                 "GROUP BY email HAVING count(*) > 1")
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT col0 AS table_name, col1 AS rule, col2 AS key FROM (\n{body}\n) t(col0, col1, col2)"


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()

INGEST_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
v AS (SELECT purchase_id FROM d GROUP BY purchase_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN v USING (purchase_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL
  AND quantity > 0 AND total_amount >= 0
  AND customer_id IN (SELECT customer_id FROM customers) AND product_id IN (SELECT product_id FROM products)
"""
