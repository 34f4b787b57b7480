"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers, and secrets found by context.

The first four have a known form.  They also serve as seeds, along with long hexadecimal
keys: the field labels in front of seeds ("token = ", "password=") become patterns, a
pattern is trusted by the share of its values that are trusted, and a value by its
patterns.  Once trust no longer changes, every value behind a trusted label is reported, whatever its form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import checkpointed

# Possessive quantifiers and the look-behinds keep the search linear in long runs of letters or digits.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A field: label, separator, value.
FIELD = r"""(?<![\p{L}\d_-])([\p{L}_][\p{L}\d_-]{1,40}+)( ?[:=] ?["']?)([^\s"',;]*(?<![.:!?)]))"""
HEX_KEY = r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{16,}$"
# Trust is settled when no label gains more than this.
TRUST_STEP = 0.001
MIN_SEEDS = 3
MIN_TRUST = 0.5
MIN_VALUE_LENGTH = 6
KINDS = ["email", "ip", "card", "phone", "secret"]


SPANS = "array<struct<start:int,kind:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(at % 2 == 1, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The checks beyond the pattern: parts of an address up to 255, digits of a number and their check sum."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}


def matches(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, value), in code points; null if there is none."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step, lambda state: state["spans"]))


def known_spans(text: Column) -> Column:
    """Spans of the four known kinds: an array of (start, kind, end), kind being a position in KINDS."""
    def of(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda s: is_valid(kind, s["value"]))
        spans = F.transform(valid, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
        return F.coalesce(spans, F.array().cast(SPANS))

    return F.array_sort(F.concat(*map(of, PATTERNS)))


def fields(text: Column) -> Column:
    """Fields as an array of (start, end, value, label), the span being that of the value."""
    def field(s: Column) -> Column:
        value = F.regexp_extract(s["value"], FIELD, 3)
        label = F.lower(F.concat(F.regexp_extract(s["value"], FIELD, 1), F.trim(F.regexp_extract(s["value"], FIELD, 2))))
        return F.struct((s["end"] - F.length(value)).alias("start"), s["end"].alias("end"), value.alias("value"),
                        label.alias("label"))

    return F.transform(matches(text, FIELD), field)


def is_seed(value: Column) -> Column:
    """Whether a value has the form of a known kind or of a hexadecimal key."""
    known = [value.rlike(f"^(?:{pattern})$") & is_valid(kind, value) for kind, pattern in PATTERNS.items()]
    return value.rlike(HEX_KEY) | known[0] | known[1] | known[2] | known[3]


def trusted_labels(found: DataFrame) -> DataFrame:
    """The labels whose values are personal data, from ``found`` (label, value).

    A label's trust is the mean trust of its distinct values, and a value that is no seed gets the
    trust of its best label.  Both only grow, and are computed again until they settle.  A label
    needs MIN_SEEDS different seeds, or values trusted through other labels, so copies of
    one document don't make a pattern.
    """
    edges = checkpointed(
        found.where(F.length("value") >= MIN_VALUE_LENGTH).distinct()
        .withColumn("seed", is_seed(F.col("value")).cast("double")))

    def rated(values: DataFrame, trust: str) -> DataFrame:
        support = F.sum(trust)
        share = F.when(support >= MIN_SEEDS, F.avg(trust)).otherwise(0.0)
        return checkpointed(values.groupBy("label").agg(share.alias("trust")))

    labels = rated(edges, "seed")
    while True:
        values = edges.join(labels, "label").groupBy("value").agg(F.greatest(F.max("seed"), F.max("trust")).alias("reached"))
        after = rated(edges.join(values, "value"), "reached")
        gained = after.join(labels.withColumnRenamed("trust", "before"), "label").where(F.col("trust") > F.col("before") + TRUST_STEP)
        if gained.isEmpty():
            return after.where(F.col("trust") >= MIN_TRUST).select("label")
        labels = after


def _with_spans(docs: DataFrame, text: str, kept: list[str]) -> DataFrame:
    """The ``kept`` columns packed in ``_doc``, beside ``known`` and ``secret``."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = checkpointed(
        docs.select(F.struct(*kept).alias("_doc"), known_spans(body).alias("known"), fields(body).alias("_fields"))
        .withColumn("_row", F.monotonically_increasing_id()))
    each = rows.where(F.size("_fields") > 0).select("_row", "known", F.explode("_fields").alias("field"))
    labels = trusted_labels(each.select("field.label", "field.value"))
    span = F.struct(F.col("field.start").alias("start"), F.lit(KINDS.index("secret")).alias("kind"),
                    F.col("field.end").alias("end"))
    free = ~F.exists("known", lambda s: (s["start"] < F.col("field.end")) & (s["end"] > F.col("field.start")))
    secrets = (
        each.select("_row", "known", "field", F.col("field.label").alias("label")).join(labels, "label")
        .where(free & (F.length("field.value") >= MIN_VALUE_LENGTH))
        .groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("secret")))
    return rows.join(secrets, "_row", "left").select(
        "_doc", "known", F.coalesce("secret", F.array().cast(SPANS)).alias("secret"))


def find(docs: DataFrame, text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (by default all) with ``known`` and ``secret``, arrays of spans (start, kind, end).

    Offsets are code points, the end exclusive; a null text counts as empty.  ``secret`` holds the values
    found by context that don't overlap a known span.  Columns of these names are replaced.
    """
    kept = [name for name in columns or docs.columns if name not in ("known", "secret")]
    return _with_spans(docs, text, kept).select("_doc.*", "known", "secret")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, like ``[EMAIL]``; null texts stay null.

    Columns and rows stay as they are.
    """
    found = _with_spans(docs, text, docs.columns)
    whole = F.col("_doc").getField(text)
    spans = F.array_sort(F.concat("known", "secret"))
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(whole, state["at"] + 1, s["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(gap, F.get(names, s["kind"])))
        overlaps = s["start"] < state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(overlaps, state["parts"]).otherwise(parts).alias("parts"))

    def finish(state: Column) -> Column:
        rest = F.substring(whole, state["at"] + 1, F.length(whole))
        return F.array_join(F.concat(state["parts"], F.array(rest)), "")

    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(whole)
    return found.select(*[clean.alias(name) if name == text else F.col("_doc").getField(name).alias(name) for name in docs.columns])


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of spans of each known kind, a digest of those, all spans and their number."""
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    found = find(spark.read.parquet(f"{folder}/documents.parquet"), columns=["doc_id"])
    counts = map(count, PATTERNS)
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("known", "secret"))).alias("spans"),
                        (F.size("known") + F.size("secret")).cast("long").alias("n_spans"))
