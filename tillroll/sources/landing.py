"""Typed reading of the raw CSV files in the landing folder.

The landing table holds one row per physical line of every delivered file.
Parsing runs entirely in Spark expressions (Java regular expressions and
``try_*`` casts), so it is vectorised and code-generated like any other
projection; no line is handed to Python.

Rules, per delivery of a file:

* the feed is the second segment of the path (``landing/<feed>/...``);
* line 1, without a byte-order mark or trailing carriage return, is the
  header; fields map to columns by header name, unknown columns are ignored;
* a trailing carriage return is dropped from every line; blank lines and later
  copies of the header are skipped;
* fields are comma separated, may be quoted with ``"`` (a doubled quote inside
  stands for one), spaces outside quotes are trimmed, an empty field is null;
* a record is accepted when its field count equals the header's and every value
  parses as its column's type; otherwise it is rejected as ``field_count``
  (including an unclosed quote) or ``bad_value``;
* only the earliest delivery of each file is loaded; redeliveries are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns and types of each feed, in the order of its declared header.
FEEDS = {
    "customers": [
        ("customer_id", "string"),
        ("name", "string"),
        ("email", "string"),
        ("country", "string"),
        ("signup_date", "date"),
    ],
    "orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_date", "date"),
        ("status", "string"),
    ],
    "order_items": [
        ("order_item_id", "string"),
        ("order_id", "string"),
        ("product_id", "string"),
        ("quantity", "int"),
        ("price", "decimal(12,2)"),
    ],
}


def declared_header(feed: str) -> str:
    return ",".join(name for name, _ in FEEDS[feed])


# A field: optional spaces, then a quoted value (doubled quotes inside) or an
# unquoted value without commas or quotes, then optional spaces. Possessive
# quantifiers keep the Java matcher from backtracking on long values.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f' *+(?:{_QUOTED}|[^,"]*+) *+'
WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+$"
# One field per match; the line is prefixed with a comma so no match is empty.
FIELD_TOKEN = f', *+({_QUOTED}|[^,"]*+)'

_BOM = "\ufeff"


def strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def split_fields(text: Column) -> Column:
    """The raw field tokens of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_TOKEN), 1)


def field_value(token: Column) -> Column:
    """Unquote a token: strip the quotes and undouble inner quotes, or trim; empty is null."""
    quoted = token.startswith('"')
    unquoted = F.regexp_replace(F.substring(token, 2, F.greatest(F.length(token) - 2, F.lit(0))), '""', '"')
    plain = F.trim(token)
    return F.when(quoted, unquoted).otherwise(F.when(plain != "", plain))


def deliveries(landing: DataFrame) -> DataFrame:
    """One row per delivery (file, arrival): feed, header, header field names, redelivery flag."""
    per_delivery = landing.groupBy("source_file", "received_at").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line")
    )
    first = Window.partitionBy("source_file").orderBy("received_at")
    header = strip_cr(F.regexp_replace("header_line", f"^{_BOM}", ""))
    return per_delivery.select(
        "source_file",
        "received_at",
        F.try_element_at(F.split("source_file", "/"), F.lit(2)).alias("feed"),
        header.alias("header"),
        F.transform(split_fields(header), field_value).alias("header_names"),
        (F.row_number().over(first) > 1).alias("redelivery"),
    )


def _parses(value: Column, dtype: str) -> tuple[Column, Column]:
    """(typed value, value is acceptable) for one field."""
    if dtype == "date":
        typed = F.try_to_date(value, "yyyy-MM-dd")
        ok = value.rlike(r"^\d{4}-\d{2}-\d{2}$") & typed.isNotNull()
    elif dtype == "int":
        typed = value.try_cast("int")
        ok = value.rlike(r"^[+-]?\d+$") & typed.isNotNull()
    elif dtype.startswith("decimal"):
        typed = value.try_cast(dtype)
        ok = value.rlike(r"^[+-]?\d+(\.\d{1,2})?$") & typed.isNotNull()
    else:
        return value, F.lit(True)
    return typed, value.isNull() | ok


def parse_feed(landing: DataFrame, feed: str) -> DataFrame:
    """Every data line of every delivery of ``feed``, parsed.

    Columns: source_file, line_no, received_at, redelivery, line (raw), reason
    (null when accepted, else ``field_count`` or ``bad_value``) and the feed's
    typed columns (null unless accepted).
    """
    rows = landing.where(F.col("source_file").startswith(f"landing/{feed}/"))
    heads = deliveries(rows)
    text = strip_cr(F.col("line"))
    data = rows.where(F.col("line_no") > 1).join(heads, ["source_file", "received_at"])
    # Parsing costs far more than its bytes suggest. A few large landing files arrive as few splits, and
    # adaptive execution merges what the join shuffles into few tasks; spread the parsing.
    parallelism = landing.sparkSession.sparkContext.defaultParallelism
    data = data.repartition(max(landing.rdd.getNumPartitions(), parallelism))
    # Each line is tokenised once; the typed columns below only index into the tokens.
    data = data.where(
        (F.trim(text) != "") & (F.regexp_replace(text, f"^{_BOM}", "") != F.col("header"))
    ).select(
        "source_file",
        "line_no",
        "received_at",
        "redelivery",
        "line",
        "header_names",
        text.rlike(WELL_FORMED).alias("well_formed"),
        split_fields(text).alias("tokens"),
    )
    shaped = F.col("well_formed") & (F.size("tokens") == F.size("header_names"))
    typed_cols, checks = [], []
    for name, dtype in FEEDS[feed]:
        pos = F.array_position("header_names", name)
        raw = F.when(shaped & (pos > 0), field_value(F.try_element_at("tokens", pos.cast("int"))))
        typed, ok = _parses(raw, dtype)
        typed_cols.append((name, dtype, typed))
        checks.append(ok)
    all_ok = reduce(lambda a, b: a & b, checks)
    reason = F.when(~shaped, "field_count").when(~all_ok, "bad_value")
    parsed = data.select(
        "source_file",
        "line_no",
        "received_at",
        "redelivery",
        "line",
        reason.alias("reason"),
        *[typed.cast(dtype).alias(name) for name, dtype, typed in typed_cols],
    )
    return parsed.select(
        *[c for c in parsed.columns if c not in {n for n, _ in FEEDS[feed]}],
        *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n, _ in FEEDS[feed]],
    )


def loaded_deliveries(landing: DataFrame, feed: str) -> DataFrame:
    """Parsed lines of the earliest delivery of each ``feed`` file, checkpointed.

    Accepted and rejected lines are both taken from this one result; the
    checkpoint keeps the parse from being evaluated once per output.
    """
    return parse_feed(landing, feed).where(~F.col("redelivery")).checkpoint()


def parse_landing(landing: DataFrame, feed: str) -> DataFrame:
    """Accepted records of the earliest delivery of each ``feed`` file, typed."""
    return (
        parse_feed(landing, feed)
        .where(~F.col("redelivery") & F.col("reason").isNull())
        .select("source_file", "line_no", *[n for n, _ in FEEDS[feed]])
    )


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """Rejected records of the loaded deliveries, with the reason and the raw line."""
    parts = [
        parse_feed(landing, feed)
        .where(~F.col("redelivery") & F.col("reason").isNotNull())
        .select("source_file", "line_no", F.lit(feed).alias("feed"), "reason", "line")
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def landing_file_audit(landing: DataFrame) -> DataFrame:
    """Per delivery: feed, redelivery, header drift, and data, accepted and rejected lines."""
    counts = reduce(
        DataFrame.unionByName,
        [
            parse_feed(landing, feed)
            .groupBy("source_file", "received_at")
            .agg(
                F.count(F.lit(1)).alias("data_lines"),
                F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
            )
            for feed in FEEDS
        ],
    )
    declared = F.create_map(*[x for feed in FEEDS for x in (F.lit(feed), F.lit(declared_header(feed)))])
    heads = deliveries(landing)
    zero = F.lit(0).cast("bigint")
    return heads.join(counts, ["source_file", "received_at"], "left").select(
        "source_file",
        "received_at",
        "feed",
        "redelivery",
        F.coalesce(F.col("header") == F.element_at(declared, F.col("feed")), F.lit(False)).alias("header_matches"),
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
    )
