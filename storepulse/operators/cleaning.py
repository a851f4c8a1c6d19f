"""Cleaning of raw till exports into typed sales rows.

Each step takes the export as a DataFrame and returns one, so that reports, ingest and
streams share them; `clean_receipts` applies all. No step shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.missing import is_missing, is_token, null_if_missing
from storepulse.functions.temporal import parse_sale_date
from storepulse.schema import (
    FACT_COLUMNS,
    PARTNER_COLUMN_MAP,
    RAW_CONTENT_COLUMNS,
    RAW_TEXT_COLUMNS,
)

PRICE_TYPE = "decimal(12,2)"
QUANTITY_TYPE = "decimal(10,3)"
RATING_TYPE = "decimal(4,2)"
MARGIN_TYPE = "decimal(5,4)"


def parse_number(text: Column, type_name: str, what: str, strict: bool = True) -> Column:
    """Cast number text to a decimal; null stays null.

    With `strict`, present text that is not a number fails the job rather than
    becoming null.
    """
    value = text.try_cast(type_name)
    if not strict:
        return value
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), text)),
    ).otherwise(value)


def parse_currency(text: Column, strict: bool = True) -> Column:
    """Price text to DECIMAL(12,2) after removing every '$' (a literal, not a pattern)."""
    return parse_number(F.replace(text, F.lit("$"), F.lit("")), PRICE_TYPE, "unit price", strict)


def parse_unit_price(raw: DataFrame) -> DataFrame:
    """invoice_id, the raw price text and its decimal value (null when missing)."""
    return raw.select(
        "invoice_id",
        "unit_price",
        parse_currency(null_if_missing(F.col("unit_price"))).alias("price"),
    )


def drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Keep rows whose price and quantity are both present; nothing is imputed.

    Zero prices, negative quantities and repeated rows stay. Missing means null or a
    missing-value marker, so this works on raw text whether or not markers were
    already turned into nulls.
    """
    return raw.where(~is_missing(F.col("unit_price")) & ~is_missing(F.col("quantity")))


def parse_sale_dates(kept: DataFrame) -> DataFrame:
    """invoice_id, the raw date text and the parsed sale date of kept rows."""
    return kept.select(
        "invoice_id", "date", parse_sale_date(null_if_missing(F.col("date"))).alias("sale_date")
    )


def add_revenue_and_profit(typed: DataFrame) -> DataFrame:
    """Append exact total_revenue = price x quantity and profit = revenue x margin."""
    revenue = F.col("unit_price") * F.col("quantity")
    return typed.withColumns(
        {"total_revenue": revenue, "profit": revenue * F.col("profit_margin")}
    )


def _checked(text: Column, value: Column, what: str) -> Column:
    """The parsed value, failing the job when present text did not parse."""
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), text)),
    ).otherwise(value)


# Parsed fact column: (raw column, how to parse it loosely, what it is).
_PARSED = {
    "unit_price": ("unit_price", lambda c: parse_currency(c, strict=False), "unit price"),
    "quantity": ("quantity", lambda c: c.try_cast(QUANTITY_TYPE), "quantity"),
    "date": ("date", lambda c: parse_sale_date(c, strict=False), "sale date"),
    "rating": ("rating", lambda c: c.try_cast(RATING_TYPE), "rating"),
    "profit_margin": ("profit_margin", lambda c: c.try_cast(MARGIN_TYPE), "profit margin"),
}


# Text columns that reports group by; a collation, if asked for, applies to these.
GROUP_TEXT_COLUMNS = ("branch", "city", "category", "payment_method")


def type_rows(kept: DataFrame, strict: bool = True, collation: str | None = None) -> DataFrame:
    """Typed fact columns from kept raw rows whose markers are already nulls.

    Each value is parsed once; with `strict`, a second projection fails the job on
    present text that did not parse (Spark keeps the two projections apart rather
    than parse twice). Extra columns (landing metadata, a partner channel) pass
    through after the fact columns.
    """
    extra = [c for c in kept.columns if c not in RAW_CONTENT_COLUMNS]
    parsed = kept.select(
        F.col("invoice_id").cast("bigint").alias("invoice_id"),
        F.col("Branch").alias("branch"),
        F.col("City").alias("city"),
        "category",
        "time",
        "payment_method",
        *[fn(F.col(src)).alias(f"_v_{name}") for name, (src, fn, _) in _PARSED.items()],
        *[F.col(src).alias(f"_t_{name}") for name, (src, _, _) in _PARSED.items()],
        *extra,
    )
    values = {
        name: (
            _checked(F.col(f"_t_{name}"), F.col(f"_v_{name}"), what) if strict else F.col(f"_v_{name}")
        ).alias(name)
        for name, (_, _, what) in _PARSED.items()
    }
    typed = parsed.select(
        "invoice_id", "branch", "city", "category", "time", "payment_method", *values.values(), *extra
    )
    if collation:
        typed = typed.withColumns({c: F.collate(F.col(c), collation) for c in GROUP_TEXT_COLUMNS})
    with_money = add_revenue_and_profit(typed)
    return with_money.select(*FACT_COLUMNS, *extra)


def malformed(raw: DataFrame) -> Column:
    """True when a row holds present price, quantity, date, rating or margin text that
    does not parse (markers and nulls are missing, not malformed); never null."""
    flags = []
    for src, parse, _ in _PARSED.values():
        text = null_if_missing(F.col(src))
        flags.append(text.isNotNull() & parse(text).isNull())
    return F.coalesce(reduce(lambda a, b: a | b, flags), F.lit(False))


def clean_receipts(
    raw: DataFrame, strict: bool = True, collation: str | None = None, on_error: str = "raise"
) -> DataFrame:
    """Raw export rows to typed sales rows.

    Turns missing-value markers into nulls (a no-op on already scanned rows), drops
    rows lacking price or quantity, parses price, quantity, rating, margin and date,
    keeps other text exactly as exported and derives revenue and profit. Branch and
    City become branch and city; source_file and received_at pass through.

    Text compares byte for byte by default. A `collation` such as `UTF8_LCASE` or
    `UNICODE_CI_AI` makes branch, city, category and payment method compare (and so
    group) case- or accent-insensitively, as a relational database with such a
    default collation would.

    `on_error="raise"` (the default) fails the job on a kept row with unparsable
    text; `on_error="drop"` drops such rows instead, and `cleaning_audit` and
    `quarantine_rejected_rows` with the same setting count and keep them.
    """
    if on_error not in ("raise", "drop"):
        raise ValueError(f"on_error must be 'raise' or 'drop', not {on_error!r}")
    scanned = raw.withColumns(
        {c: null_if_missing(F.col(c)) for c in RAW_TEXT_COLUMNS if c in raw.columns}
    )
    kept = scanned.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull())
    if on_error == "drop":
        kept = kept.where(~malformed(kept))
    return type_rows(kept, strict, collation)


def cleaning_audit(raw: DataFrame, on_error: str = "raise") -> DataFrame:
    """One row: rows read, kept and dropped by the cleaning step (zeros when empty).

    With `on_error="drop"`, rows dropped for unparsable values count as dropped.
    """
    dropped = is_missing(F.col("unit_price")) | is_missing(F.col("quantity"))
    if on_error == "drop":
        dropped = dropped | malformed(raw)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(dropped).alias("rows_dropped")
    )
    return counts.select(
        "rows_read",
        (F.col("rows_read") - F.col("rows_dropped")).alias("rows_kept"),
        "rows_dropped",
    )


def quarantine_rejected_rows(raw: DataFrame, on_error: str = "raise") -> DataFrame:
    """Rows the cleaning drops, with all raw columns and why they were dropped.

    With `on_error="drop"`, rows dropped for unparsable values are kept here too,
    with the reason 'unparsable_value'.
    """
    no_price = is_missing(F.col("unit_price"))
    no_quantity = is_missing(F.col("quantity"))
    bad = malformed(raw) if on_error == "drop" else F.lit(False)
    reason = (
        F.when(no_price & no_quantity, "missing_price_and_quantity")
        .when(no_price, "missing_price")
        .when(no_quantity, "missing_quantity")
        .otherwise("unparsable_value")
    )
    return raw.where(no_price | no_quantity | bad).select(*raw.columns, reason.alias("reason"))


def conform_partner_columns(partner: DataFrame, mapping: dict[str, str] = PARTNER_COLUMN_MAP) -> DataFrame:
    """Rename another retailer's columns to the raw export layout, keeping extra columns.

    Text stays text (missing markers become nulls); mapped columns come first in the
    standard order, unmapped ones follow unchanged.
    """
    renamed = partner.withColumnsRenamed(mapping)
    standard = [c for c in RAW_CONTENT_COLUMNS if c in renamed.columns]
    extra = [c for c in renamed.columns if c not in standard]
    out = renamed.select(
        F.col("invoice_id").cast("bigint").alias("invoice_id"),
        *[null_if_missing(F.col(c)).alias(c) for c in standard if c != "invoice_id"],
        *extra,
    )
    return out


def clean_partner_export(partner: DataFrame, strict: bool = True) -> DataFrame:
    """Partner rows mapped to the standard layout and cleaned like the own export."""
    return clean_receipts(conform_partner_columns(partner), strict)


def column_missing_profile(raw_export: DataFrame) -> DataFrame:
    """Per column of the raw export: real nulls, missing markers and present values.

    One aggregate pass over the table (partial aggregation, no shuffle of rows),
    then a stack into one row per column. Non-text columns have no markers.
    """
    aggs = []
    for c in raw_export.columns:
        col = F.col(f"`{c}`")
        text = raw_export.schema[c].dataType.typeName() == "string"
        aggs.append(F.count_if(col.isNull()).alias(f"n_{c}"))
        aggs.append((F.count_if(is_token(col)) if text else F.lit(0).cast("bigint")).alias(f"t_{c}"))
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    totals = raw_export.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("null_count"),
                F.col(f"t_{c}").alias("token_count"),
                (F.col("n_rows") - F.col(f"n_{c}") - F.col(f"t_{c}")).alias("present_count"),
            )
            for c in raw_export.columns
        ]
    )
    return totals.select(F.inline(rows))
