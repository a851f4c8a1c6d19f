"""Cleaning steps over the odd tables (nulls, markers, repeats) against plain SQL."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_over, rows
from storepulse.operators import reports_sql
from storepulse.plans import entrypoints
from storepulse.schema import MISSING_TOKENS

ODD = data_dir("odd")
TOKENS = "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"


@pytest.fixture(scope="module")
def duck():
    return duck_over(ODD)


def multiset(values) -> list[str]:
    return sorted(map(repr, values))


def test_read_receipt_export_nulls_markers_only(spark, duck):
    got = rows(entrypoints.read_receipt_export(spark, ODD))
    cols = ["Branch", "City", "category", "unit_price", "quantity", "date", "time",
            "payment_method", "rating", "profit_margin"]
    sel = ", ".join(f'CASE WHEN "{c}" IN {TOKENS} THEN NULL ELSE "{c}" END' for c in cols)
    expected = duck.sql(f"SELECT invoice_id, {sel}, source_file, received_at FROM receipt_export").fetchall()
    assert multiset(got) == multiset(expected)


def test_drop_incomplete_rows_keeps_raw_text(spark, duck):
    got = rows(entrypoints.drop_incomplete_rows(spark, ODD))
    expected = duck.sql(
        f"SELECT * FROM receipt_export WHERE unit_price IS NOT NULL AND unit_price NOT IN {TOKENS} "
        f"AND quantity IS NOT NULL AND quantity NOT IN {TOKENS}"
    ).fetchall()
    assert multiset(got) == multiset(expected)


def test_quarantine_and_clean_rows_cover_input_once(spark, duck):
    kept = entrypoints.clean_receipts(spark, ODD).count()
    rejected = entrypoints.quarantine_rejected_rows(spark, ODD)
    total = duck.sql("SELECT COUNT(*) FROM receipt_export").fetchall()[0][0]
    assert kept + rejected.count() == total
    reasons = {r[0] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"missing_price", "missing_quantity", "missing_price_and_quantity"}


def test_parse_unit_price(spark, duck):
    got = rows(entrypoints.parse_unit_price(spark, ODD))
    expected = duck.sql(
        f"SELECT invoice_id, unit_price, CAST(replace(CASE WHEN unit_price IN {TOKENS} THEN NULL "
        f"ELSE unit_price END, '$', '') AS DECIMAL(12,2)) FROM receipt_export"
    ).fetchall()
    assert multiset(got) == multiset(expected)


def test_parse_sale_date_century_pivot(spark):
    out = entrypoints.parse_sale_date(spark, ODD)
    legacy = out.where("date LIKE '%/98' OR date LIKE '%/99'").collect()
    assert legacy and all(r["sale_date"].year in (1998, 1999) for r in legacy)
    assert out.where("sale_date IS NULL AND date IS NOT NULL AND date NOT IN " + TOKENS).count() == 0


def test_add_revenue_and_profit(spark, duck):
    got = rows(entrypoints.add_revenue_and_profit(spark, ODD))
    expected = duck.sql(
        "WITH " + reports_sql.CLEAN_RECEIPTS_CTE + " SELECT invoice_id, unit_price, quantity, "
        "profit_margin, total_revenue, profit FROM clean"
    ).fetchall()
    assert multiset(got) == multiset(expected)


def test_column_missing_profile_adds_up(spark, duck):
    got = {r[0]: r[1:] for r in rows(entrypoints.column_missing_profile(spark, ODD))}
    total = duck.sql("SELECT COUNT(*) FROM receipt_export").fetchall()[0][0]
    assert len(got) == 13
    for name, (nulls, tokens, present) in got.items():
        assert nulls + tokens + present == total, name
    nulls, tokens = duck.sql(
        f"SELECT COUNT(*) FILTER (WHERE \"City\" IS NULL), COUNT(*) FILTER (WHERE \"City\" IN {TOKENS}) "
        "FROM receipt_export"
    ).fetchall()[0]
    assert got["City"][:2] == (nulls, tokens)


def test_conform_partner_columns(spark, duck):
    out = entrypoints.conform_partner_columns(spark, ODD)
    assert out.columns == [
        "invoice_id", "Branch", "City", "category", "unit_price", "quantity", "date", "time",
        "payment_method", "rating", "profit_margin", "channel",
    ]
    assert out.count() == duck.sql("SELECT COUNT(*) FROM partner_export").fetchall()[0][0]
    assert out.where("unit_price IN " + TOKENS).count() == 0


def test_partner_rows_clean_like_own(spark, duck):
    got = entrypoints.partner_sales(spark, ODD)
    expected = duck.sql(
        f"SELECT COUNT(*) FROM partner_export WHERE price IS NOT NULL AND price NOT IN {TOKENS} "
        f"AND qty IS NOT NULL AND qty NOT IN {TOKENS}"
    ).fetchall()[0][0]
    assert got.count() == expected
    assert "channel" in got.columns


def test_combined_retailer_counts(spark):
    out = entrypoints.combined_retailer_branch_performance(spark, ODD)
    by_source = {r[0]: r[1] for r in out.groupBy("source").sum("transaction_count").collect()}
    assert by_source["own"] == entrypoints.clean_receipts(spark, ODD).count()
    assert by_source["partner"] == entrypoints.partner_sales(spark, ODD).count()


def test_parse_sale_date_matches_sql(spark, duck):
    got = rows(entrypoints.parse_sale_date(spark, ODD))
    expected = duck.sql(
        f"SELECT invoice_id, date, CAST(strptime(CASE WHEN date IN {TOKENS} THEN NULL ELSE date END, "
        f"'%d/%m/%y') AS DATE) FROM receipt_export WHERE unit_price IS NOT NULL AND unit_price NOT IN "
        f"{TOKENS} AND quantity IS NOT NULL AND quantity NOT IN {TOKENS}"
    ).fetchall()
    assert multiset(got) == multiset(expected)


def test_conform_partner_matches_sql(spark, duck):
    got = rows(entrypoints.conform_partner_columns(spark, ODD))
    mapped = ["store", "town", "dept", "price", "qty", "sale_date", "sale_time", "tender", "score", "margin"]
    sel = ", ".join(f"CASE WHEN {c} IN {TOKENS} THEN NULL ELSE {c} END" for c in mapped)
    expected = duck.sql(f"SELECT txn_ref, {sel}, channel FROM partner_export").fetchall()
    assert multiset(got) == multiset(expected)


def test_quarantine_matches_sql(spark, duck):
    got = rows(entrypoints.quarantine_rejected_rows(spark, ODD))
    p = f"(unit_price IS NULL OR unit_price IN {TOKENS})"
    q = f"(quantity IS NULL OR quantity IN {TOKENS})"
    expected = duck.sql(
        f"SELECT *, CASE WHEN {p} AND {q} THEN 'missing_price_and_quantity' WHEN {p} THEN 'missing_price' "
        f"ELSE 'missing_quantity' END FROM receipt_export WHERE {p} OR {q}"
    ).fetchall()
    assert multiset(got) == multiset(expected)


def test_named_tables_read_back_the_clean_rows(spark):
    clean = multiset(rows(entrypoints.clean_receipts(spark, ODD)))
    assert multiset(rows(entrypoints.write_sales_table(spark, ODD))) == clean
    assert multiset(rows(entrypoints.write_clean_csv(spark, ODD))) == clean
    assert multiset(rows(spark.table("sales_plain"))) == clean


def test_partner_ingest_loads_its_own_table(spark):
    loaded = entrypoints.ingest_partner_export(spark, ODD)
    assert multiset(rows(loaded)) == multiset(rows(entrypoints.partner_sales(spark, ODD)))


def test_column_missing_profile_matches_sql_for_every_column(spark, duck):
    got = sorted(rows(entrypoints.column_missing_profile(spark, ODD)))
    parts = []
    for name, kind, *_ in duck.sql("DESCRIBE receipt_export").fetchall():
        tokens = f"COUNT(*) FILTER (WHERE \"{name}\" IN {TOKENS})" if kind == "VARCHAR" else "0"
        parts.append(
            f"SELECT '{name}', COUNT(*) FILTER (WHERE \"{name}\" IS NULL), {tokens}, "
            f"COUNT(*) - COUNT(*) FILTER (WHERE \"{name}\" IS NULL) - {tokens} FROM receipt_export"
        )
    expected = sorted(duck.sql(" UNION ALL ".join(parts)).fetchall())
    assert got == expected
