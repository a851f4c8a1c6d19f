"""Column layouts shared by the cleaning, report and streaming code."""

from __future__ import annotations

# The default missing-value markers of a common CSV reader (pandas 2.x). A raw text
# value equal to one of these, exactly (case and spaces matter), counts as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Raw export columns, in the order the cleaned table keeps them.
RAW_TEXT_COLUMNS = (
    "Branch",
    "City",
    "category",
    "unit_price",
    "quantity",
    "date",
    "time",
    "payment_method",
    "rating",
    "profit_margin",
)
RAW_CONTENT_COLUMNS = ("invoice_id",) + RAW_TEXT_COLUMNS
RAW_LANDING_COLUMNS = ("source_file", "received_at")
RAW_COLUMNS = RAW_CONTENT_COLUMNS + RAW_LANDING_COLUMNS

RAW_SCHEMA_DDL = (
    "invoice_id BIGINT, Branch STRING, City STRING, category STRING, unit_price STRING, "
    "quantity STRING, date STRING, time STRING, payment_method STRING, rating STRING, "
    "profit_margin STRING, source_file STRING, received_at TIMESTAMP_NTZ"
)

# Typed columns of the cleaned sales fact table.
FACT_TYPES = (
    ("invoice_id", "bigint"),
    ("branch", "string"),
    ("city", "string"),
    ("category", "string"),
    ("unit_price", "decimal(12,2)"),
    ("quantity", "decimal(10,3)"),
    ("date", "date"),
    ("time", "string"),
    ("payment_method", "string"),
    ("rating", "decimal(4,2)"),
    ("profit_margin", "decimal(5,4)"),
    ("total_revenue", "decimal(23,5)"),
    ("profit", "decimal(29,9)"),
)
FACT_COLUMNS = tuple(name for name, _ in FACT_TYPES)
FACT_LANDING_TYPES = (("source_file", "string"), ("received_at", "timestamp_ntz"))
FACT_WITH_LANDING_COLUMNS = FACT_COLUMNS + ("source_file", "received_at")

# Partner export column names mapped onto the raw export layout.
PARTNER_COLUMN_MAP = {
    "txn_ref": "invoice_id",
    "store": "Branch",
    "town": "City",
    "dept": "category",
    "price": "unit_price",
    "qty": "quantity",
    "sale_date": "date",
    "sale_time": "time",
    "tender": "payment_method",
    "score": "rating",
    "margin": "profit_margin",
}

# Declared text widths of the relational copy of the fact table.
JDBC_COLUMN_TYPES = (
    "branch VARCHAR(20), city VARCHAR(50), category VARCHAR(50), payment_method VARCHAR(20)"
)
