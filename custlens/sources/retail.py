"""Invoice-line sources: the raw retail table, its cleaning rules, and text uploads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.columns import lenient_number, line_revenue
from custlens.sources.tables import read_table

# Canonical columns of a cleaned invoice line, in output order.
CLEAN_COLUMNS = ["customer_id", "basket_id", "date", "product_id", "description", "quantity",
                 "price", "revenue", "country"]


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw ``retail_lines`` table with its declared schema."""
    return read_table(spark, source_dir, "retail_lines")


def usable_line() -> F.Column:
    """A line is usable when it has a customer and positive quantity and price."""
    return (F.col("CustomerID").isNotNull() & (F.col("Quantity") > 0) & (F.col("Price") > 0))


def clean_retail(raw: DataFrame) -> DataFrame:
    """Keep usable lines (no deduplication) and add exact line revenue.

    Output keeps the raw column names plus ``revenue`` (decimal(18,4)), so the
    descriptive queries can work directly on it. Cancellations and adjustments fall
    out only through the quantity and price rules.
    """
    return raw.filter(usable_line()).withColumn("revenue", line_revenue("Quantity", "Price"))


def canonical_lines(clean: DataFrame) -> DataFrame:
    """Cleaned lines renamed to the canonical schema shared with other sources."""
    return clean.select(
        F.col("CustomerID").alias("customer_id"),
        F.col("Invoice").alias("basket_id"),
        F.col("InvoiceDate").alias("date"),
        F.col("StockCode").alias("product_id"),
        F.col("Description").alias("description"),
        F.col("Quantity").alias("quantity"),
        F.col("Price").alias("price"),
        F.col("revenue"),
        F.col("Country").alias("country"),
    )


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw retail lines, cleaned, with the raw column names and revenue."""
    return clean_retail(raw_lines(spark, source_dir))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows removed and remaining after each cleaning rule, in order, from one pass."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(F.col("CustomerID").isNotNull()).alias("n1"),
        F.count_if(usable_line()).alias("n2"),
    )
    n0 = F.col("n0")

    def pct(rem: str) -> F.Column:
        return F.round(F.try_divide((n0 - F.col(rem)) * 100.0, n0), 1)

    steps = F.array(
        F.struct(F.lit(0).alias("step"), F.lit("input").alias("rule"),
                 F.lit(0).cast("bigint").alias("removed"), n0.alias("remaining"),
                 pct("n0").alias("pct_removed_total")),
        F.struct(F.lit(1).alias("step"), F.lit("missing_customer").alias("rule"),
                 (n0 - F.col("n1")).alias("removed"), F.col("n1").alias("remaining"),
                 pct("n1").alias("pct_removed_total")),
        F.struct(F.lit(2).alias("step"), F.lit("nonpositive_quantity_or_price").alias("rule"),
                 (F.col("n1") - F.col("n2")).alias("removed"), F.col("n2").alias("remaining"),
                 pct("n2").alias("pct_removed_total")),
    )
    return counts.select(F.inline(steps)).select(
        F.col("step").cast("int"), "rule", F.col("removed").cast("bigint"),
        F.col("remaining").cast("bigint"), F.col("pct_removed_total").cast("double"))


def cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One-row summary of a cleaning run (counts and revenue), for the JSON report."""
    raw_stats = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_stats = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.countDistinct("CustomerID").alias("customers"),
        F.countDistinct("Invoice").alias("invoices"),
        F.countDistinct("StockCode").alias("products"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
    )
    return raw_stats.crossJoin(clean_stats).withColumn(
        "pct_removed", F.try_divide((F.col("raw_rows") - F.col("clean_rows")) * 100.0,
                                    F.col("raw_rows")))


# Header aliases for uploaded line files: canonical field -> accepted names, in order.
UPLOAD_ALIASES: dict[str, list[str]] = {
    "invoice": ["invoice", "invoiceno"],
    "quantity": ["quantity", "qty"],
    "date": ["invoicedate", "date"],
    "price": ["price", "unitprice"],
    "customer": ["customer id", "customerid", "custid", "customer"],
    "country": ["country"],
}
UPLOAD_REQUIRED = ["quantity", "date", "price", "customer"]
# Date layouts accepted in uploads, tried in order.
UPLOAD_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "M/d/yyyy H:mm"]


def resolve_columns(columns: Sequence[str], aliases: Mapping[str, Sequence[str]],
                    required: Sequence[str] = (), substring: bool = False) -> dict[str, str]:
    """Map canonical fields to actual header names.

    Headers match case-insensitively after trimming; the first alias that matches
    wins. With ``substring``, an alias contained in a header also matches, after all
    exact matches were tried. A missing required field raises ``ValueError``.
    """
    normal = {c: c.strip().lower() for c in columns}
    found: dict[str, str] = {}
    for field, names in aliases.items():
        hit = None
        for name in names:
            hit = next((c for c in columns if normal[c] == name), None)
            if hit:
                break
        if hit is None and substring:
            for name in names:
                hit = next((c for c in columns if name in normal[c]), None)
                if hit:
                    break
        if hit is not None:
            found[field] = hit
    missing = [f for f in required if f not in found]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}; "
                         f"columns present: {', '.join(columns)}")
    return found


def parse_upload_date(text: F.Column) -> F.Column:
    t = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in UPLOAD_DATE_FORMATS]).cast(
        "timestamp_ntz")


def clean_upload(text_lines: DataFrame) -> DataFrame:
    """Clean an all-text line upload leniently.

    Numbers must be trimmed decimal text; dates follow one of the accepted layouts;
    rows without a customer, with non-positive quantity or price, or with an
    unparseable value are dropped. Repeated rows are kept.
    """
    cols = resolve_columns(text_lines.columns, UPLOAD_ALIASES, UPLOAD_REQUIRED)
    cust = F.regexp_replace(F.col(cols["customer"]), r"\.0$", "")
    date = parse_upload_date(F.col(cols["date"]))
    qty = lenient_number(F.col(cols["quantity"]))
    price = lenient_number(F.col(cols["price"]))
    if "invoice" in cols:
        basket = F.col(cols["invoice"])
    else:
        basket = F.concat_ws("|", cust, F.col(cols["date"]))
    if "country" in cols:
        c = F.col(cols["country"])
        country = F.when(c.isNull() | (c == ""), F.lit("Unknown")).otherwise(c)
    else:
        country = F.lit("Unknown")
    parsed = text_lines.select(
        cust.alias("customer_id"), basket.alias("basket_id"), date.alias("date"),
        qty.alias("quantity"), price.alias("price"), country.alias("country"),
        F.col(cols["customer"]).alias("_raw_customer"))
    return (parsed
            .filter(F.col("_raw_customer").isNotNull() & (F.col("_raw_customer") != "")
                    & F.col("date").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0))
            .select("customer_id", "basket_id", "date", "quantity", "price",
                    (F.col("quantity") * F.col("price")).alias("revenue"), "country"))


def upload_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows of the ``retail_text_lines`` upload."""
    return clean_upload(read_table(spark, source_dir, "retail_text_lines"))


def run_clean_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw lines, store the canonical line table and a cleaning report.

    Returns the stored table read back, so the result is what later jobs will read.
    """
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_report, write_table

    out_dir = out_dir or shared_dir(spark, "clean-load")
    raw = raw_lines(spark, source_dir)
    clean = clean_retail(raw)
    path = write_table(canonical_lines(clean), f"{out_dir}/clean_lines")
    write_report(cleaning_summary(raw, clean), f"{out_dir}/cleaning_report")
    return spark.read.parquet(path)


def run_cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning_funnel(raw_lines(spark, source_dir))


def run_upload_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return upload_lines(spark, source_dir)


# ----------------------------------------------------------------------------- reference SQL

CLEAN_LOAD_SQL = """
SELECT CustomerID AS customer_id, Invoice AS basket_id, InvoiceDate AS date, StockCode AS product_id,
  Description AS description, Quantity AS quantity, Price AS price,
  CAST(CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS revenue, Country AS country
FROM retail_lines WHERE CustomerID IS NOT NULL AND Quantity > 0 AND Price > 0"""

CLEANING_FUNNEL_SQL = """
WITH c AS (SELECT COUNT(*) AS n0, COUNT(CustomerID) AS n1,
             COUNT(*) FILTER (WHERE CustomerID IS NOT NULL AND Quantity > 0 AND Price > 0) AS n2 FROM retail_lines)
SELECT 0 AS step, 'input' AS rule, CAST(0 AS BIGINT) AS removed, n0 AS remaining, 0.0 AS pct_removed_total FROM c
UNION ALL SELECT 1, 'missing_customer', n0 - n1, n1, ROUND(100.0 * (n0 - n1) / n0, 1) FROM c
UNION ALL SELECT 2, 'nonpositive_quantity_or_price', n1 - n2, n2, ROUND(100.0 * (n0 - n2) / n0, 1) FROM c"""

_NUM = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
_DATE = ("COALESCE(try_strptime(trim(InvoiceDate), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(InvoiceDate), '%Y-%m-%d %H:%M'), "
         "try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M'))")

UPLOAD_CLEAN_SQL = f"""
WITH p AS (
  SELECT regexp_replace(CustomerID, '\\.0$', '') AS customer_id, InvoiceNo AS basket_id, {_DATE} AS date,
    {_NUM.format(c="Qty")} AS quantity, {_NUM.format(c="UnitPrice")} AS price,
    CASE WHEN Country IS NULL OR Country = '' THEN 'Unknown' ELSE Country END AS country, CustomerID AS raw_c
  FROM retail_text_lines)
SELECT customer_id, basket_id, date, quantity, price, quantity * price AS revenue, country FROM p
WHERE raw_c IS NOT NULL AND raw_c <> '' AND date IS NOT NULL AND quantity > 0 AND price > 0"""
