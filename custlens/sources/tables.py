"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps column types stable
across files and lets Parquet push filters and prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETAIL_LINES = T.StructType([
    T.StructField("Invoice", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])

RETAIL_TEXT_LINES = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["InvoiceNo", "StockCode", "Description", "Qty", "InvoiceDate", "UnitPrice",
                 "CustomerID", "Country"]
])

GROCERY_LINES = T.StructType([
    T.StructField("household_key", T.LongType()),
    T.StructField("BASKET_ID", T.LongType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("PRODUCT_ID", T.LongType()),
    T.StructField("QUANTITY", T.LongType()),
    T.StructField("SALES_VALUE", T.DoubleType()),
    T.StructField("STORE_ID", T.LongType()),
    T.StructField("RETAIL_DISC", T.DoubleType()),
    T.StructField("TRANS_TIME", T.IntegerType()),
    T.StructField("WEEK_NO", T.IntegerType()),
    T.StructField("COUPON_DISC", T.DoubleType()),
    T.StructField("COUPON_MATCH_DISC", T.DoubleType()),
])

GROCERY_PRODUCTS = T.StructType([
    T.StructField("PRODUCT_ID", T.LongType()),
    T.StructField("MANUFACTURER", T.LongType()),
    T.StructField("DEPARTMENT", T.StringType()),
    T.StructField("BRAND", T.StringType()),
    T.StructField("COMMODITY_DESC", T.StringType()),
    T.StructField("SUB_COMMODITY_DESC", T.StringType()),
    T.StructField("CURR_SIZE_OF_PRODUCT", T.StringType()),
])

HOUSEHOLD_DEMOGRAPHICS = T.StructType(
    [T.StructField("household_key", T.LongType())]
    + [T.StructField(name, T.StringType())
       for name in ["AGE_DESC", "MARITAL_STATUS_CODE", "INCOME_DESC", "HOMEOWNER_DESC",
                    "HH_COMP_DESC", "HOUSEHOLD_SIZE_DESC", "KID_CATEGORY_DESC"]]
)

LOYALTY_LINES = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_datetime", T.TimestampNTZType()),
    T.StructField("regular_points_received", T.DoubleType()),
    T.StructField("express_points_received", T.DoubleType()),
    T.StructField("regular_points_spent", T.DoubleType()),
    T.StructField("express_points_spent", T.DoubleType()),
    T.StructField("purchase_sum", T.DoubleType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_quantity", T.DoubleType()),
    T.StructField("trn_sum_from_iss", T.DoubleType()),
    T.StructField("trn_sum_from_red", T.DoubleType()),
])

CARD_HOLDERS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("first_issue_date", T.TimestampNTZType()),
    T.StructField("first_redeem_date", T.TimestampNTZType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
])

CAMPAIGN_ARMS = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("treatment_flg", T.LongType()),
    T.StructField("target", T.LongType()),
])

CAMPAIGN_UPLOAD = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["customer_ref", "Treatment_Group", "Converted_30d", "Spend_Value", "uplift_score"]
])

SCHEMAS: dict[str, T.StructType] = {
    "retail_lines": RETAIL_LINES,
    "retail_text_lines": RETAIL_TEXT_LINES,
    "grocery_lines": GROCERY_LINES,
    "grocery_products": GROCERY_PRODUCTS,
    "household_demographics": HOUSEHOLD_DEMOGRAPHICS,
    "loyalty_lines": LOYALTY_LINES,
    "card_holders": CARD_HOLDERS,
    "campaign_arms": CAMPAIGN_ARMS,
    "campaign_upload": CAMPAIGN_UPLOAD,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table from ``source_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))
