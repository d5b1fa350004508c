"""The two ledgers: every sale and every cash outflow, each with a discriminator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from libreta.operators.frames import conform, tag_source, union_all

SALES_SCHEMA = StructType([
    StructField("business_line", StringType()), StructField("workbook", StringType()),
    StructField("row_no", IntegerType()), StructField("client_name", StringType()),
    StructField("transaction_date", DateType()), StructField("description", StringType()),
    StructField("style", StringType()), StructField("location", StringType()),
    StructField("payment_method", StringType()), StructField("price_clp", DoubleType()),
    StructField("notes", StringType()),
])

CASHFLOW_SCHEMA = StructType([
    StructField("cashflow_type", StringType()), StructField("workbook", StringType()),
    StructField("row_no", IntegerType()), StructField("business", StringType()),
    StructField("transaction_date", DateType()), StructField("description", StringType()),
    StructField("category", StringType()), StructField("payment_method", StringType()),
    StructField("amount_clp", DoubleType()), StructField("notes", StringType()),
])

BUSINESS_LINES = ("tattoo", "art", "makeup")
CASHFLOW_TYPES = ("expense", "withdrawal")


def sales_ledger(tattoos: DataFrame, art: DataFrame, makeup: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Bag union of the three staged sales models under one schema.

    A column a line lacks is NULL (art has no location or payment method,
    makeup no description or payment method); a blank cell stays ''. The
    union is a narrow operation: no shuffle beyond the staging models'.
    Columns named in ``keep`` are carried through after the ledger's own.
    """
    t = tattoos.select("workbook", "row_no", "client_name",
                       F.col("tattoo_date").alias("transaction_date"),
                       F.col("tattoo_description").alias("description"), "style",
                       F.col("location_type").alias("location"), "payment_method",
                       "price_clp", "notes", *keep)
    a = art.select("workbook", "row_no", "client_name",
                   F.col("sale_date").alias("transaction_date"),
                   F.col("artwork_description").alias("description"), "style",
                   "price_clp", "notes", *keep)
    m = makeup.select("workbook", "row_no", "client_name",
                      F.col("booking_date").alias("transaction_date"), "style", "location",
                      "price_clp", "notes", *keep)
    return union_all([
        conform(tag_source(t, "business_line", "tattoo"), SALES_SCHEMA, keep),
        conform(tag_source(a, "business_line", "art"), SALES_SCHEMA, keep),
        conform(tag_source(m, "business_line", "makeup"), SALES_SCHEMA, keep),
    ])


def cashflow_ledger(expenses: DataFrame, withdrawals: DataFrame,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Bag union of expenses and owner withdrawals; amounts keep their sign.

    A withdrawal's concept becomes the description and its reason the category.
    Columns named in ``keep`` are carried through after the ledger's own.
    """
    e = expenses.select("workbook", "row_no", "business",
                        F.col("expense_date").alias("transaction_date"), "description",
                        "category", "payment_method", "amount_clp", "notes", *keep)
    w = withdrawals.select("workbook", "row_no", "business",
                           F.col("withdrawal_date").alias("transaction_date"),
                           F.col("concept").alias("description"),
                           F.col("reason").alias("category"), "payment_method", "amount_clp",
                           "notes", *keep)
    return union_all([
        conform(tag_source(e, "cashflow_type", "expense"), CASHFLOW_SCHEMA, keep),
        conform(tag_source(w, "cashflow_type", "withdrawal"), CASHFLOW_SCHEMA, keep),
    ])
