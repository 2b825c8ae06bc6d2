"""Table schemas of the staging feed and the star schema, and their declared constraints."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 staging columns in file order, with their Spark types.
STAGING_FIELDS: list[tuple[str, T.DataType]] = [
    ("row_id", T.IntegerType()),
    ("order_id", T.StringType()),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("ship_mode", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("region", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("product_name", T.StringType()),
    ("sales", T.DecimalType(12, 2)),
    ("quantity", T.IntegerType()),
    ("discount", T.DecimalType(6, 3)),
    ("profit", T.DecimalType(12, 2)),
]

STAGING_COLUMNS: list[str] = [name for name, _ in STAGING_FIELDS]

STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])

STAGING_STRING_COLUMNS: list[str] = [n for n, t in STAGING_FIELDS if isinstance(t, T.StringType)]

# Header names of the landed CSV files, in file order.
CSV_HEADER = (
    "Row_ID,Order_ID,Order_Date,Ship_Date,Ship_Mode,Customer_ID,Customer_Name,Segment,"
    "Country,City,State,Postal_Code,Region,Product_ID,Category,Sub_Category,Product_Name,"
    "Sales,Quantity,Discount,Profit"
)

# Customer location: the grouping of the customer dimension.
CUSTOMER_LOCATION = ["customer_id", "country", "city", "state", "postal_code", "region"]

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region",
]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "category", "sub_category", "product_name"]
DIM_DATE_COLUMNS = [
    "date_key", "calendar_date", "year", "quarter", "month", "month_name",
    "day_of_month", "day_of_week", "week_of_year",
]
FACT_COLUMNS = [
    "sales_key", "order_id", "row_id", "order_date_key", "ship_date_key",
    "customer_key", "product_key", "ship_mode", "sales", "quantity", "discount",
    "profit", "profit_missing_flag", "margin_pct", "extreme_loss_flag",
]

# Ordering of the fact's dense line key.
FACT_KEY_ORDER = [
    "row_id", "order_id", "order_date_key", "ship_date_key", "customer_key",
    "product_key", "ship_mode", "sales", "quantity", "discount", "profit",
]

STAGING_TABLE = "staging_sales"
TABLE_NAMES = [STAGING_TABLE, "dim_customer", "dim_product", "dim_date", "fact_sales"]

# Declared constraints of the warehouse: (table, rule, column, limit).
# Text limits: customer_name 100, product_name 200, every other staging text 50;
# the calendar's month name 20.
_TEXT_LIMITS = {"customer_name": 100, "product_name": 200}

CONSTRAINT_RULES: list[tuple[str, str, str, int | None]] = (
    [("dim_customer", "not_null", c, None) for c in ("customer_key", "customer_id")]
    + [("dim_customer", "unique", "customer_key", None)]
    + [("dim_product", "not_null", c, None) for c in ("product_key", "product_id")]
    + [("dim_product", "unique", c, None) for c in ("product_key", "product_id")]
    + [("dim_date", "not_null", c, None) for c in DIM_DATE_COLUMNS]
    + [("dim_date", "unique", "date_key", None), ("dim_date", "max_length", "month_name", 20)]
    + [
        ("fact_sales", "not_null", c, None)
        for c in (
            "sales_key", "order_id", "order_date_key", "ship_date_key",
            "customer_key", "product_key", "profit_missing_flag", "extreme_loss_flag",
        )
    ]
    + [("fact_sales", "unique", "sales_key", None)]
    + [(STAGING_TABLE, "max_length", c, _TEXT_LIMITS.get(c, 50)) for c in STAGING_STRING_COLUMNS]
)

DEFAULT_LOSS_THRESHOLD = "-1000.00"

# What each column of the stored tables means.
COLUMN_DESCRIPTIONS = {
    "row_id": "Line number assigned by the source system",
    "order_id": "Order number, shared by the lines of one order",
    "order_date": "Day of the order",
    "ship_date": "Day of the shipment",
    "ship_mode": "Shipping service",
    "customer_id": "Customer number of the source system",
    "customer_name": "Name of the person or firm",
    "segment": "Market segment of the customer",
    "country": "Country of delivery",
    "city": "City of delivery",
    "state": "State of delivery",
    "postal_code": "Postal code of delivery, with leading zeros",
    "region": "Sales region of the delivery location",
    "product_id": "Product number of the source system",
    "category": "Product category",
    "sub_category": "Product group within its category",
    "product_name": "Product name",
    "sales": "Revenue of the line after discount",
    "quantity": "Units sold",
    "discount": "Discount as a fraction of the list price",
    "profit": "Profit of the line; negative for a loss, null if not delivered",
    "reasons": "Why the line was set aside",
    "customer_key": "Key of a customer at one delivery location",
    "product_key": "Key of a product",
    "date_key": "Day as the number yyyyMMdd",
    "calendar_date": "Day",
    "year": "Calendar year",
    "quarter": "Quarter of the year, 1 to 4",
    "month": "Month of the year, 1 to 12",
    "month_name": "English name of the month",
    "day_of_month": "Day of the month, 1 to 31",
    "day_of_week": "Day of the week, from Sunday (1) to Saturday (7)",
    "week_of_year": "Week of the year; weeks start on Sunday and week 1 has 1 January",
    "sales_key": "Key of a fact line",
    "order_date_key": "Day of the order, a date_key",
    "ship_date_key": "Day of the shipment, a date_key",
    "profit_missing_flag": "1 if profit is null, else 0",
    "margin_pct": "Profit as a fraction of sales, null without sales",
    "extreme_loss_flag": "1 if the line loses at least the threshold, else 0",
    "file_name": "Landed file",
    "line_no": "Line number within the file, from 1",
    "line": "Text of the line",
    "source": "Feed that delivered the row",
}
