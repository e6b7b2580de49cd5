"""Names and labels shared by the job, its checks and its audit tables."""

from __future__ import annotations

# The six data columns of a raw order row, in table order.
DATA_COLUMNS = (
    "order_id",
    "product",
    "quantity_ordered",
    "price_each",
    "order_date",
    "purchase_address",
)

# The CSV header names of the sales_orders contract, in the same order as DATA_COLUMNS.
CSV_HEADER_NAMES = (
    "Order ID",
    "Product",
    "Quantity Ordered",
    "Price Each",
    "Order Date",
    "Purchase Address",
)

# Lineage columns that come with every raw order row; never part of the data.
LINEAGE_COLUMNS = ("source_file", "line_no")

# Columns the cleansing steps add to the data columns.
ORDER_TIME_COLUMN = "order_date_new"
REPORT_MONTH_COLUMN = "report_month"
ORDER_DATE_ONLY_COLUMN = "order_date_only"

# Audit labels written by the publish job: the job name, the two destinations and the
# step names, in the order the steps run.
PROCESS_NAME = "ETL ADLS"
DEST_DATAFRAME = "spark dataframe"
DEST_PARQUET = "spark parquet"
STEP_LOAD = "load csv from source"
STEP_MISSING_COLUMNS = "check missing_columns"
STEP_NULL_COLUMNS = "check null_columns"
STEP_REMOVE_DUPLICATE = "remove duplicate"
STEP_CHECK_DUPLICATES = "check duplicates"
STEP_CAST_ORDER_DATE = "cast order date"
STEP_MONTH = "convert to date only"
STEP_WRITE = "write parquet"

# Prefixes of the messages the quality steps store in the error log.
MSG_MISSING_COLUMNS = "Missing columns: "
MSG_NULL_COLUMNS = "Null columns: "
MSG_DUPLICATES = "Duplicate rows found: "

# Name of the main column contract in column_contracts.
SALES_CONTRACT = "sales_orders"


def table_column_name(header_name: str) -> str:
    """Column name of a CSV header name: lower case, spaces as underscores."""
    return header_name.lower().replace(" ", "_")
