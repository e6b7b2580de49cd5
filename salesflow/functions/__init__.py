"""Column expressions used across the package. All of them are built-in Spark expressions;
Unicode normalization, which Spark lacks, calls ICU on the JVM, with the Arrow-batched pandas
UDF ``normal_form`` as its fallback."""

from salesflow.functions.dates import (
    audit_time,
    error_log_time,
    order_date_only,
    parse_order_time,
    process_log_time,
    report_month,
)
from salesflow.functions.fingerprints import concat_sha256, json_sha256, normal_form
from salesflow.functions.values import is_plain_price, is_plain_quantity

__all__ = [
    "audit_time",
    "concat_sha256",
    "error_log_time",
    "is_plain_price",
    "is_plain_quantity",
    "json_sha256",
    "normal_form",
    "order_date_only",
    "parse_order_time",
    "process_log_time",
    "report_month",
]
