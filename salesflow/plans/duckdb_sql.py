"""Building blocks of the DuckDB SQL that states what the queries return; the tests compare.

DuckDB's ``%y`` maps 69-99 to the 1900s and its ``strptime`` accepts unpadded fields, so
the strict order-time rule is spelled out: the exact shape first, then a four-digit year.
"""

from __future__ import annotations


def order_time_sql(column: str = "order_date") -> str:
    """DuckDB expression: ``column`` read strictly as MM/dd/yy HH:mm, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime('20' || substr({column}, 7, 2) || '-' || substr({column}, 1, 2) || '-' "
        f"|| substr({column}, 4, 2) || ' ' || substr({column}, 10, 5), '%Y-%m-%d %H:%M') END"
    )


def report_month_sql(column: str = "order_date") -> str:
    """DuckDB expression: yyyy-MM of the strictly parsed order time."""
    return f"strftime({order_time_sql(column)}, '%Y-%m')"


def audit_time_sql(column: str, separator: str) -> str:
    """DuckDB expression: an audit time stamp with an optional fraction, else NULL."""
    sep = "T" if separator == "T" else " "
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{sep}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN try_strptime(replace({column}, 'T', ' ') || CASE WHEN contains({column}, '.') THEN '' ELSE '.0' END, "
        f"'%Y-%m-%d %H:%M:%S.%f') END"
    )


DATA = "order_id, product, quantity_ordered, price_each, order_date, purchase_address"
