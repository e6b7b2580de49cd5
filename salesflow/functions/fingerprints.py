"""Row fingerprints and the normal form used to find near duplicates."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator placed between values in the joined-text fingerprint.
CONCAT_SEPARATOR = "||"


def concat_sha256(columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined by ``||``.

    This is the fingerprint the duplicate check logs. It is ambiguous: NULLs are skipped and
    separators are not escaped, so ``('a', NULL)`` and ``(NULL, 'a')`` share a digest. Use it
    to report, never to delete.
    """
    return F.sha2(F.concat_ws(CONCAT_SEPARATOR, *[F.col(c) for c in columns]), 256)


def json_sha256(columns: Sequence[str]) -> Column:
    """SHA-256 of the values written as one JSON object with NULL kept as ``null``.

    Keys keep the column order and strings are escaped by the JSON rules, so two rows share
    a digest exactly when all their values are equal.
    """
    obj = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.sha2(obj, 256)


def _normalize_value(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, then full lower case; NULL stays NULL."""
    return values.map(_normalize_value, na_action="ignore")


# White space as Python's str.strip() sees it: Unicode White_Space plus the four ASCII
# separators 0x1C-0x1F.
_SPACE = r"[\s\x1C-\x1F]"
_TRIM = f"(?U)^{_SPACE}+|{_SPACE}+$"

# ICU4J, which Spark 4 ships for collations, has a static NFC composer that ``reflect`` can
# call per row on the JVM.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


_ICU_BY_APP: dict[str, bool] = {}


def _icu_available(spark) -> bool:
    """Whether ICU's composer can be called, checked once per Spark application."""
    app = spark.sparkContext.applicationId
    if app not in _ICU_BY_APP:
        try:
            probe = F.call_function("reflect", F.lit(_ICU_NORMALIZER), F.lit("compose"), F.lit("e"), F.lit(False))
            spark.range(1).select(probe).first()
            _ICU_BY_APP[app] = True
        except Exception:
            _ICU_BY_APP[app] = False
    return _ICU_BY_APP[app]


def jvm_normal_form(c: Column) -> Column:
    """``normal_form`` on the JVM: ICU NFC, white space trimmed, then lower case."""
    icu = F.call_function("reflect", F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))
    # NFC leaves ASCII text unchanged, so only other values pay for the ICU call.
    composed = F.when(c.rlike(r"^[\x00-\x7F]*$"), c).when(c.isNotNull(), icu)
    return F.lower(F.regexp_replace(composed, _TRIM, ""))


def with_normal_forms(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Add the normal form of each of ``columns`` as ``names``, in one projection.

    The normal form is computed on the JVM when ICU is on the classpath (it ships with
    Spark 4); otherwise it falls back to the Arrow-batched pandas UDF ``normal_form``.
    """
    form = jvm_normal_form if _icu_available(df.sparkSession) else normal_form
    return df.select("*", *[form(F.col(f"`{c}`")).alias(n) for c, n in zip(columns, names)])
