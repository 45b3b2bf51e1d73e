"""From parsed feed records to identity rows ``(UUID, key, Value)``.

A record's partner code is its ``partnerNumber`` read as an integer.  Records
without a usable code, and those of excluded partners, are dropped; the
remaining codes are recoded to their identity key text.  Nothing is trimmed or
deduplicated: a link repeated in the feed gives repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions.text import EXCLUDED_PARTNER_CODES, partner_code, partner_key
from daylake.sources.feed import MALFORMED, RECORD

IDENTITY_COLUMNS = ("UUID", "key", "Value")

# Reasons a feed line yields no identity row.
REJECT_EMPTY, REJECT_MALFORMED, REJECT_NO_CODE, REJECT_EXCLUDED = (
    "empty", "malformed", "no_code", "excluded_partner")


def with_partner_code(records: DataFrame) -> DataFrame:
    return records.withColumn("code", partner_code("partnerNumber"))


def exclude_partners(records: DataFrame, codes=EXCLUDED_PARTNER_CODES) -> DataFrame:
    """Drop records of excluded partners, and those whose code is null."""
    code = F.col("code") if "code" in records.columns else partner_code("partnerNumber")
    return records.where(code.isNotNull() & ~code.isin(*codes))


def recode_partners(records: DataFrame) -> DataFrame:
    """Replace ``partnerNumber`` with its identity key text."""
    code = F.col("code") if "code" in records.columns else None
    return records.withColumn("partnerNumber", partner_key("partnerNumber", code))


def project_identity(records: DataFrame, *extra: str) -> DataFrame:
    """``trackId, partnerNumber, partnerCookie`` as ``UUID, key, Value``."""
    return records.select(F.col("trackId").alias("UUID"), F.col("partnerNumber").alias("key"),
                          F.col("partnerCookie").alias("Value"), *extra)


def identity_rows(parsed: DataFrame, *extra: str) -> DataFrame:
    """Identity rows of parsed feed lines (see ``daylake.sources.feed``)."""
    records = with_partner_code(parsed.where(F.col("status") == RECORD))
    return project_identity(recode_partners(exclude_partners(records)), *extra)


def reject_reason(parsed: DataFrame) -> Column:
    """Why a parsed line gives no identity row; null when it gives one."""
    code = partner_code("partnerNumber")
    return (F.when(F.col("status") == REJECT_EMPTY, F.lit(REJECT_EMPTY))
            .when(F.col("status") == MALFORMED, F.lit(REJECT_MALFORMED))
            .when(code.isNull(), F.lit(REJECT_NO_CODE))
            .when(code.isin(*EXCLUDED_PARTNER_CODES), F.lit(REJECT_EXCLUDED)))
