"""Value-level expressions: masking, money and order-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"

# Order times accepted at ingest: ISO-8601 with 'T', optional fraction of up
# to six digits and a zone ('Z' or +HH:MM / -HH:MM), or a space-separated
# date-time without zone that is read as UTC.
ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
SPACE_NO_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(c: str | Column) -> Column:
    """Parse order-time text to a UTC timestamp; anything else gives NULL.

    Impossible dates (month 13, 30 February, year 0000) and malformed text
    give NULL rather than an error, whatever the session's ANSI setting.
    The result does not depend on the session time zone.
    """
    s = _col(c)
    zoned = F.when(s.rlike(ISO_WITH_ZONE), s).when(
        s.rlike(SPACE_NO_ZONE), F.concat(F.regexp_replace(s, " ", "T"), F.lit("Z"))
    )
    valid_year = F.substring(s, 1, 4) != F.lit("0000")
    return F.when(valid_year, F.try_to_timestamp(zoned)).cast("timestamp")


def mask_prefix(c: str | Column, keep: int = 3, marker: str = MASK) -> Column:
    """First ``keep`` code points followed by ``marker``; NULL stays NULL.

    Names of ``keep`` or fewer code points are shown whole before the marker.
    """
    return F.concat(F.substring(_col(c), 1, keep), F.lit(marker))


def mask_hidden_short(c: str | Column, keep: int = 3, marker: str = MASK) -> Column:
    """Like :func:`mask_prefix`, but a value of ``keep`` or fewer code points is
    replaced by ``marker`` alone, so no value is ever shown in full."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(F.char_length(col) <= keep, F.lit(marker))
        .otherwise(F.concat(F.substring(col, 1, keep), F.lit(marker)))
    )


def mask_when(c: str | Column, condition: Column, masked: Column | None = None) -> Column:
    """Mask ``c`` where ``condition`` holds; show it unchanged elsewhere."""
    col = _col(c)
    return F.when(condition, masked if masked is not None else mask_prefix(col)).otherwise(col)


def money(c: str | Column) -> Column:
    """A double amount as ``DECIMAL(18,2)``, rounded half up; NULL if not finite."""
    return _col(c).try_cast("decimal(18,2)")


def money_text(c: str | Column) -> Column:
    """Amount written with exactly two decimals and no exponent, ``''`` for NULL."""
    return F.coalesce(_col(c).try_cast("decimal(38,2)").cast("string"), F.lit(""))
