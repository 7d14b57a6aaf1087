"""Column-level helpers shared by every job: codes, money, time and text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time of the stores and card terminals.
PACIFIC = "America/Los_Angeles"

# Text layouts of device dates: card terminals, and register and online uploads.
GATEWAY_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"
POS_DATE_FORMAT = "MMM d, yyyy h:mm:ss a"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Text or number to ``decimal(12,2)``, rounded half up; unparsable gives NULL."""
    return col(c).try_cast("decimal(12,2)")


def money0(c: str | Column) -> Column:
    """Money with NULL counted as zero."""
    return F.coalesce(money(c), F.lit(0).cast("decimal(12,2)"))


def as_money(c: Column) -> Column:
    """Cast a computed decimal (a sum or difference) back to the money type."""
    return c.cast("decimal(12,2)")


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL, so it never joins or groups as a key."""
    c = col(c)
    return F.when(F.length(c) > 0, c)


def upper_code(c: str | Column) -> Column:
    """Codes compare case-insensitively and without surrounding spaces."""
    return F.upper(F.trim(col(c)))


def parse_local(c: str | Column, fmt: str, zone: str = PACIFIC) -> Column:
    """Local wall-clock text in layout ``fmt`` read in ``zone`` to an instant; else NULL."""
    return F.try_to_timestamp(F.concat(col(c), F.lit(f" {zone}")), F.lit(f"{fmt} VV"))


def parse_device_time(c: str | Column, zone: str = PACIFIC) -> Column:
    """Register and online dates: ``MMM d, yyyy h:mm:ss a`` or ``MM/dd/yyyy hh:mm:ss a``
    in ``zone``, or ISO-8601 with its offset."""
    c = col(c)
    iso = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}T"), F.try_to_timestamp(c))
    return F.coalesce(
        parse_local(c, POS_DATE_FORMAT, zone),
        parse_local(c, GATEWAY_DATE_FORMAT, zone),
        iso,
    )


def gateway_day(c: str | Column) -> Column:
    """The local calendar day of a card-terminal date (its date part)."""
    return F.try_to_date(F.substring(col(c), 1, 10), "MM/dd/yyyy")


def local_instant(value: str | dt.datetime, zone: str = PACIFIC) -> dt.datetime:
    """A wall-clock time in ``zone`` as an aware UTC datetime (for range bounds)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(zone))
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    """An instant literal that does not depend on the session time zone."""
    return F.expr(f"timestamp'{value.astimezone(dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S')}+00:00'")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")



def _epoch_day(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return _epoch_day(F.unix_seconds(col(c)))


def _shifted_seconds(c: str | Column, zone: str) -> Column:
    # from_utc_timestamp moves the instant so that its UTC rendering is the
    # wall clock in ``zone``; that shift does not involve the session zone.
    return F.unix_seconds(F.from_utc_timestamp(col(c), zone))


def local_date(c: str | Column, zone: str = PACIFIC) -> Column:
    """Calendar date of an instant in ``zone``, whatever the session time zone."""
    return _epoch_day(_shifted_seconds(c, zone))


def local_text(c: str | Column, zone: str = PACIFIC) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of an instant in ``zone``."""
    s = _shifted_seconds(c, zone)
    sod = F.pmod(s, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        _epoch_day(s).cast("string"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def month_start_utc(c: str | Column) -> Column:
    """First day of the instant's month in UTC."""
    return F.trunc(utc_date(c), "month")


def zero() -> Column:
    """Zero as money."""
    return F.lit(0).cast("decimal(12,2)")


def deposit_parts(c: str | Column) -> Column:
    """A bottle deposit as sent: a number, ``{val, is_taxable}``, or either wrapped
    once more as a JSON string, to ``struct<amount decimal(12,2), taxable boolean>``.

    A bare number is not taxable; text that is not JSON gives a NULL amount.
    """
    c = F.trim(col(c))
    # A JSON string value holding the real document is unwrapped first.
    inner = F.when(c.startswith('"'), F.get_json_object(F.concat(F.lit('{"v":'), c, F.lit("}")), "$.v")).otherwise(c)
    inner = F.trim(inner)
    is_obj = inner.startswith("{")
    flag = F.lower(F.trim(F.get_json_object(inner, "$.is_taxable")))
    return F.struct(
        F.when(is_obj, money(F.get_json_object(inner, "$.val"))).otherwise(money(inner)).alias("amount"),
        F.when(is_obj, F.coalesce(flag.isin("true", "1"), F.lit(False))).otherwise(F.lit(False)).alias("taxable"),
    )


# Ids derived from an upload and a position in it lie above this, or below zero; stored ids do neither.
DERIVED_IDS = 1 << 62
POSITIONS = 1 << 20


def derived_id(upload: str | Column, position: str | Column) -> Column:
    """A lasting id for the element at ``position`` of an upload, distinct from all stored ids.

    Upload numbers from 2^42 on leave no room for a fixed number of positions. Their ids are negative
    and give a position only the bits it needs, which serves numbers up to 2^62 for the first
    element, 2^60 for the next two, 2^58 for the next four and so on. An element without an id of its
    own fails the job instead of taking the id of another.
    """
    upload, position = col(upload), col(position)
    fits = F.when(position < POSITIONS, position).otherwise(
        F.raise_error(F.lit(f"an upload holds {POSITIONS} or more elements"))
    )
    near = F.lit(DERIVED_IDS) + upload * POSITIONS + fits

    # The zeros at the end of the id tell how many bits before them are the position.
    place = position.cast("bigint") + 1
    bits = F.length(F.bin(place)) - 1
    power = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
    far = -(((upload * power + place - power) * 2 + 1) * power)
    room = F.call_function("shiftright", F.lit(DERIVED_IDS), bits * 2)
    return F.when(upload < DERIVED_IDS // POSITIONS, near).when(upload < room, far).when(
        upload.isNotNull(), F.raise_error(F.lit("an upload's number is too large for the ids of its elements")).cast("bigint")
    )
