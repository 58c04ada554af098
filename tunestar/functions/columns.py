"""Column expressions used by the star build and the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen,
and all return null for null input unless stated otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band bounds: below LOW is 'Low-cost', LOW..HIGH inclusive is 'Standard',
# anything else (null included) is 'Premium'.
PRICE_LOW = Decimal("0.99")
PRICE_HIGH = Decimal("1.99")

# Genre names (exact text) that the store classes as television content.
TV_GENRES = ["TV Shows", "Science Fiction", "Drama", "Comedy", "Sci Fi & Fantasy",
             "Soundtrack"]


def price_band(price: Column) -> Column:
    """'Low-cost', 'Standard' or 'Premium' for a decimal list price."""
    low = F.lit(PRICE_LOW).cast("decimal(10,2)")
    high = F.lit(PRICE_HIGH).cast("decimal(10,2)")
    return (F.when(price < low, "Low-cost")
            .when(price.between(low, high), "Standard")
            .otherwise("Premium"))


def genre_class(genre_name: Column) -> Column:
    """'TV' for the television genres, otherwise 'MUSIC' (null included)."""
    return F.when(genre_name.isin(TV_GENRES), "TV").otherwise("MUSIC")


def time_of_day(ts: Column) -> Column:
    """Wall-clock time 'HH:MM:SS' of a timestamp, independent of the session zone.

    Built from the clock fields rather than a date pattern so a zoneless
    timestamp is never shifted; fractions of a second are dropped.
    """
    return F.when(ts.isNotNull(),
                  F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts),
                                  F.floor(F.second(ts)).cast("int")))


def hour_12(ts: Column) -> Column:
    """Hour on the twelve-hour clock: 0 becomes 12, 13-23 lose 12."""
    return ((F.hour(ts) + 11) % 12 + 1).cast("bigint")


def am_pm(ts: Column) -> Column:
    """'AM' before noon, otherwise 'PM'."""
    return F.when(F.hour(ts) < 12, "AM").when(F.hour(ts) >= 12, "PM")


def weekday_name(d: Column, as_written: bool = False) -> Column:
    """English day name of a date.

    ``as_written=True`` gives the name of the following day, the legacy
    labelling that counted the weekday number from Sunday = 0 but named
    number 1 Monday.
    """
    day = F.date_add(d, 1) if as_written else d
    return F.date_format(day, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(d).cast("bigint")


def line_amount(unit_price: Column, quantity: Column) -> Column:
    """Exact line revenue, decimal price times integer quantity."""
    return unit_price * quantity


def exact_mean(c: Column) -> Column:
    """Mean of a decimal column as a double: exact decimal sum over the count.

    Summing in decimal and dividing once keeps the result independent of the
    order rows arrive in; nulls are ignored and an all-null group gives null.
    """
    return F.sum(c).cast("double") / F.count(c)


# Month number (1-12) to its English name.
MONTH_LABELS = {1: "January", 2: "February", 3: "March", 4: "April", 5: "May", 6: "June",
                7: "July", 8: "August", 9: "September", 10: "October", 11: "November",
                12: "December"}

# The legacy weekday labels: weekday number counted from Sunday = 0, plus one,
# named from Monday. Every name comes out one day late.
LEGACY_WEEKDAY_LABELS = {1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday",
                         5: "Friday", 6: "Saturday", 7: "Sunday"}


def day_of_week(ts: Column) -> Column:
    """Weekday number 0-6 with Sunday = 0."""
    return (F.dayofweek(ts) - 1).cast("bigint")


def label_codes(code: Column, mapping: dict) -> Column:
    """The label of each code in ``mapping``; codes outside it (and null) give null."""
    out = None
    for key, label in mapping.items():
        out = (F.when(code == key, label) if out is None
               else out.when(code == key, label))
    return out
