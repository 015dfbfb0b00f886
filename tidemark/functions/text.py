"""Strict conversions between feed strings and typed values. Invalid input is null, not an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column

DAY_FIRST = "d-M-yyyy"
MONTH_FIRST = "M/d/yyyy"
ISO = "yyyy-MM-dd"
ISO_WITH_TIME = "yyyy-MM-dd[ HH:mm:ss]"

_YEAR = "((?!0000)[0-9]{4})"
_TIME = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?: ?(?:[AaPp][Mm]|Z|[+-][0-9:]{2,5}))?"

# Maps each date format to its regex and a replacement that reorders the groups as year-month-day.
_DATE_LAYOUTS = {
    DAY_FIRST: ("([0-9]{1,2})-([0-9]{1,2})-" + _YEAR, "$3-$2-$1"),
    MONTH_FIRST: ("([0-9]{1,2})/([0-9]{1,2})/" + _YEAR, "$3-$1-$2"),
    ISO: (_YEAR + "-([0-9]{2})-([0-9]{2})", "$1-$2-$3"),
    ISO_WITH_TIME: (_YEAR + "-([0-9]{2})-([0-9]{2})(?: " + _TIME + ")?", "$1-$2-$3"),
}


def _normalize_date_string(text: Column, fmt: str) -> Column:
    """Normalize ``text`` to year-month-day, or return null if it doesn't match ``fmt``."""
    pattern, replacement = _DATE_LAYOUTS[fmt]
    anchored = rf"\A{pattern}\z"
    normalized = F.when(
        text.rlike(anchored), F.regexp_replace(text, anchored, replacement)
    )
    if fmt != DAY_FIRST:
        return normalized
    # Nearly all dates in the largest feed are zero-padded, and slicing those is twice as fast.
    fast_path = F.concat(
        F.substring(text, 7, 4), F.substring(text, 3, 4), F.substring(text, 1, 2)
    )
    return F.when(text.rlike(r"\A\d\d-\d\d-[1-9]\d\d\d\z"), fast_path).otherwise(
        normalized
    )


def parse_date(text: Column | str, *formats: str) -> Column:
    """Parse ``text`` as a valid date using the first matching format (default: all supported).

    Input is not trimmed, and the result is independent of the session time zone and parser policy.
    """
    unknown = set(formats) - set(_DATE_LAYOUTS)
    if unknown:
        raise ValueError(
            f"Unknown date layouts {sorted(unknown)}; use {list(_DATE_LAYOUTS)}"
        )
    candidates = [
        _normalize_date_string(as_column(text), fmt) for fmt in formats or _DATE_LAYOUTS
    ]
    return F.coalesce(*candidates).try_cast("date")


def format_date(date: Column | str, pattern: str = ISO) -> Column:
    """Format a date using a Spark datetime pattern."""
    return F.date_format(date, pattern)


def parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional fractional part. Signs, commas and exponents yield null."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *[0-9]+(?:\.[0-9]+)? *\z"), text.try_cast("double"))


def resource_url(base_url: str, code: Column | str) -> Column:
    """Build the URL of the resource ``code`` under ``base_url``."""
    return F.concat(F.lit(base_url.rstrip("/") + "/"), as_column(code).cast("string"))
