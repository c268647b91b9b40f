"""Column expressions for publication dates, which a citation provides in up to three inconsistent formats.

* ``ArticleDate``: the electronic publication date, with numeric fields.
* ``PubDate``: the issue date, with a month name or a season, and often no day.
* ``MedlineDate``: the issue date as free text, such as ``2003 Oct-Nov``.

The normalised table maps month *names* only, so numeric months become ``01``, and it does not validate dates.
Downstream consumers depend on those strings. Use ``numeric_months=True`` or ``calendar_date`` to get the
actual month.
"""

import contextlib
import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    lpad,
    regexp_extract,
    translate,
    try_to_timestamp,
    unix_micros,
    when,
)

from citeflow.functions.fields import ARTICLE_DATE, ISSUE_DATE
from citeflow.functions.text import ColumnOrName, as_column, first_match, recode

# Source struct for each date kind, ordered from most to least precise.
DATE_KINDS = {
    "ArticleDate": ARTICLE_DATE,
    "PubDate": ISSUE_DATE,
    "MedlineDate": ISSUE_DATE,
}

# Month abbreviations and seasons as spelled in citations. Each season maps to its first month.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
SEASON_START_MONTHS = {
    "Spring": "03",
    "Summer": "06",
    "Autumn": "09",
    "Fall": "09",
    "Winter": "12",
}
NAMED_MONTHS = {
    name: f"{number:02}" for number, name in enumerate(MONTH_NAMES, start=1)
}
NUMBERED_MONTHS = {
    f"{number:0{width}}": f"{number:02}" for number in range(1, 13) for width in (1, 2)
}

# Patterns for the year, month or season, and day in a free-text date like "2000 Dec 23-30". The first match is used.
FREE_TEXT_YEAR_PATTERN = r"\d{4}"
FREE_TEXT_MONTH_PATTERN = r".... (\w+)"
FREE_TEXT_DAY_PATTERN = r".... ... (\d\d)"

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_MICROSECONDS_PER_DAY = 86_400_000_000


def format_date(date: ColumnOrName, kind: str, numeric_months: bool = False) -> Column:
    """Format a date struct as ``year-month-day``. An unknown month or day becomes ``01``; a missing year gives null."""
    if kind not in DATE_KINDS:
        raise ValueError(
            f"unknown kind of date {kind!r}; expected one of {', '.join(DATE_KINDS)}"
        )
    date = as_column(date)
    year, *rest = (
        _extract_free_text_parts(date)
        if kind == "MedlineDate"
        else _extract_structured_parts(date, kind, numeric_months)
    )
    return concat(
        year, lit("-"), concat_ws("-", *(coalesce(part, lit("01")) for part in rest))
    )


def _extract_structured_parts(
    date: Column, kind: str, numeric_months: bool
) -> tuple[Column, Column, Column]:
    month = recode(
        date["month"].cast("string"),
        NAMED_MONTHS | NUMBERED_MONTHS if numeric_months else NAMED_MONTHS,
    )
    if kind == "PubDate":
        month = coalesce(month, recode(date["season"], SEASON_START_MONTHS))
    return date["year"].cast("string"), month, lpad(date["day"].cast("string"), 2, "0")


def _extract_free_text_parts(date: Column) -> tuple[Column, Column, Column]:
    text = date["medlinedate"]
    month = recode(
        regexp_extract(text, FREE_TEXT_MONTH_PATTERN, 1),
        NAMED_MONTHS | SEASON_START_MONTHS,
    )
    return (
        first_match(text, FREE_TEXT_YEAR_PATTERN),
        month,
        first_match(text, FREE_TEXT_DAY_PATTERN, 1),
    )


def format_dates_by_kind(numeric_months: bool = False) -> dict[str, Column]:
    """Return a citation's formatted date for each date kind, most precise first."""
    return {
        kind: format_date(path, kind, numeric_months)
        for kind, path in DATE_KINDS.items()
    }


def publish_date(numeric_months: bool = False) -> Column:
    """Return the most precise publication date available, as a string."""
    return coalesce(*format_dates_by_kind(numeric_months).values())


def calendar_date() -> Column:
    """Return the most precise publication date as a date column, or null if that date is invalid."""
    return parse_iso_date(publish_date(numeric_months=True))


def publication_year() -> Column:
    """Return the publication year as a number, or null if it is missing."""
    free_text_year = first_match(
        f"{ISSUE_DATE}.medlinedate", FREE_TEXT_YEAR_PATTERN
    ).cast("bigint")
    return coalesce(f"{ARTICLE_DATE}.year", f"{ISSUE_DATE}.year", free_text_year)


def publication_year_text() -> Column:
    """Return the year string used in the normalised table, with ``''`` for a free-text date that has no year."""
    structured_year = coalesce(f"{ARTICLE_DATE}.year", f"{ISSUE_DATE}.year").cast(
        "string"
    )
    return coalesce(
        structured_year,
        regexp_extract(f"{ISSUE_DATE}.medlinedate", FREE_TEXT_YEAR_PATTERN, 0),
    )


def year_range_aggs() -> tuple[Column, Column]:
    """Return min and max aggregates of ``year``, aliased as ``first_year`` and ``last_year``."""
    return F.min("year").alias("first_year"), F.max("year").alias("last_year")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    return regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def date_from_parts(date: ColumnOrName) -> Column:
    """Convert a ``year``, ``month``, ``day`` struct to a date, or null if invalid or outside the years 1 to 9999."""
    return parse_iso_date(
        format_string(
            "%04d-%02d-%02d",
            *(as_column(date)[part] for part in ("year", "month", "day")),
        )
    )


def parse_timestamp(text: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse a string as a timestamp, returning null if it does not match ``pattern``."""
    return try_to_timestamp(text, lit(pattern))


def period_start(bound: ColumnOrName) -> Column:
    """Return the first day of a ``yyyy`` or ``yyyy/MM/dd`` search bound, or null for any other format."""
    return _parse_bound_date(as_column(bound), "-01-01")


def period_end(bound: ColumnOrName) -> Column:
    """Return the last day of a ``yyyy`` or ``yyyy/MM/dd`` search bound, or null for any other format."""
    return _parse_bound_date(as_column(bound), "-12-31")


def _parse_bound_date(bound: Column, month_day_suffix: str) -> Column:
    date_from_year = concat(bound, lit(month_day_suffix)).try_cast("date")
    exact_date = parse_iso_date(translate(bound, "/", "-"))
    return when(bound.rlike(r"^\d{4}\z"), date_from_year).when(
        ~bound.contains("-"), exact_date
    )


def year_and_date() -> dict[str, Column]:
    """Return the expressions for a citation's ``year`` and ``calendar_date`` columns."""
    return {"year": publication_year(), "calendar_date": calendar_date()}


def published_between(start: str, end: str) -> Column:
    """Return whether the ``year_and_date`` columns fall within inclusive ``yyyy`` or ``yyyy/MM/dd`` bounds.

    A year-only bound is compared with ``year``, so it also matches citations whose full date is invalid.
    """
    (start_col, lower_bound), (end_col, upper_bound) = _get_comparison_operands(
        start
    ), _get_comparison_operands(end)
    return (start_col >= lower_bound) & (end_col <= upper_bound)


def _get_comparison_operands(bound: str) -> tuple[Column, int | datetime.date]:
    first_day, last_day = parse_bound_range(bound)
    return (
        (col("calendar_date"), first_day)
        if first_day == last_day
        else (col("year"), first_day.year)
    )


def parse_bound_range(bound: str) -> tuple[datetime.date, datetime.date]:
    """Return the first and last day of a ``yyyy`` or ``yyyy/MM/dd`` search bound. Raise ``ValueError`` if invalid."""
    with contextlib.suppress(ValueError):
        if re.fullmatch(r"[0-9]{4}", bound):
            return datetime.date(int(bound), 1, 1), datetime.date(int(bound), 12, 31)
        if re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", bound):
            return (datetime.date.fromisoformat(bound.replace("/", "-")),) * 2
    raise ValueError(
        f"a date bound must be a year yyyy or a real day yyyy/MM/dd, not {bound!r}"
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / _MICROSECONDS_PER_DAY).cast("int")
    )
