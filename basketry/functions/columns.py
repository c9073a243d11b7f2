"""Column expressions that every job uses the same way.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed through projections by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The batch date of a feed file is the path text after this marker, up to the
# next "/". Files outside any batch folder have no marker and get "".
BATCH_DATE_PATTERN = r"ingestion_date=([^/]*)"

# Order dates are accepted only in this shape, once surrounding white space is
# removed; anything else (other layouts, impossible days) is an unknown date.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Characters removed from both ends of an order date before it is read.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_date(path: str | Column = "source_file") -> Column:
    """Batch date of a feed row, taken from its file path; '' when absent."""
    return F.regexp_extract(_col(path), BATCH_DATE_PATTERN, 1)


def is_iso_batch_date(text: str | Column) -> Column:
    """True when a batch-date text is a real calendar date in yyyy-MM-dd."""
    c = _col(text)
    return c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, ISO_DATE_FORMAT).isNotNull()


def order_day(text: str | Column = "order_date") -> Column:
    """Typed order date: the trimmed text if it is a real yyyy-MM-dd date, else NULL.

    The shape check rejects layouts such as 06/01/2025 or single-digit
    months; the cast then rejects impossible days such as 2025-02-30, and as
    a ``try_cast`` it gives NULL instead of failing a job under ANSI mode.
    A plain cast is about twice as fast as parsing with a format pattern, and
    every line is checked, so the shape is told from a few characters: with the
    dashes in place and a digit at the end, the cast takes nothing but digits.
    """
    trimmed = F.btrim(_col(text), F.lit(WHITE_SPACE))
    shaped = (
        (F.length(trimmed) == 10)
        & (F.substring(trimmed, 5, 1) == "-")
        & (F.substring(trimmed, 8, 1) == "-")
        & F.substring(trimmed, 10, 1).between("0", "9")
    )
    return F.when(shaped, trimmed.try_cast("date"))


def weekday(day: str | Column = "order_date") -> Column:
    """Day of week of a date, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(day))


def is_clean_line(quantity: str | Column = "quantity") -> Column:
    """Filter condition: a sales line is kept when its quantity is positive.

    A NULL quantity gives NULL, which a filter drops. Kept as a bare
    comparison so that it is pushed down to the Parquet scan.
    """
    return _col(quantity) > 0


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Revenue of one line in double precision; NULL when the price is missing."""
    return _col(quantity).cast("double") * _col(price).cast("double")


def revenue_sum(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Aggregate: summed line revenue over lines with a price, 0 when none has one."""
    return F.coalesce(F.sum(line_revenue(quantity, price)), F.lit(0.0))
