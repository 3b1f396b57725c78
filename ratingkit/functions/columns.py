"""Column expression builders shared by the operators.

Everything here returns a :class:`pyspark.sql.Column`, so the work stays inside
whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The half-star rating scale: 0.5, 1, 1.5, ..., 5.
HALF_STAR_SCALE = tuple(i / 2 for i in range(1, 11))

# Outer white space stripped from delivered lines: space, tab, CR and LF.
OUTER_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"

# Byte-order mark that may open a delivered text file.
BYTE_ORDER_MARK = "\ufeff"

# "\\z" is the very end; "$" would also match before a final line terminator.
UNSIGNED_INT_PATTERN = r"^[0-9]+\z"
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
UNSIGNED_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, CRs and LFs (nothing else)."""
    return F.regexp_replace(col_of(c), OUTER_WHITESPACE, "")


def drop_byte_order_mark(c: str | Column) -> Column:
    """Remove one leading U+FEFF, if present."""
    c = col_of(c)
    return F.when(c.startswith(BYTE_ORDER_MARK), c.substr(F.lit(2), F.length(c))).otherwise(c)


def unsigned_bigint(text: str | Column) -> Column:
    """Parse an unsigned decimal integer that fits a signed 64-bit value, else NULL."""
    text = col_of(text)
    return F.when(text.rlike(UNSIGNED_INT_PATTERN), text.try_cast("bigint"))


def signed_bigint(text: str | Column) -> Column:
    """Parse an optionally signed decimal integer that fits 64 bits, else NULL."""
    text = col_of(text)
    return F.when(text.rlike(SIGNED_INT_PATTERN), text.try_cast("bigint"))


def unsigned_decimal(text: str | Column) -> Column:
    """Parse an unsigned decimal number such as ``4``, ``4.0`` or ``4.5``, else NULL."""
    text = col_of(text)
    return F.when(text.rlike(UNSIGNED_DECIMAL_PATTERN), text.try_cast("double"))


def signed_decimal(text: str | Column) -> Column:
    """Parse a decimal number with optional sign and fraction, else NULL."""
    text = col_of(text)
    return F.when(text.rlike(SIGNED_DECIMAL_PATTERN), text.try_cast("double"))


def year_of_epoch(seconds: str | Column) -> Column:
    """Calendar year (UTC) of epoch seconds; NULL for a time too far off for a date."""
    return F.year(F.date_from_unix_date(F.floor(col_of(seconds) / 86400).try_cast("int")))


def is_half_star(rating: str | Column) -> Column:
    """True when the rating is one of 0.5, 1, ..., 5; false for NULL, NaN and off-scale."""
    rating = col_of(rating)
    return F.coalesce(rating.isin(*HALF_STAR_SCALE), F.lit(False))


def is_valid_rating_row(user: str = "userId", movie: str = "movieId",
                        rating: str = "rating", timestamp: str = "timestamp") -> Column:
    """A typed rating row that can enter the models: ids and time present, rating on scale."""
    return (F.col(user).isNotNull() & F.col(movie).isNotNull() & F.col(timestamp).isNotNull()
            & is_half_star(rating))


def release_year(title: str | Column) -> Column:
    """Year from the four characters before a title's last character.

    Takes characters ``max(1, L-4)`` to ``L-1`` (1-based code points, ``L`` the
    length) and reads them as a plain decimal integer; anything else is NULL.
    ``'A (1995)'`` gives 1995, ``'A (1995) '`` and ``'Up'`` give NULL and
    ``'1995'`` gives 199.
    """
    title = col_of(title)
    length = F.length(title)
    start = F.greatest(F.lit(1), length - 4)
    piece = title.substr(start, length - start)
    return F.when(piece.rlike(UNSIGNED_INT_PATTERN), piece.try_cast("int"))


def squared_error(label: str | Column, prediction: str | Column) -> Column:
    diff = col_of(label) - col_of(prediction)
    return diff * diff


def rmse_agg(label: str | Column, prediction: str | Column) -> Column:
    """Aggregate RMSE that is NULL when any error is missing (never a silent subset)."""
    err = squared_error(label, prediction)
    return F.when(F.count(err) == F.count(F.lit(1)), F.sqrt(F.avg(err)))


def mean_or_null(value: str | Column) -> Column:
    """Aggregate mean that is NULL when any input is NULL, as an unguarded mean is."""
    value = col_of(value)
    return F.when(F.count(value) == F.count(F.lit(1)), F.avg(value))


def histogram_bin(x: str | Column, width: Column, lowest: Column) -> Column:
    """Index ``k`` of the bin ``((k - 0.5) w, (k + 0.5) w]`` holding ``x``.

    The first bin (that of the series minimum ``lowest``) is also closed on the
    left; ``1e-8`` absorbs rounding at the right edge.
    """
    x = col_of(x)
    return F.greatest(F.ceil(x / width - 0.5 - 1e-8), F.floor(lowest / width + 0.5))


def stepped_range(start: float, stop: float, step: float) -> Column:
    """Array column ``start, start + step, ..., stop`` (inclusive, like a lambda grid)."""
    if step <= 0:
        raise ValueError("step must be positive")
    count = int(round((stop - start) / step))
    return F.transform(F.sequence(F.lit(0), F.lit(count)),
                       lambda i: F.lit(float(start)) + i.cast("double") * F.lit(float(step)))
