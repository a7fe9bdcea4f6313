"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text that a number may be written as: optional sign, digits, optional fraction.
SIGNED_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Numeric text accepted by the lenient integer casts (outer blanks allowed).
NUMERIC_PATTERN = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
# A date written yyyy-mm-dd or yyyy/mm/dd, one separator style per value.
DATE_PATTERN = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"
# White space as Python's str.strip sees it: ASCII blanks and controls,
# next line, no-break space and the Unicode space separators.
WHITESPACE_CHARS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation replaced by label normalisation, character for character:
# en dash, em dash, left and right single quotes, left and right double
# quotes, no-break space  ->  '-', '-', "'", "'", '"', '"', ' '.
PUNCTUATION_FROM = "\u2013\u2014\u2018\u2019\u201c\u201d\u00a0"
PUNCTUATION_TO = "--''\"\" "


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(col_(c), F.lit(WHITESPACE_CHARS))


def empty_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero after scaling by 10**digits.

    Scaling first rounds the binary value, so means of cents that sit just
    below a tie round down, exactly as a SQL engine that scales does.
    """
    scale = float(10 ** digits)
    return F.round(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def minor_units(c: str | Column, scale: int = 2) -> Column:
    """An amount as an exact count of its smallest unit (cents at scale 2), a long.

    Sums of longs are exact and far cheaper than decimal sums; an amount
    with more decimals than ``scale`` is rounded to the unit first.
    """
    return F.round(col_(c).cast("double") * F.lit(float(10 ** scale))).cast("long")


def from_minor_units(c: str | Column, scale: int = 2) -> Column:
    """A count of minor units back as a double amount (correctly rounded)."""
    return col_(c).cast("double") / F.lit(float(10 ** scale))


def exact_sum(c: str | Column, scale: int = 2) -> Column:
    """Sum of amounts, exact at the money scale, returned as a double."""
    return from_minor_units(F.sum(minor_units(c, scale)), scale)


def mean_of_money(c: str | Column, scale: int = 2) -> Column:
    """Exact sum over the count, as a double (unrounded)."""
    return F.try_divide(exact_sum(c, scale), F.count(col_(c)).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as doubles; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def lenient_amount(c: str | Column) -> Column:
    """Amount text as a double when it is a finite signed decimal, else NULL."""
    c = col_(c)
    return F.when(c.rlike(SIGNED_DECIMAL_PATTERN), c.try_cast("double"))


def lenient_date(c: str | Column) -> Column:
    """Date text written yyyy-mm-dd or yyyy/mm/dd as a date, else NULL."""
    c = col_(c)
    # The pattern admits only yyyy-mm-dd shapes, so the fast string-to-date
    # cast applies; impossible dates such as 2025-02-30 become NULL.
    return F.when(c.rlike(DATE_PATTERN), F.translate(c, "/", "-")).try_cast("date")


def lenient_int(c: str | Column) -> Column:
    """Integer text as an int, else NULL."""
    return col_(c).try_cast("int")


def lenient_smallint(c: str | Column) -> Column:
    """Numeric text rounded half away from zero to a smallint; NULL if not numeric
    or out of range ('42.0' gives 42, '42.5' gives 43)."""
    c = col_(c)
    as_decimal = F.when(c.rlike(NUMERIC_PATTERN), F.trim(c).try_cast("decimal(38,10)"))
    return F.round(as_decimal, 0).try_cast("smallint")


def yes_flag(c: str | Column) -> Column:
    """True for exactly 'Yes', false for other text, NULL for NULL."""
    return col_(c) == F.lit("Yes")


def pad_code(c: str | Column, width: int = 4) -> Column:
    """Left-pad a code with zeros to `width` characters (longer codes are cut)."""
    return F.lpad(col_(c), width, "0")


def pad_code_keep_long(c: str | Column, width: int = 4) -> Column:
    """Left-pad with zeros to `width`, never truncating longer codes."""
    c = col_(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def normalize_punctuation(c: str | Column) -> Column:
    """Dashes to '-', curly quotes to straight ones, no-break space to space."""
    return F.translate(col_(c), PUNCTUATION_FROM, PUNCTUATION_TO)


def day_number(date_col: str | Column) -> Column:
    """Day of week numbered 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(col_(date_col)) - 1


def day_name(date_col: str | Column) -> Column:
    """Full English weekday name ('Sunday')."""
    return F.date_format(col_(date_col), "EEEE")


def month_name(date_col: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(col_(date_col), "MMMM")


def is_weekend(date_col: str | Column) -> Column:
    return F.dayofweek(col_(date_col)).isin(1, 7)


def hour_of(hhmmss: str | Column) -> Column:
    """Hour from a packed hhmmss integer (143633 gives 14)."""
    return (col_(hhmmss) / F.lit(10000)).cast("int")


def state_of(location: str | Column) -> Column:
    """Last two characters of a city-and-state text."""
    return F.right(col_(location), F.lit(2))


def city_of(location: str | Column) -> Column:
    """Everything before the last two characters ('' for short texts)."""
    c = col_(location)
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - F.lit(2), F.lit(0)))


def indicator(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
