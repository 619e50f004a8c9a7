"""Column expressions that type the loan table's text fields.

Every helper returns a native Spark ``Column``: the work stays inside
whole-stage code generation and never calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional point (or a point
# and digits), an optional exponent, and outer white space.  Anything else --
# '', 'n/a', '13.5%', '1,200', 'nan', 'inf', '1_000', '1d', '0x1p3' -- is not a
# number.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An integer: optional sign and digits, outer white space allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

# The characters Java's \s matches, which the patterns above allow around a value.
ASCII_SPACE = " \t\n\x0b\x0c\r"

# The characters Python's str.strip() removes: ASCII white space, the file,
# group, record and unit separators, next-line, no-break space, and the Unicode
# space separators, line and paragraph separators.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ACTIVE_STATUSES = ("Current", "Late (31-120 days)", "In Grace Period")
FINISHED_STATUSES = ("Fully Paid", "Charged Off")
CHARGED_OFF = "Charged Off"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Double from plain decimal text, else null (see ``NUMBER_PATTERN``)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.btrim(c, F.lit(ASCII_SPACE)).try_cast("double"))


def checked_number_text(c) -> Column:
    """The text itself, but a non-null value that is not plain decimal text fails the query
    with an error naming it (for loads that must not pass bad numbers on)."""
    c = _col(c)
    bad = c.isNotNull() & ~c.rlike(NUMBER_PATTERN)
    return F.when(bad, F.raise_error(F.concat(F.lit("malformed number: "), c))).otherwise(c)


def parse_integer(c) -> Column:
    """Long from text that is, trimmed, an optional sign and digits; else null.

    ``'2.0'`` and ``''`` are null; values beyond the long range are null too.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.btrim(c, F.lit(ASCII_SPACE)).try_cast("long"))


def first_digits(c) -> Column:
    """The first run of digits in the text as an int, else null."""
    digits = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def term_months(c) -> Column:
    """Scheduled term in months: ``' 36 months'`` and ``'36'`` both give 36."""
    return first_digits(c)


def tenure_years(c) -> Column:
    """Employment tenure in years from ``emp_length``.

    A leading ``'<'`` (as in ``'< 1 year'``) is 0; otherwise the first run of
    digits (``'10+ years'`` is 10, ``'7'`` is 7); no digits (``'n/a'``) is null.
    """
    c = _col(c)
    return (F.when(c.startswith("<"), F.lit(0.0))
            .otherwise(first_digits(c).cast("double")))


def strip_text(c) -> Column:
    """Remove outer Unicode white space, as Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACE))


def high_cost_region(c, threshold: int = 90000) -> Column:
    """True when the ZIP code, reading a masking ``x`` as 9, exceeds ``threshold``.

    ``'900xx'`` qualifies, ``'90000'`` does not; text that is not an integer
    after the substitution (``''``, ``'UNKNOWN'``) gives null.
    """
    return parse_integer(F.translate(_col(c), "x", "9")) > F.lit(threshold)


def issue_month(c) -> Column:
    """``'YYYY-MM'`` of a date column."""
    return F.date_format(_col(c), "yyyy-MM")
