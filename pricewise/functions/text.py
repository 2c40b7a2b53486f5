"""Parsing of the text fields that arrive in feeds and exported files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import as_col

# Characters a plain decimal number is written with: digits, one point, a sign.
NUMBER_CHARS = "0123456789.+-"

# White space that may surround a value.
WHITE_SPACE = " \t\n\r\f\u000b"

# Texts a feed uses for "no price".
MISSING_MARKERS = ("", ".", "NA")

# The eleven sector names in their canonical spelling.
SECTORS = (
    "Information Technology",
    "Health Care",
    "Financials",
    "Consumer Discretionary",
    "Communication Services",
    "Industrials",
    "Consumer Staples",
    "Energy",
    "Utilities",
    "Real Estate",
    "Materials",
)


def strip_spaces(c: str | Column) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def normalized_price_text(c: str | Column) -> Column:
    """Price text without surrounding white space and without thousands commas."""
    return F.replace(strip_spaces(c), F.lit(","), F.lit(""))


def _decimal_value(t: Column) -> Column:
    """The number written in ``t`` if it is a plain decimal (digits, point, sign only), else NULL.

    Plain string functions instead of a regular expression keep the check
    cheap, and both tests are evaluated unconditionally so that generated code
    computes the normalised text once per row.
    """
    plain = F.translate(t, NUMBER_CHARS, "") == F.lit("")
    value = t.try_cast("double")
    return F.when(plain, value)


def price_reason(price_text: str | Column) -> Column:
    """Why a price text is unusable: 'missing', 'not_numeric', 'not_positive', or NULL if valid."""
    t = normalized_price_text(price_text)
    v = _decimal_value(t)
    return (
        F.when(as_col(price_text).isNull() | t.isin(*MISSING_MARKERS), F.lit("missing"))
        .when(v.isNull(), F.lit("not_numeric"))
        .when(v <= 0, F.lit("not_positive"))
    )


def parsed_price(price_text: str | Column) -> Column:
    """The price as a double when the text is a decimal number above zero, else NULL."""
    t = normalized_price_text(price_text)
    value = t.try_cast("double")
    return F.when((F.translate(t, NUMBER_CHARS, "") == F.lit("")) & (value > 0), value)


def lenient_double(c: str | Column) -> Column:
    """Text to double where empty, '.', 'NA' and anything unparsable become NULL."""
    t = strip_spaces(c)
    v = t.try_cast("double")
    return F.when(~t.isin(*MISSING_MARKERS) & ~F.isnan(v), v)


def month_from_label(label: str | Column) -> Column:
    """First day of the month named by a 'yyyy-MM' label; NULL for anything else."""
    lab = as_col(label)
    return F.when(lab.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_timestamp(lab, F.lit("yyyy-MM")).cast("date"))


def canonical_sector(c: str | Column) -> Column:
    """Trimmed sector matched case-insensitively to the eleven names; NULL if unmatched."""
    key = F.lower(strip_spaces(c))
    expr = F.lit(None).cast("string")
    for name in reversed(SECTORS):
        expr = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr
