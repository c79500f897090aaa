"""String expressions for normalizing categories and column names and for formatting report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    format_number,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rint,
    translate,
)

from breachlake.functions.columns import ColumnOrName, column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Word separators in column names. All other characters outside a-z and 0-9 are removed.
_SEPARATORS = f"{WHITE_SPACE}_.-"
_DISALLOWED_CHARS_PATTERN = f"[^a-z0-9{_SEPARATORS}]"
_WORD_PATTERN = "[a-z0-9]+"


def standardized(text: ColumnOrName) -> Column:
    """Trim whitespace and convert to lowercase. Blank input becomes an empty string, not null."""
    return lower(btrim(text, lit(WHITE_SPACE)))


def snake_case(text: ColumnOrName) -> Column:
    """The words of a header field joined by underscores: 'Direct Loss (USD)' gives direct_loss_usd."""
    sanitized = regexp_replace(lower(text), _DISALLOWED_CHARS_PATTERN, "")
    return array_join(regexp_extract_all(sanitized, lit(_WORD_PATTERN), 0), "_")


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``^...$``, this rejects a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def dollar_label(amount: ColumnOrName) -> Column:
    """Format as whole dollars (rounded half to even) with thousands separators, such as '$1,234' or '$-50'."""
    return concat(lit("$"), format_number(_round_half_even(amount), 0))


def format_with_unit(amount: ColumnOrName, unit: str) -> Column:
    """Format as an integer (rounded half to even) followed by ``unit``, such as '8 dias' or '12%'."""
    return concat(
        translate(format_number(_round_half_even(amount), 0), ",", ""), lit(unit)
    )


def _round_half_even(amount: ColumnOrName) -> Column:
    # Adding zero turns -0.0 into 0.0, which would otherwise print with a sign.
    return rint(amount) + 0.0
