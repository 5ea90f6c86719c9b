"""Column expressions for normalizing and comparing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"


def strip_capitalize(text: Column) -> Column:
    """Trim Unicode whitespace, then uppercase the first character and lowercase the rest."""
    stripped = F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")
    return F.concat(
        F.upper(F.left(stripped, F.lit(1))), F.lower(F.substr(stripped, F.lit(2)))
    )


def clean_email(email: Column) -> Column:
    """Lowercase an email address and trim leading and trailing spaces."""
    return F.lower(F.trim(email))


def matches_code(text: Column, code: str) -> Column:
    """Compare ``text`` case-insensitively to ``code``, which must be lowercase. Never null."""
    return F.lower(text).eqNullSafe(code)
