"""Trimming and blank checks that handle all Unicode whitespace, not just the space character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST_SPACE_CODE_POINT = 0x3000
WHITE_SPACE = "".join(
    chr(code) for code in range(_LAST_SPACE_CODE_POINT + 1) if chr(code).isspace()
)
_PADDING_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]*+"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is empty or only whitespace, or null if it is null."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_trimmed(text: Column | str, pattern: str) -> Column:
    """Return whether trimmed ``text`` would fully match ``pattern``, without the cost of trimming it."""
    return F.rlike(
        text, F.lit(rf"\A{_PADDING_PATTERN}(?:{pattern}){_PADDING_PATTERN}\z")
    )
