"""Numeric parsing that tolerates malformed input, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrel.functions.text import trimmed, matches_trimmed

# Stricter than Spark's cast, which also accepts ``1d``, ``0x1p3`` and ``NaN``.
_NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
MINUTES_PER_HOUR = 60


def parse_number(text: Column | str) -> Column:
    """Parse trimmed ``text`` as a double. Return null unless it is decimal or scientific notation, or infinity."""
    return F.when(
        matches_trimmed(text, _NUMBER_PATTERN), trimmed(text).try_cast("double")
    )


def is_infinite(number: Column) -> Column:
    """Return whether ``number`` is infinite, or false if it is null."""
    return F.abs(number).eqNullSafe(float("inf"))


def truncate_to_long(number: Column) -> Column:
    """Truncate ``number`` toward zero, returning null on 64-bit overflow."""
    # The cast clamps exactly 2**63 to the maximum long; adding 1 makes that case overflow too.
    return F.try_add(number.try_cast("bigint"), F.lit(1)) - 1


def to_integer_measure(number: Column) -> Column:
    """Truncate ``number`` toward zero for use as a fact table measure, defaulting to 0 on null or overflow."""
    return F.coalesce(truncate_to_long(number), F.lit(0))


def hours_to_minutes(hours: Column) -> Column:
    """Convert hours to whole minutes. The floating-point product is truncated, so 4.1 hours gives 245 minutes."""
    return to_integer_measure(hours * MINUTES_PER_HOUR)
