"""Parsing for the free-form time slots in room bookings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrel.functions.text import trimmed

_CLOCK_HOUR_PATTERN = "(0?[1-9]|1[0-2])(AM|PM)"
_HOUR_RANGE_PATTERN = rf"\A{_CLOCK_HOUR_PATTERN}-{_CLOCK_HOUR_PATTERN}\z"
NOON = 12
EVENING = 18
UNKNOWN_SLOT = "UNKNOWN"
_NAMED_SLOTS = {
    "morning": ("MORNING", "AM"),
    "afternoon": ("AFTERNOON", "PM"),
    "evening": ("EVENING", "NIGHT"),
}


def _parse_hour(time_slot: Column | str, group: int) -> Column:
    slot = F.upper(trimmed(time_slot))
    clock_hour = F.regexp_extract(slot, _HOUR_RANGE_PATTERN, group)
    is_pm = F.regexp_extract(slot, _HOUR_RANGE_PATTERN, group + 1) == "PM"
    return F.when(
        slot.rlike(_HOUR_RANGE_PATTERN),
        clock_hour.try_cast("int") % NOON + is_pm.cast("int") * NOON,
    )


def start_hour(time_slot: Column | str) -> Column:
    """Return the start hour (0-23) of a range such as ``9AM-1PM``, or null if the slot is not a range."""
    return _parse_hour(time_slot, group=1)


def end_hour(time_slot: Column | str) -> Column:
    """Return the end hour (0-23) of a range, or null if the slot is not a range."""
    return _parse_hour(time_slot, group=3)


def day_part(time_slot: Column | str) -> Column:
    """Classify a slot as ``morning``, ``afternoon``, ``evening`` or ``unknown``. Ranges use their start hour."""
    name = F.upper(trimmed(time_slot))
    start = start_hour(time_slot)
    return (
        F.when(name.isin(*_NAMED_SLOTS["morning"]) | (start < NOON), "morning")
        .when(name.isin(*_NAMED_SLOTS["afternoon"]) | (start < EVENING), "afternoon")
        .when(name.isin(*_NAMED_SLOTS["evening"]) | start.isNotNull(), "evening")
        .otherwise("unknown")
    )


def slot_name(time_slot: Column | str) -> Column:
    """Return the uppercased slot if it is a named slot or an hour range without leading zeros, else ``UNKNOWN``."""
    name = F.upper(trimmed(time_slot))
    is_named = name.isin(*(slot for slots in _NAMED_SLOTS.values() for slot in slots))
    return F.when(
        is_named | (name.rlike(_HOUR_RANGE_PATTERN) & ~name.rlike("^0|-0")), name
    ).otherwise(UNKNOWN_SLOT)
