"""Normalization of raw student, room, resource and department values to dimension natural keys."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrel import rules
from carrel.functions.text import matches_fully, trimmed


def is_valid_student_id(student_id: Column) -> Column:
    """Check whether a student ID is non-null, non-empty and contains no blocked words."""
    has_blocked_word = F.upper(student_id).rlike(
        "|".join(map(re.escape, rules.BLOCKED_ID_WORDS))
    )
    return student_id.isNotNull() & (student_id != "") & ~has_blocked_word


def valid_student_id(student_id: Column) -> Column:
    """Return the student ID if it is valid, otherwise null."""
    return F.when(is_valid_student_id(student_id), student_id)


def blocking_word(student_id: Column) -> Column:
    """Return the first entry of ``BLOCKED_ID_WORDS`` that the ID contains, or null if there is none."""
    uppercase_id = F.upper(student_id)
    return F.coalesce(
        *(F.when(uppercase_id.contains(word), word) for word in rules.BLOCKED_ID_WORDS)
    )


def normalize_room_key(room: Column | str) -> Column:
    """Return ``R`` followed by all ASCII digits in the raw room value, or null if it has no digits."""
    return F.when(
        F.rlike(room, F.lit("[0-9]")),
        F.concat(F.lit("R"), F.regexp_replace(room, "[^0-9]+", "")),
    )


def canonical_room_key(room: Column | str) -> Column:
    """Return the normalized room key, falling back to the unknown room for values without digits."""
    return F.coalesce(normalize_room_key(room), F.lit(rules.UNKNOWN_ROOM))


def is_canonical_room_key(room_key: Column) -> Column:
    """Check whether a key has the format produced by ``canonical_room_key``."""
    return (room_key == rules.UNKNOWN_ROOM) | matches_fully(room_key, "R[0-9]+")


def resolve_resource_alias(resource_type: Column | str) -> Column:
    """Map the trimmed resource type to its resource ID, or null if it is not a known alias."""
    trimmed_type = trimmed(resource_type)
    return F.coalesce(
        *(
            F.when(trimmed_type.isin(*aliases), resource)
            for resource, aliases in rules.RESOURCE_ALIASES.items()
        )
    )


def session_resource_id(resource_type: Column | str) -> Column:
    """Return a session's resource ID, falling back to the default for unrecognized resource types."""
    return F.coalesce(
        resolve_resource_alias(resource_type), F.lit(rules.DEFAULT_SESSION_RESOURCE)
    )


def clean_department_name(text: Column | str) -> Column:
    """Return the trimmed department name, or null if it is empty or the missing-value placeholder."""
    name = trimmed(text)
    return F.when(~name.isin("", rules.MISSING_TEXT), name)
