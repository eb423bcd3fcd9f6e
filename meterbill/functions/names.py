"""Source names and connection aliases: validation and one canonical spelling."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL = "LOCAL"

# A plain identifier: letters, digits and underscores, not starting with a digit.
_PLAIN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class InvalidName(ValueError):
    """A source name or connection alias that is not a plain identifier."""


def canonical_source(name: str | None) -> str:
    """Trimmed, upper-cased, without trailing dots; rejects anything but a plain identifier."""
    if name is None:
        raise InvalidName("a usage source name is required")
    cleaned = name.strip().rstrip(".").strip().upper()
    if not _PLAIN.fullmatch(cleaned):
        raise InvalidName(f"not a plain identifier: {name!r}")
    return cleaned


def canonical_alias(alias: str | None) -> str:
    """Trimmed, upper-cased, without a leading '@' or trailing dots; blank or absent is LOCAL."""
    if alias is None:
        return LOCAL
    cleaned = alias.strip().rstrip(".").strip()
    if cleaned.startswith("@"):
        cleaned = cleaned[1:].strip()
    if not cleaned:
        return LOCAL
    cleaned = cleaned.upper()
    if not _PLAIN.fullmatch(cleaned):
        raise InvalidName(f"not a plain connection alias: {alias!r}")
    return cleaned


def _strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space by the Unicode White_Space property."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalized_source(c: Column) -> Column:
    """Column form of the stored-log cleanup of a source name."""
    trimmed = _strip_ws(c)
    return F.upper(F.regexp_replace(trimmed, r"\.+$", ""))


def normalized_alias(c: Column) -> Column:
    """Column form of the stored-log cleanup of a connection alias; blank becomes LOCAL."""
    trimmed = F.regexp_replace(_strip_ws(c), r"\.+$", "")
    no_at = F.regexp_replace(trimmed, r"^@", "")
    upper = F.upper(no_at)
    return F.when(c.isNull() | (upper == F.lit("")), F.lit(LOCAL)).otherwise(upper)
