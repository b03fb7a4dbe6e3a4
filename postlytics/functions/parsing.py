"""Parsing of the raw text fields the post service sends."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.schemas import SAVE_LOCATION_PREFIX

INT_MAX = 2_147_483_647

# Accepted time text: date, a space or `T`, time, up to six fraction digits and
# an optional `Z` or signed `HH:MM` offset.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_placeholder(c: Column | str, placeholders: Iterable[str]) -> Column:
    """NULL where the whole value equals one of ``placeholders`` (case and spaces count)."""
    c = _col(c)
    return F.when(c.isin(list(placeholders)), F.lit(None)).otherwise(c)


def parse_count(text: Column | str) -> Column:
    """Follower text to an int: ``412`` -> 412, ``25k`` -> 25000, ``2.25M`` -> 2250000.

    The product is truncated toward zero. Any other text (another suffix, a
    lower-case ``m``, spaces, commas, signs, empty text) and any result above
    the int range give NULL. The arithmetic is done on the digit strings, so a
    long fraction is truncated exactly rather than rounded. The layout is
    checked and the parts are cut with plain string functions, which are
    cheaper per row than regular expressions.
    """
    text = _col(text)
    last = F.substring(text, -1, 1)
    has_suffix = (last == "k") | (last == "M")
    body = F.when(has_suffix, text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    whole = F.substring_index(body, ".", 1)
    fraction = F.when(F.instr(body, ".") > 0, F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    trimmed = F.ltrim(whole, F.lit("0"))
    digits = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)

    def scaled(n: int) -> Column:
        return digits.try_cast("long") * (10**n) + F.substring(F.rpad(fraction, n, "0"), 1, n).try_cast("long")

    value = F.when(last == "k", scaled(3)).when(last == "M", scaled(6)).otherwise(digits.try_cast("long"))
    # Digits with at most one inner dot: removing the digits leaves "" or ".",
    # and a dot needs digits on both sides.
    rest = F.translate(body, "0123456789", "")
    layout = (whole != "") & ((rest == "") | ((rest == ".") & (fraction != "")))
    ok = layout & (F.length(digits) <= 10)
    return F.when(ok & (value <= INT_MAX), value.cast("int"))


def timestamp_text_ok(text: Column | str) -> Column:
    """True where the text has the accepted time layout (the date itself may still be impossible)."""
    return _col(text).rlike(TIMESTAMP_PATTERN)


def parse_timestamp(text: Column | str) -> Column:
    """Time text to a timestamp, read as UTC unless the text carries its own offset.

    Anything outside the accepted layout, and impossible dates such as
    ``2019-02-30``, give NULL. The result does not depend on the session time zone.
    """
    text = _col(text)
    # Within the accepted layout, a zone shows as a final `Z` or a sign six
    # characters from the end; the time part never has either there.
    sign = F.substring(text, -6, 1)
    has_zone = (F.substring(text, -1, 1) == "Z") | (sign == "+") | (sign == "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(timestamp_text_ok(text), zoned.try_cast("timestamp"))


def strip_text(text: Column | str, literal: str = SAVE_LOCATION_PREFIX) -> Column:
    """Remove every occurrence of ``literal`` (not anchored, not a pattern)."""
    return F.replace(_col(text), F.lit(literal), F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Two-element ``[latitude, longitude]`` array; NULL elements stay, no range check."""
    return F.array(_col(lat).cast("double"), _col(lon).cast("double"))
