"""Wire-format helpers built from Spark's own string functions.

The logs were written by a JVM producer that split fields with Java's
``String.split``: every delimiter cuts, trailing empty fields are dropped, an
empty text is one empty field and a text made only of delimiters has none.
Integers were read with ``Long.parseLong`` / ``Integer.parseInt``, which take
an optional sign and ASCII digits and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing before or after.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Instants as text, UTC, whole seconds: 2007-12-13T00:00:00Z.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _quoted(delimiter: str) -> str:
    return "\\Q" + delimiter + "\\E"


def split_fields(text: Column, delimiter: str) -> Column:
    """Splits ``text`` at every ``delimiter`` and drops trailing empty
    fields, as the producer's splitter does. Null text gives null."""
    quoted = _quoted(delimiter)
    stripped = F.regexp_replace(text, "(?:" + quoted + ")+\\z", "")
    # ``stripped`` leads the first condition, so Spark evaluates it once per
    # row and shares it with the split; null text falls through to null.
    return F.when((stripped == "") & (text != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def parse_long(text: Column) -> Column:
    """Signed 64-bit integer from strict decimal text, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Signed 32-bit integer from strict decimal text, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def iso_seconds(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ``; needs a UTC session."""
    return F.date_format(ts, ISO_SECONDS)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(ts)
