"""Strict parsing of event times, days and JSON numbers.

Spark's own casts are lenient (they accept dates without times, epoch digits
and more); the feeds need exact rules, so each parser first checks the text
against a pattern and then lets a ``try_`` function build the value, which
turns impossible calendar dates into null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: 'T' or a space between, seconds with up to six
# fractional digits, zone 'Z' or +hh:mm / -hh:mm, no zone meaning UTC.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# A day: four-digit year, one- or two-digit month and day, joined by '-'.
DAY_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def parse_event_time(text: Column) -> Column:
    """UTC instant of an ISO-8601 event time, null for anything else."""
    has_zone = text.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    normal = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 64))
    normal = F.when(has_zone, normal).otherwise(F.concat(normal, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(normal, F.lit(EVENT_TIME_FORMAT)))


def parse_day(text: Column) -> Column:
    """Calendar date of ``yyyy-M-d`` text, surrounding white space ignored."""
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    year = F.regexp_extract(bare, DAY_PATTERN, 1)
    month = F.lpad(F.regexp_extract(bare, DAY_PATTERN, 2), 2, "0")
    day = F.lpad(F.regexp_extract(bare, DAY_PATTERN, 3), 2, "0")
    canonical = F.concat_ws("-", year, month, day)
    return F.when(bare.rlike(DAY_PATTERN), F.try_to_date(canonical, "yyyy-MM-dd"))


def json_number(parsed: Column, raw_text: Column, key: str) -> Column:
    """A double field of ``from_json`` with quoted specials rejected.

    ``from_json`` reads the string "NaN" into a double field as NaN; a JSON
    string must null the field, while the bare token NaN stays NaN.
    """
    quoted = raw_text.rlike(r'"' + key + r'"\s*:\s*"')
    special = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    return F.when(special & quoted, F.lit(None).cast("double")).otherwise(parsed)


def parse_json_object(raw_text: Column, schema: str) -> Column:
    """The fields of a text that is exactly one JSON object, null for any other text.

    The text is parsed as the first of two array elements, the second being null,
    which rules out further objects, braces or brackets behind the first. A field
    of the wrong type is null by itself.
    """
    items = F.from_json(F.concat(F.lit("["), raw_text, F.lit(",null]")), f"array<struct<{schema}>>",
                        {"allowSingleQuotes": "false"})
    whole = raw_text.rlike(r"^\s*\{[\s\S]*\}\s*$")
    # A lambda over one element reads the parsed array thrice but parses once.
    return F.get(F.transform(F.array(items), lambda x: F.when(
        whole & (F.size(x) == 2) & F.get(x, F.lit(1)).isNull(), F.get(x, F.lit(0)))), F.lit(0))
