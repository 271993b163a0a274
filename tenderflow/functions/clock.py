"""Column expressions for timezone-naive timestamps.

Payment timestamps have no time zone. ``date_trunc`` and ``timestamp_diff`` convert such values
through the session time zone and shift them at DST transitions, so this module avoids both.
"""

import re
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def parse_timestamp(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a valid timestamp that exactly matches ``time_format``; return null otherwise.

    The format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``.
    Everything else is matched literally, with or without surrounding single quotes.
    """
    tokens = _TIME_FIELD.split(time_format.replace("'", ""))
    fields = tokens[1::2]
    if not {"yyyy", "MM", "dd"} <= set(fields) or len(set(fields)) < len(fields):
        raise ValueError(
            f"The time layout {time_format} needs yyyy, MM and dd, and no field twice"
        )
    field_patterns = dict.fromkeys(fields, r"\d\d") | {"yyyy": r"(?!0000)\d{4}"}
    pattern = "".join(field_patterns.get(token) or re.escape(token) for token in tokens)
    normalized = text
    if time_format != TIME_FORMAT:
        offsets = dict(zip(tokens, accumulate(map(len, tokens), initial=1)))
        components = (
            (
                F.substring(text, offsets[token], len(token))
                if token in fields
                else F.lit(_TIME_FIELD.sub("00", token))
            )
            for token in _TIME_FIELD.split(TIME_FORMAT)[1:-1]
        )
        normalized = F.concat(*components)
    return F.when(text.rlike(rf"\A{pattern}\z"), normalized.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def epoch_hour(column: str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return F.unix_date(F.col(column).cast("date")) * 24 + F.hour(column)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def time_features(timestamp: Column) -> dict[str, Column]:
    """Return ``hour_of_day`` (0 to 23) and ``day_of_week`` (Monday is 0) for ``withColumns``."""
    return {"hour_of_day": F.hour(timestamp), "day_of_week": F.weekday(timestamp)}
