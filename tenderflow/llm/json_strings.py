"""Validate strings against the JSON schema ``pattern`` and ``format`` keywords."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_TIME = rf"{_HOUR_MINUTE}:([0-5]\d|60)(\.\d+)?([Zz]|[+-]{_HOUR_MINUTE})"
_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Regexes for the formats commonly used in tool definitions. Times follow RFC 3339.
FORMAT_PATTERNS = {
    "date": _DATE,
    "time": _TIME,
    "date-time": f"{_DATE}[Tt]{_TIME}",
    "email": r"[^@\s]+@[^@\s]+",
    "ipv4": rf"{_OCTET}(\.{_OCTET}){{3}}",
    "uri": r"[A-Za-z][A-Za-z0-9+.-]*:\S*",
    "uuid": r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
}


def has_format(text: Column, format_name: Column) -> Column:
    """Return whether ``text`` matches the format, or null for null text or an unknown format."""
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()

    def check_format(known_format: str) -> Column:
        matches_pattern = text.rlike(rf"\A{FORMAT_PATTERNS[known_format]}\z")
        return F.when(
            format_name == known_format,
            (
                matches_pattern & is_valid_date
                if known_format.startswith("date")
                else matches_pattern
            ),
        )

    return F.when(
        format_name.isNotNull() & text.isNotNull(),
        F.coalesce(*map(check_format, FORMAT_PATTERNS)),
    )


def safe_regex_search(text: Column, pattern: Column) -> Column:
    """Return whether ``pattern`` occurs in ``text``, or null if either is null or the search fails.

    Patterns come from the data. With ``rlike``, one that does not compile, or that overflows the
    stack on a long text, would fail the job. Instead, the first match is marked via
    ``try_reflect``, which returns null on error.
    """
    java_method = F.lit("org.apache.commons.lang3.RegExUtils"), F.lit("replaceFirst")
    marked_text = F.try_reflect(*java_method, text, pattern, F.lit("$0!"))
    return F.when(pattern.isNotNull() & text.isNotNull(), marked_text != text)
