"""Rewrite JSON strings so that valid input stays within the limits of Spark's parser.

The parser rejects nesting 1,000 levels deep, 1,000-digit numbers and 50,000-character keys. The
rewrites keep valid JSON valid and invalid JSON invalid. Short input is returned unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_CONTAINERS = _MAX_DIGITS = 900
_MAX_KEY_LENGTH = 10_000

# Regexes for the JSON grammar, covering scalars and non-nested arrays and objects.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_SCALAR = rf"{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_WHITESPACE}"
_MEMBER = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_SCALAR}"
_FLAT_ARRAY = rf"\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_WHITESPACE})\]"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}}"

_LONG_NUMBER = (
    rf"(?<![-+.\deE])(?=[-+.\deE]{{{_MAX_DIGITS}}}){_NUMBER}(?!{_WHITESPACE}:)"
)
_LONG_KEY = rf'(?="(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH}}}+){_STRING}(?={_WHITESPACE}:)'


def enforce_parser_limits(json: Column) -> Column:
    """Quote oversized numbers, blank oversized keys and replace deep nesting with ``true``."""

    def flatten_once(state: Column, _: Column) -> Column:
        text, is_done = state["text"], state["is_done"]
        next_text = _replace_outside_strings(
            text, f"{_FLAT_ARRAY}|{_FLAT_OBJECT}", " true "
        )
        should_stop = (
            is_done | (_count_containers(text) <= _MAX_CONTAINERS) | (next_text == text)
        )
        return F.when(should_stop, _make_state(text, is_done=True)).otherwise(
            _make_state(next_text, is_done=False)
        )

    text = _replace_outside_strings(json, _LONG_NUMBER, '"$2"')
    text = _replace_outside_strings(text, _LONG_KEY, '""')
    iterations = F.array_repeat(F.lit(0), _count_containers(json) - _MAX_CONTAINERS)
    flattened = F.aggregate(iterations, _make_state(text, is_done=False), flatten_once)[
        "text"
    ]
    return F.when(F.octet_length(json) > _MAX_DIGITS, flattened).otherwise(json)


def _make_state(text: Column, is_done: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(is_done).alias("is_done"))


def _count_containers(text: Column) -> Column:
    return F.regexp_count(F.regexp_replace(text, _STRING, ""), F.lit(r"[\[{]"))


def _replace_outside_strings(text: Column, pattern: str, replacement: str) -> Column:
    prefix_pattern = rf'(?:(?!{pattern})(?:{_STRING}|[^"]))*+'
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})({pattern})", f"$1{replacement}"
    )
