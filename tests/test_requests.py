"""Test request parsing against Python's JSON decoder, using synthetic valid and invalid bodies."""

import gzip
import json
import math
import random
from datetime import datetime

import pytest

from tenderflow import schemas
from tenderflow.sources.requests import (
    validate_requests,
    read_request_lines,
    stream_request_lines,
)
from tenderflow.streaming.runner import start
from tests.awkward import INVALID_BODIES
from tests.support import make_df, to_sorted_tuples

NOW = datetime(2024, 3, 31, 2, 30)
VALID_JSON_FIELDS = (
    '"country": "Austria", "amount": 61.99, "3D_secured": 0, "card": "Visa"'
)

# When appended to the four valid fields, each case overrides one of them or adds a new field.
TRAILING_FIELD_CASES = [
    *(
        f'"amount": {text}'
        for text in ("1e2", "-0.5", "1e999", "1" + "0" * 30, "NaN", "Infinity")
    ),
    *(f'"amount": {text}' for text in ('"61.99"', '"NaN"', "null", "true", "[1]")),
    *(f'"amount": {text}' for text in ("01", "+1", ".5")),
    *(
        f'"3D_secured": {text}'
        for text in ("1.0", "1e0", "-0", "0.5", "2", '"1"', "false", "1e99")
    ),
    *(
        f'"country": {text}'
        for text in ('""', '"5"', "5", '"null"', "{}", '["s"]', '" \\t"')
    ),
    *(f'"card": {text}' for text in (r'"é🌍"', r'"a\"b\\"', r'"\q"', '"a\nb"')),
    r'"card": "Master"',
    '"basket": {"amount": "x", "card": [null, {"a": "}"}]}',
    '"basket": [1,,2]',
    '"PSP": {"a": tru}',
    '"PSP": 3',
    '"is_end": true',
    f'"note": "{"x" * 200_000}"',
    f'"note": {json.dumps(chr(34) * 50_000)}',
    "",
]
BODY_TEMPLATES = [" \n{}\t", "{} x", "{}{}", "{},{}", "[{}]", "{}//"]
BODY_TEMPLATES += ["{}]}}", '{},{{"is_end":true}}]}}']


def reference_decode(body: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    null_values = (None,) * 4
    try:
        payload = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return ("malformed", *null_values)
    values = [payload.get(name) for name in ("country", "amount", "3D_secured", "card")]
    if None in values:
        return ("missing_field", *null_values)
    has_valid_types = list(map(type, values)) == [str, float, float, str]
    if has_valid_types and math.isfinite(values[1]) and values[2] in (0, 1):
        return ("accepted", *values)
    return ("bad_value", *null_values)


def assert_decoded_like_python(spark, bodies):
    requests = make_df(
        spark, [(i, NOW, body) for i, body in enumerate(bodies)], schemas.REQUESTS
    )
    validated_rows = to_sorted_tuples(validate_requests(requests))
    assert len(validated_rows) == len(bodies)
    for body, row in zip(bodies, validated_rows):
        assert row[2:7] == reference_decode(body), body


def test_edge_case_bodies_match_reference_decoder(spark):
    valid_body = f"{{{VALID_JSON_FIELDS}}}"
    bodies = [valid_body, "{}", "null", "5", '"text"', '"', " ", *INVALID_BODIES]
    bodies += [f"{{{VALID_JSON_FIELDS}, {field}}}" for field in TRAILING_FIELD_CASES]
    bodies += [f"{{{field}, {VALID_JSON_FIELDS}}}" for field in TRAILING_FIELD_CASES]
    bodies += [template.format(valid_body, valid_body) for template in BODY_TEMPLATES]
    assert_decoded_like_python(spark, bodies)


def test_oversized_fields_match_reference_decoder(spark):
    fields = [
        f'"deep": {"[" * 1100}{inner}{"]" * 1100}'
        for inner in ("", '{"a": "]"}', "1,", "[", "1[]")
    ]
    fields += [
        '"deep": ' + '{"a": ' * 1100 + "1" + "}" * 1100,
        f'"wide": [{"{}, " * 3000}[]]',
    ]
    fields += [
        f'"big": {prefix}{"7" * 1200}{suffix}'
        for prefix in ("", "0", "-0.")
        for suffix in ("", "e")
    ]
    fields += [
        f'"amount": 1.{"0" * 1200}',
        f'"amount": {"9" * 1200}',
        f'{"7" * 1200}: 1',
    ]
    fields += [f'"{"n" * 60_000}": 1', f'"card": "{"[" * 1100}{"7" * 60_000}"']
    fields += [f'"card": {"[" * 1100}{"]" * 1100}']
    assert_decoded_like_python(
        spark, [f"{{{VALID_JSON_FIELDS}, {field}}}" for field in fields]
    )


def test_fuzzed_bodies_match_reference_decoder(spark):
    rng = random.Random(5)
    bodies = []
    for _ in range(5000):
        body = f'{{"x": {{"y": [1, "z"]}}, {VALID_JSON_FIELDS}, "PSP": "UK_Card"}}'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(body))
            body = (
                body[:pos]
                + rng.choice(["", *'"\\{}[],: 0e-s'])
                + body[pos + rng.randint(0, 1) :]
            )
        bodies.append(body)
    assert_decoded_like_python(spark, bodies)


@pytest.fixture
def small_pieces(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def test_streaming_ids_match_batch_ids_across_file_splits(
    spark, tmp_path, small_pieces
):
    # Synthetic requests, including deliberately invalid bytes.
    line = f"{{{VALID_JSON_FIELDS}}}".encode()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "large.jsonl").write_bytes(
        b"\r\n".join([*[line, b""] * 60, b"x" * 5000, line, line])
    )
    (inbox / "small.jsonl").write_bytes(
        b"\xef\xbb\xbf" + line + b"\r\xff\n" + line + b"\n"
    )
    (inbox / "packed.jsonl.gz").write_bytes(gzip.compress(b"\n".join([line] * 50)))
    (inbox / "empty.jsonl").touch()

    requests = stream_request_lines(spark, str(inbox)).dropDuplicates(["request_id"])
    writer = requests.writeStream.format("parquet").option(
        "path", str(tmp_path / "requests")
    )
    query = start(spark, writer, str(tmp_path), None)
    query.awaitTermination()

    streamed_df = spark.read.parquet(str(tmp_path / "requests"))
    assert streamed_df.count() == 63 + 3 + 50
    assert streamed_df.exceptAll(read_request_lines(spark, str(inbox))).isEmpty()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == 123 + 3 + 50
    )
