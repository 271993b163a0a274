"""Small edge-case input tables with nulls, ties, duplicates and hot keys.

All payments, requests and corrupt records in this module are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from tenderflow.sources import tables
from tests.support import write_table

ATTEMPT_COUNT = 1500
HOT_ROW_ID = 7

# The last two values sort differently by code point than by UTF-16 code unit.
COUNTRIES = (
    ["Germany"] * 9 + ["Austria"] * 3 + ["Switzerland", "germany", " Germany", "", None]
)
COUNTRIES += ['Côte "d\'Ivoire", West', "Ａ", "\U0001f30d"]
AMOUNTS = [49.0] * 8 + [0.0, -12.5, 19.99, 20.0, 100.0, 100.01, 250.0, 98765.43, None]
PROVIDERS = (
    ["UK_Card"] * 5
    + ["Simplecard", "Moneycard", "Goldcard"] * 2
    + ["uk_card", "", None]
)
CARDS = ["Visa"] * 6 + ["Master", "Diners", "Visa ", None]

# Attempts cluster around these timestamps, which cover midnight at a month boundary, the
# Europe/Berlin DST gap and overlap, and consecutive days.
BASE_TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 50),
    datetime(2024, 2, 2, 12, 0),
    datetime(2024, 2, 8, 12, 0),
    datetime(2024, 3, 31, 1, 50),
    datetime(2024, 3, 31, 2, 50),
    datetime(2024, 10, 27, 2, 50),
]
GAP_SECONDS = [0, 0, 1, 30, 60, 60, 60.000001, 61, 200, 3000]

INVALID_BODIES = [
    None,
    "",
    "[]",
    '{"country": "Germany", "amo',
    "{'country': 'Germany', 'amount': 49, '3D_secured': 0, 'card': 'Visa'}",
    '{"Country": "Germany", "amount": 49, "3D_secured": 0, "card": "Visa"}',
    '{"country": "Germany", "amount": "49", "3D_secured": 0, "card": "Visa"}',
    '{"country": "Germany", "amount": 49, "3D_secured": true, "card": "Visa"}',
    '{"country": 49, "amount": 49, "3D_secured": 0, "card": "Visa"}',
]


def _generate_timestamps(rng: random.Random) -> list[datetime]:
    timestamps = []
    for timestamp in BASE_TIMESTAMPS:
        for _ in range(70):
            timestamp += timedelta(seconds=rng.choice(GAP_SECONDS))
            timestamps.append(timestamp)
    return timestamps


def _generate_attempt(
    rng: random.Random, row_id: int, timestamps: list[datetime]
) -> tuple:
    # Skew the data: a third of the attempts share the same price key and timestamp.
    is_hot_key = rng.random() < 1 / 3
    return (
        row_id,
        timestamps[100] if is_hot_key else rng.choice(timestamps + [None] * 15),
        "Germany" if is_hot_key else rng.choice(COUNTRIES),
        49.0 if is_hot_key else rng.choice(AMOUNTS),
        rng.choice([0] * 7 + [1] * 3 + [None]),
        rng.choice(PROVIDERS),
        rng.choice([0] * 8 + [1, 1, None]),
        rng.choice(CARDS),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate a 10% sample, then repeat the last row until it makes up a third of the result."""
    with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    return with_duplicates + [rows[-1]] * (len(with_duplicates) // 2)


def _random_row_id(rng: random.Random) -> int:
    return HOT_ROW_ID if rng.random() < 1 / 3 else rng.randrange(ATTEMPT_COUNT + 400)


def _generate_updates(
    rng: random.Random, attempts: list[tuple], timestamps: list[datetime]
) -> list[tuple]:
    payloads = [
        _generate_attempt(rng, _random_row_id(rng), timestamps) for _ in range(200)
    ]
    payloads += rng.sample(attempts, 20)
    payloads += [
        (*attempt[:4], 1, *attempt[5:]) for attempt in rng.sample(attempts, 20)
    ]
    updates = [
        (i, rng.choice(BASE_TIMESTAMPS), *payload) for i, payload in enumerate(payloads)
    ]
    return _add_duplicates(rng, updates)


def _generate_requests(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    def generate_body() -> str:
        fields = {
            "country": rng.choice(COUNTRIES),
            "amount": rng.choice([*AMOUNTS, 1e7]),
            "3D_secured": rng.choice([0, 0, 0.0, 1]),
            "card": rng.choice([*CARDS, "Goldcard"]),
            rng.choice(["PSP", "basket"]): rng.choice(["Moneycard", {"amount": 3}]),
        }
        return json.dumps(
            dict(rng.sample(list(fields.items()), 5)), indent=rng.choice([None, 1])
        )

    bodies = INVALID_BODIES + [generate_body() for _ in range(300)]
    return _add_duplicates(
        rng, [(i, rng.choice(timestamps), body) for i, body in enumerate(bodies)]
    )


def _suggestions(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    providers_by_model = {
        "rules": ["UK_Card"],
        "tree": PROVIDERS,
        "Tree": [*PROVIDERS, "Nobody"],
        "mute": [None],
    }
    models = (rng.choice(list(providers_by_model)) for _ in range(600))
    suggestions = [
        (
            i,
            rng.choice(timestamps),
            _random_row_id(rng),
            model,
            rng.choice(providers_by_model[model]),
        )
        for i, model in enumerate(models)
    ]
    return _add_duplicates(
        rng, [*suggestions, (600, timestamps[0], 1, "rules", "UK_Card")]
    )
