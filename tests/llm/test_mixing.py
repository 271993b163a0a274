import random
from collections import Counter

import numpy as np
import pytest

from tenderflow.llm.mixing import MixSettings, plan_mix, compute_tilted_rates
from tenderflow.llm.queries import rotating_weights
from tests.llm.corpus import documents, make_edge_case_rows, row
from tests.support import make_df, to_pandas

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        pending = [source for source in sizes if source not in targets]
        shares = {
            s: remaining * weights[s] / sum(weights[other] for other in pending)
            for s in pending
        }
        capped = {
            s: max_copies * sizes[s]
            for s in pending
            if shares[s] > max_copies * sizes[s]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


@pytest.fixture(scope="module")
def rows():
    """Return document rows where source "a" is mostly English and the others mostly German."""
    rng = random.Random(1)
    sources = rng.choices(["a", "B", "é", "tiny", None], [8, 4, 5, 0.1, 3], k=3000)
    langs = [
        "en" if rng.random() < (0.8 if source == "a" else 0.3) else "de"
        for source in sources
    ]
    return [
        row(i, "w " * rng.randint(1, 300), *metadata)
        for i, metadata in enumerate(zip(sources, langs))
    ]


def test_allocation_meets_capped_source_targets_with_whole_copies(spark, rows):
    rows = [*rows, *make_edge_case_rows(), row(8000, "", "silent")]
    docs = documents(spark, rows)
    mix = plan_mix(docs, rotating_weights(docs))
    allocation = mix.allocation().collect()
    assert len(allocation) == len(rows)

    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").encode().split())
    weights = dict(zip(["B", "a", "silent", "tiny", "é", None], [3, 1, 2] * 2))
    for source, target in reference_targets(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in allocation if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(
            r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in source_rows
        )
        assert abs(sum(r.taken for r in source_rows) - target) <= max(
            r.size for r in source_rows
        )

    mixed_df = mix.apply(docs)
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected_copies = Counter(
        (r.doc_id, i + 1) for r in allocation for i in range(r.copies)
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "copy_no").collect()))
        == expected_copies
    )


def test_tilting_preserves_language_distribution_and_is_deterministic(spark, rows):
    docs = documents(spark, rows)
    weights = make_df(
        spark,
        [("a", 1.0), ("B", 1.0), ("B", 1.0), ("é", 2.0), (None, 1.0)],
        WEIGHTS_SCHEMA,
    )

    def allocate(docs, preserve):
        mix = plan_mix(
            docs, weights, MixSettings(budget=1.0, max_copies=4, preserve=preserve)
        )
        return to_pandas(mix.allocation()).sort_values("doc_id", ignore_index=True)

    is_english = np.array([lang == "en" for _, _, lang, _, _ in rows])
    baseline = allocate(docs, None)
    tilted = allocate(docs, "lang")
    english_share = np.average(is_english, weights=baseline["size"])
    assert np.average(is_english, weights=baseline.taken) < english_share - 0.08
    assert np.average(is_english, weights=tilted.taken) == pytest.approx(
        english_share, abs=0.025
    )
    assert (tilted.taken[tilted.source == "tiny"] == 0).all()

    grouped = tilted[tilted.source != "tiny"].groupby(
        ["source", is_english[tilted.source != "tiny"]]
    )
    ratios = grouped.rate.first().unstack().pipe(lambda rate: rate[True] / rate[False])
    assert list(ratios) == pytest.approx([ratios.iloc[0]] * 3)
    assert allocate(docs.repartition(3), "lang").equals(tilted)


def test_targets_are_met_with_skewed_document_sizes_and_null_ids(spark):
    lengths = [5000, 3000, 900, *range(1, 120)]
    sources = "abcdefgh"
    rows = [
        row(None, f"{source} " * length, source)
        for source in sources
        for length in lengths
    ]
    docs = documents(spark, rows)
    mix = plan_mix(
        docs, make_df(spark, [(source, 1.0) for source in sources], WEIGHTS_SCHEMA)
    )
    word_counts = Counter()
    for doc in mix.apply(docs).select("source", "n_chars").collect():
        word_counts[doc.source] += doc.n_chars // 2
    assert word_counts == pytest.approx(
        dict.fromkeys(sources, 1.5 * sum(lengths)), abs=3
    )


def test_tilted_rates_meet_targets_within_max_copies():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 50, (200, 5)).astype(float)
    targets = sizes.sum(axis=1) * rng.choice([0, 0.3, 1.5, 1.99, 2], 200)
    rates = compute_tilted_rates(sizes, targets, rng.normal(size=5), max_copies=2)
    assert (sizes * rates).sum(axis=1) == pytest.approx(targets)
    assert rates.max() <= 2


def test_empty_input_returns_empty_allocation(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, rotating_weights(docs)).allocation().collect() == []
