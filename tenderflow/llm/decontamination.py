"""Detect benchmark contamination in training documents, including edited and partial copies.

Uses seed-and-extend matching: rare n-grams (seeds) of the benchmark items are the join key between
document passages and items, and each candidate pair is scored by local alignment. The corpus is
scanned twice, to count words and to find seeds, and only passages that may contain seeds are passed
downstream. There is no limit on the size of the benchmark.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.alignment import MATCH_SCORE, align_local
from tenderflow.llm.documents import (
    document_key,
    materialize_lookup_table,
    iter_text_chunks,
    make_text_udf,
)
from tenderflow.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from tenderflow.llm.words import TokenizedTexts
from tenderflow.session import materialize

MIN_SEED_WORDS = 2
MAX_SEED_WORDS = 5

# An alignment with a positive score spans less than this multiple of the item's word count.
_MAX_SPAN_FACTOR = 3
_CACHE_SIZE = 256
_PASSAGES_SCHEMA = (
    "array<struct<origin: long, text: string, seeds: array<long>, places: array<long>>>"
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for seed selection and contamination matching.

    An n-gram is rare if its expected frequency, assuming independent words, is below
    ``max_seed_rate`` per corpus word. A passage containing ``min_seeds`` seeds of an item is
    aligned with that item, regardless of how many other items share those seeds.

    Alignment scores are measured in matching words. A match must reach both ``min_similarity`` of
    the item's length and ``min_words`` (or the full length of a shorter item). A score of
    ``sure_words`` is a match for any item.

    Words covered by seeds shared by more than ``max_items_per_seed`` items are treated as a
    template, such as an instruction, if they number fewer than ``sure_words`` and make up at most
    half of the item. Below ``sure_words``, matching only the template is not enough: a match also
    needs ``min_seeds`` other seeds of the item, or a score five words above the template's length.
    Other shared text counts in full.
    """

    max_seed_rate: float = 1e-7
    max_items_per_seed: int = 50
    min_seeds: int = 2
    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 25


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the best match of each ``benchmark`` item (``item_id``, ``text``) in each passage.

    The result has the document's ``key`` and ``doc_id``, ``item_id``, ``similarity`` (1 for a full
    copy), and ``start`` and exclusive ``end`` offsets in code points. Matching ignores case,
    whitespace and punctuation, and texts are never truncated. Null and empty texts have no matches.
    Null items and items under five words never match, as they are too short to indicate copying.
    Null ids are preserved, duplicate rows count once, and empty input gives an empty result.
    """
    items = _hash_benchmark_items(benchmark)
    seeds = _select_seed_ngrams(
        items, _compute_word_log_frequencies(docs, items), settings
    )
    passages = _extract_candidate_passages(docs, seeds)

    hits = passages.select("passage", F.inline(F.arrays_zip("seeds", "places")))
    pairs = (
        hits.toDF("passage", "seed", "place")
        .join(seeds, "seed")
        .groupBy("passage", "item", "seeds_needed", "shared_words")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(~F.col("is_shared")).alias("own_hits"),
            F.min("place").alias("low"),
            F.max("place").alias("high"),
        )
        .filter("hits >= seeds_needed")
    )
    item_words = items.selectExpr(
        "item", "item_id", "transform(grams, g -> g[0]) AS words"
    )
    candidates = pairs.join(passages.drop("seeds", "places"), "passage").join(
        materialize_lookup_table(item_words, "item-words"), "item"
    )
    align_udf = F.arrow_udf(
        _align_pairs, "struct<score: long, start: long, end: long>"
    ).asNondeterministic()
    aligned = candidates.withColumn("best", align_udf("text", "words", "low", "high"))

    item_length = F.size("words")
    matched_words = F.col("best.score") / MATCH_SCORE
    min_words = F.least(item_length, F.lit(settings.min_words))
    threshold = F.greatest(item_length * settings.min_similarity, min_words)
    shared_words = F.col("shared_words")
    is_template_only = (
        shared_words.between(
            1, F.least(item_length / 2, F.lit(settings.sure_words - 1))
        )
        & (F.col("own_hits") < F.col("seeds_needed"))
        & (matched_words < shared_words + MAX_SEED_WORDS)
    )
    is_match = (matched_words >= settings.sure_words) | (
        (matched_words >= threshold) & ~is_template_only
    )
    matches = aligned.filter(is_match).select(
        "key",
        "key.doc_id",
        "item_id",
        (matched_words / item_length).alias("similarity"),
        (F.col("origin") + F.col("best.start")).alias("start"),
        (F.col("origin") + F.col("best.end")).alias("end"),
    )
    # Deduplicate, since overlapping passages can produce the same match.
    return matches.distinct()


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, max ``similarity`` and ``leaks`` per row of ``docs``.

    ``leaks`` lists the matches from ``find_leaks``, sorted by position and then by ``item_id``.
    """
    leak = F.struct("start", "end", "item_id", "similarity")
    leaks_by_doc = find_leaks(docs, benchmark, settings).groupBy("key")
    leaks_by_doc = leaks_by_doc.agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    keys = docs.select(document_key(docs).alias("key"))
    return keys.join(
        materialize_lookup_table(leaks_by_doc, "leaks"), "key", "left"
    ).select(
        "key.doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``find_leaks``, keeping all columns."""
    contaminated_keys = materialize_lookup_table(
        find_leaks(docs, benchmark, settings).select("key").distinct(), "leaks"
    )
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["key"], "anti"
    )


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate the benchmark items and hash the n-grams starting at each word position."""

    def hash_ngrams(texts: list[str]) -> list:
        tokens = TokenizedTexts(texts)
        ngram_hashes = np.stack(tokens.ngrams(MAX_SEED_WORDS), axis=1).view(np.int64)
        return [text_hashes.tolist() for text_hashes in tokens.by_text(ngram_hashes)]

    distinct_items = benchmark.select("item_id", "text").distinct()
    items = distinct_items.select(
        F.xxhash64("item_id", "text").alias("item"),
        "item_id",
        make_text_udf(hash_ngrams, "array<array<long>>")("text").alias("grams"),
    )
    return materialize(
        items.filter(F.size("grams") >= MAX_SEED_WORDS), "benchmark-items"
    )


def _compute_word_log_frequencies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the log relative frequency in the corpus of each word in the benchmark items."""
    item_words = items.select(F.explode("grams").alias("grams")).selectExpr(
        "grams[0] AS word"
    )
    bloom_filter = broadcast_bloom_filter(item_words, "word")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                hashes = TokenizedTexts(texts).hashes.view(np.int64)
                matched_hashes = hashes[probe_bloom_filter(bloom_filter.value, hashes)]
                words, word_counts = np.unique(matched_hashes, return_counts=True)
                # Count all remaining words together under the sentinel hash 0.
                word_counts = np.append(word_counts, len(hashes) - len(matched_hashes))
                yield pa.record_batch(
                    {"word": np.append(words, 0), "uses": word_counts}
                )

    counts = docs.select("text").mapInArrow(count_words, "word long, uses long")
    counts = counts.union(item_words.withColumn("uses", F.lit(1)))
    counts = materialize(
        counts.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts"
    )
    total = counts.agg(F.sum("uses")).first()[0] or 1
    return counts.select("word", F.log(F.col("uses") / total).alias("log_rate"))


def _select_seed_ngrams(
    items: DataFrame, log_frequencies: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Select the shortest rare n-gram at each word position of an item. 5-grams always qualify.

    Rarity is estimated from unigram frequencies, because a heavily leaked item would inflate the
    counts of its own n-grams. ``shared_words`` is the number of words in the item that are covered
    by widely shared seeds.
    """
    positions = items.select(
        "item",
        F.size("grams").alias("length"),
        F.posexplode("grams").alias("place", "grams"),
    )
    positions = positions.withColumn("word", F.col("grams")[0]).join(
        log_frequencies, "word"
    )

    candidate_sizes = []
    for n in range(MIN_SEED_WORDS, MAX_SEED_WORDS + 1):
        ngram_window = Window.partitionBy("item").orderBy("place").rowsBetween(0, n - 1)
        is_rare = F.sum("log_rate").over(ngram_window) <= math.log(
            settings.max_seed_rate
        )
        in_bounds = F.col("place") + n <= F.col("length")
        candidate_sizes.append(F.when(in_bounds & (is_rare | (n == MAX_SEED_WORDS)), n))
    positions = positions.withColumn("n", F.coalesce(*candidate_sizes)).filter(
        "n IS NOT NULL"
    )
    seeds = positions.groupBy(
        "item", "length", F.expr("grams[n - 1]").alias("seed")
    ).agg(
        F.expr("flatten(collect_list(sequence(place, place + n - 1)))").alias("covered")
    )

    is_shared = F.count("*") > settings.max_items_per_seed
    shared_flags = seeds.groupBy("seed").agg(is_shared.alias("is_shared"))
    seeds = materialize(seeds.join(shared_flags, "seed"), "item-seeds")
    shared_positions = F.flatten(
        F.collect_list(F.when(F.col("is_shared"), F.col("covered")))
    )
    item_stats = seeds.groupBy("item").agg(
        F.least(F.count("*"), F.lit(settings.min_seeds)).alias("seeds_needed"),
        F.size(F.array_distinct(shared_positions)).alias("shared_words"),
    )
    return materialize_lookup_table(
        seeds.drop("covered").join(item_stats, "item"), "seeds"
    )


def _extract_candidate_passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract passages around possible seed hits, padded to fit any alignment containing a hit."""
    bloom_filter = broadcast_bloom_filter(seeds, "seed")
    max_item_length, min_hits = seeds.agg(
        F.max("length"), F.min("seeds_needed")
    ).first()
    margin, min_hits = _MAX_SPAN_FACTOR * (max_item_length or 0), min_hits or 1

    def extract_passages(texts: list[str]) -> list:
        tokens = TokenizedTexts(texts)
        ngram_hashes = np.concatenate(
            tokens.ngrams(MAX_SEED_WORDS)[MIN_SEED_WORDS - 1 :]
        ).view(np.int64)
        hits = probe_bloom_filter(bloom_filter.value, ngram_hashes)
        hits = hits[np.argsort(hits % len(tokens), kind="stable")]
        positions = hits % len(tokens)

        passages = [[] for _ in texts]
        for window in _iter_seed_windows(positions, tokens.rows[positions], margin):
            hit_positions = positions[window]
            hit_hashes = ngram_hashes[hits[window]]
            if len(hit_positions) >= min_hits:
                row = tokens.rows[hit_positions[0]]
                first_word = max(hit_positions[0] - margin, tokens.bounds[row])
                start, end = tokens.span(
                    first_word,
                    min(hit_positions[-1] + margin, tokens.bounds[row + 1] - 1),
                )
                passages[row].append(
                    (
                        start,
                        texts[row][start:end],
                        hit_hashes,
                        hit_positions - first_word,
                    )
                )
        return passages

    passages_col = make_text_udf(extract_passages, _PASSAGES_SCHEMA)("text")
    passages = docs.select(document_key(docs).alias("key"), passages_col.alias("found"))
    passages = passages.select("key", F.inline("found"))
    passages = passages.withColumn("passage", F.struct("key", "origin"))
    return materialize(passages.dropDuplicates(["passage"]), "passages")


def _iter_seed_windows(
    positions: np.ndarray, row_indices: np.ndarray, margin: int
) -> Iterator[slice]:
    """Yield overlapping windows of seed hits, each within a single text.

    Any two hits less than ``margin`` apart share at least one window. The join replicates a passage
    once per candidate item, so a text that quotes an entire benchmark must not become one passage.
    """
    text_ends = np.searchsorted(row_indices, row_indices, "right")
    start = 0
    while start < len(positions):
        bounds = np.searchsorted(
            positions, positions[start] + margin * np.array([2, 3]), "right"
        )
        next_start, end = np.minimum(bounds, text_ends[start])
        yield slice(start, end)
        start = next_start


def _align_pairs(
    texts: pa.Array, items: pa.Array, lows: pa.Array, highs: pa.Array
) -> pa.Array:
    """Align each item with the window of its passage that surrounds the item's seed hits.

    Item words absent from the window can never match, so they are masked to zero. Items that differ
    only in those words then share a cached alignment.
    """

    @lru_cache(_CACHE_SIZE)
    def align_cached(item: bytes, window: bytes) -> tuple[int, int, int]:
        return align_local(
            np.frombuffer(item, np.int64), np.frombuffer(window, np.int64)
        )

    tokenize = lru_cache(1)(lambda text: TokenizedTexts([text]))
    results = []
    for text, item, low, high in zip(texts, items, lows.to_pylist(), highs.to_pylist()):
        tokens = tokenize(text.as_py())
        margin = _MAX_SPAN_FACTOR * len(item)
        offset = max(low - margin, 0)
        window = tokens.hashes[offset : high + margin].view(np.int64)
        hashes = item.values.to_numpy()
        masked_hashes = np.trim_zeros(hashes * np.isin(hashes, window))
        score, first, last = align_cached(masked_hashes.tobytes(), window.tobytes())
        results.append((score, *tokens.span(offset + first, offset + last)))
    return pa.array(
        results, pa.struct(dict.fromkeys(("score", "start", "end"), pa.int64()))
    )
