"""Toxic passage detection and document scoring, trained on document-level labels.

Each word is scored by its log odds of appearing in a toxic text. A linear scan finds all maximal
scoring segments, so an insult is detected at the end of a book as well as in a short note. An
extreme-value distribution fitted on clean texts gives each segment a surprise score adjusted for
text length, and the total surprise is calibrated to a probability.
"""

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.documents import sample_labelled_documents, make_text_udf
from tenderflow.llm.fitting import minimize, sigmoid
from tenderflow.llm.segments import ExtremeValues, find_maximal_segments
from tenderflow.llm.words import TokenizedTexts, combine_hashes
from tenderflow.session import materialize

_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training on up to ``max_training_rows`` texts and ``max_terms`` terms.

    A stem is the first ``stem_length`` letters of a word. Stem counts are smoothed towards the
    overall rate with a Dirichlet prior of strength ``prior_counts``, and word counts towards their
    stem's rate, so rare inflections of an insult are recognised. A term is toxic if its log odds
    reach ``min_log_odds`` and its or its toxic stem's log likelihood ratio reaches
    ``min_evidence``. All other words incur a penalty of ``word_cost``.
    """

    max_training_rows: int = 20_000
    max_terms: int = 50_000
    stem_length: int = 5
    prior_counts: float = 1.0
    min_log_odds: float = 2.5
    max_log_odds: float = 8.0
    min_evidence: float = 6.0
    word_cost: float = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Log odds lookup sorted by term hash. Out-of-vocabulary words fall back to their stem."""

    terms: np.ndarray
    log_odds: np.ndarray
    settings: ToxicitySettings

    def word_scores(self, tokens: TokenizedTexts) -> np.ndarray:
        scores = np.full(len(tokens), -self.settings.word_cost)
        if len(self.terms):
            for hashes in (
                _hash_stems(tokens, self.settings.stem_length),
                tokens.hashes.view(np.int64),
            ):
                indices = np.searchsorted(self.terms[:-1], hashes)
                in_lexicon = self.terms[indices] == hashes
                scores[in_lexicon] = self.log_odds[indices[in_lexicon]]
        return scores


@dataclass(frozen=True)
class Link:
    """Logistic calibration from log(1 + surprise) to a probability, with a lower bound.

    The lower bound absorbs label noise: texts labelled toxic without any detectable toxic content
    would otherwise flatten the curve.
    """

    intercept: float = -6.0
    slope: float = 3.0
    floor_log_odds: float = -5.0

    def probability(self, surprise: np.ndarray | float) -> np.ndarray:
        floor = sigmoid(self.floor_log_odds)
        return floor + (1 - floor) * sigmoid(
            self.intercept + self.slope * np.log1p(surprise)
        )

    @classmethod
    def fit(cls, surprises: np.ndarray, is_toxic: np.ndarray) -> "Link":
        """Fit by maximum likelihood with a weak Gaussian prior centred on the defaults."""
        prior_mean = np.array(astuple(cls()))
        prior_precision = 0.02

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = params[0] + params[1] * np.log1p(surprises)
            prior_grad = prior_precision * (params - prior_mean)
            probs = np.maximum(cls(*params).probability(surprises), 1e-300)
            clean_loss = np.logaddexp(0, logits) + np.logaddexp(0, params[2])
            error = np.where(is_toxic, 1 - 1 / probs, 1.0)
            logit_grad = error * sigmoid(logits)
            gradient = [
                logit_grad.sum(),
                logit_grad @ np.log1p(surprises),
                error.sum() * sigmoid(params[2]),
            ]
            loss = np.where(is_toxic, -np.log(probs), clean_loss).sum()
            return loss + prior_grad @ (params - prior_mean) / 2, gradient + prior_grad

        return cls(*minimize(objective, prior_mean, tolerance=1e-10).tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores in clean text, and a link function."""

    lexicon: Lexicon
    chance: ExtremeValues
    link: Link


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model using only the texts and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Labels with a null or no matching document are dropped, and conflicting labels resolve to toxic.
    The null distribution and link function are fitted on leave-one-out scores, which exclude each
    text's own counts from the lexicon. Without toxic examples, no passages are detected and all
    scores are near zero.
    """
    sample = sample_labelled_documents(
        docs, labels, "toxic", settings.max_training_rows
    )
    sample = _deduplicate_sample(
        sample.withColumn("toxic", F.col("toxic").cast("int") > 0)
    )
    lexicon, clean_loo_lexicon, toxic_loo_lexicon = _fit_lexicons(sample, settings)
    clean_segments = _compute_segment_scores(
        sample.filter("NOT toxic"), clean_loo_lexicon
    )
    toxic_segments = _compute_segment_scores(sample.filter("toxic"), toxic_loo_lexicon)
    segments = materialize(clean_segments.union(toxic_segments), "training-segments")

    def collect_arrays(df: DataFrame, *columns: Column) -> list[np.ndarray]:
        table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
        return [column.to_numpy() for column in table.columns[1:]]

    max_score = F.coalesce(F.array_max("sums"), F.lit(0.0))
    null_dist = ExtremeValues.fit(
        *collect_arrays(segments.filter("NOT toxic"), max_score, F.col("length"))
    )
    log_expected = null_dist.log_rate + F.log("length")
    surprises = F.transform(
        "sums", lambda s: F.greatest(null_dist.decay * s - log_expected, F.lit(0))
    )
    total_surprise = F.aggregate(surprises, F.lit(0.0), lambda acc, x: acc + x)
    return ToxicityModel(
        lexicon,
        null_dist,
        Link.fit(*collect_arrays(segments, total_surprise, F.col("toxic"))),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and toxic ``passages`` for each row.

    Each passage has ``start`` and exclusive ``end`` offsets in code points, its ``log_odds``, and
    the ``p_value`` of a score at least as high in a clean text of the same length. Texts are
    scanned without truncation or a shuffle. Null and empty texts get the minimum score and no
    passages. Rows are scored independently, so null ids and duplicates are preserved, and empty
    input produces empty output.
    """

    def score_batch(texts: list[str]) -> list:
        tokens, results = TokenizedTexts(texts), []
        for offset, scores in zip(
            tokens.bounds, tokens.by_text(model.lexicon.word_scores(tokens))
        ):
            total_surprise, passages = 0.0, []
            for first, last, log_odds in find_maximal_segments(scores):
                surprise = model.chance.surprise(log_odds, len(scores))
                total_surprise += max(surprise, 0.0)
                if (p_value := -np.expm1(-np.exp(-surprise))) <= max_p_value:
                    passages.append(
                        (*tokens.span(offset + first, offset + last), log_odds, p_value)
                    )
            results.append((model.link.probability(total_surprise), passages))
        return results

    score_udf = make_text_udf(
        score_batch, f"struct<score: double, passages: {_PASSAGES_SCHEMA}>"
    )
    return docs.select("doc_id", score_udf("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _hash_stems(tokens: TokenizedTexts, length: int) -> np.ndarray:
    prefix_hashes = tokens.hash_between(
        tokens.starts, np.minimum(tokens.ends, tokens.starts + length)
    )
    return (~prefix_hashes).view(np.int64)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop training texts that share a label and a MinHash value with a lower ``doc_id``.

    Otherwise, near-duplicates of a toxic text would count as independent evidence for all of its
    rare words.
    """

    def compute_signatures(texts: list[str]) -> list:
        tokens = TokenizedTexts(texts)
        shingles = tokens.ngrams(_SHINGLE_WORDS)[-1]
        hashes = np.stack(
            [combine_hashes(shingles, seed) for seed in range(_SKETCH_SIZE)], axis=1
        )
        return [
            rows.min(axis=0, initial=2**64 - 1).view(np.int64)
            for rows in tokens.by_text(hashes)
        ]

    signatures = sample.withColumn(
        "sketch", make_text_udf(compute_signatures, "array<long>")("text")
    )
    signatures = materialize(signatures, "training-texts")
    minhashes = signatures.select(
        "doc_id", "toxic", F.posexplode("sketch").alias("mark_no", "mark")
    )
    bucket_min_ids = minhashes.groupBy("toxic", "mark_no", "mark").agg(
        F.min("doc_id").alias("doc_id")
    )
    unique_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(F.col("count") == _SKETCH_SIZE)
    )
    # Safe to broadcast: these ids are a subset of the size-limited sample.
    return signatures.join(
        F.broadcast(materialize(unique_ids, "independent-texts")), "doc_id", "semi"
    )


def _fit_lexicons(sample: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Return the full lexicon and its leave-one-out variants for a clean and a toxic text."""

    def extract_distinct_terms(texts: list[str]) -> list:
        tokens = TokenizedTexts(texts)
        stems_by_text = tokens.by_text(_hash_stems(tokens, settings.stem_length))
        results = []
        for word_hashes, stem_hashes in zip(
            tokens.by_text(tokens.hashes.view(np.int64)), stems_by_text
        ):
            terms, indices = np.unique(
                np.append(word_hashes, stem_hashes), return_index=True
            )
            results.append((terms, np.append(stem_hashes, stem_hashes)[indices]))
        return results

    terms_udf = make_text_udf(
        extract_distinct_terms, "struct<term: array<long>, stem: array<long>>"
    )
    doc_terms = sample.select("toxic", terms_udf("text").alias("found")).select(
        "toxic", "found.*"
    )
    counts = doc_terms.select("toxic", F.inline(F.arrays_zip("term", "stem"))).groupBy(
        "term", "stem"
    )
    counts = counts.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
    counts = materialize(counts, "term-counts")

    stem_counts = counts.filter("term = stem")
    toxic_count, total_count = stem_counts.agg(F.sum("toxic"), F.sum("texts")).first()
    base_rate = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    stem_counts = stem_counts.selectExpr(
        "stem", "toxic AS stem_toxic", "texts AS stem_texts"
    )

    variants = [
        _compute_log_odds(base_rate, *held_out, settings)
        for held_out in ((0, 0), (0, 1), (1, 1))
    ]
    in_lexicon = F.lit(False)
    for _, is_relevant in variants:
        in_lexicon |= is_relevant
    vocabulary = counts.join(stem_counts.filter("stem_toxic > 0"), "stem").filter(
        in_lexicon
    )
    vocabulary = vocabulary.orderBy(F.desc("texts"), "term").limit(settings.max_terms)
    scores = (score.alias(f"variant_{i}") for i, (score, _) in enumerate(variants))
    hashes, *scores = (
        vocabulary.select("term", *scores).toArrow().sort_by("term").columns
    )
    return [
        Lexicon(hashes.to_numpy(), column.to_numpy(), settings) for column in scores
    ]


def _compute_log_odds(
    base_rate: float,
    held_out_toxic: int,
    held_out_texts: int,
    settings: ToxicitySettings,
) -> tuple[Column, Column]:
    """Return a term's score and whether it or its stem is toxic, excluding held-out counts."""

    def estimate(prefix: str, prior_rate: Column) -> tuple[Column, Column, Column]:
        text_count = F.col(f"{prefix}texts") - held_out_texts
        toxic_count = F.least(
            F.greatest(F.col(f"{prefix}toxic") - held_out_toxic, F.lit(0)), text_count
        )
        rate = (toxic_count + settings.prior_counts * prior_rate) / (
            text_count + settings.prior_counts
        )
        log_likelihood_ratio = sum(
            F.when(
                count > 0, count * F.log(count / (text_count * expected_rate))
            ).otherwise(0)
            for count, expected_rate in (
                (toxic_count, base_rate),
                (text_count - toxic_count, 1 - base_rate),
            )
        )
        odds_ratio = (
            rate / F.greatest(1 - rate, F.lit(1e-12)) * ((1 - base_rate) / base_rate)
        )
        return rate, F.log(odds_ratio), log_likelihood_ratio >= settings.min_evidence

    stem_rate, stem_log_odds, stem_is_significant = estimate("stem_", F.lit(base_rate))
    stem_is_toxic = stem_is_significant & (stem_log_odds >= settings.min_log_odds)
    prior_rate = F.when(F.col("term") != F.col("stem"), stem_rate).otherwise(base_rate)
    _, log_odds, is_significant = estimate("", prior_rate)
    is_toxic = (is_significant | stem_is_toxic) & (log_odds >= settings.min_log_odds)
    score = F.when(is_toxic, F.least(log_odds, F.lit(settings.max_log_odds)))
    return score.otherwise(-settings.word_cost), is_toxic | stem_is_toxic


def _compute_segment_scores(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    def score_segments(texts: list[str]) -> list:
        tokens = TokenizedTexts(texts)
        return [
            (len(scores), [total for _, _, total in find_maximal_segments(scores)])
            for scores in tokens.by_text(lexicon.word_scores(tokens))
        ]

    segments = make_text_udf(
        score_segments, "struct<length: long, sums: array<double>>"
    )("text")
    return sample.withColumn("found", segments).select("doc_id", "toxic", "found.*")
