"""Secret scanning that uses ownership counts to distinguish live credentials from examples.

A key that appears across many owners and repositories is assumed to be copied from documentation.
A random-looking key with a single owner is probably live. Only DataFrame operations are used, and
candidate values are hashed before they are shuffled or materialized.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.documents import document_key, materialize_lookup_table
from tenderflow.session import materialize

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SHARED = "shared"
LIVE = "live"

_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}|^[\[<$]"
)
_MIN_DISTINCT_CHARACTERS = 5
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SecretDetector:
    """A regex that captures the secret in group ``value_group``, which must end the match.

    Every match must contain one of ``markers``, which act as a prefilter: the regex is skipped for
    texts that contain none of them.
    """

    kind: str
    markers: tuple[str, ...]
    pattern: str
    value_group: int = 0
    min_length: int = 1


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        (":", "="),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=8,
    ),
    SecretDetector("access", ("AKIA",), r"AKIA[A-Z0-9]{12,}"),
    SecretDetector("hex", tuple("abcdef0123456789"), r"[0-9a-f]{32,}"),
)

# Well-known token formats. Matches are reported only when classified as live or shared.
_VENDOR_PREFIXES = "gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk_live_|AIza"
EXTRA_DETECTORS = (
    SecretDetector(
        "vendor",
        ("_", "glpat-", "xox", "AIza"),
        rf"(?<![\w-])(?:{_VENDOR_PREFIXES})[\w-]{{20,}}",
    ),
    SecretDetector("jwt", (".eyJ",), r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretDetector(
        "url_password", ("@",), r"://[^\s/:@]+:([^\s/@]{6,})(?=@)", value_group=1
    ),
    SecretDetector(
        "private_key",
        ("PRIVATE KEY",),
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,}+)(?=-----END)",
        value_group=1,
    ),
)


@dataclass(frozen=True)
class OwnershipSettings:
    """Owner and repository column names, and the thresholds that mark a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return one row per candidate secret, classified using corpus-wide counts of its value.

    The output has the document's ``key`` and ``doc_id``, ``kind``, the code point offsets
    ``start``, ``value_start`` and ``end`` (exclusive), ``secret_sha256``, ``n_owners``,
    ``n_repositories`` and ``verdict``. The verdict is ``example`` if the value is widely copied,
    otherwise ``placeholder`` if it does not look random, otherwise ``live`` for one owner or
    ``shared`` for several. Matches can overlap only if they are of different kinds.

    Texts are scanned without truncation. Null texts, empty texts and empty input produce no rows.
    Null counts as one owner or repository, null ids are preserved, and duplicate rows count once.
    """
    candidates = materialize(_extract_candidates(docs, ownership), "secret-candidates")
    usage_counts = candidates.groupBy("secret_sha256").agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )
    is_example = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(~F.col("looks_random"), PLACEHOLDER)
        .when(F.col("n_owners") > 1, SHARED)
        .otherwise(LIVE)
    )
    findings = candidates.join(
        materialize_lookup_table(usage_counts, "secret-holders"), "secret_sha256"
    )
    findings = findings.withColumns({"doc_id": F.col("key.doc_id"), "verdict": verdict})
    return findings.drop("owner", "repository", "looks_random").distinct()


def secret_spans(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted by start and detector order.

    Includes all base detector matches, plus any others that are live or shared. See
    ``find_secrets``.
    """
    is_base = F.col("kind_no") < len(BASE_DETECTORS)
    span = F.struct(
        "start", "kind_no", "end", "kind", is_base.alias("is_base"), "verdict"
    )
    findings = find_secrets(docs, ownership).filter(
        is_base | F.col("verdict").isin(LIVE, SHARED)
    )
    findings = findings.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    keys = docs.select(document_key(docs).alias("key"))
    joined = keys.join(
        materialize_lookup_table(findings, "secret-spans"), "key", "left"
    )
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each live or shared secret with ``mask``, preserving all rows and columns.

    Overlapping secrets share a single mask. Examples, placeholders and null texts are unchanged.
    """
    secrets = find_secrets(docs, ownership).filter(F.col("verdict").isin(LIVE, SHARED))
    window = Window.partitionBy("key").orderBy("value_start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_mask = F.coalesce(F.col("value_start") > prev_max_end, F.lit(True))
    gap = F.array(F.coalesce(prev_max_end, F.lit(0)), "value_start")
    gaps = secrets.select(
        "key", "end", F.when(starts_new_mask, gap).alias("gap")
    ).groupBy("key")
    gaps = gaps.agg(
        F.sort_array(F.collect_list("gap")).alias("gaps"), F.max("end").alias("rest")
    )
    gaps = materialize_lookup_table(gaps, "unmasked-stretches")

    text = docs["text"]
    unmasked_spans = F.array_append(gaps["gaps"], F.array(gaps["rest"], F.length(text)))
    masked = F.array_join(_extract_substrings(text, unmasked_spans), mask)
    redacted = F.when(gaps["key"].isNull(), text).otherwise(masked)
    joined = docs.join(gaps, document_key(docs) == gaps["key"], "left")
    return joined.select(
        F.struct(docs["*"]).withField("text", redacted).alias("row")
    ).select("row.*")


def _extract_candidates(docs: DataFrame, ownership: OwnershipSettings) -> DataFrame:
    """Extract hashed candidate secrets and their offsets.

    Spark's regex extraction returns no offsets, so they are derived from a running sum of match
    and gap lengths.
    """
    detectors = enumerate((*BASE_DETECTORS, *EXTRA_DETECTORS))
    matches = docs.select(
        document_key(docs).alias("key"),
        F.xxhash64(ownership.owner).alias("owner"),
        F.xxhash64(ownership.owner, ownership.repository).alias("repository"),
        F.inline(
            F.concat(
                *(
                    _extract_matches(docs["text"], i, detector)
                    for i, detector in detectors
                )
            )
        ),
    )
    value = F.col("value")
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    looks_random = (n_distinct_chars >= _MIN_DISTINCT_CHARACTERS) & ~value.rlike(
        _PLACEHOLDER_WORDS
    )
    hashed = matches.withColumns(
        {
            "secret_sha256": F.sha2(value, 256),
            "value_length": F.length(value),
            "looks_random": looks_random,
        }
    )
    window = Window.partitionBy("key", "repository", "kind_no").orderBy("match_no")
    end = F.sum(F.col("gap") + F.col("length")).over(window)
    with_offsets = hashed.drop("value").distinct().withColumn("end", end)
    return with_offsets.filter("value_length >= min_length").selectExpr(
        "key",
        "owner",
        "repository",
        "kind_no",
        "kind",
        "end - length AS start",
        "end - value_length AS value_start",
        "end",
        "secret_sha256",
        "looks_random",
    )


def _extract_matches(
    text: Column, detector_index: int, detector: SecretDetector
) -> Column:
    def build_match_struct(match: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("kind_no"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.min_length).alias("min_length"),
            match_index.alias("match_no"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            match["value"].alias("value"),
        )

    parts = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(detector.pattern), 0).alias("whole"),
        F.regexp_extract_all(text, F.lit(detector.pattern), detector.value_group).alias(
            "value"
        ),
    )
    matches = F.transform(
        F.filter(parts, lambda match: match["whole"].isNotNull()), build_match_struct
    )
    has_marker = reduce(or_, map(text.contains, detector.markers))
    return F.when(has_marker & text.rlike(detector.pattern), matches).otherwise(
        F.array()
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each [start, end) span.

    The text is chunked so that ``substring`` does not scan from the beginning for every span.
    """

    def extract_from_chunks(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span[0].cast("int")
            end = span[1].cast("int")
            first, last = (
                F.floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            chunk_text = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return F.substring(chunk_text, start % _CHUNK_SIZE + 1, end - start)

        return F.transform(spans, extract_span)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    return F.transform(F.array(chunks), extract_from_chunks)[0]
