"""Find credentials in a corpus, and use ownership counts to distinguish live ones from examples.

A string shared by many owners is assumed to be copied from documentation; a random-looking one with a single
owner, in any number of repositories, is probably real. Candidates are compared by their SHA-256, so no secret
is ever shuffled or written. All steps use built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from roomnights.llm.documents import DOCUMENT_KEY, text_or_empty, with_document_key
from roomnights.operators.keyed import join_dimension, join_dimension_null_safe
from roomnights.session import checkpointed

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """A regex whose leftmost, non-overlapping matches are candidates if their capture ``group`` is long enough."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    conclusive: bool = True  # whether a match is reported regardless of its verdict


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length=16),
    Detector("hex", r"[0-9a-f]{32,}", min_length=32),
    Detector("opaque", r"[A-Za-z0-9+_-]{20,}", min_length=20, conclusive=False),
)

# Words that documentation uses to mark a value as a placeholder.
PLACEHOLDER_WORDS = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx"
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class ExampleThresholds:
    """Thresholds for classifying a value as an example.

    An example has at least ``owners`` owners, or multiple owners and at least ``repositories`` repositories in total.
    """

    owners: int = 3
    repositories: int = 10


def scan_secrets(
    documents: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, ordered by start offset and then by detector.

    A finding has ``start`` and ``end`` (zero-based code point offsets of the whole match, end exclusive),
    ``kind``, the ``n_owners`` and ``n_repositories`` that share its value, and a ``verdict``: example,
    placeholder or live. Candidates from conclusive detectors are always reported. An opaque string of digits
    and mixed-case letters is reported only if it is live and not contained in a conclusive match.

    Texts are scanned in full, and null text is treated as empty. Null counts as a single owner, or as a single
    repository within an owner. Duplicate rows each get the findings but are counted once; null ids are
    preserved. Other columns are ignored, and empty input returns an empty result.
    """
    source_df = documents.select("doc_id", "text", owner, repository).toDF(
        "doc_id", "text", "owner", "repository"
    )
    matches = checkpointed(
        _find_matches(
            with_document_key(source_df, text_or_empty(), "owner", "repository")
        )
    )
    candidates = join_dimension(
        _select_candidates(matches),
        _count_owners_and_repositories(matches),
        "digest",
        "inner",
    )

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= thresholds.owners) | (
        (n_owners > 1) & (n_repositories >= thresholds.repositories)
    )
    classified_df = candidates.withColumn(
        "verdict",
        when(is_example, EXAMPLE).when(col("random"), LIVE).otherwise(PLACEHOLDER),
    )
    reported_df = classified_df.filter(col("conclusive") | (col("verdict") == LIVE))

    finding = struct(
        "start", "detector", "end", "kind", "verdict", "n_owners", "n_repositories"
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("detector")
    )
    findings = reported_df.groupBy(*DOCUMENT_KEY).agg(sorted_findings.alias("findings"))
    joined_df = join_dimension_null_safe(
        with_document_key(documents), findings, DOCUMENT_KEY, "left"
    )
    return joined_df.select("doc_id", coalesce("findings", array()).alias("findings"))


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return every match with the ``gap`` before it. ``digest`` is null if it fails its detector's validation."""

    def extract_matches(detector_index: int, detector: Detector) -> Column:
        pattern = lit(detector.pattern)

        def build_match_struct(match: Column, preceding_text: Column) -> Column:
            return struct(
                lit(detector_index).alias("detector"),
                lit(detector.kind).alias("kind"),
                lit(detector.conclusive).alias("conclusive"),
                length(preceding_text).alias("gap"),
                length(match).alias("size"),
                regexp_extract(match, detector.pattern, detector.group).alias("value"),
                lit(detector.min_length).alias("min_length"),
            )

        match_structs = zip_with(
            regexp_extract_all("text", pattern, 0),
            split("text", pattern),
            build_match_struct,
        )
        non_null_matches = F.filter(
            match_structs, lambda match: match["size"].isNotNull()
        )
        return when(col("text").rlike(detector.pattern), non_null_matches).otherwise(
            array()
        )

    all_matches = concat(
        *(extract_matches(index, detector) for index, detector in enumerate(DETECTORS))
    )
    # An outer explode stops the optimizer from inferring a filter on the array, which would run the regexes twice.
    df = texts.select(
        *DOCUMENT_KEY,
        "owner",
        "repository",
        posexplode_outer(all_matches).alias("place", "match"),
    )
    df = df.filter(col("place").isNotNull()).select(
        *DOCUMENT_KEY, "owner", "repository", "place", "match.*"
    )
    value = col("value")
    has_mixed_chars = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    is_valid = (length(value) >= col("min_length")) & (
        col("conclusive") | has_mixed_chars
    )
    has_diverse_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    derived_cols = {
        "digest": when(is_valid, unhex(sha2(value, 256))),
        "random": has_diverse_chars & ~value.rlike(PLACEHOLDER_WORDS),
    }
    return df.withColumns(derived_cols).drop("value", "min_length")


def _select_candidates(matches: DataFrame) -> DataFrame:
    """Return valid matches with their offsets, excluding inconclusive ones contained in a conclusive match."""
    deduplicated_df = (
        matches.drop("owner", "repository").distinct().repartition(*DOCUMENT_KEY)
    )
    end = F.sum(col("gap") + col("size")).over(
        Window.partitionBy(*DOCUMENT_KEY, "detector").orderBy("place")
    )
    spans = deduplicated_df.withColumn("end", end).withColumn(
        "start", col("end") - col("size")
    )
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    max_conclusive_end = F.max(when(col("conclusive"), col("end")).otherwise(0)).over(
        window
    )
    valid_df = spans.filter(col("digest").isNotNull()).withColumn(
        "reach", max_conclusive_end
    )
    return valid_df.filter(col("conclusive") | (col("end") > col("reach")))


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Compute exact distinct counts per digest, with partial aggregation before each shuffle to avoid skew."""
    ownership_df = (
        matches.filter(col("digest").isNotNull())
        .select("digest", "owner", "repository")
        .distinct()
    )
    counts_by_owner = ownership_df.groupBy("digest", "owner").count()
    return counts_by_owner.groupBy("digest").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
