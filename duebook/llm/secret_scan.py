"""Credential detection, using ownership counts to separate live secrets from copied examples.

Regex detectors find candidates. Their values are hashed, and distinct repositories and owners are
counted per hash across the corpus: a value shared by many owners comes from a tutorial or template,
while one with few owners is probably live. The aggregation sees only hashes and offsets.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    decode,
    element_at,
    encode,
    get,
    inline_outer,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from duebook.llm.documents import document_key, document_text
from duebook.llm.spans import once
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose ``value_group`` is a candidate if it has at least ``min_length`` characters.

    Candidates from base detectors are always reported. The other detectors are prone to false
    positives, so their candidates are reported only when the value is classified as live.
    """

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0
    is_base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        value_group=2,
        is_base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", min_length=20, is_base=True),
    Detector("hex", r"[0-9a-f]{24,}", min_length=24, is_base=True),
    Detector("login", r"://[^\s:/@]+:([^\s/@]+)@", min_length=6, value_group=1),
    # A long token with digits and mixed-case letters, typical of most vendors' API keys.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z][A-Z])[\w+-]+",
        min_length=24,
    ),
)

# Matches values that look like placeholders rather than real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|password|your[_-]|(.)\1{5}"
)

_REDACTION_MASKS = {"live": "[redacted credential]", "example": "[redacted example]"}

# Four bytes per code point allows slicing by offset without scanning from the start of the text.
_FIXED_WIDTH, _CHAR_BYTES = "UTF-32", 4


def _find_matches(text: Column, detector_idx: int, detector: Detector) -> Column:
    """Return a detector's leftmost non-overlapping matches, each with its gap from the previous."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, detector.pattern, detector.value_group)
        # Search from the right, since the value may also appear earlier in the match.
        suffix_length = instr(reverse(match), reverse(value)) - 1
        return struct(
            lit(detector_idx).alias("detector"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            length(value).alias("value_length"),
            suffix_length.alias("trailer"),
            sha2(value, 256).alias("value_sha256"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
            (length(value) >= detector.min_length).alias("is_candidate"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        match_structs = zip_with(matches, gaps, build_match_struct)
        indexed_matches = transform(
            match_structs, lambda match, idx: match.withField("number", idx)
        )
        return when(size(matches) > 0, indexed_matches).otherwise(array())

    return once(regexp_extract_all(text, lit(detector.pattern), 0), annotate_matches)


def _run_detectors(
    docs: DataFrame, repository: str, owner: str, *extra_cols: Column
) -> DataFrame:
    matches = [
        _find_matches(document_text(), *indexed_detector)
        for indexed_detector in enumerate(DETECTORS)
    ]
    return docs.select(
        document_key(),
        col(repository).cast("string").alias("repository"),
        col(owner).cast("string").alias("owner"),
        concat(*matches).alias("matches"),
        *extra_cols,
    )


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate with its ownership, match and value offsets, and value hash."""
    key_cols = ["key", "repository", "owner"]
    match_window = Window.partitionBy(*key_cols, "detector").orderBy("number")
    # Use inline_outer: with plain inline, Spark infers a filter that re-evaluates every regex.
    return (
        scanned.select(*key_cols, inline_outer("matches"))
        .filter("number IS NOT NULL")
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(match_window).cast("int")
        )
        .filter("is_candidate")
        .selectExpr(
            *key_cols,
            "detector",
            "end - length AS start",
            "end",
            "end - trailer - value_length AS value_start",
            "end - trailer AS value_end",
            "value_sha256",
            "is_placeholder",
        )
    )


def classify_by_ownership(
    candidates: DataFrame, min_owners: int, min_repositories: int
) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per value hash and assign a ``verdict``."""
    is_widespread = (col("owners") >= min_owners) & (
        col("repositories") >= min_repositories
    )
    verdict = when(is_widespread | col("is_placeholder"), "example").otherwise("live")
    return (
        candidates.groupBy("value_sha256")
        .agg(
            count_distinct(struct("owner")).alias("owners"),
            count_distinct(struct("owner", "repository")).alias("repositories"),
            bool_or("is_placeholder").alias("is_placeholder"),
        )
        .select("value_sha256", "owners", "repositories", verdict.alias("verdict"))
    )


def _build_findings(
    scanned: DataFrame, min_owners: int = 3, min_repositories: int = 5
) -> DataFrame:
    candidates = materialize(_extract_candidates(scanned), "secret_candidates")
    verdicts = classify_by_ownership(candidates, min_owners, min_repositories)
    finding = struct(
        *("start", "detector", "end", "kind", "is_base", "value_start", "value_end"),
        *verdicts.columns,
    )
    return materialize(
        skew_join(candidates, verdicts, ["value_sha256"])
        .withColumn(
            "kind", get(lit([detector.kind for detector in DETECTORS]), "detector")
        )
        .withColumn(
            "is_base",
            get(lit([detector.is_base for detector in DETECTORS]), "detector"),
        )
        .filter("is_base OR verdict = 'live'")
        .groupBy("key")
        .agg(sort_array(collect_set(finding)).alias("findings")),
        "secret_findings",
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    **thresholds: int,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` per input row, with findings sorted by start, then detector.

    Each finding has its ``kind``, the spans of the full match and of the value (in code points,
    end-exclusive), the value's hash, its ownership counts and its ``verdict``. ``repository`` and
    ``owner`` are column names. A value is an ``example`` if it meets both ``thresholds``,
    ``min_owners`` (default 3) and ``min_repositories`` (default 5), or if it looks like a
    placeholder; otherwise it is ``live``.

    Null and empty texts have no findings, and long texts are scanned in full. A null owner counts
    as one owner, and a null repository as one repository of its owner. Duplicate rows get the same
    findings and are counted once. Empty input gives an empty result. Other columns are ignored.
    """
    findings = _build_findings(_run_detectors(docs, repository, owner), **thresholds)
    joined = skew_join(docs.select(document_key()), findings, ["key"], "left")
    return joined.select("key.doc_id", coalesce("findings", array()).alias("findings"))


def _mask_findings(text: Column, findings: Column) -> Column:
    """Replace each detected value in ``text`` with its mask. Overlapping values share the first mask.

    Start and end offsets are sorted independently, and a value begins a new mask if it starts at or
    after the previous end. Each segment is therefore copied once, regardless of the finding count.
    """

    def to_mask_span(finding: Column) -> Column:
        mask = when(finding.verdict == "live", _REDACTION_MASKS["live"]).otherwise(
            _REDACTION_MASKS["example"]
        )
        start = finding.value_start.alias("start")
        end = finding.value_end.alias("end")
        return struct(start, end, mask.alias("mask"))

    def apply_masks(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = inputs.chars.substr(
                start * _CHAR_BYTES + 1, (end - start) * _CHAR_BYTES
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
            return decode(concat(lit(BOM_UTF32_BE), encoded), _FIXED_WIDTH)

        def build_masked_segment(span: Column, idx: Column) -> Column:
            previous_end = get(inputs.ends, idx)
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), span.mask),
            )

        suffix = slice_text(element_at(inputs.ends, -1), length(text))
        return concat(
            array_join(transform(inputs.covers, build_masked_segment), ""), suffix
        )

    inputs = struct(
        encode(text, _FIXED_WIDTH).alias("chars"),
        sort_array(transform(findings, to_mask_span)).alias("covers"),
        array_prepend(sort_array(findings.value_end), 0).alias("ends"),
    )
    return when(findings.isNotNull(), once(inputs, apply_masks))


def redact_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    **thresholds: int,
) -> DataFrame:
    """Return all rows of ``docs`` with the values reported by ``scan_secrets`` masked in the text.

    The mask indicates the verdict. If an ``n_chars`` column exists, it is updated for redacted
    rows. All other rows and columns, including null texts, are unchanged.

    The scan is materialized so that only the few rows with a match are shuffled for the join with
    their findings.
    """
    scanned = materialize(
        _run_detectors(docs, repository, owner, struct("*").alias("doc")), "scanned"
    )
    has_match = size("matches") > 0
    doc, masked_text = col("doc"), col("masked")
    redacted_doc = doc.withField("text", masked_text)
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField("n_chars", length(masked_text))
    return (
        skew_join(
            scanned.filter(has_match),
            _build_findings(scanned, **thresholds),
            ["key"],
            "left",
        )
        .withColumn("masked", _mask_findings(doc.text, col("findings")))
        .select(when(masked_text.isNull(), doc).otherwise(redacted_doc).alias("doc"))
        .union(scanned.filter(~has_match).select("doc"))
        .select("doc.*")
    )
