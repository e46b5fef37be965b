"""Rule-based quality filtering using both document-level and host-level signals.

Document-level rules alone are imprecise: a good page may quote code, and a spam page may narrowly
pass. Failures are therefore aggregated per host. Rates are noisy for hosts with few documents, so
they are shrunk towards the mean across hosts by a beta prior fitted to the corpus (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    nvl,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.llm.documents import document_id, document_text
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# SQL failure condition for each rule. Base rules reject a document regardless of its host.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}
ANY_RULE = "any"

# Spark strings are under 2^31 bytes, so word positions fit in 30 bits.
_POSITION_BITS = 30


@dataclass(frozen=True)
class HostPolicy:
    """Thresholds applied to each host's smoothed failure rates.

    A host is blocked if its rate of failing any rule exceeds ``blocking_rate``. Otherwise, a rule
    is enforced on the host if its failure rate exceeds ``tolerated_rate``. Prior strength is a
    pseudo-count of texts, clamped between ``weakest_prior`` and ``strongest_prior``.
    """

    blocking_rate: float = 0.75
    tolerated_rate: float = 0.02
    weakest_prior: float = 4.0
    strongest_prior: float = 1000.0


def _encode_window_hashes(words: Column) -> Column:
    """Encode each word window as a long, with its hash in the high bits and position in the low."""

    def encode_window(position: Column) -> Column:
        window = (get(words, position + offset) for offset in range(WINDOW_WORDS))
        return shiftleft(xxhash64(*window), _POSITION_BITS).bitwiseOR(position)

    last_start = size(words) - WINDOW_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())
    return transform(starts, encode_window)


def _find_candidate_duplicate_windows(words: Column, sorted_keys: Column) -> Column:
    """Return the text and position of each window with a duplicate hash, sorted by text."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            key.bitwiseXOR(get(sorted_keys, index + offset)) for offset in (-1, 1)
        )
        return prev_xor.between(0, position_mask) | next_xor.between(0, position_mask)

    def build_window_struct(position: Column) -> Column:
        text = array_join(F.slice(words, position + 1, WINDOW_WORDS), " ")
        return struct(text.alias("text"), position.alias("at"))

    position_mask = 2**_POSITION_BITS - 1
    candidates = F.filter(sorted_keys, has_duplicate_hash)
    positions = transform(
        candidates, lambda key: key.bitwiseAND(position_mask).cast("int")
    )
    return sort_array(transform(positions, build_window_struct))


def _count_repeated_words(candidates: Column) -> Column:
    """Count words covered by repeated windows, comparing sorted texts to rule out hash collisions."""

    def is_repeated(window: Column, index: Column) -> Column:
        return window.text.isin(
            get(candidates, index - 1).text, get(candidates, index + 1).text
        )

    def get_word_positions(window: Column) -> Column:
        return array(*(window.at + offset for offset in range(WINDOW_WORDS)))

    positions = flatten(
        transform(F.filter(candidates, is_repeated), get_word_positions)
    )
    return size(array_distinct(positions))


def text_statistics(docs: DataFrame, host: Column | str = "source") -> DataFrame:
    """Return ``doc_id``, ``host``, ``text_hash``, text metrics and ``failed_rules`` for each row.

    Requires no shuffle and runs in O(n log n) time for a text of n words.
    """
    words, lines = col("words"), col("lines")
    host_col = col(host) if isinstance(host, str) else host
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("suspects")),
        "n_lines": size(lines),
    }
    failed_rules = [
        when(expr(condition), rule)
        for rule, condition in (BASE_RULES | HOST_RULES).items()
    ]
    return (
        docs.select(
            document_id(), nvl(host_col.cast("string"), lit("")), document_text()
        )
        .toDF("doc_id", "host", "text")
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("tags", sort_array(_encode_window_hashes(words)))
        .withColumn("suspects", _find_candidate_duplicate_windows(words, col("tags")))
        .select(
            "doc_id",
            "host",
            xxhash64("text").alias("text_hash"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
    )


def host_failures(statistics: DataFrame) -> DataFrame:
    """Count distinct ``texts`` and their ``failures`` per ``host`` and ``rule``."""
    failed_rules = col("failed_rules")
    conditions = {
        rule: array_contains(failed_rules, rule) for rule in BASE_RULES | HOST_RULES
    }
    conditions[ANY_RULE] = size(failed_rules) > 0
    return (
        statistics.select("host", "text_hash", failed_rules)
        .distinct()
        .groupBy("host")
        .agg(
            F.count("*").alias("texts"),
            *(count_if(conditions[rule]).alias(rule) for rule in conditions),
        )
        .unpivot(["host", "texts"], list(conditions), "rule", "failures")
    )


def estimate_beta_priors(failures: DataFrame, policy: HostPolicy) -> DataFrame:
    """Estimate each rule's prior ``mean`` and ``strength`` (alpha + beta) by the method of moments.

    Observed host rates have variance mean * (1 - mean) * (h + rho * (1 - h)), where h is the
    average of 1/texts and rho = 1 / (strength + 1). Hosts are weighted equally so that a large one
    cannot dominate the prior. If sampling noise explains all the variance, the maximum allowed
    strength is used.
    """
    moments = failures.groupBy("rule").agg(
        expr("avg(failures / texts) AS mean"),
        expr("var_samp(failures / texts) AS variance"),
        expr("avg(1 / texts) AS chance"),
    )
    rho = expr(
        "try_divide(try_divide(variance, mean * (1 - mean)) - chance, 1 - chance)"
    )
    capped_strength = least(when(rho > 0, 1 / rho - 1), lit(policy.strongest_prior))
    strength = greatest(capped_strength, lit(policy.weakest_prior))
    return moments.select("rule", "mean", strength.alias("strength"))


def host_verdicts(
    statistics: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return the smoothed ``host_rate``, ``host_blocked`` and ``enforced_rules`` per ``host``."""
    failures = materialize(host_failures(statistics), "host_failures")
    # Safe to broadcast: there is only one row per rule.
    priors = broadcast(estimate_beta_priors(failures, policy))
    rule = col("rule")
    rate = expr("(failures + mean * strength) / (texts + strength)")
    is_enforced = rule.isin(*HOST_RULES) & (rate > policy.tolerated_rate)
    return (
        failures.join(priors, "rule")
        .groupBy("host")
        .agg(
            F.max(when(rule == ANY_RULE, rate)).alias("host_rate"),
            sort_array(collect_list(when(is_enforced, rule))).alias("enforced_rules"),
        )
        .withColumn("host_blocked", col("host_rate") > policy.blocking_rate)
    )


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return text metrics, ``base_failed``, ``kept``, failed rules and the host verdict per row.

    A document is kept unless it fails a base rule, fails a rule that is enforced on its host, or
    comes from a blocked host. ``host`` is a column or expression, such as the domain of a URL.

    Null or empty texts have no words and fail the ``short`` rule. Long texts are not truncated.
    Null hosts are grouped under the empty string. Duplicate texts count once towards their host's
    rates, but every input row is returned, even with a null or duplicate ``doc_id``. Values exactly
    at a threshold pass. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    statistics = materialize(text_statistics(docs, host), "text_statistics")
    verdicts = materialize(host_verdicts(statistics, policy), "host_verdicts")
    base_failed = arrays_overlap("failed_rules", lit(list(BASE_RULES)))
    host_failed = col("host_blocked") | arrays_overlap("failed_rules", "enforced_rules")
    return skew_join(statistics, verdicts, ["host"]).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~host_failed).alias("kept"),
        *("failed_rules", "host", "host_rate", "host_blocked", "enforced_rules"),
    )
