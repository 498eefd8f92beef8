"""Detect personal data (PII) with fixed-format regexes and bootstrapped context patterns.

Fixed-format matches provide the seeds. The words around a seed form a *pattern*, such as
"reach me at _", and every identifier-like string in that context is an *instance* of it. Patterns
and instances are scored alternately, so high-confidence patterns can detect identifiers of unknown
formats. The implementation uses only DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import join_text_results, materialize_to_scratch, text_key
from starmart.operators.lookup import lookup

IDENTIFIER = "identifier"

# One regex per PII kind. The last matches generic identifiers: ASCII alphanumerics with internal
# separators, containing a digit or an @. Possessive quantifiers and lookbehinds do not change what
# matches; they keep runtime linear and stack depth constant on long runs of digits or letters.
PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    IDENTIFIER: (
        r"\+?(?<![\p{L}\p{N}])(?=[A-Za-z._/-]{0,64}+[0-9@])[A-Za-z0-9]++"
        r"(?:(?:[._@/-]|(?<=[0-9])[\x20()]{1,2}(?=[0-9]))[A-Za-z0-9]++)*+"
    ),
}
FIXED_FORMAT_KINDS = tuple(kind for kind in PII_PATTERNS if kind != IDENTIFIER)

_CONTEXT_CHARACTERS = 60
_SCORE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Configuration for bootstrapping context patterns.

    A pattern's confidence is the total confidence of its ``n`` distinct instances divided by
    ``n + 1``. Seeds have confidence 1, and other instances inherit that of their best accepted
    pattern. Iteration stops when no new pattern is accepted, or after ``max_passes`` to limit
    semantic drift. ``known`` identifiers are used as seeds in addition to fixed-format matches.
    """

    min_confidence: float = 0.8
    max_passes: int = 4
    shortest_identifier: int = 6
    known: Sequence[str] = ()


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.reverse(digits)
    doubled = F.translate(reversed_digits, "0123456789", "0246813579")

    def add_digit(acc: Column, pos: Column) -> Column:
        digit = F.substring(
            F.when(pos % 2 == 0, doubled).otherwise(reversed_digits), pos, 1
        )
        return acc + digit.cast("int")

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _is_valid(kind: Column, value: Column, bootstrap: BootstrapConfig) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.split(value, r"\.")
    return (
        F.when(
            kind == "ip", F.forall(octets, lambda octet: octet.try_cast("int") < 256)
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == IDENTIFIER, F.length(value) >= bootstrap.shortest_identifier)
        .otherwise(True)
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two words, and the words on both sides.

    A pattern is omitted if any of its words is missing.
    """

    def get_word(context: Column, pos: int) -> Column:
        words = F.regexp_extract_all(F.lower(context), F.lit(r"\S+"), 0)
        return F.try_element_at(words, F.lit(pos))

    left_unigram = F.concat(get_word(before, -1), F.lit(" _"))
    left_bigram = F.concat(get_word(before, -2), F.lit(" "), left_unigram)
    return F.array_compact(
        F.array(
            left_unigram,
            left_bigram,
            F.concat(left_unigram, F.lit(" "), get_word(after, 1)),
        )
    )


def _extract_mentions(
    documents: DataFrame, text_col: str, bootstrap: BootstrapConfig
) -> DataFrame:
    """Extract valid matches per distinct text, flagging fixed-format overlaps as ``fixed``."""
    text = F.col(text_col)
    scans = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"),
            F.split(text, pattern).alias("before"),
        )
        for kind, pattern in PII_PATTERNS.items()
    ]
    after = F.slice("before", 2, F.size("before")).alias("after")
    matches = (
        documents.filter(text.rlike("[0-9@]"))
        .select(text_key(text).alias("key"), F.array(*scans).alias("scans"))
        .select("key", F.inline("scans"))
        .select("key", "kind", F.posexplode(F.arrays_zip("value", "before", after)))
        .filter("col.value IS NOT NULL")
        .select(
            "key",
            "kind",
            "pos",
            "col.value",
            (F.length("col.before") + F.length("col.value")).alias("advance"),
            F.right("col.before", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left("col.after", F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .distinct()
    )
    # Matches and gaps cover the whole text, so a running sum of their lengths gives end offsets.
    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("pos"))
    valid_matches = (
        matches.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid(F.col("kind"), F.col("value"), bootstrap))
    )
    is_fixed_format = F.col("kind") != IDENTIFIER
    text_window = Window.partitionBy("key")
    max_fixed_end = F.max(F.when(is_fixed_format, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_fixed_start = F.min(F.when(is_fixed_format, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps = (max_fixed_end > F.col("start")) | (next_fixed_start < F.col("end"))
    return valid_matches.select(
        "key",
        "kind",
        "start",
        "end",
        "value",
        overlaps.eqNullSafe(True).alias("fixed"),
        F.when(
            ~is_fixed_format, _context_patterns(F.col("before"), F.col("after"))
        ).alias("patterns"),
    )


def _bootstrap_confidences(
    candidates: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the confidence (``belief``) of each seed or accepted-pattern instance (``value``)."""
    seeds = candidates.filter(F.col("fixed") | F.col("value").isin(*bootstrap.known))
    seeds = materialize_to_scratch(
        seeds.select("value", F.lit(1).cast(_SCORE_TYPE).alias("belief")).distinct()
    )
    pattern_instances = materialize_to_scratch(
        candidates.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    confidence = (
        (F.sum("belief") / (F.count("*") + 1)).cast(_SCORE_TYPE).alias("belief")
    )

    value_scores, prev_n_accepted = seeds, 0
    for _ in range(bootstrap.max_passes):
        patterns = (
            lookup(pattern_instances, value_scores, "value")
            .groupBy("pattern")
            .agg(confidence)
        )
        patterns = materialize_to_scratch(
            patterns.filter(F.col("belief") >= bootstrap.min_confidence)
        )
        n_accepted = patterns.count()
        if n_accepted == prev_n_accepted:
            break
        scored_instances = (
            lookup(pattern_instances, patterns, "pattern", "inner")
            .drop("pattern")
            .unionByName(seeds)
        )
        value_scores = materialize_to_scratch(
            scored_instances.groupBy("value").agg(F.max("belief").alias("belief"))
        )
        prev_n_accepted = n_accepted
    return value_scores


def find_personal_data(
    documents: DataFrame,
    text_col: str = "text",
    output: str = "personal_data",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add or replace the column ``output`` with the PII spans detected in each text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``confidence``. Spans are sorted by kind in ``PII_PATTERNS`` order, then by start. Each fixed
    format uses leftmost, non-overlapping matching, and invalid matches are dropped: IP octets must
    be at most 255, card numbers need 13 to 19 digits and a valid Luhn checksum, and phone numbers
    need 9 to 15 digits. Different fixed formats may overlap; a discovered "identifier" never
    overlaps them.

    Texts are scanned in full, and duplicate texts count only once. Null or empty texts have no
    spans. No other column is read, and empty input produces empty output.
    """
    mentions = materialize_to_scratch(_extract_mentions(documents, text_col, bootstrap))
    candidates = mentions.filter(F.col("kind") == IDENTIFIER)
    value_scores = _bootstrap_confidences(candidates, bootstrap)
    discovered_spans = lookup(
        candidates.filter("NOT fixed"), value_scores, "value", "inner"
    )
    fixed_format_spans = mentions.filter(F.col("kind") != IDENTIFIER).withColumn(
        "belief", F.lit(1)
    )
    span = F.struct(
        "kind", "start", "end", F.col("belief").cast("double").alias("confidence")
    )
    sortable_span = F.struct(
        F.array_position(F.lit(list(PII_PATTERNS)), F.col("kind")), span.alias("span")
    )
    findings = (
        fixed_format_spans.unionByName(discovered_spans)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("finding"))
    )
    return join_text_results(
        documents, text_col, materialize_to_scratch(findings), output, F.array()
    )
