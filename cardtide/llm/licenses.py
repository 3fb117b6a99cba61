"""Rule-based license detection.

Each text is tokenized into words, and a rule's regular expression runs only if one of its keywords
is present, so most texts need no rule matching. Overlapping detections are then resolved: a
detection contained in another is suppressed, and for partial overlaps the earlier rule takes
precedence. For example, "GNU Lesser General Public License" is not also reported as the GPL.

All processing is per row and runs in the JVM, without a shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.arrays import find_all, let, mark_contained
from cardtide.llm.frames import unpack, pack_row
from cardtide.llm.license_rules import RULES, LicenseRule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TABLE_SCHEMA = """array<struct<priority: int, label: string, keywords: array<string>,
    pattern: string, confidence: double, base: boolean>>"""


def detect_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``n_words`` and all license ``detections`` in each row's full text, sorted by position.

    Each detection has zero-based ``start`` and exclusive ``end`` word offsets; its rule's
    ``priority`` (lower takes precedence), ``label``, ``confidence`` and ``base`` flag; and a
    ``suppressed`` flag. Words are runs of ASCII letters, digits and non-ASCII characters, and only
    A-Z are lowercased. Null and empty texts have no words. Duplicate rows are each scanned, and
    empty input gives empty output. Other columns pass through unless an output has the same name.
    """
    text = F.coalesce("text", F.lit(""))
    lowercase_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tokenized_df = docs.select(
        pack_row(),
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    words = F.col("words")
    return unpack(
        tokenized_df,
        n_words=F.size(words).cast("long"),
        detections=_resolve_overlaps(_match_rules(words, rules)),
    )


def filter_active_detections(detections: Column) -> Column:
    """Return the detections that have a license label and are not suppressed."""
    return F.filter(
        detections,
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )


def _match_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    rule_table = [
        rule._asdict()
        | {"priority": priority, "pattern": f"(?<![^ ])(?:{rule.pattern}) "}
        for priority, rule in enumerate(rules)
    ]

    def apply_rule(rule: Column, normalized_text: Column) -> Column:
        rule_fields = [
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "base")
        ]
        return F.transform(
            find_all(normalized_text, rule["pattern"], _count_spaces),
            lambda span: F.struct(
                span["start"].alias("start"), span["end"].alias("end"), *rule_fields
            ),
        )

    def run_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _large_literal(rule_table, _RULE_TABLE_SCHEMA),
            lambda rule: F.arrays_overlap(rule["keywords"], matched_keywords),
        )
        detections = let(
            F.concat(F.array_join(words, " "), F.lit(" ")),
            lambda normalized_text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: apply_rule(rule, normalized_text)
                )
            ),
        )
        return F.when(F.size(matched_keywords) > 0, detections).otherwise(F.array())

    return let(
        F.array_intersect(words, _large_literal(keywords, "array<string>")), run_rules
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Suppress detections that are contained in another or overlap a higher-priority outermost one.

    Outermost detections have distinct starts and distinct ends, so one spanning n words can only
    overlap its n neighbours on either side. This avoids an all-pairs comparison on texts with many
    detections.
    """

    def suppress_partial_overlaps(outermost: Column) -> Column:
        def overlaps_higher_priority(detection: Column, index: Column) -> Column:
            span_length = detection["end"] - detection["start"]
            neighbours = F.slice(
                outermost,
                F.greatest(index + 1 - span_length, F.lit(1)),
                2 * span_length + 1,
            )
            return F.exists(
                neighbours,
                lambda other: (other["priority"] < detection["priority"])
                & (other["start"] < detection["end"])
                & (detection["start"] < other["end"]),
            )

        return F.transform(
            outermost,
            lambda detection, i: _with_suppressed_flag(
                detection, overlaps_higher_priority(detection, i)
            ),
        )

    def resolve(flagged_detections: Column) -> Column:
        contained = F.filter(
            flagged_detections, lambda detection: detection["contained"]
        )
        outermost = let(
            F.filter(flagged_detections, lambda detection: ~detection["contained"]),
            suppress_partial_overlaps,
        )
        return F.concat(
            outermost,
            F.transform(
                contained,
                lambda detection: _with_suppressed_flag(detection, F.lit(True)),
            ),
        )

    return F.sort_array(let(mark_contained(detections), resolve))


def _with_suppressed_flag(detection: Column, suppressed: Column) -> Column:
    return detection.withField("suppressed", suppressed).dropFields("contained")


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
