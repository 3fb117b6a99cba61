"""Column expressions for per-row array scans. They run in the JVM and need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles on each pass, which costs O(n log n); appending would cost O(n^2).
    """

    def apply_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(F.get(acc, index - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2.0, n).cast("int")), array, apply_pass
        )

    return let(values, scan)


def find_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, exclusive ``end`` and ``match``.

    Offsets are in the units of ``length_fn``. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = F.zip_with(
            matches,
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            lambda match, end: F.struct(
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def mark_contained(spans: Column) -> Column:
    """Sort structs of ``start``, ``end`` and ``priority``, and flag those ``contained`` in another.

    Among identical intervals, the one with the lowest ``priority`` value contains the others.
    """

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], span["priority"], span.alias("span")
        )

    def flag_contained(sorted_spans: Column, max_ends: Column) -> Column:
        return F.transform(
            sorted_spans,
            lambda span, index: span.withField(
                "contained", (index > 0) & (F.get(max_ends, index - 1) >= span["end"])
            ),
        )

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: flag_contained(sorted_spans, max_ends),
        ),
    )
