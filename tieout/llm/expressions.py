"""Column expressions for arrays and text spans. Spans are zero-based and end-exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation in Spark lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def cumulative_aggregate(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending copies the array, so values are processed in about sqrt(n) chunks of size sqrt(n).
    """

    def scan(chunk: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), value)))

        return aggregate(chunk, F.array(initial).cast("array<int>"), accumulate)

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        prefixes = F.slice(scan(totals, lit(0)), 1, F.size(chunks))
        return flatten(
            zip_with(
                chunks,
                prefixes,
                lambda chunk, acc: F.slice(scan(chunk, acc), 2, F.size(chunk)),
            )
        )

    def split_array(array: Column) -> Column:
        width = ceil(sqrt(F.size(array))).cast("int")
        return transform(indices(width), lambda i: F.slice(array, i * width + 1, width))

    return let(let(values, split_array), scan_chunks)


def match_spans(text: Column, pattern: str) -> Column:
    """Return ``(start, end, value)`` per leftmost match, in code points. No match may be empty."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        steps = zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        spans = zip_with(
            cumulative_aggregate(steps, lambda total, step: total + step),
            matches,
            lambda end, value: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of ``(start, end)``."""

    def build_spans(ordered: Column, max_ends: Column) -> Column:
        def is_gap_before(i: Column) -> Column:
            return (
                (i == 0)
                | (i == F.size(ordered))
                | (ordered[i]["start"] > max_ends[i - 1])
            )

        positions = indices(F.size(ordered))
        return zip_with(
            F.filter(positions, is_gap_before),
            F.filter(positions, lambda i: is_gap_before(i + 1)),
            lambda i, j: struct(
                ordered[i]["start"].alias("start"), max_ends[j].alias("end")
            ),
        )

    def merge_sorted(ordered: Column) -> Column:
        running_max = cumulative_aggregate(
            ordered["end"], lambda acc, end: greatest(acc, end)
        )
        return let(running_max, lambda max_ends: build_spans(ordered, max_ends))

    intervals = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return let(sort_array(intervals), merge_sorted)


def map_span_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(position, length)`` to each gap around sorted spans. Positions are one-based."""
    return zip_with(
        concat(F.array(lit(0)), spans["end"]),
        concat(spans["start"], F.array(size)),
        lambda start, end: func(start + 1, greatest(end - start, lit(0))),
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by sorted spans from a binary value."""

    def concat_gaps(value: Column) -> Column:
        parts = map_span_gaps(spans, length(value), value.substr).cast("array<string>")
        return when(F.size(spans) > 0, array_join(parts, "").cast("binary")).otherwise(
            value
        )

    return let(data, concat_gaps)
