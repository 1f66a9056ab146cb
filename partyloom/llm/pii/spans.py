"""Column expressions for locating and replacing regex matches that scale to long texts with many matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    concat,
    element_at,
    flatten,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARS = 40
_BLOCK, _CHUNK_CHARS = 64, 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at every reference in a lambda."""
    return transform(array(value), body)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an array of non-negative integers, starting from 0.

    Appending to an array copies it, so the scan runs in small blocks after a first pass over the block totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        prefixes = aggregate(
            items, array(initial), lambda acc, item: _scan_step(acc, item, combine)
        )
        return F.slice(prefixes, 1, size(items))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(_BLOCK))
        return transform(block_starts, lambda start: F.slice(items, start, _BLOCK))

    return let(let(values, split_into_blocks), scan_blocks)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as ``values``, and the text around them as ``gaps``."""
    values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        values,
        lambda matches: struct(
            matches.alias("values"),
            _split_around_matches(text, pattern, matches).alias("gaps"),
        ),
    )


def locate_matches(matches: Column) -> Column:
    """Return the ``start`` offset, ``value``, and ``before`` and ``after`` context of each ``find_all`` match."""
    values, gaps = matches["values"], matches["gaps"]
    segment_lengths = transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )

    def build_match(offset: Column, index: Column) -> Column:
        return struct(
            (offset + F.length(gaps[index])).alias("start"),
            values[index].alias("value"),
            right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    return transform(
        exclusive_scan(segment_lengths, lambda total, length: total + length),
        build_match,
    )


def preceding_max_ends(spans: Column) -> Column:
    """Return, for each span, the maximum ``end`` of all preceding spans."""
    return exclusive_scan(spans["end"], lambda max_end, end: greatest(max_end, end))


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with a ``marker``. Spans must be sorted by start; overlapping spans share a marker."""

    def rebuild_text(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            chunk_text = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return substr(chunk_text, start % _CHUNK_CHARS + 1, end - start)

        def build_segment(span: Column, prev_max_end: Column) -> Column:
            return when(
                span["start"] >= prev_max_end,
                concat(slice_text(prev_max_end, span["start"]), marker(span)),
            )

        return array_join(zip_with(spans, preceding_max_ends(spans), build_segment), "")

    # Seeking to a character offset scans from the start of the string, so split the text into chunks first.
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return concat(let(chunks, rebuild_text), substr(text, array_max(spans["end"]) + 1))


def _scan_step(
    acc: Column, item: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return array_append(acc, combine(element_at(acc, -1), item))


def _split_around_matches(text: Column, pattern: str, matches: Column) -> Column:
    return when(size(matches) > 0, split(text, pattern))
