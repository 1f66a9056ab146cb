"""Document fingerprints that support paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011): each paragraph is added
to four cells. Subtracting two tables cancels all shared paragraphs, regardless of document length. The difference
is decoded by peeling: a pure cell (one with a single paragraph) yields its digest, and removing that entry from its
other cells exposes more pure cells. If decoding fails, both texts are sketched again with twice as many cells.

A paragraph is a non-blank line with surrounding whitespace stripped. Order is ignored, but duplicates count.
Each entry also stores the length and prefix and suffix hashes, which distinguish revised paragraphs from new ones.
"""

import base64
import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from partyloom.llm.arrays import split_batches
from partyloom.llm.corpus import document_id, sanitize_text

# A table has one row of cells per hash function. The default size can decode about 20 differing paragraphs.
HASHES, WIDTH = 4, 8
# A paragraph is treated as a revision of another if they share a prefix or suffix of this many characters.
END_CHARS = 24
# Paragraph key layout, from the least significant bit: digest, length, prefix hash, suffix hash.
_LENGTH_AT = 64
_OPENING_AT = 96
_CLOSING_AT = 128
_KEY_BYTES = 20
# A cell is a sum of entries. Each entry packs a count of 1, a key, and a checksum of the key.
_KEY_AT, _CHECKSUM_AT, _CELL_BYTES = 32, 192, 32
_CELL_MASK = (1 << 8 * _CELL_BYTES) - 1
_LOW_32 = (1 << 32) - 1
_LOW_64 = (1 << 64) - 1
_DIFF_SCHEMA = (
    "likeness double, removed array<string>, added array<string>, revised array<struct<old string, new string>>, "
    "cells int"
)


@dataclass(frozen=True)
class Sketch:
    """An invertible Bloom lookup table with ``HASHES`` rows of cells."""

    cells: list[int]

    @classmethod
    def of(cls, keys: Iterable[int], width: int = WIDTH) -> "Sketch":
        cells = [0] * (HASHES * width)
        for key in keys:
            entry, indices = _sketch_entry(key, width)
            for index in indices:
                cells[index] += entry
        return cls([cell & _CELL_MASK for cell in cells])

    def minus(self, other: "Sketch") -> tuple[list[int], list[int]] | None:
        """Return the keys only in this sketch and the keys only in ``other``, or None if decoding fails."""
        cells = [
            (left - right) & _CELL_MASK
            for left, right in zip(self.cells, other.cells, strict=True)
        ]
        keys_by_sign = {1: [], -1: []}
        pending = list(range(len(cells)))
        while pending:
            cell = cells[pending.pop()]
            if cell & _LOW_32 not in (1, _LOW_32):
                continue
            sign = 1 if cell & _LOW_32 == 1 else -1
            cell = sign * cell & _CELL_MASK
            key = cell % (1 << _CHECKSUM_AT) >> _KEY_AT
            entry, indices = _sketch_entry(key, len(cells) // HASHES)
            if entry == cell:
                keys_by_sign[sign].append(key)
                pending += indices
                for index in indices:
                    cells[index] = (cells[index] - sign * entry) & _CELL_MASK
        return None if any(cells) else (keys_by_sign[1], keys_by_sign[-1])


@dataclass(frozen=True)
class Fingerprint:
    """A default-width sketch and the total character count of its paragraphs."""

    sketch: Sketch
    characters: int

    @classmethod
    def of(cls, keys: Sequence[int]) -> "Fingerprint":
        return cls(Sketch.of(keys), sum(map(_key_length, keys)))

    @classmethod
    def parse(cls, serialized: str) -> "Fingerprint":
        characters, _, cells = serialized.partition(":")
        data = base64.b64decode(cells)
        cells = [
            int.from_bytes(data[offset : offset + _CELL_BYTES])
            for offset in range(0, len(data), _CELL_BYTES)
        ]
        return cls(Sketch(cells), int(characters))

    def __str__(self) -> str:
        cells = b"".join([cell.to_bytes(_CELL_BYTES) for cell in self.sketch.cells])
        return f"{self.characters}:{base64.b64encode(cells).decode()}"


def paragraph_keys(text: str) -> list[int]:
    """Pack each paragraph into an integer key. Its digest is the paragraph's XXH64, seeded by occurrence index."""
    return [
        xxhash.xxh64_intdigest(paragraph.encode(), occurrence)
        | len(paragraph) << _LENGTH_AT
        | xxhash.xxh32_intdigest(paragraph[:END_CHARS].encode()) << _OPENING_AT
        | xxhash.xxh32_intdigest(paragraph[-END_CHARS:].encode()) << _CLOSING_AT
        for paragraph, count in Counter(
            filter(None, map(str.strip, text.split("\n")))
        ).items()
        for occurrence in range(count)
    ]


def compare_versions(docs: DataFrame, version_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, the ``n_chars`` and ``fingerprint`` of ``text``, and a diff against each of ``version_cols``.

    Each version column becomes a struct of the same name with its ``fingerprint`` and ``sha256``, the sorted digests
    of ``removed`` and ``added`` paragraphs, the pairs among them that appear ``revised``, the number of ``cells``
    needed to decode the diff, and ``likeness``: the fraction of both versions' paragraph characters that are in shared
    paragraphs. A sketch cannot measure the size of an edit, so a revised pair counts as sharing half the shorter one.

    Null text is treated as empty, and two texts without paragraphs have likeness 1. Each input row yields one output
    row, including duplicates and null ids. Fingerprint size is independent of text length. No shuffle is required.
    """
    fields = [
        f"`{name}` struct<fingerprint string, sha256 string, {_DIFF_SCHEMA}>"
        for name in version_cols
    ]
    schema = DataType.fromDDL(
        ", ".join(["doc_id bigint, n_chars bigint, fingerprint string", *fields])
    )
    arrow_schema = to_arrow_schema(schema)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [_compare_row(row, version_cols) for row in batch.to_pylist()],
                arrow_schema,
            )

    texts = docs.select(
        document_id(),
        *(sanitize_text(name).alias(name) for name in ("text", *version_cols)),
    )
    return texts.mapInArrow(compare_batches, schema)


def compare_fingerprints(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Return ``doc_id`` and the diff between two columns of stored fingerprints, as in ``compare_versions``.

    This compares two corpus snapshots without moving their texts. If a diff is too large to decode, all columns but
    ``doc_id`` are null; only those documents need ``compare_versions``. A null fingerprint is treated as empty text.
    """
    schema = DataType.fromDDL(f"doc_id bigint, {_DIFF_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    empty_fingerprint = str(Fingerprint.of([]))

    def diff_row(row: dict) -> dict:
        old_fp, new_fp = (
            Fingerprint.parse(row[name] or empty_fingerprint) for name in ("old", "new")
        )
        diff = old_fp.sketch.minus(new_fp.sketch)
        return {
            "doc_id": row["doc_id"],
            **(_summarize_diff(old_fp, new_fp, *diff, WIDTH) if diff else {}),
        }

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(diff_row, batch.to_pylist())), arrow_schema
            )

    return (
        pairs.select(document_id(), old, new)
        .toDF("doc_id", "old", "new")
        .mapInArrow(compare_batches, schema)
    )


def _compare_row(row: dict, version_cols: Sequence[str]) -> dict:
    old_keys = paragraph_keys(row["text"])
    old_fp = Fingerprint.of(old_keys)
    result = {
        "doc_id": row["doc_id"],
        "n_chars": len(row["text"]),
        "fingerprint": str(old_fp),
    }
    for name in version_cols:
        new_keys = paragraph_keys(row[name])
        new_fp, width = Fingerprint.of(new_keys), WIDTH
        diff = old_fp.sketch.minus(new_fp.sketch)
        while diff is None:
            width *= 2
            diff = Sketch.of(old_keys, width).minus(Sketch.of(new_keys, width))
        hash_fields = {
            "fingerprint": str(new_fp),
            "sha256": hashlib.sha256(row[name].encode()).hexdigest(),
        }
        result[name] = hash_fields | _summarize_diff(old_fp, new_fp, *diff, width)
    return result


def _summarize_diff(
    old: Fingerprint, new: Fingerprint, removed: list[int], added: list[int], width: int
) -> dict:
    revised = _match_revisions(removed, added)
    diff_chars = sum(map(_key_length, removed + added)) - sum(
        min(map(_key_length, pair)) for pair in revised.items()
    )
    return {
        "likeness": 1 - diff_chars / max(old.characters + new.characters, 1),
        "removed": sorted(map(_key_digest, removed)),
        "added": sorted(map(_key_digest, added)),
        "revised": [
            {"old": _key_digest(key), "new": _key_digest(revised[key])}
            for key in sorted(revised, key=_key_digest)
        ],
        "cells": HASHES * width,
    }


def _match_revisions(removed: list[int], added: list[int]) -> dict[int, int]:
    """Match removed keys to added keys one-to-one: by prefix hash, then by suffix hash, longest first."""
    revised: dict[int, int] = {}
    for hash_offset in (_OPENING_AT, _CLOSING_AT):
        added_by_hash = defaultdict(list)
        for key in _sort_by_length(set(added).difference(revised.values())):
            added_by_hash[key >> hash_offset & _LOW_32].append(key)
        for key in reversed(_sort_by_length(set(removed).difference(revised))):
            if candidates := added_by_hash.get(key >> hash_offset & _LOW_32):
                revised[key] = candidates.pop()
    return revised


def _sort_by_length(keys: Iterable[int]) -> list[int]:
    """Sort keys by paragraph length, then by digest."""
    return sorted(keys, key=lambda key: key % (1 << _OPENING_AT))


def _key_digest(key: int) -> str:
    return f"{key & _LOW_64:016x}"


def _key_length(key: int) -> int:
    return key >> _LENGTH_AT & _LOW_32


def _sketch_entry(key: int, width: int) -> tuple[int, list[int]]:
    """Return a key's packed entry and its cell index per row. ``width`` seeds the hash, so retries are independent."""
    data = key.to_bytes(_KEY_BYTES)
    key_hash = xxhash.xxh3_128_intdigest(data, width)
    indices = [row * width + (key_hash >> 32 * row) % width for row in range(HASHES)]
    return 1 | key << _KEY_AT | xxhash.xxh3_64_intdigest(data) << _CHECKSUM_AT, indices
