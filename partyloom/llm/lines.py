"""Corpus-wide exact and near-duplicate line removal using built-in Spark functions.

1. Normalise each distinct line and split it into overlapping character n-grams.
2. Generate candidate pairs from lines that share an n-gram at positions compatible with the edit distance limit.
   Short lines use all their n-grams, with n small enough that one always survives the allowed edits. Nearly all
   longer lines share such an n-gram, so they use a sample of wider ones: the first, last and lowest-hashing.
3. Verify candidates by edit similarity. In a hot bucket (an n-gram shared by many lines), each line is first
   compared with one representative, the hub, which clusters boilerplate variants at linear cost. Pairs still in
   different clusters are compared next, so whether two lines are linked never depends on the rest of the corpus.
4. Keep the first occurrence in each connected component.

The number of false-positive candidates, and the time to reject them, is quadratic in corpus size. Prefix/suffix and
snippet count filters reject most of them without false negatives. Line text is stored in a bucketed table and
shuffled only where needed for comparison. Lines in a hot bucket are co-located, so only pairs that pass the filters
leave a task. Processing runs in batches, each of which releases its scratch space.

Lines are identified by a 64-bit hash, so among 10**12 distinct lines about one in 20 million has a collision.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial, reduce
from math import ceil
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    decode,
    encode,
    endswith,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    shiftright,
    signum,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from partyloom.llm.corpus import (
    select_texts_with_row,
    document_key_columns,
    restore_rows,
    select_texts,
)
from partyloom.operators.components import component_labels
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.hot_keys import KeySample, is_large
from partyloom.operators.joins import inner_join, lookup_join
from partyloom.operators.once import with_columns_computed_once
from partyloom.storage.scratch import (
    Materializer,
    materialize,
    temporary_table,
    temporary_tables,
)
from partyloom.storage.sinks import overwrite_bucketed_table

# Broadcast up to this many hashes (about 16 MB) to look up line text. Larger lookups use a bucketed join.
MAX_BROADCAST_HASHES = 1_000_000
# N-gram width for pairs whose longer line exceeds each length. Does not apply to the exact search.
_GRAM_WIDTHS = {0: 9, 64: 12, 128: 14}
# Approximate number of n-grams sampled per long line. If a fraction s survives the edits, P(miss) is exp(-32 * s).
_GRAMS = 32
# An n-gram with more occurrences than this is a hot bucket. Affects performance only, not the clusters.
_CROWD = 16
# Larger hot buckets are split into blocks of about this many lines. Each pair of blocks is joined in its own tile.
_PART_LINES = 512
_SNIPPET_CHARS = 3
_PIECE_CHARS = 128
_LONG_CHARS = 2048
# Lines up to this length have too few snippets to filter well, so their prefixes or suffixes are compared first.
_SHORT_CHARS = 128
# Prefix/suffix length per allowed edit. Enough to reject unrelated prose, at about 0.65 edits per character.
_END_CHARS_PER_EDIT = 1.65
# Pairs sharing this many n-grams, or this fraction of snippets, try the near-duplicate fast path first.
# Affects performance only.
_TELLING_GRAMS, _TELLING_SHARE = 4, 0.8
# Each batch shuffles about half the total size of the distinct lines, with this as the minimum target.
MIN_WAVE_BYTES = 1 << 28
_GRAM_WAVES, _PAIR_BYTES = 3, 24
_LINE_KEY = ("id", "version", "line_no")
_HOLDER = ("node", "chars", "low", "high")
_OTHER_HOLDER = ("other", "other_chars", "other_low", "other_high")

_PairFilter = Callable[[DataFrame], DataFrame]


def deduplicate_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, exact_chars: int = 40
) -> DataFrame:
    """Keep one line per cluster of similar lines in ``text``, and add ``n_lines`` and ``n_removed`` columns.

    Two normalised lines are similar if their edit distance is at most ``1 - min_similarity`` times the longer length.
    Dissimilar lines are never linked directly. Similar lines of up to ``exact_chars`` characters are always linked,
    in time quadratic in their number. A longer pair is missed about once in 3,000 times if a quarter of its n-grams
    survive the edits, and more often if the edits are spread so evenly that almost none survive.
    The retained line is the first occurrence in the lowest ``doc_id``, with null ids last.

    Every row is kept, even if all its lines are removed. Lines without words are preserved, as is null text, which
    has zero lines. Rows with the same id and text count as one document and get the same result. Other columns
    pass through unchanged.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with temporary_tables(docs.sparkSession) as checkpoint:
        lines = _explode_lines(
            with_columns_computed_once(
                select_texts(docs), document_key_columns(col("text"))
            )
        )
        occurrences = checkpoint(lines.drop("line"))
        with _distinct_lines(lines) as distinct:
            labels = _cluster_lines(distinct, min_similarity, exact_chars, checkpoint)
            removals = materialize(
                _find_lines_to_remove(occurrences, distinct, labels, checkpoint),
                "removals",
            )

    rows = (
        select_texts_with_row(docs)
        .withColumns(document_key_columns(col("text")))
        .drop("text")
    )
    rows = lookup_join(rows, removals, ["id", "version"])
    text = col("row.text").cast("string")
    removed_line_nos = coalesce("removed", array())
    rows = with_columns_computed_once(
        rows, {"lines": when(text != "", split(text, "\n")).otherwise(array())}
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    return restore_rows(
        rows, deduplicated_text, n_lines=size("lines"), n_removed=size(removed_line_nos)
    )


def normalize_line(line: Column) -> Column:
    """Lowercase a line, strip punctuation and join its words with single spaces."""
    return array_join(array_remove(_words(line), ""), " ")


def are_similar(
    line: Column, other: Column, min_similarity: float, is_likely: Column | bool = False
) -> Column:
    """Check whether the edit distance of two texts is at most ``1 - min_similarity`` times the longer length.

    Comparing word by word from either end, or chunk by chunk, gives an upper bound in linear time. This accepts most
    similar pairs without computing the full Levenshtein matrix. Trimming the same number of characters from both
    texts gives a lower bound, which rejects most dissimilar pairs by prefix or suffix. ``is_likely`` is a hint for
    which bound to try and never changes the result.
    """
    max_length = greatest(F.length(line), F.length(other))
    max_edits = _allowed_edits(max_length, min_similarity)
    trim_chars = _trimmable_chars(max_length, min_similarity)
    prefixes_match, suffixes_match = (
        levenshtein(
            *(slice_fn(text, F.length(text) - trim_chars) for text in (line, other))
        )
        <= max_edits
        for slice_fn in (F.left, F.right)
    )
    words = [split(text, " ") for text in (line, other)]
    chunks = [
        regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0)
        for text in (line, other)
    ]
    edit_budget = max_edits - F.abs(size(words[0]) - size(words[1]))
    words_match = (_sum_aligned_edits(*words) <= edit_budget) | (
        _sum_aligned_edits(*map(reverse, words)) <= edit_budget
    )
    try_upper_bound = (max_length > _LONG_CHARS) | is_likely
    return (
        when(F.abs(F.length(line) - F.length(other)) > max_edits, False)
        .when(try_upper_bound & words_match, True)
        .when(~try_upper_bound & ~(prefixes_match & suffixes_match), False)
        .when(
            (2 * max_edits > _PIECE_CHARS) & (_sum_aligned_edits(*chunks) <= max_edits),
            True,
        )
        .otherwise(call_function("levenshtein", line, other, max_edits) >= 0)
    )


def _allowed_edits(max_length: Column, min_similarity: float) -> Column:
    return floor(max_length * (1 - min_similarity) + 1e-9).cast("int")


def _trimmable_chars(max_length: Column, min_similarity: float) -> Column:
    """Return how many characters can be trimmed from one end while unrelated texts still exceed the edit limit."""
    return greatest(
        (max_length * (1 - _END_CHARS_PER_EDIT * (1 - min_similarity))).cast("int") - 4,
        lit(0),
    )


def _sum_aligned_edits(segments: Column, other_segments: Column) -> Column:
    def edit_distance(left: Column, right: Column) -> Column:
        return when(left == right, 0).otherwise(
            levenshtein(concat_ws("", left), concat_ws("", right))
        )

    return aggregate(
        zip_with(segments, other_segments, edit_distance),
        lit(0),
        lambda acc, x: acc + x,
    )


def _words(line: Column) -> Column:
    # Excluding the most common characters with a simple character class first halves the matching time.
    punctuation = rf"[^ {ascii_lowercase}](?<=[\p{{P}}\p{{Cc}}\xA0])"
    return split(regexp_replace(lower(line), punctuation, " "), " ")


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "id", "version", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("node", xxhash64("line"))


def _distinct_lines(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Store each ``node``, its ``copies`` count and its non-empty normalised ``line`` in a table bucketed by node."""
    spark = lines.sparkSession
    distinct = lines.groupBy("node").agg(
        F.min("line").alias("written"), count("*").alias("copies")
    )
    distinct = (
        with_columns_computed_once(distinct, {"line": normalize_line(col("written"))})
        .filter("line != ''")
        .drop("written")
    )
    # With one bucket per shuffle partition, the bucketed write reuses the deduplication shuffle.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = (
        n_partitions
        if is_large(lines)
        else min(n_partitions, spark.sparkContext.defaultParallelism)
    )
    return temporary_table(
        distinct, partial(overwrite_bucketed_table, keys=["node"], buckets=n_buckets)
    )


def _extract_grams(
    distinct: DataFrame, min_similarity: float, exact_chars: int
) -> DataFrame:
    """Return each node's selected ``gram`` hashes, with ``place`` as the offset from the centre in half characters.

    In the exact tier, a padded line of L characters has L + 1 n-grams, and each edit changes at most n of them.
    """
    exact_width = int(1 / max(1 - min_similarity, 1 / (exact_chars + 1)) + 1e-9)
    tier_starts = [max(start, exact_chars) for start in _GRAM_WIDTHS]
    tiers = [(0, exact_chars, exact_width, exact_width, True)]
    tiers += [
        (*tier, 2, False)
        for tier in zip(
            tier_starts, [*tier_starts[1:], 2**31 - 1], _GRAM_WIDTHS.values()
        )
    ]
    tiers = array(*(struct(*map(lit, tier)) for tier in tiers if tier[0] < tier[1]))
    length, width, padding, offset = map(col, ("chars", "width", "padding", "at"))

    rows = distinct.withColumn("chars", F.length("line"))
    rows = rows.select(
        "*", inline(tiers).alias("above", "up_to", "width", "padding", "is_exact")
    )
    # Also include each line in the tiers of any longer lines it could match.
    rows = rows.filter(
        (length <= col("up_to"))
        & (floor(length / min_similarity + 1e-6) > col("above"))
    )
    left_padding = shiftright(padding, 1)
    padded = concat(
        repeat(lit("\n"), left_padding),
        "line",
        repeat(lit("\n"), padding - left_padding),
    )
    # UTF-32 is fixed-width, so an n-gram can be sliced without scanning the preceding characters.
    derived_cols = {
        "coded": encode(padded, "UTF-32"),
        "last": greatest(length + padding - width, lit(0)),
    }
    rows = with_columns_computed_once(
        rows,
        derived_cols | {"share": when(col("is_exact"), 1.0).otherwise(_GRAMS / length)},
    )
    rows = rows.withColumn("at", explode(sequence(lit(0), "last")))
    rows = rows.withColumn(
        "gram", xxhash64(substring("coded", 4 * offset + 1, 4 * width))
    )
    rows = rows.filter(
        (col("gram") * 2.0**-64 + 0.5 <= col("share"))
        | (offset == 0)
        | (offset == col("last"))
    )
    return rows.select("gram", "node", "chars", (2 * offset - length).alias("place"))


def _find_shared_grams(
    distinct: DataFrame,
    min_similarity: float,
    exact_chars: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Build postings for all shared n-grams, sorting in batches to reduce peak disk usage."""
    grams = _extract_grams(distinct, min_similarity, exact_chars)
    batches = [
        grams.filter(_in_partition("gram", batch_id, _GRAM_WAVES))
        for batch_id in range(_GRAM_WAVES)
    ]
    return reduce(
        DataFrame.union, (checkpoint(_build_postings(batch)) for batch in batches)
    )


def _build_postings(grams: DataFrame) -> DataFrame:
    """Return a posting list (``holders``) per repeated ``gram``, or one row per posting if hot (``is_crowded``).

    Each line appears once per n-gram, with its minimum and maximum positions as ``low`` and ``high``.
    This takes a single shuffle, and lines within a posting list can be paired without another.
    """
    repeated_grams = grams.withColumn(
        "uses", count("*").over(Window.partitionBy("gram"))
    ).filter("uses > 1")
    postings = repeated_grams.groupBy(
        "gram", (col("uses") > _CROWD).alias("is_crowded"), "node", "chars"
    )
    postings = postings.agg(F.min("place").alias("low"), F.max("place").alias("high"))
    posting_lists = postings.groupBy(
        "gram", "is_crowded", when(col("is_crowded"), col("node")).alias("apart")
    )
    posting_lists = posting_lists.agg(collect_list(struct(*_HOLDER)).alias("holders"))
    return posting_lists.filter("is_crowded OR size(holders) > 1").drop("apart")


def _in_partition(hash_col: str, partition_id: int, n_partitions: int) -> Column:
    return pmod(hash_col, lit(n_partitions)) == partition_id


def _select_node_texts(
    distinct: DataFrame, nodes: DataFrame, n_nodes: int, text: Column
) -> DataFrame:
    """Select ``node`` and ``text`` as ``line``, filtering to ``nodes`` if they are few enough to broadcast."""
    if n_nodes <= MAX_BROADCAST_HASHES:
        distinct = distinct.join(broadcast(nodes.toDF("node")), "node", "semi")
    return distinct.select("node", text.alias("line"))


def _is_within_edit_bound(min_similarity: float) -> Column:
    # On each side of the shared n-gram, the length difference is a lower bound on the edits needed.
    min_edits = expr(
        "greatest(abs(chars - other_chars), low - other_high, other_low - high)"
    )
    return min_edits <= _allowed_edits(greatest("chars", "other_chars"), min_similarity)


def _within_reach(gram_matches: DataFrame, min_similarity: float) -> DataFrame:
    """Keep n-gram matches whose line lengths and positions are compatible with the edit distance limit."""
    return gram_matches.filter(_is_within_edit_bound(min_similarity))


def _aggregate_candidate_pairs(gram_matches: DataFrame) -> DataFrame:
    return gram_matches.groupBy("node", "other", "chars").agg(
        (count("*") >= _TELLING_GRAMS).alias("is_likely")
    )


def _to_single_byte_chars(line: Column) -> Column:
    """Reduce each character to its last UTF-8 byte. This never increases the edit distance between two texts."""
    last_bytes = regexp_replace(
        decode(line.cast("binary"), "ISO-8859-1"), r"[\x80-\xFF](?=[\x80-\xBF])", ""
    )
    is_ascii = octet_length(line) == F.length(line)
    return when(is_ascii, line.cast("binary")).otherwise(
        encode(last_bytes, "ISO-8859-1")
    )


def _one_end_fits(min_similarity: float) -> Column:
    """Check whether the prefixes or suffixes of single-byte ``line`` and ``other_line`` are within the edit limit.

    Only tests short lines and pairs that share a quarter of the line at the opposite end, which would always pass the
    snippet filter. Trimming the same number of characters from both gives a lower bound on their edit distance.
    """
    texts = line, other = col("line"), col("other_line")
    max_length = greatest(*map(F.length, texts))
    quarter_length = shiftright(F.length(line), 2)
    trim_chars = _trimmable_chars(max_length, min_similarity)
    prefixes = (
        decode(substring(text, 1, F.length(text) - trim_chars), "ISO-8859-1")
        for text in texts
    )
    suffixes = (decode(substr(text, trim_chars + 1), "ISO-8859-1") for text in texts)
    min_edits = (
        when(max_length > _LONG_CHARS, 0)
        .when(
            startswith(other, substring(line, 1, quarter_length)),
            levenshtein(*suffixes),
        )
        .when(
            (max_length <= _SHORT_CHARS)
            | endswith(other, substr(line, -quarter_length)),
            levenshtein(*prefixes),
        )
        .otherwise(0)
    )
    return min_edits <= _allowed_edits(max_length, min_similarity)


def _filter_by_snippets(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Filter pairs by shared snippet count, replacing single-byte ``line`` and ``other_line`` with ``is_likely``.

    The line is split into non-overlapping snippets, so each edit changes at most one. The rest must appear in the other
    line, at shifts bounded by the edits before and after them. Enough snippets have no more edits than snippets on
    either side, which narrows the search window towards both ends of the line.
    """
    key_cols = [
        name
        for name in pairs.columns
        if name not in ("line", "other_line", "is_likely")
    ]
    length = octet_length("line")
    other_length = octet_length("other_line")
    size_cols = {
        "snippets": F.ceil(length / _SNIPPET_CHARS).cast("int"),
        "allowed": _allowed_edits(greatest(length, other_length), min_similarity),
        "growth": other_length - length,
    }
    n_snippets, max_edits, length_diff, n_before = map(col, (*size_cols, "before"))
    rows = with_columns_computed_once(pairs, size_cols).withColumn(
        "before", explode(sequence(lit(0), n_snippets - 1))
    )

    position = _SNIPPET_CHARS * n_before + 1
    n_after = n_snippets - 1 - n_before
    min_matches = n_snippets - max_edits
    min_shift = greatest(
        -n_before, length_diff - n_after, -shiftright(max_edits - length_diff, 1)
    )
    max_shift = least(
        n_before, length_diff + n_after, shiftright(max_edits + length_diff, 1)
    )
    search_window = substring(
        "other_line", position + min_shift, max_shift - min_shift + _SNIPPET_CHARS
    )
    is_match = contains(search_window, substring("line", position, _SNIPPET_CHARS))
    match_counts = (
        rows.filter((min_matches <= 0) | is_match)
        .groupBy(*key_cols, "snippets", "allowed")
        .count()
    )
    is_likely = col("count") >= _TELLING_SHARE * n_snippets
    return match_counts.filter(col("count") >= min_matches).select(
        *key_cols, is_likely.alias("is_likely")
    )


def _filter_pairs_in_batches(
    pairs: DataFrame,
    distinct: DataFrame,
    text: Column,
    filter_fn: _PairFilter,
    batch_bytes: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Join materialized ``pairs`` to each side's ``text`` and apply ``filter_fn`` in batches of about ``batch_bytes``."""
    n_pairs, total_bytes = pairs.agg(
        count("*"), F.sum(col("chars") + _PAIR_BYTES)
    ).first()
    n_batches = ceil((total_bytes or 1) / batch_bytes)
    sample = KeySample(pairs.select("node", "other"), ["node"])
    results = []
    for batch_id in range(n_batches):
        batch = pairs.filter(_in_partition("node", batch_id, n_batches))
        node_texts, other_texts = (
            _select_node_texts(distinct, batch.select(side), n_pairs, text)
            for side in ("node", "other")
        )
        # Hubs skew the "other" join key. The "node" key is not skewed.
        batch = inner_join(
            batch, other_texts.toDF("other", "other_line"), ["other"], sample
        )
        results.append(
            checkpoint(
                filter_fn(
                    batch.join(
                        node_texts.filter(_in_partition("node", batch_id, n_batches)),
                        "node",
                    )
                )
            )
        )
    return reduce(DataFrame.union, results)


def _prefilter_pairs(
    pairs: DataFrame,
    distinct: DataFrame,
    min_similarity: float,
    batch_bytes: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Keep materialized ``pairs`` that are likely matches or pass the prefix/suffix and snippet filters."""

    def filter_batch(batch: DataFrame) -> DataFrame:
        return _filter_by_snippets(
            batch.filter(_one_end_fits(min_similarity)), min_similarity
        )

    filtered_pairs = _filter_pairs_in_batches(
        pairs.filter("NOT is_likely"),
        distinct,
        _to_single_byte_chars(col("line")),
        filter_batch,
        batch_bytes,
        checkpoint,
    )
    return pairs.filter("is_likely").unionByName(filtered_pairs)


def _verified(
    pairs: DataFrame,
    distinct: DataFrame,
    min_similarity: float,
    batch_bytes: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the materialized ``pairs`` that meet the similarity threshold."""
    line = col("line")
    is_similar = are_similar(line, col("other_line"), min_similarity, col("is_likely"))
    return _filter_pairs_in_batches(
        pairs,
        distinct,
        line,
        lambda batch: batch.filter(is_similar).select("node", "other"),
        batch_bytes,
        checkpoint,
    )


def _assign_hot_bucket_slots(members: DataFrame) -> DataFrame:
    """Assign each line a slot in every hot bucket it shares with another cluster, as ``seats`` sorted by n-gram.

    A slot holds the line's block (``part``) and the number of blocks to compare it with (``partners``). The largest
    cluster is the ``core`` if it exceeds one block. It takes the last blocks, which are never compared with each other.
    """
    cluster_sizes = members.groupBy("gram", "label").count()
    core_cluster = F.max(when(col("count") > _PART_LINES, struct("count", "label")))
    hot_buckets = aggregate_by(
        cluster_sizes,
        ["gram"],
        core_cluster.alias("core"),
        F.sum("count").alias("lines"),
        count("*").alias("n"),
    )
    core_size = coalesce("core.count", lit(0))
    hot_buckets = hot_buckets.filter("n > 1").select(
        "gram",
        col("core.label").alias("core"),
        F.ceil(core_size / _PART_LINES).alias("core_parts"),
        F.ceil((col("lines") - core_size) / _PART_LINES).alias("loose_parts"),
    )
    n_core_blocks = col("core_parts")
    n_other_blocks = col("loose_parts")
    is_core = col("label") == col("core")
    block_id = when(is_core, n_other_blocks + pmod("node", n_core_blocks)).otherwise(
        pmod("node", n_other_blocks)
    )
    n_tiles = when(is_core, n_other_blocks).otherwise(n_other_blocks + n_core_blocks)
    slot = struct(
        "gram", "low", "high", block_id.alias("part"), n_tiles.alias("partners")
    )
    grouped_by_node = inner_join(members, hot_buckets, ["gram"]).groupBy(
        "node", "chars", "label"
    )
    return grouped_by_node.agg(
        sort_array(collect_list(slot)).alias("seats"), F.sum(n_tiles).alias("tiles")
    )


def _facing(rows: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Return the left side, renamed right side and join condition for a self-join on ``tile``."""
    left_cols = rows.drop("tile").columns
    right_cols = ["other" if name == "node" else f"other_{name}" for name in left_cols]
    # Both sides reuse this shuffle. Spark would otherwise estimate their size from the unexploded rows and broadcast one.
    packed = rows.select("tile", struct(*left_cols).alias("row")).repartition("tile")
    unpacked = inline(array("row"))
    other_rows = packed.select(
        col("tile").alias("other_tile"), unpacked.alias(*right_cols)
    )
    return (
        packed.select("tile", unpacked),
        other_rows.hint("merge"),
        col("tile") == col("other_tile"),
    )


def _find_hot_bucket_candidates(
    slots: DataFrame,
    min_similarity: float,
    batch_id: int,
    n_batches: int,
    node_texts: DataFrame | None = None,
) -> DataFrame:
    """Return cross-cluster candidate pairs from the tiles in one batch.

    If two lines share an earlier n-gram at the same relative offset, they pass the position filter there too, so a
    common substring yields the pair only once, however many n-grams it has. If single-byte ``node_texts`` are given,
    pairs include their text and must pass ``_one_end_fits``. Text is shuffled only to tiles where its line has a match.
    """
    block_id, other_block_id, min_position, max_position = map(
        col, ("part", "partner", "low", "high")
    )
    rows = slots.select("*", posexplode("seats").alias("number", "seat")).select(
        "*", "seat.*"
    )
    rows = rows.withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
    rows = rows.withColumn(
        "tile",
        xxhash64(
            "gram", least(block_id, other_block_id), greatest(block_id, other_block_id)
        ),
    )
    prior_slots = F.slice("seats", 1, least("number", lit(_GRAMS)))
    prior_slots = F.filter(
        prior_slots,
        lambda slot: slot["high"] - slot["low"] >= max_position - min_position,
    )
    prior_slots = transform(
        prior_slots,
        lambda slot: xxhash64(
            slot["gram"], slot["low"] - min_position, slot["high"] - max_position
        ),
    )
    side = signum(block_id - other_block_id).cast("tinyint")
    rows = rows.filter(_in_partition("tile", batch_id, n_batches))
    rows = rows.select(
        "tile", *_HOLDER, "label", side.alias("side"), prior_slots.alias("earlier")
    )
    already_paired = arrays_overlap("earlier", "other_earlier").eqNullSafe(True)
    is_candidate = (
        expr("side + other_side = 0 AND label != other_label") & ~already_paired
    )

    rows, other_rows, same_tile = _facing(rows)
    rows = rows.join(
        other_rows,
        same_tile & _is_within_edit_bound(min_similarity) & is_candidate,
        "semi",
    )
    rows, other_rows, same_tile = _facing(
        rows if node_texts is None else rows.join(node_texts.hint("merge"), "node")
    )
    is_candidate &= expr("side < other_side OR side = 0 AND node < other")
    # Spark may reorder separate filters, so the expensive predicate must be the last term of the final filter.
    if node_texts is not None:
        is_candidate &= _one_end_fits(min_similarity)
    candidates = _within_reach(rows.join(other_rows, same_tile), min_similarity).filter(
        is_candidate
    )
    return candidates.select(
        "tile",
        "node",
        "other",
        "chars",
        *(() if node_texts is None else ("line", "other_line")),
    )


def _find_hot_bucket_edges(
    members: DataFrame,
    distinct: DataFrame,
    min_similarity: float,
    batch_bytes: int,
    checkpoint: Materializer,
) -> list[DataFrame]:
    """Return similar cross-cluster pairs within hot buckets, as one DataFrame per batch of about ``batch_bytes``."""
    spark, edge_batches = members.sparkSession, []
    with temporary_tables(spark) as checkpoint_slots:
        slots = checkpoint_slots(_assign_hot_bucket_slots(members))
        n_nodes, total_bytes = slots.agg(
            count("*"), F.sum(col("tiles") * (col("chars") + _PAIR_BYTES))
        ).first()
        node_texts = _select_node_texts(
            distinct, slots.select("node"), n_nodes, _to_single_byte_chars(col("line"))
        )
        n_batches = ceil((total_bytes or 0) / batch_bytes)
        for batch_id in range(n_batches):
            pairs = _filter_by_snippets(
                _find_hot_bucket_candidates(
                    slots, min_similarity, batch_id, n_batches, node_texts
                ),
                min_similarity,
            )
            pairs = pairs.groupBy("node", "other", "chars").agg(
                F.max("is_likely").alias("is_likely")
            )
            with temporary_tables(spark) as checkpoint_batch:
                edge_batches.append(
                    _verified(
                        checkpoint_batch(pairs),
                        distinct,
                        min_similarity,
                        batch_bytes,
                        checkpoint,
                    )
                )
    return edge_batches


def _cluster_lines(
    distinct: DataFrame,
    min_similarity: float,
    exact_chars: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that is similar to at least one other."""
    spark = distinct.sparkSession
    batch_bytes = (distinct.agg(F.sum(octet_length("line"))).first()[0] or 0) // 2
    batch_bytes = max(batch_bytes, MIN_WAVE_BYTES)
    left_cols = ("gram", *_HOLDER)
    right_cols = ("gram", *_OTHER_HOLDER)

    with temporary_tables(spark) as checkpoint_grams:
        grams = _find_shared_grams(
            distinct, min_similarity, exact_chars, checkpoint_grams
        )
        hot_postings = checkpoint(
            grams.filter("is_crowded").select("gram", inline("holders"))
        )
        cold_postings = grams.filter("NOT is_crowded").select(
            "gram", "holders", inline("holders")
        )
        gram_matches = cold_postings.select(
            *left_cols, inline("holders").alias(*_OTHER_HOLDER)
        ).filter("node < other")
        hubs = aggregate_by(
            hot_postings, ["gram"], F.min(struct(*left_cols[1:])).alias("hub")
        ).select("gram", "hub.*")
        hub_matches = inner_join(hot_postings, hubs.toDF(*right_cols), ["gram"]).filter(
            "node != other"
        )
        pairs = checkpoint(
            _aggregate_candidate_pairs(
                _within_reach(gram_matches.unionByName(hub_matches), min_similarity)
            )
        )
    pairs = _prefilter_pairs(pairs, distinct, min_similarity, batch_bytes, checkpoint)
    labels = checkpoint(
        component_labels(
            _verified(pairs, distinct, min_similarity, batch_bytes, checkpoint),
            checkpoint,
        )
    )

    members = checkpoint(
        lookup_join(hot_postings, labels, ["node"]).selectExpr(
            *left_cols, "coalesce(label, node) AS label"
        )
    )
    edge_batches = _find_hot_bucket_edges(
        members, distinct, min_similarity, batch_bytes, checkpoint
    )
    if not edge_batches:
        return labels

    cluster_edges = lookup_join(reduce(DataFrame.union, edge_batches), labels, ["node"])
    cluster_edges = lookup_join(
        cluster_edges, labels.toDF("other", "other_label"), ["other"]
    )
    cluster_edges = cluster_edges.selectExpr(
        "coalesce(label, node) AS node", "coalesce(other_label, other) AS other"
    )
    merged_labels = checkpoint(component_labels(cluster_edges, checkpoint))
    remapped_labels = lookup_join(
        labels,
        merged_labels.toDF("label", "merged"),
        ["label"],
        KeySample(labels, ["node"]),
    )
    return (
        remapped_labels.selectExpr("node", "coalesce(merged, label) AS label")
        .union(merged_labels)
        .distinct()
    )


def _find_lines_to_remove(
    occurrences: DataFrame,
    distinct: DataFrame,
    labels: DataFrame,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the line numbers to remove from each affected document."""
    duplicate_nodes = (
        distinct.filter("copies > 1")
        .select("node")
        .unionByName(labels, allowMissingColumns=True)
    )
    clusters = checkpoint(
        duplicate_nodes.groupBy("node").agg(
            coalesce(F.max("label"), "node").alias("label")
        )
    )
    line_key = struct(*_LINE_KEY)
    clustered_lines = inner_join(
        occurrences,
        clusters,
        ["node"],
        KeySample(occurrences.select("node", "id"), ["id"]),
    )
    clustered_lines = checkpoint(clustered_lines.select("label", *_LINE_KEY))
    first_occurrences = aggregate_by(
        clustered_lines, ["label"], F.min(line_key).alias("first")
    )
    duplicates = inner_join(
        clustered_lines,
        first_occurrences,
        ["label"],
        KeySample(clustered_lines, ["id"]),
    ).filter(line_key != col("first"))
    return duplicates.groupBy("id", "version").agg(
        collect_set("line_no").alias("removed")
    )
