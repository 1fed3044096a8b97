"""Exact deduplication of long byte substrings, using suffix arrays over shards of the corpus.

A *window* is a substring of the minimum length. Identical windows must land in the same shard:

1. A window's *anchor* (minimizer) is the smallest hash among its shorter substrings, so it depends
   only on the window's bytes. Adjacent windows with the same anchor form a *chunk* (``piece`` in
   column names).
2. Only chunk digests are shuffled. A chunk whose anchor occurs nowhere else contains no repeat,
   and identical chunks are deduplicated into one chunk with a copy count.
3. The bytes of the remaining chunks are fetched and partitioned by anchor into shards of bounded
   size. Each shard's suffix array and LCP array identify exactly which windows repeat. Rare anchors
   from the same passage are co-located, so the bytes their chunks share are sorted only once.
4. If an anchor is too frequent for one shard, its chunks are processed recursively with a longer
   anchor, and finally with the whole window as its own anchor.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    min_by,
    shiftright,
    struct,
)

from wayledger.llm.corpus import DOCUMENT_KEY, key_columns, text_bytes
from wayledger.llm.kernels.suffix_array import compute_permuted_lcp, suffix_array
from wayledger.llm.steps import (
    Batches,
    Columns,
    map_batches,
    iter_batch_rows,
    materialize_stage,
)
from wayledger.operators.joins import estimate_hot_keys, lookup_join, salted_lookup_join

_CHUNK_KEY = ("piece_high", "piece_low")
_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# Amount hashed and sorted at a time. Larger sizes exceed the CPU cache and cost more per byte.
_HASH_CHUNK_BYTES = 2**14
_SORT_CHUNK_BYTES = 2**18
_TEXT_BATCH_SIZE = 256

# Maximum total chunk bytes for an anchor to count as rare, and log2 of the passage size.
_RARE_BYTES = 2**12
_PASSAGE_BITS = 14
# Sort key that orders a text's chunks by offset. It affects only performance, never the result.
_POSITION = f"(shiftleft(xxhash64({', '.join(DOCUMENT_KEY)}), 32) | start)"


def _enable_allocator_reuse() -> None:
    """Make the allocator reuse array memory between steps instead of mapping new pages.

    glibc retains twice the size of the largest freed block under 32 MB. The block allocated here
    is never accessed.
    """
    np.empty(2**25 - 2**16, np.uint8)


def _doubling_steps(target_width: int, current_width: int = 1) -> Iterator[int]:
    """Yield strides that grow ``current_width`` to ``target_width``, each at most doubling it."""
    while current_width < target_width:
        yield (stride := min(current_width, target_width - current_width))
        current_width += stride


def _compute_anchors(text: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the anchor of each window in ``text``."""
    word_bytes = 8 if anchor_bytes >= 8 else 1
    hashes = np.ndarray(
        len(text) - word_bytes + 1, f"<i{word_bytes}", text, strides=1
    ).astype(np.int64)
    for stride in _doubling_steps(anchor_bytes, word_bytes):
        mixed = hashes[:-stride] * _MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[stride:]
        hashes = mixed
    hashes *= _MULTIPLIER
    for stride in _doubling_steps(window - anchor_bytes + 1):
        hashes = np.minimum(hashes[:-stride], hashes[stride:])
    return hashes


def _find_anchor_runs(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor."""
    run_starts = [[0]]
    run_anchors = [_compute_anchors(data[:window], window, anchor_bytes)]
    for offset in range(0, len(data) - window, _HASH_CHUNK_BYTES):
        anchors = _compute_anchors(
            data[offset : offset + _HASH_CHUNK_BYTES + window], window, anchor_bytes
        )
        change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        run_starts.append(change_points + offset)
        run_anchors.append(anchors[change_points])
    return np.concatenate(run_starts), np.concatenate(run_anchors)


def _pieces(texts: Sequence[bytes], window: int, anchor_bytes: int) -> Columns:
    """Split ``texts`` into chunks.

    Returns each chunk's text index, anchor, digest (high and low halves), start offset and size,
    and whether it may contain an internal repeat.
    """
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    window_stops = offsets + sizes - window + 1
    run_starts, anchors = _find_anchor_runs(data, window, anchor_bytes)
    boundaries = np.sort(np.concatenate([run_starts, offsets, window_stops]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1

    # Split long runs into several chunks, and skip runs whose windows cross into the next text.
    max_windows = window - anchor_bytes + 1
    chunk_counts = np.where(
        boundaries[:-1] < window_stops[text_indices],
        -(-np.diff(boundaries) // max_windows),
        0,
    )
    run_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        boundaries[run_ids]
        + (np.arange(len(run_ids)) - (np.cumsum(chunk_counts) - chunk_counts)[run_ids])
        * max_windows
    )
    last_window_offsets = np.minimum(max_windows, boundaries[run_ids + 1] - starts) - 1

    digests, periodic = [], []
    for start, last_offset in zip(starts.tolist(), last_window_offsets.tolist()):
        chunk = data[start : start + last_offset + window]
        digests.append(hashlib.blake2b(chunk, digest_size=16).digest())
        # Every window contains the chunk's middle, so two identical windows imply it occurs again.
        periodic.append(chunk.find(chunk[last_offset:window], last_offset + 1) >= 0)
    digest_highs, digest_lows = (
        np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    )
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    text_indices = text_indices[run_ids]
    return (
        text_indices,
        anchors,
        digest_highs,
        digest_lows,
        starts - offsets[text_indices],
        last_window_offsets + window,
        periodic,
    )


def _split_by_anchor(
    batches: Batches, window: int, anchor_bytes: int
) -> Iterator[Columns]:
    _enable_allocator_reuse()
    for batch in batches:
        eligible_rows = (row for row in iter_batch_rows(batch) if len(row[0]) >= window)
        for rows in batched(eligible_rows, _TEXT_BATCH_SIZE):
            texts, *metadata_columns = zip(*rows)
            text_indices, *chunk_columns = _pieces(texts, window, anchor_bytes)
            yield *(
                np.array(column)[text_indices] for column in metadata_columns
            ), *chunk_columns


def _merge_overlapping_chunks(
    chunks: Sequence[bytes], window: int
) -> tuple[bytes, np.ndarray]:
    """Concatenate chunks, merging adjacent overlaps; return the bytes and each chunk's end."""
    parts = [chunks[0]]
    for previous, chunk in pairwise(chunks):
        parts.append(
            chunk[window - 1 :] if previous.endswith(chunk[: window - 1]) else chunk
        )
    return b"".join(parts), np.cumsum([len(part) for part in parts])


def _find_repeats_in_shard(shard: Sequence[tuple], window: int) -> Columns:
    """Return the spans of the shard's chunks that are covered by repeated windows."""
    chunks, digest_highs, digest_lows, copies, _ = zip(
        *sorted(shard, key=itemgetter(-1))
    )
    data, ends = _merge_overlapping_chunks(chunks, window)
    offsets = ends - [len(chunk) for chunk in chunks]
    window_stops = ends - window + 1
    suffix_order = suffix_array(data)
    # Suffixes that start with the same window are adjacent and get the same window id.
    window_ids = np.cumsum(
        compute_permuted_lcp(data, suffix_order)[suffix_order] < window
    )

    # Weight each suffix by its chunk's copy count, or by zero if its window overruns the chunk.
    counts = np.column_stack([np.minimum(copies, 2), np.zeros_like(ends)]).astype(
        np.int8
    )
    run_lengths = np.diff(
        np.column_stack([offsets, window_stops]).ravel(), append=len(data)
    )
    weights = np.repeat(counts.ravel(), run_lengths)[suffix_order]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_order] = (weights > 0) & (np.bincount(window_ids, weights) > 1)[
        window_ids
    ]

    span_continues = is_repeated[:-1] & is_repeated[1:]
    span_continues[window_stops - 1] = False
    first_windows = np.flatnonzero(is_repeated & ~np.append(False, span_continues))
    last_windows = np.flatnonzero(is_repeated & ~np.append(span_continues, False))
    chunk_indices = np.searchsorted(offsets, first_windows, "right") - 1
    spans = (
        first_windows - offsets[chunk_indices],
        last_windows - offsets[chunk_indices] + window,
    )
    return (
        np.array(digest_highs)[chunk_indices],
        np.array(digest_lows)[chunk_indices],
        *spans,
    )


def _find_repeats_in_batches(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Pack chunks into shards and yield the repeated spans of each shard.

    The input must be grouped by anchor. An anchor's chunks are never split across shards.
    """
    _enable_allocator_reuse()
    shard, current_bytes, current_anchor = [], 0, None
    for batch in batches:
        for anchor, group_bytes, *chunk in iter_batch_rows(batch):
            if anchor != current_anchor:
                if shard and current_bytes + group_bytes > min(
                    shard_bytes, _SORT_CHUNK_BYTES
                ):
                    yield _find_repeats_in_shard(shard, window)
                    shard, current_bytes = [], 0
                current_bytes = current_bytes + group_bytes
                current_anchor = anchor
            shard.append(chunk)
    if shard:
        yield _find_repeats_in_shard(shard, window)


def _fetch_candidate_chunks(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Return each distinct chunk that may contain a repeat, given chunk locations in ``places``.

    The result includes the columns of ``texts`` and the chunk's ``anchor``. ``load`` is the total
    size of that anchor's distinct chunks. ``home`` is their shared partitioning key: their lowest
    ``position`` if the anchor is rare, otherwise the anchor itself.
    """
    first_occurrence = (
        min_by(name, "position").alias(name)
        for name in (*DOCUMENT_KEY, "start", "size", "periodic")
    )
    grouped_chunks = places.withColumn("position", expr(_POSITION)).groupBy(
        "anchor", *_CHUNK_KEY
    )
    distinct_chunks = materialize_stage(
        grouped_chunks.agg(expr("sum(copies) copies"), *first_occurrence)
    )
    anchor_stats = distinct_chunks.groupBy("anchor").agg(
        expr("sum(copies) > 1 OR any(periodic) AS recurs"),
        F.sum("size").alias("load"),
        expr(f"if(sum(size) <= {_RARE_BYTES}, min({_POSITION}), anchor) AS home"),
    )
    hot_keys = estimate_hot_keys(distinct_chunks.select("anchor"))
    candidates_by_doc = (
        lookup_join(
            distinct_chunks, anchor_stats.filter("recurs"), ["anchor"], hot=hot_keys
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list(
                struct("anchor", "load", "home", "start", "size", *_CHUNK_KEY, "copies")
            )
        )
        .toDF(*DOCUMENT_KEY, "wanted")
    )
    source_texts = (
        texts.drop("copies")
        .dropDuplicates(list(DOCUMENT_KEY))
        .join(candidates_by_doc, list(DOCUMENT_KEY))
    )
    return source_texts.select("data", inline("wanted")).select(
        "anchor",
        "load",
        expr("substring(data, start + 1, size) AS data"),
        *(
            col(digest_col).alias(key_col)
            for digest_col, key_col in zip(_CHUNK_KEY, DOCUMENT_KEY)
        ),
        "copies",
        expr(f"{_POSITION} AS position"),
        "home",
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the ``DOCUMENT_KEY``, ``start`` and ``end`` of each repeated span.

    ``texts`` has the columns ``data``, ``DOCUMENT_KEY`` and ``copies``.
    """
    anchor_bytes, *remaining_sizes = anchor_sizes
    chunk_locations = map_batches(
        texts,
        partial(_split_by_anchor, window=window, anchor_bytes=anchor_bytes),
        "id_key long, text_key long, copies long, anchor long, piece_high long, piece_low long,"
        " start int, size int, periodic boolean",
    )
    chunk_locations = materialize_stage(chunk_locations)
    candidates = materialize_stage(_fetch_candidate_chunks(texts, chunk_locations))
    fits_in_shard = col("load") <= shard_bytes if remaining_sizes else lit(True)
    partitioned = candidates.filter(fits_in_shard).repartition(
        shiftright("home", _PASSAGE_BITS)
    )
    chunk_spans = map_batches(
        partitioned.sortWithinPartitions("home", "anchor").drop("home"),
        partial(_find_repeats_in_batches, window=window, shard_bytes=shard_bytes),
        "id_key long, text_key long, start int, end int",
    )
    chunk_spans = materialize_stage(chunk_spans)
    skewed_chunks = candidates.filter(~fits_in_shard).select(*texts.columns)
    if not skewed_chunks.isEmpty():
        chunk_spans = chunk_spans.union(
            _find_repeated_spans(skewed_chunks, window, remaining_sizes, shard_bytes)
        )
    spans = salted_lookup_join(
        chunk_locations, chunk_spans.toDF(*_CHUNK_KEY, "begin", "end"), _CHUNK_KEY
    )
    return spans.selectExpr(
        *DOCUMENT_KEY, "start + begin AS start", "start + end AS end"
    )


def _remove_spans_from_batches(batches: Batches) -> Iterator[Columns]:
    def remove_spans(
        doc_id: int | None, text: bytes, spans: list[dict] | None
    ) -> tuple:
        merged_spans = []
        for span in spans or ():
            if merged_spans and span["start"] <= merged_spans[-1][1]:
                merged_spans[-1] = merged_spans[-1][0], max(
                    merged_spans[-1][1], span["end"]
                )
            else:
                merged_spans.append((span["start"], span["end"]))
        gaps = pairwise([(0, 0), *merged_spans, (len(text), None)])
        return (
            doc_id,
            len(text),
            merged_spans,
            b"".join(text[left[1] : right[0]] for left, right in gaps),
        )

    for batch in batches:
        yield list(zip(*(remove_spans(*row) for row in iter_batch_rows(batch))))


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_bytes: int = 80,
    shard_bytes: int = 2**21,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries and are matched against the original input. Returns
    one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``,
    ``end``) as UTF-8 byte offsets, and ``kept_bytes``, which is binary because a span can end
    inside a character.

    Null text is treated as empty, a null id is treated like any other id, duplicate rows count as
    repeats of each other, and empty input returns no rows. A very long text is spread over many
    shards. The result does not depend on ``anchor_bytes`` or ``shard_bytes``; each task needs about
    80 times ``shard_bytes`` of memory.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    initial_anchor_bytes = min(anchor_bytes, min_bytes)
    anchor_sizes = sorted(
        {initial_anchor_bytes, max(initial_anchor_bytes, min_bytes - 15), min_bytes}
    )
    keyed_docs = docs.select("doc_id", text_bytes().alias("data"), *key_columns())
    texts = keyed_docs.selectExpr("data", *DOCUMENT_KEY, "1L AS copies")
    spans = _find_repeated_spans(texts, min_bytes, anchor_sizes, shard_bytes)
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        expr("sort_array(collect_set((start, end))) AS covered")
    )
    return map_batches(
        lookup_join(
            keyed_docs, materialize_stage(spans_by_doc), DOCUMENT_KEY, "left"
        ).select("doc_id", "data", "covered"),
        _remove_spans_from_batches,
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept_bytes binary",
    )
