"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
)

from wayledger.llm.corpus import (
    DOCUMENT_KEY,
    filter_kept_documents,
    key_columns,
    text_bytes,
)
from wayledger.llm.steps import (
    Batches,
    Columns,
    make_batch_udf,
    map_batches,
    materialize_stage,
)
from wayledger.operators.graphs import connected_components
from wayledger.operators.joins import lookup_join, salted_lookup_join, union_all

_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the word shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


class Segment(NamedTuple):
    """A ``width``-bit fingerprint slice starting at ``low``, searched within Hamming ``radius``."""

    low: int
    width: int
    radius: int

    def bucket(self) -> Column:
        """Return the bucket key: the segment's bits, tagged to avoid collisions across segments."""
        bits = shiftrightunsigned("fingerprint", self.low).bitwiseAND(2**self.width - 1)
        return bits.bitwiseOR(self.low << 32)

    def ball(self) -> list[int]:
        """Return the Hamming ball as XOR masks that flip at most ``radius`` bits."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(flips)
            for n in range(self.radius + 1)
            for flips in combinations(bits, n)
        ]


def split_fingerprint(num_segments: int, max_distance: int) -> list[Segment]:
    """Build segments so that fingerprints within ``max_distance`` match in at least one of them.

    To fall outside every segment's radius, two fingerprints must differ in at least
    ``max_distance + 1`` bits (pigeonhole principle).
    """
    if not 2 <= num_segments <= 64:
        raise ValueError("a fingerprint is split into 2 to 64 segments")
    bit_ranges = pairwise(64 * n // num_segments for n in range(num_segments + 1))
    distance_ranges = pairwise(
        (max_distance + 1) * n // num_segments for n in range(num_segments + 1)
    )
    return [
        Segment(low, high - low, distance_end - distance_start - 1)
        for (low, high), (distance_start, distance_end) in zip(
            bit_ranges, distance_ranges
        )
        if distance_end > distance_start
    ]


def _reduce_to_spanning_edges(batches: Batches) -> Iterator[Columns]:
    """Reduce each batch's edges to a spanning forest with the same connected components."""
    for batch in batches:
        probes, matches = batch.columns
        endpoints = np.repeat(probes, matches.value_lengths()), matches.flatten()
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
        has_parent = nodes[root] != nodes
        yield nodes[has_parent], nodes[root][has_parent]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = 3,
    tile_size: int = 256,
) -> DataFrame:
    """Return edges (``high``, ``low``) connecting distinct fingerprints within ``max_distance``.

    Each segment indexes the ``fingerprint`` column by its bits. A fingerprint probes the buckets
    in a Hamming ball around its own, and each candidate is checked on the full Hamming distance.
    For each pair of buckets, only the higher probes the lower. Skewed buckets are split into tiles
    of about ``tile_size`` fingerprints, which are searched by separate tasks.
    """
    segments = split_fingerprint(num_segments, max_distance)
    buckets = array(*(segment.bucket() for segment in segments))
    index_entries = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    probes = union_all(
        fingerprints.select(
            "fingerprint", explode(lit(np.array(segment.ball()))).alias("flips")
        )
        .select(
            "fingerprint", segment.bucket().bitwiseXOR(col("flips")).alias("bucket")
        )
        .filter(col("bucket") <= segment.bucket())
        for segment in segments
    )
    tile_counts = index_entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = materialize_stage(tile_counts.filter("tiles > 1"))
    tiles = (
        lookup_join(index_entries, skewed_buckets, ["bucket"], "left")
        .groupBy("bucket", expr("pmod(xxhash64(fingerprint), nvl(tiles, 1)) AS tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    probes = lookup_join(probes, skewed_buckets, ["bucket"], "left").selectExpr(
        "fingerprint", "bucket", "explode(sequence(0L, nvl(tiles, 1) - 1)) AS tile"
    )
    neighbors_expr = f"filter(members, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance})"
    matches = lookup_join(probes, tiles, ["bucket", "tile"]).selectExpr(
        "fingerprint", f"{neighbors_expr} AS near"
    )
    edges = map_batches(
        matches.filter("size(near) > 0"),
        _reduce_to_spanning_edges,
        "high long, low long",
    )
    # A retried task may emit different edges, so materialize to keep shuffles from mixing attempts.
    return materialize_stage(edges)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int = 3,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a long), ``component_id`` (the
    smallest id in the component), ``kept`` (whether this is that document) and ``DOCUMENT_KEY``.
    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle.

    Null texts and texts without words have fingerprint zero and are matched like any other. Null
    ids sort last, so ``component_id`` is null only if every id in the component is null. Duplicate
    rows get the same result, and empty input returns no rows. Texts are read in full and never
    shuffled.

    No match is missed for any ``num_segments``. The search is cheapest when the segment width in
    bits is about log2 of the distinct fingerprint count, so use 2 segments beyond a few hundred
    million documents.
    """
    fingerprint_udf = make_batch_udf(
        lambda texts: [simhash(text, shingle_words) for text in texts], "long"
    )
    fingerprints = materialize_stage(
        docs.select(
            "doc_id", *key_columns(), fingerprint_udf(text_bytes()).alias("fingerprint")
        )
    )
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, num_segments
    )
    roots = connected_components(edges.distinct()).toDF("fingerprint", "root")
    members = salted_lookup_join(fingerprints, roots, ["fingerprint"], "left")
    members = materialize_stage(
        members.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.min(struct(*DOCUMENT_KEY)).alias("owner"),
    )
    is_representative = (struct(*DOCUMENT_KEY) == col("owner")).alias("kept")
    return salted_lookup_join(members, representatives, ["root"]).select(
        "doc_id", "fingerprint", "component_id", is_representative, *DOCUMENT_KEY
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int = 3,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_near_duplicates`."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance, num_segments)
    )
