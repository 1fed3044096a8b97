"""Pack documents into batches using length buckets chosen to minimise padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from wayledger.llm.steps import materialize_stage
from wayledger.operators.ranking import with_rank


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimise total padding, in ascending order.

    Uses dynamic programming: ``cost[n]`` is the minimum padded size of the ``n`` shortest lengths
    using the buckets added so far. The optimal start of the last bucket is non-decreasing in ``n``,
    so each additional bucket is placed by divide and conquer. Ties go to the earliest start.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * [0, *lengths]
    backpointers = [np.zeros_like(cum_counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost = np.zeros_like(cost)
        best_start = np.zeros_like(cum_counts)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                n = (low + high) // 2
                candidates = slice(min_start, min(max_start, n - 1) + 1)
                candidate_costs = (
                    cost[candidates]
                    + (cum_counts[n] - cum_counts[candidates]) * lengths[n - 1]
                )
                next_cost[n], best_start[n] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (low, n - 1, min_start, best_start[n]),
                    (n + 1, high, best_start[n], max_start),
                ]
        cost = next_cost
        backpointers.append(best_start)
    boundaries, n = [], len(lengths)
    while n:
        boundaries.append(lengths[n - 1])
        n = backpointers.pop()[n]
    return boundaries[::-1]


def _build_bucket_lookup(
    histogram: Mapping[int, int], buckets: int, batch_tokens: int
) -> list[tuple]:
    """Return (length, bucket, padded length, rows per batch, first batch id) for each length."""
    rows, prev_boundary, first_batch = [], 0, 0
    for bucket, boundary in enumerate(find_optimal_boundaries(histogram, buckets)):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        capacity = batch_tokens // boundary
        rows += [
            (length, bucket, boundary, capacity, first_batch) for length in lengths
        ]
        first_batch += -(-sum(histogram[length] for length in lengths) // capacity)
        prev_boundary = boundary
    return rows


def pack_batches(
    lengths: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of the documents in ``lengths`` (``doc_id``, ``n_tokens``) to a batch.

    Documents are split into sequences of ``max_length`` plus any remainder, which also bounds the
    histogram passed to :func:`find_optimal_boundaries`. Within a bucket, sequences are ordered by a
    seeded hash and packed into batches of at most ``batch_tokens``, including padding; only the
    last batch can be partial. Ranking within large buckets is distributed across tasks.

    Returns one row per sequence: ``doc_id``, ``copy_no``, ``token_start``, ``n_tokens``,
    ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. The last two are contiguous from 0.
    Rows that share an id, including null, are all packed and distinguished by the 1-based
    ``copy_no``. Null and zero lengths are skipped, and empty input returns no rows.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of max_length"
        )
    lengths = materialize_stage(
        lengths.select("doc_id", col("n_tokens").cast("long").alias("length"))
    )
    numbered_docs = with_rank(
        lengths.filter("length > 0"), ["length"], "copy_no", within=["doc_id"]
    )
    sequences = materialize_stage(
        numbered_docs.withColumn(
            "token_start", expr(f"explode(sequence(0, length - 1, {max_length}))")
        )
        .withColumn("n_tokens", expr(f"least(length - token_start, {max_length})"))
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "copy_no", "token_start"))
        .drop("length")
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_lookup = lengths.sparkSession.createDataFrame(
        _build_bucket_lookup(histogram, buckets, batch_tokens),
        "n_tokens long, bucket int, padded_length int, capacity int, first_batch long",
    )
    sequence_key = ["doc_id", "copy_no", "token_start"]
    bucketed = sequences.join(broadcast(bucket_lookup), "n_tokens")
    return with_rank(
        bucketed, ["draw", *sequence_key], "nth", within=["bucket"]
    ).selectExpr(
        *sequence_key,
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + (nth - 1) DIV capacity AS batch_id",
        "int((nth - 1) % capacity) AS slot",
    )
