"""Quality filtering with two heuristic rules followed by logistic regression on hashed n-grams."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from wayledger.llm.corpus import WHITESPACE, text_or_empty
from wayledger.llm.kernels.logistic import (
    SparseRow,
    fit_calibrated,
    compute_margins,
    sigmoid,
)
from wayledger.llm.sampling import sample_per_class
from wayledger.llm.steps import make_batch_udf, materialize_stage
from wayledger.operators.joins import semi_join

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_HASH_BITS = 17
_MAX_WORD_NGRAM = 2
_MAX_CHAR_NGRAM = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class QualityModel(NamedTuple):
    """Hashed-feature weights and a bias that give the calibrated log-odds of high quality."""

    weights: np.ndarray
    bias: float


class QualityThresholds(NamedTuple):
    """Thresholds each document must meet, independent of the rest of the corpus."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def compute_statistics(text: str) -> tuple[int, ...]:
    """Compute the metrics listed in ``STATISTICS`` for a text.

    A duplicate line is a non-blank line equal to an earlier one. A repeat word belongs to a word
    trigram that occurs at least twice in the text.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    is_repeated = (
        np.fromiter(map(Counter(trigrams).__getitem__, trigrams), np.int64) > 1
    )
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, WHITESPACE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        (
            np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
            if is_repeated.any()
            else 0
        ),
    )


def _hash_ngrams(tokens: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    hashes = np.ones_like(tokens)
    for offset in range(max_n):
        shifted = tokens[offset:]
        hashes = (
            (hashes ^ (hashes >> 15))[: len(shifted)] + shifted
        ) * _HASH_MULTIPLIER
        yield hashes >> (32 - _HASH_BITS)


def extract_features(text: str) -> SparseRow:
    """Hash word and character n-grams and return the square root of each hash's relative frequency."""
    word_hashes = np.fromiter(map(zlib.crc32, text.encode().split()), np.uint32)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ngrams = np.concatenate(
        [
            *_hash_ngrams(word_hashes, _MAX_WORD_NGRAM),
            *_hash_ngrams(code_points, _MAX_CHAR_NGRAM),
        ]
    )
    indices, counts = np.unique(ngrams, return_counts=True)
    return indices, np.sqrt(counts / max(len(ngrams), 1), dtype=np.float32)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 1000,
    bytes_per_class: int = 2**24,
) -> QualityModel:
    """Fit and calibrate the model on a bounded sample of the labelled documents.

    For each ``quality`` class (0 and 1), samples the ``rows_per_class`` ids with the smallest
    hashes and keeps the shortest full texts that fit in ``bytes_per_class``. The bias is then
    adjusted to the class prior across all labels. Null ids and labels are ignored, and duplicate
    rows count once. Calibration needs at least three examples per class; with fewer, the model
    predicts probability 1 for every text.
    """
    labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    labels = semi_join(labels, docs.select("doc_id").distinct(), ["doc_id"])
    sampled_labels = broadcast(sample_per_class(labels, "quality", rows_per_class))
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .distinct()
    )
    texts = materialize_stage(texts.withColumn("bytes", octet_length("text")))
    sizes = texts.groupBy("quality", "rank_no").agg(F.sum("bytes").alias("bytes"))
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("quality").orderBy("bytes", "rank_no")
    )
    within_budget = sizes.withColumn("bytes", cumulative_bytes).filter(
        col("bytes") <= bytes_per_class
    )
    sample = sorted(
        texts.join(within_budget, ["quality", "rank_no"], "left_semi").collect()
    )
    sample_counts = Counter(row.quality for row in sample)
    if min(sample_counts[0], sample_counts[1]) < 3:
        return QualityModel(np.zeros(2**_HASH_BITS, np.float32), math.inf)
    weights, bias = fit_calibrated(
        [extract_features(row.text) for row in sample],
        np.array([row.quality for row in sample]),
        2**_HASH_BITS,
    )
    class_counts = {row.quality: row.class_rows for row in sample}
    return QualityModel(
        weights,
        bias
        + math.log(
            class_counts[1] / class_counts[0] * sample_counts[0] / sample_counts[1]
        ),
    )


def _build_quality_column(model: QualityModel, thresholds: QualityThresholds) -> Column:
    def evaluate_batch(texts: list[str]) -> list[tuple]:
        stats = np.array([compute_statistics(text) for text in texts]).T
        n_words, n_repeat_words = stats[0], stats[-1]
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        probability = sigmoid(
            compute_margins([extract_features(text) for text in texts], *model)
        )
        keep_mask = ~base_failed & (probability >= thresholds.min_probability)
        return list(zip(*stats, base_failed, keep_mask, probability))

    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    result_schema = (
        f"{stats_schema}, base_failed boolean, kept boolean, probability double"
    )
    return make_batch_udf(evaluate_batch, result_schema)(text_or_empty())


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept`` and ``probability`` per row.

    The heuristic rules reject texts with too few words or too many repeat words. The rest are kept
    if their predicted probability of high quality meets the threshold. Each text is scored in full
    and independently, without a shuffle, so null ids and duplicate rows have no effect. Null text
    is treated as empty. Empty input returns no rows.
    """
    results = docs.select(
        "doc_id", _build_quality_column(model, thresholds).alias("verdict")
    )
    return results.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving duplicates and all columns."""
    return docs.filter(_build_quality_column(model, thresholds)["kept"])
