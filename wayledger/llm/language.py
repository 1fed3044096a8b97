"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's reference text. A closer
language yields longer matches and therefore fewer phrases.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from wayledger.llm.kernels.suffix_automaton import (
    split_into_blocks,
    count_phrases,
    build_transitions,
)
from wayledger.llm.sampling import sample_per_class
from wayledger.llm.steps import (
    Batches,
    Columns,
    make_batch_udf,
    map_batches,
    iter_batch_rows,
)

UNDETERMINED = "und"

# Texts are parsed in full, but every block boundary starts a new phrase in all languages.
# This allows parsing to be vectorised across the blocks of a batch.
BLOCK_BYTES = 512

_LETTERS_ONLY = bytes(
    b if b >= 128 or chr(b).isalpha() else ord(" ") for b in range(256)
)


class LanguageModel(NamedTuple):
    """The suffix automaton of a language's reference text and its cost per phrase in bits."""

    name: str
    phrase_bits: float
    automaton: np.ndarray


def normalise(text: str) -> bytes:
    """Encode as lowercase UTF-8, collapsing each run of ASCII non-letters into one space."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_automata(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for name, passages in iter_batch_rows(batch):
            reference = normalise(" ".join(sorted(passages)))
            # A phrase is encoded as a reference offset or a literal byte. This cost compensates
            # for longer references producing longer matches by chance.
            yield [name], [math.log2(len(reference) + 256)], [
                build_transitions(reference).tobytes()
            ]


def train_language_models(
    labelled_docs: DataFrame,
    num_passages: int = 160,
    passage_chars: int = 512,
    max_languages: int = 256,
) -> list[LanguageModel]:
    """Build one automaton per ``lang`` from a bounded sample of its ``text`` values.

    Each document contributes one passage of ``passage_chars`` characters at a hash-derived offset.
    A language's reference text is the ``num_passages`` distinct passages with the smallest hashes,
    about 2 MB as an automaton. Rows with no label or no letters are ignored, and duplicates count
    once. Raises ``ValueError`` for more than ``max_languages`` labels, because every task receives
    all automata.
    """
    num_offsets = greatest(length("text") - passage_chars + 1, lit(1))
    start = (pmod(xxhash64("text"), num_offsets) + 1).cast("int")
    passages = labelled_docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", substring("text", start, passage_chars).alias("passage")
    )
    sample = sample_per_class(passages, "lang", num_passages)
    references = sample.groupBy("lang").agg(collect_list("passage").alias("passages"))
    automata = map_batches(
        references, _build_automata, "name string, bits double, edges binary"
    )
    model_rows = automata.orderBy("name").take(max_languages + 1)
    if len(model_rows) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    return [
        LanguageModel(name, bits, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, bits, edges in model_rows
    ]


def _identify_batch(texts: list[str | None], models: Sequence[tuple]) -> list[tuple]:
    unknown = UNDETERMINED, 0.0, None
    if not models:
        return [unknown] * len(texts)
    normalised = [normalise(text or "") for text in texts]
    blocks, text_indices = split_into_blocks(normalised, BLOCK_BYTES)
    bits = [
        phrase_bits * np.bincount(text_indices, count_phrases(automaton, blocks))
        for _, phrase_bits, automaton in models
    ]
    entropy = np.array([*bits, np.full(len(texts), np.inf)]) / [
        len(text) for text in normalised
    ]
    best, second_best = np.sort(entropy, axis=0)[:2]
    predictions = zip(
        (models[n][0] for n in entropy.argmin(axis=0)), 1 - best / second_best, best
    )
    return [
        unknown if text is None else result for text, result in zip(texts, predictions)
    ]


def identify_languages(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` per row, without a shuffle.

    Predicts the language with the lowest encoding cost, breaking ties by model order. ``score`` is
    the fraction of bits saved relative to the second-best language, from 0 to 1. Predictions depend
    only on the full text, so null ids and duplicate rows have no effect. If the text is null or has
    no letters, or ``models`` is empty, the result is ``und`` with score 0. Empty input returns no
    rows.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models]
    )
    identify_udf = make_batch_udf(
        lambda texts: _identify_batch(texts, broadcast_models.value),
        "lang_pred string, score double, bits_per_byte double",
    )
    prediction = identify_udf(when(_has_letter(), col("text")))
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")
