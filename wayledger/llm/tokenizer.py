"""Byte-pair encoding (BPE) tokenizers loaded from published rank files."""

import base64
import os
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from wayledger.llm.corpus import text_or_empty
from wayledger.llm.steps import make_batch_udf

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that the published byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a rank file, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Encoding never produces the id ``n_vocab``, which is reserved
    for the end-of-document token.
    """
    rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    entries = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        rank_file.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens_per_document(
    docs: DataFrame, tokenizer: tiktoken.Encoding
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, including one end-of-document token."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_tokens(texts: list[str]) -> list[int]:
        return [
            len(broadcast_tokenizer.value.encode_to_numpy(text)) + 1 for text in texts
        ]

    return docs.select(
        "doc_id",
        make_batch_udf(count_tokens, "long")(text_or_empty()).alias("n_tokens"),
    )
