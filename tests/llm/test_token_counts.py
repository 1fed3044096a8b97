"""Tests for the separator scan, using token files with known document lengths."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows
from wayledger.llm.token_counts import count_tokens, list_token_files

# When adjacent, the two content tokens contain the separator's bytes at an unaligned offset.
SEPARATOR, TOKENS = 0x0102, [0x0200, 0x0001]


def write_token_file(path, lengths, token_type, loose_tokens=0):
    """Write documents of the given lengths and return the expected scan results."""
    tokens, rows = [], []
    for doc_no, length in enumerate(lengths):
        rows.append((f"file:{path}", doc_no, len(tokens), length, True))
        tokens += [*(TOKENS * length)[:length], SEPARATOR]
    if loose_tokens:
        rows.append((f"file:{path}", len(lengths), len(tokens), loose_tokens, False))
    np.array(tokens + TOKENS[:1] * loose_tokens, token_type).tofile(path)
    return rows


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), (">u4", 16), ("<u2", 2**20)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    lengths = [0, 0, 13, 15, 15, 16, 900, *random.Random(1).choices(range(40), k=60)]
    expected = [
        *write_token_file(tmp_path / "a.bin", lengths, token_type),
        *write_token_file(
            tmp_path / "b é%20#.bin", [3, 0], token_type, loose_tokens=27
        ),
        *write_token_file(tmp_path / "c.bin", [], token_type, loose_tokens=100),
        *write_token_file(tmp_path / "d.bin", [], token_type),
    ]
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        spark.sql("VALUES (NULL, 2), ('a', NULL)")
    )
    actual_df = count_tokens(
        files_df.selectExpr("*", "1 AS ends"), SEPARATOR, token_type, block_tokens
    )
    assert_same_rows(actual_df, expected)


def test_handles_empty_directory_and_rejects_truncated_token(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR).collect() == []
    )
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="middle of a token"):
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR)
