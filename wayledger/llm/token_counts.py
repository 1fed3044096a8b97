"""Per-document token counts from flat, unindexed token files, found by scanning for separators."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit

from wayledger.llm.steps import (
    Batches,
    Columns,
    map_batches,
    iter_batch_rows,
    materialize_stage,
)
from wayledger.session import repartition_without_coalescing
from wayledger.sources.storage import open_file

_BLOCK_KEY = ["path", "block_start"]


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a directory or glob without opening any."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def _scan_blocks(
    batches: Batches, separator: int, token: np.dtype, size: int
) -> Iterator[Columns]:
    """Yield, for each block, the token offsets in its file at which documents end."""
    for batch in batches:
        for path, length, start in iter_batch_rows(batch):
            file_tokens, trailing_bytes = divmod(length, token.itemsize)
            tokens_to_read = min(size, file_tokens - start)
            with open_file(path) as file:
                if trailing_bytes or file.size() != length:
                    raise ValueError(
                        f"{path} has changed, or ends in the middle of a token"
                    )
                data = file.read_at(
                    tokens_to_read * token.itemsize, start * token.itemsize
                )
            is_separator = np.frombuffer(data, token) == separator
            end_offsets = start + np.flatnonzero(is_separator)
            if start + tokens_to_read == file_tokens and not is_separator[-1]:
                end_offsets = np.append(end_offsets, file_tokens)
            yield [path], [start], [file_tokens], [end_offsets]


def count_tokens(
    files: DataFrame, separator: int, token_type: str = "<u2", block_tokens: int = 2**20
) -> DataFrame:
    """Count tokens per document in ``files`` (``path``, ``length``), split on the ``separator`` id.

    Each file is a flat array of ``token_type`` on any filesystem that pyarrow supports. Tasks scan
    blocks of ``block_tokens`` independently. A prefix scan over per-block summaries then gives each
    block the number of preceding documents and the start offset of its first document, which may
    lie any number of blocks earlier. Neither a file nor a document has to fit in a single task.

    Returns one row per document: ``path``, ``doc_no`` (zero-based within the file),
    ``token_start``, ``n_tokens`` (excluding the separator) and ``terminated``, which is false for
    tokens after a file's last separator. Consecutive separators delimit a document of 0 tokens.
    Empty files and rows containing nulls are skipped, and duplicate file entries count once. A file
    that ends in the middle of a token raises an error.
    """
    token_dtype = np.dtype(token_type)
    block_starts_expr = (
        f"sequence(0L, (length - 1) DIV {token_dtype.itemsize}, {block_tokens})"
    )
    valid_files = (
        files.select("path", "length").dropna().filter("length > 0").distinct()
    )
    blocks = valid_files.withColumn("block_start", explode(expr(block_starts_expr)))
    scanned_blocks = map_batches(
        repartition_without_coalescing(blocks, *_BLOCK_KEY),
        partial(
            _scan_blocks, separator=separator, token=token_dtype, size=block_tokens
        ),
        "path string, block_start long, file_tokens long, ends array<long>",
    )
    scanned_blocks = materialize_stage(scanned_blocks.filter("size(ends) > 0"))

    preceding_window = Window.partitionBy("path").orderBy("block_start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    block_summaries = scanned_blocks.selectExpr(
        *_BLOCK_KEY, "size(ends) AS found", "element_at(ends, -1) AS last"
    )
    block_offsets = block_summaries.select(
        *_BLOCK_KEY,
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias("docs_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )
    return (
        scanned_blocks.join(block_offsets, _BLOCK_KEY)
        .selectExpr("*", "posexplode(ends) AS (nth, end)")
        .withColumn("token_start", expr("nvl(get(ends, nth - 1), end_before) + 1"))
        .selectExpr(
            "path",
            "docs_before + nth AS doc_no",
            "token_start",
            "end - token_start AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )
