"""Corpus-wide exact and near-duplicate line removal with MinHash LSH, using only DataFrame functions.

Lines and shingles are identified by 64-bit hashes, so exact duplicates share a ``line_id``.
"""

from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from wayledger.llm.corpus import DOCUMENT_KEY, WORD_PATTERN, key_columns
from wayledger.llm.steps import materialize_stage, unchecked_arithmetic
from wayledger.operators.graphs import connected_components
from wayledger.operators.joins import (
    find_hot_keys_from_counts,
    estimate_hot_keys,
    lookup_join,
    salted_lookup_join,
    semi_join,
)

# Bit width of shingle codes, ranks and multipliers, chosen so that products cannot overflow a long.
_RANK_BITS = 31
# Number of shingles per row. Each row updates its line's signature once.
_ROW_SHINGLES = 16
# Large buckets are split into tiles of about this many lines to spread comparisons across tasks.
_TILE_LINES = 64
# The long columns that store a line's parity sketch.
_SKETCH_COLUMNS = [f"bits_{n}" for n in range(16)]
# Maximum size of the candidate-line Bloom filter in longs, regardless of corpus size.
_SIEVE_WORDS = 2**18


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Two lines are near-duplicates if their sets of ``shingle_chars``-character shingles have a
    Jaccard similarity of at least ``threshold``. A shorter line is a single shingle. Characters are
    UTF-16 code units, which allows random access to shingles but means an emoji counts as two.

    Lines with similarity ``s`` are compared with a probability of about
    ``1 - (1 - s ** band_rows) ** bands``, by default over 99% at 0.8. Increase both parameters if
    unrelated lines collide too often in a very large corpus. Lines with identical shingle sets are
    always compared, regardless of length.
    """

    shingle_chars: int = 10
    threshold: float = 0.8
    bands: int = 8
    band_rows: int = 3

    def __post_init__(self) -> None:
        if self.bands < 1 or self.band_rows < 1:
            raise ValueError("a signature has at least one band of one row")

    @property
    def last_offset(self) -> str:
        """SQL for the 1-based byte offset of the last shingle in the encoded line ``wide``."""
        return f"greatest(length(wide) - {2 * self.shingle_chars - 1}, 1)"

    def shingle(self, offset: str = "at") -> str:
        """Return SQL that hashes the shingle of ``wide`` starting at byte ``offset``."""
        return f"xxhash64(substring(wide, {offset}, {2 * self.shingle_chars}))"

    def shingles(self, line_col: str) -> str:
        """Return SQL for the shingle hashes of ``line_col``, including duplicates."""
        shingles_sql = (
            f"transform(sequence(1, {self.last_offset}, 2), at -> {self.shingle()})"
        )
        # A lambda's argument is read in place; a column's bytes would be copied for every shingle.
        return f"transform(array({_encode_utf16_sql(line_col)}), wide -> {shingles_sql})[0]"


def _encode_utf16_sql(line_col: str) -> str:
    return f"encode({line_col}, 'UTF-16BE')"


def _explode_lines(docs: DataFrame) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    has_word = (col("line") >= "!") | col("line").rlike(WORD_PATTERN)
    lines = docs.select(*key_columns(), numbered_lines).filter(has_word)
    return lines.withColumn("line_id", xxhash64("line"))


def _minhash(permutation: int) -> Column:
    """Return a group's minimum shingle code after permuting the codes with an odd multiplier."""
    mask = 2**_RANK_BITS - 1
    multiplier = int.from_bytes(blake2b(str(permutation).encode()).digest()) & mask | 1
    ranks_sql = ", ".join(
        f"(code_{n} * {multiplier}L) & {mask}L" for n in range(_ROW_SHINGLES)
    )
    return expr(f"min(least({ranks_sql}))")


def _compute_band_keys(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each ``line_id`` with its ``copies`` count and one LSH bucket per signature band.

    Each signature value is the minimum rank over all of the line's shingles under a separate
    permutation. The signature therefore depends only on the shingle set and has no empty values,
    even for small sets.
    """
    band_rows, bands = config.band_rows, config.bands
    # Pad each line's last row with its last shingle, which does not affect any minimum.
    shingles = (
        config.shingle(f"least(at + {2 * n}, last)") for n in range(_ROW_SHINGLES)
    )
    code_exprs = (
        f"{shingle} >>> {64 - _RANK_BITS} AS code_{n}"
        for n, shingle in enumerate(shingles)
    )
    codes = (
        lines.selectExpr("line_id", f"{_encode_utf16_sql('line')} AS wide")
        .selectExpr("*", f"{config.last_offset} AS last")
        .selectExpr("*", f"explode(sequence(1, last, {2 * _ROW_SHINGLES})) AS at")
        .selectExpr("line_id", "int(at = 1) AS copies", *code_exprs)
    )

    def hash_band(band: int) -> Column:
        return xxhash64(
            lit(band), *(_minhash(band * band_rows + row) for row in range(band_rows))
        )

    bucket_cols = (hash_band(band).alias(f"bucket_{band}") for band in range(bands))
    with unchecked_arithmetic(lines.sparkSession):
        return codes.groupBy("line_id").agg(
            F.sum("copies").alias("copies"), *bucket_cols
        )


def _find_candidate_buckets(band_keys: DataFrame) -> DataFrame:
    """Return each ``line_id`` in a shared ``bucket``, with its ``size``, ``tiles`` and ``pivot``.

    The pivot is the bucket's most frequent line, the likeliest source of its variants. Hot buckets
    are already known to be shared, so their lines need not be counted in a single partition.
    """
    bands = array(*band_keys.drop("line_id", "copies").columns)
    entries = band_keys.select("line_id", "copies", explode(bands).alias("bucket"))
    is_hot = col("bucket").isin(estimate_hot_keys(entries.select("bucket")))
    partition_key = when(is_hot, col("line_id")).otherwise(col("bucket"))
    member_count = count("*").over(Window.partitionBy(partition_key))
    members = entries.withColumn("shared", is_hot | (member_count > 1)).filter("shared")
    members = materialize_stage(members.drop("shared"))
    priority_sql = (
        "shiftleft(least(copies, 32767), 48) | shiftrightunsigned(line_id, 16)"
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(count("*") / _TILE_LINES).alias("tiles"),
        expr(f"max_by(line_id, {priority_sql}) AS pivot"),
    )
    return materialize_stage(
        salted_lookup_join(
            members.drop("copies"), buckets.hint("shuffle_hash"), ["bucket"]
        )
    )


def _apply_bloom_filter(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Prefilter ``lines`` to ``candidates`` before the shuffle, allowing false positives."""
    word = pmod(shiftright("line_id", 6), lit(_SIEVE_WORDS)).alias("word")
    bit = expr("1L << int(line_id & 63)")
    bloom_filter = candidates.groupBy(word).agg(bit_or(bit).alias("bits"))
    probed = lines.select("*", word).join(broadcast(bloom_filter), "word")
    return probed.filter(bit.bitwiseAND(col("bits")) != 0).drop("word", "bits")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return edges for the (``line_id``, ``pivot``) pairs that meet the exact Jaccard threshold.

    A pivot's shingles are computed once per tile of candidates.
    """
    pairs = pairs.groupBy("line_id", "pivot").agg(F.max("tiles").alias("tiles"))
    tiles = lookup_join(pairs, texts, ["line_id"]).groupBy(
        "pivot", pmod("line_id", "tiles")
    )
    tiles = tiles.agg(collect_list(struct("line_id", "line")).alias("partners"))
    overlaps = (
        lookup_join(tiles, texts.toDF("pivot", "line"), ["pivot"])
        .selectExpr(
            "pivot", f"array_distinct({config.shingles('line')}) AS a", "partners"
        )
        .selectExpr("pivot", "a", "inline(partners)")
        .selectExpr("pivot", "a", "line_id", f"{config.shingles('line')} AS b")
        .selectExpr("*", "size(a) - size(array_except(a, b)) AS shared")
    )
    # Duplicates in b can only lower the similarity, so most pairs pass without building a second set.
    union_sizes = "size(a) + size(b) - shared", "size(a) + size(array_except(b, a))"
    match_sql = " OR ".join(
        f"shared / ({size}) >= {config.threshold}D" for size in union_sizes
    )
    # Materialize first, or Spark would recompute the shingles for each reference in the filter.
    edges = materialize_stage(
        overlaps.selectExpr("pivot", "line_id", f"{match_sql} AS passes")
    ).filter("passes")
    return edges.selectExpr(
        "greatest(line_id, pivot) AS high", "least(line_id, pivot) AS low"
    )


def _compute_sketches(texts: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each line's distinct ``shingles`` count and parity sketch.

    Each shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two
    sketches is a lower bound on the number of differing shingles.
    """
    hashes = texts.selectExpr(
        "line_id", f"explode(array_distinct({config.shingles('line')})) hash"
    )
    bit_flips = hashes.selectExpr(
        "line_id",
        f"pmod(hash >> 6, {len(_SKETCH_COLUMNS)}) AS word",
        "1L << int(hash & 63) AS bit",
    )
    sketch_cols = (
        expr(f"bit_xor(if(word = {n}, bit, 0)) AS {name}")
        for n, name in enumerate(_SKETCH_COLUMNS)
    )
    return bit_flips.groupBy("line_id").agg(count("*").alias("shingles"), *sketch_cols)


def _find_remaining_candidate_pairs(
    members: DataFrame, roots: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return same-bucket pairs that could still merge two components after the pivot comparisons.

    Each pair's new ``pivot`` is outside the original pivot's component, so lines within that
    component are never paired with each other. The join also prunes pairs whose sketches show they
    cannot meet the threshold.
    """
    members = lookup_join(
        members.filter("size > 2"), roots.toDF("line_id", "root"), ["line_id"], "left"
    )
    members = lookup_join(members, roots.toDF("pivot", "pivot_root"), ["pivot"], "left")
    members = members.withColumn("root", coalesce("root", "line_id"))
    is_unmatched = (col("root") != coalesce("pivot_root", "pivot")).alias("outside")
    members = materialize_stage(
        members.select("bucket", "tiles", "line_id", "root", is_unmatched)
    )
    unresolved_buckets = members.filter("outside").select("bucket").distinct()
    members = materialize_stage(
        salted_lookup_join(members, unresolved_buckets, ["bucket"])
    )
    sketches = _compute_sketches(semi_join(texts, members, ["line_id"]), config)
    members = materialize_stage(members.join(sketches, "line_id"))

    pivot_exprs = (
        f"{name} AS its_{name}" for name in ("root", "shingles", *_SKETCH_COLUMNS)
    )
    new_pivots = members.filter("outside").selectExpr(
        "bucket",
        "explode(sequence(0, tiles - 1)) AS tile",
        "line_id AS pivot",
        *pivot_exprs,
    )
    hamming_sql = " + ".join(
        f"bit_count({name} ^ its_{name})" for name in _SKETCH_COLUMNS
    )
    max_diff_ratio = (1 - config.threshold) / (1 + config.threshold)
    tiled_members = members.withColumn("tile", pmod("line_id", "tiles"))
    return (
        lookup_join(new_pivots, tiled_members, ["bucket", "tile"])
        .filter("NOT outside OR root < its_root")
        .filter(
            expr(hamming_sql) < max_diff_ratio * expr("shingles + its_shingles") + 1
        )
        .select("line_id", "pivot", "tiles")
    )


def find_duplicate_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Assign a connected component to each line that has an exact duplicate or an LSH candidate.

    Returns ``DOCUMENT_KEY``, ``line_no`` and the component's ``root``. Lines are first verified
    against their bucket's pivot only, which resolves a cluster of variants in linear time. Pairs
    still in different components are verified next, so the result is the same as verifying every
    pair that shares a bucket.
    """
    lines = _explode_lines(docs)
    band_keys = materialize_stage(_compute_band_keys(lines, config))
    members = _find_candidate_buckets(band_keys)
    candidates = members.selectExpr("line_id", "true AS compared")
    candidates = candidates.union(
        band_keys.filter("copies > 1").selectExpr("line_id", "false")
    )
    candidates = materialize_stage(
        candidates.groupBy("line_id").agg(bool_or("compared").alias("compared"))
    )
    hot_keys = find_hot_keys_from_counts(
        band_keys.filter("copies > 1").select("line_id", "copies")
    )
    occurrences = lookup_join(
        _apply_bloom_filter(lines, candidates),
        candidates.hint("shuffle_hash"),
        ["line_id"],
        hot=hot_keys,
    )
    occurrences = materialize_stage(
        occurrences.withColumn("line", when(col("compared"), col("line")))
    )
    texts = materialize_stage(occurrences.select("line_id", "line").dropna().distinct())

    members = members.filter("line_id != pivot")
    roots = connected_components(_verify_pairs(members, texts, config))
    edges = _verify_pairs(
        _find_remaining_candidate_pairs(members, roots, texts, config), texts, config
    )
    roots = connected_components(edges.union(roots)).toDF("line_id", "root")
    clustered = lookup_join(
        occurrences.drop("line"),
        roots.hint("shuffle_hash"),
        ["line_id"],
        "left",
        hot_keys,
    )
    return materialize_stage(
        clustered.selectExpr(*DOCUMENT_KEY, "line_no", "nvl(root, line_id) AS root")
    )


def dedup_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate lines, keeping one per connected component of exact and near-duplicates.

    Keeps the first occurrence in the document with the smallest id. Lines are split on ``\\n`` and
    compared in full regardless of length. Lines without words are always kept. Returns each
    document's ``doc_id``, remaining ``text``, original ``n_lines`` and 0-based ``removed_lines``.

    Null text stays null and has no lines. Null ids sort last. Rows with the same id and text are
    treated as one document and all receive its result. Empty input returns no rows.
    """
    occurrences = find_duplicate_lines(docs, config)
    position = struct(*DOCUMENT_KEY, "line_no")
    first_occurrences = occurrences.groupBy("root").agg(F.min(position).alias("first"))
    removed_lines = (
        salted_lookup_join(
            occurrences, first_occurrences.hint("shuffle_hash"), ["root"]
        )
        .filter(position != col("first"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("line_no")).alias("removed"))
    )
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return (
        docs.select("doc_id", "text", *key_columns())
        .join(
            materialize_stage(removed_lines).hint("shuffle_hash"),
            list(DOCUMENT_KEY),
            "left",
        )
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            "doc_id",
            rf"if(removed IS NULL, text, concat_ws('\n', {retained_lines_sql})) AS text",
            "nvl(array_size(lines), 0) AS n_lines",
            "nvl(removed, array()) AS removed_lines",
        )
    )
