"""Mix sources to target weights with capped water-filling, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    get,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from wayledger.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    distinct_documents,
    key_columns,
    text_or_empty,
)
from wayledger.llm.steps import materialize_stage
from wayledger.operators.joins import salted_lookup_join
from wayledger.operators.ranking import with_rank, with_running_totals


def _source_key() -> Column:
    """Return a non-null join key for ``source`` so that null sources match each other."""
    return coalesce(concat(lit(":"), "source"), lit("")).alias("source_key")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")], "nth"
    )
    weight_index = ((col("nth") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", get(lit(list(map(float, weights))), weight_index).alias("weight")
    )


def allocate_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size for each source based on its ``source_size`` and ``weight``.

    A budget of ``total_epochs`` times the total size is allocated by weight. Each source is capped
    at ``max_epochs`` times its own size, and the excess is redistributed until none exceeds its
    cap. The level (target per unit of weight) increases monotonically, and each iteration collects
    one aggregate row. If every source with a positive weight is capped, the mix is smaller than
    requested.
    """
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap < col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (total_epochs * total_size - capped_size)
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = next_level


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_epochs: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include, given a ``weight`` per ``source``.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size`` and ``target``
    (see :func:`allocate_targets`), ``taken`` in words, ``copies``, ``source`` and ``DOCUMENT_KEY``.
    Each document is included once per full epoch of its source. The fractional epoch is filled in
    seeded hash order, so the result is deterministic and each source is within half a document of
    its target. For large sources, the running total is distributed across tasks.

    Null or empty text has size 0. Null is treated as a separate source. Sources with no words or no
    positive weight are excluded, and multiple weights for a source are summed. Null and duplicate
    ids get no special handling, and empty input returns no rows. Texts are read in full and never
    shuffled.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize_stage(
        docs.select("doc_id", *key_columns(), "source", _source_key(), word_count)
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(expr("sum(weight) weight"))
    )
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, "source_key", "left")
    sources = materialize_stage(
        sources.withColumn("weight", expr("nvl(double(weight), 0D)"))
    )
    targets = allocate_targets(sources, total_epochs, max_epochs)

    hashed_docs = doc_sizes.withColumn("draw", xxhash64(lit(seed), *DOCUMENT_KEY))
    hashed_docs = with_running_totals(
        hashed_docs, ["source_key"], ["draw", *DOCUMENT_KEY], {"reached": col("size")}
    )
    full_epochs_sql = "nvl(floor(try_divide(target, source_size)), 0)"
    copies_sql = f"{full_epochs_sql} + if(reached - size / 2 < target - {full_epochs_sql} * source_size, 1, 0)"
    return salted_lookup_join(
        materialize_stage(hashed_docs), targets, ["source_key"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({copies_sql}) AS taken",
        f"{copies_sql} AS copies",
        "source",
        *DOCUMENT_KEY,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, preserving all columns, including its id.

    Rows with the same id and text are treated as one document, and their copy counts are summed.
    """
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("copies").alias("copies"))
    )
    selected_docs = distinct_documents(docs).join(copy_counts, list(DOCUMENT_KEY))
    return selected_docs.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )
