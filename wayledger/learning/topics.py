"""Topic modelling of free-text trip purposes.

A purpose is a single-subject sentence, so each is assigned exactly one topic and topic costs are
additive. Topics are spherical k-means clusters of the purposes' word sets, weighted by inverse
document frequency. Feature hashing lets every word contribute, regardless of vocabulary size.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
)

from wayledger.functions.labels import fold_or_empty
from wayledger.functions.measures import cast_to_total_type, exact_mean, ratio
from wayledger.functions.parsing import trimmed
from wayledger.learning.clustering import cluster_sets
from wayledger.model import TRIP_ID
from wayledger.operators.joins import salted_lookup_join
from wayledger.operators.ranking import rank_summary, top_k_per_group
from wayledger.operators.summaries import over_all_rows
from wayledger.session import repartition_without_coalescing, settle

# Prepositions missing from Spark's default stop words.
_EXTRA_STOP_WORDS = {
    "portuguese": "ante após conforme contra desde durante mediante perante sob sobre".split()
}


def _tokenize(text_expr: str) -> Column:
    """Normalize the full text and extract all words of at least three letters."""
    return regexp_extract_all(fold_or_empty(text_expr), lit(r"\p{L}{3,}"), 0)


def _aggregate_by_word_set(trips: DataFrame, language: str) -> DataFrame:
    """Aggregate ``trips`` and ``cost`` by set of ``words``, excluding stop words."""
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    stop_text = " ".join(stop_words + _EXTRA_STOP_WORDS.get(language, [])).replace(
        "'", " "
    )
    words = sort_array(array_except(_tokenize("motivo"), _tokenize(f"'{stop_text}'")))
    purposes = trips.groupBy(words.alias("words")).agg(
        count("*").alias("trips"), F.sum("valor_total").alias("cost")
    )
    return repartition_without_coalescing(purposes, "words")


def _get_top_terms(clustered: DataFrame, terms: int) -> DataFrame:
    """Return the ``top_terms`` per ``topic``: words frequent in its trips and rare elsewhere.

    A word qualifies if most of its occurrences are in the topic, unless it is rare even there. A
    topic with no qualifying word falls back to its highest-scoring one.
    """
    term_counts = clustered.select("topic", "trips", explode("words").alias("word"))
    term_counts = term_counts.groupBy("topic", "word").agg(
        F.sum("trips").alias("trips")
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("word"))
    scored = term_counts.withColumns(
        {"at_home": share > 0.5, "score": share * col("trips")}
    )
    top_terms = top_k_per_group(
        scored, ["topic"], [desc("at_home"), desc("score"), "word"], terms
    )
    top_terms = top_terms.withColumn(
        "highest", expr("max(score) OVER (PARTITION BY topic)")
    )
    top_terms = top_terms.filter("at_home AND score > highest / 20 OR rank_no = 1")
    sorted_terms = expr("sort_array(collect_list((rank_no, word))).word")
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, ", ").alias("top_terms")
    )


def purpose_topics(
    trips: DataFrame,
    k: int = 12,
    terms: int = 5,
    language: str = "portuguese",
    seed: int = 7,
) -> DataFrame:
    """Return each topic's top terms, trip count, total and mean cost, and share of overall cost.

    The result is independent of word order and partitioning. Trips whose purpose has no usable word
    are grouped into one row with a null ``topic``.
    """
    purposes = settle(_aggregate_by_word_set(trips, language))
    clustered = settle(cluster_sets(purposes, "words", "trips", "topic", k, seed))
    totals = clustered.groupBy("topic").agg(
        F.sum("trips").alias("qtd_viagens"),
        cast_to_total_type(F.sum("cost")).alias("custo_total"),
        exact_mean(F.sum("cost"), F.sum("trips")).alias("custo_medio"),
    )
    topics = _get_top_terms(clustered, terms).join(totals, "topic", "right")
    share = ratio("custo_total", over_all_rows(F.sum("custo_total")))
    return rank_summary(
        topics.withColumn("cost_share", share), [desc("custo_total"), "topic"]
    )


def note_topics(
    trips: DataFrame, notes: DataFrame, k: int = 12, terms: int = 5
) -> DataFrame:
    """Run :func:`purpose_topics` on trip notes, splitting a trip's cost evenly among its notes."""
    notes = notes.select(trimmed(TRIP_ID).alias(TRIP_ID), col("texto").alias("motivo"))
    note_counts = notes.groupBy(TRIP_ID).count().join(trips, TRIP_ID)
    cost_per_note = note_counts.selectExpr(
        TRIP_ID, "valor_total / count AS valor_total"
    )
    topics = purpose_topics(
        salted_lookup_join(notes, cost_per_note, [TRIP_ID]), k, terms
    )
    return topics.withColumnRenamed("qtd_viagens", "notes")
