"""Predict the transport mode of legs where it is missing or a placeholder.

Each leg has features at several levels: exact route, origin and destination states, whether it
stays within one state, and an empty set as a global fallback. Training counts the modes per feature
combination. Prediction uses the most frequent mode of the most specific one with enough support.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    size,
    struct,
    when,
)

from wayledger.functions.labels import fold
from wayledger.functions.measures import ratio
from wayledger.model import INVALID_LABEL, TRIP_ID
from wayledger.operators.joins import lookup_join, salted_lookup_join
from wayledger.session import settle, settle_as_table
from wayledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_START_DATE = date(2025, 6, 1)
SCORE_TABLE = "score_transport_mode"

_LOCATION_COLUMNS = ("origem_uf", "destino_uf", "origem_cidade", "destino_cidade")
_ROUTE_FEATURE_SETS = (
    (),
    ("origem_uf = destino_uf",),
    ("origem_uf", "destino_uf"),
    _LOCATION_COLUMNS,
)


def label_legs(legs: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Return each leg's ``route``, ``actual_mode`` and ``usage`` ('fill', 'test' or 'train')."""
    split = (
        when(isnull("actual_mode"), "fill")
        .when(col("origem_data") >= test_from, "test")
        .otherwise("train")
    )
    labelled = legs.select(
        TRIP_ID,
        "sequencia_trecho",
        "origem_data",
        struct(*_LOCATION_COLUMNS).alias("route"),
        nullif(fold("meio_transporte"), lit(INVALID_LABEL)).alias("actual_mode"),
    )
    return settle_as_table(labelled.withColumn("usage", split).drop("origem_data"))


def _explode_route_features(routes: DataFrame) -> DataFrame:
    """Explode each route by feature set; a longer ``description`` array is more specific."""
    features_sql = ", ".join(
        f"CAST(array({', '.join(exprs)}) AS array<string>)"
        for exprs in _ROUTE_FEATURE_SETS
    )
    normalized = routes.withColumns(
        {name: fold(f"route.{name}") for name in _LOCATION_COLUMNS}
    )
    return normalized.selectExpr(
        *routes.columns, f"explode(array({features_sql})) AS description"
    )


def fit_rules(labelled: DataFrame, min_legs: int = 20) -> DataFrame:
    """Find the most frequent training ``mode`` overall and per ``description``.

    Each rule needs at least ``min_legs`` training legs, except for the global fallback.
    """
    train_counts = (
        labelled.filter("usage = 'train'").groupBy("route", "actual_mode").count()
    )
    most_frequent_mode = min_by("actual_mode", struct(-col("legs"), "actual_mode"))
    return settle(
        _explode_route_features(train_counts)
        .groupBy("description", "actual_mode")
        .agg(F.sum("count").alias("legs"))
        .groupBy("description")
        .agg(most_frequent_mode.alias("mode"), F.sum("legs").alias("legs"))
        .filter((col("legs") >= min_legs) | (size("description") == 0))
    )


def predict_modes(labelled: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the 'fill' and 'test' legs with their ``predicted_mode``."""
    legs_to_predict = labelled.filter("usage != 'train'")
    route_predictions = (
        lookup_join(
            _explode_route_features(legs_to_predict.select("route").distinct()),
            rules,
            ["description"],
        )
        .groupBy("route")
        .agg(max_by("mode", size("description")).alias("predicted_mode"))
    )
    return salted_lookup_join(
        legs_to_predict, route_predictions, ["route"], "left"
    ).select(TRIP_ID, "sequencia_trecho", "usage", "actual_mode", "predicted_mode")


def score_modes(predictions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a most-frequent-mode baseline."""
    baseline_mode = rules.filter("size(description) = 0").agg(F.min("mode")).scalar()
    test_predictions = predictions.filter("usage = 'test'").withColumn(
        "guess", baseline_mode
    )
    return test_predictions.agg(
        count("*").alias("test_legs"),
        ratio(expr("count_if(predicted_mode = actual_mode)"), count("*")).alias(
            "accuracy"
        ),
        ratio(expr("count_if(guess = actual_mode)"), count("*")).alias(
            "baseline_accuracy"
        ),
    )


def suggested_modes(
    warehouse: Warehouse, legs: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on the labelled legs before ``test_from``, and predict the modes of all others.

    Writes the test and baseline accuracy to ``SCORE_TABLE``. Silver tables are not modified.
    """
    labelled = label_legs(legs, test_from)
    rules = fit_rules(labelled)
    predictions = settle(predict_modes(labelled, rules))
    warehouse.replace(SCORE_TABLE, score_modes(predictions, rules))
    log.info(
        "%s: %s", warehouse.qualified(SCORE_TABLE), warehouse.table(SCORE_TABLE).first()
    )
    return predictions
