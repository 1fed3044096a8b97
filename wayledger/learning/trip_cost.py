"""Predict the cost of a trip from its duration, itinerary and agency.

The model is a ridge regression on log cost, so it predicts the typical cost and is robust to a few
extreme outliers. It is fitted from a single aggregation over the training trips.
"""

import logging
import math
from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    ln,
    struct,
    when,
)

from wayledger.functions.labels import fold, is_label
from wayledger.model import AGENCY, AIR_TRANSPORT_MODE, TRIP_ID, URGENT
from wayledger.operators.joins import salted_lookup_join
from wayledger.session import settle, settle_as_table
from wayledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_START_DATE = date(2025, 6, 1)
SCORE_TABLE = "score_trip_cost"

_AGENCY_HASH_BUCKETS = 256
_MAX_COST = 1e10

# Exclude monetary amounts and the per diem count (a proxy for one) to avoid target leakage.
_FEATURES = {
    "days": "ln(duracao_dias)",
    "same_day": "duracao_dias = 1",
    "leg_count": "log1p(legs)",
    "no_legs": "legs = 0",
    "flight_count": "log1p(flights)",
    "flies": "flights > 0",
    "days_if_flying": "if(flights > 0, ln(duracao_dias), 0)",
    "same_day_flight": "flights > 0 AND duracao_dias = 1",
    "urgent_flight": "flights > 0 AND urgent",
    "goes_abroad": "flights > 0 AND abroad > 0",
}


def _build_examples(trips: DataFrame, legs: DataFrame, test_from: date) -> DataFrame:
    itineraries = legs.groupBy(TRIP_ID).agg(
        count("*").alias("legs"),
        count_if(is_label("meio_transporte", AIR_TRANSPORT_MODE)).alias("flights"),
        F.expr("count_if(destino_cidade IS NOT NULL AND destino_uf IS NULL) AS abroad"),
    )
    return (
        trips.filter("duracao_dias >= 1 AND valor_total > 0")
        .join(itineraries, TRIP_ID, "left")
        .fillna(0, ["legs", "flights", "abroad"])
        .withColumn("urgent", is_label("viagem_urgente", URGENT).eqNullSafe(True))
        .select(
            TRIP_ID,
            when(col("data_inicio") < test_from, "train")
            .otherwise("test")
            .alias("usage"),
            "valor_total",
            struct(AGENCY, "duracao_dias", "urgent", "legs", "flights", "abroad").alias(
                "kind"
            ),
        )
    )


def _predict_cost_by_feature_group(examples: DataFrame) -> DataFrame:
    """Predict the ``expected_cost`` of each feature group (``kind``).

    Trips in a group have identical features, so fitting on group means weighted by trip count gives
    the same regression from far fewer rows.
    """
    log_cost = when(col("usage") == "train", ln("valor_total"))
    groups = examples.groupBy("kind").agg(
        avg(log_cost).alias("label"), count(log_cost).alias("trips")
    )
    features = {
        name: F.expr(f"double({feature})") for name, feature in _FEATURES.items()
    }
    groups = settle(
        groups.select("*", "kind.*").withColumns({"agency": fold(AGENCY), **features})
    )
    min_label, max_label = groups.agg(F.min("label"), F.max("label")).first()
    if min_label is None or math.isclose(min_label, max_label, abs_tol=1e-6):
        # Skip fitting if there is no training data or the label is constant.
        return groups.select("kind", exp(lit(min_label)).alias("expected_cost"))

    hasher = FeatureHasher(
        inputCols=["agency"], outputCol="agencies", numFeatures=_AGENCY_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*_FEATURES, "agencies"], outputCol="features"
    )
    groups = assembler.transform(hasher.transform(groups))
    ridge = LinearRegression(weightCol="trips", regParam=1e-3, standardization=False)
    predictions = ridge.fit(groups.filter("trips > 0")).transform(groups)
    expected = exp(least("prediction", lit(math.log(_MAX_COST))))
    return settle_as_table(predictions.select("kind", expected.alias("expected_cost")))


def expected_costs(
    warehouse: Warehouse,
    trips: DataFrame,
    legs: DataFrame,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Predict the ``expected_cost`` of each trip with a duration and a positive cost.

    Trips that start before ``test_from`` have ``usage`` 'train'; the rest form the test set.
    Writes the test and baseline error to ``SCORE_TABLE``.
    """
    examples = settle_as_table(_build_examples(trips, legs, test_from))
    predictions = salted_lookup_join(
        examples, _predict_cost_by_feature_group(examples), ["kind"]
    ).drop("kind")
    warehouse.replace(SCORE_TABLE, score_costs(predictions))
    log.info(
        "%s: %s", warehouse.qualified(SCORE_TABLE), warehouse.table(SCORE_TABLE).first()
    )
    return predictions


def score_costs(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute test error of the model and of the baseline.

    The baseline predicts the median training cost. Medians are approximate, with a rank error of
    at most 0.01%.
    """

    def build_median_sql(expr: str) -> str:
        return f"percentile_approx(double({expr}), 0.5)"

    baseline_cost = (
        predictions.filter("usage = 'train'")
        .selectExpr(build_median_sql("valor_total"))
        .scalar()
    )
    return (
        predictions.filter("usage = 'test'")
        .withColumn("guess", baseline_cost)
        .selectExpr(
            "count(*) AS test_trips",
            f"{build_median_sql('abs(expected_cost - valor_total)')} AS median_error",
            f"{build_median_sql('abs(guess - valor_total)')} AS baseline_error",
        )
    )
