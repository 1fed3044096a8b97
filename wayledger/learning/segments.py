"""Segment trips by cost, duration and number of legs using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    expr,
    floor,
    lit,
    struct,
    when,
)

from wayledger.functions.measures import or_zero
from wayledger.model import TRIP_ID
from wayledger.operators.ranking import top_k_per_group
from wayledger.session import settle, settle_as_table

_FEATURE_COLUMNS = ("valor_total", "duracao_dias", "qtd_trechos")
_LOG_FEATURE_EXPRS = ("ln(valor_total)", "ln(duracao_dias)", "log1p(qtd_trechos)")

# Grid cell width, in standard deviations.
_CELL_WIDTH = 0.02


def _standardize_log_features(trips: DataFrame) -> list[Column] | None:
    """Scale the log features to zero mean and unit variance; return None if none of them vary."""
    moments = trips.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in _LOG_FEATURE_EXPRS)
    ).first()
    if not any(stddev for _, stddev in moments):
        return None
    return [
        (expr(log_expr) - mean) / stddev if stddev else lit(0.0)
        for log_expr, (mean, stddev) in zip(_LOG_FEATURE_EXPRS, moments)
    ]


def _fit_kmeans(
    trips: DataFrame, features: list[Column], k: int, seed: int
) -> KMeansModel:
    """Fit k-means on weighted grid cell centroids to avoid rescanning trips on every iteration."""
    cells = trips.groupBy(*(floor(feature / _CELL_WIDTH) for feature in features)).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("trips"),
    )
    kmeans = KMeans(
        k=k, seed=seed, tol=0.02, weightCol="trips", predictionCol="segment"
    )
    return kmeans.fit(settle(cells.select("features", "trips")))


def _fill_empty_clusters(trips: DataFrame, k: int) -> DataFrame:
    """Reassign one distinct feature vector to each empty cluster without emptying another."""
    empty_ids = sorted(
        set(range(k)) - set(trips.agg(collect_set("segment")).first()[0])
    )
    if not empty_ids:
        return trips
    points = trips.select("segment", *_FEATURE_COLUMNS).distinct()
    candidates = (
        top_k_per_group(points, ["segment"], _FEATURE_COLUMNS, k)
        .filter("rank_no > 1")
        .orderBy(*_FEATURE_COLUMNS)
    )
    segment = col("segment")
    for cluster_id, point in zip(empty_ids, candidates.take(len(empty_ids))):
        values = struct(*(lit(point[name]).alias(name) for name in _FEATURE_COLUMNS))
        segment = when(struct(*_FEATURE_COLUMNS) == values, cluster_id).otherwise(
            segment
        )
    return trips.withColumn("segment", segment)


def trip_segments(
    trips: DataFrame, legs: DataFrame, k: int = 5, seed: int = 7
) -> DataFrame:
    """Assign a ``segment`` from 0 to ``k`` - 1 to each trip with a duration and a positive cost."""
    trip_metrics = settle_as_table(
        trips.filter("duracao_dias >= 1 AND valor_total > 0")
        .join(legs.groupBy(TRIP_ID).count(), TRIP_ID, "left")
        .select(
            TRIP_ID,
            "valor_total",
            "duracao_dias",
            or_zero("count").alias("qtd_trechos"),
        )
    )
    features = _standardize_log_features(trip_metrics)
    if features is None:
        return trip_metrics.withColumn("segment", lit(0))
    points = trip_metrics.withColumn("features", array_to_vector(array(*features)))
    return _fill_empty_clusters(
        _fit_kmeans(trip_metrics, features, k, seed).transform(points).drop("features"),
        k,
    )
