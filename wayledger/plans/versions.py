"""Trip version history (SCD Type 2) built from source corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from wayledger.model import AGENCY, TRIP_ID, TRIPS
from wayledger.operators.cleaning import select_valid_rows
from wayledger.operators.ranking import RANGE_ID, with_range_id, with_rank
from wayledger.operators.sequences import with_next, with_previous
from wayledger.session import settle, settle_as_table

HISTORY_TABLE = "silver_viagem_history"
RECORD_ID = "record_id"

# Feed columns that order a trip's versions, and the columns tracked for changes.
VERSION_COLUMNS = ("issued_at", RECORD_ID)
TRACKED_COLUMNS = ("situacao", AGENCY, "data_inicio", "data_fim", "valor_total")


def build_version_history(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each trip's tracked columns, with validity periods.

    The first version is the trip's row in ``trips``, if it has one. A valid feed record that
    changes no tracked column, such as a duplicate, does not create a version. Only trips present
    in the feed are sorted, and trips with many records are split across tasks to limit skew.
    """
    updates = select_valid_rows(feed, TRIPS, VERSION_COLUMNS)
    updates = settle_as_table(
        updates.select(TRIP_ID, *TRACKED_COLUMNS, *VERSION_COLUMNS)
    )
    trips = settle_as_table(trips.select(TRIP_ID, *TRACKED_COLUMNS))
    feed_trip_ids = updates.select(TRIP_ID).distinct()
    initial_versions = trips.join(feed_trip_ids, TRIP_ID, "left_semi")
    candidates = updates.unionByName(initial_versions, allowMissingColumns=True)

    ordered = with_range_id(candidates, [TRIP_ID], VERSION_COLUMNS)
    lagged = with_previous(
        ordered, TRIP_ID, VERSION_COLUMNS, col(RANGE_ID), TRACKED_COLUMNS
    )
    changes = lagged.filter(~struct(*TRACKED_COLUMNS).eqNullSafe(col("previous"))).drop(
        "previous"
    )
    periods = settle(
        with_next(changes, TRIP_ID, VERSION_COLUMNS, col(RANGE_ID), ["issued_at"])
    )
    versions = with_rank(periods, VERSION_COLUMNS, "version_no", within=[TRIP_ID])

    unchanged_trips = trips.join(feed_trip_ids, TRIP_ID, "left_anti").withColumn(
        "version_no", lit(1)
    )
    return versions.unionByName(unchanged_trips, allowMissingColumns=True).selectExpr(
        TRIP_ID,
        "int(version_no) AS version_no",
        *TRACKED_COLUMNS,
        "issued_at AS valid_from",
        "next.issued_at AS valid_to",
        "next IS NULL AS is_current",
    )
