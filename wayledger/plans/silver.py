"""Silver tables computed directly from Raw, for analyses that do not write to a warehouse."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayledger.functions.parsing import trimmed
from wayledger.model import LEGS, PAYMENTS, TICKETS, TRIP_ID, TRIPS
from wayledger.operators.cleaning import clean_table, find_hot_foreign_keys
from wayledger.operators.constraints import obeys_row_rules
from wayledger.operators.joins import HotKeys
from wayledger.sources.dataset import TableProvider
from wayledger.specs import TableSpec


def validate_trip_ids(raw_trips: DataFrame) -> DataFrame:
    """Return one row per trimmed Raw trip id, flagged ``accepted`` if it qualifies for Silver."""
    validated = raw_trips.select(
        trimmed(TRIP_ID).alias(TRIP_ID), obeys_row_rules(TRIPS).alias("ok")
    )
    return validated.groupBy(TRIP_ID).agg(
        expr("count(*) = 1 AND bool_and(ok) AS accepted")
    )


class LazySilver:
    """Lazy view of the rows a Silver refresh would write, without child table surrogate keys."""

    def __init__(self, raw: TableProvider):
        self._raw = raw

    @cached_property
    def trips(self) -> DataFrame:
        """Valid trips with a unique id, including net cost and duration."""
        return clean_table(self._raw.table(TRIPS.raw_table), TRIPS)

    @cached_property
    def trip_ids(self) -> DataFrame:
        """The ids of :attr:`trips`, computed in a single pass over Raw."""
        return (
            validate_trip_ids(self._raw.table(TRIPS.raw_table))
            .filter("accepted")
            .select(TRIP_ID)
        )

    @property
    def payments(self) -> DataFrame:
        """Valid payments for :attr:`trips`."""
        return self.linked(PAYMENTS)

    @property
    def tickets(self) -> DataFrame:
        """Valid tickets for :attr:`trips`."""
        return self.linked(TICKETS)

    @property
    def legs(self) -> DataFrame:
        """Valid legs for :attr:`trips`, unique by trip and sequence number."""
        return self.linked(LEGS)

    def hot_trips(self, spec: TableSpec) -> HotKeys:
        """Return the trip ids that are hot keys in a child table, for handling join skew."""
        return find_hot_foreign_keys(self._raw.table(spec.raw_table), spec)

    def linked(self, spec: TableSpec) -> DataFrame:
        """Return a cleaned child table with orphan rows removed."""
        return clean_table(
            self._raw.table(spec.raw_table), spec, self.trip_ids, self.hot_trips(spec)
        )

    def with_orphans(self, spec: TableSpec) -> DataFrame:
        """Return a cleaned child table, including orphan rows.

        This saves a shuffle when a later join to :attr:`trips` drops the orphans anyway.
        """
        return clean_table(self._raw.table(spec.raw_table), spec)

    def joined(self, analysis: Callable[..., DataFrame], spec: TableSpec) -> DataFrame:
        """Run an analysis that performs a row-level join between a child table and trips."""
        return analysis(
            self.trips, self.with_orphans(spec), hot_trips=self.hot_trips(spec)
        )
