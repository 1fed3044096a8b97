"""Query plan properties that only matter at scale, and use of the shared checkpoint directory."""

import re
from pathlib import Path

import pytest

from tests.support import get_physical_plan
from wayledger import session
from wayledger.model import TABLE_SPECS, LEGS, TRIPS
from wayledger.operators.cleaning import classify
from wayledger.plans.silver import LazySilver
from wayledger.queries import audits, questions, routes, spending
from wayledger.sources.dataset import Dataset


@pytest.mark.parametrize(
    "query",
    [
        questions.payments_with_trips,
        questions.legs_with_trip_cost,
        routes.itinerary_breaks,
        routes.split_destinations,
        routes.stopovers_by_place,
        spending.daily_trips_under_way,
        audits.trip_payment_gaps,
    ],
)
def test_detail_queries_avoid_python_udfs_and_unscalable_operators(
    spark, sample_dir, as_on_a_cluster, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("Python|SinglePartition|Broadcast|Cartesian", plan)


def find_shuffles_with_column(column_pattern, plan):
    """Return Exchange nodes in a formatted plan with ``column_pattern`` and the trip id as input."""
    exchanges = re.findall(r"\(\d+\) Exchange\nInput.*", plan)
    return [
        node
        for node in exchanges
        if re.search(column_pattern, node) and "id_viagem" in node
    ]


def test_detail_legs_are_shuffled_once(spark, sample_dir, settings):
    # Mimic a large input: the duplicate keys fit under the broadcast threshold but the trips do not.
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    data = Dataset(spark, sample_dir)
    legs = classify(data.table(LEGS.raw_table), LEGS, LazySilver(data).trips)
    for df, column_pattern in [
        (legs, "destino_cidade"),
        (
            questions.top_destinations_by_mean_cost(spark, sample_dir),
            "_cidade|groupingexpression",
        ),
        (
            questions.transport_mode_share(spark, sample_dir),
            "meio_transporte.*(count#|sequencia)",
        ),
    ]:
        assert (
            len(
                find_shuffles_with_column(
                    column_pattern, get_physical_plan(df, "formatted")
                )
            )
            == 1
        )


def test_columns_dropped_by_silver_are_pruned_from_scan(spark, sample_dir):
    plan = get_physical_plan(
        questions.top_agencies_by_cost(spark, sample_dir), "formatted"
    )
    read_columns = set(
        re.findall(r"(\w+):string", " ".join(re.findall(r"ReadSchema: .*", plan)))
    )
    assert read_columns == {field.name for field in TRIPS.kept_fields}
    assert "TakeOrderedAndProject" in plan


def test_top_travellers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(spending.top_travellers_per_agency(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize("spec", TABLE_SPECS, ids=lambda spec: spec.entity)
def test_validation_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, settings, spec
):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = get_physical_plan(
        classify(Dataset(spark, sample_dir).table(spec.raw_table), spec), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) <= 8000


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = session.settle(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(checkpoint_dir) in path for path in session.settle_as_table(df).inputFiles()
    )
