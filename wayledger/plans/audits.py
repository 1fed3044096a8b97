"""Anomaly detection and audit sampling for trips and payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    isnotnull,
    left,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from wayledger.functions.labels import fold, fold_or_empty, is_label
from wayledger.functions.measures import cast_to_total_type, or_zero, ratio
from wayledger.functions.parsing import trimmed
from wayledger.model import AGENCY, CANCELLED, TRIP_ID, REDACTED_NAME
from wayledger.operators.graphs import connected_components
from wayledger.operators.intervals import find_overlapping_pairs
from wayledger.operators.joins import lookup_join, salted_lookup_join
from wayledger.operators.ranking import (
    compute_order_statistics,
    with_rank,
    with_running_totals,
)
from wayledger.operators.similarity import find_near_duplicate_pairs
from wayledger.operators.summaries import NORMALIZED_LABEL, get_distinct_labels
from wayledger.plans.gold import aggregate_payments_by_trip
from wayledger.session import settle, settle_as_table

TAX_NUMBER = "cpf_viajante"


def zero_cost_long_trips(trips: DataFrame) -> DataFrame:
    """Return zero-cost trips of above-average duration, ranked longest first."""
    durations = settle_as_table(
        trips.select(TRIP_ID, AGENCY, "duracao_dias", "valor_total")
    )
    mean_days = lit(durations.agg(avg("duracao_dias")).first()[0]).cast("double")
    flagged = durations.filter(
        (col("valor_total") == 0) & (col("duracao_dias") > mean_days)
    )
    ranked = with_rank(flagged, [desc("duracao_dias"), TRIP_ID], "rank_no")
    return ranked.select("rank_no", *durations.columns, mean_days.alias("mean_days"))


def trip_cost_ranking(trips: DataFrame) -> DataFrame:
    """Rank all trips by descending cost, with the running total and cumulative share of cost."""
    costs = settle_as_table(trips.select(TRIP_ID, "valor_total"))
    measures = {"rank_no": lit(1), "running": col("valor_total")}
    return with_running_totals(
        costs, [], [desc("valor_total"), TRIP_ID], measures
    ).select(
        "rank_no",
        TRIP_ID,
        "valor_total",
        cast_to_total_type("running").alias("running_total"),
        ratio("running", "running_all").alias("running_share"),
    )


def cost_outliers(trips: DataFrame, min_trips: int = 30, spreads: int = 3) -> DataFrame:
    """Return trips whose cost exceeds their agency's upper fence, Q3 + ``spreads`` * IQR.

    Agencies with fewer than ``min_trips`` trips are excluded.
    """
    costs = trips.select(
        TRIP_ID, AGENCY, "valor_total", fold(AGENCY).alias(NORMALIZED_LABEL)
    )
    costs = settle_as_table(costs)
    quartile_positions = {"q1": lambda n: ceil(n / 4), "q3": lambda n: ceil(3 * n / 4)}
    upper_fence = col("q3") + spreads * (col("q3") - col("q1"))
    agency_thresholds = (
        compute_order_statistics(
            costs, [NORMALIZED_LABEL], "valor_total", quartile_positions
        )
        .filter(col("row_count") >= min_trips)
        .withColumn("fence", upper_fence.cast("decimal(14,2)"))
        .join(get_distinct_labels(costs, AGENCY, "orgao"), NORMALIZED_LABEL)
    )
    outliers = salted_lookup_join(costs, agency_thresholds, [NORMALIZED_LABEL]).filter(
        "valor_total > fence"
    )
    return outliers.select(TRIP_ID, "orgao", "valor_total", "q1", "q3", "fence")


def trip_payment_gaps(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each trip's declared per diems and ticket costs with payments; return mismatches."""
    unpivot_expr = "stack(2, 'diarias', valor_diarias, 'passagem', valor_passagens)"
    declared = trips.selectExpr(TRIP_ID, f"{unpivot_expr} AS (item, declared)")
    paid = payments.groupBy(TRIP_ID, fold_or_empty("tipo_pagamento").alias("item")).agg(
        F.sum("valor").alias("paid"), count("*").alias("payments")
    )
    line_items = declared.join(paid, [TRIP_ID, "item"], "left").select(
        TRIP_ID,
        "item",
        or_zero("declared").cast("decimal(10,2)").alias("declared"),
        cast_to_total_type(or_zero("paid")).alias("paid"),
        or_zero("payments").alias("qtd_pagamentos"),
    )
    return line_items.withColumn(
        "gap", cast_to_total_type(expr("paid - declared"))
    ).filter("gap != 0")


def repeated_payments(payments: DataFrame) -> DataFrame:
    """Find duplicate positive payments by trip, payment type, paying unit and amount."""
    return (
        payments.filter("valor > 0")
        .groupBy(
            TRIP_ID,
            fold("tipo_pagamento").alias("payment_type"),
            fold_or_empty("nome_ug_pagadora").alias("paying_unit"),
            "valor",
        )
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .withColumn("excess", cast_to_total_type(expr("valor * (copies - 1)")))
    )


def cancelled_trips_paid(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Return cancelled trips whose total payments exceed the recorded refund."""
    return (
        trips.filter(is_label("situacao", CANCELLED))
        .join(aggregate_payments_by_trip(payments), TRIP_ID)
        .select(
            TRIP_ID,
            AGENCY,
            col("payments").alias("qtd_pagamentos"),
            col("paid").alias("total_pago"),
            "valor_devolucao",
            cast_to_total_type(col("paid") - or_zero("valor_devolucao")).alias(
                "outstanding"
            ),
        )
        .filter("outstanding > 0")
    )


def overlapping_trips(trips: DataFrame, min_days: int = 2) -> DataFrame:
    """Find pairs of trips by the same traveller that overlap by at least ``min_days`` days.

    The default excludes back-to-back trips, where one ends on the day the next starts.
    """
    traveller = fold("nome_viajante").alias("traveller")
    intervals = trips.select(traveller, TRIP_ID, "data_inicio", "data_fim")
    unredacted = settle_as_table(intervals).filter(col("traveller") != REDACTED_NAME)
    return find_overlapping_pairs(
        unredacted, "traveller", TRIP_ID, "data_inicio", "data_fim", min_days
    )


def audit_sample(trips: DataFrame, one_in: int = 50, salt: str = "audit:") -> DataFrame:
    """Return a deterministic sample of one in ``one_in`` trips per agency, rounded up.

    The trips with the lowest salted id hashes are selected, so the sample is reproducible from the
    ids. Hashes are uniform, so their prefixes split even the largest agency into 4,096 balanced
    buckets. Rows are counted per bucket, and only buckets that contribute to the sample are ranked.
    """
    id_hash = sha2(concat(lit(salt), TRIP_ID), 256).alias("lot")
    hashed_trips = trips.select(
        TRIP_ID, AGENCY, "valor_total", fold(AGENCY).alias(NORMALIZED_LABEL), id_hash
    )
    hashed_trips = settle_as_table(hashed_trips).withColumn("urn", left("lot", lit(3)))
    agency_window = Window.partitionBy(NORMALIZED_LABEL)
    agency_trip_count = F.sum("count").over(agency_window)
    sampled_buckets = (
        hashed_trips.groupBy(NORMALIZED_LABEL, "urn")
        .count()
        .withColumns(
            {
                "agency_trips": agency_trip_count,
                "drawn": ceil(agency_trip_count / one_in),
                "before": F.sum("count").over(agency_window.orderBy("urn"))
                - col("count"),
            }
        )
        .filter("before < drawn")
        .join(get_distinct_labels(hashed_trips, AGENCY, "orgao"), NORMALIZED_LABEL)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(NORMALIZED_LABEL, "urn").orderBy("lot")
    )
    return (
        hashed_trips.join(sampled_buckets, [NORMALIZED_LABEL, "urn"])
        .withColumn("position", col("before") + rank_in_bucket)
        .filter("position <= drawn")
        .withColumn("weight", ratio("agency_trips", "drawn"))
        .select(TRIP_ID, "orgao", "valor_total", "lot", "agency_trips", "weight")
    )


def traveller_identities(raw_trips: DataFrame) -> DataFrame:
    """Resolve identities as connected components of near-duplicate names per masked tax number.

    Reads from Raw because Silver does not retain the tax number.
    """
    name_counts = settle(
        raw_trips.groupBy(trimmed(TAX_NUMBER).alias(TAX_NUMBER), "nome_viajante")
        .count()
        .filter(col(TAX_NUMBER) != "")
        .groupBy(TAX_NUMBER, fold("trim(nome_viajante)").alias("traveller"))
        .agg(
            F.sum(when(trimmed("nome_viajante") != "", col("count"))).alias("row_count")
        )
    ).filter(isnotnull("row_count") & (col("traveller") != REDACTED_NAME))
    edges = find_near_duplicate_pairs(name_counts, TAX_NUMBER, "traveller").select(
        *(
            struct(TAX_NUMBER, col(side).alias("traveller")).alias(side)
            for side in ("high", "low")
        )
    )
    components = connected_components(edges).selectExpr(
        "node.*", "root.traveller AS identity_name"
    )
    resolved_names = name_counts.join(
        components, [TAX_NUMBER, "traveller"], "left"
    ).withColumn("identity_name", coalesce("identity_name", "traveller"))
    identity_keys = [TAX_NUMBER, "identity_name"]
    identity_counts = resolved_names.groupBy(*identity_keys).agg(
        F.sum("row_count").alias("identity_rows")
    )
    return lookup_join(resolved_names, identity_counts, identity_keys).select(
        *resolved_names.columns, "identity_rows"
    )
