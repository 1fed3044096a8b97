"""Test mix targets against exact-fraction water-filling, and sample sizes against the targets."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_multiset, read_rows
from wayledger.llm import mixing, queries

SOURCES = ["hot"] * 6 + ["Zed", "é", "🚆", "￿", "￿"]
ROWS = [
    *edge_case_rows(),
    *((n, generate_text(n, n % 400), None, SOURCES[n % 11]) for n in range(500)),
]


def water_fill(sizes, weights, total_epochs, max_epochs):
    targets, capped = {}, set()
    while uncapped := [
        source for source in sizes if source not in capped and weights.get(source)
    ]:
        remaining = Fraction(total_epochs) * sum(sizes.values()) - sum(
            targets[s] for s in capped
        )
        targets.update(
            {
                s: remaining * weights[s] / sum(map(weights.get, uncapped))
                for s in uncapped
            }
        )
        if not (
            over_cap := {s for s in uncapped if targets[s] > max_epochs * sizes[s]}
        ):
            break
        targets.update({s: Fraction(max_epochs) * sizes[s] for s in over_cap})
        capped |= over_cap
    return targets


def assert_meets_targets(plan, rows, weights=None, total_epochs=1.5, max_epochs=2):
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = water_fill(sizes, weights, total_epochs, max_epochs)
    for row in (plan_rows := plan.collect()):
        plan_by_source[row.source].append(row)
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for source, docs in plan_by_source.items():
        target = float(targets.get(source, 0))
        assert all(doc[2:4] == (sizes[source], pytest.approx(target)) for doc in docs)
        assert all(doc.taken == doc.copies * doc.size for doc in docs)
        assert all(abs(doc.copies - target / max(sizes[source], 1)) < 1 for doc in docs)
        assert (
            abs(sum(doc.taken for doc in docs) - target)
            <= max(doc.size for doc in docs) / 2
        )


def test_mixes_edge_cases_independently_of_partitioning(
    spark, as_on_a_cluster, assert_stays_in_the_jvm
):
    docs = create_documents_df(spark, ROWS)
    weights = mixing.assign_cyclic_weights(docs, [3, 1, 2])
    plan = mixing.plan_mix(docs, weights)
    assert_meets_targets(plan, ROWS)
    assert collect_multiset(plan) == collect_multiset(
        mixing.plan_mix(docs.repartition(3), weights)
    )
    assert collect_multiset(plan) != collect_multiset(
        mixing.plan_mix(docs, weights, seed=1)
    )

    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert collect_multiset(mixed_df, "doc_id") == Counter(
        r[:1] for r in plan.collect() for _ in range(r.copies)
    )
    assert_stays_in_the_jvm(mixed_df)


@pytest.mark.parametrize("total_epochs", [0.3, 9])
def test_handles_unweighted_sources_and_budget_above_epoch_cap(spark, total_epochs):
    weight_rows = [
        ("hot", 1),
        ("hot", 1),
        (None, 5),
        ("web", None),
        ("books", -1),
        ("absent", 4),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    plan = mixing.plan_mix(
        create_documents_df(spark, ROWS), weights, total_epochs, max_epochs=2.5
    )
    assert_meets_targets(plan, ROWS, {"hot": 2, None: 5}, total_epochs, 2.5)


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]))
    assert mixing.apply_mix(docs, plan).collect() == []


def test_query_meets_source_targets(spark, sample_dir):
    rows = [tuple(row.values())[:4] for row in read_rows(sample_dir, "documents")]
    assert_meets_targets(queries.source_mix(spark, sample_dir), rows)
