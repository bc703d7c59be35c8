"""Test source mixing targets, sampled sizes and positions against reference calculations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    load_test_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, data_folder
from wardline.llm import queries
from wardline.llm.curriculum import (
    assign_positions,
    assign_schedules_round_robin,
    training_order,
)

SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def expected_targets(source_sizes: Counter) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in uncapped
            if targets[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_valid_mix(rows: list, docs: list[tuple]) -> None:
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    targets = expected_targets(source_sizes)
    assert_rows_equal(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in rows
        ],
        [
            (i, s, len(split_words(text)), source_sizes[s], float(targets[s]))
            for i, text, s in docs
        ],
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        sampled_size = sum(row.size * len(row.positions) for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
    assert all(len(row.positions) <= 2 * (row.size > 0) for row in rows)


def test_mix_meets_targets_on_sample_corpus(spark):
    rows = queries.curriculum_mix(spark, data_folder("sf0.01")).collect()
    assert_valid_mix(
        rows,
        [(r["doc_id"], r["text"], r["source"]) for r in load_test_table("documents")],
    )
    first_positions = [(row.positions or [2])[0] for row in rows]
    assert first_positions == sorted(first_positions)
    assert all(row.taken == row.size * len(row.positions) for row in rows)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    sources = ["a", "Z", None, "é", "", "😀", "￿"]
    docs = [(i, prose(i, 5 + i % 40), sources[i % 7]) for i in range(200)]
    docs += [(300 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        docs[0],
        (None, "no id", "Z"),
        (400, None, "silent"),
        (401, prose(1, 50_000), "é"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, docs, SCHEMA))
    schedules = assign_schedules_round_robin(docs_df, queries.CURRICULUM)
    rows, repartitioned_rows = (
        assign_positions(docs_df.repartition(n), schedules).collect() for n in (1, 5)
    )
    assert_valid_mix(rows, docs)
    assert (
        sorted(map(str, rows)) == sorted(map(str, repartitioned_rows))
        and rows[0].stream == "extra"
    )


def test_training_order_follows_source_schedules(spark):
    schedules = {
        "early": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "even": [1.0],
        "off": [None, -1.0],
    }
    docs = [(i, "w", source) for source in [*schedules, "unlisted"] for i in range(100)]
    positioned_df = assign_positions(
        create_df(spark, docs, SCHEMA),
        create_df(spark, list(schedules.items()), SCHEDULE_SCHEMA),
        size=F.lit(1),
        budget_share=0.9,
    )
    sequence = training_order(positioned_df).collect()
    positions = {
        s: np.array([row.position for row in sequence if row.source == s])
        for s in schedules
    }
    quantiles = (np.arange(150) + 0.5) / 150
    assert len(sequence) == 450 and sequence == sorted(
        sequence, key=lambda row: row.position
    )
    assert positions["even"] == pytest.approx(quantiles)
    assert 1 - (1 - positions["early"]) ** 2 == pytest.approx(quantiles)
    assert positions["late"] == pytest.approx((1 + np.sqrt(quantiles)) / 2)


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [], SCHEMA)
    positioned_df = assign_positions(
        docs, assign_schedules_round_robin(docs, queries.CURRICULUM)
    )
    assert training_order(positioned_df).collect() == []
