"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    load_test_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_folder, get_physical_plan
from wardline.llm import queries
from wardline.llm.lines import dedup_lines


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_dedup_lines(
    docs: list[tuple], max_edits: int = 1, min_fuzzy_length: int = 8
) -> list[tuple]:
    """Deduplicate lines by pairwise comparison. ``docs`` must be in corpus order."""
    seen, results = set(), []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            candidates = (
                (other, max_edits * (min(len(line), len(other)) >= min_fuzzy_length))
                for other in seen
            )
            if not line.strip() or not any(
                within_edit_distance(line, *candidate) for candidate in candidates
            ):
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_dedup_matches_brute_force_on_sample_corpus(spark):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in load_test_table("documents", "sf0.001")
    )
    assert_rows_equal(
        queries.deduplicated_lines(spark, data_folder("sf0.001")),
        brute_force_dedup_lines(docs),
    )


def test_handles_edge_case_rows_and_edits_at_every_offset(spark):
    long_line = prose(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "y\n\nshort\nshirt\n\ny",
        long_line,
        long_line[:-9] + "😀",
    ]
    texts.append(f"{long_line[:70_001]}é{long_line[70_001:]}")
    for offset in range(34):
        for edit_type, (n_deleted, inserted) in enumerate(
            [(0, "😀"), (1, ""), (1, "é"), (2, "##")]
        ):
            line = prose(100 * offset + edit_type + 5, 12, "ro")[:33]
            texts += [
                f"{line}\nshared footer",
                line[:offset] + inserted + line[offset + n_deleted :],
            ]
    docs = [*enumerate(texts, -5), (None, "shared footer!\nthe last of all")]
    result = dedup_lines(
        with_conflicting_columns(create_df(spark, [*docs[::-1], docs[18]]))
    )
    expected = brute_force_dedup_lines(docs)
    assert_rows_equal(
        result.select("doc_id", "text", "lines_removed", "lines"),
        [(*row, "extra") for row in [*expected, expected[18]]],
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dedup_matches_brute_force_with_many_similar_lines(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(300)]
    docs = [(i, "\n".join(lines[3 * i : 3 * i + 3])) for i in range(100)]
    assert_rows_equal(
        dedup_lines(create_df(spark, docs), edits, 1),
        brute_force_dedup_lines(docs, edits, 1),
    )


def test_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = dedup_lines(create_df(spark, []))
    assert result.collect() == [] and plans
    forbidden_nodes = ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    assert not any(
        node in plan
        for plan in [*plans, get_physical_plan(result)]
        for node in forbidden_nodes
    )
