"""End-to-end tests that each pipeline stage correctly transforms the previous stage's output."""

import hashlib
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    junk,
    prose,
    with_conflicting_columns,
)
from wardline.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "kaki nota shira kuna toni"


def write_warehouse(spark, folder, texts: list[tuple], labels: list[tuple]) -> None:
    sources = ["web", "books", None]
    rows = [
        (i, text, None, sources[(i or 0) % 3], len(text or "")) for i, text in texts
    ]
    with_conflicting_columns(create_df(spark, rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_stages_handle_low_quality_duplicate_and_edge_case_rows(spark, tmp_path):
    clean_texts = {i: prose(i, 150) for i in range(60)}
    texts = [(i, f"{text}\n{FOOTER}{i % 10}") for i, text in clean_texts.items()]
    texts += [(100 + i, junk(i, 100)) for i in range(20)]
    texts += [
        (200, clean_texts[5]),
        (201, replace_random_words(clean_texts[6], 1, 1)),
        texts[7],
        (None, prose(77, 150)),
    ]
    texts += [*enumerate(EDGE_CASE_TEXTS[:3], 300), (400, prose(400, 40_000))]
    labels = [(i, 1) for i in [*range(40), 301, 302]] + [
        (100 + i, 0) for i in range(12)
    ]
    write_warehouse(spark, tmp_path, texts, labels)

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append(docs)
    assert all(
        out.dtypes == create_df(spark, [], SCHEMA).dtypes for out in outputs[:-1]
    )
    filtered, line_deduped, doc_deduped, mixed, tokenized = (
        output.collect() for output in outputs
    )

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert Counter(i for i, _ in texts) - count_ids(filtered) == Counter(
        range(100, 120)
    )
    assert count_ids(filtered) - count_ids(line_deduped) == Counter([200])
    assert [row.doc_id for row in line_deduped if FOOTER in (row.text or "")] == [0]
    assert all(row.n_chars == len(row.text or "") for row in line_deduped)
    assert count_ids(line_deduped) - count_ids(doc_deduped) == Counter([201, 7])
    assert set(mixed) <= set(doc_deduped) and max(count_ids(mixed).values()) == 2
    assert Counter((row.doc_id, row.decoded_sha256) for row in tokenized) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warehouse(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
