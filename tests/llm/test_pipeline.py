"""Test that each stage's output feeds the next stage, using sample, edge-case and empty tables."""

import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENT_SCHEMA, TextGenerator, with_conflicting_columns
from tests.support import create_df, read_snapshot_rows, collect_tuples
from trackfeed.storage import materialize


def write_tables(spark, folder, trusted_ids=(), benchmark_items=(), documents=()):
    tables = {
        "labels": (
            [(n, 1, 0) for n in trusted_ids],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": (list(enumerate(benchmark_items)), "item_id bigint, text string"),
        "documents": (documents, DOCUMENT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        create_df(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    generator = TextGenerator(9)
    texts = [generator.text(150) for _ in range(200)]
    benchmark_item = generator.text(30)
    rows = [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    rows += [
        *[
            (300, None, None),
            (301, "", "xx"),
            (302, "BUY!! NOW!! " * 50, "xx"),
            (None, "a", "xx"),
        ],
        *[
            (303, texts[0], "xx"),
            rows[5],
            (304, generator.edited(texts[1], 1) + " ba", "xx"),
        ],
        *[
            (305, f"{generator.text(20_000)} {benchmark_item}", "xx"),
            (306, generator.text(20_000), None),
        ],
    ]
    folder = write_tables(spark, tmp_path, [*range(200), None], [benchmark_item, None])
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    expected_dtypes, expected_ids = docs.dtypes, {row[0] for row in rows}

    dropped_ids_by_stage = [{None, 300, 301, 302}, {0}, {304}, {305}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs, expected_ids = (
            materialize(stage(spark, docs, folder)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert sorted(collect_tuples(docs.select("doc_id"))) == [
            (doc_id,) for doc_id in sorted(expected_ids)
        ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {
        doc_id for (doc_id,) in collect_tuples(packed_df.select("doc_id"))
    } == expected_ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_downstream_stage_handles_edge_cases(spark, tmp_path, name, stage):
    rows = [(None, "a", None), (1, None, None), (2, "", "xx"), *[(3, "b c", "xx")] * 2]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    result_df = stage(spark, docs, write_tables(spark, tmp_path))
    assert result_df.columns == docs.columns
    expected = [(2,), (3,)] if name == "exact_dedup" else [(1,), (2,), (3,)]
    assert sorted(collect_tuples(result_df.select("doc_id"))) == expected


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_tables(spark, tmp_path)).isEmpty()


def test_pipeline_filters_low_quality_and_retains_most_sample_documents(
    spark, sample_dir, sample_texts
):
    output_ids = {
        row[0]
        for row in collect_tuples(corpus_pipeline.run_pipeline(spark, sample_dir))
    }
    labels = read_snapshot_rows(sample_dir, "labels")
    low_quality_ids = {row["doc_id"] for row in labels if not row["quality"]}
    assert len(output_ids & low_quality_ids) < 0.1 * len(low_quality_ids) and len(
        output_ids
    ) > 0.7 * len(sample_texts)
    assert len({sample_texts[doc_id] for doc_id in output_ids}) == len(output_ids)
