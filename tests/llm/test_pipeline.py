from collections import Counter

import pytest

import corpus_pipeline
from playmart.session import materialize
from tests.llm.plain import random_prose
from tests.support.compare import to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, spans int, score int, size int"
BENCHMARK_ITEM = random_prose(40, 9_000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with prose, low-quality text and a fake email address, and return its directory."""
    texts = {i: random_prose(60 + i, 2 * i) for i in range(120)}
    texts |= {
        i: random_prose(80, 2 * i).upper().replace(" ", " ### ")
        for i in range(200, 230)
    }
    labels = [(i, int(i < 200), 0) for i in texts]
    texts |= {
        300: texts[50],
        301: texts[51] + " more",
        302: f"{random_prose(90, 7_000)} {BENCHMARK_ITEM}",
        303: f"{random_prose(150, 8_000)} a@b.example",
    }
    rows = [
        (i, text, None, ["a", "b", None][i % 3], len(text), 1, 2, 3, 4)
        for i, text in texts.items()
    ]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[5]], DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    affected_ids = {
        "quality": set(range(200, 230)),
        "near_duplicates": {300, 301},
        "decontamination": {302},
        "personal_data": {303},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert {
            row[0] for row in set(to_tuples(input_df)) - set(to_tuples(docs_df))
        } == affected_ids[name]
    masked_row = docs_df.filter("doc_id = 303").first()
    assert (
        docs_df.count() == 121
        and masked_row.text.endswith(" <EMAIL>")
        and masked_row.n_chars == len(masked_row.text)
    )

    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, folder).collect()
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows) and {
        row.epoch for row in mixed_rows
    } == {1, 2}
    total_words = sum(len(row.text.split()) for row in docs_df.collect())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * total_words, rel=0.02
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_nulls_and_long_texts(spark, folder, name):
    rows = [
        (None,) * 9,
        (1, *[None] * 8),
        (2, "", *[None] * 7),
        (3, random_prose(100_000, 1), *[None] * 7),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), folder
    )
    assert {rows[3]} <= {row[:9] for row in to_tuples(result_df)} <= set(rows)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_leaks, corpus_pipeline.mask_personal_data]
)
def test_stage_processes_duplicate_rows_identically(spark, folder, stage):
    rows = [
        (1, f"{random_prose(90, 1)} a@b.example", *[None] * 7),
        (2, BENCHMARK_ITEM, *[None] * 7),
    ] * 2
    row_counts = Counter(
        to_tuples(stage(spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), folder))
    )
    assert set(row_counts.values()) == {2} and len(row_counts.keys() & set(rows)) == 1


def test_mix_counts_each_duplicate_row_and_overwrites_existing_epoch_column(
    spark, folder
):
    rows = [(doc_id, "a b", "source", "old") for doc_id in range(50)] * 2
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, epoch string"
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    assert mixed_df.columns == docs_df.columns and Counter(
        row.epoch for row in mixed_df.collect()
    ) == {1: 100, 2: 50}


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    for table_name, num_rows in (("documents", 0), ("labels", 10), ("benchmark", 1)):
        spark.read.parquet(f"{folder}/{table_name}.parquet").limit(
            num_rows
        ).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
