import pytest

from corpus_pipeline import STAGES, main
from starmart.llm.rows import materialize_to_scratch
from tests.llm.corpus import replace_words, random_text
from tests.support import collect_sorted_rows, write_file

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, key string, kept string, encoded string"
)
BENCHMARK_ITEM = random_text(0, 30)


def write_input_folder(path, rows):
    write_file(
        path / "benchmark.parquet", [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    write_file(
        path / "documents.parquet",
        [(*row, "a", None, "c") for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return str(path)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    rows = [
        (1, text_a, "xx"),
        (2, text_b, None),
        (3, random_text(3, 60_000), "xx"),
        (1, text_a, "xx"),
    ]
    rows += [(4, None, "xx"), (5, "", "xx"), (6, "12 34", "xx")]
    rows += [(7, text_a.replace(" ", "\n"), "xx")]
    rows += [
        (8, replace_words(text_b, 50), "xx"),
        (9, f"{random_text(4, 80)} {BENCHMARK_ITEM}", "xx"),
    ]
    data_dir = write_input_folder(tmp_path, [*rows, (None, random_text(5, 20), "xx")])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_columns, remaining_ids = docs_df.columns, []
    for _, stage in STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize_to_scratch(stage(spark, docs_df, data_dir))
        remaining_ids.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert remaining_ids == [
        [None, 1, 1, 2, 3, 7, 8, 9],
        [None, 1, 2, 3, 8, 9],
        [None, 1, 2, 3, 9],
        [None, 1, 2, 3],
        [None, 1, 2, 3],
    ]
    assert collect_sorted_rows(docs_df.select("round_trip").distinct()) == [(True,)]


@pytest.mark.parametrize("stage", dict(STAGES[1:]).values())
def test_downstream_stages_preserve_null_row(spark, tmp_path, stage):
    data_dir = write_input_folder(tmp_path, [(None, None, None)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert len(stage(spark, docs_df, data_dir).collect()) == 1


def test_handles_empty_corpus(spark, tmp_path):
    main(
        [
            "--data",
            write_input_folder(tmp_path, []),
            "--output",
            str(tmp_path / "tokens"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "tokens")).collect() == []
