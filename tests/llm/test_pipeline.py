"""Tests for the corpus pipeline. The corpus and its single toxic term are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ordermill.llm.jobs import read_table
from tests.llm.made_up import replace_words, random_text, table, words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LETTERS = {"aa": "abcd", "bb": "mnop"}
BENCHMARK_ITEM = random_text(30, 900, LETTERS["aa"])


def write_corpus(spark, output_dir, docs, labels, items) -> str:
    tables = {
        "documents": table(spark, docs, DOCUMENTS_SCHEMA),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (n, random_text(150, n, LETTERS[lang]), lang)
        for n, lang in enumerate(list(LETTERS) * 40)
    ]
    clean_rows += [
        (80, random_text(30_000, 80, LETTERS["bb"]), None),
        (None, random_text(50, 81, "abcd"), "aa"),
    ]
    dropped_by_stage = {
        "toxicity": [
            (n, f"{random_text(150, n, 'abcd')} zorg zorg", "aa")
            for n in range(100, 130)
        ],
        "language_id": [(200, "123 456", "aa"), (201, None, None), (202, "", "bb")],
        "near_duplicates": [
            (300, clean_rows[0][1].upper(), "aa"),
            (301, " ".join(replace_words(words(150, 1, LETTERS["bb"]), 1, 0)), "bb"),
        ],
        "decontamination": [
            (400, f"{random_text(150, 400, 'abcd')} {BENCHMARK_ITEM}", "aa")
        ],
    }
    docs = [
        *clean_rows,
        clean_rows[5],
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    labels = [(n, int(n >= 100)) for n in [*range(70), *range(100, 125)]]
    source_dir = write_corpus(spark, tmp_path, docs, labels, [(1, BENCHMARK_ITEM)])
    work_dir = tmp_path / "work"

    def interrupt(*_):
        raise InterruptedError

    *filter_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, (packing_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, source_dir, str(work_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name in dropped_by_stage), packing_stage],
    )
    chunks_df = corpus_pipeline.run(spark, source_dir, str(work_dir))

    remaining_ids = {row[0] for row in docs}
    for name, rows in dropped_by_stage.items():
        stage_df = spark.read.parquet(str(next((work_dir / name).iterdir())))
        remaining_ids -= {row[0] for row in rows}
        assert stage_df.columns == read_table(spark, source_dir, "documents").columns
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
    assert chunks_df.where("piece = 0").count() == len(clean_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_corpus(spark, tmp_path, name, stage):
    source_dir = write_corpus(spark, tmp_path, [], [], [])
    assert (
        stage(spark, read_table(spark, source_dir, "documents"), source_dir).collect()
        == []
    )
