import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    FOOTER,
    BENCHMARK_ITEM,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
)
from tests.support import append_parquet_file
from tidemark.llm.tables import BENCHMARK, DOCUMENTS


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    clean_texts = {
        i: generate_text(i, 60 + i, ("north", "south")[i % 2]) for i in range(120)
    }
    injected_texts = {
        200: generate_text(0, 90, "far"),
        201: None,
        202: f"{FOOTER}\n{generate_text(202, 70)}",
        203: f"{FOOTER}\n{generate_text(203, 70)}",
        204: generate_text(204, 4000),
        205: f"{generate_text(204, 4000)} ro",
        206: f"{generate_text(206, 50)} {BENCHMARK_ITEM}",
    }
    rows = [
        (i, t, ("north", "south")[i % 2], f"s{i % 3}", len(t))
        for i, t in clean_texts.items()
    ]
    append_parquet_file(
        tmp_path,
        DOCUMENTS,
        rows + [(i, t, None, None, None) for i, t in injected_texts.items()],
    )
    append_parquet_file(tmp_path, BENCHMARK, [(1, BENCHMARK_ITEM)])
    mixture_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    remaining_ids = set(clean_texts) | set(injected_texts)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{200, 201}, set(), {205}, {206}]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        docs, remaining_ids = {
            row.doc_id: row for row in stage_df.collect()
        }, remaining_ids - removed_ids
        assert stage_df.schema.toDDL().lower() == DOCUMENTS.schema.replace(", ", ",")
        assert set(docs) == remaining_ids
    assert docs[202].text == injected_texts[202]
    assert docs[203][1:] == (
        generate_text(203, 70),
        "south",
        None,
        len(generate_text(203, 70)),
    )
    assert all(docs[i].text == text for i, text in clean_texts.items())
    sampled_ids = {row.doc_id for row in mixture_df.collect()}
    assert sampled_ids < remaining_ids and len(sampled_ids) > len(remaining_ids) / 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_extra_columns(
    spark, odd_corpus_dir, name, stage
):
    rows = [
        (i or None, t, "south" if i % 3 else None, None, None)
        for i, t in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_columns = dict.fromkeys(
        ("rejected", "kept_text", "leaks", "topic", "rate", "copy"), F.lit(1)
    )
    docs_df = table(spark, rows + rows[:13], DOCUMENTS.schema).withColumns(
        extra_columns
    )
    result_df = stage(spark, docs_df, odd_corpus_dir)
    assert tuple(result_df.columns[:5]) == corpus_pipeline.COLUMNS
    assert 0 < len(result_df.collect()) <= docs_df.count()


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_rerun_executes_only_incomplete_and_stale_stages(spark, tmp_path, monkeypatch):
    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return (
                docs.filter(F.raise_error("stopped").isNull())
                if name in failing_stages
                else docs
            )

        return name, stage

    def run_pipeline():
        started_stages.clear()
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []
    failing_stages = {stage_names[2]}
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_names))
    )
    append_parquet_file(tmp_path, DOCUMENTS, [(1, "one", None, None, None)])
    append_parquet_file(tmp_path, BENCHMARK, [(1, BENCHMARK_ITEM)])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    failing_stages.clear()
    assert (run_pipeline(), started_stages) == (1, stage_names[2:])
    assert (run_pipeline(), started_stages) == (1, [])
    append_parquet_file(tmp_path, BENCHMARK, [(2, BENCHMARK_ITEM)])
    assert (run_pipeline(), started_stages) == (1, stage_names[3:])
    append_parquet_file(tmp_path, DOCUMENTS, [(2, "two", None, None, None)])
    assert (run_pipeline(), started_stages) == (2, stage_names)
