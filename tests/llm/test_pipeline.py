"""End-to-end pipeline tests on a corpus that exercises every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.__main__ import main
from skyledger.llm.corpus import read_corpus_table, materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def shouting(seed):
    """Generate low-quality text that passes the quality rules: varied uppercase words with exclamation marks."""
    return prose(seed, 80).upper().replace(" ", "!! ")


def test_each_stage_filters_documents_and_preserves_schema(spark, tmp_path):
    good_texts = [f"{prose(seed, 80)}\nSubscribe for more" for seed in range(30)]
    duplicates = [good_texts[3], f"Copied: {good_texts[4]}"]
    rows = document_rows(
        [
            *good_texts,
            prose("long", 5000),
            *map(shouting, range(100, 120)),
            *duplicates,
            "again and " * 60,
            *EDGE_CASE_TEXTS,
        ]
    )
    rows += [
        rows[0],
        rows[1] | {"lang": None, "source": None, "n_chars": None, "doc_id": 900},
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id <= 30)} for doc_id in range(0, 51, 2)
    ]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    docs_df = input_df = with_conflicting_columns(read_corpus_table(spark, data_dir))
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, *range(53), 900],
        [0, *range(31), 51, 52, 900],
        list(range(31)),
    ]
    assert not any("Subscribe" in row.text for row in docs_df.collect())
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    )


def test_all_stages_tolerate_invalid_utf8(spark, tmp_path):
    docs_df = documents(spark, [prose(1, 80)]).withColumn(
        "text", F.expr("text || string(X'FF20C3')")
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, write_corpus(tmp_path)), name)
    assert docs_df.count() == 1


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0


def test_cli_runs_single_job(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=document_rows(["two words"]))
    main(["quality_verdicts", "--data", data_dir, "--output", f"{data_dir}/verdicts"])
    assert spark.read.parquet(f"{data_dir}/verdicts").first().n_words == 2


def test_cli_runs_fingerprint_and_token_count_jobs(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=document_rows(["same", "same", None, ""])
    )
    main(
        ["document_fingerprints", "--data", data_dir, "--output", f"{data_dir}/prints"]
    )
    assert (
        len(
            {
                row.fingerprint
                for row in spark.read.parquet(f"{data_dir}/prints").collect()
            }
        )
        == 2
    )
    (tokens_dir := tmp_path / "tokens").mkdir()
    (tokens_dir / "a.bin").write_bytes(bytes([5, 6, 0, 7, 0]))
    main(
        [
            "count_tokens",
            "--data",
            str(tokens_dir),
            "--output",
            f"{data_dir}/counts",
            "--separator=0",
            "--id-type=u1",
        ]
    )
    assert sorted(
        row.n_tokens for row in spark.read.parquet(f"{data_dir}/counts").collect()
    ) == [1, 2]
