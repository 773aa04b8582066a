import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartloom.storage.tables import create_local_relation
from tests.llm.corpora import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {i: generate_text(i, 100) for i in range(120)}
    # The credential is fake test data.
    dirty = {
        200: clean[1],
        201: clean[2] + " more",
        202: "short",
        203: f'{generate_text(203, 100)} token = "n0tR3al-t0ken"',
    }
    texts = clean | dirty | dict(enumerate(EDGE_CASE_TEXTS[:-1], 300))
    rows = [
        (doc_id, text, None, "hot" if doc_id < 90 else None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    docs = with_colliding_columns(
        create_local_relation(spark, [*rows, rows[0]], DOCUMENTS_DDL)
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert name == "packing" or result.dtypes == docs.dtypes
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.orderBy("doc_id").collect()

    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in outputs.items()
    }
    assert ids["quality_rules"] == [0, *clean, 200, 201, 203]
    assert ids["near_duplicates"] == ids["secret_scan"] == [*clean, 203]
    *unchanged, redacted = outputs["secret_scan"]
    assert unchanged == outputs["near_duplicates"][:-1]
    assert redacted.text.endswith('token = "[REDACTED]"') and redacted.n_chars == len(
        redacted.text
    )
    assert [doc_id for doc_id in ids["source_mixing"] if doc_id >= 90] == [
        *range(90, 120),
        203,
    ]
    assert len(set(ids["source_mixing"])) == len(ids["source_mixing"]) == 97
    assert set(ids["packing"]) == set(ids["source_mixing"])


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ([50], [50]),
        ([30, 30, 30], [30, 30, 30]),
        ([55, 45], [49, 45]),
        ([90, 10], [70, 10]),
    ],
)
def test_mixing_downsamples_only_to_rebalance_and_by_at_most_20_percent(
    spark, tmp_path, sizes, kept
):
    sources = [str(source) for source, size in enumerate(sizes) for _ in range(size)]
    rows = [
        (i, generate_text(i, 20), None, source, 0) for i, source in enumerate(sources)
    ]
    mixed = corpus_pipeline.mix_sources(
        spark, create_local_relation(spark, rows, DOCUMENTS_DDL), str(tmp_path)
    ).collect()
    assert [
        sum(row.source == str(source) for row in mixed) for source in range(len(sizes))
    ] == kept
    assert len({row.doc_id for row in mixed}) == len(mixed)


def test_failed_run_resumes_and_funnel_reports_drops_per_source(
    spark, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, sf_dir):
        raise RuntimeError("cut short")

    text = generate_text(1, 100)
    data_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")
    rows = [
        (1, text, None, "books", 0),
        (2, text, None, "books", 0),
        (3, "short", None, "chat", 0),
        (4, *[None] * 4),
    ]
    create_local_relation(spark, rows, DOCUMENTS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    real_stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in corpus_pipeline.STAGES]

    monkeypatch.setattr(corpus_pipeline, "STAGES", real_stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="cut short"):
        corpus_pipeline.run(spark, data_dir, out_dir)
    with pytest.raises(ValueError, match="No finished stage"):
        corpus_pipeline.run(spark, data_dir, out_dir, resume_after="secret_scan")
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + real_stages[2:])
    pieces = corpus_pipeline.run(
        spark, data_dir, out_dir, resume_after="near_duplicates"
    )

    assert {piece.doc_id for piece in pieces.collect()} == {1}
    assert [
        tuple(row)
        for row in corpus_pipeline.build_funnel_report(
            spark, data_dir, out_dir
        ).collect()
    ] == [
        (None, 1, *[0] * 9),
        ("books", *[2, 2 * len(text)] * 2, *[1, len(text)] * 3),
        ("chat", 1, 5, *[0] * 8),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("sequence_id")).first()[0]
        == 0
    )


def test_cli_writes_pieces_and_prints_funnel_report(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    rows = [
        (1, generate_text(1, 100), None, "books", 0),
        (2, "short", None, "almanacs", 0),
    ]
    create_local_relation(spark, rows, DOCUMENTS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(["--data", str(tmp_path), "--out", str(tmp_path / "out")])
    assert {
        piece.doc_id
        for piece in spark.read.parquet(
            str(tmp_path / "out" / "packing.parquet")
        ).collect()
    } == {1}
    stdout = capsys.readouterr().out
    assert (
        stdout.index("input_documents")
        < stdout.index("books")
        < stdout.index("almanacs")
    )
