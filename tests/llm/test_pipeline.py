"""Test the pipeline end to end on a synthetic corpus with rows for each stage to filter out."""

import corpus_pipeline
from eventmere.cli import main
from eventmere.llm import queries
from tests.llm.samples import DOCUMENT_SCHEMA, documents, make_prose
from tests.support import collect_multiset, write_rows


def write_input_datasets(data_dir, docs, labels, benchmark_items):
    write_rows(data_dir / "documents.parquet", DOCUMENT_SCHEMA, docs)
    write_rows(data_dir / "labels.parquet", "doc_id bigint, toxic int", labels)
    write_rows(
        data_dir / "benchmark.parquet", "item_id bigint, text string", benchmark_items
    )
    return str(data_dir)


def test_only_clean_documents_are_packed(spark, tmp_path):
    clean_rows = [(n, make_prose(n, 300), "en", "a") for n in range(60)] + [
        (None, make_prose(60, 300))
    ]
    toxic_rows = [
        (n, f"blork {make_prose(n, 30)} blork {make_prose(-n, 9)} blork", "en")
        for n in range(100, 120)
    ]
    other_rejected_rows = [
        (200, None, "en"),
        (201, "12 + 7", "en"),
        (202, make_prose(1, 300).upper(), "en"),
        (203, f"{make_prose(2, 300)} thing", "en"),
        (204, f"{make_prose(204)} {make_prose(999, 20)}", "en"),
        clean_rows[3],
    ]
    labels = [(n, 0) for n in range(50)] + [(n, 1) for n in range(100, 115)]
    data_dir = write_input_datasets(
        tmp_path,
        clean_rows + toxic_rows + other_rejected_rows,
        labels,
        [(1, make_prose(999, 20))],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_multiset(packed_df.select("doc_id")) == collect_multiset(
        row[:1] for row in clean_rows
    )


def test_every_stage_handles_empty_input(spark, tmp_path):
    data_dir = write_input_datasets(tmp_path, [], [], [])
    docs = documents(spark, [])
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


def test_query_runs_from_cli(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "pages.parquet",
        "page_id bigint, url string, html string",
        [(1, "u", "<p>hi")],
    )
    main(["query", "page_main_texts", str(tmp_path)], modules=[queries])
    assert "|1|u|hi|2|" in capsys.readouterr().out.replace(" ", "")
