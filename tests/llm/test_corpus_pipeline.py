import pyarrow as pa

import corpus_pipeline
from pagefold.sinks.scratch import materialize
from tests.llm.support import (
    SYLLABLES,
    to_multiset,
    make_df,
    generate_text,
    write_table_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5)
    ]
    long_text = generate_text(99, 30_000)
    edge_case_rows = [
        (20, None, "aa"),
        (21, "12345 !!!", None),
        (22, clean_rows[0][1], None),
        clean_rows[1],
        (23, long_text, "aa"),
        (24, long_text + " thing", "aa"),
        # Synthetic email address.
        (25, generate_text(25, 50) + " jo@mail.example", "aa"),
        (None, generate_text(26, 50), "aa"),
    ]
    docs = make_df(
        spark,
        [(*row, None, row[1] and len(row[1])) for row in clean_rows + edge_case_rows],
        DOCUMENTS_SCHEMA,
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    affected_ids = []
    for _, stage in filter_stages:
        stage_output = materialize(stage(spark, docs, "unused"))
        assert stage_output.dtypes == docs.dtypes
        affected_ids.append(
            sorted(row[0] for row in to_multiset(docs) - to_multiset(stage_output))
        )
        docs = stage_output
    assert affected_ids == [[20, 21], [0, 1], [24], [25]]
    redacted = generate_text(25, 50) + " [EMAIL]"
    assert docs.filter("doc_id = 25").select("text", "n_chars").collect() == [
        (redacted, len(redacted))
    ]
    assert to_multiset(
        pack(spark, docs, "unused").filter("start = 0").select("doc_id")
    ) == to_multiset(docs.select("doc_id"))


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    write_table_rows(
        str(tmp_path),
        "documents",
        [],
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_packs_most_of_sample_corpus(spark, sample_archive):
    n_documents = spark.read.parquet(f"{sample_archive}/documents.parquet").count()
    assert (
        0.8
        < corpus_pipeline.run(spark, sample_archive).filter("start = 0").count()
        / n_documents
        < 1
    )
