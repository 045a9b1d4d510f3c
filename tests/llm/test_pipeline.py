"""End-to-end tests that each pipeline stage's output propagates to the packed sequences."""

from collections import Counter

import corpus_pipeline
from holderscope.llm.pretokens import load_tokenizer
from holderscope.sources.storage import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_paragraphs, make_sentence


def test_each_stage_processes_previous_stage_output(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *((i, make_paragraphs(i, 6)) for i in range(20)),
        (20, " | ".join(make_sentence(20, 40).split())),
        (21, f"Home | News | Contact\n{make_paragraphs(21, 6)}"),
        (22, make_paragraphs(3, 6)),
        (23, make_sentence(23, 900)),
        (24, make_sentence(23, 900).replace(" ", "  ", 1)),
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'own' AS kept", "'own' AS n_chunks_removed"
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    cleaned, passage_deduped, near_deduped, mixed, pieces = stage_outputs

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    for rows in (cleaned, passage_deduped, near_deduped, mixed):
        assert all(list(row.asDict()) == columns for row in rows)
        assert all(row.kept == row.n_chunks_removed == "own" for row in rows)
        assert all(row.n_chars == len(row.text) for row in rows)
    assert set(count_ids(texts) - count_ids(cleaned)) == {20, 900, 901, 902, 903}
    assert [row.text for row in cleaned if row.doc_id == 21] == [make_paragraphs(21, 6)]
    assert set(count_ids(cleaned) - count_ids(passage_deduped)) == {22}
    assert count_ids(passage_deduped) - count_ids(near_deduped) == {24: 1, 905: 1}
    assert {
        count_ids(mixed)[row.doc_id] for row in near_deduped if row.source is None
    } == {3}
    assert set(mixed) <= set(near_deduped)
    tokenizer = load_tokenizer()
    assert sum(p.length for p in pieces) == sum(
        len(tokenizer.encode(r.text)) + 1 for r in mixed
    )


def test_later_stages_handle_rows_rejected_by_first_stage(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (None, None)])
    row_counts = [
        stage(spark, docs_df, "unused").count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 3, 1, 0, 3]


def test_cli_writes_all_tokens_of_clean_corpus(spark, tmp_path):
    texts = [(i, make_paragraphs(i, 6)) for i in range(12)]
    documents(spark, texts, ["web"]).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    encoded = load_tokenizer().encode_batch([text for _, text in texts])
    assert sum(row.n_tokens for row in sequences) == sum(
        len(ids) + 1 for ids in encoded
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
