"""Tests that the classifier detects unlabeled toxic documents. The toxic words are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holderscope.llm.queries import toxicity_scores
from holderscope.llm.toxicity import fit_toxicity, minimize_risk, score_toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_sentence

TOXIC_WORDS = ("zwyx", "Quvvish", "quvvling", "JXZAT", "“zwyx”")


def make_toxic_text(seed):
    return f"{make_sentence(seed, 15)} {TOXIC_WORDS[seed % 5]}, {make_sentence(-seed, 15)} {TOXIC_WORDS[seed // 5 % 5]}!"


def test_learns_from_few_labeled_positives(spark):
    toxic_ids = {i for i in range(800) if i % 7 == 0}
    texts = [
        (i, make_toxic_text(i) if i in toxic_ids else make_sentence(i, 32))
        for i in range(800)
    ]
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *texts])
    positives_df = docs_df.where(
        "doc_id % 14 = 0 AND doc_id BETWEEN 0 AND 799 OR doc_id IS NULL"
    )
    model = fit_toxicity(
        docs_df, positives_df.union(positives_df), prior=1 / 7, max_examples=700
    )
    unseen_texts = [
        (2000, f"{make_sentence(1, 30)} quvvishly Quvvlings"),
        (2001, make_sentence(2, 300) + " zwyx jxzat" * 5),
    ]
    scores = score_toxicity(
        docs_df.union(documents(spark, unseen_texts)), model
    ).collect()
    assert len(scores) == 800 + len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= score <= 1 for _, score in scores)
    flagged_ids = {doc_id for doc_id, score in scores if score >= 0.5}
    assert toxic_ids | {2000, 2001} <= flagged_ids
    assert len(flagged_ids - toxic_ids) < 10 and not flagged_ids & {900, 901, 902}


def test_clean_text_loss_stays_non_negative():
    # Each example has a unique feature, so an unconstrained fit would drive this loss to -0.3.
    example_ids = np.arange(200)
    row_ids = np.repeat(example_ids, 2)
    feature_ids = np.stack([example_ids, np.full(200, 200)], axis=1).ravel()
    values = np.tile([5.0, 1.0], 200)
    is_toxic = example_ids < 50
    weights, bias = minimize_risk(row_ids, feature_ids, values, is_toxic, prior=0.3)
    scores = 1 / (
        1 + np.exp(-bias - np.bincount(row_ids, values * weights[feature_ids]))
    )
    assert scores[~is_toxic].mean() - 0.3 * scores[is_toxic].mean() > -0.02


@pytest.mark.parametrize("texts", [[], [(1, "Some words."), (2, None)]])
def test_scores_equal_prior_without_labeled_positives(spark, texts):
    docs_df = documents(spark, texts)
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, docs_df.limit(0), prior=0.1)
    ).collect()
    assert [score for _, score in scores] == pytest.approx([0.1] * len(texts))


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    labels = pq.read_table(f"{medium}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    true_labels = labels[is_held_out].set_index("doc_id").toxic
    # Flip the held-out labels so that any leakage into training causes wrong predictions.
    labels.loc[is_held_out, "toxic"] = 1 - labels.toxic
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scores = toxicity_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert scores.held_out[labels.doc_id].tolist() == is_held_out.tolist()
    predictions = scores.predicted[true_labels.index]
    assert predictions[true_labels == 1].mean() >= 0.8
    assert predictions[true_labels == 0].mean() <= 0.03
