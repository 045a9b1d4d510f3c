"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label some documents as toxic, and the rest are unlabelled. Given the class prior, the
loss on clean text is estimated as the loss on all text minus the prior-weighted loss on toxic text.
Keeping this estimate non-negative prevents overfitting (Kiryo et al., 2017,
"Positive-unlabeled learning with non-negative risk estimator").
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holderscope.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    split_batches_by_bytes,
)
from holderscope.llm.documents import select_id_and_text
from holderscope.llm.simhash import fingerprint_shingles
from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.selection import select_first_per_key
from holderscope.sources.storage import materialize, release_materialized

# Each word yields itself and its prefixes of these lengths as terms, to match inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)
MAX_TERM_LENGTH = 40
# A term's minimum number of toxic documents, and its minimum lift relative to all text.
MIN_SUPPORT = 2
MIN_LIFT = 1.5
NEAR_DUPLICATE_SHINGLE_WORDS = 5
BATCH_BYTES = 2**21
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
WORD_BYTE_TABLE = np.array(
    [c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model over log-scaled term counts. The last weight is for document length."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_examples: int = 10_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Train a model using ``toxic_ids`` as positives and all documents as unlabelled examples.

    ``prior`` is the fraction of documents that are toxic. Training samples up to ``max_examples``
    full texts from each set by id hash, and collects up to ``max_terms`` term counts per text.
    Duplicate ids count once and null ids are dropped. If there are no toxic examples, or the prior
    is 0 or 1, the model predicts the prior for every text.
    """

    def sample_ids(df: DataFrame, is_toxic: bool) -> DataFrame:
        ids = df.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"))
        return ids.limit(max_examples).withColumn("toxic", F.lit(is_toxic))

    sampled_ids = F.broadcast(
        sample_ids(toxic_ids, True).union(sample_ids(docs, False))
    )
    texts = select_id_and_text(docs).join(sampled_ids, "doc_id")
    examples = materialize(select_first_per_key(texts, ["doc_id", "toxic"], ["text"]))
    terms = _select_discriminative_terms(examples, max_terms)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            row_idx, feature_idx, values = _build_feature_matrix(batch["text"], terms)
            offsets = lengths_to_offsets(np.bincount(row_idx))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, array)
                for array in (feature_idx, values)
            ]
            yield pa.record_batch(
                [batch["toxic"], *list_arrays], ["toxic", "features", "values"]
            )

    schema = "toxic boolean, features array<int>, values array<float>"
    table = (
        examples.orderBy("toxic", "doc_id")
        .mapInArrow(extract_features, schema)
        .toArrow()
    )
    release_materialized(examples)
    is_toxic = table["toxic"].to_numpy()
    if not (0 < is_toxic.sum() < len(is_toxic) and 0 < prior < 1):
        return ToxicityModel([], np.zeros(1), _logit(np.clip(prior, 1e-9, 1 - 1e-9)))
    row_idx = np.repeat(np.arange(len(table)), pc.list_value_length(table["features"]))
    feature_idx, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    return ToxicityModel(
        terms, *minimize_risk(row_idx, feature_idx, values, is_toxic, prior)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null and empty texts score the same as a text with no words. Null ids and duplicate rows are
    scored like any other row, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            row_idx, feature_idx, values = _build_feature_matrix(
                batch["text"], model.terms
            )
            margin = model.bias + np.bincount(
                row_idx, values * model.weights[feature_idx]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margin)}
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def minimize_risk(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    is_toxic: np.ndarray,
    prior: float,
    n_steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the non-negative PU risk under the sigmoid loss.

    The examples are a sparse matrix in COO format, and ``is_toxic`` separates positive rows from
    unlabelled ones. Term weights are constrained to be non-negative, and an L1 penalty keeps each
    at zero unless it helps more than one example. Uses Adam with a learning rate that decays
    linearly to zero.
    """
    positive_risk_weights = np.where(is_toxic, prior / is_toxic.sum(), 0)
    negative_risk_weights = (
        np.where(is_toxic, 0, 1 / (~is_toxic).sum()) - positive_risk_weights
    )
    is_term = np.arange(feature_idx.max() + 2) < feature_idx.max()
    l1_penalty = is_term * prior * (1 - prior) * positive_risk_weights.max()
    params, first_moment, second_moment = np.zeros((3, len(is_term)))
    params[-1] = _logit(prior)
    for step in range(n_steps):
        scores = _sigmoid(
            params[-1] + np.bincount(row_idx, values * params[feature_idx])
        )
        # A negative loss on clean text indicates overfitting, so use gradient ascent to correct it.
        score_grad = (
            negative_risk_weights - positive_risk_weights
            if negative_risk_weights @ scores >= 0
            else -negative_risk_weights
        )
        margin_grad = score_grad * scores * (1 - scores)
        gradient = (
            np.append(
                np.bincount(feature_idx, values * margin_grad[row_idx]),
                margin_grad.sum(),
            )
            + l1_penalty
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        params -= (
            0.1 * (1 - step / n_steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
        params[is_term] = np.maximum(params[is_term], 0)
    return params[:-1], float(params[-1])


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most significantly overrepresented in toxic documents.

    Near duplicates count once; otherwise every rare word in a heavily duplicated toxic text would
    appear toxic.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            row_idx, word_idx, words = _tokenize_words(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for forms in _generate_word_forms(words):
                encoded = forms.dictionary_encode("encode")
                doc_term_pairs = np.unique(
                    row_idx << 32 | encoded.indices.to_numpy()[word_idx],
                    return_counts=True,
                )[0]
                term_idx, toxic_mask = (
                    doc_term_pairs % 2**32,
                    is_toxic[doc_term_pairs >> 32],
                )
                vocab_size = len(encoded.dictionary)
                counts = [
                    np.bincount(term_idx[mask], minlength=vocab_size)
                    for mask in (toxic_mask, ~toxic_mask)
                ]
                counts_batch = pa.record_batch(
                    [encoded.dictionary, *counts], ["term", "toxic", "any"]
                )
                yield counts_batch.drop_null()

    minhash = fingerprint_shingles(F.col("text"), NEAR_DUPLICATE_SHINGLE_WORDS, np.min)
    deduped = select_first_per_key(
        examples.withColumn("family", minhash), ["toxic", "family"], ["doc_id"]
    )
    deduped = materialize(deduped)
    [(class_ratio,)] = deduped.selectExpr(
        "try_divide(count_if(toxic), count_if(NOT toxic))"
    ).collect()
    partial_counts = deduped.mapInArrow(
        count_doc_frequencies, "term string, toxic long, any long"
    )
    term_counts = aggregate_by_keys(
        partial_counts,
        ["term"],
        seen=F.sum("toxic"),
        expected=F.sum("any") * F.lit(class_ratio),
    )
    observed = F.col("seen")
    expected = F.col("expected")
    candidates = term_counts.filter(
        (observed >= MIN_SUPPORT) & (observed >= MIN_LIFT * expected)
    )
    log_likelihood_ratio = (
        observed * F.log(observed / (expected + F.lit(class_ratio)))
        - observed
        + expected
    )
    terms = [
        row.term
        for row in candidates.orderBy(F.desc(log_likelihood_ratio), "term").take(
            max_terms
        )
    ]
    release_materialized(deduped)
    return terms


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and vocabulary index of each lowercased word, plus the vocabulary."""
    data, offsets = flatten_strings(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    words = pc.ascii_split_whitespace(
        unflatten_strings(WORD_BYTE_TABLE[data], offsets).view(pa.string())
    )
    encoded = words.flatten().dictionary_encode()
    return (
        pc.list_parent_indices(words).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _generate_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their hyphen-suffixed stems, with null where a form is missing."""
    lengths = pc.utf8_length(words).to_numpy()
    null_string = pa.scalar(None, pa.string())
    yield pc.if_else((lengths > 0) & (lengths <= MAX_TERM_LENGTH), words, null_string)
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "-", ""
        )
        yield pc.if_else(lengths >= stem_length, stems, null_string)


def _build_feature_matrix(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a row-sorted COO matrix of log1p counts: one feature per term, then total words."""
    row_idx, word_idx, words = _tokenize_words(texts)
    vocabulary = pa.array(terms, pa.string())
    packed_coords = [row_idx << 32 | len(terms)]
    for forms in _generate_word_forms(words):
        term_idx = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()[word_idx]
        packed_coords.append(row_idx[term_idx >= 0] << 32 | term_idx[term_idx >= 0])
    unique_coords, counts = np.unique(np.concatenate(packed_coords), return_counts=True)
    return (
        unique_coords >> 32,
        (unique_coords % 2**32).astype(np.int32),
        np.log1p(counts).astype(np.float32),
    )


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
