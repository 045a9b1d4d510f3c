"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.sources.schemas import BIGINT, STRING, make_schema
from holderscope.sources.storage import create_literal_df

Texts = Sequence[tuple[int | None, str | None]]
DOCUMENTS_SCHEMA = make_schema(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "input_text",
    "words",
    "places",
    "spans",
    "size",
    "label",
    "a.b",
)


def make_sentence(seed: int, num_words: int) -> str:
    """Generate a sentence of random words. Sentences from different seeds share no passages."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    words = (
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_paragraphs(seed: int, num_lines: int, words_per_line: int = 12) -> str:
    """Generate text with one random sentence per line."""
    return "\n".join(
        make_sentence(1000 * seed + line, words_per_line) for line in range(num_lines)
    )


EDGE_CASE_TEXTS = (
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r\n"),
    (903, "Word"),
    (904, make_paragraphs(904, 900, 30)),
    (905, make_paragraphs(905, 5)),
    (905, make_paragraphs(905, 5)),
    (None, make_paragraphs(906, 5)),
    (-(2**62), "Ünï 文字 🙂 x\x00y " + make_sentence(907, 30)),
)


def documents(
    spark: SparkSession, texts: Texts, sources: Sequence = ("web", None)
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    rows = [
        (
            doc_id,
            text,
            None,
            sources[(doc_id or 0) % len(sources)],
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
        .select("*", *extra_columns)
        .coalesce(3)
    )


def assert_extra_columns_preserved(rows: Sequence) -> None:
    """Assert that an operator passed the extra columns through unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def load_texts(folder: str) -> Texts:
    """Load (doc_id, text) pairs from a folder's documents table."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def deduplicate_and_sort(texts: Texts) -> Texts:
    """Return the distinct documents sorted by id, with null ids last."""
    return sorted(set(texts), key=lambda row: (row[0] is None, row[0]))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
