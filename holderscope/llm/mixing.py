"""Mix data sources to target weights using a low-discrepancy sampling schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks.
Each training slot is assigned to the source whose cumulative weight interval contains the slot's
van der Corput point, and a source's n-th slot receives its n-th block. Any contiguous range of
slots therefore closely matches the target mix, whereas random sampling would drift.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.llm.documents import (
    DOC_KEY_COLUMNS,
    with_document_key,
    restore_input_columns,
    text_or_empty,
    split_words,
)
from holderscope.operators.joins import lookup_join, shuffle_join, aggregate_by_keys
from holderscope.operators.ranking import add_exclusive_prefix_sum
from holderscope.sources.schemas import BIGINT, DOUBLE, STRING, make_schema
from holderscope.sources.storage import create_literal_df, materialize

Weights = Mapping[str | None, float]
WeightFunction = Callable[[list[str | None]], Weights]
# Non-null sources are labeled ":<name>". This sentinel lets the null source join and sort last.
NULL_LABEL = "~"
LABELED_DOC_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "label")
MAX_SOURCES = 1_000_000
POINTS_PER_CELL = 4096
PLAN_SCHEMA = make_schema(
    label=STRING,
    source_size=BIGINT,
    target=DOUBLE,
    quota=BIGINT,
    sections=BIGINT,
    first_point=BIGINT,
    blocks=BIGINT,
)


@dataclass(frozen=True)
class Mixture:
    """The training schedule, usage statistics and sampled documents from :func:`mix_sources`."""

    # Training spans, to be read in ``slot``, ``offset`` order. Each row covers ``length`` words of
    # ``doc_id``, beginning at word ``start``, in the given ``epoch`` of its source.
    schedule: DataFrame
    # Per input row: ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken``.
    usage: DataFrame
    # Full input rows, each emitted once per epoch that samples at least half of its words.
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | WeightFunction,
    sample_fraction: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Sample ``sample_fraction`` of the words in the corpus, weighted by ``source``.

    ``weights`` is a mapping from source to weight, or a function that builds one from the list of
    all sources (sorted by code point, null last). Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed to the others by weight. Each source contributes exactly its
    target, rounded to the nearest word.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null and
    empty texts have size zero and are never sampled. Long texts span multiple blocks. Duplicate
    rows are scheduled consecutively and split their sampled word count evenly, rounded down. The
    result is deterministic for the same rows and seed. One row per source is collected to the
    driver, and more than a million sources raises ``ValueError``.
    """
    label = F.concat(F.lit(":"), F.col("input_source").cast("string"))
    labeled_docs = with_document_key(docs).withColumn(
        "label", F.coalesce(label, F.lit(NULL_LABEL))
    )
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        labeled_docs.select(
            F.col("input_doc_id").alias("doc_id"), *LABELED_DOC_KEY_COLUMNS, word_count
        )
    )
    plan, total_blocks = _build_sampling_plan(
        doc_sizes, weights, sample_fraction, max_epochs, block_size
    )
    distinct_docs = aggregate_by_keys(
        doc_sizes, ["doc_id", *LABELED_DOC_KEY_COLUMNS, "size"], copies=F.count("*")
    )
    chunks = materialize(_split_into_blocks(distinct_docs, plan, block_size, seed))
    scheduled = lookup_join(
        chunks, _rank_slots(plan, total_blocks), ["label", "block"], "inner"
    )
    words_per_row = F.expr("sum(length) div max(copies)")
    sampled_counts = aggregate_by_keys(
        scheduled,
        LABELED_DOC_KEY_COLUMNS,
        taken=words_per_row,
        passes=F.round(words_per_row / F.max("size")),
    )
    usage = lookup_join(
        lookup_join(doc_sizes, sampled_counts, LABELED_DOC_KEY_COLUMNS).fillna(
            0, "taken"
        ),
        plan,
        ["label"],
    )
    repetitions = F.explode(F.array_repeat(F.lit(0), F.col("passes").cast("int")))
    return Mixture(
        scheduled.select("slot", "offset", "doc_id", "epoch", "start", "length"),
        usage.select("doc_id", "size", "source_size", "target", "taken"),
        restore_input_columns(
            shuffle_join(
                labeled_docs, sampled_counts, LABELED_DOC_KEY_COLUMNS
            ).withColumn("pass", repetitions)
        ),
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: caps[index] / nonzero_weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), total * nonzero_weights[index] / remaining_weight
        )
        total -= targets[index]
        remaining_weight -= nonzero_weights[index]
    return targets


def _build_sampling_plan(
    doc_sizes: DataFrame,
    weights: Weights | WeightFunction,
    sample_fraction: float,
    max_epochs: int,
    block_size: int,
) -> tuple[DataFrame, int]:
    """Return each source's target and cumulative block range, plus the total block count."""
    source_stats = aggregate_by_keys(
        doc_sizes, ["label"], size=F.sum("size"), n_rows=F.count("*")
    )
    sources = source_stats.orderBy("label").take(MAX_SOURCES + 1)
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"cannot weigh over {MAX_SOURCES} sources; group them first")
    names = [
        None if source.label == NULL_LABEL else source.label[1:] for source in sources
    ]
    source_weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_targets(
        [source_weights.get(name, 0) for name in names],
        [max_epochs * source.size for source in sources],
        Fraction(sample_fraction) * sum(source.size for source in sources),
    )
    rows, total_blocks = [], 0
    for (label, size, n_rows), target in zip(sources, targets):
        n_blocks = -(-round(target) // block_size)
        rows.append(
            (
                label,
                size,
                float(target),
                round(target),
                isqrt(n_rows),
                total_blocks,
                n_blocks,
            )
        )
        total_blocks += n_blocks
    return create_literal_df(doc_sizes.sparkSession, rows, PLAN_SCHEMA), total_blocks


def _rank_slots(plan: DataFrame, total_blocks: int) -> DataFrame:
    """Assign each ``slot`` to a source, using its rank within that source as its ``block``.

    The first 2 ** b van der Corput points are the bit-reversed b-bit integers. Each source is
    assigned one point per block, so its slot count is exact. Unassigned slots are skipped.
    """
    n_bits = max(total_blocks - 1, 1).bit_length()
    point = sum(
        F.shiftleft(F.shiftright("slot", bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    slots = plan.sparkSession.range(2**n_bits).toDF("slot").withColumn("point", point)
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("blocks") - 1
    bins = F.explode(
        F.sequence(
            _int_div(first_point, POINTS_PER_CELL),
            _int_div(last_point, POINTS_PER_CELL),
        )
    )
    binned_ranges = plan.filter("blocks > 0").withColumn("cell", bins)
    binned_slots = slots.withColumn("cell", _int_div(F.col("point"), POINTS_PER_CELL))
    assigned_slots = binned_slots.join(binned_ranges, "cell").filter(
        F.col("point").between(first_point, last_point)
    )
    range_bucket = F.shiftright("slot", (n_bits + 1) // 2)
    ranked = add_exclusive_prefix_sum(
        assigned_slots.select("label", "slot"),
        ["label"],
        range_bucket,
        ["slot"],
        F.lit(1),
    )
    return ranked.withColumnRenamed("before", "block")


def _split_into_blocks(
    distinct_docs: DataFrame, plan: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Shuffle documents per epoch and split them at block boundaries, up to each source's quota."""
    eligible_docs = lookup_join(
        distinct_docs.filter("size > 0"), plan.filter("quota > 0"), ["label"], "inner"
    )
    epochs = F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) div source_size")))
    shuffle_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "epoch", *DOC_KEY_COLUMNS), 32
    )
    shuffled = eligible_docs.withColumn("epoch", epochs).withColumn("lot", shuffle_key)
    range_bucket = F.shiftright(F.col("lot") * F.col("sections"), 32)
    span_length = F.col("size") * F.col("copies")
    with_offsets = add_exclusive_prefix_sum(
        shuffled,
        ["label", "epoch"],
        range_bucket,
        ["lot", *DOC_KEY_COLUMNS],
        span_length,
    )
    span_start = F.col("epoch") * F.col("source_size") + F.col("before")
    span_end = F.least(span_start + span_length, F.col("quota"))
    blocks = F.explode(
        F.sequence(_int_div(span_start, block_size), _int_div(span_end - 1, block_size))
    )
    block_start = F.col("block") * block_size
    chunk_start = F.greatest(span_start, block_start)
    return (
        with_offsets.filter(span_start < span_end)
        .withColumn("block", blocks)
        .select(
            *("doc_id", *LABELED_DOC_KEY_COLUMNS, "size", "copies", "epoch", "block"),
            (chunk_start - block_start).alias("offset"),
            ((chunk_start - span_start) % F.col("size")).alias("start"),
            (F.least(span_end, block_start + block_size) - chunk_start).alias("length"),
        )
    )


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
