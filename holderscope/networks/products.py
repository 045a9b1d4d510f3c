"""Block-wise products of node vectors along edges, without copying a vector for every edge."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holderscope.networks.graph import SIDE_ID_COLUMNS, NodeBlock, HoldingGraph
from holderscope.operators.blocks import BLOCK_ROWS, block_of, pack, unpack
from holderscope.sources.schemas import BIGINT, BINARY, DATE, DOUBLE, INT, make_schema

MESSAGE_SCHEMA = make_schema(rdate=DATE, block=INT, sender=INT, payload=BINARY)
AFFINITY_SCHEMA = make_schema(permno=BIGINT, mgrno=BIGINT, affinity=DOUBLE)


def propagate_vectors(
    graph: HoldingGraph,
    vectors: DataFrame,
    vector_cols: Sequence[str],
    path: Sequence[str],
) -> DataFrame:
    """Propagate vectors along ``path``, giving each node the weighted sum over its neighbours.

    ``vectors`` has ``rdate``, the id column and ``vector_cols`` for every node on the first side of
    ``path``; the result has the same for the last side. Each vector is sent once per adjacent
    block.
    """
    first_side, *intermediate_sides, last_side = path
    schema = make_schema(
        rdate=DATE,
        **{SIDE_ID_COLUMNS[last_side]: BIGINT},
        **dict.fromkeys(vector_cols, DOUBLE)
    )

    def send(key: tuple, block_table: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(SIDE_ID_COLUMNS[first_side])
        return _build_messages(
            key,
            NodeBlock.read(block_table),
            {name: rows[name].to_numpy() for name in vector_cols},
        )

    def relay(key: tuple, block_table: pa.Table, incoming: pa.Table) -> pa.Table:
        block = NodeBlock.read(block_table)
        return _build_messages(key, block, _aggregate_messages(block, incoming))

    def receive(key: tuple, block_table: pa.Table, incoming: pa.Table) -> pa.Table:
        block = NodeBlock.read(block_table)
        columns = [
            pa.repeat(key[0], len(block.ids)),
            block.ids,
            *_aggregate_messages(block, incoming).values(),
        ]
        return pa.table(columns, schema=to_arrow_schema(schema))

    keyed_vectors = vectors.withColumn(
        "block", block_of(SIDE_ID_COLUMNS[first_side], graph.blocks_per_date)
    )
    messages = graph.cogroup(first_side, keyed_vectors, send, MESSAGE_SCHEMA)
    for side in intermediate_sides:
        messages = graph.cogroup(side, messages, relay, MESSAGE_SCHEMA)
    return graph.cogroup(last_side, messages, receive, schema)


def _aggregate_messages(block: NodeBlock, messages: pa.Table) -> dict[str, np.ndarray]:
    payloads = list(map(unpack, messages.sort_by("sender")["payload"]))
    received = (
        (name, np.concatenate([payload[name] for payload in payloads]))
        for name in payloads[0]
    )
    return {
        name: block.sums(block.weights * values[block.sources])
        for name, values in received
    }


def _build_messages(
    key: tuple, block: NodeBlock, vectors: dict[str, np.ndarray]
) -> pa.Table:
    rdate, sender = (part.as_py() for part in key)
    routes = np.split(block.routes, block.route_cuts)
    messages = [
        {
            "rdate": rdate,
            "block": target,
            "sender": sender,
            "payload": pack({name: values[route] for name, values in vectors.items()}),
        }
        for target, route in enumerate(routes)
        if len(route)
    ]
    return pa.Table.from_pylist(messages, to_arrow_schema(MESSAGE_SCHEMA))


def score_new_pairs(
    candidates: DataFrame, known_pairs: DataFrame, embeddings: DataFrame, num_pairs: int
) -> DataFrame:
    """Return distinct candidates not in ``known_pairs``, with their dot product as ``affinity``.

    ``num_pairs`` is the approximate total number of pairs. They are partitioned into a square grid
    by manager and security, so each embedding is replicated to only one grid row or column, and
    the pairs of a high-degree node are spread across those cells.
    """
    width = max(2, math.ceil(math.sqrt(num_pairs / BLOCK_ROWS)))
    id_cols = list(SIDE_ID_COLUMNS.values())
    flagged = candidates.select(*id_cols, F.lit(False).alias("known"))
    flagged = flagged.union(known_pairs.select(*id_cols, F.lit(True)))
    pairs = flagged.withColumn(
        "cell", block_of("mgrno", width) * width + block_of("permno", width)
    )
    own_block = block_of("node_id", width)
    other_block = F.col("other")
    cell = F.when(F.col("node_type") == "manager", own_block * width + other_block)
    replicated = embeddings.withColumn("other", F.explode(F.lit(list(range(width)))))
    vectors = replicated.select(
        *embeddings.columns,
        cell.otherwise(other_block * width + own_block).alias("cell")
    )
    return (
        pairs.groupBy("cell")
        .cogroup(vectors.groupBy("cell"))
        .applyInArrow(_score_pairs, AFFINITY_SCHEMA)
    )


def _score_pairs(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    distinct_pairs = pairs.group_by(["permno", "mgrno"], use_threads=False).aggregate(
        [("known", "any")]
    )
    new_pairs = distinct_pairs.filter(~pc.field("known_any"))
    dimensions = len(vectors["embedding"][0]) if vectors.num_rows else 1

    def lookup_embeddings(side: str) -> tuple[np.ndarray, np.ndarray]:
        nodes = vectors.filter(pc.field("node_type") == side)
        matrix = pc.list_flatten(nodes["embedding"]).to_numpy().reshape(-1, dimensions)
        indices = pd.Index(nodes["node_id"].to_numpy()).get_indexer(
            new_pairs[SIDE_ID_COLUMNS[side]].to_numpy()
        )
        # A node without an embedding gets index -1, the appended NaN row, so its affinity is null.
        return np.vstack([matrix, np.full(dimensions, np.nan)]).T, indices

    (managers, manager_idx), (securities, security_idx) = map(
        lookup_embeddings, SIDE_ID_COLUMNS
    )
    affinity = sum(
        x[manager_idx] * y[security_idx]
        for x, y in zip(managers, securities, strict=True)
    )
    columns = [
        new_pairs["permno"],
        new_pairs["mgrno"],
        pa.array(affinity, from_pandas=True),
    ]
    return pa.table(columns, schema=to_arrow_schema(AFFINITY_SCHEMA))
