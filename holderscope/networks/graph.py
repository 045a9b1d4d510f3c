"""Quarterly bipartite graphs with an edge between each manager and each security it holds.

Each side's nodes are partitioned into blocks, which are checkpointed with their edges and retain
their partitioning. An update cogroups one side's blocks with their neighbours' values, so
iterations shuffle only node values, never edges. Blocks can also cache integer values, after which
messages are delta-encoded and the zeros for unchanged values compress well.
"""

import itertools
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from holderscope.operators.blocks import (
    BLOCK,
    BLOCK_ROWS,
    Arrays,
    block_count,
    block_of,
    date_sizes,
    pack,
    unpack,
)
from holderscope.operators.joins import aggregate_by_keys
from holderscope.sources.schemas import (
    BIGINT,
    BINARY,
    DATE,
    DOUBLE,
    INT,
    STRING,
    make_schema,
)
from holderscope.sources.storage import (
    checkpoint_by_keys,
    materialize,
    release_materialized,
)

NODE_KEY = ("rdate", "node_type", "node_id")

# The id column for each node type.
SIDE_ID_COLUMNS = {"manager": "mgrno", "security": "permno"}
DIRECTIONS = (("manager", "security"), ("security", "manager"))

SWEEPS_PER_CHECK = 4
MIN_EDGES_PER_TASK = 100_000
EMPTY_SUMMARY = np.zeros(0, np.int64)

# Rows with a null sender hold a block's own node values; the rest are messages to that block.
STATE_SCHEMA = make_schema(
    rdate=DATE, block=INT, side=STRING, sender=INT, moved=BIGINT, payload=BINARY
)
BLOCK_SCHEMA = make_schema(rdate=DATE, block=INT, payload=BINARY)


def build_weighted_edges(holdings: DataFrame) -> DataFrame:
    """Build an edge list with dollar value as ``weight``, materialized for reuse across passes."""
    return materialize(
        holdings.select(
            "rdate", *SIDE_ID_COLUMNS.values(), F.col("value_usd").alias("weight")
        )
    )


def select_nodes_by_type(
    nodes: DataFrame, side: str, value: str, *kept: str
) -> DataFrame:
    """Select one side's nodes, aliasing ``node_id`` to its id column and ``value`` to ``side``."""
    side_nodes = nodes.where(F.col("node_type") == side)
    return side_nodes.select(
        F.col("node_id").alias(SIDE_ID_COLUMNS[side]), F.col(value).alias(side), *kept
    )


class NodeBlock(NamedTuple):
    """A block of nodes from one side and quarter, sorted by id, with edges grouped by node.

    ``sources`` holds the index of each edge's neighbour in the values the block receives.
    ``routes``, split at ``route_cuts``, lists the nodes adjacent to each block on the other side.
    ``known``, ``heard`` and ``tally`` are optional cached state: the block's own values, its
    received values, and the sum of the other side's summaries.
    """

    ids: np.ndarray
    degrees: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray
    sources: np.ndarray
    routes: np.ndarray
    route_cuts: np.ndarray
    known: np.ndarray | int = 0
    heard: np.ndarray | int = 0
    tally: np.ndarray = EMPTY_SUMMARY

    @classmethod
    def read(cls, block_table: pa.Table) -> Self:
        """Deserialize a block from its checkpointed row."""
        cached_state = (
            unpack(block_table["memory"][0])
            if "memory" in block_table.column_names
            else {}
        )
        return cls(**unpack(block_table["payload"][0]), **cached_state)

    def sums(self, edge_values: np.ndarray) -> np.ndarray:
        """Sum the edge values for each node."""
        return np.add.reduceat(edge_values, np.cumsum(self.degrees) - self.degrees)


UpdateFn = Callable[
    [NodeBlock, np.ndarray, np.ndarray, list], tuple[np.ndarray, np.ndarray]
]
SummaryFn = Callable[[NodeBlock, np.ndarray], np.ndarray]


def added(summaries: list[np.ndarray]) -> np.ndarray:
    """Sum integer arrays element-wise, zero-padding the shorter ones."""
    total = np.zeros(max(map(len, summaries)), np.int64)
    for summary in summaries:
        total[: len(summary)] += summary
    return total


@dataclass(frozen=True, eq=False)
class HoldingGraph:
    """The holdings networks of all quarters, stored as checkpointed ``blocks`` for each side."""

    blocks: Mapping[str, DataFrame]
    blocks_per_date: int
    tasks: int

    @classmethod
    def of(cls, edges: DataFrame, edges_per_block: int = BLOCK_ROWS) -> Self:
        """Build a graph from a materialized edge list.

        ``edges`` has the schema returned by :func:`build_weighted_edges`; ``weight`` is optional.
        """
        edge_counts = date_sizes(edges)
        num_blocks = block_count(edge_counts, edges_per_block)
        num_tasks = max(
            2,
            min(
                sum(edge_counts) // MIN_EDGES_PER_TASK,
                2 * num_blocks * len(edge_counts),
            ),
        )
        blocks = {
            sides[0]: _checkpoint_blocks(edges, *sides, num_blocks, num_tasks)
            for sides in DIRECTIONS
        }
        return cls(blocks, num_blocks, num_tasks)

    def start(
        self,
        first: Callable[[NodeBlock], np.ndarray],
        sender: str = "manager",
        summary: SummaryFn | None = None,
    ) -> DataFrame:
        """Return the initial state: node values from ``first`` and messages from ``sender``."""

        def init_side(side: str) -> DataFrame:
            def init_block(key: tuple, block_table: pa.Table) -> pa.Table:
                block = NodeBlock.read(block_table)
                return _build_state_rows(key, side, block, first(block), 0, summary)

            return (
                self.blocks[side].groupBy(*BLOCK).applyInArrow(init_block, STATE_SCHEMA)
            )

        state = init_side("manager").union(init_side("security"))
        return state.where(F.isnull("sender") | (F.col("side") == sender))

    def update(
        self,
        state: DataFrame,
        side: str,
        respond: UpdateFn,
        summary: SummaryFn | None = None,
    ) -> DataFrame:
        """Update one side from the other side's messages and return the new state.

        ``respond`` takes a block, its node values, the neighbour's value for each edge, and the
        ``summary`` of every block on the other side. It returns the new values and a mask of the
        nodes that changed.
        """

        def update_block(
            key: tuple, block_table: pa.Table, state_rows: pa.Table
        ) -> pa.Table:
            is_node_state = pc.field("sender").is_null()
            is_own_side = pc.field("side") == side
            passthrough = state_rows.filter(is_node_state & ~is_own_side).cast(
                to_arrow_schema(STATE_SCHEMA)
            )
            if not block_table.num_rows:
                return passthrough
            block = NodeBlock.read(block_table)
            own_values, received, summaries = _unpack_messages(block, state_rows, side)
            values, changed = respond(
                block, own_values, received[block.sources], summaries
            )
            updated = _build_state_rows(
                key, side, block, values, np.count_nonzero(changed), summary
            )
            return pa.concat_tables([passthrough, updated])

        return self.cogroup(side, state, update_block, STATE_SCHEMA)

    def settle(
        self,
        state: DataFrame,
        step: Callable[[Self, DataFrame, str], DataFrame],
        kind: DataType,
        tally: SummaryFn | None = None,
    ) -> DataFrame:
        """Alternate ``step`` over securities and managers until each quarter's managers converge.

        Returns every node with its ``degree``, its ``strength`` (summed weights) and its final
        ``value``, of type ``kind``. If the values are integers and the step's summary is additive
        across blocks, pass it as ``tally``: blocks then cache the state each time the iteration
        count doubles, and later iterations shuffle only deltas from that state.
        """
        active, results, retained_states, stale_states = self, [], [], []
        for check_number in itertools.count(1):
            for _, receiver in DIRECTIONS * SWEEPS_PER_CHECK:
                state = step(active, state, receiver)
            state = materialize(state)
            release_materialized(*stale_states)
            managers = state.where(F.col("side") == "manager")
            change_counts = aggregate_by_keys(
                managers, ["rdate"], moved=F.sum("moved")
            ).collect()
            active_dates = [row.rdate for row in change_counts if row.moved]
            if not active_dates:
                break
            if len(active_dates) < len(change_counts):
                is_active = F.col("rdate").isin(active_dates)
                converged = active._where(~is_active)
                results += [
                    converged._nodes(state.where(~is_active), side, kind)
                    for side in SIDE_ID_COLUMNS
                ]
                retained_states.append(state)
                active = active._where(is_active)
            else:
                stale_states = [state]
            if tally and check_number.bit_count() == 1:
                active = active._remembering(
                    state.where(F.col("rdate").isin(active_dates)), tally
                )
                state = active.start(lambda block: block.known)
        results += [active._nodes(state, side, kind) for side in SIDE_ID_COLUMNS]
        nodes = materialize(reduce(DataFrame.union, results))
        release_materialized(state, *retained_states)
        return nodes

    def _where(self, dates: Column) -> Self:
        return replace(
            self,
            blocks={side: self.blocks[side].where(dates) for side in SIDE_ID_COLUMNS},
        )

    def _remembering(self, state: DataFrame, tally: SummaryFn) -> Self:
        """Return a graph whose blocks cache ``state``, which must include the managers' messages."""

        def with_cached_state(side: str, side_state: DataFrame) -> DataFrame:
            def snapshot_block(
                key: tuple, block_table: pa.Table, state_rows: pa.Table
            ) -> pa.Table:
                own_values, received, summaries = _unpack_messages(
                    NodeBlock.read(block_table), state_rows, side
                )
                return _serialize_block(
                    key,
                    {"known": own_values, "heard": received, "tally": added(summaries)},
                )

            snapshot = self.cogroup(
                side, side_state, snapshot_block, BLOCK_SCHEMA
            ).toDF(*BLOCK, "memory")
            # The inputs are co-partitioned, so this join needs no shuffle.
            edge_blocks = self.blocks[side].select(BLOCK_SCHEMA.names).hint("merge")
            return edge_blocks.join(
                checkpoint_by_keys(snapshot, BLOCK, self.tasks), list(BLOCK)
            )

        def identity_update(
            block: NodeBlock, previous: np.ndarray, *_: object
        ) -> tuple:
            return previous, False

        states = {
            "security": state,
            "manager": self.update(state, "security", identity_update, tally),
        }
        return replace(
            self,
            blocks={
                side: with_cached_state(side, states[side]) for side in SIDE_ID_COLUMNS
            },
        )

    def _nodes(self, state: DataFrame, side: str, kind: DataType) -> DataFrame:
        def expand_block(
            key: tuple, block_table: pa.Table, state_rows: pa.Table
        ) -> pa.Table:
            block = NodeBlock.read(block_table)
            values = block.known + unpack(state_rows["payload"][0])["values"]
            dates = pa.repeat(key[0], len(block.ids))
            columns = [dates, block.ids, block.degrees, block.strengths, values]
            return pa.table(columns, schema=to_arrow_schema(schema))

        schema = make_schema(
            rdate=DATE, node_id=BIGINT, degree=BIGINT, strength=DOUBLE, value=kind
        )
        node_state = state.where(F.isnull("sender") & (F.col("side") == side))
        return self.cogroup(side, node_state, expand_block, schema).withColumn(
            "node_type", F.lit(side)
        )

    def cogroup(
        self, side: str, state: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        """Cogroup one side's blocks with ``state`` by block key and apply ``func`` to each group."""
        cogrouped = self.blocks[side].groupBy(*BLOCK).cogroup(state.groupBy(*BLOCK))
        return cogrouped.applyInArrow(func, schema)


def _checkpoint_blocks(
    edges: DataFrame, side: str, other: str, count: int, num_tasks: int
) -> DataFrame:
    def build_block(key: tuple, block_edges: pa.Table) -> pa.Table:
        return _serialize_block(key, _index_edges(block_edges, count))

    keyed_edges = edges.select(
        "rdate",
        block_of(SIDE_ID_COLUMNS[side], count).alias("block"),
        *(["weight"] if "weight" in edges.columns else []),
        F.col(SIDE_ID_COLUMNS[side]).alias("node"),
        F.col(SIDE_ID_COLUMNS[other]).alias("other"),
    )
    partitioned = keyed_edges.repartition(num_tasks, *BLOCK).withColumn(
        "other_block", block_of("other", count)
    )
    return checkpoint_by_keys(
        partitioned.groupBy(*BLOCK).applyInArrow(build_block, BLOCK_SCHEMA),
        BLOCK,
        num_tasks,
    )


def _serialize_block(key: tuple, arrays: Arrays) -> pa.Table:
    return _to_arrow_table(
        [(key[0].as_py(), key[1].as_py(), pack(arrays))], BLOCK_SCHEMA
    )


def _index_edges(edges: pa.Table, count: int) -> Arrays:
    node, other, other_block = (
        edges[name].to_numpy() for name in ("node", "other", "other_block")
    )
    weights = (
        edges["weight"].to_numpy()
        if "weight" in edges.column_names
        else np.ones(len(node))
    )
    ids, node_idx, degrees = np.unique(node, return_inverse=True, return_counts=True)
    _, first_idx, other_idx = np.unique(other, return_index=True, return_inverse=True)
    # Values arrive sorted by block and then by node id, so messages do not need to include ids.
    sources = np.argsort(np.argsort(other_block[first_idx], kind="stable"))[other_idx]
    order = np.argsort(node_idx * len(first_idx) + sources)
    targets, routes = np.divmod(
        np.unique(other_block * np.int64(len(ids)) + node_idx), len(ids)
    )
    return {
        "ids": ids,
        "degrees": degrees,
        "strengths": np.bincount(node_idx[order], weights[order]),
        "weights": weights[order],
        "sources": sources[order].astype(np.int32),
        "routes": routes.astype(np.int32),
        "route_cuts": np.searchsorted(targets, np.arange(1, count)),
    }


def _unpack_messages(
    block: NodeBlock, state_rows: pa.Table, side: str
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return a block's own values, its received values, and the other side's summaries."""
    is_node_state = pc.field("sender").is_null()
    is_own_side = pc.field("side") == side
    own_values = (
        block.known
        + unpack(state_rows.filter(is_node_state & is_own_side)["payload"][0])["values"]
    )
    payloads = list(
        map(unpack, state_rows.filter(~is_node_state).sort_by("sender")["payload"])
    )
    received = block.heard + np.concatenate([payload["values"] for payload in payloads])
    return (
        own_values,
        received,
        [block.tally, *(payload.get("summary", EMPTY_SUMMARY) for payload in payloads)],
    )


def _build_state_rows(
    key: tuple,
    side: str,
    block: NodeBlock,
    values: np.ndarray,
    moved: int,
    summary: SummaryFn | None,
) -> pa.Table:
    """Build a block's own state row and its messages to the blocks on the other side."""
    rdate, block_id = (part.as_py() for part in key)
    shared_payload = {"summary": summary(block, values)} if summary else {}
    if summary and len(block.tally):
        shared_payload["summary"] = added(
            [shared_payload["summary"], -summary(block, block.known)]
        )
    values = values - block.known
    messages = [
        (
            rdate,
            target,
            side,
            block_id,
            None,
            pack({"values": values[route], **shared_payload}),
        )
        for target, route in enumerate(np.split(block.routes, block.route_cuts))
        if shared_payload or len(route)
    ]
    return _to_arrow_table(
        [(rdate, block_id, side, None, moved, pack({"values": values})), *messages],
        STATE_SCHEMA,
    )


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.table(
        list(map(list, zip(*rows, strict=True))), schema=to_arrow_schema(schema)
    )
