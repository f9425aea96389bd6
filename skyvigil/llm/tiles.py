"""Verification stage of a similarity join: exact comparison of candidates in bounded-size tiles.

Candidate generation produces cliques: sets of texts that may match each other. Overlapping cliques form
a connected component, whose texts are partitioned into blocks. A tile is one block or a pair of blocks,
and contains only the texts that share a clique across it. Every pair belongs to one tile, so it is
compared once however many cliques contain it, a component of any size is distributed over many tasks,
and candidate pairs are never materialized as rows.

A text's `home` is its largest clique. Texts with the same home are assigned to the same blocks, so a
text is replicated only to the tiles its cliques require, regardless of component size. If replication
is still high, tiles are processed in multiple passes, with only one pass's data on disk at a time.

Identical texts are deduplicated into one `node`, so duplicates add no comparisons. In a home clique that
spans several blocks, all texts are first compared with a pivot. Those close to the pivot form the core:
by the triangle inequality they all match each other, so comparisons within the core are skipped. A large
cluster of near-duplicates therefore takes linear time, and only texts outside the core are compared with
all the others.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    struct,
)

from skyvigil.llm.batches import (
    SLICE_BYTES,
    Batches,
    parent_indices,
    run_offsets,
    slice_batches_by_group,
)
from skyvigil.llm.jobs import row_key
from skyvigil.operators.components import (
    connected_components,
    local_connected_components,
)
from skyvigil.operators.joins import skew_join
from skyvigil.sources.scratch import materialize, materialize_with_count

BLOCK_BYTES = 2 << 20

# Per-row overhead added to each text's size in bytes. This also bounds the number of texts in a block.
_ROW_WEIGHT = 2048

# The target size of a pass is half the weight of the texts before replication, but at least this much.
_WAVE_BYTES = 512 << 20

# Maximum number of matrix cells that `intersection_sizes` holds at once.
_MATRIX_CELLS = 4 << 20

# Row ranges of a tile's two blocks within a batch. They are equal for a single-block tile.
Tile = tuple[slice, slice]

# Maps a batch and its tiles to the matching pairs: the two row indices, lower first, and a metric value.
TileComparator = Callable[
    [pa.RecordBatch, list[Tile]], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def deduplicate_nodes(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per `node`, with its row count (`copies`) and its first row's `doc_id`, `row_key` and `n_bytes`."""
    first = F.min(
        struct(
            isnull("doc_id").alias("unnamed"),
            "doc_id",
            "row_key",
            "n_bytes",
            *extra_cols,
        )
    )
    nodes = rows.groupBy("node").agg(count("*").alias("copies"), first.alias("first"))
    return nodes.select("node", "copies", "first.*").drop("unnamed")


@dataclass(frozen=True)
class Candidates:
    """The output of candidate generation. Use it inside the `workspace` in which its tables were written.

    `rows` has the `doc_id`, `row_key` and `node` of each row of `texts`. A `TileComparator` receives
    `text` and all columns returned by `deduplicate_nodes`. `cliques` has one row per `node` and clique,
    identified by its `leader`, which is also a member. Each batch contains whole tiles totalling about
    `batch_bytes` of text.
    """

    texts: DataFrame
    rows: DataFrame
    nodes: DataFrame
    cliques: DataFrame
    block_bytes: int = BLOCK_BYTES
    batch_bytes: int = SLICE_BYTES

    def links(self, compare: TileComparator, metric_col: str) -> DataFrame:
        """Return one row per matching pair of nodes, with their document ids (`doc_a`, `doc_b`) and `metric_col`."""
        compare_batches = partial(_compare_tiles, compare, self.batch_bytes)

        def find_pairs(batches: Batches) -> Batches:
            for batch, a, b, values in compare_batches(batches):
                ids = batch["doc_id"]
                yield pa.record_batch(
                    {
                        "a": ids.take(a),
                        "b": ids.take(b),
                        metric_col: values.astype(float),
                    }
                )

        block_pairings = self._meetings(self._dealt(self._grouped()))
        pairs = self._in_tiles(
            block_pairings, find_pairs, f"a bigint, b bigint, {metric_col} double"
        )
        is_ordered = "a IS NULL OR a <= b"
        return pairs.selectExpr(
            f"if({is_ordered}, a, b) AS doc_a",
            f"if({is_ordered}, b, a) AS doc_b",
            metric_col,
        )

    def classes(
        self, compare: TileComparator, compare_core: TileComparator
    ) -> DataFrame:
        """Cluster `rows`, returning each row's `class_id`, `n_links` and `is_first` flag.

        A class is a connected component of the match graph, identified by its lowest `doc_id`. `is_first`
        marks its first row. `n_links` counts the other rows that duplicate or match this one.
        `compare_core` decides core membership. Any match criterion gives correct classes, but `n_links`
        is correct only if `compare_core` allows at most half the distance that `compare` does.
        """
        compare_batches = partial(_compare_tiles, compare, self.batch_bytes)

        def summarise_matches(batches: Batches) -> Batches:
            for batch, a, b, _ in compare_batches(batches):
                copies = batch["copies"].to_numpy()
                size = len(batch)
                match_counts = np.bincount(a, copies[b], size) + np.bincount(
                    b, copies[a], size
                )
                leaders = batch["node"].take(
                    local_connected_components(size, np.stack((a, b)))
                )
                summary = {
                    "node": batch["node"],
                    "leader": leaders,
                    "partners": match_counts.astype(np.int64),
                }
                yield pa.record_batch(summary).filter(match_counts > 0)

        assigned = self._dealt(self._with_cores(self._grouped(), compare_core))
        core_edges = assigned.filter("core_partners > 0").select(
            "node", "leader", "core_partners"
        )
        tile_edges = self._in_tiles(
            self._meetings(assigned),
            summarise_matches,
            "node binary, leader binary, partners bigint",
        )
        edges = materialize(tile_edges.union(core_edges))
        matched_nodes = edges.groupBy("node").agg(F.sum("partners").alias("weight"))
        components = connected_components(matched_nodes, edges.select("node", "leader"))
        # Most documents are singletons and need no row here.
        clustered = materialize(
            self.nodes.join(components, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .selectExpr(
                "node",
                "ifnull(component, node) AS component",
                "copies - 1 + ifnull(weight, 0) AS n_links",
                "struct(doc_id IS NULL AS unnamed, doc_id, row_key) AS first",
            )
        )
        first_rows = clustered.groupBy("component").agg(F.min("first").alias("first"))
        classes = materialize(
            skew_join(clustered.drop("first"), first_rows, ["component"]).drop(
                "component"
            )
        )
        return skew_join(
            self.rows.select("doc_id", "row_key", "node"), classes, ["node"], "left"
        ).selectExpr(
            "doc_id",
            "row_key",
            "ifnull(first.doc_id, doc_id) AS class_id",
            "ifnull(n_links, 0) AS n_links",
            "ifnull(row_key = first.row_key, true) AS is_first",
        )

    def _grouped(self) -> DataFrame:
        """Return each candidate with its `home` clique, its `component` and the component's number of `blocks`."""
        clique_sizes, clique_count = materialize_with_count(
            self.cliques.groupBy("leader").agg(count("*").alias("size"))
        )
        with_sizes = skew_join(
            self.cliques, clique_sizes, ["leader"], right_rows=clique_count
        )
        home_cliques = with_sizes.groupBy("node").agg(
            expr("max(struct(size, leader)).leader AS home")
        )
        weighted_nodes = self.nodes.join(home_cliques, "node").selectExpr(
            "node",
            "copies",
            "home",
            f"n_bytes + {_ROW_WEIGHT} AS weight",
            "false AS core",
        )
        components = connected_components(weighted_nodes, self.cliques)
        num_blocks = ceil(col("total_weight") / self.block_bytes)
        return materialize(
            components.withColumn("blocks", num_blocks).drop("total_weight")
        )

    def _with_cores(
        self, grouped: DataFrame, compare_core: TileComparator
    ) -> DataFrame:
        """Flag the `core` nodes of each home clique that spans multiple blocks."""
        # Use the most duplicated text as the pivot, since the others are most likely variants of it.
        home_cliques = (
            grouped.filter("blocks > 1")
            .groupBy("home")
            .agg(
                expr("max(struct(copies, node)).node AS node"),
                ceil(F.sum("weight") / self.block_bytes).alias("shares"),
            )
        )
        pivots, pivot_count = materialize_with_count(home_cliques.filter("shares > 1"))
        if not pivot_count:
            return grouped
        compare_batches = partial(_compare_tiles, compare_core, self.batch_bytes)

        def find_core_nodes(batches: Batches) -> Batches:
            return (
                batch.select(["node"]).take(b)
                for batch, _, b, _ in compare_batches(batches)
            )

        member_pairings = skew_join(
            grouped, pivots.drop("node"), ["home"], right_rows=pivot_count
        ).selectExpr(
            "node",
            "home AS component",
            "pmod(xxhash64(node), shares) AS block",
            "array(-1L) AS others",
        )
        pivot_pairings = pivots.selectExpr(
            "node", "home", "-1L", "sequence(0, shares - 1)"
        )
        core = self._in_tiles(
            member_pairings.union(pivot_pairings), find_core_nodes, "node binary"
        )
        flagged = grouped.drop("core").join(
            core.selectExpr("node", "true AS core"), "node", "left"
        )
        return materialize(flagged.fillna(False))

    def _dealt(self, grouped: DataFrame) -> DataFrame:
        """Assign each node a `block`, and each core member a `leader` and a `core_partners` count."""
        single_block = grouped.filter("blocks = 1").selectExpr(
            "*", "0L AS block", "node AS leader", "0L AS core_partners"
        )
        multi_block = grouped.filter("blocks > 1")
        if multi_block.isEmpty():
            return single_block
        subgroups, subgroup_count = materialize_with_count(
            multi_block.groupBy("home", "core").agg(
                F.min("node").alias("leader"),
                F.sum("copies").alias("rows"),
                F.sum("weight").alias("bytes"),
            )
        )
        # Cores and large home cliques get dedicated blocks with negative ids. Small ones share the other blocks.
        dedicated_block = f"xxhash64(leader, pmod(xxhash64(node), ceil(bytes / {self.block_bytes}))) | shiftleft(1L, 63)"
        block = f"if(core OR 2 * bytes > {self.block_bytes}, {dedicated_block}, pmod(xxhash64(home), blocks))"
        assigned = skew_join(
            multi_block, subgroups, ["home", "core"], right_rows=subgroup_count
        ).withColumns(
            {"block": expr(block), "core_partners": expr("if(core, rows - copies, 0)")}
        )
        return materialize(assigned.select(*single_block.columns).union(single_block))

    def _meetings(self, assigned: DataFrame) -> DataFrame:
        """Pair each node with the blocks that its cliques span (`others`), excluding those of its own core."""
        assigned = assigned.selectExpr(
            "node", "component", "blocks", "block", "if(core, leader, NULL) AS core"
        )
        members = materialize(
            self.cliques.join(
                assigned.filter("blocks > 1").select("node", "block", "core"), "node"
            )
        )
        clique_blocks = members.groupBy("leader").agg(
            collect_set(struct("block", "core")).alias("reached")
        )
        blocks_outside_core = (
            "filter(reached, other -> (other.core = core) IS NOT TRUE).block AS others"
        )
        subgroups = (
            members.select("leader", "core").distinct().join(clique_blocks, "leader")
        )
        subgroup_key = "ifnull(core, X'') AS side"
        paired_blocks = (
            skew_join(
                members.selectExpr("node", "leader", subgroup_key),
                materialize(
                    subgroups.selectExpr("leader", subgroup_key, blocks_outside_core)
                ),
                ["leader", "side"],
            )
            .groupBy("node")
            .agg(expr("array_distinct(flatten(collect_list(others))) AS others"))
        )
        others_expr = "ifnull(others, array(block)) AS others"
        return assigned.join(paired_blocks, "node", "left").selectExpr(
            "node", "component", "block", others_expr
        )

    def _in_tiles(
        self,
        block_pairings: DataFrame,
        map_func: Callable[[Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Join each node to its text and apply `map_func` to the tiles defined by `block_pairings`."""
        paired_nodes, node_count = materialize_with_count(
            block_pairings.filter("size(others) > 0").join(self.nodes, "node")
        )
        weight_exprs = (
            f"ifnull(sum((n_bytes + {_ROW_WEIGHT}) * {factor}), 0)"
            for factor in ("1", "size(others)")
        )
        input_bytes, shuffle_bytes = paired_nodes.selectExpr(*weight_exprs).first()
        num_passes = shuffle_bytes // max(input_bytes // 2, _WAVE_BYTES) + 1
        num_partitions = int(
            paired_nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keyed_texts = self.texts.select(row_key().alias("row_key"), "text")
        with_text = (
            skew_join(
                keyed_texts,
                paired_nodes.select("row_key"),
                ["row_key"],
                "left_semi",
                right_rows=node_count,
            )
            .dropDuplicates(["row_key"])
            .join(paired_nodes, "row_key")
        )
        tile_rows = self._laid_out(
            with_text if num_passes == 1 else materialize(with_text)
        )

        def process_tiles(rows: DataFrame) -> DataFrame:
            partitioned = rows.repartition(
                max(num_partitions, shuffle_bytes // num_passes // (8 * BLOCK_BYTES)),
                "tile",
            )
            return partitioned.sortWithinPartitions("tile", "block", "node").mapInArrow(
                map_func, schema
            )

        if num_passes == 1:
            return process_tiles(tile_rows)
        results = (
            materialize(
                process_tiles(tile_rows.filter(f"pmod(tile, {num_passes}) = {i}"))
            )
            for i in range(num_passes)
        )
        return reduce(DataFrame.union, results)

    def _laid_out(self, block_pairings: DataFrame) -> DataFrame:
        """Explode each node into one row per `tile`, pairing its `block` with each block in `others`."""
        return (
            block_pairings.withColumn("other", explode("others"))
            .withColumn(
                "tile",
                expr(
                    "xxhash64(component, least(block, other), greatest(block, other))"
                ),
            )
            .select("tile", "block", "text", *self.nodes.columns)
        )


def intersection_sizes(sets: Sequence[np.ndarray], tile: Tile) -> np.ndarray:
    """Return the intersection size of each set in a tile's first block with each later set in its second."""
    left, right = tile
    members = sets[left.start : right.stop]
    values = np.concatenate(members)
    order = values.argsort()
    value_counts = np.diff(run_offsets(values[order]))
    rows = parent_indices([len(member) for member in members])[
        order[np.repeat(value_counts > 1, value_counts)]
    ]
    columns = parent_indices(value_counts[value_counts > 1])

    sizes = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    width = max(_MATRIX_CELLS // len(members), 1)
    for start, end in pairwise(run_offsets(columns // width)):
        matrix = np.zeros((len(members), columns[end - 1] % width + 1), np.float32)
        matrix[rows[start:end], columns[start:end] % width] = 1
        sizes += (matrix[: len(sizes)] @ matrix[right.start - left.start :].T).astype(
            np.int64
        )
    return np.triu(sizes, 1) if left == right else sizes


def _compare_tiles(
    compare: TileComparator, batch_bytes: int, batches: Batches
) -> Iterator[tuple]:
    for batch in slice_batches_by_group(batches, "tile", "text", batch_bytes):
        blocks, tiles = batch["block"].to_numpy(), []
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
            split = start + int(
                np.searchsorted(blocks[start:end], blocks[start], "right")
            )
            tiles.append(
                (slice(start, split), slice(start if split == end else split, end))
            )
        yield batch, *compare(batch, tiles)
