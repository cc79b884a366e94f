"""An exact Jaccard self-join of documents on word shingles, using a forest of count-vector R-trees.

1. Count shingles over the whole corpus. A document with too many unique shingles cannot match any other, and
   documents with identical sets are deduplicated into one node.
2. Partition the nodes into cells of bounded size, co-locating likely matches, and index each cell with one R-tree.
   Every match is found by a tree search and then verified (see `count_tree`).
3. Each node probes its own cell, then any other cell that could contain a match. This uses prefix filtering: two sets
   that reach the threshold must share one of their rarest shingles, so these serve as routing keys (routes) to cells.

When computing connected components, a node skips any route on which its component is already the largest, since the
other components probe it. The cost of a near-duplicate group is therefore linear in its size, not quadratic, and no
connection is missed. Only a large cluster of texts all just below the threshold needs pairwise comparison of cells.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.components import connected_components
from skyledger.llm.corpus import (
    BLOCK_BYTES,
    DocumentBlocks,
    arrow_schema,
    read_corpus_table,
    materialize,
    whole_text,
)
from skyledger.llm.count_tree import TokenSets
from skyledger.llm.shingles import find_shared_shingles
from skyledger.operators.frames import aggregate, project
from skyledger.operators.ranking import first_n_per_key
from skyledger.sources.storage import temporary_folder

CELL_SHINGLES = 500_000

# Limits the nodes per cell: a node's weight is its shared shingle count plus 1 / _NODES_PER_CELL of a cell's capacity.
_NODES_PER_CELL = 1000
# Clusters are salted into parts of 1 / _PARTS_PER_CELL of a cell, so cells stay balanced however the parts are assigned.
_PARTS_PER_CELL = 4
_LINKS_SCHEMA = "node bigint, other bigint, n_common bigint, n_union bigint"
# A duplicated set has no unique shingles, so a set that has any is distinct and can be keyed by its row.
_SET_KEY_EXPR = """IF(
    size(shared) = n_shingles, struct(xxhash64(shared) AS a, xxhash64(1, shared) AS b), struct(row AS a, 0L AS b)
)"""


def _explode_prefixes(
    sets: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per node and prefix shingle, with shingles ordered from rare to frequent.

    The first shingle that two matching sets share lies in the first `1 - threshold` of both. In the smaller set it
    lies in an even shorter prefix, flagged by `is_rarest`. `n_rarer` counts the node's preceding shingles.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix = f"slice(shared, 1, int(size(shared) - (n_shingles * {numerator} - 1) DIV {denominator}))"
    prefixes = project(
        sets,
        "node",
        "weight",
        "n_shingles",
        n_own="n_shingles - size(shared)",
        prefix=prefix,
    )
    exploded = prefixes.join(nodes, "node", "left_semi").selectExpr(
        "*", "posexplode(prefix) AS (place, shingle)"
    )
    is_rarest = f"n_own + place < n_shingles - (n_shingles * {2 * numerator} - 1) DIV {numerator + denominator}"
    return project(
        exploded,
        "shingle",
        "node",
        "weight",
        n_rarer="n_own + place",
        is_rarest=is_rarest,
    )


def _find_routes(prefixes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return route, node, weight and is_rarest for the prefix shingles shared by multiple nodes.

    Shingles with the same set of nodes are merged into one route. A route's `leader` is its node with the fewest rarer
    shingles, which in a near-duplicate group is the original.
    """
    shingle_stats = aggregate(
        prefixes,
        "shingle",
        route="bit_xor(xxhash64(node))",
        leader="min_by(node, n_rarer)",
        n_holders="count(1)",
        has_rarest="any(is_rarest)",
    )
    shared = materialize(
        shingle_stats.filter("n_holders > 1 AND has_rarest"),
        "shared-prefixes",
        scratch_dir,
    )
    agg_exprs = {
        "leader": "min(leader)",
        "n_holders": "max(n_holders)",
        "is_rarest": "any(is_rarest)",
    }
    return materialize(
        aggregate(
            prefixes.join(shared, "shingle"), "route", "node", "weight", **agg_exprs
        ),
        "routes",
    )


def _assign_cells(routes: DataFrame, cell_weight: int, scratch_dir: str) -> DataFrame:
    """Return each node with its weight, the `leader` of its largest route, its `cell`, and a `second_cell`.

    Nodes with the same leader form a cluster and share a cell. Oversized clusters are salted across several cells,
    and `second_cell` is drawn from the same cluster with a different salt.
    """
    nodes = materialize(
        aggregate(routes, "node", "weight", leader="max_by(leader, n_holders)"),
        "leaders",
        scratch_dir,
    )
    n_cells = nodes.selectExpr(
        f"coalesce(ceil(sum(weight) / {cell_weight}), 1)"
    ).first()[0]
    clusters = aggregate(
        nodes,
        "leader",
        n_parts=f"ceil({_PARTS_PER_CELL} * sum(weight) / {cell_weight})",
    )
    salted = nodes.join(
        materialize(clusters.filter("n_parts > 1"), "crowds", scratch_dir),
        "leader",
        "left",
    )
    cell, second_cell = (
        f"pmod(xxhash64(leader) DIV 2 + pmod(xxhash64(node, {salt}), coalesce(n_parts, 1)), {n_cells})"
        for salt in (1, 2)
    )
    return materialize(
        project(salted, "node", "weight", "leader", cell=cell, second_cell=second_cell),
        "cells",
    )


def _search_cell(
    rows: pa.Table, threshold: Fraction, spanning: bool, self_join: bool
) -> list[np.ndarray]:
    """Match probe rows, and with `self_join` the members too, against a cell's members. Return the edge columns."""
    rows = rows.sort_by([("is_visitor", "ascending"), ("node", "ascending")])
    nodes = rows["node"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    shared = rows["shared"].combine_chunks()
    sets = TokenSets.of(
        shared.flatten().to_numpy(),
        ragged.lengths_to_offsets(shared.value_lengths().to_numpy()),
        sizes,
    )
    n_members = len(rows) - np.count_nonzero(rows["is_visitor"])
    queries = np.arange(0 if self_join else n_members, len(rows))
    matches = np.array(
        list(sets.links(n_members, queries, threshold, spanning)), np.int64
    ).reshape(-1, 3)
    query_idx, match_idx, n_common = matches.T.copy()
    return [
        nodes[query_idx],
        nodes[match_idx],
        n_common,
        sizes[query_idx] + sizes[match_idx] - n_common,
    ]


class JaccardJoin:
    """A similarity index in which two documents match if their Jaccard similarity is at least `threshold`.

    A document's set is its distinct shingles of `width` words, with A-Z lowercased. A shorter document forms a single
    shingle. A null text or one without words has an empty set and matches nothing. Every row is a document, even if
    its doc_id is duplicated or null. Other columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        cell_shingles: int = CELL_SHINGLES,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._cell_weight = cell_shingles
        sets = find_shared_shingles(
            DocumentBlocks.of(documents, block_bytes), width, self._threshold
        )
        numbered = project(sets, "*", row="monotonically_increasing_id()")
        self._rows = materialize(
            project(numbered, "*", identity=_SET_KEY_EXPR, n_shared="size(shared)"),
            "shingle-sets",
        )
        candidates = self._rows.filter("n_shared > 0")
        nodes = aggregate(
            candidates,
            "identity",
            node="min(row)",
            first_id="min(doc_id)",
            n_copies="count(1)",
        )
        self._nodes = materialize(nodes, "distinct-sets")
        weight = f"n_shared + {math.ceil(cell_shingles / _NODES_PER_CELL)}"
        self._sets = project(
            candidates, "n_shingles", "shared", node="row", weight=weight
        )
        with temporary_folder(documents.sparkSession, "routing") as scratch_dir:
            prefixes = materialize(
                _explode_prefixes(self._sets, self._nodes, self._threshold),
                "prefixes",
                scratch_dir,
            )
            self._routes = _find_routes(prefixes, scratch_dir)
            self._cells = _assign_cells(self._routes, cell_shingles, scratch_dir)

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id (the smallest connected doc_id) and component_size per document."""
        nodes = materialize(
            _with_component(self._nodes, self._node_components()), "node-components"
        )
        labels = materialize(
            aggregate(
                nodes, "component", lowest_id="min(first_id)", size="sum(n_copies)"
            ),
            "component-names",
        )
        labelled_sets = materialize(
            nodes.select("identity", "component").join(labels, "component"),
            "named-sets",
        )
        return project(
            self._rows.join(labelled_sets, "identity", "left"),
            "doc_id",
            "n_shingles",
            component_id="coalesce(lowest_id, doc_id)",
            component_size="coalesce(size, 1)",
        )

    def followers(self) -> DataFrame:
        """Return the doc_id and `content` of the duplicates to drop.

        These are all but the first document of each component, ordered by doc_id (nulls last), then content.
        """
        nodes = materialize(
            _with_component(self._nodes, self._node_components()), "node-components"
        )
        members = self._rows.join(nodes, "identity").select(
            "component", "doc_id", "content"
        )
        canonical_docs = first_n_per_key(
            members, ["component"], "doc_id NULLS LAST, content"
        )
        return members.drop("component").subtract(canonical_docs.drop("component"))

    def membership(self) -> DataFrame:
        """Return doc_id, n_shingles and representative_id (the smallest doc_id with the same non-empty set) per row."""
        joined = self._rows.join(self._nodes, "identity", "left")
        return project(
            joined,
            "doc_id",
            "n_shingles",
            representative_id="coalesce(first_id, doc_id)",
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once: left_id, right_id, n_common, n_union and similarity.

        Unlike `components`, the cost is quadratic in the size of a near-duplicate group, because the output is.
        """
        edges = self._search(self._visits(self._routes), spanning=False, at_home=True)
        distinct_edges = project(
            edges,
            "n_common",
            "n_union",
            node="least(node, other)",
            other="greatest(node, other)",
        ).distinct()
        with_doc_ids = distinct_edges.join(
            project(self._nodes, "node", a="first_id"), "node"
        )
        with_doc_ids = with_doc_ids.join(
            project(self._nodes, other="node", b="first_id"), "other"
        )
        id_exprs = ("IF(a <= b, a, b) AS left_id", "IF(a <= b, b, a) AS right_id")
        return project(
            with_doc_ids,
            *id_exprs,
            "n_common",
            "n_union",
            similarity="n_common / n_union",
        )

    def _node_components(self) -> DataFrame:
        initial_edges = self._search(self._first_visits(), spanning=True, at_home=True)
        components = connected_components(initial_edges.select("node", "other"))
        labelled_routes = _with_component(self._routes, components)
        sizes = aggregate(labelled_routes, "route", "component", size="count(1)")
        shared_routes = aggregate(
            sizes, "route", largest="max_by(component, size)", n_groups="count(1)"
        )
        shared_routes = materialize(
            shared_routes.filter("n_groups > 1"), "contested-routes"
        )
        probe_routes = labelled_routes.join(shared_routes, "route").filter(
            "component <> largest"
        )
        cross_cell_edges = self._search(
            self._visits(probe_routes), spanning=True, at_home=False
        )
        return connected_components(
            components.union(cross_cell_edges.select("node", "other"))
        )

    def _first_visits(self) -> DataFrame:
        """Return probes that connect a salted cluster: its leader probes all its cells, and other nodes one more."""
        leader_probes = project(self._cells, "cell", node="leader").distinct()
        probes = leader_probes.unionByName(
            project(self._cells, "node", cell="second_cell")
        )
        return self._away_from_home(probes)

    def _visits(self, probe_routes: DataFrame) -> DataFrame:
        """Return the other cells in which each node of `probe_routes` may have a match."""
        with_cells = self._routes.join(self._cells.select("node", "cell"), "node")
        route_cells = materialize(
            aggregate(with_cells, "route", "cell", has_rarest="any(is_rarest)"), "stops"
        )
        return self._away_from_home(
            probe_routes.join(route_cells, "route").filter("is_rarest OR has_rarest")
        )

    def _away_from_home(self, probes: DataFrame) -> DataFrame:
        own_cells = project(self._cells, "node", "weight", home="cell")
        return materialize(
            probes.select("node", "cell")
            .distinct()
            .join(own_cells, "node")
            .filter("cell <> home"),
            "visits",
        )

    def _search(self, probes: DataFrame, spanning: bool, at_home: bool) -> DataFrame:
        """Return the edges from each probe to its target cell's members and, with `at_home`, among the members too.

        A cell's probes are split into batches of bounded weight (`shift`), and its members are replicated to each.
        """
        batch_counts = aggregate(
            probes, "cell", n_shifts=f"ceil(sum(weight) / {self._cell_weight})"
        )
        probe_rows = project(
            probes.join(batch_counts, "cell"),
            "node",
            "cell",
            shift="pmod(xxhash64(node), n_shifts)",
        )
        members = self._cells.join(batch_counts, "cell", "left" if at_home else "inner")
        member_rows = project(
            members,
            "node",
            "cell",
            shift="explode(sequence(0L, coalesce(n_shifts, 1) - 1))",
        )
        all_rows = project(member_rows, "*", is_visitor="false").union(
            project(probe_rows, "*", is_visitor="true")
        )
        threshold = self._threshold
        schema = arrow_schema(_LINKS_SCHEMA)

        def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return pa.table(
                _search_cell(
                    rows, threshold, spanning, at_home and key[1].as_py() == 0
                ),
                schema=schema,
            )

        return (
            all_rows.join(self._sets.drop("weight"), "node")
            .groupBy("cell", "shift")
            .applyInArrow(search, _LINKS_SCHEMA)
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate group, with all its columns.

    Documents without words match nothing, so all are kept. Documents are keyed by doc_id and text together: unrelated
    texts with the same id are all kept, and repeated rows are deduplicated. Null doc_ids sort last, and ties are
    broken by the hash of the text.
    """
    duplicates = project(
        JaccardJoin(documents, threshold, width).followers(),
        name="struct(doc_id, content)",
    )
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(whole_text()).alias("content"),
    )
    deduped = first_n_per_key(
        documents.select(key.alias("name"), F.struct("*").alias("document")),
        ["name"],
        "document.text",
    )
    # Spark would push an anti join below `first_n_per_key`, shuffling all copies of a repeated row to one task.
    flagged = deduped.join(
        materialize(project(duplicates, "name", follows="true"), "near-copies"),
        "name",
        "left",
    )
    return flagged.filter("follows IS NULL").select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of 0.8 or more on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir)).components()
