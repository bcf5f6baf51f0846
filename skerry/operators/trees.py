"""Aggregations over a rooted forest, in a number of steps that is logarithmic in its depth."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.plans.ordering import add_group_offsets
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed

_MAX_BASE = 5


class Forest:
    """A forest given as ``(node, parent)`` rows, with a null parent for each root.

    Uses pointer jumping, with the distance to an ancestor expressed as a few digits in a small base. For
    each digit position, a jump table lists every node's ancestors at 1, 2, ... times that place value.
    Applying the tables in sequence therefore reaches each ancestor exactly once. The tables are stored in
    the enclosing ``Scratch``.
    """

    def __init__(self, nodes: StoredFrame, depth: int):
        self.nodes = nodes
        num_digits = next(
            num_digits for num_digits in count(1) if _MAX_BASE**num_digits > depth
        )
        base = next(base for base in count(2) if base**num_digits > depth)
        self._ancestors = ", ".join(f"up{multiple}" for multiple in range(1, base))
        self._spans: list[StoredFrame] = []
        pointers = nodes.where("parent IS NOT NULL").select("node", "parent AS up1")
        for _ in range(num_digits - 1):
            jump_table = store(
                _follow_ancestor_pointers(pointers, base),
                pointers,
                deeper=f"count(up{base})",
            )
            self._spans.append(jump_table)
            pointers = jump_table.select("node", f"up{base} AS up1").where(
                "up1 IS NOT NULL", jump_table.metrics["deeper"]
            )
        self._spans.append(
            store(_follow_ancestor_pointers(pointers, base - 1), pointers)
        )

    def over_subtrees(self, values: DataFrame, **agg_functions: str) -> DataFrame:
        """Aggregate the columns of ``values`` over each node's subtree, including the node itself.

        ``values`` has at most one row per ``node``. ``agg_functions`` maps its columns to ``sum``, ``min``
        or ``max``. Subtrees with no values are omitted.
        """
        aggregates = [
            expr(f"{function}({column}) AS {column}")
            for column, function in agg_functions.items()
        ]
        for jump_table in self._spans:
            values = (
                values.join(jump_table.lookup(), "node", "left")
                .selectExpr(
                    f"explode(array(node, {self._ancestors})) AS node", *agg_functions
                )
                .where("node IS NOT NULL")
                .groupBy("node")
                .agg(*aggregates)
            )
        return values

    def sum_from_root(self, values: StoredFrame) -> DataFrame:
        """Sum ``(node, value)`` over each node and its ancestors. Roots may be omitted from ``values``."""
        for jump_table in self._spans[:-1]:
            values = store(self._add_ancestors(values, jump_table), values)
        return self._add_ancestors(values, self._spans[-1])

    def _add_ancestors(self, values: StoredFrame, jump_table: StoredFrame) -> DataFrame:
        ancestors = jump_table.frame.selectExpr(
            "node", f"explode(array({self._ancestors})) AS ancestor"
        )
        ancestor_values = join_skewed(
            ancestors, values.select("node AS ancestor", "value"), "ancestor"
        ).drop("ancestor")
        return (
            ancestor_values.unionByName(values.frame)
            .groupBy("node")
            .agg(expr("sum(value) AS value"))
        )

    def preorder(self) -> StoredFrame:
        """Add each node's preorder index ``pre`` and subtree ``size``.

        Within its tree, a subtree is numbered ``pre`` to ``pre + size - 1``. The ``roots`` metric counts the trees.
        """
        with Scratch(self.nodes.frame.sparkSession) as scratch:
            subtree_sizes = self.over_subtrees(
                self.nodes.frame.selectExpr("node", "1L AS size"), size="sum"
            )
            sized_nodes = scratch.store(
                self.nodes.frame.join(subtree_sizes, "node"), self.nodes
            )
            children = sized_nodes.where("parent IS NOT NULL")
            sibling_offsets = add_group_offsets(
                children, ["parent"], key="node", weight="size", name="earlier"
            )
            offsets_from_parent = scratch.store(
                sibling_offsets.selectExpr("node", "earlier + 1 AS value"), sized_nodes
            )
            offsets_from_root = sized_nodes.frame.join(
                self.sum_from_root(offsets_from_parent), "node", "left"
            )
            indexed_nodes = offsets_from_root.selectExpr(
                *sized_nodes.frame.columns, "coalesce(value, 0) AS pre"
            )
            return scratch.keep(
                scratch.store(indexed_nodes, roots="count_if(parent IS NULL)")
            )


def _follow_ancestor_pointers(pointers: StoredFrame, num_jumps: int) -> DataFrame:
    """Return ``(node, up1, ..., up<num_jumps>)``: the ancestor reached after each jump, or null past the root."""
    ancestors = pointers.frame
    for jump in range(1, num_jumps):
        if jump > 1 and not pointers.is_small:
            # Materialize so that hot key detection does not recompute the earlier joins.
            ancestors = store(ancestors).frame
        ancestors = join_skewed(
            ancestors,
            pointers.select(f"node AS up{jump}", f"up1 AS up{jump + 1}"),
            f"up{jump}",
            "left",
        )
    return ancestors
