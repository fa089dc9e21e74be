"""A decision tree with vectorized batch prediction.

A batch is a matrix with one row per encoder slot and one column per customer.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, Self

import numpy as np

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("slot", np.int32),
        ("threshold", np.float64),
        ("left_node", np.int32),
        ("right_node", np.int32),
        ("weight", np.float64),
        ("cover", np.int64),
    ]
)
_SPLIT_FIELDS = ("slot", "threshold", "left_node", "right_node")


def create_leaves(count: int) -> np.ndarray:
    """Create ``count`` leaf nodes with zero weight and cover."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["slot"] = LEAF
    return nodes


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as an array of nodes, with the root at index 0.

    A split routes a row left if its slot's value is below the threshold. A leaf's weight, already
    scaled by the learning rate, is added to the row's margin. Cover is the number of training rows
    that reached a node.
    """

    nodes: np.ndarray

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> Self:
        """Deserialize a tree from its node records."""
        nodes = [
            (
                (LEAF, 0, 0, 0, node["weight"], node["cover"])
                if node["slot"] is None
                else (*(node[name] for name in _SPLIT_FIELDS), 0, node["cover"])
            )
            for node in records
        ]
        return cls(np.array(nodes, NODE_DTYPE))

    def to_records(self) -> list[dict[str, Any]]:
        """Serialize the nodes, with null split fields for leaves and a null weight for splits."""
        records = [dict(zip(NODE_DTYPE.names, node)) for node in self.nodes.tolist()]
        for record in records:
            record.update(
                dict.fromkeys(_SPLIT_FIELDS if record["slot"] == LEAF else ["weight"])
            )
        return records

    @property
    def leaves(self) -> np.ndarray:
        """The indices of the leaf nodes."""
        return np.flatnonzero(self.nodes["slot"] == LEAF)

    @property
    def splits(self) -> np.ndarray:
        """The indices of the internal nodes."""
        return np.flatnonzero(self.nodes["slot"] != LEAF)

    def route(self, batch: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each row in the batch reaches."""
        nodes = self.nodes.tolist()
        thresholds = self.nodes["threshold"].astype(batch.dtype)
        index_type = np.min_scalar_type(len(nodes)).type

        def find_leaves(node: int) -> np.ndarray:
            slot, _, left, right, _, _ = nodes[node]
            if slot == LEAF:
                return index_type(node)
            left_leaves = find_leaves(left)
            right_leaves = find_leaves(right)
            goes_left = (batch[slot] < thresholds[node]).view(np.uint8)
            # Equivalent to np.where, but branchless and therefore several times faster.
            return right_leaves ^ (goes_left * (left_leaves ^ right_leaves))

        return np.broadcast_to(find_leaves(0), batch.shape[1])

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to the margin of each row in the batch."""
        return self.nodes["weight"].take(self.route(batch), mode="wrap")

    def subtree_sums(self, node_values: np.ndarray) -> np.ndarray:
        """Sum ``node_values`` over the leaves of each node's subtree."""
        nodes = self.nodes.tolist()
        sums = node_values.copy()

        def sum_subtree(node: int) -> float:
            slot, _, left, right, _, _ = nodes[node]
            if slot != LEAF:
                sums[node] = sum_subtree(left) + sum_subtree(right)
            return sums[node]

        sum_subtree(0)
        return sums

    def mean_weights(self) -> np.ndarray:
        """Return each node's mean leaf weight over the training rows that reached it."""
        cover = self.nodes["cover"]
        return self.subtree_sums(self.nodes["weight"] * cover) / cover

    def with_fields(self, **fields: np.ndarray) -> Self:
        """Return a copy with the given node fields replaced."""
        nodes = self.nodes.copy()
        for name, values in fields.items():
            nodes[name] = values
        return type(self)(nodes)
