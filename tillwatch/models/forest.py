"""The shared model format: a tree ensemble whose leaf values sum to the log-odds of fraud.

Scoring avoids per-row tree traversal. The split values divide each feature into bins, and rows in
the same bins have the same probability. Production models have a few hundred thousand bin
combinations, so scoring is a broadcast join against precomputed scores and runs entirely in the
JVM.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from tillwatch.functions.sql import parse_expressions
from tillwatch.operators.binning import bucketize

# At eight bytes per cell, this limits the broadcast to 4 MB.
MAX_GRID_CELLS = 500_000

_LEAVES_PER_BLOCK = 256
_LOG_ODDS = "_log_odds"


class Node(NamedTuple):
    """A tree node. Rows go left if ``feature`` is below ``split_value``. Node 0 is the root."""

    tree_no: int
    node_no: int
    is_leaf: bool
    feature: str = ""
    split_value: float = 0.0
    left_no: int = -1
    right_no: int = -1
    null_goes_left: bool = True
    leaf_value: float = 0.0


class _LeafBlock(NamedTuple):
    """A block of leaf values, with a per-feature mask of the bins that can reach each leaf."""

    values: np.ndarray
    admitted: list[np.ndarray]


@dataclass(frozen=True)
class Forest:
    features: tuple[str, ...]
    nodes: tuple[Node, ...]

    def score(self, df: DataFrame, name: str, **overrides: str) -> DataFrame:
        """Add the fraud probability. Features are read by name unless mapped in ``overrides``."""
        feature_exprs = {
            f"_{feature}": overrides.get(feature, feature) for feature in self._edges
        }
        edges = dict(zip(feature_exprs, self._edges.values()))
        null_bins = {
            column: f"coalesce({column}, {len(edges[column]) + 1})" for column in edges
        }
        binned = bucketize(
            df.withColumns(parse_expressions(**feature_exprs)), edges
        ).withColumns(parse_expressions(**null_bins))

        n_bins = {column: len(edges[column]) + 2 for column in edges}
        if math.prod(n_bins.values()) <= MAX_GRID_CELLS:
            scored = self._look_up(binned, n_bins)
        else:
            scored = self._add_up_leaves(binned, list(n_bins))
        return scored.selectExpr(*df.columns, f"1 / (1 + exp(-{_LOG_ODDS})) AS {name}")

    def _look_up(self, binned: DataFrame, n_bins: dict[str, int]) -> DataFrame:
        *leading_cols, last_col = n_bins
        join_key = "0"
        for column in leading_cols:
            join_key = f"({join_key} * {n_bins[column]} + {column})"
        lookup_table = pa.table(
            {"_line": np.arange(len(self._grid)), "_cells": list(self._grid)}
        )
        grid = broadcast(binned.sparkSession.createDataFrame(lookup_table))
        joined = binned.join(grid, expr(f"{join_key} = _line"), "left")
        return joined.withColumn(_LOG_ODDS, expr(f"_cells[{last_col}]"))

    def _add_up_leaves(self, binned: DataFrame, columns: list[str]) -> DataFrame:
        """Score in Arrow batches when the grid is too large to broadcast.

        Each bin selects a bitmap of reachable leaves. The bitmaps are intersected, and a lookup
        table gives the sum of the leaf values for each byte. The UDF captures only arrays, so
        executors do not need this package installed.
        """
        blocks = [
            (
                [np.packbits(mask.T, axis=1).copy() for mask in bin_masks],
                _compute_subset_sums(values),
            )
            for values, bin_masks in self._blocks
        ]

        @arrow_udf("double")
        def log_odds(*arrays: pa.Array) -> pa.Array:
            bins = [array.to_numpy() for array in arrays]
            total = np.zeros(len(bins[0]))
            for bitmaps, byte_sums in blocks:
                leaf_mask = np.uint8(255)
                for bitmap, bin_no in zip(bitmaps, bins):
                    leaf_mask = leaf_mask & bitmap[bin_no]
                offsets = np.arange(0, byte_sums.size, 256, dtype=np.uint16)
                total += byte_sums.take(leaf_mask + offsets).sum(axis=1)
            return pa.array(total)

        return binned.withColumn(_LOG_ODDS, log_odds(*columns))

    @cached_property
    def _edges(self) -> dict[str, list[float]]:
        """Sorted split values for each feature in use; the feature with the most splits is last.

        A feature with n splits uses bins 0 to n for values and bin n + 1 for null.
        """
        splits = defaultdict(set)
        for node in self.nodes:
            if not node.is_leaf:
                splits[node.feature].add(node.split_value)
        used_features = sorted(splits, key=lambda feature: len(splits[feature]))
        return {feature: sorted(splits[feature]) for feature in used_features} or {
            self.features[0]: [0.0]
        }

    @cached_property
    def _grid(self) -> np.ndarray:
        """Log-odds matrix: a column per bin of the last feature, a row per combination of the rest."""
        grid = 0.0
        for values, (*leading_masks, last_mask) in self._blocks:
            weights = values[:, None]
            for mask in leading_masks:
                weights = (weights[:, :, None] * mask[:, None, :]).reshape(
                    len(values), -1
                )
            grid += weights.T @ last_mask.astype(float)
        return grid

    @cached_property
    def _blocks(self) -> list[_LeafBlock]:
        leaves, blocks = self._leaves(), []
        while block := list(islice(leaves, _LEAVES_PER_BLOCK)):
            values, *bin_masks = map(np.array, zip(*block))
            blocks.append(_LeafBlock(values, bin_masks))
        return blocks

    def _leaves(self) -> Iterator[tuple]:
        """Yield each leaf's value, followed by a per-feature mask of the bins that reach it."""
        nodes = {(node.tree_no, node.node_no): node for node in self.nodes}
        upper_bounds = {
            name: np.array([*edges, np.inf, np.inf])
            for name, edges in self._edges.items()
        }
        root_masks = {
            name: np.full(len(upper_bounds[name]), True) for name in upper_bounds
        }
        stack = [(node, root_masks) for node in self.nodes if node.node_no == 0]
        while stack:
            node, bin_masks = stack.pop()
            if node.is_leaf:
                yield node.leaf_value, *bin_masks.values()
                continue
            goes_left = upper_bounds[node.feature] <= node.split_value
            goes_left[-1] = node.null_goes_left
            for child_no, branch_mask in (
                (node.left_no, goes_left),
                (node.right_no, ~goes_left),
            ):
                child_masks = {
                    **bin_masks,
                    node.feature: bin_masks[node.feature] & branch_mask,
                }
                stack.append((nodes[node.tree_no, child_no], child_masks))


def _compute_subset_sums(values: np.ndarray) -> np.ndarray:
    """Return the 256 subset sums for each consecutive group of eight leaf values."""
    leaf_groups = np.pad(values, (0, -len(values) % 8)).reshape(-1, 1, 8)
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    return (leaf_groups * subsets).sum(axis=2).ravel()
