"""Exact Shapley values for tree models, as defined by path-dependent TreeSHAP (Lundberg et al., 2020).

A split on a feature in the coalition follows the row's branch; any other split averages its branches, weighted
by cover. Each leaf contributes its value times one factor per feature on its path: an indicator of whether the
row satisfies that feature's conditions if the feature is in the coalition, otherwise the fraction of cover that
satisfies them. The Shapley value of such a product is the integral of a low-degree polynomial (Owen, 1972),
which Gaussian quadrature evaluates exactly.

Leaves share path prefixes, so products are computed top-down and summed bottom-up, and each split's contribution is
computed once for all the leaves below it (Yu et al., 2022). This avoids traversing the full path for every leaf.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, lit

from learnspark.features.engineered import ROW_ID
from learnspark.models.tree_arrays import LEAF, Tree
from learnspark.models.trees import TreeEnsemble
from learnspark.session import spread

# Sized so that a batch's path products, for the few tree levels active at a time, fit in the CPU cache.
ROWS_PER_BATCH = 2_560


class _SplitTables(NamedTuple):
    """Per-node lookup tables for three cases: a row failed an earlier split on the feature, goes left or goes right.

    `factors` scale the path products of the left and then the right child at each quadrature point. `credits` convert
    the children's subtree sums into this split's contribution to the Shapley value.
    """

    factors: np.ndarray
    credits: np.ndarray
    depth: int
    base_value: float


def tree_shapley_values(
    model: TreeEnsemble, learners_df: DataFrame, feature_names: list[str] | None = None
) -> DataFrame:
    """Compute exact Shapley values, returning one row per learner and encoded feature.

    A learner's values sum to `prediction - base_value`. Shapley values are additive across trees, so a forest of
    any size is processed one tree at a time, at a cost proportional to rows times leaves.
    """
    feature_names = feature_names or model.encoder.feature_names
    num_features = len(feature_names)
    explained_df = model.averaged(spread(learners_df, ROW_ID), _explain_tree)
    wide_df = explained_df.selectExpr(
        ROW_ID,
        f"means[{num_features}] as base_value",
        f"means[{num_features + 1}] as prediction",
        f"slice(means, 1, {num_features}) as shapley_value",
    )
    exploded_values = inline(
        arrays_zip(lit(feature_names).alias("feature"), "shapley_value")
    )
    return wide_df.select(ROW_ID, exploded_values, "base_value", "prediction")


def _explain_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return each row's per-feature Shapley values, followed by the base value and the prediction."""
    split_tables = _build_split_tables(tree)
    result = np.zeros((features.shape[1] + 2, len(features)))
    for start in range(0, len(features), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        result[:-2, batch] = _compute_contributions(
            tree, split_tables, np.ascontiguousarray(features[batch].T)
        )
    result[-2], result[-1] = split_tables.base_value, tree.value[tree.leaves(features)]
    return result.T


def _build_split_tables(tree: Tree) -> _SplitTables:
    num_nodes = len(tree.feature)
    is_leaf = tree.feature == LEAF
    children = np.where(is_leaf, 0, [tree.left, tree.right]).T
    child_covers = tree.cover[children]
    total_cover = child_covers.sum(axis=1, keepdims=True)
    branch_probs = np.divide(
        child_covers,
        total_cover,
        out=np.full(child_covers.shape, 0.5),
        where=total_cover != 0,
    )

    # Per node and feature, track the fraction of cover that satisfies the ancestor splits on that feature,
    # and whether any ancestor splits on it.
    used_features, feature_indices = np.unique(tree.feature, return_inverse=True)
    cover_fractions = np.ones((num_nodes, len(used_features)))
    on_path = np.zeros((num_nodes, len(used_features)), bool)
    levels = list(tree.levels())
    for nodes in levels:
        child_nodes = children[nodes]
        split_features = feature_indices[nodes, None]
        cover_fractions[child_nodes], on_path[child_nodes] = (
            cover_fractions[nodes, None],
            on_path[nodes, None],
        )
        cover_fractions[child_nodes, split_features] *= branch_probs[nodes]
        on_path[child_nodes, split_features] = True

    points, weights = np.polynomial.legendre.leggauss(
        max(1, (int(on_path.sum(axis=1).max()) + 1) // 2)
    )
    p, weights = (points + 1) / 2, weights / 2
    # Array axes: (node, row case, child, quadrature point), with three cases and two children.
    parent_fraction = cover_fractions[np.arange(num_nodes), feature_indices][
        :, None, None, None
    ]
    branch_probs = branch_probs[:, None, :, None]
    child_fraction = parent_fraction * branch_probs
    cases = np.arange(3)[:, None, None]
    has_failed = cases == 0
    takes_branch = cases == np.array([[1], [2]])
    # The feature's factor before and after the split, when it is in the coalition with probability `p`.
    parent_factor = parent_fraction * (1 - p) + p
    child_factor = child_fraction * (1 - p) + takes_branch * p
    factors = np.where(has_failed, branch_probs, child_factor / parent_factor)
    factors *= np.where(is_leaf, tree.value, 1)[children][:, None, :, None]
    effects = np.where(
        takes_branch,
        (1 - child_fraction) / (child_fraction * (1 - p) + p),
        -1 / (1 - p),
    )
    contribution_weights = np.where(
        has_failed, 0, weights * (effects - (1 - parent_fraction) / parent_factor)
    )
    base_value = tree.value[is_leaf] @ cover_fractions[is_leaf].prod(axis=1)
    return _SplitTables(
        factors.reshape(num_nodes, 3, -1),
        contribution_weights.reshape(num_nodes, 3, -1),
        len(levels),
        base_value,
    )


def _compute_contributions(
    tree: Tree, split_tables: _SplitTables, feature_values: np.ndarray
) -> np.ndarray:
    """Return the tree's Shapley values with shape (features, rows), matching `feature_values`."""
    feature, threshold, left, right = (node_array.tolist() for node_array in tree[:4])
    num_points = split_tables.factors.shape[2] // 2
    num_rows = feature_values.shape[1]
    contributions = np.zeros(feature_values.shape)
    product_buffers = np.empty((split_tables.depth, 2 * num_points, num_rows))
    satisfied_masks = [np.ones(num_rows, bool)] * len(feature_values)

    def visit_node(node: int, depth: int, path_product: np.ndarray) -> None:
        """Accumulate the subtree's contributions and overwrite `path_product` with the sum of its leaf products."""
        feature_index = feature[node]
        level_buffer = product_buffers[depth]
        case_masks = np.empty((3, num_rows), bool)
        satisfied = satisfied_masks[feature_index]
        np.logical_not(satisfied, out=case_masks[0])
        np.logical_and(
            satisfied,
            feature_values[feature_index] > threshold[node],
            out=case_masks[2],
        )
        np.logical_xor(satisfied, case_masks[2], out=case_masks[1])
        case_indicators = case_masks.astype(np.float64)
        child_products = np.dot(
            split_tables.factors[node].T, case_indicators, out=level_buffer
        ).reshape(2, num_points, num_rows)
        child_products *= path_product
        for branch, child in enumerate((left[node], right[node])):
            if feature[child] != LEAF:
                satisfied_masks[feature_index] = case_masks[branch + 1]
                visit_node(child, depth + 1, child_products[branch])
        satisfied_masks[feature_index] = satisfied
        split_contributions = np.dot(split_tables.credits[node, 1:], level_buffer)
        split_contributions *= case_indicators[1:]
        contributions[feature_index] += split_contributions[0] + split_contributions[1]
        np.add(child_products[0], child_products[1], out=path_product)

    if split_tables.depth:
        visit_node(0, 0, np.ones((num_points, num_rows)))
    # Break the recursive closure's reference cycle, which would keep its arrays alive until garbage collection.
    visit_node = None
    return contributions
