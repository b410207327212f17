"""Closed-form ridge regression on two crossed factors, one of arbitrary cardinality and one with few levels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.session import materialize


def fit_adjusted_means(
    df: DataFrame,
    group_col: str,
    value_col: str,
    slot: Column,
    num_slots: int,
    l2_penalty: float,
) -> DataFrame:
    """Fit ``value_col`` as global mean + group effect + slot effect, with ``l2_penalty`` applied to every effect.

    ``slot`` is the level of the low-cardinality factor, from 0 to ``num_slots - 1``. Returns each group's row count
    (``rows``), unadjusted ``mean`` and ``adjusted_mean``, which is the global mean plus the group effect.

    Given the slot effects, each group effect has a closed form. Substituting it into the slot equations leaves a
    linear system in ``num_slots`` unknowns, to which every group contributes a term. The terms are summed on the
    executors, and only the final system is collected to the driver.
    """
    cells_df = df.groupBy(group_col, slot.alias("slot")).agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("total")
    )
    groups_df = materialize(
        cells_df.groupBy(group_col).agg(
            F.sum("rows").alias("rows"),
            F.sum("total").alias("total"),
            F.collect_list(F.struct("slot", "rows", "total")).alias("cells"),
        )
    )
    global_mean = groups_df.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.0
    slot_effects = F.lit(
        _solve_slot_effects(groups_df, num_slots, global_mean, l2_penalty).tolist()
    )

    slot_contribution = F.aggregate(
        "cells", F.lit(0.0), lambda acc, cell: acc + cell.rows * slot_effects[cell.slot]
    )
    group_effect = (
        F.col("total") - F.col("rows") * global_mean - slot_contribution
    ) / (F.col("rows") + l2_penalty)
    group_mean = F.col("total") / F.col("rows")
    return groups_df.select(
        group_col,
        "rows",
        group_mean.alias("mean"),
        (group_effect + global_mean).alias("adjusted_mean"),
    )


def _solve_slot_effects(
    groups_df: DataFrame, num_slots: int, global_mean: float, l2_penalty: float
) -> np.ndarray:
    def compute_partial_system(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's contribution to the augmented matrix, whose last column is the right-hand side."""
        system = np.zeros((num_slots, num_slots + 1))
        for batch in batches:
            cells = batch["cells"].flatten()
            indices = (
                batch["cells"].value_parent_indices().to_numpy(),
                cells.field("slot").to_numpy(),
            )
            counts, residuals = np.zeros((2, batch.num_rows, num_slots))
            counts[indices] = cells.field("rows").to_numpy()
            residuals[indices] = (
                cells.field("total").to_numpy() - global_mean * counts[indices]
            )
            weights = counts / (counts.sum(axis=1, keepdims=True) + l2_penalty)
            system[:, :-1] += np.diag(counts.sum(axis=0)) - weights.T @ counts
            system[:, -1] += residuals.sum(axis=0) - weights.T @ residuals.sum(axis=1)
        yield pa.record_batch(
            {"place": np.arange(system.size, dtype=np.int32), "term": system.ravel()}
        )

    terms_df = groups_df.select("cells").mapInArrow(
        compute_partial_system, "place int, term double"
    )
    term_sums = terms_df.groupBy("place").agg(F.sum("term").alias("term")).toArrow()
    system = np.zeros((num_slots, num_slots + 1))
    system.flat[term_sums["place"].to_numpy()] = term_sums["term"].to_numpy()
    return np.linalg.solve(
        system[:, :-1] + l2_penalty * np.eye(num_slots), system[:, -1]
    )
