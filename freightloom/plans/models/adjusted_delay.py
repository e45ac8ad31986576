"""Estimate each warehouse's mean delay, adjusted for customer mix.

A shipment's delay is modelled as the global mean plus a warehouse effect plus a customer effect,
fitted by ridge regression. Given the warehouse effects, each customer effect has a closed form.
Substituting it leaves a linear system with one unknown per warehouse, regardless of the number of
customers. Let ``n`` be a customer's shipment counts by warehouse and ``r`` their total mean-centred
delay. Each customer subtracts ``n n' / (sum(n) + RIDGE_PENALTY)`` from the system matrix and
``n r / (sum(n) + RIDGE_PENALTY)`` from the right-hand side.

The solver is matrix-free. Counts are grouped by customer once, and each conjugate gradient
iteration scans that table once and collects only one value per warehouse to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from freightloom.functions.status import is_completed
from freightloom.functions.tallies import tallies
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import read_table

# L2 penalty on each effect, equivalent to observing this many shipments with zero effect.
RIDGE_PENALTY = 10.0
# The solver stops once every effect is within this many days of the optimum.
TOLERANCE = 1e-8


def compute_warehouse_adjusted_delay(shipments: DataFrame) -> DataFrame:
    """Return the raw and adjusted mean delay of each warehouse's completed shipments."""
    completed_df = shipments.where(is_completed())
    agg_exprs = tallies("shipments", "delay_days")
    totals = (
        completed_df.groupBy("warehouse_id")
        .agg(*agg_exprs)
        .toArrow()
        .sort_by("warehouse_id")
    )
    warehouse_ids = totals["warehouse_id"].to_numpy()
    counts = totals["shipments"].to_numpy()
    delays = np.array(totals["delay_days"].to_pylist(), float)
    global_mean = float(delays.sum() / max(counts.sum(), 1))

    customer_warehouse_df = completed_df.groupBy("customer_id", "warehouse_id").agg(
        *agg_exprs
    )
    customer_mix_df = customer_warehouse_df.groupBy("customer_id").agg(
        collect_list(struct("warehouse_id", "shipments")).alias("used"),
        (F.sum("delay_days") - global_mean * F.sum("shipments")).alias("excess"),
    )
    customer_mix_df = materialize(customer_mix_df.drop("customer_id"), "customer-mix")
    effects = _solve_conjugate_gradient(
        lambda vector: (counts + RIDGE_PENALTY) * vector
        - _compute_absorbed_effects(customer_mix_df, warehouse_ids, vector),
        target=delays
        - global_mean * counts
        - _compute_absorbed_effects(customer_mix_df, warehouse_ids),
        diagonal=counts + RIDGE_PENALTY,
    )
    metrics = {
        "avg_delay_days": delays / counts,
        "adjusted_delay_days": global_mean + effects,
    }
    result = pa.table({"warehouse_id": warehouse_ids, "shipments": counts, **metrics})
    return shipments.sparkSession.createDataFrame(result)


def _compute_absorbed_effects(
    customer_mix_df: DataFrame,
    warehouse_ids: np.ndarray,
    effects: np.ndarray | None = None,
) -> np.ndarray:
    """Return the shipment-weighted sum of customer effects for each warehouse.

    Customer effects are fitted to the warehouse ``effects`` if given, else to mean-centred delays.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        effect_sums = np.zeros(len(warehouse_ids))
        for batch in batches:
            warehouse_counts = batch["used"].flatten()
            customer_idx = batch["used"].value_parent_indices().to_numpy()
            warehouse_idx = np.searchsorted(
                warehouse_ids, warehouse_counts.field("warehouse_id").to_numpy()
            )
            counts = warehouse_counts.field("shipments").to_numpy()
            excess_delay = batch["excess"].to_numpy()
            if effects is not None:
                excess_delay = np.bincount(
                    customer_idx, counts * effects[warehouse_idx]
                )
            customer_effects = excess_delay / (
                np.bincount(customer_idx, counts) + RIDGE_PENALTY
            )
            effect_sums += np.bincount(
                warehouse_idx,
                counts * customer_effects[customer_idx],
                len(warehouse_ids),
            )
        indices = np.flatnonzero(effect_sums)
        yield pa.record_batch({"place": indices, "amount": effect_sums[indices]})

    partial_sums_df = customer_mix_df.mapInArrow(
        aggregate_partition, "place long, amount double"
    )
    indices, effect_sums = (
        partial_sums_df.groupBy("place").sum("amount").toArrow().columns
    )
    return np.bincount(indices.to_numpy(), effect_sums.to_numpy(), len(warehouse_ids))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(target))
    direction = 0.0
    residual = target
    prev_rho = np.inf
    # The matrix is diagonally dominant by RIDGE_PENALTY, so the residual bounds the error.
    while np.abs(residual).max(initial=0) > TOLERANCE * RIDGE_PENALTY:
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        prev_rho = rho
        solution = solution + step_size * direction
        residual = residual - step_size * product
    return solution


def run_warehouse_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's mean delay, adjusted for customer mix."""
    return compute_warehouse_adjusted_delay(read_table(spark, data_dir, "shipments"))
