"""Raking (iterative proportional fitting), vectorized over many small tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOLERANCE = 1e-12

# Regularizes the Newton system, which is singular because one margin's factors can offset another's.
_RIDGE = 1e-14

# Enough to converge even when the weights span the full range of a double.
_MAX_ITERATIONS = 5000


def rake(
    cells: DataFrame, group_col: str, weight_col: str, target_cols: Mapping[str, str]
) -> DataFrame:
    """Scale each group's positive weights until their marginal totals match the targets.

    ``target_cols`` maps each label column to the column with the target total for the row's label.
    A group's cells, one per label combination, are collected into a single row. Groups in an Arrow
    batch with the same number of labels are then fitted together, with no further shuffle.

    Proportional fitting alone converges slowly on nearly block-diagonal tables, so each sweep is
    followed by a damped Newton step on the log scale factors, which converges to the same solution.
    Infeasible targets fail the job; an unconverged fit is never returned.
    """

    # Nested so that they are serialized by value and executors do not need the package installed.
    def fit_weights(
        weights: np.ndarray, label_indices: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Fit to ``targets`` (a row per table), flat-indexed per margin by ``label_indices``."""
        size = targets.shape[1]
        table_index = label_indices[0] // targets.shape[1]
        pairs = (label_indices[:, None] * size + label_indices % size).reshape(
            -1, len(weights)
        )
        for _ in range(_MAX_ITERATIONS):
            for margin in label_indices:
                weights = weights * (
                    targets.flat[margin] / np.bincount(margin, weights)[margin]
                )
            pair_totals = sum(
                np.bincount(pair, weights, targets.size * size) for pair in pairs
            )
            pair_totals = pair_totals.reshape(-1, size, size)
            marginals = pair_totals.diagonal(axis1=1, axis2=2)
            errors = targets / marginals - 1
            converged = (np.abs(errors) <= _TOLERANCE).all(axis=1)
            if converged.all():
                return weights
            jacobian = pair_totals / marginals[..., None] + _RIDGE * np.eye(size)
            log_step = (
                np.linalg.solve(jacobian, errors[..., None])
                .flat[label_indices]
                .sum(axis=0)
            )
            max_step = np.full(len(targets), _TOLERANCE)
            np.maximum.at(max_step, table_index, np.abs(log_step))
            weights = weights * np.exp(
                log_step * (~converged * np.log1p(max_step) / max_step)[table_index]
            )
        raise ArithmeticError("no scaling of the weights meets the targets")

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["cells"].flatten())
            pdf = rows.to_pandas()
            group_index = batch["cells"].value_parent_indices().to_numpy()
            label_codes, sizes = [], 0
            for label_col in target_cols:
                ids = pdf.groupby([group_index, label_col], dropna=False).ngroup()
                rank = ids.groupby(group_index).rank(method="dense").astype(int)
                label_codes.append(sizes + rank.to_numpy() - 1)
                sizes = sizes + rank.groupby(group_index).transform("max").to_numpy()
            weights = pdf[weight_col].to_numpy(copy=True)
            for size in np.unique(sizes):
                mask = sizes == size
                tables, table_index = np.unique(group_index[mask], return_inverse=True)
                label_indices = table_index * size + np.array(label_codes)[:, mask]
                targets = np.zeros((len(tables), size))
                targets.flat[label_indices] = (
                    pdf[list(target_cols.values())].to_numpy()[mask].T
                )
                weights[mask] = fit_weights(weights[mask], label_indices, targets)
            yield rows.set_column(
                rows.schema.get_field_index(weight_col), weight_col, pa.array(weights)
            )

    typed_df = cells.withColumn(weight_col, F.col(weight_col).cast("double"))
    tables = typed_df.groupBy(group_col).agg(
        F.collect_list(F.struct(*typed_df.columns)).alias("cells")
    )
    return tables.select("cells").mapInArrow(fit_batches, typed_df.schema)
