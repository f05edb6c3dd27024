"""Distributed PCA for long time series, with a model size independent of series length."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources import schemas
from tickloom.sources.folders import materialize

# Target number of cells in the block of trial vectors multiplied in one pass over the data.
CELLS_PER_PASS = 2**18
# Target number of matrix cells that a task holds in memory at once.
CELLS_PER_BAND = 2**21
BASIS_BLOCKS = 8

_LOADING = {
    "component": "int",
    "series": "string",
    "variance_share": "double",
    "loading": "double",
}
# Variance below this fraction of the total sum of squares is treated as rounding error.
_NOISE = 1e-12
_TOLERANCE = 1e-10


def principal_components(
    points_df: DataFrame, count: int, cells_per_pass: int = CELLS_PER_PASS
) -> DataFrame:
    """Return per-series loadings and explained variance ratios for the top ``count`` components.

    ``points_df`` has one ``value`` per ``series`` and ``step``. Missing values are treated as zero,
    and series are centred but not scaled. Zero-variance components are dropped, and the sign of
    each remaining component is chosen so that its loadings have a positive sum.

    The number of steps grows with the data, so the matrix is partitioned by step. The driver
    holds only ``BASIS_BLOCKS`` blocks of trial vectors, each vector with one weight per series.
    """
    points_df = materialize(points_df.select("series", "step", "value"))
    sums_df = points_df.groupBy("series").agg(
        F.sum("value"), F.expr("sum(value * value)")
    )
    names, sums, sums_sq = (
        col.to_numpy() for col in sums_df.toArrow().sort_by("series").columns
    )

    loadings = []
    if steps := points_df.select("step").distinct().count():
        block_size = min(len(names), max(cells_per_pass // len(names), 2 * count))
        matmul = _build_scatter_operator(points_df, names, sums / steps, steps)
        noise_floor = _NOISE * sums_sq.sum()
        total_variance = sums_sq.sum() - sums @ sums / steps
        variances, vectors = _compute_top_eigenpairs(
            matmul, len(names), count, block_size, noise_floor
        )
        for component, (variance, vector) in enumerate(
            zip(variances, vectors.T), start=1
        ):
            if variance > noise_floor:
                weights, ratio = (
                    vector * np.copysign(1, vector.sum()),
                    variance / total_variance,
                )
                loadings += [
                    (component, name, ratio, weight)
                    for name, weight in zip(names, weights)
                ]
    return schemas.create_small_dataframe(points_df.sparkSession, _LOADING, loadings)


def _build_scatter_operator(
    points_df: DataFrame, names: np.ndarray, means: np.ndarray, steps: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function applying X'X in one Spark job, for the centred step-by-series matrix X."""
    band_id = F.pmod(F.hash("step"), math.ceil(steps * len(names) / CELLS_PER_BAND))
    by_band = points_df.withColumn("band", band_id).groupBy("band")

    def matmul(vectors: np.ndarray) -> np.ndarray:
        def compute_partial_product(band_pdf: pd.DataFrame) -> pd.DataFrame:
            wide_pdf = band_pdf.pivot(index="step", columns="series", values="value")
            centred = wide_pdf.reindex(columns=names).fillna(0.0).to_numpy() - means
            product = (centred.T @ (centred @ vectors)).ravel()
            return pd.DataFrame({"cell": np.arange(len(product)), "product": product})

        partials_df = by_band.applyInPandas(
            compute_partial_product, "cell bigint, product double"
        )
        totals = (
            partials_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
        )
        return totals.sort_by("cell")["product"].to_numpy().reshape(vectors.shape)

    return matmul


def _compute_top_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    size: int,
    count: int,
    block_size: int,
    atol: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest eigenvalues of a symmetric matrix and their eigenvectors.

    Uses block Krylov iteration. When the basis reaches ``BASIS_BLOCKS`` blocks, it restarts from
    the leading half of its Ritz vectors.
    """
    block, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(size, block_size)))
    basis = products = np.empty((size, 0))
    while True:
        basis, products = np.hstack([basis, block]), np.hstack(
            [products, matmul(block)]
        )
        eigenvalues, rotation = (
            arr[..., ::-1] for arr in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ rotation, products @ rotation
        residuals = (products - basis * eigenvalues)[:, :block_size]
        residual_norm = np.linalg.norm(residuals[:, :count])
        if (
            basis.shape[1] == size
            or residual_norm <= _TOLERANCE * abs(eigenvalues[0]) + atol
        ):
            return eigenvalues[:count], basis[:, :count]
        if basis.shape[1] >= BASIS_BLOCKS * block_size:
            basis, products = (
                arr[:, : BASIS_BLOCKS * block_size // 2] for arr in (basis, products)
            )
        block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
