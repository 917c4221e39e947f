"""Per-group ordinary least squares, solved from aggregated moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import has_multiple_values
from tablewright.operators.grouping import drop_null_keys


def least_squares(
    df: DataFrame,
    target: str,
    regressors: Sequence[str],
    by: Sequence[str] = (),
    max_collinearity: float = 0.999999,
) -> DataFrame:
    """Fit a linear model per group, returning ``n_rows``, ``intercept`` and ``coef_<regressor>``.

    Rows with a null target or regressor are ignored. The fit is null if a regressor is constant,
    or if the preceding regressors explain more than ``max_collinearity`` of its variance. Rows are
    aggregated to covariances before the shuffle, so groups can be of any size.
    """
    variables = [*regressors, target]
    row_indices = range(len(regressors))
    column_indices = range(len(variables))

    def get_entry(row: int, column: int) -> Column:
        return F.col(f"_entry_{row}_{column}")

    equations = (
        drop_null_keys(df, variables)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.avg(variables[c]).alias(f"_mean_{c}") for c in column_indices),
            *(
                F.when(has_multiple_values(name), F.var_pop(name)).alias(
                    f"_variance_{r}"
                )
                for r, name in enumerate(regressors)
            ),
            *(
                F.covar_pop(variables[r], variables[c]).alias(f"_entry_{r}_{c}")
                for r in row_indices
                for c in column_indices
            ),
        )
    )
    # Gauss-Jordan elimination on the normal equations. A null pivot makes every coefficient null.
    for step in row_indices:
        residual_variance = get_entry(step, step)
        min_variance = (1 - max_collinearity) * F.col(f"_variance_{step}")
        pivot = F.when(residual_variance >= min_variance, residual_variance)
        updates = {}
        for c in column_indices[step + 1 :]:
            scaled = F.try_divide(get_entry(step, c), pivot)
            for r in row_indices:
                reduced = (
                    scaled
                    if r == step
                    else get_entry(r, c) - get_entry(r, step) * scaled
                )
                updates[f"_entry_{r}_{c}"] = reduced
        equations = equations.withColumns(updates)

    coefficients = [get_entry(r, column_indices[-1]) for r in row_indices]
    mean_contribution = sum(coefficients[r] * F.col(f"_mean_{r}") for r in row_indices)
    return equations.select(
        *by,
        "n_rows",
        (F.col(f"_mean_{column_indices[-1]}") - mean_contribution).alias("intercept"),
        *(value.alias(f"coef_{name}") for name, value in zip(regressors, coefficients)),
    )
