"""Additive models with per-category coefficients, fitted from a single scan.

The scan aggregates the cross-products of all variables for each combination of categories. Factors
are then fitted in order, with one ridge regression per category on the residuals of the earlier
factors. Coefficients are stored in DataFrames, so categories can have any cardinality and values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from farehouse.operators.lookup import lookup
from farehouse.sources.scratch import materialize


@dataclass(frozen=True)
class Factor:
    """A categorical factor with one coefficient per term and category, including null.

    `code` is the SQL expression for the category. `priors` maps each SQL term to its ridge penalty,
    expressed as a number of pseudo-observations of value 1 that shrink its coefficient towards 0.
    Rare categories stay close to the earlier factors' prediction, and unseen ones add nothing.
    """

    name: str
    code: str
    priors: Mapping[str, float]

    @property
    def key(self) -> str:
        return f"{self.name}_code"


def global_factor(priors: Mapping[str, float] | None = None) -> Factor:
    """Build a factor with a global intercept and these terms. Every regression starts with it."""
    return Factor("overall", "true", {"1": 1e-6, **(priors or {})})


@dataclass(frozen=True)
class Regression:
    """A regression spec, fitted on rows matching `condition`, where all values must be finite."""

    name: str
    target: str
    factors: Sequence[Factor]
    condition: str = "true"

    @property
    def values(self) -> list[str]:
        terms = (term for factor in self.factors for term in factor.priors)
        return [*dict.fromkeys(terms), self.target]

    def product(self, left: str, right: str) -> str:
        """Return the name of the column that holds the sum of `left * right`."""
        return "{}_{}_{}".format(
            self.name, *sorted(map(self.values.index, (left, right)))
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model, with one table of categories and their `weights` per factor."""

    factors: Sequence[Factor]
    tables: Sequence[DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`, which is null if there was no training data."""
        for i, (factor, table) in enumerate(
            zip(self.factors, self.tables, strict=True)
        ):
            effect = _weighted_sum_sql(list(factor.priors))
            prediction = (
                f"{output_col} + IF(weights IS NULL, 0, {effect})" if i else effect
            )
            keyed = df.withColumn(factor.key, F.expr(factor.code))
            joined = lookup(keyed, table, [factor.key], nulls_match=True)
            df = joined.withColumn(output_col, F.expr(prediction)).drop(
                factor.key, "weights"
            )
        return df


def compute_sufficient_stats(df: DataFrame, *regressions: Regression) -> DataFrame:
    """Aggregate the sufficient statistics that `fit_additive` needs for the given regressions."""
    key_exprs = {
        factor.key: factor.code for spec in regressions for factor in spec.factors
    }
    sums = (
        F.expr(
            f"sum(IF({spec.name}_counts, double({a}) * ({b}), NULL)) AS {spec.product(a, b)}"
        )
        for spec in regressions
        for a, b in combinations_with_replacement(spec.values, 2)
    )
    training_flags = {
        f"{spec.name}_counts": F.expr(spec.condition) for spec in regressions
    }
    return materialize(
        df.withColumns(training_flags)
        .filter(" OR ".join(training_flags))
        .groupBy(*(F.expr(expr).alias(key) for key, expr in key_exprs.items()))
        .agg(*sums)
    )


def fit_additive(sums: DataFrame, regression: Regression) -> AdditiveModel:
    """Fit the factors in order, using the output of `compute_sufficient_stats`."""
    product = regression.product
    target = regression.target
    tables = []
    residual_stats = sums.filter(isnotnull(product(target, target)))
    for factor in regression.factors:
        terms = list(factor.priors)
        equations = [[f"sum({product(a, b)})" for b in (*terms, target)] for a in terms]
        for i, prior in enumerate(factor.priors.values()):
            # Relative jitter keeps collinear terms solvable when the sums far exceed the priors.
            equations[i][i] = f"({equations[i][i]} * (1 + 1e-10D) + {prior}D)"
        weights = F.expr(
            f"array({', '.join(_gaussian_elimination_sql(equations))})"
        ).alias("weights")
        tables.append(materialize(residual_stats.groupBy(factor.key).agg(weights)))
        if len(tables) < len(regression.factors):
            explained = {
                product(value, target): _weighted_sum_sql(
                    [product(value, term) for term in terms]
                )
                for value in regression.values[:-1]
            }
            residual_stats = lookup(
                residual_stats, tables[-1], [factor.key], nulls_match=True
            )
            residual_stats = residual_stats.withColumns(
                {
                    name: F.expr(f"{name} - ({effect})")
                    for name, effect in explained.items()
                }
            ).drop("weights")
    return AdditiveModel(regression.factors, tables)


def _weighted_sum_sql(values: Sequence[str]) -> str:
    return " + ".join(f"weights[{i}] * ({value})" for i, value in enumerate(values))


def _gaussian_elimination_sql(equations: list[list[str]]) -> list[str]:
    """Build SQL expressions that solve a small linear system, given its augmented matrix."""
    if not equations:
        return []
    (pivot, *pivot_row), *other_rows = equations
    solved = _gaussian_elimination_sql(
        [
            [f"({b} - {row[0]} / {pivot} * {a})" for a, b in zip(pivot_row, row[1:])]
            for row in other_rows
        ]
    )
    known_terms = "".join(
        f" - {coef} * {value}" for coef, value in zip(pivot_row, solved)
    )
    return [f"(({pivot_row[-1]}{known_terms}) / {pivot})", *solved]
