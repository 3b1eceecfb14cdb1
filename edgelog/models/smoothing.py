"""Hierarchical smoothed means for categorical features of any cardinality.

Each group's mean is shrunk towards its parent group's, with stronger shrinkage for smaller
groups. Training is a single aggregation, and the model is kept as DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import Scratch


@dataclass(frozen=True)
class SmoothedMeans:
    """Target sums and counts per cell, where a cell is one combination of ``levels`` values."""

    cells: DataFrame
    levels: Sequence[str]
    overall_mean: float
    prior_weight: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        levels: Sequence[str],
        prior_weight: float,
    ) -> "SmoothedMeans":
        """Fit on ``levels``, coarsest first. ``prior_weight`` is the parent mean's pseudo-count."""
        cells = train_df.groupBy(*levels).agg(
            expr(f"sum(double({target})) AS sum"), count("*").alias("count")
        )
        cells, metrics = Scratch(train_df.sparkSession).save_and_measure(
            cells, mean=expr("try_divide(sum(sum), sum(count))")
        )
        return cls(cells, levels, metrics["mean"] or 0.0, prior_weight)

    def predict(
        self, df: DataFrame, output_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add the estimate column. Null is a category; unseen values use the parent's estimate."""
        join_keys = {}
        lookups = []
        estimate = f"{self.overall_mean}D"
        for depth in range(1, len(self.levels) + 1):
            key_col = f"cell_{depth}"
            sum_col = f"sum_{depth}"
            count_col = f"count_{depth}"
            join_keys[key_col] = struct(*self.levels[:depth])
            groups = self.cells.groupBy(join_keys[key_col].alias(key_col))
            level_stats = groups.agg(
                F.sum("sum").alias(sum_col), F.sum("count").alias(count_col)
            )
            lookups.append(Lookup(level_stats, key_col))
            estimate = f"""(coalesce({sum_col}, 0) + {self.prior_weight}D * {estimate})
                           / (coalesce({count_col}, 0) + {self.prior_weight}D)"""
        joined = join_lookups(df.withColumns(join_keys), *lookups, spread_by=spread_by)
        return joined.selectExpr(*df.columns, f"{estimate} AS {output_col}")
