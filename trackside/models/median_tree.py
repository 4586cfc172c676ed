"""A regression tree that predicts medians, for long-tailed targets.

Most delays are under a minute, but a few last hours. These outliers dominate a squared-error fit
and bias all other predictions. The tree is therefore fitted on an asinh-transformed target, and
each leaf predicts the median of the original target, which minimizes absolute error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import inf
from sys import float_info

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.histogram import histogram, quantile

# Bin edges for a delay in seconds: narrow around zero, with a bin for one-hour clock offsets.
DELAY_EDGES = (
    -60,
    -30,
    -10,
    10,
    30,
    60,
    90,
    120,
    180,
    240,
    300,
    420,
    600,
    900,
    1500,
    3300,
    4200,
)
# Bin edges for the hour of the day: night, the two peaks and the off-peak periods.
HOUR_EDGES = (6, 7, 9, 10, 15, 16, 18, 19, 21)

# Maps each feature column to its bin edges.
Features = Mapping[str, Sequence[float]]


def with_model_inputs(df: DataFrame, features: Features) -> DataFrame:
    """Add a model input column per feature, mapping nulls to -inf so they get their own bin."""
    return df.withColumns(
        {
            f"{name}_input": F.coalesce(F.col(name).cast("double"), F.lit(-inf))
            for name in features
        }
    )


def constant_model(estimate: float) -> PipelineModel:
    """Return a model that always predicts ``estimate``, for when training data is insufficient."""
    return PipelineModel([_build_estimate_transformer(f"{estimate!r}D")])


def _build_estimate_transformer(sql: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {sql} AS estimate FROM __THIS__")


def fit_median_tree(
    examples: DataFrame,
    features: Features,
    target: str,
    depth: int = 6,
    min_leaf_size: int = 25,
) -> PipelineModel:
    """Fit a model that adds an ``estimate`` of ``target`` (seconds) to ``with_model_inputs`` rows.

    With fixed bins the tree does not sample to choose its splits, so training is deterministic.
    """
    if examples.isEmpty():
        return constant_model(0.0)
    bin_cols = [f"{name}_bin" for name in features]
    labelled = examples.withColumn("label", F.round(16 * F.asinh(F.col(target) / 120)))
    tree = Pipeline(
        stages=[
            Bucketizer(
                inputCols=[f"{name}_input" for name in features],
                outputCols=bin_cols,
                splitsArray=[
                    [-inf, -float_info.max, *edges, inf] for edges in features.values()
                ],
            ),
            VectorAssembler(inputCols=bin_cols, outputCol="features"),
            DecisionTreeRegressor(
                maxDepth=depth, minInstancesPerNode=min_leaf_size, leafCol="leaf"
            ),
        ]
    ).fit(labelled)
    leaves = tree.transform(labelled).select("leaf", F.round(target).alias("target_s"))
    # Safe to collect: at most 2^depth rows.
    medians = (
        histogram(leaves, ["leaf"], "target_s").agg(quantile("target_s", 50)).collect()
    )
    map_entries = ", ".join(f"{leaf}D, {median}D" for leaf, median in sorted(medians))
    return PipelineModel(
        [*tree.stages, _build_estimate_transformer(f"map({map_entries})[leaf]")]
    )
