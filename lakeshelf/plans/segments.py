"""Behaviour groups: accounts sorted into a few groups of similar stored features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.config import ACCOUNT, to_datetime
from lakeshelf.operators.catalog import CATALOG_SCHEMA, Feature, feature_rows
from lakeshelf.operators.store import FeatureStore
from lakeshelf.plans.churn import INPUTS
from lakeshelf.plans.registry import FeatureRegistry
from lakeshelf.session import materialize

GROUP = Feature("behaviour_group", "Group of accounts with similar behaviour, 1 being the largest", "segment", "int")
GROUPS = 5
#: Starts with different seeds; the closest grouping is kept.
STARTS = 12


def damped(rows: DataFrame, inputs: Sequence[str] = INPUTS) -> DataFrame:
    """The key and inputs of each row, nulls as 0 and large values drawn in by a logarithm that keeps the sign."""
    values = {name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in inputs}
    return rows.select(*ACCOUNT.key, *[(F.signum(value) * F.log1p(F.abs(value))).alias(name) for name, value in values.items()])


def fit_groups(rows: DataFrame, groups: int = GROUPS, inputs: Sequence[str] = INPUTS) -> PipelineModel:
    """Scaling and centres of the closest grouping found for damped rows.

    Inputs are divided by their standard deviation over all rows; one that never varies becomes 0
    everywhere and so plays no part.  With fewer different rows than groups, each of them is a centre.
    """
    if rows.isEmpty():
        raise ValueError("no rows to group")
    scaling = Pipeline(stages=[VectorAssembler(inputCols=list(inputs), outputCol="_inputs"),
                               StandardScaler(inputCol="_inputs", outputCol="_scaled", withMean=False, withStd=True)]).fit(rows)
    # Equal rows are one point with their number as its weight.
    points = materialize(scaling.transform(rows.groupBy(*inputs).agg(F.count("*").cast("double").alias("_weight"))).select("_scaled", "_weight"))
    different = points.limit(10 * groups).count()
    if different == 1:  # two centres are the fewest that can be fitted, so a lone point gets a neighbour that no row is near
        beside = F.udf(lambda point: Vectors.dense(point.toArray() + 1), VectorUDT())
        points, different = materialize(points.union(points.select(beside("_scaled"), "_weight"))), 2
    # Few points are drawn as they are; the parallel search for starts could find fewer than are needed.
    start = "random" if different < 10 * groups else "k-means||"
    fits = (KMeans(k=min(groups, different), featuresCol="_scaled", predictionCol="_group", weightCol="_weight", initMode=start, initSteps=5,
                   seed=seed, maxIter=200, tol=1e-6).fit(points) for seed in range(STARTS if different > groups else 1))
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return PipelineModel([*scaling.stages, best])


@dataclass(frozen=True)
class GroupingRun:
    """Where a run reads features and stores groups, and where it keeps the model and the groups' profiles."""

    store: FeatureStore
    registry: FeatureRegistry
    model_path: str
    profile_path: str


def group_accounts(spark: SparkSession, run: GroupingRun, snapshot) -> PipelineModel:
    """Store the behaviour group of every account at ``snapshot`` and write each group's size and mean features.

    Groups are numbered by size.  The model is saved with the number of each centre in the
    profile (``_group`` is the centre), so later snapshots can be assigned to the same groups.
    """
    stored = run.store.read_at(to_datetime(snapshot))
    model = fit_groups(damped(stored))
    assigned = materialize(model.transform(damped(stored)).select(*ACCOUNT.key, "_group"))
    sizes = sorted(assigned.groupBy("_group").count().collect(), key=lambda row: (-row["count"], row["_group"]))
    numbers = spark.createDataFrame([(row["_group"], place) for place, row in enumerate(sizes, 1)], f"_group int, {GROUP.template} int")
    grouped = materialize(assigned.join(F.broadcast(numbers), "_group"))
    model.write().save(run.model_path)
    (grouped.join(stored, ACCOUNT.key).groupBy(GROUP.template, "_group")
     .agg(F.count("*").alias("accounts"), *[F.avg(name).alias(f"mean_{name}") for name in INPUTS])
     .write.parquet(run.profile_path))
    run.registry.tables.upsert(feature_rows(spark, ACCOUNT, [GROUP], (), datetime.now()), run.registry.identifier, CATALOG_SCHEMA,
                               materialized=True)
    run.store.merge(grouped.select(*ACCOUNT.key, GROUP.template), materialized=True)
    return model
