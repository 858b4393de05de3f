"""The churn model: labelled training rows, a logistic regression and stored scores.

Training rows are the stored features of past monthly snapshots, labelled by whether the
account churned in the 30 days that begin 5 days after the snapshot.  The model is
a Spark ML pipeline, so what is saved holds its inputs and their scaling as well.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakeshelf.config import ACCOUNT, Entity, to_datetime
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.catalog import CATALOG_SCHEMA, Feature, feature_rows
from lakeshelf.operators.fill import fillna_with, fills_from_catalog
from lakeshelf.operators.store import FeatureStore
from lakeshelf.plans.registry import FeatureRegistry
from lakeshelf.session import materialize
from lakeshelf.sources.files import read_source

LAST_TRAINING_SNAPSHOT = datetime(2021, 11, 1)
#: An account counts as churned if its event comes this long after the snapshot, up to HORIZON later.
GAP = timedelta(days=5)
HORIZON = timedelta(days=30)
INPUTS = ("txn_count_14d", "txn_count_30d", "txn_count_90d", "spend_14d", "spend_30d", "spend_90d", "distinct_merchants_90d")
#: Weight of the squared coefficients in the loss is half of this.
REGULARISATION = 0.01
SCORE = Feature("churn_score", "Probability that the account churns within 35 days", "risk", "double")


def months_before_events(events: DataFrame, kind: DataType, entity: Entity = ACCOUNT) -> DataFrame:
    """The distinct (id, first of a month, target_id) that lie a gap and up to a horizon before an event.

    Each event belongs to a few months only, so stored rows find their events by an equi-join.
    """
    idc, tsc = entity.id_column, entity.time_column
    at = F.col("event_time")
    months = F.sequence(F.trunc(at - F.lit(GAP + HORIZON), "month"), F.trunc(at - F.lit(GAP), "month"), F.expr("interval 1 month"))
    return (events.where(at.isNotNull() & F.col("target_id").isNotNull())
            .select(idc, "event_time", "target_id", F.explode(months.cast(f"array<{kind.simpleString()}>")).alias(tsc))
            .where((at >= F.col(tsc) + F.lit(GAP)) & (at < F.col(tsc) + F.lit(GAP + HORIZON)))
            .select(idc, tsc, "target_id").distinct())


def monthly_rows(rows: DataFrame, last: datetime, entity: Entity = ACCOUNT) -> DataFrame:
    """The rows whose snapshot is the first of a month at midnight, up to ``last``."""
    tsc = entity.time_column
    kind = rows.schema[tsc].dataType
    return rows.where((F.col(tsc) == F.trunc(tsc, "month").cast(kind)) & (F.col(tsc) <= time_literal(last, kind)))


def label_months(rows: DataFrame, events: DataFrame, target_id: str, last: datetime, name: str = "churned",
                 entity: Entity = ACCOUNT) -> DataFrame:
    """Rows at monthly snapshots up to ``last``, with 1 if the entity has the target soon after, else 0.

    Repeated events give one label.
    """
    kind = rows.schema[entity.time_column].dataType
    labels = (months_before_events(events.where(F.col("target_id") == target_id), kind, entity)
              .select(*entity.key, F.lit(1).alias(name)))
    return monthly_rows(rows, last, entity).join(labels, entity.key, "left").select(*rows.columns, F.coalesce(name, F.lit(0)).alias(name))


def churn_training_rows(store_rows: DataFrame, events: DataFrame, catalog: DataFrame, last: datetime = LAST_TRAINING_SNAPSHOT) -> DataFrame:
    """Labelled snapshots of all accounts, with the catalog's fill values for missing features."""
    features = [name for name in store_rows.columns if name not in ACCOUNT.key]
    return fillna_with(label_months(store_rows, events, "churn", last), fills_from_catalog(catalog, ACCOUNT.name, features))


def labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored monthly snapshot with complete labels, and whether the account churned soon after."""
    return churn_training_rows(*(read_source(spark, data_dir, name) for name in ("feature_store", "target_events", "feature_catalog")))


LABELLED_SNAPSHOTS_SQL = """
SELECT f.account_id, f."timestamp",
  coalesce(f.txn_count_14d, 0) AS txn_count_14d, coalesce(f.txn_count_30d, 0) AS txn_count_30d, coalesce(f.txn_count_90d, 0) AS txn_count_90d,
  CAST(coalesce(f.spend_14d, 0) AS DECIMAL(18,2)) AS spend_14d, CAST(coalesce(f.spend_30d, 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(f.spend_90d, 0) AS DECIMAL(18,2)) AS spend_90d, coalesce(f.distinct_merchants_90d, 0) AS distinct_merchants_90d,
  f.last_country, coalesce(f.channel_set_90d, []) AS channel_set_90d,
  CAST(EXISTS (SELECT 1 FROM target_events e WHERE e.account_id = f.account_id AND e.target_id = 'churn'
               AND e.event_time >= f."timestamp" + INTERVAL 5 DAY AND e.event_time < f."timestamp" + INTERVAL 35 DAY) AS INTEGER) AS churned
FROM feature_store f
WHERE f."timestamp" = date_trunc('month', f."timestamp") AND f."timestamp" <= TIMESTAMP '2021-11-01 00:00:00'
"""


def _inputs(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return rows.withColumns({name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in inputs})


def fit_model(training: DataFrame, inputs: Sequence[str] = INPUTS, label: str = "churned") -> PipelineModel:
    """A logistic regression on inputs divided by their standard deviation; nulls count as 0.

    It minimises the mean log loss plus 0.005 times the sum of squared coefficients.  Inputs that
    never vary get no weight.  If all labels are equal, every row scores that label.
    """
    rows = materialize(_inputs(training, inputs).select(F.col(label).cast("double").alias(label), *inputs))
    if rows.isEmpty():
        raise ValueError("no training rows: the store holds no monthly snapshot with complete labels")
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(inputs), outputCol="_inputs"),
        StandardScaler(inputCol="_inputs", outputCol="_scaled", withMean=False, withStd=True),
        LogisticRegression(featuresCol="_scaled", labelCol=label, probabilityCol="_probability", regParam=REGULARISATION,
                           elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10),
    ]).fit(rows)


def score_rows(model: PipelineModel, rows: DataFrame, name: str = SCORE.template, entity: Entity = ACCOUNT,
               kept: Sequence[str] = ()) -> DataFrame:
    """The key and score of each row, and the columns in ``kept``."""
    assembler, regression = model.stages[0], model.stages[-1]
    if regression.numClasses < 2:  # fitted on label 0 alone
        return rows.select(*entity.key, *kept, F.lit(0.0).alias(name))
    scored = model.transform(_inputs(rows.select(*entity.key, *kept, *assembler.getInputCols()), assembler.getInputCols()))
    return scored.select(*entity.key, *kept, vector_to_array("_probability")[1].alias(name))


@dataclass(frozen=True)
class ChurnRun:
    """What a run scores from, and where it keeps the model."""

    store: FeatureStore
    registry: FeatureRegistry
    events: DataFrame
    model_path: str


def score_churn(spark: SparkSession, run: ChurnRun, snapshot) -> PipelineModel:
    """Fit on past snapshots, save the model, and store a score for every account at ``snapshot``.

    Only snapshots whose labels were complete by then are trained on, so neither later
    rows nor later events change a score.  The score is registered as a feature of the account.
    """
    moment = to_datetime(snapshot)
    known = run.events.where(F.col("event_time") < time_literal(moment))
    model = fit_model(churn_training_rows(run.store.read(), known, run.registry.read(), moment - GAP - HORIZON))
    model.write().save(run.model_path)
    run.registry.tables.upsert(feature_rows(spark, ACCOUNT, [SCORE], (), datetime.now()), run.registry.identifier, CATALOG_SCHEMA,
                               materialized=True)
    run.store.merge(score_rows(model, run.store.read_at(moment)))
    return model
