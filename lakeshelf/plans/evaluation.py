"""How well features and models tell the accounts with a target event from the rest.

The measure is the area under the ROC curve (AUC): the share of pairs of a positive and a
negative row in which the positive one has the greater value, equal values
counting half.  No pairs are formed and no group is sorted in one task: rows are
counted by value, and the counts of smaller values are carried along.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeshelf.config import ACCOUNT, Entity
from lakeshelf.functions.joins import join_dimension
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.running_totals import running_totals
from lakeshelf.plans.churn import (
    GAP, HORIZON, LAST_TRAINING_SNAPSHOT, SCORE, churn_training_rows, fit_model, months_before_events, monthly_rows, score_rows,
)
from lakeshelf.session import materialize
from lakeshelf.sources.files import read_source

BACKTEST_SNAPSHOTS = (datetime(2021, 9, 1), datetime(2021, 10, 1), datetime(2021, 11, 1))


def _whole(value: Column | str) -> Column:
    """A whole number with room for products of row counts."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def auc_of(positives: Column, all_rows: Column, doubled_ranks: Column) -> Column:
    """The AUC from sums over one group; null without positives or without negatives.

    ``doubled_ranks`` sums, over the positive rows, twice the number of rows with a smaller value plus
    the number with an equal one.  The pairs among the positives themselves are taken off again.
    """
    pairs = 2.0 * positives.cast("double") * (all_rows - positives).cast("double")
    return F.when((positives > 0) & (all_rows > positives), (doubled_ranks - _whole(positives) * _whole(positives)).cast("double") / pairs)


def feature_power(rows: DataFrame, events: DataFrame, targets: DataFrame, last: datetime = LAST_TRAINING_SNAPSHOT,
                  features: Sequence[str] | None = None, entity: Entity = ACCOUNT) -> DataFrame:
    """(target_id, feature, positive_count, negative_count, auc) for every target and numeric feature.

    Only rows at monthly snapshots up to ``last`` count.  A row is positive for a target with an event soon after
    the snapshot, in the span that churn labels use.  Rows without a value are left out of that feature.
    Values are ranked once for all targets, so the work does not grow with targets times rows.
    """
    features = features or [f.name for f in rows.schema.fields if isinstance(f.dataType, NumericType) and f.name not in entity.key]
    inexact = any(rows.schema[name].dataType.simpleString() in ("double", "float") for name in features)
    kind = "double" if inexact else "decimal(38,6)"
    monthly = monthly_rows(rows, last, entity)
    known = targets.where("target_id is not null").select("target_id").distinct()
    labels = join_dimension(months_before_events(events, rows.schema[entity.time_column].dataType, entity), known, "target_id", "left_semi")

    def by_value(frame: DataFrame, *keys: str) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast(kind).alias("value")) for name in features]))
        return (frame.select(*keys, values.alias("_v")).where("_v.value is not null")
                .groupBy(*keys, "_v.feature", "_v.value").agg(F.count("*").alias("n")))

    ranked = running_totals(by_value(monthly), ["feature"], "value", ["n"])
    positive = by_value(monthly.join(labels, entity.key), "target_id").withColumnRenamed("n", "positives")
    sums = positive.join(ranked, ["feature", "value"]).groupBy("target_id", "feature").agg(
        F.sum("positives").alias("positives"), F.sum(_whole("positives") * _whole(2 * F.col("n_below") + F.col("n"))).alias("ranks"))
    sizes = monthly.agg(*[F.count(name).alias(name) for name in features]).unpivot([], list(features), "feature", "rows")
    every = known.select("target_id", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    positives = F.coalesce("positives", F.lit(0))
    return every.join(sizes, "feature").join(sums, ["target_id", "feature"], "left").select(
        "target_id", "feature", positives.alias("positive_count"), (F.col("rows") - positives).alias("negative_count"),
        auc_of(positives, F.col("rows"), F.col("ranks")).alias("auc"))


def stored_feature_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each stored numeric feature alone announces each target."""
    return feature_power(*(read_source(spark, data_dir, name) for name in ("feature_store", "target_events", "target_types")))


STORED_FEATURE_POWER_SQL = """
WITH f AS (
  SELECT * FROM feature_store WHERE "timestamp" = date_trunc('month', "timestamp") AND "timestamp" <= TIMESTAMP '2021-11-01 00:00:00'
), labelled AS (
  SELECT t.target_id, f.*, EXISTS (
    SELECT 1 FROM target_events e WHERE e.account_id = f.account_id AND e.target_id = t.target_id
    AND e.event_time >= f."timestamp" + INTERVAL 5 DAY AND e.event_time < f."timestamp" + INTERVAL 35 DAY) AS positive
  FROM f CROSS JOIN (SELECT DISTINCT target_id FROM target_types WHERE target_id IS NOT NULL) t
), long AS (
  UNPIVOT (SELECT target_id, positive, CAST(txn_count_14d AS DECIMAL(38,2)) AS txn_count_14d, CAST(txn_count_30d AS DECIMAL(38,2)) AS txn_count_30d,
                  CAST(txn_count_90d AS DECIMAL(38,2)) AS txn_count_90d, CAST(spend_14d AS DECIMAL(38,2)) AS spend_14d,
                  CAST(spend_30d AS DECIMAL(38,2)) AS spend_30d, CAST(spend_90d AS DECIMAL(38,2)) AS spend_90d,
                  CAST(distinct_merchants_90d AS DECIMAL(38,2)) AS distinct_merchants_90d FROM labelled)
  ON COLUMNS(* EXCLUDE (target_id, positive)) INTO NAME feature VALUE v
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY target_id, feature ORDER BY v) + (count(*) OVER (PARTITION BY target_id, feature, v) - 1) / 2.0 AS place FROM long
)
SELECT target_id, feature, count(*) FILTER (WHERE positive) AS positive_count, count(*) FILTER (WHERE NOT positive) AS negative_count,
  CASE WHEN bool_or(positive) AND bool_or(NOT positive)
       THEN (sum(place) FILTER (WHERE positive) - count(*) FILTER (WHERE positive) * (count(*) FILTER (WHERE positive) + 1) / 2.0)
            / (count(*) FILTER (WHERE positive) * count(*) FILTER (WHERE NOT positive)) END AS auc
FROM ranked GROUP BY target_id, feature
"""


def judged_scores(scored: DataFrame, group: str, score: str = SCORE.template, label: str = "churned") -> DataFrame:
    """Per group: scored rows, rows with label 1, the sum of the scores, and the AUC."""
    counts = scored.groupBy(group, score).agg(F.count("*").alias("n"), F.sum(label).alias("positives"))
    ranked = running_totals(counts, [group], score, ["n"])
    sums = ranked.groupBy(group).agg(
        F.sum("n").alias("scored_count"), F.sum("positives").alias("churned_count"), F.sum(F.col("n") * F.col(score)).alias("predicted_churned"),
        F.sum(_whole("positives") * _whole(2 * F.col("n_below") + F.col("n"))).alias("ranks"))
    return sums.withColumn("auc", auc_of(F.col("churned_count"), F.col("scored_count"), F.col("ranks"))).drop("ranks")


def backtest_churn(rows: DataFrame, events: DataFrame, catalog: DataFrame, snapshots: Sequence[datetime]) -> DataFrame:
    """One row per snapshot that has rows to train on and to score: what the churn model would have said then.

    Each snapshot's model is fitted only on rows whose labels were complete at that time, and scores
    the labelled rows of the snapshot itself.
    """
    time = F.col(ACCOUNT.time_column)
    labelled = materialize(churn_training_rows(rows, events, catalog, max(snapshots)))
    scored, trained = [], []
    sizes = {row[0]: row[1] for row in labelled.groupBy(time).count().collect()}  # one row a month
    for snapshot in snapshots:
        known = snapshot - GAP - HORIZON
        size = sum(count for moment, count in sizes.items() if moment <= known)
        if not size or snapshot not in sizes:
            continue
        model = fit_model(labelled.where(time <= time_literal(known)))
        scored.append(score_rows(model, labelled.where(time == time_literal(snapshot)), kept=("churned",)))
        trained.append((snapshot, size))
    counts = rows.sparkSession.createDataFrame(trained, "timestamp timestamp_ntz, train_count bigint")
    if not scored:
        return counts.selectExpr("*", "0L scored_count", "0L churned_count", "0D predicted_churned", "0D auc")
    return counts.join(judged_scores(reduce(DataFrame.unionByName, scored), "timestamp"), "timestamp").select(
        "timestamp", "train_count", "scored_count", "churned_count", "predicted_churned", "auc")


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model judged on three past months."""
    inputs = (read_source(spark, data_dir, name) for name in ("feature_store", "target_events", "feature_catalog"))
    return backtest_churn(*inputs, BACKTEST_SNAPSHOTS)
