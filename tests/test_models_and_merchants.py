"""The churn model, distributions, the merchant directory and features made from merchants."""

from collections import Counter
from datetime import datetime as d

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lakeshelf.config import ACCOUNT, MERCHANT, Settings
from lakeshelf.operators.running_totals import running_totals
from lakeshelf.operators.store import FeatureStore
from lakeshelf.plans import churn, distributions, merchants
from lakeshelf.plans.registry import FeatureRegistry
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (churn.labelled_snapshots, churn.LABELLED_SNAPSHOTS_SQL),
    (distributions.spend_ranks, distributions.SPEND_RANKS_SQL),
    (distributions.stored_feature_drift, distributions.STORED_FEATURE_DRIFT_SQL),
    (merchants.merchant_directory, merchants.MERCHANT_DIRECTORY_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_job_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_running_totals_carry_over_ranges(spark):
    rows = [(group, value, value % 7) for group, size in (("big", 3000), ("small", 3), ("one", 1)) for value in range(size)]
    frame = spark.createDataFrame(rows, "g string, v int, n long").repartition(4)
    found = running_totals(frame, ["g"], "v", ["n"])
    expected = {(g, v, n, sum(m for h, w, m in rows if h == g and w < v), sum(m for h, _, m in rows if h == g)) for g, v, n in rows if v % 500 < 3}
    assert expected <= set(map(tuple, found.collect())) and found.count() == len(rows)
    # A large group is cut into ranges: no window takes all of its rows.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "_range" in plan


def test_labels_keep_to_the_gap_and_horizon(spark):
    rows = spark.createDataFrame([(1, d(2021, 8, 1)), (1, d(2021, 9, 1)), (2, d(2021, 9, 1)), (3, d(2021, 9, 1)), (4, d(2021, 9, 2)),
                                  (5, d(2021, 12, 1)), (6, d(2021, 9, 1))], "account_id long, timestamp timestamp_ntz")
    events = spark.createDataFrame([
        (1, d(2021, 9, 5), "churn"), (2, d(2021, 9, 5, 23, 59), "churn"), (2, d(2021, 10, 6), "churn"), (3, d(2021, 9, 6), "churn"),
        (3, d(2021, 9, 6), "churn"), (6, d(2021, 10, 5, 23, 59), "churn"), (6, None, "churn"), (2, d(2021, 9, 9), "Churn"), (2, d(2021, 9, 9), None),
    ], "account_id long, event_time timestamp_ntz, target_id string")
    found = churn.label_months(rows, events, "churn", d(2021, 11, 1)).collect()
    assert {(r.account_id, r.timestamp.month, r.churned) for r in found} == {(1, 8, 0), (1, 9, 0), (2, 9, 0), (3, 9, 1), (6, 9, 1)}


def expected_scores(x, y, new):
    """The same minimum by Newton's method."""
    scale = x.std(axis=0, ddof=1)
    used = scale > 0
    x, new = (np.column_stack([np.ones(len(a)), a[:, used] / scale[used]]) for a in (x, new))
    penalty = np.diag([0.0] + [0.01] * int(used.sum()))
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ b)
    return 1 / (1 + np.exp(-new @ b))


def test_scores_are_the_minimum_and_the_model_is_saved(spark, work_dir):
    random = np.random.default_rng(3)
    x = random.gamma(2, [3, 400, 1, 1, 1, 1, 1], (400, 7)).round(1)
    x[:, 6] = 4  # never varies
    y = (random.random(400) < 1 / (1 + np.exp(x[:, 0] - 3))).astype(float)
    training = spark.createDataFrame([(*row, int(label)) for row, label in zip(x.tolist(), y)], [*churn.INPUTS, "churned"])
    model = churn.fit_model(training)
    model.write().save(f"{work_dir}/model")
    rows = spark.createDataFrame([(i, d(2022, 1, 1), *row) for i, row in enumerate(x[:50].tolist())],
                                 ["account_id", "timestamp", *churn.INPUTS])
    for fitted in (model, PipelineModel.load(f"{work_dir}/model")):
        scores = [r.churn_score for r in churn.score_rows(fitted, rows).orderBy("account_id").collect()]
        assert np.allclose(scores, expected_scores(x, y, x[:50]), rtol=1e-3)
    for label in (0, 1):
        same = churn.fit_model(training.withColumn("churned", training.churned * 0 + label))
        assert {r.churn_score for r in churn.score_rows(same, rows).collect()} == {float(label)}
    with pytest.raises(ValueError, match="no training rows"):
        churn.fit_model(training.limit(0))


def test_churn_run_stores_and_registers_scores(spark, work_dir):
    folder = data_dir("sf0.01")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    store = FeatureStore(spark, f"{work_dir}/store", ACCOUNT)
    store.create(read("feature_store"), materialized=True)
    registry = FeatureRegistry(spark, Settings(base_path=work_dir))
    registry.create(read("feature_catalog"), materialized=True)
    model = churn.score_churn(spark, churn.ChurnRun(store, registry, read("target_events"), f"{work_dir}/model"), "2022-01-01")
    rows = store.read_at("2022-01-01")
    assert rows.where("churn_score is null").count() == 0 and rows.count() == read("feature_store").where("timestamp = '2022-01-01'").count()
    assert registry.search(entity="account", templates=["churn_score"]).count() == 1
    training = churn.labelled_snapshots(spark, folder)
    means = churn.score_rows(model, training).agg({"churn_score": "avg"}).first()[0], training.agg({"churned": "avg"}).first()[0]
    assert means[0] == pytest.approx(means[1], rel=1e-4)


def test_drift_of_small_distributions(spark):
    months = [d(2021, 1, 1), d(2021, 3, 1), d(2021, 4, 1), d(2021, 5, 1)]
    values = [[1.0, 2.0, None], [1.0, 2.0, 2.0, 1.0], [5.0], [None]]
    rows = [(i, month, value) for month, found in zip(months, values) for i, value in enumerate(found)] + [(9, d(2021, 2, 2), 7.0)]
    found = distributions.feature_profiles(spark.createDataFrame(rows, "account_id long, timestamp timestamp_ntz, x double")).collect()
    assert {(r.timestamp.month, r.row_count, r.null_count, r.mean_value, r.drift) for r in found} == {
        (1, 3, 1, 1.5, None), (3, 4, 0, 1.5, 0.0), (4, 1, 0, 5.0, 1.0), (5, 1, 1, None, None)}


def test_merchant_names(spark):
    names = ["Café  X ", "Café X", "Bar", "Bar", " Bar\t", None, "  "]  # the first is in decomposed form
    rows = [(1, name, "5812", None) for name in names] + [(1, "Café X", "5811", None)]  # three times each: a tie
    rows += [(2, "  ", "1", d(2021, 1, 1)), (2, None, "0", d(2021, 1, 2)), (None, "No id", "1", None)]
    found = merchants.directory_of(spark.createDataFrame(rows, "merchant_id long, merchant_name string, mcc string, txn_time timestamp_ntz"))
    assert set(map(tuple, found.collect())) == {(1, "Bar", "5812", None, None), (2, None, "0", d(2021, 1, 1), d(2021, 1, 2))}


def test_account_risk_reads_stored_merchant_rates(spark, work_dir):
    folder = data_dir("sf0.01")
    stores = FeatureStore(spark, f"{work_dir}/merchants", MERCHANT), FeatureStore(spark, f"{work_dir}/accounts", ACCOUNT)
    merchants.store_merchant_risk(spark.read.parquet(f"{folder}/card_transactions.parquet"), *stores, d(2022, 1, 1))
    assert_same_rows(stores[1].read(), merchants.MERCHANT_RISK_SQL, folder)
    assert stores[0].read().where("decline_rate_90d between 0 and 1").count() == stores[0].read().count() > 0
    assert Counter(stores[0].read().dtypes)["decline_rate_90d", "double"] == 1
    with pytest.raises(ValueError, match="merchant and an account"):
        merchants.store_merchant_risk(None, *reversed(stores), d(2022, 1, 1))
