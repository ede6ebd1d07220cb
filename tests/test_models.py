import numpy as np
import pytest
from pyspark.sql import functions as F

from framewise.models import training as tr
from framewise.models.catalog import CatalogError, ModelCatalog
from framewise.plans import models as plans
from tests import oracles

POINTS = [((1.0, 1.0), 6.0), ((1.0, 2.0), 8.0), ((2.0, 2.0), 9.0), ((2.0, 3.0), 11.0)]


def _train(spark, points=POINTS):
    return spark.createDataFrame(
        [(i, list(x), y, int(y), "train") for i, (x, y) in enumerate(points)],
        "row_id long, features array<double>, label double, klass int, split string",
    )


def test_ols_recovers_exact_weights(spark):
    m = tr.fit_least_squares(_train(spark))
    assert np.allclose(m.coefficients, [1.0, 2.0]) and abs(m.intercept - 3.0) < 1e-9


def test_ridge_matches_closed_form(spark):
    m = tr.fit_least_squares(_train(spark), alpha=0.5)
    assert np.allclose(m.coefficients, [10 / 11, 18 / 11], atol=1e-9)
    assert abs(m.intercept - 85 / 22) < 1e-9
    assert abs(m.intercept + 3 * m.coefficients[0] + 5 * m.coefficients[1] - 14.772727) < 1e-6


def test_softmax_probabilities_match_independent_fit(spark):
    train = _train(spark)
    model = tr.fit_softmax(train, c=1.0)
    one = spark.createDataFrame([(0, [1.0, 1.0])], "row_id long, features array<double>")
    row = model.predict(one).collect()[0]
    assert row.prediction == 6
    assert np.allclose(row.probabilities, [0.4445, 0.2647, 0.1996, 0.0912], atol=1e-3)


def test_nearest_centroid_example(spark):
    pts = [((-1.0, -1.0), 1.0), ((-2.0, -1.0), 1.0), ((-3.0, -2.0), 1.0),
           ((1.0, 1.0), 2.0), ((2.0, 1.0), 2.0), ((3.0, 2.0), 2.0)]
    cents = tr.fit_centroids(_train(spark, pts))
    scorer = F.expr(tr.centroid_scorer(cents))
    one = spark.createDataFrame([(0, [0.8, -1.0]), (1, None), (2, [1.0, None])], "row_id long, features array<double>")
    got = {r.row_id: r.n for r in one.select("row_id", scorer.alias("n")).collect()}
    assert got[0].klass == 2 and abs(got[0].distance - 6.884444) < 1e-5
    assert got[1] is None and got[2] is None


def test_fit_linear_matches_numpy(spark, sf001):
    got = plans.fit_linear(spark, sf001).collect()[0]
    fr = oracles.load(sf001, "feature_rows")
    ok = fr[(fr.split == "train") & fr.label.notna() & fr.features.map(
        lambda f: isinstance(f, (list, np.ndarray)) and len(f) == 4 and all(v is not None and not np.isnan(v) for v in f))]
    x = np.vstack(ok.features.map(lambda f: np.asarray(f, dtype=float)))
    a = np.hstack([x, np.ones((len(x), 1))])
    sol, *_ = np.linalg.lstsq(a, ok.label.to_numpy(float), rcond=None)
    assert got.rows == len(ok)
    assert np.allclose(got.coefficients, sol[:4], atol=1e-8) and abs(got.intercept - sol[4]) < 1e-8


def test_scoring_sql_and_dataframe_agree_and_nulls(spark, sf001):
    a = plans.score_latest_model(spark, sf001)
    b = plans.score_latest_model_frame(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("model_version").distinct().collect()[0][0] == 7
    fr = oracles.load(sf001, "feature_rows")
    bad = fr.features.map(lambda f: not isinstance(f, (list, np.ndarray)) or len(f) != 4 or any(v is None or np.isnan(v) for v in f))
    assert a.where("prediction IS NULL").count() == int(bad.sum())


def test_rebind_requires_replace(spark, sf001, scratch_dir):
    cat = ModelCatalog.create(spark, scratch_dir, plans.read_table(spark, sf001, "model_versions"))
    cat.bind("m", "feature_regressor", 1)
    with pytest.raises(CatalogError):
        cat.bind("m", "feature_regressor")
    assert cat.bind("m", "feature_regressor", replace=True).model_version == 7
    with pytest.raises(CatalogError):
        cat.bind("r", "ridge_regressor", 2)  # artifact without parameters
    with pytest.raises(CatalogError):
        cat.bind("x", "no_such_model")


def test_register_appends_next_version(spark, sf001, scratch_dir):
    cat = ModelCatalog.create(spark, scratch_dir, plans.read_table(spark, sf001, "model_versions"))
    assert cat.log_model("feature_regressor", "tabular", "double") == 8
    assert cat.log_model("feature_regressor", "tabular", "double") == 9
    assert cat.log_model("Feature_Regressor ", "tabular", "double") == 2
    assert cat.log_model("brand_new", "tabular", "double") == 1
    assert cat.versions().count() == 18 + 4


def test_options_are_checked_and_do_not_change_rows(spark, sf001):
    base = plans.score_latest_model(spark, sf001)
    for size in (1, 7, 1000):
        got = plans.score_with_options(spark, sf001, batch_size=size)
        assert got.exceptAll(base).count() == 0
    with pytest.raises(CatalogError):
        plans.score_with_options(spark, sf001, device="cuda:0")
    with pytest.raises(CatalogError):
        plans.score_with_options(spark, sf001, batch_size=0)


def test_classifier_metrics_by_hand(spark):
    rows = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)], "klass int, prediction int")
    m = {r.metric: r.value for r in tr.classification_metrics(rows).collect()}
    # class 0: p=1, r=2/3; class 1: p=1/3, r=1; class 2: p=0, r=0
    f0, f1 = 2 * (2 / 3) / (1 + 2 / 3), 2 * (1 / 3) / (4 / 3)
    assert abs(m["val_accuracy_score"] - 0.6) < 1e-12
    assert abs(m["val_precision_score"] - (3 * 1 + 1 * (1 / 3)) / 5) < 1e-12
    assert abs(m["val_f1_score"] - (3 * f0 + 1 * f1) / 5) < 1e-12


def test_tail_holdout_and_selection(spark, sf001):
    roles = plans.tail_holdout(spark, sf001, n=20)
    test_ids = sorted(r.row_id for r in roles.where("role = 'test'").collect())
    all_ids = sorted(r.row_id for r in roles.collect())
    assert test_ids == all_ids[-20:]
    sel = plans.select_features(spark, sf001, positions=(2, 9)).where("selected IS NOT NULL").first()
    assert sel.selected[1] is None


def test_record_run_appends(spark, sf001, scratch_dir):
    a = plans.record_training_run(spark, sf001, runs_dir=scratch_dir).collect()[0]
    plans.record_training_run(spark, sf001, runs_dir=scratch_dir)
    assert plans.runs_table(spark, scratch_dir).count() == 2
    assert a.params == {"alpha": "0.5"} and set(a.metrics) == {
        "val_mean_absolute_error", "val_mean_squared_error", "val_root_mean_squared_error", "val_r2_score", "val_score"}


def test_predict_helper_matches_sql(spark, sf001, scratch_dir):
    from framewise.models.catalog import predict

    cat = ModelCatalog.create(spark, scratch_dir)
    version = cat.log_model("toy", "tabular", "double", coefficients=[1.0, 2.0, 0.0, 0.0], intercept=3.0)
    b = cat.bind("toy", "toy")
    rows = spark.createDataFrame([(1, [1.0, 1.0, 0.0, 0.0]), (2, None)], "row_id long, features array<double>")
    got = {r.row_id: r.prediction for r in predict(rows, b).collect()}
    rows.createOrReplaceTempView("toy_rows")
    sql = {r.row_id: r.p for r in spark.sql("SELECT row_id, toy(features) AS p FROM toy_rows").collect()}
    assert version == 1 and got == sql == {1: 6.0, 2: None}


def test_forest_sql_matches_spark_ml(spark, sf001, scratch_dir):
    from pyspark.ml.functions import array_to_vector, vector_to_array

    train = tr.usable(tr.split_rows(plans.features(spark, sf001), "train"), need_label=False)
    model = tr.fit_forest(train, max_depth=2, seed=0, trees=25)
    body = tr.forest_scorer(spark, model, f"{scratch_dir}/forest")
    evals = tr.usable(tr.split_rows(plans.features(spark, sf001), "eval"), need_label=False)
    mine = evals.select("row_id", F.expr(body).alias("p")).select("row_id", "p.prediction", "p.probabilities")
    theirs = model.transform(evals.withColumn("_x", array_to_vector("features"))).select(
        "row_id", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").alias("probabilities"))
    a = {r.row_id: r for r in mine.collect()}
    b = {r.row_id: r for r in theirs.collect()}
    assert a.keys() == b.keys() and len(a) > 100
    for k in a:
        assert a[k].prediction == b[k].prediction
        assert np.allclose(a[k].probabilities, b[k].probabilities, atol=1e-12)


def test_fit_random_forest_scores_through_sql(spark, sf001):
    got = plans.fit_random_forest(spark, sf001, trees=10)
    assert got.count() > 0 and got.where("prediction IS NULL").count() == 0
    assert spark.sql("SELECT forest_classifier(array(0D, 0D, 0D, 0D)).prediction AS p").first().p is not None


def test_writers_at_the_same_time_get_different_versions(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    from framewise.models.catalog import ModelCatalog

    catalog = ModelCatalog.create(spark, f"{scratch_dir}/catalog")
    with ThreadPoolExecutor(6) as pool:
        numbers = list(pool.map(lambda i: catalog.log_model("m", "tabular", "double", coefficients=[float(i)], intercept=0.0), range(6)))
    assert sorted(numbers) == [1, 2, 3, 4, 5, 6]
    assert {r.version: r.coefficients[0] for r in catalog.versions().collect()} == {v: float(i) for i, v in enumerate(numbers)}
