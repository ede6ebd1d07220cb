"""Jobs that fit, log, bind and score models, and record training runs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.models import training as tr
from framewise.models.catalog import CatalogError, ModelCatalog, check_options, latest_versions
from framewise.session import work_dir
from framewise.sources.tables import read_table

# Model name the scoring and training jobs use when none is given.
DEFAULT_MODEL = "feature_regressor"

RUNS = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def open_catalog(spark: SparkSession, base_dir: str, catalog_dir: str | None = None) -> ModelCatalog:
    """A working catalog seeded from the stored ``model_versions`` table.

    With ``catalog_dir`` naming an existing catalog, that catalog is used as is.
    """
    if catalog_dir is not None:
        return ModelCatalog(spark, catalog_dir)
    return ModelCatalog.create(spark, work_dir(spark, "catalog"), read_table(spark, base_dir, "model_versions"))


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_rows")


def register_model_version(spark: SparkSession, base_dir: str, name: str = DEFAULT_MODEL, flavor: str = "tabular",
                           output_schema: str = "double", uri: str | None = None,
                           pre_processing: str | None = None, post_processing: str | None = None,
                           options: dict[str, str] | None = None, coefficients: list[float] | None = None,
                           intercept: float | None = None, catalog_dir: str | None = None) -> DataFrame:
    """Log a new numbered version of ``name``; returns the whole catalog after the append."""
    catalog = open_catalog(spark, base_dir, catalog_dir)
    catalog.log_model(name, flavor, output_schema, uri, pre_processing, post_processing, options,
                      coefficients, intercept)
    return catalog.versions()


def show_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named models (exact names) with their largest version's flavor, uri, schema and options."""
    return latest_versions(read_table(spark, base_dir, "model_versions"))


def _score_sql(spark: SparkSession, rows: DataFrame, function: str, view: str) -> DataFrame:
    rows.createOrReplaceTempView(view)
    return spark.sql(f"SELECT row_id, {function}(features) AS prediction FROM {view}")


def score_latest_model(spark: SparkSession, base_dir: str, name: str = DEFAULT_MODEL,
                       catalog_dir: str | None = None) -> DataFrame:
    """Bind ``name`` to its latest version and score every feature row through SQL."""
    catalog = open_catalog(spark, base_dir, catalog_dir)
    b = catalog.bind(name, name, replace=True)
    scored = _score_sql(spark, features(spark, base_dir), b.function, "feature_rows_to_score")
    return scored.withColumn("model_version", F.lit(b.model_version))


def score_latest_model_frame(spark: SparkSession, base_dir: str, name: str = DEFAULT_MODEL,
                             catalog_dir: str | None = None) -> DataFrame:
    """The DataFrame route of :func:`score_latest_model`: same rows, no SQL text."""
    catalog = open_catalog(spark, base_dir, catalog_dir)
    b = catalog.bind(name, name, replace=True)
    return features(spark, base_dir).select(
        "row_id", F.expr(b.score_sql()).alias("prediction"), F.lit(b.model_version).alias("model_version")
    )


def score_pinned_version(spark: SparkSession, base_dir: str, name: str = DEFAULT_MODEL, version: int = 4,
                         catalog_dir: str | None = None) -> DataFrame:
    """Score every feature row with exactly ``name`` version ``version``."""
    catalog = open_catalog(spark, base_dir, catalog_dir)
    b = catalog.bind(f"{name}_v{version}", name, version, replace=True)
    return features(spark, base_dir).select("row_id", F.expr(b.score_sql()).alias("prediction"))


def score_after_rebind(spark: SparkSession, base_dir: str, name: str = DEFAULT_MODEL, first_version: int = 1,
                       binding: str = "m", catalog_dir: str | None = None) -> DataFrame:
    """Score eval rows with ``binding`` on version ``first_version``, rebind it to the latest, score again."""
    catalog = open_catalog(spark, base_dir, catalog_dir)
    rows = tr.split_rows(features(spark, base_dir), "eval")
    first = catalog.bind(binding, name, first_version)
    before = rows.select("row_id", F.expr(first.score_sql()).alias("before"))
    try:
        catalog.bind(binding, name)
    except CatalogError:
        pass
    else:
        raise CatalogError(f"binding {binding!r} was rebound without replace=True")
    second = catalog.bind(binding, name, replace=True)
    after = _score_sql(spark, rows, second.function, "rebind_rows").withColumnRenamed("prediction", "after")
    return before.join(after, "row_id")


def score_features(spark: SparkSession, rows: DataFrame, base_dir: str, name: str = DEFAULT_MODEL,
                   catalog_dir: str | None = None) -> DataFrame:
    """Score a DataFrame of ``(i, features)`` with the latest ``name`` from a plain SQL query."""
    catalog = open_catalog(spark, base_dir, catalog_dir)
    b = catalog.bind(name, name, replace=True)
    rows.createOrReplaceTempView("generated_features")
    return spark.sql(f"SELECT i, {b.function}(features) AS prediction FROM generated_features")


def score_with_options(spark: SparkSession, base_dir: str, device: str = "cpu", batch_size: int = 32,
                       name: str = DEFAULT_MODEL, catalog_dir: str | None = None) -> DataFrame:
    """Score like :func:`score_latest_model` with device and batch size options set on the binding.

    The options are checked when binding (an unknown device or a batch size below
    1 fails); the linear scorer is a native expression, so neither changes a row.
    """
    options = {"device": str(device), "batch_size": str(batch_size)}
    check_options(options)
    catalog = open_catalog(spark, base_dir, catalog_dir)
    b = catalog.bind(name, name, replace=True, options=options)
    scored = _score_sql(spark, features(spark, base_dir), b.function, "feature_rows_with_options")
    return scored.withColumn("model_version", F.lit(b.model_version))


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.usable(tr.split_rows(features(spark, base_dir), "train"))


def _linear_row(spark: SparkSession, model: tr.LinearModel) -> DataFrame:
    return spark.createDataFrame(
        [Row(coefficients=model.coefficients, intercept=model.intercept, rows=model.rows)],
        "coefficients array<double>, intercept double, rows bigint",
    )


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary least squares with an intercept on the training rows, one row."""
    return _linear_row(spark, tr.fit_least_squares(_train(spark, base_dir)))


def fit_ridge(spark: SparkSession, base_dir: str, alpha: float = 0.5) -> DataFrame:
    """Least squares with an L2 penalty ``alpha`` on the weights, one row."""
    return _linear_row(spark, tr.fit_least_squares(_train(spark, base_dir), alpha))


def fit_logistic(spark: SparkSession, base_dir: str, c: float = 1.0) -> DataFrame:
    """Softmax classifier (L2, ``C``) fitted on training rows; class probabilities of eval rows."""
    train = tr.usable(tr.split_rows(features(spark, base_dir), "train"), need_label=False)
    model = tr.fit_softmax(train, c)
    evals = tr.usable(tr.split_rows(features(spark, base_dir), "eval"), need_label=False)
    return model.predict(evals).select("row_id", F.col("prediction").cast("int"), "probabilities")


def fit_nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: the mean training feature vector and the number of rows."""
    train = tr.usable(tr.split_rows(features(spark, base_dir), "train"), need_label=False)
    return tr.fit_centroids(train).select(F.col("klass").cast("int"), "centroid", F.col("rows").cast("long"))


def score_nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable eval row with the class of its nearest training centroid."""
    nearest = F.expr(tr.centroid_scorer(fit_nearest_centroid(spark, base_dir)))
    evals = tr.usable(tr.split_rows(features(spark, base_dir), "eval"), need_label=False)
    return evals.select("row_id", nearest.alias("_n")).select(
        "row_id", F.col("_n.klass").cast("int").alias("prediction"), F.col("_n.distance").alias("distance")
    )


def fit_random_forest(spark: SparkSession, base_dir: str, max_depth: int = 2, seed: int = 0,
                      trees: int = 100, function: str = "forest_classifier",
                      model_dir: str | None = None) -> DataFrame:
    """A seeded depth-2 forest fitted on training rows; eval rows scored through SQL.

    The fitted model is compiled into a SQL function named ``function`` (its
    node table becomes nested CASE expressions), so the forest scores in
    generated code and from SQL, like the linear models.
    """
    train = tr.usable(tr.split_rows(features(spark, base_dir), "train"), need_label=False)
    model = tr.fit_forest(train, max_depth, seed, trees)
    save_path = f"{(model_dir or work_dir(spark, 'models')).rstrip('/')}/{function}"
    body = tr.forest_scorer(spark, model, save_path)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function}(features ARRAY<DOUBLE>) "
        f"RETURNS STRUCT<prediction: INT, probabilities: ARRAY<DOUBLE>> RETURN {body}"
    )
    evals = tr.usable(tr.split_rows(features(spark, base_dir), "eval"), need_label=False)
    evals.createOrReplaceTempView("forest_eval_rows")
    return spark.sql(
        f"SELECT row_id, klass, p.prediction AS prediction, p.probabilities AS probabilities "
        f"FROM (SELECT row_id, klass, {function}(features) AS p FROM forest_eval_rows)"
    )


def _eval_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.usable(tr.split_rows(features(spark, base_dir), "eval"))


def evaluate_regression(spark: SparkSession, base_dir: str, alpha: float = 0.0) -> DataFrame:
    """``val_`` metrics of the least-squares fit (ridge when ``alpha`` > 0) on eval rows."""
    model = tr.fit_least_squares(_train(spark, base_dir), alpha)
    scored = _eval_rows(spark, base_dir).withColumn("prediction", model.predict("features"))
    return tr.regression_metrics(scored)


def evaluate_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """``val_`` accuracy, precision, recall and F1 of the nearest-centroid classifier."""
    scored = score_nearest_centroid(spark, base_dir)
    truth = features(spark, base_dir).select("row_id", "klass")
    return tr.classification_metrics(scored.join(truth, "row_id"))


def compare_model_versions(spark: SparkSession, base_dir: str, name: str = DEFAULT_MODEL, a: int = 4,
                           b: int | None = None, catalog_dir: str | None = None) -> DataFrame:
    """``val_`` metrics of two versions of ``name`` on the same eval rows, side by side.

    ``b`` defaults to the latest version. Rows without usable features or label
    are left out for both, so the two columns are comparable.
    """
    catalog = open_catalog(spark, base_dir, catalog_dir)
    first = catalog.bind(f"{name}_compare_a", name, a, replace=True)
    second = catalog.bind(f"{name}_compare_b", name, b, replace=True)
    rows = _eval_rows(spark, base_dir)
    ma = tr.regression_metrics(rows.withColumn("prediction", F.expr(first.score_sql())))
    mb = tr.regression_metrics(rows.withColumn("prediction", F.expr(second.score_sql())))
    return ma.withColumnRenamed("value", "value_a").join(mb.withColumnRenamed("value", "value_b"), "metric").select(
        "metric", F.lit(first.model_version).alias("version_a"), "value_a",
        F.lit(second.model_version).alias("version_b"), "value_b",
    )


def select_features(spark: SparkSession, base_dir: str, positions: tuple[int, ...] = (2,)) -> DataFrame:
    """Chosen 0-based positions of each feature vector (null past the end)."""
    picked = F.transform(F.array(*[F.lit(int(p)) for p in positions]), lambda p: F.get(F.col("features"), p))
    return features(spark, base_dir).select(
        "row_id", F.when(F.col("features").isNotNull(), picked).alias("selected"), "label"
    )


def tail_holdout(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` usable rows with the largest ``row_id`` are 'test', the rest 'train'.

    Whether the test rows are broadcast or shuffled is left to Spark, which knows their size.
    """
    rows = tr.usable(features(spark, base_dir)).select("row_id")
    test = rows.orderBy(F.col("row_id").desc()).limit(n).withColumn("_test", F.lit(True))
    return rows.join(test, "row_id", "left").select(
        "row_id", F.when(F.col("_test"), "test").otherwise("train").alias("role")
    )


def runs_table(spark: SparkSession, runs_dir: str) -> DataFrame:
    return spark.read.schema(RUNS).parquet(runs_dir)


def append_run(spark: SparkSession, runs_dir: str, experiment: str, params: dict[str, str],
               metrics: DataFrame) -> str:
    """Append one run row (parameters and a metric table) to the runs table; returns its id."""
    run_id = uuid.uuid4().hex
    started = dt.datetime.now(dt.timezone.utc)
    param_map = F.create_map(*[F.lit(x) for kv in sorted(params.items()) for x in kv])
    row = metrics.agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics")).select(
        F.lit(experiment).alias("experiment"),
        F.lit(run_id).alias("run_id"),
        F.lit(started).cast("timestamp").alias("started_at"),
        param_map.alias("params"),
        "metrics",
    )
    row.write.mode("append").parquet(runs_dir)
    return run_id


def record_training_run(spark: SparkSession, base_dir: str, alpha: float = 0.5, experiment: str = DEFAULT_MODEL,
                        runs_dir: str | None = None) -> DataFrame:
    """Fit ridge, evaluate it, and append the run (params and ``val_`` metrics) to the runs table."""
    runs_dir = runs_dir or work_dir(spark, "runs")
    metrics = evaluate_regression(spark, base_dir, alpha)
    run_id = append_run(spark, runs_dir, experiment, {"alpha": str(alpha)}, metrics)
    return runs_table(spark, runs_dir).where(F.col("run_id") == F.lit(run_id))


def fit_register_score_linear(spark: SparkSession, base_dir: str, name: str = DEFAULT_MODEL,
                              catalog_dir: str | None = None, runs_dir: str | None = None) -> DataFrame:
    """Fit OLS, record its metrics, log it as the next version of ``name``, bind and score eval rows in SQL."""
    runs_dir = runs_dir or work_dir(spark, "runs")
    model = tr.fit_least_squares(_train(spark, base_dir))
    scored = _eval_rows(spark, base_dir).withColumn("prediction", model.predict("features"))
    run_id = append_run(spark, runs_dir, name, {"alpha": "0.0"}, tr.regression_metrics(scored))
    catalog = open_catalog(spark, base_dir, catalog_dir)
    version = catalog.log_model(name, "tabular", "double", coefficients=model.coefficients,
                                intercept=model.intercept, run_id=run_id)
    b = catalog.bind(name, name, version, replace=True)
    rows = tr.split_rows(features(spark, base_dir), "eval")
    rows.createOrReplaceTempView("eval_feature_rows")
    return spark.sql(
        f"SELECT row_id, label, {b.function}(features) AS prediction, {version} AS model_version "
        "FROM eval_feature_rows"
    )


def fit_register_score_classifiers(spark: SparkSession, base_dir: str, catalog_dir: str | None = None,
                                   runs_dir: str | None = None) -> DataFrame:
    """Fit the centroid, softmax and forest classifiers, log each with its metrics, and score eval rows by name in SQL.

    Each model is stored as the SQL expression that it comes down to.
    """
    runs_dir = runs_dir or work_dir(spark, "runs")
    catalog = open_catalog(spark, base_dir, catalog_dir)
    train = tr.usable(tr.split_rows(features(spark, base_dir), "train"), need_label=False)
    rows = tr.split_rows(features(spark, base_dir), "eval")
    forest = tr.forest_scorer(spark, tr.fit_forest(train), f"{work_dir(spark, 'models')}/forest")
    fitted = [
        ("centroid", "int", {"metric": "euclidean"}, f"{tr.centroid_scorer(tr.fit_centroids(train))}.klass"),
        ("logistic", "float", {"C": "1.0"}, tr.softmax_scorer(tr.fit_softmax(train))),
        ("forest", "int", {"max_depth": "2", "seed": "0"}, f"{forest}.prediction"),
    ]
    calls = []
    for kind, returns, params, expression in fitted:
        name, expression = f"{kind}_classifier", f"CAST({expression} AS {returns})"
        scored = tr.usable(rows, need_label=False).select("klass", F.expr(expression).cast("int").alias("prediction"))
        run_id = append_run(spark, runs_dir, name, params, tr.classification_metrics(scored))
        version = catalog.log_model(name, "expression", returns, expression=expression, run_id=run_id)
        calls.append(f"{catalog.bind(name, name, version, replace=True).function}(features) AS {kind}")
    rows.createOrReplaceTempView("rows_to_classify")
    return spark.sql(f"SELECT row_id, klass, {', '.join(calls)} FROM rows_to_classify")
