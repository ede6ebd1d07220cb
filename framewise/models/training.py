"""Distributed model fitting on feature rows ``(row_id, features, label, klass, split)``.

Rows with a missing, short or holed feature array are left out of training and
scoring. Least squares and softmax fits use Spark ML; the nearest-centroid model
is a grouped mean. Fitted parameters are small and are returned to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.models.expressions import features_ok_sql, linear_sql, nearest_centroid_sql, softmax_sql

# Length of a usable feature vector.
N_FEATURES = 4


def usable(df: DataFrame, n: int = N_FEATURES, need_label: bool = True) -> DataFrame:
    """Rows whose features have exactly ``n`` non-null values (and a label, when asked)."""
    out = df.where(F.expr(features_ok_sql("features", n)))
    return out.where(F.col("label").isNotNull()) if need_label else out


def split_rows(df: DataFrame, split: str) -> DataFrame:
    return df.where(F.col("split") == F.lit(split))


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("_x", array_to_vector(F.col("features")))


@dataclass
class LinearModel:
    coefficients: list[float]
    intercept: float
    rows: int

    def predict(self, features: Column | str = "features") -> Column:
        name = features if isinstance(features, str) else None
        if name is None:
            raise TypeError("pass the feature column by name")
        return F.expr(linear_sql(self.coefficients, self.intercept, name))


def fit_least_squares(train: DataFrame, alpha: float = 0.0) -> LinearModel:
    """Minimise sum (label - b - w.x)^2 + alpha |w|^2, intercept unpenalised, features unscaled.

    Spark's normal-equation solver standardises the label internally and divides
    the loss by the row count, so an L2 weight ``alpha`` on the summed loss
    becomes ``regParam = alpha * std_pop(label) / n``.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd")).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("no usable training rows")
    reg = 0.0 if alpha == 0 or not stats["sd"] else float(alpha) * float(stats["sd"]) / n
    lr = LinearRegression(featuresCol="_x", labelCol="label", solver="normal", regParam=reg,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(_vectors(train))
    return LinearModel([float(c) for c in model.coefficients], float(model.intercept), n)


@dataclass
class SoftmaxModel:
    classes: list[int]
    spark_model: object

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` (class) and ``probabilities`` (ascending class order)."""
        scored = self.spark_model.transform(_vectors(df))
        classes = F.array(*[F.lit(c) for c in self.classes])
        probs = vector_to_array(F.col("probability"))
        # Most probable class; array_max over (p, -index) breaks ties to the smaller class.
        best = F.expr("array_max(transform(_p, (p, i) -> named_struct('p', p, 'neg', -i))).neg")
        return (
            scored.withColumn("_p", probs)
            .withColumn("probabilities", F.col("_p"))
            .withColumn("prediction", F.element_at(classes, (-best + 1).cast("int")))
            .drop("_x", "rawPrediction", "probability", "_p")
        )


def softmax_scorer(model: SoftmaxModel) -> str:
    """SQL for the class that a fitted softmax model predicts."""
    fitted = model.spark_model
    return softmax_sql(model.classes, fitted.coefficientMatrix.toArray().tolist(), fitted.interceptVector.toArray().tolist())


def class_values(train: DataFrame, col: str = "klass") -> list[int]:
    """The classes present, ascending (one value per class reaches the driver)."""
    return [int(r[0]) for r in train.select(col).distinct().orderBy(col).collect()]


def fit_softmax(train: DataFrame, c: float = 1.0, klass: str = "klass") -> SoftmaxModel:
    """Multinomial logistic regression minimising 0.5 |W|^2 + C * sum of log-losses.

    Dividing by ``C * n`` gives Spark's objective with ``regParam = 1 / (C * n)``;
    classes are indexed densely in ascending order before fitting.
    """
    classes = class_values(train, klass)
    n = train.count()
    index = F.array_position(F.array(*[F.lit(k) for k in classes]), F.col(klass)) - 1
    prepared = _vectors(train).withColumn("_y", index.cast("double"))
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", family="multinomial", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=2000, tol=1e-12)
    return SoftmaxModel(classes, lr.fit(prepared))


def fit_centroids(train: DataFrame, klass: str = "klass") -> DataFrame:
    """``(klass, centroid, rows)``: the element-wise mean feature vector of each class."""
    per_dim = train.select(klass, F.posexplode("features").alias("pos", "v")).groupBy(klass, "pos").agg(
        F.avg("v").alias("mean"), F.count(F.lit(1)).alias("rows")
    )
    return per_dim.groupBy(klass).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "mean"))), lambda s: s["mean"]).alias("centroid"),
        F.max("rows").alias("rows"),
    )


def centroid_scorer(centroids: DataFrame, klass: str = "klass") -> str:
    """SQL for ``struct<distance, klass>`` of the nearest centroid (parameters inlined)."""
    rows = centroids.select(klass, "centroid").orderBy(klass).collect()
    return nearest_centroid_sql([(r[klass], list(r["centroid"])) for r in rows])


def fit_forest(train: DataFrame, max_depth: int = 2, seed: int = 0, trees: int = 100, klass: str = "klass"):
    """A seeded random forest classifier (Spark ML) on the class column."""
    rf = RandomForestClassifier(featuresCol="_x", labelCol="_y", maxDepth=max_depth, seed=seed, numTrees=trees)
    prepared = _vectors(train).withColumn("_y", F.col(klass).cast("double"))
    return rf.fit(prepared)


def forest_scorer(spark, model, save_path: str) -> str:
    """SQL for a fitted forest, compiled from its saved node table.

    The model is saved with Spark ML's writer to ``save_path`` (a shared folder)
    and its node table, bounded by trees x nodes, is read back as parameters.
    """
    from framewise.models.expressions import forest_sql

    model.write().overwrite().save(save_path)
    rows = spark.read.parquet(f"{save_path}/data").select("treeID", "nodeData.*").collect()
    trees: dict[int, dict] = {}
    for r in rows:
        threshold = r["split"]["leftCategoriesOrThreshold"]
        trees.setdefault(r["treeID"], {})[r["id"]] = (
            r["leftChild"], r["rightChild"], r["split"]["featureIndex"],
            threshold[0] if threshold else 0.0, list(r["impurityStats"]),
        )
    ordered = [trees[k] for k in sorted(trees)]
    return forest_sql(ordered, "features", model.numFeatures, model.numClasses)


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                       prefix: str = "val_") -> DataFrame:
    """``(metric, value)`` rows: MAE, MSE, RMSE, R2 and score (= R2), computed in one pass."""
    e = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = F.lit(1.0) - F.col("sse") / F.col("sst")
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit(f"{prefix}mean_absolute_error").alias("metric"), F.col("mae").alias("value")),
                F.struct(F.lit(f"{prefix}mean_squared_error").alias("metric"), F.col("mse").alias("value")),
                F.struct(F.lit(f"{prefix}root_mean_squared_error").alias("metric"), F.sqrt("mse").alias("value")),
                F.struct(F.lit(f"{prefix}r2_score").alias("metric"), r2.alias("value")),
                F.struct(F.lit(f"{prefix}score").alias("metric"), r2.alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def classification_metrics(scored: DataFrame, actual: str = "klass", predicted: str = "prediction",
                           prefix: str = "val_") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 over the classes present in ``actual``."""
    pairs = scored.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    actual_n = pairs.groupBy(F.col(actual).alias("c")).agg(F.sum("n").alias("support"))
    pred_n = pairs.groupBy(F.col(predicted).alias("c")).agg(F.sum("n").alias("predicted"))
    right = pairs.where(F.col(actual) == F.col(predicted)).select(F.col(actual).alias("c"), F.col("n").alias("correct"))
    per_class = (
        actual_n.join(pred_n, "c", "left").join(right, "c", "left")
        .select("c", "support", F.coalesce("predicted", F.lit(0)).alias("predicted"),
                F.coalesce("correct", F.lit(0)).alias("correct"))
        .withColumn("precision", F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0))
        .withColumn("recall", F.col("correct") / F.col("support"))
        .withColumn(
            "f1",
            F.when(F.col("precision") + F.col("recall") > 0,
                   2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
        )
    )
    tot = per_class.agg(
        (F.sum("correct") / F.sum("support")).alias("acc"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("p"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("r"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f"),
    )
    names = [("accuracy_score", "acc"), ("precision_score", "p"), ("recall_score", "r"), ("f1_score", "f"),
             ("score", "acc")]
    return tot.select(
        F.explode(F.array(*[F.struct(F.lit(prefix + m).alias("metric"), F.col(c).cast("double").alias("value"))
                            for m, c in names])).alias("m")
    ).select("m.metric", "m.value")
