"""A model catalog kept as Parquet tables, and bindings of names to versions.

Layout under the catalog root:

- ``model_versions``: every logged version (append-only), each in a folder of its own;
- ``bindings``: which version a model binding points at (append-only; the
  newest row of a binding is current);
- ``artifacts/<name>/<version>``: the logged model itself, unless it is given another uri.

A model is stored as its catalog row and, if coefficients can't state it, a SQL
expression over ``features``. Models of images are bound as functions of an image value.

A writer claims a version number by creating a file under ``claims/<name>`` that must not exist yet,
so writers at the same time get different numbers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.models.expressions import linear_sql
from framewise.schemas import MODEL_VERSIONS
from framewise.sources.fs import create_new

BINDINGS = T.StructType(
    [
        T.StructField("binding", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("options", T.MapType(T.StringType(), T.StringType())),
        T.StructField("bound_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

SUPPORTED_DEVICES = ("cpu",)
IMAGE_FLAVORS = ("logistic", "onnx", "windows")


class CatalogError(RuntimeError):
    """A model, version or binding that cannot be used as asked."""


def function_name(binding: str) -> str:
    """A SQL identifier and folder name for exactly this name.

    Plain lower-case names stay as they are. SQL ignores case and allows no spaces,
    so any other name gets a hash of itself behind the part that can stay.
    """
    if re.fullmatch(r"[a-z_][a-z0-9_]*", binding):
        return binding
    plain = re.sub(r"[^a-z0-9]+", "_", binding.lower()).strip("_")
    return f"m_{plain}_{hashlib.sha256(binding.encode()).hexdigest()[:12]}"


@dataclass
class Binding:
    binding: str
    model_name: str
    model_version: int
    coefficients: list[float] | None
    intercept: float | None
    options: dict[str, str] = field(default_factory=dict)
    expression: str | None = None

    @property
    def function(self) -> str:
        return function_name(self.binding)

    def score_sql(self, features: str = "features") -> str:
        if self.expression is not None:
            return self.expression if features == "features" else f"{self.function}({features})"
        if self.coefficients is None or self.intercept is None:
            raise CatalogError(f"model {self.model_name!r} version {self.model_version} has no stored parameters")
        return linear_sql(self.coefficients, self.intercept, features)


class ModelCatalog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- tables ---------------------------------------------------------------
    @property
    def versions_path(self) -> str:
        return f"{self.root}/model_versions"

    @property
    def bindings_path(self) -> str:
        return f"{self.root}/bindings"

    def artifact_path(self, name: str, version: int) -> str:
        return f"{self.root}/artifacts/{function_name(name)}/{version}"

    @classmethod
    def create(cls, spark: SparkSession, root: str, seed: DataFrame | None = None) -> "ModelCatalog":
        """A catalog at ``root``, its version table seeded from ``seed`` (or empty)."""
        cat = cls(spark, root)
        rows = seed if seed is not None else spark.createDataFrame([], MODEL_VERSIONS)
        rows.select(*MODEL_VERSIONS.fieldNames()).write.mode("overwrite").parquet(cat.versions_path)
        spark.createDataFrame([], BINDINGS).coalesce(1).write.mode("overwrite").parquet(cat.bindings_path)
        return cat

    def versions(self) -> DataFrame:
        return self.spark.read.schema(MODEL_VERSIONS).option("recursiveFileLookup", True).parquet(self.versions_path)

    def bindings(self) -> DataFrame:
        return self.spark.read.schema(BINDINGS).parquet(self.bindings_path)

    # -- logging ----------------------------------------------------------------
    def next_version(self, name: str) -> int:
        top = self.versions().where(F.col("name") == F.lit(name)).agg(F.max("version")).first()[0]
        return 1 if top is None else int(top) + 1

    def log_model(self, name: str, flavor: str, output_schema: str, uri: str | None = None,
                  pre_processing: str | None = None, post_processing: str | None = None,
                  options: dict[str, str] | None = None, coefficients: list[float] | None = None,
                  intercept: float | None = None, run_id: str | None = None, expression: str | None = None) -> int:
        """Append a new numbered version of ``name`` (gaps are never filled) and store the model at its uri.

        A uri that already holds files is an error for a model given by its parameters;
        otherwise those files are the model, and they are left as they are.
        """
        version = self.next_version(name)
        while not create_new(self.spark, f"{self.root}/claims/{function_name(name)}/{version}"):
            version += 1
        uri = uri or self.artifact_path(name, version)
        row = Row(
            name=name, version=version, flavor=flavor, uri=uri, output_schema=output_schema,
            pre_processing=pre_processing, post_processing=post_processing, options=options,
            coefficients=None if coefficients is None else [float(c) for c in coefficients],
            intercept=None if intercept is None else float(intercept),
            registered_at=dt.datetime.now(dt.timezone.utc), run_id=run_id or uuid.uuid4().hex,
        )
        # One row: a single file, not one file per default partition.
        df = self.spark.createDataFrame([row], MODEL_VERSIONS).coalesce(1)
        given = coefficients is not None or expression is not None
        stored = df.withColumn("expression", F.lit(expression).cast("string"))
        stored.write.mode("errorifexists" if given else "ignore").parquet(uri)
        df.write.parquet(f"{self.versions_path}/{function_name(name)}/{version}")  # a folder of its own: writers don't meet
        return version

    # -- listing -----------------------------------------------------------------
    def show_models(self) -> DataFrame:
        """One row per exact name: its largest version with flavor, uri, schema and options."""
        return latest_versions(self.versions())

    def version_row(self, name: str, version: int | None = None) -> Row:
        return self.version_row_of(self.versions(), name, version)

    @staticmethod
    def version_row_of(versions: DataFrame, name: str, version: int | None = None) -> Row:
        """The row of ``name`` at ``version`` (the largest when none is given)."""
        rows = versions.where(F.col("name") == F.lit(name))
        if version is not None:
            rows = rows.where(F.col("version") == F.lit(version))
        row = rows.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            what = f"{name!r}" + ("" if version is None else f" version {version}")
            raise CatalogError(f"no model {what} in the catalog")
        return row[0]

    # -- bindings ----------------------------------------------------------------
    def current_binding(self, binding: str) -> Row | None:
        rows = self.bindings().where(F.col("binding") == F.lit(binding)).orderBy(F.col("seq").desc()).limit(1)
        found = rows.collect()
        return found[0] if found else None

    def bind(self, binding: str, name: str, version: int | None = None, replace: bool = False,
             options: dict[str, str] | None = None) -> Binding:
        """Point ``binding`` at a version (latest when none is given) and register its SQL function.

        Binding an existing name again without ``replace=True`` is an error.
        A model with a pre-processing hook and its own runtime takes an image value, others an array of features.
        """
        previous = self.current_binding(binding)
        if previous is not None and not replace:
            raise CatalogError(f"binding {binding!r} exists; pass replace=True to rebind it")
        options = dict(options or {})
        check_options(options)
        row = self.version_row(name, version)
        b = Binding(binding, row["name"], int(row["version"]), row["coefficients"], row["intercept"], options)
        of_images = row["flavor"] in IMAGE_FLAVORS
        if row["flavor"] == "expression":
            b.expression = self.spark.read.parquet(row["uri"]).select("expression").first()[0]
        sql = None if of_images else b.score_sql("features")
        seq = 0 if previous is None else int(previous["seq"]) + 1
        self.spark.createDataFrame(
            [Row(binding=binding, model_name=b.model_name, model_version=b.model_version, options=options,
                 bound_at=dt.datetime.now(dt.timezone.utc), seq=seq)],
            BINDINGS,
        ).coalesce(1).write.mode("append").parquet(self.bindings_path)
        if of_images:
            from framewise.models import serving

            spec = serving.spec_from_row(row)
            spec.options.update(options)
            self.spark.udf.register(b.function, serving.image_model(spec))
            return b
        returns = "DOUBLE" if b.expression is None else row["output_schema"]
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {b.function}(features ARRAY<DOUBLE>) "
            f"RETURNS {returns} RETURN {sql}"
        )
        return b


def predict(df: DataFrame, binding: Binding, features: str = "features", out: str = "prediction") -> DataFrame:
    """Add ``out``: the bound model's score of ``features`` (same expression as its SQL function)."""
    return df.withColumn(out, F.expr(binding.score_sql(features)))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per exact name with the flavor, uri, schema and options of its largest version."""
    latest = versions.groupBy("name").agg(
        F.max_by(F.struct("flavor", "uri", "version", "output_schema", "options"), F.col("version")).alias("v")
    )
    return latest.select("name", "v.flavor", "v.uri", "v.version", "v.output_schema", "v.options")


def check_options(options: dict[str, str]) -> None:
    """Reject an unavailable device or a batch size below 1."""
    device = options.get("device", "cpu")
    if device not in SUPPORTED_DEVICES:
        raise CatalogError(f"device {device!r} is not available; choose one of {SUPPORTED_DEVICES}")
    if "batch_size" in options:
        try:
            size = int(options["batch_size"])
        except ValueError as e:
            raise CatalogError(f"batch_size {options['batch_size']!r} is not an integer") from e
        if size < 1:
            raise CatalogError("batch_size must be at least 1")
