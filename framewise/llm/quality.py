"""Text statistics, and rejection of documents that are outliers among their language and source.

Everything here is DataFrame expressions; texts are read where they lie and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.sqltools import let, words
from framewise.session import checkpoint_root

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def repeated_words(found: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that a text has twice or more."""
    def runs(h: Column) -> Column:
        every = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, WINDOW)]))
        return F.slice(every, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))

    def covered(run: Column) -> Column:
        placed = F.sort_array(F.transform(run, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(
            F.transform(p, lambda a, j: F.when((F.get(p, j - 1)["x"] == a["x"]) | (F.get(p, j + 1)["x"] == a["x"]), a["i"])),
            lambda i: i.isNotNull()))
        return let(F.sort_array(again), lambda at: F.aggregate(
            F.transform(at, lambda a, j: F.least(F.coalesce(F.get(at, j + 1) - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    hashed = F.transform(found, lambda w: F.xxhash64(w))
    return let(let(hashed, runs), lambda run: F.when(F.size(F.array_distinct(run)) < F.size(run), covered(run)).otherwise(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    r"""Add the ``STATISTICS`` of each text as long columns, replacing columns of these names.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of markup and
    code), ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in runs of five words found twice or more). A null text counts as empty: all zero.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    counts = let(words(F.col(text)), lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
    ))
    own = [c for c in docs.columns if c not in STATISTICS]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), counts.alias("counts"), F.regexp_count(whole, F.lit(SYMBOLS)).alias("n_symbols"),
                        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    of = {c: F.col(f"counts.{c}") if c in ("n_words", "word_chars", "n_repeat_words") else F.col(c) for c in STATISTICS}
    return found.select(*[F.col(f"row.`{c}`") for c in own], *[of[c].cast("long").alias(c) for c in STATISTICS])


def features() -> list[Column]:
    """What outliers are judged by: mean word length, symbols per word, and the shares of repeated lines and words."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / n),
        F.log1p(10 * F.col("n_symbols") / n),
        F.log1p(10 * F.col("n_dup_lines") / n),
        F.col("n_repeat_words") / n,
    ]


def whiten(moments: DataFrame, size: int, noise: float) -> DataFrame:
    """Add ``w{i}{j}``, the inverse of the Cholesky factor of each row's covariance ``s{i}{j}``.

    ``noise`` is the least standard deviation any feature counts with. Each entry is
    a column of its own, so later entries refer to earlier ones instead of repeating them.
    """
    c = F.col
    for i in range(size):
        for j in range(i):
            moments = moments.withColumn(f"l{i}{j}", (c(f"s{j}{i}") - sum((c(f"l{i}{k}") * c(f"l{j}{k}") for k in range(j)), F.lit(0.0))) / c(f"l{j}{j}"))
        rest = c(f"s{i}{i}") + noise**2 - sum((c(f"l{i}{k}") * c(f"l{i}{k}") for k in range(i)), F.lit(0.0))
        moments = moments.withColumn(f"l{i}{i}", F.sqrt(F.greatest(rest, F.lit(noise**2))))
    for i in range(size):
        moments = moments.withColumn(f"w{i}{i}", 1 / c(f"l{i}{i}"))
        for j in range(i - 1, -1, -1):
            moments = moments.withColumn(f"w{i}{j}", -sum((c(f"l{i}{k}") * c(f"w{k}{j}") for k in range(j, i)), F.lit(0.0)) / c(f"l{i}{i}"))
    return moments.drop(*[f"l{i}{j}" for i in range(size) for j in range(i + 1)])


def distance(point: list[Column], fit: str) -> Column:
    """Squared Mahalanobis distance from the centre and covariance in the struct column ``fit``."""
    off = [x - F.col(f"{fit}.m{i}") for i, x in enumerate(point)]
    z = [sum((F.col(f"{fit}.w{i}{j}") * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(point))]
    return sum((F.pow(x, F.lit(2.0)) for x in z), F.lit(0.0))


def spread(core: float, size: int) -> float:
    """How many times the variance of the share ``core`` nearest to its centre a normal cloud in ``size`` dimensions has."""
    def within(far: float, a: float) -> float:
        """The regularized lower incomplete gamma function."""
        return sum(math.exp((a + k) * math.log(far) - far - math.lgamma(a + k + 1)) for k in range(200))

    if core >= 1:
        return 1.0
    low, high = 1e-9, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if within(middle, size / 2) < core else (low, middle)
    return core / within(low, size / 2 + 1)


def judge(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source"), core: float = 0.5, steps: int = 4,
          noise: float = 0.1, most: float = 49.0, min_words: int = 10, most_repeated: float = 0.2, few: int = 10) -> DataFrame:
    """Add ``base_failed`` and ``kept``: whether fixed rules reject a document, and whether it also is no outlier.

    Fixed rules: fewer than ``min_words`` words, or more than the share ``most_repeated`` of them
    repeated. The others are held against the robust centre and covariance of their ``groups``
    (null is a group): starting from medians, each of ``steps`` concentration steps takes mean and
    covariance of the share ``core`` of documents nearest by the last estimate, which lowers the
    covariance's determinant. It is then scaled up to what a normal cloud with this core has.
    Documents at a squared Mahalanobis distance over ``most`` go. No feature's deviation counts
    as less than ``noise``, so ordinary documents of a very even group stay.

    With a core of one half, outliers are found while they are fewer than the others. A group's
    estimate is averaged with that for all documents that share its first column, the language,
    which weighs as much as ``few`` documents: small groups lean on their language, large ones
    stand for themselves. If a language has only one or two documents, nothing tells which is odd: they stay.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = measured.drop("base_failed", "kept")
    names = [f"g{i}" for i in range(len(groups))]
    point = features()
    d = len(point)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    slim = measured.where(~failed).select(*[F.col(f"`{g}`").alias(n) for g, n in zip(groups, names, strict=True)],
                                          *[p.alias(f"x{i}") for i, p in enumerate(point)])
    # Each document counts in its group and, as "wide", among all that share the first column.
    slim = slim.withColumn("wide", F.explode(F.array(F.lit(False), F.lit(True))))
    slim = slim.select(names[0], *[F.when(~F.col("wide"), F.col(n)).alias(n) for n in names[1:]], "wide", *[f"x{i}" for i in range(d)])
    checkpoint_root(measured.sparkSession)
    slim = slim.checkpoint()
    xs = [F.col(f"x{i}") for i in range(d)]
    both = [*names, "wide"]

    def attach(rows: DataFrame, keys: dict[str, Column], fit: DataFrame) -> DataFrame:
        small = fit.select(F.struct(*keys).alias("own"), F.struct("*").alias("fit"))
        return rows.join(small, F.struct(*[k.alias(n) for n, k in keys.items()]).eqNullSafe(F.col("own")), "left")

    here = {n: F.col(n) for n in both}
    medians = slim.groupBy(*both).agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(xs)])
    fit = whiten(medians.select("*", *[F.lit(1.0 if i == j else 0.0).alias(f"s{i}{j}") for i, j in pairs]), d, noise)
    for _ in range(steps):
        near = attach(slim, here, fit).select(*both, *xs, distance(xs, "fit").alias("far")).checkpoint()
        edge = near.groupBy(*both).agg(F.percentile_approx("far", core, 1000).alias("m0"), F.count("*").alias("n"))
        inner = attach(near, here, edge).where(F.col("far") <= F.col("fit.m0"))
        moments = inner.groupBy(*both).agg(F.max("fit.n").alias("n"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)],
                                           *[(spread(core, d) * F.covar_pop(xs[i], xs[j])).alias(f"s{i}{j}") for i, j in pairs])
        moments = moments.checkpoint()
        fit = whiten(moments, d, noise)
    wide = moments.where("wide").select(F.struct(names[0]).alias("of"), F.struct("*").alias("all"))
    values = [c for c in moments.columns if c not in (*both, "n")]
    mean = lambda c: ((F.col("n") * F.col(c) + few * F.col(f"all.{c}")) / (F.col("n") + few)).alias(c)
    near = moments.where("not wide").join(wide, F.struct(names[0]).eqNullSafe(F.col("of")))
    fit = whiten(near.select(*names, F.col("all.n").alias("n"), *[mean(c) for c in values]), d, noise)
    rows = measured.select(F.struct("*").alias("row"), failed.alias("failed"), *[p.alias(f"x{i}") for i, p in enumerate(point)],
                           *[F.col(f"`{g}`").alias(n) for g, n in zip(groups, names, strict=True)])
    found = attach(rows, {n: F.col(n) for n in names}, fit)
    far = F.when(F.col("fit.n") > 2, distance(xs, "fit")).otherwise(0.0)
    return found.select(*[F.col(f"row.`{c}`") for c in measured.columns], F.col("failed").alias("base_failed"), (~F.col("failed") & (far <= most)).alias("kept"))
