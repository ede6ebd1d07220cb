"""Find credentials in texts: fixed patterns, and random-looking strings told apart by character models.

Texts are scanned where they lie, with SQL expressions only, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.sqltools import let, numbers

# Kind, pattern, group that must be long enough, least length. In this order at equal starts.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
MODELLED = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
# Common words of paths, settings and identifiers, which a corpus of prose may lack.
NAME_WORDS = """
access account action active admin album app archive array article asset author auto backup base batch block body book browser build cache category
change channel check child class client code column config connection contact content context control copy count create current custom data database
date debug default delete detail device directory display document email enable error event example export feature field file filter find folder font
format frame get global group handler header height help history home host icon image import include index info input install item key label language
layer layout length level library limit link list load local login main manager map member memory menu message method mobile model module name next
node number object offset option order output owner page parent path photo price project property read record report request resource response result
root row sample save schema script search section select server service session set setting settings shared size sort source stage start state static
status store string style system table target task temp template test text thread time total type update url user util value version video view write
""".split()
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
# Running values of long arrays are worked out in stretches of so many elements, as every step copies a list.
STRETCH = 256


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """All values so far joined (such as their sum), for each element of an array of numbers from 0."""
    empty = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("list"))

    def step(seen: Column, x: Column) -> Column:
        now = join(seen["last"], x)
        return F.struct(now.alias("last"), F.concat(seen["list"], F.array(now)).alias("list"))

    def whole(parts: Column) -> Column:
        ends = let(F.transform(parts, lambda p: p["last"]), lambda last: F.aggregate(last, empty, step, lambda seen: seen["list"]))
        return let(ends, lambda before: F.flatten(F.transform(parts, lambda p, i: F.transform(
            p["list"], lambda x: join(F.coalesce(F.get(before, i - 1), F.lit(0)), x)))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(STRETCH))
    return let(F.transform(starts, lambda i: F.aggregate(F.slice(values, i, F.lit(STRETCH)), empty, step)), whole)


def matches(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost matches that don't overlap, without those whose ``group`` is too short.

    The text between matches gives their positions, in characters.
    """
    def place(hits: Column) -> Column:
        tested = hits if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        # Each match together with the text before it.
        sizes = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
        ends = let(sizes, lambda x: running(x, lambda a, b: a + b))
        spans = F.transform(F.arrays_zip(ends.alias("end"), hits.alias("value"), tested.alias("tested")), lambda x: F.struct(
            (x["end"] - F.length(x["value"])).alias("start"), F.lit(order).alias("rank"), x["end"].alias("end"),
            F.when(F.length(x["tested"]) >= least, F.lit(kind)).alias("kind"), x["value"].alias("value")))
        return F.filter(spans, lambda s: s["kind"].isNotNull())

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) > 0, place(hits)).otherwise(F.array().cast(SPANS)))


def find_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: the spans of all ``PATTERNS`` by start, then kind. A null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("found", F.sort_array(F.concat(*[matches(whole, k, i, p, g, n) for i, (k, p, g, n) in enumerate(PATTERNS)])))


def labelled_samples(found: DataFrame, text: str = "text", most: int = 20_000) -> DataFrame:
    """Strings labelled as random or not, for ``fit``: at most ``most`` ordinary words and as many caught strings.

    Ordinary: long words of letters and pairs of ``NAME_WORDS``, as written, in capitals, joined as in identifiers and paths, with
    numbers and dates, and lines ruled with one character.
    Random: what ``PATTERNS`` caught, and digests of the ordinary ones in hexadecimal and base 64.
    The first words by hash are taken, so a rerun takes the same.
    """
    ordinary = (
        found.select(F.explode(F.regexp_extract_all(text, F.lit(r"\b[A-Za-z]{9,}\b"), F.lit(0))).alias("word"))
        .distinct().orderBy(F.xxhash64("word"), "word").limit(most)
    )
    # Pairs of common name words, as many as there may be words of the corpus.
    common = found.sparkSession.range(most).select(F.concat(*[F.get(F.split(F.lit(" ".join(NAME_WORDS)), " "), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(NAME_WORDS))).cast("int")) for i in range(2)]).alias("word"))
    ordinary = ordinary.unionByName(common)
    caught = (
        found.select(F.explode("found").alias("s")).select(F.regexp_extract("s.value", r"[A-Za-z0-9+/_=-]+$", 0).alias("text"))
        .distinct().orderBy(F.xxhash64("text"), "text").limit(most)
    )
    digest = F.unhex(F.sha2("word", 256))
    small, big, h = F.lower("word"), F.initcap("word"), F.pmod(F.xxhash64("word"), F.lit(3650))
    day = F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), h.cast("int")), "yyyy/MM/dd")
    number = (h % 100).cast("string")
    plain = F.array(
        "word", F.upper("word"), F.concat("word", F.lit("_"), small), F.concat(small, big), F.concat("word", F.lit("-"), "word"),
        F.concat(small, big, number), F.concat(small, F.lit("_"), number, F.lit("_"), small), F.concat(F.lit("/"), small, F.lit("/"), day, F.lit("/"), small),
        F.concat(small, F.lit("-"), F.translate(day, "/", "-"), F.lit("-"), number), F.upper(F.concat("word", F.lit("_"), "word")), F.concat(F.upper("word"), F.lit("="), number),
        F.repeat(F.substring(F.lit("=-_+/"), (h % 5).cast("int") + 1, F.lit(1)), F.lit(24)))
    noise = F.array(F.lower(F.hex(digest)), F.base64(digest), F.translate(F.base64(digest), "+/", "-_"))
    return (
        ordinary.select(F.explode(plain).alias("text"), F.lit(False).alias("random"))
        .unionByName(ordinary.select(F.explode(noise).alias("text"), F.lit(True).alias("random")))
        .unionByName(caught.withColumn("random", F.lit(True)))
    )


def fit(samples: DataFrame) -> list[float]:
    """Two first-order Markov models of characters, as the log ratio of each transition's probabilities.

    ``samples``: text and random (boolean); nulls are left out. The result has
    one number for each pair of ``LETTERS``, whatever the samples' number.
    """
    size = len(LETTERS)
    pairs = (
        samples.where("text is not null and random is not null")
        .select("random", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1))), lambda i: F.col("text").substr(i, F.lit(2)))).alias("pair"))
        .groupBy("random", "pair").count().where(F.length("pair") == 2)
    )
    counts = {(r.random, r.pair): r["count"] for r in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect()}
    after = {(kind, a): sum(counts.get((kind, a + b), 0) for b in LETTERS) for kind in (True, False) for a in LETTERS}
    reach = {(kind, b): sum(counts.get((kind, a + b), 0) for a in LETTERS) for kind in (True, False) for b in LETTERS}

    def chance(kind: bool, a: str, b: str) -> float:
        """Transitions seen too rarely lean on how common the second letter is."""
        letter = (reach[kind, b] + 0.5) / (sum(reach[kind, x] for x in LETTERS) + 0.5 * size)
        return (counts.get((kind, a + b), 0) + letter) / (after[kind, a] + 1)

    return [log(chance(True, a, b) / chance(False, a, b)) for a in LETTERS for b in LETTERS]


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """How much likelier ``string`` is as a random string than as an ordinary one, as a logarithm."""
    table = numbers(ratios, "double")
    seen = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def step(s: Column, letter: Column) -> Column:
        at = F.instr(F.lit(LETTERS), letter)
        return F.struct(at.alias("last"), (s["sum"] + F.when((s["last"] > 0) & (at > 0), F.get(table, (s["last"] - 1) * len(LETTERS) + at - 1)).otherwise(0.0)).alias("sum"))

    return F.aggregate(F.split(string, ""), seen, step, lambda s: s["sum"])


def find_secrets(found: DataFrame, ratios: list[float], text: str = "text", least: float = 12.0) -> DataFrame:
    """Add ``added`` to what ``find_patterns`` found: spans that only the character models see.

    Judged are runs of 16 or more characters that keys are made of. A run counts if its
    log-likelihood ratio is ``least`` or more (about 1 to 160,000) and it touches no span of
    a pattern.
    """
    runs = matches(F.coalesce(F.col(text), F.lit("")), MODELLED, len(PATTERNS), CANDIDATE, 0, 16)
    likely = lambda s: log_ratio(s["value"], ratios) >= least

    def free(spans: Column) -> Column:
        """The runs among ``spans``, which are in order, that no pattern's span reaches into from before, or begins in."""
        reach = F.transform(spans, lambda s: F.when(s["kind"] == MODELLED, 0).otherwise(s["end"]))
        return let(let(reach, lambda x: running(x, F.greatest)), lambda far: F.filter(F.transform(spans, lambda s, i: F.when(
            (s["kind"] == MODELLED) & (F.get(far, i) <= s["start"]) & (F.coalesce(F.get(spans, i + 1)["start"], s["end"]) >= s["end"]), s)), lambda s: s.isNotNull()))

    return found.withColumn("added", let(runs, lambda r: F.when(
        F.size(r) > 0, F.filter(let(F.sort_array(F.concat("found", r)), free), likely)).otherwise(F.array().cast(SPANS))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas; the end is exclusive."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
