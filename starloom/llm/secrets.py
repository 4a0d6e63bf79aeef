"""Secrets in texts: known forms by pattern, and random strings by two character Markov models.

One model describes random strings, the other ordinary identifiers. A string
is taken for a secret if the first explains it far better than the second: by
the sum of log-likelihood ratios of its character pairs. Everything here is a
DataFrame expression. Lambda functions get the arrays they use as arguments,
since Spark would evaluate an array from outside again for every element.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read

#: Kind, pattern, the group whose length counts, and the least length. Order breaks ties between spans.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}+", 0, 16),
)
RANDOM = "random"
KINDS = (*(p[0] for p in PATTERNS), RANDOM)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Strings that the models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}+"
#: Log-likelihood ratio, in nats, from which a string is a secret: random strings are rare among identifiers.
LEAST_RATIO = 12.0
SMOOTHING = 0.5
SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose group is long enough, as an array of spans in code points."""
    parts = [F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")]
    if group:
        parts.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        value = part["value" if group else "match"]
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        long = F.coalesce(F.length(value) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(F.arrays_zip(*parts), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _known(text: Column) -> Column:
    """Spans of all known forms. A plain search for what a form must contain spares most texts the pattern."""
    none = F.array().cast(SPANS)
    possible = (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), F.contains(text, F.lit("AKIA")), F.lit(True))
    found = [F.when(may, _matches(text, i, *p[1:])).otherwise(none) for i, (may, p) in enumerate(zip(possible, PATTERNS))]
    return F.array_sort(F.concat(*found))


def _candidates(text: Column, known: Column) -> Column:
    """Strings for the models: those that no known span touches."""

    def step(state: Column, span: Column) -> Column:
        free = ~F.exists(state["known"], lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        kept = F.when(free, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(state["known"].alias("known"), kept.alias("spans"))

    first = F.struct(known.alias("known"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(_matches(text, len(PATTERNS), CANDIDATE, 0, 16), first, step)["spans"]


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``value, secret``: strings that a known form marks as secret, and all other long strings of letters and digits.

    Most known forms use small alphabets, so a digest of every secret is added in
    base 64: it is as random, and looks like the keys of other services.
    """
    text = F.coalesce("text", F.lit(""))
    spans = docs.select(text.alias("text")).select("text", _known(F.col("text")).alias("known"))
    spans = spans.select("known", _candidates(F.col("text"), F.col("known")).alias("other"))
    strings = spans.select(F.explode(F.concat("known", "other")).alias("s")).select(
        F.col("s.value").alias("value"), (F.col("s.kind") < len(PATTERNS)).alias("secret")
    )
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2("value", 256))), "=", "")
    forms = F.when(F.col("secret"), F.array("value", digest)).otherwise(F.array("value"))
    return strings.select(F.explode(forms).alias("value"), "secret")


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary, from ``value, secret``.

    The result has one number per pair of ``ALPHABET``, whatever the size of
    the samples. Without samples of both kinds all ratios are 0.
    """
    size = len(ALPHABET)
    pairs = samples.select("secret", F.explode(F.expr("transform(sequence(1, greatest(length(value) - 1, 1)), i -> substring(value, i, 2))")).alias("pair"))
    counts = {(r.secret, r.pair): r.n for r in pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()}
    if {s for s, _ in counts} != {True, False}:
        return [0.0] * size**2
    totals = {(s, a): sum(counts.get((s, a + b), 0) for b in ALPHABET) for s in (True, False) for a in ALPHABET}

    def share(secret: bool, a: str, b: str) -> float:
        return (counts.get((secret, a + b), 0) + SMOOTHING) / (totals[secret, a] + SMOOTHING * size)

    return [log(share(True, a, b) / share(False, a, b)) for a in ALPHABET for b in ALPHABET]


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All secrets of a text as an array of ``start, kind, end, value``, by start, then kind."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    place = lambda c: F.instr(F.lit(ALPHABET), c)

    def ratio(value: Column) -> Column:
        def step(state: Column, c: Column) -> Column:
            pair = (state["last"] - 1) * len(ALPHABET) + place(c)
            more = F.when(state["last"] > 0, F.element_at(table, pair)).otherwise(0.0)
            return F.struct(place(c).alias("last"), (state["sum"] + more).alias("sum"))

        return F.aggregate(F.split(value, ""), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), step)["sum"]

    known = _known(text)
    added = F.filter(_candidates(text, known), lambda s: ratio(s["value"]) >= LEAST_RATIO)
    return F.array_sort(F.concat(known, added))


def scanned(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """``docs`` with a column ``secret_spans``; without ``ratios`` the models are trained on ``docs`` first.

    Null and empty texts have no spans. Every row is scanned by itself, so
    repeated rows get equal spans. A column named ``secret_spans`` is replaced;
    others stay as they are.
    Whole texts are read, however long; each must fit in memory.
    """
    ratios = pair_ratios(labelled_strings(docs)) if ratios is None else ratios
    return docs.withColumn("secret_spans", secret_spans(F.coalesce("text", F.lit("")), ratios))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced; spans that overlap are replaced as one."""

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    finish = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, finish)).otherwise(text)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document of ``folder``."""
    found = scanned(read(spark, folder, "documents", ["doc_id", "text"])).select("doc_id", "secret_spans")
    names = F.array(*[F.lit(k) for k in KINDS])
    places = F.transform("secret_spans", lambda s: F.struct(
        s["kind"].alias("kind"), F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]).alias("place")
    ))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["place"]), ",")
    count = lambda kind: F.size(F.filter("places", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", places.alias("places")).select(
        "doc_id", *[count(i).alias(f"n_{p[0]}") for i, p in enumerate(PATTERNS)],
        F.sha2(joined(F.filter("places", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        joined(F.col("places")).alias("spans"), count(len(PATTERNS)).alias(f"n_{RANDOM}"),
    )
