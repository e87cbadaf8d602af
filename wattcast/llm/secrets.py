"""Secrets in texts: fixed credential forms, and strings that look random.

Fixed forms are assignments of a value to a key name, access key ids and long
hexadecimal runs. Other long strings are scored by two Markov models of
characters, one of random strings and one of ordinary identifiers, trained from
labelled samples; a string whose log-likelihood ratio clears the threshold is
reported too. All work is done by DataFrame expressions.

Edge cases: NULL and empty texts have no secrets; spans count code points, with
the end exclusive; matches of one form don't overlap, those of two forms may.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import prepare, sample_by_id

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KEY_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Kind, pattern, group that must be long enough, its least length.
FORMS = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24))
RANDOM = "random"
# Strings that the Markov models score.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
CODES = 128
SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, kind: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` has ``least`` characters or more.

    Splitting by the pattern gives the lengths between matches, hence their places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), kept.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def base_spans(text: Column) -> Column:
    """Spans of the fixed forms, by start and then in the order of ``FORMS``."""
    none = F.array().cast(SPAN)
    low = F.lower(text)
    named = F.lit(False)
    for name in KEY_NAMES:
        named = named | low.contains(name)
    likely = (named, text.contains("AKIA"), text.rlike("[0-9a-f]{24}"))
    found = [F.when(test, spans(text, i, pattern, group, least)).otherwise(none)
             for i, (test, (_, pattern, group, least)) in enumerate(zip(likely, FORMS, strict=True))]
    return F.array_sort(F.concat(*found))


def pairs(text: Column) -> Column:
    """Codes of neighbouring characters as ``first * CODES + second``; other than ASCII counts as 0."""
    def code(character: Column) -> Column:
        return F.when(F.ascii(character) < CODES, F.ascii(character)).otherwise(0)

    # The text is cut into characters once, so that the work grows with its length alone.
    codes = F.transform(F.split(text, ""), code)
    return F.array_compact(F.zip_with(codes, F.slice(codes, F.lit(2), F.greatest(F.length(text), F.lit(1))), lambda a, b: a * CODES + b))


def fit_ratio(samples: DataFrame, string: str = "string", random: str = "random", smooth: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each character pair under the two models, random against ordinary.

    ``samples`` has strings and whether they are random. The counts hold at most
    CODES * CODES pairs. Without samples of both kinds every ratio is 0.
    """
    counts = (samples.where(F.col(string).isNotNull()).select(F.explode(pairs(F.col(string))).alias("pair"),
                                                               F.col(random).cast("boolean").alias("random"))
              .groupBy("pair").agg(F.count_if("random").alias("yes"), F.count_if(~F.col("random")).alias("no")).collect())
    table = {r["pair"]: (r["yes"], r["no"]) for r in counts}
    if not all(any(n[k] for n in table.values()) for k in (0, 1)):
        return [0.0] * (CODES * CODES)
    out = []
    for a in range(CODES):
        row = [table.get(a * CODES + b, (0, 0)) for b in range(CODES)]
        yes, no = (sum(n[k] for n in row) + smooth * CODES for k in (0, 1))
        out += [math.log((y + smooth) / yes) - math.log((n + smooth) / no) for y, n in row]
    return out


def random_spans(text: Column, ratio: list[float], known: Column, threshold: float) -> Column:
    """Spans of candidates whose ratio is over the threshold and that don't overlap ``known`` spans."""
    weights = F.from_json(F.lit(json.dumps(ratio)), "array<double>")

    def random(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        total = F.aggregate(pairs(value), F.lit(0.0), lambda sum_, pair: sum_ + F.get(weights, pair))
        apart = ~F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return apart & (total > threshold)

    return F.when(text.rlike(CANDIDATE), F.filter(spans(text, len(FORMS), CANDIDATE), random)
                  ).otherwise(F.array().cast(SPAN))


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = 20_000) -> DataFrame:
    """Training strings from at most ``most`` documents: values in a fixed form are random, other words ordinary."""
    chosen = F.broadcast(sample_by_id(docs, key, most))
    content = F.col("content")
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("content")).join(chosen, key, "left_semi")
    rows = rows.select("content", base_spans(content).alias("found"))
    random = F.transform("found", lambda s: F.regexp_extract(
        F.substring(content, s["start"] + 1, s["end"] - s["start"]), r"([A-Za-z0-9+/_-]+)=*$", 1))
    ordinary = F.when(F.size("found") == 0, F.regexp_extract_all(content, F.lit("[A-Za-z0-9+/_=-]{10,}"), F.lit(0))
                      ).otherwise(F.array().cast("array<string>"))
    return (rows.select(F.explode(random).alias("string"), F.lit(True).alias("random"))
            .unionAll(rows.select(F.explode(ordinary).alias("string"), F.lit(False).alias("random"))))


def find_secrets(text: Column, ratio: list[float], threshold: float = 12.0) -> Column:
    """All spans of a text by start, then kind; ``kind`` indexes ``FORMS``, and the next number is a random string."""
    content = F.coalesce(text, F.lit(""))
    base = base_spans(content)
    return F.array_sort(F.concat(base, random_spans(content, ratio, base, threshold)))


def written(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(f[0]) for f in FORMS], F.lit(RANDOM))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each fixed form, a digest of their spans, and all spans of every document."""
    prepare(docs.sparkSession)
    ratio = fit_ratio(labelled_strings(docs, key, text))
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias(key), content.alias("content"), base_spans(content).alias("base"))
    rows = rows.select(key, "base", random_spans(F.col("content"), ratio, F.col("base"), 12.0).alias("other"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{form[0]}")
              for i, form in enumerate(FORMS)]
    return rows.select(key, *counts, F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                       written(F.array_sort(F.concat("base", "other"))).alias("spans"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str = "n_chars",
           mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark`` and ``length`` set anew; no document goes."""
    prepare(docs.sparkSession)
    ratio = fit_ratio(labelled_strings(docs, key, text))
    rows = docs.select(F.struct("*").alias("row"), find_secrets(F.col(text), ratio).alias("found"))
    content = F.col("row")[text]
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("clean"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(content, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["clean"], gap, F.when(span["start"] >= state["at"], F.lit(mark)).otherwise(F.lit("")))
                        .alias("clean"))

    clean = F.aggregate("found", start, step, lambda s: F.concat(s["clean"], F.substring(content, s["at"] + 1, F.length(content))))
    rows = rows.select("row", F.when(F.size("found") > 0, clean).otherwise(content).alias("clean"))
    values = {text: F.col("clean")} | ({length: F.length("clean").cast("long")} if length in docs.columns else {})
    return rows.select(*[values.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
