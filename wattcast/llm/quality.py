"""Quality rules with thresholds learned per language and source.

Each document is measured once. The measures of a (language, source) group feed
mergeable quantile sketches, whose median and quartiles give the group's upper
fences; sketches of small groups are replaced by their language's merged
sketch, or by the merged sketch of all documents. In mostly clean groups the
quartiles lie closer than the least spreads, so that a fence is a fixed distance
above the group's median. A document is kept when it
passes the fixed base rules and lies under every fence of its group.

Edge cases: NULL text counts as no words and fails the base rules; a NULL
language or source is a group of its own; repeated rows are judged alike.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import per_text, prepare

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
            "n_lines long, n_upper long")
# Ratio -> smallest spread a group is taken to have, so that a uniform group doesn't reject mild cases.
RATIOS = {"symbol_ratio": 0.08, "dup_line_ratio": 0.15, "repeat_ratio": 0.15, "upper_ratio": 0.08}
# A fence lies this many quartile distances above the median.
REACH = 3.0
# A group with fewer documents takes the thresholds of its language, then of all documents.
LEAST_GROUP = 100
SKETCH_K = 400
# Most groups whose thresholds are broadcast; more are joined by key.
BROADCAST_GROUPS = 50_000


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a window of three words that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_text(text: str) -> tuple:
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes.split() parts words at exactly SPACES
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(raw.count, (SPACES[i:i + 1] for i in range(len(SPACES))))),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), sum(map(str.isupper, text)) if not raw.islower() else 0)


def measures(text: Column) -> Column:
    """Struct of the counts in ``MEASURES`` for each text."""
    return per_text(text, MEASURES, lambda: lambda texts: [measure_text(t) for t in texts])


def ratios(m: Column) -> dict[str, Column]:
    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    return {"symbol_ratio": m["n_symbols"] / words,
            "dup_line_ratio": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
            "repeat_ratio": m["n_repeat_words"] / words, "upper_ratio": m["n_upper"] / chars}


def base_failed(m: Column) -> Column:
    """Fixed rules: under 50 words, or over half the words in repeated windows."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def fit_thresholds(measured: DataFrame, lang: str = "lang", source: str = "source",
                   measure: str = "measure") -> DataFrame:
    """One row per (lang, source) with the upper fence of each ratio."""
    m = F.col(measure)
    rows = measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"),
                           *[c.cast("double").alias(n) for n, c in ratios(m).items()])
    sketches = [F.kll_sketch_agg_double(n, F.lit(SKETCH_K)).alias(n) for n in RATIOS]
    groups = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketches).checkpoint()
    merged = [F.kll_merge_agg_double(n, F.lit(SKETCH_K)).alias(f"of_{n}") for n in RATIOS]

    def wider(by: list[str], prefix: str) -> DataFrame:
        out = groups.groupBy(*by).agg(F.sum("n").alias("n_wide"), *merged)
        return out.select(*[F.col(b).alias(f"wide_{b}") for b in by], F.col("n_wide").alias(f"n_{prefix}"),
                          *[F.col(f"of_{n}").alias(f"{prefix}_{n}") for n in RATIOS])

    overall = wider([], "all").first()
    joined = groups.join(wider(["lang"], "lang"), F.col("lang").eqNullSafe(F.col("wide_lang")))

    def fence(name: str) -> Column:
        sketch = (F.when(F.col("n") >= LEAST_GROUP, F.col(name))
                  .when(F.col("n_lang") >= LEAST_GROUP, F.col(f"lang_{name}"))
                  .otherwise(F.lit(None if overall[f"all_{name}"] is None else bytes(overall[f"all_{name}"]))
                             .cast("binary")))
        q = [F.kll_sketch_get_quantile_double(sketch, F.lit(p)) for p in (0.25, 0.5, 0.75)]
        return (q[1] + REACH * F.greatest(q[2] - q[0], F.lit(RATIOS[name]))).alias(f"max_{name}")

    return joined.select(F.col("lang").alias("rule_lang"), F.col("source").alias("rule_source"),
                         *[fence(n) for n in RATIOS])


def judge(measured: DataFrame, thresholds: DataFrame, lang: str = "lang", source: str = "source",
          measure: str = "measure", verdict: str = "kept") -> DataFrame:
    """``measured`` with a boolean ``verdict``: base rules passed and under the group's fences."""
    thresholds = thresholds.checkpoint()
    if thresholds.count() <= BROADCAST_GROUPS:
        thresholds = F.broadcast(thresholds)
    m = F.col(measure)
    under = ~base_failed(m)
    for name, value in ratios(m).items():
        under = under & (value <= F.col(f"max_{name}"))
    on = F.col(lang).eqNullSafe(F.col("rule_lang")) & F.col(source).eqNullSafe(F.col("rule_source"))
    return measured.join(thresholds, on, "left").select(*[measured[c] for c in measured.columns],
                                                        F.coalesce(under, F.lit(False)).alias(verdict))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """Measures and verdict of every document; the texts are read once."""
    prepare(docs.sparkSession)
    measured = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                           measures(F.col(text)).alias("measure")).checkpoint()
    judged = judge(measured, fit_thresholds(measured))
    m = F.col("measure")
    return judged.select(F.col("key").alias(key), *[m[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"), "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Texts are measured again when filtering, which costs less than shuffling them.
    """
    prepare(docs.sparkSession)
    measured = docs.select(F.struct("*").alias("row"), measures(F.col("text")).alias("measure"))
    measured = measured.withColumns({"lang": F.col("row")["lang"], "source": F.col("row")["source"]})
    judged = judge(measured, fit_thresholds(measured))
    return judged.where("kept").select("row.*")
