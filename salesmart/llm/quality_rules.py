"""Rule-based quality filter: a threshold table compiled into one projection.

:func:`measures` gives the counts that rules refer to, :data:`RULES` bounds their ratios, and
:func:`apply_rules` turns both into plain column expressions. There is no shuffle and no Python code
on the executors: a document is judged where it is read.

A null or empty text has no words and fails the length rule. Ratios with a zero denominator are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it was for on with as be at by this are from or an not "
    "der die das und ist in den von zu mit sich des auf ein eine im dem nicht als auch "
    "le la les de des un une et en que qui dans pour est pas au du sur par avec "
    "el los las del y por con una su para como se lo no al es"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document only if ``low <= numerator / denominator <= high``."""

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value = F.col(self.numerator).cast("double")
        if self.denominator:
            value = F.coalesce(F.try_divide(value, F.col(self.denominator).cast("double")), F.lit(0.0))
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        return ok


RULES = (
    Rule("length", "n_words", low=50, high=1_000_000),
    Rule("word_length", "word_chars", "n_words", low=2, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.3),
    Rule("exclaiming_words", "n_exclaiming", "n_words", high=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.5),
)


def _windows(words: Column) -> Column:
    """A hash of each run of three words, in text order."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _repeated(ordered: Column) -> Column:
    """Positions of windows that occur twice or more; ``ordered`` holds (hash, position) by hash."""
    def twin(w: Column, i: Column) -> Column:
        return (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"])

    return F.sort_array(F.transform(F.filter(ordered, lambda w, i: F.coalesce(twin(w, i), F.lit(False))), lambda w: w["i"]))


def _covered(positions: Column) -> Column:
    """Words inside three-word windows at these ascending positions."""
    fresh = F.transform(positions, lambda at, i: F.least(F.coalesce(F.get(positions, i + 1) - at, F.lit(3)), F.lit(3)))
    return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules use. Words are runs of characters other than ASCII white space."""
    body = F.coalesce(F.col(text), F.lit(""))
    full_lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("_words", F.filter(F.split(body, WHITE), lambda w: w != "")).withColumn("_lines", full_lines)
    hashed = split.withColumn("_windows", _windows(F.col("_words")))
    several = F.size(F.array_distinct("_windows")) < F.size("_windows")
    numbered = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    sorted_windows = hashed.withColumn("_ordered", F.when(several, F.sort_array(numbered)))
    return (
        sorted_windows.withColumn("_repeated", _repeated(F.col("_ordered")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_exclaiming": F.size(F.filter("_words", lambda w: w.endswith("!"))).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            "n_repeat_words": F.coalesce(_covered(F.col("_repeated")), F.lit(0)).cast("long"),
        })
        .drop("_words", "_lines", "_windows", "_ordered", "_repeated")
    )


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules`` (names, in table order) and ``kept``."""
    failed = F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules]))
    return measured.withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, whether it fails the base limits, and the verdict of all rules."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = apply_rules(measures(docs)).withColumn("base_failed", base_failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("kept")).alias("kept"), "failed_rules",
    )
