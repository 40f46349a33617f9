"""Benchmark decontamination with a distributed positional index.

The index stores where each word stands: one posting ``(word, doc_id, position)`` for every training
word that some test item uses, and one end mark per document that keeps its length. Words that no item
uses cannot match and are not stored.

A test item is searched along diagonals. If a document holds a run of the item's words, position minus
place in the item is the same for all of them. Every window of the item nominates its two rarest words
(more if some may be missing);
their postings, shifted by their places, are intersected, and the few diagonals on which both meet are
compared with the document word by word. So frequent words are never joined, unless an item has no
others.

Everything is a DataFrame expression. Documents and items with null or empty texts have no words and
match nothing. Repeated items count once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch
from salesmart.operators.joins import bounded_broadcast

NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Consecutive item words that count as an occurrence; a shorter item must occur whole.
WINDOW = 13
END = ""
#: Item words go to every task up to this many, and are joined by a shuffle beyond it.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), NON_WORD), "")


def test_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item_key``, the item's id and its ``words``; one row per distinct item with words."""
    rows = benchmark.select(F.xxhash64(item, text).alias("item_key"), F.col(item).alias("item_id"), words_of(F.col(text)).alias("words"))
    return rows.where(F.size("words") > 0).dropDuplicates(["item_key"])


def postings(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index: ``word``, key and ``position`` from 0. The end mark stands at the document's length."""
    used = items.select(F.explode("words").alias("word")).union(docs.sparkSession.createDataFrame([(END,)], "word string")).distinct()
    placed = docs.select(key, F.posexplode(F.concat(words_of(F.col(text)), F.array(F.lit(END)))).alias("position", "word"))
    return placed.join(bounded_broadcast(used, BROADCAST_ROWS), "word", "left_semi")


def _needed(length: Column, share: float) -> Column:
    """The fewest words, one at least, that make up ``share`` of ``length`` words."""
    return F.greatest(F.ceil(length * F.lit(share) - 1e-9), F.lit(1)).cast("int")


def _rarest(items: DataFrame, index: DataFrame, window: int, share: float = 1.0) -> DataFrame:
    """``word``, ``place`` and ``item_key`` of the rarest words of every window that can occur.

    They are two more than may be missing, so every match holds two of them.
    """
    counts = index.groupBy("word").agg(F.count("*").alias("n"))
    placed = items.select("item_key", F.posexplode("words").alias("place", "word")).join(counts, "word", "left")
    ranked = placed.groupBy("item_key").agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("w"))
    size = F.least(F.size("w"), F.lit(window))
    by_count = F.transform("w", lambda x: F.struct(x["n"].alias("n"), x["place"].alias("place"), x["word"].alias("word")))
    windows = F.transform(F.sequence(F.lit(1), F.size("w") - size + 1), lambda s: F.sort_array(F.slice(by_count, s, size)))
    missing = size - _needed(size, share)
    possible = F.filter(windows, lambda w: F.get(w, missing)["n"] > 0)
    chosen = F.flatten(F.transform(possible, lambda w: F.slice(w, F.lit(1), missing + 2)))
    return ranked.select("item_key", F.size("w").alias("length"), F.explode(F.array_distinct(chosen)).alias("c")).select("item_key", "length", "c.place", "c.word")


def diagonals(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0, key: str = "doc_id", share: float = 1.0) -> DataFrame:
    """Key, ``item_key``, ``length`` and ``start``: where an item may begin in a document (may be negative).

    With ``slop`` each word may stand that many words before or after its place, and with a ``share``
    below 1 the other words of the window may be missing.
    """
    met = index.join(bounded_broadcast(_rarest(items, index, window, share), BROADCAST_ROWS), "word")
    met = met.select(key, "item_key", "length", "place", (F.col("position") - F.col("place")).alias("start"))
    if slop:
        met = met.withColumn("start", F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop)))
    both = met.groupBy(key, "item_key", "length", "start").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    return both.where((F.col("a") < F.col("b")) | (_needed(F.col("length"), share) == 1)).select(key, "item_key", "length", "start")


def _aligned(docs: DataFrame, items: DataFrame, found: DataFrame, slop: int, key: str, text: str) -> DataFrame:
    """Per diagonal the item's ``words`` and the stretch of the document from ``start - slop`` on."""
    per_doc = found.groupBy(key).agg(F.collect_list(F.struct("item_key", "length", "start")).alias("found"))
    split = docs.select(key, F.col(text).alias("_text")).join(per_doc, key).select(key, "found", words_of(F.col("_text")).alias("_words"))
    # Words before the document's first one never match.
    def stretch(x: Column) -> Column:
        first = x["start"] - slop
        pad = F.array_repeat(F.lit(END), F.greatest(-first, F.lit(0)))
        return F.concat(pad, F.slice("_words", F.greatest(first, F.lit(0)) + 1, F.greatest(x["length"] + 2 * slop + F.least(first, F.lit(0)), F.lit(0))))

    rows = split.select(key, F.explode(F.transform("found", lambda x: F.struct(x["item_key"].alias("item_key"), x["start"].alias("start"), stretch(x).alias("stretch")))).alias("x"))
    return rows.select(key, "x.*").join(items, "item_key")


def phrase_matches(docs: DataFrame, index: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every occurrence of an item's window: key, ``item_id``, ``start`` and ``size`` in words."""
    rows = _aligned(docs, items, diagonals(index, items, window, 0, key), 0, key, text)
    same = F.zip_with("stretch", "words", lambda a, b: F.coalesce(a == b, F.lit(False)))
    size = F.least(F.size("words"), F.lit(window))
    rows = rows.select(key, "item_id", "start", size.alias("size"), same.alias("same"))
    starts = F.filter(F.sequence(F.lit(0), F.size("same") - F.col("size")), lambda s: F.forall(F.slice("same", s + 1, F.col("size")), lambda x: x))
    return rows.select(key, "item_id", "start", "size", F.explode(starts).alias("at")).select(key, "item_id", (F.col("start") + F.col("at")).alias("start"), "size")


def proximity_matches(docs: DataFrame, index: DataFrame, items: DataFrame, slop: int = 3, share: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places where at least ``share`` of an item's words stand within ``slop`` words of their place."""
    rows = _aligned(docs, items, diagonals(index, items, 1 << 30, slop, key, share), slop, key, text)
    near = F.size(F.filter(F.transform("words", lambda w, i: F.array_contains(F.slice("stretch", i + 1, 2 * slop + 1), w)), lambda x: x))
    found = rows.select(key, "item_id", "start", (near / F.size("words")).alias("share"))
    return found.where(F.col("share") >= share).groupBy(key, "item_id").agg(F.max_by("start", "share").alias("start"), F.max("share").alias("share"))


def _covered(spans: Column) -> Column:
    """Words covered by ``(start, size)`` spans in ascending order."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("until"))

    def add(seen: Column, span: Column) -> Column:
        end = (span["start"] + span["size"]).cast("long")
        fresh = F.greatest(end - F.greatest(seen["until"], span["start"].cast("long")), F.lit(0).cast("long"))
        return F.struct((seen["total"] + fresh).alias("total"), F.greatest(end, seen["until"]).alias("until"))

    return F.aggregate(spans, zero, add, lambda seen: seen["total"])


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, the ids of ``items`` found in it, and ``contaminated``.

    A document is contaminated when hit words make up at least a twentieth of it.
    """
    scratch = Scratch(docs.sparkSession, "phrase-index")
    items = scratch.save(test_items(benchmark), "items")
    index = scratch.save(postings(docs, items, key, text), "postings")
    matches = phrase_matches(docs, index, items, key=key, text=text)
    hits = matches.groupBy(key).agg(
        _covered(F.sort_array(F.collect_set(F.struct("start", "size")))).alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    lengths = index.where(F.col("word") == END).select(key, F.col("position").cast("long").alias("n_words"))
    full = lengths.join(hits, key, "left").select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return full.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words found in every document, and whether they are too many."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
