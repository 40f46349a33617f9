"""Passages that repeat across documents, found by MinHash banding of paragraphs.

A copied passage seldom begins and ends with the paragraph around it. Documents are therefore cut into
short paragraphs where their own words say so: before each word pair whose hash is lower than those of
its neighbours. A passage of fifty words is then cut alike wherever it was pasted, apart from its ends.
This is done twice with independent hashes, as one set of cuts may leave a passage no whole paragraph.

1. A paragraph is its set of five-word shingle hashes. Each band is the least of them under one hash
   function, so two paragraphs with Jaccard similarity 0.8 share one of three bands in 99 of 100 cases.
2. Bands that hold different paragraphs are joined and the exact similarity is checked. Equal
   paragraphs need no check and count once, however many copies there are. In large bands only those
   that share a rare shingle are compared.
3. Links are clustered into components. A cluster in several documents is repeated text; its first
   document keeps it. Neighbouring or overlapping repeated paragraphs are reported as one passage.

A null text, or one of fewer than five words, has no paragraphs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.bytewords import LOWER, WHITE_SPACE, buffer_of, mix, runs, span_hashes, text_slices
from salesmart.llm.components import connected_components, forest
from salesmart.llm.scratch import Scratch

SHINGLE = 5
#: A cut is the lowest of this many word pairs to each side, so paragraphs have 7 words or more.
REACH = 6
#: One set of cuts is made with each of these.
SALTS = (0, 0x5851F42D4C957F2D)
BANDS = 3
SIMILARITY = 0.8
#: Shorter repeated passages are chance and idiom.
PASSAGE_WORDS = 12
#: Different paragraphs of one group that are compared in one go; larger groups are split into blocks.
BLOCK = 64
#: Keys of shared bands are sent to all tasks up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 64 << 20


def _cuts(words: np.ndarray, text: np.ndarray, salt: int) -> np.ndarray:
    """Whether a paragraph begins at each word.

    A phrase repeated over and over has many equal lowest pairs; the first and the last of them are cuts.
    """
    n = len(words)
    highest = np.uint64(2**64 - 1)
    pair = np.full(n + REACH, highest)
    pair[: n - 1] = np.where(text[1:] == text[:-1], mix(words[:-1] ^ (words[1:] << np.uint64(1)) ^ np.uint64(salt)), highest)
    owner = np.append(text, np.full(REACH, -1))
    lowest = pair[:n] < highest
    for k in range(1, REACH + 1):
        other = owner[k : n + k] != text
        lowest &= other | (pair[:n] <= pair[k : n + k])
        lowest[k:] &= other[:-k] | (pair[k:n] <= pair[: n - k])
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    for k in range(1, REACH + 1):
        same = text[k:] == text[:-k]
        before[k:] |= same & lowest[:-k]
        after[:-k] |= same & lowest[k:]
    return lowest & ~(before & after) | np.concatenate(([True], text[1:] != text[:-1]))


def _cut_batch(keys: pa.Array, texts: pa.Array) -> Iterator[list[pa.Array]]:
    """The paragraphs of each set of cuts."""
    raw, offsets = buffer_of(texts)
    data = LOWER[raw]
    starts, ends, text = runs(~WHITE_SPACE[data], offsets)
    if len(starts) < SHINGLE:
        return
    words = span_hashes(data, starts, ends)
    shingle = words[: len(words) - SHINGLE + 1].copy()
    for k in range(1, SHINGLE):
        shingle = mix(shingle) + words[k : len(words) - SHINGLE + 1 + k]
    shingle = mix(shingle)
    for salt in SALTS:
        begin = np.flatnonzero(_cuts(words, text, salt))
        size = np.diff(np.append(begin, len(words)))
        kept = size >= SHINGLE
        begin, size = begin[kept], size[kept]
        count = size - SHINGLE + 1
        offset = np.concatenate(([0], np.cumsum(count)))
        at = np.repeat(begin - offset[:-1], count) + np.arange(offset[-1])
        # 32 bits tell the few shingles of two paragraphs apart and halve what is stored.
        values = pa.array((shingle[at] >> np.uint64(32)).astype(np.int64).astype(np.int32), pa.int32())
        first_word = np.searchsorted(text, text[begin], "left")
        yield [keys.take(pa.array(text[begin])), pa.array((begin - first_word).astype(np.int32)), pa.array(size.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offset.astype(np.int32)), values)]


def paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``start`` and ``size`` in words, and ``shingles`` of every paragraph."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                for columns in _cut_batch(part.column(key), part.column(text)):
                    yield pa.RecordBatch.from_arrays(columns, [key, "start", "size", "shingles"])

    source = docs.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, start int, size int, shingles array<int>")


def _bands(shingles: str) -> Column:
    """The least shingle hash under each hash function; the function's number is part of it."""
    return F.array(*[F.array_min(F.transform(shingles, lambda s, b=b: F.xxhash64(s, F.lit(b)))) for b in range(BANDS)])


def _similar(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) >= SIMILARITY * F.size(F.array_union(a, b))


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links within one pair of blocks of a large band."""
    block = block.drop_duplicates("content")
    sets = [np.unique(s) for s in block["shingles"]]
    size = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros((len(sets), column.max() + 1), np.float32)
    held[np.repeat(np.arange(len(sets)), size), column] = 1
    common = held @ held.T
    a, b = forest(common >= SIMILARITY * (size[:, None] + size - common))
    content = block["content"].to_numpy()
    return pd.DataFrame({"a": content[a], "b": content[b]})


def _rarest(members: DataFrame) -> DataFrame:
    """``band, content, group``: the members of large bands by each of their rarest shingles.

    Most members of a large band share one common phrase and little else. Ordered by how many members
    of the band hold them, two similar sets of n shingles share one of the first n - ceil(0.8 n) + 1, so
    only members that share one of those need to be compared.
    """
    held = members.select("band", "content", F.explode(F.array_distinct("shingles")).alias("shingle"))
    holders = held.groupBy("band", "shingle").agg(F.count("*").alias("holders"))
    own = Window.partitionBy("band", "content")
    placed = held.join(holders, ["band", "shingle"]).withColumns({
        "size": F.count("*").over(own), "place": F.row_number().over(own.orderBy("holders", "shingle"))
    })
    first = F.col("place") <= F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-9) + 1
    return placed.where(first & (F.col("holders") > 1)).select("band", "content", F.array("band", F.col("shingle").cast("long")).alias("group"))


def near_links(contents: DataFrame, scratch: Scratch) -> DataFrame:
    """Links between different ``content`` numbers whose ``shingles`` are similar enough."""
    keyed = contents.select("content", "shingles", F.explode(_bands("shingles")).alias("band"))
    several = keyed.groupBy("band").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high").select("band")
    shared = scratch.save(several, "bands")
    small = 16 * shared.count() <= BROADCAST_BYTES
    members = scratch.save(keyed.join(F.broadcast(shared) if small else shared, "band").dropDuplicates(["band", "content"]), "members")
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    placed = members.join(sizes, "band")
    few = placed.where(F.col("size") <= BLOCK).select(F.array("band").alias("group"), "content", "shingles")
    many = placed.where(F.col("size") > BLOCK).drop("size")
    rare = scratch.save(_rarest(many).join(many, ["band", "content"]), "rarest")
    sizes = rare.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    split = rare.select("group", "content", "shingles").join(sizes, "group")
    few = few.unionByName(split.where("blocks = 1").drop("blocks"))
    other = few.select("group", F.col("content").alias("b"), F.col("shingles").alias("_b"))
    pairs = few.join(other, "group").where(F.col("content") < F.col("b")).where(_similar(F.col("shingles"), F.col("_b")))
    # Every two blocks of a large group meet once, so each of its pairs is compared in some task.
    own = F.pmod(F.xxhash64("content"), "blocks").cast("int")
    met = split.where("blocks > 1").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "content", "shingles")
    compared = met.repartition("group", "i", "j").groupBy("group", "i", "j").applyInPandas(_compare, "a long, b long")
    return pairs.select(F.col("content").alias("a"), "b").union(compared)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that also stand in other documents.

    Key, ``start`` and ``size`` in words, ``removed`` (words that an earlier document already has) and
    ``first`` (the earliest document that shares a part of the passage).
    """
    scratch = Scratch(docs.sparkSession, "passages")
    found = scratch.save(paragraphs(docs, key, text), "paragraphs").withColumn("content", F.xxhash64("shingles"))
    groups = connected_components(near_links(found, scratch), scratch)
    owners = found.groupBy("content").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    named = owners.join(groups, owners["content"] == groups["node"], "left").where("first < last or node is not null")
    named = scratch.save(named.select("content", "first", "last", F.coalesce("component", "content").alias("cluster")), "contents")
    clusters = named.groupBy("cluster").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    repeated = named.select("content", "cluster").join(clusters.select("cluster", "first"), "cluster")
    marked = found.select(key, "start", (F.col("start") + F.col("size")).alias("end"), "content").join(repeated, "content")
    in_text = Window.partitionBy(key).orderBy("start", "end")
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    # Words of overlapping paragraphs count once.
    held = F.when(F.col("first") < F.col(key), F.col("end"))
    fresh = F.greatest(held - F.greatest(F.col("start"), F.max(held).over(before)), F.lit(0))
    runs_ = marked.withColumns({"gap": gap.cast("int"), "fresh": F.when(held.isNull(), 0).otherwise(fresh)}).withColumn("run", F.sum("gap").over(in_text))
    size = (F.max("end") - F.min("start")).cast("long")
    passages = runs_.groupBy(key, "run").agg(F.min("start").alias("start"), size.alias("size"), F.sum("fresh").alias("removed"), F.min("first").alias("first"))
    return passages.where(F.col("size") >= PASSAGE_WORDS).drop("run")


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that other documents repeat."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.col("start").alias("start_word"), F.col("size").alias("n_words"), F.col("removed").alias("removed_words"), F.col("first").alias("first_doc_id"))
