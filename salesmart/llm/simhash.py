"""SimHash fingerprints and their near-duplicate groups, found with vantage-point trees.

A fingerprint has a bit set where more than half of a text's shingle hashes have it set. Equal
fingerprints are one point, so thousands of copies cost no more than one text.

The points are spread over the leaves of a vantage-point tree. Each inner node has a vantage point
and a radius: points within the radius go inside, the others outside, and outer points at most
``max_bits`` beyond the radius go to both sides. By the triangle inequality, any two points within
``max_bits`` of each other then meet in a leaf. Leaves are searched in parallel by the same rule, and
each returns at most one link per point and block, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.bytewords import LOWER, buffer_of, text_slices
from salesmart.llm.components import connected_components, forest
from salesmart.llm.scratch import Scratch

#: Points that one leaf should hold, and how deep the distributed tree may grow.
LEAF_POINTS = 20_000
MAX_DEPTH = 16
#: The tree is laid out by a sample of this many points per leaf, so by 524,288 points at most.
SAMPLE_PER_LEAF = 8
#: Points that are compared all with all.
BLOCK = 1024


def fingerprint(words: list[bytes], size: int = 3, seed: int = 42) -> int:
    """The SimHash of a word list over shingles of ``size`` words; fewer words are one shingle."""
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), seed) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65_536):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``fingerprint`` (64 bits as a long) of every text. A null or empty text has zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                data, offsets = buffer_of(part.column(text))
                lower = LOWER[data].tobytes()
                prints = [fingerprint(lower[a:b].split(), size) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(prints, pa.int64())], [key, "fingerprint"])

    source = docs.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, fingerprint long")


def _distance(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _divide(points: np.ndarray, depth: int, max_bits: int) -> tuple | None:
    """A vantage-point tree over a sample as nested (vantage, radius, inside, outside); None is a leaf."""
    if depth == 0 or len(points) < 2 * SAMPLE_PER_LEAF:
        return None
    away = _distance(points, points[0])
    radius = int(np.median(away))
    near, far = points[away <= radius + max_bits], points[away > radius]
    if not len(far) or len(near) > 0.95 * len(points):
        return None
    return points[0], radius, _divide(near, depth - 1, max_bits), _divide(far, depth - 1, max_bits)


def _route(tree: tuple | None, rows: np.ndarray, points: np.ndarray, max_bits: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf number, rows of the points that belong there)."""
    if tree is None or not len(rows):
        yield path, rows
        return
    vantage, radius, inside, outside = tree
    away = _distance(points[rows], vantage)
    yield from _route(inside, rows[away <= radius + max_bits], points, max_bits, 2 * path)
    yield from _route(outside, rows[away > radius], points, max_bits, 2 * path + 1)


def _link_blocks(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that join the points of two blocks as all their close pairs would."""
    points = np.concatenate((left, right)) if right is not left else left
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits
    member, head = forest(close)
    return np.stack((points[member], points[head]), 1)


def close_links(points: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links whose components are those of all pairs of ``points`` within ``max_bits``."""
    if len(points) > BLOCK:
        away = _distance(points, points[len(points) // 2])
        radius = int(np.median(away))
        near, far = points[away <= radius + max_bits], points[away > radius]
        if len(far) and len(near) <= 0.95 * len(points):
            yield from close_links(near, max_bits)
            yield from close_links(far, max_bits)
            return
    blocks = np.array_split(points, -(-len(points) // BLOCK))
    for i, left in enumerate(blocks):
        for right in blocks[i:] if len(blocks) == 1 else blocks[i + 1 :]:
            yield _link_blocks(left, right, max_bits)


def near_links(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values that differ in at most ``max_bits``."""
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, points.count()) / LEAF_POINTS)))))
    sample = points.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_LEAF << depth).toPandas()
    tree = _divide(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), depth, max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for leaf, rows in _route(tree, np.arange(len(own)), own, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), leaf)), pa.array(own[rows].view(np.int64))], ["leaf", "fingerprint"])

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        own = leaf["fingerprint"].to_numpy(np.int64).view(np.uint64)
        links = np.concatenate([np.zeros((0, 2), np.uint64), *close_links(own, max_bits)])
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    placed = points.select("fingerprint").mapInArrow(spread, "leaf long, fingerprint long")
    return placed.groupBy("leaf").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = 3, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``fingerprint`` and ``component_id``, the smallest key reachable over close fingerprints."""
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.save(fingerprints(docs, size, key, text), "fingerprints")
    points = scratch.save(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "points")
    groups = connected_components(near_links(points, max_bits), scratch)
    named = points.join(groups, points["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    heads = named.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = named.join(heads, "component").select("fingerprint", "component_id")
    return marked.join(scratch.save(lookup, "groups"), "fingerprint").select(key, "fingerprint", "component_id")


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
