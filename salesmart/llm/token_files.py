"""Token files: frequency-ranked ids in a byte-aligned code with separate control bytes.

Every text is encoded once and its ids are stored. One pass over the ids counts them; the next replaces
each id by its rank (0 for the most frequent) and packs the ranks. A rank takes 1 to 4 data
bytes, and a control byte holds the lengths of four ranks, two bits each. Frequent ids therefore take
ten bits, and a reader finds all value positions of a block from its control bytes with one table
lookup and a running sum.

A token file is a Parquet file of documents in ascending key order: ``key``, ``n_tokens``,
``control`` and ``data``. The rank table is stored beside the files. Spark's own writer commits them,
so a lost executor leaves no partial file behind. A null text has no ids but the end id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.bytewords import buffer_of, byte_set, span_hashes, text_slices
from salesmart.llm.scratch import Scratch

#: Each Python process keeps the ids of this many distinct words; results do not depend on it.
TABLE_WORDS = 1_000_000
#: Texts are encoded in slices of this size, which bounds the arrays over their words.
SLICE_BYTES = 1 << 20
ASCII_WHITE = byte_set((9, 13), (28, 32))
#: The other characters that Unicode counts as white space.
WIDE_WHITE = re.compile("|".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))).encode())
ALPHANUMERIC = byte_set((48, 57), (65, 90), (97, 122))
#: What ends a run of letters or digits for certain: ASCII but for blanks and the apostrophe of "don't".
AFTER_WORD = byte_set((0, 31), (33, 38), (40, 47), (58, 64), (91, 96), (123, 127))
MARK = byte_set((33, 47), (58, 64), (91, 96), (123, 126))
LINE_END = byte_set((9, 13))
#: Byte lengths of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def _slices(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column that cuts ``data`` into pieces of these sizes."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.binary())


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(control bytes, data bytes) of each document, whose 32-bit values follow each other."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    blocks = -(-counts // 4)  # every document starts a control byte of its own
    codes = np.zeros(4 * blocks.sum(), np.uint8)
    shift = 4 * (np.cumsum(blocks) - blocks) - (np.cumsum(counts) - counts)
    codes[np.arange(len(values)) + np.repeat(shift, counts)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    total = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    ends = np.cumsum(counts)
    return _slices(control, blocks), _slices(data, total[ends] - total[ends - counts])


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of one document of :func:`pack`."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class WordEncoder:
    """Byte-level BPE ids of many texts, from a table of distinct words.

    The tokenizer cuts a text before every blank that stands between two visible characters, so a
    word with its leading blank has the same ids wherever it stands. It also cuts between a word and the
    punctuation or line end behind it, so "word", "word," and "word." share an entry. Each distinct
    piece is encoded once and found again by a 64-bit hash of its bytes. Texts where a blank touches
    other white space, the start or the end are given to the tokenizer whole, as are those that hold the
    name of a special token.

    The name of a special token in a text, such as ``<|endoftext|>``, gives that token, as the library
    does by default; with ``ordinary`` it is encoded like any other text.
    """

    def __init__(self, tokenizer_file: str, ordinary: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = ordinary
        self.size = self.tokenizer.get_vocab_size()
        self.names = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_blank = np.zeros(self.size, bool)
        self.after_blank[[i for piece, i in self.tokenizer.get_vocab().items() if piece.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words. Those between blanks go to the tokenizer as one long text."""
        inner = np.array([w[0] == " " and not w[-1].isspace() for w in words])
        apart = self._ids([w for w, together in zip(words, inner) if not together])
        joined = self._ids(["".join(w for w, together in zip(words, inner) if together)])[0]
        starts = np.flatnonzero(self.after_blank[joined])
        counts = np.zeros(len(words), np.int64)
        counts[~inner] = [len(ids) for ids in apart]
        counts[inner] = np.diff(np.append(starts, len(joined)))
        order = np.argsort(~inner, kind="stable")  # the pool gets the long text first
        first = np.empty(len(words), np.int64)
        first[order] = len(self.pool) + np.cumsum(counts[order]) - counts[order]
        self.pool = np.concatenate((self.pool, joined, *apart))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.count = (np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.first, first), (self.count, counts)))

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text number) of every word, then the numbers of the texts left whole."""
        white = ASCII_WHITE[data]
        raw = data.tobytes()
        for found in WIDE_WHITE.finditer(raw):
            white[found.start() : found.end()] = True
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        blanks = np.flatnonzero(data == 32)
        padded = np.append(white, True)
        touching = padded[blanks - 1] | padded[blanks + 1] | cut[blanks] | cut[blanks + 1]
        named = [m.start() for name in self.names for m in re.finditer(re.escape(name), raw)]
        whole = np.unique(np.searchsorted(offsets, np.append(blanks[touching], named).astype(np.int64), "right") - 1)
        cut[blanks] = True
        left, right = data[:-1], data[1:]
        cut[1:-1] |= (ALPHANUMERIC[left] & AFTER_WORD[right]) | (MARK[left] & LINE_END[right])
        starts = np.flatnonzero(cut[:-1])
        texts = np.searchsorted(offsets, starts, "right") - 1
        ends = np.append(starts[1:], len(data))
        keep = ~np.isin(texts, whole)
        return starts[keep], ends[keep], texts[keep], whole

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(table row of each distinct word, number of the distinct word at each position)."""
        distinct, where, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > TABLE_WORDS:
            self._forget()
        row = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = row < len(self.hashes)
        known[inside] = self.hashes[row[inside]] == distinct[inside]
        if not known.all():
            raw = data.tobytes()
            self._learn(distinct[~known], [raw[a:b].decode() for a, b in zip(starts[where[~known]].tolist(), ends[where[~known]].tolist())])
            row = np.searchsorted(self.hashes, distinct)
        return row, number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        data, offsets = buffer_of(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts, ends, of_text, whole = self._words(data, offsets)
        row, number = self._look_up(data, starts, ends)
        counts, first = self.count[row][number], self.first[row][number]
        ids = self.pool[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        per_text = np.bincount(of_text, counts, len(texts)).astype(np.int64)
        if len(whole):
            apart = self._ids([data[offsets[i] : offsets[i + 1]].tobytes().decode() for i in whole])
            parts = np.split(ids, np.cumsum(per_text)[:-1])
            for i, own in zip(whole, apart):
                parts[i], per_text[i] = own, len(own)
            ids = np.concatenate(parts)
        return ids, per_text


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, ordinary: bool = False) -> WordEncoder:
    """The encoder of this Python process; later tasks find its table filled."""
    return WordEncoder(tokenizer_file, ordinary)


def encode_documents(docs: DataFrame, tokenizer_file: str, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``ids`` of every document, as little-endian integers of ``width`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                ids, counts = words.encode(part.column(text))
                columns = [part.column(key), _slices(ids.astype(f"<u{width}").view(np.uint8), width * counts)]
                yield pa.RecordBatch.from_arrays(columns, [key, "ids"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def rank_ids(encoded: DataFrame, end_id: int, width: int) -> np.ndarray:
    """The ids in use from the most to the least frequent, with one ``end_id`` per document; ties by id.

    Each task sends one count per id, so what reaches the driver is one row per vocabulary entry.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                found = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), f"<u{width}"), minlength=len(total))
                found[: len(total)] += total
                total = found
                total[end_id] += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    rows = rows.sort_values(["n", "id"], ascending=[False, True])
    return rows["id"].to_numpy(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as token files under ``path/blocks`` and their rank table under ``path/ranks``.

    ``end_id`` follows every document. Each file holds a range of keys in ascending order.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-ids")
    width = 2 if max(encoder(tokenizer_file).size - 1, end_id) < 1 << 16 else 4
    encoded = scratch.save(encode_documents(docs, tokenizer_file, width, key, text), "ids")
    by_rank = rank_ids(encoded, end_id, width)
    ranks = [(rank, token) for rank, token in enumerate(by_rank.tolist())]
    spark.createDataFrame(ranks, "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=end_id)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "ids"):
                rows = part.column("ids").to_pylist()
                counts = np.array([len(row) // width for row in rows], np.int64)
                ended = np.insert(np.frombuffer(b"".join(rows), f"<u{width}"), np.cumsum(counts), end_id)
                columns = [part.column("part"), part.column(key), pa.array(counts + 1, pa.int64()), *pack(rank_of[ended], counts + 1)]
                yield pa.RecordBatch.from_arrays(columns, ["part", key, "n_tokens", "control", "data"])

    files = encoded.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    ordered = files.sortWithinPartitions(key).withColumn("part", F.spark_partition_id())
    kind = docs.schema[key].dataType.simpleString()
    blocks = ordered.mapInArrow(run, f"part int, `{key}` {kind}, n_tokens long, control binary, data binary")
    blocks.write.parquet(f"{path}/blocks")
    scratch.drop("ids")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of the token files: ``part``, key, ``start`` (ids before it) and ``ids`` (binary)."""
    by_rank = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")["id"].to_numpy(np.uint32)
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "data"):
                values = zip(*(part.column(name).to_pylist() for name in ("control", "data", "n_tokens")))
                ids = [by_rank[unpack(*v)].astype("<u4").tobytes() for v in values]
                yield pa.RecordBatch.from_arrays([part.column("part"), part.column(key), part.column("n_tokens"), pa.array(ids, pa.binary())], ["part", key, "n_tokens", "ids"])

    kind = blocks.schema[key].dataType.simpleString()
    return blocks.mapInArrow(run, f"part int, `{key}` {kind}, n_tokens long, ids binary")


def with_starts(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``start``, the ids of all documents before each one in key order.

    Files follow each other in key order, so a document starts at the total of the earlier files plus
    the running total in its own. Only one row per file is ordered in a single task.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = documents.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    files = files.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    running = documents.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return running.join(files, "part").withColumn("start", F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def token_files_report(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back and describe each document found there."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scratch = Scratch(spark, "token-files")
    path = scratch.path("files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(scratch.save(found, "documents")).select("doc_id", "start", "n_tokens", "ids_crc32")
