"""SentencePiece ids of whole texts, with each distinct word segmented once.

In most SentencePiece vocabularies no piece holds a white-space marker after another character, so
no merge can cross from a word into the marker of the next one. A text then falls apart into marked
words whose segmentations are independent. Each task keeps a table from marked word to ids: a text's
ids are the table's entries joined in the order of its words, byte for byte what the library returns.

A vocabulary that breaks this rule, or changes characters before segmenting, is encoded text by text
instead; :func:`words_are_independent` decides. A null text counts as empty.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.bytewords import text_slices

MARKER = "▁"
#: A table is emptied when it holds this many words, which bounds a task's memory, not its results.
TABLE_WORDS = 500_000
_WORD = re.compile(" *[^ ]+| +$")


def words_are_independent(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether joining the ids of marked words gives the ids of the text, for any text."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model.serialized_model_proto())
    rules, user_defined = proto.normalizer_spec, 4
    plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.add_dummy_prefix and rules.escape_whitespaces
    bpe = proto.trainer_spec.model_type == 2 and not proto.trainer_spec.treat_whitespace_as_suffix
    return plain and bpe and not any(p.type == user_defined or MARKER in p.piece.lstrip(MARKER) for p in proto.pieces)


def little_endian(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class PieceEncoder:
    """Encodes and decodes whole texts with one model file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.by_word = words_are_independent(self.model)
        self.table: dict[str, bytes] = {}
        self.begin, self.end = little_endian([self.model.bos_id()]), little_endian([self.model.eos_id()])

    def _learn(self, words: set[str]) -> None:
        """Add the ids of words that the table lacks."""
        new = [w for w in words if w not in self.table]
        if len(self.table) + len(new) > TABLE_WORDS:
            self.table.clear()
            new = list(words)
        # The library puts a marker in front of a text; it stands for the word's own first blank.
        # A lone blank leaves no text to put it in front of.
        lone = [self.model.piece_to_id(MARKER)]
        self.table.update((w, little_endian(ids or lone)) for w, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end, as bytes of little-endian 32-bit integers."""
        if not self.by_word:
            return [self.begin + little_endian(ids) + self.end for ids in self.model.encode(texts, num_threads=1)]
        marked = [_WORD.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        self._learn(set(chain.from_iterable(marked)))
        return [self.begin + b"".join(map(self.table.__getitem__, words)) + self.end for words in marked]

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of this Python process; later tasks find its table filled."""
    return PieceEncoder(model_file)


def encode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``ids`` (binary, little-endian 32-bit) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            for part in text_slices(batch, text):
                ids = pieces.encode([t or "" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(ids, pa.binary())], [key, "ids"])

    source = docs.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """Key and ``text`` of every row of :func:`encode`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                texts = [pieces.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(texts, pa.string())], [key, "text"])

    source = encoded.select(key, "ids")
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, text string")


def digests(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: number of ids, digest of the ids and digest of the text they decode to.

    One pass over the texts; neither ids nor decoded texts leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            for part in text_slices(batch, text):
                counts, of_ids, of_text = [], [], []
                for ids in pieces.encode([t or "" for t in part.column(text).to_pylist()]):
                    counts.append(len(ids) // 4)
                    of_ids.append(hashlib.sha256(ids).hexdigest())
                    of_text.append(hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
                columns = [part.column(key), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_tokens_report(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded with a 32,000-piece model."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return digests(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
