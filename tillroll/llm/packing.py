"""Packing tokenized documents into training sequences of bounded length.

Every task keeps a fixed number of open windows.  A piece goes to the window that it fills best; when
none has room, the fullest is emitted.  What stays open at the end of the tasks is merged by fewer
and fewer tasks in the same way.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillroll.llm.columns import checkpointed, read_documents
from tillroll.llm.words import slices, texts_of

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 32
LARGEST_GAP = 32  # a window with more room is filled with the head of the piece that did not fit
END_ID = 2
_KNOWN_WORDS = 500_000  # kept by each Python worker
_END_MARKS = b".,;:!?#*$%&|"
_MERGED_TASKS = 64
_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


class WordEncoder:
    """Token ids as little-endian 32-bit integers, for tokenizers that drop white space and case.

    Such a tokenizer encodes every word by itself, and the marks that end a word apart from its letters,
    so each distinct part is encoded once and kept.
    """

    def __init__(self, tokenizer: bytes, end_id: int = END_ID):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.end = Tokenizer.from_buffer(tokenizer), array("I", [end_id]).tobytes()
        self.model = self.tokenizer.model
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}
        whole = self.tokenizer.encode("Ab.,  \n c", add_special_tokens=False).ids
        if array("I", whole).tobytes() + self.end != self.encode([b"Ab., c"])[0]:
            raise ValueError("this tokenizer does not encode words one by one")

    def _learn(self, words: list[bytes]) -> None:
        joined = b" ".join(words).lower()
        lower = joined.split(b" ") if words else []
        if any(token in joined for token in self.special):  # found in the text as it is
            lower = [word if any(token in low for token in self.special) else low
                     for word, low in zip(words, lower, strict=True)]
        stems = [low.rstrip(_END_MARKS) for low in lower]
        stems = [stem if stem[-1:].isalpha() else low for stem, low in zip(stems, lower, strict=True)]
        ends = [low[len(stem):] for stem, low in zip(stems, lower, strict=True)]
        other = []
        for part in set(stems).union(ends).difference(self.parts):
            if part.isalpha() and part.islower():  # ASCII letters reach the model as they are
                self.parts[part] = array("I", [token.id for token in self.model.tokenize(part.decode())]).tobytes()
            else:
                other.append(part)
        encoded = self.tokenizer.encode_batch_fast([part.decode() for part in other], add_special_tokens=False)
        self.parts.update(zip(other, (array("I", found.ids).tobytes() for found in encoded), strict=True))
        parts = self.parts
        self.words.update(zip(words, [parts[stem] + parts[end] for stem, end in zip(stems, ends, strict=True)], strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        distinct = set().union(*split)
        if len(self.words) > _KNOWN_WORDS:
            self.words.clear()
        if len(self.parts) > _KNOWN_WORDS:
            self.parts = {b"": b""}
        self._learn(list(distinct.difference(self.words)))  # of a dict: looks up, doesn't copy its keys
        return [b"".join([*map(self.words.__getitem__, words), self.end]) for words in split]


@lru_cache(maxsize=2)
def _encoder(tokenizer: bytes, end_id: int) -> WordEncoder:
    return WordEncoder(tokenizer, end_id)


class Packer:
    """Open windows of one task.  A piece is (document, start, ids, document's tokens)."""

    def __init__(self, emit: Callable[[list], None], tokens: int, windows: int, gap: int):
        self.emit, self.tokens, self.windows, self.gap = emit, tokens, windows, gap
        self.open: list[list] = []  # [free tokens, pieces]

    def add(self, document, start: int, ids: bytes, doc_tokens: int) -> None:
        ids = memoryview(ids)  # cut without copying the rest of a long document
        while ids:
            length = len(ids) // 4
            fitting = [window for window in self.open if window[0] >= length]
            if length >= self.tokens:
                target = [self.tokens, []]
            elif fitting:
                target = min(fitting, key=lambda window: window[0])
            elif len(self.open) < self.windows:
                target = [self.tokens, []]
                self.open.append(target)
            else:
                target = min(self.open, key=lambda window: window[0])
                if target[0] <= self.gap:
                    self._close(target)
                    continue
            taken = min(length, target[0])
            target[1].append((document, start, bytes(ids[:4 * taken]), doc_tokens))
            target[0] -= taken
            start, ids = start + taken, ids[4 * taken:]
            if not target[0]:
                self._close(target)

    def _close(self, window: list) -> None:
        self.open = [other for other in self.open if other is not window]
        self.emit(window[1])

    def finish(self) -> None:
        """Emit the open windows as full ones, then in lengths that are powers of two."""
        pieces = [piece for _, own in self.open for piece in own]
        self.open, room, own = [], 0, []
        left = sum(len(piece[2]) // 4 for piece in pieces)
        for document, start, ids, doc_tokens in pieces:
            while ids:
                if not room:
                    room = min(self.tokens, 1 << (left.bit_length() - 1))
                    left -= room
                taken = min(len(ids) // 4, room)
                own.append((document, start, ids[:4 * taken], doc_tokens))
                start, ids, room = start + taken, ids[4 * taken:], room - taken
                if not room:
                    self.emit(own)
                    own = []


def _pack(frame: DataFrame, pieces_of: Callable[[pa.RecordBatch], Iterable[tuple]], round_number: int,
          last: bool, keep_ids: bool, options: tuple[int, int, int]) -> DataFrame:
    """Run a packer in every task; pieces of windows still open have no ``sequence_id``, but their ids."""
    id_field = frame.schema["doc_id"]
    schema = T.StructType([id_field, *T._parse_datatype_string(
        "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        first = (round_number << 56) + (TaskContext.get().partitionId() << 32)
        emitted = 0

        def emit(pieces: list, closed: bool = True) -> None:
            nonlocal emitted
            offset = 0
            for document, start, ids, doc_tokens in pieces:
                length = len(ids) // 4
                rows.append((document, start, length, zlib.crc32(ids), doc_tokens, first + emitted if closed else None,
                             offset, ids if keep_ids or not closed else None))
                offset += length
            emitted += closed

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 8
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(column, pa.int64()) for column in columns[1:7]),
                 pa.array(columns[7], pa.binary())], ["doc_id", *_COLUMNS])

        packer, id_type = Packer(emit, *options), None
        for incoming in batches:
            id_type = incoming["doc_id"].type
            for piece in pieces_of(incoming):
                packer.add(*piece)
                if len(rows) >= 4096:
                    yield batch()
        if id_type is None:
            return
        if last:
            packer.finish()
        for _, pieces in packer.open:
            emit(pieces, closed=False)
        yield batch()

    return frame.mapInArrow(packed, schema)


def pack_sequences(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   windows: int = OPEN_WINDOWS, gap: int = LARGEST_GAP, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``.

    A document is its token ids and ``end_id``; null and empty texts are the end alone.  Documents are
    cut only into full sequences or to close a gap of more than ``gap`` tokens.  The last few sequences
    have lengths that are powers of two, so at most ``gap`` tokens of any sequence are padding.
    ``ids`` holds little-endian 32-bit integers, or null without ``keep_ids``.  Repeated rows are packed
    separately; an empty table gives no rows.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoder = _encoder(tokenizer.value, end_id)
        for part in slices([batch], max_bytes=2 << 20):
            for document, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts_of(part["text"])), strict=True):
                yield document, 0, ids, len(ids) // 4

    def left_open(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = [batch[name].to_pylist() for name in ("doc_id", "start", "ids", "doc_tokens")]
        return zip(*columns, strict=True)

    options = (tokens, windows, gap)
    found = checkpointed(_pack(docs.select("doc_id", "text"), encoded, 0, False, keep_ids, options))
    result, tasks, round_number = found.where("sequence_id is not null"), found.rdd.getNumPartitions(), 0
    while True:
        tasks, round_number = -(-tasks // _MERGED_TASKS), round_number + 1
        still_open = found.where("sequence_id is null").select("doc_id", "start", "ids", "doc_tokens").repartition(max(tasks, 1))
        found = checkpointed(_pack(still_open, left_open, round_number, tasks <= 1, keep_ids, options))
        result = result.unionByName(found.where("sequence_id is not null"))
        if tasks <= 1:
            return result


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document lies in sequences of 4,096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(read_documents(spark, data_dir), path, keep_ids=False).drop("ids")
