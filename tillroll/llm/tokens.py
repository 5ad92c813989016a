"""Token counts of whole texts, also of huge ones, with a SentencePiece model.

A huge text is encoded in overlapping chunks with offsets.  Neighbouring chunks are spliced at a token
boundary that both have and that no vocabulary piece can cross, so neither side could have been encoded
otherwise.  When an overlap has no such boundary it is widened, if need be to the end of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tillroll.llm.columns import read_documents
from tillroll.llm.words import slices, texts_of

TOKEN_LIMIT = 4096
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
_MARK = "▁"  # stands for a space inside pieces


class TokenCounter:
    """Counts the tokens of texts without begin, end or added special tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.inside = {piece[n:n + 2] for piece in pieces for n in range(len(piece) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        short = [text if len(text) <= self.chunk + self.overlap else "" for text in texts]
        found = list(map(len, self.processor.encode(short, num_threads=1)))
        for n, text in enumerate(texts):
            if text and not short[n]:
                found[n] = self.count_long(text)
        return found

    def _starts(self, text: str, start: int, end: int) -> list[int]:
        """Where each token of ``text[start:end]`` begins in the text."""
        found = self.processor.encode(text[start:end], return_type="offset_mapping")
        return [start + begin for begin, _ in found["offsets"]]

    def _splice(self, text: str, left: list[int], right: list[int]) -> int | None:
        """The last common boundary that no piece can cross."""
        for at in sorted(set(left) & set(right), reverse=True):
            if at > right[0] and text[at - 1:at + 1].replace(" ", _MARK) not in self.inside:
                return at
        return None

    def count_long(self, text: str) -> int:
        total, spliced, start, overlap = 0, 0, 0, self.overlap
        left = self._starts(text, 0, self.chunk + overlap)
        while start + self.chunk + overlap < len(text):
            after = start + self.chunk
            right = self._starts(text, after, after + self.chunk + self.overlap)
            at = self._splice(text, [begin for begin in left if begin > after], right)
            if at is None:
                overlap *= 4
                left = self._starts(text, start, after + overlap)
                continue
            total += sum(spliced <= begin < at for begin in left)
            spliced, start, left, overlap = at, after, right, self.overlap
        return total + sum(begin >= spliced for begin in left)


@lru_cache(maxsize=2)
def _counter(model: bytes, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(model, chunk, overlap)


def count_tokens(docs: DataFrame, model_path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    Null text counts as empty and has no tokens; repeated rows count alike.  The model file is read
    once here and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value, chunk, overlap)
        for batch in slices(batches):
            texts = texts_of(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()),
                 pa.array(counter.counts([text.decode() for text in texts]), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(counted, schema)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, data_dir), path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
