"""Encoding and decoding with a SentencePiece model through a table of distinct chunks.

Such a model marks white space and treats the mark as part of the word after it. Where none of its
pieces has a mark behind another letter, no piece can reach from one marked word into the next.
A text is then cut before each mark, every distinct chunk is segmented once, and the ids of the
chunks are joined in the order of their places. Chunks are kept per Python worker, in a table of
bounded size, so that nothing but the texts moves between tasks.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

#: Chunks that a worker remembers, at most, and the letters of the longest one; beyond that the table starts anew.
REMEMBERED, LONGEST = 300_000, 100
#: Letters of texts encoded or decoded before their rows are passed on.
HELD = 500_000

MARK = "▁"
_CHUNK = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")


class ChunkTable(dict):
    """Ids by chunk, as little-endian unsigned 32-bit integers. model is the content of a model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model changes texts before it cuts them, so chunks can't be encoded on their own")
        if any(re.search(f"[^{MARK}]{MARK}", piece.piece) for piece in proto.pieces):
            raise ValueError("the model has pieces that reach from one word into the next")
        self.begin = " " if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = False
        self._processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.ends = self._processor.bos_id(), self._processor.eos_id()

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self._processor.encode(chunk), "<u4").tobytes()
        if len(chunk) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without begin and end ids."""
        return b"".join(self[found[0]] for found in _CHUNK.finditer(self.begin + text)) if text else b""


_made: dict[tuple[type, int], object] = {}


def _worker(kind: type, model: bytes):
    """This worker's table or processor for a model, kept from task to task."""
    key = kind, hash(model)
    if key not in _made:
        _made[key] = kind(model) if kind is ChunkTable else SentencePieceProcessor(model_proto=model)
    return _made[key]


def _convert(documents: DataFrame, source: str, target: str, kind: str, function, size) -> DataFrame:
    """Add a column (or replace one of that name) that holds function of the values of another one."""
    kept = [c for c in documents.columns if c != target]
    packed = documents.select(F.struct(*kept).alias("_doc"), F.col(source).alias("_in"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, out = 0, 0, []
            for value in batch.column("_in"):
                value = value.as_py()
                out.append(function(value))
                held += size(value)
                if held > HELD:
                    yield pa.RecordBatch.from_arrays([batch.column("_doc").slice(first, len(out)), pa.array(out, kinds[kind])], ["_doc", "_out"])
                    first, held, out = first + len(out), 0, []
            yield pa.RecordBatch.from_arrays([batch.column("_doc").slice(first, len(out)), pa.array(out, kinds[kind])], ["_doc", "_out"])

    kinds = {"binary": pa.binary(), "string": pa.string()}
    out = packed.mapInArrow(convert, packed.select("_doc").schema.add("_out", kind))
    return out.select(*[F.col("_doc")[c].alias(c) for c in kept], F.col("_out").alias(target))


def encode_pieces(documents: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "ids", with_ends: bool = True) -> DataFrame:
    """Encode whole texts, as the model's own library does without sampling.

    Adds the ids, one after another as little-endian unsigned 32-bit integers, with the model's begin
    and end ids around them if with_ends. A null text is encoded as an empty one. All rows and columns
    stay; a column named ids_column is replaced.
    """

    def encode(text: str | None) -> bytes:
        table = _worker(ChunkTable, model)
        begin, end = (np.array([i], "<u4").tobytes() for i in table.ends) if with_ends else (b"", b"")
        return begin + table.encode(text or "") + end

    return _convert(documents, text_column, ids_column, "binary", encode, lambda text: len(text or ""))


def decode_pieces(encoded: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Turn ids, as encode_pieces gives them, back into texts. Null ids give an empty text."""

    def decode(ids: bytes | None) -> str:
        return _worker(SentencePieceProcessor, model).decode(np.frombuffer(ids or b"", "<u4").tolist())

    return _convert(encoded, ids_column, text_column, "string", decode, lambda ids: len(ids or b""))
