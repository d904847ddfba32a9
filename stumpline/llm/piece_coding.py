"""Exact SentencePiece encoding of merge-type (BPE) models, and decoding.

The model's rule merges the best-scored pair of neighbours again and again.
Here the same pieces are found from left to right: two pieces may stand side
by side only if merging their joined text gives back these two, and a text has
just one row of pieces in which all neighbours agree. An Aho-Corasick
automaton gives the longest piece at each place. Where it does not agree with
the piece before it, shorter ones are tried; a place where none fits is marked
in a bitfield and never entered again, so the work grows with the length of
the text.

Ids are stored as binary values of little-endian unsigned 32-bit integers,
from the begin id to the end id.

Defined results: a NULL or empty text has only the begin and end id and
decodes to an empty text. Rows keep their ``doc_id``, repeated and NULL ones
included; other columns are ignored. NULL ids decode to an empty text. A
character without a piece becomes its bytes.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table
from .pieces import CHUNK, ChunkIds, PieceBytes, text_groups

MEMORY_PAIRS = 200_000


def piece_model(path: str | None = None) -> bytes:
    """The model file, read where the job starts and sent to the workers."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceCoder:
    """Encodes and decodes with the pieces and scores of one model."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        names = [reader.id_to_piece(i).replace("▁", " ") for i in ids]
        self.begin, self.end, self.unknown = reader.bos_id(), reader.eos_id(), reader.unk_id()
        self.byte_ids = {int(names[i][3:-1], 16): i for i in ids if reader.is_byte(i)}
        special = [reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) for i in ids]
        self.ids = {names[i]: i for i in ids if not special[i]}
        self.scores = {names[i]: reader.get_score(i) for i in ids if not special[i]}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.agreed: dict[tuple[str, str], bool] = {}
        # A match at the end of a text is empty.
        if any(len(CHUNK.findall(p)) > 2 for p in self.ids):
            raise ValueError("the model has pieces that span words")
        self.chunks = ChunkIds(self.chunk_ids)

        written = [b"" if reader.is_control(i) else names[i].encode() for i in ids]
        for value, i in self.byte_ids.items():
            written[i] = bytes([value])
        written[self.unknown] = " ⁇ ".encode()
        self.bytes = PieceBytes(written)
        self.hidden = np.array([reader.is_control(i) for i in ids])
        self.spaced = np.array([not special[i] and names[i].startswith(" ") for i in ids])

    def merge(self, text: str) -> list[str]:
        """The model's own rule: merge the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            best, place = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return parts
            parts[place:place + 2] = [parts[place] + parts[place + 1]]

    def agree(self, left: str, right: str) -> bool:
        """Whether both pieces stay as they are when they stand side by side."""
        pair = left, right
        known = self.agreed.get(pair)
        if known is None:
            if len(self.agreed) > MEMORY_PAIRS:
                self.agreed.clear()
            known = self.agreed[pair] = self.merge(left + right) == [p for p in pair if p]
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text; single characters count as pieces."""
        longest = [1] * len(text)
        for last, size in self.automaton.iter(text):
            longest[last - size + 1] = size
        failed = bytearray(len(text) // 8 + 1)
        known, agree, length = self.agreed.get, self.agree, len(text)
        ends, pieces, at, before, size = [0], [], 0, "", longest[0]
        while True:
            while size:
                end = at + size
                if not failed[end >> 3] >> (end & 7) & 1:
                    piece = text[at:end]
                    agreed = known((before, piece))
                    if agreed or agreed is None and agree(before, piece):
                        break
                size -= 1
                while size > 1 and text[at:at + size] not in self.ids:
                    size -= 1
            if size:
                pieces.append(piece)
                if end == length:
                    return pieces
                ends.append(end)
                at, before, size = end, piece, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                ends.pop()
                size = at - ends[-1]
                at = ends[-1]
                pieces.pop()
                before = pieces[-1] if pieces else ""

    def chunk_ids(self, chunk: str) -> list[int]:
        ids = []
        for piece in self.split(chunk.replace("▁", " ")):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, without begin and end, and how many each has."""
        return self.chunks.encode([" " + t.replace("▁", " ") if t else "" for t in texts])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one row of ids, without the space that encoding put first."""
        codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))
        hidden = self.hidden[ids]
        shown = ids[~hidden]
        # Bytes on both sides of a begin or end id never form one character.
        runs = np.split(ids, np.flatnonzero(hidden))
        text = "".join(self.bytes.join(run).tobytes().decode("utf-8", "each-byte") for run in runs)
        return text[int(len(shown) > 0 and self.spaced[shown[0]]):]


def _coder(sent) -> PieceCoder:
    """The worker's coder; it lives as long as the worker's copy of the broadcast value."""
    shared = sent.value
    if "coder" not in shared:
        shared["coder"] = PieceCoder(shared["model"])
    return shared["coder"]


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text, with begin and end id."""
    sent = documents.sparkSession.sparkContext.broadcast({"model": model})

    def encode(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            coder = _coder(sent)
            for group in text_groups(batch):
                texts = pc.fill_null(group.column("text"), "").to_pylist()
                ids, counts = coder.encode(texts)
                ends = np.cumsum(counts)
                framed = np.insert(ids, np.stack([ends - counts, ends], 1).ravel(),
                                   np.tile([coder.begin, coder.end], len(texts))).astype("<u4")
                offsets = np.concatenate([[0], 4 * np.cumsum(counts + 2)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [group.column("doc_id"), pa.Array.from_buffers(
                        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(framed)])],
                    names=["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast({"model": model})

    def decode(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            coder = _coder(sent)
            for group in text_groups(batch, column="ids"):
                texts = [coder.decode(np.frombuffer(ids or b"", "<u4"))
                         for ids in group.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*group.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id bigint, ids binary, text string")


def run_piece_coding(spark: SparkSession, base: str) -> DataFrame:
    """Every text to ids and back: number of ids, and digests of the ids and the decoded text."""
    model = piece_model()
    coded = decode_ids(encode_texts(read_table(spark, base, "documents"), model), model)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
