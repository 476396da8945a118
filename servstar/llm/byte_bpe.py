"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file lists byte strings in merge order. They are written as a
sentencepiece BPE model: each byte stands as one character, each piece scores
its negative rank, and normalisation is off, so the best-scored merge is the
lowest-ranked one. Texts are split by the vocabulary's pattern and each
pre-token is encoded on its own; decoding maps every id back to its bytes.

Each text is encoded where Spark reads it; the driver ships the model once.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: How the vocabulary splits texts: contractions, then letters, digits or
#: other signs with one leading space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A byte b is written as the character U+0100 + b, always a letter.
FIRST_CHARACTER = 0x100
_AS_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}

#: Encoded pre-tokens that a task remembers.
CACHE_SIZE = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, a space, the rank per line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose ids are the ranks; one unknown piece follows them."""
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder over one vocabulary."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.split(text)
        known = self.known
        if len(known) > CACHE_SIZE:
            known.clear()
        new = [part for part in set(parts) if part not in known]
        known.update(zip(new, map(self._encode_part, new)))
        return np.frombuffer(b"".join([known[part] for part in parts]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids.tolist()])

    def _encode_part(self, part: str) -> bytes:
        raw = part.encode()
        whole = self.ranks.get(raw)
        ids = [whole] if whole is not None else self.pieces.encode(_characters(raw))
        return np.array(ids, "<u4").tobytes()


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text); ids is an array of token ids.

    Null and empty texts have no ids. Other columns are ignored.
    """
    return _with_codec(documents, rank_file, "ids array<int>", lambda codec, text: {"ids": codec.encode(text).astype("i4")})


def round_trip_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``documents``.

    The digests cover the ids as little-endian unsigned 32-bit integers and the
    bytes decoded from them, in lower-case hex.
    """
    def digests(codec: ByteBpe, text: str) -> dict:
        ids = codec.encode(text)
        return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
                "decoded_sha256": hashlib.sha256(codec.decode(ids)).hexdigest()}

    return _with_codec(documents, rank_file, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_CHARACTERS)


def _with_codec(documents: DataFrame, rank_file: str, columns: str, result) -> DataFrame:
    """Apply ``result(codec, text)`` to each text, one small batch at a time."""
    tokens = read_ranks(rank_file)
    shared = documents.sparkSession.sparkContext.broadcast((tokens, build_model(tokens)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [result(codec, text or "") for text in part["text"].to_pylist()]
                values = [pa.array([row[name] for row in rows]) for name in rows[0]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *values], ["doc_id", *rows[0]])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, {columns}")
