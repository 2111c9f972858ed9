"""Encoding texts to the pieces of a SentencePiece BPE model, and decoding them, without its merge queue.

BPE merges the best-scored neighbours over and over. Its result is the only
way to cut a text into pieces of which every two neighbours, merged anew by
themselves, come out as the same two pieces: a merge across a border of the
result would also be made between the two pieces alone. So a text is encoded
from its end with the longest piece that gets on with the one after it. Where
none does, the last piece is taken back and a shorter one tried. The pieces from
a position on are unique as well, so a position that led nowhere once never needs
another visit.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Stretches and pairs of pieces are remembered up to so many, which bounds a task's memory; longer stretches aren't.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64


def packed_id(i: int) -> bytes:
    return i.to_bytes(4, "little")


@dataclass
class Pieces:
    """Pieces of a model with their packed ids and scores, the packed ids of single bytes, and what the search for pieces needs.

    ``shorter`` gives the next shorter piece that a piece ends with, ``matches``
    finds pieces of two characters or more. ``follows``
    tells for every two characters, numbered by ``number``, whether they stand
    side by side in some piece; 0 is the number of all characters without one.
    """

    packed: dict[str, bytes]
    scores: dict[str, float]
    bytes: list[bytes]
    shorter: dict[str, str]
    matches: ahocorasick.Automaton
    number: np.ndarray
    follows: np.ndarray

    @staticmethod
    def of(model: sentencepiece.SentencePieceProcessor) -> Pieces:
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        ids = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not any(test(i) for test in special)}
        matches = ahocorasick.Automaton()
        for piece in ids:
            if len(piece) > 1:
                matches.add_word(piece, piece)
        matches.make_automaton()
        letters = sorted(set("".join(ids)))
        number = np.zeros(sys.maxunicode + 1, np.int32)
        number[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        follows = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for piece in ids:
            codes = number[[ord(c) for c in piece]]
            follows[codes[:-1], codes[1:]] = True
        return Pieces({piece: packed_id(i) for piece, i in ids.items()}, {piece: model.get_score(i) for piece, i in ids.items()},
                      [packed_id(model.piece_to_id(f"<0x{b:02X}>")) for b in range(256)],
                      {piece: next((piece[n:] for n in range(1, len(piece)) if piece[n:] in ids), "") for piece in ids}, matches, number, follows)

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text by BPE: the best-scored neighbours first, the leftmost of equal ones."""
        def score(i: int) -> float:
            return self.scores.get(parts[i] + parts[i + 1], -math.inf)

        parts = list(text)
        scores = [score(i) for i in range(len(parts) - 1)]
        while scores and (best := max(scores)) > -math.inf:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in range(max(at - 1, 0), min(at + 1, len(scores))):
                scores[i] = score(i)
        return parts

    def stretches(self, text: str) -> list[str]:
        """Cut a text between characters that stand side by side in no piece; no piece crosses such a cut."""
        codes = self.number.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        # One index into the table's rows laid end to end is quicker than two.
        cuts = (np.flatnonzero(~self.follows.ravel().take(codes[:-1] * len(self.follows) + codes[1:])) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])]


class Remembered(dict):
    """Results of a function of short keys. When there are too many, those not used for long are forgotten."""

    def __init__(self, function: Callable, longest: int = LONGEST_REMEMBERED):
        super().__init__()
        self.function, self.longest, self.older = function, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Turns texts into packed ids: four bytes an id, lowest byte first, with the model's begin and end ids."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model, self.pieces = model, Pieces.of(model)
        self.fitting = Remembered(self.fit)
        self.packed = Remembered(self.pack)
        self.begin, self.end = packed_id(model.bos_id()), packed_id(model.eos_id())

    def fit(self, pair: tuple[str, str]) -> str:
        """The longest piece that the first of two pieces ends with, itself included, and that gets on with the second; else an empty text."""
        piece, after = pair
        if not piece or self.pieces.merge(piece + after) == ([piece, after] if after else [piece]):
            return piece
        return self.fitting[self.pieces.shorter.get(piece, ""), after]

    def cut(self, text: str) -> list[str]:
        """The pieces of a text; a character that is in no piece stands for itself."""
        # Of the matches that end at a character, the automaton gives the longest first.
        longest = dict(reversed(list(self.pieces.matches.iter(text))))
        shorter, fitting = self.pieces.shorter, self.fitting
        failed, any_failed = bytearray(len(text) // 8 + 1), False
        taken, after, at = [], "", len(text)
        piece = longest.get(at - 1) or text[-1:]
        while at:
            piece = fitting[piece, after]
            while any_failed and piece and failed[at - len(piece) >> 3] >> (at - len(piece) & 7) & 1:
                piece = fitting[shorter.get(piece, ""), after]
            if piece:
                taken.append(piece)
                at -= len(piece)
                after, piece = piece, longest.get(at - 1) or text[at - 1:at]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                any_failed = True
                last = taken.pop()
                at += len(last)
                after, piece = taken[-1] if taken else "", shorter.get(last, "")
        return taken[::-1]

    def pack(self, text: str) -> bytes:
        packed = self.pieces.packed
        return b"".join([packed.get(piece) or b"".join([self.pieces.bytes[b] for b in piece.encode()]) for piece in self.cut(text)])

    def encode(self, text: str | None) -> bytes:
        return b"".join([self.begin, *map(self.packed.__getitem__, self.pieces.stretches(self.model.normalize(text or ""))), self.end])


class Decoder:
    """Turns packed ids back into text. Bytes that make no character become replacement characters."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        ids = range(model.vocab_size())
        self.texts = np.array([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else " ⁇ ".encode() if model.is_unknown(i)
                               else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids], dtype=object)
        self.control = np.array([model.is_control(i) for i in ids])
        # A model may put a space before the first word, which is taken away again.
        self.leading = np.array([model.normalize("a") == f"{SPACE}a" and model.id_to_piece(i).startswith(SPACE) for i in ids])

    def decode(self, packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4")
        ids = ids[~self.control[ids]]
        text = b"".join(self.texts[ids].tolist())
        return text[int(len(ids) > 0 and self.leading[ids[0]]):].decode("utf-8", "replace")


@lru_cache(2)
def _loaded(kind: type[Encoder | Decoder], model: bytes) -> Encoder | Decoder:
    """One encoder and decoder for all tasks that a Python worker runs."""
    return kind(sentencepiece.SentencePieceProcessor(model_proto=model))


def token_ids(text: Column, model: bytes) -> Column:
    """The ids of each text as packed by Encoder; NULL is an empty text, which has the begin and end ids only."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([_loaded(Encoder, model).encode(t.as_py()) for t in texts], pa.binary())

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of packed ids; NULL has an empty one."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([_loaded(Decoder, model).decode(p.as_py()) for p in packed], pa.string())

    return decode(ids)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, which go to every task; without a path, MODEL in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def tokenized(documents: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``, the packed ids of the column text, and ``decoded``, the text that they stand for.

    Every row gets both, whatever its other columns hold. Columns of these
    names are replaced.
    """
    return documents.withColumn("ids", token_ids(F.col("text"), model)).withColumn("decoded", decoded(F.col("ids"), model))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids each document has, and digests of the packed ids and of the text decoded from them."""
    rows = tokenized(read_table(spark, folder, "documents").select("doc_id", "text"), read_model())
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
