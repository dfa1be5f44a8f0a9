"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary reads a text once. At each position it
reports, along its output links, every piece that ends there; each of them relaxes the best
score at that position (Viterbi). The segmentation is the one with the highest sum of piece
scores. Characters without a piece are written as bytes, so decoding restores every text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import read_documents

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Segmented words that a worker remembers.
REMEMBERED = 300_000


class Pieces:
    """A vocabulary of (piece, score) by id, with the ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[int, tuple[str, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.letters = frozenset(p for p, _ in pieces.values() if len(p) == 1)
        self.fallback = 2 * min((s for _, s in pieces.values()), default=0.0) - 10
        # Where spaces only begin pieces, a word's segmentation doesn't depend on the others.
        apart = not any(SPACE in p.lstrip(SPACE) for p, _ in pieces.values())
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+")
        self.word_ids = lru_cache(REMEMBERED)(lambda word: self.segment(word).tobytes())

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model file that has byte pieces."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls({i: (model.id_to_piece(i), model.get_score(i)) for i in ids if i not in special},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, (piece, score) in self.pieces.items():
            found.add_word(piece, (len(piece), score, i))
        found.make_automaton()
        return found

    def segment(self, text: str) -> array:
        """Ids of the best segmentation of ``text``, its spaces being written as in pieces."""
        end = len(text)
        best, back = [0.0] + [float("-inf")] * end, [-1] * (end + 1)
        lone = [] if self.letters.issuperset(text) else [i for i, c in enumerate(text, 1) if c not in self.letters]
        lone.append(end + 1)
        passed, gap = 0, lone[0]
        for last, (length, score, piece) in self.automaton.iter(text):
            while gap <= last:
                self._pass(best, back, gap)
                passed += 1
                gap = lone[passed]
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, piece
        for gap in lone[passed:-1]:
            self._pass(best, back, gap)
        ids = array("i")
        while end:
            piece = back[end]
            if piece >= 0:
                ids.append(piece)
                end -= len(self.pieces[piece][0])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(text[end - 1].encode()))
                end -= 1
        ids.reverse()
        return ids

    def _pass(self, best: list[float], back: list[int], at: int) -> None:
        """Relax position ``at`` over the character before it, which is no piece."""
        if best[at - 1] + self.fallback > best[at]:
            best[at], back[at] = best[at - 1] + self.fallback, -1

    def encode(self, text: str | None) -> array:
        """Piece ids of a text; none for null or empty text. The text is read as if a space
        came first, as the vocabulary's words begin with one."""
        out = array("i")
        for i, part in enumerate(text.split(SPACE) if text else ()):
            if i:  # the sign that stands for a space in pieces, in the text itself
                out.extend(self.byte_ids[b] for b in SPACE.encode())
            for word in self.words.findall((SPACE if not i else "") + part.replace(" ", SPACE)):
                out.frombytes(self.word_ids(word))
        return out

    @cached_property
    def spelled(self) -> list[bytes]:
        found = [b""] * (1 + max([*self.pieces, *self.byte_ids]))
        for i, (piece, _) in self.pieces.items():
            found[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            found[i] = bytes([b])
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text that :meth:`encode` made ``ids`` from."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode()


def encoded(model: Pieces, text: Column) -> Column:
    """A struct of pieces, the ids of a text, and restored, whether decoding them gives it
    back (null as empty)."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("pieces array<int>, restored boolean")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            ids, ends, restored = array("i"), array("i", [0]), []
            for text in (value.as_py() for value in batch):
                found = shared.value.encode(text)
                ids.extend(found)
                ends.append(len(ids))
                restored.append(shared.value.decode(found) == (text or ""))
            lists = pa.ListArray.from_arrays(*[pa.array(np.frombuffer(a, np.int32) if a else [], pa.int32()) for a in (ends, ids)])
            yield pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["pieces", "restored"])
    return of(text)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, n_pieces, restored and pieces for each row of ``docs`` (doc_id, text), by the
    model at ``model_path``, or else the default one in the folder TOKENIZER_DIR. The
    vocabulary is read once and sent to the workers. Other columns are not read."""
    model = Pieces.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return (docs.select("doc_id", encoded(model, F.col("text")).alias("e"))
            .select("doc_id", F.size("e.pieces").alias("n_pieces"), "e.restored", "e.pieces"))


def pieces_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every row of the documents table."""
    return encode_documents(read_documents(spark, root))
