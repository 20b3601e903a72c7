"""SentencePiece encoding and decoding with a shared-prefix forward search.

Texts repeat their words, and words share their beginnings.  Each batch
therefore encodes its distinct marked words (``▁word``) once, in sorted order,
which is a depth-first walk through their trie: the forward state of every
common prefix is kept and only the rest of a word is searched.

The vocabularies rank their merges rather than score whole segmentations.  For
these the forward state of a prefix is the one last piece that its own encoding
ends with: a piece may follow another if merging their letters leaves exactly
these two, and one candidate always survives.  The ids equal those of the
SentencePiece library.
"""

from __future__ import annotations

import re
from functools import cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: Letters of the encoded words, and of the pairs of pieces, that a worker remembers between batches.
REMEMBERED = 4_000_000
#: Longer words are rarely met again.
LONGEST_REMEMBERED = 32
#: Letters of the texts that are encoded together.
LETTERS_AT_ONCE = 500_000


class Codec:
    """Encodes and decodes texts with the vocabulary of one model file.

    The model must rank merges, fall back to bytes, mark spaces only at the
    start of its pieces and leave texts as they are otherwise.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in usual}
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in usual}
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256 or any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError(f"{model_file} does not fall back to bytes, or has pieces of several words")
        self.written = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        self.shown = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.shown[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            self.shown[i] = bytes([byte])
        if model.unk_id() >= 0:
            self.shown[model.unk_id()] = " ⁇ ".encode()
        # Where no piece mixes letters with other characters, texts part there as safely as at spaces.
        if any(a.isalpha() != b.isalpha() for p in self.ids for a, b in zip(p.lstrip(MARK), p.lstrip(MARK)[1:])):
            raise ValueError(f"{model_file} has pieces that mix letters with other characters")
        self.words = re.compile(rf"{MARK}*[^\W\d_{MARK}]+|{MARK}*[\W\d_]+?(?=[^\W\d_]|{MARK}|\Z)|{MARK}+")
        self.endings = {p[at:]: False for p in self.ids for at in range(len(p))} | dict.fromkeys(self.ids, True)
        self.known: dict[str, bytes] = {}
        self.follows: dict[str, dict[str, bool]] = {}  # by piece: whether another may come after it
        self.known_letters = self.follows_letters = 0

    def _merged(self, letters: str) -> list[str]:
        """The pieces that merging the best-ranked neighbours first leaves."""
        parts = list(letters)
        while True:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            if not ranks or (best := min(ranks)) == np.inf:
                return parts
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, before: str, piece: str) -> bool:
        """Find out, and remember, whether merging the letters of both leaves exactly these two pieces."""
        if self.follows_letters > REMEMBERED:
            self.follows.clear()
            self.follows_letters = 0
        found = self._merged(before + piece) == ([before, piece] if before else [piece])
        self.follows.setdefault(before, {})[piece] = found
        self.follows_letters += len(before) + len(piece)
        return found

    def _encode_words(self, words: list[str]) -> None:
        """Remember the ids of distinct words, walking their trie depth-first."""
        endings, follows = self.endings, self.follows
        # last[n]: the last piece of the first n letters; after[n]: what is known to follow it
        last, after, before = [""], [follows.setdefault("", {})], ""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del last[shared + 1 :], after[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                piece = word[start]
                is_piece = True  # a letter without a piece is written as bytes
                while True:
                    if is_piece:
                        fits = after[start].get(piece)
                        if self._follows(last[start], piece) if fits is None else fits:
                            last.append(piece)
                            after.append(follows.setdefault(piece, {}))
                            break
                    start -= 1
                    piece = word[start:end]
                    is_piece = endings[piece]
            before, end, pieces = word, len(word), []
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            self.known[word] = b"".join([self.written.get(p) or self._as_bytes(p) for p in reversed(pieces)])

    def _as_bytes(self, letter: str) -> bytes:
        return np.array([self.bytes[b] for b in letter.encode()], np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        split = [None if t is None else self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if self.known_letters > REMEMBERED:
            self.known.clear()
            self.known_letters = 0
        new = [w for w in {w for words in split if words for w in words} if w not in self.known]
        self._encode_words(new)
        ids = [None if words is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
            else:
                self.known_letters += len(word)
        return ids

    def decode(self, ids: np.ndarray | None) -> str | None:
        if ids is None:
            return None
        return b"".join(map(self.shown.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@cache
def _codec(model_file: str) -> Codec:
    return Codec(model_file)


def encode(documents: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the piece ids of every text; a null text has null, an empty one none.

    ``model_file`` must be readable under this path on every executor.  Other
    columns stay.
    """

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        codec, out = _codec(model_file), []
        together = texts.str.len().fillna(0).cumsum() // LETTERS_AT_ONCE
        for _, part in texts.groupby(together.to_numpy()):
            out += codec.encode(part.tolist())
        return pd.Series(out, dtype=object)

    return documents.withColumn(ids_column, encoded(F.col(text_column)))


def decode(encoded: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that each row's piece ids stand for; null ids have null.

    Texts come back exactly, but for the mark ``▁`` itself, which reads as a
    space.
    """

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        codec = _codec(model_file)
        return pd.Series([codec.decode(None if i is None else i.tolist()) for i in ids], dtype=object)

    return encoded.withColumn(text_column, decoded(F.col(ids_column)))
