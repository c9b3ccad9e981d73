"""Encode texts into the ids of a public SentencePiece BPE vocabulary, and decode ids into texts.

Merging pairs by rank gives every prefix of a text exactly one encoding, and the encoding of a shorter
prefix starts that of a longer one.  So it is enough to know each prefix's last piece.  An automaton
finds the pieces that end at a position; the last piece is the one that the piece before it stands
next to without the two merging otherwise.  The ids are then read off backwards from the end.

The library ``sentencepiece`` only reads the vocabulary file.  Texts are cut into words with
the spaces before them, which no piece crosses, and a process remembers the ids of short words.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: A word with the spaces before it, or the spaces at the end.
WORDS = re.compile(" *[^ ]+| +")
#: Characters of words, and pairs of pieces, that a process remembers before it starts anew.
CACHED_CHARACTERS, CACHED_PAIRS = 8_000_000, 500_000
#: Longest word that is remembered.
LONG = 48


def vocabulary_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


class Pieces(dict):
    """A vocabulary with the prefix-table encoder and the decoder; as a dict, packed ids by word, found when asked for."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) or not self.ids.keys() >= set(piece) for piece in self.ids):
            raise ValueError(f"{path} has pieces that cross from one word into the next, or with characters that are none")
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_ids = set(self.bytes.values())
        self.parts = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.parts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.parts[i] = bytes([byte])
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.held = 0
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.pairs: dict[int, bool] = {}

    def edge(self, piece: str) -> tuple[list, list] | None:
        """How ``piece`` grows: its first and its last parts, each with the score at which it came to be.

        Neighbours merge best score first, leftmost among equals.  None if that leads to other pieces.
        """
        if piece not in self.edges:
            parts, first, last = list(piece), [(piece[0], None)], [(piece[-1], None)]
            while len(parts) > 1:
                joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                score = max(joined)
                at = joined.index(score)
                if score == -np.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append((parts[0], score))
                if at == len(parts) - 1:
                    last.append((parts[-1], score))
            self.edges[piece] = (first, last) if len(parts) == 1 else None
        return self.edges[piece]

    def fits(self, before: str | int, piece: str) -> bool:
        """Whether merging leaves ``before`` and ``piece`` side by side; ``before`` is 0 at the start of a word.

        Both grow towards their border, the better merge first.  They don't fit if a merge across the border comes first.
        """
        edges = self.edge(piece), before and self.edge(before)
        if None in edges or not before:
            return None not in edges
        (right, _), (_, left) = edges
        i = j = 0
        while True:
            grows_left = left[i + 1][1] if i + 1 < len(left) else -np.inf
            grows_right = right[j + 1][1] if j + 1 < len(right) else -np.inf
            across = self.scores.get(left[i][0] + right[j][0])
            if across is not None and across > grows_left and across >= grows_right:
                return False
            if grows_left == grows_right == -np.inf:
                return True
            if grows_left >= grows_right:
                i += 1
            else:
                j += 1

    def word_ids(self, text: str) -> list[int]:
        """Ids of a word with the spaces before it: fill the table of last pieces, then walk back from the end.

        In the table, 0 stands for the start and for a character without a piece, which nothing merges with.
        """
        last, settled, pairs, base = [0] * (len(text) + 1), 0, self.pairs, len(self.parts)
        for end, (size, piece) in self.automaton.iter(text):
            if end >= settled:
                before = last[end + 1 - size]
                pair = before * base + piece
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.fits(before and self.pieces[before], self.pieces[piece])
                if fits:
                    settled = end + 1
                    last[settled] = piece
        out, end = [], len(text)
        while end:
            piece = last[end]
            if piece:
                out.append(piece)
                end -= len(self.pieces[piece])
            else:
                out.extend([self.bytes[b] for b in reversed(text[end - 1].encode())])
                end -= 1
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.word_ids(SPACE + word.replace(" ", SPACE))).tobytes()
        if len(word) <= LONG:
            if self.held >= CACHED_CHARACTERS:
                self.clear()
                self.held = 0
            self[word] = ids
            self.held += len(word) + 1
        return ids

    def encode(self, text: str) -> array:
        text = text.replace(SPACE, " ")
        if "  " in text or text[-1:] == " " or text[:1] == " ":
            words = [word[1:] for word in WORDS.findall(" " + text)]
        else:
            words = text.split(" ") if text else []
        return array("i", b"".join(map(self.__getitem__, words)))

    def forget(self) -> None:
        """Free the memory that remembered words and pairs take."""
        self.clear()
        self.pairs.clear()
        self.edges.clear()
        self.held = 0

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids`` without the space put before it; each byte that is not part of UTF-8 becomes U+FFFD."""
        text = b"".join(map(self.parts.__getitem__, ids))
        if ids and ids[0] not in self.byte_ids:
            text = text.removeprefix(b" ")
        return text.decode("utf-8", "replace_each_byte")


@cache
def loaded(path: str) -> Pieces:
    """The vocabulary at ``path``, with what the tasks of this process have found so far."""
    return Pieces(path)


def encode(text: str | Column = "text", folder: str | None = None) -> Column:
    """Column of type array<int>: the ids of each whole text, none for NULL and empty texts."""
    path = vocabulary_file(folder)

    def of_batch(pieces: Pieces, texts: pa.Array) -> pa.Array:
        # The ids of a batch can be large: they are kept once, and not beyond the batch.
        found, ends = array("i"), [0]
        for text in texts:
            found.extend(pieces.encode(text.as_py() or ""))
            ends.append(len(found))
        values = pa.Array.from_buffers(pa.int32(), len(found), [None, pa.py_buffer(found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = loaded(path)
        for texts in batches:
            yield of_batch(pieces, texts)

    # Spark evaluates a non-deterministic function once, even where several columns are made from its result.
    return F.arrow_udf(ids, "array<int>").asNondeterministic()(text)


def decoded(path: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts of batches of lists of ids."""
    pieces = loaded(path)
    # This process may have encoded before; another one does now, and remembers its own words.
    pieces.forget()
    for lists in batches:
        yield pa.array([pieces.decode(x.values.to_pylist() if x.is_valid else []) for x in lists], pa.string())


def decode(ids: str | Column = "ids", folder: str | None = None) -> Column:
    """Column of type string: the text of each list of ids, empty for NULL."""
    path = vocabulary_file(folder)

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decoded(path, batches)

    return F.arrow_udf(texts, "string").asNondeterministic()(ids)
