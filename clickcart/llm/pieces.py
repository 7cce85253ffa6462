"""Encoding and decoding of texts with a SentencePiece model.

The model's pieces never hold a space marker after another character, so no
piece crosses from one marked word (a word with the spaces before it) into the
next. Each task therefore keeps a table of distinct marked words, has the
library segment each of them once, and joins their ids by position in the text.
Nothing is shuffled: a table shared by all tasks would need every occurrence of
every word to be sent to its key and back.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import Column

from clickcart.llm.text import batch_column

MARKER = "▁"
MARKED_WORD = re.compile(" *[^ ]+| +")

# Size at which a task empties its table of words, and what an entry takes beside its word and ids.
# Texts without spaces can make a paragraph one word, so entries alone don't bound the memory.
TABLE_BYTES = 80_000_000
ENTRY_BYTES = 180


class WordTable:
    """Ids of each distinct marked word, keyed by the word without its first marker.

    Ids are kept as the bytes of 32-bit integers, which join without a number
    object for each id. The table starts anew when it takes about ``most`` bytes.
    """

    def __init__(self, model: bytes, most: int = TABLE_BYTES):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if any(MARKER in self.processor.id_to_piece(i).lstrip(MARKER)
               for i in range(self.processor.get_piece_size())):
            raise ValueError("a piece of this model crosses a space marker")
        self.most, self.held = most, 0
        self.ids: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        if self.held > self.most:
            self.ids.clear()
            self.held = 0
        new = [w for w in words if w not in self.ids]
        for word, ids in zip(new, self.processor.encode(new, num_threads=1)):
            self.ids[word] = array("i", ids).tobytes()
            self.held += ENTRY_BYTES + 2 * len(word) + 4 * len(ids)
        # The library puts one marker before a text, but returns nothing for an empty one.
        self.ids[""] = array("i", [self.processor.piece_to_id(MARKER)]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [marked_words(t) for t in texts]
        self.learn(set(chain.from_iterable(words)))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, w)), dtype=np.int32) for w in words]


def marked_words(text: str) -> list[str]:
    """The words of a text with the spaces before them, less the first space."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in MARKED_WORD.findall(" " + text)]
    return text.split(" ")


def frequent_words(model: bytes) -> list[str]:
    """Whole words among the pieces of a model, the most frequent ones of its training text first."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return [p[1:] for p in pieces if p.startswith(MARKER) and len(p) > 1]


def read_model(path: str) -> bytes:
    """A model file's bytes, read where the job is planned and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encoded(model: bytes, text: str | Column = "text") -> Column:
    """The ids of each whole text, as the library encodes it without begin or end ids.

    Null and empty texts have no ids. Bytes that are no UTF-8 are read as the
    replacement character.
    """
    def encoder():
        table = WordTable(model)
        return lambda texts: table.encode([t.decode("utf-8", "replace") for t in texts])

    return batch_column(encoder, "array<int>", text, empty=b"")


def decoded(model: bytes, ids: str | Column) -> Column:
    """The text that the library decodes from each array of ids; empty for null or no ids."""
    def decoder():
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda rows: processor.decode(rows, num_threads=1)

    return batch_column(decoder, "string", ids, empty=[])
