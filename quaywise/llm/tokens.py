"""Token ids of whole texts, one word looked up at a time.

Byte-pair tokenizers never merge across the start of white space, so a text's ids are the ids of its
words in a row. Arrow finds the different words of many texts, and each Python worker remembers the ids of words
it has seen. That makes encoding several times faster than handing whole texts to the tokenizer, with the same result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words whose ids a worker remembers: those since it last set so many aside, and these. Bounds memory, never the result.
REMEMBERED_WORDS = 350_000
#: Bytes of text encoded at a time, about. Bounds the memory that their words and ids take.
TEXT_BYTES = 4 << 20

_PIECES = re.compile(r"\s*\S+|\s+")
#: Python calls these white space, tokenizers don't; texts with them are encoded in one piece.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_OTHER_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
_ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LETTERS = re.compile(f"[A-Za-z{_ACCENTED}]+")
#: After letters, these are words of their own; an apostrophe may not be.
_MARKS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c != "'")
_PLAIN_WORD = re.compile(f"([ \n]?)([A-Za-z{_ACCENTED}]+)")


class _Remembered(dict):
    """Ids by piece. ``prefix`` is the white space that stands before every piece here; ``others`` has pieces without it."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str, others: dict | None = None):
        super().__init__()
        self.encode, self.prefix, self.others, self.set_aside = encode, prefix, others, {}

    def __missing__(self, piece: str) -> bytes:
        if self.others is not None and "\n" in piece:
            # The last word of a line and the first of the next seldom meet again; only their own ids are kept.
            first, *lines = piece.split("\n")
            return self[first] + b"".join(self.others["\n" + line] for line in lines)
        ids = self.set_aside.get(piece)
        if ids is None:
            letters = piece.rstrip(_MARKS)
            if len(letters) < len(piece) and _LETTERS.fullmatch(letters):
                ids = self[letters] + (self if self.others is None else self.others)[piece[len(letters) :]]
            else:
                ids = self.encode(self.prefix + piece)
        if len(self) >= REMEMBERED_WORDS:
            self.set_aside = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a byte-level ``tokenizers`` file.

    The ids are those of ``Tokenizer.encode`` without added special tokens. It knows the file's own tokens (such as an end
    mark) inside a text, so texts with one of them are left to it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.own_tokens = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts with more than single spaces and line ends between words, or with one of those tokens.
        self.uneven = "|".join([f"[{_OTHER_SPACE}]", "[ \n][ \n]", "^[ \n]", r"[ \n]\z", *map(re.escape, self.own_tokens)])
        # What the tokenizer makes of white space before a word, of capitals and accents: asked once.
        self.before = {space: self._before(space) for space in ("", " ", "\n")}
        self.lowers = self._words("A")[0] == self._words("a")[0]
        self.accents = str.maketrans({c: self._words(c)[0] for c in _ACCENTED})
        self.other = _Remembered(self._piece_ids, "")
        self.after_space = _Remembered(self._piece_ids, " ", others=self.other)

    def _words(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _ids(self, words: list[str]) -> bytes:
        return array("I", [t.id for word in words for t in self.model.tokenize(word)]).tobytes()

    def _before(self, space: str) -> tuple[bytes, str]:
        """Ids of white space before a word, and what of it becomes part of the word."""
        *apart, joined = self._words(f"{space}a")
        return self._ids(apart), joined[:-1]

    def _piece_ids(self, piece: str) -> bytes:
        if plain := _PLAIN_WORD.fullmatch(piece):
            space, letters = plain.groups()
            if self.lowers:
                letters = letters.lower()
            if not letters.isascii():
                letters = letters.translate(self.accents)
            apart, joined = self.before[space]
            return apart + array("I", [t.id for t in self.model.tokenize(joined + letters)]).tobytes()
        return self._ids(self._words(piece))

    def forget_rare_words(self) -> None:
        """Free the memory of words that have not come up lately."""
        for remembered in (self.other, self.after_space):
            remembered.set_aside = {}

    def encode(self, text: str) -> bytes:
        for token in self.own_tokens:
            if token in text:
                return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if _SEPARATORS.search(text):
            return self._ids(self._words(text))
        return b"".join(map(self.other.__getitem__, _PIECES.findall(text)))

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of every text, with ``end`` after them. A null text counts as empty."""
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, self.uneven)
        words = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        # No space stands before a text's first word; an uneven text is encoded in its place.
        firsts = [self.encode(word) for word in pc.list_element(words, 0).to_pylist()]
        for i in pc.indices_nonzero(uneven).to_pylist():
            firsts[i] = self.encode(texts[i].as_py())
        starts, different = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        ids = [*map(self.after_space.__getitem__, different.dictionary.to_numpy(zero_copy_only=False)), *firsts, end]
        places = different.indices.to_numpy().copy()
        places[starts[:-1]] = np.arange(len(ids) - 1 - len(firsts), len(ids) - 1)
        in_order = pa.array(ids, pa.binary()).take(pa.array(np.insert(places, starts[1:], len(ids) - 1)))
        # The ids of a text's words lie side by side already; only the limits between texts are new.
        _, limits, data = in_order.buffers()
        limits = np.frombuffer(limits, np.int32)[starts + np.arange(len(starts))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(limits), data])


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """This worker's encoder; a bare file name is looked up in the folder ``$TOKENIZER_DIR``."""
    return WordEncoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))


def with_token_ids(df: DataFrame, text: str, tokenizer: str, end_id: int | None = None, to: str = "ids") -> DataFrame:
    """Add ``to``: the ids of column ``text`` as little-endian unsigned 32-bit integers in one binary value.

    ``end_id`` is appended to every text. A null text counts as empty. The text column is dropped; a
    column already named ``to`` is replaced.
    """
    kept = [c for c in df.columns if c not in (text, to)]
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, stop - start)
                yield pa.record_batch([*(part.column(c) for c in kept), encoder.encode_all(part.column(text), end)], [*kept, to])
        # The worker may go on with quite other tasks.
        encoder.forget_rare_words()

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(to, T.BinaryType(), False)])
    return df.select(*(F.col(f"`{c}`") for c in [*kept, text])).mapInArrow(encode, schema)
