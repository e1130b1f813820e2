"""Token ids of texts, with tokenizer files of the ``tokenizers`` library.

Natural text repeats its words, and most of a tokenizer's time goes into words
it has just seen. The encoder here cuts texts at single white space, where the
supported tokenizers always begin a new token, and remembers the ids of each
word. A word with punctuation behind it is put together from the two, so the
tokenizer sees "word", but not "word." and "word,". The result equals encoding
the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: What one Python worker may remember: bytes of words with their ids, and the longest word.
MEMORY = 128 << 20
#: Later words that are kept for a while, as they often come up again soon.
PASSING = 100_000
MAX_WORD_CHARS = 64
#: About what Python needs for one remembered word besides its characters and ids.
ENTRY = 200
#: Documents handled at a time, which bounds a worker's memory.
SLICE = 1024

#: White space beside other white space, or at either end of a text.
_SPACE_RUN = re.compile(r" (?:(?<=\s )|(?<=^ )|\s|$)")
_LINE_RUN = re.compile(r"\n(?:(?<=\s\n)|(?<=^\n)|\s|$)")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters, which no tokenizer splits off from each other before it looks for tokens, and punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-^`{-~]*)")


def words(text: str) -> list[str]:
    """A text cut before single spaces, which are left out, and before single line breaks, which stay."""
    if _SPACE_RUN.search(text) or _LINE_RUN.search(text):
        return _SINGLE_SPACE.split(text)
    return text.replace("\n", " \n").split(" ")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared(spark: SparkSession, path: str) -> Broadcast:
    """The content of a tokenizer file (a few MB), so that only the driver has to see the file."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Texts to unsigned 32-bit token ids (little-endian, as on all of Spark's platforms), as bytes.

    No special tokens are added. Their names in a text give their ids, as the
    library does by default, or are ordinary text with ``names_are_text``.
    """

    def __init__(self, tokenizer: bytes, names_are_text: bool = False, memory: int | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.encode_special_tokens = names_are_text
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.passing: list[str] = []
        self.used, self.memory = 0, MEMORY if memory is None else memory
        # What the model itself gets for a plain word: a mark for the space before it, or nothing; maybe lower case.
        probe = self._prepared(" Probe")
        self.lower = probe.endswith("probe")
        self.mark = probe[:-5]
        self.letters = {c: self._prepared(chr(c)) for c in range(0xC0, 0x100) if chr(c).isalpha()}

    def _prepared(self, text: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of whole strings, just as the library gives them."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _keep(self, word: str, ids: bytes) -> bool:
        """Whether to remember a word. Frequent ones come early; once the memory is full, new ones are rare."""
        keep = self.used < self.memory and len(word) <= MAX_WORD_CHARS
        self.used += keep * (ENTRY + len(word) + len(ids))
        return keep

    def _learn(self, part: str) -> bytes:
        """Ids of plain letters behind a space, or of punctuation behind letters."""
        if part[0].isalpha():
            prepared = part if part.isascii() else part.translate(self.letters)
            found = array("I", [t.id for t in self.tokenizer.model.tokenize(self.mark + prepared)]).tobytes()
        else:
            found = self.whole([part])[0]
        if self._keep(part, found):
            self.parts[part] = found
        return found

    def word_ids(self, new: Iterable[str]) -> dict[str, bytes]:
        """Ids of words as ``words`` cuts them, each behind its space or with its line break."""
        found, others = {}, []
        cut, known, learn, lower = _PLAIN.fullmatch, self.parts.get, self._learn, self.lower
        for word in new:
            if word.isascii() and word.isalpha():
                letters = word.lower() if lower else word
                found[word] = known(letters) or learn(letters)
                continue
            plain = cut(word)
            if plain is None:
                others.append(word)
                continue
            letters, marks = plain.groups()
            if lower:
                letters = letters.lower()
            ids = known(letters) or learn(letters)
            found[word] = ids + (known(marks) or learn(marks)) if marks else ids
        found.update(zip(others, self.whole([w if w[:1] == "\n" else f" {w}" for w in others])))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [words(t) for t in texts]
        starts = self.whole([p[0] for p in parts])
        rest = [p[1:] for p in parts]
        known = self.known
        new = self.word_ids(set().union(*rest).difference(known))
        known.update(new)
        found = [start + b"".join(map(known.__getitem__, ws)) for start, ws in zip(starts, rest)]
        self.passing += new if self.used >= self.memory else [w for w, ids in new.items() if not self._keep(w, ids)]
        if len(self.passing) > PASSING:
            for word in self.passing:
                del known[word]
            self.passing = []
        return found


@lru_cache(maxsize=1)
def encoder(tokenizer: bytes, memory: int | None = None) -> Encoder:
    """The encoder that a Python worker is using; another tokenizer takes its place and its memory."""
    return Encoder(tokenizer, memory=memory)


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts(column: pa.Array) -> list[str]:
    """A text column as Python strings, empty for null."""
    return [x or "" for x in column.to_pylist()]
