"""Token sequences of fixed length, packed by bounded-space best fit.

Each task tokenizes its documents and places every piece at once into the
fullest open sequence that still has room for it.  Only a fixed number of
sequences are open; when another is needed, the fullest is closed.  Open
sequences are found through a bitset keyed by free space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.llm.text_batches import pieces

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
#: Words whose ids a worker remembers; beyond that it forgets all and starts anew.
CACHED_WORDS = 600_000
#: Bytes of text tokenized at once.  The more there are, the fewer distinct words to look up.
TEXT_BYTES = 4 << 20
#: Bits of a sequence id that count within a task.
_TASK_BITS = 33


class OpenSequences:
    """Best fit over at most ``limit`` open sequences."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.by_space: dict[int, list[int]] = {}
        self.spaces = 0  # bit s is set when a sequence with s free tokens is open
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens, 1 to ``capacity``."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        rest = space - length
        if rest:
            if self.open == self.limit:  # the fullest has the least free space
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space.setdefault(rest, []).append(sequence)
            self.spaces |= 1 << rest
            self.open += 1
        return sequence, self.capacity - space


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for
    the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class _Parts(dict):
    """Token ids of parts of words, worked out when a part is looked up for the first time."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize

    def __missing__(self, part: str) -> list[int]:
        if part.isalpha() and is_normalized("NFC", part):
            in_bytes = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self.tokenize(in_bytes)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        self[part] = ids
        return ids


class WordTokenizer:
    """Token ids of texts, with the ids of words that were seen before remembered.

    Valid for byte-level tokenizers that split at white space and between a letter and
    the ASCII punctuation after it before they do anything else, and that change nothing
    about a run of small composed letters.  A text's ids are then those of its words, and
    ``word.`` has the ids of ``word`` and of ``.``.
    """

    _LETTERS_FIRST = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~].*)?", re.S)
    #: Capital sigma and dotted capital I have no single small letter.
    _NO_SMALL_LETTER = frozenset("\u03a3\u0130")

    def __init__(self, definition: str, limit: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.parts = _Parts(self.tokenizer)
        self.ids = np.empty(0, np.uint32)
        self.first, self.count = np.empty(0, np.int64), np.empty(0, np.int64)

    def _word_ids(self, word: str) -> list[int]:
        found = self._LETTERS_FIRST.fullmatch(word)
        if not found or not self._NO_SMALL_LETTER.isdisjoint(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, rest = found.groups()
        return self.parts[letters.lower()] + (self.parts[rest] if rest else [])

    def _learn(self, words: list[str]) -> None:
        parts, ids = self.parts, []
        # Most words are letters and final points, which need no pattern.
        for word in words:
            letters = word.rstrip(punctuation)
            if letters.isalpha() and (letters.isascii() or self._NO_SMALL_LETTER.isdisjoint(letters)):
                found = parts[letters.lower()]
                ids.append(found if letters == word else found + parts[word[len(letters) :]])
            else:
                ids.append(self._word_ids(word))
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.numbers) > self.limit:
            self.clear()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        sizes = pc.list_value_length(words).to_numpy()
        # Only the distinct words are looked up one by one.
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        number = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = number < 0
        number[new] = np.arange(len(self.numbers), len(self.numbers) + new.sum())
        self._learn(distinct[new].tolist())
        at = number[coded.indices.to_numpy()]
        count = self.count[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[at] - ends[:-1], count) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(sizes)])])


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
    end_id: int = 0, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all into sequences.

    Returns one row per piece: ``key``, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (its place there).  Only documents of more than
    ``capacity`` tokens are cut, into full pieces and a rest.  Null and empty texts are
    the end id alone; repeated rows are packed each.  Nothing is shuffled: every task
    fills sequences of its own, and running it again gives the same ones.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    # A broadcast value lives as long as its worker process, and with it the remembered words.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << _TASK_BITS
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = WordTokenizer(shared.value["definition"])
        tokenizer = shared.value["tokenizer"]
        for batch in batches:
            at = 0
            for some in pieces(batch.column("text"), TEXT_BYTES):
                ids, counts = tokenizer.encode(some)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                parts = -(-(counts + 1) // capacity)
                owner = np.repeat(np.arange(len(counts)), parts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * capacity
                length = np.minimum(capacity, (counts + 1)[owner] - start)
                placed = np.array([sequences.place(n) for n in length.tolist()], np.int64)
                edges = np.concatenate([[0], np.cumsum(length)]) * 4
                data = [None, pa.py_buffer(edges.astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())]
                columns = [
                    batch.column("key").take(pa.array(at + owner)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(length), pa.Array.from_buffers(pa.binary(), len(owner), data),
                    pa.array(placed[:, 0] + task), pa.array(placed[:, 1]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids", "sequence_id", "offset"])
                at += len(some)

    schema = f"key {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)
