"""Byte-pair encoding and decoding of texts.

A word starts as single characters.  A row of numbers holds its parts, and beside it
lies a row of ranks, one for joining each part with the next.  The least rank is looked
for again and again, the boundary behind it deleted and the ranks at its sides renewed,
until no pair can be joined.  Words are short, so plain scans of the ranks beat any
clever structure, and NumPy makes them for thousands of new words at once; the few long
words keep their ranks in a heap.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import replace_columns
from gdreg.llm.text_batches import pieces

#: Words of more characters keep their ranks in a heap.
SHORT_WORD = 128
#: Characters of words whose ids a task remembers; beyond that it forgets all and starts anew.
CACHED_CHARS = 1_200_000
#: Ids whose text a task holds before it hands it on.
DECODED_IDS = 250_000
#: New words whose parts are joined at once.
_WORDS_AT_ONCE = 4096
_NEVER = 1 << 60
#: Printable characters before this one are composed already, and all libraries agree on them.
_COMPOSED = "\u0250"


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the characters from 256 on for
    the other bytes in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class BytePairs:
    """Joins the characters of words to tokens by the ranks of a merge list.

    ``ids`` numbers the tokens; ``end`` is the mark that a word's last character bears.
    """

    def __init__(self, merges: list, ids: dict[str, int], end: str):
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in merges]
        self.ids, self.end, self.ranks = ids, end, {pair: rank for rank, pair in enumerate(pairs)}
        self.joined = np.array([ids[left + right] for left, right in pairs], np.int64)
        # Numbers from 1 on, since 0 stands for no part in a pair's key.
        self.base = max(ids.values()) + 2
        keys = np.array([(ids[left] + 1) * self.base + ids[right] + 1 for left, right in pairs], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        letters = [chr(c) for c in range(512)]
        self.letters = np.array([ids.get(c, -1) for c in letters])
        self.last_letters = np.array([ids.get(c + end, -1) for c in letters])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left + 1) * self.base + right + 1
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], _NEVER)

    def tokens(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, 32 bits for each."""
        found = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        short = order[: np.searchsorted(lengths[order], SHORT_WORD, side="right")].tolist()
        for start in range(0, len(short), _WORDS_AT_ONCE):
            some = short[start : start + _WORDS_AT_ONCE]
            for i, ids in zip(some, self._short([words[i] for i in some])):
                found[i] = ids
        for i in order[len(short) :].tolist():
            found[i] = self._long(words[i])
        return found

    def _short(self, words: list[str]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        columns = np.arange(lengths.max() + 1)
        parts = np.full((len(words), len(columns)), -1)
        parts[columns < lengths[:, None]] = self.letters[letters]
        parts[np.arange(len(words)), lengths - 1] = self.last_letters[letters[np.cumsum(lengths) - 1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while True:
            at = ranks[rows].argmin(axis=1)
            least = ranks[rows, at]
            joins = least < _NEVER
            rows, at, least = rows[joins], at[joins], least[joins]
            if not len(rows):
                break
            # The last column is free in every row, so all behind the boundary move up by one.
            behind = columns[:-1] > at[:, None]
            moved = np.where(behind, parts[rows, 1:], parts[rows, :-1])
            moved[np.arange(len(rows)), at] = self.joined[least]
            parts[rows, :-1] = moved
            moved = ranks[rows]
            moved[:, :-1] = np.where(columns[:-2] >= at[:, None], moved[:, 1:], moved[:, :-1])
            ranks[rows] = moved
            ranks[rows, at] = self._ranks(parts[rows, at], parts[rows, at + 1])
            inner = at > 0
            rows_, at_ = rows[inner], at[inner]
            ranks[rows_, at_ - 1] = self._ranks(parts[rows_, at_ - 1], parts[rows_, at_])
        held = parts >= 0
        ids, ends = parts[held].astype(np.int32).tobytes(), (4 * np.cumsum(held.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _long(self, word: str) -> bytes:
        """The same result in n log n steps: a heap of ranks over linked parts."""
        parts: list[str | None] = [*word[:-1], word[-1] + self.end]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j == len(parts) or parts[j] != right:
                continue  # one of the two has been joined with another part since
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts):
                    pair = (parts[k], parts[after[k]])
                    if pair in self.ranks:
                        heappush(heap, (self.ranks[pair], k, *pair))
        return np.array([self.ids[part] for part in parts if part is not None], np.int32).tobytes()


class WordEncoder(dict):
    """Token ids of words between blanks, 32 bits for each; new words are worked out together."""

    def __init__(self, definition: str, limit: int = CACHED_CHARS):
        from tokenizers import Tokenizer

        super().__init__()
        spec, library = json.loads(definition), Tokenizer.from_str(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("the tokenizer must be a byte-pair encoding that marks the ends of words")
        self.normalizer, self.splitter, self.limit = library.normalizer, library.pre_tokenizer, limit
        self.held = 0
        self.pairs = BytePairs(model["merges"], model["vocab"], model["end_of_word_suffix"])
        self.special = {token["content"]: np.int32(token["id"]).tobytes() for token in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.plain = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.fold = str.lower if self.normalizer.normalize_str(ascii_letters) == ascii_letters.lower() else str

    def _cut(self, text: str) -> list[str]:
        """What the tokenizer cuts ``text`` into before it joins anything."""
        if text.isprintable() and max(text, default="") < _COMPOSED:
            pieces = self.plain.findall(self.fold(text))
            return pieces if text.isascii() else [piece.encode().decode("latin-1").translate(BYTE_LETTERS) for piece in pieces]
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def _learn(self, words: list[str]) -> None:
        cut = []
        for word in words:
            parts = self.at_special.split(word) if self.at_special and self.at_special.search(word) else [word]
            cut.append([piece for part in parts for piece in ([part] if part in self.special else self._cut(part))])
        new = list(set(chain.from_iterable(cut)).difference(self.special))
        ids = dict(zip(new, self.pairs.tokens(new))) | self.special
        self.held += sum(map(len, words))
        self.update((word, b"".join([ids[piece] for piece in pieces])) for word, pieces in zip(words, cut))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.held > self.limit:
            self.clear()
            self.held = 0
        # A blank always parts words, whatever the tokenizer does at other characters.
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(list(set(chain.from_iterable(words)).difference(self)))
        return [b"".join(map(self.__getitem__, listed)) for listed in words]


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encoded_pieces(batches: Iterator[pa.Array], encoder: WordEncoder) -> Iterator[pa.Array]:
    """The ids of all texts, handed on piece by piece so that no task holds those of a whole batch."""
    for some in chain.from_iterable(map(pieces, batches)):
        ids = encoder.encode(some.to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decoded_pieces(batches: Iterator[pa.Array], tokens: list[str]) -> Iterator[pa.Array]:
    """The tokens of all rows of ids, joined; handed on after each ``DECODED_IDS``."""
    for rows in batches:
        rows = pc.fill_null(rows, [])
        ends = rows.offsets.to_numpy()
        found, first = [], 0
        for a, b in zip(ends, ends[1:]):
            found.append("".join(map(tokens.__getitem__, rows.values[a:b].to_numpy().tolist()))[:-1])
            if b - first >= DECODED_IDS:
                yield pa.array(found, pa.string())
                found, first = [], b
        yield pa.array(found, pa.string())


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Append ``ids``, the token ids of each text (``array<int>``).

    ``tokenizer_file`` describes a byte-level byte-pair encoding of whole words, for which
    white space only parts words.  Its special tokens, where their strings stand in a
    text, become their own ids; none are added.  Null, empty and blank texts have no ids.
    Rows keep their other columns; an input column ``ids`` gives way.
    """
    definition = _definition(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded_pieces(batches, WordEncoder(definition))

    return replace_columns(docs, ids=encoded(F.col(f"`{text}`")))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """Append ``decoded``, the tokens of each row's ids joined by blanks, special ones too.

    This is how text reads back from a tokenizer without a decoder of its own.  Null is
    treated as no ids; the ids must be those of the tokenizer.  An input column ``decoded`` gives way.
    """
    spec = json.loads(_definition(tokenizer_file))
    if spec["decoder"] is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    names = {i: token + " " for token, i in spec["model"]["vocab"].items()}
    names |= {token["id"]: token["content"] + " " for token in spec["added_tokens"]}

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from decoded_pieces(batches, [names.get(i, "") for i in range(max(names) + 1)])

    return replace_columns(docs, decoded=decoded(F.col(f"`{ids}`")))
