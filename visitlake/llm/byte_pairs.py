"""Encode texts into the tokens of a byte-level byte-pair vocabulary, and decode them.

Words are merged step by step, thousands of new ones at once, and remembered.
For long pieces this would take time that grows faster than the text. There the
longest token at each place is tried first. It is right if it and the token
before it would stay as they are when their bytes are merged by themselves,
which is worked out once per pair and remembered. If no token fits, the one
before gives way to the next shorter. This yields exactly the tokens that
merging gives, in linear time.

All tokens of a long piece are found in one pass of an Aho-Corasick automaton, which reads each
byte as the Latin-1 character of the same number.
"""

from __future__ import annotations

import re
from base64 import b64decode
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

#: Texts are cut by this first, and no token crosses a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern always cuts before a lone space between words, so that texts can be cut there first, and words be remembered.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: A space that is not a lone one between words.
ODD_SPACE = re.compile(r" (?:\s|\Z|(?<=\s.))|\A ")
#: Pieces of up to so many bytes are merged step by step.
SHORT = 32
#: Words, and pairs of tokens, that a worker remembers; no word of over 64 characters is remembered.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a file of lines with a token in Base64 and its rank."""
    with open(path, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=1)
def misread() -> dict[str, str]:
    """Characters that the installed ``regex`` and ``tiktoken`` class differently, as they know different versions of
    Unicode: by class, those to add to it and those to take from it."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = {}
    for kind in ("L", "N"):
        classes = tiktoken.Encoding("classes", pat_str=rf"\p{{{kind}}}", mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        ours, theirs = set(regex.findall(rf"\p{{{kind}}}", every)), set(bytes(classes.encode_ordinary(every)).decode())
        out["+" + kind], out["-" + kind] = "".join(theirs - ours), "".join(ours - theirs)
    return out


def ranges(characters: str) -> str:
    """The characters as ranges for a character set."""
    code = np.sort(np.array([ord(c) for c in characters], np.int64))
    cuts = np.flatnonzero(np.diff(code) != 1) + 1
    return "".join(rf"\U{part[0]:08x}-\U{part[-1]:08x}" for part in np.split(code, cuts) if len(part))


class Splitter:
    """Cuts a text by the pattern as ``tiktoken`` does."""

    def __init__(self, pattern: str, differing: dict[str, str]) -> None:
        self.plain = regex.compile(pattern)
        self.odd = set("".join(differing.values()))
        for kind in ("L", "N"):
            more, less = ranges(differing["+" + kind]), ranges(differing["-" + kind])
            own = rf"[\p{{{kind}}}{more}]" + (f"--[{less}]" if less else "")
            pattern = pattern.replace(rf"\p{{{kind}}}", f"[{own}]")
        self.exact = regex.compile(pattern, regex.V1)

    def fitting(self, text: str) -> regex.Pattern:
        """The pattern that cuts ``text`` and parts of it rightly; the plain one is faster."""
        return self.plain if self.odd.isdisjoint(text) else self.exact


def split_words(text: str) -> list[str]:
    """The text cut at every ``WORD_START``."""
    if "\0" in text or ODD_SPACE.search(text):
        return WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


class Merges:
    """Merges the pairs of many short pieces at once. A pair is looked up by the ranks of its two tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        known = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.never = max(ranks.values()) + 1
        self.pairs, self.joined = np.array([*known, (2 ** 63 - 1, self.never)], np.int64).T.copy()
        self.single = np.array([ranks[bytes([i])] for i in range(256)])

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ranks of the tokens that ``a`` and ``b`` make together, ``never`` where they make none."""
        pair = a << 32 | b
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], self.never)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece, as four bytes each."""
        sizes, width = np.array([*map(len, pieces)]), max(map(len, pieces)) + 1
        text = np.frombuffer(b"".join([piece.ljust(width, b"\0") for piece in pieces]), np.uint8).reshape(-1, width)
        tokens = np.where(np.arange(width) < sizes[:, None], self.single[text], -1)  # -1 follows the last token
        ranks = np.full(tokens.shape, self.never)
        ranks[:, :-1] = self.rank(tokens[:, :-1], tokens[:, 1:])
        done, left = np.full(tokens.shape, -1, np.int32), np.arange(len(pieces))
        while len(left):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(left)), at]
            more = best < self.never
            done[left[~more], :tokens.shape[1]] = tokens[~more]
            left, tokens, ranks, at, best = left[more], tokens[more], ranks[more], at[more], best[more]
            row, later = np.arange(len(left)), np.arange(tokens.shape[1] - 1) > at[:, None]
            tokens = np.where(later, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(later, ranks[:, 1:], ranks[:, :-1])
            tokens[row, at] = best
            after = np.minimum(at + 1, tokens.shape[1] - 1)
            ranks[row, at] = np.where(after > at, self.rank(best, tokens[row, after]), self.never)
            inner = at > 0
            row, at = row[inner], at[inner]
            ranks[row, at - 1] = self.rank(tokens[row, at - 1], best[inner])
        ends = np.cumsum((done >= 0).sum(1)) * 4
        data = done[done >= 0].tobytes()
        return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]


class Encoder:
    """The tokens of texts. It travels to workers as its vocabulary and is built there once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, differing: dict[str, str] | None = None) -> None:
        self.ranks, self.pattern, self.differing = ranks, pattern, differing or misread()
        self.split = Splitter(pattern, self.differing)
        self.token = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.merges = Merges(ranks)
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.beginning: dict[int, int] = {}

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern, self.differing)

    def halve(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens that merging joins last to make ``token``."""
        if token not in self.halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = parts[0], parts[1]
        return self.halves[token]

    def fit(self, a: bytes, b: bytes) -> bool:
        """Whether ``a`` and ``b`` come out of merging side by side: takes back their merges, the latest first, and looks
        whether what then met at the border would have been merged before."""
        limit = len(self.ranks)
        while self.ranks.get(a + b, limit) >= limit:
            if len(a) == len(b) == 1:
                return True
            if len(b) == 1 or (len(a) > 1 and self.ranks[a] > self.ranks[b]):
                limit, a = self.ranks[a], self.halve(a)[1]
            else:  # of equal merges the left one comes first
                limit, b = self.ranks[b] + 1, self.halve(b)[0]
        return False

    def shorter(self, token: int) -> int:
        """The longest token that ``token`` begins with, -1 if there is none."""
        if token not in self.beginning:
            data = self.token[token]
            self.beginning[token] = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)
        return self.beginning[token]

    def apart(self, pair: tuple[int, int]) -> bool:
        """``fit``, remembered."""
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[pair] = self.fit(self.token[pair[0]], self.token[pair[1]])
        return known

    def encode(self, data: bytes) -> list[int]:
        """The tokens of a piece that no cut goes through."""
        if data in self.ranks:
            return [self.ranks[data]]
        text = data.decode("latin-1")
        tokens = [rank for _, rank in self.automaton.iter_long(text)]
        for i, pair in enumerate(pairwise(tokens)):
            if not self.apart(pair):
                return self.backtrack(text, tokens[:i + 1], tokens[i + 1])
        return tokens

    def backtrack(self, text: str, out: list[int], token: int) -> list[int]:
        """The tokens of a piece, whose bytes are given as characters, when ``token`` doesn't fit after those in ``out``."""
        size, longest = self.size, self.automaton.iter_long
        closed: set[int] = set()  # places that no fitting token ends at
        at = sum(size[t] for t in out)
        while True:
            end = at + size[token]
            if end not in closed and (not out or self.apart((out[-1], token))):
                out.append(token)
                if end == len(text):
                    return out
                at, token = end, next(longest(text, end))[1]
                continue
            token = self.shorter(token)
            while token < 0:  # nothing fits here: the token before must end elsewhere
                closed.add(at)
                last = out.pop()
                at -= size[last]
                token = self.shorter(last)

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The tokens of words that begin and end at cuts."""
        cuts = [*map(self.split.fitting("".join(words)).findall, words)]
        pieces = sorted({piece.encode() for own in cuts for piece in own}, key=len)
        short = bisect(pieces, SHORT, key=len)
        tokens = {piece: np.array(self.encode(piece), np.int32).tobytes() for piece in pieces[short:]}
        for at in range(0, short, 4096):
            part = pieces[at:min(at + 4096, short)]
            tokens.update(zip(part, self.merges(part), strict=True))
        return {word: b"".join([tokens[piece.encode()] for piece in own]) for word, own in zip(words, cuts, strict=True)}

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of each text."""
        split = [split_words(text) for text in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = self.encode_words([*set().union(*split).difference(self.words)])
        self.words |= new
        out = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > 64:
                del self.words[word]
        return out

    def __call__(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """The ``doc_id`` of every row and the ``tokens`` of its whole text; none for a null or empty one.

    ``ranks`` must have every single byte. Strings that look like special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                tokens = encoder.encode_all([text or "" for text in part.column("text").to_pylist()])
                cuts = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(tokens)))], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes that its ``tokens`` stand for as ``data``. Null tokens give null, unknown ones an error."""
    shared = encoded.sparkSession.sparkContext.broadcast((pa.array(ranks.values(), pa.int32()), pa.array(ranks, pa.binary())))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, token = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                own = part.column("tokens")
                found = pc.index_in(own.flatten(), value_set=known)
                if found.null_count:
                    raise ValueError("the vocabulary lacks a token")
                cuts = pa.array(np.cumsum([0, *own.value_lengths().fill_null(0).to_pylist()]), pa.int32())
                data = pc.binary_join(pa.ListArray.from_arrays(cuts, token.take(found)), b"")
                yield pa.RecordBatch.from_arrays([*part.columns, pc.if_else(own.is_valid(), data, None)], [*part.schema.names, "data"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, data binary")
