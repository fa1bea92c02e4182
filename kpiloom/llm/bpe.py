"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its text exactly when every two neighbours could not have
merged across their border.  So the encoder never replays merges over a text: it reads bytes and keeps the
open hypotheses (last token, prefix of the next token), of which only one can survive.  Sets of hypotheses
are the states of a deterministic transducer.  They are built when first reached, and a token is written
as soon as all hypotheses agree on it, which takes a bounded number of further bytes.

``encode_column`` turns text into token ids packed as little-endian unsigned 32-bit integers, and
``decode_column`` turns such ids back into text.  A null text counts as empty and has no ids.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's published tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space after a character that is no white space always starts a new match of the split pattern, so a
# text can be cut there first and the (mostly repeated) words looked up.
WORD_START = re.compile(r" (?<!\s )")

MAX_TRANSITIONS = 350_000  # built transitions that a worker keeps
MAX_WORDS = 100_000  # encoded words that a worker keeps, and as many that were in use before them
MAX_WORD_CHARS = 40  # longer words are encoded anew each time
STEP_BYTES = 1 << 10  # bytes read before settled tokens are written
DECODE_STEP = 1 << 16  # ids decoded at a time

ROOT = 0
NODE_BITS = 24
NODE = (1 << NODE_BITS) - 1
NEVER = 1 << 62


class Vocabulary:
    """Token bytes with their merge ranks, and which tokens can stand next to each other."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = parse_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.children: dict[int, int] = {}  # trie: node * 256 + byte -> node
        self.ends: dict[int, int] = {}  # trie node -> token that ends there
        for token, rank in self.ranks.items():
            node = ROOT
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.ends[node] = rank
        self.halves = lru_cache(None)(self._halves)
        self.edge = lru_cache(None)(self._edge)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [self.tokens[token][i : i + 1] for i in range(len(self.tokens[token]))]
        while len(parts) > 2:
            ranked = [(self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            _, i = min(ranked)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank that ends it."""
        parts, ends_at = [], NEVER
        while True:
            parts.append((self.tokens[token], ends_at))
            halves = self.halves(token)
            if halves is None:
                return parts[::-1]
            token, ends_at = halves[side], token

    def adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no merge across their border comes before their own merges."""
        lefts, rights, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = self.ranks.get(a + b, NEVER)
            # Of equal merges the leftmost comes first.
            if across < a_ends and across <= b_ends and across != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1


class Encoder:
    """The transducer with the states reached so far, and the words it has encoded.

    A hypothesis is one number: the last token above the trie node reached since.  A transition names the
    token that ends at the byte just read in the encoding of everything up to there.  Once a state has a
    single hypothesis, following these tokens backwards gives what can be written.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.lengths = {token: len(data) for token, data in vocabulary.tokens.items()}
        self.start = max(vocabulary.tokens) + 1  # stands for the border of the text
        self.apart: dict[int, bool] = {}
        self.reset((self.start << NODE_BITS,))
        self.words, self.others = Memo(self, " "), Memo(self, "")

    def reset(self, *states: tuple[int, ...]) -> None:
        """Forget what was built, but for some states."""
        self.states = [*states]
        self.numbers = {state: number for number, state in enumerate(states)}
        self.steps: dict[int, int] = {}

    def step(self, state: int, byte: int) -> int:
        """Build the transition on a byte: the next state above the token ending here."""
        children, ends, apart = self.vocabulary.children, self.vocabulary.ends, self.apart
        reached, whole = [], None
        for hypothesis in self.states[state]:
            node = children.get((hypothesis & NODE) << 8 | byte)
            if node is None:
                continue
            last = hypothesis >> NODE_BITS
            reached.append(last << NODE_BITS | node)
            if whole is None and (token := ends.get(node)) is not None:
                pair = last << NODE_BITS | token
                if pair not in apart:
                    if len(apart) > MAX_TRANSITIONS:
                        apart.clear()
                    apart[pair] = last == self.start or self.vocabulary.adjacent(last, token)
                if apart[pair]:
                    whole = token  # the bytes so far have one encoding only
        reached.append(whole << NODE_BITS)
        key = tuple(reached)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
        made = self.steps[state << 8 | byte] = number << NODE_BITS | whole
        return made

    def piece(self, data: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        state, ids, read = 0, [], []
        for begin in range(0, len(data), STEP_BYTES):
            if len(self.steps) > MAX_TRANSITIONS:
                self.reset(self.states[0], self.states[state])
                state = self.numbers[self.states[-1]]
            steps = self.steps
            for byte in data[begin : begin + STEP_BYTES]:
                made = steps.get(state << 8 | byte) or self.step(state, byte)
                state = made >> NODE_BITS
                read.append(made)
            if len(self.states[state]) == 1:  # settled
                ids += self.written(read)
                read = []
        return ids + self.written(read) if read else ids

    def written(self, read: list[int]) -> list[int]:
        """The tokens behind a settled state, found from the last one backwards."""
        ids, end = [], len(read)
        while end > 0:
            ids.append(read[end - 1] & NODE)
            end -= self.lengths[ids[-1]]
        return ids[::-1]

    def pieces(self, text: str) -> bytes:
        """Packed ids of a short text, such as a word with the marks around it."""
        # A word of letters only, with or without a space before it, is one match.
        matches = [text] if text.lstrip(" ").isalpha() and text[:2] != "  " else self.split(text)
        if len(matches) == 1:
            ids = self.piece(text.encode())
            return pack(f"<{len(ids)}I", *ids)
        return b"".join(self.words[x[1:]] if x[0] == " " else self.others[x] for x in matches)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, packed."""
        if not text:
            return b""
        first, *words = WORD_START.split(text)
        return self.pieces(first) + b"".join(map(self.words.__getitem__, words))


class Memo(dict):
    """Packed ids of texts that were encoded before, without the space they start with.

    When it is full, it starts anew and takes back what is still in use, so common words are encoded once.
    """

    def __init__(self, encoder: Encoder, space: str) -> None:
        self.encoder, self.space = encoder, space
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encoder.pieces(self.space + text)
        if len(text) <= MAX_WORD_CHARS:
            if len(self) >= MAX_WORDS:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


def decode_stream(tokens: dict[int, bytes] | list[bytes], chunks: Iterator[np.ndarray]) -> Iterator[str]:
    """Text of arriving ids, each character given out as soon as its last byte is there.

    Bytes that are no UTF-8 become U+FFFD, as happens when a text is cut inside a character.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield decoder.decode(b"", final=True)


@lru_cache(1)
def _encoder(rank_file: bytes) -> Encoder:
    """One transducer per worker process, kept between tasks."""
    gc.set_threshold(500_000)  # its many small tuples hold no cycles
    return Encoder(Vocabulary(rank_file))


@lru_cache(1)
def _tokens(rank_file: bytes) -> list[bytes]:
    """The bytes of each id, at its place."""
    ranks = parse_ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_ranks(path: str) -> bytes:
    """The rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def encode_column(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Token ids of ``text`` as binary, without special tokens."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))  # as large as the vocabulary

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            yield pa.array((encoder.encode(text.as_py()) for text in batch), pa.binary())

    return encode(text)


def decode_column(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """Text of packed token ids; null counts as no ids."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens(ranks.value)
        for batch in batches:
            yield pa.array((_decode(tokens, ids.as_py() or b"") for ids in batch), pa.string())

    return decode(ids)


def _decode(tokens: list[bytes], packed: bytes) -> str:
    ids = np.frombuffer(packed, "<u4")
    steps = (ids[i : i + DECODE_STEP] for i in range(0, len(ids), DECODE_STEP))
    return "".join(decode_stream(tokens, steps))
