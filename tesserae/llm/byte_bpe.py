"""Byte-level BPE encoding and decoding of text columns.

A vocabulary's merge ranks are compiled into a finite-state transducer that
reads a piece of text byte by byte and emits token ids.  A sequence of tokens
is the BPE encoding of its bytes exactly when every two neighbours, joined and
encoded on their own, give the same two tokens again.  So the transducer
follows all segmentations whose neighbours agree, emits a token as soon as all
of them share it, and never waits longer than the longest token.  The sets of
live segmentations are the states of a deterministic machine; they are built
when first reached and then reused.

Null text counts as empty and encodes to no ids; a null list of ids decodes to
the empty string.  A vocabulary file must be readable at the same path on
every node.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.sources.tables import read_table

# Pieces are encoded separately: contractions, words and numbers with the
# space before them, runs of other signs, runs of white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

ID_TYPE = np.dtype("<i4")
PACKED = [struct.Struct(f"<{n}i").pack for n in range(9)]


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """The deterministic machine over bytes; see the module's description.

    ``max_states`` bounds its memory: further states are built for one use each.
    After as many of those all states are dropped, so that the machine learns
    what the texts have become.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.open = {begun: begun for begun in beginnings}  # states share these objects
        self.grown: dict[int, tuple[list, list] | None] = {}
        self.max_states = max_states
        self._reset()

    def _reset(self) -> None:
        for state in getattr(self, "states", {}).values():
            state.clear()  # states refer to each other; this frees them at once
        self.states: dict[tuple, _State] = {}
        self.unkept = 0
        self.agreeing: dict[tuple[int, int], bool] = {}
        self.start = self._state(None, (((), b""),))

    def _state(self, last: int | None, branches: tuple) -> _State:
        if all([pending for pending, _ in branches]):
            last = None
        key = (last, branches)
        state = self.states.get(key)
        if state is None:
            state = _State(self, last, branches)
            if len(self.states) < self.max_states:
                self.states[key] = state
            else:
                self.unkept += 1
        return state

    def merge(self, text: bytes) -> list[int]:
        """BPE by definition: join the neighbours of lowest rank, leftmost first, until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best = min(
                range(len(parts) - 1),
                key=lambda i: self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)),
            )
            joined = parts[best] + parts[best + 1]
            if joined not in self.ranks:
                break
            parts[best : best + 2] = [joined]
        return [self.ranks[part] for part in parts]

    def edges(self, token: int) -> tuple[list, list] | None:
        """How the first and the last part of a token grow while it is merged.

        Both lists hold parts, each with the rank of the merge that takes it
        up.  None if merges happen out of rank order or don't end at the token.
        """
        text = self.tokens[token]
        parts = [text[i : i + 1] for i in range(len(text))]
        never, done = len(self.ranks), -1
        first, last = [(parts[0], never)], [(parts[-1], never)]
        while len(parts) > 1:
            joins = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            rank = min(joins)
            if rank == never or rank < done:
                return None
            done, at = rank, joins.index(rank)
            parts[at : at + 2] = [self.tokens[rank]]
            if at == 0:
                first[-1:] = [(first[-1][0], rank), (parts[0], never)]
            if at == len(parts) - 1:
                last[-1:] = [(last[-1][0], rank), (parts[-1], never)]
        return first, last

    def agree(self, left: int | None, right: int) -> bool:
        """Whether the two tokens, joined and encoded, stay as they are."""
        if left is None:
            return True
        known = self.agreeing.get((left, right))
        if known is None:
            known = self.agreeing[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Follow the parts that meet between the tokens until these are whole or a merge joins them."""
        for token in (left, right):
            if token not in self.grown:
                self.grown[token] = self.edges(token)
        if self.grown[left] is None or self.grown[right] is None:
            return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        ends, starts = self.grown[left][1], self.grown[right][0]
        never, i, j = len(self.ranks), 0, 0
        while True:
            (end, end_taken), (start, start_taken) = ends[i], starts[j]
            joined = self.ranks.get(end + start, never)
            # Of equal ranks the leftmost pair is merged first.
            if joined < end_taken and joined <= start_taken and joined != never:
                return False
            if end_taken == start_taken == never:
                return True
            if end_taken <= start_taken:
                i += 1
            else:
                j += 1

    def advance(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """The state after ``byte`` and the ids that are certain by then."""
        branches, end, ranks, beginnings = [], bytes((byte,)), self.ranks, self.open
        for pending, partial in state.branches:
            grown = partial + end
            if grown in beginnings:
                branches.append((pending, beginnings[grown]))
            token = ranks.get(grown)
            if token is not None and self.agree(pending[-1] if pending else state.last, token):
                branches.append((pending + (token,), b""))
        shared = branches[0][0]
        for pending, _ in branches if shared else ():
            while pending[: len(shared)] != shared:
                shared = shared[:-1]
        if not shared:
            return self._state(state.last, tuple(branches)), ()
        rest = tuple((pending[len(shared) :], partial) for pending, partial in branches)
        return self._state(shared[-1], rest), shared

    def encode(self, piece: bytes) -> list[int]:
        if self.unkept > self.max_states:
            self._reset()
        state, ids = self.start, []
        for byte in piece:
            state, emitted = state[byte]
            if emitted:
                ids += emitted
        return ids + list(state.rest)


class _State(dict):
    """Transitions by byte, filled in when first taken, but for those to states that aren't kept."""

    __slots__ = ("machine", "last", "branches", "rest")

    def __init__(self, machine: Transducer, last: int | None, branches: tuple):
        self.machine, self.last, self.branches = machine, last, branches
        # What is left to emit if the piece ends here: one segmentation ends at every byte.
        self.rest = ()
        for pending, partial in branches:
            if not partial:
                self.rest = pending

    def __missing__(self, byte: int) -> tuple[_State, tuple[int, ...]]:
        unkept = self.machine.unkept
        step = self.machine.advance(self, byte)
        if self.machine.unkept == unkept:
            self[byte] = step
        return step


class _MixedSpace(Exception):
    """White space other than single spaces between words."""


class _Recent(dict):
    """Packed ids of recent strings, but not of long ones.

    A full table becomes the older one, from which strings still in use return.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int):
        self.encode, self.size, self.older = encode, size, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(text) <= 40:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class Encoder:
    """Encodes whole texts to packed 32-bit ids and decodes them.

    A single space between two words always starts a new piece, so texts are
    cut there first.  The ids of recent words are remembered, up to twice
    ``recent``, and those of a quarter as many other pieces.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, recent: int = 200_000):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.pieces = _Recent(self._encode_piece, recent // 4)
        self.words = _Recent(self._encode_word, recent)

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        return np.array(ids, ID_TYPE).tobytes() if len(ids) > 8 else PACKED[len(ids)](*ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word with one space before it."""
        if word.isalpha():  # one piece
            return self._encode_piece(" " + word)
        if word[-1:] in (".", ",") and word[:-1].isalpha():  # the sign is a piece of its own
            return self.words[word[:-1]] + self.pieces[word[-1]]
        if not word or word[0].isspace() or word[-1].isspace():
            raise _MixedSpace
        return self.encode_pieces(" " + word)

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *words = text.split(" ")
        if not first[-1:].isspace():
            try:
                rest = b"".join(map(self.words.__getitem__, words))
                return self.encode_pieces(first) + rest
            except _MixedSpace:
                pass
        return self.encode_pieces(text)

    def decode(self, ids: np.ndarray, chunk: int = 65_536) -> str:
        """Text of ``ids``, read in chunks by an incremental UTF-8 state machine.

        A character may be split over tokens and chunks.  Bytes that are not
        UTF-8, and ids outside the vocabulary, become U+FFFD.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.transducer.tokens
        texts = []
        for begin in range(0, len(ids), chunk):
            some = ids[begin : begin + chunk].tolist()
            try:
                read = b"".join(map(token.__getitem__, some))
            except KeyError:
                read = b"".join(token.get(i, b"\xff") for i in some)
            texts.append(utf8.decode(read))
        return "".join(texts) + utf8.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for one rank file; its states and words serve all later batches."""
    return Encoder(read_ranks(path))


def _encode_batch(texts: pa.Array, path: str) -> pa.Array:
    packed, ends = bytearray(), [0]
    # The encoder's tables live on: one collection walks what is new in them, later ones don't.
    gc.disable()
    for text in texts:
        packed += encoder(path).encode(text.as_py())
        ends.append(len(packed) // ID_TYPE.itemsize)
    gc.collect()
    gc.freeze()
    gc.enable()
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, ID_TYPE)))


def _decode_batch(lists: pa.Array, path: str) -> pa.Array:
    lists = lists.fill_null([]) if lists.null_count else lists
    ends, values = lists.offsets.to_numpy(), lists.values.fill_null(-1).to_numpy()
    return pa.array((encoder(path).decode(values[a:b]) for a, b in zip(ends, ends[1:])), pa.string())


def encode_text(text: F.Column, ranks_path: str | None = None) -> F.Column:
    """Token ids of a text column as ``array<int>``."""
    path = ranks_path or default_ranks_path()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode_batch(texts, path)

    return encode(text)


def decode_ids(ids: F.Column, ranks_path: str | None = None) -> F.Column:
    """Text of a column of token ids."""
    path = ranks_path or default_ranks_path()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _decode_batch(lists, path)

    return decode(ids)


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Each document's ids and the text they decode to: ``doc_id, ids, decoded``.

    One function returns both: a column decoded from an encoded column makes
    Spark encode every text twice.
    """
    path = ranks_path or default_ranks_path()

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(texts, path)
        return pa.StructArray.from_arrays([ids, _decode_batch(ids, path)], ["ids", "decoded"])

    return docs.select("doc_id", both("text").alias("_both")).select("doc_id", "_both.ids", "_both.decoded")


def encoding_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests prove the ids and the round trip.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded bytes).
    """
    return round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
