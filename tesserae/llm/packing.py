"""Packing documents into training sequences of a fixed length.

Documents are laid end to end in their stored order and the stream is cut into
sequences of at most ``window`` tokens.  The cuts are chosen by dynamic
programming: every cut may fall at the end of a document, of a sentence or, in
longer stretches without either, at every few tokens; each costs the padding of
the sequence it ends and a penalty if it truncates a document.  Both are linear
in the position, so the best start of a sequence is the head of a monotone
queue over the last ``window`` tokens and the plan takes linear time.

Each partition is packed by itself in blocks of bounded size; only its last
sequence can be left short.  Every token lies in exactly one piece.  Null text
counts as empty; such a document is its end token alone.  Repeated rows are
packed as often as they occur, and columns other than the id and the text are
not read.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.byte_bpe import default_ranks_path, read_ranks
from tesserae.llm.vocabulary import token_ids
from tesserae.sources.tables import read_table

PIECES = (
    "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
SENTENCE_PENALTY = 4  # cutting inside a document, in tokens of padding
WORD_PENALTY = 16  # cutting inside a sentence


def plan_cuts(positions: np.ndarray, penalties: np.ndarray, window: int, whole: bool) -> list[int]:
    """Cuts of least total padding and penalty, as positions.

    ``positions`` ascend from 0 by at most ``window`` and end with the length of
    the stream.  With ``whole`` the last cut is that end; otherwise the stream
    goes on, and the last cut is the best one within a window of its end.
    """
    places, costs = positions.tolist(), penalties.tolist()
    best, back = [0] * len(places), [0] * len(places)
    # Starts by ascending best[i] + places[i]: the head is the cheapest one in reach.
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - window:
            queue.popleft()
        least, back[j] = queue[0]
        best[j] = total = least + window - place + costs[j]
        key = total + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    j = len(places) - 1
    if not whole:
        j = min((i for i in range(1, j + 1) if places[i] > places[-1] - window), key=best.__getitem__)
    cuts = []
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


@functools.lru_cache(maxsize=2)
def _sentence_marks(ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """By token id: whether it can end a sentence, and whether it can follow such an end."""
    ranks = read_ranks(ranks_path)
    ends, follows = np.zeros(max(ranks.values()) + 2, bool), np.ones(max(ranks.values()) + 2, bool)
    for token, rank in ranks.items():
        ends[rank] = token.endswith((b".", b"!", b"?", b"\n"))
        follows[rank] = token[:1].isspace() or token[-1:] == b"\n"
    return ends, follows


def _candidates(tokens: np.ndarray, doc_ends: np.ndarray, window: int, marks) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, with their penalties."""
    ends, follows = marks
    inside = np.flatnonzero(ends[tokens[:-1]] & follows[tokens[1:]]) + 1
    known = np.union1d(np.concatenate(([0], inside, doc_ends)), [len(tokens)])
    gaps = np.diff(known)
    step = max(1, window // 128)
    filled = [np.arange(known[i] + step, known[i + 1], step) for i in np.flatnonzero(gaps > 2 * step)]
    places = np.union1d(known, np.concatenate(filled)) if filled else known
    costs = np.where(np.isin(places, inside), SENTENCE_PENALTY, WORD_PENALTY)
    costs[np.isin(places, doc_ends)] = 0
    return places.astype(np.int64), costs


class _Stream:
    """Tokens of a partition's documents that are not packed yet."""

    def __init__(self, window: int, ranks_path: str, first_sequence: int):
        self.window, self.marks = window, _sentence_marks(ranks_path)
        self.sequence = first_sequence
        self.docs: list[tuple[int | None, int, int]] = []  # id, all tokens, tokens packed before
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self.docs.append((doc_id, len(tokens), 0))
        self.parts.append(tokens)
        self.size += len(tokens)

    def pack(self, whole: bool) -> pa.RecordBatch:
        tokens = np.concatenate(self.parts)
        totals = np.array([total for _, total, _ in self.docs])
        done = np.array([packed for *_, packed in self.docs])
        doc_ends = np.cumsum(totals - done)
        places, costs = _candidates(tokens, doc_ends, self.window, self.marks)
        cuts = np.array([0, *plan_cuts(places, costs, self.window, whole)])
        packed = cuts[-1]
        edges = np.union1d(cuts, doc_ends[doc_ends < packed])
        begins, lengths = edges[:-1], np.diff(edges)
        doc = np.searchsorted(doc_ends, begins, side="right")
        sequence = np.searchsorted(cuts, begins, side="right") - 1
        data = pa.py_buffer(tokens[:packed].astype("<u4").tobytes())
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([self.docs[i][0] for i in doc], pa.int64()),
                pa.array(begins - (doc_ends - totals)[doc]),
                pa.array(lengths),
                pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, pa.py_buffer((edges * 4).astype("<i4").tobytes()), data]
                ),
                pa.array(totals[doc]),
                pa.array(self.sequence + sequence),
                pa.array(begins - cuts[sequence]),
            ],
            names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts) - 1
        first = int(np.searchsorted(doc_ends, packed, side="right"))
        left = tokens[packed:]
        self.docs, self.parts, self.size = self.docs[first:], [left] if len(left) else [], len(left)
        if self.docs:
            doc_id, total, _ = self.docs[0]
            self.docs[0] = (doc_id, total, total - int(doc_ends[first] - packed))
        return batch


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_token: int = 1,
    ranks_path: str | None = None,
    block: int = 1 << 19,
) -> DataFrame:
    """Pieces of documents in their sequences: see :data:`PIECES`.

    ``tokens`` holds a piece's ids as little-endian unsigned 32-bit integers,
    ``start`` its place in the document and ``offset`` its place in the
    sequence.  ``end_token`` closes every document.  ``block`` tokens are
    planned at once.  Sequence ids are unique but not gapless: the partition's
    number is in their upper bits.
    """
    path = ranks_path or default_ranks_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(window, path, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, np.append(token_ids(text.as_py(), path), np.uint32(end_token)))
                if stream.size >= block:
                    yield stream.pack(whole=False)
        if stream.size:
            yield stream.pack(whole=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece with a CRC-32 of its ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
