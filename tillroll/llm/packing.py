"""Packs tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has at
most one entry per length. A configuration program over it is solved by
multiplicative weights: each round prices lengths by how far they are from being
covered, and a knapsack table finds the most valuable fillings. The solution is
rounded down and best fit packs what is left. Spark numbers the pieces of each
length and looks every number up in the resulting plan.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_tokens import byte_tokenizer
from tillroll.llm.tables import keyed_text, slices, table
from tillroll.workspace import stored

SEQUENCE_TOKENS = 1024
END_ID = 2
_STEP = 0.1  # share of a length's pieces that one filling may cover in a round
_ROUNDS = 150
_FEW = 32  # lengths with fewer pieces are left to best fit
_COVER = 0.8  # share of each length that the program covers; best fit closes gaps with the rest
_LONG = 1.6  # power of a length in its price: long pieces first, as short ones fit anywhere


def _pieces(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """The pieces of every document, numbered within their task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(vocabulary).encode
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text.decode("utf-8", "replace"), special=True), END_ID).astype("<u4")
                first = len(ids) % size or size
                bounds = [0, *range(first, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    length = end - start
                    rows.append((at, piece, start, length, crc32(ids[start:end].tobytes()), task, seen[length]))
                    seen[length] += 1
            at, *columns = zip(*rows)
            types = [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
    return keyed_text(docs).mapInArrow(cut, f"doc_id {kind}, {columns}")


def _knapsack(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity the most value that fits and the last length put in; ``values[n]`` is length n's."""
    best, last = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        gains = values[1 : room + 1] + best[room - 1 :: -1][:room]
        last[room] = choice = int(gains.argmax()) + 1
        best[room] = gains[choice - 1]
        if best[room - 1] >= best[room]:
            best[room], last[room] = best[room - 1], 0
    return best, last


def _filling(last: np.ndarray, room: int, first: int) -> tuple[tuple[int, int], ...]:
    lengths = Counter([first])
    room -= first
    while room > 0:
        if last[room]:
            lengths[int(last[room])] += 1
        room -= int(last[room]) or 1
    return tuple(sorted(lengths.items(), reverse=True))


def _fractional(counts: np.ndarray, size: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Fillings with how often to use each, so that together they about cover every length."""
    lengths = np.flatnonzero(counts >= _FEW)
    used: Counter = Counter()
    covered = np.zeros(size + 1)
    if not len(lengths):
        return used
    for _ in range(_ROUNDS):
        open_ = lengths[covered[lengths] < _COVER]
        if not len(open_):
            break
        values = np.zeros(size + 1)
        values[open_] = open_**_LONG * np.exp(-covered[open_])
        best, last = _knapsack(values, size)
        whole = values[open_] + best[size - open_]
        for length in open_[whole >= (1 - _STEP) * whole.max()]:
            filling = _filling(last, size, int(length))
            times = min(_STEP * counts[n] / many for n, many in filling)
            if all(covered[n] < _COVER for n, _ in filling):
                used[filling] += times
                for n, many in filling:
                    covered[n] += times * many / counts[n]
    return used


def fillings(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """How to fill sequences with ``counts[length]`` pieces: ``((length, pieces), ...)`` and how many sequences.

    Every piece is used exactly once, and no sequence exceeds ``size``.
    """
    left = np.zeros(size + 1, int)
    for length, count in counts.items():
        left[length] = count
    plan = []

    def use(filling: tuple[tuple[int, int], ...], times: int) -> None:
        if times > 0:
            plan.append((filling, times))
            for n, many in filling:
                left[n] -= many * times

    use(((size, 1),), int(left[size]))
    for filling, times in _fractional(left, size).items():
        if sum(n * many for n, many in filling) < size:
            continue  # best fit does better than a filling with a gap
        use(filling, min(int(times), *(int(left[n]) // many for n, many in filling)))
    while left.any():
        room, lengths = size, Counter()
        while room and (fits := np.flatnonzero(left[: room + 1])).size:
            length = int(fits[-1])
            many = min(room // length, int(left[length]) - lengths[length])
            if not many:
                # All pieces of this length are in the sequence: look for the next shorter one.
                shorter = [n for n in fits[::-1] if left[n] > lengths[int(n)]]
                if not shorter:
                    break
                length, many = int(shorter[0]), 1
            lengths[length] += many
            room -= many * length
        filling = tuple(sorted(lengths.items(), reverse=True))
        use(filling, min(int(left[n]) // many for n, many in filling))
    return plan


def _lookup(plan: list, size: int) -> dict[int, np.ndarray]:
    """By length, in order: first number, pieces a sequence, first sequence, offset in the sequence."""
    rows: dict[int, list] = {}
    taken: Counter = Counter()
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length, many in filling:
            rows.setdefault(length, []).append((taken[length], many, sequence, offset))
            taken[length] += many * times
            offset += many * length
        sequence += times
    return {length: np.array(x, np.int64) for length, x in rows.items()}


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes, in sequences of at most ``size`` tokens.

    A document is its tokens and an end token (a null or empty text: the end token
    alone). The name of a special token in a text is that one token. A document that is
    longer than ``size`` is cut into pieces of ``size``, of which the first may be shorter.
    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; sequences are
    filled from offset 0 without gaps. Repeated rows are packed one by one, other columns
    are not read, and an empty table gives an empty result. ``vocabulary`` is a path that every executor can open.
    """
    pieces = stored(_pieces(docs, vocabulary, size), "pieces")
    by_task = pieces.groupBy("task", "length").agg((F.max("nth") + 1).alias("n"))
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lookup = docs.sparkSession.sparkContext.broadcast(_lookup(fillings(counts, size), size))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(
        by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
        ["task", "length"],
    ).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequences, offsets = np.zeros((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                here = np.flatnonzero(lengths == length)
                rows = lookup.value[int(length)]
                first, many, sequence, offset = rows[np.searchsorted(rows[:, 0], numbers[here], "right") - 1].T
                turn = numbers[here] - first
                sequences[here] = sequence + turn // many
                offsets[here] = offset + turn % many * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences), pa.array(offsets)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return numbered.mapInArrow(place, f"doc_id {kind}, {columns}")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 1024 tokens made of all documents."""
    return pack(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
