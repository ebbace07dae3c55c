"""Aligns the tokens of two tokenizers and counts which tokens cover the same text.

Both tokenizers read the whole text. Where a token of each starts at the same space, the
text is cut into windows, mostly one word long. The alignment of a window depends on its
token ids alone, so it is worked out once and remembered.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.byte_tokens import byte_tokenizer
from tillroll.llm.tables import keyed_text, slices, table
from tillroll.workspace import stored

_PAIR = 32  # bits of a pair that hold the second token's id; the first one's are above
_REMEMBERED = 400_000  # windows that one worker remembers before it starts anew
_SHARED_PAIRS = 2_000_000  # most pairs whose counts every worker holds; the rest are joined


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class _Vocabulary:
    """The bytes of each id, their number, and whether they start with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.length = np.array([len(token) for token in tokens], np.int64)
        self.spaced = np.array([token.startswith(b" ") for token in tokens])


def _links(a: list[int], b: list[int]) -> list[int]:
    """All pairs of a group's ids, each followed by how often it occurs there."""
    if len(a) * len(b) <= 16:
        return [x for first in a for second in b for x in (first << _PAIR | second, 1)]
    # Long groups repeat few ids, so their pairs are counted rather than listed.
    first, second = Counter(a).items(), Counter(b).items()
    return [z for x, times in first for y, more in second for z in (x << _PAIR | y, times * more)]


class Aligner(dict):
    """Alignments by window, a window being the ids of both tokenizers, as one string of bytes.

    An alignment is the text of its groups and its links: pairs of ids, each followed by
    how often the pair shares a group.
    """

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self._bytes = byte_tokenizer(byte_vocabulary)
        self._pieces = SentencePieceProcessor(model_file=piece_model)
        pieces = self._pieces.id_to_piece(list(range(self._pieces.get_piece_size())))
        self._sides = _Vocabulary(self._bytes.tokens), _Vocabulary([_piece_bytes(piece) for piece in pieces])
        self._lengths = [side.length.tolist() for side in self._sides]

    def __missing__(self, window: bytes) -> tuple[bytes, bytes]:
        n, *ids = memoryview(window).cast("i").tolist()
        a, b = ids[:n], ids[n:]
        length_a, length_b = self._lengths
        texts, links = [], []
        j = start_a = start_b = end_a = end_b = 0
        for i, first in enumerate(a, 1):
            end_a += length_a[first]
            while end_b < end_a:
                end_b += length_b[b[j]]
                j += 1
            if end_a != end_b:
                continue
            if i - start_a == j - start_b == 1:
                texts.append(f"{first}|{b[start_b]}")
                links += (first << _PAIR | b[start_b], 1)
            else:
                texts.append(f"{','.join(map(str, a[start_a:i]))}|{','.join(map(str, b[start_b:j]))}")
                links += _links(a[start_a:i], b[start_b:j])
            start_a, start_b = i, j
        found = ";".join(texts).encode(), array("q", links).tobytes()
        if len(window) <= 128:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[window] = found
        return found

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids, or none if they do not spell the text after a space."""
        pieces = self._pieces.encode(text)
        # Byte-level tokens spell any text exactly, pieces may not.
        if text and b"".join(map(self._sides[1].tokens.__getitem__, pieces)) == b" " + text.encode():
            return self._bytes.encode(" " + text).astype(np.int32), np.array(pieces, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def windows(self, ids: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
        """The ids cut wherever tokens of both start at the same space: in each window A's number, A's and B's ids."""
        if not len(ids[0]):
            return []
        starts = [np.cumsum(length := side.length[i]) - length for side, i in zip(self._sides, ids)]
        spaced = [start[side.spaced[i]] for side, i, start in zip(self._sides, ids, starts)]
        marked = np.zeros(max(start[-1] for start in starts) + 1, np.int8)
        marked[spaced[0]] = 1
        cuts = spaced[1][marked[spaced[1]] == 1]
        firsts = [np.searchsorted(start, cuts) for start in starts]
        sizes = [np.diff(first, append=len(i)) for first, i in zip(firsts, ids)]
        number = np.arange(len(cuts))
        order = np.argsort(np.concatenate([number, *(np.repeat(number, size) for size in sizes)]), kind="stable")
        joined = np.concatenate([sizes[0].astype(np.int32), *ids])[order].tobytes()
        ends = (4 * np.cumsum(1 + sizes[0] + sizes[1])).tolist()
        return [joined[start:end] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _aligned(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per document its numbers of tokens, groups and links, and its distinct pairs with their links."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_model)
        for batch in slices(batches, 64):
            rows, pairs, times = [], [], []
            for text in batch.column("text").to_pylist():
                ids = aligner.tokens(text.decode("utf-8", "replace"))
                found = [aligner[window] for window in aligner.windows(ids)]
                groups = b";".join([text for text, _ in found])
                links = np.frombuffer(b"".join([link for _, link in found]), np.int64).reshape(-1, 2)
                pair, place = np.unique(links[:, 0], return_inverse=True)
                pairs.append(pair)
                times.append(np.bincount(place, links[:, 1], len(pair)).astype(np.int64))
                digest = sha256(groups).hexdigest() if groups else ""
                rows.append((len(ids[0]), len(ids[1]), groups.count(b"|"), int(links[:, 1].sum()), digest))
            *numbers, digests = zip(*rows)
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (pairs, times)]
            columns = [*(pa.array(n, pa.int64()) for n in numbers), pa.array(digests), *lists]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    return keyed_text(docs).mapInArrow(align, f"doc_id {kind}, {columns}, pairs array<bigint>, times array<bigint>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: in how many documents a pair is linked, and whether its first token has no better one."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    first = F.shiftright("pair", _PAIR).alias("a")
    # One row for each id of a vocabulary, whatever the number of documents.
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.select("*", first).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _common(counts: DataFrame, most: int) -> tuple[int, bool]:
    """The least count that at most ``most`` pairs reach, and whether any pair is rarer."""
    # Counts are told apart by their number of bits, so that few rows come back.
    by_size = counts.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("pairs"))
    total, least = 0, 1 << 62
    for bits, pairs in by_size.orderBy(F.desc("bits")).collect():
        if total + pairs > most:
            return least, True
        total, least = total + pairs, 1 << bits - 1
    return least, False


def align_tokenizers(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, shared_pairs: int = _SHARED_PAIRS
) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a piece model (B) line up in each document.

    Both encode the text after a space, with the names of special tokens as ordinary text. Bytes where
    tokens of both end cut a document into groups, and all pairs of an A and a B token in a group are
    links. Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair no
    other pair of the same A token exceeds in documents), ``count_sum`` (documents that hold the pair, summed
    over links) and ``groups_sha256``. Null and empty texts, and those that either tokenizer does not spell
    exactly, have no tokens, zeros and an empty digest. Repeated rows count as documents of their own, and
    other columns are not read. Both paths must open on every executor.

    Counts of the commonest pairs, ``shared_pairs`` at most, are sent to all workers; rarer pairs are joined.
    """
    rows = _aligned(docs, byte_vocabulary, piece_model)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(rows), "counts")
    least, some_rarer = _common(counts, shared_pairs)
    common = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    # A last entry that no pair equals, so that every search ends inside the list.
    ends = ((1 << 63) - 1, 0, False)
    lists = [np.append(common.column(name).to_numpy(), end) for name, end in zip(("pair", "n", "best"), ends)]
    shared = docs.sparkSession.sparkContext.broadcast(lists)

    def parts(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        mine, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
        offsets = batch.column("pairs").offsets.to_numpy()
        at = np.searchsorted(shared.value[0], mine)
        return offsets - offsets[0], mine, times, at, shared.value[0][at] == mine

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, n, best = shared.value
        for batch in slices(batches):
            offsets, _, times, at, known = parts(batch)
            sums = [np.append(0, np.cumsum(known * times * x[at])) for x in (best, n)]
            sums = [pa.array(x[offsets[1:]] - x[offsets[:-1]]) for x in sums]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *sums], [*kept, "n_best", "count_sum"])

    def rarer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets, mine, times, _, known = parts(batch)
            row = np.repeat(batch.column("row").to_numpy(), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([pa.array(x[~known]) for x in (row, mine, times)], ["row", "pair", "times"])

    kept = [name for name in rows.columns if name not in ("pairs", "times")]
    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in kept)
    found = rows.mapInArrow(add_up, f"{schema}, n_best bigint, count_sum bigint")
    if some_rarer:
        left = rows.select("row", "pairs", "times").mapInArrow(rarer, "row bigint, pair bigint, times bigint")
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")
        left = left.join(counts, "pair").groupBy("row").agg(best, F.sum(F.col("times") * F.col("n")).alias("more_sum"))
        more = {name: F.col(name) + F.coalesce(extra, F.lit(0)) for name, extra in (("n_best", F.col("more_best")), ("count_sum", F.col("more_sum")))}
        found = found.join(left, "row", "left").withColumns(more)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two public tokenizers line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(table(spark, root, "documents"), *files)
