"""Links texts whose sets of three-word shingles overlap by nine tenths or more.

The shingles of a text, in hash order, are cut into more parts than two linked texts
can have differences, so that linked texts have a part in common: texts are compared
only within the blocks that a common part makes. There, overlaps are counted by sparse
products of the text-by-shingle incidence with the rows of a block, and pairs below the
bound that their sizes give are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.components import components
from tillroll.llm.tables import keyed_text, slices, table
from tillroll.workspace import shuffled, stored

NEAR = 90  # least percentage of the union that two linked sets share
_SPARE = 0.3  # parts beyond the differences, by difference, so that small parts can be left out
_BLOCK = 1_000_000  # shingles that one block of the product holds
_BRIDGES = 64  # sets of a large family that all its blocks share
_SLOTS = 1 << 27  # bits of the map that tells which texts are needed
_MAP_BITS = 8 * 4096  # bits that Spark gathers in one row of a bitmap
_KEEP_WORDS = 100_000  # words whose hashes one worker remembers before it starts anew
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class _Words(dict):
    """64-bit hashes by word; a full table is emptied, so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEEP_WORDS:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


_WORDS = _Words()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD[1]
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    if len(split) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(split))], np.uint64)
    hashes = np.fromiter(map(_WORDS.__getitem__, split), np.uint64, len(split))
    count = len(split) - words + 1
    joined = np.zeros(count, np.uint64)
    for i in range(words):
        joined = _mixed(joined * _ODD[0] + hashes[i : i + count] + _ODD[2])
    return np.unique(joined)


@lru_cache(maxsize=None)
def _levels(near: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each level, and the parts for pairs whose smaller set is in that level."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 3 // 2))
    union = [(size - 1) * 100 // near for size in sizes[1:]]
    differences = np.array([u - -(-near * u // 100) for u in union])
    return np.array(sizes), np.where(differences > 0, differences + 2 + (_SPARE * differences).astype(int), 0)


def part_keys(hashes: np.ndarray, near: int) -> np.ndarray:
    """Keys of a set's parts: two sets that are linked but differ have a key in common.

    A set with at most ``d`` differences to any linked one shares one of any ``d + 1``
    parts. So only its ``d + 1`` largest parts, and those of equal size, get a key. Of two linked
    sets, the one with the higher bar shares a part that passes both.
    """
    sizes, parts = _levels(near)
    union = len(hashes) * 100 // near
    differences = union - -(-near * union // 100)
    own = int(np.searchsorted(sizes, len(hashes), "right")) - 1
    levels = [own] if own >= 0 else []
    if own > 0 and -(-near * len(hashes) // 100) < sizes[own]:
        levels.append(own - 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes), dtype=np.uint64)])
    keys = []
    for level in levels:
        count = int(parts[level])
        if not count:
            continue
        edges = np.arange(count, dtype=np.uint64) * np.uint64((1 << 64) // count)
        bounds = np.append(np.searchsorted(hashes, edges), len(hashes))
        key = sums[bounds[1:]] - sums[bounds[:-1]]
        key = _mixed(key + _mixed(np.arange(count, dtype=np.uint64) + np.uint64(level << 40) + _ODD[2]))
        members = np.diff(bounds)
        keys.append(key[members >= np.sort(members)[-1 - differences]] if differences < count else key)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _class_of(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, set size and class; equal sets are one class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_class_of(s) for s in sets], pa.int64()),
                ],
                ["doc_id", "n_shingles", "class"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed_text(docs).mapInArrow(run, f"doc_id {kind}, n_shingles bigint, class bigint")


def _part_keys(docs: DataFrame, words: int, near: int) -> DataFrame:
    """``key, doc_id`` for each part of each set; of equal sets, each task gives one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                hashes = shingles(text, words)
                again = (known := _class_of(hashes)) in seen
                seen.add(known)
                found.append(part_keys(hashes[:0] if again else hashes, near))
            if found:
                at = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), batch.column("doc_id").take(pa.array(at))],
                    ["key", "doc_id"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed_text(docs.where("doc_id is not null")).mapInArrow(run, f"key bigint, doc_id {kind}")


def _product(classes: np.ndarray, sets: list[np.ndarray], probes: np.ndarray, near: int) -> list[tuple[int, int]]:
    """Links that connect what the block's sets link: each probe's row of the incidence times all columns."""
    sizes = np.array([len(s) for s in sets])
    columns, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    shingle = shingle.astype(np.int32)
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    by_shingle = np.argsort(shingle, kind="stable")
    postings, ends = rows[by_shingle], np.cumsum(np.bincount(shingle, minlength=len(columns)))
    starts = np.append(0, ends[:-1])
    offsets = np.append(0, np.cumsum(sizes))
    group = np.arange(len(sets))
    links = []
    for x in np.flatnonzero(probes):
        if (group == group[x]).all():
            continue
        own = shingle[offsets[x] : offsets[x + 1]]
        own = own[ends[own] - starts[own] > 1]
        if not len(own):
            continue
        overlap = np.bincount(np.concatenate([postings[starts[i] : ends[i]] for i in own]), minlength=len(sets))
        # Sizes bound the overlap: 100 * overlap >= near * (size + size - overlap).
        linked = np.flatnonzero(((100 + near) * overlap >= near * (sizes + sizes[x])) & (group != group[x]))
        for joined in np.unique(group[linked]):
            links.append((int(classes[x]), int(classes[linked[group[linked] == joined][0]])))
            group[group == joined] = group[x]
    return links


def _linked(cells: DataFrame, near: int) -> DataFrame:
    """Links ``a, b`` found within each ``family, block, part``."""

    def run(block: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in block.column("set").to_pylist()]
        links = _product(block.column("class").to_numpy(), sets, np.array(block.column("probe").to_pylist()), near)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return cells.groupBy("family", "block", "part").applyInArrow(run, "a bigint, b bigint")


def _likely(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` may be among those of ``placed``.

    Ids are looked up in a bitmap of hashes, so that a few texts too many pass, but most
    others are never shuffled. Its size is fixed; beyond some hundred million ids it lets more pass.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS)) + 1
    number, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = placed.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(position).alias("map")).collect()
    bits = np.zeros((_SLOTS // _MAP_BITS + 1, _MAP_BITS // 8), np.uint8)
    for row in maps:
        bits[row.number, :] = np.frombuffer(row.map, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bit = (batch.column(c).to_numpy() for c in ("number", "position"))
            marked = shared.value[at, bit // 8] >> (bit % 8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(marked == 1))

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = keyed_text(docs.where("doc_id is not null").withColumns({"number": number, "position": position}), "number", "position")
    return texts.mapInArrow(run, f"doc_id {kind}, text binary")


def _cells(docs: DataFrame, placed: DataFrame, words: int) -> DataFrame:
    """The sets of ``placed`` classes, each repeated for all its ``cells`` (block and part)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            same = [_class_of(s) == c for s, c in zip(sets, batch.column("class").to_pylist())]
            columns = ["family", "class", "probe", "cells"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array([s.tobytes() for s in sets], pa.binary())], [*columns, "set"]
            ).filter(pa.array(same, pa.bool_()))

    schema = "family bigint, class bigint, probe boolean, cells array<struct<block:bigint,part:bigint>>, set binary"
    texts = _likely(docs, placed).join(placed, "doc_id").select("family", "class", "probe", "cells", "text")
    found = texts.mapInArrow(run, schema)
    return found.select("family", "class", "probe", "set", F.inline("cells"))


def _share(blocks: str, salt: int) -> Column:
    return F.pmod(F.xxhash64("class", F.lit(salt)), F.col(blocks))


def _cell(block: Column, part: Column) -> Column:
    return F.struct(block.cast("bigint").alias("block"), part.cast("bigint").alias("part"))


def _each(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)


def _blocks_of(size: Column) -> Column:
    return F.ceil(size / _BLOCK).cast("bigint")


def links(docs: DataFrame, sets: DataFrame, words: int, near: int) -> DataFrame:
    """Links ``a, b`` between classes, enough to connect all that the similarity links."""
    same_key = Window.partitionBy("key").orderBy("doc_id")
    together = _part_keys(docs, words, near).select(F.col("doc_id").alias("a"), F.lag("doc_id").over(same_key).alias("b"))
    # Texts that common parts connect, directly or not, are a family; links never leave it.
    root = components(together.where("a <> b").distinct())
    family = root.select(F.col("node").alias("doc_id"), F.xxhash64("root").alias("family")).unionByName(
        root.select(F.col("root").alias("doc_id"), F.xxhash64("root").alias("family")).distinct()
    )
    first = sets.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    member = sets.where("n_shingles > 0").join(shuffled(family), "doc_id").groupBy("class").agg(F.min("family").alias("family"))
    member = stored(member.join(shuffled(first), "class"), "families")
    sizes = member.groupBy("family").agg(F.count("*").alias("members"), _blocks_of(F.sum("n")).alias("blocks"))
    member = member.join(shuffled(sizes.where("members > 1")), "family")
    # A few sets go to every block of their family and so connect the blocks' large components.
    own = F.when(_share("members", 1) < _BRIDGES, _each("blocks")).otherwise(F.array(_share("blocks", 0)))
    cells = F.transform(own, lambda block: _cell(block, F.lit(0)))
    inside = stored(
        _linked(_cells(docs, member.withColumns({"cells": cells, "probe": F.lit(True)}), words), near), "links"
    )
    large = member.where("blocks > 1")
    if large.isEmpty():
        return inside
    # Between the blocks, only sets outside the family's largest component can add links.
    root = components(inside).withColumnRenamed("node", "class")
    rooted = large.join(shuffled(root), "class", "left").withColumn("root", F.coalesce("root", "class"))
    counts = rooted.groupBy("family", "root").count()
    largest = counts.groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    rooted = stored(rooted.join(shuffled(largest), "family").withColumn("probe", F.col("root") != F.col("largest")), "rooted")
    parts = rooted.where("probe").groupBy("family").agg(_blocks_of(F.sum("n")).alias("parts"))
    part = _share("parts", 2)
    others = F.filter(_each("parts"), lambda other: other != part)
    cells = F.when(
        F.col("probe"),
        F.concat(
            F.transform(_each("blocks"), lambda block: _cell(block, part)),
            # Probes of different parts meet in cells of their own, numbered below 0.
            F.transform(others, lambda other: _cell(-1 - F.least(other, part), F.greatest(other, part))),
        ),
    ).otherwise(F.transform(_each("parts"), lambda other: _cell(_share("blocks", 0), other)))
    between = _cells(docs, rooted.join(parts, "family").withColumn("cells", cells), words)
    return inside.unionByName(_linked(between, near))


def similarity_components(docs: DataFrame, words: int = 3, near: int = NEAR) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``words`` words (A-Z in lower case, words
    separated by ASCII white space); a shorter text is one run. Two texts are linked
    when their sets share at least ``near`` percent of their union, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null texts and
    texts without words have an empty set and are linked with nothing. Rows that
    repeat a ``doc_id`` are separate texts. A row without ``doc_id`` is linked only
    through equal sets. Other columns are not read. Shingles, sets and parts are known by 64-bit hashes.
    """
    sets = stored(_sets(docs, words), "sets")
    root = components(links(docs, sets, words, near)).withColumnRenamed("node", "class")
    first = sets.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"))
    rooted = first.join(shuffled(root), "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    named = rooted.join(shuffled(least), "root").select("class", "least")
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return sets.join(shuffled(named), "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, nine tenths in common."""
    return similarity_components(table(spark, root, "documents"))
