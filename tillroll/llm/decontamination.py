"""Finds benchmark items in documents, also where a few characters were changed.

An item that occurs with at most ``k`` edits leaves one of its ``k + 1`` pieces
untouched. All pieces of all items are searched at once; around each exact piece,
Myers' bit-parallel edit distance decides whether the whole item is there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keyed_text, slices, table

EDITS_PER_CHAR = 0.05  # of an item's length
BLOCK_CHARS = 20_000_000  # items searched in one pass over the documents

# Lower-cases A-Z and turns ASCII white space into plain spaces; lengths stay the same.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def plain(text: bytes) -> str:
    """The form in which items and texts are compared, character for character."""
    return text.translate(_PLAIN).decode("utf-8", "replace")


def edit_search(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to a part of ``text``, and where that part ends.

    The part may start anywhere, or only at 0 when ``anchored``. Of equally near
    parts the first to end counts.
    """
    masks: defaultdict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for j, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        same = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (~(same | up) & full), up & same
        score += 1 if right & top else -1 if left & top else 0
        right = (right << 1) | anchored
        left <<= 1
        up, down = (left | ~(same | right)) & full, right & same & full
        if score < best:
            best, end = score, j
    return best, end


class Items:
    """The items of one block with the automaton of their pieces."""

    def __init__(self, items: list[tuple[object, str]], edits_per_char: float) -> None:
        self.items = [(key, text, int(len(text) * edits_per_char)) for key, text in items]
        found: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, edits) in enumerate(self.items):
            for i in range(edits + 1):
                start, end = (len(text) * x // (edits + 1) for x in (i, i + 1))
                found[text[start:end]].append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, where in found.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def search(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """Each occurrence: item key, start, end and distance; those of an item do not overlap."""
        starts: dict[int, set[int]] = defaultdict(set)
        for last, (size, where) in self.pieces.iter(text):
            for n, offset in where:
                starts[n].add(last + 1 - size - offset)
        for n, places in starts.items():
            key, item, edits = self.items[n]
            done = -1
            for place in sorted(places):
                if place < done:
                    continue
                low, high = max(0, place - edits), place + len(item) + edits
                if text.startswith(item, max(0, place)) and place >= 0:
                    distance, start, end = 0, place, place + len(item)
                else:
                    distance, size = edit_search(item, text[low:high])
                    if distance > edits:
                        continue
                    end = low + size
                    start = end - edit_search(item[::-1], text[low:end][::-1], anchored=True)[1]
                done = end - edits
                yield key, start, end, distance


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items in lists of bounded size, whatever the number of items."""
    block, size = [], 0
    for key, text in keyed_text(items.withColumnRenamed("item_id", "doc_id")).distinct().toLocalIterator():
        if (item := plain(bytes(text)).strip()):
            block.append((key, item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, edits_per_char: float = EDITS_PER_CHAR) -> DataFrame:
    """Every occurrence of an item in a text: ``doc_id, item_id, start, end, distance``.

    Letters A-Z match in either case and white space of any kind matches a space;
    ``start`` and ``end`` are character positions in the text, and an occurrence has
    at most ``edits_per_char`` edits for each character of the item. Null or blank
    items and texts match nothing. Repeated rows of ``docs`` are searched one by
    one, equal rows of ``items`` count once, and other columns are not read.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start bigint, end bigint, distance int"
    texts = keyed_text(docs)

    def matches(block: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(shared.value, edits_per_char) if shared.value else None
            for batch in slices(batches) if known else ():
                ids = batch.column("doc_id")
                rows = [
                    (i, *found)
                    for i, text in enumerate(batch.column("text").to_pylist())
                    for found in known.search(plain(text))
                ]
                if rows:
                    at, *columns = map(list, zip(*rows))
                    item_type = pa.int64() if kinds[1] == "bigint" else pa.int32() if kinds[1] == "int" else None
                    types = [item_type, pa.int64(), pa.int64(), pa.int32()]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(at)), *(pa.array(c, t) for c, t in zip(columns, types))],
                        ["doc_id", "item_id", "start", "end", "distance"],
                    )

        return texts.mapInArrow(run, schema)

    found = [matches(block) for block in _blocks(items)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item.

    A row without ``doc_id`` cannot be named by a match and stays.
    """
    leaked = benchmark_matches(docs, items).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def document_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents contain items of the benchmark."""
    return benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
