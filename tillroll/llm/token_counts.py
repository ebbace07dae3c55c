"""Word-piece lengths of texts by greedy longest match, in time linear in the text.

A trie of the vocabulary gets, for every node, a failure link and the number of
pieces that are complete once the link is followed. Reading a word then never goes
back over its characters, and no piece is built: only counts are added.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.tables import keyed_text, slices, table

_KEEP_WORDS = 500_000  # words whose counts one worker remembers before it starts anew


class LongestMatch:
    """Counts the pieces of a word that greedy longest match would give.

    ``pieces`` are byte strings; those that open a word start with ``opening``, as
    the words given to :meth:`count` do not. A word that the vocabulary cannot
    spell is one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes], opening: bytes = b" ") -> None:
        self.opening = opening
        self.children: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                step = self.children[node].get(byte)
                if step is None:
                    step = self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = step
            if node:
                whole[node] = True
        self.fail = [-1] * len(self.children)  # -1: no piece ends here and none can be split off
        self.popped = [0] * len(self.children)
        self._link(whole)

    def _link(self, whole: dict[int, bool]) -> None:
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if whole.get(node):
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at >= 0 and byte not in self.children[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.children[at][byte], popped

    def count(self, word: bytes) -> int:
        """Number of pieces of one word; 0 for an empty word."""
        if not word:
            return 0
        children, fail, popped = self.children, self.fail, self.popped
        node = pieces = 0
        for byte in self.opening + word:
            while byte not in children[node]:
                pieces += popped[node]
                node = fail[node]
                if node < 0 or (node == 0 and byte not in children[0]):
                    return 1
            node = children[node][byte]
        while node > 0:
            pieces += popped[node]
            node = fail[node]
        return 1 if node < 0 else pieces


class _Remembered(dict):
    """Counts by word; a full table is emptied, so memory stays bounded."""

    def __init__(self, automaton: LongestMatch) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEEP_WORDS:
            self.clear()
        count = self.automaton.count(word)
        if len(word) <= 64:
            self[word] = count
        return count


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_level_automaton(path: str) -> _Remembered:
    """The automaton of a byte-level vocabulary file (``model.vocab`` of a tokenizer's JSON).

    Its pieces that start with a space are the ones that open a word.
    """
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    pieces = (bytes(letters[c] for c in p) for p in vocabulary if all(c in letters for c in p))
    return _Remembered(LongestMatch(pieces))


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and ``n_tokens``, the word pieces of its whole text.

    Words are separated by ASCII white space. Null and empty texts, and texts of
    white space alone, have 0 of both. Repeated rows are counted one by one, other
    columns are not read, and an empty table gives an empty result. ``vocabulary``
    is a path that every executor can open.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = byte_level_automaton(vocabulary)
        for batch in slices(batches):
            words = [text.split() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array([sum(map(pieces.__getitem__, w)) for w in words], pa.int64()),
                ],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed_text(docs).mapInArrow(count, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word-piece counts of every document, for budgeting a training run before tokenizing it."""
    return token_counts(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
