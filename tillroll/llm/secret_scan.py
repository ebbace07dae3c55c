"""Finds credentials in texts; a random forest removes the false positives.

Every long run of letters and digits is a candidate, and so is whatever is assigned to a
name such as password. The forest judges its length, how
its characters change from kind to kind, how much of it common words cover, the path it
was found under and the words beside it. It learns from findings that were labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keyed_text, slices, table
from tillroll.workspace import stored

LABELLED = 20_000  # most labelled findings used for training
DICTIONARY = 5_000  # most frequent words that count as common
_CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*[0-9])[A-Za-z0-9+/_.@-]{12,}")
# What is assigned to a name that speaks of a credential, however short it is.
_ASSIGNED = re.compile(
    rb"""(?i:passw(?:or)?d|pwd|secret|token|api[_-]?key|credential)s?["']?[ \t]*[:=][ \t]*["']?([^\s"'`,;<>(){}\[\]]{4,200})"""
)
_BUCKETS = 16
_PATHS = 4

# Formats of well-known kinds of keys, and of what is recognisably harmless.
_SECRET = "|".join([
    "A[KS]IA[0-9A-Z]{16}",
    "(?=[0-9]*[a-f])[0-9a-f]{16,64}",
    "(?=[0-9]*[A-F])[0-9A-F]{16,64}",
    "gh[pousr]_[0-9A-Za-z]{36,}",
    "github_pat_[0-9A-Za-z_]{22,}",
    "glpat-[0-9A-Za-z_-]{20,}",
    "xox[abprs]-[0-9A-Za-z-]{10,}",
    "[spr]k_(live|test)_[0-9A-Za-z]{16,}",
    "AIza[0-9A-Za-z_-]{35}",
    r"eyJ[0-9A-Za-z_-]+\.eyJ[0-9A-Za-z_-]+\.[0-9A-Za-z_-]+",
    # Base64 of 30 or of 32 and more bytes; the padding is no part of a candidate.
    "(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])([0-9A-Za-z+/]{40}|[0-9A-Za-z+/]{43}|[0-9A-Za-z+/]{64}|[0-9A-Za-z+/]{86})",
])
_HARMLESS = "|".join([
    r"[0-9A-Za-z+/_.-]+@[0-9A-Za-z-]+(\.[0-9A-Za-z-]+)+\.?",  # a mail address
    "[0-9+/_.-]+",  # an IP address, a date or another number
])


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of three to twelve letters, in lower case."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word").between(3, 12)).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]


def _kind(byte: int) -> int:
    return 0 if 48 <= byte <= 57 else 1 if 65 <= byte <= 90 else 2 if 97 <= byte <= 122 else 3


def features(found: bytes, before: bytes, after: bytes, path: str | None, common: frozenset[bytes]) -> list[float]:
    """What the forest sees of one candidate."""
    kinds = [_kind(b) for b in found]
    changes = [0.0] * 16
    for a, b in zip(kinds, kinds[1:]):
        changes[4 * a + b] += 1 / len(found)
    lower, covered, at = found.lower(), 0, 0
    while at < len(lower):
        size = next((n for n in range(min(12, len(lower) - at), 2, -1) if lower[at : at + n] in common), 0)
        covered += size
        at += size or 1
    beside = [0.0] * (2 * _BUCKETS)
    for i, word in enumerate((before, after)):
        beside[i * _BUCKETS + crc32(word.lower()) % _BUCKETS] = 1.0
    known = [float(word.lower() in common) for word in (before, after)]
    places = [0.0] * _PATHS
    places[crc32((path or "").encode()) % _PATHS] = 1.0
    return [float(min(len(found), 1000)), covered / len(found), len(set(found)) / len(found), *changes, *known, *beside, *places]


def candidates(docs: DataFrame, common: list[str]) -> DataFrame:
    """``doc_id, start, end`` (byte positions), ``found`` and its ``features``, for each candidate."""
    dictionary = frozenset(word.encode() for word in common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for at, (text, path) in enumerate(zip(batch.column("text").to_pylist(), batch.column("path").to_pylist())):
                spans = {match.start(): match.end() for match in _CANDIDATE.finditer(text)}
                for match in _ASSIGNED.finditer(text):
                    spans.setdefault(match.start(1), match.end(1))
                for start, end in sorted(spans.items()):
                    value = text[start:end]
                    before = text[max(0, start - 40) : start].replace(b"=", b" ").split()
                    after = text[end : end + 40].split()
                    seen = features(value, (before or [b""])[-1], (after or [b""])[0], path, dictionary)
                    rows.append((at, start, end, value.decode("utf-8", "replace"), seen))
            if rows:
                at, *columns = zip(*rows)
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "start", "end", "found", "features"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    path = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    return keyed_text(docs, path.alias("path")).mapInArrow(
        run, f"doc_id {kind}, start bigint, end bigint, found string, features array<double>"
    )


def secrets(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per candidate of ``found``: ``doc_id, start, end, score`` and whether it is a ``secret``.

    ``labelled`` has ``features`` and ``label`` (1: a secret, 0: not); at most
    ``LABELLED`` of its rows, chosen by hash, train the forest. With one label alone,
    or none, there is nothing to learn and every candidate stays, with score 1. Texts
    without candidates, null and empty ones give no row; repeated rows are judged one
    by one. The credential itself is not returned.
    """
    known = labelled.where("label is not null").orderBy(F.xxhash64("features"), "label").limit(LABELLED)
    known = stored(known.select(array_to_vector("features").alias("features"), F.col("label").cast("double")), "labelled")
    if known.select("label").distinct().count() < 2:
        return found.select("doc_id", "start", "end", F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=6, seed=11).fit(known)
    scored = forest.transform(found.withColumn("features", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "end", score.alias("score"), (score >= 0.5).alias("secret"))


def label(found: Column) -> Column:
    """1 for a well-known kind of key, 0 for what is recognisably harmless, else null."""
    return F.when(found.rlike(f"^({_SECRET})$"), 1).when(found.rlike(f"^({_HARMLESS})$"), 0)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents.

    No findings come labelled, so those of one document in ten, chosen by hash, are
    labelled by format to train the forest, which then judges every document's.
    """
    docs = table(spark, root, "documents")
    found = stored(candidates(docs, common_words(docs)), "candidates")
    labelled = found.where(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).withColumn("label", label(F.col("found")))
    return secrets(found, labelled)
