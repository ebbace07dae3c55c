"""Draws the documents that look most like a target corpus, with weights and without replacement.

Runs of one to three words are hashed into buckets. What a bucket's share in the target
exceeds its share in the corpus by is its gain, and a document's weight is the sum of the
gains of its runs. Adding Gumbel noise to the weights and taking the highest scores draws
documents in proportion to the exponential of their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keyed_text, slices, table
from tillroll.workspace import stored

BUCKETS = 10_000
SEED = 42
LEAST_WORDS = 20  # shorter documents are not drawn
PERCENT = 5
_BRACKET = 0.001  # how far to either side of the cutoff's estimated place the first bracket reaches

# Bytes between words: everything in ASCII but digits and lower-case letters.
_GAPS = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words."""
    words = text.lower().translate(_GAPS).split()
    more = [b" " + word for word in words[1:]]
    # A checksum goes on from that of the run without its last word.
    one = list(map(crc32, words))
    two = list(map(crc32, more, one))
    three = list(map(crc32, more[1:], two))
    return len(words), np.array(one + two + three, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = keyed_text(docs.select(F.lit(0).alias("doc_id"), "text")).select("text")
    found = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a run in each bucket speaks for the target, in natural logarithms."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                n_words, buckets = feature_buckets(text)
                rows.append((n_words, len(buckets), int(shared.value[buckets].sum())))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed_text(docs).mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and ``doc_id``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def _ranked(rows: DataFrame, above: int) -> DataFrame:
    """``rows`` with their ``rank`` by falling score, from ``above + 1`` on.

    Sorted in ranges, each numbered on its own, so no task sees more than its range;
    a row's own number settles ties, so that equal rows are spread too.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The number of a row is its partition in the upper bits and its place there in the lower 33.
    split = stored(split.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    sizes = sorted(map(tuple, split.groupBy(part.alias("part")).count().collect()))
    before = np.cumsum([above, *(size for _, size in sizes)]).tolist()
    first = F.create_map(*(F.lit(x) for (number, _), n in zip(sizes, before) for x in (number, n)))
    rank = F.try_element_at(first, part) + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return split.withColumn("rank", (rank if sizes else F.lit(None)).cast("bigint")).drop("place")


def highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of the ``percent`` highest scores among the eligible rows.

    A sketch of the scores brackets the cutoff. Exact counts above and inside the bracket
    tell whether it holds the cutoff; until it does, it is widened. Only the bracket is
    sorted to find the cutoff.
    """
    open_ = scored.where(eligible)
    total = open_.count()
    wanted = total * percent // 100
    none = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        return scored.select("*", none)
    share, reach = 1 - wanted / total, _BRACKET
    while True:
        ends = F.percentile_approx("score", [max(0.0, share - reach), min(1.0, share + reach)], 10_000)
        low, high = open_.agg(ends).first()[0]
        above, inside = open_.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above <= wanted <= above + inside:
            break
        reach *= 4
    over = _ranked(open_.where(F.col("score") > high), 0)
    bracket = _ranked(open_.where(F.col("score").between(low, high)), above)
    drawn = F.when(F.col("rank") <= wanted, F.col("rank"))
    rest = scored.where(~eligible | (F.col("score") < low)).select("*", none)
    return over.unionByName(bracket.withColumn("rank", drawn)).unionByName(rest)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Every document's ``n_words, n_features, weight, score``, and the ``rank`` of those drawn.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case. Of the
    documents with 20 words or more, ``percent`` in a hundred (rounded down) are drawn: those with the highest
    scores, of equal ones the smaller ``doc_id``. Null and empty texts have no words and
    weigh 0; an empty target or corpus counts nothing. Rows that repeat a ``doc_id`` are drawn one by one, but share
    their noise; a missing one comes last among ties. Other columns are not read.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = weights(docs, gain).withColumn("score", F.col("weight") + noise(seed))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "weights")
    return highest(scored, F.col("n_words") >= LEAST_WORDS, percent).drop("row")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn for their likeness to the benchmark; all are returned with their scores."""
    found = resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
