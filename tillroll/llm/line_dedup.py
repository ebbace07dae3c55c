"""Deletes passages of whole lines that already occur earlier in the corpus.

Suffixes of the documents' line sequences are ranked by prefix doubling: the rank of
``2 * n`` lines comes from sorting the pairs of ranks of ``n`` lines. Suffixes that
agree on their first lines form a longest-common-prefix interval; its first member
stays and the lines that the others share with it are deleted. Ranks are refined only
as deep as the shortest runs that hold ``min_words`` words need, since every longer
repeated run is a union of such runs. A rank that occurs once leaves the doubling.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keyed_text, slices, table
from tillroll.workspace import stored

MIN_WORDS = 50


def _windows(words: list[int], least: int) -> tuple[list[int], list[int]]:
    """For each line the number of lines of the shortest run of ``least`` words that starts, and that ends, there.

    0: there is none.
    """
    starts, ends = [0] * len(words), [0] * len(words)
    first = total = 0
    for last, n in enumerate(words):
        total += n
        while total - words[first] >= least:
            total -= words[first]
            first += 1
        if total >= least:
            ends[last] = last - first + 1
    last, total = len(words) - 1, 0
    for first in range(len(words) - 1, -1, -1):
        total += words[first]
        while total - words[last] >= least:
            total -= words[last]
            last -= 1
        if total >= least:
            starts[first] = last - first + 1
    return starts, ends


def _text_key() -> Column:
    """Tells rows with the same ``doc_id`` apart by their text."""
    return F.xxhash64("text").alias("text_key")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines with words: place among them, number in the text, hash and shortest runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                lines = [(i, line, n) for i, line in enumerate(text.split(b"\n")) if (n := len(line.split()))]
                starts, ends = _windows([n for *_, n in lines], min_words)
                for place, ((i, line, _), start, end) in enumerate(zip(lines, starts, ends)):
                    rows.append((at, place, i, xxhash.xxh3_128_digest(line), start, end))
            if rows:
                at, *columns = zip(*rows)
                types = [pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
                taken = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(taken),
                        batch.column("text_key").take(taken),
                        *(pa.array(c, t) for c, t in zip(columns, types)),
                    ],
                    ["doc_id", "text_key", "place", "line", "hash", "starting", "ending"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "text_key bigint, place int, line int, hash binary, starting int, ending int"
    return keyed_text(docs).select("*", _text_key()).mapInArrow(cut, f"doc_id {kind}, {columns}")


def _ranked(keys: DataFrame, *by: str) -> DataFrame:
    """A rank, in the order of ``by``, for each value of ``by`` that occurs more than once."""
    repeated = keys.groupBy(*by).count().where("count > 1").drop("count")
    return stored(repeated.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()), "line-ranks")


_AT = ("doc_key", "text_key")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Numbers of the lines to delete, per document: ``doc_key, text_key, lines``.

    ``doc_key`` is 0 where ``doc_id`` is null, else its hash.
    """
    key = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(F.xxhash64("doc_id")).alias("doc_key")
    lines = stored(_lines(docs, min_words).select(key, "*"), "lines")
    ranks = lines.join(_ranked(lines.select("hash"), "hash"), "hash").select(*_AT, "place", "rank")
    order = F.struct("doc_id", "text_key", "place")
    windows = (
        lines.select(*_AT, order.alias("order"), "place", F.explode(F.array(
            F.struct(F.col("place").alias("start"), F.col("starting").alias("n")),
            F.struct((F.col("place") - F.col("ending") + 1).alias("start"), F.col("ending").alias("n")),
        )).alias("run"))
        .where("run.n > 0")
        .select(*_AT, F.struct("order.doc_id", "order.text_key", "run.start").alias("order"), "run.start", "run.n")
        .distinct()
    )
    longest = windows.agg(F.max("n")).first()[0] or 0
    later, size = [], 1
    while size <= longest:
        ranks = stored(ranks, "suffix-ranks")
        head = ranks.select(*_AT, F.col("place").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select(*_AT, F.col("place").alias("tail_place"), F.col("rank").alias("tail"))
        runs = windows.where(F.col("n").between(size, 2 * size - 1)).join(head, [*_AT, "start"])
        if size > 1:
            # A run of n lines is known by the ranks of its first and of its last ``size`` lines.
            runs = runs.withColumn("tail_place", F.col("start") + F.col("n") - size).join(tail, [*_AT, "tail_place"])
        else:
            runs = runs.withColumn("tail", F.col("head"))
        interval = ["n", "head", "tail"]
        first = runs.groupBy(*interval).agg(F.min("order").alias("first"), F.count("*").alias("many"))
        # Stored, so that the join is free to split the rows of a very common passage between tasks.
        first = stored(first.where("many > 1").drop("many"), "first-copies")
        later.append(runs.join(first, interval).where(F.col("order") > F.col("first")).select(*_AT, "start", "n"))
        size *= 2
        if size <= longest:
            pairs = head.join(
                tail.withColumn("start", F.col("tail_place") - size // 2), [*_AT, "start"]
            ).withColumnRenamed("start", "place")
            pairs = stored(pairs.select(*_AT, "place", "head", "tail"), "rank-pairs")
            ranks = pairs.join(_ranked(pairs.select("head", "tail"), "head", "tail"), ["head", "tail"]).select(
                *_AT, "place", "rank"
            )
    found = later[0] if later else windows.select(*_AT, "start", "n")
    for more in later[1:]:
        found = found.unionByName(more)
    places = found.select(*_AT, F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("place"))
    return (
        places.distinct()
        .join(lines.select(*_AT, "place", "line"), [*_AT, "place"])
        .groupBy(*_AT)
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``, and ``cut_lines``, the numbers of the cut lines.

    A passage is a run of lines (separated by line feeds) with ``min_words`` words or
    more together; lines without a word don't interrupt it and stay. Copies are
    ordered by ``doc_id`` (null first), then by a hash of the text, then by place; the first copy
    stays, so nothing disappears from the corpus altogether. Rows equal in ``doc_id``
    and text are one document and get the same result. Null texts stay null. All
    columns are kept; one called ``cut_lines`` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "cut_lines"]
    found = repeated_lines(docs, min_words).select(
        F.col("doc_key").alias("_doc_key"), F.col("text_key").alias("_text_key"), F.col("lines").alias("_lines")
    )
    doc_key = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(F.xxhash64("doc_id"))
    text_key = F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary")))
    joined = docs.select(*columns, doc_key.alias("_doc_key"), text_key.alias("_text_key")).join(
        found, ["_doc_key", "_text_key"], "left"
    )
    split = F.split("text", "\n", -1)
    # The kept lines between each cut line and the next.
    bounds = F.concat(F.array(F.lit(-1)), F.col("_lines"), F.array(F.size(split)))
    kept = F.transform(F.array(F.struct(split.alias("all"), bounds.alias("cut"))), lambda x: F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(x["cut"]) - 2),
            lambda i: F.slice(x["all"], F.get(x["cut"], i) + 2, F.get(x["cut"], i + 1) - F.get(x["cut"], i) - 1),
        )
    ))[0]
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "cut_lines"],
        F.coalesce("_lines", F.array().cast("array<int>")).alias("cut_lines"),
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with repeated passages of 50 words or more left in their first place only."""
    docs = table(spark, root, "documents")
    return dedup_lines(docs.select("doc_id", "text"))
