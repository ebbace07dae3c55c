"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Every measure is an expression over the text, and the verdict is the conjunction of
the table's bounds, so Spark computes all of it in the scan's own stage without a
shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import SPACES, table

SYMBOLS = "#*$%&|<>"
WINDOW = 3  # words in the windows that show repetition

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as with be by on are this was or from at an "
    "de la le et les des en un une que est pour dans sur par "
    "der die und das den von zu mit sich auf für ist im dem ein eine "
    "el los las del y se por con una su para no"
).split()


@dataclass(frozen=True)
class Bounds:
    """What a measure must keep to; a missing bound does not hold anything back."""

    measure: str
    least: float | None = None
    most: float | None = None


# Documents of fewer than 50 words never reach these bounds; ratios are per word or per line.
THRESHOLDS = (
    Bounds("mean_word_chars", least=2.0, most=15.0),
    Bounds("symbols_per_word", most=0.1),
    Bounds("upper_share", most=0.3),
    Bounds("stop_words", least=2),
    Bounds("dup_line_share", most=0.5),
)


def _within(bounds: Bounds) -> Column:
    value = F.col(bounds.measure)
    checks = [value >= bounds.least] if bounds.least is not None else []
    checks += [value <= bounds.most] if bounds.most is not None else []
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of three words, in order."""
    rest = F.size(words) - (WINDOW - 1)

    def joined(h: Column) -> Column:
        pairs = F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.shiftleft(a, 2).bitwiseXOR(F.shiftleft(b, 1)))
        return F.zip_with(
            F.slice(pairs, 1, rest), F.slice(h, WINDOW, F.size(h)), lambda pair, c: F.xxhash64(pair, c)
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(rest > 0, _let(hashes, joined)).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(windows: Column) -> Column:
    """Number of words that lie in a window found twice or more.

    Windows are sorted by hash with their positions; those equal to a neighbour are
    repeated. Taken in order of position, each adds the words the last did not cover.
    Texts without a repeated window, which are most, are not sorted.
    """

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, at: F.coalesce(x["h"] == F.get(ordered, at - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(ordered, at + 1)["h"], F.lit(False)),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda seen, i: F.struct(
                (i + WINDOW).alias("end"),
                (seen["n"] + i + WINDOW - F.greatest(seen["end"], i)).alias("n"),
            ),
            lambda seen: seen["n"],
        )

    placed = F.arrays_zip(windows.alias("h"), F.sequence(F.lit(0), F.size(windows) - 1).alias("i"))
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, _let(F.sort_array(placed), covered)).otherwise(0)


def quality_rules(docs: DataFrame, thresholds: tuple[Bounds, ...] = THRESHOLDS) -> DataFrame:
    """Per row of ``docs``: its measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words and for those with more
    than half of their words in repeated windows; ``kept`` is false then, and else
    says whether every threshold is met. A null text has no words and fails.
    Repeated rows are judged one by one and other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spaces = F.lit(SPACES)
    measured = (
        docs.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            F.split(F.btrim("text", spaces), f"[{SPACES}]+", -1).alias("words"),
            F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{SPACES}]")).alias("lines"),
            (F.length("text") - F.regexp_count("text", F.lit(f"[{SPACES}]"))).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit("[A-Z]")).alias("n_upper"),
        )
        .select(
            "doc_id",
            F.when(F.col("word_chars") > 0, F.size("words")).otherwise(0).cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            "n_upper",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").alias("n_lines"),
            F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("stop_words"),
            _window_hashes(F.col("words")).alias("windows"),
        )
        .withColumn("n_repeat_words", _repeated_words(F.col("windows")).cast("long"))
        .withColumns(
            {
                "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
                "mean_word_chars": F.try_divide("word_chars", "n_words"),
                "symbols_per_word": F.try_divide("n_symbols", "n_words"),
                "upper_share": F.try_divide("n_upper", "word_chars"),
                "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
            }
        )
    )
    verdict = reduce(lambda a, b: a & b, map(_within, thresholds), ~F.col("base_failed"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.coalesce(verdict, F.lit(False)).alias("kept"),
        "mean_word_chars",
        "symbols_per_word",
        "upper_share",
        "stop_words",
        "dup_line_share",
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return quality_rules(table(spark, root, "documents"))
