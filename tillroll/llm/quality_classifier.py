"""Quality classifier trained on two views of a document that teach each other.

One logistic model sees what the text is made of, another only the page's metadata.
In each round both label all documents without a label, and what one is sure of becomes
training data of the other; Spark sums what that training needs. Labels that neither model saw calibrate the two scores and
weigh them against each other.

Well written texts can still be toxic. A third model learns that from labels of its own,
and from the words that tell toxic texts from others; what it finds is rejected too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import log1p
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import slices, table
from tillroll.workspace import stored

LABELLED = 20_000  # most labelled documents used for training
WORDS = 256  # words that the toxicity model looks for
_FEWEST = 3  # labelled documents that such a word is in, at least
_ROUNDS = 4
_STEPS = 25  # of Newton's method, at most
_SURE = 0.95
_METADATA = ("lang", "source", "n_chars")
_BUCKETS = 24  # for the values of each text column of the metadata

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()
_DIGITS = b"0123456789"
_MARKS = b".,;:!?'\"()-"
_SYMBOLS = b"#*$%&|<>=+/\\^~_@[]{}`"
_SPACES = b" \t\n\x0b\x0c\r"
# Keeps letters, ASCII ones in lower case, and turns all else into spaces; bytes from 128 on belong to other letters.
_LETTERS = bytes(c + 32 if c in _UPPER else c if c in _LOWER or c >= 128 else 32 for c in range(256))


def text_view(text: bytes) -> list[float]:
    """What a text is made of, as shares that don't depend on its length, and its length."""
    words, size = text.split(), max(1, len(text))

    def share(letters: bytes) -> float:
        return 1 - len(text.translate(None, letters)) / size if text else 0.0

    lines = [line for line in text.split(b"\n") if line.strip()]
    count = max(1, len(words))
    return [
        *(share(x) ** 0.5 for x in (_UPPER, _LOWER, _DIGITS, _MARKS, _SYMBOLS, _SPACES, b"!")),
        len(set(words)) / count,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        min(30.0, sum(map(len, words)) / count),
        len(set(lines)) / max(1, len(lines)),
        log1p(len(words)),
        log1p(len(words) / max(1, len(lines))),
        float(not words),
    ]


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """The page's metadata: hashed language and source, and its stated length."""
    hashed = np.zeros(2 * _BUCKETS)
    for i, value in enumerate((lang, source)):
        if value is not None:
            hashed[i * _BUCKETS + crc32(str(value).encode()) % _BUCKETS] = 1
    size = log1p(max(0, n_chars or 0))
    return [*hashed, size, size**2, float(n_chars is None)]


def word_view(texts: list[bytes], words: dict[bytes, int]) -> np.ndarray:
    """By text, which of the numbered ``words`` it contains."""
    found, known = np.zeros((len(texts), len(words)), np.int8), frozenset(words)
    for row, text in zip(found, texts):
        row[[words[w] for w in known.intersection(text.translate(_LETTERS).split())]] = 1
    return found


@dataclass
class Logistic:
    """A ridge-regularized logistic model on standardized features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, mean: np.ndarray | None = None, scale: np.ndarray | None = None) -> Logistic:
        """``y`` is 0 or 1, and one class alone gives a constant score; mean and scale are those of ``x`` if not given."""
        mean, scale = x.mean(0) if mean is None else mean, x.std(0) if scale is None else scale
        model = cls(mean, np.where(scale < 1e-9, 1, scale), np.zeros(x.shape[1] + 1))
        for _ in range(_STEPS):
            model, size = model.stepped(model.slopes(x, y))
            if size < 1e-6:
                break
        return model

    def slopes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Curvature of the log likelihood and, as last column, its gradient: sums over the rows."""
        z = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        p = sigmoid(z @ self.weights)
        return np.column_stack([(z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p)])

    def stepped(self, slopes: np.ndarray, ridge: float = 1.0) -> tuple[Logistic, float]:
        """The model after a step of Newton's method, and the size of the step."""
        penalty = np.diag([1e-3, *[ridge] * len(self.mean)])
        step = np.linalg.solve(slopes[:, :-1] + penalty, slopes[:, -1] - penalty @ self.weights)
        size = float(np.abs(step).max())
        return replace(self, weights=self.weights + step * min(1.0, 5 / (size + 1e-9))), size

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights[1:] + self.weights[0], -30, 30)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class CoTrained:
    """Both views' models and the one that combines their scores."""

    text: Logistic
    metadata: Logistic
    combined: Logistic

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of good quality, by row."""
        views = np.column_stack([self.text.logit(text), self.metadata.logit(metadata)])
        return sigmoid(self.combined.logit(views))


@dataclass
class Toxicity:
    """Tells toxic texts by their words and by what they are made of."""

    words: dict[bytes, int]
    model: Logistic

    def score(self, texts: list[bytes], text: np.ndarray) -> np.ndarray:
        """Probability of a toxic text, by row; ``text`` is the text view of ``texts``."""
        return sigmoid(self.model.logit(np.hstack([text, word_view(texts, self.words)])))


@dataclass
class Classifier:
    """What decides on a document; a part without labels to learn from is None and rejects nothing."""

    quality: CoTrained | None
    toxicity: Toxicity | None


def _summed(pool: DataFrame, measure: Callable[[list[np.ndarray]], list[np.ndarray]]) -> np.ndarray | None:
    """The sum of what ``measure`` makes of the two views, over all of ``pool``; None if that is empty.

    Each task sends one sum, whose size doesn't depend on the number of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.concatenate([x.ravel() for x in measure([_matrix(batch.column(c)) for c in ("text", "metadata")])])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([_column(total[None])], ["total"])

    totals = pool.mapInArrow(run, "total array<double>").toArrow().column("total").combine_chunks()
    return _matrix(totals).sum(0) if len(totals) else None


def cotrain(views: tuple[np.ndarray, np.ndarray], quality: np.ndarray, pool: DataFrame) -> CoTrained:
    """Trains on labelled ``views`` and all of the unlabelled ``pool``; every fourth label is kept for calibration."""
    held = np.arange(len(quality)) % 4 == 3
    y, known = quality[~held], [v[~held] for v in views]

    def moments(views: list[np.ndarray]) -> list[np.ndarray]:
        return [np.array([np.full(v.shape[1], len(v)), v.sum(0), (v**2).sum(0)]) for v in views]

    spread = _summed(pool, moments)
    models = []
    for v, own, of_pool in zip(known, moments(known), _parts(spread, [(3, v.shape[1]) for v in views])):
        count, total, squares = own + of_pool
        mean = total / count
        models.append(Logistic.fit(v, y, mean, np.sqrt(np.maximum(0, squares / count - mean**2))))
    for _ in range(_ROUNDS - 1 if spread is not None else 0):
        teachers = models
        for _ in range(_STEPS):

            def taught(views: list[np.ndarray], teachers: list = teachers, models: list = models) -> list[np.ndarray]:
                slopes = []
                for pupil, teacher in ((0, 1), (1, 0)):
                    p = sigmoid(teachers[teacher].logit(views[teacher]))
                    sure = (p >= _SURE) | (p <= 1 - _SURE)
                    slopes.append(models[pupil].slopes(views[pupil][sure], (p[sure] >= 0.5).astype(float)))
                return slopes

            shapes = [(len(m.weights), len(m.weights) + 1) for m in models]
            steps = [m.stepped(m.slopes(v, y) + x) for m, v, x in zip(models, known, _parts(_summed(pool, taught), shapes))]
            models = [model for model, _ in steps]
            if max(size for _, size in steps) < 1e-3:
                break
    logits = np.column_stack([m.logit(v[held]) for m, v in zip(models, views)])
    return CoTrained(*models, Logistic.fit(logits, quality[held]))


def _parts(total: np.ndarray | None, shapes: list[tuple[int, int]]) -> list[np.ndarray]:
    """The matrices of these shapes that ``total`` consists of; zeros if it is None."""
    if total is None:
        return [np.zeros(shape) for shape in shapes]
    ends = np.cumsum([rows * columns for rows, columns in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(total, ends[:-1]), shapes)]


def _metadata(docs: DataFrame) -> list:
    kinds = {"lang": "string", "source": "string", "n_chars": "bigint"}
    return [
        (F.col(c).cast(kinds[c]) if c in docs.columns else F.lit(None).cast(kinds[c])).alias(f"_{c}") for c in _METADATA
    ]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _views(batch: pa.RecordBatch, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    metadata = zip(*(batch.column(f"_{c}").to_pylist() for c in _METADATA))
    return np.array([text_view(t) for t in texts]), np.array([metadata_view(*m) for m in metadata])


def _telling_words(sample: DataFrame) -> dict[bytes, int]:
    """The words whose presence depends most on whether a text is toxic, numbered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in slices(batches):
            for text, toxic in zip(_texts(batch), batch.column("toxic").to_pylist()):
                seen[toxic > 0].update(set(text.translate(_LETTERS).split()))
        words = list(seen[0] | seen[1])
        columns = [pa.array([side[w] for w in words], pa.int64()) for side in seen]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *columns], ["word", "clean", "toxic"])

    known = sample.where("toxic is not null").select("text", "toxic")
    total = known.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") <= 0).alias("clean")).first()
    counts = known.mapInArrow(count, "word binary, clean bigint, toxic bigint").groupBy("word")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # The chi-squared statistic of word and label, without its constant factor.
    both, rest = F.col("clean") + F.col("toxic"), total.clean + total.toxic - F.col("clean") - F.col("toxic")
    apart = F.col("toxic").cast("double") * total.clean - F.col("clean").cast("double") * total.toxic
    strength = apart * apart / (both.cast("double") * F.greatest(rest, F.lit(1)))
    best = counts.where(both >= _FEWEST).orderBy(strength.desc(), "word").limit(WORDS).collect()
    return {bytes(row.word): i for i, row in enumerate(best)}


def _sample(docs: DataFrame, given: DataFrame, labelled: int) -> DataFrame:
    """At most ``labelled`` documents with labels, with their text, metadata and labels."""
    chosen = given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    # The sample has a fixed size, so its ids fit every executor.
    return docs.select("doc_id", "text", *_metadata(docs)).join(F.broadcast(chosen), "doc_id")
def _column(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _features(rows: DataFrame, words: dict[bytes, int], *kept: str) -> DataFrame:
    """The three views of each row's document, after the columns ``kept``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                texts = _texts(batch)
                views = [_column(view) for view in (*_views(batch, texts), word_view(texts, words))]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *views], [*kept, "text", "metadata", "words"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept]
    views = ["text array<double>", "metadata array<double>", "words array<tinyint>"]
    return rows.select(*kept, "text", *[f"_{c}" for c in _METADATA]).mapInArrow(run, ", ".join([*kinds, *views]))


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Classifier | None:
    """Models from at most ``labelled`` documents with labels, chosen by a hash of their id, and all without.

    ``labels`` has ``doc_id``, ``quality`` (1: good, 0: bad) and, where known, ``toxic`` (1 or 0).
    None without labels. A document with several labels counts as bad or toxic if one says so.
    """
    toxic = F.max("toxic") if "toxic" in labels.columns else F.lit(None)
    given = labels.where("doc_id is not null").groupBy("doc_id")
    given = given.agg(F.min("quality").cast("double").alias("quality"), toxic.cast("double").alias("toxic"))
    sample = stored(_sample(docs, given.where("quality is not null or toxic is not null"), labelled), "labelled")
    words = _telling_words(sample)
    rows = _features(sample.withColumn("order", F.xxhash64("doc_id")), words, "order", "quality", "toxic").toArrow()
    if not rows.num_rows:
        return None
    rows = rows.sort_by("order").combine_chunks()
    quality, toxic = (rows.column(c).to_numpy() for c in ("quality", "toxic"))
    text, metadata, found = (_matrix(rows.column(c).combine_chunks()) for c in ("text", "metadata", "words"))
    toxicity = None
    if (known := ~np.isnan(toxic)).sum() >= 8:
        toxicity = Toxicity(words, Logistic.fit(np.hstack([text, found])[known], toxic[known]))
    if (known := ~np.isnan(quality)).sum() < 8:
        return toxicity and Classifier(None, toxicity)
    # Joined after the features are made, so that no text is shuffled.
    pool = _features(docs.select("doc_id", "text", *_metadata(docs)), {}, "doc_id")
    pool = pool.join(given.where("quality is not null").select("doc_id"), "doc_id", "left_anti").select("text", "metadata")
    return Classifier(cotrain((text[known], metadata[known]), quality[known], stored(pool, "unlabelled")), toxicity)


def classify(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``good``: whether it is a half or more and the text is not toxic.

    Null texts count as empty. Texts without a word score 0. Without a model every
    other text scores 1. All columns are kept; ones with those two names are replaced.
    """
    kept = docs.drop("quality_score", "good")
    schema = T.StructType([*kept.schema.fields, T.StructField("quality_score", T.DoubleType()), T.StructField("good", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            texts = _texts(batch)
            text, metadata = _views(batch, texts)
            score = model.quality.score(text, metadata) if model and model.quality else np.ones(len(text))
            score = np.where(text[:, -1] > 0, 0.0, score)
            good = score >= 0.5
            if model and model.toxicity:
                good &= model.toxicity.score(texts, text) < 0.5
            columns = batch.columns[: len(schema) - 2]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(score), pa.array(good)], schema.names)

    return kept.select("*", *_metadata(kept)).mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = table(spark, root, "documents")
    model = train(docs, table(spark, root, "labels"))
    return classify(docs.select("doc_id", "text", *_METADATA), model).select("doc_id", "quality_score", "good")
