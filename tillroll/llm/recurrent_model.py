"""Scores whole documents with a gated recurrent language model, learned from the corpus itself.

The output softmax is factored: first the class of the next word, then the word within
its class. Frequent words have learned classes; all others fall into classes by their
first letters, within which smoothed counts over the whole corpus take over. So every
text has a probability, whatever words it uses. Training is truncated backpropagation
in each task, after which the tasks' weights are averaged; scoring carries the state
from window to window through a complete document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keyed_text, slices, table
from tillroll.workspace import stored

END = b"\n"  # the end of a text as a token; no word contains it
LISTED = 100_000  # at most so many frequent words have counts that every task knows
_SIZE = 16  # learned classes, and also the size of the state and of the windows
_WORDS = 32  # words in a learned class
_RARE = 32  # classes of all other words
_LANES = 256
_ROUNDS = (0, 1)  # shares of the training texts: an eighth, then the rest
_HELD_OUT = 2  # remainder of crc32(doc_id) mod 7 that training leaves out


def held_out(doc_id: object) -> bool:
    return crc32(str(doc_id).encode()) % 7 == _HELD_OUT


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def _picked(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Softmax over each row of ``x``: the natural log of the value in column ``at``, and all values."""
    np.clip(x, -80, 80, out=x)  # no row's sum can overflow or vanish
    logs = x[np.arange(len(at)), at]
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], x.dtype)
    return logs - np.log(sums), x / sums[:, None]


class Recurrent:
    """The network. Tokens below ``_SIZE * _WORDS`` are frequent words; the rest are classes of rare ones."""

    shapes = {
        "enter": (_SIZE * _WORDS + _RARE, 3 * _SIZE),
        "recur": (_SIZE, 3 * _SIZE),
        "to_class": (_SIZE, _SIZE + _RARE),
        "class_bias": (_SIZE + _RARE,),
        "to_word": (_SIZE, _SIZE, _WORDS),
        "word_bias": (_SIZE, _WORDS),
    }

    def __init__(self, weights: np.ndarray) -> None:
        self.flat, at = weights.astype(np.float32), 0
        for name, shape in self.shapes.items():
            setattr(self, name, self.flat[at : (at := at + int(np.prod(shape)))].reshape(shape))

    @classmethod
    def start(cls, counts: np.ndarray) -> Recurrent:
        """Small random weights whose biases already give each token its share of ``counts``."""
        size = sum(int(np.prod(s)) for s in cls.shapes.values())
        model = cls(np.random.default_rng(7).normal(0, 0.1, size))
        words = counts[: _SIZE * _WORDS].reshape(_SIZE, _WORDS) + 0.5
        model.word_bias[:] = _log_softmax(np.log(words))
        model.class_bias[:] = _log_softmax(np.log(np.append(words.sum(1), counts[_SIZE * _WORDS :] + 0.5)))
        return model

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, tuple]:
        entering, recurring = self.enter[token], state @ self.recur
        gates = _sigmoid(entering[:, : 2 * _SIZE] + recurring[:, : 2 * _SIZE])
        keep, reset = gates[:, :_SIZE], gates[:, _SIZE:]
        fresh = np.tanh(entering[:, 2 * _SIZE :] + reset * recurring[:, 2 * _SIZE :])
        return fresh + keep * (state - fresh), (state, keep, reset, fresh, recurring[:, 2 * _SIZE :])

    def output(self, states: np.ndarray, token: np.ndarray, grads: dict | None = None) -> np.ndarray:
        """Natural log probability of each token; with ``grads``, the loss's gradient by state instead."""
        word = token < _SIZE * _WORDS
        group = np.where(word, token // _WORDS, token - _SIZE * (_WORDS - 1))
        out, error = _picked(states @ self.to_class + self.class_bias, group)
        if grads is not None:
            error[np.arange(len(token)), group] -= 1
            grads["to_class"], grads["class_bias"] = states.T @ error, error.sum(0)
            back = error @ self.to_class.T
        order = np.argsort(np.where(word, group, _SIZE).astype(np.int8), kind="stable")
        ends = np.cumsum(np.bincount(group[word], minlength=_SIZE))
        for c, here in enumerate(np.split(order, ends)[:_SIZE]):
            inner, near = token[here] % _WORDS, states[here]
            logs, error = _picked(near @ self.to_word[c] + self.word_bias[c], inner)
            out[here] += logs
            if grads is not None:
                error[np.arange(len(here)), inner] -= 1
                grads["to_word"][c], grads["word_bias"][c] = near.T @ error, error.sum(0)
                back[here] += error @ self.to_word[c].T
        return out if grads is None else back

    def train(self, texts: list[np.ndarray], squares: np.ndarray) -> None:
        """One pass over ``texts`` (each with its end) in parallel lanes, one update a window; state flows on."""
        target = np.concatenate(texts)
        starts = np.zeros(len(target), bool)
        starts[np.cumsum([0, *map(len, texts[:-1])])] = True
        before = np.where(starts, 0, np.roll(target, 1))
        lanes = max(1, min(_LANES, len(target) // (4 * _SIZE)))
        length = -(-len(target) // lanes)
        # The last lanes are filled up with the first texts again, so no token is left out.
        before, after, starts = (np.resize(x, (lanes, length)).T for x in (before, target, starts))
        state = np.zeros((lanes, _SIZE), np.float32)
        for at in range(0, length, _SIZE):
            window, tape, states = range(at, min(length, at + _SIZE)), [], []
            for t in window:
                state, kept = self.step(state * ~starts[t][:, None], before[t])
                tape.append(kept)
                states.append(state)
            grads = {name: np.zeros(shape, np.float32) for name, shape in self.shapes.items()}
            back = self.output(np.concatenate(states), after[at : at + len(tape)].ravel(), grads)
            back, flowing, entered = back.reshape(len(tape), lanes, _SIZE), 0.0, []
            for t in reversed(range(len(tape))):
                old, keep, reset, fresh, recurring = tape[t]
                error = back[t] + flowing
                inner = error * (1 - keep) * (1 - fresh**2)
                gates = [error * (old - fresh) * keep * (1 - keep), inner * recurring * reset * (1 - reset)]
                through = np.hstack([*gates, inner * reset])
                grads["recur"] += old.T @ through
                flowing = (error * keep + through @ self.recur.T) * ~starts[at + t][:, None]
                through[:, 2 * _SIZE :] = inner
                entered.append(through)
            token = before[at : at + len(tape)][::-1].ravel()
            order = np.argsort(token, kind="stable")
            used, first = np.unique(token[order], return_index=True)
            grads["enter"][used] = np.add.reduceat(np.concatenate(entered)[order], first)
            grad = np.concatenate([g.ravel() for g in grads.values()]) / (lanes * len(tape))
            squares += grad**2
            self.flat -= 0.05 * grad / (np.sqrt(squares) + 1e-6)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each complete text."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        total, state = np.zeros(len(texts)), np.zeros((len(texts), _SIZE), np.float32)
        last = np.zeros(len(texts), int)
        for at in range(0, int(lengths.max(initial=0)), 4 * _SIZE):
            states, tokens, owners = [], [], []
            part = [texts[i][at : at + 4 * _SIZE] for i in order[: int((lengths > at).sum())]]
            window = np.zeros((len(part[0]), len(part)), int)
            for i, ids in enumerate(part):
                window[: len(ids), i] = ids
            for t, token in enumerate(window):
                active = int(np.searchsorted(-lengths, -(at + t)))
                state, _ = self.step(state[:active], last[:active])
                last = token[:active]
                states.append(state)
                tokens.append(last)
                owners.append(np.arange(active))
            logs = self.output(np.concatenate(states), np.concatenate(tokens))
            total += np.bincount(np.concatenate(owners), logs, len(texts))
        out = np.zeros(len(texts))
        out[order] = total
        return out


class _Places(dict):
    """Number by word; words without one get the number of a class by their first letters, from ``after`` on."""

    def __init__(self, places: dict[bytes, int], after: int) -> None:
        super().__init__(places)
        self.after = after

    def __missing__(self, word: bytes) -> int:
        return self.after + crc32(word[:2]) % _RARE

    def find(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _words(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in chain(slices(batches), [None]):
            if batch is not None:
                for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    if not held_out(key):
                        counts.update(_words(text))
            if counts and (batch is None or len(counts) > 500_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
                )
                counts = Counter()

    return keyed_text(docs).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _trained(docs: DataFrame, weights: np.ndarray, tokens: dict, part: int) -> np.ndarray:
    """Weights after one round: each task goes on from ``weights``, and their mean by tokens seen is taken."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, seen = Recurrent(weights.copy()), _Places(tokens, _SIZE * _WORDS), 0
        squares = np.full(len(model.flat), 1e-6, np.float32)
        for batch in slices(batches):
            pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            texts = [
                known.find(_words(text))
                for key, text in pairs
                if not held_out(key) and (crc32(text[:64]) % 8 > 0) == part
            ]
            if texts:
                model.train(texts, squares)
                seen += sum(map(len, texts))
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.flat.astype(float)]), pa.array([float(seen)])], ["weights", "seen"]
            )

    each = keyed_text(docs).mapInArrow(run, "weights array<double>, seen double").select("seen", F.posexplode("weights"))
    mean = each.groupBy("pos").agg((F.sum(F.col("col") * F.col("seen")) / F.sum("seen")).alias("w"))
    found = mean.toArrow().sort_by("pos").column("w").to_numpy()
    return found.astype(np.float32) if len(found) else weights


def _frequent(counts: DataFrame) -> dict[bytes, int]:
    """Counts of at most ``LISTED`` words, the most frequent first, and of the end.

    A histogram of the counts tells from which count on the words fit, so the driver
    receives no candidates beside them. Words of more than 64 bytes are left out.
    """
    short = counts.where("length(word) <= 64").withColumn("level", F.floor(F.log2("n") * 64))
    room, lowest = LISTED, float("inf")
    for row in short.groupBy("level").agg(F.count("*").alias("v")).orderBy(F.desc("level")).collect():
        room -= row.v
        if room < 0:
            break
        lowest = row.level
    chosen = short.where((F.col("level") >= lowest) | (F.col("word") == F.lit(bytearray(END)))).select("word", "n").collect()
    return {bytes(r.word): r.n for r in sorted(chosen, key=lambda r: (-r.n, r.word))}


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: log10 probabilities of its whole text, by word counts and by the network.

    Learns from the texts whose ``crc32(doc_id)`` mod 7 is not 2; ``held_out`` marks the
    others. A-Z count as lower case, words are separated by ASCII white space, and each
    text ends with one more token. ``n_known`` counts tokens that training texts have,
    ``train_tokens`` all of theirs. Null texts are empty. Rows are scored one by one,
    a null ``doc_id`` trains, other columns are not read, and an empty table gives an
    empty result.
    """
    counts = stored(_counts(docs), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    listed = _frequent(counts)  # all other words are looked up by a join
    frequent = [END, *[w for w in listed if w != END]][: _SIZE * _WORDS]
    tokens = {w: i for i, w in enumerate(frequent)}
    rare_class = (F.crc32(F.substring("word", 1, 2)) % _RARE).alias("class")
    rare = counts.where(~F.col("word").isin([bytearray(w) for w in frequent])).groupBy(rare_class)
    sizes, first = np.ones(_RARE), np.zeros(_SIZE * _WORDS + _RARE)
    for row in rare.agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[row["class"]] += row.n + row.v
        first[_SIZE * _WORDS + row["class"]] = row.n
    first[: len(frequent)] = [listed.get(w, 0) for w in frequent]
    weights = Recurrent.start(first).flat
    for part in _ROUNDS:
        weights = _trained(docs, weights, tokens, part)
    # Numbers of the listed words, frequent ones first, then of the rare classes; by number: network token and count.
    places = {w: i for i, w in enumerate(dict.fromkeys([*frequent, *listed]))}
    token_of = np.append(_Places(tokens, _SIZE * _WORDS).find(list(places)), _SIZE * _WORDS + np.arange(_RARE))
    count_of = np.array([listed.get(w, 0) for w in places] + [0] * _RARE)
    shared = docs.sparkSession.sparkContext.broadcast((weights, places, token_of, count_of))
    within = np.append(np.zeros(_SIZE * _WORDS), np.log10(sizes))
    smoothed = log10(total + distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, places, token_of, count_of = shared.value
        model, known, at = Recurrent(weights), _Places(places, len(places)), TaskContext.get().partitionId() << 40
        log_of = np.log10(count_of + 1)
        # Counts of listed words that the network only knows by class.
        more_of = np.where(token_of < _SIZE * _WORDS, 0, log_of) - within[token_of]
        # Long texts are scored side by side, so larger slices take less time.
        for batch in slices(batches, 4096):
            rows, texts = [], []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = _words(text)
                found = known.find(words)
                texts.append(token_of[found])
                others = [words[i] for i in np.flatnonzero(found >= len(places))]
                base = log_of[found].sum() - smoothed * len(words)
                n_known = np.count_nonzero(count_of[found])
                rows.append((at, held_out(key), len(words), n_known, base, more_of[found].sum(), others))
                at += 1
            if rows:
                columns = list(zip(*rows))
                columns[5] = np.array(columns[5]) + model.score(texts) / np.log(10)
                kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "row", "held_out", "n_tokens", "n_known", "base_score", "score", "others"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "n_tokens bigint, n_known bigint, base_score double, score double, others array<binary>"
    scored = stored(keyed_text(docs).mapInArrow(run, f"doc_id {kind}, row bigint, held_out boolean, {columns}"), "scores")
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log"))
    )
    more, log = F.coalesce("more", F.lit(0)), F.coalesce("log", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + log).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document."""
    return language_model_scores(table(spark, root, "documents"))
