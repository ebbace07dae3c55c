"""Finds licence notices and identifier tags in texts and rates how freely they may be reused.

One Aho-Corasick automaton finds every phrase in a single pass over the words of a
text. Where it finds an identifier tag, the expression after the tag is parsed with
a shunting yard (``with`` binds tighter than ``and``, and that tighter than ``or``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.tables import keyed_text, slices, table

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further notices: phrase and label.
NOTICES = {
    "all rights reserved": "reserved",
    "bsd license": "bsd",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
    "cc by nc 4 0": "cc-by-nc",
    "cc by nd 4 0": "cc-by-nd",
    "cc0 1 0": "cc0",
    "public domain": "public-domain",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
}

TAG = "spdx license identifier"

# How freely each licence lets a text be reused, from 0 (not at all) to 1.
FREEDOM = {
    "reserved": 0.0,
    "busl": 0.1,
    "sspl": 0.1,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "agpl": 0.3,
    "gpl": 0.4,
    "osl": 0.4,
    "cc-by-sa": 0.5,
    "eupl": 0.5,
    "lgpl": 0.6,
    "cddl": 0.7,
    "epl": 0.7,
    "mpl": 0.7,
    "artistic": 0.8,
    "cc-by": 0.9,
    "ofl": 0.9,
    "0bsd": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "bsl": 1.0,
    "cc0": 1.0,
    "isc": 1.0,
    "mit": 1.0,
    "ncsa": 1.0,
    "postgresql": 1.0,
    "psf": 1.0,
    "public-domain": 1.0,
    "python": 1.0,
    "unlicense": 1.0,
    "wtfpl": 1.0,
    "x11": 1.0,
    "zlib": 1.0,
}

_UNKNOWN = 0.1  # a licence that is named but not listed
_EXCEPTION = 0.2  # what an exception adds to the licence it softens
_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+-]+)")
_EXPRESSION = re.compile(rb"(?i)spdx-license-identifier:([^\r\n]*)")

# Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _label(name: str) -> str:
    """The label of a licence identifier, such as ``gpl`` for ``GPL-3.0-only``."""
    name = name.lower()
    return next((x for x in sorted(FREEDOM, key=len, reverse=True) if name == x or name.startswith(f"{x}-")), name)


def _postfix(text: str) -> list[str]:
    """The longest leading part of ``text`` that is an expression, in postfix order."""
    out: list[str] = []
    held: list[str] = []
    best: list[str] = []
    operand = True  # whether an operand must come next
    end = 0
    while match := _TOKEN.match(text, end):
        token, kind, end = match[1], match[1].lower(), match.end()
        if operand and kind not in _BINDS and token != ")":
            if token == "(":
                held.append(token)
                continue
            out.append(token)
            operand = False
        elif not operand and token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        elif not operand and kind in _BINDS:
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[kind]:
                out.append(held.pop())
            held.append(kind)
            operand = True
        else:
            break
        if not operand and "(" not in held:
            best = out + held[::-1]
    return best


def evaluate(text: str) -> tuple[float | None, set[str]]:
    """Freedom and labels of a licence expression; None without one.

    ``or`` leaves the choice (the freer side), ``and`` binds to both (the stricter
    side), and ``with`` adds an exception to its licence. What follows a complete
    expression is ignored.
    """
    stack: list[float] = []
    labels: set[str] = set()
    postfix = _postfix(text)
    exceptions = {i - 1 for i, x in enumerate(postfix) if x == "with"}
    for i, token in enumerate(postfix):
        if token not in _BINDS:
            label = _label(token)
            stack.append(FREEDOM.get(label, _UNKNOWN))
            labels |= set() if i in exceptions else {label}
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(
            max(left, right) if token == "or" else min(left, right) if token == "and" else min(1.0, left + _EXCEPTION)
        )
    return (stack[0] if stack else None), labels


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **BASE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan(text: bytes) -> tuple:
    """One text's row: words, base places, first and last, both label lists and the score."""
    words = text.translate(_WORDS).split()
    plain = b" %b " % b" ".join(words)
    places: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    tagged = False
    at = word = 0
    hits = [(end - size + 1, label, is_base) for end, (size, label, is_base) in _automaton().iter(plain.decode("latin-1"))]
    for start, label, is_base in sorted(hits):
        word += plain.count(b" ", at, start)
        at = start
        if is_base:
            places.append(word)
            base.add(label)
        tagged |= not label
        labels |= {label} if label else set()
    rated = [FREEDOM[x] for x in labels]
    if tagged:
        for match in _EXPRESSION.finditer(text):
            freedom, named = evaluate(match[1].decode("utf-8", "replace"))
            labels |= named
            rated += [] if freedom is None else [freedom]
    return (
        len(words),
        len(places),
        places[0] if places else None,
        places[-1] if places else None,
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        min(rated, default=0.0),
    )


_RESULT = pa.schema(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)


def license_scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: where its whole text names a licence, which ones, and how free it is.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from
    :data:`BASE_PHRASES` alone; ``labels`` adds the notices and tag expressions.
    ``score`` is the freedom that all of them leave: 1 for permissive licences, 0
    for reserved rights and for texts that name no licence. Null and empty texts
    have no words, null places and empty labels. Repeated rows are scanned one by
    one and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = list(zip(*map(scan, batch.column("text").to_pylist())))
            columns = [pa.array(values, kind) for values, kind in zip(rows, _RESULT.types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *_RESULT.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "n_words bigint, n_base bigint, first_word bigint, last_word bigint"
    return keyed_text(docs).mapInArrow(
        run, f"doc_id {kind}, {columns}, base_labels string, labels string, score double"
    )


def document_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan(table(spark, root, "documents"))
