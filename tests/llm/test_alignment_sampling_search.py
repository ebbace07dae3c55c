"""Token alignment, importance resampling and vector search against brute force on small invented rows."""

import hashlib
import math
import os
import random
import re
from bisect import bisect_left
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import importance_sampling, packing, token_alignment, vector_search
from tillroll.llm.token_counts import byte_letters

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " \n\t", "one", "a\x0bb\x0cc", "été ß 漢字漢字 😀", "x" * 5000, "a b c " * 3000, "  two  spaces ", "a▁b",
       "text<|endoftext|></s> <unk>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(14)
    vocabulary = [f"{p}{i}" for p in ("harbour", "Été", "un", "x9") for i in range(20)] + ["the", "A&B", "end."]
    made = ["".join(rng.choice(vocabulary) + rng.choice("  \n") for _ in range(rng.randint(1, 60))) for _ in range(120)]
    return [*made, made[3], *ODD]


def frame(spark, texts):
    """Documents with a repeated row, a row without an id and a column whose name clashes with results."""
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], "clash")], "doc_id long, text string, score string")


def expected_alignment(texts):
    """Groups found by walking both token lists byte by byte."""
    tokenizer, model, letters = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), byte_letters()
    tokenizer.encode_special_tokens = True
    found, documents = [], Counter()
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        pieces = map(model.id_to_piece, b)
        spelled_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(spelled_b) != f" {text}".encode():
            a, b, spelled_a, spelled_b = [], [], [], []
        ends = [set(np.cumsum([len(x) for x in s]).tolist()) for s in (spelled_a, spelled_b)]
        shared = sorted(ends[0] & ends[1])
        groups = {end: ([], []) for end in shared}
        for side, (ids, spelled) in enumerate(((a, spelled_a), (b, spelled_b))):
            for i, end in zip(ids, np.cumsum([len(x) for x in spelled])):
                groups[shared[bisect_left(shared, end)]][side].append(i)
        links = Counter((x, y) for xs, ys in groups.values() for x in xs for y in ys)
        documents.update(links.keys())
        digest = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups.values())
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(digest.encode()).hexdigest() if a else ""))
    best = Counter()
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    return [
        (a, b, g, links.total(), sum(n for p, n in links.items() if documents[p] == best[p[0]]),
         sum(n * documents[p] for p, n in links.items()), digest)
        for a, b, g, links, digest in found
    ]


@pytest.mark.parametrize("shared", [2_000_000, 40, 0])
def test_alignment_equals_a_walk_over_all_bytes(spark, texts, shared):
    rows = token_alignment.align_tokenizers(frame(spark, texts), BYTES, PIECES, shared).collect()
    *expected, repeated, nameless = expected_alignment([*texts, texts[0], texts[0]])
    assert Counter(tuple(r) for r in rows) == Counter([*((i, *e) for i, e in enumerate(expected)), (0, *repeated), (None, *nameless)])


def test_long_runs_of_blanks_are_tokenized(spark):
    texts = [" " * 2_000_000 + "a", "\n" * 3_000_000]
    tokenizer = Tokenizer.from_file(BYTES)
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), BYTES).toPandas()
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = pieces[pieces.doc_id == doc]
        assert own.length.sum() == len(ids)
        assert all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("percent", [5, 60, 100, 0])
def test_resampling_draws_the_highest_scores(spark, texts, percent):
    target = ["harbour1 harbour2 the harbour3", None, "The end."]
    rows = importance_sampling.resample(frame(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    docs = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    made = [features(text) for _, text in docs]
    s, t = (Counter(b for _, buckets in part for b in buckets) for part in (made, map(features, target)))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    expected = []
    for (doc, _), (words, buckets) in zip(docs, made):
        draw = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        expected.append((doc, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    eligible = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = eligible[: len(eligible) * percent // 100]
    got = [tuple(r) for r in rows.collect()]
    assert Counter(r[:5] for r in got) == Counter(expected)
    ranked = sorted((r for r in got if r[5]), key=lambda r: r[5])
    assert [r[:5] for r in ranked] == drawn and [r[5] for r in ranked] == list(range(1, len(drawn) + 1))


def test_resampling_many_equal_scores(spark):
    docs = spark.range(400).selectExpr("if(id < 300, 7, id) as doc_id", "repeat('same words ', 15) as text")
    got = importance_sampling.resample(docs, docs.limit(0), 50).where("rank is not null").collect()
    assert sorted(r.rank for r in got) == list(range(1, 201))
    least = min(r.score for r in got)
    assert importance_sampling.resample(docs, docs.limit(0), 50).where(f"score > {least} and rank is null").count() == 0


@pytest.mark.parametrize("block", [100_000, 7])
def test_best_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "_CANDIDATES", block)
    monkeypatch.setattr(vector_search, "_QUERIES", block)
    monkeypatch.setattr(vector_search, "_TILE", (4, 16))
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in np.round(rng.normal(size=(300, 9)), 2)]
    vectors[40:90] = [vectors[10]] * 50  # many ties
    rows = list(enumerate(vectors))
    rows += [(10, vectors[10]), (20, [5.0] * 9), (400, [1.0, 2.0]), (401, [3.0, -1.0]), (402, [1e30, 1.0]), (None, vectors[1])]
    unusable = [(500, None), (510, [None] * 9), (520, [math.nan] * 9), (530, [math.inf] * 9), (540, [])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + unusable], "vec_id long, embedding array<double>, rank string")
    got = vector_search.top_matches(frame, F.col("vec_id") % 10 == 0, 5).collect()
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None]
    expected = Counter()
    for own, (query, v) in enumerate(whole):
        if query % 10 == 0:
            others = [(-sum(map(int.__mul__, v, w)), i) for n, (i, w) in enumerate(whole) if n != own and len(w) == len(v)]
            best = sorted((-min(-s, 2**63 - 1), i) for s, i in others)[:5]
            expected.update((query, rank, i, -s) for rank, (s, i) in enumerate(best, 1))
    assert Counter(map(tuple, got)) == expected


def test_empty_tables(spark):
    none = frame(spark, ["a"]).limit(0)
    assert token_alignment.align_tokenizers(none, BYTES, PIECES).count() == 0
    assert importance_sampling.resample(none, none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_matches(vectors, F.col("vec_id") == 0).count() == 0
