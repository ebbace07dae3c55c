"""Each text operator against a plain restatement of what it computes, on small invented texts.

The texts, licence notices, credentials and benchmark items here are made up for the tests.
"""

import json
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (
    decontamination,
    license_scan,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    recurrent_model,
    secret_scan,
    similarity_join,
    token_counts,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \n\t", "one", "Two words", "a\x0bb\x0cc", "été ß ñ 漢字", "x" * 5000, "a b c " * 3000]


def frame(spark, texts, first=0):
    """Documents with a null, a repeated row and a column whose name clashes with results."""
    rows = [(first + i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, score string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["the", "#x", "A&B", "Été"]
    made = ["".join(rng.choice(vocabulary) + rng.choice("  \n") for _ in range(rng.randint(1, 90))) for _ in range(60)]
    return [*made, made[3], *ODD]


def test_token_counts_equal_greedy_longest_match(spark, texts):
    with open(VOCABULARY, encoding="utf-8") as file:
        letters = token_counts.byte_letters()
        pieces = {bytes(letters[c] for c in p) for p in json.load(file)["model"]["vocab"] if all(c in letters for c in p)}

    def greedy(word):
        left, count = b" " + word, 0
        while left:
            size = next(n for n in range(min(130, len(left)), 0, -1) if left[:n] in pieces)
            left, count = left[size:], count + 1
        return count

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.token_counts(frame(spark, texts), VOCABULARY).collect()}
    assert got == {i: (len(words(t)), sum(greedy(w.encode()) for w in words(t))) for i, t in enumerate(texts)}


def test_unspellable_words_are_one_piece():
    automaton = token_counts.LongestMatch([b" a", b"b", b"bc"])
    assert [automaton.count(w) for w in (b"", b"a", b"abc", b"abcb", b"x", b"ax")] == [0, 1, 2, 3, 1, 1]


def test_rule_measures(spark, texts):
    def expected(text):
        found = words(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {j for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed

    rows = quality_rules.quality_rules(frame(spark, texts)).collect()
    assert {r.doc_id: tuple(r[1:7]) for r in rows} == {i: expected(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in rows if r.base_failed)
    plan = quality_rules.quality_rules(frame(spark, texts))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_edit_search_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(*x))) for x in ((1, 9), (0, 14)))
        for anchored in (False, True):
            row = [j if anchored else 0 for j in range(len(text) + 1)]
            for i, a in enumerate(pattern, 1):
                new = [i]
                for j, b in enumerate(text):
                    new.append(min(row[j] + (a != b), row[j + 1] + 1, new[-1] + 1))
                row = new
            assert decontamination.edit_search(pattern, text, anchored) == (min(row), row.index(min(row)))


def test_changed_benchmark_items_are_found(spark):
    item = "what is the shortest way from the old harbour to the northern lighthouse"
    changed = item.replace("old", "odd").replace("to the", "tothe").upper()
    docs = frame(spark, [f"Before. {item} After.", f"x {changed}", item[:40], *ODD])
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.distance) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found == {(0, 7, 8, 0), (1, 7, 2, 2)}
    assert decontamination.without_benchmark(docs, items).count() == docs.count() - 2
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_licences(spark):
    tagged = "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND BSD-3-Clause\nthe MIT License, see MIT license"
    docs = frame(spark, [tagged, "GNU General Public License", "submit license", *ODD])
    got = {r.doc_id: r for r in license_scan.license_scan(docs).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].base_labels, got[0].labels) == (2, 14, "mit", "bsd,gpl,mit")
    assert got[0].last_word == got[0].n_words - 2 and got[0].score == 1.0
    assert (got[1].n_base, got[1].first_word, got[1].labels) == (1, 1, "gpl")
    assert all(got[i].n_base == 0 and got[i].first_word is None and got[i].labels == "" for i in range(2, 12))
    assert license_scan.evaluate("GPL-2.0-only WITH Classpath-exception-2.0")[1] == {"gpl"}
    assert license_scan.evaluate("MIT OR GPL-2.0-only AND Unlisted")[0] == 1.0
    assert license_scan.evaluate("(") == (None, set())
    assert license_scan.evaluate("MIT; and other text") == (1.0, {"mit"})
    assert license_scan.evaluate("Zlib AND 0BSD */ or GPL") == (1.0, {"zlib", "0bsd"})


def test_licence_phrases_equal_a_search_word_by_word(spark):
    rng = random.Random(17)
    parts = ["MIT", "License", "Apache", "general", "public", "license,", "permit", "licenses", "É", "mit-license", "7"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(150)] + ODD
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = {}
    for doc, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(i, name) for i in range(len(found)) for p, name in phrases.items() if tuple(found[i : i + len(p)]) == p]
        ends = (min(hits)[0], max(hits)[0]) if hits else (None, None)
        expected[doc] = (len(found), len(hits), *ends, ",".join(sorted({name for _, name in hits})))
    rows = license_scan.license_scan(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == expected


@pytest.mark.parametrize("least", [3, 7])
def test_repeated_runs_leave_only_their_first_copy(spark, least):
    rng = random.Random(3)
    texts = ["\n".join(rng.choice(["a", "b b", "c c c", "d d d d", "", "e"]) for _ in range(rng.randint(0, 12))) for _ in range(40)]
    lines = [[(i, x) for i, x in enumerate(t.split("\n")) if x.split()] for t in texts]
    cut = defaultdict(set)
    places = [(a, i) for a in range(len(texts)) for i in range(len(lines[a]))]
    for a, i in places:
        longest = 0
        for b, j in places:
            if (b, j) >= (a, i):
                break
            n = 0
            while i + n < len(lines[a]) and j + n < len(lines[b]) and lines[a][i + n][1] == lines[b][j + n][1]:
                n += 1
            longest = max(longest, n)
        run = lines[a][i : i + longest]
        if sum(len(x.split()) for _, x in run) >= least:
            cut[a] |= {n for n, _ in run}
    rows = line_dedup.dedup_lines(frame(spark, [*texts, None]), least).collect()
    assert {r.doc_id: set(r.cut_lines) for r in rows} == {i: cut[i] for i in range(len(texts) + 1)}
    for r in rows[:40]:
        if r.text is not None:
            assert r.text == "\n".join(x for i, x in enumerate(texts[r.doc_id].split("\n")) if i not in cut[r.doc_id])


@pytest.mark.parametrize(("block", "size", "near"), [(1_000_000, 3, 90), (700, 5, 80)])
def test_linked_texts_share_a_component(spark, monkeypatch, block, size, near):
    monkeypatch.setattr(similarity_join, "_BLOCK", block)
    monkeypatch.setattr(similarity_join, "_BRIDGES", 3)
    rng, texts = random.Random(5), []
    for _ in range(20):
        base = [f"x{rng.randrange(90)}" for _ in range(rng.choice([1, 2, 5, 12, 60, 200]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 50))):
                copy[rng.randrange(len(base))] = f"y{rng.randrange(1000)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n"]
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    least = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= near * len(x | y):
                low, high = sorted((least[a], least[b]))
                least = [low if n == high else n for n in least]
    got = similarity_join.similarity_components(frame(spark, texts), size, near).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_packing_is_exact_and_tight(spark, texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = [*texts, "one text<|endoftext|>and <|endoftext|> another <|endof"]
    rows = packing.pack(frame(spark, texts), VOCABULARY, 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.offset + rows.length
    assert (ends.groupby(rows.sequence_id).shift(1).fillna(0) == rows.offset).all() and ends.max() <= 64
    assert rows.sequence_id.nunique() <= math.ceil(rows.length.sum() / 64) + 2
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == doc].sort_values("piece")
        assert own.drop_duplicates("piece").length.sum() == len(ids)
        assert all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())
        assert (own[own.piece > 0].length == 64).all()


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(2)
    counts = {int(n): int(c) for n, c in zip(range(1, 129), rng.integers(0, 400, 128)) if c}
    plan = packing.fillings(counts, 128)
    used = Counter()
    for filling, times in plan:
        assert sum(n * many for n, many in filling) <= 128
        used.update({n: many * times for n, many in filling})
    assert used == counts
    # No packing needs fewer sequences than this: pieces over half need one each, and
    # small pieces what is left of the volume beside those that they fit.
    least = 0
    for small in range(65):
        large = sum(c for n, c in counts.items() if n > 64)
        beside = sum((128 - n) * c for n, c in counts.items() if 64 < n <= 128 - small)
        rest = sum(n * c for n, c in counts.items() if small <= n <= 64)
        least = max(least, large + max(0, math.ceil((rest - beside) / 128)))
    assert sum(times for _, times in plan) <= 1.01 * least


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choice(["the", "house", "stood", "there,", "quiet"]) for _ in range(60)) for _ in range(120)]
    docs = frame(spark, [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)] + ODD[:3])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    got = {r.doc_id: r for r in quality_classifier.classify(docs, model).collect()}
    assert all(got[i].good == bool(i % 2) for i in range(80, 120))
    assert all(not got[i].good and got[i].score == "clash" for i in range(120, 123))
    assert quality_classifier.train(docs, labels.limit(0)) is None
    assert quality_classifier.classify(docs, None).where("good").count() == 120


def test_toxic_documents_are_rejected(spark):
    # The insults and the texts around them are made up for the test.
    rng = random.Random(12)
    plain = [" ".join(rng.choice(["the", "house", "stood", "there,", "quiet"]) for _ in range(60)) for _ in range(160)]
    docs = frame(spark, [f"{t} You {rng.choice(['Nitwit', 'dimwit'])}! {t}" if i % 4 == 1 else f"{t} You friend! {t}" for i, t in enumerate(plain)])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 1)) for i in range(100)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.withColumn("quality", F.lit(None).cast("int"))):
        got = quality_classifier.classify(docs, quality_classifier.train(docs, known)).collect()
        assert all(r.good == (r.doc_id % 4 != 1) for r in got if r.doc_id >= 100)


def test_every_unlabelled_document_takes_part_in_training(spark, monkeypatch):
    docs = spark.range(12_040).selectExpr("id as doc_id", "repeat('a quiet house ', int(id % 5) + 1) as text")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    monkeypatch.setattr(quality_classifier, "cotrain", lambda views, quality, pool: pool)
    pool = quality_classifier.train(docs, labels).quality
    assert pool.count() == 12_000
    sums = quality_classifier._summed(pool.repartition(3), lambda views: [v.sum(0) for v in views])
    one = [quality_classifier.text_view(b"a quiet house " * (n + 1)) for n in range(5)]
    assert np.allclose(sums[: len(one[0])], 2400 * np.sum(one, 0))


def test_language_model_beats_word_counts_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(recurrent_model, "LISTED", 600)
    rng = random.Random(6)
    languages = [[f"{p}{i}" for i in range(40)] for p in ("an", "el", "zu")]
    texts = [" ".join(rng.choice(languages[i % 3]) for _ in range(80)) + f" only{i}" for i in range(400)] + [None, "", "Été"]
    got = {r.doc_id: r for r in recurrent_model.language_model_scores(frame(spark, texts)).collect()}
    split = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    held = [crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for i, s in enumerate([*split, split[-1]]) if not held[min(i, len(texts) - 1)] for w in s)
    total = sum(counts.values())
    for i, s in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in s)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known) == (held[i], len(s), sum(w in counts for w in s))
        assert got[i].train_tokens == total and math.isclose(got[i].base_score, base, rel_tol=1e-9)
    unseen = [got[i] for i in range(len(texts)) if held[i]]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_training_gradient():
    model = recurrent_model.Recurrent.start(np.ones(recurrent_model.Recurrent.shapes["enter"][0]))
    states = np.random.default_rng(1).normal(size=(5, recurrent_model._SIZE)).astype(np.float32)
    token = np.array([0, 40, 500, 512, 530])
    grads = {name: np.zeros(shape, np.float32) for name, shape in model.shapes.items()}
    back = model.output(states, token, grads)
    moved = states.copy()
    moved[1, 3] += 0.01
    change = (model.output(states, token) - model.output(moved, token))[1]
    assert math.isclose(change, 0.01 * back[1, 3], rel_tol=0.1, abs_tol=1e-5)


def test_training_uses_every_token():
    size = recurrent_model._SIZE
    texts = [np.append(np.full(30, 5), 0) for _ in range(9)] + [np.array([5, 7, 9, 0])]
    tokens = sum(map(len, texts))
    lanes = tokens // (4 * size)
    assert lanes > 1 and tokens % lanes  # so the lanes don't divide the tokens evenly
    model = recurrent_model.Recurrent.start(np.ones(recurrent_model.Recurrent.shapes["enter"][0]))
    before = model.enter.copy()
    model.train(texts, np.full(len(model.flat), 1e-6, np.float32))
    moved = np.flatnonzero((model.enter != before).any(1))
    assert moved.tolist() == [0, 5, 7, 9]


def test_secrets_are_told_from_other_findings(spark):
    rng = random.Random(9)
    keys = ["KEY" + "".join(rng.choice("ABCDEFGHJK23456789") for _ in range(17)) for _ in range(80)]
    names = [f"reader{rng.randrange(100)}.{rng.randrange(100)}@mail.example" for _ in range(80)]
    docs = frame(spark, [f"login with {k} or write to {n} today" for k, n in zip(keys, names)] + ODD)
    found = secret_scan.candidates(docs, ["login", "with", "mail", "reader", "example"])
    labelled = found.where("doc_id < 40").selectExpr("features", "int(found like 'KEY%') as label")
    got = secret_scan.secrets(found, labelled).where("doc_id between 40 and 79").collect()
    assert len(got) == 80 and all(r.secret == (r.start == 11) for r in got)
    assert secret_scan.secrets(found, labelled.limit(0)).where("not secret").count() == 0


def test_empty_tables(spark):
    none = frame(spark, ["a"]).limit(0)
    assert token_counts.token_counts(none, VOCABULARY).count() == 0
    assert quality_rules.quality_rules(none).count() == 0
    assert license_scan.license_scan(none).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0
    assert similarity_join.similarity_components(none).count() == 0
    assert packing.pack(none, VOCABULARY).count() == 0
    assert recurrent_model.language_model_scores(none).count() == 0
    assert quality_classifier.classify(none, None).count() == 0
