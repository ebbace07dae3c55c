"""Labels of the secret scan's findings. All keys, tokens and addresses here are made up for the test."""

from pyspark.sql import functions as F

from tillroll.llm.secret_scan import candidates, label

SECRET = [
    "AKIA" + "QX7" * 5 + "Z",
    "9f3a" * 10,
    "9F3A" * 10,
    "ghp_" + "a1B2" * 9,
    "eyJhbGciOi1.eyJzdWIiOi2.c2lnbmF0dXJl",
    "q7+R/b2K" * 5,
]
HARMLESS = ["und.34@mail7.example.com", "97.51.17.173", "9807915762804490", "2024-01-31/2024-02-29"]
OPEN = ["release-notes-v2", "Xy7Pq2Lm9Rt4"]


def test_labels_by_format(spark):
    rows = spark.createDataFrame([(x,) for x in [*SECRET, *HARMLESS, *OPEN]], "found string")
    got = {r.found: r.label for r in rows.select("found", label(F.col("found")).alias("label")).collect()}
    assert [got[x] for x in SECRET] == [1] * len(SECRET)
    assert [got[x] for x in HARMLESS] == [0] * len(HARMLESS)
    assert [got[x] for x in OPEN] == [None] * len(OPEN)


def test_short_assigned_passwords_are_candidates(spark):
    texts = ["password = hunter2! now", 'api_key: "pass"', "the secret of the house", "token=\u00e9t\u00e9-42", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.start, r.found) for r in candidates(docs, []).collect()}
    assert got == {(0, 11, "hunter2!"), (1, 10, "pass"), (3, 6, "\u00e9t\u00e9-42")}
