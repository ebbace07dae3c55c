"""Customer histories and differences between deliveries, on small inputs worked out by hand."""

import pytest
from tillroll.plans.customer_versions import versions


def _history(spark, messages):
    df = spark.createDataFrame(messages, "c string, day int, sent int, gone boolean, address int, email string")
    return sorted(map(tuple, versions(df, "c", "day", "sent", "gone", ("address", "email")).collect()))


def test_changes_open_a_version(spark):
    # Made-up customers.
    assert _history(spark, [
        ("x", 10, 1, False, 1, "a"), ("x", 12, 2, False, 1, "a"),  # says the same again
        ("x", 15, 3, False, 2, "a"), ("x", 15, 4, False, None, "a"),  # the later message of the day counts
        ("x", 20, 5, False, 1, "a"),  # back to the first address
        ("x", 20, 5, False, 1, "a"),
        (None, 1, 1, False, 1, "a"), ("x", None, 1, False, 9, "a"),
    ]) == [("x", 1, 1, "a", 10, 14), ("x", 2, None, "a", 15, 19), ("x", 3, 1, "a", 20, None)]


def test_leaving_separates_versions(spark):
    assert _history(spark, [
        ("x", 1, 1, True, 7, "a"), ("x", 3, 1, False, 1, "a"), ("x", 5, 1, True, 1, "a"), ("x", 6, 1, True, 2, "b"),
        ("x", 9, 1, False, 1, "a"), ("y", 2, 1, True, 1, "a"),
    ]) == [("x", 1, 1, "a", 3, 4), ("x", 2, 1, "a", 9, None)]


ROWS = [(k, f"name {k}", None if k % 4 else k) for k in range(1, 2001)]
SCHEMA = "k bigint, name string, number int"
