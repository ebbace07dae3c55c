"""The clustered store sales keep every row, and lookups skip most files."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from tillroll.plans import clustering
from tillroll.plans import contracts as C
from tillroll.plans.silver import silver_frame


def test_no_sales(spark, data_dir, tmp_path):
    sales = silver_frame(spark, os.path.join(data_dir, "sf0.001"), C.STORE_SALES).limit(0)
    table = clustering.write_clustered(sales, str(tmp_path / "none"))
    assert {r.rows_written for r in clustering.read_shares(table, clustering.LOOKUPS).collect()} == {0}
