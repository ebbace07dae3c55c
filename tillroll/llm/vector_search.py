"""Exact search for the vectors with the largest inner products, over the whole table.

Query vectors meet all others block by block. Within a block, each vector is summed up
by the mean and deviation of its segments, first a few long ones, then more and shorter
ones. These bound the distance of two vectors from below, and so their inner product from
above: only vectors whose bound reaches a query's best scores so far are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import table
from tillroll.workspace import stored

SCALE = 256  # components are rounded down to multiples of 1 / SCALE
_CANDIDATES = 100_000  # most rows that one block holds
_QUERIES = 50_000  # most queries that meet a block in one task
_LEAST_BLOCKS = 32  # so that small tables are searched in parallel too
_TILE = (64, 2048)  # queries and candidates that are compared at a time
_EXACT = 2.0**53  # whole numbers below this are exact as doubles


def _summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Scaled means and deviations of 1, 4, 16, ... segments, down to segments of two components.

    The product of two vectors' summaries is at least their inner product: in a segment of
    length n it is n * (mean * mean + deviation * deviation).
    """
    found, size = [], vectors.shape[1]
    segments = [4**i for i in range(8) if 4**i < size // 2] + [size // 2]
    for count in filter(None, segments):
        edges = np.arange(count) * size // count
        length = np.diff(np.append(edges, size))
        total = np.add.reduceat(vectors, edges, axis=1)
        squares = np.add.reduceat(vectors * vectors, edges, axis=1)
        rest = np.sqrt(np.maximum(squares - total * total / length, 0))
        found.append(np.hstack([total / np.sqrt(length), rest]))
    return found


def _exact(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors; those beyond a 64-bit integer become its bounds."""
    norms = [float(np.square(x).sum(1).max()) for x in (queries, candidates)]
    if norms[0] * norms[1] < _EXACT**2:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in part.tolist()], object) for part in (queries, candidates)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1).astype(np.int64)


def best_matches(
    query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best candidates: query's place, candidate's id and score, in no order.

    The candidate whose row is the query's own is left out; of equal scores the smaller ids win.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids, candidates = rows[order], ids[order], candidates[order]
    query_sums, sums = _summaries(queries), _summaries(candidates)
    # Bounds get more on top than rounding can take away.
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(candidates, axis=1).max(initial=0) + 1
    found = []
    for start in range(0, len(queries), _TILE[0]):
        mine = np.arange(start, min(start + _TILE[0], len(queries)))
        place, match, score = np.zeros((3, 0), np.int64)
        least = np.full(len(mine), -np.inf)
        for first in range(0, len(candidates), _TILE[1]):
            alive = np.arange(first, min(first + _TILE[1], len(candidates)))
            open_ = np.ones((len(mine), len(alive)), bool)
            for a, b in zip(query_sums, sums):
                if np.isneginf(least).all():
                    break
                open_ = a[mine] @ b[alive].T >= (least - slack[mine])[:, None]
                some = open_.any(0)
                alive, open_ = alive[some], open_[:, some]
            if not len(alive):
                continue
            exact = _exact(queries[mine], candidates[alive])
            # Candidates come in the order of their ids, so a later one must be better, not equal.
            open_ &= (exact > least[:, None]) & (rows[alive] != query_rows[mine][:, None])
            i, j = np.nonzero(open_)
            place, match = np.append(place, i), np.append(match, alive[j])
            score = np.append(score, exact[i, j])
            by_query = np.lexsort((match, -score, place))
            place, match, score = place[by_query], match[by_query], score[by_query]
            ends = np.searchsorted(place, np.arange(len(mine)), "right")
            starts = np.append(0, ends[:-1])
            keep = np.arange(len(place)) - starts[place] < k
            full = ends - starts >= k
            least[full] = score[starts[full] + k - 1]
            place, match, score = place[keep], match[keep], score[keep]
        found.append((place + start, ids[match], score))
    return tuple(np.concatenate(part) for part in zip(*found))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; components are rounded down to multiples of
    1/256 and counted in them. Returns ``query_id, rank, vec_id, score``, fewer than ``k`` rows
    where the table has fewer others. Equal scores go to the smaller ``vec_id``. Rows without a ``vec_id``, and vectors
    that are null, empty or hold a null or non-finite component take no part, and vectors are
    compared with those of their own length. Rows that repeat a ``vec_id`` are separate queries and
    separate matches. Other columns are read only by ``is_query``.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    chosen = F.coalesce(is_query, F.lit(False)).alias("query")
    rows = vectors.select("vec_id", "embedding", chosen).where(usable)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    total, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks = max(_LEAST_BLOCKS, -(-total // _CANDIDATES))
    parts = max(1, -(-queries // _QUERIES))

    def dealt(seed: int, into: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(into)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    cells = rows.withColumn("query", F.lit(False)).withColumns({"block": dealt(0, blocks), "part": each(parts)})
    cells = cells.unionByName(rows.where("query").withColumns({"block": each(blocks), "part": dealt(1, parts)}))

    def search(cell: pa.Table) -> pa.Table:
        values = cell.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        values = np.floor(SCALE * values.astype(np.float64)).reshape(cell.num_rows, -1)
        asked = cell.column("query").to_numpy()
        row, ids = cell.column("row").to_numpy(), cell.column("vec_id").to_numpy()
        if not asked.any() or asked.all():
            place, match, score = np.zeros((3, 0), np.int64)
        else:
            place, match, score = best_matches(row[asked], values[asked], row[~asked], ids[~asked], values[~asked], k)
        return pa.table(
            {"row": row[asked][place], "query_id": ids[asked][place], "vec_id": match, "score": pa.array(score)}
        )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = cells.groupBy("block", "part", F.size("embedding").alias("size")).applyInArrow(
        search, f"row bigint, query_id {kind}, vec_id {kind}, score bigint"
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
