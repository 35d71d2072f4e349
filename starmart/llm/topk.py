"""Exact nearest vectors by integer inner product, with a uniform threshold in three phases.

Vectors are spread over blocks. In phase one each query takes the head of the
score list of one block, its own: the lowest of these ``k`` scores is a cutoff
that the answers cannot fall below. Phase two holds every block against this
one cutoff. It scores most components, and keeps the vectors that could still
reach the cutoff with the rest. Phase three works out the full scores of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starmart.session import cut_lineage, store

K, SCALE = 20, 64
FIRST = 0.75  # share of the components that phase two scores
VECTORS, QUERIES = 16_384, 16_384  # rows of a block that a task holds
AT_ONCE = 1 << 22  # scores computed in one step
LOWEST = np.iinfo(np.int64).min


def _whole(column: pd.Series) -> np.ndarray:
    """Components as whole numbers: floor(SCALE * x)."""
    out = np.floor(SCALE * np.stack(column.to_numpy()).astype(np.float64))
    bound = (np.abs(out).max() ** 2 if out.size else 0) * out.shape[1]
    return out if bound < 2 ** 52 else np.vectorize(int, otypes=[object])(out)  # exact at any size, but slow


def _steps(vectors: pd.DataFrame, queries: pd.DataFrame) -> Iterator[slice]:
    step = max(1, AT_ONCE // max(1, len(vectors)))
    return (slice(at, at + step) for at in range(0, len(queries) if len(vectors) else 0, step))


def _with_cutoffs(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Phase one: the queries with a score that ``k`` other vectors of the block reach, or the lowest number."""
    cutoffs = np.full(len(queries), LOWEST)
    if len(vectors) > k and len(queries):
        v, q = _whole(vectors["vector"]), _whole(queries["vector"])
        for rows in _steps(vectors, queries):
            scores = q[rows] @ v.T
            scores[queries["row"].to_numpy()[rows, None] == vectors["row"].to_numpy()] = -np.inf
            cutoffs[rows] = np.partition(scores, -k, axis=1)[:, -k]
    return queries.assign(cutoff=cutoffs)


def _norms(x: np.ndarray) -> np.ndarray:
    """Lengths, rounded up."""
    return np.sqrt((x * x).sum(1).astype(np.float64)) * (1 + 1e-9) + 1e-9


def _resolve(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Phases two and three: the block's ``k`` best vectors at or above each query's cutoff."""
    out = [pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    if len(vectors) and len(queries):
        v, q = _whole(vectors["vector"]), _whole(queries["vector"])
        cut = max(1, int(FIRST * v.shape[1]))
        reach, left = _norms(q[:, cut:]), _norms(v[:, cut:])
    for rows in _steps(vectors, queries):
        cutoff = queries["cutoff"].to_numpy()[rows, None].astype(np.float64)
        scores = q[rows, :cut] @ v[:, :cut].T
        able = scores + reach[rows, None] * left >= cutoff
        able &= queries["row"].to_numpy()[rows, None] != vectors["row"].to_numpy()
        query, vector = np.nonzero(able)
        if len(query) > scores.size // 8:  # so many that a product of whole matrices is cheaper
            total = (scores + q[rows, cut:] @ v[:, cut:].T)[query, vector]
        else:
            total = scores[query, vector] + (q[rows, cut:][query] * v[vector, cut:]).sum(1)
        good = total >= cutoff[query, 0]
        query, vector = query[good], vector[good]
        found = pd.DataFrame({"query": queries["row"].to_numpy()[rows][query], "query_id": queries["id"].to_numpy()[rows][query],
                              "vec_id": vectors["id"].to_numpy()[vector], "score": total[good].astype("int64")})
        out.append(found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k))
    return pd.concat(out)


def top_k(vectors: DataFrame, is_query: Column, k: int = K, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer others gets them all. Components are
    taken as floor(64 * x). Rows without an id, and vectors that are null, empty
    or hold a null or non-finite component, take no part; vectors of different
    lengths are not compared. Every row is a candidate for all queries but
    itself: rows that repeat an id count each, and each of them that is a query
    has ranks of its own. Other columns are not read. An empty table gives an
    empty result.
    """
    real = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(real & (F.size(vector) > 0))
    # Stored once, so that a row keeps its number whenever it is read.
    rows = store(usable.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("size"),
                               is_query.alias("asks"), F.monotonically_increasing_id().alias("row")), "vectors")
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = -(-count // VECTORS) or 1, -(-asking // QUERIES) or 1
    of = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("v", of(across))
    asked = "id bigint, vector " + rows.schema["vector"].dataType.simpleString() + ", size int, row bigint, cutoff bigint"
    fields = ["id", "vector", "size", "row", "v"]
    queries = cut_lineage(rows.select(*fields).groupBy("size", "v").cogroup(rows.where("asks").select(*fields).groupBy("size", "v"))
                          .applyInPandas(lambda v, q: _with_cutoffs(v, q, k).drop(columns="v"), asked))
    block = ["size", "v", "q"]
    found = (rows.select(*fields, every(down).alias("q")).groupBy(*block)
             .cogroup(queries.select("*", of(down).alias("q"), every(across).alias("v")).groupBy(*block))
             .applyInPandas(lambda v, q: _resolve(v, q, k), "query bigint, query_id bigint, vec_id bigint, score bigint"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
