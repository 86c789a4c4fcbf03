"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation flips signs at random and applies a Hadamard transform, three times over. A
unit vector is then hashed to the signed axis it lies nearest to, and a table's key joins the axes of two such
rotations. A query looks into the buckets it falls in and into those it almost fell in, and
every vector found is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.tables import keep
from tickvault.session import read_table

NEIGHBOURS = 5
TABLES = 32
PROBES = 150
#: Axes of one rotation that a query's probes may combine.
AXES_PROBED = 24
#: Queries that are sent to all tasks at once.
QUERIES_PER_BLOCK = 4096
ROWS_PER_STEP = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and Hadamard transforms over rows padded to a power of two."""
    size = signs.shape[1]
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for flips in signs:
        turned = turned * flips
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            turned = turned.reshape(len(pairs), size)
            half *= 2
        turned /= np.sqrt(size)
    return np.concatenate([turned, -turned], axis=1)


class QueryBlock:
    """Some queries of one length, and the buckets of every table that each looks into."""

    def __init__(self, ids: list[int], vectors: np.ndarray, everything: bool = False, seed: int = 11):
        self.ids, self.vectors, self.everything = np.array(ids, np.int64), vectors, everything
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        size = 1 << max(0, vectors.shape[1] - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 2, 3, size))
        self.tables = [] if everything else [self.probes(signs) for signs in self.signs]

    def probes(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted bucket keys of one table and the query that looks into each."""
        axes, losses = [], []
        for turned in (rotate(self.vectors / self.norms[:, None], s) for s in signs):
            best = np.argsort(-turned, axis=1, kind="stable")[:, :AXES_PROBED]
            heights = np.take_along_axis(turned, best, axis=1)
            axes.append(best)
            losses.append((heights[:, :1] - heights) ** 2)
        loss = (losses[0][:, :, None] + losses[1][:, None, :]).reshape(len(self.ids), -1)
        taken = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        count = axes[1].shape[1]
        keys = np.take_along_axis(axes[0], taken // count, 1) * 2 * signs.shape[-1] + np.take_along_axis(axes[1], taken % count, 1)
        order = np.argsort(keys, axis=None, kind="stable")
        return keys.ravel()[order], np.repeat(np.arange(len(self.ids)), keys.shape[1])[order]

    def candidates(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row that share a bucket in some table."""
        found = np.full((len(self.ids), len(vectors)), self.everything)
        for signs, (keys, queries) in zip(self.signs, self.tables):
            first, second = (rotate(vectors, s).argmax(axis=1) for s in signs)
            own = first * 2 * signs.shape[-1] + second
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            counts = high - low
            rows = np.repeat(np.arange(len(vectors)), counts)
            steps = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            found[queries[np.repeat(low, counts) + steps], rows] = True
        return np.nonzero(found)

    def search(self, batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
        """The best ``count`` rows found for each query among one task's vectors."""
        best = np.zeros(0, [("query", np.int64), ("loss", float), ("row", np.int64)])
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(start, ROWS_PER_STEP)
                ids = part["vec_id"].to_numpy()
                vectors = part["vector"].flatten().to_numpy().reshape(len(ids), -1)
                norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
                queries, rows = self.candidates(vectors)
                other = self.ids[queries] != ids[rows]
                queries, rows = queries[other], rows[other]
                found = np.zeros(len(rows), best.dtype)
                found["query"], found["row"] = queries, ids[rows]
                for at in range(0, len(rows), 1 << 16):
                    q, r = queries[at : at + (1 << 16)], rows[at : at + (1 << 16)]
                    dots = np.einsum("ij,ij->i", self.vectors[q], vectors[r])
                    found["loss"][at : at + (1 << 16)] = -dots / (self.norms[q] * norms[r])
                best = np.concatenate([best, found])
                best = best[np.lexsort((best["row"], best["loss"], best["query"]))]
                firsts = np.searchsorted(best["query"], best["query"])
                best = best[np.arange(len(best)) - firsts < count]
        columns = self.ids[best["query"]], best["row"], -best["loss"]
        yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def query_blocks(queries: DataFrame, everything: bool = False) -> Iterator[QueryBlock]:
    """Queries in blocks of one vector length and bounded size."""
    held: dict[int, list] = {}
    for row in queries.toLocalIterator():
        rows = held.setdefault(len(row["vector"]), [])
        rows.append(row)
        if len(rows) == QUERIES_PER_BLOCK:
            yield QueryBlock([r["vec_id"] for r in rows], np.array([r["vector"] for r in rows]), everything)
            rows.clear()
    for rows in filter(None, held.values()):
        yield QueryBlock([r["vec_id"] for r in rows], np.array([r["vector"] for r in rows]), everything)


def nearest(vectors: DataFrame, queries: DataFrame, count: int, everything: bool = False) -> DataFrame:
    """The ``count`` best rows for each query, from its buckets or from everything."""
    result = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for block in query_blocks(queries, everything):
        shared = vectors.sparkSession.sparkContext.broadcast(block)
        same_length = vectors.where(F.size("vector") == block.vectors.shape[1])
        search = lambda batches, shared=shared: shared.value.search(batches, count)
        result = result.union(same_length.mapInArrow(search, result.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def find_neighbours(embeddings: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The rows nearest by cosine to each row of ``embeddings`` (vec_id, embedding) that ``is_query`` picks.

    Returns query_id, rank, vec_id and score, nearest first, ties by smaller vec_id. Vectors that
    are null, all zero or hold a null or non-finite component take no part; vectors are
    compared with those of their own length. A vec_id is searched for once, however many rows have it. Rows with the query's own vec_id are no candidates.
    A query whose buckets hold fewer than ``count`` rows is searched for among all rows.
    """
    vectors = embeddings.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = keep(nearest(vectors, queries, count))
    full = found.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"))
    rest = queries.join(full, "vec_id", "left_anti")
    complete = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    return complete.union(nearest(vectors, rest, count, everything=True))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by vec_id."""
    return find_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
