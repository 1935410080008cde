"""Nearest neighbours of vectors by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a binary code, one bit for
each dimension (iterative quantisation).  Codes are cut into substrings of up to
eight bits, each with an index of its own.  Two codes within a Hamming radius r
differ in at most r / m bits of one of m substrings, so looking up small Hamming
balls in every index finds all codes within r, whose vectors are then ranked by
their distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.workers import ship_package

#: Vectors from which rotation and radius are learned, at most about this many.
SAMPLE = 5000
#: Share of the sample's nearest neighbours that the radius must reach.
RECALL = 0.98
#: Queries that the tasks hold at once.
QUERY_BLOCK = 8192
ROTATIONS = 30
_ONES = np.bitwise_count(np.arange(256, dtype=np.uint8))

FOUND = T.StructType([T.StructField("query", T.LongType()), T.StructField("vec_id", T.LongType()),
                      T.StructField("distance", T.DoubleType())])


@dataclass
class BinaryCode:
    """Centre, rotation and the Hamming radius at which neighbours are looked up."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Substrings of up to eight bits, one column each."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(1))


def learn_code(sample: np.ndarray, k: int) -> BinaryCode:
    """Alternate between codes and the rotation that fits them best; then fit the radius."""
    centre = sample.mean(0)
    centred = sample - centre
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0]
    for _ in range(ROTATIONS):
        signs = np.where(centred @ rotation > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(signs.T @ centred)
        rotation = (u @ v).T
    code = BinaryCode(centre, rotation, size)
    codes = code.encode(sample)
    apart = []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        near = np.argsort(distances(sample[i], sample))[: k + 1]
        apart += _ONES[codes[near] ^ codes[i]].sum(1)[near != i].tolist()
    if apart:
        code.radius = int(np.quantile(apart, RECALL, method="higher"))
    return code


class SubstringIndex:
    """Vectors filed under each substring of their codes."""

    def __init__(self, code: BinaryCode, ids: np.ndarray, vectors: np.ndarray):
        self.code, self.ids, self.vectors = code, ids, vectors
        self.codes = code.encode(vectors)
        self.tables = []
        for part in self.codes.T:
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], np.arange(257))))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes at most ``radius`` bits from the query's."""
        probed = np.zeros(len(self.ids), bool)
        for part, (order, starts) in zip(query, self.tables, strict=True):
            for value in np.flatnonzero(_ONES[np.arange(256, dtype=np.uint8) ^ part] <= radius // len(self.tables)):
                probed[order[starts[value] : starts[value + 1]]] = True
        near = np.flatnonzero(probed)
        return near[_ONES[self.codes[near] ^ query].sum(1) <= radius]

    def nearest(self, own: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest other vectors found; the radius grows until there are as many."""
        radius = self.code.radius
        while True:
            near = self.within(code, radius)
            near = near[self.ids[near] != own]
            if len(near) >= k or radius >= 8 * len(self.tables):
                break
            radius += len(self.tables)
        apart = distances(vector, self.vectors[near])
        best = np.lexsort((self.ids[near], apart))[:k]
        return self.ids[near[best]], apart[best]


def usable(vector: Column) -> Column:
    """Whether a vector is complete, finite and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance, for each query.

    Rows of ``vectors`` with the query's own id are left out; ties go to the smaller
    id.  Vectors that are null or zero, or hold null or non-finite components, and rows without id take no part.  A
    repeated query is answered once, a repeated row can be found as often as it
    occurs.  Without usable vectors there are no rows.

    Every task indexes the vectors of its own partition.  Queries visit all of them
    in blocks of QUERY_BLOCK, each with one pass over ``vectors``.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(df[f"`{id_column}`"].cast("long").alias("id"),
                         df[f"`{vector_column}`"].cast("array<double>").alias("vector")).filter(
            F.col("id").isNotNull() & usable(F.col("vector")))

    base = clean(vectors)
    sample = base.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"].to_pylist()
    empty = spark.createDataFrame([], FOUND)
    if not sample:
        return ranked(empty, k)
    code = learn_code(np.array(sample), k)

    def search(block: list[tuple[int, list[float]]]) -> DataFrame:
        shared = spark.sparkContext.broadcast((np.array([q[0] for q in block]), np.array([q[1] for q in block])))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, wanted = shared.value
            codes = code.encode(wanted)
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                index = SubstringIndex(code, batch.column("id").to_numpy(), rows)
                found = [index.nearest(*query, k) for query in zip(own, wanted, codes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(ids) for ids, _ in found])),
                     pa.array(np.concatenate([ids for ids, _ in found])),
                     pa.array(np.concatenate([apart for _, apart in found]))], names=FOUND.names)

        return base.mapInArrow(find, FOUND)

    parts, block = [], []
    for query in clean(queries).dropDuplicates(["id"]).toLocalIterator():
        block.append((query.id, query.vector))
        if len(block) == QUERY_BLOCK:
            parts.append(search(block))
            block = []
    parts += [search(block)] if block else []
    return ranked(reduce(DataFrame.union, parts, empty), k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", "vec_id", F.col("distance").alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
