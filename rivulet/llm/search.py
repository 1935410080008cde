"""Rank documents for a set of queries by their words, scoring equal bags of words once.

Of each document only the words that some query has matter.  How often it has each of
them, together with its length norm, is its bag; documents with equal bags score alike
for every query.  So documents are gathered into classes of equal bags, each class is
scored once, and only the classes that reach a ranking are expanded into documents.

Weights and scores are whole numbers, so every run gives the same ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rivulet.llm.components import saved
from rivulet.llm.text import NOT_ALPHANUMERIC, bounded_slices, hashed_words
from rivulet.llm.workers import ship_package

TOP = 10
#: How much of a document's norm depends on its length, in percent.
LENGTH_PART = 75
#: Queries, and distinct words of theirs, that one pass over the documents answers.
BLOCK_QUERIES = 2000
BLOCK_WORDS = 200_000
#: Scores computed at once.
SCORED = 1 << 17

BAGS = T.StructType([T.StructField("id", T.LongType()), T.StructField("terms", T.LongType()),
                     T.StructField("bag", T.BinaryType())])
HOLDERS = T.StructType([T.StructField("word", T.LongType()), T.StructField("documents", T.LongType())])
BEST = T.StructType([T.StructField("query", T.LongType()), T.StructField("score", T.LongType()),
                     T.StructField("first_id", T.LongType()), T.StructField("norm", T.LongType()),
                     T.StructField("bag", T.BinaryType())])
BEST_TYPE = to_arrow_schema(BEST)


class Vocabulary:
    """The distinct words of some queries, numbered in the order of their hashes."""

    def __init__(self, texts: list[str | None]):
        words = hashed_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        self.hashes, first = np.unique(words.hashes, return_index=True)
        spelled = [words.words_of(i, i + 1)[0] for i in first.tolist()]
        self.sizes = np.array([len(w) for w in spelled], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(spelled), np.uint8)

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """For each text its number of words, and the number and frequency of each known one, in order."""
        words = hashed_words(texts, NOT_ALPHANUMERIC)
        number = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        hit = np.flatnonzero((self.hashes[number] == words.hashes)
                             & (self.sizes[number] == words.ends - words.starts))
        number = number[hit]
        # Equal hashes are not enough: the words themselves must agree.
        sizes = self.sizes[number]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        found = words.data[np.repeat(words.starts[hit], sizes) + at]
        found = np.where((found >= 65) & (found <= 90), found + 32, found)
        wrong = np.repeat(np.arange(len(hit)), sizes)[found != self.data[np.repeat(self.starts[number], sizes) + at]]
        right = np.ones(len(hit), bool)
        right[wrong] = False
        keys, counts = np.unique((words.row_of_word()[hit] << 32 | number)[right], return_counts=True)
        pairs = np.stack([keys & 0xFFFFFFFF, counts], 1).astype("<u4")
        offsets = 8 * np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        return words.counts, pa.Array.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(pairs.tobytes())]).cast(pa.binary())


def bag_entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and frequency of every entry of some bags."""
    sizes = np.array([len(b) // 8 for b in bags.to_pylist()], np.int64)
    pairs = np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), pairs[:, 0], pairs[:, 1]


def word_weights(holders: np.ndarray, documents: int) -> np.ndarray:
    """Weight of each word by the number of documents that hold it: rare words weigh more."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


class Scorer:
    """The queries of a block: which of them have each word, how often, and what it weighs."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str | None], weights: np.ndarray):
        self.queries, self.weights = len(texts), weights
        rows, words, self.times = bag_entries(vocabulary.bags(pa.array(texts, pa.string()))[1])
        order = np.argsort(words, kind="stable")
        self.having, self.times = rows[order], self.times[order]
        self.starts = np.searchsorted(words[order], np.arange(len(weights) + 1))

    def scores(self, norms: np.ndarray, bags: pa.Array) -> np.ndarray:
        """Scores of some bags, one row each, for all queries."""
        row, word, times = bag_entries(bags)
        gains = self.weights[word] * (1_000_000_000 * times // (1000 * times + 8 * norms[row]))
        sizes = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[word] - ends + sizes, sizes)
        total = np.zeros(len(norms) * self.queries, np.int64)
        np.add.at(total, np.repeat(row, sizes) * self.queries + self.having[at], np.repeat(gains, sizes) * self.times[at])
        return total.reshape(len(norms), self.queries)


def best_of(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query: highest score first, then smallest id."""
    query, score, first_id = (found[c].to_numpy() for c in ("query", "score", "first_id"))
    order = np.lexsort((first_id, -score, query))
    query = query[order]
    return found.take(order[np.arange(len(order)) - np.searchsorted(query, query) < top])


def rank_block(texts: DataFrame, queries: list[str | None], top: int) -> DataFrame:
    """``query`` (its position), ``id`` and ``score`` of the best documents for each query."""
    spark = texts.sparkSession
    vocabulary = Vocabulary(queries)
    if not len(vocabulary.hashes):
        return spark.createDataFrame([], "query long, id long, score long")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                terms, bags = vocabulary.bags(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(terms), bags], names=BAGS.names)

    bags = saved(texts.mapInArrow(gather, BAGS).filter("terms > 0"), "bags")
    documents, words = bags.agg(F.count("*"), F.sum("terms")).first()
    norm = F.expr(f"{100 - LENGTH_PART} + ({LENGTH_PART} * terms * {documents}) div {words or 1}").alias("norm")
    members = bags.filter(F.length("bag") > 0).select("id", norm, "bag")
    # Rows are grouped by the hash of their bags, and equal hashes by the bags themselves.
    classes = saved(members.groupBy("norm", "bag").agg(F.min("id").alias("first_id"), F.count("*").alias("size")), "classes")

    def count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(vocabulary.hashes), np.int64)
        for batch in batches:
            row, word, _ = bag_entries(batch.column("bag"))
            np.add.at(holders, word, batch.column("size").to_numpy()[row])
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(holders[seen])], names=HOLDERS.names)

    held = classes.mapInArrow(count_holders, HOLDERS).groupBy("word").agg(F.sum("documents").alias("documents")).toArrow()
    holders = np.zeros(len(vocabulary.hashes), np.int64)
    holders[held["word"].to_numpy()] = held["documents"].to_numpy()
    scorer = spark.sparkContext.broadcast(Scorer(vocabulary, queries, word_weights(holders, documents)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BEST_TYPE.empty_table()
        least = np.zeros(len(queries), np.int64)
        step = max(1, SCORED // len(queries))
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                scores = scorer.value.scores(part.column("norm").to_numpy(), part.column("bag"))
                row, query = np.nonzero((scores > 0) & (scores >= least))
                found = best_of(pa.table({"query": query, "score": scores[row, query], "row": row,
                                          "first_id": part.column("first_id").take(pa.array(row))}), top)
                # Only now are the bags copied, for at most ``top`` rows of each query.
                rows = part.take(pa.array(found["row"].to_numpy()))
                found = pa.table([found["query"], found["score"], *map(rows.column, BEST.names[2:])], schema=BEST_TYPE)
                best = best_of(pa.concat_tables([best, found]), top)
                number, count = np.unique(best["query"].to_numpy(), return_counts=True)
                lowest = best["score"].to_numpy()[np.cumsum(count) - 1]
                least[number] = np.where(count == top, lowest, 0)
        yield from best.combine_chunks().to_batches()

    ahead = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("first_id"))
    found = classes.filter("first_id is not null").mapInArrow(score, BEST)
    # Each class has a document of its own to offer, so no more than ``top`` classes can reach a ranking.
    leading = saved(found.withColumn("place", F.row_number().over(ahead)).filter(F.col("place") <= top), "leading")
    first_members = Window.partitionBy("norm", "bag").orderBy("id")
    expanded = members.filter("id is not null").join(leading.select("norm", "bag").distinct(), ["norm", "bag"]).withColumn(
        "nth", F.row_number().over(first_members)).filter(F.col("nth") <= top)
    return leading.join(expanded, ["norm", "bag"]).select("query", "id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_column: str = "doc_id",
                   text_column: str = "text", query_id_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``top`` documents for each row of ``queries``.

    Words are runs of letters and digits, A-Z in lower case.  Only documents that share a word
    with the query are listed; equal scores are ranked by id.  Null texts have no words.  Rows
    without id count towards the statistics but are not listed, and repeated rows are listed
    each.  Equal queries with equal ids are answered once.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"), docs[f"`{text_column}`"].alias("text"))
    asked = queries.select(queries[f"`{query_id_column}`"].alias("query_id"), queries[f"`{query_column}`"].alias("text")).distinct()
    ids = asked.select("query_id").schema
    parts: list[DataFrame] = []
    block: list = []
    words: set[int] = set()

    def answer() -> None:
        found = rank_block(texts, [row.text for row in block], top)
        names = docs.sparkSession.createDataFrame([(i, row.query_id) for i, row in enumerate(block)],
                                                  T.StructType([T.StructField("query", T.LongType()), *ids]))
        parts.append(found.join(names, "query"))

    for row in asked.toLocalIterator():
        block.append(row)
        words.update(hashed_words(pa.array([row.text], pa.string()), NOT_ALPHANUMERIC).hashes.tolist())
        if len(block) == BLOCK_QUERIES or len(words) >= BLOCK_WORDS:
            answer()
            block, words = [], set()
    if block or not parts:
        answer()
    order = Window.partitionBy("part", "query").orderBy(F.desc("score"), F.asc("id"))
    every = reduce(DataFrame.union, [part.withColumn("part", F.lit(i)) for i, part in enumerate(parts)])
    return every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "query_id", "rank", "id", "score")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})
