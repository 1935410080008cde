"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs over the whole corpus.  The counts are stored as
sorted arrays of hashed words and of pairs in a shared folder, and scoring tasks
map these files into memory: a task reads only the pages that its texts need,
and tasks of one machine share them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.sampling import held_out
from rivulet.llm.text import WHITESPACE, add_columns, bounded_slices, hashed_words, mixed
from rivulet.llm.workers import ship_package
from rivulet.session import new_run_dir

#: The token that ends every text; it also stands before the first word.
END = np.int64(0x1234567)
#: Counts that a task gathers before it passes them on, and rows of one batch.
GATHERED = 3_000_000
BATCH = 200_000
FILES_PER_PARTITION = 4

COUNTS = T.StructType([T.StructField("file", T.IntegerType()), T.StructField("key", T.LongType()),
                       T.StructField("count", T.LongType())])
SIZES = T.StructType([T.StructField("file", T.IntegerType()), T.StructField("size", T.LongType()),
                      T.StructField("total", T.LongType())])
SCORES = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                       T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
#: Sorted arrays; all others hold counts, in as few bytes as these need.
KEYS = ("words", "pairs")
#: Per word: the pairs that it opens and that occur once, twice and more often, and the pairs that it closes.
CONTEXTS = ["singles", "doubles", "more", "before"]


def mounted(path: str) -> str:
    """The path under which every machine sees a shared folder."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model folder must be mounted on all machines, so that files can be mapped: {path}")
    return unquote(parts.path)


def store(folder: str, name: str, file: int, values: np.ndarray) -> None:
    """Write an array under its final name in one step, so that a repeated task leaves whole files."""
    part = f"{folder}/{name}-{file}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values if name in KEYS else values.astype(np.min_scalar_type(int(values.max()))))
    os.replace(part, f"{folder}/{name}-{file}.npy")


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's words and end, in order, and where each text starts."""
    words = hashed_words(texts, WHITESPACE)
    keys = np.insert((words.hashes >> np.uint64(1)).astype(np.int64), words.rows[1:], END)
    return keys, words.rows + np.arange(len(words.rows))


def file_of_word(keys: np.ndarray, files: int) -> np.ndarray:
    """Words are dealt by their leading bits, so file after file is in order."""
    return (keys >> 39) * files >> 24


def file_of_pair(pairs: np.ndarray, files: int) -> np.ndarray:
    """Pairs are dealt by first word and a few bits of the second, so a frequent first word spreads."""
    mixed_up = mixed((pairs >> 31 << 4 | pairs & 15).astype(np.uint64))
    return ((mixed_up >> np.uint64(40)) * np.uint64(files) >> np.uint64(24)).astype(np.int64)


def count_keys(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], file_of: Callable, files: int) -> DataFrame:
    """How often each key occurs, with equal keys summed in the tasks before they are shuffled."""
    def gathered(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)
        for at in range(0, len(keys), BATCH):
            some = keys[at : at + BATCH]
            yield pa.RecordBatch.from_arrays([pa.array(file_of(some, files).astype(np.int32)), pa.array(some),
                                              pa.array(counts[at : at + BATCH])], names=COUNTS.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                parts.append(np.unique(keys_of(part.column("text")), return_counts=True))
                size += len(parts[-1][0])
                if size > GATHERED:
                    yield from gathered(parts)
                    parts, size = [], 0
        if parts:
            yield from gathered(parts)

    dealt = texts.mapInArrow(count, COUNTS).repartition("file")
    return dealt.groupBy("file", "key").agg(F.sum("count").alias("count")).sortWithinPartitions("file", "key")


def by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Columns of each file's rows, from batches sorted by file."""
    file, parts = None, []
    for batch in batches:
        files = batch.column("file").to_numpy()
        cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if parts and files[a] != file:
                yield file, joined(parts)
                parts = []
            file = int(files[a])
            parts.append(batch.slice(a, b - a))
    if parts:
        yield file, joined(parts)


def joined(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(parts)
    return {name: table[name].to_numpy() for name in table.column_names if name != "file"}


def of_counts(counts: np.ndarray) -> np.ndarray:
    """How many keys occur once, twice, three and four times."""
    return np.array([(counts == n).sum() for n in (1, 2, 3, 4)])


def size_row(file: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([file], pa.int32()), pa.array([len(counts)], pa.int64()),
                                       pa.array([int(counts.sum())], pa.int64())], names=SIZES.names)


def discounts(of_count: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more."""
    one, two, three, four = (float(n) for n in of_count)
    if not one or not two or not three:
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = one / (one + 2 * two)
    return np.clip([0.0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0, [0, 1, 2, 3])


@lru_cache(maxsize=4096)
def mapped(path: str) -> np.ndarray:
    """A stored array, mapped into memory."""
    return np.load(path, mmap_mode="r")


@dataclass
class PairModel:
    """Where the sorted arrays lie, and the totals that belong to them."""

    folder: str
    files: int
    starts: np.ndarray
    tokens: int
    pairs: int = 0
    pair_files: np.ndarray | None = None
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    rest: float = 1.0

    @property
    def words(self) -> int:
        return int(self.starts[-1])

    def array(self, name: str, file: int) -> np.ndarray:
        """A stored array; one without any key was never written, but any other must be there."""
        filled = self.pair_files[file] if name.startswith("pair") else self.starts[file + 1] > self.starts[file]
        return mapped(f"{self.folder}/{name}-{file}.npy") if filled else np.zeros(0, np.int64)

    def word_ids(self, keys: np.ndarray) -> np.ndarray:
        """Number of each word in the order of keys, -1 if it was not counted."""
        wanted, place = np.unique(keys, return_inverse=True)
        found = np.full(len(wanted), -1)
        for file, a, b in slices(file_of_word(wanted, self.files)):
            known = self.array("words", file)
            at = np.searchsorted(known, wanted[a:b])
            hit = at < len(known)
            hit[hit] = known[at[hit]] == wanted[a:b][hit]
            found[a:b][hit] = at[hit] + self.starts[file]
        return found[place]

    def of_words(self, names: list[str], ids: np.ndarray) -> list[np.ndarray]:
        """Stored values of sorted word ids."""
        out = [np.zeros(len(ids)) for _ in names]
        for file, a, b in slices(np.searchsorted(self.starts, ids, side="right") - 1):
            for values, name in zip(out, names, strict=True):
                values[a:b] = self.array(name, file)[ids[a:b] - self.starts[file]]
        return out

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        wanted, place = np.unique(pairs, return_inverse=True)
        file = file_of_pair(wanted, self.files)
        order = np.argsort(file, kind="stable")
        wanted, counts = wanted[order], np.zeros(len(wanted))
        for number, a, b in slices(file[order]):
            known = self.array("pairs", number)
            at = np.searchsorted(known, wanted[a:b])
            hit = at < len(known)
            hit[hit] = known[at[hit]] == wanted[a:b][hit]
            counts[a:b][hit] = self.array("pair_counts", number)[at[hit]]
        back = np.empty(len(order))
        back[order] = counts
        return back[place]

    def score(self, texts: pa.Array) -> list:
        """Tokens, known tokens, smoothed unigram score and model score of each text."""
        keys, rows = token_keys(texts)
        ids = self.word_ids(keys)
        known = ids >= 0
        distinct, place = np.unique(ids, return_inverse=True)
        first = int(distinct[0] < 0) if len(distinct) else 0
        values = self.of_words(["counts", *CONTEXTS], distinct[first:])
        count, singles, doubles, more, before = (np.concatenate([np.zeros(first), v]) for v in values)
        text = np.repeat(np.arange(len(texts)), np.diff(rows))
        plain = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.words + 1)))
        lower = self.rest / (self.words + 1)
        if self.pairs:
            lower = lower + (before - self.word_discounts[np.minimum(before, 3).astype(int)]) / self.pairs
        lower = np.broadcast_to(lower, len(distinct))
        context = np.roll(place, 1)
        context[rows[:-1]] = place[rows[1:] - 1]
        probability = lower[place].copy()
        usable = count[context] > 0
        if self.pairs and usable.any():
            left = context[usable]
            _, one, two, three = self.pair_discounts
            kept = (one * singles + two * doubles + three * more)[left] / count[left]
            both = known[usable]
            seen = np.zeros(len(left))
            seen[both] = self.pair_counts(distinct[left[both]] << 31 | ids[usable][both])
            off = self.pair_discounts[np.minimum(seen, 3).astype(int)]
            probability[usable] = (seen - off) / count[left] + kept * probability[usable]
        sums = [np.bincount(text, weights, len(texts)) for weights in (known, plain[place], np.log10(probability))]
        return [np.diff(rows), sums[0].astype(np.int64), sums[1], sums[2]]


def slices(files: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array with its first and last position."""
    if not len(files):
        return
    starts = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1]]))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(files)], strict=True):
        yield int(files[a]), a, b


def fit_pair_model(texts: DataFrame, text_column: str = "text") -> PairModel:
    """Count all words and pairs of ``texts`` and store the model in the shared folder.

    Null texts count as empty ones, which hold only their end.  The vocabulary may
    have up to 2**31 words.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder = mounted(new_run_dir(spark, "word-pairs"))
    os.makedirs(folder)
    texts = texts.select(texts[f"`{text_column}`"].alias("text"))
    files = FILES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, columns in by_file(batches):
            store(folder, "words", file, columns["key"])
            store(folder, "counts", file, columns["count"])
            yield size_row(file, columns["count"])

    counted = count_keys(texts, lambda t: token_keys(t)[0], file_of_word, files).mapInArrow(store_words, SIZES).collect()
    starts = np.zeros(files + 1, np.int64)
    for row in counted:
        starts[row.file + 1] = row.size
    model = PairModel(folder, files, np.cumsum(starts), sum(row.total for row in counted))
    if not counted:
        return model

    def pairs_of(part: pa.Array) -> np.ndarray:
        keys, rows = token_keys(part)
        ids = model.word_ids(keys)
        left = np.roll(ids, 1)
        left[rows[:-1]] = ids[rows[1:] - 1]
        return left << 31 | ids

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Store pairs; pass on the numbers of pairs that each of their words opens and closes."""
        for file, columns in by_file(batches):
            pairs, counts = columns["key"], columns["count"]
            store(folder, "pairs", file, pairs)
            store(folder, "pair_counts", file, counts)
            store(folder, "pairs_of_count", file, of_counts(counts))
            opens, at = np.unique(pairs >> 31, return_inverse=True)
            closes, closed = np.unique(pairs & (1 << 31) - 1, return_counts=True)
            words, place = np.unique(np.concatenate([opens, closes]), return_inverse=True)
            numbers = np.zeros((4, len(words)), np.int32)
            for row, weights in zip(numbers, (counts == 1, counts == 2, counts > 2), strict=False):
                row[place[: len(opens)]] = np.bincount(at, weights)
            numbers[3][place[len(opens) :]] = closed
            word_files = (np.searchsorted(model.starts, words, side="right") - 1).astype(np.int32)
            for a in range(0, len(words), BATCH):
                yield pa.RecordBatch.from_arrays([pa.array(c[a : a + BATCH]) for c in (word_files, words, *numbers)],
                                                 names=["file", "key", *CONTEXTS])

    def store_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, columns in by_file(batches):
            for name in CONTEXTS:
                store(folder, name, file, columns[name])
            store(folder, "words_of_before", file, of_counts(columns["before"]))
            yield size_row(file, columns["before"])

    numbers = count_keys(texts, pairs_of, file_of_pair, files).mapInArrow(store_pairs, T.StructType(
        [T.StructField("file", T.IntegerType()), T.StructField("key", T.LongType()),
         *[T.StructField(name, T.IntegerType()) for name in CONTEXTS]]))
    by_word = numbers.repartition("file").groupBy("file", "key").agg(*[F.sum(n).alias(n) for n in CONTEXTS])
    stored = by_word.sortWithinPartitions("file", "key").mapInArrow(store_contexts, SIZES).collect()

    model.pairs = sum(row.total for row in stored)
    model.pair_files = np.array([os.path.exists(f"{folder}/pairs-{n}.npy") for n in range(files)])
    if sum(len(model.array("pairs", n)) for n in range(files)) != model.pairs:
        raise FileNotFoundError(f"files of the model are missing in {folder}; is it mounted on all machines?")
    closing = sum(model.array("words_of_before", row.file).astype(np.int64) for row in stored)
    model.word_discounts = discounts(closing)
    model.pair_discounts = discounts(sum(model.array("pairs_of_count", n)[:4].astype(np.int64)
                                         for n in np.flatnonzero(model.pair_files)))
    often = model.words - closing[0] - closing[1]
    model.rest = float(model.word_discounts[1:] @ [closing[0], closing[1], often]) / model.pairs
    return model


def score_texts(docs: DataFrame, model: PairModel, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to each row.

    Tokens are the words, split at white space with A-Z in lower case, and one end.
    ``score`` is the base-10 logarithm of the text's probability under the model, and
    ``base_score`` that under smoothed word counts alone.  Null texts count as empty.
    Existing columns of the added names are replaced.
    """
    return add_columns(docs, text_column, SCORES, model.score)


def perplexity(score: Column, tokens: Column) -> Column:
    """Perplexity per token from a score and its number of tokens."""
    return F.pow(F.lit(10.0), -score / tokens)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    test = held_out("doc_id", 10, 0)
    model = fit_pair_model(docs.filter(~test))
    return score_texts(docs, model).select("doc_id", test.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
