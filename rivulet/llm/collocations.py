"""Mine phrases whose words stand together more often than apart.

A phrase is a run of words that no punctuation interrupts.  Runs are hashed by prefix
polynomials, and Spark adds up how often each fingerprint occurs: first for runs of one and
two words, then for longer ones, of which only those count whose shorter runs are all
frequent.  Counts are shuffled in packed form, a few bytes for each fingerprint.  A bit table
of fixed size keeps the frequent ones.

A last pass spells out the runs that are in the table, each task from the first place where
it saw them, and Spark counts them by their text.  Runs with equal fingerprints are thus told
apart, and infrequent ones that pass the bit table are dropped.

Texts never leave the tasks that read them.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.components import saved
from rivulet.llm.text import HashedWords, bounded_slices, hashed_words, mixed, windows
from rivulet.llm.workers import ship_package

LONGEST = 3
LEAST = 10
TOP = 2000
#: A phrase goes if a longer one holds it in at least this share of its places, in percent.
HELD_BY_LONGER = 50
SCORE_SCALE = 1_000_000
#: Size of the bit table (16 MB).  A fuller table lets more infrequent runs into the second pass.
TABLE_BITS = 27
#: Leading bits of a fingerprint by which runs are counted: those of its range, then those of its cell there.
RANGE_BITS = 10
CELL_BITS = 24
#: Fingerprints and phrases that a task gathers before it passes them on, and phrases spelled out at once.
GATHERED = 1_000_000
PHRASES_GATHERED = 500_000
SPELLED = 1 << 17
#: Bytes of text hashed at once, and spelled out at once.
HASHED_BYTES = 1 << 20
SPELLED_BYTES = 1 << 21
#: Parts into which each group's phrases are dealt before its best are chosen.
PARTS = 64

#: Punctuation and line ends, which no phrase crosses.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATORS = BREAKS | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

PACKED = T.StructType([T.StructField("range", T.IntegerType()), T.StructField("cells", T.BinaryType()),
                       T.StructField("counts", T.BinaryType())])
MARKS = T.StructType([T.StructField("range", T.IntegerType()), T.StructField("bits", T.BinaryType())])
PHRASES = T.StructType([T.StructField("group", T.StringType()), T.StructField("phrase", T.StringType()),
                        T.StructField("count", T.LongType()), T.StructField("seen_in", T.LongType())])


def words_in_pieces(texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
    """The words of each text with pieces between punctuation as rows, and the text each word is in."""
    words = hashed_words(texts, SEPARATORS)
    piece = np.cumsum(BREAKS[words.data], dtype=np.int32)[words.starts]
    text = words.row_of_word()
    cuts = np.flatnonzero((piece[1:] != piece[:-1]) | (text[1:] != text[:-1])) + 1
    return dataclasses.replace(words, rows=np.concatenate([[0], cuts, [len(piece)]])), text


def fingerprints(words: HashedWords, width: int, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``width`` words, apart for each group, and the word each starts at."""
    found, at = windows(words, width)
    return mixed(found ^ salt[at]), at


def group_salts(groups: pa.Array) -> np.ndarray:
    """A random-looking value for each row's group."""
    coded = groups.dictionary_encode()
    salts = hashed_words(coded.dictionary, np.zeros(256, bool))
    values = np.zeros(len(coded.dictionary), np.uint64)
    values[salts.row_of_word()] = salts.hashes
    return values[coded.indices.to_numpy(zero_copy_only=False)]


def packed_counts(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their counts, a row for each range of keys: three bytes a key, and small counts."""
    bounds = np.searchsorted(keys, np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(CELL_BITS))
    filled = np.flatnonzero(np.diff(bounds))
    cells = np.ascontiguousarray(keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
    offsets = bounds[np.append(filled, -1)].astype(np.int32)
    columns = [pa.array(filled.astype(np.int32))] + [
        pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(offsets * np.int32(size)), pa.py_buffer(data)])
        for data, size in ((cells, 3), (counts, counts.itemsize))]
    return pa.RecordBatch.from_arrays(columns, names=PACKED.names)


def frequent_cells(packed: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up packed counts that come range by range; for each range, the bits of its frequent keys."""
    kind = np.min_scalar_type(2 * least)
    counts, current = np.zeros(1 << CELL_BITS, kind), None

    def bits() -> pa.RecordBatch:
        marks = np.zeros(1 << TABLE_BITS - RANGE_BITS, bool)
        marks[np.flatnonzero(counts >= least) >> RANGE_BITS + CELL_BITS - TABLE_BITS] = True
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array(
            [np.packbits(marks, bitorder="little").tobytes()])], names=MARKS.names)

    for batch in packed:
        for place, cells, more in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if place != current:
                if current is not None:
                    yield bits()
                    counts[:] = 0
                current = place
            wide = np.zeros((len(cells) // 3, 4), np.uint8)
            wide[:, :3] = np.frombuffer(cells, np.uint8).reshape(-1, 3)
            at = wide.view("<u4")[:, 0]
            counts[at] = np.minimum(counts[at] + np.frombuffer(more, kind), least)
    if current is not None:
        yield bits()


def frequent_runs(texts: DataFrame, widths: tuple[int, ...], least: int, known: Broadcast | None = None) -> np.ndarray:
    """A bit table of the runs that occur at least ``least`` times within their group.

    With ``known``, such a table, only runs whose parts of one word less are in it are counted.
    Runs are counted by the leading bits of their fingerprints, in an array of fixed size for
    each range of them.  Runs that share these bits can only add to the table, never lack in it.
    """
    unused = np.uint64(64 - RANGE_BITS - CELL_BITS)

    def keys_of(words: HashedWords, width: int, salt: np.ndarray) -> np.ndarray:
        keys, at = fingerprints(words, width, salt)
        if known is None:
            return keys >> unused
        shorter, places = fingerprints(words, width - 1, salt)
        frequent = np.zeros(len(salt) + 1, bool)
        frequent[places] = marked(known.value, shorter)
        return keys[frequent[at] & frequent[at + 1]] >> unused

    def gathered(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in parts]), len(keys))
        return packed_counts(keys, np.minimum(counts, least).astype(np.min_scalar_type(2 * least)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in bounded_slices(batch, "text", HASHED_BYTES):
                words, text = words_in_pieces(part.column("text"))
                salt = group_salts(part.column("group"))[text]
                found = [keys_of(words, width, salt) for width in widths]
                parts.append(np.unique(np.concatenate(found), return_counts=True))
                size += len(parts[-1][0])
                if size > GATHERED:
                    yield gathered(parts)
                    parts, size = [], 0
        if parts:
            yield gathered(parts)

    counted = texts.mapInArrow(count, PACKED).repartition("range").sortWithinPartitions("range")
    # The table has 2**TABLE_BITS bits, whatever the size of the corpus.
    found = counted.mapInArrow(lambda packed: frequent_cells(packed, least), MARKS).toArrow()
    table = np.zeros((1 << RANGE_BITS, 1 << TABLE_BITS - RANGE_BITS - 3), np.uint8)
    for place, bits in zip(found["range"].to_pylist(), found["bits"].to_pylist(), strict=True):
        table[place] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1).view("<u8")


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each fingerprint is set."""
    bits = table[keys >> np.uint64(70 - TABLE_BITS)] >> (keys >> np.uint64(64 - TABLE_BITS) & np.uint64(63))
    return (bits & np.uint64(1)).astype(bool)


def spelled(words: HashedWords, at: np.ndarray, width: int) -> pa.Array:
    """The runs of ``width`` words that start at the words ``at``, in lower case, with single spaces."""
    parts = []
    for first in range(0, len(at), SPELLED):
        word = (at[first : first + SPELLED, None] + np.arange(width)).ravel()
        starts = words.starts[word]
        sizes = words.ends[word] - starts
        taken = sizes + 1
        taken[width - 1 :: width] -= 1
        places = np.cumsum(taken) - taken
        data = LOWER[words.data[np.repeat(starts - places, taken) + np.arange(taken.sum())]]
        data[(places + sizes)[taken > sizes]] = 32
        offsets = np.append(places[::width], len(data))
        parts.append(pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                           [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.large_string())


def count_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``group``, ``phrase``, ``count`` and ``seen_in`` of all phrases that occur ``least`` times or more.

    ``texts`` has a number ``id`` and the strings ``group`` and ``text``, without nulls in ``group``.
    Phrases have up to ``longest`` words.  The empty phrase stands for all words of a group;
    it is listed however few they are.  ``seen_in`` is the smallest known id of a text
    that has the phrase.
    """
    spark = texts.sparkSession
    ship_package(spark)
    marks = frequent_runs(texts, (1, 2), least)
    for width in range(3, longest + 1):
        marks = marks | frequent_runs(texts, (width,), least, spark.sparkContext.broadcast(marks))
    table = spark.sparkContext.broadcast(marks)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in bounded_slices(batch, "text", SPELLED_BYTES):
                for found in phrases_of(part):
                    parts.append(found)
                    size += len(found)
                    if size > PHRASES_GATHERED:
                        parts = [summed(parts)]
                        # Phrases that hardly repeat in all this text would only fill the memory.
                        if len(parts[0]) > PHRASES_GATHERED // 2:
                            yield from parts.pop().to_batches(max_chunksize=100_000)
                        size = sum(map(len, parts))
        if parts:
            yield from summed(parts).to_batches(max_chunksize=100_000)

    def summed(parts: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(parts).group_by(["group", "phrase"], use_threads=False).aggregate(
            [("count", "sum"), ("seen_in", "min")])
        return found.select(["group", "phrase", "count_sum", "seen_in_min"]).rename_columns(PHRASES.names)

    def phrases_of(part: pa.RecordBatch) -> Iterator[pa.Table]:
        words, text = words_in_pieces(part.column("text"))
        coded = part.column("group").dictionary_encode()
        group = coded.indices.to_numpy(zero_copy_only=False)[text]
        salt = group_salts(part.column("group"))[text]
        totals = np.bincount(group, minlength=len(coded.dictionary)).astype(np.int64)
        yield pa.table([coded.dictionary.cast(pa.string()), pa.array([""] * len(totals)), pa.array(totals),
                        pa.nulls(len(totals), pa.int64())], names=PHRASES.names)
        usable = np.ones(len(text) + 1, bool)
        for width in range(1, longest + 1):
            keys, at = fingerprints(words, width, salt)
            kept = usable[at] & (usable[at + 1] | (width == 1)) & marked(table.value, keys)
            at = at[kept]
            usable = np.zeros(len(text) + 1, bool)
            usable[at] = True
            found = spelled(words, at, width).dictionary_encode()
            pairs = found.indices.to_numpy().astype(np.int64) * len(totals) + group[at]
            pairs, first, counts = np.unique(pairs, return_index=True, return_counts=True)
            columns = [coded.dictionary.take(pa.array(pairs % len(totals))).cast(pa.string()),
                       found.dictionary.take(pa.array(pairs // len(totals))).cast(pa.string()), pa.array(counts),
                       part.column("id").take(pa.array(text[at[first]]))]
            yield pa.table(columns, names=PHRASES.names)

    return texts.mapInArrow(spell, PHRASES).groupBy("group", "phrase").agg(
        F.sum("count").alias("count"), F.min("seen_in").alias("seen_in")).filter(
        (F.col("count") >= least) | (F.col("phrase") == ""))


def joined(words: str, first: str, count: str) -> F.Column:
    return F.expr(f"array_join(slice({words}, {first}, {count}), ' ')")


def score_phrases(counted: DataFrame) -> DataFrame:
    """Score each phrase of two words or more by the cut that explains it best.

    Cut in two parts that occur ``l`` and ``r`` times, a phrase with ``a`` occurrences scores
    SCORE_SCALE * a * a / (l * r), rounded down; the lowest score counts, the earliest cut on ties.
    Phrases that a longer one holds in HELD_BY_LONGER percent of their places are dropped.
    """
    split = counted.filter("phrase <> ''").withColumn("words", F.split("phrase", " "))
    candidates = split.filter("size(words) > 1").withColumnRenamed("count", "a")
    inner = candidates.filter("size(words) > 2").select("group", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), "
        "i -> array_join(slice(words, i, n), ' '))))")).alias("phrase"))
    longer = inner.groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    kept = candidates.join(longer, ["group", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < HELD_BY_LONGER * F.col("a"), F.lit(True)))
    cuts = kept.select("group", "phrase", "a", "seen_in", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("group", "phrase", "a", "seen_in", "cut", joined("words", "1", "cut").alias("first"),
                       joined("words", "cut + 1", "size(words)").alias("rest"))
    cuts = cuts.join(counted.select("group", F.col("phrase").alias("first"), F.col("count").alias("l")), ["group", "first"])
    cuts = cuts.join(counted.select("group", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["group", "rest"])
    # Counts below 10**15 keep every product within 38 digits.
    a, l, r = (f"cast({c} as decimal(15, 0))" for c in "alr")
    score = F.expr(f"({a} * {a} * {SCORE_SCALE}) div ({l} * {r})").alias("score")
    lowest = F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("group", "phrase", "a").agg(lowest, F.min("seen_in").alias("seen_in")).select(
        "group", "phrase", "a", "lowest.l", "lowest.r", "lowest.score", "seen_in")


def mine_collocations(docs: DataFrame, group_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
                      longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring phrases of each group of texts.

    Returns ``group``, ``rank``, ``phrase``, its counts ``a``, ``l`` and ``r`` (see
    ``score_phrases``), the group's number of words ``n``, ``score`` and ``seen_in``.  Equal
    scores are ranked by count, then by phrase.  A null group is called ``und``, null texts
    are empty, and repeated rows count each time.  Without texts there are no phrases.
    """
    texts = docs.select(F.coalesce(docs[f"`{group_column}`"].cast("string"), F.lit("und")).alias("group"),
                        docs[f"`{id_column}`"].cast("long").alias("id"), docs[f"`{text_column}`"].alias("text"))
    counted = saved(count_phrases(texts, longest, least), "phrases")
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # One group may hold most phrases, so parts of it are ranked first.
    part = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best_first)
    few = score_phrases(counted).withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*best_first)).cast("long"))
    totals = counted.filter("phrase = ''").select("group", F.col("count").alias("n"))
    return ranked.filter(F.col("rank") <= top).join(totals, "group").select(
        "group", "rank", "phrase", "a", "l", "r", "n", "score", "seen_in")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("group", "lang")
