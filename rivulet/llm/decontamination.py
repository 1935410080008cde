"""Find and remove benchmark passages in training text.

Every run of ``width`` consecutive benchmark words is a window; an item with
fewer words is one window.  The hashes of all windows are sent to the tasks,
which scan each text's own windows, compare the words of every hit, and mark the
words that hits cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.components import saved
from rivulet.llm.text import NOT_ALPHANUMERIC, add_columns, free_name, hashed_words, packed, unpacked, windows

WIDTH = 10
#: Benchmark words whose windows are held by the tasks at once.
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_ranges", T.ArrayType(T.LongType())),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
])


class WindowSet:
    """The windows of some benchmark items: their hashes in order, and the word each starts at."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.names = [item for item, _ in items]
        self.words = hashed_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        self.item_of_word = self.words.row_of_word().astype(np.int32)
        sizes = np.minimum(self.words.counts, width)
        self.windows = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            found, starts = windows(self.words, size)
            own = sizes[self.item_of_word[starts]] == size
            found, starts = found[own], starts[own].astype(np.int32)
            order = np.argsort(found, kind="stable")
            marks = np.zeros(1 << FILTER_BITS, bool)
            marks[found >> np.uint64(64 - FILTER_BITS)] = True
            self.windows[size] = np.packbits(marks), found[order], starts[order]

    def find(self, texts: pa.Array) -> list[list]:
        """For each text: its words, the word ranges covered by windows, and the items hit."""
        words = hashed_words(texts, NOT_ALPHANUMERIC)
        ranges: list[list[int]] = [[] for _ in range(len(texts))]
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for size, (marks, hashes, places) in self.windows.items():
            found, starts = windows(words, size)
            key = found >> np.uint64(64 - FILTER_BITS)
            maybe = np.flatnonzero(marks[key >> np.uint64(3)] >> (np.uint8(7) - (key & np.uint64(7)).astype(np.uint8)) & 1)
            first, last = (np.searchsorted(hashes, found[maybe], side) for side in ("left", "right"))
            hit = first < last
            starts = starts[maybe[hit]]
            rows = np.searchsorted(words.rows, starts, side="right") - 1
            for row, start, a, b in zip(rows.tolist(), starts.tolist(), first[hit].tolist(), last[hit].tolist(), strict=True):
                spelled = words.words_of(start, start + size)
                same = [place for place in places[a:b].tolist() if self.words.words_of(place, place + size) == spelled]
                if same:
                    at = start - int(words.rows[row])
                    ranges[row] += [at, at + size]
                    items[row].update(self.names[self.item_of_word[place]] for place in same)
        return [words.counts, [merged(r) for r in ranges], [sorted(x - {None}) for x in items]]


def merged(ranges: list[int]) -> list[int]:
    """Union of half-open ranges, given and returned as start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(zip(ranges[::2], ranges[1::2], strict=True)):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


@F.pandas_udf(T.ArrayType(T.LongType()))
def merge_ranges(ranges: pd.Series) -> pd.Series:
    return ranges.map(lambda r: merged(list(r)))


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, str]]]:
    """Benchmark items in blocks of about BLOCK_WORDS words, so that any benchmark fits."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        if text is None:
            continue
        block.append((item, text))
        size += len(text) // 4
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       width: int = WIDTH) -> DataFrame:
    """Add ``n_words``, ``hit_ranges`` (covered words: start, end, ...) and ``hit_items``.

    Words are runs of letters and digits, compared with A-Z in lower case.  A null
    or wordless text has no words and no hits; an item without words is ignored, one
    without id marks words but is not listed; repeated items and rows are treated
    like any others; an empty benchmark hits nothing.  Existing columns of the added names are replaced.

    The window set goes to the tasks whole while the benchmark has fewer than about
    BLOCK_WORDS words.  A larger benchmark is matched block by block: between blocks
    the documents and their hits are kept in the shared folder.
    """
    found = None
    for block in item_blocks(benchmark, item_column, item_text_column):
        if found is not None:
            ranges, items = free_name(found, "earlier_ranges"), free_name(found, "earlier_items")
            docs = saved(found.withColumnsRenamed({"hit_ranges": ranges, "hit_items": items}), "decontamination")
        shared = docs.sparkSession.sparkContext.broadcast(WindowSet(block, width))
        marked = add_columns(docs, text_column, HITS, lambda texts, shared=shared: shared.value.find(texts))
        if found is not None:
            marked = marked.withColumns({
                "hit_ranges": merge_ranges(F.concat("hit_ranges", ranges)),
                "hit_items": F.array_sort(F.array_union("hit_items", items)),
            }).drop(ranges, items)
        found = marked
    return found


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; a text left without words goes.

    The cut runs from the first covered word to the end of the last one.  Texts
    without hits, null and empty ones included, are returned unchanged.  A benchmark
    of more than BLOCK_WORDS words is matched block by block against the uncut texts;
    the hits of all blocks are cut out together, so the order of items does not matter.
    """
    ranges = T.StructType([HITS["hit_ranges"]])
    result = T.StructType([T.StructField("text", T.StringType()), T.StructField("emptied", T.BooleanType())])
    found = packed(docs, text_column).withColumn("hit_ranges", F.array().cast(HITS["hit_ranges"].dataType))
    blocks = item_blocks(benchmark, item_column, item_text_column)
    block = next(blocks)
    for following in blocks:
        shared = docs.sparkSession.sparkContext.broadcast(WindowSet(block, width))
        found = saved(add_columns(found, "text", ranges, lambda texts, earlier, shared=shared: [
            all_ranges(texts, earlier, shared.value)], ["hit_ranges"]), "decontamination")
        block = following
    last = docs.sparkSession.sparkContext.broadcast(WindowSet(block, width))
    clean = add_columns(found, "text", result, lambda texts, earlier: cut_passages(
        texts, all_ranges(texts, earlier, last.value)), ["hit_ranges"])
    return unpacked(clean.filter("NOT emptied"), docs, text_column)


def all_ranges(texts: pa.Array, earlier: pa.Array, windows_of: WindowSet) -> list[list[int]]:
    """For each text: the word ranges covered by windows, united with those found earlier."""
    _, ranges, _ = windows_of.find(texts)
    return [merged(old + new) if old else new for old, new in zip(earlier.to_pylist(), ranges, strict=True)]


def cut_passages(texts: pa.Array, ranges: list[list[int]]) -> list[list]:
    """Each text less its covered words, and whether no word is left of it."""
    out, emptied = texts.to_pylist(), [False] * len(texts)
    for row, cuts in enumerate(ranges):
        if cuts:
            words = hashed_words(texts.slice(row, 1), NOT_ALPHANUMERIC)
            data, at, parts = words.data.tobytes(), 0, []
            for start, end in zip(cuts[::2], cuts[1::2], strict=True):
                parts.append(data[at : words.starts[start]])
                at = words.ends[end - 1]
            out[row] = b"".join([*parts, data[at:]]).decode()
            emptied[row] = sum(cuts[1::2]) - sum(cuts[::2]) == len(words.hashes)
    return [out, emptied]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items hit in each document: ``benchmark`` against ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    covered = F.expr("aggregate(hit_ranges, 0L, (n, x) -> x - n)")
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_ranges") > 0).alias("contaminated"))
