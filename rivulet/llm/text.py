"""Vectorised views of text columns: bounded Arrow slices and hashed words.

Operators here work on whole texts inside Spark tasks.  ``add_columns`` feeds a
text column to a function in slices of bounded size, and ``hashed_words`` turns
such a slice into flat arrays of 64-bit word hashes without a Python loop over
words, so one pass over a corpus costs little more than reading it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rivulet.llm.workers import ship_package

SLICE_BYTES = 4 << 20
BLOCK = 1 << 19

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def bounded_slices(batch: pa.RecordBatch, text_column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding at most ``most`` bytes of text, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def add_columns(df: DataFrame, text_column: str, added: T.StructType,
                annotate: Callable[..., list], also: Sequence[str] = ()) -> DataFrame:
    """Add columns computed from each text, beside all columns of ``df``.

    ``annotate`` takes a slice of the text column, and of each column in ``also``, and
    returns one array for each field of ``added``.  An existing column of an added name
    is replaced.
    """
    ship_package(df.sparkSession)
    taken = {name.lower() for name in added.names}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in taken]
    given = [str(df.columns.index(c)) for c in (text_column, *also)]
    types = [to_arrow_type(f.dataType) for f in added]
    # Columns go by their position, as Spark reads a dot in a name as a path.
    fields = [T.StructField(str(i), df.schema[i].dataType) for i in kept]
    fields += [T.StructField(f"added {f.name}", f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, given[0]):
                new = [pa.array(values, kind) if not isinstance(values, pa.Array) else values
                       for values, kind in zip(annotate(*map(part.column, given)), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(str(i)) for i in kept] + new, names=[f.name for f in fields])

    numbered = df.toDF(*map(str, range(len(df.columns))))
    return numbered.mapInArrow(run, T.StructType(fields)).toDF(*[df.columns[i] for i in kept], *added.names)


def packed(df: DataFrame, text_column: str, **more: Column) -> DataFrame:
    """``text``, all other columns as one struct ``row``, and ``more``, so that no name can clash."""
    others = [df[f"`{c}`"].alias(f"column {i}") for i, c in enumerate(df.columns) if c != text_column]
    return df.select(F.struct(F.lit(0).alias("row"), *others).alias("row"), df[f"`{text_column}`"].alias("text"),
                     *[column.alias(name) for name, column in more.items()])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def unpacked(df: DataFrame, like: DataFrame, text_column: str) -> DataFrame:
    """Undo ``packed``: the columns of ``like``, in its order."""
    return df.select(*[(F.col("text") if c == text_column else F.col(f"row.`column {i}`")).alias(c)
                       for i, c in enumerate(like.columns)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column as one array, and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, BLOCK)
_INVERSE = pow(_BASE, -1, 1 << 64)
_INVERSES = _powers(_INVERSE, BLOCK)
#: A random value for each byte; capital letters share that of their lower case.
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]


@dataclass
class HashedWords:
    """Words of a slice of texts, in order: hashes, byte ranges, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def words_of(self, first: int, last: int) -> list[bytes]:
        """The words themselves from position ``first`` up to ``last``, A-Z in lower case."""
        return [self.data[a:b].tobytes().lower()
                for a, b in zip(self.starts[first:last], self.ends[first:last], strict=True)]


def hashed_words(texts: pa.Array, separators: np.ndarray, stem: int | None = None) -> HashedWords:
    """Hash the words of each text, A-Z taken as lower case.

    A word is a run of bytes that are not in ``separators``.  The hash is a
    polynomial of its bytes modulo 2**64, read off running sums block by block.
    With ``stem``, only that many first bytes of a longer word are taken.
    """
    data, bounds = text_bytes(texts)
    inside = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1 if len(data) else np.zeros(0, np.int64)
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    starts = np.concatenate([np.flatnonzero(inside[:1]), edges[inside[edges]], cuts])
    ends = np.concatenate([edges[~inside[edges]], cuts, np.full(int(inside[-1:].sum()), len(data))])
    starts.sort(kind="stable")
    ends.sort(kind="stable")
    if stem:
        ends = np.minimum(ends, starts + stem)
    sums_at_start = np.empty(len(starts), np.uint64)
    sums_at_end = np.empty(len(ends), np.uint64)
    total, scale, unscale = 0, 1, 1
    shifts = np.empty(len(starts), np.uint64)
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * _POWERS[: len(block)], out=sums[1:])
        sums = sums * np.uint64(scale) + np.uint64(total)
        a, b = np.searchsorted(starts, [at, at + len(block)])
        sums_at_start[a:b] = sums[starts[a:b] - at]
        shifts[a:b] = _INVERSES[starts[a:b] - at] * np.uint64(unscale)
        a, b = np.searchsorted(ends, [at + 1, at + len(block) + 1])
        sums_at_end[a:b] = sums[ends[a:b] - at]
        total = int(sums[-1])
        scale = scale * pow(_BASE, BLOCK, 1 << 64) & _MASK
        unscale = unscale * pow(_INVERSE, BLOCK, 1 << 64) & _MASK
    hashes = mixed((sums_at_end - sums_at_start) * shifts)
    return HashedWords(hashes, starts, ends, np.searchsorted(starts, bounds), data)


def hash_of(word: bytes, separators: np.ndarray = WHITESPACE) -> int:
    """The hash that ``hashed_words`` gives to this word."""
    return int(hashed_words(pa.array([word.decode()]), separators).hashes[0])


def windows(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within one text, and the word each starts at."""
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(count, np.uint64)
    for k in range(width):
        sums = sums * np.uint64(_BASE) + words.hashes[k : k + count]
    fits = np.zeros(len(words.hashes) + 1, bool)
    lengths = np.maximum(words.counts - width + 1, 0)
    first = words.rows[:-1][lengths > 0]
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + lengths[lengths > 0], -1)
    fits = np.cumsum(steps)[:count] > 0
    at = np.flatnonzero(fits)
    return sums[at], at
