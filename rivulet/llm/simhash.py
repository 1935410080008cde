"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most four bits differ in at most two
bits of one half.  Each half is therefore filed under itself and all values one
bit away: two such halves always share a key.  Fingerprints that share a key are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.components import connected_components, saved
from rivulet.llm.text import add_columns, packed, unpacked

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Above this many fingerprints under one key, comparing them all costs more than
#: filing each under every value two bits away.
DENSE = 20_000

LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def fingerprint(text: str | None, width: int = SHINGLE) -> int:
    """SimHash of the hashes of all runs of ``width`` words, as a signed number; no words: 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(width)], strict=False) if len(words) >= width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether prints differ in at most MAX_BITS bits."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect every chain of prints at most MAX_BITS apart, one fewer than its prints."""
    links, waiting = [], prints
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            centre = frontier.pop()
            near = close(waiting, centre)
            if near.any():
                found = waiting[near]
                links += [(centre, x) for x in found]
                frontier += list(found)
                waiting = waiting[~near]
    return links


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Keys and prints of sorted batches, cut so that a key's rows stay together.

    A key with more than DENSE rows comes in several parts, marked True.
    """
    keys, prints, dense = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("print").to_numpy()])
        if dense is not None:
            cut = int(np.searchsorted(keys, dense, side="right"))
            yield keys[:cut], prints[:cut], True
            keys, prints = keys[cut:], prints[cut:]
        if not len(keys):
            continue
        dense = None
        cut = int(np.searchsorted(keys, keys[-1]))
        yield keys[:cut], prints[:cut], False
        keys, prints = keys[cut:], prints[cut:]
        if len(keys) > DENSE:
            dense = keys[0]
            yield keys, prints, True
            keys, prints = keys[:0], prints[:0]
    yield keys, prints, False


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between prints under one key; prints of a dense key come out linked to nothing (null)."""
    for keys, prints, dense in runs(batches):
        if dense:
            yield pa.RecordBatch.from_arrays([pa.array(prints), pa.nulls(len(prints), pa.int64())],
                                             names=["a", "b"])
            continue
        if len(keys) < 2:
            continue
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[close(prints[pairs], prints[pairs + 1])]
        links = np.stack([prints[pairs], prints[pairs + 1]], 1)
        more = [link for at, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True)
                for link in spanning_links(prints[at : at + size])]
        links = np.unique(np.concatenate([links, np.array(more, np.int64).reshape(-1, 2)]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def link_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the first print under each key to the others."""
    key, first = None, None
    for batch in batches:
        keys, prints = batch.column("key").to_numpy(), batch.column("print").to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]]))
        firsts = np.concatenate([[first if first is not None else 0], prints[starts]])
        of = firsts[np.searchsorted(starts, np.arange(len(keys)), side="right")]
        key, first = keys[-1], of[-1]
        links = np.unique(np.stack([of, prints], 1)[of != prints], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def by_key(prints: DataFrame, keys) -> DataFrame:
    """File each print under all its keys and bring equal keys together."""
    filed = prints.select(F.explode(keys).alias("key"), "print")
    return filed.repartition("key").sortWithinPartitions("key", "print")


def link_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values at most MAX_BITS apart."""
    low, high = F.col("print").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("print", 32)
    keys = [half.bitwiseXOR(F.lit(flip)).bitwiseOR(F.lit(side << 32))
            for side, half in enumerate((low, high)) for flip in [0, *[1 << b for b in range(32)]]]
    found = saved(by_key(prints, F.array(*keys)).mapInArrow(compare, LINKS), "links")
    links = found.filter("b IS NOT NULL")
    dense = found.filter("b IS NULL").select(F.col("a").alias("print")).distinct()
    if dense.isEmpty():
        return links
    # Two prints are at most four bits apart if and only if some value is at most two bits from both.
    bits = [int(np.uint64(1 << b).astype(np.int64)) for b in range(64)]
    masks = [0, *bits, *[a ^ b for a, b in combinations(bits, 2)]]
    near = F.transform(F.lit(masks), lambda mask: F.col("print").bitwiseXOR(mask))
    return links.union(by_key(dense, near).mapInArrow(link_to_first, LINKS))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Words are split at white space with A-Z in lower case.  Rows whose fingerprints
    differ in at most MAX_BITS bits are linked, and ``component_id`` is the smallest id
    that links lead to.  Null, empty and wordless texts share fingerprint 0 and are
    linked like others; a text of fewer than SHINGLE words is one shingle.  Repeated
    rows come out as often as they went in, ids may be null (a component of null ids
    alone has a null id), and an empty table gives no rows.
    """
    narrow = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    marked = saved(add_columns(narrow, "text", T.StructType([T.StructField("print", T.LongType())]),
                               lambda texts: [[fingerprint(t) for t in texts.to_pylist()]]).drop("text"), "prints")
    prints = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(link_prints(prints.select("print")))
    members = saved(prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")), "members")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = members.join(smallest, "root").select("print", "component_id")
    return marked.join(ids, "print").select(
        "id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows without id are told apart by their text.
    """
    keyed = packed(docs, text_column, key=F.struct(docs[f"`{id_column}`"].alias("id"),
                                                   F.xxhash64(docs[f"`{text_column}`"]).alias("text")))
    groups = near_duplicates(keyed, "key")
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    return unpacked(keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]), docs, text_column)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
