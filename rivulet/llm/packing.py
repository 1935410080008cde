"""Pack tokenised documents into sequences that never cross a document.

A document of n tokens is cut along the binary digits of n: whole sequences of
the full length first, then pieces of falling powers of two.  Each piece is a
sequence of its own and its length names its bucket, so a batch drawn from one
bucket needs neither padding nor masks between documents.
"""

from __future__ import annotations

import array
import base64
import functools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import bounded_slices
from rivulet.llm.workers import ship_package

SEQUENCE_LENGTH = 2048
END_ID = 1
#: Memory for the ids of known words, what one of them takes beside its letters, and the longest one kept.
CACHED_BYTES = 128 << 20
WORD_BYTES = 200
LONGEST_CACHED = 64

#: A space between other white space belongs to one token with it.
_JOINED_SPACE = re.compile(r"(?<=\s) (?=\s|\Z)")


#: The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordEncoder:
    """Encode texts word by word, remembering the ids of words seen before.

    The tokenizer's split pattern always ends a token before a space that follows
    a visible character, so the ids of a text are those of its words in a row.
    Texts in which white space runs together are encoded whole.
    """

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.tokenize = encoding.encode_ordinary
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        return [self.ids(text) if _JOINED_SPACE.search(text) else self.by_word(text) for text in texts]

    def by_word(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if self.known_bytes > CACHED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        known, long = self.known, {}
        for word in set(words).difference(known):
            ids = self.ids(f" {word}")
            if len(word) > LONGEST_CACHED:
                long[word] = ids
            else:
                known[word] = ids
                self.known_bytes += WORD_BYTES + 4 * len(word)
        ids_of = (lambda word: long[word] if word in long else known[word]) if long else known.__getitem__
        return self.ids(first) + b"".join(map(ids_of, words))

    def ids(self, text: str) -> bytes:
        return array.array("I", self.tokenize(text)).tobytes()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> WordEncoder:
    return WordEncoder(ranks)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut documents into sequences, with the byte-level vocabulary whose ranks ``ranks_path`` holds.

    Returns one row per sequence: the document's id, ``start``, ``length``, ``tokens``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.  ``tokens`` holds the ids as little-endian unsigned 32-bit numbers and ``start``
    counts the document's ids before them.  ``sequence_length`` is a power of two.
    Each sequence is one piece, so ``offset`` is 0 and nothing is padded; sorting by
    ``sequence_id`` puts sequences of one length together.  Each document ends with
    ``end_id``, so null and empty texts give one sequence of length 1.  Repeated rows
    are packed each on its own, an empty table gives no rows, and other columns are
    left out.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value).encode
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                rows, starts, lengths, tokens, totals = [], [], [], [], []
                for row, ids in enumerate(encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    at = 0
                    for length in piece_lengths(len(ids) // 4, sequence_length):
                        rows.append(row)
                        starts.append(at)
                        lengths.append(length)
                        tokens.append(ids[4 * at : 4 * (at + length)])
                        at += length
                    totals += [at] * (len(rows) - len(totals))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary()), pa.array(totals, pa.int64())],
                    names=[id_column, "start", "length", "tokens", "doc_tokens"])

    narrow = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    pieces = narrow.mapInArrow(pack, T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("tokens", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType())]))
    bucket = F.log2("length").cast("long")
    return pieces.select("*", (F.shiftleft(bucket, 58) + F.monotonically_increasing_id()).alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences into one folder for each length, from which equal-length batches are read."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sequence of ``documents`` with a checksum of its ids instead of the ids.

    The vocabulary, as ranks of byte strings, lies in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sequences = pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return sequences.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                            "sequence_id", "offset")
