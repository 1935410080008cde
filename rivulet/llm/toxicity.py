"""Score toxicity with a classifier learned from toxic and unlabelled texts alone.

Clean texts are rarely confirmed by hand, so the classifier sees only confirmed
toxic texts and unlabelled ones.  The share of toxic texts (the class prior)
turns both into an unbiased estimate of the risk, whose part for clean texts is
kept from falling below zero (Kiryo et al., 2017).

A text is described by its words and by how many different words begin alike, so
that an insult is known in all its inflections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.sampling import held_out
from rivulet.llm.text import NOT_ALPHANUMERIC, add_columns, hashed_words, mixed

BITS = 21
#: Bytes of a word that count as its stem, and how many words of a text share one.
STEMS = (4, 6, 8)
SHARED_BY = (1, 2, 3)
#: Texts learned from, at most about this many of each kind.
TOXIC_SAMPLE = 2000
UNLABELLED_SAMPLE = 7000
#: A trait is used if this many toxic texts have it and its share among them exceeds that
#: among unlabelled texts by so many standard errors; of these, the clearest ones.
LEAST_TEXTS = 4
LEAST_ERRORS = 5.0
TRAITS = 200
STEPS = 300
#: Keeps the weight of a trait that only toxic texts have from growing without end.
SHRINKAGE = 1e-3
THRESHOLD = 0.7


def traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words and shared stems, and the text each belongs to."""
    words = hashed_words(texts, NOT_ALPHANUMERIC)
    text = words.row_of_word()
    _, first = np.unique(mixed(words.hashes ^ mixed(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    text, starts, sizes = text[first], words.starts[first], (words.ends - words.starts)[first]
    found, texts_of = [words.hashes[first]], [text]
    letters = np.zeros((len(first), max(STEMS)), np.uint8)
    for i in range(max(STEMS)):
        letters[:, i] = words.data[np.minimum(starts + i, len(words.data) - 1)] if len(first) else 0
    letters[(letters >= 65) & (letters <= 90)] += 32
    for stem in STEMS:
        long = sizes > stem
        begins = mixed(letters[long].view("<u8").ravel() & np.uint64((1 << 8 * stem) - 1))
        keys, count = np.unique(text[long].astype(np.uint64) << np.uint64(40) | begins >> np.uint64(24), return_counts=True)
        for least in SHARED_BY:
            some = keys[count >= least]
            found.append(mixed((some << np.uint64(24)) + np.uint64(16 * stem + least)))
            texts_of.append((some >> np.uint64(40)).astype(np.int64))
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(texts_of)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> list:
        found, text = traits(texts)
        return [sigmoid(np.bincount(text, self.weights[found], len(texts)) + self.bias)]


def telling(found: np.ndarray, toxic: np.ndarray, count: int, total: int) -> np.ndarray:
    """Traits that are clearly more common among ``count`` toxic texts than among all others of ``total``."""
    among_toxic = np.bincount(found[toxic], minlength=1 << BITS)
    among_others = np.bincount(found[~toxic], minlength=1 << BITS)
    share = (among_toxic + among_others) / total
    error = np.sqrt(share * (1 - share) * (1 / count + 1 / max(total - count, 1)) + 1e-12)
    errors = (among_toxic / count - among_others / max(total - count, 1)) / error
    errors[among_toxic < LEAST_TEXTS] = 0
    best = np.argsort(-errors, kind="stable")[:TRAITS]
    return best[errors[best] > LEAST_ERRORS]


def train(found: np.ndarray, text: np.ndarray, toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise the non-negative risk of a logistic model over the telling traits, by Adam.

    ``toxic`` tells the confirmed toxic texts from a sample of all texts, toxic ones included.
    """
    columns = telling(found, toxic[text], int(toxic.sum()), len(toxic))
    index = np.full(1 << BITS, -1)
    index[columns] = np.arange(len(columns))
    kept = index[found] >= 0
    found, text = index[found[kept]], text[kept]
    weights, bias = np.zeros(len(columns)), float(np.log(prior / (1 - prior)))
    momentum, scale = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    is_toxic = toxic / max(toxic.sum(), 1)
    unlabelled = ~toxic / max((~toxic).sum(), 1)
    for step in range(1, STEPS + 1):
        score = sigmoid(np.bincount(text, weights[found], len(toxic)) + bias)
        as_clean = -np.log1p(-np.minimum(score, 1 - 1e-9))
        clean_risk = (unlabelled * as_clean).sum() - prior * (is_toxic * as_clean).sum()
        of_clean = (unlabelled - prior * is_toxic) * score
        slope = prior * is_toxic * (score - 1) + of_clean if clean_risk >= 0 else -of_clean
        gradient = np.append(np.bincount(found, slope[text], len(columns)) + SHRINKAGE * prior * weights, slope.sum())
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        change = 0.1 * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        weights -= change[:-1]
        bias -= change[-1]
    whole = np.zeros(1 << BITS)
    whole[columns] = weights
    return ToxicityModel(whole, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id",
                 text_column: str = "text", toxic_column: str = "toxic") -> ToxicityModel:
    """Learn from the rows of both tables where ``learn_from``, a condition on the id, holds.

    About TOXIC_SAMPLE confirmed toxic texts and UNLABELLED_SAMPLE of all texts are taken by
    a hash of their id.  Labels of clean texts serve only to estimate the class prior.
    Without a confirmed toxic text every score is about 0.
    """
    known = labels.filter(learn_from & F.col(toxic_column).isNotNull()).groupBy(id_column).agg(
        F.max(toxic_column).alias("toxic"))
    labelled, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel(np.zeros(1 << BITS), -30.0)
    ids = docs.filter(learn_from).select(id_column)
    total = max(1, ids.count())

    def drawn(name: str, share: float) -> Column:
        return F.pmod(F.xxhash64(F.col(id_column), F.lit(name)), F.lit(1_000_000)) / 1_000_000 < share

    # The class prior holds for all texts, so the unlabelled ones are drawn from all, toxic ones included.
    chosen = ids.filter(drawn("unlabelled", UNLABELLED_SAMPLE / total)).withColumn("is_toxic", F.lit(False)).union(
        known.filter((F.col("toxic") == 1) & drawn("toxic", TOXIC_SAMPLE / toxic)).select(id_column, F.lit(True))).distinct()
    # At most about TOXIC_SAMPLE + UNLABELLED_SAMPLE ids, so every task can hold them.
    sample = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column).select("is_toxic", "text")
    found = add_columns(sample, "text", T.StructType([T.StructField("traits", T.BinaryType())]), lambda texts: [
        [traits(texts.slice(i, 1))[0].astype(np.uint32).tobytes() for i in range(len(texts))]])
    kept = found.select("is_toxic", "traits").toArrow()
    sets = kept["traits"].to_pylist()
    every = np.frombuffer(b"".join(sets), np.uint32).astype(np.int64)
    return train(every, np.repeat(np.arange(len(sets)), [len(x) // 4 for x in sets]), kept["is_toxic"].to_numpy(),
                 min(toxic / labelled, 0.95))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the likelihood from 0 to 1 that a text is toxic, to each row.

    Null and empty texts get the score of a text without telling words, equal texts get
    equal scores, and an empty table stays empty.  An existing ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text_column, T.StructType([T.StructField("score", T.DoubleType())]),
                       lambda texts: shared.value.score(texts))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    test = held_out("doc_id", 3, 1)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~test)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", test.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
