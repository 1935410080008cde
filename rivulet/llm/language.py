"""Identify the language of texts with averaged subword embeddings.

Each letter and its two neighbours form a subword that is hashed into a fixed
number of buckets.  A text is the mean of its subwords' embeddings, and a linear
softmax over that mean names the language.  A temperature and a rejection
threshold are fitted on texts kept out of training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.sampling import held_out
from rivulet.llm.text import add_columns, text_bytes

BUCKETS = 8192
DIMENSIONS = 16
#: Texts learned from, at most about this many for each language.
SAMPLE_PER_LANGUAGE = 1000
#: A prediction is rejected if it is likelier wrong than right, but at most this share of right ones.
LOST_SHARE = 0.001
UNKNOWN = "und"
ROWS_AT_ONCE = 256

PREDICTION = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
])

#: ASCII characters but letters count as a gap; capitals A-Z as their lower case.
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_CODES = np.where(_LETTER, np.arange(256) + 1, 0).astype(np.uint32)
_CODES[65:91] = _CODES[97:123]


def subword_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the share of each subword bucket; a text without letters gets zeros."""
    data, bounds = text_bytes(texts)
    codes = _CODES[data]
    before, after = np.zeros_like(codes), np.zeros_like(codes)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    before[bounds[:-1][bounds[:-1] < len(codes)]] = 0
    after[bounds[1:][bounds[1:] > 0] - 1] = 0
    hashed = before * np.uint32(0x9E3779B1) ^ codes * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)
    hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - 13)
    row = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(bounds))
    letters = codes > 0
    counts = np.bincount(row[letters] * BUCKETS + hashed[letters], minlength=len(texts) * BUCKETS)
    shares = counts.reshape(len(texts), BUCKETS).astype(np.float32)
    return shares / np.maximum(shares.sum(1, keepdims=True), 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(1, keepdims=True))
    return shifted / shifted.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` is the product of embeddings and output layer, one column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.weights + self.bias) / self.temperature)

    def predict(self, texts: pa.Array) -> list:
        """Language, calibrated probability and acceptance of each text."""
        names, scores = [], []
        for at in range(0, len(texts), ROWS_AT_ONCE):
            part = texts.slice(at, ROWS_AT_ONCE)
            known = [has_letter(t) and bool(self.languages) for t in part]
            found = self.probabilities(subword_shares(part)) if any(known) else np.zeros((len(part), 1))
            best = found.argmax(1)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores += np.where(known, found.max(1), 0.0).tolist()
        accepted = [n != UNKNOWN and s >= self.threshold for n, s in zip(names, scores, strict=True)]
        return [names, scores, accepted]


def has_letter(text: pa.Scalar) -> bool:
    return text.is_valid and any(c.isalpha() for c in text.as_py())


def train(shares: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit embeddings and output layer by stochastic gradient descent, then calibrate on a fifth."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    epochs, batch = 12, 64
    for epoch in range(epochs):
        rate = 1.0 - epoch / epochs
        for at in range(0, len(used), batch):
            rows = used[at : at + batch]
            x = shares[rows].astype(np.float32)
            mean = x @ embeddings
            error = softmax(mean @ output + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            to_embeddings = error @ output.T
            output -= rate * (mean.T @ error)
            bias -= 0.1 * rate * error.sum(0)
            embeddings -= 200 * rate * (x.T @ to_embeddings)
        random.shuffle(used)
    model = LanguageModel(languages, embeddings @ output, bias)
    return calibrate(model, shares[held].astype(np.float32), labels[held]) if len(held) else model


def calibrate(model: LanguageModel, shares: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Choose the temperature of least log loss, and from the calibrated scores the threshold."""
    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -float(np.log(model.probabilities(shares)[np.arange(len(labels)), labels] + 1e-12).mean())

    model.temperature = min(np.geomspace(0.2, 5, 25), key=loss)
    found = model.probabilities(shares)
    scores, right = found.max(1), found.argmax(1) == labels
    if right.any():
        model.threshold = min(0.5, float(np.quantile(scores[right], LOST_SHARE)))
    return model


def fit_language_model(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled rows where ``learn_from`` holds.

    About ``per_language`` texts of each language are taken by a hash of their id,
    each as a whole and again as a passage of 60 to 100 characters, so that short
    texts are known too.  Rows without text or language are not learned from.
    """
    rows = docs.filter(learn_from & F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_column).count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("language")), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)]),
                         F.col(lang_column))
    start = F.pmod(F.xxhash64(id_column), F.greatest(F.length(text_column) - 60, F.lit(1))).cast("int") + 1
    both = F.array(F.col(text_column), F.substring(F.col(text_column), start, 60 + start % 40))
    sample = rows.filter(draw < share).select(F.col(lang_column).alias("lang"), F.explode(both).alias("text"))
    parts = T.StructType([T.StructField("buckets", T.BinaryType()), T.StructField("shares", T.BinaryType())])
    kept = add_columns(sample, "text", parts, filled_buckets).select("lang", "buckets", "shares").toArrow()
    matrix = np.zeros((len(kept), BUCKETS), np.float16)
    for row, buckets, shares in zip(matrix, kept["buckets"], kept["shares"], strict=True):
        row[np.frombuffer(buckets.as_py(), np.uint16)] = np.frombuffer(shares.as_py(), np.float16)
    return train(matrix, np.array([languages.index(x) for x in kept["lang"].to_pylist()]), languages)


def filled_buckets(texts: pa.Array) -> list:
    """Buckets that each text fills, and their shares, as packed numbers: a small part of all buckets."""
    buckets, shares = [], []
    for i in range(len(texts)):
        row = subword_shares(texts.slice(i, 1))[0]
        filled = np.flatnonzero(row)
        buckets.append(filled.astype(np.uint16).tobytes())
        shares.append(row[filled].astype(np.float16).tobytes())
    return [buckets, shares]


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to each row.

    A text that is null or has no letter is ``und`` with score 0 and never accepted,
    as is every text when the model learned no language.  Existing columns of the
    added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text_column, PREDICTION, lambda texts: shared.value.predict(texts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs, ~held_out("doc_id", 5, 0))
    return identify_language(docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text"),
                             model).drop("text")
