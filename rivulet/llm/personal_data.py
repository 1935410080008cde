"""Find and redact personal data: proposed spans judged by boosted trees.

Fixed formats (e-mail and IP addresses, card and international phone numbers)
always count.  Wider generators propose further, overlapping spans: numbers
written without country code, identity numbers, bank accounts, spelled-out
e-mail addresses.  Boosted trees weigh each span's format and the words before
it, and a threshold on their calibrated score selects what is redacted.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.boosting import BoostedTrees, train
from rivulet.llm.text import add_columns

BASE_KINDS = ["email", "ip", "card", "phone"]
THRESHOLD = 0.9
CONTEXT = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBERS = re.compile(r"[0-9+(][0-9\x20().+-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPELLED = re.compile(r"[\[({]\x20?(?:at|AT)\x20?[\])}]\x20?[A-Za-z0-9-]++"
                      r"(?:\x20?(?:\.|[\[({]\x20?(?:dot|DOT)\x20?[\])}])\x20?[A-Za-z0-9-]++)++")
_GROUPED = re.compile(r"(?<![0-9.+-])\(?[0-9]{2,4}+\)?(?:[\x20.-]{1,2}+[0-9]{2,5}+){2,4}+(?![0-9])")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

_FOR_PEOPLE = re.compile(r"(?i)phone|tel|call|mobile|fax|contact|ssn|social|passport|iban|account|mail|reach|card")
_FOR_THINGS = re.compile(r"(?i)version|order|isbn|invoice|ref|item|part|page|date|price|total|no\.|serial|score")

SPAN = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("kind_rank", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("score", T.DoubleType())])
FOUND = T.StructType([T.StructField("personal_data", T.ArrayType(SPAN))])


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def local_part(text: str, end: int, least: int) -> int:
    """Where the run of address characters before ``end`` starts, ``least`` at the earliest."""
    while end > least and text[end - 1] in _LOCAL:
        end -= 1
    return end


def fixed_formats(text: str, numbers: list[re.Match]) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of all spans in the base formats, leftmost and not overlapping within a kind."""
    least = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = local_part(text, domain.start(), least)
        if start < domain.start():
            yield "email", start, domain.end()
            least = domain.end()
    for run in numbers:
        for m in _IP.finditer(text, run.start(), run.end()):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                yield "ip", *m.span()
        for m in _CARD.finditer(text, run.start(), run.end()):
            digits = digits_of(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
        for m in _PHONE.finditer(text, run.start(), run.end()):
            if 10 <= len(digits_of(m[0])) <= 15:
                yield "phone", *m.span()


def proposals(text: str, numbers: list[re.Match]) -> Iterator[tuple[str, int, int]]:
    """Further spans that may be personal data; most are not."""
    for run in numbers:
        for m in _GROUPED.finditer(text, run.start(), run.end()):
            yield "identity" if re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", m[0]) else "local-phone", *m.span()
    for m in _ACCOUNT.finditer(text):
        yield "account", *m.span()
    for m in _SPELLED.finditer(text):
        end = m.start() - (text[m.start() - 1 : m.start()] == " ")
        start = local_part(text, end, 0)
        if start < end:
            yield "spelled-email", start, m.end()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and its surroundings."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    digits, groups = digits_of(span), re.findall(r"[0-9]+", span)
    return [["identity", "local-phone", "account", "spelled-email"].index(kind), len(span), len(digits), len(groups),
            len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0, span.count("."), span.count("-"),
            span.count(" "), "(" in span, account_checks(span) if kind == "account" else 0,
            before[-1:].isalnum(), text[end : end + 1].isalnum(), before[-1:] in ("$", "€", "£", "#"),
            bool(_FOR_PEOPLE.search(before)), bool(_FOR_THINGS.search(before))]


def account_checks(span: str) -> bool:
    """Whether an account number passes its remainder check."""
    moved = span.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


def example(draw: random.Random) -> tuple[str, bool]:
    """A made-up text with one number or address in it, and whether that is personal."""
    def n(count: int) -> str:
        return "".join(draw.choices("0123456789", k=count))

    account = "DE00" + n(18)
    check = 98 - int(account[4:] + "131400") % 97
    name = "".join(draw.choices("abcdefghijklmnoprstuvw", k=6))
    personal = [f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}", f"{n(3)}.{n(3)}.{n(4)}", f"{n(3)}-{n(2)}-{n(4)}",
                f"DE{check:02d}{account[4:]}", f"{name} [at] {name[::-1]} [dot] com", f"{name}(at){name[::-1]}.org"]
    other = [f"20{n(2)}-{n(2)}-{n(2)}", f"{n(2)}.{n(2)}.20{n(2)}", f"{n(2)} {n(3)} {n(3)}", f"{n(4)} {n(4)} {n(4)}",
             f"{n(2)}-{n(3)}-{n(5)}-{n(2)}", f"AB{n(2)} {n(4)} {n(4)} {n(4)}", f"{n(2)} {n(2)} {n(2)} {n(2)}"]
    is_personal = draw.random() < 0.5
    people = ["phone: ", "call me at ", "tel ", "SSN ", "IBAN ", "contact "]
    things = ["order ", "version ", "invoice no. ", "ISBN ", "total $", "date "]
    cue = draw.choice(people if is_personal else things) if draw.random() < 0.4 else " ".join(["word", name]) + " "
    return f"some text {cue}{draw.choice(personal if is_personal else other)} and more", is_personal


@lru_cache
def span_model(examples: int = 4000) -> BoostedTrees:
    """Trees trained on made-up texts, whose labels are certain."""
    draw = random.Random(0)
    rows, labels = [], []
    while len(labels) < examples:
        text, is_personal = example(draw)
        for span in proposals(text, list(_NUMBERS.finditer(text))):
            rows.append(features(text, *span))
            labels.append(is_personal)
    return train(np.array(rows, float), np.array(labels, float))


def find_in(texts: list[str], model: BoostedTrees) -> list[list[dict]]:
    """Spans of each text by start, then kind: all fixed formats, and the proposals that the trees select."""
    found, open_spans, rows = [], [], []
    for at, text in enumerate(texts):
        numbers = list(_NUMBERS.finditer(text))
        base = sorted(fixed_formats(text, numbers), key=lambda s: s[1])
        found.append([(start, BASE_KINDS.index(kind), end, kind, 1.0) for kind, start, end in base])
        reach = np.maximum.accumulate([end for _, _, end in base]) if base else []
        starts = np.array([start for _, start, _ in base])
        for kind, start, end in proposals(text, numbers):
            before = np.searchsorted(starts, end)
            if not before or reach[before - 1] <= start:
                open_spans.append((at, start, end, kind))
                rows.append(features(text, kind, start, end))
    scores = model.probability(np.array(rows, float)) if rows else []
    taken: dict[int, int] = {}
    for (at, start, end, kind), score in sorted(zip(open_spans, scores, strict=True), key=lambda x: x[0][:2]):
        if score >= THRESHOLD and start >= taken.get(at, 0):
            found[at].append((start, len(BASE_KINDS), end, kind, float(score)))
            taken[at] = end
    return [[dict(zip(SPAN.names, span, strict=True)) for span in sorted(spans)] for spans in found]


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of spans (``start``, ``end``, ``kind``, ``score``), to each row.

    Places count characters, the end exclusive.  Null and empty texts have no spans; an
    existing ``personal_data`` is replaced.
    """
    model = span_model()
    return add_columns(docs, text_column, FOUND,
                       lambda texts: [find_in([t or "" for t in texts.to_pylist()], model)])


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, such as ``<email>``; null stays null."""
    model = span_model()

    def replaced(texts: pa.Array) -> list:
        whole = texts.to_pylist()
        return [[t and without_spans(t, spans)
                 for t, spans in zip(whole, find_in([t or "" for t in whole], model), strict=True)]]

    field = T.StructField(text_column, T.StringType())
    return add_columns(docs, text_column, T.StructType([field]), replaced).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def without_spans(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s["kind_rank"] < len(BASE_KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("personal_data")).alias("spans"))
