"""Phrase mining, source mixing and ranked search against plain versions.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm import collocations, mixing, search

SCHEMA = "doc_id long, text string, lang string, source string, row int, score string, count int, part int, `group` int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def odd_rows():
    draw = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma,", "delta.", "été", "x", "a b", "\tstone", "river\n", "New York"]
    texts = [None, "", "  ", "...", "New York", "new  york", " ".join(draw.choices(vocabulary, k=20_000))]
    texts += [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(60)]
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "ab", ""][i % 5], 1, "kept", 2, 3, 4)
            for i, t in enumerate(texts)]
    return rows + [(100 + i, "the same text in many copies", "en", "a", 1, "", 1, 1, 1) for i in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def plain_collocations(rows, least, top, longest):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1)
                                        for i in range(len(words) - k + 1))
    out = []
    for lang, count in found.items():
        candidates = [p for p in count if len(p) > 1 and count[p] >= least]
        held = {p[i : i + k] for p in candidates for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if 100 * count[p] >= 50 * count[p[i : i + k]]}
        scored = []
        for p in set(candidates) - held:
            value, _, left, right = min((10**6 * count[p] ** 2 // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-value, -count[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -value)
                for i, (value, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(3, 2000), (2, 5), (5, 40)])
def test_collocations_equal_a_plain_count(spark, docs, longest, top):
    mined = collocations.mine_collocations(docs, longest=longest, least=4, top=top)
    expected = plain_collocations([(r[1], r[2]) for r in odd_rows()], 4, top, longest)
    assert sorted(tuple(r)[:8] for r in mined.collect()) == expected
    assert len(expected) > 10


def test_colliding_fingerprints_do_not_add_up(spark, docs, monkeypatch):
    expected = sorted(map(tuple, collocations.mine_collocations(docs, least=4).drop("seen_in").collect()))
    monkeypatch.setattr(collocations, "fingerprints", lambda words, width, salt, real=collocations.fingerprints: (
        (found := real(words, width, salt))[0] >> 61 << 61, found[1]))
    assert sorted(map(tuple, collocations.mine_collocations(docs, least=4).drop("seen_in").collect())) == expected


def test_phrase_is_seen_in_a_text_that_has_it(spark, docs):
    texts = {r[0]: (r[1] or "").translate(LOWER) for r in odd_rows()}
    for row in collocations.mine_collocations(docs, least=4).collect():
        assert re.search(re.escape(row.phrase).replace(r"\ ", r"[ \t]+"), texts[row.seen_in])


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**13
    counted = spark.createDataFrame([("en", "", 3 * big, None), ("en", "a", big + 7, None), ("en", "b", big + 1, None),
                                     ("en", "a b", big - 3, 1)], "`group` string, phrase string, count long, seen_in long")
    row = collocations.score_phrases(counted).first()
    assert row.score == 10**6 * (big - 3) ** 2 // ((big + 7) * (big + 1))


def test_no_texts_have_no_phrases(spark, docs):
    assert collocations.mine_collocations(docs.limit(0)).collect() == []
    assert collocations.mine_collocations(docs.withColumn("text", F.lit(None).cast("string"))).collect() == []


def mixed_documents(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return mixing.document_mix(spark, str(tmp_path)).toPandas()


def plain_targets(sizes, weights, repeats=3):
    """Fill sources by weight, one after another reaching its limit."""
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > repeats * sizes[s]}
        for s in full or open_:
            target[s] = repeats * sizes[s] if full else weights[s] * level
        left -= sum(repeats * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_reaches_its_targets(spark, tmp_path):
    rows = odd_rows() + [(200, "tiny", "en", "c", 1, "", 1, 1, 1), (None, "no id at all", "en", "d", 1, "", 1, 1, 1)]
    mix = mixed_documents(spark, tmp_path / "one", rows)
    assert len(mix) == len(rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    names = sorted({s for s in source.values() if s is not None}) + [None]
    sizes = {s: sum(size[i] for i in source if source[i] == s) for s in names}
    expected = plain_targets(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(names)})
    taken = Counter()
    for row in mix.itertuples():
        key = None if math.isnan(row.doc_id) else int(row.doc_id)
        assert row.size == size[key] and row.source_size == sizes[source[key]] and row.taken <= 3 * row.size
        assert row.target == pytest.approx(expected[source[key]])
        taken[source[key]] += row.taken
    assert any(expected[s] == 3 * sizes[s] for s in names)
    for s in names:
        assert taken[s] == math.floor(expected[s] + 1e-6)
    again = mixed_documents(spark, tmp_path / "two", list(reversed(rows)))
    assert sorted(mix.fillna(-1).itertuples(index=False)) == sorted(again.fillna(-1).itertuples(index=False))


def test_every_stretch_of_a_mix_is_close_to_the_weights(spark):
    docs = spark.range(3000).select(F.col("id").alias("row"), "id", (F.col("id") % 3).alias("source_id"), F.lit(100).cast("long").alias("size"))
    sources = spark.createDataFrame([(0, 100_000, 5), (1, 100_000, 2), (2, 100_000, 1)], "source_id long, source_size long, weight int")
    pieces = mixing.mix_sources(docs, mixing.with_targets(sources)).toPandas()
    pieces["source"] = pieces["row"] % 3
    assert pieces["length"].sum() == pytest.approx(300_000, abs=3)
    for _, stretch in pieces.groupby(pieces["slot"] // 400):
        share = stretch.groupby("source")["length"].sum() / stretch["length"].sum()
        if stretch["slot"].nunique() == 400:
            assert share.tolist() == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)
    # A document's pieces cover it evenly: each of its words is taken as often as any other, give or take one.
    for _, one in list(pieces.groupby("row"))[:50]:
        cover = Counter(w for p in one.itertuples() for w in range(p.first, p.first + p.length))
        assert max(cover.values()) <= 3


def test_nothing_to_mix(spark, tmp_path):
    assert len(mixed_documents(spark, tmp_path / "none", [])) == 0
    empty = mixed_documents(spark, tmp_path / "empty", [(1, None, "en", "a", 1, "", 1, 1, 1), (2, " ", "en", None, 1, "", 1, 1, 1)])
    assert empty[["size", "target", "taken"]].sum().tolist() == [0, 0, 0]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_ranking(rows, items, top=10):
    bags = {i: Counter(terms(t)) for i, t in rows}
    sizes = {i: sum(b.values()) for i, b in bags.items()}
    documents, words = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    out = []
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            holders = [i for i, b in bags.items() if term in b]
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(holders) + 1)))
            for i in holders:
                norm = 25 + 75 * sizes[i] * documents // words
                scores[i] += weight * (10**9 * bags[i][term] // (1000 * bags[i][term] + 8 * norm))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:top]
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [2000, 2])
def test_rankings_equal_a_plain_search(spark, docs, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(search, "SCORED", 64)
    items = [("1", "New York, alpha ALPHA stone"), ("2", "the same copies"), ("3", None), ("4", "..."), ("5", "unknown"),
             ("6", "été river beta x"), (None, "york")]
    found = search.rank_documents(docs, spark.createDataFrame(items * 2, "item_id string, text string"))
    expected = plain_ranking([(r[0], r[1]) for r in odd_rows()], items)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert [r[2] for r in expected if r[0] == "2"] != []


def test_search_without_documents_or_queries(spark, docs):
    items = spark.createDataFrame([("1", "alpha")], "item_id string, text string")
    assert search.rank_documents(docs.limit(0), items).collect() == []
    assert search.rank_documents(docs, items.limit(0)).collect() == []
