"""Detect licences by a positional index of their rarest words.

Each licence notice is filed under the words that the fewest documents have.
Where a document has such a word, the word's place in the notice says where the
notice would start.  Starts on which several rare words agree are compared with
the notice word by word, and its mandatory phrases must stand there, not as the
beginning of another licence's name.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import NOT_ALPHANUMERIC, HashedWords, add_columns, hashed_words

#: Phrases that name a licence wherever they stand, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, wording of a common notice, and the phrases that it must contain.
NOTICES = [
    ("mit", "Released under the MIT License.", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction",
     ["permission is hereby granted free of charge"]),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License.", ["apache license"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3.", ["general public license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", ["gnu general public license"]),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3.",
     ["affero general public license"]),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation",
     ["affero general public license"]),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation", ["lesser general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ["permission to use copy modify"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     ["mozilla public license"]),
    ("unlicense", "This is free and unencumbered software released into the public domain.",
     ["free and unencumbered software"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", ["cc by nc"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", ["cc by sa"]),
    ("cc-by", "Licensed under CC BY 4.0.", ["cc by"]),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution"]),
    ("cc0", "Licensed under CC0 1.0.", ["cc0"]),
    ("cc0", "has waived all copyright and related or neighboring rights to",
     ["waived all copyright and related or neighboring rights"]),
]
#: Longer phrases that name another licence than the mandatory phrase they begin with.
OTHER_FORMS = {"cc by": ["cc by nc", "cc by sa", "cc by nd"]}
RARE_WORDS = 4
#: Rare words that must agree on where a notice starts, and share of its words that must match there.
AGREEING = 2
LEAST_SHARE = 0.5

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("phrase_starts", T.ArrayType(T.LongType())),
    T.StructField("phrase_labels", T.ArrayType(T.StringType())),
    T.StructField("licences", T.ArrayType(T.StringType())), T.StructField("score", T.DoubleType()),
])


def hashes(text: str) -> np.ndarray:
    return hashed_words(pa.array([text]), NOT_ALPHANUMERIC).hashes


def places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand one after the other."""
    at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else []
    return np.array([i for i in at if (words[i : i + len(phrase)] == phrase).all()], np.int64)


def notice_words() -> np.ndarray:
    return np.unique(np.concatenate([hashes(text) for _, text, _ in NOTICES]))


def document_counts(docs: DataFrame, vocabulary: np.ndarray, text_column: str) -> np.ndarray:
    """In how many documents each word of a fixed vocabulary occurs."""
    def count(texts: pa.Array) -> list:
        words = hashed_words(texts, NOT_ALPHANUMERIC)
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        known = vocabulary[at] == words.hashes
        seen = np.unique(words.row_of_word()[known] * len(vocabulary) + at[known])
        # One row of the slice carries its counts.
        counts = np.bincount(seen % len(vocabulary), minlength=len(vocabulary)).tolist()
        return [[counts] + [None] * (len(texts) - 1)]

    found = add_columns(docs.select(docs[f"`{text_column}`"].alias("text")), "text",
                        T.StructType([T.StructField("counts", T.ArrayType(T.LongType()))]), count)
    totals = found.filter("counts IS NOT NULL").select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col")).collect()
    counts = np.zeros(len(vocabulary), np.int64)
    for place, total in totals:
        counts[place] = total
    return counts


@dataclass
class NoticeIndex:
    """For each rare word, the notices that have it and its place in them."""

    postings: dict[int, list[tuple[int, int]]]

    @classmethod
    def build(cls, vocabulary: np.ndarray, counts: np.ndarray) -> NoticeIndex:
        frequency = dict(zip(vocabulary.tolist(), counts.tolist(), strict=True))
        postings = defaultdict(list)
        for notice, (_, text, _) in enumerate(NOTICES):
            words = hashes(text).tolist()
            for word in sorted(set(words), key=lambda w: (frequency[w], w))[:RARE_WORDS]:
                postings[word] += [(notice, place) for place, w in enumerate(words) if w == word]
        return cls(dict(postings))

    def find(self, texts: pa.Array) -> list:
        words = hashed_words(texts, NOT_ALPHANUMERIC)
        keys = np.array(sorted(self.postings), np.uint64)
        phrases = [(hashes(phrase), label) for phrase, label in PHRASES.items()]
        notices = [(label, hashes(text), [hashes(p) for p in needed],
                    [hashes(other) for p in needed for other in OTHER_FORMS.get(p, [])])
                   for label, text, needed in NOTICES]
        wanted = np.unique(np.concatenate([keys, *[phrase[:1] for phrase, _ in phrases]]))
        at = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)] == words.hashes)
        hits = np.searchsorted(at, words.rows)
        out = [self.in_text(words, row, at[a:b], phrases, notices) if a < b else ([], [], [], 0.0)
               for row, (a, b) in enumerate(zip(hits[:-1], hits[1:], strict=True))]
        return [words.counts, *map(list, zip(*out, strict=True))]

    def in_text(self, words: HashedWords, row: int, at: np.ndarray, phrases: list, notices: list) -> tuple:
        """Phrase starts and labels, all labels, and the best matching share, from the places of telling words."""
        first, last = words.rows[row], words.rows[row + 1]
        own = words.hashes[first:last]
        starts, labels, found, score = [], set(), set(), 0.0
        for phrase, label in phrases:
            here = [int(i - first) for i in at[words.hashes[at] == phrase[0]]
                    if (own[i - first : i - first + len(phrase)].tolist() == phrase.tolist())]
            if here:
                starts += here
                labels.add(label)
                score = 1.0
        votes = defaultdict(set)
        for i in at:
            word = int(words.hashes[i])
            for notice, place in self.postings.get(word, []):
                votes[notice, int(i - first) - place].add(word)
        for (notice, start), agreeing in votes.items():
            label, expected, needed, others = notices[notice]
            if len(agreeing) < AGREEING:
                continue
            begin = max(start, 0)
            there = own[begin : start + len(expected)]
            share = float((there == expected[begin - start :][: len(there)]).sum() / len(expected))
            if (share >= LEAST_SHARE and all(len(places(there, phrase)) for phrase in needed)
                    and not any(len(places(there, phrase)) for phrase in others)):
                found.add(label)
                score = max(score, share)
        return sorted(starts), sorted(labels), sorted(labels | found), score


def find_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``phrase_starts``, ``phrase_labels``, ``licences`` and ``score`` to each row.

    ``phrase_starts`` are the places (words from 0) of the fixed PHRASES, ``licences``
    all labels found, and ``score`` the largest share of a notice's words that match, 1
    for a phrase.  Null, empty and wordless texts have no licence and score 0.  Existing
    columns of the added names are replaced.  How many documents have each notice word
    is counted over all of ``docs`` first.
    """
    vocabulary = notice_words()
    index = NoticeIndex.build(vocabulary, document_counts(docs, vocabulary, text_column))
    return add_columns(docs, text_column, FOUND, index.find)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licences of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licences(docs).select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("licences", ",").alias("labels"), "score")
