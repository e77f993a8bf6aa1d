"""Licence notices in documents, found through their rarest words.

A template is a licence label with the wording of a notice and the key phrase
in it that must stand word for word.  The two words of a phrase that fewest
documents have index it: their places in a document, each moved back by the
word's place in the phrase, meet where the phrase may begin.  The phrase is
verified there, and the wording around it gives the score.  Everything runs in
Spark's own expressions, without a shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What separates words: ASCII characters other than letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    phrase: str
    notice: str


# Phrases that stand for a licence by themselves.
BASE = (
    Template("mit", "under the mit license", "released under the mit license"),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
)
# Further licences, by the wording of their notices.
FURTHER = (
    Template("mit", "the mit license", "released under the mit license"),
    Template("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Template("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Template("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose"),
    Template("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("cc0", "cc0 1 0 universal", "licensed under cc0 1 0 universal"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _SEPARATORS), "")


def word_frequencies(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """How many rows of ``words`` hold each word of a short list."""
    known = F.array(*map(F.lit, vocabulary))
    own = F.array_intersect(F.transform("words", F.lower), known)
    counted = words.select(F.explode(own).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted.collect()}


def _phrase_starts(template: Template, frequency: dict[str, int]) -> Column:
    """Places, from 0, at which the template's phrase stands in ``words``."""
    phrase = template.phrase.split()
    rarest = sorted(set(phrase), key=lambda w: (frequency[w], w))[:2]

    def moved(word: str) -> Column:
        places = F.filter("rare", lambda r: r["word"] == word)
        return F.transform(places, lambda r: r["place"] - phrase.index(word))

    meet = reduce(F.array_intersect, map(moved, rarest))
    whole = F.array(*map(F.lit, phrase))
    return F.filter(
        meet, lambda at: (at >= 0) & (F.transform(F.slice("words", F.greatest(at, F.lit(0)) + 1, len(phrase)), F.lower) == whole)
    )


def _notice_score(template: Template, starts: Column) -> Column:
    """Largest share of the notice's words that stand where they belong around a phrase."""
    notice, phrase = template.notice.split(), template.phrase.split()
    shift = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)

    def share(at: Column) -> Column:
        there = [F.lower(F.get("words", at - shift + i)).eqNullSafe(w).cast("int") for i, w in enumerate(notice)]
        return reduce(lambda a, b: a + b, there) / len(notice)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices of every row.

    ``n_words`` counts the words, ``n_base`` the places of the ``BASE``
    phrases; ``first_word`` and ``last_word`` are the smallest and largest of
    those places, NULL without any.  ``base_labels`` and ``labels`` list the
    licences found by ``BASE`` and by all templates, sorted and joined by
    commas.  ``score`` is the share of the best notice's words found in place,
    0 without one.  NULL and empty texts have no words.
    """
    templates = [*BASE, *FURTHER]
    texts = docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("words"))
    vocabulary = sorted({w for t in templates for w in t.phrase.split()})
    frequency = word_frequencies(texts, vocabulary)
    rare = sorted({w for t in templates for w in sorted(set(t.phrase.split()), key=lambda w: (frequency[w], w))[:2]})
    placed = F.transform("words", lambda w, i: F.when(F.lower(w).isin(rare), F.struct(F.lower(w).alias("word"), i.alias("place"))))
    found = texts.withColumn("rare", F.array_compact(placed)).select(
        "doc_id", "words", F.array(*[_phrase_starts(t, frequency) for t in templates]).alias("starts")
    )

    def labels(count: int) -> Column:
        own = [F.when(F.size(F.col("starts")[i]) > 0, F.lit(t.label)) for i, t in enumerate(templates[:count])]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*own)))), ",")

    base = F.flatten(F.slice("starts", 1, len(BASE)))
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        labels(len(BASE)).alias("base_labels"),
        labels(len(templates)).alias("labels"),
        F.greatest(*[_notice_score(t, F.col("starts")[i]) for i, t in enumerate(templates)]).alias("score"),
    )
