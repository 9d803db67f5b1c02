"""License notices in documents, by phrases and by set similarity with notice templates.

A block of text matches a template if it holds at least ``CONTAINMENT`` of the template's distinct
words. Blocks are all lines and, as notices are often wrapped, all runs of ``ROOM`` times as many
words as the template has, whatever lines they cross; the room is for comment marks and tags.

A matching block must hold one of the template's rarest words, as many as may be missing plus one,
so only those with one of these are compared. How rare a word is comes from counts over all
documents. Of these rare words, the position of the first one that a block holds bounds how many
it can hold in all, and so does its number of words; what passes is intersected exactly. Runs are
looked for in overlapping stretches of the text, so that each lies whole in one of them.

All steps are Spark SQL expressions and joins. Words are lower-cased A-Z, digits and non-ASCII
characters. Null and empty texts have no words and no labels. Documents without an id are one
document. Repeated rows are kept, with the labels of their id.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.9
ROOM = 2

# Phrases that give a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label and text of common notices.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License"),
)

_OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The words of a text, with one space before, between and after them."""
    lower = F.translate(text, _UPPER, _LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _OTHER + "+", " ")


def count_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _any_of(phrases: list[str]) -> str:
    """A pattern for any of the phrases in spaced words, without the spaces around them."""
    return "(?<= )(" + "|".join(map(re.escape, phrases)) + ")(?= )"


def _anywhere(phrases: list[str]) -> str:
    """A pattern for any of the phrases in a text as it was written."""
    spread = "|".join((_OTHER + "+").join(map(re.escape, p.split())) for p in phrases)
    return f"(?i)(?:^|{_OTHER})(?:{spread})(?!{_WORD})"


def template_words(text: str) -> list[str]:
    return re.findall(_WORD + "+", text.lower())


def template_prefixes(docs: DataFrame, templates: tuple = TEMPLATES,
                      containment: float = CONTAINMENT) -> list[tuple]:
    """(word, label, all words, place, least, width) for the rarest words of each template.

    A matching block holds ``least`` of the template's words, so it holds one of these. How rare
    a word is in ``docs`` (id, text) is counted over all of them; ``words`` start with the
    rarest and ``place`` is that of ``word``. ``width`` is the length of a run across lines.
    """
    known = [(label, template_words(text)) for label, text in templates]
    every = sorted({w for _, words in known for w in words})
    # Counts of template words only: their number is that of the templates, not of the documents.
    counts = dict(docs.select(F.explode(F.split("text", _OTHER + "+")).alias("word"))
                  .select(F.lower("word").alias("word")).where(F.col("word").isin(every))
                  .groupBy("word").count().collect())
    found = []
    for label, words in known:
        width = ROOM * len(words)
        words = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        least = math.ceil(containment * len(words) - 1e-9)
        found += [(word, label, words, place, least, width)
                  for place, word in enumerate(words[:len(words) - least + 1])]
    return found


def match_templates(blocks: DataFrame, prefixes: list[tuple]) -> DataFrame:
    """Documents with matching ``blocks``: ``found`` labels and the best ``share``.

    A block (id, block, crosses) is a line, or a stretch that crosses lines and is searched for
    runs of each template's width.
    """
    rare = _any_of(sorted({p[0] for p in prefixes}))
    table = blocks.sparkSession.createDataFrame(
        prefixes, "word string, label string, words array<string>, place int, least int, width int")
    candidates = (blocks.select("id", "crosses", spaced_words(F.col("block")).alias("block"))
                  .select("id", "crosses", "block", F.explode(F.array_distinct(
                      F.regexp_extract_all("block", F.lit(rare), F.lit(1)))).alias("word"))
                  .join(F.broadcast(table), "word")
                  .where((count_spaces(F.col("block")) - 1 >= F.col("least"))
                         & (F.size("words") - F.col("place") >= F.col("least")))
                  .withColumn("held", F.split(F.trim("block"), " "))
                  .where(F.size(F.array_intersect("words", "held")) >= F.col("least")))
    runs = F.sequence(F.lit(1), F.greatest(F.size("held") - F.col("width"), F.lit(0)) + 1)
    best = F.array_max(F.transform(runs, lambda i: F.size(
        F.array_intersect("words", F.slice("held", i, F.col("width"))))))
    shared = F.when(F.col("crosses"), best).otherwise(F.size(F.array_intersect("words", "held")))
    return (candidates.withColumn("shared", shared).where("shared >= least")
            .groupBy("id").agg(F.collect_set("label").alias("found"),
                               F.max(F.col("shared") / F.size("words")).alias("share")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple = TEMPLATES) -> DataFrame:
    """One row per document: places of the phrases, all labels and a ``score`` from 0 to 1.

    ``first_word`` and ``last_word`` are the first and last word at which a phrase starts. The
    score is 1 with a phrase, else the largest share of a matching template's words.
    """
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    prefixes = template_prefixes(docs, templates)
    rare, phrases = sorted({p[0] for p in prefixes}), list(PHRASES)

    # One search finds the texts with a phrase or a rare word; only these are looked at closely.
    text, has_rare = F.col("marked"), _anywhere(rare)
    parts = docs.select(
        "id", F.split("text", _OTHER + "+").alias("parts"),
        F.when(F.col("text").rlike(_anywhere(phrases + rare)), F.col("text")).alias("marked"))
    ends = [F.when(F.element_at("parts", i) == "", 1).otherwise(0) for i in (1, -1)]
    reach = max((p[-1] for p in prefixes), default=1)
    stretches = F.transform(F.sequence(F.lit(1), F.size("parts"), F.lit(reach)),
                            lambda i: F.array_join(F.slice("parts", i, 2 * reach), " "))
    n_words = F.greatest(F.size("parts") - ends[0] - ends[1], F.lit(0)).cast("long")
    phrase = _any_of(phrases)
    words = parts.select(
        "id", F.coalesce(n_words, F.lit(0)).alias("n_words"), F.lit(phrase).alias("phrase"),
        F.when(text.rlike(_anywhere(phrases)), spaced_words(text)).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(has_rare)).alias("lines"),
        F.when(F.contains(text, F.lit("\n")),
               F.filter(stretches, lambda x: x.rlike(has_rare))).alias("stretches"))
    before_first = F.expr("left(words, regexp_instr(words, phrase) - 1)")
    before_last = F.regexp_extract("words", "(?s)^(.*)" + phrase, 1)
    base = F.array_compact(F.array(*[
        F.when(F.contains("words", F.lit(f" {p} ")), label) for p, label in PHRASES.items()]))
    none = F.array().cast("array<string>")
    measured = words.select(
        "id", "n_words", "lines", "stretches",
        F.coalesce(F.regexp_count("words", F.lit(phrase)), F.lit(0)).cast("long").alias("n_base"),
        (count_spaces(before_first) - 1).alias("first_word"),
        (count_spaces(before_last) - 1).alias("last_word"),
        F.when(F.col("words").isNull(), none).otherwise(base).alias("base")).checkpoint()

    lines, crossing = (measured.select("id", F.explode(c).alias("block"), F.lit(x).alias("crosses"))
                       for c, x in (("lines", False), ("stretches", True)))
    matched = match_templates(lines.union(crossing), prefixes).withColumnRenamed("id", "match_id")
    joined = measured.join(matched, F.col("id").eqNullSafe(F.col("match_id")), "left")
    labels = F.array_distinct(F.concat("base", F.coalesce("found", none)))
    return joined.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
