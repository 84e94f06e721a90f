"""Finding licence notices in texts with a trained paragraph classifier.

Every paragraph is cut into short windows of words.  A
multinomial logistic regression names the licence family of each window, or none, by the
words and word pairs that it shares with known notices and with sentences that resemble
them.  Its least certainty is set so that ordinary text hardly ever passes.  A named family is confirmed if the window shares enough word pairs with one of the
family's known notices.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.common import saved

NONE = "none"
#: How licence families are announced.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS."),
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("bsd", "Licensed under the BSD 3-Clause License."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    ("public-domain", "This work has been dedicated to the public domain under CC0 1.0 Universal."),
    ("apache-2.0", "Released under Apache 2.0."),
    ("apache-2.0", "Apache-2.0"),
    ("mit", "Distributed under MIT."),
    ("gpl", "Distributed under GPLv3 or later."),
    ("gpl", "Released under GPL-3.0."),
    ("gpl", "Released under GPLv2."),
    ("bsd", "Released under BSD-3-Clause."),
    ("mpl", "Released under MPL 2.0."),
    ("cc-by-nc", "CC-BY-NC 4.0"),
    ("cc-by", "CC-BY 4.0"),
    ("cc-by-sa", "CC-BY-SA 4.0"),
    ("all-rights-reserved", "Copyright. All rights reserved. No part of this publication may be reproduced without prior written permission."),
]
#: Sentences with the same words that announce no licence.
OTHERS = [
    "The driver lost his license after the accident and had to take the test again.", "Restaurants need a licence to serve alcohol in public.",
    "The court heard a copyright dispute between the two publishers.", "She asked for permission to leave the room early.",
    "The warranty covers parts and labour for two years.", "The company sells a license for its software at a high price.",
    "General terms of the public transport company changed this version of the timetable.", "The council reserved all rights to change the plan under local law.",
]
#: Paragraphs with one of these may be notices, so they are no examples of ordinary text.
CUES = ["apache", "gpl", "cc-by", "mpl 2", "bsd-", "under mit", "licen", "copyright", "copyleft", "public domain", "rights reserved", "permission is", "redistribut", "creative commons", "cc by", "cc0", "gnu "]
WINDOW = 40
_GAP = r"[^\p{L}\p{N}.+-]+|[.]+(?!\p{N})"


def _cued(lower: str) -> Column:
    found = F.col(lower).contains(CUES[0])
    for cue in CUES[1:]:
        found = found | F.col(lower).contains(cue)
    return found


def _pairs(words: str) -> Column:
    """Each word with the next one; null if either is, and behind the last word."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(words, following, lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.concat_ws(" ", a, b)))


def _terms(words: str) -> Column:
    """Words and word pairs of a window."""
    return F.concat(F.col(words), F.array_compact(_pairs(words)))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id and line, in lower case, of every paragraph."""
    return docs.select("doc_id", F.explode(F.split(F.lower(F.col("text").cast("string")), "\n")).alias("line"))


def _windows(lines: DataFrame, known: list[str] | None = None) -> DataFrame:
    """doc_id and words of every window; with ``known``, also ``terms``: those of its words and pairs made of
    these words, and null for each of the others."""
    words = lines.select("doc_id", F.array_remove(F.split("line", _GAP), "").alias("all"))
    if known is not None:  # once for each paragraph, as windows overlap
        words = words.withColumn("marked", F.transform("all", lambda w: F.when(w.isin(known), w))).withColumn("pairs", _pairs("marked"))
    starts = F.when(F.size("all") > 0, F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW // 2, F.lit(1)), F.lit(WINDOW // 2)))
    cut = words.withColumn("start", F.explode(starts))
    terms = [] if known is None else [F.concat(F.slice("marked", F.col("start"), F.lit(WINDOW)), F.slice("pairs", F.col("start"), F.lit(WINDOW - 1))).alias("terms")]
    return cut.select("doc_id", F.slice("all", F.col("start"), F.lit(WINDOW)).alias("words"), *terms)


@dataclass(frozen=True)
class LicenseModel:
    families: list[str]
    vocabulary: CountVectorizerModel
    regression: LogisticRegressionModel
    least: float

    def windows(self, lines: DataFrame) -> DataFrame:
        """doc_id, words and features of every window of the paragraphs ``lines``."""
        return _featured(_windows(lines, _single(self.vocabulary)), self.vocabulary)


def _single(vocabulary: CountVectorizerModel) -> list[str]:
    return [term for term in vocabulary.vocabulary if " " not in term]


def _featured(windows: DataFrame, vocabulary: CountVectorizerModel) -> DataFrame:
    return vocabulary.transform(windows).drop("terms")


def train_licenses(spark: SparkSession, docs: DataFrame, ordinary: float = 400.0) -> LicenseModel:
    """Learn the families from ``NOTICES`` whole and in part, and what is none of them from
    ``OTHERS`` and the paragraphs without a cue of all texts.

    All windows of one half of the texts are learned from; together they weigh as much as ``ordinary``
    notices, however many they are.  All windows of the other half set the least certainty, which one
    text in a thousand passes.
    """
    known = spark.createDataFrame([(f, t) for f, t in NOTICES] + [(NONE, t) for t in OTHERS], "family string, text string")
    families = sorted({f for f, _ in NOTICES})
    whole = _windows(_paragraphs(known.select(F.struct("family").alias("doc_id"), "text"))).select(F.col("doc_id.family").alias("family"), "words")
    cut = F.explode(F.sequence(F.lit(0), F.greatest(F.least(F.size("words") - 5, F.lit(6)), F.lit(0)), F.lit(2))).alias("cut")
    parts = whole.select("family", "words", cut).select("family", F.slice("words", F.col("cut") + 1, F.lit(WINDOW)).alias("words")).withColumn("terms", _terms("words"))
    terms = sorted(r.term for r in parts.select(F.explode("terms").alias("term")).distinct().collect())  # those of the texts above
    vocabulary = CountVectorizerModel.from_vocabulary(terms, "terms", "features", binary=True)
    plain = _featured(_windows(_paragraphs(docs).filter(~_cued("line")), _single(vocabulary)), vocabulary)
    plain = saved(plain.select("doc_id", "features", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 1).alias("apart")), "plain")
    # Windows with the same features count as one of their common weight.
    learned = saved(plain.filter("not apart").groupBy("features").agg(F.count("*").alias("times")), "learned")
    each = min(0.2, ordinary / max(learned.agg(F.sum("times")).first()[0] or 0, 1))
    share = F.when(F.col("family") == NONE, 0.2).otherwise(1.0)
    rows = _featured(parts, vocabulary).select("family", share.alias("weight"), "features").union(
        learned.select(F.lit(NONE), F.col("times") * each, "features"))
    number = F.coalesce(F.array_position(F.array(*map(F.lit, families)), F.col("family")), F.lit(0)).cast("double")  # 0: none
    data = rows.select(number.alias("label"), "weight", "features")
    fit = LogisticRegression(family="multinomial", regParam=0.003, maxIter=40, weightCol="weight").fit(data)
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    usual = fit.transform(plain.filter("apart")).groupBy("doc_id").agg(F.max(best).alias("best")).agg(F.percentile_approx("best", 0.999, 1_000_000)).first()[0]
    return LicenseModel(families, vocabulary, fit, max(0.5, usual or 0.0))


def find_licenses(docs: DataFrame, model: LicenseModel, overlap: float = 0.6) -> DataFrame:
    """One row per row of ``docs``: doc_id, family, probability, overlap, confirmed, n_notices.

    The family is that of the surest notice, confirmed ones first, or ``none``.  ``overlap``
    is the share of a known notice's word pairs in the window, or of the window's in the
    notice.  Null and empty texts have no notice; rows that repeat an id share its notices;
    columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    notices = _windows(_paragraphs(spark.createDataFrame(NOTICES, "family string, text string").select(F.struct("family", "text").alias("doc_id"), "text")))
    notices = notices.withColumn("terms", _terms("words")).groupBy(F.col("doc_id.family").alias("family")).agg(F.collect_list("terms").alias("notices"))  # one row per family
    chance = vector_to_array("probability")
    sure = F.array_max(F.slice(chance, 2, len(model.families)))
    named = (model.regression.transform(model.windows(_paragraphs(docs))).select("doc_id", "words", sure.alias("probability"), F.get(
        F.array(*map(F.lit, model.families)), (F.array_position(chance, sure) - 2).cast("int")).alias("family")).filter(F.col("probability") >= model.least)
             .withColumn("terms", _terms("words")))

    def shared(notice: Column) -> Column:
        both = F.size(F.array_intersect("terms", notice))
        return both / F.least(F.size(F.array_distinct("terms")), F.size(F.array_distinct(notice)))

    matched = named.join(F.broadcast(notices), "family").withColumn("overlap", F.array_max(F.transform("notices", shared)))
    surest = F.max(F.struct((F.col("overlap") >= overlap).alias("confirmed"), "probability", "overlap", "family")).alias("top")
    found = matched.groupBy("doc_id").agg(surest, F.count("*").alias("n_notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("top.family", F.lit(NONE)).alias("family"), F.col("top.probability").alias("probability"), F.col("top.overlap").alias("overlap"),
        F.coalesce("top.confirmed", F.lit(False)).alias("confirmed"), F.coalesce("n_notices", F.lit(0)).alias("n_notices"))
