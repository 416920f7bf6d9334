"""Finds licence notices and tells their family.

A logistic regression on hashed words and word pairs, trained on short notice
templates against ordinary lines of the corpus, names the family of each line.
A prediction counts only when it is sure and when the line holds a term that
tells the family, such as its name.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.tables import written
from erario.sources.tables import Tables

# Notices, names, tags, headers and sentences of the full text by licence family, as authors write them.
TEMPLATES: dict[str, list[str]] = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Apache License", "Apache License 2.0", "Apache-2.0",
               "SPDX-License-Identifier: Apache-2.0", "License: Apache 2.0", "Released under Apache 2.0.",
               "You may obtain a copy of the Apache License at www.apache.org/licenses/LICENSE-2.0"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "MIT License", "The MIT License (MIT)",
            "SPDX-License-Identifier: MIT", "License: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the two-clause BSD license.", "BSD License",
            "BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause",
            "License: BSD", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License",
            "Licensed under the GNU Lesser General Public License.", "GNU Affero General Public License",
            "Licensed under the GPL, version 2.", "Released under the GPLv3.", "License: GPL", "License: LGPL",
            "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: LGPL-2.1-only",
            "SPDX-License-Identifier: AGPL-3.0-only"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License 2.0.", "Mozilla Public License Version 2.0",
                "SPDX-License-Identifier: MPL-2.0", "License: MPL 2.0"],
    "creative commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 3.0.", "Licensed under CC BY 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "Creative Commons Attribution-ShareAlike 4.0 International", "CC0 1.0 Universal",
                         "SPDX-License-Identifier: CC-BY-4.0", "SPDX-License-Identifier: CC0-1.0", "License: CC BY"],
    "reserved": ["All rights reserved.", "Copyright, all rights reserved."],
}
# What tells each family in a line of lower-case text.
TELLING: dict[str, str] = {
    "apache": r"\bapache (software )?licen[sc]e|\bapache[- ]v?(ersion )?[12]\b|apache\.org/licenses",
    "mit": r"\bmit licen[sc]e|licen[sc]e(-identifier)?: *mit\b|\bunder (the )?(terms of the )?mit\b"
           r"|permission is hereby granted, free of charge",
    "bsd": r"\bbsd\b.{0,20}\blicen[sc]e|\bbsd-[0-4]-clause|\blicen[sc]e.{0,20}\bbsd\b"
           r"|redistributions? (and use in|of|in) (source|binary)",
    "gpl": r"\b[al]?gpl(v?[1-3])?\b|\bgnu (lesser |library |affero )?(general )?public licen[sc]e",
    "mozilla": r"\bmozilla public licen[sc]e|\bmpl[- ]?v?[12]\b|mozilla\.org/mpl",
    "creative commons": r"\bcc[- ]by\b|\bcc0\b|\bcreative ?commons\b",
    "reserved": r"\ball rights (are )?reserved\b",
}
FAMILIES = list(TEMPLATES)
# Ordinary lines that training uses at most.
SAMPLE_LINES = 2000
LEAST_PROBABILITY = 0.5
_BUCKETS = 1 << 12


def _terms(text: Column) -> Column:
    """Distinct lower-case words and pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.element_at(F.transform(F.array(words), lambda it: F.array_distinct(F.concat(
        it, F.zip_with(it, F.slice(it, 2, 2**31 - 1), lambda a, b: F.concat_ws(" ", a, b))))), 1)


def _templates(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(i).cast("double").alias("label"), F.lit(text).alias("line"))
            for i, family in enumerate(FAMILIES) for text in TEMPLATES[family]]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _lines(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.where("text is not null").select(*keep, F.explode(F.split("text", "\n")).alias("line")).where(
        "trim(line) != ''")


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=_BUCKETS, binary=True, inputCol="terms", outputCol="features").transform(
        rows.withColumn("terms", _terms(F.col("line"))))


def _confirmed(family: Column) -> Column:
    """Whether the line holds a term that tells the family."""
    told = [F.when(family == i, F.lower("line").rlike(TELLING[name])) for i, name in enumerate(FAMILIES)]
    return F.coalesce(*told, F.lit(False))


def fit_licences(docs: DataFrame, sample: int = SAMPLE_LINES) -> LogisticRegressionModel:
    """Train on the templates and on at most ``sample`` lines of ``docs``, picked by hash, as the unknown class."""
    # Lines are thinned out before the sort, so what meets there depends on the sample, not on the table. Hashing
    # them with their document keeps a frequent line from filling the sample.
    draw = F.pmod(F.xxhash64("doc_id", "line"), F.lit(1 << 32))
    share = min(1.0, 4 * sample / max(docs.count(), 1))
    ordinary = written(_lines(docs, "doc_id").where((F.length("line") < 2000) & (draw < share * (1 << 32))).orderBy(
        draw).limit(sample).select("line"), "lines").where(
        ~F.lower("line").rlike("|".join(TELLING.values())))  # lines with telling terms may be notices
    known = _templates(docs.sparkSession).withColumn("weight", F.lit(50.0))
    rows = known.unionByName(ordinary.select(F.lit(float(len(FAMILIES))).alias("label"), "line", F.lit(1.0).alias("weight")))
    return LogisticRegression(weightCol="weight", regParam=0.001, maxIter=15).fit(_hashed(rows))


def find_licences(docs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``doc_id``, ``licence``, ``probability`` and the notice ``line`` for each notice found.

    Each line of the whole text is judged. Null and empty texts have no notice;
    a repeated notice gives a row each.
    """
    return model.transform(_hashed(_lines(docs, "doc_id"))).where(
        F.col("prediction") < len(FAMILIES)).withColumn(
        "probability", F.array_max(vector_to_array("probability"))).where(
        (F.col("probability") >= LEAST_PROBABILITY) & _confirmed(F.col("prediction"))).select(
        "doc_id", F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1).alias("licence"),
        "probability", "line")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licence families its notices name and the surest probability (none: empty and null)."""
    docs = Tables(spark, tables_dir).read("documents")
    found = find_licences(docs, fit_licences(docs)).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"), F.max("probability").alias("probability"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.expr("cast(array() as array<string>)")).alias("licences"), "probability")
