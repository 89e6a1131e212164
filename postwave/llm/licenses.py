"""Finding the licence of every file.

Passages that speak of a licence are compared with licence templates by the
cosine of their TF-IDF vectors, over the templates' vocabulary only.  As notices
are wrapped over lines, a passage is a line, a few adjacent ones or the whole
paragraph around it, whichever is most like a template.  A file without a
licence of its own gets that of the licence file in the nearest directory above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.text import ascii_lower, let, split_words, stored

GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted."
CC_NOTICE = "Licensed under the Creative Commons {} 4.0 International License."

# Notices by which texts commonly declare their licence, and the titles of licence files; a licence may have several.
# Between the two are the words of the notice that name the licence: a passage without one of them isn't that notice.
TEMPLATES = [
    ("AGPL-3.0", "gnu affero 3", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "gnu affero 3", GNU_HEADER.format("Affero General Public License", 3)),
    ("AGPL-3.0", "gnu affero 3", "GNU Affero General Public License, Version 3, 19 November 2007"),
    ("Apache-1.1", "apache license 1", "The Apache Software License, Version 1.1"),
    ("Apache-2.0", "apache license 2", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache license compliance", "You may not use this file except in compliance with the License. You may obtain a copy of "
                                                "the License at apache.org."),
    ("Apache-2.0", "apache license 2", "Apache License, Version 2.0, January 2004"),
    ("BSD-2-Clause", "bsd 2 license", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "simplified bsd license", "Licensed under the Simplified BSD License."),
    ("BSD-2-Clause", "redistribution binary permitted", BSD_GRANT),
    ("BSD-3-Clause", "bsd 3 license", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "new bsd license", "Licensed under the New BSD License."),
    ("BSD-3-Clause", "endorse neither name", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                                             "promote products derived from this software without specific prior written permission."),
    ("CC-BY-3.0", "cc by 3", "Licensed under CC BY 3.0."),
    ("CC-BY-4.0", "cc by 4", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "cc by 4", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "creative attribution 4", CC_NOTICE.format("Attribution")),
    ("CC-BY-NC-4.0", "cc nc 4", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "creative noncommercial 4", CC_NOTICE.format("Attribution-NonCommercial")),
    ("CC-BY-NC-ND-4.0", "cc nc nd 4", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "creative noncommercial noderivatives 4", CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", "cc nc sa 4", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "creative noncommercial sharealike 4", CC_NOTICE.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", "cc nd 4", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "creative noderivatives 4", CC_NOTICE.format("Attribution-NoDerivatives")),
    ("CC-BY-SA-4.0", "cc sa 4", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "creative sharealike 4", CC_NOTICE.format("Attribution-ShareAlike")),
    ("EPL-1.0", "eclipse license 1", "Licensed under the Eclipse Public License, version 1.0."),
    ("EPL-2.0", "eclipse license 2", "Licensed under the Eclipse Public License, version 2.0."),
    ("GFDL-1.3", "gnu documentation 3", "Licensed under the GNU Free Documentation License, version 1.3."),
    ("GPL-1.0", "gnu general public 1", "GNU General Public License, Version 1, February 1989"),
    ("GPL-2.0", "gnu general public 2", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "gnu general public 2", GNU_HEADER.format("General Public License", 2)),
    ("GPL-2.0", "gnu general public 2", "GNU General Public License, Version 2, June 1991"),
    ("GPL-3.0", "gnu general public 3", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "gnu general public 3", GNU_HEADER.format("General Public License", 3)),
    ("GPL-3.0", "gnu general public 3", "GNU General Public License, Version 3, 29 June 2007"),
    ("ISC", "isc license", "Licensed under the ISC License."),
    ("ISC", "hereby granted fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                                  "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.0", "gnu library 2", "GNU Library General Public License, Version 2, June 1991"),
    ("LGPL-2.0", "gnu library 2", GNU_HEADER.format("Library General Public License", 2)),
    ("LGPL-2.1", "gnu lesser 2 1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "gnu lesser 2 1", GNU_HEADER.format("Lesser General Public License", 2.1)),
    ("LGPL-2.1", "gnu lesser 2 1", "GNU Lesser General Public License, Version 2.1, February 1999"),
    ("LGPL-3.0", "gnu lesser 3", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "gnu lesser 3", GNU_HEADER.format("Lesser General Public License", 3)),
    ("LGPL-3.0", "gnu lesser 3", "GNU Lesser General Public License, Version 3, 29 June 2007"),
    ("MIT", "license mit", "Released under the MIT License."),
    ("MIT", "hereby granted charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-1.1", "mozilla license 1", "Mozilla Public License Version 1.1"),
    ("MPL-1.1", "mozilla license 1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)."),
    ("MPL-2.0", "mozilla license 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "mozilla license 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                                     "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "mozilla license 2", "Mozilla Public License Version 2.0"),
]
# A licence that holds the text of another one and adds to it: a file with both has the first.
EXTENDED = {"BSD-3-Clause": "BSD-2-Clause"}
SEPARATORS = r"[^a-z0-9]+"
# Lines without letters and digits, such as the empty ones of a comment, end a paragraph.
PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
# First and last line of the passages around a line, counted from it.
WINDOWS = [(0, 0), (-1, 0), (0, 1), (-1, 1), (-2, 2)]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
LEAST_SIMILARITY = 0.5


def _terms(text: Column) -> Column:
    return split_words(F.replace(ascii_lower(text), F.lit("licence"), F.lit("license")), SEPARATORS)


def _passages(text: Column, anchor: str) -> Column:
    """What to compare of a text: the lines with an anchor, their neighbourhoods and their paragraphs."""
    anchored = lambda x: x.rlike(anchor)
    around = lambda lines: F.flatten(F.filter(F.transform(lines, lambda x, i: F.when(anchored(x), F.array(*[
        F.concat_ws("\n", *[F.get(lines, i + k) for k in range(first, last + 1)]) for first, last in WINDOWS]))), lambda x: x.isNotNull()))
    found = F.concat(let(F.split(text, "\n", -1), around), F.filter(F.split(text, PARAGRAPH_END, -1), anchored))
    return F.when(anchored(text), F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def _anchor(templates: DataFrame) -> str:
    """A pattern for the first naming word of any template; a passage without a match can't be any of the notices."""
    # The templates are few.
    words = sorted({r[0] for r in templates.select(F.get(_terms(F.col("names")), F.lit(0))).distinct().collect()})
    return rf"(?i)(?<![a-z0-9])(?:{'|'.join(words).replace('license', 'licen[cs]e')})(?![a-z0-9])"


def template_table(spark: SparkSession, templates: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """The templates as rows of ``license``, ``names`` (words of the template that a passage must have) and ``template``."""
    return spark.createDataFrame(templates or TEMPLATES, "license string, names string, template string")


def term_weights(docs: DataFrame, templates: DataFrame, text_col: str) -> DataFrame:
    """Inverse document frequency over all ``docs`` of every term in the templates: ``term``, ``idf``."""
    vocabulary = templates.select(F.explode(_terms(F.col("template"))).alias("term")).distinct()
    # The templates are few and short, and so is their vocabulary.
    known = F.array(*[F.lit(row.term) for row in vocabulary.sort("term").collect()]).cast("array<string>")
    seen = docs.select(F.explode(F.array_intersect(known, _terms(F.col(text_col)))).alias("term"))
    counts = seen.groupBy("term").agg(F.count("*").alias("n"))
    return vocabulary.join(counts, "term", "left").select(
        "term", (1 + F.log((1 + docs.count()) / (1 + F.coalesce("n", F.lit(0))))).alias("idf"))


def _vectors(rows: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors of rows with ``terms``: the keys, ``term``, ``weight``."""
    counted = (rows.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))
               .join(F.broadcast(weights), "term").withColumn("weight", (1 + F.log("tf")) * F.col("idf")))
    norms = counted.groupBy(*keys).agg(F.collect_list(F.struct("term", "weight")).alias("vector"),
                                       F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return norms.select(*keys, "norm", F.inline("vector")).withColumn("weight", F.col("weight") / F.col("norm")).drop("norm")


def find_licenses(files: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  path_col: str = "path", least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The licence of each file.

    Returns a row per row of ``files``: the id, ``license`` (null if none is
    known), ``similarity`` (of the best passage, null for an inherited licence)
    and ``found_in``: ``text``, ``directory`` or null.  Of equally similar
    templates the first by name wins.  A passage must have all words that name
    the template's licence and version, so a licence without templates is
    unknown.  A null text or path has no licence of its own or from a
    directory.  Other columns are ignored.
    """
    weights = stored(term_weights(files, templates, text_col), "license_weights")
    read = stored(files.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                               F.col(path_col).alias("path"), _passages(F.col(text_col), _anchor(templates)).alias("passages")), "license_passages")
    # A passage that many files have is compared once.
    found = read.select("row", F.explode("passages").alias("text")).select("row", F.sha2("text", 256).alias("passage"), "text")
    passages = found.dropDuplicates(["passage"]).select("passage", _terms(F.col("text")).alias("terms"))
    patterns = _vectors(templates.select("license", "names", "template", _terms(F.col("template")).alias("terms")),
                        ["license", "names", "template"], weights)
    names = _terms(F.col("names"))
    matched = (_vectors(passages, ["passage"], weights)
               .join(F.broadcast(patterns.withColumnRenamed("weight", "other")), "term")
               .groupBy("passage", "license", "names", "template")
               .agg(F.round(F.sum(F.col("weight") * F.col("other")), 9).alias("similarity"),
                    F.count_if(F.array_contains(names, F.col("term"))).alias("named")))
    best = (matched.where((F.col("similarity") >= least_similarity) & (F.col("named") == F.size(names)))
            .groupBy("passage").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "license")).alias("best")))
    # A file has at most as many entries here as there are licences.
    licenses = (found.select("row", "passage").join(best, "passage")
                .groupBy("row", F.col("best.license").alias("license")).agg(F.min("best").alias("best"))
                .groupBy("row").agg(F.collect_list("best").alias("all")))
    extended = F.create_map(*[F.lit(x) for pair in EXTENDED.items() for x in pair])
    own = (licenses.select("row", F.array_min(F.filter("all", lambda x: ~F.exists(
        "all", lambda o: F.coalesce(extended[o["license"]] == x["license"], F.lit(False))))).alias("best"))
           .select("row", F.col("best.license").alias("license"), (-F.col("best.less")).alias("similarity")))
    judged = read.drop("passages").join(own, "row", "left").withColumn("directory", F.regexp_extract("path", "^(.*)/[^/]*$", 1))

    licensed = (judged.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
                .groupBy("directory").agg(F.min_by("license", F.struct("path", "license")).alias("inherited")))
    # Directories are far fewer than files; each looks for a licence at every level above it.
    parts = F.split("directory", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    inherited = (
        judged.where("directory is not null").select("directory").distinct()
        .select("directory", F.inline(levels))
        .join(licensed.withColumnRenamed("directory", "above"), "above")
        .groupBy("directory").agg(F.max_by("inherited", "depth").alias("inherited")))
    return judged.join(inherited, "directory", "left").select(
        F.col("id").alias(id_col), F.coalesce("license", "inherited").alias("license"), "similarity",
        F.when(F.col("license").isNotNull(), "text").when(F.col("inherited").isNotNull(), "directory").alias("found_in"))
