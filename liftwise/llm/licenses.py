"""Licence scans of a file tree, with built-in functions only.

The lines, the paragraphs, the leading comment and the whole of each file are compared with full
licence texts, standard source headers, titles and short notices, by the cosine of their TF-IDF
vectors. A file without a licence of its own inherits that of the nearest directory above it that
holds a licence file.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short notices, titles and standard source headers as files carry them, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]
TEXTS = Path(__file__).parent / "license_texts"  # full texts, each named by its SPDX identifier
TERM = "[a-z0-9]+"
STOP = set("a an and any are as at be by for from if in into is it not of on or that the this to under with you your".split())  # never count
ORDINARY = set("available can charge code copy date domain each file following form free general granted have library limited made make may must new option other own part person program provided public published section source such terms time use v version work works".split())  # prose has them too
COMMENT = r"^(?:[ \t]*(?:#|//|/?\*|;|--|%|<!--)[^\n]*(?:\n|$)|[ \t]*\n)+"
LICENCE_FILE = "(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
ONE_LINE = 45  # characters; shorter templates are never wrapped
SALTS = 16  # tasks over which the files of one folder are spread


@cache
def standard_templates() -> tuple[tuple[str, str], ...]:
    """(SPDX identifier, text) of the notices, the full texts and the identifiers' own tags."""
    texts = [(path.stem, path.read_text()) for path in TEXTS.glob("*.txt")]
    names = {name for name, _ in NOTICES}
    tags = [(name, f"SPDX-License-Identifier: {name}{end}") for name in names for end in ("", "-only", "-or-later") if not end or "GPL" in name]
    return tuple(sorted(texts + NOTICES + tags))


def weigh(templates: tuple[tuple[str, str], ...]) -> tuple[list[dict[str, float]], dict[str, float], float]:
    """Unit TF-IDF vector of each template, the idf of their terms, and that of any other term.
    Document frequencies are those of the templates: weights don't depend on the scanned files."""
    counts = [Counter(term for term in re.findall(TERM, text.lower()) if term not in STOP) for _, text in templates]
    df = Counter(term for c in counts for term in c)
    idf = {term: math.log((2 + len(counts)) / (1 + n)) for term, n in df.items()}
    norms = [math.sqrt(sum((n * idf[term]) ** 2 for term, n in c.items())) for c in counts]
    vectors = [{term: n * idf[term] / norm for term, n in c.items()} for c, norm in zip(counts, norms, strict=True)]
    return vectors, idf, math.log(2 + len(counts))


def telling_terms(vectors: list[dict[str, float]], threshold: float) -> str:
    """Pattern for terms of which a passage needs at least one to reach the threshold: without
    them, what is left of every template's unit vector is shorter than the threshold, and so is
    any cosine. Words and numbers that prose is full of are chosen only where they weigh much more than others."""
    chosen: set[str] = set()
    while rest := [v for v in vectors if sum(w * w for t, w in v.items() if t not in chosen) >= threshold**2]:
        gain = Counter()
        for v in rest:
            gain.update({t: w * w for t, w in v.items() if t not in chosen})
        chosen.add(max(sorted(gain), key=lambda t: gain[t] / (20 if t in ORDINARY or t.isdigit() else 1)))
    return rf"(?i)\b(?:{'|'.join(sorted(chosen))})\b"


def match_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...], threshold: float) -> DataFrame:
    """`license` and `similarity` of the best passage of each `_file` in whose `text` one reaches
    the threshold. Among equals the identifier that sorts first wins."""
    vectors, idf, unseen = weigh(templates)
    telling = F.lit(telling_terms(vectors, threshold))
    wrapped = F.lit(telling_terms([v for v, (_, text) in zip(vectors, templates, strict=True) if len(text) >= ONE_LINE], threshold))
    shares = [{"term": t, "idf": w, "weights": [{"place": i, "share": v[t]} for i, v in enumerate(vectors) if t in v]} for t, w in idf.items()]
    schema = "array<struct<term:string,idf:double,weights:array<struct<place:int,share:double>>>>"
    table = files.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(shares)), schema)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, telling))
    longer = F.concat(F.split("text", r"\n[^\w\n]*\n"), F.array(F.regexp_extract("text", COMMENT, 0), F.col("text")))
    longer = F.when(F.regexp_like("text", wrapped), F.filter(longer, lambda part: F.regexp_like(part, wrapped))).otherwise(F.array())
    passages = files.where(F.regexp_like("text", telling)).select("_file", F.posexplode(F.array_distinct(F.concat(lines, longer))).alias("_passage", "_content"))
    terms = passages.select("_file", "_passage", F.explode(F.regexp_extract_all(F.lower("_content"), F.lit(TERM), F.lit(0))).alias("term"))
    terms = terms.where(~F.col("term").isin(sorted(STOP)))
    counts = terms.groupBy("_file", "_passage", "term").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(table), "term", "left")
    # Place -1 sums up the squared length of the passage's own vector.
    weight = F.col("n") * F.coalesce("idf", F.lit(unseen))
    own = F.array(F.struct(F.lit(-1).alias("place"), F.col("_weight").alias("share")))
    dots = (
        counts.withColumn("_weight", weight)
        .select("_file", "_passage", "_weight", F.inline(F.concat(own, F.coalesce("weights", F.array()))))
        .groupBy("_file", "_passage", "place")
        .agg(F.sum(F.col("_weight") * F.col("share")).alias("_dot"))
    )
    best = dots.groupBy("_file", "_passage").agg(
        F.sqrt(F.max(F.when(F.col("place") < 0, F.col("_dot")))).alias("_length"),
        F.max(F.when(F.col("place") >= 0, F.struct(F.round("_dot", 6).alias("dot"), (-F.col("place")).alias("order")))).alias("_best"),
    )
    names = F.array(*[F.lit(name) for name, _ in templates])
    return (
        best.select("_file", F.round(F.try_divide("_best.dot", "_length"), 6).alias("similarity"), "_best.order")
        .where(F.col("similarity") >= threshold)
        .groupBy("_file")
        .agg(F.max(F.struct("similarity", "order")).alias("_best"))
        .select("_file", F.get(names, -F.col("_best.order")).alias("license"), "_best.similarity")
    )


def scan_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] | None = None, threshold: float = 0.8) -> DataFrame:
    """The licence of every file, from its `path` (parts divided by `/`) and `text`.

    Returns each row without `text` and with `license`, `similarity`, `basis` and `license_path`;
    columns of these names are replaced. `basis` is `notice` for a file's own text and `inherited`
    for the licence file of the nearest directory at or above the file's own (if it holds several,
    the best match, then the last path); all four are null where neither exists. Repeated rows stay.
    A null path inherits nothing; a null or empty text has no notice.
    Without `templates` (identifier and text of each) the standard ones are used.
    """
    drop = [c for c in files.columns if c.lower() in ("license", "similarity", "basis", "license_path")]
    files = files.drop(*drop).withColumn("_file", F.xxhash64("path", F.lit("/"), "text"))
    own = match_licenses(files, templates or standard_templates(), threshold)
    slim = files.drop("text").withColumn("_dir", F.regexp_replace("path", "/?[^/]*$", ""))
    slim = slim.join(own, "_file", "left")
    granted = (
        slim.where(F.col("license").isNotNull() & F.regexp_like(F.element_at(F.split("path", "/"), -1), F.lit(LICENCE_FILE)))
        .groupBy(F.col("_dir").alias("_above"))
        .agg(F.max(F.struct("similarity", "path", "license")).alias("_grant"))
    )
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        slim.where(F.col("license").isNull() & F.col("_dir").isNotNull())
        .select("_dir").distinct()
        .select("_dir", F.posexplode(F.array_distinct(above)).alias("_depth", "_above"))
        .join(granted, "_above")
        .groupBy("_dir")
        .agg(F.max_by("_grant", "_depth").alias("_grant"))
    )
    has_own = F.col("license").isNotNull()
    nearest = nearest.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    slim = slim.withColumn("_salt", F.pmod("_file", F.lit(SALTS)).cast("int"))
    return slim.join(nearest, ["_dir", "_salt"], "left").select(
        *[c for c in files.columns if c not in ("text", "_file")],
        F.coalesce("license", "_grant.license").alias("license"),
        F.coalesce("similarity", "_grant.similarity").alias("similarity"),
        F.when(has_own, "notice").when(F.col("_grant").isNotNull(), "inherited").alias("basis"),
        F.when(has_own, F.col("path")).otherwise(F.col("_grant.path")).alias("license_path"),
    )
