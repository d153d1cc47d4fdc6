"""Find software and content licences in texts by the sentences they are made of.

Texts are cut into sentences, which are normalised and looked up among known licence
sentences.  The identifiers found in a document, in text order, are then held against
ordered rules: the first rule that matches takes its sentences, later ones see the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Known licence sentences by identifier, as they read after normalisation: lower case,
# letters and digits only, single spaces.  Each is a whole sentence of the licence's usual
# text; a sentence that may be cut where a line ends is listed in parts, too.
GPL_NOTICE = "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"
SENTENCES = {
    "all-rights": "all rights reserved",
    "apache-short": "licensed under the apache license version 2 0",
    "apache-quoted": "licensed under the apache license version 2 0 the license",
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-a": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-the": "this work is licensed under the creative commons attribution 4 0 international license",
    "cc-by-nc-a": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-nc-the": "this work is licensed under the creative commons attribution noncommercial 4 0 international license",
    "cc-by-sa-a": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-sa-the": "this work is licensed under the creative commons attribution sharealike 4 0 international license",
    "gpl3-short": "this work is licensed under the gnu general public license version 3",
    "gpl3-either": "either version 3 of the license or at your option any later version",
    "gpl3-later": f"{GPL_NOTICE} either version 3 of the license or at your option any later version",
    "gpl3-only": f"{GPL_NOTICE} version 3",
    "gpl3-only-of": f"{GPL_NOTICE} version 3 of the license",
    "gpl-redistribute": GPL_NOTICE,
    "mit-short": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
}

# (licence, sentences that must follow one another among the recognised ones); most specific first.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-3.0-or-later", ("gpl-redistribute", "gpl3-either")),
    ("GPL-3.0-only", ("gpl3-only",)),
    ("GPL-3.0-only", ("gpl3-only-of",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-quoted", "apache-comply")),
    ("Apache-2.0", ("apache-quoted",)),
    ("Apache-2.0", ("apache-short",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-a",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-the",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-a",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-the",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-4.0", ("cc-by-a",)),
    ("CC-BY-4.0", ("cc-by-the",)),
    ("All-Rights-Reserved", ("all-rights",)),
]

# Licences whose own text holds another entry's sentence, which then says nothing more.
CONTAINS = {"BSD-3-Clause": "All-Rights-Reserved", "BSD-2-Clause": "All-Rights-Reserved"}

LINE_ENDS = r"\n"
SENTENCE_ENDS = r"[.;:!?]\s+(?=[A-Z(*0-9])|\n\s*\n|[.;:!?]\s*\n"


def scan(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, tuple[str, ...]]] = RULES) -> DataFrame:
    """One row per document and licence found: doc_id, license, ``sentences`` (their identifiers).

    Sentences may fill a line each or run over several lines.  Documents without a licence,
    and null texts, have no row; each repeated row is scanned as a document of its own.
    """
    known = docs.sparkSession.createDataFrame([(s, i) for i, s in sentences.items()], "sentence string, id string")
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    found = None
    for way, ends in enumerate((LINE_ENDS, SENTENCE_ENDS)):
        cut = texts.select("doc_id", "row", F.lit(way).alias("way"), F.posexplode(F.split("text", ends)).alias("at", "part"))
        cut = cut.where(F.length("part") >= min(map(len, sentences.values())))
        named = cut.withColumn("sentence", F.trim(F.regexp_replace(F.lower("part"), "[^a-z0-9]+", " "))).join(F.broadcast(known), "sentence").select("doc_id", "row", "way", "at", "id")
        found = named if found is None else found.unionByName(named)
    order = F.transform(F.array_sort(F.collect_list(F.struct("at", "id"))), lambda x: x["id"])
    left = found.groupBy("doc_id", "row", "way").agg(F.concat(F.lit("|"), F.array_join(order, "||"), F.lit("|")).alias("left"))
    hits = []
    for n, (license_, ids) in enumerate(rules):
        pattern = "".join(f"|{i}|" for i in ids)
        left = left.withColumn(f"hit{n}", F.when(F.contains("left", F.lit(pattern)), F.struct(F.lit(license_).alias("license"), F.array(*map(F.lit, ids)).alias("sentences"))))
        left = left.withColumn("left", F.replace("left", F.lit(pattern), F.lit("")))
        hits.append(F.col(f"hit{n}"))
    matched = left.select("doc_id", "row", F.explode(F.array_compact(F.array(*hits))).alias("hit")).select("doc_id", "row", "hit.*")
    contained = F.collect_set(F.create_map(*(F.lit(x) for pair in CONTAINS.items() for x in pair))[F.col("license")]).over(Window.partitionBy("doc_id", "row"))
    matched = matched.withColumn("contained", contained).where(~F.array_contains("contained", F.col("license")))
    per_license = matched.groupBy("doc_id", "row", "license").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("sentences")))).alias("sentences"))
    return per_license.drop("row")
