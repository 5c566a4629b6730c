"""Finding known licence texts in documents by the digests of their canonical forms."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents

#: Spellings that mean the same in a licence, and the one that digests use.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non commercial": "noncommercial", "organisation": "organization", "favour": "favor",
    "merchantibility": "merchantability", "ver": "version", "v": "version",
}

#: Known texts: notices that name a licence, and short licences in full. Longer ones are files.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""),
]


#: A line that begins with a copyright mark and goes on with a year or a holder. Licences
#: also have lines that begin with the word or with an item "(c)".
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:©"
    r"|(?i:copyright)[^\p{L}\p{N}\n©(]*(?:©|(?i:\(c\)|by\b)|[\[<{(]?(?:\d{4}|(?i:yyyy|year)\b)"
    r"|(?!(?i:notices?|holders?|owners?|laws?|licen[cs]\w*|statements?|interests?|treat\w+|and|or|in|on|of|to|is|as|for)\b)\p{Lu})"
    r"|(?i:\(c\))[^\p{L}\p{N}\n]*(?:\d{4}|(?i:copyright)|(?:\p{Lu}[\p{L}.'-]*[ ,\r]*)+$))[^\n]*$")


def full_texts() -> list[tuple[str, str]]:
    """The common longer licences, with and without what follows their terms, and the
    short ones as they are usually headed."""
    texts = [(name, f"{title}\n{text}") for name, text in NOTICES if "\n" in text
             for title in (f"{name} License", f"The {name} License", f"The {name} License ({name})")]
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text("utf-8")
        terms = text.split("END OF TERMS AND CONDITIONS")[0]
        headed = []
        if path.stem.startswith("BSD"):
            headed = [title + reserved + t for title in ("", f"BSD {path.stem[4]}-Clause License\n")
                      for reserved in ("", "All rights reserved.\n") for t in (text, re.sub(r"(?m)^\d\. ", "", text))]
        for t in (text, terms, terms + "END OF TERMS AND CONDITIONS", *headed):
            texts += [(path.stem, t), (path.stem, t.replace("https://", "http://"))]
    return texts


def canonical_lines(text: Column) -> Column:
    """The text in lower case without copyright lines and punctuation, its words one space
    apart and in one spelling; line feeds stay."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    words = "|".join(sorted(EQUIVALENT, key=len, reverse=True))
    # One pass marks the rare texts that hold such a spelling; only they are rewritten.
    same = text
    for spelling, usual in EQUIVALENT.items():
        same = F.regexp_replace(same, rf"\b{spelling}\b", usual)
    return F.when(text.rlike(rf"\b({words})\b"), same).otherwise(text)


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """``digest`` and ``licence`` of each different canonical text; the first name counts."""
    rows = spark.createDataFrame([(i, *x) for i, x in enumerate(texts)], "i int, licence string, text string")
    return (rows.withColumn("digest", _digest(canonical_lines(F.col("text"))))
            .groupBy("digest").agg(F.min_by("licence", "i").alias("licence")))


def scan_licences(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the licence that its text is and those it names.

    ``licence`` is set if the whole text, in canonical form, is a known one. Each line
    is looked up as a text of its own as well: ``notices`` are the licences whose notice
    is a whole line, sorted, and ``n_notices`` counts such lines. Rows without text have
    neither. Known ``texts`` are a short list of ``(licence, text)``, sent to all tasks.
    """
    known = known_digests(docs.sparkSession, [*NOTICES, *full_texts()] if texts is None else texts)
    canonical = docs.select(F.col("doc_id").cast("long").alias("doc_id"), canonical_lines(F.col("text")).alias("text"))
    lines = F.coalesce(F.split("text", "\n"), F.expr("cast(array() as array<string>)"))
    units = canonical.select("doc_id", _digest(F.col("text")).alias("whole"), F.transform(lines, _digest).alias("lines")).select(
        "doc_id", "whole", F.posexplode(F.concat(F.array("whole"), "lines")).alias("line", "digest"))
    # The list comes from the caller, not from a table that grows, so every task can hold it.
    # Only each text itself and the lines found go on to the grouping.
    found = units.join(F.broadcast(known), "digest", "left").where("line = 0 or licence is not null")
    whole = F.col("line") == 0
    return (found.groupBy("doc_id", "whole")
            .agg(F.max(F.when(whole, F.col("licence"))).alias("licence"),
                 F.array_sort(F.collect_set(F.when(~whole, F.col("licence")))).alias("notices"),
                 F.count_if(~whole).alias("n"), F.count_if(whole).cast("int").alias("rows"))
            # Rows that repeat both id and text were counted together.
            .select("doc_id", "licence", "notices", F.expr("n div rows").alias("n_notices"),
                    F.explode(F.sequence(F.lit(1), "rows")).alias("row")).drop("row"))


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in all of ``documents``."""
    return scan_licences(documents(spark, root))
