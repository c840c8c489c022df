"""Licence scan by canonical digest.

A licence text is reduced to a canonical form: lower case, no copyright
lines, no punctuation, one spelling for words that licences spell in several
ways.  The SHA-256 digests of known texts are then looked up with a hash join.
Both the whole text of a document and each of its lines are looked up, so a
licence file and a one-line notice are found alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.license_digests import LONG_TEXTS

# One spelling for words that mean the same in licence texts.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "licencing": "licensing",
    "sublicence": "sublicense", "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze",
    "artefact": "artifact", "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber",
    "cancelled": "canceled", "capitalisations": "capitalizations", "catalogue": "catalog", "centre": "center",
    "customised": "customized", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "modelling": "modeling", "noncommercial": "nc",
    "organisation": "organization", "organise": "organize", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful", "merchantibility": "merchantability", "http": "https", "copyrights": "copyright",
}

GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
NO_WARRANTY = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
KEEP_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_WARRANTY = "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."

BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CONDITIONS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]
BSD_WARRANTY = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."


def bsd_texts() -> list[tuple[str, str]]:
    """Both BSD licences with and without a title, with numbers or bullets, and for one holder or several."""
    return [
        (f"BSD-{n}-Clause", "\n".join([title, BSD_GRANT, *(f"{i if numbered else '*'}. {c}" for i, c in enumerate(BSD_CONDITIONS[:n], 1)), BSD_WARRANTY.format(holder)]))
        for n in (2, 3)
        for title in ("", f"BSD {n}-Clause License", "BSD License")
        for numbered in (True, False)
        for holder in ("HOLDER", "HOLDERS", "OWNER")
    ]


# Known licence texts and notices: (licence id, text).
KNOWN = [
    ("MIT", f"MIT License\n{GRANT}\n{KEEP_NOTICE}\n{NO_WARRANTY}"),
    ("MIT", f"{GRANT}\n{KEEP_NOTICE}\n{NO_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", f"ISC License\n{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_WARRANTY}"),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_WARRANTY}"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("0BSD", f"{ISC_GRANT}.\n{ISC_WARRANTY}"),
    ("0BSD", "SPDX-License-Identifier: 0BSD"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *bsd_texts(),
]


def words_of_lines(text: Column) -> Column:
    """(line, words) of each line that has words; lines are numbered from 1, copyright lines have none."""

    def words(line: Column) -> Column:
        own = F.rlike(line, F.lit(r"(?i)^\W*(?:copyright\b.*(?:\d{4}|\(c\)|©)|\(c\)|©|all rights reserved\W*$)"))
        plain = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
        return F.when(own | (plain == ""), F.array().cast("array<string>")).otherwise(F.split(plain, " "))

    lines = F.transform(F.split(text, r"\r\n|\r|\n"), lambda x, i: F.struct((i + 1).alias("line"), words(x).alias("words")))
    return F.filter(lines, lambda x: F.size(x["words"]) > 0)


def all_words(lines: Column) -> Column:
    return F.flatten(F.transform(lines, lambda x: x["words"]))


def digest(words: Column) -> Column:
    """Digest of the canonical form: words in their common spelling, one space apart."""
    same = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])
    return F.sha2(F.array_join(F.transform(words, lambda w: F.coalesce(same[w], w)), " "), 256)


def known_licenses(
    spark: SparkSession, texts: list[tuple[str, str]] = KNOWN, digests: list[tuple[str, int, str]] = LONG_TEXTS
) -> DataFrame:
    """(license, n_words, digest) of known texts and digests, one row for each canonical form."""
    df = spark.createDataFrame(texts, "license string, text string")
    words = df.select("license", all_words(words_of_lines(F.col("text"))).alias("words"))
    short = words.select("license", F.size("words").alias("n_words"), digest(F.col("words")).alias("digest"))
    return short.union(spark.createDataFrame(digests, "license string, n_words int, digest string")).dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of ``docs`` (doc_id, text): one row for each text or line that is a known licence text.

    Returns doc_id, scope (``text`` when the whole document is the licence,
    else ``line``), line (number of the line, null for a whole text), license
    and digest.  A document of one line that is a notice gives a row of each
    scope.  Documents without a known licence, with null or empty text, give
    no row.  Repeated documents each give their rows.

    Spellings replace one word by one word, so only texts with as many words
    as a known text need a digest.
    """
    known = known if known is not None else known_licenses(docs.sparkSession)
    lengths = [r["n_words"] for r in known.select("n_words").distinct().collect()]
    # Exploding a one-element array makes Spark split the text once, not once for each use.
    lines = docs.select("doc_id", F.explode(F.array(words_of_lines(F.col("text")))).alias("lines"))
    units = lines.select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(None).cast("int").alias("line"), all_words(F.col("lines")).alias("words"))),
                F.filter("lines", lambda x: F.size(x["words"]).isin(lengths)),
            )
        ).alias("u"),
    ).where(F.size("u.words").isin(lengths) if lengths else F.lit(False))
    digests = units.select("doc_id", F.col("u.line").alias("line"), digest(F.col("u.words")).alias("digest"))
    scope = F.when(F.col("line").isNull(), "text").otherwise("line")
    return digests.join(known, "digest").select("doc_id", scope.alias("scope"), "line", "license", "digest")
