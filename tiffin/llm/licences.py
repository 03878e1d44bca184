"""Licence texts and notices in documents, found by canonical digests.

A text is brought to a canonical form (lower case, one spelling, no copyright lines,
words only) and its digest is looked up among those of known licences.  The lookup is
a hash join of entire texts: the whole document, and each of its paragraphs and lines.
Known texts of several paragraphs are also searched inside longer documents.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.tables import read_table

# Short licence texts and standard notices, by SPDX identifier; the long texts are files in licence_texts.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("MIT", """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""),
]

# Equivalent spellings: the first becomes the second.
SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("merchantibility", "merchantability"), ("non infringement", "noninfringement"),
    ("organisation", "organization"), ("favour", "favor"), ("honour", "honor"),
    ("acknowledgement", "acknowledgment"), ("judgement", "judgment"), ("https", "http"),
    ("copyright owner", "copyright holder"), ("per cent", "percent"),
]


def canonical(text: Column) -> Column:
    """The words of a text without what may differ between copies of one licence."""
    # A copyright line names a year or holder; sentences that mention copyright stay.
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright|\(c\)|©)\s*(?:\(c\)|©|[<\[{]|\d{4}|by\b).*$", " ")
    text = F.regexp_replace(text, r"(?m)^\W*all rights reserved\W*$", " ")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, standard in SPELLINGS:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.trim(text)


def standard_texts() -> list[tuple[str, str]]:
    """All known texts, the long ones also without what copies often leave out."""
    texts = list(KNOWN_TEXTS)
    for name, text in KNOWN_TEXTS:
        if text.startswith("MIT License\n"):
            body = text.removeprefix("MIT License\n")
            texts += [(name, body), (name, f"The MIT License (MIT)\n{body}")]
    for file in files("tiffin.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").removesuffix(".regents"), file.read_text("utf-8")
        texts.append((name, text))
        start, end = text.find("TERMS AND CONDITIONS"), text.find("END OF TERMS AND CONDITIONS")
        if 0 <= start < end:
            # Preambles differ in addresses; the appendix on how to apply the licence is optional.
            texts += [(name, text[:end] + "END OF TERMS AND CONDITIONS"), (name, text[start:end])]
    return texts


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence``, canonical ``digest`` and, for several paragraphs, canonical ``words`` of known texts."""
    rows = spark.createDataFrame(texts or standard_texts(), "licence string, text string")
    words = canonical(F.col("text"))
    return (rows.select(F.sha2(words, 256).alias("digest"), "licence",
                        F.when(F.trim("text").rlike(r"\n\s*\n|\n\s*\d\. "), words).alias("words"))
            .groupBy("digest").agg(F.min("licence").alias("licence"), F.min("words").alias("words")))


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that documents consist of or quote in full, as a line, a paragraph or several.

    Returns one row per document and licence found: ``doc_id``, ``licence``, ``scope``
    (``document`` if the entire text is that licence, else ``notice``) and
    ``n_matches``.  Documents without a known text, null and empty ones have no row.
    Only texts that mention a licence or permission are cut into parts, as all known
    texts do.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    whole = texts.select("doc_id", F.lit(True).alias("whole"), "text")
    likely = texts.where(F.lower("text").rlike(r"licen[cs]e|permission|redistribution|\bcc0\b"))
    parts = likely.select("doc_id", F.lit(False).alias("whole"),
                          F.explode(F.array_union(F.split("text", r"\n"), F.split("text", r"\n\s*\n"))).alias("text"))
    short = (whole.union(parts).where("text is not null")
             .select("doc_id", "whole", F.sha2(canonical(F.col("text")), 256).alias("digest"))
             .join(known.select("digest", "licence"), "digest")
             .select("doc_id", "licence", "whole", F.lit(1).alias("part"), F.lit(0).alias("run")))
    # Words stand between single spaces, so a text is found however its paragraphs are cut.
    long = known.where("words is not null").select("licence", F.concat(F.lit(" "), "words", F.lit(" ")).alias("words"))
    shortest = min((r.size for r in long.select(F.length("words").alias("size")).collect()), default=0)
    inside = (likely.where(F.length("text") >= shortest // 2)
              .select("doc_id", F.concat(F.lit(" "), canonical(F.col("text")), F.lit(" ")).alias("text"))
              .join(F.broadcast(long), F.contains("text", "words"))
              .select("doc_id", "licence", F.lit(False).alias("whole"), F.lit(0).alias("part"),
                      (F.size(F.split("text", F.concat(F.lit(r"\Q"), "words", F.lit(r"\E")))) - 1).alias("run")))
    whole_text = F.max("whole")
    return (short.union(inside).groupBy("doc_id", "licence")
            .agg(F.when(whole_text, "document").otherwise("notice").alias("scope"),
                 (F.sum("part") + F.when(whole_text, 0).otherwise(F.max("run"))).alias("n_matches")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences in the documents table."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
