"""Find known licences by the digest of their canonical text."""

from __future__ import annotations

import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""



def _full_texts() -> list[tuple[str, str]]:
    """The licences in the folder `license_texts`, named by their SPDX identifiers, also without
    their title, without the numbers of their clauses, and without what follows their terms."""
    texts = []
    for file in sorted(files("reviewlake.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if not file.name.endswith(".txt"):
            continue
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        forms = {text, re.sub(r"(?is)(end of terms and conditions).*", r"\1", text), re.sub(r"(?is)end of terms and conditions.*", "", text)}
        if re.match("BSD|ISC", text):
            forms |= {form.split("\n", 1)[1] for form in forms}
            forms |= {re.sub(r"(?m)^\d\. ", "", form) for form in forms}
            forms |= {form.replace("and/or distribute", "and distribute") for form in forms}
        texts += [(name, form) for form in sorted(forms)]
    return texts


# Licence texts and the notices that name a licence in one line, with SPDX identifiers.
KNOWN_TEXTS = (
    *_full_texts(),
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

# A notice has a sign after the word, or a year, or stands alone between blank lines or at the
# beginning. Other lines that begin with the word belong to a licence that is wrapped there.
COPYRIGHT_LINE = (r"(?m)^[ \t]*(?:copyright[ \t:]*(?:\(c\)|©).*|©.*|(?:copyright\b|\(c\)).*(?:\b(?:19|20)\d\d\b|yyyy|<year>).*"
                  r"|(?:(?<=\A[ \t]{0,9})|(?<=\n[ \t]{0,9}\r?\n[ \t]{0,9}))copyright\b.*(?=\r?\n[ \t]*\r?\n|\s*\z))$")
# Spellings that mean the same in a licence.
SPELLINGS = (("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"),
             ("https://", "http://"), ("per cent", "percent"), ("copyright owner", "copyright holder"),
             ("all rights reserved", ""))
# Where a licence names its owner, any name will do.
OWNERS = ((r"neither the names? of [^.;]{1,200}?\s+nor\s+the\s+names\s+of\s+(?:its|their|any)\s+contributors",
           "neither the name of the copyright holder nor the names of its contributors"),)


def canonical(text: Column) -> Column:
    """The text in lower case, without copyright lines and punctuation, with one of each set of
    equivalent spellings; words stay apart by one blank and lines by a line feed."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    for pattern, usual in OWNERS:
        text = F.regexp_replace(text, pattern.replace(" ", r"\s+"), usual)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.btrim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def _digest(text: Column) -> Column:
    """Lines may break anywhere in a licence."""
    return F.sha2(F.translate(text, "\n", " "), 256)


def known_digests(spark: SparkSession, texts: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """`license` and `digest` of each known text; as small as the list itself."""
    table = pa.table({"license": [name for name, _ in texts], "text": [text for _, text in texts]})
    return spark.createDataFrame(table).select("license", _digest(canonical(F.col("text"))).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, texts: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """For each document, `digest` of its canonical text, `license` where the entire text is a
    known one, and `notices`, the licences that entire lines of it name, sorted.

    A NULL or empty text has the digest of an empty text, no licence and no notices.
    Repeated rows get equal results.
    """
    known = F.broadcast(known_digests(docs.sparkSession, texts))
    rows = docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("text"))
    lines = rows.select("doc_id", _digest(F.col("text")).alias("whole"), F.explode(F.split("text", "\n")).alias("line"))
    notices = (lines.select("doc_id", "whole", _digest(F.col("line")).alias("digest")).join(known, "digest")
               .groupBy("doc_id", "whole").agg(F.sort_array(F.collect_set("license")).alias("notices"))
               .select(F.struct("doc_id", "whole").alias("found_in"), "notices"))
    whole = rows.select("doc_id", _digest(F.col("text")).alias("digest")).join(known, "digest", "left")
    return whole.join(notices, F.struct("doc_id", "digest").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
