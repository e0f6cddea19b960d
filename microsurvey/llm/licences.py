"""Licence scans by digests of canonical texts."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import table

#: Spellings that count as equal in licence texts: (variant, canonical).
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"),
    ("organisation", "organization"),
    ("non-infringement", "noninfringement"),
    ("sub-license", "sublicense"),
    ("copyright holder", "copyright owner"),
    ("https://", "http://"),
]

#: The end of the terms in licences that go on with advice on how to use them.
_TERMS_END = "END OF TERMS AND CONDITIONS"


def _whole_texts() -> list[tuple[str, str]]:
    """The texts in ``licence_texts``, also without what follows their terms.
    File names are licence identifiers; a lower-case suffix names a variant."""
    found = []
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").removesuffix(".regents"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_TERMS_END)
        found += [(name, text), *([(name, terms), (name, terms + end)] if end else [])]
    return found


#: Known licence texts and notices: (licence identifier, text).
KNOWN_LICENCES = [
    *_whole_texts(),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    ),
]


#: Lines that differ between copies of a licence: who holds the copyright, and
#: the marks of list items.
_COPYRIGHT = r"(?m)^[ \t]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|yyyy|<year>)[^\n]*|all rights reserved\.?[ \t]*)$"
_ITEM = r"(?m)^[ \t]*(?:\d\.|\*|-)[ \t]+"
#: The title above a licence text, with its version and address.
_TITLE = (
    r"\A\s*(?:the )?\"?(?:mit|isc|zlib|apache|artistic|mozilla public|gnu (?:lesser |library )?general public|gnu free documentation"
    r"|(?:new |revised |modified |simplified )?bsd(?:[ -][23][ -]clause)?(?: \"[^\"\n]*\"(?: or \"[^\"\n]*\")?)?|[23]-clause bsd) licen[cs]e\"?"
    r"(?: \([^)\n]*\))?,?(?: v(?:ersion )?[\d.]+)?[ \t]*\n(?:\s*version [\d.]+[^\n]*\n)?(?:\s*[=-]+[ \t]*\n)?(?:\s*https?://\S+[ \t]*\n)?"
)
_NAMES = r"neither the names? of [^.;]{1,200}? nor the names of"


def canonical_text(text: Column) -> Column:
    """The text in lower case without title, copyright lines, marks of list
    items and punctuation, with one spelling for equivalent ones and single
    spaces."""
    lower = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT, " "), _TITLE, " ")
    lower = F.regexp_replace(lower, _ITEM, " ")
    spelled = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT_SPELLINGS, lower)
    words = F.trim(F.regexp_replace(spelled, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, _NAMES, "neither the name of the copyright owner nor the names of")


def canonical_digest(text: Column) -> Column:
    return F.sha2(canonical_text(text), 256)


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (doc_id, text_digest, license, notices), one for each doc_id.

    ``known`` has license and text. ``license`` is the one whose whole canonical
    text equals the document's (the first by name if several do, else null);
    ``notices`` lists, in order and without repeats, the licences whose text
    equals one line of the document. Only digests are compared and shuffled.
    Null and empty texts match nothing, and so do known texts without a letter
    or digit. Rows that repeat a doc_id are judged together.
    """
    registry = known.where(canonical_text(F.col("text")) != "").select(canonical_digest(F.col("text")).alias("digest"), "license").distinct()
    lines = F.transform(F.array_distinct(F.split("text", r"\n")), lambda line: F.struct(canonical_digest(line).alias("digest"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(canonical_digest(F.col("text")).alias("digest"), F.lit(True).alias("whole")))
    parts = docs.select("doc_id", F.explode_outer(F.concat(whole, lines)).alias("part")).select("doc_id", "part.*")
    found = parts.join(registry, "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence text or notices of every document, for deciding what may be
    trained on."""
    known = spark.createDataFrame(KNOWN_LICENCES, "license string, text string")
    return scan_licences(table(spark, folder, "documents"), known)
