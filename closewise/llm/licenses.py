"""Known licences in documents, found by digests of canonical texts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole licence texts in files named by their SPDX names.
_TEXTS = Path(__file__).with_name("license_texts")
_END = "END OF TERMS AND CONDITIONS"     # what follows says how to apply the licence, and is often left out
# Titles that are put above texts that have none.
_TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"], "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
           "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"], "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
           "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License", "The BSD License"]}
_APACHE_HEADER = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                  "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                  "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                  "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                  "governing permissions and limitations under the License.")



def _named() -> list[tuple[str, str]]:
    """SPDX names and how a sentence names the licence."""
    names = [("MIT", "MIT License"), ("ISC", "ISC License"), ("0BSD", "Zero-Clause BSD License"), ("Unlicense", "Unlicense"),
             ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("OFL-1.1", "SIL Open Font License, Version 1.1")]
    for short, title, versions in [("Apache", "Apache License", "1.0 1.1 2.0"), ("MPL", "Mozilla Public License", "1.0 1.1 2.0"), ("EPL", "Eclipse Public License", "1.0 2.0")]:
        for v in versions.split():
            names += [(f"{short}-{v}", x) for x in (f"{title}, Version {v}", f"{title} {v}", f"{title} v{v}", f"{short} {v}", f"{short} {v} License")]
    for short, title, versions in [("GPL", "General Public License", "1.0 2.0 3.0"), ("LGPL", "Lesser General Public License", "2.1 3.0"),
                                   ("LGPL", "Library General Public License", "2.0"), ("AGPL", "Affero General Public License", "3.0")]:
        for v in versions.split():
            for shown in {v, v.removesuffix(".0")}:
                for x in (f"GNU {title}, version {shown}", f"GNU {title} {shown}", f"GNU {title} v{shown}", f"GNU {short} version {shown}", f"GNU {short} v{shown}",
                          f"{short} version {shown}", f"{short} v{shown}", f"{short} {shown}", f"{short}-{shown}", f"{short}v{shown}"):
                    names += [(f"{short}-{v}-only", x), (f"{short}-{v}-only", x + " only")]
                    names += [(f"{short}-{v}-or-later", x + later) for later in (" or later", " or any later version", " or (at your option) any later version")]
    long = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        title = "Creative Commons " + "-".join(long[x] for x in parts.split("-"))
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names += [(f"CC-{parts}-{v}", x) for x in (f"CC {parts} {v}", f"CC {parts} {v} License", f"{title} {v}", f"{title} {v} License",
                                                      f"{title} {v} International License")]
    return names


def _known() -> list[tuple[str, str]]:
    """Names and texts: whole licences, MIT first, with and without title and appendix; and notices of one sentence."""
    known = []
    for path in sorted(_TEXTS.glob("*.txt"), key=lambda p: (p.stem != "MIT", p.stem)):
        name, text = path.stem, path.read_text(encoding="utf-8").strip()
        known += [(name, text), *((name, f"{title}\n\n{text}") for title in _TITLES.get(name, []))]
        if _END in text:
            known += [(name, text[:text.index(_END)]), (name, text[:text.index(_END) + len(_END)])]
    known.append(("Apache-2.0", _APACHE_HEADER))
    known += [(name, f"{start}{verb} under {the}{title}.") for name, title in _named() for the in ("", "the ")
              for start in ("", "This work is ", "This software is ", "This project is ", "This program is ", "This file is ") for verb in ("Licensed", "Released", "Distributed")]
    known += [("CC0-1.0", f"Released into the public domain under {x}.") for x in ("CC0 1.0", "CC0", "CC0 1.0 Universal")]
    return known + [("CC0-1.0", f"{verb} under {x}.") for verb in ("Licensed", "Released") for x in ("CC0 1.0", "CC0", "CC0 1.0 Universal")]


KNOWN_LICENSES = _known()

# Spellings that licence texts use alike, as patterns over lower-case text.
_ALIKE = [("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"), ("https", "http"),
          (r"copyright\s+(?:owner|holder)(?:s|\(s\))?", "copyright holder"), ("and/or", "and"), ("&", " and ")]
# Wording of the BSD licences that names the holder, and addresses in the GNU ones, after punctuation is gone.
_HOLDERS = [(r" [\da-d] (redistributions (?:of source|in binary)|neither the name)", " $1"),
            (r"neither the names? of .{1,150}? nor the names of (?:its |their |any )?contributors", "neither the name of the holder nor the names of contributors"),
            (r"software is provided by .{1,150}? as is", "software is provided by the holder as is"),
            (r"in no event shall .{1,150}? be liable", "in no event shall the holder be liable")]
_ADDRESS = r" (?:free software foundation inc )?(?:51 franklin|59 temple|675 mass)[^\n]{1,60}? usa\b"
# A line that names a holder.  Licence texts also have lines that start with the word, as in "copyright notice".
_TEXT_GOES_ON = (r"(?:and|or|on|in|if|is|are|as|of|to|by|for|that|may|law|laws|license|licence|notices?|holders?|owners?|ownership|interest|treaty|resulting|statements?"
                 r"|disclaimer|permission|including|doctrines|protection|rights?|the(?:[ \t]+(?:software|library|program|work)|[ \t]*$))")
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n(©]*(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[\[<{])|copyright[ \t]+(?!" + _TEXT_GOES_ON + r"(?![\p{L}\p{N}]))\p{L}"
                   r"|(?:\(c\)|©)[ \t]*(?:copyright[ \t]*)?\d{4})[^\n]*$|^\W*all rights reserved\W*$")
_NOTICE = r"(?i)licen[cs]e|public domain"


def canonical(text: Column) -> Column:
    """The text in lower case, without copyright lines and punctuation, in one spelling and one line."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    for spelling, common in _ALIKE:
        text = F.regexp_replace(text, spelling, common)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    bsd = text
    for wording, common in _HOLDERS:
        bsd = F.regexp_replace(bsd, wording, common)
    return F.trim(F.when(text.contains("redistributions of source"), bsd)
                  .when(text.contains("free software foundation"), F.regexp_replace(text, _ADDRESS, " ")).otherwise(text))


def find_licenses(documents: DataFrame, known: list[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """Documents that are a known licence as a whole, or hold one as a line of its own.

    Takes doc_id and text; `known` has names and texts.  Returns per document doc_id, license (the name if the
    entire text is a licence, else null), notices (sorted names of the lines that are one) and digest (of the
    canonical text; null if that is empty).  A null text has none of them.  If texts under two names are the
    same in canonical form, the first name counts.
    """
    spark = documents.sparkSession
    names = (spark.createDataFrame([(i, *k) for i, k in enumerate(known)], "place int, name string, text string")
             .groupBy(F.md5(canonical(F.col("text"))).alias("digest")).agg(F.min_by("name", "place").alias("name")))
    names = F.broadcast(names)      # as many rows as `known`
    whole = F.nullif(canonical(F.col("text")), F.lit(""))
    texts = documents.select("doc_id", F.md5(whole).alias("digest"), F.transform(
        F.filter(F.split("text", "\n"), lambda x: x.rlike(_NOTICE)), lambda x: F.md5(canonical(x))).alias("lines"))
    lines = (texts.select("doc_id", F.explode("lines").alias("digest")).join(names, "digest")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("name")).alias("notices"))
             .select(F.col("doc_id").alias("_doc"), "notices"))
    named = texts.drop("lines").join(names.withColumnRenamed("name", "license"), "digest", "left")
    return (named.join(lines, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
            .select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), "digest"))
