"""Licence recognition by sentence rules.

Texts are cut into sentences, each sentence is normalised to lower-case words, and sentences
known from licence texts are replaced by short identifiers. A licence is recognised when the
identifiers of a document contain the ordered sequence of one of its rules; longer rules take
their sentences before shorter ones. Everything happens inside the row that holds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, cut and normalised as ``sentences`` does.
SENTENCES = {
    "mit_name": "mit license",
    "mit_named": "the mit license",
    "mit_notice": "released under the mit license",
    "mit_licensed": "licensed under the mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_include": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit_as_is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "mit_liability": "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "apache_notice": "licensed under the apache license version 2 0",
    "apache_header": "licensed under the apache license version 2 0 the license",
    "apache_may_not": "you may not use this file except in compliance with the license",
    "apache_obtain": "you may obtain a copy of the license at",
    "apache_as_is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache_see": "see the license for the specific language governing permissions and limitations under the license",
    "gpl3_notice": "this work is licensed under the gnu general public license version 3",
    "gpl3_program": "this program is licensed under the gnu general public license version 3",
    "gpl_free": "this program is free software",
    "gpl3_or_later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2_or_later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl_terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl3_later": "either version 3 of the license or at your option any later version",
    "gpl2_later": "either version 2 of the license or at your option any later version",
    "gpl_hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl_implied": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl_notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc_by_notice": "licensed under cc by 4 0",
    "cc_by_sa_notice": "licensed under cc by sa 4 0",
    "cc_by_nc_notice": "licensed under cc by nc 4 0",
    "cc_by_work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc_by_sa_work": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc_by_nc_work": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}
#: (licence, form of the statement, its sentences in order).
RULES = [
    ("MIT", "text", ["mit_grant", "mit_include", "mit_as_is", "mit_liability"]),
    ("MIT", "text", ["mit_grant", "mit_include", "mit_as_is"]),
    ("MIT", "notice", ["mit_notice"]),
    ("MIT", "notice", ["mit_licensed"]),
    ("MIT", "notice", ["mit_name"]),
    ("MIT", "notice", ["mit_named"]),
    ("Apache-2.0", "header", ["apache_header", "apache_may_not", "apache_obtain"]),
    ("Apache-2.0", "header", ["apache_header", "apache_may_not"]),
    ("Apache-2.0", "notice", ["apache_notice"]),
    ("Apache-2.0", "notice", ["apache_header"]),
    ("GPL-3.0-only", "notice", ["gpl3_notice"]),
    ("GPL-3.0-only", "notice", ["gpl3_program"]),
    ("GPL-3.0-or-later", "header", ["gpl_free", "gpl3_or_later", "gpl_hope", "gpl_implied"]),
    ("GPL-3.0-or-later", "header", ["gpl_free", "gpl_terms", "gpl3_later", "gpl_hope", "gpl_implied"]),
    ("GPL-3.0-or-later", "header", ["gpl_free", "gpl_terms", "gpl3_later"]),
    ("GPL-3.0-or-later", "header", ["gpl_free", "gpl3_or_later"]),
    ("GPL-2.0-or-later", "header", ["gpl_free", "gpl2_or_later", "gpl_hope", "gpl_implied"]),
    ("GPL-2.0-or-later", "header", ["gpl_free", "gpl_terms", "gpl2_later", "gpl_hope", "gpl_implied"]),
    ("GPL-2.0-or-later", "header", ["gpl_free", "gpl_terms", "gpl2_later"]),
    ("GPL-2.0-or-later", "header", ["gpl_free", "gpl2_or_later"]),
    ("BSD-3-Clause", "text", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]),
    ("BSD-2-Clause", "text", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("ISC", "text", ["isc_grant"]),
    ("MPL-2.0", "header", ["mpl_notice"]),
    ("CC-BY-4.0", "notice", ["cc_by_notice"]),
    ("CC-BY-4.0", "notice", ["cc_by_work"]),
    ("CC-BY-SA-4.0", "notice", ["cc_by_sa_notice"]),
    ("CC-BY-SA-4.0", "notice", ["cc_by_sa_work"]),
    ("CC-BY-NC-4.0", "notice", ["cc_by_nc_notice"]),
    ("CC-BY-NC-4.0", "notice", ["cc_by_nc_work"]),
    ("Unlicense", "text", ["unlicense"]),
    ("all-rights-reserved", "notice", ["reserved"]),
]
#: Every known sentence holds one of these words; texts without them are not cut up.
CUES = ["licen", "permi", "warrant", "redistribut", "rights reserved", "liable", "this program is free", "public domain"]
#: The end of a sentence; the full stop of "v. 2.0" is none.
_END = r"[.!?;:]+(?!(?<=\b[vV]\.)[^\p{L}\p{N}]+\d)[\"')]*\s+"
_FOUND = "array<struct<licence:string,form:string>>"


def normalised(sentence: Column) -> Column:
    """Words of letters and digits in lower case, joined by one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def without_stars(text: Column) -> Column:
    """The text without the stars that begin the lines of its ``/* ... */`` comments, which
    would pass for list items."""

    def opened(part: Column, i: Column) -> Column:
        comment = F.substring_index(part, "*/", 1)
        rest = F.substring(part, F.length(comment) + 1, F.length(part))
        bare = F.concat(F.regexp_replace(comment, r"\n[ \t]*\*+", "\n"), rest)
        return F.when((i > 0) & F.contains(part, F.lit("*/")), bare).otherwise(part)

    return F.array_join(F.transform(F.split(text, r"/\*"), opened), " ")


def sentences(text: Column) -> Column:
    """Normalised sentences: they end at . ! ? ; or : before white space, at list numbers and
    at lines without letters and digits; other line ends are white space, since licence texts
    are wrapped."""
    cut = F.split(text, _END + r"|\n[^\p{L}\p{N}\n]*\n|\n\s*(?:(?:#+|//+)\s*)?(?:\d+[.)]|[*-])\s+")
    return F.transform(cut, normalised)


def lines(text: Column) -> Column:
    """Normalised sentences that end at every line end too, for one-line notices that follow
    a line without a full stop."""
    return F.transform(F.split(text, _END + r"|\n"), normalised)


def _identifiers(parts: Column) -> Column:
    """Identifiers of the known sentences in ``parts``, in order."""
    by_sentence = F.create_map(*[F.lit(x) for name, s in SENTENCES.items() for x in (s, name)])
    known = F.filter(parts, lambda s: s.isin(*SENTENCES.values()))
    return F.transform(known, lambda s: F.element_at(by_sentence, s))


def _recognised(identifiers: Column) -> Column:
    """Licences whose rule occurs in the identifier sequence, longest rules first."""
    rules = F.array(
        *[
            F.struct(
                F.lit(licence).alias("licence"),
                F.lit(form).alias("form"),
                F.lit("".join(f"<{name}>" for name in names)).alias("sequence"),
            )
            for licence, form, names in sorted(RULES, key=lambda r: -len(r[2]))
        ]
    )
    start = F.struct(
        F.concat(F.lit(""), F.array_join(F.transform(identifiers, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")).alias("left"),
        F.array().cast(_FOUND).alias("found"),
    )

    def take(state: Column, rule: Column) -> Column:
        # A taken sequence leaves a gap, so that no rule matches across it.
        return F.when(
            F.contains(state["left"], rule["sequence"]),
            F.struct(
                F.replace(state["left"], rule["sequence"], F.lit("|")).alias("left"),
                F.array_append(
                    state["found"],
                    F.struct(rule["licence"].alias("licence"), rule["form"].alias("form")),
                ).alias("found"),
            ),
        ).otherwise(state)

    return F.aggregate(rules, start, take, lambda state: F.array_distinct(state["found"]))


def recognise_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``licences`` (array of licence and form) and
    ``sentence_ids`` (known sentences in order of the text).

    Null and empty texts, and texts that hold no known sentence, get empty arrays. Repeated
    rows are kept, and a null id is kept. Other columns are not read.
    """
    text = docs[text_col]
    lowered = F.lower(text)
    cued = F.lit(False)
    for cue in CUES:
        cued = cued | F.contains(lowered, F.lit(cue))
    by_sentence = _identifiers(sentences(without_stars(text)))
    by_line = _identifiers(lines(text))
    empty = F.array().cast("array<string>")
    found = F.when(
        F.coalesce(cued, F.lit(False)),
        # Wrapped sentences are whole only in the first cut, lone notices may be whole only in the second.
        F.struct(by_sentence.alias("wrapped"), by_line.alias("lined")),
    )
    read = docs.select(docs[id_col].alias("id"), found.alias("found"))
    missing = F.array_except("found.lined", "found.wrapped")
    return read.select(
        F.col("id").alias(id_col),
        F.coalesce(F.concat("found.wrapped", missing), empty).alias("sentence_ids"),
    ).select(
        id_col,
        F.when(F.size("sentence_ids") > 0, _recognised(F.col("sentence_ids")))
        .otherwise(F.array().cast(_FOUND))
        .alias("licences"),
        "sentence_ids",
    )
