"""Recognise licences by their sentences.

Texts are cut into sentences; known licence sentences become identifiers, and
the sequence of a text's identifiers is matched against rules for whole
licences.  All steps are Spark SQL expressions over one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every known sentence contains one of these; other texts and sentences need no further look.
TRIGGER = (
    r"(?i)licen[sc]|copyright|warrant|redistribut|permi[st]|spdx|public[\W_]+domain|as[\W_]+is|notice[\W_]+shall|endorse"
    r"|(?:released|distributed)[\W_]+under|creative[\W_]+commons|cc0"
)

#: Parts of Creative Commons names that are written out, and what sentences are searched for instead.
ABBREVIATIONS = [
    (r"\b(?:cc|creative commons) attribution\b", "creative commons by"),
    (r"\bcreative commons (?:zero|0)\b", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s?(?: works)?\b", "nd"),
    (r"\b(?:gnu )?agpl ?v?(?=[\d ]|$)", "gnu affero general public license "),
    (r"\b(?:gnu )?lgpl ?v?(?=[\d ]|$)", "gnu lesser general public license "),
    (r"\b(?:gnu )?gpl ?v?(?=[\d ]|$)", "gnu general public license "),
    (r"\bpublic license (?:v ?)?(?=\d)", "public license version "),
    (r" +", " "),
]

#: Where a sentence names one more licence to choose from.
CHOICE = r" (?:and|or) (?:under )?(?:the )?(?=(?:mit|apache|bsd|mozilla|gnu|cc|cc0|creative commons) )"
#: Between the names of an SPDX expression; exceptions after "with" belong to the licence before them.
SPDX_NAME = r"(?<=spdx license identifier | or | and )[a-z0-9.][a-z0-9. ]*?(?= (?:or|and|with) |$)"

#: How sentences lead up to a licence's name.
_UNDER = r".*(?:licensed|released|distributed) under (?:the terms (?:and conditions )?of )?(?:(?:the|an?) )?"

#: Identifiers of known sentences, and patterns for them in lower case, without
#: punctuation but for dots inside numbers.  $1 and $2 take what brackets hold.
SENTENCES = [
    ("spdx:$1", r"spdx ([a-z0-9. ]+)"),
    ("by-name:apache-$1", _UNDER + r"apache license(?: version)? (\d(?:\.\d)?).*"),
    ("apache-comply", r".*you may not use this file except in compliance with the license.*"),
    ("apache-copy", r".*you may obtain a copy of the license at.*"),
    ("apache-warranty", r".*software distributed under the license is distributed on an as is basis.*"),
    ("by-name:agpl-$1", r".*under (?:the terms of )?(?:the )?gnu affero general public license.* version (\d(?:\.\d)?).*"),
    ("by-name:lgpl-$1", r".*under (?:the terms of )?(?:the )?gnu lesser general public license.* version (\d(?:\.\d)?).*"),
    ("by-name:gpl-$1", r".*under (?:the terms of )?(?:the )?gnu general public license.* version (\d(?:\.\d)?).*"),
    ("gpl-unversioned", r".*under (?:the terms of )?(?:the )?gnu general public license.*"),
    ("gpl-warranty", r".*without even the implied warranty of merchantability or fitness for a particular purpose.*"),
    ("gpl-copy", r".*you should have received a copy of the gnu (?:lesser |affero )?general public license.*"),
    ("by-name:mpl-$1", r".*subject to the terms of the mozilla public license v(?:ersion)? ?(\d\.\d).*"),
    ("by-name:mpl-$1", _UNDER + r"mozilla public license(?: v(?:ersion)?)? ?(\d\.\d).*"),
    ("by-name:cc-$1-$2", _UNDER + r"(?:cc|creative commons) (by(?: (?:nc|nd|sa))*)(?: license)?(?: version)? (\d\.\d).*"),
    ("by-name:cc-$1", _UNDER + r"(?:cc|creative commons) (by(?: (?:nc|nd|sa))*+)(?: .*)?"),
    ("by-name:unlicense", r".*free and unencumbered software released into the public domain.*"),
    ("by-name:cc0", r".*(?:licensed|released|distributed|dedicated).* cc0(?: .*)?"),
    ("by-name:cc0", r".*(?<!not )(?:dedicated to|released into) the public domain.*"),
    ("by-name:mit", _UNDER + r"mit license.*"),
    ("by-name:bsd", _UNDER + r"bsd(?: style)? license.*"),
    ("mit-grant", r".*permission is hereby granted free of charge to any person obtaining a copy.*"),
    ("mit-notice", r".*copyright notice and this permission notice shall be included in all copies.*"),
    ("mit-warranty", r".*the software is provided as is without warranty of any kind.*"),
    ("isc-grant", r".*permission to use copy modify and or distribute this software for any purpose.*"),
    ("bsd-grant", r".*redistribution and use in source and binary forms with or without modification.*"),
    ("bsd-source", r".*redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r".*redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-endorse", r".*used to endorse or promote products derived from this software.*"),
    ("bsd-warranty", r".*this software is provided by the .* as is and any express or implied warranties.*"),
]

#: Licences and the identifier sequences that show them.  At each place of a
#: text's sequence the first rule that fits takes its identifiers.
RULES = [
    ("mit", "mit-grant(?: mit-notice)?(?: mit-warranty)?"),
    ("isc", "isc-grant(?: mit-warranty)?"),
    ("bsd-3-clause", "bsd-grant bsd-source bsd-binary bsd-endorse(?: bsd-warranty)?"),
    ("bsd-2-clause", "bsd-grant bsd-source bsd-binary(?: bsd-warranty)?"),
    ("$1", r"by-name:(\S+)(?: apache-comply)?(?: apache-copy)?(?: apache-warranty)?(?: gpl-warranty)?(?: gpl-copy)?"),
    ("$1", r"spdx:(\S+)"),
    ("gpl", "gpl-unversioned(?: gpl-warranty)?(?: gpl-copy)?"),
]


def _sentences(text: Column) -> Column:
    """Normalised sentences that may belong to a licence: lower case, words and numbers
    only, single spaces, one way to write each name.  A sentence ends at its full stop or semicolon, but not
    at the one of "v. 2.0"; it may run over several lines, up to an empty one.  An SPDX tag ends with its line.
    A sentence that names several licences becomes one for each."""
    lines = F.regexp_replace(text, r"(?i)(spdx-license-identifier:[^\r\n]*)", "\n\n$1\n\n")
    parts = F.filter(F.split(lines, r"(?<=[.!?;])(?<!\bv\.)\s+|\n\s*\n"), lambda s: s.rlike(TRIGGER))

    def normalised(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}\p{N}.]|\.(?!\d))+", " "))
        names = F.transform(F.regexp_extract_all(words, F.lit(SPDX_NAME), F.lit(0)), lambda name: F.concat(F.lit("spdx "), name))
        plain = words
        for written, known in ABBREVIATIONS:
            plain = F.regexp_replace(plain, written, known)
        choices = F.split(F.regexp_replace(F.trim(plain), r"\beither (?:of )?", ""), CHOICE)
        named = F.transform(choices, lambda c, i: F.when(i == 0, c).otherwise(F.concat(F.lit("licensed under "), c)))
        leads = F.get(choices, F.lit(0)).rlike(r"\b(?:licensed|released|distributed) under ")
        return F.when(words.startswith("spdx license identifier "), names).when(leads, named).otherwise(F.array(F.trim(plain)))

    return F.flatten(F.transform(parts, normalised))


def _identifier(sentence: Column) -> Column:
    """The identifier of the first pattern that fits; null for other sentences."""
    found = [
        F.when(sentence.rlike(f"^{pattern}$"), F.regexp_replace(sentence, f"^{pattern}$", name))
        for name, pattern in SENTENCES
    ]
    return F.translate(F.coalesce(*found), " ", "-")


def _licence(sequence: Column) -> Column:
    """The name of the rule that fits a whole piece of a sequence."""
    return F.coalesce(
        *[F.when(sequence.rlike(f"^{p}$"), F.regexp_replace(sequence, f"^{p}$", name)) for name, p in RULES]
    )


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentence_ids`` (known licence sentences in text order) and
    ``licences`` (names of the licences they show, each once, in text order).

    Null, empty and other texts without licence sentences get empty arrays;
    sentences that complete no rule stay in ``sentence_ids`` alone.
    """
    nothing = F.array().cast("array<string>")
    identified = F.filter(F.transform(_sentences(F.col("text")), _identifier), lambda i: i.isNotNull())
    anywhere = "(?<!\\S)(?:" + "|".join(pattern.replace("(\\S+)", "\\S+") for _, pattern in RULES) + ")(?!\\S)"
    pieces = F.regexp_extract_all(F.array_join("sentence_ids", " "), F.lit(anywhere), F.lit(0))
    marked = docs.select(
        "doc_id", F.when(F.col("text").rlike(TRIGGER), identified).otherwise(nothing).alias("sentence_ids")
    )
    return marked.select(
        "doc_id",
        "sentence_ids",
        F.when(F.size("sentence_ids") > 0, F.array_distinct(F.transform(pieces, _licence)))
        .otherwise(nothing)
        .alias("licences"),
    )
