"""Token counts against a tokenizer library; licence sentences.  Texts are made up but for licence wording."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from burstlens.llm import licences, tokens


def library(pieces, byte_pieces: bool) -> Tokenizer:
    extra = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256) if byte_pieces]
    made = Tokenizer(models.Unigram([*extra, *pieces], unk_id=0, byte_fallback=byte_pieces))
    made.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    return made


def odd_texts(seed: int, letters: str, n: int = 300) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_counts_match_the_library_with_many_ties(byte_pieces):
    """A tiny vocabulary with whole-number scores, so that many segmentations tie."""
    draw = random.Random(4)
    pieces = {"".join(draw.choices("abc" + tokens.SPACE, k=draw.randrange(1, 5))) for _ in range(60)}
    pieces -= {"c"}
    without_inner = {p for p in pieces if tokens.SPACE not in p[1:]}
    runs = {tokens.SPACE * k for k in (1, 2, 4)}
    for chosen in (pieces, pieces | runs, without_inner, without_inner | runs, without_inner - runs):
        scored = [(p, float(-draw.randrange(1, 5))) for p in sorted(chosen)]
        expected, counts = library(scored, byte_pieces), tokens.PieceCounts(scored, byte_pieces)
        for text in ["", " ", "  ", "aé中中b", "é é  é", *odd_texts(5, "aabbc  xé\n")]:
            assert counts.of_text(text) == len(expected.encode(text).ids), repr(text)


def test_runs_of_spaces_take_their_own_pieces():
    counts = tokens.PieceCounts([(p.replace(" ", tokens.SPACE), -1.0) for p in ("a", "b", " ", "  ", " a", "    ")])
    assert [counts.of_text(text) for text in ("a b", "a  b", "a    b", "a\n    b")] == [3, 3, 3, 4]


def test_counts_with_a_public_vocabulary(spark):
    pieces = tokens.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = library(pieces, True)
    texts = ["The quick brown fox jumps over 12 lazy dogs.\nÇa va? 東京", *odd_texts(6, "the andingtio.,\nñü 12Ж")]
    texts += ["a  b", "def f(x):\n    if x:\n        return  1\n", "name      size\na            1", " " * 50 + "x" + " " * 7]
    texts += odd_texts(7, "the     a\n")
    rows = [*enumerate(texts), (9000, None), (9001, ""), (9002, "word " * 100_000), (None, "x"), (1, texts[1])]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, n_tokens string")
    found = tokens.count_tokens(docs, pieces).collect()
    assert [r.n_tokens for r in found] == [len(expected.encode(t).ids) if t else 0 for _, t in rows]
    assert tokens.count_tokens(docs.limit(0), pieces).count() == 0


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    counts = tokens.PieceCounts([("a", -1.0)])
    assert [counts["a" * k] for k in range(1, 9)] == list(range(1, 9)) and len(counts) <= 3


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software to deal in the Software without restriction:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted.
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice."""
ENDORSE = "\n3. The name may not be used to endorse or promote products derived from this software."

CASES = {
    "Some prose.\nReleased under the MIT License.\nMore prose.": ["mit"],
    "x Licensed under CC BY-NC 4.0. y": ["cc-by-nc-4.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.": ["apache-2.0", "mit"],
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://x": ["apache-2.0"],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
    MIT: ["mit"],
    BSD: ["bsd-2-clause"],
    BSD + ENDORSE: ["bsd-3-clause"],
    BSD + ENDORSE + "\n\n" + MIT: ["bsd-3-clause", "mit"],
    "The above copyright notice and this permission notice shall be included in all copies.": [],
    "A driving licence is needed. No warranty.": [],
    "word " * 200_000 + ". Released under the MIT License.": ["mit"],
}


def test_licences(spark):
    rows = [*enumerate([*CASES, None, "", " "]), (0, next(iter(CASES))), (None, "the")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licences string")
    found = licences.find_licences(docs).collect()
    assert [r.licences for r in found] == [CASES.get(text, []) for _, text in rows]
    assert found[10].sentence_ids == ["mit-notice"]
    assert licences.find_licences(docs.limit(0)).count() == 0


#: For every pattern, sentences that take each of its branches, and their identifiers.
SENTENCES = {
    "SPDX-License-Identifier: MIT": "spdx:mit",
    "Licensed under the Apache License 2.0.": "by-name:apache-2.0",
    "Licensed under the Apache License, Version 2.": "by-name:apache-2",
    "You may not use this file except in compliance with the License.": "apache-comply",
    "You may obtain a copy of the License at": "apache-copy",
    "Software distributed under the License is distributed on an \"AS IS\" BASIS.": "apache-warranty",
    "Use it under the GNU Affero General Public License, version 3.": "by-name:agpl-3",
    "Use it under the terms of the GNU Affero General Public License, version 3.0.": "by-name:agpl-3.0",
    "Use it under the GNU Lesser General Public License, version 2.1.": "by-name:lgpl-2.1",
    "Use it under the terms of the GNU Lesser General Public License, version 3.": "by-name:lgpl-3",
    "Use it under the GNU General Public License, version 2.": "by-name:gpl-2",
    "Use it under the terms of the GNU General Public License, version 3.0.": "by-name:gpl-3.0",
    "Use it under the GNU General Public License.": "gpl-unversioned",
    "Use it under the terms of the GNU General Public License.": "gpl-unversioned",
    "Without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.": "gpl-warranty",
    "You should have received a copy of the GNU General Public License.": "gpl-copy",
    "You should have received a copy of the GNU Lesser General Public License.": "gpl-copy",
    "You should have received a copy of the GNU Affero General Public License.": "gpl-copy",
    "This is subject to the terms of the Mozilla Public License, v. 2.0.": "by-name:mpl-2.0",
    "This is subject to the terms of the Mozilla Public License, version 2.0.": "by-name:mpl-2.0",
    "Licensed under the Mozilla Public License 2.0.": "by-name:mpl-2.0",
    "Released under the Mozilla Public License, version 1.1.": "by-name:mpl-1.1",
    "Licensed under a CC BY 4.0.": "by-name:cc-by-4.0",
    "Released under CC BY 4.0.": "by-name:cc-by-4.0",
    "Released\nunder CC BY-NC-ND 3.0.": "by-name:cc-by-nc-nd-3.0",
    "Released under Creative Commons BY-SA 4.0.": "by-name:cc-by-sa-4.0",
    "Distributed under the terms of the Creative Commons Attribution License, which permits use.": "by-name:cc-by",
    "This is free and unencumbered software released into the public domain.": "by-name:unlicense",
    "Licensed as CC0.": "by-name:cc0",
    "Released under CC0.": "by-name:cc0",
    "Released into the public domain.": "by-name:cc0",
    "Dedicated to the public\ndomain": "by-name:cc0",
    "Licensed under the MIT license.": "by-name:mit",
    "Released under the MIT license.": "by-name:mit",
    "Licensed under the BSD license.": "by-name:bsd",
    "Released under a BSD-style license.": "by-name:bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit-grant",
    "The copyright notice and this permission notice shall be included in all copies.": "mit-notice",
    "The software is provided \"as is\", without warranty of any kind.": "mit-warranty",
    "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc-grant",
    "Redistribution and use in source and binary forms, with or without modification": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice.": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice.": "bsd-binary",
    "It may not be used to endorse or promote products derived from this software.": "bsd-endorse",
    "This software is provided by the authors \"as is\" and any express or implied warranties": "bsd-warranty",
}


def test_every_known_sentence_is_found_alone(spark):
    docs = spark.createDataFrame([*enumerate(SENTENCES)], "doc_id long, text string")
    found = {r.doc_id: r.sentence_ids for r in licences.find_licences(docs).collect()}
    assert {text: found[k] for k, text in enumerate(SENTENCES)} == {text: [name] for text, name in SENTENCES.items()}
    known = {name.split("$")[0] for name, _ in licences.SENTENCES}
    assert all(any(name.startswith(start) for name in SENTENCES.values()) for start in known)


WRITTEN_OUT = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
    "Licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa-3.0",
    "Licensed under the Creative Commons Attribution-Share Alike License, version 3.0.": "cc-by-sa-3.0",
    "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd-4.0",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc-4.0",
    "Released under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": "cc-by-nc-sa-4.0",
    "Released under a Creative Commons Attribution-Noncommercial-No Derivative Works 3.0 License.": "cc-by-nc-nd-3.0",
    "Released under the terms of the Creative Commons Zero license.": "cc0",
    "Licensed under the terms of CC BY-SA 4.0.": "cc-by-sa-4.0",
    "Licensed under the terms of the CC0 license.": "cc0",
    "Licensed under the terms of the MIT license.": "mit",
    "Licensed under the terms of the BSD license.": "bsd",
    "Licensed under the terms of the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "Licensed under the terms of the GNU General Public License, version 3.": "gpl-3",
    "Licensed under the terms of the GNU Lesser General Public License, version 3.": "lgpl-3",
    "Licensed under the terms of the GNU Affero General Public License, version 3.": "agpl-3",
}


def test_names_written_out_and_terms_of_licences(spark):
    docs = spark.createDataFrame([*enumerate(WRITTEN_OUT)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert {text: found[k] for k, text in enumerate(WRITTEN_OUT)} == {text: [name] for text, name in WRITTEN_OUT.items()}


#: Notices as they stand in real repositories, and the licences they give.
NOTICES = {
    "// SPDX-License-Identifier: MIT\n#include <stdio.h>\nint main() { return 0; }": ["mit"],
    "/* Copyright 2020 A. Author\n * SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */": ["gpl-2.0-only"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "# SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR CC0-1.0\nimport os": ["mit", "bsd-3-clause", "cc0-1.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license": ["apache-2.0", "mit"],
    "Licensed under the Apache License, Version 2.0 or the MIT license.": ["apache-2.0", "mit"],
    "The program was released in 1990 and is not in the public domain.": [],
    "It was not released into the public domain.": [],
    "Licensed under the GNU GPL v3.": ["gpl-3"],
    "Released under GPLv2 or the MIT license.": ["gpl-2", "mit"],
    "Distributed under the LGPL 2.1.": ["lgpl-2.1"],
    "This is free and unencumbered software released into the public domain.": ["unlicense"],
    "It is licensed under the GNU General Public License, either version 2 of the License, or any later version.": ["gpl-2"],
}


def test_notices_of_real_repositories(spark):
    docs = spark.createDataFrame([*enumerate(NOTICES)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert {text: found[k] for k, text in enumerate(NOTICES)} == NOTICES


def test_bytes_that_are_no_text(spark):
    """One stray byte in a text stops no operator."""
    from burstlens.llm import decontamination, languages, neardup, scoring

    docs = spark.sql(
        "SELECT id AS doc_id, cast(concat(cast('one two three ' AS binary), unhex('FFC3'), cast(' four' AS binary)) AS string) AS text, 'en' AS lang"
        " FROM range(3)"
    )
    assert {r.n_tokens > 0 for r in tokens.count_tokens(docs, [("a", -1.0), (tokens.SPACE, -1.0)]).collect()} == {True}
    assert {r.component_id for r in neardup.near_duplicates(docs).collect()} == {0}
    assert {r.lang_pred for r in languages.identify(docs, languages.train(docs)).select("lang_pred").collect()} == {"en"}
    assert scoring.score(docs, docs.doc_id >= 0).count() == 3
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert {r.n_hit for r in decontamination.contamination(docs, items).select("n_hit").collect()} == {2}
