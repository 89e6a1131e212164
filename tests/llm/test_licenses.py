"""Licence notices, each of which has its own licence or none."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from postwave.llm.licenses import BSD_GRANT, TEMPLATES, find_licenses, template_table

NOTICES = {
    "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "under the terms of the GNU Affero General Public License as published by\nthe Free Software Foundation, version 3": "AGPL-3.0",
    "Licensed under the BSD 2-Clause License.": "BSD-2-Clause",
    BSD_GRANT: "BSD-2-Clause",
    BSD_GRANT + "\n\n3. Neither the name of the author nor the names of its contributors may be used to endorse or\n"
                "promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
    "The Apache Software License, Version 1.1": "Apache-1.1",
    "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "Licensed under the Eclipse Public License 2.0": "EPL-2.0",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "ISC",
    "subject to the Mozilla Public License Version 1.1": "MPL-1.1",
    "Released under the MIT Licence.": "MIT",
    "Licensed under the European Union Public License, version 1.2.": None,
    "Licensed under the Mozilla Public License, version 3.": None,
    "The film was released under the title of the book.": None,
}


@pytest.fixture(scope="module")
def texts():
    return [f"prose about {i}\n\n{notice}\n\nmore prose" for i, notice in enumerate(NOTICES)] + [f"filler {i} text and the rest" for i in range(40)]


def test_a_notice_has_its_own_licence_or_none(spark, texts):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, path string")
    got = {r.doc_id: r for r in find_licenses(docs, template_table(spark)).collect()}
    assert [got[i].license for i in range(len(texts))] == [*NOTICES.values()] + [None] * 40

    def terms(text):
        return re.findall("[a-z0-9]+", text.lower().replace("licence", "license"))

    def vector(text):
        raw = {t: (1 + math.log(n)) * (1 + math.log((1 + len(texts)) / (1 + seen[t]))) for t, n in Counter(terms(text)).items() if t in known}
        return {t: w / math.hypot(*raw.values()) for t, w in raw.items()}

    known = {t for _, _, template in TEMPLATES for t in terms(template)}
    seen = Counter(t for text in texts for t in set(terms(text)))
    for i, notice in enumerate(NOTICES):
        if "\n" in notice or not got[i].license:
            continue
        passage = vector(notice)
        own = max(sum(w * passage.get(t, 0) for t, w in vector(template).items()) for name, _, template in TEMPLATES if name == got[i].license)
        assert got[i].similarity == pytest.approx(own, abs=1e-6)


def test_templates_have_the_words_that_name_them():
    for _, names, template in TEMPLATES:
        assert set(names.split()) <= set(re.findall("[a-z0-9]+", template.lower())), template
