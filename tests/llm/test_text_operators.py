"""The text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

from postwave.llm.decontamination import find_test_passages, remove_contaminated, remove_passages
from postwave.llm.html_text import extract_text
from postwave.llm.licenses import find_licenses, template_table
from postwave.llm.line_quality import labelled_sample, score_documents, train
from postwave.llm.near_duplicates import keep_one_of_each, near_duplicates
from postwave.llm.packing import default_tokenizer, pack_documents
from postwave.llm.pii import pseudonymise
from postwave.llm.quality_rules import judge_documents, keep_regular
from postwave.llm.secrets import find_secrets
from postwave.llm.warc import read_archives, restore_payloads, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, key int, shared int"
# Columns "id", "key" and "shared" are there to clash with names that operators use inside.
EMPTY_ROWS = [(900, None, None, None, None, None, None, None), (901, "", "en", None, 0, "x", 1, 1), (902, " \n\t ", None, "s", 4, "x", 1, 1)]


def made(spark, texts, start=0):
    rows = [(start + i, t, "en", f"s{i % 3}", len(t), "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + EMPTY_ROWS, DOCS)


def words(seed, n, vocabulary=400):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(vocabulary)}" for _ in range(n)]


def test_near_duplicates_equal_all_pairs(spark):
    chosen = random.Random(5)
    base = words(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), "one two", "One  two", "one"]
    for _ in range(60):
        copy = list(base)
        for _ in range(chosen.randrange(6)):
            copy[chosen.randrange(len(copy))] = f"new{chosen.randrange(9)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(i, 40) + base[:50]) for i in range(20)]
    docs = made(spark, texts)
    sets, group = {}, {}
    for row in docs.collect():
        w = (row.text or "").lower().split()
        sets[row.doc_id] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
        group[row.doc_id] = row.doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(words(i, 80)) for i in range(4))
    # Repeated rows, null ids, and two texts that share id 5, one of them a near copy of text 1.
    rows = [(1, a), (1, a), (None, b), (None, b + " x"), (5, a + " x"), (5, c), (7, d), (8, ""), (8, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(got) == 6 and {(1, a), (5, c), (7, d), (8, "")} < set(got)
    assert len([r for r in got if r[0] is None]) == 1 and got.count((8, "")) == 2


def test_test_passages_are_found_and_removed(spark):
    item, short = words(7, 20), ["Only", "three", "Words"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (None, None), (3, "...")], "item_id long, text string")
    clean = " ".join(words(8, 60))
    docs = made(spark, [clean, "A b, " + "-".join(item[2:17]).upper() + "! c d", "é only. THREE words", " ".join(item[:12]), clean])
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_test_passages(docs, benchmark).collect()}
    assert found[0] == found[4] == (60, 0, []) and found[3] == (12, 0, [])
    assert found[1] == (19, 15, ["1"]) and found[2] == (4, 3, ["2"])
    assert found[900] == found[901] == found[902] == (0, 0, [])
    assert {r.doc_id for r in remove_contaminated(docs, benchmark).collect()} == {0, 3, 4, 900, 901, 902}
    cut = {r.doc_id: r.text for r in remove_passages(docs, benchmark).collect()}
    assert cut[1] == "A b, c d" and cut[2] == "é " and cut[0] == clean and cut[900] is None
    twice = find_test_passages(docs.union(docs), benchmark)
    assert twice.count() == 2 * docs.count()


def test_secrets_are_judged_by_their_owners(spark):
    # These credentials are made up for the test.
    copied, own = "ab" * 16, "AKIA" + "Q7" * 9
    texts = [f"é token = '{copied}'"] * 3 + [f"Key {own}; secret: abc password=longenough1"]
    found = {r.doc_id: r.secrets for r in find_secrets(made(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end, s.live, s.owners) for s in found[0]] == [(0, 2, 43, False, 3), (2, 11, 43, False, 3)]
    assert [(s.kind, s.start, s.end, s.live) for s in found[3]] == [(1, 4, 26, True), (0, 40, 60, True)]
    assert found[900] == found[901] == []


def test_pseudonyms_keep_format_and_links(spark):
    # Persons and numbers are made up for the test.
    text = "Ann.x@mail.org +1 (017) 555-7713 4111111111111111 1234567812345678 10.2.3.255 300.1.1.1 2024-02-29 2024-02-31"
    docs = made(spark, [text, "again 4111111111111111 and 4111-1111-1111-1111.", "x"])
    got = {r.doc_id: r.text for r in pseudonymise(docs, "key").collect()}
    parts, before = got[0].split(" "), text.split(" ")
    assert [a == b for a, b in zip(parts, before, strict=True)] == [False, True, False, False, False, True, False, True, False, True]
    assert re.sub(r"\d", "9", " ".join(parts[1:5])) == re.sub(r"\d", "9", " ".join(before[1:5]))
    digits = [int(c) for c in parts[4]]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    card = parts[4]
    assert got[1] == f"again {card} and {'-'.join(card[i:i + 4] for i in range(0, 16, 4))}."
    assert got[2] == "x" and got[900] is None and got[901] == ""
    dates = made(spark, [f"{y}-01-{d:02d}" for y in range(1990, 2010) for d in range(1, 29)])
    moved = [r.text for r in pseudonymise(dates, "key").where("doc_id < 900").collect()]
    assert len(set(moved)) == len(moved) and all(re.fullmatch(r"\d{4}-\d\d-\d\d", d) for d in moved)


def test_grouped_cards_and_timestamps_are_replaced(spark):
    # These numbers are made up for the test.
    docs = made(spark, ["3782 822463 10005 378282246310005 3782-822463-10006", "2024-02-29T10:15 2024-02-29 2024-02-29Tx"])
    got = {r.doc_id: r.text for r in pseudonymise(docs, "key").collect()}
    first, second, third, plain, wrong = got[0].split(" ")
    assert first + second + third == plain != "378282246310005" and (len(second), wrong) == (6, "3782-822463-10006")
    stamped, day, other = got[1].split(" ")
    assert stamped == day + "T10:15" and day != "2024-02-29" and other == "2024-02-29Tx"


def test_packing_places_every_token_once(spark):
    texts = [" ".join(words(i, n)) for i, n in enumerate([5, 900, 3000, 40, 1, 700, 700, 700] * 4)]
    docs, tokenizer = made(spark, texts), default_tokenizer()
    pieces, places = {}, {}
    for r in pack_documents(docs, tokenizer, size=512, open_windows=4).collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in docs.collect():
        assert [i for _, ids in sorted(pieces[row.doc_id]) for i in ids] == [*tokenizer.encode(row.text or "").tolist(), 1]
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(own[-1]) <= 512
    assert sum(sum(own[-1]) for own in places.values()) > 0.95 * 512 * (len(places) - 1)


def test_tokens_equal_those_of_the_vocabulary_file():
    whole, fast = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), default_tokenizer()
    chosen = random.Random(3)
    texts = ["", " ", "x  ", "a<|endoftext|>  <|endoftext|> b", "I'll don't 'LL", "x\x1c \x85\u3000y"]
    texts += ["a" + gap * 150_000 + end for gap in (" ", "\n", "\u3000 ") for end in ("", "b", "\tb", "<|endoftext|>")]
    texts += ["".join(chr(chosen.choice([32, 10, chosen.randrange(32, 127), chosen.randrange(0x3000), chosen.randrange(0xE000, 0x1FFFF)]))
                      for _ in range(12)) for _ in range(2000)]
    for text in texts:
        assert fast.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:20]
    assert len(fast.encode("a" + " " * 3_000_000 + "b" + "\n" * 3_000_000)) > 0


def test_archives_give_back_every_page(spark, scratch_dir):
    # WARC headers inside a page must not be taken for records.
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    rows = [(3, "http://a b", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/warc", records_per_file=2)
    got = {r.page_id: r for r in read_archives(spark, scratch_dir + "/warc").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("response", None), "3": ("revisit", "1"), "": ("revisit", "1"), "2": ("response", None), "4": ("response", None), "5": ("response", None)}
    assert got["1"].payload.decode() == page and got["5"].payload == b"" and got["3"].payload is None
    assert got["3"].payload_bytes == len(page.encode()) and got["3"].payload_digest == got["1"].payload_digest


def test_pages_read_as_a_browser_shows_them(spark):
    pages = {
        "<title>t</title><p>a<p><b>b</b> c<br>d</p>e<script>'</p>'</script>": "a\n\nb c\nd\n\ne",
        "<ul><li>a<li>b<ol start=9><li>c<li>d</ol></ul>": "* a\n* b\n  9. c\n 10. d",
        "<table><tr><th>Name<th>Qty<tr><td rowspan=2>pear tree<td>3<tr><td>4</table>end": "Name       Qty\npear tree  3\n           4\nend",
        "<div hidden>x<p>y</div>a<i style='display: none'>q</i><b hidden>x<p>y</b>z": "a\n\nz",
        "1 < 2 &lt;b&gt;<!-- > --> <pre>\n x\n  y</pre><a title='>'>z</a><p cut": "1 < 2 <b>\n\n x\n  y\n\nz",
        "<table>" + "<tr><td rowspan=0>a" * 1000: None, "": "",
    }
    rows = [(i, page, "x") for i, page in enumerate(pages)] + [(None, None, "x")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert len(got) == len(rows) and got[None] is None
    for i, want in enumerate(pages.values()):
        assert got[i] == want if want is not None else got[i].split() == ["a"] * 1000


def test_repeated_pages_survive_archives(spark, scratch_dir):
    page = "<p>é</p>" * 40
    rows = [(1, "u", page), (2, "v", page), (3, "w", "short"), (4, "x", page + "2"), (5, "y", page + "2")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("first", "again"):
        write_archives(pages, f"{scratch_dir}/{name}")
        read = restore_payloads(read_archives(spark, f"{scratch_dir}/{name}"))
        pages = read.select(read.page_id.cast("long"), read.target_uri.alias("url"), read.payload.cast("string").alias("html"))
        assert sorted(tuple(r) for r in pages.collect()) == rows
    other = read_archives(spark, f"{scratch_dir}/first").selectExpr(
        "* except (payload_digest)", "if(record_type = 'revisit', 'sha1:x', payload_digest) as payload_digest")
    assert {r.page_id: r.payload.decode() for r in restore_payloads(other).collect()} == {str(i): html for i, _, html in rows}


def test_quality_counts_and_outliers(spark):
    texts = [" ".join(words(i, 80 + i % 40)) for i in range(400)]
    texts += [" ".join(w + "###" for w in words(i, 90)) for i in range(5)] + ["a b c " * 30, "x\ny\nx\n \n \n"]
    got = {r.doc_id: r for r in judge_documents(made(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = text.split()
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) for j in range(3) if windows[tuple(w[k:k + 3])] > 1}
        lines = [x for x in text.split("\n") if x.strip()]
        want = (len(w), len("".join(w)), text.count("#"), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    assert [i for i in range(405) if not got[i].kept] == list(range(400, 405))
    assert got[405].base_failed and got[406].base_failed and got[900].base_failed
    assert keep_regular(made(spark, texts)).count() == 400


def test_small_sources_are_judged_by_their_language(spark):
    normal = lambda i: " ".join(words(i, 80 + i % 40))
    odd = " ".join(w + "###" for w in words(1, 90))
    rows = [(i, normal(i), "en", "large") for i in range(300)] + [(300 + i, normal(i), "en", "small") for i in range(20)]
    rows += [(400, odd, "en", "small"), (401, odd, "de", "small"), (402, normal(5), "de", "small"), (403, odd, None, None)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i in got if not got[i].kept} == {400, 401, 403}
    assert all(r.distance is not None for r in got.values())


def test_lines_speak_for_their_document(spark):
    good = [". ".join(" ".join(words(i + k, 12)) for k in range(3)) + ".\n" + " ".join(words(i, 9)) for i in range(150)]
    bad = ["\n".join(" | ".join(w + "##" for w in words(i + k, 4)) for k in range(4)) for i in range(150)]
    rows = [(t, int(i < 100)) for i, t in enumerate(good[:100] + bad[:100])] + [(None, 1), ("x", None)]
    field = train(spark.createDataFrame(rows, "text string, quality int"))
    scores = {r.doc_id: r.score for r in score_documents(made(spark, good[100:] + bad[100:]), field).collect()}
    assert all((scores[i] >= 0.5) == (i < 50) for i in range(100))
    assert scores[900] == scores[901] == scores[902] == 0
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (None, 1), (777, 1)], "doc_id long, quality int")
    docs = made(spark, good[:5])
    assert {(r.doc_id, r.quality, r.text) for r in labelled_sample(docs, labels).collect()} == {(1, 0, good[1]), (2, 1, good[2])}
    assert labelled_sample(docs.withColumnRenamed("key", "quality"), labels, most=1).count() <= 1


def test_licenses_come_from_text_or_directory(spark):
    rows = [(1, "Released under the MIT License.", "r/LICENSE"), (2, "code", "r/a/b/x.py"), (3, "code", "other/x.py"),
            (4, "x\nLicensed under the Apache License, Version 2.0.\ny", "r/a/y.py"), (5, None, None), (6, "a driver license", "z")]
    got = {r.doc_id: (r.license, r.found_in) for r in find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string, path string"), template_table(spark)).collect()}
    assert got == {1: ("MIT", "text"), 2: ("MIT", "directory"), 3: (None, None), 4: ("Apache-2.0", "text"), 5: (None, None), 6: (None, None)}


def test_wrapped_license_notices_are_read_whole(spark):
    gnu = """/* Copyright (C) 2020 A. Writer
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */
int main(void) {{ return 0; }}"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/.
import os"""
    title = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Everyone is permitted to copy"
    texts = [gnu.format(2), gnu.format(3), mpl, title, "prose\nThis program is licensed under the GNU General\nPublic License, version 2.\nprose", "code"]
    # Enough other documents for the terms' weights to differ.
    rows = [(i, t, "lib/COPYING" if i == 3 else "lib/x/y.c" if i == 5 else f"f{i}.c") for i, t in enumerate(texts)]
    rows += [(100 + i, f"this is the {i} of 2 or 3 words and a version", "z/a.txt") for i in range(50)]
    got = {r.doc_id: r.license for r in find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string, path string"), template_table(spark)).collect()}
    assert [got[i] for i in range(6)] == ["GPL-2.0", "GPL-3.0", "MPL-2.0", "GPL-2.0", "GPL-2.0", "GPL-2.0"]
    assert all(got[100 + i] is None for i in range(50))


@pytest.mark.parametrize("apply", [
    near_duplicates, find_secrets, judge_documents, lambda d: pseudonymise(d, "k"),
    lambda d: pack_documents(d, default_tokenizer()), lambda d: find_test_passages(d, d.select(d.doc_id.alias("item_id"), "text")),
    lambda d: find_licenses(d.withColumn("path", d.text), template_table(d.sparkSession))])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], DOCS)).count() == 0
