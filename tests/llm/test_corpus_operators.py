"""Corpus operators against brute-force versions, exact round trips and the tokenizers' own libraries.

All texts, chats, addresses and licence lines below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import textwrap
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotestar.llm import chat, licences, outliers, packing, pieces, repeats, simhash, token_counts, urls, winnowing
from quotestar.llm.graph import component_labels

TEXTS = "doc_id long, text string"
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(seed: int = 1, count: int = 120) -> list[tuple[int, str | None]]:
    """Random texts with shared passages, copies, and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["the", "of", "über", "don't", "naïve,", "x" * 9] + [f"word{n}" for n in range(200)]

    def words(count: int) -> str:
        return " ".join(draw.choice(vocabulary) for _ in range(count))

    passages, rows = [words(40) for _ in range(3)], []
    for doc_id in range(count):
        text = words(draw.randint(0, 90))
        for _ in range(draw.randint(0, 2)):
            at = draw.randint(0, len(text))
            text = text[:at] + draw.choice(passages)[draw.randint(0, 40) :] + text[at:]
        rows.append((doc_id, text))
    odd = [None, "", " \n\t", "a" * 700, "ha " * 200, "漢字かな" * 60, rows[3][1], rows[3][1] + " end",
           "<|endoftext|>", "line\nline\nline", "one", "\x1c \x85 \xa0"]
    return rows + [(1000 + n, text) for n, text in enumerate(odd)] + [(-5, rows[7][1])]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The texts in several partitions, with extra columns whose names operators use themselves."""
    extra = {name: F.lit("x") for name in ("print", "tag", "spans", "n_tokens", "lang", "source", "block")}
    return spark.createDataFrame(rows, TEXTS).repartition(4).withColumns(extra)


OPERATORS = {
    "simhash": simhash.near_duplicates,
    "pieces": lambda docs: pieces.encode_pieces(docs, PIECES),
    "winnowing": winnowing.edit_resistance,
    "token counts": lambda docs: token_counts.count_tokens(docs, BPE, 1024),
    "quality": outliers.quality_verdicts,
    "packing": lambda docs: packing.pack_documents(docs, BPE),
    "licences": licences.scan_licences,
    "repeats": repeats.without_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_or_null_rows(spark, name):
    schema = TEXTS + ", lang string, source string"
    assert OPERATORS[name](spark.createDataFrame([], schema)).count() == 0
    odd = [(1, "some text", "en", None), (1, "some text", "en", None), (None, None, None, None), (None, "t", None, "s")]
    assert OPERATORS[name](spark.createDataFrame(odd, schema)).count() == 4


def test_any_four_byte_positions_include_an_indexed_triple():
    triples = [set(triple) for triple in simhash.position_triples()]
    assert len(triples) == 20
    assert all(any(triple <= set(four) for triple in triples) for four in combinations(range(8), 4))


def test_near_duplicates_equal_all_pairs(documents, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert len(found) == len(rows) and found[1001].fingerprint == "0" * 16
    ids = sorted(found)
    prints = np.array([int(found[doc_id].fingerprint, 16) for doc_id in ids], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    label = np.array(ids)
    while not np.array_equal(label, lower := np.array([label[row].min() for row in near])):
        label = lower
    assert label.tolist() == [found[doc_id].component_id for doc_id in ids]


def test_posting_lists_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    prints = [(1 << 40) | n for n in range(64)]
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    labels = component_labels(simhash.near_links(table, 1)).collect()
    assert {r.node for r in labels} == set(prints) and len({r.label for r in labels}) == 1


def test_components_of_a_long_path_and_a_star(spark):
    links = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1100)] + [(7, 7)]
    labels = component_labels(spark.createDataFrame(links, "a long, b long")).collect()
    groups = Counter(r.label for r in labels)
    assert sorted(groups.values()) == [100, 201]


def test_repeated_passages_equal_a_scan_of_every_window(documents, rows):
    seen: set[bytes] = set()
    want = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(window)
        want[doc_id] = bytes(byte for byte, cut in zip(data, covered, strict=True) if not cut)
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(documents).collect()}
    assert got == want
    whole = repeats.without_repeats(documents, whole_characters=True).select("kept").collect()
    assert all(bytes(r.kept).decode("utf-8") is not None for r in whole)


def test_many_texts_without_an_id_keep_what_repeats_nowhere(spark):
    draw = random.Random(7)
    unique = [(None, "".join(draw.choices("abcdefgh ", k=draw.randint(100, 400)))) for _ in range(3000)]
    passage = "".join(draw.choices("ijklmnop ", k=150))
    sharing = [(None, f"{n:05d}{passage}") for n in range(1000)]
    found = repeats.without_repeats(spark.createDataFrame(unique + sharing, TEXTS), whole_characters=True).collect()
    kept = Counter(bytes(r.kept).decode() for r in found)
    assert all(kept[text] == 1 for _, text in unique)
    assert sum(passage in text for text in kept) == 1


def test_runs_that_share_only_their_first_digit_are_told_apart():
    count = 300_000
    one, rest = np.ones(count, np.int64), np.random.default_rng(3).integers(0, 1 << 64, count, np.uint64)
    rows = repeats.record(5 * one, rest, np.arange(count), 0 * one, 7 * one, one, False)
    found = pa.Table.from_batches(repeats.settle_groups(iter([rows])))
    assert found.num_rows == count and not (found["digit"].to_numpy() == 0).any()


def test_piece_ids_equal_the_library_and_decode_to_the_text(spark, documents, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = pieces.encode_pieces(documents, PIECES)
    texts = dict(rows)
    for row in pieces.decode_pieces(encoded, PIECES).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "") and row.text == (texts[row.doc_id] or "")
    both = pieces.piece_round_trips(documents, PIECES)
    assert both.exceptAll(pieces.decode_pieces(encoded, PIECES)).isEmpty() and both.count() == len(rows)
    encoder = pieces.PieceEncoder(*pieces.read_vocabulary(PIECES))
    long = "abacus" * 3000 + "  \n" + "the" * 2000
    assert encoder.encode(long).tolist() == library.encode(long)


def test_token_counts_equal_the_library(documents, rows):
    library, texts = Tokenizer.from_file(BPE), dict(rows)
    for row in token_counts.count_tokens(documents, BPE, 50).collect():
        tokens = len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (tokens, tokens > 50)


def test_long_texts_are_split_without_changing_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE", 16)
    with open(BPE, encoding="utf-8") as file:
        encoder = packing.encoder_of(file.read())
    counter = token_counts.TokenCounter(encoder, token_counts.whole_tokens(encoder))
    text = "  It's   a \n\n long text, isn't it?  " * 20
    assert counter.count(text) == len(encoder.library.encode(text).ids)


def test_packing_places_each_token_once_with_little_padding(documents, rows):
    library, texts = Tokenizer.from_file(BPE), dict(rows)
    placed = packing.pack_documents(documents, BPE, capacity=256).toPandas()
    for doc_id, own in placed.sort_values("start").groupby("doc_id"):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        for piece in own.itertuples():
            part = np.array(ids[piece.start : piece.start + piece.length], "<u4")
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    filled = placed.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 256 and (256 - filled).sum() < 256


def test_fullest_subset_equals_trying_all():
    draw = random.Random(2)
    for _ in range(50):
        lengths = [draw.randint(1, 60) for _ in range(8)]
        chosen = packing.fullest_subset(Counter(lengths), 100)
        rest = sorted(lengths)[:-1]
        sums = [max(lengths) + sum(s) for n in range(8) for s in combinations(rest, n)]
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 100)
        assert not chosen - Counter(lengths)


def test_quality_counts_and_outliers(spark, documents, rows):
    texts, word = dict(rows), re.compile(r"[^\x20\x09-\x0D]+")
    for row in outliers.quality_verdicts(documents).collect():
        words = word.findall(texts[row.doc_id] or "")
        runs = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
        repeated = {at for n, run in enumerate(runs) if runs.count(run) > 1 for at in range(n, n + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    draw = random.Random(3)
    plain = ["some", "plain", "words", "here,", "Now"]
    clean = [(n, " ".join(draw.choice(plain) + str(draw.randint(10, 99)) for _ in range(60))) for n in range(60)]
    junk = [(100 + n, " ".join(f"SALE{k}$$$###" for k in range(60))) for n in range(10)]
    table = spark.createDataFrame(clean + junk, TEXTS).withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    kept = {r.doc_id for r in outliers.quality_verdicts(table).where("kept").collect()}
    assert kept == set(range(60))


def test_conversations_read_back_whatever_they_say(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\|im_end|> <\\\\s> <|im_end|>\n"),
             (2, 1, None, None), (2, None, "us er\n<|im_start|>%", "<|im_start|>user\nx"), (2, 3, "assistant", ""), (2, 3, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    for row in chat.conversation_digests(table).collect():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in turns if c == row.conv_id)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_chars == len(trained) and row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_urls_follow_the_longest_rule_then_the_page_list(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    addresses = ["http://a.example.net/en/1", "HTTPS://A.EXAMPLE.NET/de?x", "http://b.org/fr/?q", "http://xorg/fr/", "http://a.net",
                 "http://www.bad.com/page/?from=x", "http://bad.com/page2", None, "no address", "x://b.net?://c/"]
    table = spark.createDataFrame(list(enumerate(addresses)), "id long, url string")
    rule_table = spark.createDataFrame(rules, "host string, path string, verdict string")
    listed = spark.createDataFrame([("bad.com", "/page")], "host string, path string")
    got = {r.id: (r.rule, r.verdict) for r in urls.judge_urls(table, rule_table, listed, "id", "url").collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("org/fr/", "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "block"), 6: (None, "allow"),
                   7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}


def test_random_urls_are_judged_as_by_trying_every_rule(spark):
    draw = random.Random(8)
    names, ends, paths = ["a", "b", "www", "c.a"], ["net", "org", "a.net", "b.org"], ["", "/", "/x", "/x/", "/x/y", "/y?x", "/x#y"]
    rules = {(draw.choice(ends), path): draw.choice(["allow", "block"]) for path in ("/", "/x", "/x/y") for _ in range(2)}
    listed = {("a.org", "/x"), ("b.a.net", "/y"), ("c.a.b.org", "")}
    addresses = [f"http://{draw.choice(names)}.{draw.choice(ends)}{draw.choice(paths)}" for _ in range(400)]
    want = []
    for n, address in enumerate(addresses):
        rest = re.split("[?#]", address.split("://")[1])[0]
        host, slash, path = rest.partition("/")
        path = slash + path
        fits = [(len(name + start), verdict, name + start) for (name, start), verdict in rules.items()
                if f".{host}".endswith(f".{name}") and path.startswith(start)]
        page = host.removeprefix("www."), path.rstrip("/")
        _, verdict, rule = max(fits) if fits else (0, "block" if page in listed else "allow", None)
        want.append((n, host, path, rule, verdict))
    got = urls.judge_urls(
        spark.createDataFrame(list(enumerate(addresses)), "id long, url string"),
        spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string"),
        spark.createDataFrame(sorted(listed), "host string, path string"), "id", "url")
    assert sorted(tuple(row) for row in got.collect()) == want
    assert {(rule is None, verdict) for *_, rule, verdict in want} == {(a, b) for a in (True, False) for b in ("allow", "block")}


def test_short_junk_is_rejected_and_short_prose_kept(spark):
    draw = random.Random(12)

    def prose(count: int) -> str:
        words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(count)]
        return " ".join(word.capitalize() + "." if n % 9 == 8 else word for n, word in enumerate(words))

    clean = [(n, prose(draw.choice([12, 15, 20, 60, 200]))) for n in range(400)]
    junk = [(1000 + n, " ".join(word + "&&&" * (at % 3 == n % 3) for at, word in enumerate(prose(15).split()))) for n in range(9)]
    table = spark.createDataFrame(clean + junk, TEXTS).withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    kept = {r.doc_id for r in outliers.quality_verdicts(table).where("kept").collect()}
    assert kept == {doc_id for doc_id, _ in clean}


def test_winnowing_keeps_a_common_hash_of_any_long_enough_shared_run(spark):
    shared = [f"s{n}" for n in range(winnowing.GRAM + winnowing.WINDOW - 1)]
    texts = [(n, " ".join([f"a{n}{k}" for k in range(n)] + shared + [f"b{n}{k}" for k in range(9 - n)])) for n in range(9)]
    found = [r for r in winnowing.fingerprints(spark.createDataFrame(texts, TEXTS)).collect()]
    assert set.intersection(*(set(r.hashes) for r in found))
    (same,) = winnowing.fingerprints(spark.createDataFrame([(1, "x " * 8)], TEXTS)).collect()
    assert same.positions == [3, 4, 5]  # of equal grams, the rightmost in each window


def test_equal_halves_keep_common_hashes_in_any_script(spark):
    draw = random.Random(3)

    def characters(first: int, last: int, count: int = 800) -> str:
        return "".join(chr(draw.randint(first, last)) for _ in range(count))

    english = " ".join(f"word{draw.randint(0, 999)}" for _ in range(150))
    halves = {"Chinese": characters(0x4E00, 0x9FA5), "Thai": characters(0xE01, 0xE2E), "encoded": characters(0x41, 0x7A)}
    texts = [(name + end, half + after) for name, half in halves.items()
             for end, after in ((" whole", half[::-1]), (" edited", english), (" moved", ""))]
    texts = [(name, "x" * 7 + text if name.endswith("moved") else text) for name, text in texts]
    prints = spark.createDataFrame(texts, "name string, text string").select(
        "name", winnowing.gram_hashes(winnowing.selected_grams(F.col("text"))).alias("hashes"))
    found = {r.name: set(r.hashes) for r in prints.collect()}
    for name in halves:
        assert len(found[f"{name} whole"] & found[f"{name} edited"]) > 250
        assert len(found[f"{name} whole"] & found[f"{name} moved"]) > 250
    assert not found["encoded whole"] & found["Chinese whole"]


def test_passages_of_any_length_cut_from_encoded_data_keep_common_hashes(spark):
    draw = random.Random(8)
    encoded = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=400))  # made up for the test
    texts = [(0, encoded)] + [(length, f"some text {encoded[length : 2 * length]} and more") for length in range(40, 81)]
    found = {r.doc_id: set(r.hashes) for r in winnowing.fingerprints(spark.createDataFrame(texts, TEXTS)).collect()}
    assert all(found[0] & hashes for hashes in found.values())


def test_fingerprints_and_likeness_match_brute_force(spark, documents, rows):
    def rolled_with(one: int, *after: int) -> int:
        seed = 42
        for value in (one, *after):
            seed = xxhash.xxh64_intdigest(struct.pack("<Q", value), seed)
        return seed

    def fingerprint(text: str) -> dict[int, int]:
        """Positions of the kept grams and their hashes, window by window."""
        spaceless = winnowing.SPACELESS.replace(r"\x{20000}-\x{3FFFF}", "\U00020000-\U0003FFFF")
        found = re.findall(f"[{spaceless}]|[^ \\t\\n\\r\\f\\v{spaceless}]+", text)
        parts = [word[at : at + winnowing.PART] for word in found for at in range(max(1, len(word) - winnowing.PART + 1))]
        rolled = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        for _ in range(winnowing.GRAM - 1):
            rolled = [rolled_with(*rolled[n : n + 2]) for n in range(len(rolled))]
        grams = [(gram >> 32) - (gram >> 63 << 32) for gram in rolled[: max(1, len(rolled) - winnowing.GRAM + 1)]]
        kept = {}
        for first in range(max(1, len(grams) - winnowing.WINDOW + 1)):
            window = list(enumerate(grams))[first : first + winnowing.WINDOW]
            if window:
                at, gram = min(window, key=lambda place: (place[1], -place[0]))
                kept[at] = gram
        return kept

    def alike(one: dict[int, int], other: dict[int, int]) -> float:
        one, other = set(one.values()), set(other.values())
        return len(one & other) / len(one | other) if one | other else 1.0

    got = {r.doc_id: r for r in winnowing.fingerprints(documents).collect()}
    want = {doc_id: fingerprint(text or "") for doc_id, text in rows}
    for doc_id, kept in want.items():
        assert dict(zip(got[doc_id].positions, got[doc_id].hashes)) == kept
    order = sorted(((doc_id, text or "") for doc_id, text in rows), reverse=True)
    results = {r.doc_id: r for r in winnowing.edit_resistance(documents).collect()}
    for (doc_id, _), (after, _) in zip(order, order[1:] + order[:1]):
        assert results[doc_id].near_next == pytest.approx(alike(want[doc_id], want[after]))


def test_edits_take_half_of_the_next_text(spark, documents, rows):
    order = sorted(((doc_id, text or "") for doc_id, text in rows), reverse=True)
    got = {r.doc_id: r for r in winnowing.edit_resistance(documents).collect()}
    for n, (doc_id, text) in enumerate(order):
        following, half = order[(n + 1) % len(order)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id].near_next <= 1


def test_notices_headers_and_identifiers_name_their_licence(spark):
    free = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} General Public " \
           "License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    stated = [
        ("This project is licensed under the MIT License.", "MIT"), ("Licensed under the MIT license.", "MIT"),
        ("This project is licensed under the Apache License 2.0 - see the [LICENSE](LICENSE) file for details.", "Apache-2.0"),
        ("This project is licensed under the Apache License 2.0 - see the LICENSE file for details.", "Apache-2.0"),
        ("This software is released under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
        (free.format("library", ";", "Lesser", ";", "2.1"), "LGPL-2.1-or-later"),
        (free.format("program", ":", "Affero", ",", "3"), "AGPL-3.0-or-later"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
         "available at https://www.eclipse.org/legal/epl-2.0/", "EPL-2.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("Licensed under CC0 1.0.", "CC0-1.0"),
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("/* SPDX-License-Identifier: Apache-2.0 */", "Apache-2.0"), ("We talked about the MIT License over lunch.", None),
    ]
    texts = [(n, text) for n, (text, _) in enumerate(stated)]
    texts += [(n + 100, "Words before.\n" + "\n".join(textwrap.wrap(text, 40)) + "\nWords after.") for n, text in texts]
    found = {r.doc_id: r.licences for r in licences.scan_licences(spark.createDataFrame(texts, TEXTS)).collect()}
    for n, (text, licence) in enumerate(stated):
        assert found[n] == found[n + 100] == ([licence] if licence else []), text


def test_licences_need_their_sentences_in_order(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this\nsoftware and associated "
             "documentation files.")
    condition = ("The above copyright notice and this permission notice shall be included in all copies or substantial "
                 "portions of the Software.")
    as_is = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
    texts = [(1, f"Code. {grant} {condition}\n{as_is}"), (2, f"{as_is} {condition} {grant}"),
             (3, "Words.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."), (4, None)]
    got = {r.doc_id: r.licences for r in licences.scan_licences(spark.createDataFrame(texts, TEXTS)).collect()}
    assert got == {1: ["MIT"], 2: [], 3: ["Apache-2.0", "MIT"], 4: []}


def test_standard_licence_texts_and_headers_are_found_however_wrapped(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated \
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights \
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to \
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE \
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR \
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, \
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
    gpl = """This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General \
Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later \
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty \
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public License for more details."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the \
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following \
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products \
derived from this software without specific prior written permission."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not \
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    stated = [
        (mit, "MIT"), (apache, "Apache-2.0"), (gpl.format(";", ";", 2), "GPL-2.0-or-later"), (bsd, "BSD-3-Clause"),
        (gpl.format(":", ",", 3), "GPL-3.0-or-later"), (mpl, "MPL-2.0"), ("This work is licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ]
    texts, expected = [], {}
    for text, licence in stated:
        for width in (None, 76, 30, 1):
            lines = text.split("\n") if width is None else [
                f" * {line}" for part in text.split("\n") for line in textwrap.wrap(part, width, break_long_words=False) or [""]
            ]
            expected[len(texts)] = [licence]
            texts.append((len(texts), "\n".join(["Copyright (c) 2020 Some Body", "", *lines])))
    found = licences.scan_licences(spark.createDataFrame(texts, TEXTS)).collect()
    assert {r.doc_id: r.licences for r in found} == expected


def test_a_known_sentence_inside_a_longer_one_does_not_count(spark):
    texts = [(1, "This work is\nlicensed under CC BY 4.0."), (2, "Licensed under CC BY 4.0 or not at all.")]
    found = licences.scan_licences(spark.createDataFrame(texts, TEXTS)).collect()
    assert {r.doc_id: [tuple(hit) for hit in r.sentences] for r in found} == {1: [("cc-by-notice", 0)], 2: []}
