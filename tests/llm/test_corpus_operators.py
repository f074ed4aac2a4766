"""Operators of the corpus package against brute-force versions, on small rows made up for the tests."""

import calendar
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from microlake.llm import repeats
from microlake.llm.bpe import WordEncoder, decode_ids, default_tokenizer_file, encode_texts
from microlake.llm.language import fit_languages, identify_languages
from microlake.llm.licenses import file_licenses
from microlake.llm.packing import packed_documents
from microlake.llm.paragraphs import difference, fingerprint, fingerprint_difference, likeness, piece_hashes
from microlake.llm.pseudonyms import luhn_digit, personal_values, pseudonymized
from microlake.llm.repeats import without_repeats
from microlake.llm.simhash import close_pairs, distinct_documents, near_duplicates, simhash
from microlake.llm.topk import top_neighbours
from microlake.llm.toxicity import AUTOMATON_ENTRIES, Entry, Lexicon, fit_toxicity

LINE = "the committee met again on a cold morning and read every letter aloud to the end"
TEXTS = [None, "", " \n", "one", LINE, LINE, f"before it {LINE} and after", "É " * 300, "x" * 5000, f"{LINE}. " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (4, LINE), (None, LINE), (3, "another text with the same id")]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id bigint, text string, fingerprint string")


def test_token_ids_match_the_library_and_decode(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    odd = ["<|endoftext|> a", "ΑΣ Σ", "a\x1cb don't", "日本 １２", "ab" * 300]
    odd = docs.sparkSession.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id bigint, text string")
    rows = docs.select("doc_id", "text").union(odd)
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in rows.collect()]
    got = decode_ids(encode_texts(rows)).collect()
    assert sorted(r["ids"] for r in got) == sorted(wanted)
    assert all(r["decoded"] == tokenizer.decode(r["ids"], skip_special_tokens=False) for r in got)


def test_packing_places_every_token_once(docs):
    got = packed_documents(docs, capacity=1024).toPandas()
    ordered = got.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ordered["offset"] == ends - ordered["length"]).all() and ends.max() <= 1024
    assert got["length"].sum() == got.loc[got["start"] == 0, "doc_tokens"].sum()


def test_packed_sequences_hold_the_documents_tokens(docs):
    got = packed_documents(docs, capacity=256, end_id=2).toPandas()
    sequences = {k: b"".join(s.sort_values("offset")["ids"]) for k, s in got.groupby("sequence_id")}
    found = {}
    for r in got.sort_values("start").itertuples():
        piece = sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
        if r.doc_id == 9:
            found[r.start] = np.frombuffer(piece, "<i4").tolist()
        assert piece == r.ids and len(piece) == 4 * r.length
    wanted = encode_texts(docs.where("doc_id = 9")).first()["ids"]
    assert len(found) > 1 and sum(found.values(), []) == [*wanted, 2]


def test_close_pairs_match_counted_bits():
    rng = np.random.default_rng(3)
    bit = lambda: np.uint64(1) << rng.integers(0, 64, 300, np.uint64)
    prints = rng.integers(0, 2**63, 30, np.uint64)[rng.integers(0, 30, 300)] ^ bit() ^ bit()
    group = np.sort(rng.integers(0, 5, 300))
    got = {tuple(sorted(p)) for p in zip(*(x.tolist() for x in close_pairs(prints.view(np.int64), group, 2)))}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, 300) if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= 2}


def test_near_duplicates_keep_one_row_each(docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r["component_id"] for r in rows if r["fingerprint"] == f"{simhash(LINE):016x}"} == {4}
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["component_id"] for r in rows} | {"same id"})
    assert near_duplicates(docs.limit(0)).count() == 0
    clashing = docs.selectExpr("doc_id", "text", "doc_id as _digest", "'mine' as _copy", "1 as _key")
    assert distinct_documents(clashing).where("_copy = 'mine' and _key = 1 and _digest <=> doc_id").count() == kept.count()


def test_repeats_match_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    first = {}
    for i, b in rows:
        for k in range(len(b) - 49):
            if i is not None:
                first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], i))
    wanted = []
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if i is not None and first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"\x01" * 50
        wanted.append((i, bytes(c for c, g in zip(b, gone) if not g)))
    got = [(r["doc_id"], bytes(r["kept"])) for r in without_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_search_matches_brute_force(spark):
    values = np.random.default_rng(1).normal(0, 0.2, (400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [float("nan")] * 8), (902, [9.0] * 3), (None, [1.0] * 8), (400, values[3].tolist())]
    got = top_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * np.vstack([values, values[3]])).astype(int)
    wanted = set()
    for q in range(0, 401, 50):
        score = whole @ whole[q]
        others = [i for i in np.lexsort((np.arange(401), -score)) if i != q][:5]
        wanted |= {(q, n, int(i), int(score[i])) for n, i in enumerate(others, 1)}
    assert {tuple(r) for r in got.collect()} == wanted


def test_pseudonyms_keep_format_and_links(spark):
    # made-up card, address, mail and date
    texts = ["card 4111 1111 1111 1111, a.b@mail.example", "again 4111 1111 1111 1111 from 10.0.0.7 on 2001-02-03", "version 4.0. in 2019", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("p", pseudonymized(F.col("t"), "key"))
    got = [r["p"] for r in df.orderBy("i").collect()]
    assert got[2:] == texts[2:]
    card = got[0][5:24]
    assert card in got[1] and card != "4111 1111 1111 1111"
    digits = card.replace(" ", "")
    assert spark.range(1).select(luhn_digit(F.lit(digits[:15]))).first()[0] == digits[15]


def test_card_numbers_end_before_a_short_number(spark):
    # made-up uses of well-known test card numbers, and an account of 18 digits without a check digit
    card, other = "4111 1111 1111 1111", "3782 822463 10005"
    texts = [card, f"{card} 12/25", f"{card} 123", f"{card}-123", f"{card} 555 123 4567", card.replace(" ", ""), card.replace(" ", "") + " 123", other, f"{other} 12/25", "3704 0044 0532 0130 00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["p"] for r in df.select("i", pseudonymized(F.col("t"), "key").alias("p")).orderBy("i").collect()]
    assert got[0] != card and got[1:4] == [f"{got[0]} 12/25", f"{got[0]} 123", f"{got[0]}-123"]
    assert got[4].startswith(f"{got[0]} ") and not got[4].endswith("555 123 4567")
    assert got[5] == got[0].replace(" ", "") and got[6] == f"{got[5]} 123"
    assert got[7] != other and got[8] == f"{got[7]} 12/25"
    assert len(got[9]) == 22 and got[9][:19] != texts[9][:19]


def _numbers(rng, form, n):
    return ["".join(str(rng.integers(0, 10)) if c == "#" else c for c in form) for _ in range(n)]


def test_only_texts_that_may_hold_values_are_searched_for_them(spark):
    # all values are made up for the test
    letters = "abcdef" * 6
    cases = {
        None: [], "": [], "no value at all": [], f"key {letters}": [letters], f"_{letters.upper()}": [letters.upper()], f"x{letters}": [], "room 12": [],
        "(212) 555-0187, a212 555 0187": ["(212) 555-0187"], "é10.0.0.7 and x10.0.0.8": ["10.0.0.7"], "ana@example.org/03/05/2001": ["ana@example.org"],
        "-4111 1111 1111 1111": [], "+4420123456789": ["+4420123456789"],
    }
    found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", personal_values(F.col("t")).alias("found"))
    assert {r.t: r.found for r in found.collect()} == cases
    before, _, _ = found._jdf.queryExecution().optimizedPlan().toString().partition("regexp_extract_all")
    assert "RLIKE" in before


def test_no_two_values_of_a_kind_share_a_pseudonym(spark):
    # made-up numbers, addresses and names; dates are all of two years in every way to write them
    rng = np.random.default_rng(8)
    days = [(d, m, y) for y in (1999, 2093) for m in range(1, 13) for d in range(1, 32) if d <= calendar.monthrange(y, m)[1]]
    dates = [form.format(d=d, m=m, y=y) for d, m, y in days for form in (
        "{y}-{m:02}-{d:02}", "{d:02}/{m:02}/{y}", "{m:02}/{d:02}/{y}", "{d}/{m}/{y}", "{m}/{d}/{y}", "{d:02}.{m:02}.{y}", "{d}.{m}.{y}", "{d:02}/{m}/{y}")]
    kinds = {
        "date": dates, "phone": _numbers(rng, "(555) ##1-####", 300), "international": _numbers(rng, "+49 30 #######", 300), "social": _numbers(rng, "###-##-####", 300),
        "card": _numbers(rng, "4### #### #### ####", 300), "account": _numbers(rng, "#" * 14, 300), "mail": [f"{w}@mail.example" for w in _made_up_words(rng, 300)],
        "secret": [rng.bytes(16).hex() for _ in range(300)], "address": [".".join(map(str, rng.integers(0, 256, 4))) for _ in range(300)],
    }
    rows = [(k, v) for k, values in kinds.items() for v in dict.fromkeys(values)]
    got = spark.createDataFrame(rows, "kind string, value string").repartition(8).withColumn("other", pseudonymized(F.col("value"), "key")).toPandas()
    assert not got.duplicated(["kind", "other"]).any()
    assert (got["value"] != got["other"]).mean() > 0.99
    digits = got[got["kind"].isin(["date", "phone", "international", "social", "card", "account"])]
    shape = lambda column: digits[column].str.replace(r"\d+", "#", regex=True)
    assert (shape("value") == shape("other")).all()
    slashed = got[got["value"].str.fullmatch(r"\d\d/\d\d/\d{4}")]
    assert (slashed["value"].str.len() == slashed["other"].str.len()).all()
    assert not got[got["value"].str.fullmatch(r"[1-9]\d?/[1-9]/\d{4}")]["other"].str.contains(r"\b0").any()


def test_ibans_keep_country_and_check_digits(spark):
    # well-known example IBANs, one with wrong check digits, and a card number after letters and digits
    texts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "to GB82 WEST 1234 5698 7654 32 PAID", "DE88370400440532013000", "AT61 4111 1111 1111 1111", "4111 1111 1111 1111"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    got = [r[0] for r in df.select(pseudonymized(F.col("t"), "key")).collect()]
    valid = lambda iban: int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert got[0] != texts[0] and got[0].startswith("DE") and valid(got[0]) and got[1].replace(" ", "") == got[0]
    assert got[2][:5] == "to GB" and got[2][7:13] == " WEST " and got[2].endswith(" PAID") and valid(got[2][3:-5].replace(" ", ""))
    assert got[3] == texts[3] and got[4] == f"AT61 {got[5]}"


def test_likeness_counts_shared_pieces(spark):
    words = [f"w{i}" for i in range(2400)]
    cases = [(" ".join(words), " ".join(words[:1200]), 0.5), ("", None, 1.0), ("a", "", 0.0), ("a b", "a b", 1.0)]
    df = spark.createDataFrame(cases, "a string, b string, wanted double")
    hashed = df.select("wanted", F.inline(F.array(F.struct(piece_hashes(F.col("a")).alias("a"), piece_hashes(F.col("b")).alias("b")))))
    assert all(r[0] == r[1] for r in hashed.select("wanted", likeness(F.col("a"), F.col("b"))).collect())


def test_differing_pieces_are_recovered(spark):
    # made-up lines; the pairs differ in no, few, many and all of them
    lines = [f"line {i} of the text" for i in range(400)]
    cases = [(lines, lines), (lines, [*lines[:200], "new", *lines[203:]]), (lines[:9], lines[4:15]), (lines, lines[::3]), (lines[:100], lines[100:]), ([], lines[:3]), (["a", "a"], ["a"])]
    df = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(cases)], "i int, a string, b string")
    df = df.select("i", F.inline(F.array(F.struct(piece_hashes(F.col("a")).alias("a"), piece_hashes(F.col("b")).alias("b")))))
    rows = df.select("*", difference(F.col("a"), F.col("b")).alias("d"), fingerprint_difference(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("stored")).collect()
    for r in rows:
        only = set(r["a"]) - set(r["b"]), set(r["b"]) - set(r["a"])
        old, new = cases[r["i"]]
        assert tuple(map(len, only)) == (len(set(old) - set(new)), len(set(new) - set(old)))
        assert (sorted(r["d"]["left"]), sorted(r["d"]["right"])) == tuple(map(sorted, only))
        assert r["stored"] is None or (set(r["stored"]["left"]), set(r["stored"]["right"])) == only
    assert {r["i"] for r in rows if r["stored"]} >= {0, 1, 5, 6}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x", "text"), ("a/c/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/c/d/y", None), ("z", "text"), (None, "text")]
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/x": ("MIT", "a"), "a/c/LICENSE": ("Apache-2.0", None), "a/c/d/y": ("Apache-2.0", "a/c"), "z": (None, None)}


_MIT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
_BSD_2 = """Copyright (c) 2020, A. Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""
_BSD_3 = _BSD_2 + """
* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""
_HEADERS = {
    "Apache-2.0": """Copyright 2020 A. Person

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD-3-Clause": _BSD_3,
    "BSD-2-Clause": _BSD_2,
    "MIT": _MIT,
}
_HEADERS["GPL-2.0"] = _HEADERS["GPL-3.0"].replace("version 3", "version 2")
_HEADERS["LGPL-3.0"] = _HEADERS["GPL-3.0"].replace("GNU General", "GNU Lesser General")
_HEADERS["AGPL-3.0"] = _HEADERS["GPL-3.0"].replace("GNU General", "GNU Affero General")
#: Full texts as Debian and its relatives install them.
_INSTALLED = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}


def test_standard_texts_and_headers_are_recognised(spark):
    code = "\nimport os\n\ndef licensed(x):\n    return os.path.join(x, 'license')\n"
    wanted = {f"{name}/LICENSE": (text, name) for name, text in _HEADERS.items()}
    for name, text in _HEADERS.items():
        wanted[f"src/{name}.py"] = "".join(f"# {line}".rstrip() + "\n" for line in text.splitlines()) + code, name
        wanted[f"src/{name}.c"] = "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.splitlines()) + " */" + code, name
    for file, name in _INSTALLED.items():
        if (path := Path("/usr/share/common-licenses", file)).exists():
            wanted[f"installed/{file}/COPYING"] = path.read_text(), name
    wanted |= {
        "spdx/a.py": ("# SPDX-License-Identifier: MIT\n" + code, "MIT"),
        "spdx/b.py": ("// SPDX-License-Identifier: GPL-2.0-or-later\n// Licensed under the Apache License, Version 2.0.\n", "GPL-2.0"),
        "notes/a": ("The committee read the MIT License and the GNU General Public License, then chose neither.", None),
        "notes/b": ("You need a driving licence. The Apache License is popular.", None),
        "notes/c": (code, None), "notes/d": ("", None), "notes/e": (None, None),
        "notes/f": ("A long story ends here. Released under the MIT License.", "MIT"),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in wanted.items()], "path string, text string")
    got = {r["path"]: r["license"] for r in file_licenses(files).where("inherited_from is null").collect()}
    assert got == {path: name for path, (_, name) in wanted.items()}


def _made_up_words(rng, n):
    return ["".join(rng.choice(list("abcdefghijklmnop"), 7)) for _ in range(n)]


def test_toxicity_scores_follow_the_share_of_toxic_labels(spark):
    # made-up texts: 42 of 60 toxic ones hold an invented insult, the 600 clean ones never do
    rng = np.random.default_rng(5)
    texts = [" ".join([*_made_up_words(rng, 20), "zzurblat" if i < 42 else "quiet"]) for i in range(660)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(660)], "doc_id bigint, toxic int")
    wanted = fit_toxicity(docs, labels, per_label=1000).score(["a quiet text", "you zzurblat"])
    assert wanted[0] < 0.1 and wanted[1] > 0.5
    assert fit_toxicity(docs, labels, per_label=60).score(["a quiet text", "you zzurblat"]) == pytest.approx(wanted, abs=1e-6)


def test_toxic_lexicon_is_not_filled_by_copies_of_one_text(spark):
    # made-up texts: 150 versions of one toxic text, 40 toxic ones with an invented insult and 200 clean ones
    rng = np.random.default_rng(6)
    long = _made_up_words(rng, 1500)
    copies = [" ".join([*long, *_made_up_words(rng, 1)]) for _ in range(150)]
    texts = [*copies, *(" ".join([*_made_up_words(rng, 20), *["zzurblat"] * (i < 40)]) for i in range(240))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 190)) for i in range(390)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    assert any("zzurblat".startswith(e.term) for e in model.lexicon.entries)
    assert not {e.term for e in model.lexicon.entries} & set(long)


def test_long_lexicon_matches_every_entry():
    words = list(dict.fromkeys(_made_up_words(np.random.default_rng(7), 2 * AUTOMATON_ENTRIES + 10)))
    hits = Lexicon([Entry(w, False, 1) for w in words]).hits([f"{w} {w[:3]}z{w[4:]}" for w in words])
    assert hits[:, :3].tolist() == [[i, i, error] for i in range(len(words)) for error in (0, 1)]
    assert Lexicon([]).hits(["a", ""]).shape == (0, 4)


def test_every_language_with_a_text_is_learned(spark):
    # one text for each of 20 made-up languages, each written in two letters of its own
    letters = [chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(20)]
    docs = spark.createDataFrame([(i, pair * 20, f"l{i}") for i, pair in enumerate(letters)], "doc_id bigint, text string, lang string")
    assert all(r["lang"] == r["lang_pred"] for r in identify_languages(docs, fit_languages(docs)).collect())
    unknown = identify_languages(docs, fit_languages(docs.limit(0))).select("lang_pred", "lang_score", "lang_accepted").distinct().collect()
    assert [tuple(r) for r in unknown] == [("und", 0.0, False)]


def test_new_words_look_up_each_pair_of_tokens_about_once():
    encoder = WordEncoder(Path(default_tokenizer_file()).read_text(encoding="utf-8"))
    words = ["".join("etaoinshrdlu"[(i * j + i) % 12] for j in range(33)) for i in range(1, 100)]  # made up for the test
    looked_up, rank = [], encoder._rank
    encoder._rank = lambda left, right: (looked_up.append(left.size), rank(left, right))[1]
    encoder.encode_all([" ".join(words)])
    assert sum(looked_up) <= 2 * 33 * len(set(words))


def test_every_pair_of_latin_1_characters_has_the_tokenizers_ids():
    from tokenizers import Tokenizer

    characters = bytes(range(256)).decode("latin-1")
    texts = ["".join(f"{a}{b} x{b}{a}" for b in characters) for a in characters]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(Path(default_tokenizer_file()).read_text(encoding="utf-8"))
    assert [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode_all(texts)] == expected


def test_repeats_sieve_holds_little_more_than_the_text():
    # Random letters made up for the test.
    text = bytes(np.random.default_rng(1).integers(97, 123, 4 << 20, np.uint8)).decode()
    batch = pa.record_batch({"id": pa.array([1]), "digest": pa.array([1]), "text": pa.array([text])})
    tracemalloc.start()
    rows = sum(r.num_rows for r in repeats._sieve_records(iter([batch]), 50, 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4
    assert peak < 40 << 20
