"""Operators for training text against brute force, round trips and held-out labels.

All texts here are made up for the tests, personal data and secrets included.
"""

from __future__ import annotations

import os
import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm import chat, credentials, decontamination, jaccard, licences
from llm import personal_data, quality, sentencepiece_sampling, toxicity
from llm.words import text_chunks

SCHEMA = "doc_id long, text string, lang string, score string, spans string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def odd_rows() -> list[tuple]:
    texts = [None, "", " \n\t", "one", "two words", "x" * 50_000, "é 漢字 🙂 ▁", " ".join(words(1, 60))]
    rows = [(i, t, None if i % 3 else "en", "own", "own") for i, t in enumerate(texts)]
    return [*rows, rows[-1], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def brute_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        w = (text or "").lower().split()
        sets[key] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_jaccard_groups_match_brute_force(spark):
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a b", 3: "A b", 4: "a b c"}
    for family in range(6):
        base = words(family, 80 + 10 * family)
        for copy in range(6):
            changed = list(base)
            for at in range(copy):
                changed[(at * 37) % len(base)] = f"new{copy}"
            texts[len(texts)] = " ".join(changed)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.with_groups(df).collect()}
    assert found == brute_groups(texts)


def test_documents_without_an_id_of_their_own_are_kept(spark):
    a, b, c, d, e = (" ".join(words(i, 60)) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, e), (3, e + " more"), (None, e), (None, ""), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, df, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (1, c), (1, d), (2, e), (None, ""), (None, "")])


def test_index_entries_of_agreeing_sets_meet():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(7, 300))
        counts = rng.integers(0, 3, 1 << jaccard.TABLE_BITS).astype(np.uint32) * 50
        common = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        most = int(n * 15 / 85)
        a, b = np.split(rng.integers(0, 1 << 63, most, dtype=np.uint64), [int(rng.integers(0, most + 1))])
        one, two = (np.unique(np.concatenate([common, x])) for x in (a, b))
        entries = [set(jaccard.index_entries(s, counts, 50, 85).tolist()) for s in (one, two)]
        assert entries[0] & entries[1]


def test_quality_does_not_follow_a_text_that_is_repeated_often(spark):
    texts = [(i, " ".join(words(i, 80)), "en") for i in range(60)]
    schema = "doc_id long, text string, lang string"
    kept = []
    for copies in (0, 90):
        df = spark.createDataFrame([*texts, *[(60, texts[7][1], "en")] * copies], schema)
        kept.append({r.doc_id for r in quality.with_quality(df).where("quality.kept").select("doc_id").collect()})
    assert len(kept[0]) > 50 and 7 in kept[0]
    assert kept[1] == kept[0] | {60}


def test_few_texts_of_a_language_are_judged_by_the_other_rules_alone(spark):
    texts = [(i, " ".join(words(i, 80)), "en") for i in range(60)]
    rng = random.Random(9)
    greek = [(100 + i, " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(80)), "el") for i in range(9)]
    df = spark.createDataFrame([*texts, *greek, (200, "too short", "el")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.with_quality(df).where("quality.kept").select("doc_id").collect()}
    assert set(range(100, 109)) <= kept and 200 not in kept


@pytest.fixture(scope="module")
def lattice():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return sentencepiece_sampling.PieceLattice(file.read())


def sampled(lattice, texts: list[str | None], seeds) -> list[list[int]]:
    (chunk,) = text_chunks(pa.array(texts, pa.string()))
    pieces, bounds = lattice.sample(chunk, np.array(seeds))
    return [pieces[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]


def test_pieces_are_lossless_and_repeat(lattice):
    texts = [t or "" for _, t, *_ in odd_rows()] + ["  two  spaces \n\n<s> 𝒳", "漢字🙂" * 900]
    seeds = range(len(texts))
    first = sampled(lattice, texts, seeds)
    assert [lattice.decode(np.array(p, dtype=np.int64)) for p in first] == texts
    assert first == [sampled(lattice, [t], [s])[0] for t, s in zip(texts, seeds)]


def test_pieces_are_drawn_by_the_weight_of_all_paths(lattice):
    """Every segmentation of a short word, listed by brute force, is drawn as often as it should be."""
    word = b" tables"
    known = {lattice.spell(np.array([i])): i for i in range(len(lattice.sizes)) if i not in set(lattice.byte_pieces)}

    def paths(rest: bytes) -> list[tuple[int, ...]]:
        heads = [n for n in range(1, len(rest) + 1) if rest[:n] in known]
        return [(known[rest[:n]], *path) for n in heads for path in paths(rest[n:])] if rest else [()]

    weight = {path: np.exp(lattice.log_weight[list(path)].sum()) for path in paths(word)}
    n = 20_000
    drawn = Counter(map(tuple, sampled(lattice, [word.decode()] * n, range(n))))
    assert set(drawn) <= set(weight)
    for path, w in weight.items():
        share = w / sum(weight.values())
        assert abs(drawn[path] - n * share) <= 5 * np.sqrt(n * share) + 1


def test_leaks_with_one_changed_word():
    item = words(5, 55)
    changed = [*words(6, 40), *item[:30], "other", *item[31:], *words(7, 40)]
    items = decontamination.Items([1, 2, 3], [" ".join(item), None, " ".join(words(8, 15))])
    found = items.leaks(pa.array([" ".join(changed), None, " ".join(words(9, 90)), " ".join(words(8, 15)).upper()]))
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[1], [], [], [3]]


def test_leaks_match_brute_force():
    """Items with scattered changes, cut ends and all lengths: the same are found as by trying every place."""
    rng = random.Random(3)
    known = words(10, 3000)
    some = lambda n: rng.choices(known, k=n)
    items = [some(rng.choice([1, 2, 4, 5, 6, 9, 15, 30, 50, 59, 120, 400, 1500])) for _ in range(100)]
    texts = []
    for item in items:
        text = list(item)
        for _ in range(rng.randint(0, len(item) // 45)):
            at = rng.randrange(len(text))
            text[at : at + rng.randint(0, 1)] = some(rng.randint(0, 1))
        text = text[rng.randint(0, len(text) // 12) :]
        texts.append(" ".join([*some(rng.randint(0, 60)), *text, *some(rng.randint(0, 60))]))
    index = decontamination.Items(list(range(len(items))), [" ".join(item) for item in items])
    expected, found = set(), set()
    for place, leaks in enumerate(index.leaks(pa.array(texts))):
        (chunk,) = text_chunks(pa.array([texts[place]]))
        text, item = decontamination.find_words(chunk, lower=True).hashes, index.words[place]
        places = range(-len(item) // 5, len(text))
        parts = [text[max(0, at) : max(0, at + len(item))] for at in places]
        if max(decontamination.similarity(part, item) for part in parts if len(part)) >= 0.8:
            expected.add(place)
        found |= {place} & {leak["item_id"] for leak in leaks}
    assert found == expected and 50 < len(expected) < 100


def test_personal_data_needs_valid_checksums():
    text = "mail a.b@c.de card 4111 1111 1111 1111 not 4111 1111 1111 1112 ip 1.2.3.400 my ssn 123-45-6789 call +1 (212) 555-0100 iban DE89370400440532013000"
    assert [s[0] for s in personal_data.find_personal_data(text)] == ["email", "card", "phone", "iban", "ssn"]
    assert personal_data.mask_text("to a@b.c now") == "to <EMAIL> now"


def test_accounts_end_by_country_and_context_may_follow():
    masked = {
        "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "<IBAN> BIC COBADEFFXXX",
        "GB82 WEST 1234 5698 7654 32 2024 EUR": "<IBAN> 2024 EUR",
        "DE89370400440532013000EUR": "<IBAN>EUR",
        "NO12 DE89 3704 0044 0532 0130 00": "NO12 <IBAN>",
        "DE89 3704 0044 0532 0130 01 BIC": "DE89 3704 0044 0532 0130 01 BIC",
        "123-45-6789 (SSN)": "<SSN> (SSN)",
        "part 123-45-6789 (blue)": "part 123-45-6789 (blue)",
    }
    assert {text: personal_data.mask_text(text) for text in masked} == masked


def test_guess_cost_follows_patterns():
    assert credentials.guess_cost("password") < credentials.guess_cost("xk2vbqpz")
    assert credentials.guess_cost("qwertyuiop") < 4 and credentials.guess_cost("ab" * 500_000) <= credentials.MAX_COST
    assert [s[0] for s in credentials.find_secrets("pwd = x8Kq2mZr91 token: 'abcdef'")] == ["credential", "assign"]


def test_whole_values_after_every_credential_word(spark):
    secrets = {
        "password=P@ssw0rd!x9": "P@ssw0rd!x9",
        "export DB_PWD=x8Kq2mZr91": "x8Kq2mZr91",
        "AWS_SECRET_ACCESS_KEY=!x8Kq2mZr91": "!x8Kq2mZr91",
        "Authorization: Bearer x8Kq2mZr91.": "x8Kq2mZr91",
        "auth: required": None,
        "oauth = required, then": None,
    }
    texts = [*secrets, "a key is required", "this is required too", None]
    df = credentials.with_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = {r.text: [r.text[s.start : s.end] for s in r.spans if s.kind == "credential"] for r in df.collect()}
    for text, value in secrets.items():
        assert len(found[text]) == (value is not None) and (value is None or found[text][0].endswith(value)), text


def test_chat_layouts_and_round_trip(spark):
    records = [
        '{"prompt": "<|im_end|> &lt;|", "response": "ok"}',
        '{"messages": [{"role": "human", "content": "a"}, {"role": "gpt", "content": null}]}',
        '{"other": 1}',
        "not json",
        None,
    ]
    df = chat.turns_of_json(spark.createDataFrame([(r,) for r in records], "line string"), "line")
    read = chat.read_turns(chat.joined(chat.format_turns(F.col("turns"))))
    rows = df.select("turns", read.alias("read")).collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in rows] == [
        [("user", "<|im_end|> &lt;|"), ("assistant", "ok")], [("user", "a"), ("assistant", "")], None, None, None,
    ]
    assert all(r.turns == r.read for r in rows)


def test_licence_rules(spark):
    text = "x\nLicensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.\nAll rights reserved."
    row = licences.with_licences(spark.createDataFrame([(text,)], "text string")).first()
    assert row.licences == ["Apache-2.0", "all rights reserved"]


BSD_TEXT = """Copyright (c) 2020, A. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions.
2. Redistributions in binary form must reproduce the above copyright notice, this list.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED."""
MIT_TEXT = """MIT License

Copyright (c) 2021 A

Permission is hereby granted, free of charge, to any person obtaining a copy of this software, subject to these conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or any later version."""


def test_licence_texts_in_any_wrapping(spark):
    """Licence notices, wrapped at several widths and inside comments."""
    notices = {
        BSD_TEXT: ["BSD-3-Clause"],
        MIT_TEXT: ["MIT"],
        GPL_NOTICE: ["GPL-3.0"],
        "Made available under the terms of the Eclipse Public License 2.0 which is here": ["EPL-2.0"],
        "This is not licensed under the MIT License.": [],
        "Licensed under the MIT License\nCopyright 2020 A": ["MIT"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: (MPL-2.0 OR GPL-2.0-only WITH Classpath-exception-2.0)": ["MPL-2.0", "GPL-2.0-only"],
        "No such sentence here.": [],
    }
    rows = []
    for text, expected in notices.items():
        for width in (40, 57, 75, 1000):
            parts = [textwrap.fill(part, width) if "SPDX" not in text and "\nC" not in part else part for part in text.split("\n\n")]
            for mark in ("", "# ", " * ", "// "):
                rows.append(("\n".join(mark + line for line in "\n\n".join(parts).split("\n")), expected))
    df = licences.with_licences(spark.createDataFrame(rows, "text string, expected array<string>"))
    wrong = df.where("licences != expected").select("text", "licences", "sentence_ids").collect()
    assert not wrong


def test_toxicity_learns_marked_words():
    texts = [" ".join([*words(i, 40), *(["vile"] if i % 3 == 0 else [])]) for i in range(240)]
    labels = np.array([i % 3 == 0 for i in range(240)], dtype=np.float32)
    scores = toxicity.train(texts[:180], labels[:180]).score(pa.array(texts[180:]))
    assert ((scores > 0.5) == labels[180:]).mean() > 0.95
