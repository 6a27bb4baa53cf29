"""Quality rules, personal data and licences against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxoffice.llm import license_scan, pii, quality_rules, queries

GAP = "[^\x20\x09-\x0d]+"


def test_quality_figures(odd_docs):
    got = quality_rules.judge(odd_docs).collect()
    assert len(got) == odd_docs.count()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in got:
        text = texts[row.doc_id]
        words = re.findall(GAP, text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(GAP, line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.judge(odd_docs.limit(0)).count() == 0


def test_unusual_characters_are_rejected(spark):
    chance = random.Random(4)
    words = ["the", "of", "and", "to", "in", *(f"{a}{b}ing" for a in "bcdfgl" for b in "aeiou")]
    clean = [(i, " ".join(chance.choices(words, k=120)) + ".", "en") for i in range(40)]
    marked = [(100 + i, " ".join(w + "$$$" for w in chance.choices(words, k=120)), "en") for i in range(2)]
    got = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(clean + marked, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i, *_ in clean)
    assert not any(got[i] for i, *_ in marked)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_matches(text: str) -> list[tuple[int, int, int]]:
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_fixed_formats_match_plain_regular_expressions(spark, odd_docs):
    chance = random.Random(5)
    # Made-up numbers and addresses.
    parts = [*"1234567890", "4539578763621486", "1.2.3.4", "a@b.c", "@", ".", "-", " ", "+", "(", ")", "_", "é", "😀", "x", "+1 (017) 555-7713", "\n"]
    texts = [None, "", *("".join(chance.choices(parts, k=chance.randint(1, 25))) for _ in range(2000)), "1.2.3.4 " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(docs, keep=["text"]).withColumn("masked", pii.masked(F.col("kept.text"), F.col("base")))
    for row in found.collect():
        want = plain_matches(row.kept.text or "")
        assert [tuple(s) for s in row.base] == want
        if row.kept.text and all(a[2] <= b[0] for a, b in zip(want, want[1:], strict=False)):
            text = row.kept.text
            for start, kind, end in reversed(want):
                text = f"{text[:start]}<{pii.KINDS[kind]}>{text[end:]}"
            assert row.masked == text
    assert pii.find_personal_data(odd_docs).count() == odd_docs.count()
    assert pii.find_personal_data(odd_docs.limit(0)).count() == 0


def test_counts_of_each_fixed_format(spark, out_dir):
    # Addresses and numbers are made up for the test.
    texts = ["+1 555 010 9999, a@example.org, b@example.org", "10.0.0.1, 10.0.0.2, 4111 1111 1111 1111", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.find_personal_data(spark, out_dir).collect()}
    assert got == {0: (2, 0, 0, 1), 1: (0, 2, 1, 0), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0)}


def test_contexts_reveal_further_identifiers(spark):
    # Made-up card numbers: seeds pass the checksum, the last one does not.
    seeds = [n for n in (str(4539578763620000 + i) for i in range(200)) if luhn(n)][:12]
    rows = [(i, f"w{i} cardno {n} w") for i, n in enumerate(seeds)] + [(50, "cardno 4539578763621111 w"), (51, "order 4539578763621112 w")]
    found = {r.doc_id: r.found for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[50]] == [(7, 2, 23)]
    assert found[51] == []


def test_contexts_reveal_identifiers_of_other_shapes(spark):
    # Made-up numbers and addresses.
    texts = [f"w{i} phone: +1 (017) 555-{7000 + i} or" for i in range(40)]
    texts += [f"w{i} write to user{i}@mail.example soon" for i in range(40)]
    texts += [f"w{i} host 10.0.{i}.7 is up" for i in range(40)]
    # Any kind may follow this word, so it announces none.
    texts += [f"see {x}" for i in range(20) for x in (f"+1 (018) 555-{7000 + i}", f"u{i}@other.example", f"10.1.{i}.7")]
    cases = {
        "Phone 555-771-3000, or": [(6, 3, 18)],
        "phone (555) 771 3000 x": [(6, 3, 20)],
        "write to jane.doe [at] mail.example now": [(9, 0, 35)],
        "write to admin@localhost.": [(9, 0, 24)],
        "host 2001:db8::17 is": [(5, 1, 17)],
        "see 555-771-3000": [],
        "phone 2024-01-05": [],
        "phone AB1234567": [],
        "order 555-771-3000": [],
        "write to 5557713000": [],
        "555-771-3000": [],
        "555-771-3000 or": [],
        "phone " + "1" * 5000: [],
    }
    docs = spark.createDataFrame(list(enumerate([*cases, *texts])), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in pii.find_personal_data(docs).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases
    assert all(len(found[i]) == 1 for i in range(len(cases), len(found)))


def test_texts_stay_in_place_when_spans_are_added(spark, capsys):
    """Few texts get further spans, so these are sent to the texts and not the other way round."""
    # Made-up reference numbers.
    docs = spark.createDataFrame([(i, f"see w{i} ref A{i}-1234567 now") for i in range(3000)], "doc_id long, text string")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        pii.find_personal_data(docs, keep=["text"]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_contexts_vouch_for_each_other(spark):
    """A pattern with few seeds becomes trusted as its other words follow trusted patterns too."""
    # Made-up numbers.
    local = [f"555-771-{3000 + i}" for i in range(12)]
    texts = [f"phone +1 (017) 555-{7000 + i}" for i in range(60)] + [f"phone {n}" for n in local]
    texts += [f"{word} +1 (019) 555-{7000 + i}" for word in ("call", "model") for i in range(12)]
    texts += [f"call {n}" for n in local] + [f"model 555-881-{3000 + i}" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id]: len(r.found) for r in pii.find_personal_data(docs).collect()}
    assert all(found[f"call {n}"] == 1 for n in local)
    assert not any(found[f"model 555-881-{3000 + i}"] for i in range(12))


GPL2_HEADER = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""


@pytest.mark.parametrize(
    ("text", "want"),
    [
        (None, []),
        ("Nothing here.", []),
        ("Some prose.\nReleased under the MIT License.", ["MIT"]),
        ("A. Licensed under the Apache License,  Version 2.0. All rights reserved.", ["Apache-2.0", "all-rights-reserved"]),
        (f"Copyright 2020 X\nAll rights reserved.\n{APACHE_HEADER}", ["Apache-2.0", "all-rights-reserved"]),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This file is licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
        ("# SPDX-License-Identifier:  GPL-2.0-only", ["GPL-2.0-only"]),
        ("Copyright (c) 2020 Jane X, all rights reserved.", ["all-rights-reserved"]),
        (GPL2_HEADER, ["GPL-2.0-or-later"]),
        ("The licence of this project is not the MIT License. It is licensed under the MIT License terms.", []),
        (f"Copyright 2020 X\n{APACHE_HEADER}\nReleased under the MIT License", ["MIT", "Apache-2.0"]),
    ],
)
def test_licences(spark, text, want):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert license_scan.scan_licences(docs).first().licences == want


def test_longer_licence_rules_win_and_order_counts(spark):
    bsd = [license_scan.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = [". ".join(bsd), ". ".join(bsd[:3]), ". ".join(reversed(bsd)), ". ".join(bsd).replace(" and ", "\nand ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in license_scan.scan_licences(docs).collect()}
    assert got == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 2: [], 3: ["BSD-3-Clause"]}
