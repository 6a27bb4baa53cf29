"""Differences between sources against exact arithmetic over plain word counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from boxoffice.llm.source_divergence import compare_sources


def by_hand(rows, min_docs: int, top: int) -> set[tuple]:
    texts = defaultdict(list)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts[lang or "", source or ""].append(re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", lowered))
    found = set()

    def ranked(lang, source, part, values, limit=None):
        best = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
        found.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(best, 1))

    for lang in {g[0] for g in texts}:
        groups = {source: docs for (own, source), docs in texts.items() if own == lang}
        docs = Counter(t for g in groups.values() for d in g for t in set(d))
        kept = [t for t, n in docs.items() if n >= min_docs]

        def shares(docs, kept=kept):
            n = Counter(t for d in docs for t in d)
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return n, {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        overall = shares([d for g in groups.values() for d in g])[1]
        own = {source: shares(docs) for source, docs in groups.items()}
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for source, (n, p) in own.items():
            ranked(lang, source, "pair", {o: sum(differ(p[t], q[t]) for t in kept) for o, (_, q) in own.items() if o != source})
            ranked(lang, source, "term", {t: differ(p[t], overall[t]) for t in kept if n[t] and p[t] > overall[t]}, top)
    return found


def test_equals_plain_counts(spark):
    # Made-up words, with frequent ones that only some sources use.
    chance = random.Random(4)
    words = [a + b for a in ("Ba", "dé", "lo", "MI", "ŞA") for b in ("ra", "ton", "ku", "sel", "x")]
    rows = []
    for i in range(400):
        lang, source = chance.choice(["en", "fr", None]), f"s{chance.randint(0, 8)}"
        pool = words if i % 3 else words[int(source[1]) :: 3]
        rows.append((chance.choice([" ", "-1", "\\n", "_"]).join(chance.choices(pool, k=chance.randint(0, 30))), lang, source))
    rows += [(None, "en", "empty"), ("12 34", "en", None), ("Alone", "it", "a"), ("", "it", "b"), ("x", "xx", "single")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, value string")
    want = by_hand(rows, 10, 5)
    for blocks in ({}, {"block_sources": 3, "block_terms": 4}):
        got = [tuple(r) for r in compare_sources(docs, top_terms=5, **blocks).collect()]
        assert len(got) == len(want) and set(got) == want
    assert compare_sources(docs.limit(0)).count() == 0
