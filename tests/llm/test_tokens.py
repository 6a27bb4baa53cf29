"""Token counts, encoding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boxoffice.llm import bin_completion, bpe_codec, packing, token_counts
from boxoffice.llm.lexicon import Transducer, compile_words
from boxoffice.llm.pieces import load_vocabulary


@pytest.fixture(scope="module")
def library(tokenizer_content):
    return Tokenizer.from_str(tokenizer_content)


def test_counts_of_random_texts(tokenizer_content, library):
    chance = random.Random(1)
    parts = ["'", "s", "re", "ll", "d", " ", "  ", "\n", "\t", "a", "B", "é", "1", "!", " ", "　", "中", "😀", "<|endoftext|>", "<|"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 30))) for _ in range(4000)]
    got = token_counts.token_counts(pa.array(texts), tokenizer_content, {})
    assert got.tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_texts_longer_than_a_block(tokenizer_content, library):
    texts = ["ab cd " * 500_000, "y" * 200_000]
    got = token_counts.token_counts(pa.array(texts), tokenizer_content, {})
    assert got.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_scan_composes_maps_in_order():
    maps = np.random.default_rng(1).integers(0, 8, (37, 8)).astype(np.uint8)
    want, so_far = [], np.arange(8)
    for row in maps:
        so_far = row[so_far]
        want.append(so_far)
    assert (token_counts.compose_scan(maps) == np.array(want)).all()


def test_transducer_accepts_its_words_only():
    words = {bytes(w): i for i, w in enumerate(sorted(bytes(p) for n in (1, 2, 3) for p in product(b"abc", repeat=n) if sum(p) % 3))}
    made = Transducer.mapped(compile_words(words).to_bytes())
    every = [bytes(p) for n in (1, 2, 3, 4) for p in product(b"abcd", repeat=n)]
    size = np.array([len(w) for w in every])
    got = made.outputs(np.frombuffer(b"".join(every), np.uint8), np.cumsum(size) - size, size)
    assert got.tolist() == [words.get(w, -1) for w in every]


def test_count_tokens(odd_docs, tokenizer_content, library):
    got = token_counts.count_tokens(odd_docs, tokenizer_content, limit=50).collect()
    want = []
    for row in odd_docs.collect():
        text = row.text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        want.append((row.doc_id, len(text.encode()), n, n > 50))
    assert sorted(map(tuple, got)) == sorted(want)
    assert token_counts.count_tokens(odd_docs.limit(0), tokenizer_content).count() == 0


def test_encoding_round_trip(odd_docs, tokenizer_content, library):
    ids = bpe_codec.encode(odd_docs, tokenizer_content)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(list(r.ids) == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in ids.collect())
    assert all(r.text == texts[r.doc_id] for r in bpe_codec.decode(ids, tokenizer_content).collect())
    for row in bpe_codec.encode_and_verify(odd_docs, tokenizer_content).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert bpe_codec.encode_and_verify(odd_docs.limit(0), tokenizer_content).count() == 0


def test_a_learning_encoder_gives_the_same_ids(tokenizer_content, library):
    texts = [f"word{i} again and again {i % 7} " * 9 for i in range(300)]
    encoder = bpe_codec.Encoder(load_vocabulary(tokenizer_content), compile_words({}), [], learn=1)
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts))
        want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert sizes.tolist() == [len(x) for x in want]
        assert ids.tolist() == [i for x in want for i in x]


def smallest(items: list[int], capacity: int) -> int:
    """Fewest bins, by trying everything."""
    best = len(items)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] >= items[i]:
                place(i + 1, [*bins[:j], bins[j] - items[i], *bins[j + 1 :]])
        place(i + 1, [*bins, capacity - items[i]])

    place(0, [])
    return best


def test_bin_completion_is_optimal_on_small_cases():
    chance = random.Random(3)
    for _ in range(200):
        items = [chance.randint(1, 20) for _ in range(chance.randint(0, 7))]
        packed = bin_completion.pack(Counter(items), 20)
        held = Counter()
        for filling in packed:
            assert sum(length * n for length, n in filling.items) <= 20
            for length, n in filling.items:
                held[length] += n * filling.bins
        assert held == Counter(items)
        assert sum(f.bins for f in packed) == smallest(items, 20)


@pytest.mark.parametrize(
    ("items", "bins"),
    [
        # 10 + 10 would fill a bin, but only 10 + 9, 9 + 7 + 4 and 8 + 6 + 6 need three.
        ([10, 9, 9, 8, 7, 6, 6, 4], 3),
        # The same, ten times over.
        ([10, 9, 9, 8, 7, 6, 6, 4] * 10, 30),
        ([12, 11, 8, 8, 5, 4, 4, 4, 4], 3),
        ([20] * 1000 + [7] * 2000 + [6] * 1000, 2000),
        ([], 0),
    ],
)
def test_bin_completion_returns_to_other_fillings(items, bins):
    assert sum(f.bins for f in bin_completion.pack(Counter(items), 20)) == bins


def test_every_document_is_packed_without_gaps(odd_docs, tokenizer_content, library):
    got = packing.pack_documents(odd_docs, tokenizer_content, capacity=64).toPandas()
    want = Counter()
    for row in odd_docs.collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for piece, length in enumerate(packing.cut_lengths(len(ids), 64)):
            want[(row.doc_id, piece, start, length, zlib.crc32(ids[start : start + length]))] += 1
            start += length
    assert Counter(zip(got.doc_id, got.piece, got.start, got.length, got.ids_crc32, strict=True)) == want
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        assert own.length.sum() <= 64
    assert packing.pack_documents(odd_docs.limit(0), tokenizer_content).count() == 0


def test_packing_leaves_no_pieces_of_earlier_texts_in_memory(spark, tokenizer_content, library):
    docs = spark.createDataFrame([(i, f"xq{i}zv wj{i * i}") for i in range(300)], "doc_id long, text string").coalesce(1)
    path = tokenizer_content

    def kept(batches):
        # Runs in the worker that the packing used, or in a new one.
        yield from (pa.RecordBatch.from_arrays([pa.array([len(packing._encoder(path).cache)])], ["n"]) for _ in batches)

    packing.token_pieces(docs, tokenizer_content, 1024, 2).collect()
    assert [r.n for r in docs.mapInArrow(kept, "n long").collect()] == [0]


def test_encoder_encodes_the_same_after_forgetting(tokenizer_content, library):
    encoder = bpe_codec.learned_encoder(tokenizer_content)
    text = "some words, qzxv 123 and <|endoftext|> more"
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array([text]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert sizes.tolist() == [len(ids)]
        encoder.forget()
        assert not encoder.cache
