"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

The corpus's frequent words and their token ids are compiled into a minimal acyclic
transducer (`lexicon`), which each worker memory-maps. Most words of a text are then read off
the automaton; the others are merged exactly, once per worker while its cache holds them.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.lexicon import LONGEST, Transducer, compile_words
from boxoffice.llm.pieces import Block, Vocabulary, blocks, load_vocabulary

CACHED_PIECES = 400_000
WORDS_PER_TASK = 1 << 15
LEARNED_BYTES = 8 << 20


def ragged(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices begin[0]..begin[0]+size[0]-1, begin[1].. and so on, in one array."""
    before = np.cumsum(size) - size
    return np.repeat(begin - before, size) + np.arange(int(size.sum()))


class Encoder:
    """Encodes columns of texts. `words` maps the frequent words `known` to numbers 0.. in their order.

    With `learn`, it counts the pieces of that many bytes of text first and then compiles the most frequent.
    """

    def __init__(self, vocabulary: Vocabulary, words: Transducer, known: Iterable[bytes], learn: int = 0):
        self.vocabulary, self.learn, self.seen = vocabulary, learn, Counter()
        self._know(words, known)

    def _know(self, words: Transducer, known: Iterable[bytes]) -> None:
        self.words = words
        self.known_ids, self.known_ends = array("i"), array("q", [0])
        for word in known:
            self._add(self.vocabulary.merge(word))
        self.known = len(self.known_ends) - 1
        self.cache: dict[bytes, int] = {}

    def _add(self, ids: list[int]) -> int:
        self.known_ids.extend(ids)
        self.known_ends.append(len(self.known_ids))
        return len(self.known_ends) - 2

    def _number(self, piece: bytes) -> int:
        number = self._add(self.vocabulary.merge(piece))
        self.cache[piece] = number
        return number

    def forget(self) -> None:
        """Drop all pieces met so far but the frequent words; they are merged again when they return."""
        self.cache = {}
        del self.known_ends[self.known + 1 :]
        del self.known_ids[self.known_ends[-1] :]

    def _study(self, block: Block) -> None:
        at = block.at.tolist()
        self.seen.update(map(block.data.__getitem__, map(slice, at[:-1], at[1:])))
        self.learn -= len(block.data)
        if self.learn <= 0:
            words = sorted(w for w, n in self.seen.most_common(WORDS_PER_TASK) if n > 1 and len(w) <= LONGEST)
            self.seen.clear()
            self._know(compile_words({w: i for i, w in enumerate(words)}), words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts (no nulls) in one array, and each text's number of ids."""
        parts, sizes = [], np.zeros(len(texts), np.int64)
        for block in blocks(texts, self.vocabulary.specials):
            if self.learn > 0:
                self._study(block)
            number = self.words.outputs(np.frombuffer(block.data, np.uint8), block.at[:-1], np.diff(block.at))
            number[block.special >= 0] = 0
            unknown, found, get = np.flatnonzero(number < 0), [], self.cache.get
            for begin, end in zip(block.at[unknown].tolist(), block.at[unknown + 1].tolist(), strict=True):
                piece = block.data[begin:end]
                n = get(piece)
                found.append(self._number(piece) if n is None else n)
            number[unknown] = found
            # Views, which must be gone before the arrays grow again.
            flat, ends = np.asarray(self.known_ids), np.asarray(self.known_ends)
            size = np.diff(ends)[number]
            special = np.flatnonzero(block.special >= 0)
            size[special] = 1
            ids = flat[ragged(ends[number], size)]
            ids[(np.cumsum(size) - size)[special]] = block.special[special]
            parts.append(ids)
            sizes += np.bincount(block.rows, size, len(texts)).astype(np.int64)
            del flat, ends
            if len(self.cache) > CACHED_PIECES or len(self.known_ids) > 16 * CACHED_PIECES:
                self.forget()
        return np.concatenate(parts) if parts else np.zeros(0, np.int32), sizes


class Decoder:
    """Turns token ids back into text; bytes that are no valid UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens])
        self.at = np.cumsum(self.size) - self.size

    def decode(self, ids: np.ndarray) -> str:
        return self.data[ragged(self.at[ids], self.size[ids])].tobytes().decode("utf-8", "replace")


def frequent_words(docs: DataFrame, tokenizer_json: str, *, text_col: str = "text", words: int = 1 << 15) -> list[bytes]:
    """The most frequent pieces of all texts, at most `words` of them.

    Every task reports its own WORDS_PER_TASK most frequent pieces. Which words are chosen only
    affects the speed of encoding, never its result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials, counts = load_vocabulary(sent.value).specials, Counter()
        for batch in batches:
            for block in blocks(batch.column(0), specials):
                at = block.at.tolist()
                counts.update(map(block.data.__getitem__, map(slice, at[:-1], at[1:])))
                if len(counts) > 16 * WORDS_PER_TASK:
                    counts = Counter(dict(counts.most_common(4 * WORDS_PER_TASK)))
        top = [(w, n) for w, n in counts.most_common(WORDS_PER_TASK) if len(w) <= LONGEST and n > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"]
        )

    counted = docs.select(text_col).where(F.col(text_col) != "").mapInArrow(count, "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return [bytes(row.word) for row in top.collect()]


def encoder_factory(spark, tokenizer_json: str, words: list[bytes]):
    """Compile `words`, send the tables to the executors once, and return a function that builds an Encoder there."""
    words = sorted({w for w in words if len(w) <= LONGEST})
    tables = compile_words({w: i for i, w in enumerate(words)}).to_bytes()
    sent = spark.sparkContext.broadcast((tokenizer_json, tables, words))

    def build() -> Encoder:
        content, packed, known = sent.value
        return Encoder(load_vocabulary(content), Transducer.mapped(packed), known)

    return build


def learned_encoder(tokenizer_json: str) -> Encoder:
    """An encoder for one worker that compiles the frequent words of the first texts it meets."""
    return Encoder(load_vocabulary(tokenizer_json), compile_words({}), [], learn=LEARNED_BYTES)


def _sha256(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def encode_and_verify(
    docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    One row comes out per input row, repeated rows included: id, n_tokens, ids_sha256 (of the
    decimal ids joined by commas), decoded_sha256 (of the decoded text in UTF-8). A null text
    counts as empty; other columns are not read.
    """
    build = encoder_factory(docs.sparkSession, tokenizer_json, frequent_words(docs, tokenizer_json, text_col=text_col))
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build()
        decoder = Decoder(encoder.vocabulary)
        decimals = [str(i) for i in range(len(decoder.size))]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, sizes = encoder.encode(part.column(1))
                ends = np.cumsum(sizes)
                own = [ids[end - size : end] for end, size in zip(ends, sizes, strict=True)]
                listed = [_sha256(",".join(map(decimals.__getitem__, x.tolist())).encode()) for x in own]
                decoded = [_sha256(decoder.decode(x).encode()) for x in own]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                    [id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(digest, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode(docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: id, ids (array of int). Nulls and repeated rows as in encode_and_verify."""
    build = encoder_factory(docs.sparkSession, tokenizer_json, frequent_words(docs, tokenizer_json, text_col=text_col))
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, sizes = encoder.encode(part.column(1))
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(ids))], [id_col, "ids"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of every array of token ids: id, text. A null array gives an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = encoded.select(F.col(id_col), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(load_vocabulary(sent.value))
        for batch in batches:
            texts = [decoder.decode(np.asarray(x.values)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, text string")
