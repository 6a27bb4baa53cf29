"""Count the tokens of texts with finite-state transducers, without building the tokens.

Two transducers are compiled from a tokenizer file:

* The splitter reads one symbol per byte and emits 1 wherever a piece, and so a token, begins.
  A buffer is cut into equal chunks that are read side by side. Each chunk yields a map from
  every state it may be entered in to the state it leaves; a parallel prefix scan composes the
  maps and so gives each chunk its true entry state.
* The lexicon reads the bytes of a piece and emits the number of its tokens. It holds the
  pieces that the vocabulary knows as a whole; other pieces are merged once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.lexicon import Transducer, compile_words
from boxoffice.llm.pieces import BLANK, SPACE, blocks, char_classes, contractions, load_vocabulary

# States: between pieces, in a run of letters, digits, other characters or blanks, after a space
# that belongs to the next piece, and one or two letters before the end of an apostrophe ending.
FRESH, LETTERS, DIGITS, OTHERS, BLANKS, JOINED, ONE_LEFT, TWO_LEFT = range(8)

# Symbols: the class of a character's first byte (letter, digit, other), a blank inside a run, the last
# blank before a word as a space or otherwise, an apostrophe with a short or long ending, a later byte.
# Symbols from OPENS on stand for the first byte of a text.
SYM_LETTER, SYM_DIGIT, SYM_OTHER, SYM_BLANK, SYM_SPACE, SYM_LAST_BLANK, SYM_SHORT, SYM_LONG, SYM_INNER = range(9)
OPENS = 9

CHUNK = 64
CACHED_PIECES = 400_000


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and number of pieces begun, by state and symbol."""
    step = np.zeros((8, 2 * OPENS), np.uint8)
    emit = np.ones((8, 2 * OPENS), np.uint8)
    runs = {SYM_LETTER: LETTERS, SYM_DIGIT: DIGITS, SYM_OTHER: OTHERS, SYM_BLANK: BLANKS}
    fresh = runs | {SYM_SPACE: JOINED, SYM_LAST_BLANK: FRESH, SYM_SHORT: ONE_LEFT, SYM_LONG: TWO_LEFT}
    for symbol, state in fresh.items():
        step[:, symbol] = step[:, OPENS + symbol] = state
    for symbol, run in runs.items():
        emit[run, symbol] = 0
    for symbol in (SYM_LETTER, SYM_DIGIT, SYM_OTHER):
        emit[JOINED, symbol] = 0
    for state, rest in ((ONE_LEFT, FRESH), (TWO_LEFT, ONE_LEFT)):
        step[state, SYM_LETTER], emit[state, SYM_LETTER] = rest, 0
    step[:, SYM_INNER], emit[:, SYM_INNER] = range(8), 0
    return step, emit


STEP, EMIT = _splitter()


def _symbols(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    classes = char_classes(data)
    symbols = np.minimum(classes, SYM_BLANK)
    blank = classes >= SPACE
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~starts[1:])
    kind = np.where(classes[last] == BLANK, SYM_LAST_BLANK, SYM_SPACE)
    while len(inner := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[inner] -= 1
    symbols[last] = kind
    at, size = contractions(data, classes, starts)
    symbols[at] = np.where(size == 2, SYM_SHORT, SYM_LONG)
    symbols[(data & 0xC0) == 0x80] = SYM_INNER
    symbols[starts] += OPENS
    return symbols


def compose_scan(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix scan of state maps: row i becomes the map of rows 0..i applied in order."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    return maps


def split_by_transducer(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mark the first byte of every piece, reading all chunks side by side."""
    chunks = -(-len(data) // CHUNK)
    symbols = np.full(chunks * CHUNK, SYM_INNER, np.uint8)
    symbols[: len(data)] = _symbols(data, starts)
    symbols = np.ascontiguousarray(symbols.reshape(chunks, CHUNK).T)
    width, step, emit = STEP.shape[1], STEP.reshape(-1), EMIT.reshape(-1)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for symbol in symbols:
        maps = step.take(maps * np.uint8(width) + symbol[:, None])
    state = np.full(chunks, FRESH, np.uint8)
    state[1:] = compose_scan(maps)[:-1, FRESH]
    cut = np.empty_like(symbols)
    for k, symbol in enumerate(symbols):
        edge = state * np.uint8(width) + symbol
        cut[k] = emit.take(edge)
        state = step.take(edge)
    return cut.T.reshape(-1)[: len(data)].astype(bool)


@lru_cache(maxsize=1)
def _lexicon(tokenizer_json: str) -> Transducer:
    vocabulary = load_vocabulary(tokenizer_json)
    return compile_words({t: len(vocabulary.merge(t)) for i, t in vocabulary.tokens.items() if t not in vocabulary.specials})


def token_counts(texts: pa.Array, tokenizer_json: str, cache: dict[bytes, int]) -> np.ndarray:
    """Number of tokens of each text (no nulls). `cache` keeps counts of pieces outside the lexicon."""
    vocabulary, lexicon = load_vocabulary(tokenizer_json), _lexicon(tokenizer_json)
    totals = np.zeros(len(texts), np.int64)
    for block in blocks(texts, vocabulary.specials, split_by_transducer):
        counts = lexicon.outputs(np.frombuffer(block.data, np.uint8), block.at[:-1], np.diff(block.at))
        counts[block.special >= 0] = 1
        unknown = np.flatnonzero(counts < 0)
        found = []
        for begin, end in zip(block.at[unknown].tolist(), block.at[unknown + 1].tolist(), strict=True):
            piece = block.data[begin:end]
            if (n := cache.get(piece)) is None:
                n = len(vocabulary.merge(piece))
                if len(piece) <= 64:
                    cache[piece] = n
            found.append(n)
        counts[unknown] = found
        totals += np.bincount(block.rows, counts, len(texts)).astype(np.int64)
        if len(cache) > CACHED_PIECES:
            cache.clear()
    return totals


def count_tokens(
    docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed `limit`.

    `tokenizer_json` is the content of a byte-level BPE tokenizer file. One row comes out per
    input row, repeated rows included: id, n_bytes, n_tokens, over_limit. A null text counts
    as empty; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, int] = {}
        for batch in batches:
            texts = batch.column(1)
            tokens = token_counts(texts, sent.value, cache)
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(tokens), pa.array(tokens > limit)],
                [id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
