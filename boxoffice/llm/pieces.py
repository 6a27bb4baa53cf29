"""Byte-level BPE vocabularies and the splitting of UTF-8 text into the pieces they merge within.

The split works on whole buffers of concatenated texts with NumPy, so a batch costs a few
array passes instead of one regular-expression match per word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)

#: Unicode's White_Space characters except the ordinary space.
BLANKS = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Endings that stay with their apostrophe as one piece.
SHORT_ENDINGS = b"stmd"
LONG_ENDINGS = (b"re", b"ve", b"ll")

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes handled at once; longer texts are cut between two words, which no piece spans.
BLOCK_BYTES = 1 << 20


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, the exact merger of single pieces, and special strings by id."""

    tokens: dict[int, bytes]
    merger: tiktoken.Encoding
    specials: dict[bytes, int]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece, by merging its bytes in the vocabulary's order."""
        return self.merger._encode_single_piece(piece)


@lru_cache(maxsize=2)
def load_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Read a tokenizer file's content (JSON text) whose ids follow its merge order."""
    described = json.loads(tokenizer_json)
    alphabet = _byte_alphabet()
    specials = {t["content"].encode(): t["id"] for t in described["added_tokens"]}
    ranks = {
        bytes(alphabet[c] for c in token): i
        for token, i in described["model"]["vocab"].items()
        if token.encode() not in specials
    }
    merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
    order = [described["model"]["vocab"]["".join(m)] for m in merges]
    if order != sorted(order):
        raise ValueError("the vocabulary's ids do not follow its merge order")
    merger = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = {i: t for t, i in ranks.items()} | {i: t for t, i in specials.items()}
    return Vocabulary(tokens, merger, specials)


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    """Class of every code point, as the tokenizers library sees it.

    Letters and digits that Python's own Unicode tables don't know yet are put to the library's splitter.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    splitter = ByteLevel(add_prefix_space=False)
    for kind, pattern, group, sample in ((LETTER, r"\p{L}", "L", "a"), (NUMBER, r"\p{N}", "N", "1")):
        for char in regex.findall(pattern, every):
            if unicodedata.category(char)[0] == group or len(splitter.pre_tokenize_str(sample + char)) == 1:
                table[ord(char)] = kind
    table[BLANKS] = BLANK
    table[0x20] = SPACE
    return table


def char_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte of valid UTF-8 belongs to."""
    table = _class_table()
    classes = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
        kinds = table[code]
        classes[lead] = kinds
        for k in range(1, 4):
            more = size > k
            classes[lead[more] + k] = kinds[more]
    return classes


def contractions(data: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and byte lengths of apostrophe endings ('s, 're …), wherever they may open a piece.

    `starts` marks the first byte of each text.
    """
    at = np.flatnonzero(data == 0x27)
    before = classes[np.maximum(at - 1, 0)]
    at = at[starts[at] | (before != OTHER) & (before != SPACE)]
    padded = np.append(data[: len(data)], np.zeros(3, np.uint8))
    fresh = np.append(starts, np.ones(3, bool))
    one, two = padded[at + 1], padded[at + 2]
    short = np.isin(one, np.frombuffer(SHORT_ENDINGS, np.uint8)) & ~fresh[at + 1]
    long = np.zeros(len(at), bool)
    for a, b in LONG_ENDINGS:
        long |= (one == a) & (two == b)
    long &= ~fresh[at + 1] & ~fresh[at + 2]
    return at[short | long], np.where(short, 2, 3)[short | long]


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mark the first byte of every piece. `starts` marks the first byte of each text."""
    classes = char_classes(data)
    before = np.empty_like(classes)
    before[0], before[1:] = BLANK, classes[:-1]
    blank = classes >= SPACE
    cut = (classes != before) & (before != SPACE) & ~blank
    cut |= blank & (before < SPACE)
    # The last blank before a word leaves its run.
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~starts[1:])
    while len(inner := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[inner] -= 1
    cut[last] = True
    cut |= starts
    at, size = contractions(data, classes, starts)
    cut[at + 1] = False
    after = at + size
    cut[after[after < len(cut)]] = True
    return cut


@dataclass(frozen=True)
class Block:
    """Pieces of consecutive texts, or of a part of one long text.

    Piece i is data[at[i]:at[i + 1]] and belongs to row rows[i]; special[i] is the id of a
    special string, else -1.
    """

    data: bytes
    at: np.ndarray
    rows: np.ndarray
    special: np.ndarray


def _safe_end(view: memoryview, begin: int, end: int) -> int:
    """A place at or after `end` between a letter and a space with a letter, where no piece spans."""
    while begin < end < len(view):
        part = bytes(view[end : end + 4096])
        for k in range(1, len(part) - 1):
            if part[k] == 0x20 and part[k - 1 : k].isalpha() and part[k + 1 : k + 2].isalpha():
                return end + k
        end += max(1, len(part) - 2)
    return len(view)


def spans(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, memoryview]]:
    """(first row, rows, text offsets, bytes) of runs of about BLOCK_BYTES; long texts come in parts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    view = memoryview(texts.buffers()[2] or b"")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        part = view[offsets[row] : offsets[end]]
        if end > row + 1 or len(part) <= 2 * BLOCK_BYTES:
            yield row, end - row, offsets[row : end + 1] - offsets[row], part
        else:
            at = 0
            while at < len(part):
                to = _safe_end(part, at, at + BLOCK_BYTES)
                yield row, 1, np.array([0, to - at]), part[at:to]
                at = to
        row = end


def blocks(texts: pa.Array, specials: dict[bytes, int], split=piece_starts) -> Iterator[Block]:
    """Split a column of texts (nulls filled) into pieces, about BLOCK_BYTES at a time."""
    for first, count, offsets, view in spans(texts):
        data = bytes(view)
        if not data:
            continue
        begins, marks = offsets[:-1][np.diff(offsets) > 0], {}
        for text, token in specials.items():
            at = data.find(text)
            while at >= 0:
                row_end = offsets[np.searchsorted(offsets, at, "right")]
                if at + len(text) <= row_end:
                    marks[at] = (at + len(text), token)
                    at = data.find(text, at + len(text))
                else:
                    at = data.find(text, at + 1)
        starts = np.zeros(len(data), bool)
        starts[begins] = True
        for at, (end, _) in marks.items():
            starts[at] = True
            if end < len(data):
                starts[end] = True
        cut = split(np.frombuffer(data, np.uint8), starts)
        for at, (end, _) in marks.items():
            cut[at + 1 : end] = False
        at = np.flatnonzero(cut)
        special = np.full(len(at), -1, np.int64)
        for begin, (_, token) in marks.items():
            special[np.searchsorted(at, begin)] = token
        rows = first + np.searchsorted(offsets, at, "right") - 1
        yield Block(data, np.append(at, len(data)), rows, special)
