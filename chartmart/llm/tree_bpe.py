"""Byte-level BPE as a tree reduction.

A text is halved until the parts are short, the parts are encoded, and neighbours
are joined on the way up.  Only tokens near a joint can differ from those of the
whole text, so a join encodes a window around the joint anew and widens it until
the tokens outside are certain to stay:

* at a word's end before white space the text is always split, and
* within one piece of the split pattern, a sequence of tokens is the encoding if
  each two neighbours are the encoding of their own bytes.

A join costs the same however long the parts are, so that long runs without a
break, on which plain BPE takes quadratic time, stay cheap."""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmart.llm.batches import column_bytes, made, schemas, small

#: How a text is split before byte pairs merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 1024
LEAF_IDS = 4096
#: Bytes that a look around an edge takes in; enough for four characters.
_NEAR = 16


def _kind(char: str) -> str:
    """L for letters, N for digits, S for white space, O for others."""
    group = unicodedata.category(char)[0]
    return group if group in "LN" else "S" if char.isspace() and not "\x1c" <= char <= "\x1f" else "O"


class TreeEncoder:
    """Encodes and decodes with a tiktoken rank file."""

    def __init__(self, ranks: str, leaf_bytes: int = LEAF_BYTES) -> None:
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.token = {rank: token for token, rank in table.items()}
        self.leaf = max(8, leaf_bytes)  # two characters at least
        self.stay = lru_cache(1 << 16)(self._stay)

    def _stay(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their own bytes."""
        return self.bpe._encode_single_piece(self.token[left] + self.token[right]) == [left, right]

    def encode(self, text: bytes) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: bytes, a: int, b: int) -> list[int]:
        if b - a <= self.leaf:
            return self.bpe.encode_ordinary(text[a:b].decode())
        middle = (a + b) // 2
        while text[middle] & 0xC0 == 0x80:
            middle -= 1
        return self._join(text, a, middle, b, self._encode(text, a, middle), self._encode(text, middle, b))

    def _join(self, text: bytes, a: int, middle: int, b: int, left: list[int], right: list[int]) -> list[int]:
        size = 4
        i = j = 0
        start = end = middle
        while True:
            while start > a and (i < size or not self._settled(text, start, a, b)):
                i += 1
                start -= len(self.token[left[-i]])
            while end < b and (j < size or not self._settled(text, end, a, b)):
                end += len(self.token[right[j]])
                j += 1
            window = self.bpe.encode_ordinary(text[start:end].decode())
            if (start == a or self._split_at(text, start) or self.stay(left[-i - 1], window[0])) and (
                end == b or self._split_at(text, end) or self.stay(window[-1], right[j])
            ):
                del left[len(left) - i :]
                left += window
                left += right[j:]
                return left
            size = 2 * max(i, j)

    @staticmethod
    def _split_at(text: bytes, at: int) -> bool:
        """Whether an ASCII letter or digit stands before ASCII white space here."""
        return text[at] in b" \n\t\r" and text[at - 1 : at].isalnum()

    def _settled(self, text: bytes, at: int, a: int, b: int) -> bool:
        """Whether the split of the whole text is known here: a sure break, or
        surely no break because the place is inside a run of one kind."""
        if self._split_at(text, at):
            return True
        if text[at] & 0xC0 == 0x80:
            return False
        before = text[max(a, at - _NEAR) : at].decode(errors="ignore")[-3:]
        after = text[at : min(b, at + _NEAR)].decode(errors="ignore")[:2]
        if len(before) < 3 or len(after) < 2:
            return False
        kinds = [_kind(c) for c in before + after]
        # Three letters before: an 's or 'll before them can't reach this far.
        return len(set(kinds)) == 1 and "'" not in before + after

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, joined up the same kind of tree."""
        if len(ids) <= LEAF_IDS:
            return self.bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_encoders: dict[str, TreeEncoder] = {}


def _encoder(ranks: str) -> TreeEncoder:
    if ranks not in _encoders:
        _encoders[ranks] = TreeEncoder(ranks)
    return _encoders[ranks]


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every
    row's whole ``text``; null texts count as empty, other columns are ignored."""
    out = "doc_id long, n_tokens long, ids binary"
    _, arrow = schemas(out)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks).encode
        for batch in small(batches, 100):
            ids = [np.array(encode(text or b""), "<u4") for text in column_bytes(batch, "text")]
            yield made(arrow, batch["doc_id"], list(map(len, ids)), [i.tobytes() for i in ids])

    return docs.select("doc_id", "text").mapInArrow(encoded, out)


def decode_tokens(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` as ``encode_texts`` gives them, with their bytes as ``decoded``;
    null ids stay null."""
    out = "doc_id long, n_tokens long, ids binary, decoded binary"
    _, arrow = schemas(out)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoder(ranks).decode
        for batch in small(batches, 100):
            texts = [None if ids is None else decode(np.frombuffer(ids, "<u4")) for ids in batch["ids"].to_pylist()]
            yield made(arrow, batch["doc_id"], batch["n_tokens"], batch["ids"], texts)

    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(decoded, out)
