"""Byte-level BPE encoding by tree reduction, and decoding.

Encodings form a monoid: the encoding of two joined strings follows from the
encodings of the parts.  A pre-token is halved until the parts are short; each
part is encoded, and neighbours are joined on the way up.  A join re-encodes a
window of tokens around the seam and widens it until the tokens outside are
proven stable.  The proof uses a property of BPE: a token sequence is the
encoding of its bytes exactly if each pair of neighbouring tokens is the
encoding of the pair's own bytes.  Decoding joins token bytes up the same tree.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from struct import pack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.documents import map_slices
from funnelkit.llm.token_counts import LONGEST_REMEMBERED, REMEMBERED_WORDS, UnsafeSpace, touches_space

#: The published split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 3
DECODE_LEAF = 4096
REMEMBERED_PARTS = 300_000


class TreeCodec:
    """Encodes and decodes with the merge ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {i: b for b, i in ranks.items()}
        self.merged: dict[bytes, tuple[int, ...]] = {}
        self.stable: dict[tuple[int, int], bool] = {}
        # A vocabulary string may stand for itself only if its own merges end in that one token.
        self.whole = {b: (i,) for b, i in ranks.items() if self.merge(b) == (i,)}
        self.merged.clear()

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode bytes directly: apply the lowest-ranked merge everywhere, from the left, until none is left."""
        known = self.merged.get(data)
        if known is not None:
            return known
        ranks = self.ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pairs = [ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            lowest = min((r for r in pairs if r is not None), default=None)
            if lowest is None:
                break
            out, i = [], 0
            while i < len(parts):
                if i < len(pairs) and pairs[i] == lowest:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        ids = tuple(ranks[p] for p in parts)
        if len(data) <= LONGEST_REMEMBERED:
            if len(self.merged) >= REMEMBERED_PARTS:
                self.merged.clear()
            self.merged[data] = ids
        return ids

    def is_stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their own bytes."""
        known = self.stable.get((left, right))
        if known is None:
            if len(self.stable) >= REMEMBERED_PARTS:
                self.stable.clear()
            known = self.merge(self.token_bytes[left] + self.token_bytes[right]) == (left, right)
            self.stable[left, right] = known
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two joined strings from the encodings of each."""
        if self.is_stable(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self.merge(b"".join(map(self.token_bytes.__getitem__, left[-a:] + right[:b])))
            left_stable = a == len(left) or self.is_stable(left[-a - 1], window[0])
            right_stable = b == len(right) or self.is_stable(window[-1], right[b])
            if left_stable and right_stable:
                return left[:-a] + window + right[b:]
            a, b = a * (1 if left_stable else 2), b * (1 if right_stable else 2)

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Encode one pre-token by halving it and joining the halves."""
        alone = self.whole.get(piece)
        if alone is not None:
            return alone
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence, joined up a tree of halves."""
        if len(ids) <= DECODE_LEAF:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


class WordIds(dict):
    """Packed token ids of each word with its leading space, encoded at first use; forgets all when full."""

    def __init__(self, encoder: "TextCodec"):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if touches_space(word):
            raise UnsafeSpace
        ids = self.encoder.encode_pieces(" " + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TextCodec:
    """Texts to token ids packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, rank_file: bytes, pattern: str):
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        lines = (line.split() for line in rank_file.splitlines() if line)
        self.codec = TreeCodec({base64.b64decode(token): int(rank) for token, rank in lines})
        # This library classes letters and digits by the same Unicode version as the reference encoder of rank files.
        self.cut = Split(Regex(pattern), "isolated").pre_tokenize_str
        self.words = WordIds(self)
        # Word-by-word encoding relies on the default pattern, where a pre-token never runs across a single space.
        self.by_word = pattern == SPLIT_PATTERN

    def encode_pieces(self, text: str) -> bytes:
        ids = [i for piece, _ in self.cut(text) for i in self.codec.encode_piece(piece.encode())]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        if not self.by_word or touches_space(first):
            return self.encode_pieces(text)
        try:
            return self.encode_pieces(first) + b"".join(map(self.words.__getitem__, rest))
        except UnsafeSpace:
            return self.encode_pieces(text)

    def decode(self, packed: bytes | None) -> bytes:
        return self.codec.decode(np.frombuffer(packed or b"", "<u4").tolist())


@lru_cache(maxsize=2)
def text_codec(rank_file: bytes, pattern: str) -> TextCodec:
    """One codec for each Python worker and vocabulary, kept between tasks."""
    return TextCodec(rank_file, pattern)


def _mapped(df: DataFrame, rank_file: str, pattern: str, source: str, target: str, method: str) -> DataFrame:
    with open(rank_file, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in df.columns if c != target]
    names = [f"c{i}" for i in range(len(kept))]
    at = kept.index(source)

    def make():
        convert = getattr(text_codec(shared.value, pattern), method)
        return lambda *columns: {**dict(zip(names, columns)), "out": [convert(v) for v in columns[at]]}

    kinds = ", ".join(f"{n} {df.schema[c].dataType.simpleString()}" for n, c in zip(names, kept))
    out = map_slices(df.select(*[F.col(f"`{c}`").alias(n) for n, c in zip(names, kept)]), make, f"{kinds}, out binary")
    return out.toDF(*kept, target)


def encode_texts(
    docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    ``rank_file`` lists base64 tokens with their merge ranks (under 1 MB); it is read
    once here and sent to the executors.  Special-token strings are ordinary
    text.  A NULL or empty text has no ids (empty binary).  All columns are
    kept; one named ``ids_col`` is replaced.  One pass, no shuffle.
    """
    return _mapped(docs, rank_file, pattern, text_col, ids_col, "encode")


def decode_ids(
    encoded: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the UTF-8 bytes that packed token ids stand for; NULL or empty ids give empty bytes."""
    return _mapped(encoded, rank_file, pattern, ids_col, bytes_col, "decode")
