"""Token counts of whole texts with a whole-token shortcut.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
inside each one.  Most pre-tokens of ordinary prose are vocabulary strings.
Before counting, every vocabulary string is encoded once by the tokenizer's
own merge rules; those that come back as a single token are *whole tokens*,
and a pre-token equal to one counts as 1 without merging.  Only the other
pre-tokens are merged.

Texts are walked word by word.  A pre-token never runs across a single space
between two visible characters, so the count of ``" word"`` does not depend on
its neighbours and is remembered.  A text with other white space around a
space is cut as a whole instead.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.documents import map_slices

REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64


class UnsafeSpace(Exception):
    """A word that touches white space at its ends, so its pre-tokens depend on its neighbours."""


def touches_space(word: str) -> bool:
    """Whether a space before or after this word is part of a longer run of white space."""
    return not word or word[0].isspace() or word[-1].isspace()


class WordCounts(dict):
    """Tokens of each word with its leading space, counted at first use; forgets all when full."""

    def __init__(self, counter: "TokenCounter"):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if touches_space(word):
            raise UnsafeSpace
        n = self.counter.count_plain(" " + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


class TokenCounter:
    """Counts tokens as the tokenizer described by a ``tokenizers`` JSON file gives them."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = tokenizer.model
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.whole = self.whole_tokens(tokenizer.get_vocab(with_added_tokens=False))
        self.words = WordCounts(self)

    def whole_tokens(self, vocabulary: dict[str, int]) -> frozenset[str]:
        """Vocabulary strings that the merge rules turn into exactly one token when they stand alone."""
        return frozenset(s for s in vocabulary if len(self.model.tokenize(s)) == 1)

    def count_plain(self, text: str) -> int:
        """Tokens of a text without added-token strings, cut into pre-tokens as a whole."""
        whole, merge = self.whole, self.model.tokenize
        return sum(1 if piece in whole else len(merge(piece)) for piece, _ in self.cut(text))

    def count_part(self, text: str) -> int:
        if not text:
            return 0
        first, *rest = text.split(" ")
        if touches_space(first):
            return self.count_plain(text)
        try:
            return self.count_plain(first) + sum(map(self.words.__getitem__, rest))
        except UnsafeSpace:
            return self.count_plain(text)

    def count(self, text: str | None) -> int:
        """Tokens of a text; each added-token string in it counts as one token, as the library's default has it."""
        if not text:
            return 0
        n, parts = 0, [text]
        for special in self.added:
            if special in text:
                cut = [p.split(special) for p in parts]
                n += sum(len(c) - 1 for c in cut)
                parts = [p for c in cut for p in c]
        return n + sum(map(self.count_part, parts))


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One counter for each Python worker and tokenizer, kept between tasks."""
    return TokenCounter(tokenizer_json)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text: ``(id, n_bytes, n_tokens, over_limit)``.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers``
    JSON format (a few MB), read once here and sent to the executors.  A NULL or
    empty text has 0 bytes and 0 tokens.  Every row gives one row, whatever
    its id; other columns are dropped.  One pass, no shuffle.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        counter = token_counter(shared.value)
        return lambda ids, sizes, texts: {"id": ids, "n_bytes": sizes, "n_tokens": [counter.count(t) for t in texts]}

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return map_slices(sized, make, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
