"""Benchmark decontamination on canonical templates.

Numbers, names and units in a text give way to typed placeholders, so a
benchmark question that was copied with other numbers or names keeps its
template.  Windows of template words are matched by hash.  The original words
of the placeholders, the slots, must then map consistently: the same benchmark
word always to the same word of the document.  Windows of the plain words, in
lower case and without placeholders, are matched beside them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.documents import map_arrow, stored
from funnelkit.llm.shingles import hash_runs, join_words, text_blocks

#: Words in a window; of these, at least half must be ordinary words.
WINDOW_WORDS = 8
#: Benchmark texts with fewer words have to occur as they are.
LEAST_WORDS = 5
#: With fewer words than this, a benchmark text counts only where it has a line to itself: "Yes" in a sentence is no copy.
LEAST_INLINE_WORDS = 3
#: Part of an item's windows that must occur in a document.
LEAST_SHARE = 0.5
#: So many original words in a row are a copy, however small a part of the item they are.
RUN_WORDS = 13
#: Windows sent to the executors at once; a larger benchmark takes several passes over the documents.
WINDOWS_PER_PASS = 2_000_000
#: Units of measure, matched after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr d ms hz khz mhz ghz w kw v a j k c f"
    " inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers"
    " gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters"
    " second seconds minute minutes hour hours day days week weeks month months year years"
    " percent dollar dollars euro euros cent cents"
).split()

#: Words that often open a sentence and are no names; every other capitalised word counts as one, wherever it stands.
OPENERS = (
    "what which who whom whose when where why how if the a an this that these those there in on at of for from to by with"
    " and but or is are was were does do did can could should would each every all some find solve let name calculate compute suppose"
    " after before during der die das ein eine wer was wo wann warum wie wenn welche welcher welches"
    " le la les un une qui que quand comment combien si el los las una cuando donde como"
).split()

#: Words of German.  It capitalises every noun, so a capital tells no name near one of them.
GERMAN = (
    "der dem ein eine einen einem einer eines und ist sind nicht mit von vom für wie viele auf hat haben wird werden wurde"
    " sich auch oder aus bei nach zum zur im"
).split()
#: So many words before and after a capitalised word tell whether it stands in German text.
GERMAN_REACH = 4

_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))
#: Keeps hashes of plain windows apart from those of template windows.
_PLAIN = np.uint64(0x5BD1E9955BD1E995)
_LOW = np.uint64(0xFFFFFFFF)
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))

# Classes of characters.  A letter of a script without spaces is a word by itself.
_LETTER, _ALONE, _SIGN = 1, 2, 3
_SIGNS = "+-*/=<>^"
_WITHOUT_SPACES = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF))


def _classes() -> np.ndarray:
    out = np.array([unicodedata.category(chr(i))[0] in "LMN" for i in range(1 << 16)], np.uint8)
    for first, last in _WITHOUT_SPACES:
        out[first : last + 1] *= _ALONE
    out[[ord(c) for c in _SIGNS]] = _SIGN
    return out


_CLASS = _classes()


class Words(NamedTuple):
    """The words of one text: template words with their slots (0 for ordinary words), and the plain words."""

    shown: np.ndarray
    slots: np.ndarray
    plain: np.ndarray
    #: Whether a plain word is a number or a sign.
    bare: np.ndarray
    #: Whether a plain word is the first of a line.
    opens: np.ndarray


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return hash_runs(data, ends - [len(w) for w in words], ends)


def _near(marked: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """Whether a marked word stands within reach of each word, in the text that it is part of."""
    before = np.concatenate(([0], np.cumsum(marked)))
    places, sizes = np.arange(len(marked)), np.diff(at)
    first = np.maximum(places - reach, np.repeat(at[:-1], sizes))
    return before[np.minimum(places + reach + 1, np.repeat(at[1:], sizes))] > before[first]


def _lower(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The texts, and the same in lower case with every character at the same byte."""
    texts = texts.cast(pa.large_string()).fill_null("")
    low = pc.utf8_lower(texts)
    if not pc.all(pc.equal(pc.binary_length(texts), pc.binary_length(low)), min_count=0).as_py():
        # A few capitals take more or fewer bytes than their small letter.
        texts = pc.replace_substring(texts, "\u0130", "I")
        low = pc.utf8_lower(texts)
        texts = pc.if_else(pc.equal(pc.binary_length(texts), pc.binary_length(low)), texts, low)
    return texts, low


def _find_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and which of them are signs.

    Words are runs of letters and digits, with the marks inside numbers and
    compounds, whatever punctuation or markup stands around them.  Signs of
    arithmetic count where they stand between two words.
    """
    kind = _CLASS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        width = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int64) & (0x7F >> width)
        for i in (1, 2, 3):
            more = width > i
            code[more] = code[more] << 6 | data[lead[more] + i] & 0x3F
        found = np.where(code < 1 << 16, _CLASS[code & 0xFFFF], np.where(code >= 1 << 17, _ALONE, 0)).astype(np.uint8)
        for i in range(4):
            more = width > i
            kind[lead[more] + i] = found[more]
        cut[lead[found == _ALONE]] = True
    # Marks inside a word: 3.5, 1,000, 12:30, 3/4, well-known, don't, snake_case, and the minus of -3.
    marks = np.flatnonzero(np.isin(data, np.frombuffer(b".,:/-'_", np.uint8)))
    marks = marks[(marks + 1 < len(data)) & ~cut[marks + 1]]
    before = np.where((marks > 0) & ~cut[marks], marks - 1, marks)
    number = _DIGIT[data[marks + 1]]
    word = (kind[before] == _LETTER) & (kind[marks + 1] == _LETTER)
    joint = np.isin(data[marks], np.frombuffer(b"-'_", np.uint8))
    inside = np.where(joint, word, number & _DIGIT[data[before]]) | (data[marks] == ord("-")) & number & (kind[before] != _ALONE)
    kind[marks[inside]] = _LETTER
    edge = cut.copy()
    edge[1:-1] |= kind[1:] != kind[:-1]
    starts, ends = np.flatnonzero(edge[:-1] & (kind > 0)), np.flatnonzero(edge[1:] & (kind > 0)) + 1
    sign = kind[starts] == _SIGN
    # A sign counts with space or words on both sides; markup, and quote marks and bullets at the start of a line, do not.
    at_sign = np.flatnonzero(sign)
    a, b = starts[at_sign], ends[at_sign]
    left = np.where(cut[a], ord("\n"), data[a - 1])
    right = np.where(cut[b], ord("\n"), data[np.minimum(b, len(data) - 1)])
    lone = (left == 0x20) & (right == 0x20)
    kept = np.ones(len(starts), bool)
    kept[at_sign] = lone | (_CLASS[left] == _LETTER) & (_CLASS[right] == _LETTER)
    return starts[kept], ends[kept], sign[kept]


def find_words(texts: pa.Array) -> Iterator[Words]:
    """The words of each text."""
    units, openers, german = _hashes(UNITS), _hashes(OPENERS), _hashes(GERMAN)
    for (_, _, data, at), (_, _, low, _) in zip(*map(text_blocks, _lower(texts))):
        if not len(data):
            yield from (Words(*(np.zeros(0, np.uint64),) * 3, *(np.zeros(0, bool),) * 2) for _ in at[1:])
            continue
        starts, ends, sign = _find_words(data, at)
        counts = np.searchsorted(starts, at)
        first = np.zeros(len(starts) + 1, bool)
        first[counts] = True
        first = first[:-1]
        words = hash_runs(low, starts, ends)
        digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
        number = digits[ends] > digits[starts]
        bare = number | sign
        lines = np.concatenate(([0], np.cumsum(data == ord("\n"))))
        opens = first.copy()
        opens[1:] |= lines[starts[1:]] > lines[ends[:-1]]
        # Only the first character tells a name; it has up to four bytes.
        changed = np.concatenate(([0], np.cumsum(data != low)))
        width = 1 + (data[starts] >= 0xC0) + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
        capital = changed[starts + width] > changed[starts]
        # Whether only a space parts a word from the one before.
        close = ~first
        close[1:] &= (starts[1:] == ends[:-1] + 1) & (data[starts[1:] - 1] == 0x20)
        unit = np.isin(words, units) & close & ~capital
        unit[1:] &= number[:-1]
        name = capital & ~number & ~np.isin(words, openers) & ~_near(np.isin(words, german), counts, GERMAN_REACH)
        # Names of several words are one word of the template.  The upper half of a slot is
        # the name's first word, so "Ann Lee" may be "Ann" later on; the lower half has all words.
        joined = name & close
        joined[1:] &= name[:-1]
        heads = np.flatnonzero(~joined)
        whole = words.copy()
        if len(heads):
            whole[heads] = np.add.reduceat(words, heads)
        slots = np.where(number | unit | name, words & ~_LOW | whole & _LOW | np.uint64(1), np.uint64(0))
        shown = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words)
        for a, b in zip(counts[:-1], counts[1:]):
            own = ~(sign | joined)[a:b]
            yield Words(shown[a:b][own], slots[a:b][own], words[a:b], bare[a:b], opens[a:b])


def windows(shown: np.ndarray, empty: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows in which at most half of the words are ``empty``."""
    if len(shown) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    filled = np.concatenate(([0], np.cumsum(empty)))
    places = np.flatnonzero(2 * (filled[size:] - filled[:-size]) <= size)
    return places, join_words(shown, size)[places]


def _of_item(words: Words) -> Iterator[tuple]:
    """``(kind, size, least share, places, hashes)`` of the windows by which a benchmark text is found."""
    found = False
    for kind, shown, empty in (("template", words.shown, words.slots > 0), ("plain", words.plain, words.bare)):
        size = min(len(shown), WINDOW_WORDS)
        if size >= LEAST_WORDS:
            places, hashes = windows(shown, empty, size)
            found |= len(places) > 0
            yield kind, size, LEAST_SHARE, places, hashes
    yield "run", RUN_WORDS, 0.0, *windows(words.plain, words.bare, RUN_WORDS)
    if not found and len(words.plain):
        # Short texts and those of little but numbers: every word has to be there.
        hashes = join_words(words.plain, WINDOW_WORDS)
        yield "exact", min(len(words.plain), WINDOW_WORDS), 1.0, np.arange(len(hashes)), hashes


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``(item, kind, size, place, hash, n_windows, least, slots)`` of all benchmark windows."""

    def make():
        def cut(items, texts):
            out = {n: [] for n in ("item", "kind", "size", "place", "hash", "n_windows", "least", "slots")}
            for item, words in zip(items.to_pylist(), find_words(texts)):
                for kind, size, least, places, hashes in _of_item(words):
                    template = kind == "template"
                    hashes = (hashes if template else hashes ^ _PLAIN).view(np.int64)
                    for place, code in zip(places.tolist(), hashes.tolist()):
                        slots = words.slots[place : place + size].view(np.int64) if template else []
                        row = (item, kind, size, place, code, len(places), least, slots)
                        for values, value in zip(out.values(), row):
                            values.append(value)
            return out

        return cut

    kind = benchmark.schema["item"].dataType.simpleString()
    return map_arrow(
        benchmark, make, f"item {kind}, kind string, size int, place int, hash long, n_windows int, least double, slots array<long>"
    )


def _matches(keyed: DataFrame, wanted: dict[tuple[bool, int], np.ndarray]) -> DataFrame:
    """Windows of the documents whose hash is among the wanted ones of their size, for template and for plain words."""
    shared = keyed.sparkSession.sparkContext.broadcast(wanted)

    def make():
        def find(ids, keys, texts):
            out = {n: [] for n in ("id", "text_key", "hash", "doc_place", "doc_slots")}
            for row, words in enumerate(find_words(texts)):
                for (template, size), sought in shared.value.items():
                    if template:
                        places, hashes = windows(words.shown, words.slots > 0, size)
                    elif len(words.plain) >= size:
                        hashes = join_words(words.plain, size) ^ _PLAIN
                        places = np.arange(len(hashes))
                        if size < LEAST_INLINE_WORDS:
                            places = np.flatnonzero(words.opens[: len(hashes)] & np.append(words.opens, True)[size:])
                            hashes = hashes[places]
                    else:
                        continue
                    hashes = hashes.view(np.int64)
                    at = np.searchsorted(sought, hashes).clip(max=len(sought) - 1)
                    for i in np.flatnonzero(sought[at] == hashes).tolist():
                        place = int(places[i])
                        slots = words.slots[place : place + size].view(np.int64) if template else []
                        found = (ids[row].as_py(), keys[row].as_py(), int(hashes[i]), place, slots)
                        for values, value in zip(out.values(), found):
                            values.append(value)
            return out

        return find

    kind = keyed.schema["id"].dataType.simpleString()
    return map_arrow(keyed, make, f"id {kind}, text_key long, hash long, doc_place int, doc_slots array<long>")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Benchmark items found in documents: ``(id, text_key, item, share, verbatim)``.

    An item counts as found if at least half of its windows occur in the text,
    in the same order and distance: those of its plain words in any letter
    case, or those of its template with slots that map consistently.  Thirteen of its
    words in a row are enough whatever part of the item they are.  ``share``
    is that part, ``verbatim`` tells whether all slots hold the benchmark's own
    words, and ``text_key`` is the 64-bit hash of the text.  Documents without
    a finding have no row; repeated rows have theirs once.  Items under five
    words, or of little but numbers, are found only if all their words and
    signs occur in a row; those of one or two words need a line to themselves.
    A letter of a script without spaces counts as a word.  In German text, where
    every noun has a capital, names count as ordinary words: a question with other
    names is found by its windows without them.  Texts that are NULL
    or have no word are never found.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct()
    items = stored(_item_windows(items), "benchmark")
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    passes = items.count() // WINDOWS_PER_PASS + 1
    matches = None
    for turn in range(passes):
        part = items.where(F.pmod("hash", F.lit(passes)) == turn)
        part = part.select((F.col("kind") == "template").alias("template"), "size", "hash").distinct().toPandas()
        wanted = {(bool(t), int(size)): np.sort(rows["hash"].to_numpy()) for (t, size), rows in part.groupby(["template", "size"])}
        more = _matches(keyed, wanted)
        matches = more if matches is None else matches.unionByName(more)

    pairs = stored(matches, "matches").distinct().join(items, "hash")
    group = ["id", "text_key", "item", "kind", (F.col("doc_place") - F.col("place")).alias("shift")]
    shares = pairs.groupBy(*group).agg((F.count_distinct("place") / F.max("n_windows")).alias("share"), F.max("least").alias("least"))
    slots = pairs.select(*group, F.explode(F.arrays_zip("slots", "doc_slots")).alias("slot")).where("slot.slots <> 0").distinct()
    keys = ["id", "text_key", "item", "kind", "shift"]
    mapped = slots.groupBy(*keys, F.shiftright("slot.slots", 32).alias("first")).agg(
        F.count_distinct(F.shiftright("slot.doc_slots", 32)).alias("n"), F.max(F.expr("slot.slots <> slot.doc_slots")).alias("changed")
    )
    mapped = mapped.groupBy(*keys).agg(F.max("n").alias("most"), F.max("changed").alias("changed"))
    same = [shares[k].eqNullSafe(mapped[k]) for k in keys]
    found = shares.where(F.col("share") >= F.col("least")).join(mapped, same, "left").where("coalesce(most, 1) = 1")
    best = found.groupBy(*[shares[k] for k in keys[:3]]).agg(
        F.max("share").alias("share"), F.max(~F.coalesce("changed", F.lit(False))).alias("verbatim")
    )
    return best.select(F.col("id").alias(id_col), "text_key", F.col("item").alias(item_col), "share", "verbatim")
