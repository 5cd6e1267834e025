"""How far the sources of a language differ in the words they use.

Documents become exact sparse vectors of term counts.  Their sums per source
give smoothed term shares, in whole billionths, so results do not depend on the
order of additions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.documents import map_arrow, stored
from funnelkit.llm.shingles import text_blocks

#: Bytes that terms are made of: letters A-Z in either case, and all bytes of characters beyond ASCII.
TERM_BYTES = np.arange(256) >= 0x80
TERM_BYTES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LARGEST = 2**31 - 1


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text in order, with A-Z in lower case; whole blocks of texts are split at once."""
    lists = [pa.array([], pa.list_(pa.string()))]
    for _, _, data, at in text_blocks(texts):
        inside = TERM_BYTES[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = at[:-1][at[:-1] < len(data)]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        letters = data[inside]
        letters = np.where((letters >= ord("A")) & (letters <= ord("Z")), letters + 32, letters).astype(np.uint8)
        # Terms lie one after another once everything between them is gone.
        ends = np.append((np.cumsum(inside) - inside)[starts], len(letters)).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
        lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, at), pa.int32()), terms))
    return pa.concat_arrays(lists)


def term_lists(docs: DataFrame) -> DataFrame:
    """``(group, terms)`` of each document in ``docs (group, lang, text)``.

    Each term carries its document's language, so one vectorizer serves all
    languages and keeps their vocabularies apart.
    """

    def make():
        def split(groups, langs, texts):
            found = split_terms(texts)
            of_text = langs.take(pa.array(np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())))
            named = pc.binary_join_element_wise(found.flatten(), of_text.cast(pa.string()), " ")
            return {"group": groups, "terms": pa.ListArray.from_arrays(found.offsets, named)}

        return split

    return map_arrow(docs.select("group", "lang", "text"), make, "group long, terms array<string>")


def fit_vocabulary(lists: DataFrame, min_docs: int) -> CountVectorizerModel:
    """A count vectorizer over all terms that occur in at least ``min_docs`` documents of their language."""
    # Rows with an empty term keep the vocabulary from being empty, which the vectorizer rejects.
    filler = lists.sparkSession.range(min_docs).select(F.array(F.lit(" ")).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=LARGEST)
    return vectorizer.fit(lists.select("terms").unionByName(filler))


def vocabulary(lists: DataFrame, model: CountVectorizerModel) -> DataFrame:
    """``(at, term, lang)`` of each place in the vectors."""
    words = lists.sparkSession.createDataFrame(list(enumerate(model.vocabulary)), "at int, word string")
    term = F.substring_index("word", " ", 1)
    return words.select("at", term.alias("term"), F.expr("substring(word, instr(word, ' ') + 1)").alias("lang")).where("term <> ''")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, at least 1."""
    return 1 + F.call_function("div", (count + 5).cast("decimal(19,0)") * 1_000_000_000, (total + 5 * terms).cast("decimal(19,0)"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language: ``(lang, source, part, item, value, rank)``.

    Part ``pair`` gives for each other source of the language the summed
    difference of the shares of all kept terms.  Part ``term`` gives the ``top``
    terms that a source uses more than its language does.  Both are ranked by
    value, then item.  A NULL text, language or source reads as ''.  Sources
    without terms take part in pairs; a language without kept terms has pairs of
    value 0.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = stored(texts.select("lang", "source").distinct().withColumn("group", F.monotonically_increasing_id()), "sources")
    lists = term_lists(texts.join(names, ["lang", "source"]))
    model = fit_vocabulary(lists, min_docs)
    vectors = model.transform(lists).select("group", F.unwrap_udt("counts").alias("counts"))
    entries = vectors.select("group", F.inline(F.arrays_zip(F.col("counts.indices").alias("at"), F.col("counts.values").alias("n"))))
    counts = stored(entries.groupBy("group", "at").agg(F.sum("n").cast("long").alias("n")), "term-counts")
    words = stored(vocabulary(lists, model), "vocabulary")

    kept = words.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    groups = names.join(totals, "group", "left").join(kept, "lang", "left").fillna(0, ["total", "terms"])
    # What a term that the source doesn't use gets; without kept terms nothing is compared.
    unused = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    groups = stored(groups.withColumn("unused", unused), "source-totals")
    sizes = groups.select("group", "total", "terms", "unused")
    shares = stored(counts.join(sizes, "group").withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms"))), "shares")

    terms = _ranked(_terms(shares, words), "term").where(F.col("rank") <= top)
    found = _ranked(_pairs(shares, groups), "pair").unionByName(terms)
    return found.join(names, "group").select("lang", "source", "part", "item", "value", "rank")


def _terms(shares: DataFrame, words: DataFrame) -> DataFrame:
    """Terms whose share is larger in a source than in its language: ``(group, item, value)``."""
    by_term = shares.groupBy("at").agg(F.sum("n").alias("lang_n")).join(words, "at")
    common = by_term.join(by_term.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("lang_terms")), "lang")
    common = common.select("at", F.col("term").alias("item"), _share(F.col("lang_n"), F.col("lang_total"), F.col("lang_terms")).alias("lang_share"))
    more = F.col("share") - F.col("lang_share")
    return shares.join(common, "at").select("group", "item", more.alias("value")).where("value > 0")


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed difference of every two sources of a language, from the terms that either uses: ``(group, item, value)``.

    Each source's terms are first compared with what the other gives unused
    ones, equal shares together.  Terms that both use are then corrected, and
    those that neither uses are added at once.
    """
    key = ["group", "other"]
    other = groups.select("lang", F.col("group").alias("other"), F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pairs = groups.select("lang", "group", "terms", "unused").join(other, "lang").where("group <> other")
    levels = shares.groupBy("group", "share").agg(F.count("*").alias("k"))
    against = pairs.select(*key, "other_unused").join(levels, "group")
    apart = F.sum(F.col("k") * F.abs(F.col("share") - F.col("other_unused")))
    alone = stored(against.groupBy(*key).agg(apart.alias("apart"), F.sum("k").alias("used")), "apart")
    back = alone.select(F.col("other").alias("group"), F.col("group").alias("other"), F.col("apart").alias("other_apart"), F.col("used").alias("other_used"))

    used = shares.select("at", "group", "share", "unused")
    match = used.select("at", F.col("group").alias("other"), F.col("share").alias("other_share"), F.col("unused").alias("other_unused"))
    fix = F.abs(F.col("share") - F.col("other_share")) - F.abs(F.col("share") - F.col("other_unused")) - F.abs(F.col("other_share") - F.col("unused"))
    both = used.join(match, "at").where("group < other").groupBy(*key).agg(F.sum(fix).alias("fix"), F.count("*").alias("shared"))
    turned = F.inline(F.array(F.struct("group", "other"), F.struct(F.col("other").alias("group"), F.col("group").alias("other"))))
    both = both.select(turned, "fix", "shared")

    full = pairs.join(alone, key, "left").join(back, key, "left").join(both, key, "left").fillna(0)
    neither = F.col("terms") - F.col("used") - F.col("other_used") + F.col("shared")
    value = F.col("apart") + F.col("other_apart") + F.col("fix") + neither * F.abs(F.col("unused") - F.col("other_unused"))
    return full.select("group", "item", value.alias("value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value"), "item"))
    return rows.select("group", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), rank.alias("rank"))
