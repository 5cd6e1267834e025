"""Secret scan with corpus-wide ownership counts, in DataFrame functions only.

Each text is searched for credentials of three kinds.  Their values are then
counted over the corpus: a value found with many owners is a copied example, a
value that few owners have looks live.  A value that was assigned somewhere
and looks live is also reported where it stands alone in a text (kind
``reused``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.documents import stored

_SIGNS = "A-Za-z0-9+/_.=-"
#: Kind, pattern with the value in its last group, and fewest characters of the value.
KINDS = [
    ("assign", rf"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([{_SIGNS}]+))", 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
    # A run of signs with a digit in it; the look-behind keeps the search linear in long runs.
    ("reused", rf"(?<![{_SIGNS}])(?=[A-Za-z+/_.=-]*+[0-9])([{_SIGNS}]{{16,}}+)", 16),
]
NAMES = [name for name, _, _ in KINDS]
#: A value found with at least this many owners is a copied example.
WIDESPREAD_OWNERS = 3
MASK = "<secret>"


SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, kind: int) -> Column:
    """Matches of one kind in order: an array of ``(kind, n, gap, length, value)``, ``gap`` being the characters before it."""
    _, pattern, _ = KINDS[kind]
    # Each match takes the text before it along, so lengths add up to places.
    whole = rf"(?s)(.*?)(?:({pattern})|\z)"
    pieces = F.arrays_zip(*[F.regexp_extract_all(text, F.lit(whole), F.lit(i)).alias(n) for i, n in ((1, "gap"), (2, "match"), (3, "value"))])

    def sized(piece: Column, n: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            n.alias("n"),
            F.char_length(piece["gap"]).alias("gap"),
            F.char_length(piece["match"]).alias("length"),
            piece["value"].alias("value"),
        )

    nothing = F.array().cast("array<struct<kind:int,n:int,gap:int,length:int,value:string>>")
    return F.when(text.rlike(pattern), F.transform(pieces, sized)).otherwise(nothing)


def _spans(matches: DataFrame) -> DataFrame:
    """Place the matches of every row and drop those that are too short.

    A match of the last kind also gives the part after its last ``=``.  What
    touches a credential of another kind is none of its own.
    """
    upto = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(upto).cast("int")
    placed = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))

    plain = F.regexp_replace("value", r"\.+\z", "")
    part = F.regexp_extract(plain, r"=([^=]+=*)\z", 1)
    stop = F.col("start") + F.char_length(plain)
    whole = F.struct("start", "end", "value")
    parts = F.array(
        F.struct(F.col("start"), stop.alias("end"), plain.alias("value")), F.struct((stop - F.char_length(part)).alias("start"), stop.alias("end"), part.alias("value"))
    )
    cut = placed.select("row", "repository", "owner", "kind", F.inline(F.when(F.col("kind") == 3, parts).otherwise(F.array(whole))))
    least = F.get(F.array(*[F.lit(n) for _, _, n in KINDS]), F.col("kind"))
    found = cut.where(F.char_length("value") >= least)

    base = F.col("kind") < 3
    row, upto = Window.partitionBy("row"), (Window.unboundedPreceding, 0)
    before = F.max(F.when(base, F.col("end"))).over(row.orderBy("start", "kind").rowsBetween(*upto))
    after = F.min(F.when(base, F.col("start"))).over(row.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(*upto))
    touched = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    return found.withColumn("touched", touched).where(base | ~F.col("touched")).drop("touched")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*[F.lit(n) for n in NAMES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "source", owner_col: str = "source") -> DataFrame:
    """Add ``spans``, ``base_spans`` and ``live_spans`` to every row of ``docs``.

    ``spans`` holds all credentials as ``(start, kind, end, value)``, sorted;
    ``base_spans`` those of the first three kinds; ``live_spans`` those whose
    value is found with fewer than three owners and repositories.  A NULL text counts as
    empty and has no spans.  NULL owners count as one owner.  All other columns
    are kept; own columns with these three names are replaced.

    Every credential is a row of its own until the end, so a text may hold any number.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    carried = [c for c in docs.columns if c not in ("spans", "base_spans", "live_spans")]
    # The row number is fixed by writing the table; nothing but ids and spans is joined by it.
    owners = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (repository_col, owner_col)]
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*carried).alias("doc"),
        F.struct(owners[0].alias("repository"), owners[1].alias("owner")).alias("origin"),
        F.concat(*[_matches(text, k) for k in range(len(KINDS))]).alias("matches"),
    )
    numbered = stored(numbered, "secrets")
    each = stored(_spans(numbered.select("row", "origin.*", F.inline("matches"))), "spans")

    keyed = each.withColumn("key", F.sha2(F.regexp_replace("value", r"\.+\z", ""), 256))
    places = keyed.groupBy("key", "repository", "owner").agg(F.max(F.col("kind") == 0).alias("assigned"))
    counts = places.groupBy("key").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"), F.max("assigned").alias("assigned")
    )
    live = counts.where((F.col("owners") < WIDESPREAD_OWNERS) & (F.col("repositories") < WIDESPREAD_OWNERS)).select("key", "assigned")
    judged = keyed.join(live, "key", "left").where((F.col("kind") < 3) | F.col("assigned"))
    span = F.struct("start", "kind", "end", "value")
    by_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("spans"),
        F.array_sort(F.collect_list(F.when(F.col("kind") < 3, span))).alias("base_spans"),
        F.array_sort(F.collect_list(F.when(F.col("assigned").isNotNull(), span))).alias("live_spans"),
    )
    nothing = F.array().cast(SPANS)
    found = numbered.select("row", "doc").join(by_row, "row", "left")
    return found.select("doc.*", *[F.coalesce(c, nothing).alias(c) for c in ("spans", "base_spans", "live_spans")])


def span_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of each kind and the listed spans of every row that :func:`find_secrets` returned."""
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(3)]
    counts = [(F.size("base_spans") - n).cast("long").alias(f"n_{name}") for n, name in zip(counts, NAMES)]
    return found.select(
        id_col,
        *counts,
        F.sha2(_listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size("live_spans").cast("long").alias("n_live"),
    )


def mask_live(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each live-looking credential in the texts by ``<secret>``; overlapping ones become one mask."""
    text = F.col(text_col)

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["out"], before, F.lit(MASK))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] < state["at"], state["out"]).otherwise(new).alias("out")
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("live_spans", begin, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return found.withColumn(text_col, F.when(F.size("live_spans") > 0, masked).otherwise(text))
