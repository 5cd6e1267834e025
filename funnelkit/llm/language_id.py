"""Language of whole texts by a byte convolutional network trained on labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.byte_conv import ByteConv, sampled, train
from funnelkit.llm.documents import map_arrow

UNKNOWN = "und"
#: Labelled texts per language that training takes at most (about; chosen by a hash of the id).
TEXTS_PER_LANGUAGE = 500


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[ByteConv | None, list[str]]:
    """Train on ``(id, text, label)``; returns the network and the languages it knows.

    Rows without text or label are left out.  With fewer than two languages there is no network.
    """
    rows, languages = sampled(labelled.where("text is not null"), per_language)
    return train(rows, languages), languages


def identify_languages(docs: DataFrame, model: tuple[ByteConv | None, list[str]]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the windows of the whole text.

    A NULL text or one without any letter has the language ``und`` and score 0.
    With a single known language every other text has it, with score 1;
    with none, all are ``und``.  All columns are kept; one named
    ``lang_pred`` or ``score`` is replaced.
    """
    net, languages = model
    shared = docs.sparkSession.sparkContext.broadcast(net)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    names = [f"c{i}" for i in range(len(kept))]
    at = kept.index("text")

    def make():
        scorer = shared.value.scorer() if shared.value else None

        def predict(*columns):
            texts = columns[at]
            if scorer:
                found = scorer.text_probabilities(texts)
                best, score = found.argmax(axis=1), found.max(axis=1)
            else:
                best, score = [0] * len(texts), [1.0] * len(texts)
            lang = [languages[i] for i in best] if languages else [UNKNOWN] * len(texts)
            return {**dict(zip(names, columns)), "lang_pred": lang, "score": score}

        return predict

    kinds = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(names, kept))
    out = map_arrow(docs.select(*[F.col(f"`{c}`").alias(n) for n, c in zip(names, kept)]), make, f"{kinds}, lang_pred string, score double")
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & (F.col("lang_pred") != UNKNOWN)
    return out.toDF(*kept, "lang_pred", "score").withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0),
    })
