"""Quality of whole texts by a byte convolutional network over overlapping chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.byte_conv import WINDOW, ByteConv, sampled, train
from funnelkit.llm.documents import map_arrow

#: Labelled texts per class that training takes at most (about; chosen by a hash of the id).
TEXTS_PER_CLASS = 1200


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ByteConv | None:
    """Train on the texts of ``docs (id, text)`` that ``labels (id, label)`` marks 1 (good) or 0.

    Only labelled ids are sampled, so the joined table is bounded by ``per_class``.
    Without texts of both classes there is no network.
    """
    chosen, classes = sampled(labels.where("label in (0, 1)"), per_class)
    return train(docs.where("text is not null").join(F.broadcast(chosen), "id"), classes)


def score_quality(docs: DataFrame, net: ByteConv | None) -> DataFrame:
    """``(id, score)`` for every row of ``docs (id, text)``: the probability from 0 to 1 that a text is good.

    The chunks overlap by half and cover the whole text; the score is the mean
    of their probabilities.  A NULL text counts as empty; an empty text is
    scored like any other.  Without a network every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def make():
        scorer = shared.value.scorer() if shared.value else None

        def score(ids, texts):
            scores = scorer.text_probabilities(texts, WINDOW // 2)[:, 1] if scorer else [0.5] * len(texts)
            return {"id": ids, "score": scores}

        return score

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs.select("id", "text"), make, f"id {kind}, score double")
