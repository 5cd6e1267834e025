"""A small convolutional network over bytes, trained and applied with NumPy.

Filters of several widths slide over windows of fixed length; the largest
response of each filter in a window feeds a softmax over the classes.  A
filter over one-hot bytes is a sum of table rows, one for each byte under it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shingles import text_blocks

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16
#: Windows are scored this many at a time.
BATCH = 32


class ByteConv:
    """Filter tables ``[width][offset][byte, filter]``, filter biases, and the weights of the softmax."""

    def __init__(self, classes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        self.tables = [(rng.normal(0, 0.3, (w, 256, FILTERS))).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(n, np.float32)
        self.head = rng.normal(0, 0.1, (n, classes)).astype(np.float32)
        self.offset = np.zeros(classes, np.float32)

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every place: ``(places, windows, filters)`` for each width."""
        out, codes = [], windows.T.astype(np.intp)
        for table in self.tables:
            places = len(codes) - len(table) + 1
            total = table[0].take(codes[:places], axis=0)
            for j in range(1, len(table)):
                total += table[j].take(codes[j : j + places], axis=0)
            out.append(total)
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 1) -> ByteConv:
        """Train on labelled windows by Adam; the result depends on the rows and the seed alone."""
        rng = np.random.default_rng(seed)
        params = [*self.tables, self.bias, self.head, self.offset]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        share = np.bincount(labels, minlength=len(self.offset)).clip(1) / len(labels)
        weight = (1 / (share * len(share)))[labels].astype(np.float32)
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in (order[i : i + 64] for i in range(0, len(order), 64)):
                step += 1
                for p, g, m, v in zip(params, self.gradients(windows[rows], labels[rows], weight[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        return self

    def gradients(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        responses = self.responses(windows)
        places = [r.argmax(axis=0) for r in responses]
        highest = np.hstack([np.take_along_axis(r, p[None], 0)[0] for r, p in zip(responses, places)]) + self.bias
        pooled = np.maximum(highest, 0)
        error = softmax(pooled @ self.head + self.offset)
        error[np.arange(len(labels)), labels] -= 1
        error *= (weight / len(labels))[:, None]
        back = error @ self.head.T * (highest > 0)
        tables = []
        for k, (table, at) in enumerate(zip(self.tables, places)):
            own, grad = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(table)
            for j in range(len(table)):
                # Only the bytes under a filter's highest response have a part in it.
                np.add.at(grad[j], (np.take_along_axis(windows, at + j, 1), np.arange(FILTERS)), own)
            tables.append(grad)
        return [*tables, back.sum(0), pooled.T @ error, error.sum(0)]

    def scorer(self) -> ByteScorer:
        return ByteScorer(self)


class ByteScorer:
    """Applies a trained network: pairs of neighbouring bytes are looked up together."""

    def __init__(self, net: ByteConv):
        self.net = net
        self.pairs = [
            [(t[j][:, None] + t[j + 1][None]).reshape(65536, FILTERS) for j in range(0, len(t), 2)] for t in net.tables
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        codes = windows.T.astype(np.intp)
        codes = codes[:-1] * 256 + codes[1:]
        pooled = []
        for tables in self.pairs:
            places = len(codes) - 2 * (len(tables) - 1)
            total = tables[0].take(codes[:places], axis=0)
            for j, table in enumerate(tables[1:], 1):
                total += table.take(codes[2 * j : 2 * j + places], axis=0)
            pooled.append(total.max(axis=0))
        return softmax(np.maximum(np.hstack(pooled) + self.net.bias, 0) @ self.net.head + self.net.offset)

    def text_probabilities(self, texts: pa.Array, stride: int = WINDOW) -> np.ndarray:
        """Mean class probabilities over the windows that cover each whole text."""
        out = []
        for _, _, data, at in text_blocks(texts):
            data = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
            sizes = np.diff(at)
            counts = np.maximum(-(-(sizes - WINDOW) // stride), 0) + 1
            owner = np.repeat(np.arange(len(sizes)), counts)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            # The last window ends with the text; a short text is followed by zeros.
            starts = at[owner] + np.minimum(nth * stride, np.maximum(sizes[owner] - WINDOW, 0))
            found = np.vstack([
                self.probabilities(cut_windows(data, starts[i : i + BATCH], at[1:][owner[i : i + BATCH]]))
                for i in range(0, len(owner), BATCH)
            ])
            out.append(np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None])
        return np.vstack(out)


def cut_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows of bytes at ``starts``, zero from ``ends`` on."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], data[at], 0).astype(np.uint8)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _share(key: Column, most: dict, label: Column) -> Column:
    """Whether a hash of the row's id falls into the share of its class that training takes."""
    part = F.create_map(*[x for k, v in most.items() for x in (F.lit(k), F.lit(v))])[label]
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < part * 1_000_000


def sampled(labelled: DataFrame, per_class: int, id_col: str = "id") -> tuple[DataFrame, list]:
    """About ``per_class`` rows of each class of ``(id, label, ...)``, chosen by a hash of the id, and the classes."""
    counts = {r["label"]: r["count"] for r in labelled.where("label is not null").groupBy("label").count().collect()}
    if not counts:
        return labelled.where("false"), []
    return labelled.where(_share(F.col(id_col), {k: per_class / n for k, n in counts.items()}, F.col("label"))), sorted(counts)


def train(rows: DataFrame, classes: list, windows_per_text: int = 4, seed: int = 1) -> ByteConv | None:
    """Fit a network on windows of the texts in ``(id, text, label)``, a table of bounded size.

    The windows start at places given by a hash, all over a text.  Half of
    them are cut short, so that short texts are known too.  Returns None
    with fewer than two classes.
    """
    if len(classes) < 2:
        return None
    bytes_, nth = F.encode("text", "UTF-8"), F.col("nth")
    place = F.pmod(F.xxhash64("id", "nth"), F.greatest(F.octet_length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    pieces = rows.withColumn("nth", F.explode(F.array(*[F.lit(i) for i in range(windows_per_text)])))
    pieces = pieces.select("id", nth, "label", F.substring(bytes_, place, F.lit(WINDOW)).alias("piece")).where("octet_length(piece) > 0")
    found = sorted(pieces.collect(), key=lambda r: (str(r["id"]), r["nth"], r["piece"]))
    rng = np.random.default_rng(seed)
    windows = np.zeros((len(found), WINDOW), np.uint8)
    for row, r in zip(windows, found):
        piece = bytes(r["piece"])[: rng.integers(16, WINDOW) if rng.random() < 0.5 else WINDOW]
        row[: len(piece)] = np.frombuffer(piece, np.uint8)
    at = {c: i for i, c in enumerate(classes)}
    labels = np.array([at[r["label"]] for r in found], np.int64)
    return ByteConv(len(classes), seed).fit(windows, labels, seed=seed) if len(set(labels.tolist())) > 1 else None
