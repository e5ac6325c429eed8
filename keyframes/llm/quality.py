"""Score the quality of documents by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Every passage is encoded
from its bytes and the repetition of its words. Gated attention (Ilse et al., 2018)
learns how much each passage counts, and the weighted sum of the encoded passages gives
the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyframes.llm.word_hashes import SLICE_BYTES, hashed_words, slices

PASSAGE_WORDS = 64
#: Bounds of the labelled sample that the model is fitted on.
TRAIN_DOCUMENTS = 6_000
TRAIN_PASSAGES = 80_000

_HIDDEN, _ATTENTION = 24, 12
_FEATURES = 256 + 4


def passage_features(text: bytes) -> np.ndarray:
    """One row for each passage of 64 words: byte shares and measures of its words.

    A text without words is one passage. A very long text is encoded slice by slice.
    """
    if len(text) > SLICE_BYTES:
        return np.concatenate([_encoded(part) for part in slices(text)])
    return _encoded(text)


def _encoded(text: bytes) -> np.ndarray:
    starts, hashes = hashed_words(text)
    data = np.frombuffer(text, np.uint8)
    count = max(1, -(-len(starts) // PASSAGE_WORDS))
    cuts = np.concatenate([[0], starts[PASSAGE_WORDS::PASSAGE_WORDS], [len(data)]]).astype(np.int64)
    sizes = np.diff(cuts)
    owner = np.repeat(np.arange(count), sizes)
    out = np.zeros((count, _FEATURES), np.float32)
    out[:, :256] = np.bincount(owner * 256 + data, minlength=count * 256).reshape(count, 256) / np.maximum(sizes, 1)[:, None]
    if len(starts):
        passage = np.arange(len(starts)) // PASSAGE_WORDS
        words = np.bincount(passage, minlength=count)
        pairs = np.sort((hashes >> np.uint64(20)) + (passage.astype(np.uint64) << np.uint64(44)))
        new = np.concatenate([[True], pairs[1:] != pairs[:-1]])
        out[:, 256] = np.bincount((pairs[new] >> np.uint64(44)).astype(np.int64), minlength=count)[:count] / words
        out[:, 257] = np.bincount(passage[1:], hashes[1:] == hashes[:-1], minlength=count) / words
        out[:, 258] = sizes / words / 16
        out[:, 259] = words / PASSAGE_WORDS
    out[:, :256] = np.sqrt(out[:, :256])
    return out


class AttentionModel:
    """A passage encoder, gated attention over passages and a logistic score."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"w": (_FEATURES, _HIDDEN), "v": (_HIDDEN, _ATTENTION), "u": (_HIDDEN, _ATTENTION), "a": (_ATTENTION,), "c": (_HIDDEN,)}
        self.weights = {k: draw.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()}
        self.weights |= {"b": np.zeros(_HIDDEN), "d": np.zeros(1)}
        self.mean, self.scale = np.zeros(_FEATURES), np.ones(_FEATURES)

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((passages - self.mean) / self.scale, -6, 6)
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        h = np.tanh(x @ w["w"] + w["b"])
        tanh, gate = np.tanh(h @ w["v"]), 1 / (1 + np.exp(-(h @ w["u"])))
        raw = (tanh * gate) @ w["a"]
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        z = np.add.reduceat(share[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(z @ w["c"] + w["d"])))
        return {"x": x, "bag": bag, "h": h, "tanh": tanh, "gate": gate, "share": share, "z": z, "score": score}

    def score(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The score of each bag; ``starts`` are the rows at which bags begin."""
        return self._forward(passages, starts)["score"]

    def _gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(passages, starts)
        error = (f["score"] - labels) / len(labels)
        dz = error[:, None] * w["c"]
        along = (f["h"] * dz[f["bag"]]).sum(axis=1)
        draw = f["share"] * (along - np.add.reduceat(f["share"] * along, starts)[f["bag"]])
        dt = draw[:, None] * w["a"] * f["gate"] * (1 - f["tanh"] ** 2)
        dg = draw[:, None] * w["a"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        dh = f["share"][:, None] * dz[f["bag"]] + dt @ w["v"].T + dg @ w["u"].T
        dx = dh * (1 - f["h"] ** 2)
        return {
            "w": f["x"].T @ dx, "b": dx.sum(axis=0), "v": f["h"].T @ dt, "u": f["h"].T @ dg,
            "a": (f["tanh"] * f["gate"]).T @ draw, "c": f["z"].T @ error, "d": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 3e-3) -> None:
        """Minimise the logistic loss with Adam."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-3
        draw, first, second, step = np.random.default_rng(11), {}, {}, 0
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(bags), batch):
                own, step = order[at : at + batch], step + 1
                sizes = [len(bags[i]) for i in own]
                found = self._gradients(np.concatenate([bags[i] for i in own]), np.cumsum([0, *sizes[:-1]]), labels[own])
                for key, value in found.items():
                    value = value + 1e-4 * self.weights[key]
                    first[key] = 0.9 * first.get(key, 0) + 0.1 * value
                    second[key] = 0.99 * second.get(key, 0) + 0.01 * value**2
                    size = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[key] -= size * first[key] / (np.sqrt(second[key]) + 1e-8)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    documents: int = TRAIN_DOCUMENTS,
    passages: int = TRAIN_PASSAGES,
) -> AttentionModel:
    """Fit the model on at most ``documents`` labelled texts of ``passages`` passages in all.

    The sample follows a hash of the id. Labels are 0 or 1; other labels, null ids and ids
    without a document are left out, and the lower of two labels counts. Without any
    labelled text the model stays untrained and scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.min(label_col).alias("_label"))
    # The sample has a fixed bound, so it can be broadcast.
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(documents)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passage_features(t.as_py() or b"").astype(np.float16).tobytes() for t in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "label", "passages"])

    sample = docs.select(id_col, F.col(text_col).cast("binary").alias("_text")).join(F.broadcast(known), id_col)
    sample = sample.select(F.xxhash64(id_col), F.col("_label").cast("long"), "_text")
    # Sorted, so that the model does not depend on how the rows lie in files.
    sample = sample.mapInArrow(features, "place long, label long, passages binary").orderBy("place", "label", "passages")
    bags, targets, held = [], [], 0
    for _, label, packed in sample.toLocalIterator():
        bag = np.frombuffer(packed, np.float16).reshape(-1, _FEATURES).astype(np.float32)
        if held + len(bag) > passages:
            continue
        bags.append(bag)
        targets.append(label)
        held += len(bag)
    model = AttentionModel()
    if bags:
        model.fit(bags, np.array(targets, float))
    else:
        model.weights["c"][:] = 0
    return model


def score_quality(docs: DataFrame, model: AttentionModel, *, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with ``out_col``, a score from 0 (low quality) to 1.

    Every passage of the whole text counts. A null text scores as an empty one does.
    Repeated rows score alike. A column named ``out_col`` is replaced and all others stay.
    An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 200):
            bags = [passage_features(t.as_py() or b"") for t in texts[at : at + 200]]
            starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
            out.append(shared.value.score(np.concatenate(bags), starts))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return docs.withColumn(out_col, score(F.col(text_col).cast("binary")))
