"""Document quality from passages, weighed by learned attention.

A text may be spoilt in one part only, and a label says nothing of where.  So the model
encodes every passage, learns from the labels of whole documents how much attention each
passage deserves, and scores the weighted mean of the encodings.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyline.llm.samples import labelled_sample

PASSAGE_BYTES = 1024
_PASSAGES_AT_ONCE = 2048
_PUNCTUATION = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def _byte_classes() -> np.ndarray:
    """0 other ASCII, 1 A-Z, 2 a-z, 3 digit, 4 space, 5 line break, 6 punctuation, 7 beyond ASCII."""
    classes = np.zeros(256, np.int64)
    classes[_PUNCTUATION] = 6
    for number, (first, last) in enumerate((b"AZ", b"az", b"09", b"  ", b"\n\n"), 1):
        classes[first : last + 1] = number
    classes[128:] = 7
    return classes


_CLASSES = _byte_classes()
N_FEATURES = 64 + len(_PUNCTUATION) + 2


def passages(text: str | None) -> list[bytes]:
    """The whole text in UTF-8 as passages of equal length; an empty one has one empty passage."""
    data = (text or "").encode()
    return [data[i : i + PASSAGE_BYTES] for i in range(0, len(data), PASSAGE_BYTES)] or [b""]


def features(parts: list[bytes]) -> np.ndarray:
    """How often kinds of characters follow each other, punctuation marks, and how far a passage compresses."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    at = np.repeat(np.arange(len(parts)), sizes)
    kinds = _CLASSES[data]
    pairs = np.zeros(len(parts) * 64)
    if len(data):
        inside = at[1:] == at[:-1]
        pairs = np.bincount((at[1:] * 64 + kinds[:-1] * 8 + kinds[1:])[inside], minlength=len(parts) * 64)
    marks = kinds == 6
    found = np.bincount(at[marks] * len(_PUNCTUATION) + np.searchsorted(_PUNCTUATION, data[marks]), minlength=len(parts) * len(_PUNCTUATION))
    per = 1 / np.maximum(sizes, 1)[:, None]
    packed = np.array([len(zlib.compress(p, 1)) for p in parts]) / (sizes + 12)
    return np.column_stack(
        [np.sqrt(pairs.reshape(len(parts), 64) * per), np.sqrt(found.reshape(len(parts), -1) * per), packed, np.log1p(sizes) / 7]
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Encoder, gated attention and classifier; ``parameters`` holds their weights by name."""

    def __init__(self, hidden: int = 24, gates: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.parameters = {
            "encode": draw(N_FEATURES, hidden), "shift": np.zeros(hidden), "content": draw(hidden, gates), "gate": draw(hidden, gates),
            "attend": np.zeros(gates), "classify": np.zeros(hidden), "bias": np.zeros(1),
        }

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the documents whose passages begin at ``starts``, with what led to them."""
        p, bag = self.parameters, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ p["encode"] + p["shift"])
        content, gate = np.tanh(h @ p["content"]), _sigmoid(h @ p["gate"])
        raw = (content * gate) @ p["attend"]
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        pooled = np.add.reduceat(weight[:, None] * h, starts)
        return {"h": h, "content": content, "gate": gate, "weight": weight, "pooled": pooled, "bag": bag, "score": _sigmoid(pooled @ p["classify"] + p["bias"])}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by parameter."""
        p, f = self.parameters, self.forward(x, starts)
        h, content, gate, weight, bag = (f[k] for k in ("h", "content", "gate", "weight", "bag"))
        error = (f["score"] - labels) / len(labels)
        to_pooled = (error[:, None] * p["classify"])[bag]
        to_raw = weight * ((h - f["pooled"][bag]) * to_pooled).sum(axis=1)
        to_content = to_raw[:, None] * p["attend"] * gate * (1 - content**2)
        to_gate = to_raw[:, None] * p["attend"] * content * gate * (1 - gate)
        to_h = (weight[:, None] * to_pooled + to_content @ p["content"].T + to_gate @ p["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ to_h, "shift": to_h.sum(axis=0), "content": h.T @ to_content, "gate": h.T @ to_gate,
            "attend": (content * gate).T @ to_raw, "classify": f["pooled"].T @ error, "bias": error.sum(keepdims=True),
        }

    def score(self, text: str | None) -> float:
        """The chance that the whole text is of good quality, passages of any number at a time."""
        parts = passages(text)
        if len(parts) <= _PASSAGES_AT_ONCE:
            return float(self.forward(features(parts), np.array([0]))["score"][0])
        p, total, pooled = self.parameters, 0.0, 0.0
        for at in range(0, len(parts), _PASSAGES_AT_ONCE):
            f = self.forward(features(parts[at : at + _PASSAGES_AT_ONCE]), np.array([0]))
            weight = np.exp((f["content"] * f["gate"]) @ p["attend"])
            total, pooled = total + weight.sum(), pooled + weight @ f["h"]
        return float(_sigmoid(pooled / total @ p["classify"] + p["bias"])[0])


def fit(documents: list[np.ndarray], labels: np.ndarray, epochs: int = 40, rate: float = 0.005, seed: int = 0) -> AttentionModel:
    """Learn from documents given as their passages' features, by Adam over mini-batches.

    Without a document every score is 0.5.
    """
    model, rng = AttentionModel(seed=seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.parameters.items()}
    square = {k: np.zeros_like(v) for k, v in model.parameters.items()}
    step = 0
    for _ in range(epochs if len(documents) else 0):
        for batch in np.array_split(rng.permutation(len(documents)), max(1, len(documents) // 64)):
            sizes = [len(documents[i]) for i in batch]
            found = model.gradients(np.concatenate([documents[i] for i in batch]).astype(float), np.cumsum([0, *sizes[:-1]]), labels[batch])
            step += 1
            for k, g in found.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g**2
                model.parameters[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, use: Column | None = None, sample_rows: int = 6000) -> AttentionModel:
    """Fit the model on at most ``sample_rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1); ``use`` limits which
    labels are learned from.  The passages are measured on the executors.
    """
    measured = F.pandas_udf(lambda texts: texts.map(lambda t: features(passages(t)).astype(np.float32).tobytes()), "binary")
    sample = labelled_sample(docs, labels, "quality", sample_rows, use)
    rows = sorted((bytes(r.parts), r.label) for r in sample.select(measured("text").alias("parts"), "label").collect())
    return fit([np.frombuffer(p, np.float32).reshape(-1, N_FEATURES) for p, _ in rows], np.array([label for _, label in rows], float))


def quality_score(docs: DataFrame, model: AttentionModel) -> Column:
    """The score, 0 to 1, of the whole ``text`` of each row; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return score(docs["text"])
