"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for each; the dot product
of two terms' vectors is the weight of meeting both in one document.  So a pair such as an
insult and the mention of a group can count for more than its parts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyline.llm.samples import labelled_sample
from buyline.llm.storage import stored

_TERM = re.compile(r"\w+")
_CHARS_AT_ONCE = 1 << 20
_DOCS_AT_ONCE = 1 << 10
#: Terms of fewer sample documents are never learned.
LEAST_DOCS = 3


_STEM_LETTERS = (4, 5, 7)


def hashed_terms(text: str | None) -> np.ndarray:
    """The distinct 32-bit hashes of a whole text's words and word beginnings, in order.

    A beginning stands for all inflected forms of a word, rare ones included.
    """
    found: set[int] = set()
    text, at = text or "", 0
    while at < len(text):  # long texts in parts that end between words
        end = at + _CHARS_AT_ONCE
        while end < len(text) and _TERM.match(text[end - 1]) and end < at + 2 * _CHARS_AT_ONCE:
            end += 1
        words = set(_TERM.findall(text[at:end].lower()))
        words.update([w[:n] + "*" for w in words for n in _STEM_LETTERS if len(w) >= n])
        found.update(map(zlib.crc32, map(str.encode, words)))
        at = end
    return np.sort(np.fromiter(found, np.uint32, len(found)))


@dataclass
class FactorizationMachine:
    """Weights and vectors of the known terms; others count as absent."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the known terms among sorted hashes."""
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        return at[self.terms[at] == hashes] if len(self.terms) else at[:0]

    def raw(self, rows: list[np.ndarray]) -> np.ndarray:
        """The log-odds of documents given by their terms' numbers."""
        out = np.full(len(rows), self.bias)
        for i, r in enumerate(rows):
            v = self.vectors[r]
            out[i] += self.weights[r].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw([self.known(hashed_terms(text))])[0], -40, 40))))


def telling_pairs(
    rows: list[np.ndarray], labels: np.ndarray, docs: np.ndarray, toxic: np.ndarray, first: np.ndarray, deviation: float
) -> np.ndarray:
    """Which terms tell more together with another than either does alone.

    ``rows`` holds the numbers of each document's terms; ``docs`` and ``toxic`` count the
    documents and the toxic ones of each term.  One term of a pair is among ``first``, the
    other can be any, however common in clean texts.  The toxic share of the documents with
    both must lie beyond the shares of both terms, by a bound on the binomial tail that holds
    for few documents too and is stricter the more terms are tried.
    """
    least = deviation**2 / 2 + np.log(max(1, first.sum()))
    able = docs * np.log(2 * (docs + 1)) >= least  # the others are too rare for any pair to pass
    number = (np.cumsum(able) - 1).astype(np.int32)
    rows = [number[r[able[r]]] for r in rows]
    first, docs, share = first[able], docs[able], (toxic[able] + 0.5) / (docs[able] + 1)
    n, ends = len(first), np.cumsum(docs)
    places, free = np.zeros(docs.sum(), np.int32), ends - docs  # the documents of each term, term by term
    for d, r in enumerate(rows):
        places[free[r]] = d
        free[r] += 1

    def together(documents: np.ndarray) -> np.ndarray:
        counts = np.zeros(n, np.int64)
        for at in range(0, len(documents), _DOCS_AT_ONCE):
            counts += np.bincount(np.concatenate([rows[d] for d in documents[at : at + _DOCS_AT_ONCE]]), minlength=n)
        return counts

    found = np.zeros(n, bool)
    for a in np.flatnonzero(first):
        held = places[ends[a] - docs[a] : ends[a]]
        both, bad = together(held), together(held[labels[held] > 0])
        b = np.flatnonzero(both > 2)
        seen = bad[b] / both[b]
        alone = np.clip(seen, np.minimum(share[a], share[b]), np.maximum(share[a], share[b]))
        with np.errstate(divide="ignore", invalid="ignore"):
            apart = np.nan_to_num(seen * np.log(seen / alone)) + np.nan_to_num((1 - seen) * np.log((1 - seen) / (1 - alone)))
        hits = b[both[b] * apart >= least]
        found[hits] = True
        found[a] |= len(hits) > 0
    out = np.zeros(len(able), bool)
    out[able] = found
    return out


def fit(
    rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, min_deviation: float = 4.5, pair_deviation: float = 3.0,
    epochs: int = 20, rate: float = 0.05, decay: float = 1e-5, seed: int = 0,
) -> FactorizationMachine:
    """Learn from documents given as hashed terms.

    Terms are kept whose share of toxic documents is ``min_deviation`` standard deviations
    from that of all documents, and those of pairs that tell more than their parts, if one
    of the two is ``pair_deviation`` away; the many others would only add noise to long texts.

    Adaptive gradient steps over mini-batches.  Without a document the score is 0.5; with
    one class only, the terms keep no weight.
    """
    y = np.asarray(labels, float)
    none = np.array([], np.uint32)
    terms, docs = np.unique(np.concatenate([*rows, none]), return_counts=True)
    in_toxic, toxic_docs = np.unique(np.concatenate([*(r for r, label in zip(rows, y) if label), none]), return_counts=True)
    toxic = np.zeros(len(terms))
    toxic[np.searchsorted(terms, in_toxic)] = toxic_docs
    mean = y.mean() if len(y) else 0.5
    apart = np.abs(toxic - docs * mean) / np.sqrt(np.maximum(docs * mean * (1 - mean), 1e-9))
    told = (apart >= min_deviation) & (docs >= LEAST_DOCS)
    if len(terms) and 0 < mean < 1:
        numbered = [np.searchsorted(terms, r).astype(np.int32) for r in rows]
        told |= telling_pairs(numbered, y, docs, toxic, (apart >= pair_deviation) & (docs >= LEAST_DOCS), min_deviation)
    model = FactorizationMachine(terms[told], np.zeros(0), np.zeros((0, factors)), 0.0)
    n = len(model.terms)
    rng = np.random.default_rng(seed)
    model.weights, model.vectors = np.zeros(n), rng.normal(0, 0.01, (n, factors))
    if not len(y):
        return model
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.bias = float(np.log(share / (1 - share)))
    if y.min() == y.max():
        model.vectors[:] = 0
        return model
    known = [model.known(r) for r in rows]
    seen_w, seen_v, seen_b = np.full(n, 1e-6), np.full((n, factors), 1e-6), 1e-6
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            flat = np.concatenate([known[i] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(known[i]) for i in batch])
            v = model.vectors[flat]
            sums = np.zeros((len(batch), factors))
            np.add.at(sums, doc, v)
            raw = model.bias + np.bincount(doc, model.weights[flat] - 0.5 * (v**2).sum(axis=1), len(batch)) + 0.5 * (sums**2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - y[batch]) / len(batch)
            own, code = np.unique(flat, return_inverse=True)
            g_w = np.bincount(code, error[doc], len(own)) + decay * model.weights[own]
            g_v = np.zeros((len(own), factors))
            np.add.at(g_v, code, error[doc, None] * (sums[doc] - v))
            g_v += decay * model.vectors[own]
            seen_w[own] += g_w**2
            seen_v[own] += g_v**2
            seen_b += error.sum() ** 2
            model.weights[own] -= rate * g_w / np.sqrt(seen_w[own])
            model.vectors[own] -= rate * g_v / np.sqrt(seen_v[own])
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None, sample_rows: int = 12_000) -> FactorizationMachine:
    """Fit the model on at most ``sample_rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); ``use`` limits which
    labels are learned from.  Terms are hashed and counted on the executors; only those that
    several documents share reach the driver, so one very long text adds little.
    """
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: hashed_terms(t).view(np.int32)), "array<int>")
    sample = labelled_sample(docs, labels, "toxic", sample_rows, use)
    sample = stored(sample.select(hashed("text").alias("terms"), "label"), "terms")
    shared = sample.select(F.explode("terms").alias("term")).groupBy("term").count().where(F.col("count") >= LEAST_DOCS)
    known = np.sort(shared.select("term").toArrow()["term"].to_numpy().view(np.uint32))

    @F.pandas_udf("binary")
    def packed(terms: pd.Series) -> pd.Series:
        return terms.map(lambda t: np.intersect1d(t.view(np.uint32), known, assume_unique=True).tobytes())

    rows = sorted((bytes(r.terms), r.label) for r in sample.select(packed("terms").alias("terms"), "label").toLocalIterator())
    return fit([np.frombuffer(t, np.uint32) for t, _ in rows], np.array([label for _, label in rows], float))


def toxicity_score(docs: DataFrame, model: FactorizationMachine) -> Column:
    """The score, 0 to 1, of the whole ``text`` of each row; a null or empty text gets the bias's."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return score(docs["text"])
