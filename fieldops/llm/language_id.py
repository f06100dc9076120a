"""The language of whole texts, from a bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes in both directions and
label every position with a probability for each language; the mean over all
positions is the text's. Texts are read in segments of a fixed length, side by
side, so a very long text costs no more time per byte or memory than short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.staging import stage

SEGMENT = 64                # bytes that the network reads in one go
BYTES_AT_ONCE = 1 << 19     # of texts scored together, which bounds a task's memory
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of ``SEGMENT`` bytes, padded with zeros, and the rows of each."""
    rows = np.fromiter((max(1, -(-len(t) // SEGMENT)) for t in texts), np.int64, len(texts))
    joined = b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(joined, np.uint8).reshape(-1, SEGMENT), rows


def _read(x: np.ndarray, table: np.ndarray, loop: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction after each byte; ``x`` is (steps, rows)."""
    width = loop.shape[0]
    state = np.zeros((x.shape[1], width), np.float32)
    out = np.empty((*x.shape, width), np.float32)
    for t in range(len(x)):
        own, back = table[x[t]], state @ loop
        gates = _sigmoid(own[:, :2 * width] + back[:, :2 * width])
        keep, reset = gates[:, :width], gates[:, width:]
        new = np.tanh(own[:, 2 * width:] + reset * back[:, 2 * width:])
        if trace is not None:
            trace.append((state, keep, reset, new, back[:, 2 * width:]))
        state = new + keep * (state - new)
        out[t] = state
    return out


def _learn(x: np.ndarray, loop: np.ndarray, trace: list, grad: np.ndarray,
           size: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's byte table and loop weights, back through time."""
    width = loop.shape[0]
    carried = np.zeros((x.shape[1], width), np.float32)
    for_loop = np.zeros_like(loop)
    inputs = np.empty((*x.shape, 3 * width), np.float32)
    for t in range(len(x) - 1, -1, -1):
        before, keep, reset, new, back = trace[t]
        total = carried + grad[t]
        d_new = total * (1 - keep) * (1 - new * new)
        d_keep = total * (before - new) * keep * (1 - keep)
        d_reset = d_new * back * reset * (1 - reset)
        inputs[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
        d_back = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        for_loop += before.T @ d_back
        carried = total * keep + d_back @ loop.T
    order = np.argsort(x, axis=None, kind="stable")
    seen, heads = np.unique(x.ravel()[order], return_index=True)
    for_table = np.zeros((size, 3 * width), np.float32)
    for_table[seen] = np.add.reduceat(inputs.reshape(-1, 3 * width)[order], heads)
    return for_table, for_loop


@dataclass
class LanguageModel:
    """A trained network: its languages and weights."""

    languages: list[str]
    weights: list[np.ndarray]    # byte table and loop forwards, the same backwards, output, bias

    def position_probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Per byte of each segment the probability of each language: (steps, rows, languages)."""
        x = segments.T
        table, loop, table_back, loop_back, out, bias = self.weights
        states = np.concatenate([_read(x, table, loop), _read(x[::-1], table_back, loop_back)[::-1]], axis=2)
        p = states.reshape(-1, len(out)) @ out + bias
        np.exp(p, out=p)     # the states lie between -1 and 1, so this cannot overflow
        p /= p.sum(axis=1, keepdims=True)
        return p.reshape(*x.shape, len(self.languages))

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all positions of each whole text."""
        found = np.zeros((len(texts), len(self.languages)), np.float32)
        lengths = np.cumsum([len(t) + SEGMENT for t in texts])
        start = 0
        while start < len(texts):
            base = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, base + BYTES_AT_ONCE, "right")))
            segments, rows = _segments(texts[start:end])
            pooled = np.empty((len(segments), len(self.languages)), np.float32)
            for i in range(0, len(segments), BYTES_AT_ONCE // SEGMENT):    # one text may be longer
                part = segments[i:i + BYTES_AT_ONCE // SEGMENT]
                used = (part.T != 0).astype(np.float32)
                pooled[i:i + len(part)] = np.einsum("trc,tr->rc", self.position_probabilities(part), used)
            found[start:end] = np.add.reduceat(pooled, np.cumsum(rows) - rows)
            start = end
        return found / np.maximum(found.sum(axis=1, keepdims=True), 1e-9)


def fit(texts: list[bytes], labels: list[str], width: int = 8, epochs: int = 6, batch: int = 256,
        rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train a network on labelled pieces of text by backpropagation through time."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    segments, rows = _segments(texts)
    answers = np.repeat(np.searchsorted(languages, labels), rows)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = [draw(256, 3 * width), draw(width, 3 * width), draw(256, 3 * width), draw(width, 3 * width),
               draw(2 * width, len(languages)), np.zeros(len(languages), np.float32)]
    model = LanguageModel(languages, weights)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(segments))
        for start in range(0, len(order), batch):
            rows_now = order[start:start + batch]
            x, want = segments[rows_now].T, answers[rows_now]
            traces: tuple[list, list] = ([], [])
            states = np.concatenate([_read(x, weights[0], weights[1], traces[0]),
                                     _read(x[::-1], weights[2], weights[3], traces[1])[::-1]], axis=2)
            p = np.exp(states @ weights[4] + weights[5])
            p /= p.sum(axis=2, keepdims=True)
            p[:, np.arange(len(want)), want] -= 1
            used = (x != 0)[:, :, None]
            p *= used / max(1, used.sum())
            back = p @ weights[4].T
            grads = [*_learn(x, weights[1], traces[0], back[:, :, :width], 256),
                     *_learn(x[::-1], weights[3], traces[1], back[::-1, :, width:], 256),
                     states.reshape(-1, 2 * width).T @ p.reshape(-1, len(languages)), p.sum(axis=(0, 1))]
            step += 1
            for w, g, m, v in zip(weights, grads, mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_language_model(labelled: DataFrame, per_language: int = 500, pieces: int = 6) -> LanguageModel | None:
    """Learn the languages of ``labelled`` rows: ``doc_id``, ``text``, ``lang``.

    The network is fitted on a bounded sample: of each language the
    ``per_language`` rows whose ids hash lowest, and of each of these ``pieces``
    stretches at hashed places of its whole text. Of rows that repeat an id one
    teaches. Rows without a language, text or id teach nothing; with none left
    there is no model.
    """
    labelled = labelled.select("doc_id", "text", "lang")
    named = labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("picked"), "lang", F.xxhash64("doc_id").alias("draw"))
    # Rank only the lowest draws, about four times as many as needed, however large a language is.
    low = named.join(stage(named.groupBy("lang").count(), "language-counts"), "lang").filter(
        F.pmod("draw", F.lit(1 << 40)) / float(1 << 40) * F.col("count") <= 4 * per_language)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("draw", F.lit(1 << 40)), "picked"))
    picked = low.withColumn("place", place).filter(F.col("place") <= per_language).select("picked").distinct()
    start = lambda i: (1 + F.pmod(F.xxhash64("doc_id", F.lit(i)),
                                  F.greatest(F.length("text") - SEGMENT, F.lit(1)))).cast("int")
    sample = (labelled.filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
              .join(F.broadcast(picked), F.col("doc_id") == F.col("picked"))   # a bounded sample's ids
              .select("doc_id", "lang", F.array(*(F.substring("text", start(i), F.lit(SEGMENT)) for i in range(pieces))).alias("pieces"))
              .groupBy("doc_id").agg(F.min(F.struct("lang", "pieces")).alias("one"))     # of an id's rows, however many
              .select("doc_id", "one.lang", F.explode("one.pieces").alias("piece"))
              .orderBy("doc_id", "lang", "piece").collect())
    if not sample:
        return None
    return fit([r.piece.encode("utf-8", "replace")[:SEGMENT] for r in sample], [r.lang for r in sample])


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct ``lang``, ``score`` for each whole text.

    ``score`` is the language's mean probability over all positions. A NULL text,
    one without a letter, and every text if there is no model, is ``und`` with
    score 0.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.pandas_udf("lang string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        p = model.probabilities([t.encode("utf-8", "replace") if t else b"" for t in texts])
        best = p.argmax(axis=1) if len(p) else np.empty(0, np.int64)
        return pd.DataFrame({"lang": np.array(model.languages, object)[best],
                             "score": np.minimum(p[np.arange(len(p)), best], 1.0).astype(float)})

    return F.when(text.rlike("\\p{L}"), label(text)).otherwise(unknown)


def keep_identified(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in a known language, with at least ``min_score``."""
    found = language_of(docs["text"], model)
    return docs.filter((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
