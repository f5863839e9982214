"""Pluggable text models run as Arrow-batched Python stages.

* ``OnnxSentenceEmbedder``: a sentence-embedding network exported to ONNX
  (mean pooling over the attention mask), with its ``tokenizer.json``.
* ``OnnxZeroShotScorer``: a natural-language-inference network exported to
  ONNX; a label's logit is the entailment logit of "This example is {label}."
* ``HashingEmbedder``: a dependency-free stand-in that hashes words into a
  fixed number of signed buckets. It is deterministic and needs no weights;
  it says nothing about semantic quality.

Models load once per Python worker and score whole Arrow batches, so the
per-row cost is the model's own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hawkerlens.operators.python_stage import ship_package

_WORKER_CACHE: dict[tuple, object] = {}
_WORD = re.compile(r"[^\W]{2,}", re.UNICODE)


def _cached(key: tuple, factory):
    if key not in _WORKER_CACHE:
        _WORKER_CACHE[key] = factory()
    return _WORKER_CACHE[key]


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of lower-cased words, L2-normalised."""

    dim: int = 768

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            for word in _WORD.findall((text or "").lower()):
                h = zlib.crc32(word.encode("utf-8"))
                out[i, h % self.dim] += 1.0 if (h >> 31) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norms > 0, norms, 1.0)


def token_windows(ids: Sequence[int], max_length: int) -> list[list[int]]:
    """Split one encoded sequence into windows of at most ``max_length`` ids.

    The first and last ids (the tokenizer's start and end markers) are kept
    around every window, so each window is a well-formed model input and
    together the windows cover every token of the text.
    """
    ids = list(ids)
    if len(ids) <= max_length:
        return [ids]
    head, body, tail = ids[:1], ids[1:-1], ids[-1:]
    step = max_length - 2
    return [head + body[i:i + step] + tail for i in range(0, len(body), step)]


def word_windows(text: str, fits, words_per_window: int = 200) -> list[str]:
    """Split a text into consecutive word windows for which ``fits`` holds.

    Windows start at ``words_per_window`` words and are halved until they fit,
    so the windows always cover the whole text.
    """
    words = (text or "").split()
    if not words:
        return [text or ""]
    out, pending = [], [words[i:i + words_per_window] for i in range(0, len(words), words_per_window)]
    while pending:
        chunk = pending.pop(0)
        candidate = " ".join(chunk)
        if len(chunk) == 1 or fits(candidate):
            out.append(candidate)
        else:
            half = len(chunk) // 2
            pending[:0] = [chunk[:half], chunk[half:]]
    return out


@dataclass(frozen=True)
class OnnxSentenceEmbedder:
    """Sentence embeddings from an ONNX export plus its tokenizer file.

    A text longer than the model's context is embedded window by window and
    the windows' embeddings are averaged, weighted by their token counts, so
    the whole text counts.
    """

    model_path: str
    tokenizer_path: str
    max_length: int = 384
    batch_size: int = 64

    def _load(self):
        import onnxruntime as ort
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(self.tokenizer_path)
        tok.no_truncation()
        tok.no_padding()
        return tok, ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])

    def _run(self, sess, names, windows: list[list[int]]) -> np.ndarray:
        width = max(len(w) for w in windows)
        ids = np.zeros((len(windows), width), dtype=np.int64)
        mask = np.zeros_like(ids)
        for i, w in enumerate(windows):
            ids[i, :len(w)] = w
            mask[i, :len(w)] = 1
        feeds = {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}
        hidden = sess.run(None, {k: v for k, v in feeds.items() if k in names})[0]
        weights = mask[..., None].astype(np.float32)
        return (hidden * weights).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-9)

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        tok, sess = _cached(("embed", self.model_path, self.tokenizer_path), self._load)
        names = {i.name for i in sess.get_inputs()}
        windows, owner, sizes = [], [], []
        for row, enc in enumerate(tok.encode_batch([t or "" for t in texts])):
            for w in token_windows(enc.ids, self.max_length):
                windows.append(w)
                owner.append(row)
                sizes.append(len(w))
        pooled = np.concatenate([self._run(sess, names, windows[i:i + self.batch_size])
                                 for i in range(0, len(windows), self.batch_size)]) if windows else None
        out = np.zeros((len(texts), pooled.shape[1] if pooled is not None else 0), dtype=np.float64)
        total = np.zeros(len(texts))
        for vec, row, n in zip(pooled if pooled is not None else [], owner, sizes):
            out[row] += vec * n
            total[row] += n
        out /= np.maximum(total, 1)[:, None]
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)
        return out.astype(np.float32)


@dataclass(frozen=True)
class OnnxZeroShotScorer:
    """Entailment logits of ``template.format(label)`` for each text.

    A text whose pair with the hypothesis does not fit the model's context
    is scored in word windows; the window logits are averaged, weighted by
    window length, so the whole text counts.
    """

    model_path: str
    tokenizer_path: str
    entailment_index: int = 2
    template: str = "This example is {}."
    max_length: int = 512

    def _load(self):
        import onnxruntime as ort
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(self.tokenizer_path)
        tok.no_truncation()
        tok.no_padding()
        return tok, ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])

    def logits(self, texts: Sequence[str], labels: Sequence[str]) -> np.ndarray:
        tok, sess = _cached(("nli", self.model_path, self.tokenizer_path), self._load)
        names = {i.name for i in sess.get_inputs()}
        out = np.zeros((len(texts), len(labels)), dtype=np.float64)
        for j, label in enumerate(labels):
            hypothesis = self.template.format(label)

            def fits(window: str) -> bool:
                return len(tok.encode(window, hypothesis).ids) <= self.max_length

            for row, text in enumerate(texts):
                windows = word_windows(text, fits)
                encs = [tok.encode(w, hypothesis) for w in windows]
                width = max(len(e.ids) for e in encs)
                ids = np.zeros((len(encs), width), dtype=np.int64)
                mask = np.zeros_like(ids)
                for i, e in enumerate(encs):
                    ids[i, :len(e.ids)] = e.ids
                    mask[i, :len(e.ids)] = 1
                feeds = {k: v for k, v in {"input_ids": ids, "attention_mask": mask}.items() if k in names}
                scores = sess.run(None, feeds)[0][:, self.entailment_index]
                weights = np.array([len(w.split()) or 1 for w in windows], dtype=np.float64)
                out[row, j] = float((scores * weights).sum() / weights.sum())
        return out


def embed_column(df: DataFrame, id_col: str, text_col: str, embedder) -> DataFrame:
    """``(id, vector array<float>)`` for every row, computed batch by batch."""

    ship_package()
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            vectors = embedder.embed(pdf[text_col].tolist()) if len(pdf) else np.zeros((0, 0))
            yield pd.DataFrame({id_col: pdf[id_col], "vector": list(vectors)})

    return df.select(id_col, text_col).mapInPandas(run, f"{id_col} string, vector array<float>")


def score_column(df: DataFrame, id_col: str, text_col: str, scorer, labels: Sequence[str]) -> DataFrame:
    """``(id, logits array<double>)`` with one logit per label, in label order."""
    ship_package()
    labels = list(labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            logits = scorer.logits(pdf[text_col].tolist(), labels) if len(pdf) else np.zeros((0, 0))
            yield pd.DataFrame({id_col: pdf[id_col], "logits": list(logits)})

    return df.select(id_col, text_col).mapInPandas(run, f"{id_col} string, logits array<double>")
