"""ONNX-backed models with a stand-in inference session.

No model weights are available offline, so a small word-level tokenizer is
built in memory and the inference session is replaced by an object that
returns a known function of its inputs; this checks windowing, pooling and
the averaging over windows.
"""

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace
from tokenizers.processors import TemplateProcessing

from hawkerlens.operators import models as M

WORDS = ["[UNK]", "[CLS]", "[SEP]", "tasty", "cheap", "rice", "slow", "this", "example", "is", "price", "taste", "."]


def _tokenizer():
    tok = Tokenizer(WordLevel({w: i for i, w in enumerate(WORDS)}, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    tok.post_processor = TemplateProcessing(single="[CLS] $A [SEP]", pair="[CLS] $A [SEP] $B:1 [SEP]:1",
                                            special_tokens=[("[CLS]", 1), ("[SEP]", 2)])
    return tok


class _Input:
    def __init__(self, name):
        self.name = name


class _HiddenSession:
    """Hidden state of a token = one-hot of its id."""

    def get_inputs(self):
        return [_Input("input_ids"), _Input("attention_mask")]

    def run(self, _, feeds):
        return [np.eye(len(WORDS), dtype=np.float32)[feeds["input_ids"]]]


class _NliSession:
    """Entailment logit = number of 'tasty' tokens in the pair (column 2)."""

    def get_inputs(self):
        return [_Input("input_ids"), _Input("attention_mask")]

    def run(self, _, feeds):
        count = (feeds["input_ids"] == WORDS.index("tasty")).sum(axis=1).astype(np.float32)
        return [np.stack([np.zeros_like(count), np.zeros_like(count), count], axis=1)]


def test_sentence_embedder_windows_average_whole_text():
    emb = M.OnnxSentenceEmbedder("model.onnx", "tokenizer.json", max_length=4, batch_size=2)
    M._WORKER_CACHE[("embed", "model.onnx", "tokenizer.json")] = (_tokenizer(), _HiddenSession())
    short, long_text = emb.embed(["tasty", "tasty cheap rice slow"])
    # One window: mean of [CLS], tasty, [SEP] one-hots, normalised.
    expected_short = np.zeros(len(WORDS))
    expected_short[[1, 2, 3]] = 1 / 3
    assert np.allclose(short, expected_short / np.linalg.norm(expected_short), atol=1e-6)
    # Two windows of two words each; every word of the text contributes.
    for word in ("tasty", "cheap", "rice", "slow"):
        assert long_text[WORDS.index(word)] > 0


def test_zero_shot_scorer_uses_every_window():
    scorer = M.OnnxZeroShotScorer("nli.onnx", "tokenizer.json", entailment_index=2, max_length=9)
    M._WORKER_CACHE[("nli", "nli.onnx", "tokenizer.json")] = (_tokenizer(), _NliSession())
    text = "cheap rice slow cheap rice slow tasty"
    logits = scorer.logits([text, "tasty"], ["price", "taste"])
    # The pair does not fit in 9 tokens, so the text is scored in windows; the
    # one 'tasty' at the end still counts.
    assert logits[0, 0] > 0 and logits[1, 0] == 1.0
    assert np.allclose(logits[:, 0], logits[:, 1])
