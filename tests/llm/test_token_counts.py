"""Token counts against the tokenizer itself.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from arbora.llm import token_counts

PIECES = [
    "'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'S", "'", "  ", " ", "\n", "\r\n", "\t", "　", "\xa0", "\x1c", "\x85", "a", "B", "don",
    "12", "½", "٣", "é", "漢字", "ไทย", "👍🏽", "!", "--", "<|endoftext|>", "<|endof", "text|>", "the", "aaaa", "́", "՘", "\0",
]


@pytest.fixture(scope="module")
def content():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def counts(content: str, texts: list[str | None]) -> list[int]:
    encoded = Tokenizer.from_str(content).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(e.ids) for e in encoded]


def test_counts_equal_the_tokenizers(content, monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(1, 30))) for _ in range(5_000)]
    texts += ["".join(rng.choices("abcdefghij", k=n)) for n in (50, 500, 5_000)] + ["a" * 9_999, None, "", " ", "\n" * 7]
    want = counts(content, texts)
    counter = token_counts.TokenCounter(content)
    assert counter.count(pa.array(texts)).tolist() == want
    monkeypatch.setattr(token_counts, "CHUNK", 50)  # many cuts inside texts
    again = token_counts.TokenCounter(content)
    assert again.count(pa.array(texts)).tolist() == want
    assert np.array_equal(again.count(pa.array(texts)), want)  # from memory


def test_counts_of_a_table(spark, content):
    texts = [None, "", "two words", "<|endoftext|>", "word " * 1_500, "word " * 1_500]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(frame, content).orderBy("doc_id").collect()
    want = counts(content, texts)
    assert [tuple(r) for r in found] == [(i, t, len(t or ""), n, n > 1024) for i, (t, n) in enumerate(zip(texts, want, strict=True))]
    assert token_counts.count_tokens(frame.limit(0), content).count() == 0


def test_other_kinds_of_tokenizers_are_refused(content):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(content.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))
