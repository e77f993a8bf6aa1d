"""Hashes of words: equal for equal words only."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from incident_analytics.llm import bpe, decontamination, words


def mirrored(length):
    """Two words of one polynomial: ``abbabaab...`` and the same with its letters exchanged."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(length))
    return word, word.translate(str.maketrans("ab", "ba"))


@pytest.mark.parametrize("length", [64, 511, 512, 1024, 2048, 8192])
def test_mirrored_words_differ(length):
    texts = [w.encode() for w in mirrored(length)]
    hashes, counts = words.word_hashes([*texts, texts[0]])
    assert counts.tolist() == [1, 1, 1] and hashes[0] == hashes[2] != hashes[1]


def test_hashes_do_not_depend_on_the_place():
    text = "one two " + "x" * 700 + " two one ONE " + "x" * 700
    hashes, _ = words.word_hashes([text.encode(), b"two"])
    one, two, long, two_again, one_again, upper, long_again, other_text = hashes.tolist()
    assert one == one_again == upper and two == two_again == other_text and long == long_again and len({one, two, long}) == 3


def test_mirrored_words_have_their_own_tokens():
    source = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    texts = [" ".join(mirrored(2048)), " ".join(reversed(mirrored(2048)))]
    ids, counts = bpe.BytePairCodec(source).encode([t.encode() for t in texts])
    library = Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [i for e in library for i in e.ids]
    assert np.cumsum(counts).tolist() == np.cumsum([len(e.ids) for e in library]).tolist()


def test_a_mirrored_word_is_no_benchmark_hit(spark):
    one, other = mirrored(2048)
    docs = spark.createDataFrame([(1, f"a {one} b"), (2, f"a {other} b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, one)], "item_id long, text string")
    hits = decontamination.benchmark_hits(decontamination.positional_index(docs), items).collect()
    assert {r.doc_id: r.n_hit for r in hits} == {1: 1, 2: 0}
