"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from incident_analytics.llm import bpe

ODD = [
    "", " ", "  ", "\n", " \n ", "a  b", "a \n\nb  ", "it's we'll I'd they're 'S ''s x's's 'llama", "don't 'tis '", "' s",
    "aaaaaaaaaaaaaaa aaaa", "x<|endoftext|> y  <|endoftext|>", "<|endoftext|><|endoftext|>", " <|endoftext", "\u3000a\u00a0b\x85c\x1cd",
    "É é ñandú 漢字かな 👩‍👩‍👧 e\u0301", "12³½ ४५ x1y2", "!!! ?!a .b", "\t\tif x:\r\n\t\treturn", "\x00\x01", "'re", "'r", "a'v", "a've'",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_ids_match_the_library(tokenizer_json):
    rng = random.Random(2)
    alphabet = "aabestrlvm'' \n\t éß漢1².,<|>" + "\u2003"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(1, 40))) for _ in range(3000)]
    library, codec = Tokenizer.from_str(tokenizer_json), bpe.BytePairCodec(tokenizer_json)
    for block in (texts[:7], texts[7:]):
        ids, counts = codec.encode([t.encode() for t in block])
        ends = counts.cumsum()
        got = [ids[e - n : e].tolist() for e, n in zip(ends, counts)]
        assert got == [e.ids for e in library.encode_batch(block, add_special_tokens=False)]
        assert codec.decode(ids, counts) == block


def test_documents_round_trip(spark, tokenizer_json):
    texts = [None, *ODD, "long " * 100_000]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b", 1), (3, texts[3], 7)]
    got = bpe.tokenized(spark.createDataFrame(rows, "doc_id long, text string, ids int"), tokenizer_json).collect()
    assert len(got) == len(rows)
    library = Tokenizer.from_str(tokenizer_json)
    by_id = {r.doc_id: r for r in got}
    for i, text, _ in rows:
        assert by_id[i].decoded == (text or "")
        assert by_id[i].ids == library.encode(text or "", add_special_tokens=False).ids
    assert bpe.tokenized(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json).count() == 0
