"""Texts encoded piece by piece have the ids that the tokenizer gives for the whole text."""

from __future__ import annotations

import os
import random
from array import array

import pytest

from vantage.llm.tokenizing import PieceEncoder, read_tokenizer

# Made up for the test: letters, marks and spaces at which tokenizers might split differently.
PARTS = ["a", "Bc", "don't", "'s", "é", "é", "İ", "ß", "漢字", "я", "5", "½", ",", ".", "...", "?!,.;", "-", "\0", "<|endoftext|>",
         " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [50, 600_000])
def test_ids_equal_those_of_whole_texts(name, memory):
    rng = random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(3000)] + ["", " ", "x" * 5000]
    encoder = PieceEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)), memory)
    got = [ids for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at : at + 100])]
    assert got == [array("I", encoder.tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
