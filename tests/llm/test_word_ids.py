"""Texts encoded by their words, against the tokenizers' own ids."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest

from skillgrid.llm import packing, token_files
from skillgrid.llm.word_ids import WordIds, ids_of_each

ENCODERS = {"byte_bpe_50k.json": token_files.Encoder, "word_bpe_49k.json": packing.WordEncoder}


@pytest.fixture(params=ENCODERS)
def encoder(request):
    return ENCODERS[request.param](os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_any_text_has_the_tokenizers_ids(encoder):
    rng = random.Random(1)
    parts = [" ", " ", " ", "\n", "\t", "\r", "\x1c", "\xa0", ",", ".", "a", "The", "the", "'s", "1", "é", "İ", "x́",
             "<|endoftext|>", "字", "!"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)] + [None, "", ","]
    found = [ids for start in range(0, len(texts), 900) for ids in encoder.encode(texts[start:start + 900])]
    assert found == ids_of_each(encoder.tokenizer, [text or "" for text in texts])


def test_remembered_words_take_few_objects(encoder):
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(50_000))
    tracemalloc.start()
    encoder.encode([text])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 1_000_000


def test_words_of_the_latest_texts_stay_when_memory_is_full():
    asked = []

    def encode_words(words):
        asked.extend(words)
        return [word.strip() * 4 for word in words]

    ids = WordIds(encode_words, str.encode, b" ", most_bytes=75)
    assert ids.encode(["a b", "c"]) == [b"aaaabbbb", b"cccc"]
    assert ids.encode(["a d", None]) == [b"aaaadddd", b""]
    assert ids.encode(["a d"]) == [b"aaaadddd"]
    assert asked == [b"a", b" b", b"c", b" d"]
