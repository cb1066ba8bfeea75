"""Token blocks read back exactly what the tokenizer gives for each whole text."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from clutchspark.llm import token_store
from clutchspark.session import new_run_dir

END = 2


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "word_bpe_49k.json")


def test_compression_round_trip():
    draw = random.Random(8)
    phrases = [[draw.randrange(90_000) for _ in range(draw.randint(1, 9))] for _ in range(40)]
    texts = [[*(i for _ in range(draw.randint(0, 60)) for i in draw.choice(phrases)), END] for _ in range(200)]
    texts += [[END], [7] * 999 + [END], [END]]
    ids = np.array([i for t in texts for i in t], np.uint32)
    data = token_store.compress(ids, np.array(list(map(len, texts))))
    assert len(data) < ids.nbytes / 2
    block = token_store.Block(data)
    assert (block.all_ids() == ids).all()
    assert [block.document(k).tolist() for k in range(len(texts))] == texts


def test_equals_the_tokenizer(spark, tokenizer_file):
    from tokenizers import Tokenizer

    draw = random.Random(9)
    parts = ["Hello", "WORLD", "it's", "I'LL", "don't", "Straße", "ÉCOLE", "é", "İstanbul", "ΣΑΣ", "12345", "3.14", "a_b",
             "<|x|>", "<s>", "🙂👍🏽", " ", "‍", "中文字", "...", "--", "(x)", "\x7f", "×÷", "ǅ", "\r\n", "\t", "  ", "ﬁ", "²"]
    texts = [None, "", " ", "\n", "word " * 30_000]
    texts += ["".join(draw.choice(parts) + draw.choice(["", " ", "\n"]) for _ in range(draw.randint(1, 40))) for _ in range(800)]
    order = list(enumerate(texts))
    draw.shuffle(order)
    path = f"{new_run_dir(spark, 'tokens')}/blocks"
    token_store.write_tokens(spark.createDataFrame([(i, t, 0) for i, t in order], "doc_id long, text string, shard int"),
                             path, tokenizer_file, END)
    found = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    assert len(found) == len(texts)
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), crc), text
        start += len(ids)


def test_empty_table(spark, tokenizer_file):
    path = f"{new_run_dir(spark, 'tokens')}/blocks"
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file, END)
    assert token_store.read_tokens(spark, path).collect() == []
