import os
import random

import pytest
import tiktoken
from wayline.llm import byte_pairs as bp

TEXTS = [
    None,
    "",
    "  \n\n  two  spaces ",
    "It's we'll THEY'RE 12345 ½ Ⅷ x²",
    "naïve café ñandú Straße 漢字 العربية 😀😀😀 é",
    "a" * 5000,
    " " * 3001 + "\t\r\n" * 40,
    "\x1c\x1d\x1e\x1f\x85\xa0 　﻿\x00 a\x1cb ᠎​",
    "Orre " * 3000,
    "<|endoftext|> !!!???...---===" * 20,
]


@pytest.fixture(scope="module")
def ranks():
    return bp.rank_lines(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    codec = bp.BytePairs(ranks)
    return tiktoken.Encoding("own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_same_tokens_as_the_tokenizer_library(spark, ranks, reference):
    rng = random.Random(2)
    alphabet = "abcdeéñß AEIOU.,'\n\t012漢😀"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(1, 400))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = bp.decode(bp.encode(df.repartition(4), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["tokens"] == reference.encode_ordinary(text), repr(text[:80])
        assert bytes(row["decoded"]) == text.encode()


def test_random_bytes_without_split(ranks, reference):
    rng = random.Random(3)
    codec = bp.BytePairs(ranks)
    for n in [1, 2, 3, 10, 60, 700]:
        for letters in [b"ab", b"etaoinsrh", bytes(range(256))]:
            data = bytes(rng.choices(letters, k=n))
            assert codec.reduced(data) == codec.merged(data)
            assert codec.decode(list(codec.reduced(data))) == data


def test_empty_table(spark, ranks):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bp.decode(bp.encode(df, ranks), ranks).count() == 0
