"""Byte-pair encoding against tiktoken, and its round trip."""

import random

import numpy as np
import pytest
import tiktoken

from epitally.llm import byte_pairs

PATH = byte_pairs.default_vocabulary()
PIECES = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "a", "The", " metal", "'s", "'LL", "é", "é",
          "7", "²", "!", "...", "漢字", "क्षि", "😀", "​", "\x00", "<|endoftext|>", "=" * 9]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("library", pat_str=byte_pairs.SPLIT.pattern, special_tokens={},
                             mergeable_ranks=byte_pairs.read_ranks(PATH))


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, library):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n  x", "ha" * 4000, " " * 200_000, "abcabd" * 500, "same", "same",
             "".join(rng.choices("abcdefghij", k=1500)),
             *("".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as decoded")
    found = byte_pairs.decode(byte_pairs.encode(docs, PATH), PATH).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_both_queries_agree_on_words():
    rng = random.Random(3)
    table = byte_pairs.Encoder(byte_pairs.read_ranks(PATH))
    words = [word.encode() for word in {"".join(rng.choices("etaoinsrh é=", k=rng.randint(1, 40))) for _ in range(2000)}]
    assert table.spell(words, byte_pairs.CONTRACT) == table.spell(words, byte_pairs.CONTRACT_ALL)


def test_forgetting_words_changes_nothing(monkeypatch):
    table = byte_pairs.Encoder(byte_pairs.read_ranks(PATH))
    chunks = ["qwertz", " uiopü", "qwertz!"]
    first = table.encode(chunks)
    monkeypatch.setattr(byte_pairs, "KNOWN", 1)
    assert table.encode(chunks) == first


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs, PATH), PATH).collect() == []
