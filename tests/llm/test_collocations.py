"""Phrase mining against a count of every phrase in plain Python."""

import collections
import random
import re

import pyarrow as pa
import pytest

from epitally.llm import collocations as module

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(ord("A"), ord("Z") + 1)})


def every_phrase(rows, least, covered, top):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            counts[lang].update(tuple(piece[i:i + k]) for k in range(1, 5) for i in range(len(piece) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * longer[p] < covered * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture()
def rows():
    rng = random.Random(4)
    vocabulary = ["in", "the", "of", "a", "New", "york", "City", "ÉTÉ", "été", "x y", "hot", "dog", "*"]
    texts = [" ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(0, 60))) for _ in range(60)]
    texts = [re.sub(r" (?=[a-z])", lambda m: rng.choice([" ", " ", " ", "\t", ", ", "\n"]), text) for text in texts]
    passage = "one very common passage that stands in every text"
    return ([(text, rng.choice(["en", "en", "fr", None, ""])) for text in texts] + [(passage, "en")] * 40
            + [(None, "en"), ("", None), ("...", "de"), ("a " * 3000, "en"), ("New York", "en"), ("New York", "en")])


@pytest.mark.parametrize("group_rows", [1 << 21, 20])
def test_equals_count_of_every_phrase(spark, monkeypatch, rows, group_rows):
    # Small groups make most words common, so that counts of several groups are added up.
    monkeypatch.setattr(module, "GROUP_ROWS", group_rows)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "2 as rank")
    for least, top in ((4, 2000), (9, 5)):
        found = module.collocations(docs, least, 80, top).collect()
        assert sorted(map(tuple, found)) == every_phrase(rows, least, 80, top)


def test_only_suffixes_of_frequent_pairs_are_sent(spark):
    # Every word is frequent, but next to no pair of them is, apart from those of one passage.
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(100)) for _ in range(120)] + ["one common passage, found here"] * 40
    docs = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string")
    frequent, n = module.frequent_pairs(docs, 12_200, 30)
    assert n == 3 * 40
    rows = module._suffixes(pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)}), frequent)
    assert 3 * 40 <= len(rows) < 4 * 40
    assert sorted((row != 0).sum() for row in rows[-3:]) == [2, 2, 3]


def test_empty_table(spark):
    assert module.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
