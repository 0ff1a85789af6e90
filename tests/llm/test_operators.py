"""The text operators against brute-force versions.

All texts, vectors and pages below are made up for the tests.
"""

from __future__ import annotations

import gzip
import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitally.llm import (embedding_links, jaccard_join, language_model, license_scan, line_dedup, mixing, packing,
                          passages, quality, warc)
from epitally.llm.boosted_trees import fit
from epitally.llm.cuckoo import CuckooFilter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice("alpha beta gamma delta été 東京 x1 zeta").lower() + str(rng.randrange(400)) for _ in range(n))
    passage, base = some(60), some(300).split()
    near = [" ".join(w if rng.random() > 0.004 else "edit" for w in base) for _ in range(6)]
    return [None, "", " \n\t", "one", "One", some(4000), some(30) + " " + passage + " " + some(40), passage, passage + "\n" + some(5),
            "a b c d e " * 30, some(50), " ".join(base), " ".join(base), *near, "short line here\nA shared line, long enough\nend",
            "  a SHARED line, long enough \nother", "w" * 5000 + " tail"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def words():
    return {i: WORD.findall(t or "") for i, t in enumerate(_texts())}


def test_repeated_passages_go(docs, words):
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in passages.drop_repeated_passages(docs).collect():
        own = words[row["doc_id"]]
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["text"] == " ".join(w for i, w in enumerate(own) if i not in gone)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_similar_documents_share_a_group(docs, words, size, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 3)  # more than one block in a family
    sets = {i: {tuple(x.lower() for x in w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for i, w in words.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_line_index_is_reversible(spark, docs):
    rows = lambda index: sorted((bytes(r["key"]), r["doc_id"]) for r in index.surplus().collect())
    part, rest = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    whole, first = line_dedup.LineIndex.of(docs), line_dedup.LineIndex.of(part)
    grown = first.add(rest)
    assert rows(grown) == rows(whole) and len(rows(whole)) > 1
    assert rows(grown.delete(rest)) == rows(first)
    cleaned = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs, whole).collect()}
    last = len(_texts()) - 2
    assert (cleaned[last]["text"], cleaned[last]["n_lines"], cleaned[last]["n_dropped"]) == ("other", 2, 1)
    assert (cleaned[0]["text"], cleaned[0]["n_lines"], cleaned[0]["n_words"]) == ("", 1, "clash")


def test_cuckoo_filter_forgets_only_what_is_deleted():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64)
    table = CuckooFilter.for_keys(len(keys))
    assert table.insert(keys) and table.has(keys).all()
    table.delete(keys[:5000])
    assert table.has(keys[5000:]).all() and table.has(keys[:5000]).mean() < 0.01


def test_packing_keeps_every_token_once(docs):
    vocabulary = packing.default_vocabulary()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, vocabulary, 64).collect():
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(_texts()):
        assert b"".join(ids for _, ids in sorted(pieces[i])) == packing.token_ids(text, vocabulary).tobytes()
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)])]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_tokens_equal_those_of_the_json_vocabulary():
    tokenizers = pytest.importorskip("tokenizers")
    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*_texts(), "a<|endoftext|>b", "it's  1,000 €\r\n\n x"]:
        ids = other.encode(text or "", add_special_tokens=False).ids
        assert packing.token_ids(text, packing.default_vocabulary()).tolist() == [*ids, 0]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), None if i % 7 == 0 else f"s{i % 4}") for i in range(4000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(got) == 4000 and got["copies"].between(0, 3).all()
    taken = (got["copies"] * got["size"]).groupby(got["source"], dropna=False).sum()
    target = got.groupby("source", dropna=False)["target"].first()
    assert (abs(taken - target) <= 80).all() and math.isclose(target.sum(), got["size"].sum())
    assert mixing.share_out([10, 90], [9.0, 1.0], 3) == [30.0, 70.0]


def test_trees_learn_and_keep_their_directions():
    rng = np.random.default_rng(2)
    rows = rng.random((4000, 3))
    truth = (rows[:, 0] - rows[:, 1] > 0.1).astype(float)
    model = fit(rows[:3000], truth[:3000], [1, -1, 0])
    assert ((model.probability(rows[3000:]) > 0.5) == truth[3000:]).mean() > 0.95
    line = np.full((50, 3), 0.5)
    line[:, 1] = np.linspace(0, 1, 50)
    assert (np.diff(model.probability(line)) <= 1e-12).all()


def test_quality_statistics(spark, docs, words):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in quality.judge(docs, labels).collect():
        own = words[row["doc_id"]]
        runs = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        again = {j for i in range(len(own) - 7) if runs[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(own), sum(map(len, own)), len(again))
        assert row["kept"] == (len(own) >= 20 and 100 * len(again) <= 30 * len(own))


def test_language_model_scores(docs, words, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 5)  # most words take the join
    counts = Counter(x.lower() for w in words.values() for x in w) + Counter({None: len(words)})
    below = math.log10(sum(counts.values()) + len(counts) + 1)
    for row in language_model.score_documents(docs, docs).collect():
        own = [*(x.lower() for x in words[row["doc_id"]]), None]
        assert (row["n_tokens"], row["n_known"]) == (len(own), len(own))
        assert math.isclose(row["base_score"], sum(math.log10(counts[x] + 1) - below for x in own), rel_tol=1e-9)
        assert row["score"] < 0


def _tree_score(text: str, texts: list[str]) -> float:
    """log10 of a text under the context tree of ``texts``, node by node."""
    seen, counts = Counter(), Counter()
    grams = lambda t: [(b[i - 5:i][::-1], b[i]) for b in [b"\xff" * 5 + t.encode() + b"\xff"] for i in range(5, len(b))]
    every = [g for t in texts for g in grams(t)]
    for context, _ in every:
        seen.update(context[:d] for d in range(1, 6))

    def path(context: bytes) -> list[tuple[bytes, bool]]:
        depth = next((d for d in range(1, 6) if seen[context[:d]] < 2), 6)
        return [(context[:d], True) for d in range(min(depth, 6))] + [(context[:depth - 1], False)] * (depth < 6)

    below = defaultdict(set)
    for context, byte in every:
        nodes = path(context)
        for bit in range(8):
            above = None
            for node in nodes:
                key = (node, bit, byte >> (8 - bit))
                counts[key, byte >> (7 - bit) & 1] += 1
                below[above].add(key)
                above = key
    known = {}

    def weights(key):
        if key not in known:
            a, b = counts[key, 0], counts[key, 1]
            alone = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            (context, own), *_ = key
            mixed = float(np.logaddexp(alone, sum(weights(k)[1] for k in below.get(key, ())))) - math.log(2)
            known[key] = alone, mixed if own and len(context) < 5 else alone
        return known[key]

    total = 0.0
    for context, byte in grams(text):
        for bit in range(8):
            chance, left = 0.0, 1.0
            for node in path(context):
                key = (node, bit, byte >> (8 - bit))
                alone, weight = weights(key)
                stop = math.exp(alone - math.log(2) - weight) if node[1] and len(node[0]) < 5 else 1.0
                value = byte >> (7 - bit) & 1
                chance += left * stop * (counts[key, value] + 0.5) / (counts[key, 0] + counts[key, 1] + 1)
                left *= 1 - stop
            total += math.log10(chance)
    return total


def test_context_tree_keeps_rare_contexts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", 50)  # most bytes take the join
    monkeypatch.setattr(language_model, "_PART", 64)
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh é") for _ in range(900)) for _ in range(12)] + ["quartz jumps", "quartz jumps high"]
    other = ["quartz jumps", "zzz 東京 quart", ""]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r["score"] for r in language_model.score_documents(frame(other), frame(texts)).collect()}
    for i, text in enumerate(other):
        assert math.isclose(got[i], _tree_score(text, texts), rel_tol=1e-6)


def test_licence_names_and_notices(spark):
    rows = [(1, "Under the MIT-License. The mit license"), (2, None), (3, "mit licenses"),
            (4, "you can redistribute it and/or modify it freely under the terms of the GNU General Public License")]
    got = {r["doc_id"]: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 2, 5, "mit")
    assert (got[2]["n_words"], got[2]["n_base"], got[3]["labels"], got[4]["labels"]) == (0, 0, "", "gpl")


def test_licence_scan_reads_texts_once(spark):
    """Names and near copies come from the same votes, and a word's row has no arrays."""
    docs = spark.range(9).selectExpr("id as doc_id", "'mit license ' || id as text")
    plan = license_scan.licence_spans(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("Range (") == 1
    carried = re.findall(r"Generate posexplode\(both#\d+\), \[([^]]*)\]", plan)
    assert [re.sub(r"#\d+L?", "", columns) for columns in carried] == ["doc_id, n"]


def test_licence_scan_of_odd_rows(spark):
    """Notices side by side, texts without words, and rows without an id or with the same one."""
    rows = [(1, "BSD license, BSD license"), (2, ""), (3, None), (4, "?!"), (5, "mit"), (6, "MIT License"), (6, "no licence"),
            (None, "the Apache License"), (7, "MIT license MIT license, GNU GPL / GNU GPL")]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [tuple(row) for row in got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "labels", "score").collect()]
    assert sorted(found, key=str) == sorted([
        (1, 4, 0, None, None, "bsd", 1.0), (2, 0, 0, None, None, "", 0.0), (3, 0, 0, None, None, "", 0.0), (4, 0, 0, None, None, "", 0.0),
        (5, 1, 0, None, None, "", 0.0), (6, 2, 1, 0, 0, "mit", 1.0), (6, 2, 1, 0, 0, "mit", 1.0), (None, 3, 1, 1, 1, "apache", 1.0),
        (7, 8, 2, 0, 2, "gpl,mit", 1.0)], key=str)


def test_licence_bodies_and_short_notices(spark):
    texts = dict(license_scan.licence_texts())
    middle = lambda label: " ".join(texts[label].split()[60:140])
    rows = [(label, "Some words before. " + middle(label) + " And after.") for label in ("apache", "bsd", "cc", "gpl", "mit", "mpl")]
    rows += [("cc", "Story. Licensed under CC BY-NC 4.0."), ("cc", "CC-BY 4.0"), ("", "send a cc by mail"), ("", "the terms of the work and of the")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.scan(docs).collect()}
    assert [got[i]["labels"] for i in range(len(rows))] == [label for label, _ in rows]
    assert all((got[i]["score"] > 0) == bool(label) for i, (label, _) in enumerate(rows))


def test_archives_round_trip(spark, scratch):
    rows = [(1, "u1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\n3", None), (4, "u4", "")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    found = {r["record_id"]: r for r in warc.read_archives(spark, scratch).collect()}
    assert [found[f"<urn:page:{i}>"]["warc_type"] for i in (1, 2, 3, 4)] == ["revisit", "response", "revisit", "response"]
    assert bytes(found["<urn:page:2>"]["payload"]).decode() == "<p>é</p>" and found["<urn:page:1>"]["payload_bytes"] == 9
    assert warc.read_archives(spark, scratch).where("warc_type = 'revisit'").count() == 2
    plain = b"".join(gzip.decompress(file.read_bytes()) for file in Path(scratch).glob("*.warc.gz"))
    assert plain.count(b"WARC/1.1\r\n") == 4 and plain.endswith(b"\r\n\r\n")


@pytest.mark.parametrize("kind", ["plain", "by record", "one member"])
def test_ordinary_archives_are_read(spark, scratch, kind):
    bodies = [b"software: x\r\n", b"HTTP/1.1 200 OK\r\n\r\n<p>" + b"WARC/1.0\r\n\r\n" * 9000, b""]
    records = [b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:%d>\r\nwarc-target-uri: http://a/\r\n b\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
               % (name, i, len(body), body) for i, (name, body) in enumerate(zip([b"warcinfo", b"response", b"metadata"], bodies))]
    packed = {"plain": b"".join(records), "by record": b"".join(map(gzip.compress, records)), "one member": gzip.compress(b"".join(records))}[kind]
    (Path(scratch) / ("crawl.warc" if kind == "plain" else "crawl.warc.gz")).write_bytes(packed)
    got = {r["record_id"]: r for r in warc.read_archives(spark, scratch).collect()}
    assert [bytes(got[f"<urn:{i}>"]["payload"]) for i in range(3)] == bodies and got["<urn:1>"]["target_uri"] == "http://a/ b"
    only = warc.read_archives(spark, scratch, with_payload=False).where("warc_type = 'metadata'").collect()
    assert [(r["record_id"], r["payload_bytes"], r["payload"]) for r in only] == [("<urn:2>", 0, None)]


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base + 0.05 * rng.standard_normal(base.shape), base[:5]])
    rows = [(i, [float(x) for x in v], i % 60 % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [1.0], 0)]
    got = {r["vec_id"]: r for r in embedding_links.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(units)) % 60 % 3
    true = ((units @ units.T >= 0.98) & (label[:, None] == [r[2] for r in rows[:len(units)]])).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(units))])
    assert len(got) == len(rows) and (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert passages.drop_repeated_passages(none).count() == jaccard_join.similar_documents(none).count() == 0
    assert mixing.mix(none).count() == language_model.score_documents(none, none).count() == license_scan.scan(none).count() == 0
    assert line_dedup.drop_repeated_lines(none, line_dedup.LineIndex.of(none)).count() == 0


def test_mix_with_a_source_far_below_its_share(spark):
    """The small first source stops at three times its size; the others share the rest by weight."""
    docs = spark.createDataFrame([(i, "word " * 10, "a" if i < 4 else "b" if i < 60 else None) for i in range(120)],
                                 "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    targets = {row["source"]: row["target"] for row in rows}
    assert targets == {"a": 120.0, "b": 720.0, None: 360.0}
    for source, target in targets.items():
        taken = sum(row["copies"] * row["size"] for row in rows if row["source"] == source)
        assert abs(taken - target) <= 10 and all(row["copies"] <= 3 for row in rows)
    assert mixing.repeat_to_weights(docs).where("source = 'a'").count() == 12
