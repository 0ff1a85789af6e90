"""Column names, shared ids, repeated notices and texts that are easily mishandled."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from epitally.llm import embedding_links, license_scan, line_dedup, packing, quality, warc

PROSE = "The old harbour lies quiet in the morning while small boats wait for wind and the first gulls begin to call over the water again"


def clashing(spark, rows):
    """Documents with extra columns whose names the operators use themselves, or that need quoting."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr("*", "doc_id * 2 as n_lines", "'x' as n_dropped", "doc_id as n_words", "7 as `my col`", "1 as kept", "named_struct('a b', 1) as others")


def test_stages_keep_columns_of_any_name(spark):
    docs = clashing(spark, [(1, f"{PROSE}\nshared line of text"), (2, f"shared line of text\n{PROSE} too"), (3, "short"), (4, None), (4, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    lines = line_dedup.keep_first_lines(docs)
    assert lines.columns == docs.columns
    found = {row["doc_id"]: row for row in lines.collect()}
    assert found[2]["text"] == f"{PROSE} too" and found[2]["n_lines"] == 4 and found[2]["my col"] == 7
    kept = quality.keep_quality(docs, labels)
    assert kept.columns == docs.columns and sorted(row["n_lines"] for row in kept.collect()) == [2, 4]
    judged = quality.judge(docs, labels)
    assert "my col" in judged.columns and judged.count() == 5
    assert line_dedup.drop_repeated_lines(docs, line_dedup.LineIndex.of(docs)).where("n_dropped = 1").count() == 1


def test_very_long_white_space_is_tokenised(spark):
    text = "a<|endoftext|> b" + " " * 300_000 + "c"
    ids = packing.token_ids(text, packing.default_vocabulary())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END]


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16)).round(3)
    rows = [(i, 1, v.tolist()) for i, v in enumerate(base)]
    rows += [(100, 1, (base[3] + 1e-4).tolist())] + [rows[3]] * 2 + [(5, 1, base[6].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = embedding_links.linked_vectors(vectors).collect()
    assert len(found) == len(rows)
    assert {tuple(row)[1:] for row in found if row["vec_id"] == 3} == {(1, 3, True)}
    assert {tuple(row)[1:] for row in found if row["vec_id"] == 100} == {(1, 3, False)}
    assert len({tuple(row) for row in found if row["vec_id"] == 5}) == 1


def test_notices_twice_in_a_row(spark):
    texts = ["BSD license, BSD license", "GNU GPL / GNU GPL", "Licensed under CC BY 4.0. Licensed under CC BY 4.0.", "a license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row["labels"] for row in license_scan.scan(docs).orderBy("doc_id").collect()] == ["bsd", "gpl", "cc", ""]


def test_null_among_wanted_header_values():
    reader = warc.WarcReader({"path": "unused"})
    assert list(reader.pushFilters([warc.In(("refers_to",), ("x", None))])) == []
    assert reader.wanted == {"refers_to": {"x"}}


def test_pipeline_stages_run_and_keep_columns(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, small_dir)
        assert after.columns == docs.columns
        before = spark.createDataFrame(after.toPandas(), docs.schema)
    assert 0 < before.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert {row["doc_id"] for row in packed.select("doc_id").collect()} <= {row["doc_id"] for row in docs.select("doc_id").collect()}
