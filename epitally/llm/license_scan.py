"""Licence notices in texts, found by diagonal voting with built-in functions only."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.session import table_path

#: Licence names; every place where their words stand consecutively counts.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Opening words of licence notices; near copies count too.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc", "this work is licensed under a creative commons attribution"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]
#: Usual short forms; only whole ones count.
SHORT_NOTICES = [
    *(("cc", text) for text in (
        "cc by sa", "cc by nc", "cc by nd", "cc by 1 0", "cc by 2 0", "cc by 2 5", "cc by 3 0", "cc by 4 0", "licensed under cc by",
        "under a cc by", "cc0 1 0", "licensed under cc0", "creative commons attribution", "creative commons zero",
        "creative commons license", "creative commons licence", "creativecommons org licenses", "creativecommons org publicdomain")),
    ("mit", "mit licence"), ("mit", "license identifier mit"), ("mit", "licensed under mit"),
    ("apache", "apache licence"), ("apache", "license identifier apache"), ("apache", "licensed under apache"),
    *(("gpl", text) for text in (
        "general public licence", "gnu gpl", "gnu lgpl", "gnu gplv2", "gnu gplv3", "license identifier gpl", "license identifier lgpl",
        "license identifier agpl", "licensed under gpl", "licensed under the gpl", "licensed under the lgpl")),
    *(("bsd", text) for text in ("bsd license", "bsd licence", "bsd 2 clause", "bsd 3 clause", "bsd style license")),
    ("mpl", "mozilla public license"), ("mpl", "mozilla public licence"), ("mpl", "mpl 2 0"), ("mpl", "mpl 1 1"),
]
#: Words of a run, by which whole licence texts are compared.
RUN = 5
#: Runs of a licence text that a copied passage of it must have.
PASSAGE = 30
#: Diagonals this close belong to one copy with words put in or left out.
SLACK = 2
#: Share of a notice's word pairs that a near copy must have.
LEAST = 0.7

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: F.Column) -> F.Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAK), "")


def _pairs(words: F.Column) -> F.Column:
    """The hash of each word and its next; the last word has none after it."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def _runs(pairs: F.Column) -> F.Column:
    """The hash of each run of ``RUN`` words, made from those of its pairs."""
    return F.transform(pairs, lambda pair, i: F.xxhash64(pair, F.get(pairs, i + 2), F.get(pairs, i + RUN - 2)))


def licence_texts() -> list[tuple[str, str]]:
    """The label and text of every standard licence; a file's name begins with its label."""
    files = sorted((f for f in resources.files("epitally.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt").split("-")[0], f.read_text("utf-8")) for f in files]


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of every phrase and notice, and per run of every licence text: its hash and its position there."""
    kinds = [(PHRASES, True, 2, 1.0), (NOTICES, False, 2, LEAST), (SHORT_NOTICES, False, 2, 1.0), (licence_texts(), False, RUN, 1.0)]
    rows = [(label, text, exact, width, share) for texts, exact, width, share in kinds for label, text in texts]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "template int, label string, notice string, exact boolean, width int, share double")
    words = frame.withColumn("parts", _words(F.col("notice"))).withColumn("pairs", F.size("parts") - F.col("width") + 1)
    least = F.least(F.ceil(F.col("share") * F.col("pairs")), F.when(F.col("width") == RUN, PASSAGE)).cast("int")
    hashed = words.select("template", "label", "exact", "width", "pairs", least.alias("least"), _pairs(F.col("parts")).alias("hashes"))
    return (hashed.select("template", "label", "exact", "pairs", "least", F.posexplode(
        F.when(F.col("width") == RUN, _runs(F.col("hashes"))).otherwise(F.col("hashes"))).alias("place", "pair"))
            .where("place < pairs"))


def licence_spans(docs: DataFrame) -> DataFrame:
    """Every licence name and notice found: ``doc_id``, ``label``, ``exact``, ``first``, ``last``, ``share``.

    All word pairs of a text are joined with the templates by hash, and so are
    its longer runs with those of whole licence texts.  Each hit votes for a
    diagonal, its place in the text less its place in the template.  A name or
    short notice is found where one diagonal has all its pairs.  For others and licence texts,
    votes of neighbouring diagonals are merged, and the span stays if it has
    enough distinct pairs or runs and isn't much longer than the template.
    """
    words = docs.select("doc_id", _words(F.col("text")).alias("parts"))
    hashes = words.select("doc_id", _pairs(F.col("parts")).alias("hashes"))
    # Made before they are exploded, the arrays aren't copied into every row.  An inner explode would have
    # Spark filter out empty arrays first, and make all of them once more for that.
    both = hashes.select("doc_id", F.size("hashes").alias("n"), F.concat("hashes", _runs(F.col("hashes"))).alias("both"))
    pairs = both.select("doc_id", "n", F.posexplode_outer("both").alias("at", "pair")).withColumn("at", F.col("at") % F.col("n")).drop("n")
    hits = (pairs.join(F.broadcast(_templates(docs.sparkSession)), "pair")
            .withColumn("diagonal", F.col("at") - F.col("place")))
    votes = hits.groupBy("doc_id", "template", "label", "exact", "pairs", "least", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    # What must match whole has a diagonal to itself.
    apart = (F.col("least") == F.col("pairs")) | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK)
    found = (votes.where("least < pairs or size(places) = pairs")
             .withColumn("fresh", F.coalesce(apart.cast("int"), F.lit(1))).withColumn("copy", F.sum("fresh").over(along))
             .groupBy("doc_id", "template", "label", "exact", "pairs", "least", "copy")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("first").alias("first"), F.max("last").alias("last"))
             .where((F.size("places") >= F.col("least")) & (F.col("last") - F.col("first") < 1.5 * F.col("pairs"))))
    return found.select("doc_id", "label", "exact", "first", "last", (F.size("places") / F.col("pairs")).alias("share"))


def scan(docs: DataFrame) -> DataFrame:
    """What licences each document names, one row for every row of ``docs``.

    ``n_base`` counts the places of licence names, ``first_word`` and
    ``last_word`` are the smallest and largest of their starts (null without
    any), and ``base_labels`` their labels.  ``labels`` has those of notices
    too.  ``score`` is the share of its template that the best match has, 0 without one.
    A null text has no words.  Rows that share an id share their matches.
    """
    label_list = lambda column: F.array_join(F.sort_array(F.collect_set(column)), ",")
    found = licence_spans(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first"))).cast("long").alias("last_word"),
        label_list(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        label_list("label").alias("labels"), F.max("share").alias("score"))
    sized = docs.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan(spark.read.parquet(table_path(tables_dir, "documents")))
