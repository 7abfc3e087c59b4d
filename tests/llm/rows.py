"""Small tables that the tests build; all their texts are made up."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
    # columns whose names operators use themselves
    T.StructField("score", T.StringType()), T.StructField("kept", T.StringType())])


def documents(spark, texts, langs=None):
    """A table of documents from texts, ids counted from 0."""
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, lang, "made-up", None if t is None else len(t), "own", "own")
            for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [None, "", "   \n\t ", "one", "Ünï cödé 漢字", "same words here", "same words here", "x" * 300_000,
             "a b c d e f g " * 5_000]
