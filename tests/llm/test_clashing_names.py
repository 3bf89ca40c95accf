"""Columns of the caller that are named like the operators' own helpers."""

import os

from pyspark.sql import functions as F

from channelmix.llm.bpe import Tokenizer, token_count
from channelmix.llm.line_dedup import dedup_lines
from channelmix.llm.mixture import sample_to_targets

LINE = "this made-up line is long enough to count as a repeated one"


def _docs(spark):
    rows = [(1, f"{LINE}\nfirst"), (2, f"{LINE}\nsecond"), (3, None), (4, "word " * 40)]
    helpers = ("_row", "_dropped", "_key", "_ids", "_chance", "_margin_lang", "_removed")
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(f"own {h}").alias(h) for h in helpers])


def _kept(found, docs):
    own = [c for c in docs.columns if c.startswith("_")]
    assert all(r[c] == f"own {c}" for r in found.select(*own).collect() for c in own)


def _coder(spark):
    return Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_line_dedup_keeps_them(spark):
    docs = _docs(spark)
    found = dedup_lines(docs)
    _kept(found, docs)
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"{LINE}\nfirst", 2: "second", 3: None, 4: "word " * 40}


def test_encoding_keeps_them(spark):
    docs, coder = _docs(spark), _coder(spark)
    found = coder.encode(docs, piece_chars=64)
    _kept(found, docs)
    whole = {r.doc_id: r.ids for r in coder.encode(docs).collect()}
    assert {r.doc_id: r.ids for r in found.collect()} == whole
    assert {r.doc_id: r["_ids"] for r in coder.encode(docs.drop("_ids"), into="_ids", piece_chars=64).collect()} == whole


def test_sampling_keeps_them(spark):
    docs = _docs(spark)
    found = sample_to_targets(docs, {"lang": F.lit("en")}, F.lit(1.0), keep=1.0)
    _kept(found, docs)
    assert found.count() == 4 and found.columns == [*docs.columns, "sampling_probability"]


def test_languages_weigh_by_their_tokens(spark):
    """A Chinese text without spaces and an English one get equal shares of the tokens."""
    coder = _coder(spark)
    rows = [(i, "zh", f"今天天气很好我们去公园散步{i}" * 6) for i in range(600)] + [(i, "en", f"we walk in the park today {i} " * 4) for i in range(600, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    drawn = sample_to_targets(docs, {"lang": F.col("lang")}, token_count("ids"), keep=0.3, power=0.0, measure=coder.encode)
    assert drawn.columns == [*docs.columns, "sampling_probability"]
    sums = {r.lang: r.n for r in coder.encode(drawn).groupBy("lang").agg(F.sum(token_count("ids")).alias("n")).collect()}
    assert abs(sums["zh"] / (sums["zh"] + sums["en"]) - 0.5) < 0.05
