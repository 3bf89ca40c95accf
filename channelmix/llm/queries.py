"""The operators applied to the corpus tables of a folder.

Every function takes a Spark session and a folder with ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmix.llm.benchmark_passages import find_passages
from channelmix.llm.bpe import Tokenizer, token_count
from channelmix.llm.host_rules import judge_documents
from channelmix.llm.language import identify_languages
from channelmix.llm.line_dedup import dedup_lines
from channelmix.llm.mixture import sample_to_targets, text_form
from channelmix.llm.ngram_join import ngram_components
from channelmix.llm.rule_ensemble import fit_rules, statistics
from channelmix.llm.staging import stage
from channelmix.llm.text_signals import signals
from channelmix.llm.vector_dedup import near_vectors
from channelmix.llm.warc_archive import read_index, write_archive
from channelmix.storage import shared_folder

#: Probability of good quality from which a document counts as good.
GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document id: the CRC-32 of its decimal text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def tokenizer(spark: SparkSession) -> Tokenizer:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether it is kept, judged by its
    own text and by its source's record."""
    judged = judge_documents(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "host", "host_rate")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two of three folds."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(_fold(3) != 1))
    return found.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("identified.lang").alias("lang_pred"), "identified.score"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 90 %."""
    return ngram_components(_table(spark, folder, "documents"), size=3, num=9, den=10)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text
    they decode to."""
    coder = tokenizer(spark)
    ids = coder.encode(_table(spark, folder, "documents").select("doc_id", "text"))
    return ids.select("doc_id", "ids", coder.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that nearly repeat earlier ones."""
    return dedup_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "removed_lines", "text"
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_vectors(_table(spark, folder, "embeddings"))


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Half the corpus by tokens, drawn so that sources, languages and text
    forms are closer to equal shares."""
    docs = _table(spark, folder, "documents")
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form("text")}
    coder = tokenizer(spark)
    return sample_to_targets(docs, margins, token_count("ids"), measure=coder.encode).drop("text")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records read back."""
    out = f"{shared_folder(spark)}/channelmix/archives/{uuid.uuid4().hex}"
    write_archive(_table(spark, folder, "pages"), out)
    return read_index(spark, out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learned from the labels
    of three of four folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    measured = stage(
        docs.select("doc_id", signals(F.col("text")).alias("s")).select("doc_id", "s.*").select(
            "doc_id", *[c.alias(n) for n, c in statistics().items()]
        )
    )
    labels = _table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", "quality")
    model = fit_rules(measured.join(labels, "doc_id"), "quality")
    return measured.select("doc_id", (_fold(4) == 2).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those inside passages of benchmark items, and
    the items found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, _table(spark, folder, "benchmark"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "passages.n_words",
        hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"),
    )
