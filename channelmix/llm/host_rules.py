"""Quality rules that judge documents together with their host.

A document fails on its own if a rule about its text fails. A host whose
documents mostly fail is not to be trusted with the rest either. Small hosts
have noisy failure rates, so each rate is shrunk towards the rate of all hosts
with a beta prior whose strength comes from how much the hosts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.llm.staging import stage
from channelmix.llm.text_signals import signals

#: Weight of the prior, in documents, at least and at most.
PRIOR_DOCUMENTS = (1.0, 10_000.0)


def base_failure() -> Column:
    """Too short, or too much of the text repeats."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def host_failure() -> Column:
    """What counts against a host: also symbol clutter and repeated lines."""
    return (
        base_failure()
        | (10 * F.col("n_symbols") > F.col("word_chars"))
        | (3 * F.col("n_dup_lines") > F.col("n_lines"))
    )


def host_rates(scored: DataFrame, host: str, failed: Column) -> DataFrame:
    """One row per non-null host: documents, failures, and the failure rate
    under the empirical beta prior (``host_rate``)."""
    hosts = (
        scored.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count(F.lit(1)).alias("host_docs"), F.sum(failed.cast("long")).alias("host_failures"))
    )
    rate = F.col("host_failures") / F.col("host_docs")
    overall = hosts.agg(
        (F.sum("host_failures") / F.sum("host_docs")).alias("mean"),
        F.var_samp(rate).alias("spread"),
        F.avg(1 / F.col("host_docs")).alias("noise"),
    ).first()
    mean = overall["mean"] or 0.0
    binomial = mean * (1 - mean)
    between = (overall["spread"] or 0.0) - binomial * (overall["noise"] or 0.0)
    strength = binomial / between - 1 if between > 0 else PRIOR_DOCUMENTS[1]
    strength = min(max(strength, PRIOR_DOCUMENTS[0]), PRIOR_DOCUMENTS[1])
    return hosts.withColumn(
        "host_rate", (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    )


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", max_host_rate: float = 0.5
) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns one row per input row: ``doc_id``, ``host``, the text statistics,
    ``base_failed``, ``host_rate`` and ``kept``. A document is kept if its
    text passes and its host's shrunk failure rate is at most
    ``max_host_rate``. A null text has no words and fails; a null host is
    never held against a document. Other columns of ``docs`` are not read."""
    scored = stage(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), signals(F.col(text)).alias("s"))
        .select("doc_id", "host", "s.*")
        .withColumn("base_failed", base_failure())
    )
    rates = host_rates(scored, "host", host_failure()).select("host", "host_rate")
    passed = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return scored.join(rates, "host", "left").withColumn("kept", passed)
