import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from channelmix.llm.line_dedup import dedup_lines
from channelmix.llm.ngram_join import ngram_components
from channelmix.llm.staging import scratch, stage
from channelmix.storage import shared_folder


def _stored(spark) -> set[str]:
    folder = urlparse(f"{shared_folder(spark)}/channelmix/staged").path
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_a_block_deletes_all_tables_but_those_that_kept_ones_read(spark):
    before = _stored(spark)
    with scratch() as keep_outer:
        with scratch() as keep:
            stage(spark.range(3))
            inner = keep(stage(spark.range(5)).select((F.col("id") + 1).alias("n")))
        assert len(_stored(spark) - before) == 1
        assert inner.count() == 5
        kept = keep_outer(stage(inner))
    assert len(_stored(spark) - before) == 1
    assert kept.agg(F.sum("n")).first()[0] == 15


def test_operators_leave_only_what_their_result_reads(spark):
    # Texts are made up for the test.
    line = "the quick brown fox jumps over the lazy dog near the river number"
    docs = spark.createDataFrame([(i, f"{line} {i % 3}\n{line} again {i}") for i in range(12)], "doc_id long, text string")
    before = _stored(spark)
    removed = dedup_lines(docs)
    assert len(_stored(spark) - before) == 1
    assert removed.agg(F.sum("removed_lines")).first()[0] > 0
    groups = ngram_components(docs)
    assert len(_stored(spark) - before) == 2
    assert groups.count() == 12
