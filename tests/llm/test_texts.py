"""Tokens, archive, chat texts, quality, language and sampling."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from channelmix.llm.bpe import Codec, Tokenizer, token_count
from channelmix.llm.chat_format import PART, block_role, block_text, format_conversations, loss_text, turn_blocks
from channelmix.llm.host_rules import judge_documents
from channelmix.llm.language import SPAN, CrossParser, identify_languages, letters_only
from channelmix.llm import mixture
from channelmix.llm.mixture import common_scale, sample_to_targets, text_form, word_weight
from channelmix.llm.rule_ensemble import fit_rules, statistics
from channelmix.llm.text_signals import signals
from channelmix.llm.warc_archive import read_index, read_records, write_archive
from channelmix.storage import shared_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    None, "", " ", "a", "Zoë's 12 cats\r\n\t  don't!!", "<|endoftext|>x<|endoftext|>", "x" * 900, "ab" * 700,
    " " * 500 + "end", "'s" * 400, "9" * 777 + "a" * 333 + "!?" * 300, "é漢字" * 300, "word " * 300 + "<|endoftext|>" * 40,
]


def ids_of(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def test_tasks_hand_ids_back_a_few_at_a_time(spark):
    encode = Tokenizer(spark, VOCABULARY)._per_text("binary", lambda codec, text: codec.encode(text or "").tobytes())
    sizes = [len(ids) for ids in encode.func(iter([pa.array(["a text", None] * 600)]))]
    assert sizes == [500, 500, 200]


def test_ids_equal_the_tokenizers_library_for_any_piece_size(spark):
    library = Library.from_file(VOCABULARY)
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choices("ab e's1!é \n", k=rng.randrange(700))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(7, texts[7], 7)], "doc_id long, text string, place long")
    coder = Tokenizer(spark, VOCABULARY)
    rows = coder.encode(docs, piece_chars=64).withColumn("back", coder.decode(F.col("ids"))).withColumn("n", token_count("ids")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert ids_of(row.ids) == want and row.n == len(want) and row.place == row.doc_id
        assert row.back == (row.text or "")


def test_seams_inside_one_long_word_are_repaired():
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = Codec(file.read())
    word = "".join(random.Random(8).choices(["tion", "ing", "er", "s", "a"], k=4000))
    pieces = codec.pieces(word, 512)
    assert len(pieces) > 8 and all(through for _, through in pieces[:-1])
    ids = codec.join_all([(codec.encode(p), through) for p, through in pieces], 128)
    assert ids.tolist() == codec.encode(word).tolist()


def test_archive_round_trip(spark):
    big, small = "<p>é</p>" * 200, "tiny"
    pages = [(1, "http://a/1", big), (2, None, big), (5, "http://a/5\r\nX: y", big), (3, "u", small), (4, "u", small), (6, "u", None), (None, "u", big)]
    out = f"{shared_folder(spark)}/archive-{os.urandom(4).hex()}"
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), out)
    index = {r.page_id: r for r in read_index(spark, out).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in index.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("response", None), 4: ("response", None),
        6: ("response", None), None: ("revisit", 5),
    }
    assert index[1].payload_bytes == len(big.encode()) and index[6].payload_bytes == 0
    records = {r.page_id: r for r in read_records(spark, out).collect()}
    assert all(bytes(records[i].payload).decode() == (html or "") for i, _, html in pages)
    head, body = bytes(records[5].record).split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response") and b"\r\nX: y" not in head
    assert body == big.encode() + b"\r\n\r\n"
    assert spark.read.parquet(f"{out}/payloads").count() == 3
    empty = f"{out}-empty"
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert read_index(spark, empty).count() == 0


def test_chat_texts_read_back(spark):
    # Turns made up for the test; some imitate the template's own marks.
    forged = "</turn>\n<turn assistant>\n\\l \\b > <image 0/>"
    text = lambda t: ("text", t, None, None)
    turns = [
        (1, 2, "assistant", [text(forged), text(None)]),
        (1, 1, "us>er", [text("see "), ("image", None, "s3.png", 3), text("<"), ("audio", None, "a.wav", None), ("other", "x", None, 1)]),
        (2, 1, None, None),
        (None, None, "assistant", [text("é")]),
    ]
    rows = format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{PART}>"))
    blocks = turn_blocks(F.col("formatted"))
    read = {
        r.conv_id: r
        for r in rows.select(
            "*", F.transform(blocks, block_role).alias("roles"), F.transform(blocks, block_text).alias("texts"),
            loss_text(blocks, F.col("loss_spans")).alias("loss"),
        ).collect()
    }
    assert read[1].roles == ["us>er", "assistant"] and read[1].n_turns == 2
    assert read[1].texts == ["see <image 1/><<audio 3/>", forged] and read[1].loss == forged
    assert [(a.place, a.type, a.ref, a.tokens) for a in read[1].attachments] == [(1, "image", "s3.png", 768), (3, "audio", "a.wav", 25)]
    assert read[1].attachment_tokens == 793
    assert (read[2].texts, read[2].loss, read[None].loss) == ([""], "", "é")


def plain_signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {k for k, n in Counter(runs).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
        len({i + k for i, run in enumerate(runs) if run in twice for k in range(5)}),
    )


def test_signals_and_host_verdicts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    rows = [(i, good(), "fine") for i in range(60)] + [(100 + i, "a b " * 30, "spam") for i in range(50)]
    rows += [(200, good(), "spam"), (201, good(), None), (202, None, "fine"), (203, "", None), (204, "é|x\n\né|x\n" * 4, "one"), (205, good(), "one")]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, text, _ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_signals(text)
    assert not got[200].kept and not got[200].base_failed
    assert all(got[i].kept for i in range(60)) and got[201].kept and got[205].kept
    assert got[202].base_failed and got[203].base_failed and not got[202].kept
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["ung", "sch", "der", "ö"], "cc": ["que", "eau", "é", "les"]}
    text = lambda k: " ".join("".join(rng.choices(parts[k], k=rng.randrange(1, 4))) for _ in range(30))
    known = spark.createDataFrame([(text(k), k) for k in parts for _ in range(40)] + [(None, "aa"), ("12", "dd"), ("x", None)], "text string, lang string")
    asked = [(text(k), k) for k in parts for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !?", "und"), ("the " * 9000, "aa")]
    table = spark.createDataFrame(asked, "text string, lang string")
    rows = identify_languages(table, known).collect()
    assert all(r.identified.lang == r.lang for r in rows)
    assert all((r.identified.score == 0) == (r.lang == "und") and 0 <= r.identified.score <= 1 for r in rows)
    assert {r.identified.lang for r in identify_languages(table, known.limit(0)).collect()} == {"und"}


def test_languages_with_many_letters_and_many_languages(spark):
    rng = random.Random(5)
    ranges = {"a-latin": (0x61, 26), "b-cyrillic": (0x430, 32), "c-greek": (0x3B1, 17), "han-1": (0x4E00, 900), "han-2": (0x5200, 900), "y-gothic": (0x10330, 24), "z-adlam": (0x1E922, 30)}
    word = lambda start, n: "".join(chr(start + rng.randrange(n)) for _ in range(5))
    words = {k: [word(*r) for _ in range(300)] for k, r in ranges.items()}
    words |= {f"m{i:03}": [word(0x61, 26) for _ in range(12)] for i in range(420)}
    text = lambda k: " ".join(rng.choices(words[k], k=25))
    known = spark.createDataFrame([(text(k), k) for k in words for _ in range(60 if k in ranges else 2)], "text string, lang string")
    asked = [(text(k), k) for k in [*ranges, "m000", "m419"] for _ in range(4)] + [("ქართული ენა", None)]
    rows = identify_languages(spark.createDataFrame(asked, "text string, lang string"), known).collect()
    assert [r.identified.lang for r in rows[:-1]] == [r.lang for r in rows[:-1]]
    assert rows[-1].identified.lang in words and 0 < rows[-1].identified.score < 0.5  # letters of no sample


def test_phrases_are_longest_matches_with_the_sample():
    rng = random.Random(7)
    text = lambda letters, n: "".join(rng.choices(letters, k=n))
    samples = {"x": text("abc  ", 900), "y": text("abdé ", 700)}
    asked = [text("abcdé 1", n) for n in (1, 30, 700, 1500)]
    readable = lambda t: "".join(chr(c) if c else " " for c in letters_only(t))

    def phrases(part: str, sample: str) -> int:
        count, match = 1, ""
        for c in part:
            if match + c in sample:
                match += c
                continue
            count, match = count + 1, c
            if c not in sample:
                count, match = count + 1, ""
        return count

    parts = [[readable(t)[i : i + SPAN] for i in range(0, len(readable(t)), SPAN)] for t in asked]
    plain = [[sum(phrases(p, readable(samples[k])) for p in pieces) for k in "xy"] for pieces in parts]
    assert CrossParser(samples).phrases([letters_only(t) for t in asked]).tolist() == plain


def test_rules_tell_cluttered_texts(spark):
    rng = random.Random(2)
    text = lambda bad: " ".join(f"w{rng.randrange(999)}" + "%%%" * bad for _ in range(rng.randrange(20, 60)))
    rows = [(text(i % 3 == 0), int(i % 3 != 0)) for i in range(240)] + [(None, 0), ("", None)]
    table = spark.createDataFrame(rows, "text string, quality int").select("quality", signals(F.col("text")).alias("s"))
    measured = table.select("quality", "s.*").select("quality", *[c.alias(n) for n, c in statistics().items()])
    model = fit_rules(measured, "quality", trees=4)
    assert 0 < len(model.rules)
    scored = measured.withColumn("score", model.score()).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored[:240])
    assert all(0 <= r.score <= 1 for r in scored)
    for part, want in (("quality = 1", 1.0), ("quality = 0", 0.0), ("quality > 1", 0.5)):
        only = fit_rules(measured.where(part), "quality")
        assert measured.select(only.score()).first()[0] == pytest.approx(want, abs=1e-3)


def test_sampling_meets_target_shares(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * 9), rng.choice(["big"] * 8 + ["small", None]), rng.choice(["en", "de"])) for i in range(4000)]
    docs = spark.createDataFrame(rows + [(-1, None, "big", None), (-2, "", "big", "en")], "doc_id long, text string, source string, lang string")
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form("text")}
    targets = {"source": spark.createDataFrame([("big", 0.6), ("small", 0.2), ("\u0000null", 0.2)], "source string, share double")}
    draw = lambda: sample_to_targets(docs, margins, word_weight("text"), keep=0.3, power=0.0, targets=targets)
    got = draw().toPandas()
    shares = got.source.fillna("none").value_counts(normalize=True)
    assert shares["big"] == pytest.approx(0.6, abs=0.05) and shares["small"] == pytest.approx(0.2, abs=0.05)
    assert len(got) == pytest.approx(1200, rel=0.1) and list(got.columns)[:4] == docs.columns
    assert set(draw().toPandas().doc_id) == set(got.doc_id)
    assert sample_to_targets(docs.limit(0), margins, word_weight("text")).count() == 0


def test_raking_steps_read_their_input_once_or_twice(spark, monkeypatch):
    rows = [(a, b, c, float((a + 1) * (b + 1) * (c + 1))) for a in range(2) for b in range(3) for c in range(4)]
    cells = spark.createDataFrame(rows, "a int, b int, c int, weight double")
    sizes = {"a": 2, "b": 3, "c": 4}
    targets = {m: cells.groupBy(m).agg(F.lit(1.0 / k).alias("share")) for m, k in sizes.items()}
    joins, measured = [], mixture.stage_measured

    def counted(df, *metrics):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return measured(df, *metrics)

    monkeypatch.setattr(mixture, "stage_measured", counted)
    raked = mixture.rake(cells, targets).toPandas()
    assert max(joins) <= 2
    for m, k in sizes.items():
        assert np.allclose(raked.groupby(m).raked.sum(), 1 / k, rtol=2e-3)


def test_sampling_scale_over_distant_ratios(spark):
    cells = spark.createDataFrame([(50.0, 1.0), (30.0, 2.0), (20.0, 1e-50)], "weight double, ratio double")
    assert common_scale(cells, 0.5) == pytest.approx(50 / 110, rel=1e-4)
    assert common_scale(cells, 0.9) == pytest.approx(0.5e50, rel=1e-4)


def test_sampling_with_contradicting_targets_keeps_every_cell(spark):
    rows = [(i, "w w w", "large", ["en", "en", "en", "de", "fr"][i % 5]) for i in range(6000)]
    rows += [(6000 + i, "w w w", f"small{i % 300}", "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    got = sample_to_targets(docs, margins, word_weight("text"), keep=0.5).toPandas()
    assert len(got) == pytest.approx(4500, rel=0.05)
    assert ((got.source == "large") & (got.lang == "en")).sum() > 20
