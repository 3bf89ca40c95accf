"""Chat turns with typed content parts, formatted as one training text.

Each turn holds an ordered list of parts: text, image, audio or document. One
rule per type turns a part into text. Texts are escaped, attachments
become numbered placeholders, and their references and expanded token counts go
to a list beside the text. Everything is built from SQL functions.

A turn reads ``<turn ROLE>``, a line break, the parts, ``</turn>`` and a line
break. Inside roles and texts a backslash is written as ``\\b``, ``<`` as ``\\l``
and ``>`` as ``\\g``, so no text can hold a mark of the template and every text
can be read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, ref: string, units: bigint>"
#: Tokens a model spends on one unit: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for raw, written in _ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for raw, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(raw))
    return text


def text_part(text: Column) -> Column:
    """A turn's plain text as its only part; null text is empty."""
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("bigint").alias("units"),
    )
    return F.array(part)


def visit(part: Column, rules: dict[str, Callable[[Column], Column]], otherwise: Column) -> Column:
    """Apply the rule for the part's type."""
    out = otherwise
    for kind, rule in rules.items():
        out = F.when(part["type"] == kind, rule(part)).otherwise(out)
    return out


def _body(parts: Column) -> Column:
    def written(part: Column, place: Column) -> Column:
        mark = lambda p: F.concat(F.lit("<"), p["type"], F.lit(" "), place.cast("string"), F.lit("/>"))
        rules = {kind: mark for kind in UNIT_TOKENS} | {"text": lambda p: escape(F.coalesce(p["text"], F.lit("")))}
        return visit(part, rules, F.lit(""))

    return F.array_join(F.transform(parts, written), "")


def _attachments(parts: Column, turn: Column) -> Column:
    def reference(part: Column, place: Column) -> Column:
        tokens = visit(part, {k: lambda p, n=n: F.coalesce(p["units"], F.lit(1)) * n for k, n in UNIT_TOKENS.items()}, F.lit(0))
        return F.struct(
            turn.alias("turn"), place.alias("place"), part["type"].alias("type"), part["ref"].alias("ref"),
            tokens.cast("bigint").alias("tokens"),
        )

    return F.filter(F.transform(parts, reference), lambda a: a["type"].isin(*UNIT_TOKENS))


def format_conversations(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted``,
    ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    Turns are ordered by ``turn``, nulls first, then by role and content, so
    repeated turn numbers have one order. A null role is empty, null or no
    parts make an empty turn, and parts of other types are left out. A null
    ``conv_id`` is a conversation of its own. ``loss_spans`` marks what the
    ``trained_role`` says: the turn's position, and the start and length in
    characters within that turn's block. Other columns are not read."""
    content = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    head = F.concat(F.lit("<turn "), escape(F.coalesce(F.col(role), F.lit(""))), F.lit(">\n"))
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            head.alias("head"),
            _body(content).alias("body"),
            _attachments(content, F.col(turn).cast("bigint")).alias("attachments"),
        ).alias("said"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    block = lambda t: F.concat(t["head"], t["body"], F.lit("</turn>\n"))
    span = lambda t, i: F.struct(
        i.alias("turn"), F.length(t["head"]).alias("start"), F.length(t["body"]).alias("length"), t["role"].alias("role")
    )
    attachments = F.flatten(F.transform("said", lambda t: t["attachments"]))
    return grouped.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.array_join(F.transform("said", block), "").alias("formatted"),
        F.transform(
            F.filter(F.transform("said", span), lambda s: s["role"] == trained_role), lambda s: s.dropFields("role")
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def turn_blocks(formatted: Column) -> Column:
    """The blocks of a formatted conversation, one for each turn."""
    return F.filter(F.split(formatted, "(?<=</turn>\n)"), lambda b: b != "")


def block_role(block: Column) -> Column:
    return unescape(F.regexp_extract(block, "^<turn ([^>]*)>\n", 1))


def block_text(block: Column) -> Column:
    """What a turn says, read back from its block."""
    start = F.instr(block, ">\n") + 2
    return unescape(F.substr(block, start, F.length(block) - start - F.lit(len("</turn>\n") - 1)))


def loss_text(blocks: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    covered = lambda s: unescape(F.substr(F.get(blocks, s["turn"]), s["start"] + 1, s["length"]))
    return F.array_join(F.transform(loss_spans, covered), "")
