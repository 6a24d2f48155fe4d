"""Chat formatting: typed message parts become one training text with exact offsets.

A visitor turns every part of a message into text: text parts are escaped, and images,
audio clips and documents leave a placeholder, a reference and the number of tokens the
placeholder stands for. Control strings inside texts get a backslash after their first
character, so the template's own marks stay the only ones and the texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"
TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; sequences that look escaped already get one backslash more."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


class PartVisitor:
    """Text and token count of each kind of part; subclasses change or add kinds."""

    kinds = ("text", "image", "audio", "document")
    patch_pixels = 28
    audio_tokens_per_second = 25
    tokens_per_page = 512

    def visit(self, part: Column) -> Column:
        """(body, kind, reference, tokens) of a part; unknown kinds count as text."""
        body, tokens = self.text(part)
        for kind in self.kinds[1:]:
            its_body, its_tokens = getattr(self, kind)(part)
            matches = part["kind"] == kind
            body, tokens = F.when(matches, its_body).otherwise(body), F.when(matches, its_tokens).otherwise(tokens)
        kind = F.when(part["kind"].isin(*self.kinds), part["kind"]).otherwise("text")
        return F.struct(body.alias("body"), kind.alias("kind"), part["reference"].alias("reference"), tokens.cast("long").alias("tokens"))

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(part["text"]), F.lit(None).cast("long")

    def image(self, part: Column) -> tuple[Column, Column]:
        patches = (F.ceil(F.coalesce(part[side], F.lit(0)) / self.patch_pixels) for side in ("width", "height"))
        across, down = patches
        return F.lit("<|image|>"), F.greatest(across * down, F.lit(1))

    def audio(self, part: Column) -> tuple[Column, Column]:
        seconds = F.coalesce(part["seconds"], F.lit(0.0))
        return F.lit("<|audio|>"), F.greatest(F.ceil(seconds * self.audio_tokens_per_second), F.lit(1))

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.greatest(F.coalesce(part["pages"], F.lit(0)) * self.tokens_per_page, F.lit(1))


def text_part(text: Column) -> Column:
    """A message of a single text part."""
    fields = {"kind": F.lit("text"), "text": text}
    names = [f.split(":")[0].strip() for f in PART[7:-1].split(", ")]
    return F.array(F.struct(*(fields.get(n, F.lit(None)).alias(n) for n in names)).cast(PART))


def format_conversations(
    messages: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    parts_column: str = "parts",
    visitor: PartVisitor | None = None,
) -> DataFrame:
    """One training text for each conversation, with its loss mask and attachments.

    Messages follow ``turn_column``, a null turn first; ties are ordered by role and
    content. Parts of a message are joined by a line break. Null roles, parts and texts
    count as empty, so such a message still makes a turn. Repeated rows are repeated turns,
    and rows without an id form one conversation. An empty table gives no row. Positions
    and lengths count characters. A conversation becomes one row, so it must fit into one.

    Returns (id_column, formatted, loss_spans: start and length of what the assistant says,
    attachments: kind, reference, position of the placeholder and its tokens).
    """
    visit = (visitor or PartVisitor()).visit
    pieces = F.transform(F.coalesce(F.col(parts_column), F.array().cast(f"array<{PART}>")), visit)
    turns = messages.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), escape(F.col(role_column)).alias("role"), pieces.alias("pieces")
    )
    head = F.concat(F.lit(TURN_START), "role", F.lit(TEXT_START))
    turns = turns.withColumn("body", F.array_join(F.transform("pieces", lambda p: p["body"]), "\n")).withColumn("head", head)
    turns = turns.withColumn("text", F.concat("head", "body", F.lit(TURN_END)))
    before = Window.partitionBy("id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
    body_start = F.col("start") + F.length("head")

    def attachment(piece: Column, nth: Column) -> Column:
        ahead = F.aggregate(F.slice("pieces", F.lit(1), nth), F.lit(0).cast("long"), lambda n, p: n + F.length(p["body"]) + 1)
        return F.struct(piece["kind"].alias("kind"), piece["reference"].alias("reference"), (body_start + ahead).alias("position"), piece["tokens"].alias("tokens"))

    loss = F.struct(body_start.alias("start"), F.length("body").cast("long").alias("length"))
    turns = turns.select(
        "id",
        F.struct(
            "start",
            "text",
            F.when(F.col("role") == "assistant", loss).alias("loss"),
            F.filter(F.transform("pieces", attachment), lambda a: a["kind"] != "text").alias("attachments"),
        ).alias("part"),
    )
    parts = turns.groupBy("id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return parts.select(
        F.col("id").alias(id_column),
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
        F.filter(F.transform("parts", lambda p: p["loss"]), lambda span: span.isNotNull()).alias("loss_spans"),
        F.flatten(F.transform("parts", lambda p: p["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, placeholders included."""
    turns = F.split(formatted, r"<\|im_end\|>")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def parts(turn: Column) -> Column:
        middle = F.instr(turn, TEXT_START)
        role = F.substring(turn, F.lit(len(TURN_START) + 1), middle - len(TURN_START) - 1)
        text = F.substring(turn, middle + len(TEXT_START), F.length(turn))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parts)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without a gap."""
    texts = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(texts, "")
