"""Formatting multimodal conversations for training, in built-in functions only.

A turn is `<|im_start|>role`, a line feed, its content, `<|im_end|>` and a line feed. Its content is a list of typed
parts. A visitor renders each: text as itself, and an attachment as a placeholder such as `<|image|>`, which the model's
loader later expands to the recorded number of tokens. A backslash escapes whatever in a text could pass for a marker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.llm.columns import let, null_to_empty, running_sums, total
from nearcell.llm.scratch import ScratchStorage, broadcast_if_small, store

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# An example is one row, so a conversation of more turns than this is cut into several.
MAX_TURNS = 1024

# A content part. Its `type` tells which of the other fields count.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_TURN_PATTERN = r"(?s)<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*?)<\|im_end\|>\n"


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts. Add a type by overriding `types` and defining its `visit_<type>`.

    Each method returns a part's text in the template and the tokens that an attachment expands to, or null for text.
    A size that is missing, not positive or not finite counts as `image_side`, `audio_seconds` or one page.
    """

    types: tuple[str, ...] = ("text", "image", "audio", "document")
    patch_pixels: int = 28
    image_side: int = 448
    tokens_per_second: int = 25
    audio_seconds: int = 30
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """A struct of `text`, `tokens`, `type` and `uri`. A part of a null or unknown type is taken for text."""

        def rendered(kind: str) -> Column:
            text, tokens = getattr(self, f"visit_{kind}")(part)
            fields = {
                "text": text,
                "tokens": tokens.cast("long"),
                "type": F.lit(kind),
                "uri": part["uri"],
            }
            return _struct(**fields)

        return F.coalesce(
            *(F.when(part["type"] == kind, rendered(kind)) for kind in self.types),
            rendered("text"),
        )

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        return escape(null_to_empty(part["text"])), F.lit(None)

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        across, down = (
            F.ceil(_size_or_default(part[side], self.image_side) / self.patch_pixels)
            for side in ("width", "height")
        )
        return F.lit("<|image|>"), across * down

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(
            _size_or_default(part["seconds"], self.audio_seconds)
            * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        return (
            F.lit("<|document|>"),
            _size_or_default(part["pages"], 1).cast("long") * self.tokens_per_page,
        )


def content_part(kind: str, **fields: Column) -> Column:
    """A content part of a type, with the given `PART_FIELDS` and null in the others."""
    fields["type"] = F.lit(kind)
    return _struct(
        **{
            name: fields.get(name, F.lit(None)).cast(sql_type)
            for name, sql_type in PART_FIELDS.items()
        }
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give turns that have a plain `text` the `parts` that consist of it alone."""
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `parts` into one training example per conversation.

    An example has `conv_id`, the `formatted` text, `loss_spans` around the content of each turn of the trained role,
    its `attachments` in order (`start`, `type`, `uri`, `tokens`), and their sum `attachment_tokens`. Offsets count
    UTF-8 bytes from 0, and ends are exclusive. A conversation of more than `max_turns` gives several examples, which
    `section` numbers from 0. It is null for one that is whole.

    Turns go by number, null last, and ties by role and content. Each of several equal rows is a turn. A null role,
    text or list of parts is empty. Rows with a null `conv_id` are one conversation. Other columns are ignored, and an
    empty table gives an empty one.
    """
    parts = F.transform(
        F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
    )
    rendered = _with_sections(
        turns.select("conv_id", let(parts, _render_turn).alias("turn")), max_turns
    )
    examples = rendered.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    texts = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["content"], F.lit(TURN_END))
    )

    def locate(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        start = end - F.octet_length(turn["content"])
        attachments = F.transform(
            turn["attachments"],
            lambda own: own.withField("start", own["start"] + start),
        )
        return _struct(
            role=turn["role"],
            span=_struct(start=start, end=end),
            attachments=attachments,
        )

    located = examples.select(
        "conv_id",
        "section",
        F.array_join(texts, "").alias("formatted"),
        F.zip_with("turns", _end_byte_offsets(texts), locate).alias("turns"),
    )
    attachments = F.flatten("turns.attachments")
    return located.select(
        "conv_id",
        "section",
        "formatted",
        F.filter("turns", lambda turn: turn["role"] == trained_role)["span"].alias(
            "loss_spans"
        ),
        attachments.alias("attachments"),
        total(attachments["tokens"]).alias("attachment_tokens"),
    )


def escape(text: Column) -> Column:
    """Put a backslash before each backslash, and before each bar that follows `<` or could in a preceding part."""
    return F.regexp_replace(text, r"\\|(?<![^<])\|", r"\\$0")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into the `role` and `text` of its turns."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: _struct(role=unescape(role), text=unescape(text)),
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped text under each span of a formatted conversation."""

    def read(encoded: Column, span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return unescape(F.substring(encoded, start, length).cast("string"))

    return let(
        formatted.cast("binary"),
        lambda encoded: F.transform(spans, lambda span: read(encoded, span)),
    )


def _with_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `section`. The turns of overlong conversations are numbered by a sort that spreads each over many tasks."""
    sizes = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    overlong = store(sizes.filter(F.col("count") > max_turns))
    same = F.col("conv_id").eqNullSafe(F.col("long_id"))
    if overlong.isEmpty():
        return turns.withColumn("section", F.lit(None).cast("long"))
    overlong = broadcast_if_small(overlong)
    with ScratchStorage(turns.sparkSession) as scratch:
        numbered, _ = scratch.numbered(
            turns.join(overlong, same, "left_semi"), "number", "conv_id", "turn"
        )
        firsts = scratch.store(
            numbered.groupBy(F.col("conv_id").alias("long_id")).agg(
                F.min("number").alias("first")
            )
        )
        cut = numbered.join(broadcast_if_small(firsts), same)
        cut = store(
            cut.selectExpr(
                "conv_id", "turn", f"(number - first) div {max_turns} AS section"
            )
        )
    return turns.join(overlong, same, "left_anti").unionByName(
        cut, allowMissingColumns=True
    )


def _render_turn(parts: Column) -> Column:
    """A turn from its rendered parts. The fields come in the order in which turns sort."""

    def locate(part: Column, end: Column) -> Column:
        start = end - F.octet_length(part["text"])
        return _struct(
            start=start, type=part["type"], uri=part["uri"], tokens=part["tokens"]
        )

    role = null_to_empty("role")
    return _struct(
        unnumbered=F.col("turn").isNull(),
        number=F.col("turn"),
        role=role,
        content=F.array_join(parts["text"], ""),
        header=F.concat(
            F.lit(TURN_START),
            F.replace(escape(role), F.lit("\n"), F.lit("\\\n")),
            F.lit("\n"),
        ),
        attachments=F.filter(
            F.zip_with(parts, _end_byte_offsets(parts["text"]), locate),
            lambda part: part["tokens"].isNotNull(),
        ),
    )


def _end_byte_offsets(texts: Column) -> Column:
    """The byte at which each text ends in their concatenation."""
    return running_sums(F.transform(texts, lambda text: F.octet_length(text)))


def _size_or_default(value: Column, default: int) -> Column:
    return F.when((value > 0) & (value < 2**31), value).otherwise(default)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
