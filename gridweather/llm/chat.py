"""Format conversations of text, images, audio and documents using only DataFrame operations.

A message is (conv_id, turn, role, parts), where each part matches ``PART_SCHEMA``. It renders as::

    <turn role="user">What is this? <image n="1"/></turn>

followed by a newline. ``&``, ``<`` and (in roles only) ``"`` are escaped as entities, so roles and
text cannot inject a turn or a placeholder, and :func:`parse_turns` restores them exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.frames import (
    ceil_div,
    div,
    prepare_lookup_table,
    require,
    materialise,
    exclusive_prefix_sum,
)

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)

# Characters reserved by the chat template, mapped to their escape entities.
_TEXT_ENTITIES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ENTITIES = _TEXT_ENTITIES | {'"': "&quot;"}
_BEFORE_ROLE = '<turn role="'
_AFTER_ROLE = '">'
_END_OF_TURN = "</turn>\n"
_TURN_PATTERN = f'(?s){_BEFORE_ROLE}([^"]*){_AFTER_ROLE}(.*?){_END_OF_TURN}'
_SEGMENT_KEY = ["conv_id", "segment"]


@dataclass(frozen=True)
class PartVisitor:
    """Flattens each part type to (text, attachment, tokens). Subclass to support another model.

    ``attachment`` is the name of the part's placeholder, and ``tokens`` is the number of tokens the
    model expands it to. Missing or non-positive sizes are clamped to the minimum.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating null or unknown types as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return make_flattened_part(text=_escape(part["text"], _TEXT_ENTITIES))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            ceil_div(_at_least_one(part[dim]), self.patch_pixels)
            for dim in ("width", "height")
        )
        return make_flattened_part(attachment="image", tokens=patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        frames = (part["seconds"] * self.audio_tokens_per_second).try_cast(
            "decimal(18, 6)"
        )
        return make_flattened_part(
            attachment="audio", tokens=_at_least_one(F.ceil(frames))
        )

    def visit_document(self, part: Column) -> Column:
        tokens = _at_least_one(part["pages"]) * self.tokens_per_page
        return make_flattened_part(attachment="document", tokens=tokens)


def make_flattened_part(
    text: Column | str = "", attachment: str = "", tokens: Column | int = 0
) -> Column:
    """Build the (text, attachment, tokens) struct that a visitor returns for one part."""
    return F.struct(
        F.lit(text).alias("text"),
        F.lit(attachment).alias("attachment"),
        F.lit(tokens).cast("long").alias("tokens"),
    )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to messages with a single text part."""
    part = F.struct(F.lit("text"), "text", *[F.lit(None)] * 5).cast(PART_SCHEMA)
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Return (conv_id, segment, n_turns, text, loss_spans, attachments, attachment_tokens).

    Each conversation produces one row unless it exceeds ``segment_turns``. Longer ones are split
    into segments that are formatted in separate tasks and concatenate to the full text.
    ``loss_spans`` holds the zero-based (start, length), in code points, of each ``loss_role`` text.
    ``attachments`` lists (number, type, uri, start, tokens) for the segment's placeholders.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by
    role and parts. A null role, text or parts list is treated as empty. Rows with a null ID form
    one conversation. Other columns are ignored.
    """
    require(segment_turns >= 1, "a segment needs at least one turn")
    parts = _render_parts(messages, visitor, segment_turns)
    is_attachment = F.col("attachment") != ""
    in_loss_mask = ~is_attachment & (F.col("role") == loss_role) & (F.col("body") != "")

    def collect_ordered(value: Column, condition: Column | None = None) -> Column:
        entry = F.struct("message", "index", value.alias("value"))
        entries = F.collect_list(
            entry if condition is None else F.when(condition, entry)
        )
        return F.sort_array(entries)["value"]

    span = F.struct("start", F.length("body").cast("long").alias("length"))
    attachment_ref = F.struct(
        "number", F.col("attachment").alias("type"), "uri", "start", "tokens"
    )
    return parts.groupBy(_SEGMENT_KEY).agg(
        F.max("message").cast("long").alias("n_turns"),
        F.array_join(collect_ordered(F.concat("opening", "body", "closing")), "").alias(
            "text"
        ),
        collect_ordered(span, in_loss_mask).alias("loss_spans"),
        collect_ordered(attachment_ref, is_attachment).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of (role, text), leaving placeholders unchanged."""
    roles, bodies = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def unescape_turn(role: Column, body: Column) -> Column:
        role = _unescape(role, _ROLE_ENTITIES)
        body = _unescape(body, _TEXT_ENTITIES)
        return F.struct(role.alias("role"), body.alias("text"))

    return F.zip_with(roles, bodies, unescape_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        span_text = text.substr(
            span["start"].cast("int") + 1, span["length"].cast("int")
        )
        return _unescape(span_text, _TEXT_ENTITIES)

    return F.array_join(F.transform(spans, extract_span), "")


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return checksums of their turns and loss text.

    Single-segment conversations are hashed before the shuffle. Partial SHA-256 digests cannot be
    merged, so this audit, unlike formatting, has to reassemble multi-segment conversations.
    """
    keyed = formatted.select(
        *_SEGMENT_KEY, "text", "loss_spans", F.xxhash64("conv_id").alias("key")
    )
    multi_segment_flags = keyed.groupBy("key").agg((F.count("*") > 1).alias("is_long"))
    flagged = keyed.join(
        prepare_lookup_table(materialise(multi_segment_flags.filter("is_long"))),
        "key",
        "left",
    )

    def to_shuffle_payload(text: Column) -> Column:
        return F.when(F.col("is_long"), text.cast("binary")).otherwise(
            F.unhex(F.sha2(text, 256))
        )

    def aggregate_digest(name: str) -> Column:
        entries = F.collect_list(F.struct(F.isnull("segment"), "segment", name))
        full_text = F.array_join(F.sort_array(entries)[name].cast("array<string>"), "")
        return F.when(F.bool_or("is_long"), F.sha2(full_text, 256)).otherwise(
            F.lower(F.hex(entries[0][name]))
        )

    newline = F.lit("\n")
    serialized_turns = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    parsed_columns = {
        "turns": parse_turns(F.col("text")),
        "loss": extract_loss_text(F.col("text"), F.col("loss_spans")),
    }
    segments = flagged.withColumns(parsed_columns).select(
        *_SEGMENT_KEY,
        "is_long",
        F.size("turns").alias("n_turns"),
        to_shuffle_payload(F.array_join(serialized_turns, "")).alias("listing"),
        F.length("loss").alias("loss_chars"),
        to_shuffle_payload(F.col("loss")).alias("loss"),
        F.length("text").alias("chars"),
    )
    return segments.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("listing").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _render_parts(
    messages: DataFrame, visitor: PartVisitor, segment_turns: int
) -> DataFrame:
    """Return one row per part with its ``body``, surrounding turn tags and body start offset."""
    turn_window = Window.partitionBy(_SEGMENT_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    order = ["message", "index"]
    part_index = F.coalesce("index", F.lit(0))
    empty_string = F.lit("")
    is_attachment = F.col("attachment") != ""
    placeholder = F.format_string('<%s n="%d"/>', "attachment", "number")
    role = _escape(F.col("role"), _ROLE_ENTITIES)
    opening_tag = F.concat(F.lit(_BEFORE_ROLE), role, F.lit(_AFTER_ROLE))
    rendered_columns = {
        "opening": F.when(part_index == 0, opening_tag).otherwise(empty_string),
        "body": F.when(is_attachment, placeholder).otherwise(F.col("text")),
        "closing": F.when(part_index + 1 < F.col("n_parts"), empty_string).otherwise(
            _END_OF_TURN
        ),
    }
    part_length = F.length("opening") + F.length("body") + F.length("closing")
    return (
        messages.select("conv_id", "turn", "role", "parts")
        .withColumn("segment", div(F.col("turn"), segment_turns))
        .withColumns(
            {"message": F.row_number().over(turn_window), "n_parts": F.size("parts")}
        )
        .select("*", F.posexplode_outer("parts").alias("index", "part"))
        .withColumn("flat", visitor.visit(F.col("part")))
        .select(*_SEGMENT_KEY, *order, "role", "n_parts", "part.uri", "flat.*")
        .withColumn(
            "number",
            exclusive_prefix_sum(is_attachment.cast("int"), _SEGMENT_KEY, order) + 1,
        )
        .withColumns(rendered_columns)
        .withColumn(
            "start",
            exclusive_prefix_sum(part_length, _SEGMENT_KEY, order)
            + F.length("opening"),
        )
    )


def _at_least_one(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(1))


def _escape(text: Column, entities: dict[str, str]) -> Column:
    for character, entity in entities.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(text, F.lit(""))


def _unescape(text: Column, entities: dict[str, str]) -> Column:
    for character, entity in reversed(entities.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
