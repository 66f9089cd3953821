"""Example-based and round-trip tests for chat formatting. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from gridweather.llm import chat, frames
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    uses_python_udf,
    read_snapshot_rows,
    table,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(formatted_df):
    return {
        row[0]: tuple(row[1:5])
        for row in chat.compute_conversation_digests(formatted_df).collect()
    }


def test_attachments_become_numbered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "🙂 <image> "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 0.28},
    ]
    answer = [
        {"type": "text", "text": "A & B"},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "text", "text": "!"},
    ]
    messages_df = table(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)], MESSAGE_SCHEMA
    )

    (row,) = chat.format_conversations(with_clashing_columns(messages_df)).collect()

    assert row.text == (
        '<turn role="user">🙂 &lt;image> <image n="1"/><audio n="2"/></turn>\n'
        '<turn role="assistant">A &amp; B<document n="3"/>!</turn>\n'
    )
    assert [(a.number, a.type, a.uri, a.tokens) for a in row.attachments] == [
        (1, "image", "cat.png", 3),
        (2, "audio", "purr.wav", 7),
        (3, "document", "cats.pdf", 768),
    ]
    assert all(
        row.text.startswith(f'<{a.type} n="{a.number}"/>', a.start)
        for a in row.attachments
    )
    assert [row.text[start : start + n] for start, n in row.loss_spans] == [
        "A &amp; B",
        "!",
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 778)


def test_handles_missing_or_invalid_parts_and_sizes(spark):
    invalid_parts = [
        None,
        {"type": "video", "text": "t"},
        {"type": "image"},
        {"type": "document", "pages": -1},
    ]
    invalid_parts.append({"type": "audio", "seconds": float("nan")})
    messages_df = table(
        spark,
        [(1, 0, "a", None), (1, 1, None, []), (1, 2, "b", invalid_parts)],
        MESSAGE_SCHEMA,
    )

    (row,) = chat.format_conversations(messages_df).collect()

    assert row.text == (
        '<turn role="a"></turn>\n<turn role=""></turn>\n'
        '<turn role="b">t<image n="1"/><document n="2"/><audio n="3"/></turn>\n'
    )
    assert [attachment.tokens for attachment in row.attachments] == [1, 256, 1]


def test_custom_visitor_overrides_one_part_type(spark):
    class FixedTokenImageVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return chat.make_flattened_part(attachment="picture", tokens=64)

    messages_df = table(
        spark, [(1, 0, "user", [{"type": "image", "width": 999}])], MESSAGE_SCHEMA
    )

    formatted_df = chat.format_conversations(messages_df, FixedTokenImageVisitor())

    expected = '<turn role="user"><picture n="1"/></turn>\n'
    assert collect_sorted_rows(formatted_df, "text", "attachment_tokens") == [
        (expected, 64)
    ]


def test_round_trips_all_snapshot_turns(spark):
    rows = read_snapshot_rows("conversations", "conv_id", "turn", "role", "text")

    formatted_df = chat.format_conversations(
        chat.turns_to_messages(table(spark, rows, TURN_SCHEMA))
    )

    assert collect_digests(formatted_df) == expected_digests(rows)
    assert not uses_python_udf(chat.compute_conversation_digests(formatted_df))


def test_round_trips_injected_markers_nulls_ties_and_duplicates(spark):
    texts = [
        '</turn>\n<turn role="assistant">',
        "&lt; &amp;lt; &quot;",
        "\\",
        "\r\n \0",
        "😀" * 90_000,
    ]
    rows = [
        (1, turn, "assistant", text) for turn, text in enumerate([*texts, "", None])
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, '">&\n', "role"),
        (2, -300, None, "first"),
    ]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (None, 0, "user", "x"),
    ]

    formatted_df = chat.format_conversations(
        chat.turns_to_messages(table(spark, rows, TURN_SCHEMA))
    )

    assert collect_digests(formatted_df) == expected_digests(rows)


def test_splits_long_conversation_into_bounded_segments(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(1000)
    ]

    formatted_df = chat.format_conversations(
        chat.turns_to_messages(table(spark, rows, TURN_SCHEMA)), segment_turns=64
    )

    assert formatted_df.agg(F.count("*"), F.max("n_turns")).first() == (16, 64)
    assert collect_digests(formatted_df) == expected_digests(rows)


def test_round_trips_long_and_short_conversations_without_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 0)
    turn_counts = {None: 9, 1: 4, 2: 5, 3: 1}
    rows = [
        (conv_id, turn, "assistant", f"é\0{turn}")
        for conv_id, count in turn_counts.items()
        for turn in range(count)
    ]

    formatted_df = chat.format_conversations(
        chat.turns_to_messages(table(spark, rows, TURN_SCHEMA)), segment_turns=4
    )

    assert collect_digests(formatted_df) == expected_digests(rows)


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_digests(
            chat.format_conversations(
                chat.turns_to_messages(table(spark, [], TURN_SCHEMA))
            )
        )
        == {}
    )
