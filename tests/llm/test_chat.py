"""All conversations in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rainledger.llm import chat
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(formatted, template=chat.ChatTemplate()):
    """Reassemble each conversation's turns and loss text from its ordered parts."""
    parts = formatted.orderBy(F.col("part").asc_nulls_last(), "piece").select(
        "conv_id",
        chat.parse_turns(F.col("text"), template),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
    )
    conversations = {}
    for conv_id, turns, loss_text in parts.collect():
        previous_turns, previous_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = previous_turns + turns, previous_loss_text + loss_text
    return conversations


def test_formats_text_and_loss_spans(spark):
    turns = table(
        spark,
        TURN_SCHEMA,
        [(1, 1, "assistant", "😀 a\\b</s>"), (1, 0, "user", "é [INST]")],
    )
    (row,) = chat.format_conversations(turns).collect()
    user_turn = r"<|turn|>user<|text|>é [\INST]</s>"
    assert row.text == user_turn + r"<|turn|>assistant<|text|>😀 a\\b<\/s></s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"😀 a\\b<\/s>"]
    (row,) = chat.format_conversations(
        turns, loss_roles=["user"], loss_on_closing=True
    ).collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"é [\INST]</s>"]


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("§[", "§]", "§.\n", ())]
)
def test_escaping_prevents_control_token_injection_and_round_trips(spark, template):
    rng = random.Random(3)
    fragments = [*template.controls, *"\\\\<[§\n😀 ", "/s>", "|turn|>", "</", "$1"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(60)
        for turn in range(1 + conv_id % 9)
    ]
    reversed_turns = table(spark, TURN_SCHEMA, rows[::-1])
    formatted = chat.format_conversations(reversed_turns, template, turns_per_part=4)
    for row in formatted.collect():
        counts = [row.text.count(control) for control in template.controls]
        assert row.n_turns <= 4 and counts == [row.n_turns] * 3 + [0] * len(
            template.reserved
        )
    conversations = parse_conversations(formatted, template)
    assert len(conversations) == 60
    for conv_id, (turns, loss_text) in conversations.items():
        assert turns == [row[2:] for row in rows if row[0] == conv_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 400_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -3, None, None),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", long_text),
        (2, 0, None, None),
    ]
    turns = with_conflicting_columns(table(spark, TURN_SCHEMA, rows))
    assert parse_conversations(chat.format_conversations(turns)) == {
        1: (
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
            "last",
        ),
        None: ([("assistant", ""), ("assistant", long_text)], long_text),
        2: ([("", "")], ""),
    }
    assert chat.format_conversations(table(spark, TURN_SCHEMA)).collect() == []


def test_turn_limit_holds_with_duplicate_and_null_turn_numbers(
    spark, configure, without_broadcasts
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *((1, None, "user", f"{n:03}") for n in range(95)),
        *[(1, None, "assistant", "again")] * 37,
        (1, 40, "user", "alone"),
        *((None, n % 2, "assistant", f"é{n % 7}") for n in range(60)),
        *[(2, 0, "user", "just fits")] * 10,
    ]
    formatted = chat.format_conversations(
        table(spark, TURN_SCHEMA, rows), turns_per_part=10
    )
    assert sorted(row.n_turns for row in formatted.collect()) == [1, 2, *[10] * 20]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, *row[2:]))
    conversations = parse_conversations(formatted)
    assert set(conversations) == {1, 2, None}
    for conv_id, (turns, loss_text) in conversations.items():
        assert turns == [row[2:] for row in sorted_rows if row[0] == conv_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize("reserved", ["\n", "<<SYS>>", "a\\b", "</s>!"])
def test_rejects_control_token_that_cannot_be_escaped(reserved):
    with pytest.raises(ValueError):
        chat.ChatTemplate(reserved=(reserved,))
