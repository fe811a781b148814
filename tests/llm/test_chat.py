from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plinth.llm.chat import (
    INSTRUCTION_TEMPLATE,
    START_STATE,
    Role,
    ChatTemplate,
    format_turns,
    join_turns,
    parse_turns,
    extract_loss_text,
)
from tests.llm.support import frame, generate_text

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
# All turns are synthetic. Some texts mimic the template's markers and escape sequences.
ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "\\1; \\0;\\",
    "<<SYS>>\nx\n<</SYS>><s>",
    "[IN[INST]ST] [/ROLE] <",
    "[REPLY",
    "\n",
]
ROWS = [
    *(
        (1, turn, ["user", "assistant"][turn % 2], ADVERSARIAL_TEXTS[turn // 2])
        for turn in range(12)
    ),
    *(
        (2, turn, role, role)
        for turn, role in enumerate(
            ["system", "user", "assistant", "tool", "assistant"]
        )
    ),
    *((3, turn, role, "x") for turn, role in enumerate(["user", "user", "assistant"])),
    *((4, turn, role, "x") for turn, role in enumerate(["user", "assistant", "user"])),
    (5, 0, "assistant", None),
    (5, 1, None, ""),
    (5, None, "nar[/ROLE] rator", "漢字 🙂"),
    (5, 2, "assistant", "b"),
    (5, 2, "assistant", "a"),
    (5, 2, "assistant", "a"),
    (None, 0, "user", generate_text("long", 30_000)),
    *(
        (None, 7 * turn, ["user", "assistant"][turn % 2], "more")
        for turn in range(1, 80)
    ),
    *(
        (6, turn, ["user", "assistant"][turn % 2], generate_text(turn, 4))
        for turn in range(300)
    ),
]


def round_trip_turns(turns_df, template=INSTRUCTION_TEMPLATE):
    conversations_df = join_turns(format_turns(turns_df, template))
    parsed_columns = {
        "turns": parse_turns(F.col("text"), template),
        "trained": extract_loss_text(F.col("segments"), template),
    }
    return conversations_df.withColumns(parsed_columns)


@pytest.mark.parametrize("sliced", [False, True])
def test_round_trip_loss_text_and_validity(spark, request, sliced):
    if sliced:
        request.getfixturevalue("no_broadcasts")
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        ROWS, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    actual = {
        row.conv_id: row
        for row in round_trip_turns(frame(spark, ROWS, TURN_SCHEMA)).collect()
    }
    assert {
        conv_id: list(map(tuple, row.turns)) for conv_id, row in actual.items()
    } == expected
    for conv_id, turns in expected.items():
        assert actual[conv_id].trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert actual[conv_id].text.count("[INST]") == sum(
            role == "user" for role, _ in turns
        )
    assert {conv_id for conv_id, row in actual.items() if row.valid} == {1, 2, 6, None}


def test_state_machine_flags_invalid_turn_without_python_udfs(spark, capsys):
    formatted_df = format_turns(
        frame(spark, [row for row in ROWS if row[0] == 3], TURN_SCHEMA)
    )
    assert [row.legal for row in formatted_df.orderBy("position").collect()] == [
        True,
        False,
        True,
    ]
    join_turns(formatted_df).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_custom_template_can_include_closing_marker_in_loss(spark):
    roles = {
        "q": Role("<q>", "</q>", (START_STATE,)),
        "a": Role("<a>", "</a>", ("q",), True, True, True),
    }
    [row] = round_trip_turns(
        frame(spark, [(1, 0, "q", "<a>?"), (1, 1, "a", "yes")], TURN_SCHEMA),
        ChatTemplate(roles, begin=""),
    ).collect()
    assert (row.text, row.trained, row.valid) == (
        "<q>\\3;?</q><a>yes</a>",
        "yes</a>",
        True,
    )


def test_handles_empty_input_and_rejects_ambiguous_markers(spark):
    assert round_trip_turns(frame(spark, [], TURN_SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate({"user": Role("###", "<end>")})
