"""Chat formatting for supervised training, using only built-in Spark functions.

A template defines each role's delimiters, whether its text contributes to the loss, and which roles it
may follow. The allowed transitions form a finite-state machine whose state is the previous role.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.documents import alias_columns, null_to_empty
from plinth.operators.groups import (
    ScanPass,
    RunningAggregate,
    group_size,
    last_before,
    position,
    scan_groups,
)

START_STATE = None
_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """Formatting rules for one role's turns. ``after`` lists the states that may precede this role."""

    opening: str
    closing: str
    after: tuple[str | None, ...] = ()
    text_loss: bool = False
    closing_loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role chat formats. Undeclared roles use ``other``, as ``opening, name, name_end, text, closing``."""

    roles: Mapping[str, Role]
    begin: str = "<s>"
    other: Role = Role("[ROLE]", "</s>")
    name_end: str = "[/ROLE] "

    def __post_init__(self) -> None:
        openings = [role.opening.strip() for role in (*self.roles.values(), self.other)]
        if (
            not all(openings)
            or len(set(openings)) < len(openings)
            or not self.name_end.strip()
        ):
            raise ValueError(
                "every role needs an opening marker of its own, and role names an end marker"
            )
        for token in self.controls:
            if _ESCAPE in token or re.match(r"[\d;]", token):
                raise ValueError(
                    f"the marker {token!r} could be confused with an escape"
                )
            for other in self.controls:
                if any(other.startswith(token[i:]) for i in range(1, len(token))) or (
                    token != other and token in other
                ):
                    raise ValueError(f"the markers {token!r} and {other!r} overlap")

    @property
    def controls(self) -> list[str]:
        """The control tokens reserved for the template."""
        markers = (
            marker
            for role in (*self.roles.values(), self.other)
            for marker in (role.opening, role.closing)
        )
        return list(
            dict.fromkeys(
                filter(None, map(str.strip, (self.begin, *markers, self.name_end)))
            )
        )

    def escape(self, text: Column) -> Column:
        """Replace every backslash and control token with a numbered escape sequence such as ``\\3;``."""
        for raw, code in self._codes():
            text = F.replace(text, F.lit(raw), F.lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, code in reversed(self._codes()):
            text = F.replace(text, F.lit(code), F.lit(raw))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (raw, f"{_ESCAPE}{index};")
            for index, raw in enumerate((_ESCAPE, *self.controls))
        ]


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": Role("<<SYS>>\n", "\n<</SYS>>", after=(START_STATE,)),
        "user": Role("[INST] ", " [/INST]", after=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[REPLY] ", "</s>", after=("user", "tool"), text_loss=True, may_end=True
        ),
        "tool": Role("[TOOL] ", " [/TOOL]", after=("assistant", "tool")),
    }
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Apply a chat template to each turn and validate the role transitions.

    Return one row per turn: ``conv_id``, ``position``, ``role``, ``segments`` (``text``, ``loss``),
    ``legal`` and ``valid``. A turn is ``legal`` if its role may follow the previous one. A conversation
    is ``valid`` if all its turns are legal and its last role may end it. Invalid conversations are still
    formatted so the caller can decide how to handle them. Conversations can span tasks, so they may
    be of any length.

    Turns are sorted by number (nulls last), then role, then text; duplicate rows are separate turns.
    A null text or role becomes an empty string. An undeclared role is rendered by name, marked illegal
    and excluded from the loss. Rows with a null id form one conversation. Text is never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    aliased = alias_columns(
        turns, conv_id=id_col, turn=turn_col, role=role_col, text=text_col
    )
    df = aliased.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    order = [F.isnull("turn"), "turn", "role", "text"]
    is_legal = _is_valid_transition(template)
    terminal_roles = [name for name, role in template.roles.items() if role.may_end]
    is_violation = ~is_legal | (
        F.expr("position + 1 = n_turns") & ~F.col("role").isin(terminal_roles)
    )
    scanned = scan_groups(
        df,
        ["conv_id"],
        ScanPass(
            order,
            {
                "position": position(),
                "state": last_before(F.col("role")),
                "n_turns": group_size(),
            },
        ),
        ScanPass(
            ["position"],
            {"n_faults": RunningAggregate("total", is_violation.cast("long"))},
        ),
    )
    return scanned.select(
        "conv_id",
        "position",
        "role",
        _build_segments(template).alias("segments"),
        is_legal.alias("legal"),
        F.expr("n_faults = 0 AS valid"),
    )


def join_turns(formatted: DataFrame) -> DataFrame:
    """Aggregate ``format_turns`` output to one row per conversation: ``conv_id``, ``valid``, ``segments``, ``text``.

    Each conversation is collected into a single value. Use the per-turn rows for any too large for one task.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    conversations = formatted.groupBy("conv_id").agg(
        F.bool_and("valid").alias("valid"),
        F.flatten(sorted_turns["segments"]).alias("segments"),
    )
    return conversations.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation back into an array of turns (``role``, ``text``)."""

    def unwrap(turn: Column, role: Role) -> Column:
        return F.substring(
            turn,
            len(role.opening) + 1,
            F.length(turn) - len(role.opening) - len(role.closing),
        )

    def parse_turn(turn: Column) -> Column:
        name, body = (
            F.split_part(
                unwrap(turn, template.other), F.lit(template.name_end), F.lit(n)
            )
            for n in (1, 2)
        )
        name = template.unescape(name)
        for role_name, role in template.roles.items():
            name = F.when(turn.startswith(role.opening), role_name).otherwise(name)
            body = F.when(turn.startswith(role.opening), unwrap(turn, role)).otherwise(
                body
            )
        return F.struct(name.alias("role"), template.unescape(body).alias("text"))

    opening_pattern = "|".join(
        rf"\Q{role.opening}\E" for role in (*template.roles.values(), template.other)
    )
    turns = F.split(
        F.substr(text, F.lit(len(template.begin) + 1)), f"(?={opening_pattern})"
    )
    return F.transform(turns, parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    transitions = (
        F.col("state").eqNullSafe(state) & (F.col("role") == name)
        for name, role in template.roles.items()
        for state in role.after
    )
    return reduce(or_, transitions, F.lit(False))


def _build_segments(template: ChatTemplate) -> Column:
    def get_role_field(field: str, default: Column | None = None) -> Column:
        value = F.lit(getattr(template.other, field)) if default is None else default
        for name, role in template.roles.items():
            value = F.when(F.col("role") == name, getattr(role, field)).otherwise(value)
        return value

    default_opening = F.concat(
        F.lit(template.other.opening),
        template.escape(F.col("role")),
        F.lit(template.name_end),
    )
    bos_token = F.when(F.col("position") == 0, template.begin).otherwise("")
    segments = [
        (F.concat(bos_token, get_role_field("opening", default_opening)), F.lit(False)),
        (template.escape(F.col("text")), get_role_field("text_loss")),
        (get_role_field("closing"), get_role_field("closing_loss")),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
