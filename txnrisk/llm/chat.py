"""Chat formatting for fine-tuning, using only built-in Spark functions.

A template defines each role's markers and loss mask, and a finite-state machine over roles validates the turn order.
The input has one row per turn: (conv_id, turn, role, text), where `turn` is an integer. Turns are sorted by number,
nulls last, with ties broken by role and text. A null role or text is treated as empty, duplicate rows count as separate
turns, and rows with a null conv_id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import TEXT, sanitise_text

CONVERSATION_ID = "conv_id"
TURNS_PER_PART = 1024

_TURN_BITS_PER_LEVEL = 16
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


@dataclass(frozen=True)
class TurnStyle:
    """A turn's opening and closing markers, and whether its text and closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class RoleStateMachine:
    """State machine that validates the order of roles in a conversation.

    `transitions[state][role]` is the next state. A valid conversation begins at `start` and ends in an accepting state.
    """

    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )
    start: str = "start"
    accepting: Sequence[str] = ("answered",)

    def run(self, turns: DataFrame) -> DataFrame:
        """Validate each conversation and return (conv_id, n_turns, status, first_bad_turn).

        The status is 'valid', 'unfinished' if the final state is not accepting, or 'out_of_order' starting at
        `first_bad_turn`. A turn is out of order if its role has no transition, or if its number is null or duplicated.

        Each span of turns is summarised by its outcome from every state. Spans are composed by tree aggregation with a
        fan-in of at most 65,536, so no task has to hold a whole conversation. The type of `turn` sets the tree depth.
        """
        role = F.when((F.count("*") == 1) & F.isnotnull("turn"), F.min("role"))
        spans = (
            _normalise_turns(turns)
            .groupBy(CONVERSATION_ID, "turn")
            .agg(
                F.count("*").alias("n_turns"),
                self._outcomes(role, F.col("turn")).alias("outcomes"),
            )
        )
        ((_, turn_type),) = turns.select("turn").dtypes
        for _ in range((_INTEGER_BITS.get(turn_type, 64) - 1) // _TURN_BITS_PER_LEVEL):
            turn_bucket = F.shiftright("turn", _TURN_BITS_PER_LEVEL).alias("wider")
            spans = _compose_transitions(
                spans, len(self._states), turn_bucket
            ).withColumnRenamed("wider", "turn")
        conversations = _compose_transitions(spans, len(self._states))
        return conversations.withColumns(self._verdict(F.col("outcomes")[0])).drop(
            "outcomes"
        )

    def run_gathered(self, conversations: DataFrame, turns_col: str) -> DataFrame:
        """Add `status` and `first_bad_turn` as in `run`, given each conversation as a sorted array of (turn, role)."""

        def apply_turn(so_far: Column, index: Column) -> Column:
            current = F.get(turns_col, index)
            following = F.get(turns_col, index + 1)
            is_unique = current["turn"].isNotNull() & ~current["turn"].eqNullSafe(
                following["turn"]
            )
            return _apply_transition(
                so_far,
                self._outcomes(F.when(is_unique, current["role"]), current["turn"]),
            )

        indices = F.transform(turns_col, lambda _, index: index)
        final_outcome = F.aggregate(
            indices, _build_outcome(F.lit(0), F.lit(None)), apply_turn
        )
        return conversations.withColumn("status", final_outcome).withColumns(
            self._verdict(F.col("status"))
        )

    @property
    def _states(self) -> list[str]:
        targets = (
            state for by_role in self.transitions.values() for state in by_role.values()
        )
        return list(dict.fromkeys([self.start, *self.transitions, *targets]))

    def _outcomes(self, role: Column, turn: Column) -> Column:
        """Return an array of one turn's outcomes, indexed by source state."""
        states = self._states
        transitions = (
            {
                name: states.index(dst)
                for name, dst in self.transitions.get(src, {}).items()
            }
            for src in states
        )
        return F.array(
            *(
                _build_outcome(_lookup_value(role, by_role), turn)
                for by_role in transitions
            )
        )

    def _verdict(self, outcome: Column) -> dict[str, Column]:
        rejected = outcome.state.isNull()
        accepted = outcome.state.isin(
            [self._states.index(state) for state in self.accepting]
        )
        return {
            "status": F.when(rejected, "out_of_order")
            .when(accepted, "valid")
            .otherwise("unfinished"),
            "first_bad_turn": F.when(rejected, outcome.last_turn),
        }


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role markers and the state machine that validates turn order.

    Every marker begins with one of the `controls`, the tokenizer's special token strings. Within text, the nth control
    (1-based) is escaped as `&n;` and the ampersand as `&0;`, which prevents marker injection and is reversible. A role
    without a style has its name wrapped in the `other_role` markers, followed by the turn formatted with `other_style`.
    """

    styles: Mapping[str, TurnStyle]
    other_role: TurnStyle
    other_style: TurnStyle
    controls: Sequence[str]
    machine: RoleStateMachine = field(default_factory=RoleStateMachine)

    def __post_init__(self) -> None:
        for control, other in product(self.controls, repeat=2):
            has_overlap = any(
                other.startswith(control[offset:]) for offset in range(1, len(control))
            )
            if (
                has_overlap
                or (control != other and control in other)
                or re.search(r"[&;]|^\d*$", control)
            ):
                raise ValueError(
                    f"the control string {control!r} could be mistaken for another or for an escape"
                )
        all_styles = [*self.styles.values(), self.other_role, self.other_style]
        for marker in (
            marker for style in all_styles for marker in (style.opening, style.closing)
        ):
            if not marker.startswith(tuple(self.controls)):
                raise ValueError(
                    f"the marker {marker!r} does not begin with a control string"
                )
        prefix_markers = [
            self.other_role.closing,
            *(style.opening for style in all_styles),
        ]
        if any(
            closing in marker
            for closing, marker in product(self._closings, prefix_markers)
        ):
            raise ValueError(
                "a marker that closes a turn must not occur in one that opens a turn"
            )
        openings = sorted(
            style.opening for style in [*self.styles.values(), self.other_role]
        )
        if any(longer.startswith(shorter) for shorter, longer in pairwise(openings)):
            raise ValueError("no role's opening may begin with that of another")

    def escape(self, text: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
            self._codes,
            text,
        )

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, F.lit(pair[1]), F.lit(pair[0])),
            self._codes[::-1],
            text,
        )

    def segments(self, turns: DataFrame, mask_out_of_order: bool = True) -> DataFrame:
        """Return one row per turn, with its conversation's validation result and a `segments` array of (text, loss).

        If `mask_out_of_order` is set, the first rejected turn and all later turns are excluded from the loss.
        """
        segments = self._segments(
            F.struct("turn", "role", TEXT), mask_out_of_order
        ).alias("segments")
        validated_df = self._judged(turns, TURNS_PER_PART)
        return validated_df.select(
            CONVERSATION_ID, "turn", "role", "status", "first_bad_turn", segments
        )

    def format(
        self,
        turns: DataFrame,
        turns_per_part: int | None = TURNS_PER_PART,
        mask_out_of_order: bool = True,
    ) -> DataFrame:
        """Apply the template and return (conv_id, part, status, first_bad_turn, segments, formatted).

        `segments` is in turn order, and `formatted` is its concatenated text. Part p starts at turn number
        p * `turns_per_part`, which bounds row size regardless of conversation length. Turns with a null number go at
        the end of part 0. With None, each conversation must fit in a single row (part 0). Validation then runs within
        that row, so the turns are scanned and shuffled only once.
        """
        sorted_turns = F.sort_array(
            F.collect_list(F.struct(F.isnull("turn"), "turn", "role", TEXT))
        ).alias("turns")
        if turns_per_part is None:
            conversations = (
                _normalise_turns(turns)
                .groupBy(CONVERSATION_ID)
                .agg(sorted_turns)
                .withColumn("part", F.expr("0L"))
            )
            parts = self.machine.run_gathered(conversations, "turns")
        else:
            validated_df = self._judged(turns, turns_per_part)
            parts = validated_df.groupBy(
                "key", CONVERSATION_ID, "part", "status", "first_bad_turn"
            ).agg(sorted_turns)
        segments = F.flatten(
            F.transform("turns", lambda turn: self._segments(turn, mask_out_of_order))
        )
        chats = parts.select(
            CONVERSATION_ID,
            "part",
            "status",
            "first_bad_turn",
            segments.alias("segments"),
        )
        return chats.withColumn("formatted", F.array_join(F.col("segments")[TEXT], ""))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            role = self.unescape(
                _strip_prefix(
                    F.substring_index(raw_turn, self.other_role.closing, 1),
                    self.other_role.opening,
                )
            )
            text = F.substring_index(
                raw_turn, self.other_role.closing + self.other_style.opening, -1
            )
            for name, style in self.styles.items():
                role = F.when(raw_turn.startswith(style.opening), name).otherwise(role)
                text = F.when(
                    raw_turn.startswith(style.opening),
                    _strip_prefix(raw_turn, style.opening),
                ).otherwise(text)
            return F.struct(role.alias("role"), self.unescape(text).alias(TEXT))

        raw_turns = F.split(formatted, "|".join(map(re.escape, self._closings)))
        return F.transform(F.array_remove(raw_turns, ""), parse_turn)

    def loss_text(self, segments: Column) -> Column:
        """Concatenate the segments that contribute to the loss, without a separator, and unescape the result."""
        return self.unescape(
            F.array_join(F.filter(segments, lambda segment: segment.loss)[TEXT], "")
        )

    def _judged(self, turns: DataFrame, turns_per_part: int) -> DataFrame:
        """Join turns to their conversation's validation result, shuffling by part.

        The join key is wrapped in a struct so that null conversation IDs also match.
        """
        part = F.expr(f"zeroifnull(turn DIV {int(turns_per_part)})")
        keyed_df = _normalise_turns(turns).withColumns(
            {"key": F.struct(CONVERSATION_ID), "part": part}
        )
        status_df = self.machine.run(turns).select(
            F.struct(CONVERSATION_ID).alias("key"), "status", "first_bad_turn"
        )
        return keyed_df.join(
            keyed_df.select("key", "part").distinct().join(status_df, "key"),
            ["key", "part"],
        )

    def _segments(self, turn: Column, mask_out_of_order: bool) -> Column:
        in_valid_prefix = F.coalesce(
            turn["turn"] < F.col("first_bad_turn"), turn["turn"].isNotNull()
        )

        def get_style_attr(attr: str) -> Column:
            by_role = _lookup_value(
                turn["role"],
                {role: getattr(style, attr) for role, style in self.styles.items()},
            )
            return F.coalesce(by_role, F.lit(getattr(self.other_style, attr)))

        def build_segment(text: Column, loss: Column) -> Column:
            return F.struct(
                text.alias(TEXT),
                (loss & in_valid_prefix if mask_out_of_order else loss).alias("loss"),
            )

        role_header = F.concat(
            F.lit(self.other_role.opening),
            self.escape(turn["role"]),
            F.lit(self.other_role.closing),
        )
        role_header = F.when(turn["role"].isin(list(self.styles)), "").otherwise(
            role_header
        )
        return F.array(
            build_segment(
                F.concat(role_header, get_style_attr("opening")), F.lit(False)
            ),
            build_segment(self.escape(turn[TEXT]), get_style_attr("loss")),
            build_segment(get_style_attr("closing"), get_style_attr("closing_loss")),
        )

    @property
    def _codes(self) -> list[tuple[str, str]]:
        return [
            (literal, f"&{index};")
            for index, literal in enumerate(["&", *self.controls])
        ]

    @property
    def _closings(self) -> list[str]:
        return sorted(
            {style.closing for style in [*self.styles.values(), self.other_style]},
            reverse=True,
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    styles={
        "system": TurnStyle("[SYS]", "[/SYS]"),
        "user": TurnStyle("[INST]", "[/INST]"),
        "assistant": TurnStyle("<s>", "</s>", loss=True),
        "tool": TurnStyle("[TOOL]", "[/TOOL]"),
    },
    other_role=TurnStyle("[ROLE]", "[/ROLE]"),
    other_style=TurnStyle("[TEXT]", "[/TEXT]"),
    controls="<s> </s> [SYS] [/SYS] [INST] [/INST] [TOOL] [/TOOL] [ROLE] [/ROLE] [TEXT] [/TEXT]".split(),
)


def _normalise_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        CONVERSATION_ID,
        F.col("turn").cast("bigint").alias("turn"),
        sanitise_text("role"),
        sanitise_text(),
    )


def _lookup_value(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.coalesce(
        *(F.when(key == map_key, value) for map_key, value in mapping.items()),
        F.lit(None),
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))


def _build_outcome(state: Column, turn: Column) -> Column:
    """Build a struct of the state after a span of turns (null if rejected) and the last turn processed."""
    return F.struct(state.alias("state"), turn.alias("last_turn")).cast(
        "struct<state: int, last_turn: bigint>"
    )


def _apply_transition(so_far: Column, outcomes: Column) -> Column:
    """Advance the accumulated outcome by one span of turns. Rejection is a terminal state."""
    return F.when(so_far.state.isNull(), so_far).otherwise(outcomes[so_far.state])


def _compose_transitions(
    spans: DataFrame, n_states: int, *group_cols: Column
) -> DataFrame:
    """Compose the transitions of each group's spans in turn order, for every source state."""
    grouped_df = spans.groupBy(CONVERSATION_ID, *group_cols).agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(
            F.collect_list(F.struct(F.isnull("turn"), "turn", "outcomes"))
        ).alias("runs"),
    )
    remaining = F.slice("runs", 2, F.size("runs")).outcomes
    outcomes = (
        F.aggregate(remaining, F.col("runs")[0].outcomes[state], _apply_transition)
        for state in range(n_states)
    )
    return grouped_df.withColumn("outcomes", F.array(*outcomes)).drop("runs")
