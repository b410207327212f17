"""Formatting conversations for training, from a declarative template and with built-in expressions only.

A finite-state machine over the roles checks the order of turns, and each turn becomes text segments with a flag that
says whether the model is trained on them. A conversation too large for one task is cut into slices. Each slice is
then run from every state, and only these small tables of moves are chained.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.columns import text_or_empty
from waybill.operators.skew import SLICE_COLUMN, with_slices

_REJECT_STATE = -1
_SEGMENTS_PER_TURN = 4


def _default_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, its role, ``role_end``, its text, ``turn_end`` and ``separator``.

    ``transitions`` gives for each state the roles that may speak and the states they lead to. A conversation is
    valid if it leads from the first state to an ``accepting`` one. The texts of ``loss_roles`` are trained on, with
    ``loss_on_end`` their end markers too. Inside a text or role, a marker or the ``escape`` character is written as
    that character and a digit.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_transitions
    )
    accepting: tuple[str, ...] = ("answered",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.turn_end, self.role_end)
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("escape must be one character, and no digit")
        if any(
            not marker or marker[0].isdigit() or self.escape in marker
            for marker in markers
        ):
            raise ValueError(
                "A marker may not be empty, begin with a digit or hold the escape character"
            )
        if any(
            marker.endswith(marker[:size])
            for marker in markers
            for size in range(1, len(marker))
        ):
            raise ValueError(
                "A marker may not end as it begins, or the text before it could complete it early"
            )

    @property
    def states(self) -> list[str]:
        reached = [
            state for moves in self.transitions.values() for state in moves.values()
        ]
        return list(dict.fromkeys([*self.transitions, *reached]))

    def escaped(self, text: Column, is_role: bool = False) -> Column:
        for control, code in self._codes()[: None if is_role else -1]:
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        for control, code in reversed(self._codes()):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def state_after(self, roles: Column, state: Column) -> Column:
        """Run the machine over an array of roles. States go by their place in ``states``; -1 is rejection."""

        def move(current: Column, role: Column) -> Column:
            targets = [
                F.when(
                    (current == self.states.index(source)) & (role == speaker),
                    self.states.index(target),
                )
                for source, moves in self.transitions.items()
                for speaker, target in moves.items()
            ]
            return F.coalesce(*targets, F.lit(_REJECT_STATE))

        return F.aggregate(roles, state, move)

    def segments(self, turn: Column) -> Column:
        """The ``text`` and ``loss`` flag of each segment of a struct of ``role`` and ``text``."""
        learned = turn["role"].isin(*self.loss_roles)
        header = F.concat(
            F.lit(self.turn_start),
            self.escaped(turn["role"], is_role=True),
            F.lit(self.role_end),
        )
        parts = [
            (header, F.lit(False)),
            (self.escaped(turn["text"]), learned),
            (F.lit(self.turn_end), learned & self.loss_on_end),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation: the exact inverse of formatting."""

        def read(turn: Column) -> Column:
            halves = F.split(turn, re.escape(self.role_end), 2)
            return F.struct(
                self.unescaped(halves[0]).alias("role"),
                self.unescaped(halves[1]).alias("text"),
            )

        between = self.turn_end + self.separator + self.turn_start
        enclosed = F.concat(
            F.lit(self.turn_end + self.separator), formatted, F.lit(self.turn_start)
        )
        return F.transform(
            F.array_remove(F.split(enclosed, re.escape(between)), ""), read
        )

    def _codes(self) -> list[tuple[str, str]]:
        controls = (self.escape, self.turn_start, self.turn_end, self.role_end)
        return [
            (control, f"{self.escape}{digit}") for digit, control in enumerate(controls)
        ]


def format_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per segment: ``conv_id``, ``segment_no`` from 0, ``text``, ``loss`` and the conversation's ``is_valid``.

    An invalid conversation is formatted like any other, so that the caller decides what to do with it. Rows are
    taken by ``turn``, nulls first, and ties by role and text; repeated rows are repeated turns. A null role or text
    is empty, and long texts stay whole. Rows without a ``conv_id`` form one conversation. Other input columns are
    ignored, and an empty table gives an empty result.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sliced = with_slices(rows, ["conv_id"], ["turn", "role"])
    slices = _collect_sorted_turns(sliced, "turn", "role", "text")
    # One row per slice of a hot conversation: at most twice MAX_SLICES, whatever the size of the data.
    chained = F.broadcast(
        _compute_slice_offsets_and_state(
            sliced.filter(F.col(SLICE_COLUMN).isNotNull()), template
        )
    )

    own_slice = F.col("conv_id").eqNullSafe(F.col("hot_id")) & (
        F.col(SLICE_COLUMN) == F.col("hot_slice")
    )
    last_state = F.coalesce(
        "last_state", template.state_after(F.col("turns.role"), F.lit(0))
    )
    is_valid = last_state.isin(
        [template.states.index(state) for state in template.accepting]
    )
    segment_no = F.zeroifnull("turns_before") * _SEGMENTS_PER_TURN + F.col("place")
    return (
        slices.join(chained, own_slice, "left")
        .withColumn("is_valid", is_valid)
        .select(
            "*",
            F.posexplode(F.flatten(F.transform("turns", template.segments))).alias(
                "place", "segment"
            ),
        )
        .select("conv_id", segment_no.alias("segment_no"), "segment.*", "is_valid")
    )


def join_segments(segments: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the whole ``text``, the ``loss_text`` under the mask, and ``is_valid``.

    This is for conversations that each fit into one value. The segments themselves have no such limit.
    """
    parts = F.col("parts")
    return (
        segments.groupBy("conv_id", "is_valid")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment_no", "text", "loss"))).alias(
                "parts"
            )
        )
        .select(
            "conv_id",
            F.concat_ws("", parts["text"]).alias("text"),
            F.concat_ws("", F.filter(parts, lambda part: part["loss"])["text"]).alias(
                "loss_text"
            ),
            "is_valid",
        )
    )


def _collect_sorted_turns(sliced: DataFrame, *fields: str) -> DataFrame:
    return sliced.groupBy("conv_id", SLICE_COLUMN).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    )


def _compute_slice_offsets_and_state(
    hot: DataFrame, template: ChatTemplate
) -> DataFrame:
    """For each slice, the number of turns before it and the state in which its whole conversation ends."""
    every_state = F.sequence(F.lit(0), F.lit(len(template.states) - 1))
    moves = F.transform(
        every_state, lambda state: template.state_after(F.col("turns.role"), state)
    )
    earlier = (
        Window.partitionBy("conv_id")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = F.struct(F.col(SLICE_COLUMN).alias("hot_slice"), "turns_before", "moves")
    last_state = F.aggregate(
        "slices.moves",
        F.lit(0),
        lambda state, to: F.coalesce(F.get(to, state), F.lit(_REJECT_STATE)),
    )
    return (
        _collect_sorted_turns(hot, "turn", "role")
        .select(
            "conv_id",
            SLICE_COLUMN,
            F.size("turns").alias("n_turns"),
            moves.alias("moves"),
        )
        .withColumn("turns_before", F.sum("n_turns").over(earlier))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(summary)).alias("slices"))
        .withColumn("last_state", last_state)
        .select(F.col("conv_id").alias("hot_id"), "last_state", F.inline("slices"))
        .drop("moves")
    )
