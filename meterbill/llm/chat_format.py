"""Format conversations with a template that is only called, never looked into, and find what each turn adds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A template renders (role, text) turns; with ``open_end`` it stops where the last turn's text does.
Template = Callable[[list[tuple[str, str]], bool], str]

#: Turns rendered in front of a new one by a local template, to which a longer history makes no difference.
CONTEXT_TURNS = 8

START, END = "<|im_start|>", "<|im_end|>"
# Between a mark's "<" and "|" stands one backslash more than in the text, so no text contains a mark.
_TO_ESCAPE, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: list[tuple[str, str]], open_end: bool = False) -> str:
    """The default template: a start mark, the role, a line break, the escaped text, an end mark."""
    whole = "".join(f"{START}{escape(role)}\n{escape(text)}{END}\n" for role, text in turns)
    return whole[: -len(END) - 1] if open_end and turns else whole


class TurnLocator:
    """Finds each turn's span by rendering the conversation with one turn more and comparing with the output before."""

    def __init__(self, template: Template, local: bool = False) -> None:
        self._template, self._turns, self._output, self._local = template, [], template([], False), local

    def add(self, role: str, text: str) -> tuple[str, int, int] | None:
        """What the turn adds to the output, and where its text starts and ends in that.

        None if the template changes what it rendered for the turns before. Only the
        whole history shows that, so every turn is rendered with it. For a template
        declared ``local`` the history is cut to its last turns, which keeps the work
        for a turn constant; one for which that once gives another span gets the
        whole history from then on.
        """
        found = self._span(self._turns, self._output, role, text)
        self._turns.append((role, text))
        if found is None:
            self._output = self._template(self._turns, False)
            return None
        self._output += found[0]
        if self._local and len(self._turns) > 2 * CONTEXT_TURNS:
            short = self._turns[-CONTEXT_TURNS - 1 : -1]
            before = self._template(short, False)
            if self._span(short, before, role, text) == found:
                self._turns, self._output = [*short, (role, text)], before + found[0]
            else:
                self._local = False
        return found

    def _span(self, turns: list[tuple[str, str]], before: str, role: str, text: str) -> tuple[str, int, int] | None:
        empty = self._template([*turns, (role, "")], True)
        filled = self._template([*turns, (role, text)], True)
        closed = self._template([*turns, (role, text)], False)
        if empty.startswith(before) and filled.startswith(empty) and closed.startswith(filled):
            return closed[len(before) :], len(empty) - len(before), len(filled) - len(before)
        return None


SPANS = "number long, role string, piece string, text_start long, text_end long, in_loss boolean, rewrites_history boolean"


def _format(template: Template, local: bool, loss_roles: frozenset[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, locator, number = object(), None, 0
        for batch in batches:
            rows = []
            for conversation, role, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if conversation != now:
                    now, locator, number = conversation, TurnLocator(template, local), 0
                found = locator.add(role, text)
                rows.append((number, role, *(found or (None, None, None)), found is not None and role in loss_roles, found is None))
                number += 1
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))], ["conversation", *(x.split()[0] for x in SPANS.split(", "))])

    return run


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: tuple[str, ...] = ("assistant",),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    local: bool = False,
) -> DataFrame:
    """Render conversations turn by turn: one row per turn, in order, in a conversation's partition.

    ``piece`` is what the turn adds to the output, so a conversation's pieces one
    after the other are its formatted text. ``text_start`` and ``text_end`` bound the
    turn's own text in the piece; it counts for the loss if ``in_loss``. If a template
    changes earlier output at a turn, that turn has no piece and
    ``rewrites_history`` is set.

    Set ``local`` if what the template renders for a turn never depends on turns far
    before it and never changes them, as with the default template. Tasks then hold
    a few turns at a time, however long a conversation is; otherwise they hold a
    conversation, and render all of it for each of its turns. Null roles and
    texts are empty; a null turn number comes first; turns with equal numbers are
    ordered by role (user, system and tool before assistant) and text. Rows without
    a conversation id make up one conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_column).alias("conversation"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    kind = rows.schema["conversation"].dataType.simpleString()
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", F.desc("role"), "text").drop("turn")
    return ordered.mapInArrow(_format(template, local or template is marked_turns, frozenset(loss_roles)), f"conversation {kind}, {SPANS}")


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state: list | None = None
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def ended(states: list[list], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*((c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in states), strict=True) if states else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, [kind, *kinds], strict=True)], ["conversation", *(x.split()[0] for x in DIGESTS.split(", "))])

    for batch in batches:
        done, kind = [], batch.schema.field(0).type
        for conversation, piece, start, end, in_loss in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if state is None or conversation != state[0]:
                if state:
                    done.append(state)
                state = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            if not (piece or "").startswith(START) or not piece.endswith(f"{END}\n"):
                raise ValueError(f"conversation {conversation} isn't formatted with turn marks")
            role, _, text = piece[len(START) : -len(END) - 1].partition("\n")
            state[1] += 1
            state[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            if in_loss:
                masked = unescape(piece[start:end])
                state[3] += len(masked)
                state[4].update(masked.encode())
            state[5] += len(piece)
        yield ended(done, kind)
    if state:
        yield ended([state], kind)


def digest_conversations(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read conversations back from the output of ``format_conversations`` with its default template, and digest them.

    Returns ``<id_column>, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. The first digest covers role, line break, text, line break of
    every turn, the second all text that counts for the loss, both unescaped. Roles
    must not hold line breaks. Rows are used in the order in which they come.
    """
    kind = formatted.schema["conversation"].dataType.simpleString()
    pieces = formatted.select("conversation", "piece", "text_start", "text_end", "in_loss")
    return pieces.mapInArrow(_digest, f"conversation {kind}, {DIGESTS}").withColumnRenamed("conversation", id_column)
