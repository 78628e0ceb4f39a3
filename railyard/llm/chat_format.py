"""Formats conversations for training by a declarative template and a finite-state machine over roles.

The template names the strings that mark turns, the roles whose texts are
learned, and which role may follow which.  Control strings inside a text are
escaped reversibly, so no text can pretend to be a turn, and the formatted
string can be read back exactly.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.spans import digest
from railyard.llm.tables import annotate

#: Role and text of each turn.
Turns = list[tuple[str, str]]


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written.

    A turn is `turn_start`, role, `text_start`, text, `turn_end`.  `follows`
    maps each role to the roles that may come next; "" stands for the start.
    `controls` are further strings that tokenizers may read as control tokens.
    No control string may hold its own or another's first character again.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )

    def __post_init__(self):
        firsts = {control[0] for control in self.all_controls()}
        if any(firsts & {*control[1:]} or "\\" in control or len(control) < 2 for control in self.all_controls()):
            raise ValueError("a control string holds a first character of one, or a backslash, or is too short")

    def all_controls(self) -> tuple[str, ...]:
        """All strings that must not occur in a text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.controls)

    def pattern(self, slashes: str) -> re.Pattern:
        """A control string with `slashes` backslashes after its first character."""
        return re.compile("|".join(f"(?<={re.escape(c[0])}){slashes}(?={re.escape(c[1:])})" for c in self.all_controls()))


class ChatFormatter:
    """Writes conversations by a template and reads them back."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self._plain = template.pattern(r"\\*")
        self._escaped = template.pattern(r"\\+")
        self._follows = {role: frozenset(after) for role, after in template.follows}
        self._turn = re.compile(
            f"{re.escape(template.turn_start)}(.*?){re.escape(template.text_start)}(.*?){re.escape(template.turn_end)}", re.DOTALL
        )

    def escape(self, text: str) -> str:
        """Put one more backslash after the first character of each control string, escaped or not."""
        return self._plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._escaped.sub(lambda m: m[0][1:], text)

    def first_fault(self, roles: list[str]) -> int | None:
        """Number of the first turn whose role may not come there; None if the order is right.

        A conversation must end in a learned role to be of use, so one that
        does not has its fault just past its last turn.
        """
        state = ""
        for number, role in enumerate(roles):
            if role not in self._follows.get(state, ()):
                return number
            state = role
        return None if state in self.template.learned else len(roles)

    def segments(self, turns: Turns) -> list[tuple[str, bool]]:
        """Text segments with their loss flags; only texts of learned roles have one."""
        found: list[tuple[str, bool]] = []
        for role, text in turns:
            found.append((self.template.turn_start + self.escape(role) + self.template.text_start, False))
            found.append((self.escape(text), role in self.template.learned))
            found.append((self.template.turn_end, False))
        return found

    def read(self, formatted: str) -> Turns:
        """The turns of a formatted conversation."""
        return [(self.unescape(m[1]), self.unescape(m[2])) for m in self._turn.finditer(formatted)]


def collect_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order.

    A missing role or text counts as empty.  Rows without a turn number come
    first; rows with equal numbers stand by role, then text; repeated rows all
    count.  One conversation is one training example, so it must fit in a row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_conversations(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format each conversation: segments with loss flags, and the first turn that breaks the role order.

    `first_fault` is null for a valid order.  Conversations with a fault are
    formatted all the same; drop them by that column.
    """

    def start():
        formatter = ChatFormatter(template)

        def work(rows: list[str]) -> list[tuple]:
            found = []
            for row in rows:
                turns = _unpack(row)
                segments = [{"text": text, "loss": loss} for text, loss in formatter.segments(turns)]
                found.append((segments, formatter.first_fault([role for role, _ in turns])))
            return found

        return work

    packed = collect_turns(messages).withColumn("packed", F.to_json(F.struct(F.col("turns.role").alias("role"), F.col("turns.text").alias("text"))))
    schema = "segments array<struct<text: string, loss: boolean>>, first_fault int"
    return annotate(packed.select("conv_id", "packed"), "packed", schema, start).drop("packed")


def _unpack(row: str) -> list[tuple[str, str]]:
    turns = json.loads(row)
    return list(zip(turns["role"], turns["text"], strict=True))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digest formatted conversations from their segments alone.

    Per conversation: turns, digest of roles and texts, length and digest of
    the unescaped text under the loss mask, and length of the formatted text.
    """

    def start():
        formatter = ChatFormatter(template)

        def work(rows: list[str]) -> list[tuple]:
            found = []
            for row in rows:
                data = json.loads(row)
                whole = "".join(data["text"])
                turns = formatter.read(whole)
                learned = "".join(formatter.unescape(text) for text, loss in zip(data["text"], data["loss"], strict=True) if loss)
                written = "".join(f"{role}\n{text}\n" for role, text in turns)
                found.append((len(turns), digest(written), len(learned), digest(learned), len(whole)))
            return found

        return work

    packed = formatted.withColumn("packed", F.to_json(F.struct(F.col("segments.text").alias("text"), F.col("segments.loss").alias("loss"))))
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return annotate(packed.select("conv_id", "first_fault", "packed"), "packed", schema, start).drop("packed")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format all conversations with the default template and digest what can be read back."""
    return read_back(format_conversations(messages)).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", F.col("first_fault").isNull().alias("valid_order")
    )
