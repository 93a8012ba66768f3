"""Rebuild conversations from their event log and format them for training.

A chat service logs what happens, not what results: an answer arrives as streamed
pieces, a typing error is edited later, an answer is generated anew. The log is
dealt out by conversation and sorted by message and sequence number; one pass then
folds the events of each message into its final text and formats it. A task holds one
message at a time, so a conversation may have any number of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an event does to the text of its message. Events of any other kind are ignored.
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"
_CHARS_HELD = 1 << 22


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``start``, the role, a line feed, the text, ``end``.

    Control strings (``start``, ``end`` and ``others``, those of other models) never
    stand inside a text: one that does gets a backslash after its first character, and
    one that already has backslashes there gets one more, so the text can be restored.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    others: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    @cached_property
    def _controls(self) -> tuple[re.Pattern[str], re.Pattern[str]]:
        """Where a control string begins, as it is and when escaped."""
        words = sorted({self.start.strip(), self.end.strip(), *self.others})
        firsts = sorted({w[0] for w in words})
        if any(len(w) < 2 or w[1] == "\\" or set(w[1:]) & set(firsts) for w in words):
            raise ValueError("a control string may not hold the first character of any further on")
        tails = {f: "|".join(re.escape(w[1:]) for w in words if w[0] == f) for f in firsts}
        return tuple(
            re.compile("|".join(rf"{re.escape(f)}{slash}(?=\\*(?:{tail}))" for f, tail in tails.items())) for slash in ("", r"\\")
        )

    def escape(self, text: str) -> str:
        return self._controls[0].sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._controls[1].sub(lambda m: m[0][:-1], text)

    def turn(self, role: str, text: str) -> tuple[str, int, int]:
        """A formatted turn, and where in it the text begins and ends."""
        head = self.start + self.escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
        body = self.escape(text)
        return head + body + self.end, len(head), len(head) + len(body)

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The (role, text) of every turn in a formatted string."""
        for turn in formatted.split(self.start)[1:]:
            role, _, text = turn.removesuffix(self.end).partition("\n")
            yield self.unescape(role.replace("%0A", "\n").replace("%25", "%")), self.unescape(text)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches that hold a bounded amount of the text in column ``text``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text] or "") + 100
        if size > _CHARS_HELD:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)


def folded(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages ``(conversation, role, text)`` from sorted events ``(conversation, kind, role, text, *message)``."""
    now, role, pieces = None, None, None
    for conversation, kind, said_by, text, *message in events:
        if now != (conversation, message):
            if pieces is not None:
                yield now[0], role or "", "".join(pieces)
            now, role, pieces = (conversation, message), None, None
        if kind not in (OPEN, DELTA, EDIT, REGENERATE):
            continue
        role = role if said_by is None else said_by
        if kind != DELTA or pieces is None:
            pieces = []
        pieces.append(text or "")
    if pieces is not None:
        yield now[0], role or "", "".join(pieces)


_FORMATTED = pa.schema(
    [("id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
)


def format_chats(
    events: DataFrame,
    message_cols: Sequence[str] = ("message",),
    template: Template = Template(),
    learned: str = "assistant",
    conversation_col: str = "conversation",
    sequence_col: str = "sequence",
) -> DataFrame:
    """Format every conversation of an event log, one row a turn.

    ``events`` has the conversation, the message, a sequence number, ``kind``, ``role``
    and ``text``. Messages follow each other in the order of ``message_cols``, the
    events of one in that of their sequence number: ``open`` begins the message,
    ``delta`` adds to its text, ``edit`` replaces the text, and ``regenerate`` discards
    it, so that what follows is written anew.

    Returns the conversation, ``part`` (from 0), ``formatted``, and ``loss_start`` and
    ``loss_end``, which bound the characters of ``formatted`` that a model learns: the
    texts of the role ``learned``, none in other turns (0, 0). The parts of a
    conversation joined in order are its training text. Rows come sorted by
    conversation and part within each partition.

    A NULL text counts as empty, a NULL role leaves the role as it was (empty if none
    is given), NULL conversations are one conversation, and NULL numbers sort first.
    Events that repeat a sequence number apply in any order. A message without a known
    event is no turn, an empty log gives an empty result, and other columns of
    ``events`` are not looked at.
    """
    order = [f"m{i}" for i in range(len(message_cols))]
    log = events.select(
        F.col(conversation_col).cast("long").alias("id"),
        *[F.col(c).cast("string").alias(c) for c in ("kind", "role", "text")],
        *[F.col(c).alias(m) for c, m in zip(message_cols, order)],
        F.col(sequence_col).alias("s"),
    )

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            now, part = object(), 0
            for conversation, role, text in folded(_rows(batches)):
                now, part = conversation, part + 1 if conversation == now else 0
                formatted, start, end = template.turn(role, text)
                yield conversation, part, formatted, *((start, end) if role == learned else (0, 0))

        yield from _batches(turns(), _FORMATTED, 2)

    sorted_log = log.repartition("id").sortWithinPartitions("id", *order, "s").drop("s")
    found = sorted_log.mapInArrow(rendered, "id long, part long, formatted string, loss_start long, loss_end long")
    return found.withColumnRenamed("id", conversation_col)


_DIGESTS = pa.schema(
    [
        ("id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def chat_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back and digest them, one row a conversation.

    ``formatted`` is the result of ``format_chats`` in the order in which that returns
    it. Returns the conversation, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text, line feed for each turn), ``loss_chars`` and ``loss_sha256`` (length and
    digest of the text that a model learns, as it was before escaping) and
    ``formatted_chars``. Texts are added to the digests part by part.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            now, n = None, None
            for conversation, part, text, start, end in _rows(batches):
                if n is None or conversation != now:
                    if n is not None:
                        yield now, n[0], turns.hexdigest(), n[1], loss.hexdigest(), n[2]
                    now, n, turns, loss = conversation, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, said in template.read(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n[0] += 1
                learned = template.unescape(text[start:end])
                loss.update(learned.encode())
                n[1] += len(learned)
                n[2] += len(text)
            if n is not None:
                yield now, n[0], turns.hexdigest(), n[1], loss.hexdigest(), n[2]

        yield from _batches(conversations(), _DIGESTS, 2)

    schema = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    conversation_col = formatted.columns[0]
    return formatted.mapInArrow(digests, schema).withColumnRenamed("id", conversation_col)
