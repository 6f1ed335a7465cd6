"""Format conversations with any chat template and locate each turn in the output.

A template is treated as a black-box function from turns to text. Successively longer prefixes of a
conversation are rendered, and the difference between consecutive renderings is the new turn. Re-rendering a
prefix with a probe character in place of the turn's text gives the text offsets for the loss mask. If a
rendering does not start with the previous one, the template rewrites history.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.ordered import ordered_groups
from tablegate.llm.columns import text_or_empty
from tablegate.llm.tasks import Columns, map_batches, map_records

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

# Private-use characters. With three, at least one differs from both the first and last character of any text.
PROBE_CHARS = [chr(0xE000 + i) for i in range(3)]

LAST_TURN = 2**63 - 1

SPANS_TYPE = "array<struct<role:string, start:int, end:int, text_start:int, text_end:int, in_loss:boolean>>"
PARTS_SCHEMA = f"part long, text string, spans {SPANS_TYPE}, rewrites_history boolean, is_full boolean"
DIGESTS_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "rewrites_history boolean"
)


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a rendered turn and of its text, in code points (zero-based, end-exclusive)."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    text: str
    spans: list[Span]
    rewrites_history: bool


Template = Callable[[Sequence[Turn]], str]


def chatml(turns: Sequence[Turn]) -> str:
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns)


def escape_chatml(turn: Turn) -> Turn:
    """Backslash-escape ``<|`` to prevent control token injection, and escape newlines in the role."""
    role, text = (value.replace("\\", "\\\\").replace("<|", "<\\|") for value in turn)
    return Turn(role.replace("\n", "\\n"), text)


def unescape_chatml(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_chatml(formatted: str) -> list[Turn]:
    return [
        Turn(*map(unescape_chatml, groups)) for groups in CHATML_TURN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    escape: Callable[[Turn], Turn] = escape_chatml,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 64,
    turnwise: bool = False,
) -> DataFrame:
    """Format rows with ``conv_id``, ``turn``, ``role`` and ``text``, and build a loss mask for ``loss_roles``.

    Returns ``conv_id``, ``part``, the formatted ``text``, the ``spans`` of its turns and ``rewrites_history``.
    A template may number turns, add a preamble or rewrite history, so each conversation is rendered in full
    by a single task, as part 0. The running time is quadratic in the number of turns.

    ChatML renders each turn independently; set ``turnwise`` if a custom template does too. In that case, a
    conversation is split into consecutive parts of at most ``part_turns`` turns, which bounds what a task holds
    in memory. The parts concatenate to the full text, and only a part with ``is_full`` set can be followed by
    another. Texts are shuffled once, or twice if their conversation is split and too large for one task.

    A null role or text is treated as empty. Ties on turn number are broken by role and text, null turn numbers
    sort last, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    normalised_df = turns.select(
        "conv_id",
        F.concat_ws(":", F.lit("id"), F.col("conv_id").cast("string")).alias("key"),
        F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn"),
        *[text_or_empty(name).alias(name) for name in Turn._fields],
    )
    order_cols = [F.col(name) for name in ("turn", *Turn._fields)]
    if turnwise or template is chatml:
        groups = ordered_groups(normalised_df, ["key"], order_cols)
        is_oversized = F.lit(False) if groups.is_cut is None else groups.is_cut
        row_number = (
            F.row_number()
            .over(Window.partitionBy("conv_id").orderBy(*order_cols))
            .cast("long")
        )
        regular_df = normalised_df.where(~is_oversized).withColumn("number", row_number)
        oversized_df = groups.where(is_oversized).with_row_number("number").rows
        parts_df = _collect_parts(regular_df, part_turns).union(
            _collect_parts(oversized_df, part_turns)
        )
    else:
        conversations_df = normalised_df.groupBy("conv_id").agg(
            F.sort_array(F.collect_list(F.struct(*order_cols))).alias("turns")
        )
        parts_df = conversations_df.withColumns(
            {"part": F.lit(0), "is_full": F.lit(False)}
        )
    schema = f"conv_id {_id_type(turns)}, {PARTS_SCHEMA}"
    return map_records(
        parts_df, partial(_format_part, template, escape, set(loss_roles)), schema
    )


def locate_turns(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render turns and locate each one in the output by comparing renderings.

    If the template rewrites history, prefix offsets do not apply to the final text. Each turn is then probed
    within the full conversation, and its span covers only its text, which is empty if the template drops it.
    """
    previous, spans, rewrites_history = "", [], False
    for count in range(1, len(turns) + 1):
        current = template(turns[:count])
        rewrites_history = rewrites_history or not current.startswith(previous)
        if not rewrites_history:
            spans.append(
                Span(
                    len(previous),
                    len(current),
                    *_probe_turn_span(template, turns[:count], count - 1, current),
                )
            )
        previous = current
    if rewrites_history:
        spans = [
            Span(*_probe_turn_span(template, turns, turn_idx, previous) * 2)
            for turn_idx in range(len(turns))
        ]
    return Rendering(previous, spans, rewrites_history)


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse ChatML output and compute per-conversation checksums and counts for validation against the source.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text selected by the loss mask. Single-part conversations are hashed
    map-side. Only the texts of longer ones are shuffled, and their parts are hashed incrementally.
    """
    schema = f"conv_id {_id_type(formatted_df)}, {PARTS_SCHEMA}, digest struct<{DIGESTS_SCHEMA}>"
    prehashed_df = map_records(formatted_df, _digest_if_complete, schema)
    sorted_df = prehashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_batches(
        sorted_df,
        _digest_batches,
        f"conv_id {_id_type(formatted_df)}, {DIGESTS_SCHEMA}",
    )


def _id_type(df: DataFrame) -> str:
    return df.select("conv_id").dtypes[0][1]


def _collect_parts(numbered_df: DataFrame, part_turns: int) -> DataFrame:
    parts = numbered_df.groupBy(
        "conv_id", F.floor((F.col("number") - 1) / part_turns).alias("part")
    )
    turns = F.sort_array(F.collect_list(F.struct("number", *Turn._fields)))
    return parts.agg(
        turns.alias("turns"), (F.count("*") == part_turns).alias("is_full")
    )


def _format_part(
    template: Template, escape: Callable[[Turn], Turn], loss_roles: set[str], part: dict
) -> dict:
    turns = [Turn(turn["role"], turn["text"]) for turn in part["turns"]]
    rendering = locate_turns(template, [escape(turn) for turn in turns])
    spans = [
        (role, *span, role in loss_roles)
        for (role, _), span in zip(turns, rendering.spans, strict=True)
    ]
    return part | rendering._asdict() | {"spans": spans}


def _probe_turn_span(
    template: Template, turns: Sequence[Turn], turn_idx: int, rendered: str
) -> tuple[int, int]:
    """Return the range of ``rendered`` that changes when one turn's text is replaced with a probe."""
    role, text = turns[turn_idx]
    probe = next(char for char in PROBE_CHARS if char not in text[:1] + text[-1:])
    probed = template([*turns[:turn_idx], Turn(role, probe), *turns[turn_idx + 1 :]])
    start = _common_prefix_length(rendered, probed)
    return start, len(rendered) - _common_prefix_length(
        rendered[start:][::-1], probed[start:][::-1]
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(1, len(left) + 1),
        True,
        key=lambda length: not right.startswith(left[:length]),
    )


def _digest_if_complete(part: dict) -> dict:
    part = part | {"digest": None}
    if part["part"] > 0 or part["is_full"]:
        return part
    return part | {"text": None, "spans": None, "digest": _digest([part])}


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        {"conv_id": conv_id} | _digest(group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, 1024)):
        yield {name: [digest[name] for digest in chunk] for name in chunk[0]}


def _digest(parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        if part["digest"]:
            return part["digest"]
        turns = parse_chatml(part["text"])
        loss_segments = [
            part["text"][span["text_start"] : span["text_end"]]
            for span in part["spans"]
            if span["in_loss"]
        ]
        loss_text = "".join(map(unescape_chatml, loss_segments))
        turns_hasher.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_hasher.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
        totals["rewrites_history"] |= part["rewrites_history"]
    return totals | {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
