"""Format conversations into training windows within a token budget.

Windows are split on turn boundaries using prefix sums of per-turn token counts. Each window after
the first starts with context: the conversation's system turn and limited history. The loss mask
covers only the assistant turns that are new in a window, so each is trained on exactly once.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm import chat_template
from ordermill.llm.chat_template import TOKENS_AROUND_TURN, Turn
from ordermill.llm.frames import store
from ordermill.operators.joins import lookup
from ordermill.operators.sequences import RunningSum, SlicedWindow

TokenCounter = Callable[[str], int]

_DEFAULT_TOKENIZER = "piece_bpe_32k.model"
_ROWS_PER_BATCH = 256
_MAX_BUFFERED_WINDOWS = 256
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_WINDOW_SCHEMA = (
    "first_turn: long, next_turn: long, context_turns: int, n_tokens: long, text: string, "
    "loss_mask: array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "n_turns: long, turns_sha256: binary, loss_chars: long, loss_sha256: binary, "
    "formatted_chars: long"
)


class SentencePieceCounter:
    """Token counter backed by a SentencePiece model, which is serialized to tasks as bytes."""

    def __init__(self, model_file: str | Path | None = None) -> None:
        """Load ``model_file``, defaulting to the 32k BPE model in ``TOKENIZER_DIR``."""
        path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER))
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=path.read_bytes()
        )

    def __call__(self, text: str) -> int:
        return len(self._model.encode(text))


@dataclass(frozen=True)
class WindowSettings:
    """Settings for splitting conversations into windows.

    Attributes:
        max_tokens: Token budget per window, including context and template markers.
        history_turns, history_tokens: Upper limits on the history repeated as context.
        section_turns: Longer conversations are distributed across tasks in sections of this many
            turns. Each section starts a new window with the usual context.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "history_turns must be 0 or more, and less than section_turns"
            )


def format_conversations(
    conversations: DataFrame,
    count_tokens: TokenCounter,
    settings: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows.

    Rows are ordered by turn (nulls last), then by role and text. A null role or text is treated
    as empty, duplicate rows are separate turns, and rows with a null ID form one conversation.
    Only a first turn with the system role counts as the system turn. Turns are never split: an
    oversized turn produces a window that exceeds the budget. Other columns are ignored, and empty
    input produces no windows.

    Returns:
        One row per window: ``conv_id``, ``first_turn`` (zero-based index of its first new turn),
        ``next_turn`` (the next window's ``first_turn``, null for the last window),
        ``context_turns`` (number of turns before the new ones), ``n_tokens``, the formatted
        ``text``, and ``loss_mask`` (code point ranges in ``text``).
    """
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in Turn._fields
        ),
    )
    sections = (
        _assign_sections(turns, settings)
        .repartition("conversation", "section")
        .groupBy("conversation", "section")
        .agg(
            sort_array(collect_list(struct("new", *_TURN_SORT_COLUMNS))).alias("turns"),
            F.max("closing").alias("closing"),
        )
    )
    return _map_rows(
        sections.select("conversation.conv_id", "section", "closing", "turns"),
        partial(_build_windows, count_tokens=count_tokens, settings=settings),
        _WINDOW_SCHEMA,
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute a digest of each conversation's windows to verify that formatting was lossless.

    A conversation whose windows are contiguous and ordered is digested map-side. Only the other
    windows are shuffled. Hashing is sequential, so each conversation streams through one task.

    Returns:
        ``conv_id``; ``n_turns`` and ``turns_sha256`` over each new turn's role and text, each
        followed by a newline; ``loss_chars`` and ``loss_sha256`` over the unescaped text covered
        by the loss masks; and ``formatted_chars``, the total length of all windows.
    """
    parts = _map_rows(
        windows,
        _digest_before_shuffle,
        f"digest: struct<{_DIGEST_SCHEMA}>, {_WINDOW_SCHEMA}",
    )
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn")
    digests = _map_rows(parts, _digest_after_shuffle, _DIGEST_SCHEMA)
    return digests.withColumns(
        {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def _assign_sections(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Assign each turn to a ``section`` and replicate it to sections that need it as context.

    ``new`` is true in the turn's own section. ``closing`` marks a conversation's last section.
    """
    section_size = settings.section_turns
    long_conversations = (
        turns.groupBy("conversation").count().where(col("count") > section_size)
    )
    turns = lookup(
        turns, long_conversations, ["conversation"], spread_by=["turn", "text"]
    )
    short_df = turns.where(col("count").isNull())
    short_df = short_df.withColumns({"section": lit(0).cast("long"), "new": lit(True)})

    # Any tiebreaker can distribute duplicate rows, provided it is materialized for stable retries.
    long_df = turns.where(col("count").isNotNull())
    long_df = store(long_df.withColumn("tie", monotonically_increasing_id()))
    long_df = (
        SlicedWindow.of(long_df, ["conversation"], *_TURN_SORT_COLUMNS, "tie")
        .scan(rank=RunningSum(lit(1)))
        .rows
    )
    turn_index = col("rank") - 1
    last_section = floor((col("count") - 1) / section_size)
    turn_section = floor(turn_index / section_size)
    is_system = (turn_index == 0) & (col("role") == "system")
    last_history_section = least(
        floor((turn_index + settings.history_turns) / section_size), last_section
    )
    sections = sequence(
        turn_section, when(is_system, last_section).otherwise(last_history_section)
    )
    long_df = long_df.withColumn("section", explode(sections))
    long_df = long_df.withColumn("new", col("section") == turn_section)
    is_last_section = coalesce(col("section") == last_section, lit(True))
    return short_df.unionByName(long_df.drop("tie", "rank")).withColumn(
        "closing", is_last_section
    )


def _build_windows(
    sections: Iterable[dict], count_tokens: TokenCounter, settings: WindowSettings
) -> Iterator[tuple]:
    for section in sections:
        turns = [
            chat_template.escape(Turn(row["role"], row["text"]))
            for row in section["turns"]
        ]
        token_counts = [
            TOKENS_AROUND_TURN + sum(map(count_tokens, turn)) for turn in turns
        ]
        n_context = sum(not row["new"] for row in section["turns"])
        has_first_turn = section["section"] == 0 or n_context > settings.history_turns
        n_system = int(has_first_turn and turns[0].role == "system")
        offset = section["section"] * settings.section_turns - n_context
        for context_indices, new_indices in _spans(
            token_counts, n_context, n_system, settings
        ):
            window_indices = [*context_indices, *new_indices]
            text, text_spans = chat_template.render([turns[i] for i in window_indices])
            new_spans = zip(new_indices, text_spans[len(context_indices) :])
            yield (
                section["conv_id"],
                offset + new_indices.start,
                (
                    None
                    if section["closing"] and new_indices.stop == len(turns)
                    else offset + new_indices.stop
                ),
                len(context_indices),
                sum(token_counts[i] for i in window_indices),
                text,
                [span for i, span in new_spans if turns[i].role == "assistant"],
            )


def _spans(
    token_counts: list[int], start: int, n_system: int, settings: WindowSettings
) -> Iterator[tuple[list[int], range]]:
    """Yield the context and new turn indices of each window, beginning at ``start``.

    ``n_system`` is 1 if turn 0 is the system turn, otherwise 0.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        n_pinned = min(n_system, start)
        budget = settings.max_tokens - prefix_sums[n_pinned]
        history_budget = min(settings.history_tokens, budget - token_counts[start])
        min_history_start = max(start - settings.history_turns, n_pinned)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        stop = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + budget) - 1,
            start + 1,
        )
        yield [*range(n_pinned), *range(history_start, start)], range(start, stop)
        start = stop


def _digest_before_shuffle(windows: Iterable[dict]) -> Iterator[dict]:
    """Yield a ``digest`` per complete, ordered conversation and pass other windows through."""
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        buffered = list(islice(group, _MAX_BUFFERED_WINDOWS))
        starts, stops = zip(*map(itemgetter("first_turn", "next_turn"), buffered))
        if (*starts, None) == (0, *stops):
            yield {"conv_id": conv_id, "digest": _compute_digest(buffered)}
            buffered = []
        yield from chain(buffered, group)


def _digest_after_shuffle(parts: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, digest), group in groupby(parts, itemgetter("conv_id", "digest")):
        yield {"conv_id": conv_id, **(digest or _compute_digest(group))}


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for window in windows:
        formatted_chars += len(window["text"])
        for role, text in chat_template.parse(window["text"])[
            window["context_turns"] :
        ]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_mask"]:
            text = chat_template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.digest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.digest(),
        "formatted_chars": formatted_chars,
    }


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterable[dict]], Iterator[tuple | dict]],
    fields_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``func``.

    ``func`` must yield rows with ``conv_id`` followed by the fields in ``fields_ddl``.
    """
    id_type = df.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"struct<conv_id: {id_type}, {fields_ddl}>")
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_batches, schema)
