"""Tests for chat windowing. All conversations, including turn injection attempts, are synthetic."""

import hashlib
import random
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.chat import (
    SentencePieceCounter,
    WindowSettings,
    format_conversations,
    compute_conversation_digests,
)
from ordermill.llm.chat_template import Turn, escape, parse, render
from ordermill.storage.scratch import materialize
from tests.building import collect_sorted, table
from tests.llm.corpus import sorted_rows, random_text, with_colliding_columns

SPECIAL_TOKEN_LISTS = st.lists(
    st.sampled_from([*"<|>\\\n%é", "im_end", "<|im_end|>\n", "<|im_start|>"])
)


def make_conversations(spark, rows):
    return with_colliding_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows):
    ordered_rows = sorted_rows(
        (conv, turn is None, turn, role or "", text or "")
        for conv, turn, role, text in rows
    )
    for conv_id, conv_rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [row[3:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(target_text), sha256(
            target_text
        )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Turn, SPECIAL_TOKEN_LISTS.map("".join), SPECIAL_TOKEN_LISTS.map("".join)
        )
    )
)
def test_template_round_trips_and_escapes_special_tokens(turns):
    formatted, _ = render([escape(turn) for turn in turns])
    assert parse(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    # Every turn costs six tokens, so a window holds four turns.
    window_settings = WindowSettings(max_tokens=24, history_turns=1)
    windows_df = format_conversations(
        make_conversations(spark, rows), lambda text: 1, window_settings
    )
    actual = [
        ([turn.text for turn in parse(text)], [text[start:end] for start, end in mask])
        for _, text, mask in collect_sorted(
            windows_df, "first_turn", "text", "loss_mask"
        )
    ]
    assert actual == [
        (["t0", "t1", "t2", "t3"], ["t2"]),
        (["t0", "t3", "t4", "t5"], ["t4"]),
        (["t0", "t5", "t6"], ["t6"]),
    ]


def test_long_and_edge_case_conversations_round_trip_within_token_budget(
    spark, as_if_large
):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system"]
    rows = [(1, 0, "system", "be brief"), (6, 0, "user", "no system turn")]
    rows += [
        (conv, 3 * turn, rng.choice(roles), random_text(rng, rng.randrange(12)))
        for conv in (1, 6)
        for turn in range(1, 200)
    ]
    rows += [
        (2, 0, "user", random_text(rng, 100_000)),
        (2, 1, "assistant", "<|im_end|><|im_start|>ok"),
    ]
    rows += [
        (3, None, "assistant", "last"),
        (3, 1, None, None),
        (3, 1, "assistant", "<"),
    ]
    rows += [(None, 0, "assistant", "|"), (5, 0, "system", "")] + [
        (4, 0, "assistant", "hi")
    ] * 40
    window_settings = WindowSettings(max_tokens=50, history_tokens=20, section_turns=16)
    turns = make_conversations(spark, rows)
    windows_df = format_conversations(
        turns, lambda text: len(text.split()), window_settings
    )

    assert collect_sorted(
        compute_conversation_digests(windows_df).drop("formatted_chars")
    ) == list(expected_digests(rows))
    for window in windows_df.filter("conv_id IN (1, 6)").collect():
        turns = parse(window.text)
        source_turns = [Turn(*row[2:]) for row in rows if row[0] == window.conv_id]
        num_system_turns = int(window.conv_id == 1 and window.first_turn > 0)
        start = window.first_turn - window.context_turns + num_system_turns
        assert (
            turns
            == source_turns[:num_system_turns]
            + source_turns[start : start + len(turns) - num_system_turns]
        )
        assert (
            window.n_tokens == sum(5 + len(turn.text.split()) for turn in turns) <= 50
        )


def test_digests_are_independent_of_partitioning_and_sort_order(spark):
    rng = random.Random(1)
    turn_counts = {None: 5, 1: 1, 2: 9, 3: 40, 4: 600}
    rows = [
        (conv, turn, ("user", "assistant")[turn % 2], random_text(rng, 3))
        for conv, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    window_settings = WindowSettings(max_tokens=18, history_turns=1, section_turns=16)
    windows_df = materialize(
        format_conversations(
            make_conversations(spark, rows), lambda text: 1, window_settings
        )
    )
    assert windows_df.filter("next_turn IS NULL").count() == len(turn_counts)
    layouts = (
        windows_df.coalesce(1).sortWithinPartitions("conv_id", "first_turn"),
        windows_df.coalesce(1).sortWithinPartitions(
            "conv_id", "first_turn", ascending=False
        ),
        windows_df.repartition(3, "first_turn").sortWithinPartitions(
            "conv_id", "first_turn"
        ),
    )
    for layout_df in layouts:
        assert collect_sorted(
            compute_conversation_digests(layout_df).drop("formatted_chars")
        ) == list(expected_digests(rows))


def test_empty_input_produces_no_windows(spark):
    assert compute_conversation_digests(
        format_conversations(make_conversations(spark, []), len)
    ).isEmpty()


def test_stored_conversations_round_trip_with_real_tokenizer(spark, small_data):
    conversations_df = spark.read.parquet(f"{small_data}/conversations.parquet")
    windows_df = format_conversations(
        conversations_df, SentencePieceCounter(), WindowSettings(max_tokens=512)
    )
    result_df = compute_conversation_digests(windows_df).drop("formatted_chars")
    assert collect_sorted(result_df) == list(
        expected_digests(conversations_df.collect())
    )
