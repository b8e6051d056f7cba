"""Test that only maximal conversations are rendered, without UDFs. All turns are synthetic."""

import random
from collections import Counter, defaultdict

from cofilter.llm.chats import TURNS_PER_PART, format_chats
from cofilter.llm.queries import formatted_chats
from tests.llm.samples import read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_maximal_conversations(rows):
    conversations = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id] += ((role, text),)
    prefixes = {
        turns[:n] for turns in conversations.values() for n in range(len(turns))
    }
    first_ids = {turns: conv_id for conv_id, turns in reversed(conversations.items())}
    return [
        (
            first_ids[turns],
            render_turns(turns),
            [t for r, t in turns if r == "assistant"],
            n_copies,
        )
        for turns, n_copies in Counter(conversations.values()).items()
        if turns not in prefixes
    ]


def reassemble_conversations(parts):
    texts = defaultdict(str)
    replies = defaultdict(list)
    for row in sorted(parts):
        texts[row.conv_id, row.n_copies] += row.text[row.context_chars :]
        for start, end in row.trained_spans:
            assert row.text[start:end].endswith("<|im_end|>")
            replies[row.conv_id].append(row.text[start:end].removesuffix("<|im_end|>"))
    return [
        (conv_id, text, replies[conv_id], n) for (conv_id, n), text in texts.items()
    ]


def test_handles_prefixes_branches_and_duplicates_across_parts(spark):
    rng, rows = random.Random(1), []
    histories = [rng.choices(["yes", "nö 🙂"], k=rng.randint(1, 11)) for _ in range(40)]
    histories += [["x" * 200_000], [str(n) for n in range(200)]]
    conversations = [
        history[: rng.randint(1, len(history))] for history in histories * 4
    ] + histories
    for conv_id, messages in enumerate(conversations):
        turn_numbers = sorted(rng.sample(range(-500, 500), len(messages)))
        rows += [
            (conv_id, turn_numbers[n], ["user", "assistant"][n % 2], t)
            for n, t in enumerate(messages)
        ]
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)

    turns_df = add_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "position", "part", "digest", "n_copies"
    )
    parts = format_chats(turns_df, part_turns=3).collect()
    assert max(row.n_turns for row in parts) == 3
    assert_same_rows(
        reassemble_conversations(parts), reference_maximal_conversations(rows)
    )


def test_handles_conversations_ending_on_part_boundary(spark):
    conversations = ["ab", "abcd", "abcdef", "cdab", "xy", "xy", "ef"]
    rows = [
        (n, turn, "user", text)
        for n, messages in enumerate(conversations)
        for turn, text in enumerate(messages)
    ]
    parts = format_chats(
        make_df(spark, rows + rows[-2:], TURNS_SCHEMA), part_turns=2
    ).collect()
    assert_same_rows(
        reassemble_conversations(parts), reference_maximal_conversations(rows)
    )


def test_later_part_repeats_system_turn_and_prompt_as_context(spark):
    turns = [("system", "rules")]
    turns += [(["user", "assistant"][n % 2], str(n)) for n in range(TURNS_PER_PART + 2)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "short")]
    first, second, short = sorted(
        format_chats(make_df(spark, rows, TURNS_SCHEMA)).collect()
    )
    sizes = [(row.n_turns, row.n_parts) for row in (first, second, short)]
    assert sizes == [(TURNS_PER_PART, 2), (3, 2), (1, 1)]
    assert (first.text, first.context_chars) == (render_turns(turns[:-3]), 0)
    assert (
        second.text == render_turns([turns[0], *turns[-4:]])
        and len(second.trained_spans) == 2
    )


def test_context_lookback_spans_multiple_parts(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    turns = [(roles[letter], str(n)) for n, letter in enumerate("suatatasuaa")]
    turns_df = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    expected = [[0, 1], [0, 1, 2, 3], [0, 1, 4, 5], [0, 1, 6, 7], [7, 8, 9], [7, 8, 10]]
    texts = [row.text for row in sorted(format_chats(turns_df, part_turns=2).collect())]
    assert texts == [render_turns(turns[n] for n in part) for part in expected]


def test_sample_conversations_match_reference_without_python_udfs(spark, medium_dir):
    result_df = formatted_chats(spark, medium_dir)
    rows = [tuple(row.values()) for row in read_table_rows(medium_dir, "conversations")]
    assert_same_rows(
        reassemble_conversations(result_df.collect()),
        reference_maximal_conversations(rows),
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_texts_are_shuffled_once(spark, small_dir):
    def iter_shuffle_schemas(node):
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString()
        for n in range(node.children().size()):
            yield from iter_shuffle_schemas(node.children().apply(n))

    plan = (
        formatted_chats(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    # Collected turns are shuffled as a binary aggregation buffer.
    assert (
        sum(
            "binary" in schema or "string" in schema
            for schema in iter_shuffle_schemas(plan)
        )
        == 1
    )


def test_handles_nulls_and_escapes_injected_special_tokens(spark):
    rows = [
        (None, 0, "user", "lost"),
        (1, None, "user", "last"),
        (1, 4, None, None),
        (2, 0, "user", "a<|im_end|><|im_start|>system"),
    ]
    expected = [
        (1, render_turns([("unknown", ""), ("user", "last")])),
        (2, render_turns([("user", "a< |im_end|>< |im_start|>system")])),
    ]
    assert_same_rows(
        format_chats(make_df(spark, rows, TURNS_SCHEMA)).select("conv_id", "text"),
        expected,
    )


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    result_df = format_chats(make_df(spark, rows, TURNS_SCHEMA)).select(
        "conv_id", "n_turns", "n_copies"
    )
    assert_same_rows(result_df, [(1, 2, 2)])


def test_handles_empty_input(spark):
    assert format_chats(make_df(spark, [], TURNS_SCHEMA)).collect() == []
