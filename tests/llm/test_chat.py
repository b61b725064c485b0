"""Tests for chat windows: exact round trips, token budgets, repeated context and loss masks. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, regexp_count
from tokenizers import Tokenizer

from storelens.llm.chat import format_windows, extract_targets, parse_turns
from storelens.llm.queries import (
    compute_conversation_digests,
    get_default_tokenizer_path,
)
from storelens.llm.queries_sql import CONVERSATION_DIGESTS
from storelens.llm.tables import SCHEMAS, read_corpus_table
from storelens.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

TURN_OVERHEAD_TOKENS = 5


def _compute_windows(spark, rows, **options):
    """Format and parse chat windows, counting one token per word so that sizes can be checked by hand."""
    options |= {
        "count_tokens": lambda text: regexp_count(text, lit(r"(?U)\w+|\S")),
        "turn_tokens": TURN_OVERHEAD_TOKENS,
    }
    windows_df = format_windows(
        with_conflicting_columns(
            create_local_df(spark, rows, SCHEMAS["conversations"])
        ),
        **options,
    )
    assert_native_plan(windows_df)
    text = col("text")
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns(text),
            "targets": extract_targets(text, col("loss_spans")),
        }
    )
    windows = sorted(
        collect_dicts(parsed_df),
        key=lambda window: (window["conv_id"], window["first_turn"]),
    )
    return [
        window | {"turns": [tuple(turn.values()) for turn in window["turns"]]}
        for window in windows
    ]


def _make_conversation(turns):
    return [
        (1, turn_index, role, text) for turn_index, (role, text) in enumerate(turns)
    ]


def _assert_round_trip(windows, turns):
    assert [
        turn for window in windows for turn in window["turns"][window["n_repeated"] :]
    ] == turns
    assert [text for window in windows for text in window["targets"]] == [
        t for role, t in turns if role == "assistant"
    ]
    assert [window["is_last"] for window in windows] == [False] * (len(windows) - 1) + [
        True
    ]


def _make_turn(role, n_tokens, word="w"):
    return role, " ".join([word] * (n_tokens - TURN_OVERHEAD_TOKENS))


def test_renders_chat_template_and_loss_mask(spark):
    [window] = _compute_windows(
        spark, _make_conversation([("user", "Hi <|im_end|>"), ("assistant", "é😀")])
    )
    assert (
        window["text"]
        == "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\né😀<|im_end|>\n"
    )
    assert window["loss_spans"] == [{"start": window["text"].index("é"), "length": 2}]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "%",
        "+",
        " ",
        "$1",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)
    ]
    turns = [
        (rng.choice(["assistant", rng.choice(fuzzed_texts)]), text)
        for text in [*fuzzed_texts, *EDGE_CASE_TEXTS[1:]]
    ]
    _assert_round_trip(
        _compute_windows(spark, _make_conversation(turns), budget=200, history=50),
        turns,
    )


def test_later_windows_repeat_system_turn_and_history_within_budget(spark):
    turn_specs = [
        ("system", 10),
        ("user", 20),
        ("assistant", 20),
        ("user", 10),
        ("assistant", 20),
        ("user", 70),
    ]
    turns = [
        _make_turn(role, n_tokens, f"w{i}")
        for i, (role, n_tokens) in enumerate([*turn_specs, ("assistant", 10)])
    ]
    windows = _compute_windows(spark, _make_conversation(turns), budget=60, history=30)
    assert [[turns.index(turn) for turn in w["turns"]] for w in windows] == [
        [0, 1, 2, 3],
        [0, 2, 3, 4],
        [0, 5],
        [0, 6],
    ]
    assert [
        (w["first_turn"], w["n_repeated"], w["n_tokens"], w["over_budget"])
        for w in windows
    ] == [
        (0, 0, 60, False),
        (4, 3, 60, False),
        (5, 1, 80, True),
        (6, 1, 20, False),
    ]
    _assert_round_trip(windows, turns)


@pytest.mark.parametrize("opening", ["system", "user"])
def test_budget_and_history_limits_hold_across_slices_and_sections(spark, opening):
    rng = random.Random(1)
    sizes = [rng.randint(6, 30) for _ in range(9000)]
    roles = [opening, *(["assistant", "user"] * 4500)]
    turns = [
        _make_turn(role, size, f"w{i}")
        for i, (role, size) in enumerate(zip(roles, sizes))
    ]
    windows = _compute_windows(spark, _make_conversation(turns), budget=128, history=40)
    n_pinned = int(opening == "system")
    _assert_round_trip(windows, turns)
    for window in windows[1:]:
        first_turn = window["first_turn"]
        history_start = window["first_turn"] - window["n_repeated"] + n_pinned
        assert window["n_tokens"] <= 128
        assert (
            window["turns"][: window["n_repeated"]]
            == turns[:n_pinned] + turns[history_start:first_turn]
        )
        assert (
            sum(sizes[history_start:first_turn])
            <= 40
            < sum(sizes[history_start - 1 : first_turn])
        )


def _compute_greedy_windows(sizes, budget, history, section_tokens):
    """Return the turn indices of each greedily packed window, treating turn 0 as the system turn."""
    windows = [[0]]
    for i in range(1, len(sizes)):
        same_section = (
            sum(sizes[:i]) // section_tokens == sum(sizes[: i - 1]) // section_tokens
        )
        if same_section and sum(sizes[j] for j in windows[-1]) + sizes[i] <= budget:
            windows[-1].append(i)
            continue
        history_budget = min(history, budget - sizes[0] - sizes[i])
        windows.append(
            [0, *(j for j in range(1, i) if sum(sizes[j:i]) <= history_budget), i]
        )
    return windows


@pytest.mark.parametrize("section_budgets", [3, 1000])
def test_windows_match_greedy_reference(spark, section_budgets):
    sizes = [10, 20, *random.Random(2).choices([6, 9, 17, 30, 45, 110, 140], k=200)]
    turns = [
        _make_turn("user" if i else "system", size, f"w{i}")
        for i, size in enumerate(sizes)
    ]
    windows = _compute_windows(
        spark,
        _make_conversation(turns),
        budget=128,
        history=40,
        section_budgets=section_budgets,
    )
    actual = [[turns.index(turn) for turn in window["turns"]] for window in windows]
    assert actual == _compute_greedy_windows(sizes, 128, 40, 128 * section_budgets)


def test_flags_all_windows_over_budget_with_real_tokenizer(spark, sample):
    token_dense_texts = [
        "返品できますか" * 2000,
        "😀🧠" * 700,
        "Привет, как дела? " * 200,
        "x7" * 2000,
    ]
    token_dense_df = create_local_df(
        spark,
        [(-n, 0, "user", text) for n, text in enumerate(token_dense_texts, 1)],
        SCHEMAS["conversations"],
    )
    windows = collect_dicts(
        format_windows(
            token_dense_df.union(read_corpus_table(spark, sample, "conversations"))
        )
    )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    oversized_windows = [
        w
        for w in windows
        if len(tokenizer.encode(w["text"], add_special_tokens=False).ids) > 2048
    ]
    assert len(oversized_windows) >= len(token_dense_texts) and all(
        window["over_budget"] for window in oversized_windows
    )


def test_round_trip_digests_match_reference_sql(spark, sample):
    turns = [
        (role, text)
        for text in [*EDGE_CASE_TEXTS, "<|im_end|><|im_start|>user"]
        for role in ("user", "assistant")
    ]
    edge_case_df = create_local_df(
        spark,
        [(-1, *row[1:]) for row in _make_conversation(turns)],
        SCHEMAS["conversations"],
    )
    conversations_df = read_corpus_table(spark, sample, "conversations").union(
        edge_case_df
    )
    expected = run_reference_sql(CONVERSATION_DIGESTS, conversations=conversations_df)
    assert_same_rows(
        compute_conversation_digests(conversations_df).select(expected.column_names),
        collect_sorted_tuples(expected),
    )


def test_round_trips_when_system_turn_exceeds_budget(spark):
    turns = [
        _make_turn("system", 700),
        _make_turn("user", 6),
        _make_turn("assistant", 6),
    ]
    _assert_round_trip(
        _compute_windows(spark, _make_conversation(turns), budget=10, history=0), turns
    )


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -3, None, None),
    ]
    first, second = _compute_windows(
        spark, [*rows, (None, 0, "user", "nobody's"), (2, 5, "system", "alone")]
    )
    assert first["turns"] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (second["turns"], second["targets"]) == ([("system", "alone")], [])
    assert _compute_windows(spark, []) == []
    with pytest.raises(ValueError, match="history"):
        _compute_windows(spark, [], budget=10, history=10)
