"""Tests for chat windowing. All conversations are synthetic."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns
from touchline.llm.chat_digests import compute_chat_digests
from touchline.llm.chat_windows import WindowBudget, ChatTemplate, format_chats
from touchline.llm.jobs import PIECE_TOKENIZER, read_table
from touchline.llm.vocabularies import TokenizerFile

TEMPLATE = ChatTemplate()
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "&#60;",
    "&",
    "#",
    "<",
    "/s>",
    "\n",
    "é",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def collect_windows(spark, turns, **options):
    df = with_conflicting_columns(
        spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string"
        )
    )
    return sorted(
        format_chats(df, PIECE_TOKENIZER, **options).collect(),
        key=lambda row: row.first_turn,
    )


def new_turns(windows):
    return [
        turn
        for window in windows
        for turn in TEMPLATE.parse(window.text)[window.repeated_turns :]
    ]


def extract_loss_targets(windows):
    return [
        TEMPLATE.unescape(w.text[span.start : span.stop])
        for w in windows
        for span in w.loss_spans
    ]


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_template_round_trips_arbitrary_roles_and_texts(turns):
    formatted = "".join(
        TEMPLATE.heading(role) + TEMPLATE.escape(text) + TEMPLATE.end
        for role, text in turns
    )
    assert TEMPLATE.parse(formatted) == turns
    assert (
        formatted.count("<s>") == formatted.count("</s>") == len(turns)
        and "[INST]" not in formatted
    )


def test_long_conversation_fits_budget_with_one_loss_span_per_answer(
    spark, as_if_large
):
    rng = Random(1)
    messages = [("system", "Be brief.")]
    messages += [
        (("user", "assistant")[i % 2], generate_text(rng, rng.randint(1, 15)))
        for i in range(300)
    ]
    rows = [(7, 3 * i, role, text) for i, (role, text) in enumerate(messages)]
    rng.shuffle(rows)
    windows = collect_windows(
        spark, rows, budget=WindowBudget(150, 2, 50), segment_turns=64
    )

    assert new_turns(windows) == messages
    assert extract_loss_targets(windows) == [
        text for role, text in messages if role == "assistant"
    ]
    count_tokens = TokenizerFile.read(PIECE_TOKENIZER).counter()
    for window in windows[1:]:
        turns = TEMPLATE.parse(window.text)
        token_counts = [
            2 + count
            for count in count_tokens([f"{role}\n{text}" for role, text in turns])
        ]
        n_history = window.repeated_turns - 1
        assert turns == [
            messages[0],
            *messages[
                window.first_turn - n_history : window.first_turn + window.new_turns
            ],
        ]
        assert window.n_tokens == sum(token_counts) <= 150
        assert n_history <= 2 and sum(token_counts[1 : 1 + n_history]) <= 50
    assert (
        sum(TEMPLATE.parse(window.text)[-1][0] == "assistant" for window in windows)
        >= len(windows) - 5
    )


def reference_window_spans(roles, token_counts, budget):
    """Yield the turn indices of each window by exhaustively searching history starts and window ends."""
    system = [0] * (roles[0] == "system")
    start = len(system)

    def cost(positions):
        return sum(token_counts[position] for position in positions)

    while start < len(roles):
        history_starts = range(max(len(system), start - budget.history_turns), start)
        valid = [
            first
            for first in history_starts
            if cost(range(first, start)) <= budget.history_tokens
        ]
        first = min(
            [
                first
                for first in valid
                if cost([*system, *range(first, start + 1)]) <= budget.tokens
            ]
            or [start]
        )
        ends = [
            end
            for end in range(start + 1, len(roles) + 1)
            if cost([*system, *range(first, end)]) <= budget.tokens
        ]
        start = max(
            [end for end in ends if end == len(roles) or roles[end - 1] == "assistant"]
            or ends
            or [start + 1]
        )
        yield [*system, *range(first, start)]


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(90, 3, 40), WindowBudget(5, 0, 0)]
)
def test_window_spans_are_maximal_regardless_of_segment_size(spark, budget):
    rng = Random(2)
    count_tokens = TokenizerFile.read(PIECE_TOKENIZER).counter()
    roles = ["system", *rng.choices(["user", "assistant", "tool"], k=299)]
    messages = [
        (role, generate_text(rng, rng.choice([0, 1, 1, 4, 30]))) for role in roles
    ]
    token_counts = [
        2 + count
        for count in count_tokens([f"{role}\n{text}" for role, text in messages])
    ]
    expected = [
        [messages[i] for i in span]
        for span in reference_window_spans(roles, token_counts, budget)
    ]
    rows = [(None, i, *turn) for i, turn in enumerate(messages)]
    for segment_turns in (3, 1000):
        windows = collect_windows(
            spark, rows, budget=budget, segment_turns=segment_turns
        )
        assert [TEMPLATE.parse(window.text) for window in windows] == expected


def test_over_budget_turn_is_flagged_and_not_truncated(spark):
    long_text = "so " * 50_000
    windows = collect_windows(
        spark,
        [(1, 0, "user", "hi"), (1, 1, "assistant", long_text), (1, 2, "user", "bye")],
    )
    assert [window.over_budget for window in windows] == [False, True, False]
    assert extract_loss_targets(windows) == [long_text]


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "b"),
        *[(1, 1, "assistant", "</s>")] * 2,
    ]
    windows = collect_windows(spark, [*rows, (None, 5, "system", "alone")])
    first, null_id = (
        [window for window in windows if window.conv_id == key] for key in (1, None)
    )
    assert new_turns(first) == [
        ("", "b"),
        ("user", ""),
        ("assistant", "</s>"),
        ("assistant", "</s>"),
        ("user", "last"),
    ]
    assert extract_loss_targets(first) == ["</s>", "</s>"]
    assert (
        new_turns(null_id) == [("system", "alone")]
        and extract_loss_targets(null_id) == []
    )


def test_handles_empty_input_and_rejects_negative_history_turns(spark):
    assert collect_windows(spark, []) == []
    with pytest.raises(ValueError, match="history_turns"):
        collect_windows(spark, [], budget=WindowBudget(history_turns=-1))


@pytest.mark.parametrize("segment_turns", [256, 3])
def test_window_digests_match_sample_conversations(spark, small_dir, segment_turns):
    expected = []
    turns = sorted(
        read_sample_rows(small_dir, "conversations"), key=itemgetter("conv_id", "turn")
    )
    for conv_id, conv_turns in groupby(turns, itemgetter("conv_id")):
        messages = [(turn["role"], turn["text"]) for turn in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        answers = "".join(text for role, text in messages if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, answers)]
        expected.append((conv_id, len(messages), digests[0], len(answers), digests[1]))
    df = read_table(spark, small_dir, "conversations")
    windows = format_chats(
        df, PIECE_TOKENIZER, WindowBudget(600), segment_turns=segment_turns
    )
    assert (
        sorted(row[:5] for row in compute_chat_digests(windows).collect()) == expected
    )
