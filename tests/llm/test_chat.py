"""Tests for chat formatting and windowing. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from stridelake.llm import chat, queries
from stridelake.llm.token_bounds import compute_token_upper_bounds
from stridelake.session import session_defaults
from tests.builders import make_df
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.event_log import capture_tasks

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, tokens int, start string"
)
ADVERSARIAL_FRAGMENTS = [
    *"<>|\\[]/s \n😀",
    chat.START,
    chat.MESSAGE,
    chat.END,
    "</s>",
    "[INST]",
    "<\\|end|>",
]


def group_by_conversation(windows):
    windows_by_conv = defaultdict(list)
    for window in chat.parse_windows(windows).orderBy("first_turn").collect():
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def reference_windows(costs, has_system, budget, history):
    """Sequentially compute each window's first new turn, new turn count and repeated turn count."""
    capacity = max(budget - costs[0] * has_system, 1)
    overlap = min(history, capacity // 2)
    offsets = [sum(costs[has_system:i]) for i in range(len(costs) + 1)]
    groups, frame_start = defaultdict(list), 0
    for i in range(len(costs)):
        while offsets[i] and offsets[i + 1] > frame_start + capacity:
            frame_start += capacity - overlap
        groups[frame_start, offsets[i] < frame_start].append(i)
    windows = []
    for new_turns in groups.values():
        min_offset = max(
            offsets[new_turns[0]] - overlap, offsets[new_turns[-1] + 1] - capacity
        )
        repeated = [
            i for i in range(new_turns[0]) if i < has_system or offsets[i] >= min_offset
        ]
        windows.append((new_turns[0], len(new_turns), len(repeated)))
    return windows


def test_token_bound_never_underestimates_and_is_exact_for_common_words(
    spark, tokenizer
):
    rng = random.Random(1)
    fragments = [
        *"  \n'.7é中😀İȺ\u0323\u0301\u0958\u0344\U0001d160",
        "the",
        "House",
        "s",
        "re",
        "qz",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(5000)]
    texts += ["The quick brown fox jumps over the lazy dog."] * 3
    df = make_df(spark, "text string", zip(texts))
    bounds = dict(
        collect_sorted_rows(compute_token_upper_bounds(df, ["text"], col("text")))
    )
    counts = {
        text: len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    }
    assert all(bounds[text] >= count for text, count in counts.items())
    assert bounds[texts[-1]] == counts[texts[-1]] == 10


def test_actual_token_count_fits_budget_unless_window_is_flagged(
    spark, data_dir, tokenizer
):
    rng = random.Random(2)
    ideographs = list(map(chr, range(0x4E00, 0x9FA5)))
    chinese_turns = [
        (-2, i, "user", "".join(rng.choices(ideographs, k=90))) for i in range(80)
    ]
    turns = queries.load(spark, str(data_dir / "sf0.1"), "conversations")
    windows = chat.format_windows(
        turns.union(make_df(spark, TURNS_SCHEMA, chinese_turns).select(turns.columns))
    )
    rows = windows.where("NOT over_budget").collect()
    encodings = tokenizer.encode_batch(
        [row.text for row in rows], add_special_tokens=False
    )
    assert all(
        len(encoding) <= row.n_tokens <= 2048 for encoding, row in zip(encodings, rows)
    )
    assert {row.conv_id for row in rows if row.first_turn} > {-2}


def test_conversations_round_trip(spark, corpus):
    turns = queries.load(spark, corpus, "conversations")
    digests = queries.conversation_digests(turns).drop("formatted_chars")
    assert_matches_sql(digests, queries.CONVERSATION_DIGESTS_SQL, corpus)
    assert queries.conversation_digests(turns.limit(0)).isEmpty()


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=8)) for _ in range(3000)] + [
        "a < b \\ [c] &"
    ]
    escaped_df = make_df(spark, "text string", zip(texts)).withColumn(
        "safe", chat.escape("text")
    )
    rows = escaped_df.withColumn("back", chat.unescape("safe")).collect()
    assert all(row.back == row.text for row in rows) and rows[-1].safe == rows[-1].text
    assert not any(
        token in row.safe for row in rows for token in ADVERSARIAL_FRAGMENTS[-6:-1]
    )


@pytest.mark.parametrize(("budget", "history"), [(100, 30), (40, 40)])
def test_windows_respect_budget_and_target_each_answer_once(
    spark, many_tasks, budget, history
):
    rng, conversations = random.Random(2), {}
    for conv_id in range(60):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.choice(
            [1, 3, 40]
        )
        token_counts = rng.choices(
            [0, 3, 10, 25, 60, 150], [2, 9, 9, 4, 1, 1], k=len(roles)
        )
        texts = [
            f"{i}:{''.join(rng.choices(ADVERSARIAL_FRAGMENTS, k=3))}"
            for i in range(len(roles))
        ]
        conversations[conv_id] = list(zip(roles, texts, token_counts))
    rows = [
        (i, turn_idx, *turn, "x")
        for i, turns in conversations.items()
        for turn_idx, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = make_df(spark, TURNS_SCHEMA, rows)
    actual = group_by_conversation(
        chat.format_windows(turns, budget, history, col("tokens"), 7)
    )

    total_repeated = 0
    for conv_id, conversation in conversations.items():
        windows, has_system = actual[conv_id], conv_id % 2
        assert [tuple(turn) for w in windows for turn in w.turns] == [
            turn[:2] for turn in conversation
        ]
        answers = [text for role, text, _ in conversation if role == "assistant"]
        assert [target for window in windows for target in window.targets] == answers
        costs = [
            n_tokens + 3 + -(-len(role) // 4) for role, _, n_tokens in conversation
        ]
        assert len(windows) == 1 or sum(costs) > budget
        window_spans = [(w.first_turn, len(w.turns), w.n_repeated) for w in windows]
        assert window_spans == reference_windows(costs, has_system, budget, history)
        assert [window for window in windows if window.is_last] == windows[-1:]
        for window in windows:
            assert window.text.startswith(f"{chat.START}system") == has_system
            first = window.first_turn
            n_context = max(window.n_repeated - has_system, 0)
            included = {
                *range(has_system),
                *range(first - n_context, first + len(window.turns)),
            }
            assert window.n_tokens == sum(costs[i] for i in included)
            assert window.n_tokens <= budget or (
                window.over_budget and len(included) == 1 + has_system
            )
            assert sum(costs[first - n_context : first]) <= history
            total_repeated += n_context
    assert total_repeated
    assert actual == group_by_conversation(
        chat.format_windows(turns, budget, history, col("tokens"))
    )


def test_texts_are_shuffled_once(spark, many_tasks, tmp_path):
    rng = random.Random(3)
    path = str(tmp_path / "turns")
    rows = [(i // 5, i % 5, "user", rng.randbytes(2000).hex()) for i in range(500)]
    make_df(spark, TURNS_SCHEMA, rows).write.parquet(path)
    no_broadcast = session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, capture_tasks(spark, tmp_path) as tasks:
        chat.format_windows(spark.read.parquet(path)).write.format("noop").mode(
            "append"
        ).save()
    assert sum(task.shuffled_bytes for task in tasks) < 1.2 * sum(
        len(row[3]) for row in rows
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (None, 0, "user", "no conversation"),
        (1, None, "user", "last"),
        (1, 5, "user", "tied"),
        *[(1, 5, "assistant", "twice")] * 2,
        (1, -9, None, None),
        (2, 0, "system", "alone"),
        (3, 0, "assistant", long_text),
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows)
    actual = group_by_conversation(chat.format_windows(turns))
    assert {
        conv_id: [tuple(turn) for turn in w.turns] for conv_id, (w,) in actual.items()
    } == {
        1: [
            ("", ""),
            *[("assistant", "twice")] * 2,
            ("user", "tied"),
            ("user", "last"),
        ],
        2: [("system", "alone")],
        3: [("assistant", long_text)],
    }
    assert actual[3][0].over_budget and chat.format_windows(turns.limit(0)).isEmpty()
