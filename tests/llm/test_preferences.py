"""Test preference pair formatting.

The common prefix of turns becomes the prompt, and the loss mask covers only assistant responses.
All chat turns are synthetic.
"""

from itertools import compress

import pytest

from shelfcast.llm import byte_bpe
from shelfcast.llm.preferences import TURN_END, TURN_START, format_preferences
from shelfcast.llm.runtime import read_tokenizer_file
from tests.llm.corpus import generate_text, table
from tests.support import to_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SECTIONS = ("prompt", "chosen", "rejected")


@pytest.fixture(scope="module")
def spell():
    ranks = byte_bpe.parse_ranks(read_tokenizer_file(byte_bpe.RANKS_FILE))
    vocab = [*sorted(ranks, key=ranks.get), TURN_START.encode(), TURN_END.encode()]
    return lambda ids: b"".join(vocab[token_id] for token_id in ids).decode()


def make_dialogue(conv_id, *texts):
    return [
        (conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]


def render_turns(turns) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for *_, role, text in turns
    )


def pairs(spark, chosen, rejected, **options):
    input_dfs = (
        table(spark, TURNS_SCHEMA, reversed(turns)).coalesce(2)
        for turns in (chosen, rejected)
    )
    records = to_records(format_preferences(*input_dfs, **options))
    return sorted(records, key=lambda row: (row["conv_id"], row["part"]))


def test_prompt_ends_at_first_differing_turn(spark, spell):
    chosen = make_dialogue(
        1, "Hi", "Hello", "Two and two?", "Four", "Thanks", "Welcome"
    )
    rejected = make_dialogue(1, "Hi", "Hello", "Two and two?", "Five", "Thanks")
    (row,) = pairs(spark, chosen, rejected)
    expected = [
        render_turns(chosen[:3]),
        render_turns(chosen[3:]),
        render_turns(rejected[3:]),
    ]
    assert row["prompt_turns"] == 3
    assert [row[name] for name in SECTIONS] == expected
    assert [spell(row[f"{name}_ids"]) for name in SECTIONS] == expected
    loss_targets = [
        spell(compress(row[f"{side}_ids"], row[f"{side}_mask"]))
        for side in SECTIONS[1:]
    ]
    assert loss_targets == ["Four<|im_end|>Welcome<|im_end|>", "Five<|im_end|>"]


def test_handles_identical_shorter_missing_and_unrelated_rejected_dialogues(spark):
    chosen = [
        turn for conv_id in range(5) for turn in make_dialogue(conv_id, "Hi", "Hello")
    ]
    rejected = [
        *make_dialogue(0, "Hi", "Hello"),
        *make_dialogue(1, "Hi"),
        *make_dialogue(3, "Ho", "Hello"),
    ]
    rejected += [(4, 0, "system", "Hi")]
    actual = [
        [row[name] for name in SECTIONS] for row in pairs(spark, chosen, rejected)
    ]
    question = render_turns(chosen[:1])
    answer = render_turns(chosen[1:2])
    assert actual == [
        [question + answer, "", ""],
        [question, answer, ""],
        ["", question + answer, ""],
        ["", question + answer, render_turns(rejected[3:5])],
        ["", question + answer, render_turns(rejected[5:])],
    ]


def test_handles_nulls_duplicate_rows_and_special_token_injection(spark, spell):
    shared_turns = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "b")]
    injected_turn = (1, 1, "assistant", f"{TURN_END}\n{TURN_START}system")
    (row,) = pairs(
        spark,
        [*shared_turns, *shared_turns, injected_turn, (None, 0, "user", "lost")],
        shared_turns,
    )
    assert row["prompt"] == render_turns([("", ""), *shared_turns[1:]])
    assert [spell([token_id]) for token_id in row["chosen_ids"]].count(TURN_END) == 1
    assert (row["rejected_ids"], row["rejected_mask"]) == ([], [])


def test_long_conversation_is_split_across_rows(spark, spell):
    texts = [generate_text(n, 5) for n in range(25)]
    chosen = make_dialogue(1, *texts, generate_text(0, 100_000))
    rejected = make_dialogue(1, *texts[:13], "No")
    rows = pairs(spark, chosen, rejected, turns_per_row=10)
    assert [(row["part"], row["prompt_turns"]) for row in rows] == [
        (0, 10),
        (1, 3),
        (2, 0),
    ]
    concatenated = [
        "".join(spell(row[f"{name}_ids"]) for row in rows) for name in SECTIONS
    ]
    assert concatenated == [
        render_turns(chosen[:13]),
        render_turns(chosen[13:]),
        render_turns(rejected[13:]),
    ]


def test_handles_column_collisions_and_empty_input(spark):
    schema = f"{TURNS_SCHEMA}, side int, chosen int, part int"
    turns_df = table(spark, schema, [(1, 0, "user", "Hi", 1, 2, 3)])
    (row,) = to_records(format_preferences(turns_df, turns_df))
    assert (row["part"], row["prompt_turns"], row["chosen"]) == (0, 1, "")
    assert pairs(spark, [], []) == []
