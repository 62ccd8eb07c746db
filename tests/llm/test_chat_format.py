"""Conversations rendered and read back.  All turns are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialnet.llm import chat_format as F

PIECES = ["[INST]", "[/INST]", "</s>", "<s>", "[ANS]", "\\", "[", "<", "/", "s>", "INST]", "[\\INST]", "[ROLE:", "]", "hello", "\n", "é", "%5D"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "a]b", "é%"]), TEXT), max_size=4))
def test_any_conversation_reads_back(turns):
    assert list(F.parse_turns("".join(F.render_turn(*t) for t in turns))) == turns


def test_plain_text_is_left_alone():
    assert F.render_turn("user", "hi [there] <b>") == "[INST]hi [there] <b>[/INST]"
    for broken in ("hello", "[INST]no end", "[INST]a[ANS]b[/INST]"):
        with pytest.raises(ValueError):
            list(F.parse_turns(broken))


def test_digests_cover_turns_in_order(spark):
    turns = [(1, 1, "assistant", "two</s>"), (1, 0, "user", "one"), (1, None, "assistant", "last"), (2, 0, None, None), (None, 0, "assistant", "[ANS]"),
             (3, 0, "user", "same"), (3, 0, "user", "same")]
    rows = {r["conv_id"]: r for r in F.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[1]["turns_sha256"] == sha("user\none\nassistant\ntwo</s>\nassistant\nlast\n")
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[1]["loss_sha256"]) == (3, 11, sha("two</s>last"))
    assert rows[2]["turns_sha256"] == sha("\n\n") and rows[2]["loss_sha256"] == sha("")
    assert rows[None]["loss_chars"] == 5 and rows[3]["n_turns"] == 2
    assert F.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
