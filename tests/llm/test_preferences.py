"""Preference examples against a plain rendering. All chat turns here are made up for the test."""

from __future__ import annotations

from crease.llm.preferences import preference_examples

SCHEMA = "conv_id long, turn int, role string, text string, prompt string"
CHOSEN = {
    1: [("user", "Hi é🙂"), ("assistant", "Hello"), ("user", "More?"), ("assistant", "Yes, more")],
    2: [("user", "Same"), ("assistant", "same")],
    3: [("assistant", "first differs")],
    4: [("user", "longer"), ("assistant", "a"), ("assistant", "b")],
    5: [(None, None), ("assistant", "x" * 50_000)],
    6: [("user", "only chosen")],
}
REJECTED = {
    1: [("user", "Hi é🙂"), ("assistant", "Hello"), ("user", "More?"), ("assistant", "No")],
    2: [("user", "Same"), ("assistant", "same")],
    3: [("user", "first differs"), ("assistant", "")],
    4: [("user", "longer"), ("assistant", "a")],
    5: [("user", ""), ("assistant", None)],
    7: [("user", "only rejected")],
}


def rows(conversations):
    found = [(c, n, role, text, "clashing column") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return [*reversed(found), (None, 0, "user", "no conversation", None)]


def plain(turns):
    return [(role or "user", text or "") for role, text in turns]


def rendered(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def trained(text, spans):
    return [text[s["start"]:s["end"]] for s in spans]


def test_prompt_is_the_longest_shared_beginning(spark):
    found = preference_examples(*(spark.createDataFrame(rows(c), SCHEMA) for c in (CHOSEN, REJECTED))).collect()
    assert sorted(r["conv_id"] for r in found) == [1, 2, 3, 4, 5]
    for r in found:
        yes, no = plain(CHOSEN[r["conv_id"]]), plain(REJECTED[r["conv_id"]])
        shared = 0
        while shared < min(len(yes), len(no)) and yes[shared] == no[shared]:
            shared += 1
        assert (r["shared_turns"], r["prompt"]) == (shared, rendered(yes[:shared]))
        for side, turns in (("chosen", yes[shared:]), ("rejected", no[shared:])):
            assert r[side] == rendered(turns)
            assert trained(r[side], r[f"{side}_spans"]) == [f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"]


def test_empty_tables_give_no_examples(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert preference_examples(empty, empty).count() == 0
