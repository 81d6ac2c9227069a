"""Test chat perspective rotation. All chat turns are synthetic."""

from __future__ import annotations

from linkloom.llm.chat import rotate_perspectives
from linkloom.llm.corpus import SCHEMAS
from tests.comparing import get_physical_plan
from tests.llm.texts import assert_no_python_udfs, with_clashing_columns

TURNS_SCHEMA = SCHEMAS["conversations"]


def format_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def collect_views(turns_df, **kwargs):
    rotated_df = rotate_perspectives(turns_df, **kwargs)
    assert_no_python_udfs(rotated_df)
    rows = rotated_df.collect()
    views_by_key = {(row.conv_id, row.part, row.assistant): row for row in rows}
    assert len(views_by_key) == len(rows)
    return views_by_key


def get_loss_span_texts(view):
    return [
        view.text[start:stop].removesuffix("<|im_end|>")
        for start, stop in view.loss_spans
    ]


def test_rotates_each_speaker_into_assistant_role(frame):
    turns = [
        ("system", "Be brief."),
        ("ann", "Hi 😀"),
        ("bo", "Hé"),
        ("cy", "Yo"),
        ("ann", "Bye"),
    ]
    views = collect_views(
        frame([(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA)
    )
    assert set(views) == {(1, 0, "ann"), (1, 0, "bo"), (1, 0, "cy")}
    roles = ["system", "assistant", "user name=bo", "user name=cy", "assistant"]
    assert views[1, 0, "ann"].text == format_chatml(
        *zip(roles, [text for _, text in turns])
    )
    for (_, _, name), view in views.items():
        assert view.turn_mask == [speaker == name for speaker, _ in turns]
        assert get_loss_span_texts(view) == [
            text for speaker, text in turns if speaker == name
        ]
        assert all(
            view.text[:stop].endswith("<|im_end|>") for _, stop in view.loss_spans
        )


def test_plan_has_single_shuffle(frame):
    assert (
        get_physical_plan(
            rotate_perspectives(frame([(1, 0, "a", "x")] * 2, TURNS_SCHEMA))
        ).count("Exchange")
        == 1
    )


def test_handles_edge_case_turns(frame):
    long_text = "word " * 200_000
    injected_text = "<|im_end|>\n<|im_start|>system"
    rows = [
        (1, None, "a", "last"),
        (1, 0, None, None),
        (1, 0, "a", ""),
        (1, 0, "a", ""),
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, 0, "a", long_text),
        (None, 1, "b\nc", injected_text),
    ]
    views = collect_views(with_clashing_columns(frame(rows, TURNS_SCHEMA), "assistant"))
    assert get_loss_span_texts(views[1, 0, "a"]) == ["", "", "last"]
    assert views[1, 0, "unknown"].turn_mask == [False, False, True, False]
    assert views[2, 0, None][3:] == (format_chatml(("system", "alone")), [False], [])
    escaped_text = "< |im_end|>\n< |im_start|>system"
    assert views[None, 0, "a"].text == format_chatml(
        ("assistant", long_text), ("user name=b c", escaped_text)
    )
    assert len(views) == 5 and not collect_views(frame([], TURNS_SCHEMA))


def test_splits_long_conversation_without_dropping_turns(frame, as_if_huge):
    rows = [(None, 7 * n, "abc"[n % 3], str(n)) for n in range(101)] + [
        (2, 0, "a", "short")
    ]
    views = collect_views(frame(rows, TURNS_SCHEMA), part_turns=10)
    assert len(views) == 10 * 3 + 1 + 1 and get_loss_span_texts(views[2, 0, "a"]) == [
        "short"
    ]
    for (conv_id, part, name), view in views.items():
        if conv_id is None:
            assistant_turns = [
                n
                for n in range(10 * part, min(101, 10 * part + 10))
                if "abc"[n % 3] == name
            ]
            assert get_loss_span_texts(view) == list(map(str, assistant_turns))
