"""Multi-select answers are split at commas outside parentheses, nested ones included."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.functions.core import options
from canvass.operators import cleaning, scoring


def by_depth(text):
    """Options found by pairing parentheses one character at a time."""
    pairs, opened = {}, []
    for at, sign in enumerate(text):
        if sign == "(":
            opened.append(at)
        elif sign == ")" and opened:
            pairs[opened.pop()] = at
    inside = {at for start, end in pairs.items() for at in range(start, end)}
    parts, start = [], 0
    for at, sign in [*enumerate(text), (len(text), ",")]:
        if sign == "," and at not in inside:
            parts.append(text[start:at].strip())
            start = at + 1
    return list(dict.fromkeys(p for p in parts if p))


CASES = {
    "A (x, y (z)), B": ["A (x, y (z))", "B"],
    "A ((a, b), (c, d), e), B (f, g), A ((a, b), (c, d), e)": ["A ((a, b), (c, d), e)", "B (f, g)"],
    "A (x, B, C": ["A (x", "B", "C"],
    "A, b) c, D": ["A", "b) c", "D"],
    "(a, (b, (c, (d, e)))), f": ["(a, (b, (c, (d, e))))", "f"],
    " , (), ,": ["()"],
    "": [],
}


def split(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.found for r in rows.select("id", options("text").alias("found")).orderBy("id").collect()]


def test_known_answers(spark):
    assert split(spark, CASES) == list(CASES.values()) == [by_depth(t) for t in CASES]


@settings(max_examples=8, deadline=None)
@given(texts=st.lists(st.text("ab (),", max_size=25), min_size=100, max_size=150))
def test_same_as_pairing_by_hand(spark, texts):
    assert split(spark, texts) == [by_depth(t) for t in texts]


@pytest.mark.parametrize(
    "made,want",
    [
        (cleaning.option_count, 2),
        (cleaning.fights_fires, False),
        (cleaning.option_pairs, "A (x, y (z, Firefighting / unplanned work)) + B"),
    ],
)
def test_every_column_made_from_options(spark, made, want):
    rows = spark.createDataFrame([("A (x, y (z, Firefighting / unplanned work)), B",)], "team_focus string")
    assert rows.select(made("team_focus")).first()[0] == want


def test_explosion(spark):
    rows = spark.createDataFrame([(1, "A (x, y (z)), B", "C (c, (d))", None)], "id int, team_focus string, modeling_pain_points string, ai_helps_with string")
    got = {tuple(r) for r in cleaning.explode_options(rows).collect()}
    assert got == {(1, "A (x, y (z))", "C (c, (d))", None), (1, "B", "C (c, (d))", None)}


def test_no_deck_without_questions(spark):
    events = spark.createDataFrame([("answer", "higher_lower", 1, 0)], "event_type string, mode string, game_id long, turn long")
    bank = spark.createDataFrame([], "series_id string, anchor_label string, compare_label string")
    assert scoring.deal_deck(events, bank, 1).count() == 0
