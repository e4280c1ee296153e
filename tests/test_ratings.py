"""Joint ratings of questions and players, against a direct fit of all unknowns."""

import numpy as np

from canvass.operators.ratings import rate_questions_and_players


def direct_fit(answers, players, questions):
    """Newton's method on skills and difficulties at once; answers are (player, question, correct)."""
    player, question, correct = np.array(answers).T
    x = np.zeros(players + questions)  # skills, then difficulties
    design = np.zeros((len(answers), len(x)))
    design[np.arange(len(answers)), player] = 1
    design[np.arange(len(answers)), players + question] = -1
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ x))
        gradient = design.T @ (chance - correct) + x
        step = np.linalg.solve(design.T @ (design * (chance * (1 - chance))[:, None]) + np.eye(len(x)), gradient)
        x -= np.clip(step, -1, 1)
    return 100 / (1 + np.exp(-x[:players])), 100 / (1 + np.exp(x[players:]))


def test_ratings_match_a_direct_fit(spark):
    draw = np.random.default_rng(12)
    skill, difficulty = draw.normal(size=60), draw.normal(size=25) * 1.5
    answers = []
    for player in range(60):
        # One account answers far more than all others; strong players meet hard questions.
        for question in draw.integers(0, 25, 4000) if player == 0 else draw.choice(np.argsort(difficulty)[(12 if skill[player] > 0 else 0) :][:14], 20):
            answers.append((player, int(question), int(draw.random() < 1 / (1 + np.exp(difficulty[question] - skill[player])))))
    answers += [(59, 3, 1)] * 50  # right every time
    skills, difficulties = direct_fit(answers, 60, 25)
    rows = [("s", f"q{q:02}", None if q == 7 else "x", p, bool(c)) for p, q, c in answers]
    scored = spark.createDataFrame(rows, "series_id string, anchor_label string, compare_label string, player_id long, correct boolean")
    got = rate_questions_and_players(scored).collect()
    assert len(got) == 85
    for r in got:
        mine = [c for p, q, c in answers if (p == r.player_id if r.kind == "player" else q == int(r.anchor_label[1:]))]
        want = skills[r.player_id] if r.kind == "player" else difficulties[int(r.anchor_label[1:])]
        assert (r.answers, r.correct) == (len(mine), sum(mine))
        assert abs(r.pct - want) < 0.001 * want, r
    assert rate_questions_and_players(scored.limit(0)).count() == 0
