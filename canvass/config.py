"""Labels, level orders, presets and score rules of the survey and the quiz.

These are data, not logic: operators take them as arguments, and these are
the defaults the dashboard and the game use.
"""

from __future__ import annotations

# Ordered answer levels of the three fixed-choice questions (dashes are U+2013).
ORG_SIZE_LEVELS = ["< 50 employees", "50–199", "200–999", "1,000–10,000", "10,000+"]
AI_FREQUENCY_LEVELS = ["Multiple times per day", "Daily", "Weekly", "Rarely", "Never"]
GROWTH_LEVELS = ["Grow", "Stay the same", "Shrink", "Not sure"]

ORDINAL_LEVELS = {
    "org_size": ORG_SIZE_LEVELS,
    "team_growth_2026": GROWTH_LEVELS,
    "ai_usage_frequency": AI_FREQUENCY_LEVELS,
}

# AI usage answers that count as "daily".
DAILY_AI_LEVELS = ["Multiple times per day", "Daily"]

# Recode of architecture_trend to the dashboard's five labels (exact match; rest is Other).
ARCHITECTURE_RECODE = {
    "Centralized warehouse": "Centralized warehouse",
    "Lakehouse": "Lakehouse",
    "Data mesh / federated ownership": "Data mesh / federated",
    "Event-driven architecture": "Event-driven",
}

# The seven education topics kept as they are; every other answer is Other.
EDUCATION_TOPICS = [
    "AI/LLM integration",
    "Data modeling",
    "Semantics / ontologies / knowledge graphs",
    "Architecture patterns",
    "Streaming / event-driven systems",
    "Career growth / leadership",
    "Reliability engineering",
]

OTHER = "Other"

# Team-focus option that marks a firefighting team.
FIREFIGHTING_OPTION = "Firefighting / unplanned work"

# Normalised role counted as management.
MANAGEMENT_ROLE = "Manager / Director / VP"
MANAGEMENT = "Management"
NON_MANAGEMENT = "Non-Management"

# Free-text questions normalised through the variant lookup, and their cleaned columns.
NORMALIZED_FIELDS = {
    "role": "role_clean",
    "biggest_bottleneck": "bottleneck_clean",
    "orchestration": "orchestration_clean",
    "modeling_approach": "modeling_clean",
}

# The three multi-select questions, and the separator of pairs within a pair list.
MULTISELECT_COLUMNS = ["team_focus", "modeling_pain_points", "ai_helps_with"]
PAIR_JOINER = " + "
PAIR_LIST_SEPARATOR = " | "

# Answer columns of a survey submission, in table order.
ANSWER_COLUMNS = [
    "role", "org_size", "industry", "region", "team_focus", "storage_environment",
    "orchestration", "ai_usage_frequency", "ai_helps_with", "ai_adoption",
    "modeling_approach", "modeling_pain_points", "architecture_trend",
    "biggest_bottleneck", "team_growth_2026", "education_topic",
]

# Facet filters of the dashboard; a missing selection means "the default".
FACETS = ["role_clean", "org_size", "industry", "region", "ai_usage_frequency", "management_vs_non"]
DEFAULT_FACET_LEVELS = {"org_size": ORG_SIZE_LEVELS, "ai_usage_frequency": AI_FREQUENCY_LEVELS}
# Named selections of the dashboard.  A size is listed in both spellings of its
# dash, since answers typed by hand carry either.
NAMED_SELECTIONS = {
    "segment": {
        "role_clean": ["Data Engineer", "Analytics Engineer", "Astronaut"],
        "org_size": ["50–199", "50-199", "200–999"],
    },
    "nobody": {"region": []},
}
DATA_DRIVEN_FACETS = ["role_clean", "industry", "region", "management_vs_non"]

# Distribution panels of the dashboard (column, top-n cut or None).
DASHBOARD_DISTRIBUTIONS = [
    ("role_clean", 10),
    ("industry", None),
    ("region", None),
    ("Category", None),
    ("architecture_clean", None),
    ("education_clean", None),
    ("orchestration_clean", 12),
    ("ai_adoption", None),
    ("ai_helps_with", None),
    ("modeling_clean", None),
    ("modeling_pain_points", None),
    ("bottleneck_clean", None),
    ("team_focus", None),
]
DASHBOARD_ORDINALS = ["org_size", "team_growth_2026", "ai_usage_frequency"]

# The sixteen single-dimension distributions of the dashboard.
DISTRIBUTION_DIMENSIONS = [
    "role_clean", "industry", "org_size", "region", "Category", "architecture_clean",
    "orchestration_clean", "team_growth_2026", "ai_usage_frequency", "ai_adoption",
    "ai_helps_with", "modeling_clean", "modeling_pain_points", "education_clean",
    "bottleneck_clean", "team_focus",
]

# Pain-point pairs offered as cohorts, and the dimensions a cohort is compared on.
PAIN_PAIR_PRESETS = [
    "Lack of ownership + Move fast pressure",
    "Hard to maintain + Move fast pressure",
    "Hard to maintain + Lack of ownership",
    "Move fast pressure + Tools inadequate",
    "Lack of ownership + Tools inadequate",
    "Hard to maintain + Tools inadequate",
]
COHORT_DIMENSIONS = [
    "bottleneck_clean", "team_growth_2026", "ai_adoption", "modeling_clean",
    "architecture_clean", "org_size", "industry", "role_clean", "region",
]

# The eighteen crosstab dimensions.
CROSSTAB_DIMENSIONS = [
    "role_clean", "org_size", "industry", "region", "ai_usage_frequency", "ai_adoption",
    "team_focus", "modeling_clean", "modeling_pain_points", "ai_helps_with",
    "architecture_clean", "bottleneck_clean", "orchestration_clean", "team_growth_2026",
    "education_clean", "management_vs_non", "Category", "fights_fires",
]

# Higher-or-Lower: the four bottlenecks and four roles of the bottleneck-by-role series.
HL_BOTTLENECKS = ["Legacy / tech debt", "Lack of leadership", "Poor requirements", "Data quality"]
HL_ROLES = ["Data Engineer", "Analytics Engineer", "Manager / Director / VP", "Data Architect"]

# Guess-the-Number score bands: (largest absolute error, points), first match wins.
GUESS_BANDS = [(2, 100), (5, 75), (10, 50), (20, 25), (25, 10)]
GUESS_QUESTIONS = 11
GUESS_MAX_POINTS = 100

# Higher-or-Lower points: 10 per correct answer times the streak, capped at 5.
HL_POINTS_PER_STREAK = 10
HL_STREAK_CAP = 5

# Streak badges: tier k once the streak reaches STREAK_TIERS[k - 1].
STREAK_TIERS = [3, 5, 7, 10]

# Grades of a finished guess game by average points (at least; first match wins).
GRADES = [(75, "Expert"), (50, "Solid"), (25, "Decent")]
LOWEST_GRADE = "Read the report"

# Seed of the Higher-or-Lower deck shuffle.
DECK_SEED = 42

# Game modes of the quiz app.
HIGHER_LOWER = "higher_lower"
GUESS = "guess"
GAME_MODES = [HIGHER_LOWER, GUESS]
