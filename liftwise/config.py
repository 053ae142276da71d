"""Fixed definitions shared by the operators: formats, lift lists, zones and thresholds.

Every value here is a default; operators take them as parameters so a caller can
override any of them without touching the code.
"""

from __future__ import annotations

# Text layout of session start and end times in an export, e.g. `7 Jul 2025, 07:05`.
EXPORT_TIME_FORMAT = "d MMM yyyy, H:mm"

# Display label of a training date, e.g. `Jul 07, 2025`.
DATE_LABEL_FORMAT = "MMM dd, yyyy"

# The annual report looks at one calendar year; months 1..SPLIT_MONTH form period `Q1`.
REPORT_YEAR = 2025
SPLIT_MONTH = 3
PERIODS = ("Q1", "Later")
QUARTERS = ("Q1", "Q2", "Q3", "Q4")

# Measures that are filled with 0 when missing, and the notes filled with ''.
FILLED_MEASURES = ("weight_lbs", "reps", "distance_miles", "duration_seconds", "rpe")

# Muscle-group categories in report order; `Other` is the fallback of the keyword rules.
CATEGORIES = ("Chest", "Back", "Legs", "Shoulders", "Arms", "Core", "Other")
MAJOR_CATEGORIES = ("Chest", "Back", "Legs", "Shoulders")
PUSH_CATEGORIES = ("Chest", "Shoulders")
PULL_CATEGORIES = ("Back",)
UPPER_CATEGORIES = ("Chest", "Back", "Shoulders", "Arms")
LOWER_CATEGORIES = ("Legs",)

# Big-three lift families: (lift, required word, excluded words); case is ignored.
BIG_THREE = (
    ("bench_press", "bench press", ("incline", "decline", "close")),
    ("squat", "squat", ("bulgarian", "split")),
    ("deadlift", "deadlift", ("romanian", "sumo")),
)

# Lift families of the annual report, matched by name with no exclusions.
LIFT_FAMILIES = (
    "Bench Press",
    "Deadlift",
    "Squat",
    "Overhead Press",
    "Pull Up",
    "Hip Thrust",
    "Romanian Deadlift",
)

# Lifts compared quarter by quarter in the annual report.
QUARTER_LIFTS = ("Bench Press", "Squat", "Deadlift")

# Main barbell lifts of the records and goals pages: exact exercise titles.
MAIN_LIFTS = (
    "Bench Press (Barbell)",
    "Squat (Barbell)",
    "Deadlift (Barbell)",
    "Overhead Press (Barbell)",
)

# Training zones: (zone, low fraction, high fraction, reps, sets, rest) of a one-rep max.
TRAINING_ZONES = (
    ("hypertrophy", 0.65, 0.80, "8-15", "3-5", "60-90 s"),
    ("strength", 0.80, 0.90, "1-6", "3-6", "3-5 min"),
    ("power", 0.30, 0.60, "1-5", "3-6", "3-5 min"),
)

# Goal tracking: baseline window, anchor date, goal factor, recent-set count, as-of time.
GOAL_WINDOW_START = "2024-12-01"
GOAL_WINDOW_END = "2025-02-01"
GOAL_ANCHOR = "2025-01-01"
GOAL_FACTOR = 1.20
RECENT_SETS = 20
GOAL_AS_OF = "2025-12-03 16:04:00"

# Goal status thresholds on progress percentage, highest first; below the last one the
# status is `building_foundation`.
GOAL_STATUSES = (
    (100.0, "achieved"),
    (75.0, "almost_there"),
    (50.0, "good_progress"),
    (25.0, "getting_started"),
)

# Rep ranges: (upper rep bound inclusive, label); above the last bound is `High (13+)`.
REP_RANGES = (
    (5, "Heavy (1-5)"),
    (12, "Moderate (6-12)"),
)
REP_RANGE_TOP = "High (13+)"

# Balance thresholds of the annual report.
PUSH_PULL_HIGH = 1.5
PUSH_PULL_LOW = 0.7
UPPER_LOWER_HIGH = 2.5
UPPER_LOWER_LOW = 1.5
UNDERTRAINED_PCT = 15.0
FOCUS_SHIFT_POINTS = 3.0
SIGNIFICANT_DECLINE_PCT = -20.0

# Findings thresholds.
STRONG_PROGRESSION_PCT = 10.0
VOLUME_GROWTH_PCT = 10.0
BALANCED_PUSH_PULL = (0.8, 1.3)
CONSISTENT_PER_WEEK = 3.0
STAGNATION_SHARE = 0.3

# Ranking sizes.
TOP_VOLUME_N = 10
TOP_FREQUENCY_N = 10
TOP_PER_CATEGORY_N = 10
OVERVIEW_TOP_N = 15
PROGRESS_TOP_N = 5
MONTH_TOP_N = 5
QUARTER_TOP_N = 5
PERIOD_TOP_N = 10
IMPROVERS_N = 10
STAGNANT_N = 5
REGRESSIONS_N = 3
KEEP_N = 3
PREVIEW_N = 5

# Distribution shapes.
WEIGHT_BINS = 20
REPS_BINS = 15
DENSITY_POINTS = 200
TREND_HALF_WIDTH = 15
TREND_BAND = 0.85
