"""One function per published dataset: each takes a session and the folder holding the
landed tables, and returns the result as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.operators import balance, corrections, documents, model, next_weight, platform, prepare, quality, strength, summary, timeline
from liftwise.plans import store
from liftwise.plans.inputs import Inputs
from liftwise.session import new_output_dir


def overall_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct exercises, sets and volume per athlete over the whole log."""
    return summary.overall_totals(Inputs(spark, base_dir).sets)


def exercise_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete and exercise: sets, mean and top weight and reps, total and mean volume."""
    return summary.exercise_stats(Inputs(spark, base_dir).sets)


def category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete and muscle group: sets, mean and top weight and reps, total and mean volume."""
    return summary.category_stats(Inputs(spark, base_dir).sets)


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each muscle group's volume and its percentage of the athlete's volume."""
    return summary.category_share(Inputs(spark, base_dir).sets)


def category_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Muscle groups ranked per athlete by sets, volume, mean weight and mean reps."""
    return summary.category_ranking(Inputs(spark, base_dir).sets)


def top_exercises_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's ten exercises with the most volume."""
    return summary.top_exercises_by_volume(Inputs(spark, base_dir).sets)


def top_exercises_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's ten exercises with the most sets."""
    return summary.top_exercises_by_frequency(Inputs(spark, base_dir).sets)


def top_exercises_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's ten highest-volume exercises per muscle group, with statistics."""
    return summary.top_exercises_per_category(Inputs(spark, base_dir).sets)


def daily_set_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets logged per athlete and training day."""
    return summary.daily_set_counts(Inputs(spark, base_dir).sets)


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume per athlete and training day."""
    return summary.daily_volume(Inputs(spark, base_dir).sets)


def category_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Muscle group and matching rule of every distinct exercise name."""
    inp = Inputs(spark, base_dir)
    return summary.category_assignment(inp.set_log, inp.category_rules)


def exercise_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-safe slug of every distinct exercise name and how many names share it."""
    return summary.exercise_slugs(Inputs(spark, base_dir).set_log)


def exercise_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Across athletes: how many athletes do each exercise, its sets, volume and reach."""
    return summary.exercise_popularity(Inputs(spark, base_dir).uncategorised_sets)


def set_position_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weight per exercise and set position over each athlete's full grid."""
    return summary.set_position_matrix(Inputs(spark, base_dir).sets)


def sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions (athlete, title, day) with start, end and length in minutes."""
    return timeline.sessions(Inputs(spark, base_dir).sets)


def bucket_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, workouts, sets and exercises per month and year, and per quarter and period of the report year."""
    return timeline.bucket_totals(Inputs(spark, base_dir).sets)


def time_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workouts, volume, sets and session minutes per athlete and month or year."""
    return timeline.time_analysis(Inputs(spark, base_dir).sets)


def avg_session_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean session length per period of the report year, from each session's first logged length."""
    return timeline.avg_session_minutes(Inputs(spark, base_dir).sets)


def training_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workouts per week in each period of the report year."""
    return timeline.training_frequency(Inputs(spark, base_dir).sets)


def log_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line summary of each athlete's report year."""
    return timeline.log_overview(Inputs(spark, base_dir).sets)


def training_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct training dates, newest first, with labels and the total."""
    return timeline.training_dates(Inputs(spark, base_dir).sets)


def quarter_volume_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-year volume per quarter and its change from the previous quarter with data."""
    return timeline.quarter_volume_change(Inputs(spark, base_dir).sets)


def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete and month: workouts, sets, volume, session minutes and the top five exercises."""
    return timeline.monthly_summary(Inputs(spark, base_dir).sets)


def top_exercises_per_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top exercises by volume per month, report-year quarter and report-year period."""
    return timeline.top_exercises_per_bucket(Inputs(spark, base_dir).sets)


def source_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files that contribute sets to each athlete's report year."""
    inp = Inputs(spark, base_dir)
    return timeline.source_inventory(inp.sets, inp.export_files)


def big_three_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the bench press, squat and deadlift families, zeros for a lift never done."""
    sets = Inputs(spark, base_dir).sets
    return strength.big_three_stats(sets)


def big_three_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily weight, reps and volume series of the bench press, squat and deadlift families."""
    sets = Inputs(spark, base_dir).sets
    return strength.big_three_progress(sets)


def lift_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centred moving mean of each big-three lift's daily top weight, with a lower band."""
    sets = Inputs(spark, base_dir).sets
    return strength.lift_trend(strength.big_three_progress(sets))


def lift_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first day each big-three lift reached its heaviest daily top weight."""
    sets = Inputs(spark, base_dir).sets
    return strength.lift_peak(strength.big_three_progress(sets))


def personal_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top weight, best estimated 1RM and the set behind it for the four main barbell lifts."""
    sets = Inputs(spark, base_dir).sets
    return strength.personal_records(sets)


def training_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load ranges, reps, sets and rest per training zone from each main lift's 1RM."""
    sets = Inputs(spark, base_dir).sets
    return strength.training_zones(strength.personal_records(sets))


def goal_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Progress of each main lift toward a 20 percent 1RM gain over its baseline, with the year clock."""
    sets = Inputs(spark, base_dir).sets
    return strength.goal_progress(sets)


def lift_monthly_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-year monthly top weight and 1RM of seven lift families over working sets."""
    sets = Inputs(spark, base_dir).sets
    return strength.lift_monthly_max(sets)


def lift_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in 1RM from the first to the last month of the report year per lift family."""
    sets = Inputs(spark, base_dir).sets
    return strength.lift_gain(strength.lift_monthly_max(sets))


def quarter_1rm_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-year quarterly best 1RM of bench press, squat and deadlift, with the change."""
    sets = Inputs(spark, base_dir).sets
    return strength.quarter_1rm_change(sets)


def lift_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third-to-fourth-quarter verdict per big-three lift in the report year."""
    sets = Inputs(spark, base_dir).sets
    return strength.lift_regression(sets)


def pr_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best working-set weight and 1RM per exercise in the first quarter against later."""
    sets = Inputs(spark, base_dir).sets
    return strength.pr_comparison(sets)


def improvement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many exercises improved or stagnated between periods, and the mean gain."""
    sets = Inputs(spark, base_dir).sets
    return strength.improvement_summary(strength.pr_comparison(sets))


def top_improvers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's ten exercises with the largest percentage 1RM gain between periods."""
    sets = Inputs(spark, base_dir).sets
    return strength.top_improvers(strength.pr_comparison(sets))


def stagnant_exercises(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five mildest non-improving exercises per athlete between periods."""
    sets = Inputs(spark, base_dir).sets
    return strength.stagnant_exercises(strength.pr_comparison(sets))


def worst_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three lowest-ranked exercises per athlete, kept when they did not improve."""
    sets = Inputs(spark, base_dir).sets
    return strength.worst_regressions(strength.pr_comparison(sets))


def focus_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exercises to keep (top improvers) and to work on (worst regressions)."""
    sets = Inputs(spark, base_dir).sets
    return strength.focus_areas(strength.pr_comparison(sets))


def exercise_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heaviest weight and most reps per athlete and exercise, taken independently."""
    sets = Inputs(spark, base_dir).sets
    return strength.exercise_records(sets)


def strength_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-year working-set records per exercise: top weight, best 1RM, volume and sets."""
    sets = Inputs(spark, base_dir).sets
    return strength.strength_records(sets)


def best_volume_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exercise's highest-volume day per athlete."""
    sets = Inputs(spark, base_dir).sets
    return strength.best_volume_day(sets)


def record_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboards of each athlete's exercises by weight, reps, best day and 1RM."""
    sets = Inputs(spark, base_dir).sets
    return strength.record_leaderboard(sets)


def exercise_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily series of each athlete's five most frequent exercises."""
    sets = Inputs(spark, base_dir).sets
    return strength.exercise_progress(sets)


def flag_pr_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every set marked when it ties its exercise's all-time heaviest normal set."""
    sets = Inputs(spark, base_dir).sets
    return strength.flag_pr_sets(sets)


def category_share_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in each muscle group's share of volume from the first quarter to later."""
    sets = Inputs(spark, base_dir).sets
    return balance.category_share_shift(sets)


def focus_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Muscle groups whose share moved by more than three points, largest first."""
    sets = Inputs(spark, base_dir).sets
    return balance.focus_shifts(balance.category_share_shift(sets))


def balance_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Push-to-pull and upper-to-lower ratios for the report year and each period, with verdicts."""
    sets = Inputs(spark, base_dir).sets
    return balance.balance_verdicts(sets)


def undertrained_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Major muscle groups under 15 percent of the report-year volume."""
    sets = Inputs(spark, base_dir).sets
    return balance.undertrained_categories(sets)


def volume_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the volume change from the third to the fourth quarter."""
    sets = Inputs(spark, base_dir).sets
    return balance.volume_regression(sets)


def highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongest improvement, most-trained muscle group and volume trend of the report year."""
    sets = Inputs(spark, base_dir).sets
    return balance.highlights(sets)


def strength_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based strengths of the report year, with a default when none applies."""
    sets = Inputs(spark, base_dir).sets
    return balance.strength_findings(sets)


def improvement_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based points to improve, with a default when none applies."""
    sets = Inputs(spark, base_dir).sets
    return balance.improvement_findings(sets)


def period_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weight and reps of normal sets per period of the report year."""
    sets = Inputs(spark, base_dir).sets
    return balance.period_intensity(sets)


def rep_range_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of normal sets in heavy, moderate and high rep ranges per period."""
    sets = Inputs(spark, base_dir).sets
    return balance.rep_range_mix(sets)


def period_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-quarter against later values of six training metrics, with the change."""
    sets = Inputs(spark, base_dir).sets
    return balance.period_changes(sets)


def exercise_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report-year exercise classed as new, dropped or common between periods."""
    sets = Inputs(spark, base_dir).sets
    return balance.exercise_turnover(sets)


def exercise_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct exercises per period and how many are new or dropped."""
    sets = Inputs(spark, base_dir).sets
    return balance.exercise_variety(balance.exercise_turnover(sets))


def platform_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Across athletes: active, new and registered athletes, sessions, sets and volume per month."""
    inp = Inputs(spark, base_dir)
    return platform.platform_monthly_activity(inp.uncategorised_sets, inp.athletes)


def monthly_active_athletes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct athletes and exercises per month."""
    inp = Inputs(spark, base_dir)
    return platform.monthly_active_athletes_approx(inp.uncategorised_sets)


def lift_strength_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of athletes' best 1RM per main lift."""
    inp = Inputs(spark, base_dir)
    return platform.lift_strength_percentiles(strength.personal_records(inp.uncategorised_sets))


def export_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, invalid and repeated lines, sessions and a health status."""
    inp = Inputs(spark, base_dir)
    return quality.export_quality_report(inp.set_log, inp.export_files)


def export_overlap_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of each athlete's export files that share sessions, transitively."""
    inp = Inputs(spark, base_dir)
    return quality.export_overlap_groups(inp.set_log, inp.export_files)


def exercise_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete and exercise: statistics and every set in set order."""
    return documents.exercise_details(Inputs(spark, base_dir).sets)


def strength_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each main lift's monthly 1RM trend projected to year end against the goal."""
    return strength.strength_forecast(Inputs(spark, base_dir).sets)


def exercise_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a muscle-group classifier on labelled names, store it and predict every name."""
    inp = Inputs(spark, base_dir)
    path = new_output_dir(spark, "exercise_category_model")
    return model.exercise_category_model(inp.set_log, inp.exercise_labels, path)


def workout_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training days with their workouts, exercises and sets, record flags included."""
    return documents.workout_history(Inputs(spark, base_dir).sets)


def weekly_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive training weeks per athlete, with the longest marked."""
    return timeline.weekly_streaks(Inputs(spark, base_dir).sets)


def exercise_pairings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exercises trained in one session more or less often than by chance, across all athletes."""
    return platform.exercise_pairings(Inputs(spark, base_dir).uncategorised_sets)


def athlete_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's new athletes who train in each later month."""
    return platform.athlete_retention(Inputs(spark, base_dir).uncategorised_sets)


def month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each month's training had arrived by the end of that and every later month."""
    parsed = prepare.with_parsed_times(Inputs(spark, base_dir).set_log).where(prepare.is_valid_line())
    return platform.month_completeness(parsed.select("athlete_id", "title", F.col("start_ts").alias("start_time"), "landed_at"))


def export_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every set that an athlete added, removed or edited between two exports of a session."""
    inp = Inputs(spark, base_dir)
    return corrections.export_change_log(inp.uncategorised_sets, inp.export_files)


def training_load_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last seven days' volume against the weekly average of four weeks, per training day."""
    return timeline.training_load_ratio(Inputs(spark, base_dir, dedupe=True).sets)


def next_weight_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn which top weight each athlete will lift the next time they do an exercise."""
    return next_weight.next_weight_model(Inputs(spark, base_dir, dedupe=True).sets, new_output_dir(spark, "next_weight_model"))


def rpe_load_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean rated effort against weekly volume per lift family."""
    return strength.rpe_load_trend(Inputs(spark, base_dir, dedupe=True).sets)
