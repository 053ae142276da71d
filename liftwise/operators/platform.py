"""Cross-athlete views for the platform: monthly activity, exercise popularity and
approximate dashboard counters and strength standards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.operators.summary import K

PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def platform_monthly_activity(sets: DataFrame, athletes: DataFrame) -> DataFrame:
    """Active, new and registered athletes, sessions, sets and volume per month.

    `registered` is a running count of sign-ups per month; the month table is bounded
    by the calendar, so its single ordered window stays small at any data volume."""
    totals = sets.groupBy("month").agg(
        F.count_distinct(K).alias("active_athletes"),
        F.count_distinct(K, "title", "date").alias("sessions"),
        F.count(F.lit(1)).alias("sets"),
        F.sum("volume").alias("volume"),
    )
    first_month = sets.groupBy(K).agg(F.min("month").alias("month"))
    new = first_month.groupBy("month").agg(F.count(F.lit(1)).alias("new_athletes"))
    joined = athletes.where(F.col("joined_on").isNotNull()).groupBy(
        F.date_format("joined_on", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("_joined"))
    months = totals.select("month").unionByName(joined.select("month")).distinct()
    running = (
        months.join(joined, "month", "left")
        .withColumn(
            "registered",
            F.sum(F.coalesce("_joined", F.lit(0))).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select("month", "registered")
    )
    return (
        totals.join(new, "month", "left")
        .join(running, "month", "left")
        .select(
            "month", "active_athletes", F.coalesce("new_athletes", F.lit(0)).alias("new_athletes"), "sessions", "sets",
            "volume", F.col("registered").cast("bigint"),
        )
    )


def monthly_active_athletes_approx(sets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct athletes and exercises per month; the sketches
    merge map-side, so no distinct keys are shuffled."""
    return sets.groupBy("month").agg(
        F.approx_count_distinct(K, rsd).cast("double").alias("active_athletes_est"),
        F.approx_count_distinct("exercise_title", rsd).cast("double").alias("exercises_est"),
        F.count(F.lit(1)).alias("sets"),
    )


def lift_strength_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of athletes' best one-rep max per main lift."""
    vals = records.where(F.col("estimated_1rm") > 0)
    q = F.percentile_approx("estimated_1rm", list(PERCENTILES), accuracy)
    g = vals.groupBy("lift").agg(F.count(F.lit(1)).alias("athletes"), q.alias("_q"))
    return g.select(
        "lift", "athletes", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(PERCENTILES)]
    )


def exercise_pairings(sets: DataFrame) -> DataFrame:
    """Pairs of exercises done in one session, and how much more often than by chance.

    A session is (athlete, title, date) and an exercise counts once in it. Pairs arise only within
    a session, from its sorted list of exercises, and are summed per athlete and then over all, so
    that popular pairs are combined before the shuffle. `times_expected` is above 1 when the two
    meet more often than their own frequencies suggest."""
    names = sets.select(K, "title", "date", "exercise_title").distinct()
    sessions = names.groupBy(K, "title", "date").agg(F.array_sort(F.collect_list("exercise_title")).alias("names")).select(K, "names")
    partners = F.transform("names", lambda a, i: F.struct(a.alias("exercise_a"), F.slice("names", i + 2, F.size("names")).alias("others")))
    pairs = (
        sessions.select(K, F.inline(partners))
        .select(K, "exercise_a", F.explode("others").alias("exercise_b"))
        .groupBy("exercise_a", "exercise_b", K).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("exercise_a", "exercise_b").agg(F.sum("n").alias("sessions_both"), F.count(F.lit(1)).alias("athletes"))
    )
    each = names.groupBy("exercise_title").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: each.select(F.col("exercise_title").alias(f"exercise_{side}"), F.col("n").alias(f"sessions_{side}"))
    everyone = sessions.agg(F.count(F.lit(1))).scalar()
    expected = F.col("sessions_both").cast("double") * everyone / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return pairs.join(of("a"), "exercise_a").join(of("b"), "exercise_b").select(
        "exercise_a", "exercise_b", "sessions_a", "sessions_b", "sessions_both", "athletes", expected.alias("times_expected")
    )


def months_between(month: Column, start: Column) -> Column:
    """Calendar months from `start` to `month`, both as `yyyy-MM` text."""
    number = lambda m: F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")
    return number(month) - number(start)


def months_from(first: Column, last: Column) -> Column:
    """Every calendar month from `first` to `last`, as `yyyy-MM` text."""
    months = F.sequence(F.to_date(F.concat(first, F.lit("-01"))), F.to_date(F.concat(last, F.lit("-01"))), F.expr("interval 1 month"))
    return F.transform(months, lambda m: F.date_format(m, "yyyy-MM"))


def athlete_retention(sets: DataFrame) -> DataFrame:
    """Of the athletes who began in the same month, how many train in that and each later month.

    Every cohort has a row for each calendar month up to the log's last, also for months in which
    none of its athletes trained. Athletes who come back after a break count again."""
    active = sets.select(K, "month").distinct()
    joined = active.groupBy(K).agg(F.min("month").alias("cohort_month"))
    cohorts = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_athletes"))
    seen = active.join(joined, K).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_athletes"))
    last = active.agg(F.max("month")).scalar()
    grid = cohorts.withColumn("last", last).withColumn("month", F.explode(months_from(F.col("cohort_month"), F.col("last"))))
    counts = grid.join(seen, ["cohort_month", "month"], "left").withColumn("active_athletes", F.coalesce("active_athletes", F.lit(0)))
    return counts.select(
        "cohort_month", "month", months_between(F.col("month"), F.col("cohort_month")).alias("months_since"), "cohort_athletes",
        "active_athletes", (F.col("active_athletes") / F.col("cohort_athletes") * 100).alias("retention"),
    )


def month_completeness(lines: DataFrame) -> DataFrame:
    """How much of each month's training had arrived by the end of that and every later month.

    `lines` are valid lines with `start_time` parsed and `landed_at`. A session is known from the
    first landing of any of its lines; later exports of it change nothing. Sessions that landed
    before their own month count as known in it."""
    first = lines.groupBy(K, "title", "start_time").agg(F.min("landed_at").alias("landed_at"))
    month = F.date_format("start_time", "yyyy-MM")
    arrived = first.groupBy(month.alias("month"), F.greatest(month, F.date_format("landed_at", "yyyy-MM")).alias("as_of_month")).agg(F.count(F.lit(1)).alias("n"))
    totals = arrived.groupBy("month").agg(F.sum("n").alias("all_sessions"))
    last = lines.agg(F.max(F.date_format("landed_at", "yyyy-MM"))).scalar()
    grid = totals.withColumn("last", F.greatest("month", last))
    grid = grid.withColumn("as_of_month", F.explode(months_from(F.col("month"), F.col("last")))).drop("last")
    known = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("month").orderBy("as_of_month"))
    return grid.join(arrived, ["month", "as_of_month"], "left").select(
        "month", "as_of_month", months_between(F.col("as_of_month"), F.col("month")).alias("months_later"), known.alias("known_sessions"),
        "all_sessions", (known / F.col("all_sessions") * 100).alias("known_percent"),
    )
