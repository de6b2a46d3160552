"""How long supporters keep giving, and what to expect of them next.

* ``giving_survival``: the share still giving after each number of months, by
  acquisition channel, with a test whether the channel differs from the others.
* ``future_giving``: expected gifts and income of the next year, and the chance
  that a supporter has not stopped for good.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.functions.text import ACQUISITION_CHANNELS, canonical_choice, sql_clean
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts, supporters
from giftlens.operators.scale import attach_row, checkpoint_dir
from giftlens.operators.texts import with_clean_texts


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def giving_survival(donors: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """Per acquisition channel (NULL is one) and duration in months: supporters who
    gave this long or longer, those who stopped then, the share still giving after it
    (Kaplan-Meier), and the channel's log-rank chi-square against all other channels.

    A supporter without gifts in the last twelve months has stopped; the others
    were still giving a year ago, and how long they go on is unknown. Gifts reduce to a
    first and last day per supporter, and supporters to counts per channel and
    month, so all later steps work on a few hundred rows.
    """
    end = F.add_months(as_date(as_of), -12)
    gifts = current_gifts(donations).where(F.col("donation_date") <= as_date(as_of))
    spans = gifts.groupBy("donor_id").agg(F.min("donation_date").alias("first"), F.max("donation_date").alias("last")).where(F.col("first") <= end)
    people = with_clean_texts(supporters(donors).select("donor_id", "acquisition_channel"), "acquisition_channel", source=donors)
    lives = people.join(spans, "donor_id").select(
        canonical_choice(F.col("acquisition_channel"), ACQUISITION_CHANNELS).alias("acquisition_channel"),
        (month_number(F.least("last", end)) - month_number(F.col("first"))).alias("duration"),
        (F.col("last") < end).alias("stops"),
    )
    counts = lives.groupBy("acquisition_channel", "duration").agg(F.count("*").alias("n"), F.count_if("stops").alias("stopped"))

    # Every channel at every duration: those that don't occur in it count for the test only.
    channels = counts.agg(F.collect_set(F.struct("acquisition_channel")).alias("channels"))
    grid = attach_row(counts.select("duration").distinct(), channels).select("duration", F.inline("channels"))
    same = grid["acquisition_channel"].eqNullSafe(counts["acquisition_channel"]) & (grid["duration"] == counts["duration"])
    table = grid.join(counts, same, "left").select(grid["acquisition_channel"], grid["duration"], F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("stopped", F.lit(0)).alias("stopped"))

    longer = Window.partitionBy("acquisition_channel").orderBy(F.col("duration").desc())
    table = table.withColumn("at_risk", F.sum("n").over(longer))
    moment = Window.partitionBy("duration")
    table = table.withColumns({"all_risk": F.sum("at_risk").over(moment), "all_stopped": F.sum("stopped").over(moment)})
    share = F.col("at_risk") / F.col("all_risk")
    spread = F.when(F.col("all_risk") > 1, F.col("all_stopped") * share * (1 - share) * (F.col("all_risk") - F.col("all_stopped")) / (F.col("all_risk") - 1))
    channel = Window.partitionBy("acquisition_channel")
    excess, variance = F.sum(F.col("stopped") - F.col("all_stopped") * share).over(channel), F.sum(spread).over(channel)
    table = table.withColumn("log_rank", F.when(variance > 0, excess * excess / variance)).where(F.col("n") > 0)
    shorter = channel.orderBy("duration")
    return table.select(
        "acquisition_channel",
        "duration",
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("stopped").cast("long").alias("stopped"),
        F.product(1 - F.col("stopped") / F.col("at_risk")).over(shorter).alias("survival"),
        "log_rank",
    )


GIVING_SURVIVAL_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
ends AS (SELECT (DATE '$as_of' - INTERVAL 12 MONTH)::DATE AS c),
spans AS (SELECT donor_id, min(donation_date) AS f, max(donation_date) AS l FROM gifts WHERE donation_date <= DATE '$as_of' GROUP BY 1),
named AS (SELECT donor_id, lower({sql_clean("acquisition_channel")}) AS k FROM supporters),
lives AS (
    SELECT CASE k WHEN 'online' THEN 'Online' WHEN 'direct mail' THEN 'Direct Mail' WHEN 'event' THEN 'Event'
                  WHEN 'referral' THEN 'Referral' WHEN 'legacy' THEN 'Legacy' END AS channel,
           date_diff('month', date_trunc('month', f), date_trunc('month', least(l, c)))::INTEGER AS months, l < c AS stops
    FROM named JOIN spans USING (donor_id), ends WHERE f <= c),
moments AS (SELECT DISTINCT months FROM lives), channels AS (SELECT DISTINCT channel FROM lives),
risk AS (
    SELECT c.channel, m.months, count(*) FILTER (l.channel IS NOT DISTINCT FROM c.channel) AS n1, count(*) AS n,
           count(*) FILTER (stops AND l.months = m.months) AS d,
           count(*) FILTER (stops AND l.months = m.months AND l.channel IS NOT DISTINCT FROM c.channel) AS d1,
           bool_or(l.months = m.months AND l.channel IS NOT DISTINCT FROM c.channel) AS occurs
    FROM moments m, channels c, lives l WHERE l.months >= m.months GROUP BY ALL),
tests AS (SELECT channel, sum(d1 - d * n1 / n) AS excess, sum(CASE WHEN n > 1 THEN d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) END) AS v
          FROM risk GROUP BY 1)
SELECT r.channel AS acquisition_channel, months AS duration, n1 AS at_risk, d1 AS stopped,
       product(1 - d1 / n1) OVER (PARTITION BY r.channel ORDER BY months) AS survival,
       CASE WHEN v > 0 THEN excess * excess / v END AS log_rank
FROM risk r JOIN tests t ON t.channel IS NOT DISTINCT FROM r.channel WHERE occurs
"""


# --------------------------------------------------------------- the next year

YEAR = 365.25
# The likelihood is summed over groups of supporters alike to a quarter of a year.
QUARTERS = 4


class Giving(NamedTuple):
    """Gifts come at a rate that differs between supporters by a gamma law
    (``shape``, ``scale`` in years). After each gift one stops for good with a chance
    that differs by a beta law (``stops``, ``stays``)."""

    shape: float
    scale: float
    stops: float
    stays: float


def log_likelihood(p: Giving, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, n: np.ndarray) -> float:
    """Of ``n`` supporters with ``repeats`` gifts after their first, the latest ``last`` years after it, ``age`` years ago."""
    most = int(repeats.max(initial=0))
    # log of rising factorials: shape (shape + 1) ... up to repeats, and so on.
    rising = [np.append(0, np.cumsum(np.log(start + np.arange(most + 1)))) for start in (p.shape, p.stays, p.stops + p.stays)]
    gifts = rising[0][repeats] + p.shape * math.log(p.scale)
    power = p.shape + repeats
    goes_on = rising[1][repeats + 1] - power * np.log(p.scale + age)
    stopped = math.log(p.stops) + rising[1][repeats] - power * np.log(p.scale + last)
    return float(n @ (gifts + np.logaddexp(goes_on, stopped) - rising[2][repeats + 1]))


def fit_giving(repeats: np.ndarray, last: np.ndarray, age: np.ndarray, n: np.ndarray, steps: int = 400) -> Giving:
    """The most likely laws, by a downhill simplex search over their logarithms."""

    def loss(x: np.ndarray) -> float:
        return -log_likelihood(Giving(*np.exp(np.clip(x, -7, 9))), repeats, last, age, n)

    simplex = np.log([1.0, 1.0, 0.5, 5.0]) + np.vstack([np.zeros(4), np.eye(4)])
    losses = np.array([loss(x) for x in simplex])
    for _ in range(steps):
        order = np.argsort(losses, kind="stable")
        simplex, losses = simplex[order], losses[order]
        if losses[-1] - losses[0] <= 1e-9 * abs(losses[0]):
            break
        middle = simplex[:-1].mean(axis=0)

        def at(step: float, middle=middle, worst=simplex[-1]) -> tuple[np.ndarray, float]:
            x = middle + step * (middle - worst)
            return x, loss(x)

        x, new = at(1.0)
        if new < losses[0]:
            further = at(2.0)
            x, new = further if further[1] < new else (x, new)
        elif new >= losses[-2]:
            x, new = at(0.5 if new < losses[-1] else -0.5)
        if new < losses[-1]:
            simplex[-1], losses[-1] = x, new
        else:
            simplex[1:] = (simplex[1:] + simplex[0]) / 2
            losses[1:] = [loss(x) for x in simplex[1:]]
    return Giving(*np.exp(np.clip(simplex[np.argmin(losses)], -7, 9)).tolist())


def scored_at(gifts: DataFrame, known: DataFrame, day: Column, until: Column) -> DataFrame:
    """Chances and expectations of each ``known`` supporter who gave up to ``day``, from those gifts alone."""
    amount = F.coalesce("amount", F.lit(0)).cast("double")
    before, after = F.col("donation_date") <= day, (F.col("donation_date") > day) & (F.col("donation_date") <= until)
    people = gifts.groupBy("donor_id").agg(
        F.count_if(before).alias("gifts_so_far"),
        F.min("donation_date").alias("first"),
        F.max(F.when(before, F.col("donation_date"))).alias("latest"),
        F.sum(F.when(before, amount)).alias("total"),
        F.sum(F.when(before, amount * amount)).alias("squares"),
        F.count_if(after).alias("actual_gifts"),
        F.coalesce(F.sum(F.when(after, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("actual_income"),
    )
    # Supporters are looked up once their gifts are summed, so one with a tenth of all gifts is one row here.
    people = people.where(F.col("gifts_so_far") > 0).join(known, "donor_id", "left_semi").withColumns(
        {"last": F.datediff("latest", "first") / YEAR, "age": F.datediff(day, "first") / YEAR, "repeats": F.col("gifts_so_far") - 1}
    )
    people = people.checkpoint()

    # Rows for the fit: quarters squared times numbers of gifts, however many supporters there are.
    quarter = [(F.round(F.col(c) * QUARTERS) / QUARTERS).alias(c) for c in ("last", "age")]
    groups = people.where(F.col("repeats") <= FITTED_REPEATS).groupBy("repeats", *quarter).agg(F.count("*").alias("n")).collect()
    columns = np.array([(r.repeats, r["last"], r.age, r.n) for r in groups], float).reshape(-1, 4).T
    p = fit_giving(columns[0].astype(np.int64), *columns[1:])

    # How much a supporter's own mean gift tells against that of all: by the spread within and between supporters.
    n, mean = F.col("gifts_so_far"), F.col("total") / F.col("gifts_so_far")
    s = people.agg(
        F.sum(n).alias("gifts"), F.count("*").alias("people"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.sum(F.col("total") * mean).alias("between"), F.sum(n * n).alias("sizes"),
    ).first()
    typical, weight = 0.0, 0.0
    if s.gifts:
        typical = s.total / s.gifts
        within = (s.squares - s.between) / max(s.gifts - s.people, 1)
        room = s.gifts - s.sizes / s.gifts
        apart = (s.between - s.total * typical - (s.people - 1) * within) / room if room > 0 else 0.0
        weight = within / apart if apart > 0 else 1e9
    power = F.lit(p.shape) + F.col("repeats")
    stopped = F.lit(p.stops) / (F.lit(p.stays) + F.col("repeats")) * F.exp(power * F.log((F.lit(p.scale) + F.col("age")) / (F.lit(p.scale) + F.col("last"))))
    alive = 1 / (1 + stopped)
    # The chance to stop after a gift, for someone who hasn't yet.
    stops = F.lit(p.stops) / (F.lit(p.stops + p.stays) + n)
    expected = alive * -F.expm1(-power * F.log1p(stops / (F.lit(p.scale) + F.col("age")))) / stops
    return people.select(
        "donor_id",
        day.alias("scored_at"),
        n.cast("long").alias("gifts_so_far"),
        expected.alias("expected_gifts"),
        (expected * (F.col("total") + weight * typical) / (n + weight)).alias("expected_income"),
        alive.alias("still_giving"),
        "actual_gifts",
        "actual_income",
    )


# Supporters with more gifts than this after their first are scored but do not shape the laws.
FITTED_REPEATS = 200


def future_giving(donors: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """What each supporter is expected to give in the twelve months after ``as_of``, and
    after the same day a year earlier, where it stands beside what they gave.

    The laws behind it (see ``Giving``) are fitted on counts of supporters with like
    histories, anew for each of the two days and from gifts up to it alone. The mean
    gift is the supporter's own, drawn towards that of all the more the fewer gifts there are.
    Runs Spark jobs when called.
    """
    checkpoint_dir(donations.sparkSession)
    end = as_date(as_of)
    known = supporters(donors).select("donor_id")
    gifts = current_gifts(donations).where(F.col("donation_date") <= end).select("donor_id", "donation_date", "amount")
    now = scored_at(gifts, known, end, end).withColumns({"actual_gifts": F.lit(None).cast("long"), "actual_income": F.lit(None).cast("decimal(20,2)")})
    return now.unionByName(scored_at(gifts, known, F.add_months(end, -12), end))
