"""Find supporter records that probably belong to one person.

Every pair of records agrees in some details and differs in others. How telling
an agreement is follows from the data: the pairs are a mix of a few that are one
person and many that agree by chance, and expectation-maximisation finds that mix
from how many pairs show each pattern of agreement. No pair is formed for that:
a group of n records that share some details holds n(n-1)/2 pairs, and
inclusion-exclusion turns the pairs that agree in at least these details into
those that agree in exactly them.

Only pairs that are probable enough are then formed, by joining records on the
very details that make them so.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.functions.text import ACQUISITION_CHANNELS, DONOR_TYPES, canonical_choice, clean_text_jvm
from giftlens.operators.gifts import current_gifts, supporters
from giftlens.operators.scale import checkpoint_dir
from giftlens.operators.texts import with_clean_texts

DETAILS = ["donor_type", "acquisition_channel", "region", "first_gift_date", "usual_campaign", "gift_size"]
# Where the search for the mix starts: one person's records agree in most details.
FIRST_AGREEMENT = 0.9
STEPS = 10_000
# One person has few records that differ, so matches grow with the records and not with their pairs.
MATCHES_PER_RECORD = 2


def comparable_records(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Each supporter record with its DETAILS in comparable form.

    ``usual_campaign`` is the campaign with most of its gifts, ``gift_size`` the
    power of two below its mean gift; both are NULL without gifts."""
    people = with_clean_texts(supporters(donors), "donor_type", "acquisition_channel", "region", source=donors).select(
        "donor_id",
        canonical_choice(F.col("donor_type"), DONOR_TYPES).alias("donor_type"),
        canonical_choice(F.col("acquisition_channel"), ACQUISITION_CHANNELS).alias("acquisition_channel"),
        F.lower("region").alias("region"),
        "first_gift_date",
    )
    campaign = F.lower(clean_text_jvm("campaign")).alias("campaign")
    per_campaign = current_gifts(donations).groupBy("donor_id", campaign).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    mean = F.sum("total") / F.sum("n")
    habits = per_campaign.groupBy("donor_id").agg(
        F.max(F.when(F.col("campaign").isNotNull(), F.struct("n", "campaign")))["campaign"].alias("usual_campaign"),
        F.floor(F.log2(F.when(mean > 0, mean))).cast("int").alias("gift_size"),
    )
    return people.join(habits, "donor_id", "left")


def pairs_by_agreement(profiles: DataFrame, details: list[str]) -> np.ndarray:
    """How many pairs of records agree in exactly each set of details.

    Set s has detail i if its bit i is 1. ``profiles`` has one row for each
    combination of details, with the number ``n`` of its records."""
    size = 1 << len(details)
    # Numbers are grouped faster than texts.
    profiles = profiles.select("n", *[F.when(F.col(d).isNotNull(), F.xxhash64(d)).alias(d) for d in details])
    sets = F.grouping_id()
    # grouping_id has a 1 for what is summed over, the first detail in the highest bit.
    shared = [F.when(F.grouping(d) == 0, F.col(d).isNotNull()).otherwise(True) for d in details]
    known = shared[0]
    for x in shared[1:]:
        known &= x
    groups = profiles.cube(*details).agg(sets.alias("over"), known.alias("known"), F.sum("n").cast("decimal(38,0)").alias("n"))
    rows = groups.where("known").groupBy("over").agg(F.sum(F.expr("n * (n - 1) / 2")).alias("pairs")).collect()
    pairs = np.zeros(size)
    for r in rows:
        kept = size - 1 - r.over
        pairs[sum(1 << i for i in range(len(details)) if kept >> (len(details) - 1 - i) & 1)] = float(r.pairs)
    for i in range(len(details)):
        without = np.flatnonzero(~np.arange(size) >> i & 1)
        pairs[without] -= pairs[without | 1 << i]
    return np.maximum(pairs, 0)


class Agreement(NamedTuple):
    """``share``: pairs that are one person, of all pairs. Then how often each
    detail agrees ``within`` one person's records, and ``by_chance``."""

    share: float
    within: list[float]
    by_chance: list[float]


def fit_agreement(pairs: np.ndarray, n_details: int, most: float = np.inf) -> Agreement:
    """The mix of matches and chance that explains ``pairs`` (by agreement) best.

    Details first count as independent among pairs that agree by chance. If that takes more than ``most`` pairs for
    matches, it has mistaken details that go together, such as campaign and size of gifts, for one person's. Then
    any two details may depend on each other, and there are at most ``most`` matches."""
    fit = _fit(pairs, n_details, [], np.inf)
    if fit.share * pairs.sum() <= most:
        return fit
    return _fit(pairs, n_details, list(combinations(range(n_details), 2)), most)


def _fit(pairs: np.ndarray, n_details: int, dependent: list[tuple[int, int]], most: float) -> Agreement:
    agrees = (np.arange(pairs.size)[:, None] >> np.arange(n_details) & 1).astype(bool)
    together = [agrees[:, i] + 2 * agrees[:, j] for i, j in dependent]
    total = max(pairs.sum(), 1.0)
    # Nearly all pairs agree by chance only.
    by_chance = np.clip(pairs @ agrees / total, 1e-12, 1 - 1e-12)
    chance = np.where(agrees, by_chance, 1 - by_chance).prod(axis=1)
    within, share = np.maximum(np.full(n_details, FIRST_AGREEMENT), by_chance), min(0.1, 1 / np.sqrt(total))
    for _ in range(STEPS):
        match = share * np.where(agrees, within, 1 - within).prod(axis=1)
        weight = pairs * match / (match + (1 - share) * chance)
        if weight.sum() <= 0:
            break
        share = float(np.clip(weight.sum() / total, 1e-18, min(0.5, most / total)))
        others = (pairs - weight) / (total - weight.sum())
        by_chance = np.clip((pairs - weight) @ agrees / (total - weight.sum()), 1e-12, 1 - 1e-12)
        if not together:
            chance = np.where(agrees, by_chance, 1 - by_chance).prod(axis=1)
        for duo in together:
            # Scaled so that these two details agree together as often as they do in the other pairs.
            chance = chance * (np.bincount(duo, others, 4) / np.maximum(np.bincount(duo, chance, 4), 1e-300))[duo]
        # To agree is never a reason against a match.
        new = np.clip(weight @ agrees / weight.sum(), by_chance, 1 - 1e-6)
        done, within = np.abs(new - within).max() < 1e-10, new
        if done:
            break
    return Agreement(share, within.tolist(), by_chance.tolist())


def log_odds(fit: Agreement, details: list[str], agree: int) -> Column:
    """Log-odds that records agreeing in exactly the set ``agree`` are one person.

    To share a rare value tells more: its share of all records is the chance that another record has it too."""
    total = F.lit(float(np.log(fit.share / (1 - fit.share))))
    for i, d in enumerate(details):
        if agree >> i & 1:
            # A detail that agrees no more often than by chance tells nothing.
            telling = fit.within[i] > fit.by_chance[i] * (1 + 1e-6)
            total += F.greatest(F.lit(0.0), F.log(F.lit(fit.within[i]) / F.col(f"share_{d}"))) if telling else F.lit(0.0)
        else:
            total += F.lit(float(np.log((1 - fit.within[i]) / (1 - fit.by_chance[i]))))
    return total


def linked_records(records: DataFrame, details: list[str], min_probability: float) -> DataFrame:
    """``donor_id``, ``match_id``, ``probability`` and the details that ``agree`` for each probable match among ``records``.

    Records with the same details are one profile; each is listed with the profile's
    smallest donor_id. Profiles that differ are listed by their smallest donor_ids, and all their
    records match alike. So no link is lost, but a thousand copies give a thousand rows, not a million.
    NULL agrees with nothing. Runs Spark jobs when called.
    """
    checkpoint_dir(records.sparkSession)
    records = records.select("donor_id", *details).checkpoint()
    profiles = records.groupBy(*details).agg(F.min("donor_id").alias("first"), F.count("*").alias("n"))
    n_records = max(records.count(), 1)
    pairs = pairs_by_agreement(profiles, details)
    # Of a match that has copies, which agree in everything, each copy counts.
    fit = fit_agreement(pairs, len(details), MATCHES_PER_RECORD * (n_records + 2 * pairs[-1]))

    rated = profiles
    for d in details:
        # One row for each value of a detail.
        shares = records.where(F.col(d).isNotNull()).groupBy(d).agg((F.count("*") / n_records).alias(f"share_{d}"))
        rated = rated.join(shares, d, "left")

    least = float(np.log(min_probability / (1 - min_probability)))
    options = []
    for agree in range(1, 1 << len(details)):
        held = [d for i, d in enumerate(details) if agree >> i & 1]
        known = F.lit(True)
        for d in held:
            known &= F.col(d).isNotNull()
        odds = log_odds(fit, details, agree)
        options.append(F.when(known & (odds >= least), F.struct(F.lit(agree).alias("agree"), odds.alias("odds"), F.xxhash64(F.lit(agree), *held).alias("key"))))
    keyed = rated.select("first", "n", *details, F.explode(F.array_compact(F.array(*options))).alias("by"))
    keyed = keyed.select("first", "n", *details, "by.*").checkpoint()

    def agreement(a: str, b: str) -> Column:
        return sum((F.when(F.col(f"{a}.{d}") == F.col(f"{b}.{d}"), 1 << i).otherwise(0) for i, d in enumerate(details)), F.lit(0))

    # A pair meets under every telling set of details it shares, and counts under the set of all that it shares.
    a, b = keyed.alias("a"), keyed.select("first", *details, "agree", "key").alias("b")
    between = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.agree") == F.col("b.agree")) & (F.col("a.first") < F.col("b.first")))
    between = between.where(agreement("a", "b") == F.col("a.agree"))
    between = between.select(F.col("b.first").alias("donor_id"), F.col("a.first").alias("match_id"), "a.odds", "a.agree")

    whole = sum((F.when(F.col(d).isNotNull(), 1 << i).otherwise(0) for i, d in enumerate(details)), F.lit(0))
    copied = keyed.where((F.col("n") > 1) & (F.col("agree") == whole)).select("first", *details, "odds", "agree").alias("p")
    same = [F.col(f"r.{d}").eqNullSafe(F.col(f"p.{d}")) for d in details]
    within = records.alias("r").join(copied, same).where("r.donor_id > p.first")
    within = within.select("donor_id", F.col("p.first").alias("match_id"), "odds", "agree")

    names = F.array_compact(F.array(*[F.when(F.col("agree").bitwiseAND(1 << i) > 0, d) for i, d in enumerate(details)]))
    return between.unionByName(within).select("donor_id", "match_id", (1 / (1 + F.exp(-F.col("odds")))).alias("probability"), names.alias("agree"))


def supporter_linkage(donors: DataFrame, donations: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Pairs of supporter records that are one person with at least ``min_probability``; see ``linked_records``."""
    return linked_records(comparable_records(donors, donations), DETAILS, min_probability)
