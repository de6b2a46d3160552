"""Read-and-compute jobs: each reads the exports it needs from ``data_dir``
and returns the analysis as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftlens.operators import breakdowns as brk
from giftlens.operators import campaign_runs as runs
from giftlens.operators import campaigns as camp
from giftlens.operators import claims
from giftlens.operators import credit
from giftlens.operators import donors as don
from giftlens.operators import giving as giv
from giftlens.operators import income as inc
from giftlens.operators import lasting, levels, linkage
from giftlens.operators import modelling as mod
from giftlens.operators import outliers
from giftlens.operators import outreach as out
from giftlens.operators import quality as qual
from giftlens.operators import reports as rep
from giftlens.plans import REPORT_DATE, REPORT_YEAR
from giftlens.sources.tables import read_campaigns, read_donations, read_donors


def donation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.donation_calendar(read_donations(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.ingest_summary(read_donors(spark, data_dir), read_donations(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.constraint_violations(
        read_donors(spark, data_dir), read_donations(spark, data_dir), read_campaigns(spark, data_dir)
    )


def duplicate_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.duplicate_donors(read_donors(spark, data_dir))


def duplicate_donor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.duplicate_donor_count(read_donors(spark, data_dir))


def dedup_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.dedup_donors(read_donors(spark, data_dir))


def orphan_donor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.orphan_donor_ids(read_donors(spark, data_dir), read_donations(spark, data_dir))


def negative_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.negative_amount_count(read_donations(spark, data_dir))


def donor_last_gift(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return don.donor_last_gift(read_donations(spark, data_dir), as_of)


def suppression_review(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = 1095) -> DataFrame:
    return don.suppression_review(read_donations(spark, data_dir), as_of, days)


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.data_completeness(read_donations(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return qual.validation_report(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def consent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return don.consent_check(read_donors(spark, data_dir), read_donations(spark, data_dir))


def donor_retention(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return don.donor_retention(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.campaign_performance(read_donations(spark, data_dir), read_campaigns(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.campaign_summary(read_donations(spark, data_dir), read_campaigns(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return don.rfm_segments(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def donor_stats(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return don.donor_stats(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.monthly_income(read_donations(spark, data_dir))


def channel_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.channel_income(read_donors(spark, data_dir), read_donations(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return rep.headline_kpis(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def segment_distribution(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return rep.segment_distribution(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def campaign_rag(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.campaign_rag(read_donations(spark, data_dir), read_campaigns(spark, data_dir))


def top_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.top_campaign(read_donations(spark, data_dir))


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.top_channel(read_donors(spark, data_dir), read_donations(spark, data_dir))


def findings_summary(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return rep.findings_summary(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


# ----------------------------------------------------------------- giving


def donor_360(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return giv.donor_360(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def annual_giving_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.annual_giving_statement(read_donations(spark, data_dir))


def yearly_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.yearly_retention_rate(read_donations(spark, data_dir))


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.acquisition_cohorts(read_donations(spark, data_dir))


def donor_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.donor_status_transitions(read_donors(spark, data_dir), read_donations(spark, data_dir))


def reactivated_donors(spark: SparkSession, data_dir: str, gap_days: int = giv.REACTIVATION_GAP_DAYS) -> DataFrame:
    return giv.reactivated_donors(read_donations(spark, data_dir), gap_days)


def new_donors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.new_donors_by_month(read_donations(spark, data_dir))


def upgrade_downgrade(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    return giv.upgrade_downgrade(read_donations(spark, data_dir), year)


def rfm_scores(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return giv.rfm_scores(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def donor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.donor_pareto(read_donations(spark, data_dir))


def gift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.gift_intervals(read_donations(spark, data_dir))


def regular_givers(spark: SparkSession, data_dir: str, as_of=REPORT_DATE,
                   min_months: int = giv.REGULAR_MIN_MONTHS) -> DataFrame:
    return giv.regular_givers(read_donations(spark, data_dir), as_of, min_months)


def second_gift_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.second_gift_conversion(read_donations(spark, data_dir))


def active_donor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return giv.active_donor_trend(read_donations(spark, data_dir))


# ---------------------------------------------------------------- campaigns


def gift_campaign_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.gift_campaign_run(read_donations(spark, data_dir), read_campaigns(spark, data_dir))


def campaign_run_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.campaign_run_performance(read_donations(spark, data_dir), read_campaigns(spark, data_dir))


def campaign_pacing(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return runs.campaign_pacing(read_donations(spark, data_dir), read_campaigns(spark, data_dir), as_of)


def campaign_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.campaign_daily_cumulative(read_donations(spark, data_dir))


def top_donors_per_campaign(spark: SparkSession, data_dir: str, k: int = runs.TOP_DONORS_PER_CAMPAIGN) -> DataFrame:
    return runs.top_donors_per_campaign(read_donations(spark, data_dir), k)


def campaign_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.campaign_cooccurrence(read_donations(spark, data_dir))


def campaign_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.campaign_name_reconciliation(read_donations(spark, data_dir), read_campaigns(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.approx_campaign_reach(read_donations(spark, data_dir))


def approx_gift_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.approx_gift_amount_quantiles(read_donations(spark, data_dir))


def reactivation_by_campaign(spark: SparkSession, data_dir: str, gap_days: int = giv.REACTIVATION_GAP_DAYS) -> DataFrame:
    return runs.reactivation_by_campaign(read_donations(spark, data_dir), gap_days)


# -------------------------------------------------------------- breakdowns


def income_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.income_cube(read_donors(spark, data_dir), read_donations(spark, data_dir))


def fund_type_income_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.fund_type_income_by_year(read_donations(spark, data_dir))


def donor_type_income_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.donor_type_income_by_year(read_donors(spark, data_dir), read_donations(spark, data_dir))


def gift_aid_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.gift_aid_by_month(read_donors(spark, data_dir), read_donations(spark, data_dir))


def gift_aid_claim_batch(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return brk.gift_aid_claim_batch(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def gift_aid_ineligible_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.gift_aid_ineligible_claims(read_donors(spark, data_dir), read_donations(spark, data_dir))


def late_gift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.late_gift_report(read_donations(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str, close_days: int = brk.CLOSE_DAYS) -> DataFrame:
    return brk.month_close_restatement(read_donations(spark, data_dir), close_days)


def gift_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.gift_resend_audit(read_donations(spark, data_dir))


def first_gift_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.first_gift_mismatch(read_donors(spark, data_dir), read_donations(spark, data_dir))


def consent_coverage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return brk.consent_coverage_by_region(read_donors(spark, data_dir))


def heavy_hitter_donors(spark: SparkSession, data_dir: str, min_share: float = brk.HEAVY_HITTER_SHARE) -> DataFrame:
    return brk.heavy_hitter_donors(read_donations(spark, data_dir), min_share)


def donor_kmeans_segments(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return mod.donor_kmeans_segments(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def donor_lapse_model(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return mod.donor_lapse_model(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def lapse_model_evaluation(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return mod.lapse_model_evaluation(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def monthly_income_forecast(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return mod.monthly_income_forecast(read_donations(spark, data_dir), as_of)


def income_forecast_backtest(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return mod.income_forecast_backtest(read_donations(spark, data_dir), as_of)


def recruitment_value(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return out.recruitment_value(read_donations(spark, data_dir), read_campaigns(spark, data_dir), as_of)


def supporter_linkage(spark: SparkSession, data_dir: str, min_probability: float = 0.5) -> DataFrame:
    return linkage.supporter_linkage(read_donors(spark, data_dir), read_donations(spark, data_dir), min_probability)


def campaign_credit(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return credit.campaign_credit(read_donations(spark, data_dir), read_campaigns(spark, data_dir), as_of)


def future_giving(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return lasting.future_giving(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def giving_survival(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return lasting.giving_survival(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)


def income_level_shifts(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return levels.income_level_shifts(read_donations(spark, data_dir), read_campaigns(spark, data_dir), as_of)


def unusual_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.unusual_gifts(read_donations(spark, data_dir))


def missed_gift_aid(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return claims.missed_gift_aid(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of)
