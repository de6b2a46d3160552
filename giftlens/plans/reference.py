"""DuckDB SQL stating what each job returns, with the jobs' default
parameters filled in. Each text runs over views named after the exports
(``donors``, ``donations``, ``campaigns``, ``donor_updates``). The tests run
both and compare the rows."""

from __future__ import annotations

from giftlens.operators import breakdowns as brk
from giftlens.operators import campaign_runs as runs
from giftlens.operators import campaigns as camp
from giftlens.operators import donors as don
from giftlens.operators import giving as giv
from giftlens.operators import income as inc
from giftlens.operators import lasting
from giftlens.operators import quality as qual
from giftlens.operators import reports as rep
from giftlens.operators.gifts import with_params
from giftlens.operators import changes as chg
from giftlens.operators import claims as clm
from giftlens.operators import facts as fct
from giftlens.operators import outreach as out
from giftlens.operators import records as rec
from giftlens.operators.gifts import GIFTS_CTE
from giftlens.plans import LAST_CLAIM, LOAD_DATE, REPORT_DATE, REPORT_YEAR
from giftlens.sources import loaders
from giftlens.streaming import gift_streams as gs


def reference_sql() -> dict[str, str]:
    as_of = REPORT_DATE.isoformat()
    sql = {
        "donation_calendar": inc.DONATION_CALENDAR_SQL,
        "ingest_summary": qual.INGEST_SUMMARY_SQL,
        "constraint_violations": qual.CONSTRAINT_VIOLATIONS_SQL,
        "duplicate_donor_count": qual.DUPLICATE_DONOR_COUNT_SQL,
        "dedup_donors": qual.DEDUP_DONORS_SQL,
        "orphan_donor_ids": qual.ORPHAN_DONOR_IDS_SQL,
        "negative_amount_count": qual.NEGATIVE_AMOUNT_COUNT_SQL,
        "donor_last_gift": with_params(don.DONOR_LAST_GIFT_SQL, as_of=as_of),
        "suppression_review": with_params(don.SUPPRESSION_REVIEW_SQL, as_of=as_of, days=1095),
        "data_completeness": qual.DATA_COMPLETENESS_SQL,
        "validation_report": with_params(qual.VALIDATION_REPORT_SQL, as_of=as_of),
        "campaign_summary": camp.CAMPAIGN_SUMMARY_SQL,
        "donor_stats": with_params(don.DONOR_STATS_SQL, as_of=as_of),
        "monthly_income": inc.MONTHLY_INCOME_SQL,
        "channel_income": inc.CHANNEL_INCOME_SQL,
        "headline_kpis": with_params(rep.HEADLINE_KPIS_SQL, as_of=as_of),
        "segment_distribution": with_params(rep.SEGMENT_DISTRIBUTION_SQL, as_of=as_of),
        "campaign_rag": camp.CAMPAIGN_RAG_SQL,
        "top_campaign": camp.TOP_CAMPAIGN_SQL,
        "top_channel": inc.TOP_CHANNEL_SQL,
        "findings_summary": with_params(rep.FINDINGS_SUMMARY_SQL, as_of=as_of),
        "donor_360": with_params(giv.DONOR_360_SQL, as_of=as_of),
        "annual_giving_statement": giv.ANNUAL_GIVING_STATEMENT_SQL,
        "yearly_retention_rate": giv.YEARLY_RETENTION_RATE_SQL,
        "acquisition_cohorts": giv.ACQUISITION_COHORTS_SQL,
        "donor_status_transitions": giv.DONOR_STATUS_TRANSITIONS_SQL,
        "reactivated_donors": with_params(giv.REACTIVATED_DONORS_SQL, gap_days=giv.REACTIVATION_GAP_DAYS),
        "new_donors_by_month": giv.NEW_DONORS_BY_MONTH_SQL,
        "upgrade_downgrade": with_params(giv.UPGRADE_DOWNGRADE_SQL, year=REPORT_YEAR),
        "donor_pareto": giv.DONOR_PARETO_SQL,
        "gift_intervals": giv.GIFT_INTERVALS_SQL,
        "regular_givers": with_params(giv.REGULAR_GIVERS_SQL, as_of=as_of, min_months=giv.REGULAR_MIN_MONTHS),
        "second_gift_conversion": giv.SECOND_GIFT_CONVERSION_SQL,
        "active_donor_trend": giv.ACTIVE_DONOR_TREND_SQL,
        "gift_campaign_run": runs.GIFT_CAMPAIGN_RUN_SQL,
        "campaign_run_performance": runs.CAMPAIGN_RUN_PERFORMANCE_SQL,
        "campaign_pacing": with_params(runs.CAMPAIGN_PACING_SQL, as_of=as_of),
        "campaign_daily_cumulative": runs.CAMPAIGN_DAILY_CUMULATIVE_SQL,
        "top_donors_per_campaign": with_params(runs.TOP_DONORS_PER_CAMPAIGN_SQL, k=runs.TOP_DONORS_PER_CAMPAIGN),
        "campaign_cooccurrence": runs.CAMPAIGN_COOCCURRENCE_SQL,
        "campaign_name_reconciliation": runs.CAMPAIGN_NAME_RECONCILIATION_SQL,
        "reactivation_by_campaign": with_params(runs.REACTIVATION_BY_CAMPAIGN_SQL, gap_days=giv.REACTIVATION_GAP_DAYS),
        "income_cube": brk.INCOME_CUBE_SQL,
        "fund_type_income_by_year": brk.FUND_TYPE_INCOME_BY_YEAR_SQL,
        "donor_type_income_by_year": brk.DONOR_TYPE_INCOME_BY_YEAR_SQL,
        "gift_aid_by_month": brk.GIFT_AID_BY_MONTH_SQL,
        "gift_aid_claim_batch": with_params(brk.GIFT_AID_CLAIM_BATCH_SQL, as_of=as_of),
        "gift_aid_ineligible_claims": brk.GIFT_AID_INELIGIBLE_CLAIMS_SQL,
        "late_gift_report": brk.LATE_GIFT_REPORT_SQL,
        "month_close_restatement": with_params(brk.MONTH_CLOSE_RESTATEMENT_SQL, close_days=brk.CLOSE_DAYS),
        "gift_resend_audit": brk.GIFT_RESEND_AUDIT_SQL,
        "first_gift_mismatch": brk.FIRST_GIFT_MISMATCH_SQL,
        "consent_coverage_by_region": brk.CONSENT_COVERAGE_BY_REGION_SQL,
        "missed_gift_aid": with_params(clm.MISSED_GIFT_AID_SQL, as_of=as_of),
        "giving_survival": with_params(lasting.GIVING_SURVIVAL_SQL, as_of=as_of),
        "heavy_hitter_donors": with_params(brk.HEAVY_HITTER_DONORS_SQL, min_share=brk.HEAVY_HITTER_SHARE),
    }
    sql.update(
        {
            "load_donors": loaders.LOAD_DONORS_SQL,
            "load_donations": with_params(loaders.LOAD_DONATIONS_SQL, as_of=LOAD_DATE.isoformat()),
            "load_campaigns": loaders.LOAD_CAMPAIGNS_SQL,
            "gift_upsert": f"WITH {GIFTS_CTE} SELECT * FROM gifts",
            "donor_change_apply": chg.DONOR_CHANGE_APPLY_SQL,
            "donor_history_versions": chg.DONOR_HISTORY_VERSIONS_SQL,
            "gdpr_erasure": chg.GDPR_ERASURE_SQL,
            "merge_duplicate_donors": rec.MERGE_DUPLICATE_DONORS_SQL,
            "gift_aid_claim_ledger": with_params(clm.GIFT_AID_CLAIM_LEDGER_SQL, last_claim=LAST_CLAIM.isoformat()),
            "gift_fact_table": fct.GIFT_FACT_TABLE_SQL,
            "month_end_snapshots": with_params(fct.MONTH_END_SNAPSHOTS_SQL, as_of=as_of),
            "outreach_list": with_params(out.OUTREACH_LIST_SQL, as_of=as_of),
            "recruitment_value": with_params(out.RECRUITMENT_VALUE_SQL, as_of=as_of),
            "refund_matching": rec.REFUND_MATCHING_SQL,
            "gift_stream_load": f"WITH {GIFTS_CTE} SELECT * FROM gifts",
            "stream_campaign_totals": gs.STREAM_CAMPAIGN_TOTALS_SQL,
            "stream_donor_last_gift": gs.STREAM_DONOR_LAST_GIFT_SQL,
            "stream_daily_income": gs.STREAM_DAILY_INCOME_SQL,
            "stream_quality_counts": gs.STREAM_QUALITY_COUNTS_SQL,
        }
    )
    reports = ["validation_report", "monthly_income", "channel_income", "segment_distribution", "campaign_rag",
               "headline_kpis"]
    sql["nightly_reports"] = "\nUNION ALL\n".join(
        f"SELECT '{r}' AS report, (SELECT count(*) FROM ({sql[r].strip()}))::BIGINT AS row_count" for r in reports
    )
    return sql
