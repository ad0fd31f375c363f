"""Registry of jobs by name. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

from cardmart.incremental import (
    band_history,
    cards,
    customers,
    live_fact,
    month_end,
    refresh,
)
from cardmart.learning import (
    clusters,
    fraud_score,
    lapse_score,
    linked_cards,
    relativities,
)
from cardmart.model import analysis, dimensions, staging, star
from cardmart.plans import build, export, stages
from cardmart.quality import (
    domains,
    drift,
    keys,
    labels,
    plausibility,
    profiling,
    reconciliation,
    unreadable,
)
from cardmart.reports import (
    controls,
    estimates,
    findings,
    fraud,
    overview,
    retention,
    segments,
)
from cardmart.sources import csv_lines, json_documents
from cardmart.streaming import (
    daily_kpis,
    fact_load,
    feed_checks,
    segment_fraud,
    velocity_bursts,
)

JOBS = {
    job.__name__: job
    for job in (
        csv_lines.ingest_transactions_csv,
        csv_lines.rejected_csv_lines,
        json_documents.convert_label_json,
        json_documents.convert_mcc_json,
        analysis.customer_value,
        analysis.monthly_trend,
        dimensions.dim_customer,
        dimensions.dim_card,
        dimensions.dim_mcc,
        dimensions.dim_date,
        staging.stage_transactions,
        staging.stage_users,
        staging.stage_cards,
        staging.stage_fraud_labels,
        star.star_wide_table,
        export.export_star,
        export.refresh_report,
        build.check_expected_counts,
        stages.build_dimensions,
        stages.build_fact,
        stages.build_analysis,
        domains.check_band_distribution,
        domains.check_value_domains,
        drift.check_feed_drift,
        keys.check_unique_keys,
        keys.check_foreign_keys,
        keys.orphan_keys,
        keys.check_card_ownership,
        keys.date_gaps,
        plausibility.check_card_validity,
        plausibility.double_charges,
        labels.check_label_fanout,
        labels.check_label_coverage,
        profiling.profile_columns,
        profiling.constant_columns,
        profiling.category_frequencies,
        profiling.approx_column_profile,
        profiling.approx_dominant_keys,
        reconciliation.reconcile_measures,
        unreadable.unreadable_values,
        controls.online_step_up_sizing,
        controls.velocity_rule_backtest,
        controls.category_rule_tradeoff,
        controls.payment_friction,
        controls.error_causes,
        estimates.approx_active_customers,
        estimates.approx_value_deciles,
        estimates.approx_amount_quantiles,
        fraud.fraud_by_channel,
        fraud.channel_shift,
        fraud.fraud_by_amount_band,
        fraud.fraud_by_mcc_group,
        fraud.fraud_by_age_band,
        fraud.fraud_by_card_product,
        fraud.value_risk_overlap,
        fraud.label_coverage_by_slice,
        fraud.risk_cohort_review,
        overview.kpi_overview,
        overview.kpi_sliced,
        overview.measures_any_context,
        overview.kpi_cube,
        overview.kpis_by_calendar,
        overview.kpis_by_weekday,
        overview.kpis_by_state,
        retention.inactive_customers,
        retention.value_concentration,
        retention.retention_targets,
        retention.retention_leverage,
        retention.decile_migration,
        retention.cohort_retention,
        retention.upsell_candidates,
        retention.spend_after_fraud,
        retention.card_usage,
        segments.top_decile_by_segment,
        segments.segment_drill_through,
        segments.segment_monthly_trend,
        segments.segment_growth,
        segments.value_by_income_band,
        segments.value_by_age_band,
        segments.value_by_credit_band,
        segments.segment_crosstab,
        segments.refund_netting,
        findings.segment_leaders,
        findings.fraud_rate_significance,
        customers.upsert_dim_customer,
        cards.upsert_dim_card,
        band_history.customer_band_history,
        month_end.refresh_model,
        live_fact.upsert_fact,
        live_fact.merge_late_labels,
        refresh.refresh_customer_value,
        refresh.refresh_monthly_trend,
        daily_kpis.stream_daily_channel_kpis,
        fact_load.stream_fact_load,
        feed_checks.stream_feed_checks,
        segment_fraud.stream_segment_fraud,
        velocity_bursts.stream_velocity_bursts,
        clusters.customer_behaviour_clusters,
        fraud_score.fraud_score_unlabelled,
        lapse_score.customer_lapse_score,
        linked_cards.fraud_linked_cards,
        relativities.fraud_risk_relativities,
    )
}
