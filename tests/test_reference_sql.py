import os

import pytest

from vitrine.plans import analysis_jobs, cleaning_jobs, column_jobs, mart_jobs, quality_jobs, star_jobs, stewardship_jobs

from reference_compare import duck, same_rows

CASES = {
    "normalize_text": (column_jobs.normalize_text, column_jobs.NORMALIZE_TEXT_SQL),
    "normalize_case": (column_jobs.normalize_case, column_jobs.NORMALIZE_CASE_SQL),
    "cnpj_normalize": (column_jobs.cnpj_normalize, column_jobs.CNPJ_NORMALIZE_SQL),
    "cnpj_validate": (column_jobs.cnpj_validate, column_jobs.CNPJ_VALIDATE_SQL),
    "parse_mixed_dates": (column_jobs.parse_mixed_dates, column_jobs.PARSE_MIXED_DATES_SQL),
    "parse_money": (column_jobs.parse_money, column_jobs.PARSE_MONEY_SQL),
    "coerce_numeric": (column_jobs.coerce_numeric, column_jobs.COERCE_NUMERIC_SQL),
    "null_out_of_range": (column_jobs.null_out_of_range, column_jobs.NULL_OUT_OF_RANGE_SQL),
    "state_to_region": (column_jobs.state_to_region, column_jobs.STATE_TO_REGION_SQL),
    "unit_ticket": (column_jobs.unit_ticket, column_jobs.UNIT_TICKET_SQL),
    "drop_null_keys": (cleaning_jobs.drop_null_keys, cleaning_jobs.DROP_NULL_KEYS_SQL),
    "dedup_keep_first": (cleaning_jobs.dedup_keep_first, cleaning_jobs.DEDUP_KEEP_FIRST_SQL),
    "filter_valid_sales": (cleaning_jobs.filter_valid_sales, cleaning_jobs.FILTER_VALID_SALES_SQL),
    "clean_transactions": (cleaning_jobs.clean_transactions, cleaning_jobs.CLEAN_TRANSACTIONS_SQL),
    "clean_businesses": (cleaning_jobs.clean_businesses, cleaning_jobs.CLEAN_BUSINESSES_SQL),
    "drop_orphans": (cleaning_jobs.drop_orphans, cleaning_jobs.DROP_ORPHANS_SQL),
    "surrogate_keys": (cleaning_jobs.surrogate_keys, cleaning_jobs.SURROGATE_KEYS_SQL),
    "dim_category": (star_jobs.dim_category, star_jobs.DIM_CATEGORY_SQL),
    "dim_time": (star_jobs.dim_time, star_jobs.DIM_TIME_SQL),
    "dim_business": (star_jobs.dim_business, star_jobs.DIM_BUSINESS_SQL),
    "business_metrics": (star_jobs.business_metrics, star_jobs.BUSINESS_METRICS_SQL),
    "sales_wide": (star_jobs.sales_wide, star_jobs.SALES_WIDE_SQL),
    "top_businesses": (analysis_jobs.top_businesses, analysis_jobs.TOP_BUSINESSES_SQL),
    "category_month_heatmap": (analysis_jobs.category_month_heatmap, analysis_jobs.CATEGORY_MONTH_HEATMAP_SQL),
    "weekday_vs_weekend": (analysis_jobs.weekday_vs_weekend, analysis_jobs.WEEKDAY_VS_WEEKEND_SQL),
    "channel_evolution": (analysis_jobs.channel_evolution, analysis_jobs.CHANNEL_EVOLUTION_SQL),
    "mom_trend": (analysis_jobs.mom_trend, analysis_jobs.MOM_TREND_SQL),
    "pareto_80_20": (analysis_jobs.pareto_80_20, analysis_jobs.PARETO_80_20_SQL),
    "filtered_kpis": (analysis_jobs.filtered_kpis, analysis_jobs.FILTERED_KPIS_SQL),
    "sales_by_region_month": (analysis_jobs.sales_by_region_month, analysis_jobs.SALES_BY_REGION_MONTH_SQL),
    "mart_kpis": (mart_jobs.mart_kpis, mart_jobs.MART_KPIS_SQL),
    "mart_monthly_revenue": (mart_jobs.mart_monthly_revenue, mart_jobs.MART_MONTHLY_REVENUE_SQL),
    "mart_business_ranking": (mart_jobs.mart_business_ranking, mart_jobs.MART_BUSINESS_RANKING_SQL),
    "mart_city_sales": (mart_jobs.mart_city_sales, mart_jobs.MART_CITY_SALES_SQL),
    "mart_payment_mix": (mart_jobs.mart_payment_mix, mart_jobs.MART_PAYMENT_MIX_SQL),
    "mart_channel_mix": (mart_jobs.mart_channel_mix, mart_jobs.MART_CHANNEL_MIX_SQL),
    "mart_weekday_seasonality": (mart_jobs.mart_weekday_seasonality, mart_jobs.MART_WEEKDAY_SEASONALITY_SQL),
    "mart_month_seasonality": (mart_jobs.mart_month_seasonality, mart_jobs.MART_MONTH_SEASONALITY_SQL),
    "mart_rating_distribution": (mart_jobs.mart_rating_distribution, mart_jobs.MART_RATING_DISTRIBUTION_SQL),
    "mart_recent_runs": (mart_jobs.mart_recent_runs, mart_jobs.MART_RECENT_RUNS_SQL),
    "check_completeness": (quality_jobs.check_completeness, quality_jobs.CHECK_COMPLETENESS_SQL),
    "check_uniqueness": (quality_jobs.check_uniqueness, quality_jobs.CHECK_UNIQUENESS_SQL),
    "check_non_negative": (quality_jobs.check_non_negative, quality_jobs.CHECK_NON_NEGATIVE_SQL),
    "check_range": (quality_jobs.check_range, quality_jobs.CHECK_RANGE_SQL),
    "check_cnpj": (quality_jobs.check_cnpj, quality_jobs.CHECK_CNPJ_SQL),
    "check_referential": (quality_jobs.check_referential, quality_jobs.CHECK_REFERENTIAL_SQL),
    "quality_suite": (quality_jobs.quality_suite, quality_jobs.QUALITY_SUITE_SQL),
    "cleaning_rejects": (stewardship_jobs.cleaning_rejects, stewardship_jobs.CLEANING_REJECTS_SQL),
    "business_history": (stewardship_jobs.business_history, stewardship_jobs.BUSINESS_HISTORY_SQL),
    "sales_as_registered": (stewardship_jobs.sales_as_registered, stewardship_jobs.SALES_AS_REGISTERED_SQL),
    "sales_corrections": (stewardship_jobs.sales_corrections, stewardship_jobs.SALES_CORRECTIONS_SQL),
    "late_arrivals": (stewardship_jobs.late_arrivals, stewardship_jobs.LATE_ARRIVALS_SQL),
    "invalid_cnpj_report": (stewardship_jobs.invalid_cnpj_report, stewardship_jobs.INVALID_CNPJ_REPORT_SQL),
    "quality_before_after": (quality_jobs.quality_before_after, quality_jobs.QUALITY_BEFORE_AFTER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir)
    expected = duck(data_dir).sql(sql)
    assert got.columns == list(expected.columns)
    ok, why = same_rows([tuple(r) for r in got.collect()], expected.fetchall())
    assert ok, why
