"""Runnable reports: one function per published result, each taking (spark, raw_dir).

``raw_dir`` is the folder holding the raw staging tables as
``<name>.parquet``. Every function reads them through the session's star
(built once per session and folder), runs its analysis as Spark jobs and
returns the result as a DataFrame. Results that the dashboard reads are also
written where they belong: tables under the warehouse folder, views in the
session, CSV exports under the export folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    access,
    approx,
    basket,
    churn,
    clv,
    cohorts,
    drilldown,
    flat,
    forecast,
    profile,
    quality,
    recommend,
    repurchase,
    revenue,
    rfm,
    warehouse,
    yearly,
)
from ..sources import sinks
from .star import Star, load_star

# Model parameters used by the fixed-parameter CLV reports.
REPORT_BGNBD = clv.BetaGeoParams(r=0.9, alpha=28.0, a=1.2, b=7.0)
REPORT_GAMMA_GAMMA = clv.GammaGammaParams(p=6.0, q=4.0, v=60.0)

# The report reader whose view rows_for_user shows.
DEFAULT_READER = "analyst02@corp.test"

# The cut-off of the segment migration report.
MIGRATION_CUTOFF = _dt.datetime(2021, 1, 1, 0, 0)

# The day from which churn is predicted.
CHURN_DATE = _dt.date(2021, 7, 1)

# The first day that the lifetime-value model is tested on.
HOLDOUT_DATE = _dt.date(2021, 1, 1)


# ----------------------------------------------------------------------------- shared frames


def rfm_metrics_of(star: Star) -> DataFrame:
    return star.derived("rfm_metrics", lambda: rfm.rfm_metrics(star.valid))


def rfm_scores_of(star: Star) -> DataFrame:
    return star.derived("rfm_scores", lambda: rfm.rfm_scores(rfm_metrics_of(star)))


def rfm_table_of(star: Star) -> DataFrame:
    return star.derived("rfm_customer_scores", lambda: rfm.rfm_customer_scores(rfm_scores_of(star), star.regions))


def clv_summary_of(star: Star) -> DataFrame:
    return star.derived("clv_summary", lambda: clv.clv_summary(flat.customer_transactions(star.valid)))


def clv_output_of(star: Star) -> DataFrame:
    return star.derived("clv_output", lambda: clv.clv_output(clv_summary_of(star)))


def top_items_of(star: Star, n: int = 30) -> DataFrame:
    return star.derived(f"top_items_{n}", lambda: basket.top_items(flat.customer_items(star.valid), n))


def baskets_of(star: Star, n: int = 30) -> DataFrame:
    return star.derived(
        f"baskets_{n}", lambda: basket.baskets(flat.customer_items(star.valid), top_items_of(star, n))
    )


def basket_count_of(star: Star, n: int = 30) -> int:
    return star.value(f"n_baskets_{n}", lambda: baskets_of(star, n).count())


def itemsets_of(star: Star, n: int = 30, min_support: float = 0.03) -> DataFrame:
    return star.derived(
        f"itemsets_{n}_{min_support}",
        lambda: basket.frequent_itemsets(baskets_of(star, n), min_support, basket_count_of(star, n)),
    )


def rule_counts_of(star: Star, n: int = 30) -> DataFrame:
    return star.derived(
        f"rules_{n}", lambda: basket.association_rule_counts(itemsets_of(star, n), basket_count_of(star, n))
    )


def strong_rules_of(star: Star, n: int = 30) -> DataFrame:
    return basket.strong_rules(rule_counts_of(star, n))


def cohorts_of(star: Star) -> DataFrame:
    return star.derived("cohort_analysis", lambda: cohorts.cohort_analysis(flat.customer_transactions(star.valid)))


# ----------------------------------------------------------------------------- warehouse


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(load_star(spark, raw_dir).dims["dim_customer"], "dim_customer")


def dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(load_star(spark, raw_dir).dims["dim_time"], "dim_time")


def dim_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(load_star(spark, raw_dir).dims["dim_item"], "dim_item")


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(load_star(spark, raw_dir).dims["dim_store"], "dim_store")


def dim_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(load_star(spark, raw_dir).dims["dim_payments"], "dim_payments")


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(load_star(spark, raw_dir).fact, "fact_sales")


def sales_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(warehouse.sales_quarantine(load_star(spark, raw_dir).judged), "sales_quarantine")


def dim_customer_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(load_star(spark, raw_dir).dim_customer_region, "dim_customer_region")


def calendar_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    view = flat.calendar_view(load_star(spark, raw_dir).dims["dim_time"])
    return sinks.publish_view(view, "calendar_view")


def customer_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return flat.customer_transactions(load_star(spark, raw_dir).valid)


def sales_with_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    return flat.sales_with_region(star.valid, star.regions)


def customer_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return flat.customer_items(load_star(spark, raw_dir).valid)


# ----------------------------------------------------------------------------- audits


def orphan_customer_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.orphan_customer_count(load_star(spark, raw_dir).judged)


def unique_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.unique_key_violations(load_star(spark, raw_dir).raw)


def foreign_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.foreign_key_violations(load_star(spark, raw_dir).judged)


def warehouse_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The audit of every raw column; it and both key audits are written as tables."""
    star = load_star(spark, raw_dir)
    keys = sinks.replace_table(quality.unique_key_violations(star.raw), "unique_key_violations")
    unmatched = sinks.replace_table(quality.foreign_key_violations(star.judged), "foreign_key_violations")
    return sinks.replace_table(quality.warehouse_audit(star.raw, keys, unmatched), "warehouse_audit")


def time_parse_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.time_parse_failures(load_star(spark, raw_dir).raw["raw_time"])


def sales_redelivery_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.sales_redelivery_audit(load_star(spark, raw_dir).raw["raw_sales"])


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.late_arrival_report(load_star(spark, raw_dir).judged)


# ----------------------------------------------------------------------------- revenue


def revenue_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(revenue.revenue_by_region(load_star(spark, raw_dir).valid), "fact_sales_region_agg")


def revenue_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.revenue_by_year(load_star(spark, raw_dir).valid)


def revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.revenue_by_month(load_star(spark, raw_dir).valid)


def sales_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.publish_view(revenue.sales_daily(load_star(spark, raw_dir).valid), "sales_daily")


def dim_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.publish_view(revenue.dim_region(load_star(spark, raw_dir).dims["dim_store"]), "dim_region")


def customer_first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    view = revenue.customer_first_purchase(load_star(spark, raw_dir).valid)
    return sinks.publish_view(view, "customer_first_purchase")


def weekly_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    table = sinks.replace_table(revenue.weekly_sales_summary(load_star(spark, raw_dir).valid), "weekly_sales_summary")
    sinks.export_csv(table, "weekly_sales_summary")
    return table


def kpi_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.kpi_summary(load_star(spark, raw_dir).valid)


def monthly_revenue_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.monthly_revenue_trend(load_star(spark, raw_dir).valid)


def revenue_by_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.revenue_by_payment_type(load_star(spark, raw_dir).valid)


def revenue_by_category_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.revenue_by_category_region(load_star(spark, raw_dir).valid)


def top_stores_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.top_stores_by_region(load_star(spark, raw_dir).valid)


def sales_drilldown(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    places = star.dims["dim_store"].select("store_id", "district", "upazila")
    return sinks.replace_table(drilldown.sales_drilldown(star.valid.join(places, "store_id")), "sales_drilldown")


def revenue_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return yearly.revenue_change_drivers(load_star(spark, raw_dir).valid)


def revenue_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sinks.replace_table(forecast.revenue_forecast(load_star(spark, raw_dir).valid), "revenue_forecast")


def repurchase_reminders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return repurchase.repurchase_reminders(load_star(spark, raw_dir).valid)


# ----------------------------------------------------------------------------- RFM


def rfm_reference_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.rfm_reference_date(load_star(spark, raw_dir).valid)


def rfm_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm_metrics_of(load_star(spark, raw_dir))


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm_scores_of(load_star(spark, raw_dir))


def rfm_customer_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    table = sinks.replace_table(rfm_table_of(load_star(spark, raw_dir)), "rfm_customer_scores")
    sinks.export_csv(table, "rfm_customer_scores")
    return table


def customer_rfm_final(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    view = rfm.customer_rfm_final(rfm_table_of(star), star.dim_customer_region)
    return sinks.publish_view(view, "customer_rfm_final")


def segment_avg_monetary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.segment_avg_monetary(rfm_table_of(load_star(spark, raw_dir)))


def segment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.segment_profile(rfm_table_of(load_star(spark, raw_dir)))


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.top_customers(rfm_table_of(load_star(spark, raw_dir)))


def segment_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.segment_revenue_share(rfm_table_of(load_star(spark, raw_dir)))


def segment_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.segment_counts(rfm_table_of(load_star(spark, raw_dir)))


def churn_risk_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.churn_risk_by_region(rfm_table_of(load_star(spark, raw_dir)))


def segment_region_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.segment_region_matrix(rfm_table_of(load_star(spark, raw_dir)))


def rfm_score_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.rfm_score_distribution(rfm_table_of(load_star(spark, raw_dir)))


def rfm_segment_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm.rfm_segment_migration(load_star(spark, raw_dir).valid, MIGRATION_CUTOFF)


def segment_long_term_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return yearly.segment_long_term_revenue(load_star(spark, raw_dir).valid)


def churn_prediction(spark: SparkSession, raw_dir: str, as_of: _dt.date = CHURN_DATE) -> DataFrame:
    """Churn probabilities; the fitted model is saved, and table ``churn_model`` tells where."""
    transactions = flat.customer_transactions(load_star(spark, raw_dir).valid)
    predicted, model = churn.predict_churn(transactions, as_of)
    if model:
        sinks.save_model(model, "churn_model", as_of)
    return predicted


# ----------------------------------------------------------------------------- access


def rows_for_user(spark: SparkSession, raw_dir: str, user: str = DEFAULT_READER) -> DataFrame:
    star = load_star(spark, raw_dir)
    return access.rows_for_user(rfm_table_of(star), star.grants(), user)


def user_region_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    return access.user_region_revenue(star.grants(), revenue.revenue_by_region(star.valid))


def user_dashboard_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    return access.user_dashboard_kpis(star.grants(), star.valid)


# ----------------------------------------------------------------------------- basket


def top_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_items_of(load_star(spark, raw_dir))


def basket_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    return basket.basket_counts(flat.customer_items(star.valid), top_items_of(star))


def baskets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets_of(load_star(spark, raw_dir))


def frequent_itemsets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return itemsets_of(load_star(spark, raw_dir))


def association_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rule_counts_of(load_star(spark, raw_dir)).select(*basket.RULE_COLUMNS)


def strong_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return strong_rules_of(load_star(spark, raw_dir))


def market_basket_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    published = basket.market_basket_rules(strong_rules_of(load_star(spark, raw_dir)))
    table = sinks.replace_table(published, "market_basket_rules")
    sinks.export_csv(table, "market_basket_rules")
    return table


def basket_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    names = [row["item_name"] for row in top_items_of(star).orderBy("rank").collect()]
    return recommend.basket_recommendations(baskets_of(star), strong_rules_of(star), names)


def item_pairs_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    lines = flat.customer_items(star.valid).join(star.regions, "customer_id", "left")
    return basket.item_pairs_by_region(lines)


def sampled_market_basket_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return basket.sampled_market_basket_rules(flat.customer_items(load_star(spark, raw_dir).valid))


# ----------------------------------------------------------------------------- cohorts


def cohort_assignments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.assign_cohorts(flat.customer_transactions(load_star(spark, raw_dir).valid))


def cohort_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    table = cohorts_of(load_star(spark, raw_dir))
    sinks.export_csv(table, "cohort_analysis")
    return table


def cohort_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohorts_of(load_star(spark, raw_dir)))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohorts_of(load_star(spark, raw_dir)))


def cohort_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(cohorts.assign_cohorts(flat.customer_transactions(load_star(spark, raw_dir).valid)))


def cohort_retention_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    return cohorts.cohort_retention_by_region(flat.customer_transactions(star.valid), star.regions)


# ----------------------------------------------------------------------------- lifetime value


def clv_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clv_summary_of(load_star(spark, raw_dir))


def predicted_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clv.predicted_purchases(clv_summary_of(load_star(spark, raw_dir)), REPORT_BGNBD)


def expected_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clv.expected_spend(clv_summary_of(load_star(spark, raw_dir)), REPORT_GAMMA_GAMMA)


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    summary = clv_summary_of(load_star(spark, raw_dir))
    return clv.customer_lifetime_value(summary, REPORT_BGNBD, REPORT_GAMMA_GAMMA)


def fit_bgnbd(spark: SparkSession, raw_dir: str) -> DataFrame:
    fitted = clv.fit_bgnbd(clv_summary_of(load_star(spark, raw_dir)))
    return sinks.replace_table(clv.params_frame(spark, fitted), "bgnbd_parameters")


def fit_gamma_gamma(spark: SparkSession, raw_dir: str) -> DataFrame:
    fitted = clv.fit_gamma_gamma(clv_summary_of(load_star(spark, raw_dir)))
    return sinks.replace_table(clv.params_frame(spark, fitted), "gamma_gamma_parameters")


def clv_output(spark: SparkSession, raw_dir: str) -> DataFrame:
    table = clv_output_of(load_star(spark, raw_dir))
    sinks.export_csv(table, "clv_output")
    return table


def clv_holdout_validation(spark: SparkSession, raw_dir: str, split: _dt.date = HOLDOUT_DATE) -> DataFrame:
    """Predicted and actual purchases after ``split``; table ``bgnbd_holdout_parameters`` keeps the fit."""
    bands, fitted = clv.holdout_validation(flat.customer_transactions(load_star(spark, raw_dir).valid), split)
    sinks.replace_table(clv.params_frame(spark, fitted), "bgnbd_holdout_parameters")
    return bands


def customer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row for each customer, written as a table with the view ``customer_profile_view``."""
    star = load_star(spark, raw_dir)
    known = profile.customer_profile(star.dims["dim_customer"], star.valid, rfm_table_of(star), clv_output_of(star))
    table = sinks.replace_table(known, "customer_profile")
    sinks.publish_table_view(spark, "customer_profile", "customer_profile_view")
    return table


def clv_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = load_star(spark, raw_dir)
    return clv.clv_by_segment(clv_output_of(star), rfm_table_of(star))


# ----------------------------------------------------------------------------- approximate


def approx_kpi_distinct(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_kpi_distinct(load_star(spark, raw_dir).valid)


def approx_weekly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_weekly_active_customers(load_star(spark, raw_dir).valid)


def approx_cohort_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_cohort_analysis(flat.customer_transactions(load_star(spark, raw_dir).valid))


def approx_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(rfm_metrics_of(load_star(spark, raw_dir)))


def approx_spend_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_spend_percentiles(rfm_metrics_of(load_star(spark, raw_dir)))


def approx_top_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_top_items(flat.customer_items(load_star(spark, raw_dir).valid))
