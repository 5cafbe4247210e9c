"""Registry of jobs that run on a directory of input tables, keyed by name. Each job takes ``(spark, data_dir)``."""

from tillroll.plans.audits import (
    arrivals,
    coverage,
    duplicates,
    fates,
    order_dates,
    parity,
    prices,
    refunds,
)
from tillroll.plans.customers import city_spellings, exports, loyalty
from tillroll.plans.estimates import sketches
from tillroll.plans.incremental import customer_table, order_deliveries, restatement
from tillroll.plans.intake import (
    csv_deliveries,
    drift,
    feeds,
    folder_check,
    order_files,
    overview,
)
from tillroll.plans.models import (
    elasticity,
    forecast,
    recommendations,
    refund_risk,
    repeat_purchase,
    reserving,
    segments,
)
from tillroll.plans.products import affinity, net_revenue, rankings
from tillroll.plans.reports import (
    anomalies,
    history,
    merged_spellings,
    periods,
    refund_timing,
)
from tillroll.plans.sales import (
    backfill,
    encoded,
    lines,
    monthly,
    order_table,
    per_shop,
    refresh,
    rule_switches,
    stage_counts,
    summary,
)
from tillroll.streaming import (
    file_ingest,
    first_copies,
    live_summary,
    pending_payments,
    refund_matching,
    reject_monitor,
)

JOBS = {
    job.__name__: job
    for job in (
        monthly.monthly_sales_run,
        monthly.monthly_orders_run,
        refresh.full_sales_refresh,
        summary.daily_city_sales,
        order_table.orders_clean,
        lines.rejects_items,
        lines.paid_line_revenue,
        summary.daily_summary_export,
        summary.consolidated_summary_export,
        stage_counts.run_stage_counts,
        lines.order_lines_flat,
        order_table.orders_clean_all_lines,
        summary.daily_city_sales_all_lines,
        rule_switches.sales_by_rule_switches,
        per_shop.shop_daily_sales,
        per_shop.franchise_daily_sales,
        monthly.monthly_orders_run_log,
        backfill.monthly_backfill,
        encoded.encoded_summary_export,
        order_files.read_order_files,
        order_files.order_file_quarantine,
        csv_deliveries.read_customer_files,
        csv_deliveries.read_customer_files_inferred,
        csv_deliveries.read_refund_files,
        csv_deliveries.infer_csv_types,
        folder_check.input_folder_check,
        feeds.parse_order_payloads,
        drift.order_schema_drift,
        drift.flatten_inferred_orders,
        feeds.union_order_feeds,
        overview.input_profile,
        overview.orders_preview,
        parity.version_parity_check,
        order_dates.order_date_parsing,
        fates.order_record_fates,
        fates.revenue_bridge,
        refunds.refund_reconciliation,
        refunds.over_refunded_orders,
        duplicates.duplicate_order_conflicts,
        duplicates.duplicate_customer_check,
        arrivals.payment_status_audit,
        arrivals.late_arrival_profile,
        prices.reject_rate_by_sku,
        prices.price_outlier_lines,
        duplicates.suspected_double_orders,
        coverage.order_file_calendar,
        coverage.excluded_customer_revenue,
        periods.sales_cube,
        periods.weekly_channel_mix,
        periods.rolling_city_sales,
        refund_timing.refund_lag_triangle,
        refund_timing.daily_cash_view,
        anomalies.daily_sales_anomalies,
        merged_spellings.daily_sales_merged_spellings,
        history.summary_version_history,
        rankings.top_skus_by_city,
        rankings.sku_abc_classes,
        net_revenue.sku_net_revenue,
        affinity.basket_pair_affinity,
        affinity.sku_families,
        affinity.frequent_baskets,
        exports.customers_custom_flag_rule,
        exports.append_customer_exports,
        exports.compare_customer_exports,
        loyalty.customer_rfm,
        loyalty.cohort_retention,
        city_spellings.city_spelling_clusters,
        order_deliveries.orders_clean_incremental_upsert,
        restatement.late_refund_restatement,
        restatement.summary_restatement_by_late_orders,
        customer_table.customer_refresh_upsert,
        restatement.customer_refresh_restatement,
        sketches.approx_unique_customers,
        sketches.approx_order_value_quantiles,
        sketches.approx_hot_keys,
        forecast.daily_sales_forecast,
        refund_risk.refund_risk_model,
        repeat_purchase.repeat_purchase_model,
        segments.customer_segments,
        recommendations.sku_recommendations,
        elasticity.sku_price_elasticity,
        reserving.refund_reserve,
        file_ingest.stream_order_file_ingest,
        live_summary.stream_daily_city_sales,
        first_copies.stream_first_order_copy,
        reject_monitor.stream_hourly_reject_monitor,
        refund_matching.stream_refund_matching,
        pending_payments.stream_pending_payments,
    )
}
