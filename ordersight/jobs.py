"""Runnable jobs: each reads the stored tables from a folder and returns its result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and reads
the whole of the tables it needs; the analysis functions it calls are pure
DataFrame functions that can be pointed at any order table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.plans import (
    activity, association, customers, delivery, distribution, forecast, hotspots, model, month_end, names, profile, reach, retention, revenue, suspects, views,
)
from ordersight.operators.stage import job_dir, materialize, new_output_dir
from ordersight.sources import clustered, conform, history, ingest, jdbc, layout, load, merge, validate, workbooks
from ordersight.sources.tables import read_orders, read_raw_rows, read_workbook_files, table_path
from ordersight.streaming import aggregates as streams
from ordersight.streaming.snapshots import source_key, source_version


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue_trend(read_orders(spark, tables_dir))

def weekday_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.weekday_pattern(read_orders(spark, tables_dir))

def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_sales(read_orders(spark, tables_dir))

def daily_revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_revenue_stats(read_orders(spark, tables_dir))

def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_summary(read_orders(spark, tables_dir))

def revenue_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_payment(read_orders(spark, tables_dir))

def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_category(read_orders(spark, tables_dir))

def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.date_coverage(read_orders(spark, tables_dir))

def revenue_loss_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_loss_share(read_orders(spark, tables_dir))

def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_category_revenue(read_orders(spark, tables_dir))

def revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_stats(read_orders(spark, tables_dir))

def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.category_performance(read_orders(spark, tables_dir))

def payment_delivery_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.payment_delivery_deviation(read_orders(spark, tables_dir))

def payment_analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.payment_analysis_view(read_orders(spark, tables_dir))

def delivery_failure_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_failure_heatmap(read_orders(spark, tables_dir))

def category_failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.category_failure_trend(read_orders(spark, tables_dir))

def worst_failure_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.worst_failure_months(read_orders(spark, tables_dir))

def category_payment_failure_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.category_payment_failure_matrix(read_orders(spark, tables_dir))

def monthly_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.monthly_failure_rate(read_orders(spark, tables_dir))

def delivery_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_rate_by_category(read_orders(spark, tables_dir))

def delivery_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_rate_by_payment(read_orders(spark, tables_dir))

def delivery_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_status_distribution(read_orders(spark, tables_dir))

def revenue_by_delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.revenue_by_delivery_status(read_orders(spark, tables_dir))

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.kpi_summary(read_orders(spark, tables_dir))

def customer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spending(read_orders(spark, tables_dir))

def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers(read_orders(spark, tables_dir))

def customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_overview(read_orders(spark, tables_dir))

def customer_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_value_stats(read_orders(spark, tables_dir))

def customer_ltv_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_ltv_ranking(read_orders(spark, tables_dir))

def customer_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_pareto(read_orders(spark, tables_dir))

def top_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customer_share(read_orders(spark, tables_dir))

def ltv_quartile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.ltv_quartile_summary(read_orders(spark, tables_dir))

def spending_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.spending_tiers(read_orders(spark, tables_dir))

def customer_ltv_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_ltv_segments(read_orders(spark, tables_dir))

def ltv_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.ltv_band_summary(read_orders(spark, tables_dir))

def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(read_orders(spark, tables_dir))

def order_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.order_preview(read_orders(spark, tables_dir))

def deduplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.deduplicate_orders(read_orders(spark, tables_dir))

def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_rows(read_orders(spark, tables_dir))

def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_values(read_orders(spark, tables_dir))

def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.summary_statistics(read_orders(spark, tables_dir))

def payment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.payment_distribution(read_orders(spark, tables_dir))

def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.category_distribution(read_orders(spark, tables_dir))

def order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.order_value_bands(read_orders(spark, tables_dir))

def order_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.order_value_histogram(read_orders(spark, tables_dir))

def order_value_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.order_value_boxplot(read_orders(spark, tables_dir))

def order_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.order_value_outliers(read_orders(spark, tables_dir))

def approx_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.approx_order_value_percentiles(read_orders(spark, tables_dir))

def approx_monthly_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.approx_monthly_unique_customers(read_orders(spark, tables_dir))

def approx_order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.approx_order_value_bands(read_orders(spark, tables_dir))


def _checked_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.checked_rows(conform.conform_rows(read_raw_rows(spark, tables_dir), keep_text=True))


def conform_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_rows(read_raw_rows(spark, tables_dir))


def conformed_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conformed_column_types(conform.conform_rows(read_raw_rows(spark, tables_dir)))


def order_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.constraint_violations(conform.conform_rows(read_raw_rows(spark, tables_dir)))


def quarantine_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.quarantine(_checked_raw_rows(spark, tables_dir))


def order_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.quality_report(_checked_raw_rows(spark, tables_dir))


def load_order_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load the stored raw rows into an order table kept under the shared folder, by default one per source folder."""
    table = table or f"shop_order_table_{source_key(tables_dir)}"
    root = job_dir(spark, "tables")
    return load.load_orders(
        spark, read_raw_rows(spark, tables_dir), table, f"{root}/{table}", f"{table}_quarantine", f"{root}/{table}_quarantine"
    )


def read_order_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text rows of every readable workbook; unreadable files are written beside the run's output."""
    parsed = materialize(workbooks.parse_workbooks(read_workbook_files(spark, tables_dir)))
    workbooks.unreadable_files(parsed).write.parquet(f"{new_output_dir(spark, 'read_order_workbooks')}/unreadable_files")
    return workbooks.workbook_rows(parsed)


def workbook_order_ingest(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Ingest the stored workbook listing into an order table kept under the shared folder, by default one per source folder."""
    table = table or f"shop_order_table_from_workbooks_{source_key(tables_dir)}"
    return ingest.ingest_workbooks(spark, read_workbook_files(spark, tables_dir), table, f"{job_dir(spark, 'tables')}/{table}")


def _order_stream_dirs(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    root = job_dir(spark, f"streams/{job}/{source_version(spark, table_path(tables_dir, 'shop_orders'))}")
    return f"{root}/state", f"{root}/snapshots"


def revenue_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue kept current over the stored order table read as a file stream."""
    state, out = _order_stream_dirs(spark, "revenue_trend", tables_dir)
    return streams.keep_monthly_revenue(streams.order_stream(spark, table_path(tables_dir, "shop_orders")), state, out)


def kpi_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures kept current over the stored order table read as a file stream."""
    state, out = _order_stream_dirs(spark, "headline_measures", tables_dir)
    return streams.keep_kpi_summary(streams.order_stream(spark, table_path(tables_dir, "shop_orders")), state, out)


def delivery_failure_heatmap_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure heatmap kept current over the stored order table read as a file stream."""
    state, out = _order_stream_dirs(spark, "failure_heatmap", tables_dir)
    return streams.keep_failure_heatmap(streams.order_stream(spark, table_path(tables_dir, "shop_orders")), state, out)


def write_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored orders as month folders under a fresh run folder; rows and files per month."""
    path = f"{new_output_dir(spark, 'write_orders_by_month')}/orders"
    layout.write_by_month(read_orders(spark, tables_dir), path)
    return layout.month_file_summary(spark, path)


def order_table_jdbc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the stored orders into an in-process Derby database and scan them back in id ranges."""
    url = "jdbc:derby:memory:ordersight;create=true"
    return jdbc.round_trip(read_orders(spark, tables_dir), url, "ORDERS_COPY", {"driver": jdbc.EMBEDDED_DERBY_DRIVER})


def publish_dashboard_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard views over the stored orders and export them as CSV under a fresh run folder."""
    return views.publish_dashboard_views(spark, views.stored_file(table_path(tables_dir, "shop_orders")), new_output_dir(spark, "publish_dashboard_views"))


def dashboard_database_build(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the stored workbooks into a database with the dashboard views, by default one per source folder.

    Returns what each view shows to another session.  Other applications see the database if
    the session's catalog is one that they share.
    """
    database = database or f"shop_dashboard_{source_key(tables_dir)}"
    location = f"{job_dir(spark, 'databases')}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    ingest.ingest_workbooks(spark, read_workbook_files(spark, tables_dir), f"{database}.shop_orders", f"{location}/shop_orders")
    views.register_views(spark, f"{database}.shop_orders", database)
    return views.view_totals(spark.newSession(), database)


def delivery_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the failure model on the stored orders and score every stored row."""
    return model.delivery_failure_model(read_orders(spark, tables_dir))


def delivery_failure_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the failure model on the stored orders and report each trait's weight and odds ratio."""
    orders = read_orders(spark, tables_dir)
    return model.failure_factors(model.fit_failure_model(orders), orders)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(read_orders(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.customer_rfm_scores(read_orders(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.revenue_change_drivers(read_orders(spark, tables_dir))


def reorder_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.reorder_after_failure(read_orders(spark, tables_dir))


def customer_reorder_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.customer_reorder_forecast(read_orders(spark, tables_dir))


def delivery_failure_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspots.delivery_failure_hotspots(read_orders(spark, tables_dir))


def failed_delivery_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the orders for lookups by date, customer, category and flag, then fetch all orders of customers with a recent failed delivery."""
    path = f"{new_output_dir(spark, 'failed_delivery_case_files')}/store"
    clustered.write_clustered(read_orders(spark, tables_dir), path)
    return clustered.orders_of_failed_customers(spark, path)


def order_export_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every version of each order that the stored workbooks report, one history table per source folder."""
    table = f"shop_order_history_{source_key(tables_dir)}"
    return history.keep_order_history(spark, read_workbook_files(spark, tables_dir), table, f"{job_dir(spark, 'tables')}/{table}")


def order_workbook_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stored workbooks into a lasting order table, one per source; a rerun merges only files that are new."""
    location = job_dir(spark, f"tables/merged_orders_{source_version(spark, table_path(tables_dir, 'order_workbooks'))}")
    return merge.merge_workbooks(spark, read_workbook_files(spark, tables_dir), location)


def repeated_failure_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose deliveries failed repeatedly within a month, kept current over the stored order table read as a file stream."""
    state, out = _order_stream_dirs(spark, "failure_alerts", tables_dir)
    return streams.keep_failure_alerts(streams.order_stream(spark, table_path(tables_dir, "shop_orders")), state, out)


def payment_failure_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return association.payment_failure_odds(read_orders(spark, tables_dir))


def category_purchase_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return association.category_purchase_rules(read_orders(spark, tables_dir))


def suspected_double_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspects.suspected_double_orders(read_orders(spark, tables_dir))


def month_end_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_end.month_end_revenue_forecast(read_orders(spark, tables_dir))


def harmonize_order_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sheet rows with one spelling per category and payment method."""
    return names.harmonize_names(read_raw_rows(spark, tables_dir), "product_category", "payment_method")


def shared_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each day's customers under a fresh run folder, then compare all months from the summaries."""
    path = f"{new_output_dir(spark, 'daily_customers')}/days"
    reach.write_daily_customers(read_orders(spark, tables_dir), path)
    return reach.shared_customers_by_month(spark, path)


def cohort_retention_from_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store which months each customer bought in under a fresh run folder, then report the cohorts from that."""
    path = f"{new_output_dir(spark, 'customer_activity')}/months"
    activity.record_activity(read_orders(spark, tables_dir), path)
    return activity.cohort_retention(spark, path)
