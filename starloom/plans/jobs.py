"""Reports as runnable jobs over a folder of source tables.

Each function takes ``(spark, source_dir)``, reads the source tables it needs
with their declared schemas from ``<source_dir>/<name>.parquet`` and returns
the report as a DataFrame. The report logic lives in ``quality``,
``payments``, ``sales`` and ``shops`` and takes DataFrames, so it runs as
well on catalog or JDBC tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import forecast, links, nearest, payers, payments, quality, receivables, sales, sectors, shops
from starloom.plans.quality import source_schema_check, transaction_extract_dedup
from starloom.session import scratch_path
from starloom.sources.schemas import SOURCE_TABLES
from starloom.sources.tables import read_source, read_sources

__all__ = ["source_schema_check", "transaction_extract_dedup"]


def date_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_checks(read_sources(spark, source_dir))


def amount_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.amount_checks(read_sources(spark, source_dir))


def duplicate_invoice_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_invoice_numbers(read_sources(spark, source_dir))


def retried_gateway_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.retried_gateway_payments(read_sources(spark, source_dir))


def national_id_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.national_id_links(read_sources(spark, source_dir))


def deferred_paid_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.deferred_paid_transactions(read_sources(spark, source_dir))


def orphan_order_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_order_references(read_sources(spark, source_dir))


def excluded_distributor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.excluded_distributor_report(read_sources(spark, source_dir))


def unlinked_distributor_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unlinked_distributor_shops(read_sources(spark, source_dir))


def shared_qr_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.shared_qr_codes(read_sources(spark, source_dir))


def delivery_man_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.delivery_man_name_mismatch(read_sources(spark, source_dir))


def late_arriving_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arriving_parents(read_sources(spark, source_dir))


def new_order_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.new_order_delta(read_sources(spark, source_dir))


def source_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_key_profile(read_sources(spark, source_dir))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.order_payment_reconciliation(read_sources(spark, source_dir))


def delivery_man_daily_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.delivery_man_daily_collections(read_sources(spark, source_dir))


def delivery_man_running_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.delivery_man_running_collections(read_sources(spark, source_dir))


def payment_type_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_type_mix_monthly(read_sources(spark, source_dir))


def payment_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_failure_rates(read_sources(spark, source_dir))


def sender_contact_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.sender_contact_reuse(read_sources(spark, source_dir))


def dist_center_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.dist_center_staffing(read_sources(spark, source_dir))


def approx_paying_shops_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.approx_paying_shops_monthly(read_sources(spark, source_dir))


def approx_senders_per_delivery_man(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.approx_senders_per_delivery_man(read_sources(spark, source_dir))


def heavy_hitter_qr_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.heavy_hitter_qr_codes(read_sources(spark, source_dir))


def delivery_lead_time_by_center(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.delivery_lead_time_by_center(read_sources(spark, source_dir))


def monthly_sales_by_dist_center(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales_by_dist_center(read_sources(spark, source_dir))


def sales_rollup_by_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_rollup_by_hierarchy(read_sources(spark, source_dir))


def principal_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.principal_share_of_sales(read_sources(spark, source_dir))


def order_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_status_monthly(read_sources(spark, source_dir))


def top_distributor_shops_per_center(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_distributor_shops_per_center(read_sources(spark, source_dir))


def distributor_shop_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.distributor_shop_recency(read_sources(spark, source_dir))


def distributor_shop_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.distributor_shop_cohorts(read_sources(spark, source_dir))


def inactive_distributor_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.inactive_distributor_shops(read_sources(spark, source_dir))


def outstanding_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.outstanding_receivables(read_sources(spark, source_dir))


def order_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_gap_days(read_sources(spark, source_dir))


def fact_order_enriched_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.fact_order_enriched_view(read_sources(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_order_value_quantiles(read_sources(spark, source_dir))


def shop_signup_rate_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return shops.shop_signup_rate_by_area(read_sources(spark, source_dir))


def rso_induction_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return shops.rso_induction_monthly(read_sources(spark, source_dir))


def shop_owner_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return shops.shop_owner_groups(read_sources(spark, source_dir))


def delivery_man_cash_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.delivery_man_cash_gap(read_sources(spark, source_dir))


def payments_by_code_holder(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payments_by_code_holder(read_sources(spark, source_dir, [*SOURCE_TABLES, "users_history"]))


def suggest_shop_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return links.suggest_shop_links(read_sources(spark, source_dir, ["shops", "distributor_shops"]))


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.receivables_aging(read_sources(spark, source_dir, ["shop_orders", "shop_order_transactions"]))


def nearest_active_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest.nearest_active_shop(read_sources(spark, source_dir, ["shops", "shop_orders"]))


def paying_shops_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summaries stored anew, and the estimates for days, months and years from them."""
    sources = read_sources(spark, source_dir, ["shop_orders", "shop_order_transactions"])
    path = scratch_path(spark, "daily-payers")
    payers.append_daily_payers(sources["shop_order_transactions"], sources["shop_orders"], path)
    return payers.paying_shops_by_calendar(spark, path)


def officer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return shops.officer_retention(read_sources(spark, source_dir, ["shops", "shop_orders", "users"]))


def assign_shop_sectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return sectors.assign_shop_sectors(read_source(spark, source_dir, "shops"))


def reorder_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.reorder_forecast(read_source(spark, source_dir, "shop_orders"))
