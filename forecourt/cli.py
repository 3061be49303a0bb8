"""Run one dealership job over a folder of tables and write or show its result.

    python -m forecourt.cli sales_summary /data/dealer --out /data/reports/summary
    python -m forecourt.cli search_sales /data/dealer --show 20
"""

from __future__ import annotations

import argparse

from forecourt.plans import (
    batch, estimates, identity, listings, logins, quality, reports, sales, search, sql_functions)
from forecourt.session import build_session
from forecourt.sources import files
from forecourt.streaming import jobs as streams

JOBS = {
    "sales_summary": reports.sales_summary_job,
    "make_summary": reports.make_summary_job,
    "salesperson_sales": reports.salesperson_sales_job,
    "buyer_purchases": reports.buyer_purchases_job,
    "monthly_sales": reports.monthly_sales_job,
    "stock_by_year": reports.stock_by_year_job,
    "recent_sales_by_model": reports.recent_sales_by_model_job,
    "top_models_by_revenue": reports.top_models_by_revenue_job,
    "salesperson_rank_monthly": reports.salesperson_rank_monthly_job,
    "repeat_buyers": reports.repeat_buyers_job,
    "asking_price_profile": reports.asking_price_profile_job,
    "model_catalog": reports.model_catalog_job,
    "car_listing": reports.car_listing_job,
    "search_sales": search.search_sales_job,
    "search_with_default": search.search_with_default_job,
    "summary_drilldown": search.summary_drilldown_job,
    "search_hit_counts": search.search_hit_counts_job,
    "add_listings": listings.add_listings_job,
    "listing_reject_breakdown": listings.listing_reject_breakdown_job,
    "resolve_catalog_names": listings.resolve_catalog_names_job,
    "double_submissions": listings.double_submissions_job,
    "record_sales": sales.record_sales_job,
    "sale_reject_breakdown": sales.sale_reject_breakdown_job,
    "resale_overwrites": sales.resale_overwrites_job,
    "arrival_lateness": sales.arrival_lateness_job,
    "match_credentials": logins.match_credentials_job,
    "login_daily_outcomes": logins.login_daily_outcomes_job,
    "tvf_sales_summary": sql_functions.tvf_sales_summary_job,
    "tvf_match_credentials": sql_functions.tvf_match_credentials_job,
    "check_primary_keys": quality.check_primary_keys_job,
    "check_unique": quality.check_unique_job,
    "check_not_null": quality.check_not_null_job,
    "check_foreign_keys": quality.check_foreign_keys_job,
    "check_built_year": quality.check_built_year_job,
    "check_type_limits": quality.check_type_limits_job,
    "check_case_collisions": quality.check_case_collisions_job,
    "check_make_mismatch": quality.check_make_mismatch_job,
    "check_sale_fields": quality.check_sale_fields_job,
    "quality_report": quality.quality_report_job,
    "clean_car_sales": quality.clean_car_sales_job,
    "approx_distinct_buyers_by_make": estimates.approx_distinct_buyers_by_make_job,
    "approx_price_quantiles_by_model": estimates.approx_price_quantiles_by_model_job,
    "approx_hot_models": estimates.approx_hot_models_job,
    "sample_cars_for_audit": estimates.sample_cars_for_audit_job,
    "price_estimate": estimates.price_estimate_job,
    "buyer_identity_clusters": identity.buyer_identity_clusters_job,
    "cluster_purchases": identity.cluster_purchases_job,
    "overpriced_stock": estimates.overpriced_stock_job,
    "load_dealer_tables": files.load_dealer_tables_job,
    "nightly_dealer_batch": batch.nightly_dealer_batch_job,
    "stream_listing_requests": streams.stream_listing_requests_job,
    "stream_sale_requests": streams.stream_sale_requests_job,
    "stream_login_attempts": streams.stream_login_attempts_job,
    "stream_search_requests": streams.stream_search_requests_job,
    "stream_sales_ticker": streams.stream_sales_ticker_job,
    "stream_failed_login_counts": streams.stream_failed_login_counts_job,
}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Run a dealership job over a folder of tables.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("folder", help="folder holding <table>.parquet for each table")
    ap.add_argument("--out", help="write the result here as Parquet")
    ap.add_argument("--show", type=int, default=0, help="print this many result rows")
    ap.add_argument("--master", help="Spark master (omit under spark-submit)")
    ap.add_argument("--as-of", help="business date, default 2025-12-31 or forecourt.as_of")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    if args.as_of:
        spark.conf.set("forecourt.as_of", args.as_of)
    df = JOBS[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
