"""Registry of all jobs. Each is called as ``job(spark, data_dir, ...)`` and returns a DataFrame."""

from pawtally.plans.estimates.sketches import (
    approx_daily_stats,
    approx_frequent_slug_terms,
    approx_listing_age_quantiles,
    approx_listing_reach,
)
from pawtally.plans.ingest.gifs import (
    gif_quota_waste,
    gif_run_audit,
    gif_search_ingest,
    trending_gif_ingest,
)
from pawtally.plans.ingest.landed import gif_records_archive, listing_json_scan
from pawtally.plans.ingest.listings import (
    listing_ingest,
    listing_stage_append,
    saved_search_ingest,
)
from pawtally.plans.ingest.paged import paged_listing_collection
from pawtally.plans.ingest.recovery import damaged_delivery_recovery
from pawtally.plans.ingest.refresh import full_refresh, scheduled_collection
from pawtally.plans.ingest.responses import gif_response_import
from pawtally.plans.lifecycle.adoptions import (
    adoption_survival,
    listing_days_to_adoption,
)
from pawtally.plans.lifecycle.identities import (
    animal_daily_volume,
    gif_alias_groups,
    relisting_groups,
)
from pawtally.plans.lifecycle.listings import (
    adoptable_stock_daily,
    listing_history,
    report_completeness,
)
from pawtally.plans.models.listings import quick_adoption_model, search_centre_clusters
from pawtally.plans.models.slugs import (
    catalog_subjects,
    slug_species_classifier,
    slug_theme_discovery,
)
from pawtally.plans.models.volume import gif_effect_regression, listing_volume_forecast
from pawtally.plans.quality.gif_feeds import (
    gif_failed_pages,
    gif_page_overlap,
    gif_refetch_plan,
    gif_rejects,
    gif_repeated_time_loss,
)
from pawtally.plans.quality.listing_feed import (
    listing_feed_profile,
    listing_late_pulls,
    listing_rejects,
)
from pawtally.plans.quality.reconciliation import load_reconciliation
from pawtally.plans.quality.stores import city_spellings, report_gaps, stale_listings
from pawtally.plans.reports.breakdowns import (
    gif_listing_response,
    listing_mix,
    top_cities_monthly,
    top_slug_terms_weekly,
)
from pawtally.plans.reports.charts import (
    chart_series,
    report_csv_import,
    report_day_groups,
)
from pawtally.plans.reports.daily import (
    city_daily_report,
    daily_report,
    daily_stats_long,
    report_undercount,
)
from pawtally.plans.reports.dashboard import dashboard_extract
from pawtally.plans.reports.history import report_folder_history
from pawtally.plans.reports.restatement import report_restatement
from pawtally.plans.reports.trends import (
    gif_listing_lag_correlation,
    volume_rollup,
    volume_trend_and_spikes,
)
from pawtally.plans.reports.volumes import (
    gif_daily_volume,
    gif_species_overlap,
    listing_daily_volume,
    species_comparison,
    species_positional_pairs,
)
from pawtally.plans.searches.catalog import catalog_term_search
from pawtally.plans.searches.gifs import gif_search_results
from pawtally.plans.searches.listings import (
    listing_search_results,
    search_area_daily_volume,
    search_cover_plan,
)
from pawtally.plans.searches.radius import search_radius_plan
from pawtally.plans.staging.archive import weekly_archive_update
from pawtally.plans.staging.keywords import gif_keyword_filter, keyword_rule_audit
from pawtally.plans.staging.merges import (
    gif_shared_merge,
    gif_stage_merge,
    listing_merge_changes,
    listing_stage_merge,
    trending_stage_merge,
)
from pawtally.plans.staging.migration import trending_store_migration
from pawtally.plans.staging.upkeep import listing_stage_compaction, stage_conflicts
from pawtally.streaming.archive import stream_weekly_archive
from pawtally.streaming.ingest import (
    stream_gif_response_ingest,
    stream_gif_search_ingest,
    stream_listing_ingest,
    stream_trending_ingest,
)
from pawtally.streaming.monitors import stream_fetch_health, stream_search_alerts
from pawtally.streaming.report import stream_daily_report
from pawtally.streaming.trending import (
    stream_search_trending_matches,
    stream_trending_spells,
)

__all__ = [
    "adoptable_stock_daily",
    "adoption_survival",
    "animal_daily_volume",
    "approx_daily_stats",
    "approx_frequent_slug_terms",
    "approx_listing_age_quantiles",
    "approx_listing_reach",
    "catalog_subjects",
    "catalog_term_search",
    "chart_series",
    "city_daily_report",
    "city_spellings",
    "daily_report",
    "daily_stats_long",
    "damaged_delivery_recovery",
    "dashboard_extract",
    "full_refresh",
    "gif_alias_groups",
    "gif_daily_volume",
    "gif_effect_regression",
    "gif_failed_pages",
    "gif_keyword_filter",
    "gif_listing_lag_correlation",
    "gif_listing_response",
    "gif_page_overlap",
    "gif_quota_waste",
    "gif_records_archive",
    "gif_refetch_plan",
    "gif_rejects",
    "gif_repeated_time_loss",
    "gif_response_import",
    "gif_run_audit",
    "gif_search_ingest",
    "gif_search_results",
    "gif_shared_merge",
    "gif_species_overlap",
    "gif_stage_merge",
    "keyword_rule_audit",
    "listing_daily_volume",
    "listing_days_to_adoption",
    "listing_feed_profile",
    "listing_history",
    "listing_ingest",
    "listing_json_scan",
    "listing_late_pulls",
    "listing_merge_changes",
    "listing_mix",
    "listing_rejects",
    "listing_search_results",
    "listing_stage_append",
    "listing_stage_compaction",
    "listing_stage_merge",
    "listing_volume_forecast",
    "load_reconciliation",
    "paged_listing_collection",
    "quick_adoption_model",
    "relisting_groups",
    "report_completeness",
    "report_csv_import",
    "report_day_groups",
    "report_folder_history",
    "report_gaps",
    "report_restatement",
    "report_undercount",
    "saved_search_ingest",
    "scheduled_collection",
    "search_area_daily_volume",
    "search_centre_clusters",
    "search_cover_plan",
    "search_radius_plan",
    "slug_species_classifier",
    "slug_theme_discovery",
    "species_comparison",
    "species_positional_pairs",
    "stage_conflicts",
    "stale_listings",
    "stream_daily_report",
    "stream_fetch_health",
    "stream_gif_response_ingest",
    "stream_gif_search_ingest",
    "stream_listing_ingest",
    "stream_search_alerts",
    "stream_search_trending_matches",
    "stream_trending_ingest",
    "stream_trending_spells",
    "stream_weekly_archive",
    "top_cities_monthly",
    "top_slug_terms_weekly",
    "trending_gif_ingest",
    "trending_stage_merge",
    "trending_store_migration",
    "volume_rollup",
    "volume_trend_and_spikes",
    "weekly_archive_update",
]
