"""Catalog of the jobs and reports that run over a folder of tables.

Every entry takes ``(spark, root)``, where ``root`` holds the source tables as
``<name>.parquet``, and returns a DataFrame.  ``python -m daylake`` runs them
by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daylake.plans import audience, audit, commerce, customers, export, identity, removal, report, retention, traffic

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    return {
        "daily_event_export": export.daily_event_export,
        "export_page_view_day": export.export_page_view_day,
        "export_product_info_day": export.export_product_info_day,
        "export_conversion_day": export.export_conversion_day,
        "export_event_performance_day": export.export_event_performance_day,
        "backfill_table_day": export.backfill_table_day,
        "bulk_event_export": export.bulk_event_export,
        "append_event_day": export.append_event_day,
        "publish_lake_tables": export.publish_lake_tables,
        "event_export_with_catch_up": export.event_export_with_catch_up,
        "visitor_erasure": removal.visitor_erasure,
        "expire_source_day": retention.expire_source_day,
        "expire_source_through": retention.expire_source_through,
        "daily_page_view_report": report.daily_page_view_report,
        "page_view_report_all_days": report.page_view_report_all_days,
        "daily_identity_ingest": identity.daily_identity_ingest,
        "identity_ingest_all_days": identity.identity_ingest_all_days,
        "identity_feed_latest_file": identity.identity_feed_latest_file,
        "feed_file_inventory": identity.feed_file_inventory,
        "feed_field_profile": identity.feed_field_profile,
        "partner_code_normalize": identity.partner_code_normalize,
        "identity_feed_quarantine": identity.identity_feed_quarantine,
        "campaign_list_parse": audience.campaign_list_parse,
        "campaign_audience_match": audience.campaign_audience_match,
        "campaign_match_by_list": audience.campaign_match_by_list,
        "visitor_identity_overlap": audience.visitor_identity_overlap,
        "key_cardinality_summary": audience.key_cardinality_summary,
        "campaign_reach_by_partner": audience.campaign_reach_by_partner,
        "identity_partner_coverage": audience.identity_partner_coverage,
        "cookie_sharing_audit": audience.cookie_sharing_audit,
        "identity_link_current": audience.identity_link_current,
        "identity_clusters": audience.identity_clusters,
        "approx_cookies_per_partner": audience.approx_cookies_per_partner,
        "approx_campaign_reach": audience.approx_campaign_reach,
        "site_daily_traffic": traffic.site_daily_traffic,
        "utm_campaign_daily": traffic.utm_campaign_daily,
        "referrer_host_traffic": traffic.referrer_host_traffic,
        "top_pages_per_site": traffic.top_pages_per_site,
        "landing_page_report": traffic.landing_page_report,
        "session_summary": traffic.session_summary,
        "bounce_rate_by_site": traffic.bounce_rate_by_site,
        "sessionize_by_inactivity": traffic.sessionize_by_inactivity,
        "rolling_active_visitors": traffic.rolling_active_visitors,
        "visitor_retention_cohorts": traffic.visitor_retention_cohorts,
        "visitor_daily_activity": traffic.visitor_daily_activity,
        "visitor_event_timeline": traffic.visitor_event_timeline,
        "visitor_profile_upsert": traffic.visitor_profile_upsert,
        "page_referral_rank": traffic.page_referral_rank,
        "order_revenue_daily": commerce.order_revenue_daily,
        "order_latest_status": commerce.order_latest_status,
        "payment_method_mix": commerce.payment_method_mix,
        "product_view_to_purchase": commerce.product_view_to_purchase,
        "product_catalog_snapshot": commerce.product_catalog_snapshot,
        "ad_performance_daily": commerce.ad_performance_daily,
        "ad_to_order_match": commerce.ad_to_order_match,
        "last_touch_attribution": commerce.last_touch_attribution,
        "first_touch_attribution": commerce.first_touch_attribution,
        "conversion_path_length": commerce.conversion_path_length,
        "daily_kpi_summary": commerce.daily_kpi_summary,
        "late_arrival_profile": audit.late_arrival_profile,
        "export_completeness_audit": audit.export_completeness_audit,
        "duplicate_row_audit": audit.duplicate_row_audit,
        "event_dedup": audit.event_dedup,
        "column_quality_profile": audit.column_quality_profile,
        "bot_visitor_flags": audit.bot_visitor_flags,
        "site_label_variants": audit.site_label_variants,
        "heavy_hitter_visitors": audit.heavy_hitter_visitors,
        "sample_page_views": audit.sample_page_views,
        "approx_unique_visitors_site_day": audit.approx_unique_visitors_site_day,
        "approx_session_duration_quantiles": audit.approx_session_duration_quantiles,
        "purchase_funnel": customers.purchase_funnel,
        "retargeting_audience": customers.retargeting_audience,
        "customer_profile": customers.customer_profile,
        "page_outcomes": customers.page_outcomes,
    }
