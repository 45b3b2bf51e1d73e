"""The daily traffic report: page views per visitor, site, category, UTM tags,
event date and load day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grouping keys of the report, in output order (before the count).
REPORT_KEYS = ("track_id", "site", "category", "utm_source", "utm_medium", "utm_term", "utm_campaign")
REPORT_COLUMNS = (*REPORT_KEYS, "Datetimestamp", "data_date", "Trackidcount")


def count_page_views(page_views: DataFrame) -> DataFrame:
    """Group by the report keys, the event date (``Datetimestamp``) and
    ``data_date``; ``Trackidcount`` counts rows with a visitor id, so a group
    of anonymous views shows 0.  Text keys compare exactly.

    The aggregation is partial before the shuffle, so a very active visitor is
    combined on the map side instead of piling up in one reducer.
    """
    return (page_views
            .groupBy(*REPORT_KEYS, F.to_date("timestamp").alias("Datetimestamp"), "data_date")
            .agg(F.count("track_id").alias("Trackidcount")))
