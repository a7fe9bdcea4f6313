"""Dashboard extracts written as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import reports, segments
from cardlens.plans.layers import Layers
from cardlens.plans.workspace import write_and_reload
from cardlens.sources.csv_files import write_csv


def report_extracts(layers: Layers) -> dict[str, tuple[DataFrame, bool]]:
    """The sixteen extracts: name -> (frame, small enough for a single file).

    The report scope and the segmented features are written once, so no extract starts from bronze again.
    """
    scoped = write_and_reload(layers.scoped, "report-scope")
    seg = write_and_reload(layers.segmented, "segmented-features")
    return {
        "category_spend": (reports.category_spend(scoped, layers.category_mart, layers.settings), True),
        "daily_pattern": (reports.daily_pattern(scoped), True),
        "hourly_pattern": (reports.hourly_pattern(scoped), True),
        "monthly_trend": (reports.monthly_trend(scoped), True),
        "top_merchants": (reports.top_merchants(scoped, 20), True),
        "geo_spending": (reports.top_locations(scoped, 30), True),
        "demographics": (reports.segmented_demographics(layers.customer_features, layers.segment_members,
                                                        layers.silver_customers), False),
        "customer_clusters": (seg, False),
        "segment_profiles": (segments.segment_profiles(seg), True),
        "segment_categories": (segments.segment_categories(seg), True),
        "segment_geo": (segments.segment_geo(scoped), True),
        "segment_recurring": (segments.segment_recurring(scoped), True),
        "segment_home_merchants": (segments.segment_home_merchants(scoped, 10), True),
        "segment_home_cities": (segments.segment_home_cities(scoped, 10), True),
        "segment_away_merchants": (segments.segment_away_merchants(scoped, 10), True),
        "segment_away_cities": (segments.segment_away_cities(scoped, 10), True),
    }


def publish_report_extracts(spark: SparkSession, layers: Layers, out: str) -> DataFrame:
    """Write every extract as CSV under ``out``; one row per extract with its path and rows."""
    rows = []
    for name, (frame, small) in report_extracts(layers).items():
        path = f"{out}/{name}.csv"
        write_csv(frame, path, single_file=small)
        rows.append((name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "extract string, path string, row_count long")
