"""Where customers spend: home-state share, cities and merchants elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import safe_ratio
from cardlens.operators.features import join_ids, window_rows


def geo_features(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per customer id (NULL is one group) over the feature window, from rows with a location.

    A location is text of over two characters, case and outer blanks aside: its last two
    are the state, the rest the city.  Shares are NULL without anything to divide by.
    """
    place = F.upper(F.trim("city_state"))
    located = F.length(place) > 2
    state = F.when(located, F.right(place, F.lit(2)))
    city = F.trim(F.substring(place, F.lit(1), F.length(place) - 2))
    rows = window_rows(silver, settings).select(
        "customer_id", "merchant", "amount", state.alias("state"), F.when(located & city.rlike(r"\p{L}"), city).alias("city"),
    )
    away = F.col("state") != settings.home_state
    # Combined per merchant and place first, so the distinct counts never multiply the fact rows.
    places = rows.groupBy("customer_id", "merchant", "state", "city").agg(F.sum("amount").alias("amount"))
    merchants = places.where("state is not null and merchant is not null").groupBy("customer_id", "merchant").agg(
        F.max(away.cast("int")).alias("away")).groupBy("customer_id").agg(
        F.sum("away").alias("away_merchants"), F.count(F.lit(1)).alias("merchants"))
    cities = places.groupBy("customer_id", "state", "city").agg(F.sum("amount").alias("amount")).groupBy("customer_id").agg(
        F.sum(F.when(~away, F.col("amount")).when(away, 0.0)).alias("home"),
        F.sum(F.when(F.col("state").isNotNull(), F.col("amount"))).alias("located"),
        F.count("city").alias("distinct_cities"),
    )
    return join_ids(cities, merchants).select(
        "customer_id", safe_ratio(F.col("home"), F.col("located")).alias("home_spend_share"), "distinct_cities",
        safe_ratio(F.col("away_merchants"), F.col("merchants")).alias("away_merchant_share"),
    )
