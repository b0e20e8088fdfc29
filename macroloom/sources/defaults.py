"""Default US series registry and recession periods, for use when no custom tables are provided."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom.schemas import RECESSION_PERIODS, SERIES_REGISTRY

US_ECONOMY_ID = 1

# The public identifier, description, frequency, category and indicator of each series.
US_SERIES = (
    ("UNRATE", "Unemployment Rate", "m", "labor", "unemployment_rate"),
    ("PAYEMS", "Nonfarm Payrolls", "m", "labor", "nonfarm_payrolls"),
    ("JTSJOL", "Job Openings", "m", "labor", "job_openings"),
    ("CPIAUCSL", "CPI All Urban Consumers", "m", "inflation", "cpi"),
    ("PCEPI", "PCE Price Index", "m", "inflation", "pce"),
    ("CPILFESL", "Core CPI ex Food & Energy", "m", "inflation", "core_cpi"),
    ("GDP", "Gross Domestic Product", "q", "gdp", "gdp"),
    ("GDPC1", "Real GDP", "q", "gdp", "real_gdp"),
    ("FEDFUNDS", "Federal Funds Effective Rate", "m", "monetary", "fed_funds_rate"),
    ("M2SL", "M2 Money Supply", "m", "monetary", "m2_money_supply"),
    ("DGS10", "10-Year Treasury", "d", "yield", "treasury_10y"),
    ("DGS2", "2-Year Treasury", "d", "yield", "treasury_2y"),
    ("T10Y2Y", "10Y-2Y Treasury Spread", "d", "yield", "yield_spread_10y2y"),
    ("MOURN", "Missouri Unemployment Rate", "m", "regional", "local_unemployment"),
    ("MOSTHPI", "Missouri House Price Index", "q", "regional", "house_price_index"),
)

# Start and end months (inclusive) of the officially dated recessions since 2000.
US_RECESSIONS = (
    (date(2001, 3, 1), date(2001, 11, 1), "Dot-com recession"),
    (date(2007, 12, 1), date(2009, 6, 1), "Great Financial Crisis"),
    (date(2020, 2, 1), date(2020, 4, 1), "COVID-19 recession"),
)


def build_us_registry(spark: SparkSession) -> DataFrame:
    """Build the default registry of 15 public series, in levels and with no release schedule."""
    rows = [
        (
            series_id,
            description,
            frequency,
            category,
            "lin",
            US_ECONOMY_ID,
            indicator,
            None,
            "public",
        )
        for series_id, description, frequency, category, indicator in US_SERIES
    ]
    return spark.createDataFrame(rows, SERIES_REGISTRY)


def build_us_recessions(spark: SparkSession) -> DataFrame:
    rows = [(US_ECONOMY_ID, *period) for period in US_RECESSIONS]
    return spark.createDataFrame(rows, RECESSION_PERIODS)
