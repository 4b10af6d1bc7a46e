"""Reader and writer for the analysts' city list, a semicolon-delimited CSV with a header and decimal commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The file is maintained manually, so all fields are read as strings and validated downstream.
CITY_FILE_SCHEMA = "id string, city string, lat string, lng string, timezone string"
REQUIRED_COLUMNS = ("id", "city", "lat", "lng")
CITY_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InvalidCityFileError(ValueError):
    """Raised when a city file has a missing or duplicated required column, or no valid cities."""


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``CITY_FILE_SCHEMA`` columns by header name, ignoring order, case and surrounding whitespace.

    Unknown columns are dropped. If the ``timezone`` column is missing, it is filled with nulls.
    """
    df = spark.read.csv(path, multiLine=True, enforceSchema=False, **CITY_CSV_OPTIONS)
    header = [name.strip().lower() for name in df.columns]
    if invalid_columns := [
        name for name in REQUIRED_COLUMNS if header.count(name) != 1
    ]:
        raise InvalidCityFileError(
            f"the header of {path} must name each of these once: {', '.join(invalid_columns)}"
        )
    timezone = F.col("timezone") if "timezone" in header else F.lit(None).cast("string")
    return df.toDF(*header).select(*REQUIRED_COLUMNS, timezone.alias("timezone"))


def write_city_file(df: DataFrame, path: str) -> None:
    """Write a city list's string columns in the analysts' CSV format."""
    df.write.csv(path, **CITY_CSV_OPTIONS)
