"""Reading export files and their dataset descriptions.

Query functions take ``(spark, folder)``. Reading the raw files themselves
needs the files on disk; see :mod:`dishcast.sources.delimited` and
:mod:`dishcast.sources.described`, whose scans return the rows these
functions read from the Parquet copies of the same exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishcast.sources.delimited import with_series_from_path
from dishcast.sources.described import validate_specs
from dishcast.tables import read_table


def series_files_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dish file rows keyed by the store and dish encoded in each file's path."""
    return with_series_from_path(read_table(spark, folder, "dish_days"))


SERIES_FILES_SOURCE_SQL = """SELECT TRY_CAST(regexp_extract(file_name, 'store_id=([0-9]+)', 1) AS BIGINT) AS store_id,
  TRY_CAST(regexp_extract(file_name, 'dish_([0-9]+)', 1) AS BIGINT) AS dish_id,
  date_text, day_weather, night_weather, day_temp, night_temp, wind, is_workday, is_holiday, amount
FROM dish_days WHERE date_text IS DISTINCT FROM 'date'"""


def validate_dataset_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset description's separator, header flag, column count and first problem."""
    return validate_specs(read_table(spark, folder, "dataset_specs"))
