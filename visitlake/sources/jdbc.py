"""Read the source tables straight from a live clinic database.

Growing tables are read in parallel, one JDBC query per day of the window, with
the window's date condition in each query's WHERE clause, so the database
filters and each Spark task fetches one day. Catalogues are read whole, in one
query each. The result is a ``Sources`` object, so every plan runs over it
unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.params import RunParams
from visitlake.schemas import CATALOGUE_TABLES, GROWING_TABLES, SOURCE_SCHEMAS
from visitlake.sources.tables import Sources

# Column that dates the rows of each growing table.
DATE_COLUMNS = {
    "visits": "vstdate", "diagnoses": "vstdate", "charges": "vstdate",
    "dental_events": "vstdate", "operations": "begin_date_time",
}


def day_predicates(column: str, start: dt.date, end: dt.date) -> list[str]:
    """One half-open range condition per day of [start, end]."""
    out = []
    day = start
    while day <= end:
        nxt = day + dt.timedelta(days=1)
        out.append(f"{column} >= '{day.isoformat()}' AND {column} < '{nxt.isoformat()}'")
        day = nxt
    return out


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_clinic_database(spark: SparkSession, url: str, params: RunParams,
                         properties: dict[str, str] | None = None,
                         table_names: dict[str, str] | None = None) -> Sources:
    """The window's rows of the growing tables and the whole catalogues.

    ``table_names`` maps a source name to the database's table name when they
    differ. ``persons`` has no date column and is read whole; name a view of
    the window's patients in ``table_names`` to narrow it. The providers'
    ``logins`` must arrive as an array column (a view can aggregate them).
    """
    props = dict(properties or {})
    names = table_names or {}
    frames = {}
    for name in GROWING_TABLES:
        table = names.get(name, name)
        if name in DATE_COLUMNS:
            preds = day_predicates(DATE_COLUMNS[name], params.start, params.end)
            df = spark.read.jdbc(url, table, predicates=preds, properties=props)
        else:
            df = spark.read.jdbc(url, table, properties=props)
        frames[name] = _typed(df, name)
    for name in CATALOGUE_TABLES:
        frames[name] = _typed(spark.read.jdbc(url, names.get(name, name), properties=props), name)
    return Sources.of(spark, **frames)
