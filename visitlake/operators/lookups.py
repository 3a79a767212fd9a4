"""Catalogue lookups shared by every rollup.

The provider, login, drug, scheme and procedure catalogues have a fixed size, so
after the row-count check in ``Sources.lookup`` they are broadcast and joined in
the same stage as the scan: the large child tables never shuffle for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.codes import is_physician_type
from visitlake.functions.text import bracket_label
from visitlake.sources.tables import Sources


def provider_dimension(t: Sources) -> DataFrame:
    """One row per provider code with both export labels and the physician flag.

    name_label is '[code]fname', type_label '[provider_type_code]provider_type_name';
    either is NULL when a part is NULL.
    """
    p = t.providers
    dim = p.select(
        F.col("code").alias("provider_code"),
        bracket_label("code", "fname").alias("name_label"),
        bracket_label("provider_type_code", "provider_type_name").alias("type_label"),
        F.col("provider_type_code"),
        is_physician_type("provider_type_code").alias("is_physician"),
    )
    return t.lookup("providers", dim)


def login_dimension(t: Sources) -> DataFrame:
    """One row per system login, case-folded, with the provider it belongs to.

    A login belongs to at most one provider ignoring case; should two claim it,
    the lowest provider code is kept so a charge line never multiplies.
    """
    logins = (
        t.providers
        .select("code", "fname", "provider_type_code", "provider_type_name",
                F.explode("logins").alias("login"))
        .where(F.col("login").isNotNull())
        .withColumn("login_key", F.lower("login"))
    )
    first = Window.partitionBy("login_key").orderBy("code")
    dim = (
        logins.withColumn("_rank", F.row_number().over(first)).where("_rank = 1")
        .select(
            "login_key",
            F.col("code").alias("login_provider"),
            bracket_label("code", "fname").alias("login_name_label"),
            bracket_label("provider_type_code", "provider_type_name").alias("login_type_label"),
        )
    )
    return t.lookup("providers", dim)
