"""How drugs are given out: which together, for how long, and at which price."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.plans.charges import drug_catalogue
from visitlake.sources.state import checkpoint_root
from visitlake.sources.tables import Sources

#: Units of which one is taken a day.
TABLETS = ("tab", "เม็ด")
#: A drug's price level lasts if at least this many charge lines lie on either side of the shift.
LASTING_LINES = 10
#: Smallest relative change of a drug's usual price that counts as a shift.
SMALLEST_SHIFT = 0.05


def drug_regimens(t: Sources, least_visits: int = 5, least_share: int = 1000) -> DataFrame:
    """Sets of three or more drugs that at least ``least_visits`` visits, and one in ``least_share`` of all visits with a
    drug, were charged together, with the ``lift`` over what chance would give."""
    spark = t.spark
    lines = t.charges.where(F.col("vn").isNotNull()).join(drug_catalogue(t), F.col("icode") == F.col("drug_icode"), "left_semi")
    checkpoint_root(spark)
    baskets = lines.groupBy("vn").agg(F.collect_set("icode").alias("items")).select("items").checkpoint()
    visits = baskets.count()
    if not visits:
        return spark.createDataFrame([], "regimen string, drugs int, visits long, lift double")
    least = max(least_visits, -(-visits // least_share))
    # Half a visit less, so that rounding can't raise the limit.
    found = FPGrowth(minSupport=(least - 0.5) / visits).fit(baskets).freqItemsets.checkpoint()
    shares = found.where(F.size("items") == 1).select(F.col("items")[0].alias("icode"), (F.col("freq") / visits).alias("share"))
    sets = found.where(F.size("items") > 2).select(F.sort_array("items").alias("items"), "freq")
    single = sets.select("items", "freq", F.explode("items").alias("icode")).join(shares, "icode")
    whole = single.groupBy("items", "freq").agg(F.sort_array(F.collect_list(F.struct("icode", "share")))["share"].alias("shares"))
    chance = F.aggregate("shares", F.lit(1.0), lambda product, share: product * share)
    return whole.select(F.array_join("items", ",").alias("regimen"), F.size("items").alias("drugs"), F.col("freq").alias("visits"),
                        (F.col("freq") / visits / chance).alias("lift"))


def overlapping_supplies(t: Sources) -> DataFrame:
    """Runs of days on which a patient had two or more supplies of one drug.

    A line of ``qty`` tablets lasts as many days from its own day on; lines that are identical in every column are one
    supply. Supplies only raise a count on their first day and lower it after their last, so a run is found by sweeping
    over the days on which the count changes, without comparing supplies with each other.
    """
    tablets = t.lookup("drugs", t.drugs.where(F.col("units").isin(*TABLETS)).select(F.col("icode").alias("_icode")))
    patients = t.visits.where(F.col("hn").isNotNull()).select(F.col("vn").alias("_vn"), "hn")
    lines = t.charges.where((F.col("qty") >= 1) & F.col("vn").isNotNull()).join(tablets, F.col("icode") == F.col("_icode"), "left_semi")
    supplies = lines.distinct().select("vn", "icode", "vstdate", "qty").join(patients, F.col("vn") == F.col("_vn"))
    first = F.unix_date("vstdate").cast("long")
    change = F.explode(F.array(F.struct(first.alias("day"), F.lit(1).alias("by")), F.struct((first + F.col("qty")).alias("day"), F.lit(-1).alias("by"))))
    changes = supplies.select("hn", "icode", change.alias("c")).groupBy("hn", "icode", "c.day").agg(F.sum("c.by").alias("by"))

    ordered = Window.partitionBy("hn", "icode").orderBy("day")
    levels = changes.select("hn", "icode", "day", F.lead("day").over(ordered).alias("until"), F.sum("by").over(ordered).alias("supplies"))
    runs = levels.withColumn("run", F.count_if(F.col("supplies") < 2).over(ordered)).where("supplies > 1")
    date = lambda day: F.date_from_unix_date(day.cast("int"))
    return runs.groupBy("hn", "icode", "run").agg(
        date(F.min("day")).alias("first_day"), date(F.max("until") - 1).alias("last_day"), F.max("supplies").alias("most_supplies"),
        F.sum((F.col("supplies") - 1) * (F.col("until") - F.col("day"))).alias("spare_tablets")).drop("run")


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    total = np.cumsum(weights[order])
    return values[order[np.searchsorted(total, total[-1] / 2)]]


def price_levels(price: np.ndarray, lines: np.ndarray) -> list[int]:
    """Where a new price level begins in a drug's days, given each day's usual price (as a logarithm) and number of lines.

    The best single shift is the one that leaves the least distance to the usual prices on its two sides. If it is lasting
    and large enough, each side is searched on its own.
    """
    done, best, least = np.cumsum(lines), None, np.inf
    total = done[-1] if len(done) else 0
    for part in np.arange(1, 8) / 8 if total >= 2 * LASTING_LINES else ():
        cut = int(np.searchsorted(done, total * part)) + 1
        for _ in range(10):
            if cut >= len(price):
                break
            before, after = weighted_median(price[:cut], lines[:cut]), weighted_median(price[cut:], lines[cut:])
            gap = np.cumsum(lines * (np.abs(price - before) - np.abs(price - after)))[:-1]
            lasting = (done[:-1] >= LASTING_LINES) & (total - done[:-1] >= LASTING_LINES)
            if not lasting.any():
                break
            new = int(np.argmin(np.where(lasting, gap, np.inf))) + 1
            if new == cut:
                break
            cut = new
        else:
            continue
        if cut >= len(price) or min(done[cut - 1], total - done[cut - 1]) < LASTING_LINES:
            continue
        away = (lines[:cut] * np.abs(price[:cut] - before)).sum() + (lines[cut:] * np.abs(price[cut:] - after)).sum()
        if abs(after - before) > np.log1p(SMALLEST_SHIFT) and away < least:
            best, least = cut, away
    if best is None:
        return []
    return [*price_levels(price[:best], lines[:best]), best, *(best + k for k in price_levels(price[best:], lines[best:]))]


def shifts_of_drug(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("vstdate", ignore_index=True)
    price, lines = days["price"].to_numpy(float), days["lines"].to_numpy(float)
    cuts = [0, *price_levels(np.log(price), lines), len(days)]
    usual = [weighted_median(price[a:b], lines[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.DataFrame({"icode": days["icode"][0], "shift_day": days["vstdate"].to_numpy()[cuts[1:-1]], "price_before": usual[:-1], "price_after": usual[1:]})


def drug_price_shifts(t: Sources) -> DataFrame:
    """Days from which a drug's usual billed unit price was lastingly another.

    Lines without a positive quantity and price are left out. Each drug and day is first reduced to its median price, so
    what one task gets for a drug grows with the days and not with the lines.
    """
    priced = t.lookup("drugs", t.drugs.where("unitprice > 0").select(F.col("icode").alias("_icode")))
    lines = t.charges.where("qty > 0 AND sum_price > 0").join(priced, F.col("icode") == F.col("_icode"), "left_semi")
    unit = F.col("sum_price").cast("double") / F.col("qty")
    days = lines.groupBy("icode", "vstdate").agg(F.percentile_approx(unit, 0.5, 1000).alias("price"), F.count(F.lit(1)).alias("lines"))
    return days.groupBy("icode").applyInPandas(shifts_of_drug, "icode string, shift_day date, price_before double, price_after double")
