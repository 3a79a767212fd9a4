"""Learned jobs: complaint classification, visit forecasting, anomaly scores.

All three train and score with Spark: the classifier is a Spark ML pipeline
(a binary bag of complaint tokens and multinomial naive Bayes, which fits in one
aggregate pass); the forecast and the anomaly scores are grouped statistics
joined back to the rows they describe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.codes import is_principal, normalize_code
from visitlake.functions.text import flat_complaint
from visitlake.operators.joins import broadcast_if_small, left_join_on_key
from visitlake.plans.charges import drug_catalogue
from visitlake.sources.tables import Sources

#: Columns that complaint tokens are hashed into; no token is left out.
TOKEN_COLUMNS = 1 << 18


def chapter_examples(t: Sources) -> DataFrame:
    """Visits with a complaint and a principal diagnosis, labelled with the
    chapter letter of their least principal code; NULL if none is coded."""
    d = t.diagnoses.where(F.col("vn").isNotNull() & is_principal("diagtype")).select(
        F.col("vn").alias("_vn"), F.nullif(normalize_code("icd10"), F.lit("")).alias("code"))
    label = d.groupBy("_vn").agg(F.min("code").alias("_code"))
    v = t.visits.where(F.col("cc").isNotNull()).select("vn", F.lower(flat_complaint("cc")).alias("text"))
    return v.join(label, F.col("vn") == F.col("_vn"), "inner").select(
        "vn", "text", F.substring("_code", 1, 1).alias("chapter"))


def complaint_tokens(text: str = "text") -> F.Column:
    """Whitespace tokens of the complaint, plus markers for the first and second
    token: the complaint usually opens with the problem the visit is coded for."""
    words = F.split(F.trim(F.col(text)), "\\s+")
    return F.concat(
        F.array(F.concat(F.lit("^"), F.get(words, 0))),
        F.array(F.concat(F.lit("^^"), F.coalesce(F.get(words, 1), F.lit("")))),
        words,
    )


def complaint_pipeline() -> Pipeline:
    """Binary bag of hashed tokens, then multinomial naive Bayes. The smoothing
    did best on a part of the training visits held back for the choice."""
    bag = HashingTF(inputCol="tokens", outputCol="features", binary=True, numFeatures=TOKEN_COLUMNS)
    index = StringIndexer(inputCol="chapter", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.001, modelType="multinomial")
    return Pipeline(stages=[bag, index, nb])


def complaint_chapter_classifier(t: Sources) -> DataFrame:
    """Predict the ICD-10 chapter letter of the principal diagnosis from the
    complaint text alone. Held-out visits are those whose vn ends in 0 or 1; they
    all get a prediction, while only coded visits can be learned from."""
    ex = chapter_examples(t).withColumn("tokens", complaint_tokens())
    held_out = F.substring("vn", -1, 1).isin("0", "1")
    model = complaint_pipeline().fit(ex.where(~held_out & F.col("chapter").isNotNull()))
    labels = model.stages[-2].labels
    scored = model.transform(ex.where(held_out))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_chapter", labels=labels)
    return to_text.transform(scored).select("vn", "predicted_chapter")


def daily_visit_counts(t: Sources, before: dt.date) -> DataFrame:
    """Visits per day before ``before``, days without visits counted as 0."""
    v = t.visits.where(F.col("vstdate") < F.lit(before))
    counts = v.groupBy(F.col("vstdate").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    span = v.agg(F.min("vstdate").alias("lo"))
    days = span.select(F.explode(F.sequence("lo", F.date_sub(F.lit(before), 1))).alias("day"))
    return days.join(counts, "day", "left").select("day", F.coalesce("visits", F.lit(0)).cast("double").alias("visits"))


def daily_visit_forecast(t: Sources, start: dt.date, end: dt.date) -> DataFrame:
    """Forecast daily visits for [start, end] from all days before ``start``:
    each day gets the median count of the same weekday, which follows the strong
    weekly cycle and resists one-off days such as holidays."""
    hist = daily_visit_counts(t, start)
    profile = hist.groupBy(F.dayofweek("day").alias("dow")).agg(
        F.median("visits").alias("predicted_visits"))
    target = t.spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return target.join(profile, F.dayofweek("day") == F.col("dow"), "left").select(
        "day", F.coalesce("predicted_visits", F.lit(0.0)).cast("double").alias("predicted_visits"))


def drug_demand_forecast(t: Sources, start: dt.date, end: dt.date) -> DataFrame:
    """Forecast the quantity of each catalogue drug for [start, end]: its average
    per day over all charges before ``start``, returns subtracted, times the
    days of the period. A drug that was never charged gets 0."""
    before = t.charges.where(F.col("vstdate") < F.lit(start))
    demand = before.groupBy(F.col("icode").alias("_icode")).agg(F.sum("qty").alias("_qty"))
    days = F.datediff(F.lit(start), before.agg(F.min("vstdate")).scalar())
    predicted = F.col("_qty") * ((end - start).days + 1) / days
    return t.drugs.select("icode").join(demand, F.col("icode") == F.col("_icode"), "left").select(
        "icode", F.coalesce(predicted, F.lit(0.0)).cast("double").alias("predicted_qty"))


def charge_anomaly_scores(t: Sources) -> DataFrame:
    """Score each charge line for review; the highest scores are the oddest lines.

    * ``qty_score``: how far the quantity, signs aside, is from the item's usual one.
    * ``price_score``: how far the bill is from quantity times the usual price, for
      drugs that of the catalogue, for other items their median. A bill of nothing,
      or of the wrong sign, counts as a hundredth of what was expected.
    * ``item_score``: how much rarer the item is at similar visits, whose complaints
      open with the same word, than at all visits.
    * ``unknown_visit``: 1 if no visit has the line's number.

    The first two are log ratios in units of the item's own spread, the third is a
    log ratio; what can't be judged is NULL. ``anomaly_score`` is the largest.
    """
    opening = F.split(F.trim(F.lower(flat_complaint("cc"))), "\\s+")[0]
    visits = t.visits.select(F.col("vn").alias("_vn"), F.coalesce(opening, F.lit("")).alias("_problem"))
    c = left_join_on_key(t.charges.select("vn", "vstdate", "icode", "qty", "sum_price"), visits, "vn", "_vn")
    size, price = F.abs(F.nullif("qty", F.lit(0))), F.try_divide(F.col("sum_price").cast("double"), F.col("qty"))
    quartiles = lambda x: F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
    items = broadcast_if_small(t.charges.select(F.col("icode").alias("_icode"), size.alias("_size"), F.when(price > 0, price).alias("_price")).groupBy("_icode").agg(
        quartiles(F.col("_size").cast("double")).alias("_sizes"), quartiles("_price").alias("_prices"), F.count(F.lit(1)).alias("_lines")))
    seen = c.where(F.col("_vn").isNotNull()).groupBy("_problem", "icode").agg(F.count(F.lit(1)).alias("_seen"))
    lines = seen.groupBy("_problem").agg(F.sum("_seen").alias("_all"))
    seen = broadcast_if_small(seen.join(lines, "_problem").select(F.col("_problem").alias("_p"), F.col("icode").alias("_i"), "_seen", "_all"))
    j = (c.join(items, F.col("icode") == F.col("_icode"), "left")
         .join(drug_catalogue(t), F.col("icode") == F.col("drug_icode"), "left")
         .join(seen, (F.col("_problem") == F.col("_p")) & (F.col("icode") == F.col("_i")), "left"))
    at_least = lambda x, low: F.when(x.isNotNull(), F.greatest(x, F.lit(low)))
    spread = lambda q: F.greatest(F.log(F.try_divide(q[2], q[0])), F.lit(0.5))
    usual = F.coalesce(F.nullif(F.col("unitprice").cast("double"), F.lit(0.0)), F.col("_prices")[1])
    ratio = at_least(F.try_divide(F.col("sum_price").cast("double"), F.col("qty") * usual), 0.01)
    expected = F.col("_all") * F.col("_lines") / t.charges.select(F.count(F.lit(1))).scalar()
    scores = {
        "qty_score": F.abs(F.log(size / F.col("_sizes")[1])) / spread(F.col("_sizes")),
        "price_score": F.abs(F.log(ratio)) / F.when(F.col("unitprice") > 0, 0.5).otherwise(spread(F.col("_prices"))),
        "item_score": at_least(F.log((expected + 1) / F.col("_seen")), 0.0),
    }
    return j.withColumns(scores).select("vn", "vstdate", "icode", "qty", "sum_price", *scores, F.isnull("_vn").cast("int").alias("unknown_visit"),
                    F.coalesce(F.greatest(*scores), F.lit(0.0)).alias("anomaly_score"))
