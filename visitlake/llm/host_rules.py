"""Quality rules judged by document and by host.

Each text is measured once. A document fails by itself when it is short or
repeats itself; softer faults (too many symbols, repeated lines, odd word
lengths) only count against its host. Host failure rates are drawn towards the
corpus by a beta prior fitted to the hosts' own rates, so a host of few
documents is not judged on them alone, and the verdict goes back to the
documents of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.columns import SPACE_CLASS, SPACES, bind, count_words, settle

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Hosts with a larger shrunken failure rate lose all their documents.
MAX_HOST_RATE = 0.8


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many of ``words`` lie in a run of ``width`` words that occurs at least twice.

    If any runs are equal, all are sorted by fingerprint and place, so equal ones
    are neighbours; the places they cover are then counted once each.
    """
    prints = lambda w: F.transform(F.slice(w, 1, F.size(w) - width + 1), lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))

    def places(s: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
        return F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])

    moved = lambda at, k: F.transform(at, lambda x: x + k)
    covered = lambda at: F.size(F.array_distinct(F.concat(*(moved(at, k) for k in range(width)))))
    marked = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bind(marked(h), lambda s: bind(places(s), covered)))
    return F.coalesce(bind(words, lambda w: F.when(F.size(w) > width, bind(prints(w), count)).otherwise(0)), F.lit(0)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` with a word, ``n_dup_lines`` and
    ``n_repeat_words`` of the whole text. A null text measures 0 throughout."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.trim(body, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE_CLASS}]+"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    length = lambda x: F.length(x).cast("long")
    return docs.withColumns({
        "n_words": count_words(body),
        "word_chars": length(F.regexp_replace(body, f"[{SPACE_CLASS}]+", "")),
        "n_symbols": length(body) - length(F.regexp_replace(body, "[#*$%&|<>]+", "")),
        "_lines": bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))),
        "n_repeat_words": repeated_words(words),
    }).withColumns({"n_lines": F.col("_lines.n"), "n_dup_lines": F.col("_lines.again")}).drop("_lines")


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per host (``_host``; a null host counts as one): documents, failure rate, shrunken rate and ``host_kept``.

    The prior's mean and weight match the mean and spread of the hosts' rates;
    where the hosts differ no more than chance explains, it weighs as much as
    all documents of a host together.
    """
    soft = (F.col("base_failed") | (F.col("n_symbols") * 10 > F.col("word_chars")) | (F.col("n_dup_lines") * 3 > F.col("n_lines"))
            | ~F.try_divide("word_chars", "n_words").between(2, 15))
    hosts = measured.groupBy(F.xxhash64(host).alias("_key"), F.col(host).alias("_host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.coalesce(soft, F.lit(True)).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("_mean"), F.var_pop(rate).alias("_spread"),
                      F.avg(1 / F.col("n_docs")).alias("_chance"))
    mean, noise = F.col("_mean"), F.col("_mean") * (1 - F.col("_mean"))
    real = F.greatest(F.col("_spread") - noise * F.col("_chance"), noise / 1000)
    weight = F.coalesce(F.try_divide(noise, real) - 1, F.lit(1.0))
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return (hosts.join(F.broadcast(prior)).withColumn("host_rate", shrunk)
            .select("_key", "_host", "n_docs", "n_failed", "host_rate", (shrunk <= MAX_HOST_RATE).alias("host_kept")))


def judge(docs: DataFrame, host: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row of ``docs`` with its measures, ``base_failed``, ``host_rate`` and ``kept``.

    Repeated rows are judged each by themselves, and all count for the host. A
    null or empty text fails. An empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = settle(measure(docs.select(*keep, F.col(host).alias("_host"), "text"))
                      .withColumn("base_failed", failed).select(*keep, "_host", *names, "n_lines", "base_failed"))
    verdicts = host_verdicts(measured, "_host").drop("_host", "n_docs", "n_failed")
    return (measured.withColumn("_key", F.xxhash64("_host")).join(verdicts, "_key", "left")
            .select(*keep, *names, "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "host_rate"))
