"""Turn raw documents into a training mix.

Each stage gets what the one before kept, as a table that has been written and
read again, and takes the session, those documents and the data folder:

1. quality: documents that the classifier rejects go;
2. near_duplicates: one document of each group of near-duplicates stays;
3. decontamination: documents with benchmark passages go;
4. secrets: credentials are replaced by their kind;
5. mixing: sources are brought to their target weights, documents repeated or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm import decontamination, mixing, near_duplicates, quality_classifier, secrets
from visitlake.llm.jobs import read
from visitlake.sources.state import shared_folder

#: Documents that are less likely good than this go.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    machine = quality_classifier.fit(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    column = "_quality" + "_" * max(map(len, docs.columns))  # longer than any column that the documents have
    return quality_classifier.score(docs, machine, column).where(F.col(column) >= LEAST_QUALITY).drop(column)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_clean),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the folder's documents. The tables between stages are in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    folder = shared_folder(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
