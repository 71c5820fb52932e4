"""Build a training data mixture from a directory of documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage reads the previous stage's full output from Parquet in the shared checkpoint directory,
so losing an executor only recomputes that executor's partitions of one stage. Stages inherit the
edge-case behaviour of their operators: documents with null text are treated as empty and excluded
from the mixture, extra columns are passed through, and an empty corpus produces an empty mixture.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.queries import (
    TRAINING_RECIPE,
    grade_from_labels,
    read_table,
    with_domain,
)
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.session import build_session, materialize


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic. Keep all rows if there are no labels."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("document"))
    graded_df = grade_from_labels(nested_df, read_table(spark, sf_dir, "labels"))
    return graded_df.filter("keep").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, even with a few words substituted."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training recipe, returning one row per occurrence."""
    return mix_sources(with_domain(docs), TRAINING_RECIPE)


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("mixing", mix_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a training mixture."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.corpus).write.parquet(arguments.output)
