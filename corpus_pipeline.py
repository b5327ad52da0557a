"""Build training batches from raw documents: filter by quality and toxicity, deduplicate, and pack.

Each stage takes a Spark session, the documents output by the previous stage, and the corpus directory,
whose documents and labels are used to train the classifiers.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stardelta.llm import models
from stardelta.llm.dedup.jaccard import ShingleJoin
from stardelta.llm.tables import read_table
from stardelta.llm.tokens.packing import plan_batches
from stardelta.sources.scratch import scratch_path, short_lived_scratch, store


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier. Null text is treated as empty."""
    return models.train_quality_model(spark, tables_dir).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents flagged by the toxicity classifier. Null text is treated as empty."""
    return models.train_toxicity_model(spark, tables_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Identical rows are reduced to one. Documents with no words belong to no group, so they are all kept.
    """
    return ShingleJoin(docs).one_of_each_group()


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign each sequence a bucket, batch and slot. A document with no tokens gets one row and no batch."""
    return plan_batches(docs, models.load_token_counter(spark).count())


STAGES = [
    ("quality_classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents in ``tables_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with short_lived_scratch(spark):
            docs = store(stage(spark, docs, tables_dir), path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables-dir",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the plan of batches"
    )
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, arguments.tables_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
