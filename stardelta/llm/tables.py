"""Reader for the Parquet tables of a corpus, each stored as ``<tables_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stardelta.llm.support.kernels import limit_arrow_batches


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as stored, and configure the session's Arrow batch size for long texts.

    ``documents`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id, quality, toxic`` for a subset of
    the documents; ``embeddings`` has ``vec_id, embedding, label``.
    """
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
