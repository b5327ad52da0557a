"""Classifiers and tokenizers used by the built-in queries and the corpus pipeline."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, every

from stardelta.llm.filters.quality_classifier import QualityModel
from stardelta.llm.filters.toxicity import ToxicityModel
from stardelta.llm.filters.training import Fold
from stardelta.llm.tables import read_table
from stardelta.llm.tokens.byte_bpe import ByteBpe
from stardelta.llm.tokens.counting import TokenCounter
from stardelta.llm.tokens.vocabularies import resolve_tokenizer_path
from stardelta.sources.scratch import short_lived_scratch

# Labels in these folds are excluded from training so that they can be used to evaluate the classifiers.
TOXICITY_HOLDOUT = Fold(n_folds=4, remainder=2)
QUALITY_HOLDOUT = Fold(n_folds=3, remainder=1)
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def train_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``tables_dir``, excluding the holdout fold."""
    labels = read_table(spark, tables_dir, "labels").where(~TOXICITY_HOLDOUT.holds())
    with short_lived_scratch(spark):
        return ToxicityModel.fit(read_table(spark, tables_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Train a quality model on ``tables_dir``. The trusted set is the non-holdout documents whose labels are all good."""
    labels = read_table(spark, tables_dir, "labels").where(~QUALITY_HOLDOUT.holds())
    trusted_df = (
        labels.groupBy("doc_id")
        .agg(every(col("quality") == 1).alias("is_good"))
        .where("is_good")
    )
    with short_lived_scratch(spark):
        return QualityModel.fit(read_table(spark, tables_dir, "documents"), trusted_df)


def load_byte_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return ByteBpe(spark, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))


def load_token_counter(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenCounter:
    """Load the token counter for BPE with end-of-word markers from ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return TokenCounter(spark, resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
