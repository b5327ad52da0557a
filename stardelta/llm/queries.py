"""Built-in queries, each of which applies one operator to a full table in ``tables_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size

from stardelta.llm import models
from stardelta.llm.dedup.embeddings import group_embeddings
from stardelta.llm.dedup.jaccard import JoinSettings, ShingleJoin
from stardelta.llm.filters import quality_classifier, toxicity
from stardelta.llm.filters.licences import scan_licences
from stardelta.llm.filters.quality_rules import evaluate_quality_rules
from stardelta.llm.filters.training import Fold
from stardelta.llm.tables import read_table
from stardelta.llm.tokens.packing import PackingSettings, plan_batches

CONTEXT_TOKENS = 2_048
NEAR_DUPLICATE_SETTINGS = JoinSettings(shingle_words=4, threshold=0.85)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's degree and connected component, linking same-label vectors at cosine similarity >= 0.93."""
    return group_embeddings(read_table(spark, tables_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS partner FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
reach AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT partner, origin FROM reach JOIN links USING (vec_id) WHERE origin < partner)
SELECT vec_id, (SELECT count(*) FROM links WHERE partner = reach.vec_id) AS n_links, min(origin) AS component_id,
    min(origin) = vec_id AS kept
FROM reach GROUP BY vec_id"""


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = models.load_byte_tokenizer(spark, tokenizer_dir)
    return tokenizer.encode(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules for its language and source."""
    evaluated_df = evaluate_quality_rules(read_table(spark, tables_dir, "documents"))
    return evaluated_df.select(
        *evaluated_df.drop("n_lines", "outliers").columns,
        array_join("outliers", ",").alias("outliers"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a model trained without the holdout labels."""
    score = models.train_toxicity_model(spark, tables_dir).score(spark)
    return _classify(
        read_table(spark, tables_dir, "documents"),
        score,
        toxicity.THRESHOLD,
        models.TOXICITY_HOLDOUT,
    )


def training_batches(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every sequence of every document to a bucket, batch and slot."""
    n_tokens = models.load_token_counter(spark, tokenizer_dir).count()
    return plan_batches(
        read_table(spark, tables_dir, "documents"),
        n_tokens,
        PackingSettings(CONTEXT_TOKENS),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained without the holdout labels."""
    docs = read_table(spark, tables_dir, "documents")
    score = models.train_quality_model(spark, tables_dir).score()
    return _classify(docs, score, quality_classifier.THRESHOLD, models.QUALITY_HOLDOUT)


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licence phrases and notices in each document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = models.load_token_counter(spark, tokenizer_dir).count_documents(
        read_table(spark, tables_dir, "documents")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents at four-word shingle Jaccard similarity >= 0.85."""
    return ShingleJoin(
        read_table(spark, tables_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    ).groups()


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, partner FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = partner
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reach AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT partner, origin FROM reach JOIN links USING (doc_id) WHERE origin < partner)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""


def _classify(
    docs: DataFrame, score: Column, threshold: float, holdout: Fold
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", holdout.holds().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
