"""Tests for the predefined corpus queries and the corpus pipeline, using the shared test tables."""

import zlib

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

import corpus_pipeline
from stardelta.llm import queries
from stardelta.llm.tables import read_table
from stardelta.sources.scratch import store
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, edge_case_rows
from tests.support.compare import assert_same_rows, rows_of
from tests.support.failures import losing_shuffle_output


def run_sql(tables_dir: str, table: str, sql: str):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def join_labels(df: DataFrame, tables_dir: str) -> pd.DataFrame:
    return (
        df.join(read_table(df.sparkSession, tables_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )


def test_near_duplicate_groups_match_reference_sql_despite_shuffle_output_loss(
    spark, medium_tables
):
    with losing_shuffle_output(spark):
        actual = queries.near_duplicate_groups(spark, medium_tables).toArrow()
    assert_same_rows(
        actual, run_sql(medium_tables, "documents", queries.NEAR_DUPLICATE_GROUPS_SQL)
    )


def test_embedding_duplicates_match_reference_sql(spark, small_tables, tmp_path):
    vectors = pd.read_parquet(f"{small_tables}/embeddings.parquet")
    perturbed = vectors.assign(
        vec_id=-1 - vectors.vec_id,
        embedding=[vec + 0.4 * vec[::-1] for vec in vectors.embedding],
    )
    pd.concat([vectors, perturbed]).to_parquet(
        tmp_path / "embeddings.parquet", index=False
    )
    expected = run_sql(str(tmp_path), "embeddings", queries.EMBEDDING_DUPLICATES_SQL)
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)
    assert set(expected["n_links"].to_pylist()) >= {0, 1}


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", (4, 2), 0.92),
        (queries.quality_scores, "quality", (3, 1), 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_fold_without_label_leakage(
    spark, medium_tables, tmp_path, query, label, fold, least_accuracy
):
    labels = pd.read_parquet(f"{medium_tables}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
    )
    labels.assign(**{label: labels[label] ^ is_held_out.astype(int)}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")

    scores_df = query(spark, medium_tables)
    assert_same_rows(query(spark, str(tmp_path)), scores_df)
    held_out = join_labels(scores_df, medium_tables).query("held_out")
    assert sorted(held_out.doc_id) == sorted(labels.doc_id[is_held_out])
    assert (held_out.predicted == held_out[label]).mean() >= least_accuracy
    assert (held_out.groupby(label).predicted.mean().diff().iloc[-1]) > 0.5


def test_adaptive_rules_keep_good_documents_and_reject_low_quality_missed_by_base_rules(
    spark, medium_tables
):
    rule_results = join_labels(
        queries.quality_verdicts(spark, medium_tables), medium_tables
    ).query("not base_failed")
    retention_rates = rule_results.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_every_pipeline_stage_takes_effect_and_handles_edge_cases(spark, medium_tables):
    corpus = rows_of(
        read_table(spark, medium_tables, "documents").select("doc_id", "text")
    )
    stage_dfs = [
        create_documents_df(spark, [*corpus, *corpus[:50], *edge_case_rows(10**6)])
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], medium_tables)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[1:-1])

    raw, high_quality, non_toxic = (
        join_labels(df.select("doc_id"), medium_tables) for df in stage_dfs[:3]
    )
    assert (
        high_quality.quality.mean() > 0.99
        and high_quality.quality.sum() > 0.97 * raw.quality.sum()
    )
    assert non_toxic.toxic.sum() < 0.4 * high_quality.toxic.sum() and sum(
        non_toxic.toxic == 0
    ) > 0.98 * sum(high_quality.toxic == 0)
    shingle_sets = [
        brute_force.extract_shingles(text, 5)
        for (text,) in rows_of(stage_dfs[2].select("text"))
    ]
    groups = brute_force.connected_components(
        len(shingle_sets), brute_force.similar_pairs(shingle_sets, 0.8)
    )
    assert stage_dfs[3].count() == len(set(map(frozenset, groups)))
    assert_same_rows(
        stage_dfs[4].where(col("piece") == 0).select("doc_id"),
        stage_dfs[3].select("doc_id"),
    )


def test_pipeline_handles_empty_corpus(spark, small_tables, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, small_tables, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
