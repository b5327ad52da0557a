"""Brute-force reference implementations for results the library approximates or cannot express in SQL."""

import numpy as np
import pandas as pd

from stardelta.plans.definitions import WITH_HOLDOUT
from tests.support.compare import run_sql

USER_MOVIE_KEY = ["user_id", "movie_id"]


def load_holdout_table(tables_dir: str, table_name: str) -> pd.DataFrame:
    """Compute the 'valid', 'train', 'test' or 'scored' ratings from ``tables_dir`` using DuckDB."""
    return run_sql(tables_dir, f"{WITH_HOLDOUT} SELECT * FROM {table_name}").to_pandas()


def rmse(ratings, predictions) -> float:
    return float(np.sqrt(np.mean((ratings - predictions) ** 2)))


def jaccard_matrix(ratings: pd.DataFrame) -> pd.DataFrame:
    """Return the pairwise Jaccard similarity of users' rated movie sets, with the diagonal set to zero."""
    is_rated = _mean_rating_matrix(ratings).notna().astype(float)
    intersection_sizes = is_rated.to_numpy() @ is_rated.to_numpy().T
    set_sizes = is_rated.to_numpy().sum(axis=1)
    similarity = intersection_sizes / (
        set_sizes[:, None] + set_sizes - intersection_sizes
    )
    np.fill_diagonal(similarity, 0)
    return pd.DataFrame(similarity, is_rated.index, is_rated.index)


def user_based_predictions(
    train: pd.DataFrame, test: pd.DataFrame, k: int = 50
) -> pd.DataFrame:
    """Predict each test pair with a known user from the ``k`` most similar users who rated the movie."""
    ratings = _mean_rating_matrix(train)
    user_means = ratings.mean(axis=1)
    centred_ratings = ratings.sub(user_means, axis=0)
    vectors = centred_ratings.fillna(0).to_numpy()
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-12)
    rows = []
    for user, movies in (
        test[test.user_id.isin(user_means.index)].groupby("user_id").movie_id
    ):
        similarity = (vectors @ vectors[user_means.index.get_loc(user)]).round(12)
        for movie in set(movies):
            residuals = (
                centred_ratings[movie].to_numpy()
                if movie in centred_ratings
                else np.full(len(user_means), np.nan)
            )
            candidates = np.flatnonzero(~np.isnan(residuals) & (similarity > 0))
            neighbours = candidates[
                np.argsort(-similarity[candidates], kind="stable")[:k]
            ]
            offset = (
                np.average(residuals[neighbours], weights=similarity[neighbours])
                if len(neighbours)
                else 0
            )
            rows.append(
                (user, movie, float(np.clip(user_means[user] + offset, 0.5, 5)))
            )
    return pd.DataFrame(rows, columns=[*USER_MOVIE_KEY, "predicted_rating"])


def find_connected_components(ratings: pd.DataFrame) -> list[tuple]:
    """Return ``(movie_id, component_id, n_movies, n_users)`` rows by merging the components each user connects."""
    components: list[tuple[set, int]] = []
    for _, rated_movies in ratings.groupby("user_id").movie_id:
        overlapping = [
            component
            for component in components
            if not component[0].isdisjoint(rated_movies)
        ]
        merged = set(rated_movies).union(
            *(movies for movies, _ in overlapping)
        ), 1 + sum(n_users for _, n_users in overlapping)
        components = [
            component for component in components if component not in overlapping
        ] + [merged]
    return [
        (movie, min(movies), len(movies), n_users)
        for movies, n_users in components
        for movie in movies
    ]


def _mean_rating_matrix(ratings: pd.DataFrame) -> pd.DataFrame:
    return ratings.groupby(USER_MOVIE_KEY).rating.mean().unstack()
