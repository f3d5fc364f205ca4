"""One function per named job, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that persist a
table write it through :class:`reelgraph.sources.tables.TableStore` under the
session's output root (``spark.reelgraph.outputDir``, else a folder under
``spark.checkpoint.dir``) and return what they wrote, read back.  Keyword
arguments carry the tunable parameters with their standard defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import (approx, audience, catalogue, cleaning, console, dense_ids, factors, feed, history, item_knn,
                                 recommend, tag_neighbours, user_knn, validation)
from reelgraph.plans.layout import keyed_matrix_layout
from reelgraph.plans.prepare import prepare_all
from reelgraph.plans.prepared import Prepared, users_movies
from reelgraph.sources.csv import read_table_csv
from reelgraph.sources.jdbc import read_training_slice
from reelgraph.sources.tables import Inputs, TableStore

# ---------------------------------------------------------------- cleaning


def run_dedupe_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue with one row per movieId."""
    return Prepared(spark, data_dir).movies


def run_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with one row per (userId, movieId); the dropped rows are written to a quarantine table."""
    raw = Inputs(spark, data_dir).ratings
    store = TableStore(spark)
    kept = store.write("ratings_clean", cleaning.dedupe_ratings(raw))
    store.write("ratings_quarantine", cleaning.quarantine_bad_ratings(raw, kept))
    return kept


def run_quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows not kept by the key cleaning, with the reason."""
    return cleaning.quarantine_bad_ratings(Inputs(spark, data_dir).ratings)


def run_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated primary keys of the catalogue and the ratings export."""
    src = Inputs(spark, data_dir)
    return cleaning.key_violations(src.movies, src.ratings)


def run_referential_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids of ratings, tags and the change feed that the catalogue lacks."""
    src = Inputs(spark, data_dir)
    return cleaning.referential_violations(
        src.movies, {"ratings": src.ratings, "tags": src.tags, "rating_events": src.rating_events})


def run_tag_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags longer than 100 characters."""
    return cleaning.tag_length_violations(Inputs(spark, data_dir).tags)


# ---------------------------------------------------------------- catalogue and times


def run_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.release_years(Prepared(spark, data_dir).movies)


def run_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.clean_titles(Prepared(spark, data_dir).movies)


def run_movies_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark).write("movies_year", Prepared(spark, data_dir).movies_year)


def run_movies_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark).write("movies_genres", catalogue.movies_genres(Prepared(spark, data_dir).movies))


def run_ratings_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.with_event_time(Prepared(spark, data_dir).ratings)


def run_tags_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.with_event_time(Inputs(spark, data_dir).tags)


# ---------------------------------------------------------------- dense ids and matrix


def run_movies_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark).write("movies_index", Prepared(spark, data_dir).movies_index)


def run_users_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark).write("users_index", Prepared(spark, data_dir).users_index)


def run_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark).write("users_movies", Prepared(spark, data_dir).users_movies)


def run_title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).titles


def run_resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix with each movie's cleaned title attached."""
    p = Prepared(spark, data_dir)
    return recommend.resolve_titles(p.users_movies, p.titles).select("users_ind", "movies_ind", "rating", "title")


# ---------------------------------------------------------------- user neighbourhoods


def run_user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark).write("userNum", user_knn.user_rating_counts(Prepared(spark, data_dir).ratings))


def run_user_squared_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark).write("twoNorm", user_knn.user_squared_norms(Prepared(spark, data_dir).ratings))


def run_active_users(spark: SparkSession, data_dir: str, more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    return user_knn.active_users(Prepared(spark, data_dir).ratings, more_than)


def run_agreeing_ratings(spark: SparkSession, data_dir: str,
                         more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    return user_knn.agreeing_ratings(Prepared(spark, data_dir).ratings, more_than)


def run_user_similarity(spark: SparkSession, data_dir: str,
                        more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    return user_knn.user_similarity(Prepared(spark, data_dir).ratings, more_than)


def run_users_relation(spark: SparkSession, data_dir: str, k: int = user_knn.DEFAULT_K,
                       more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    rel = user_knn.users_relation(Prepared(spark, data_dir).ratings, k, more_than)
    return TableStore(spark).write("users_relation", rel)


def run_pick_peers(spark: SparkSession, data_dir: str, n: int = recommend.DEFAULT_PEERS,
                   more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    rel = user_knn.users_relation(Prepared(spark, data_dir).ratings, user_knn.DEFAULT_K, more_than)
    return recommend.pick_peers(rel, n)


def run_pick_peers_as_written(spark: SparkSession, data_dir: str, n: int = recommend.DEFAULT_PEERS,
                              more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    rel = user_knn.users_relation(Prepared(spark, data_dir).ratings, user_knn.DEFAULT_K, more_than)
    return recommend.pick_peers(rel, n, as_written=True)


def run_genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of the ratings that each genre received in each calendar year."""
    p = Prepared(spark, data_dir)
    return catalogue.genre_ratings_by_year(catalogue.movies_genres(p.movies), catalogue.with_event_time(p.ratings))


def run_genre_audience_by_month(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Raters and median rating of each genre over the year up to each month, from written monthly summaries."""
    p = Prepared(spark, data_dir)
    summaries = audience.genre_months(catalogue.movies_genres(p.movies), catalogue.with_event_time(p.ratings))
    return audience.audience_by_month(TableStore(spark).write("genre_months", summaries), months)


# ---------------------------------------------------------------- item model


def _train(p: Prepared, below: int | None) -> DataFrame:
    return item_knn.training_slice(p.users_movies, below)


def run_training_slice(spark: SparkSession, data_dir: str, below: int | None = item_knn.DEFAULT_BELOW) -> DataFrame:
    return _train(Prepared(spark, data_dir), below)


def run_baseline_biases(spark: SparkSession, data_dir: str, below: int | None = item_knn.DEFAULT_BELOW,
                        **fit) -> DataFrame:
    biases = item_knn.baseline_biases(_train(Prepared(spark, data_dir), below), **fit)
    return TableStore(spark).write("item_model_biases", biases)


def run_baseline_residuals(spark: SparkSession, data_dir: str,
                           below: int | None = item_knn.DEFAULT_BELOW, **fit) -> DataFrame:
    train = _train(Prepared(spark, data_dir), below)
    mu, bu, bi = item_knn.fit_biases(train, **fit)
    return item_knn.residuals(train, mu, bu, bi)


def run_item_similarity(spark: SparkSession, data_dir: str, below: int | None = item_knn.DEFAULT_BELOW,
                        shrinkage: float = item_knn.DEFAULT_SHRINKAGE) -> DataFrame:
    train = _train(Prepared(spark, data_dir), below)
    mu, bu, bi = item_knn.fit_biases(train)
    sim = item_knn.item_similarity(item_knn.residuals(train, mu, bu, bi), shrinkage)
    return TableStore(spark).write("item_similarity", sim)


def fitted_model(p: Prepared, below: int | None = item_knn.DEFAULT_BELOW, **fit) -> item_knn.ItemModel:
    return item_knn.fit_item_model(_train(p, below), **fit)


def run_item_neighbours(spark: SparkSession, data_dir: str, below: int | None = item_knn.DEFAULT_BELOW,
                        k: int = item_knn.DEFAULT_NEIGHBOURS) -> DataFrame:
    model = fitted_model(Prepared(spark, data_dir), below, k=k)
    return TableStore(spark).write("item_neighbours", model.neighbours)


def write_item_model(store: TableStore, model: item_knn.ItemModel) -> DataFrame:
    """Write biases and neighbours beside the similarities, which the fit wrote; return the neighbours as written."""
    store.write("item_model_biases", model.biases())
    return store.write("item_neighbours", model.neighbours)


def run_fit_item_model(spark: SparkSession, data_dir: str, below: int | None = item_knn.DEFAULT_BELOW,
                       **fit) -> DataFrame:
    return write_item_model(TableStore(spark), fitted_model(Prepared(spark, data_dir), below, **fit))


def run_item_neighbours_full_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item model of every user's ratings; its biases and similarities are written as well."""
    return run_fit_item_model(spark, data_dir, below=None)


# ---------------------------------------------------------------- candidates and recommendations


def run_top_rated_movies(spark: SparkSession, data_dir: str, n: int = recommend.DEFAULT_SEEDS) -> DataFrame:
    p = Prepared(spark, data_dir)
    return recommend.top_rated_movies(p.users_movies, p.users_index, n)


def _item_candidates(p: Prepared) -> DataFrame:
    return recommend.item_candidates(p.users_movies, fitted_model(p).neighbours)


def run_item_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return (recommend.with_user_ids(_item_candidates(p), p.users_index)
            .select("userId", "pos", "seed_rank", "movies_ind"))


def run_user_candidates(spark: SparkSession, data_dir: str,
                        more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    p = Prepared(spark, data_dir)
    rel = user_knn.users_relation(p.stored_ratings, user_knn.DEFAULT_K, more_than)
    cand = recommend.user_candidates(p.users_movies, p.users_index, rel)
    return recommend.with_user_ids(cand, p.users_index).select("userId", "pos", "peer_rank", "movies_ind")


def run_seen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    seen = recommend.seen_candidates(_item_candidates(p), p.users_movies)
    return recommend.with_user_ids(seen, p.users_index).select("userId", "pos", "movies_ind")


def _exclude(spark: SparkSession, data_dir: str, as_written: bool) -> DataFrame:
    p = Prepared(spark, data_dir)
    lists = recommend.finish_lists(_item_candidates(p), p.users_movies, as_written)
    return recommend.with_user_ids(lists, p.users_index).select("userId", "pos", "movies_ind")


def run_exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exclude(spark, data_dir, False)


def run_exclude_seen_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exclude(spark, data_dir, True)


def _by_items(spark: SparkSession, data_dir: str, as_written: bool, below: int | None) -> DataFrame:
    p = Prepared(spark, data_dir)
    store = TableStore(spark)
    neighbours = write_item_model(store, fitted_model(p, below))
    recs = recommend.recommend_by_items(p.users_movies, p.users_index, p.titles, neighbours, as_written=as_written)
    return recs if as_written else store.write("recommendations_by_items", recs)


def run_recommend_by_items(spark: SparkSession, data_dir: str,
                           below: int | None = item_knn.DEFAULT_BELOW) -> DataFrame:
    return _by_items(spark, data_dir, False, below)


def run_recommend_by_items_as_written(spark: SparkSession, data_dir: str,
                                      below: int | None = item_knn.DEFAULT_BELOW) -> DataFrame:
    return _by_items(spark, data_dir, True, below)


def run_recommend_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen movies that users tagged like each rater's three best-rated ones."""
    p, store = Prepared(spark, data_dir), TableStore(spark)
    weights = store.write("tag_weights", tag_neighbours.tag_weights(p.raw_tags, p.movies_index))
    neighbours = store.write("tag_neighbours", tag_neighbours.tag_neighbours(weights))
    return store.write("recommendations_by_tags", recommend.recommend_by_items(
        p.users_movies, p.users_index, p.titles, neighbours))


def _scored_items(p: Prepared, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Item-based lists of the model of all users, in neighbour order and by predicted rating; both are written."""
    model = fitted_model(p, None)
    neighbours = write_item_model(store, model)
    plain = store.write("recommendations_by_items", recommend.recommend_by_items(
        p.users_movies, p.users_index, p.titles, neighbours))
    return plain, store.write("recommendations_by_prediction", recommend.order_by_prediction(
        plain, p.users_index, p.users_movies, model))


def run_recommend_by_items_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based recommendations, ordered by the rating that the model of all users predicts."""
    return _scored_items(Prepared(spark, data_dir), TableStore(spark))[1]


def _by_users(spark: SparkSession, data_dir: str, as_written: bool, more_than: int) -> DataFrame:
    p = Prepared(spark, data_dir)
    store = TableStore(spark)
    rel = store.write("users_relation", user_knn.users_relation(p.stored_ratings, user_knn.DEFAULT_K, more_than))
    recs = recommend.recommend_by_users(p.users_movies, p.users_index, p.titles, rel, as_written=as_written)
    return recs if as_written else store.write("recommendations_by_users", recs)


def run_recommend_by_users(spark: SparkSession, data_dir: str,
                           more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    return _by_users(spark, data_dir, False, more_than)


def run_recommend_by_users_as_written(spark: SparkSession, data_dir: str,
                                      more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    return _by_users(spark, data_dir, True, more_than)


# ---------------------------------------------------------------- change feed


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned export merged with the change feed (not written)."""
    src = Inputs(spark, data_dir)
    return feed.upsert_rating_events(Prepared(spark, data_dir).ratings, src.rating_events)


def run_upsert_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings after the change feed; invalid events go to a quarantine table."""
    events = Inputs(spark, data_dir).rating_events
    store = TableStore(spark)
    store.write("rating_events_quarantine", feed.quarantine_bad_events(events))
    return store.write("ratings_current", feed.upsert_rating_events(Prepared(spark, data_dir).ratings, events))


def run_quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine_bad_events(Inputs(spark, data_dir).rating_events)


def run_recommend_from_stored_model(spark: SparkSession, data_dir: str, neighbours: DataFrame | None = None) -> DataFrame:
    """Recommendations for every current rater from an item model fitted earlier.

    ``neighbours`` is a stored model's neighbour table.  Without it, the model is first fitted on the export and stored.
    Seeds and seen movies come from the ratings after the change feed, so new users are served as well.
    """
    p, store = Prepared(spark, data_dir), TableStore(spark)
    if neighbours is None:
        neighbours = write_item_model(store, fitted_model(p, None))
    current = feed.upsert_rating_events(p.stored_ratings, p.inputs.rating_events)
    movies = p.movies_index.select("movieId", F.col("ind").alias("movies_ind"))
    # The lists only need one key for each user; here it is the raw id.
    matrix = store.write("current_matrix", current.join(movies, "movieId")
                         .select(F.col("userId").alias("users_ind"), "movies_ind", "rating"))
    lists = recommend.finish_lists(recommend.item_candidates(matrix, neighbours), matrix)
    return store.write("recommendations_from_stored_model", recommend.resolve_titles(lists, p.titles)
                       .select(F.col("users_ind").alias("userId"), "pos", "movies_ind", "title"))


def _later_ratings(p: Prepared) -> DataFrame:
    """(userId, movieId, users_ind, movies_ind, rating) that the change feed adds; ids that the export lacks are null."""
    current = feed.upsert_rating_events(p.stored_ratings, p.inputs.rating_events)
    return (current.join(p.stored_ratings, ["userId", "movieId"], "left_anti")
            .join(p.users_index.select("userId", F.col("ind").alias("users_ind")), "userId", "left")
            .join(p.movies_index.select("movieId", F.col("ind").alias("movies_ind")), "movieId", "left")
            .select("userId", "movieId", "users_ind", "movies_ind", "rating"))


def run_evaluate_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """(predictor, n, rmse, mae): errors of the model fitted on the export for ratings that the change feed adds."""
    p = Prepared(spark, data_dir)
    predicted = recommend.predict_ratings(_later_ratings(p), p.users_movies, fitted_model(p, None))
    return validation.prediction_errors(TableStore(spark).write("tested_predictions", predicted))


def run_cross_validated_errors(spark: SparkSession, data_dir: str, folds: int = validation.DEFAULT_FOLDS) -> DataFrame:
    """(fold, predictor, n, rmse, mae): errors of the item model for ratings that it wasn't fitted on."""
    predicted = validation.held_out_predictions(Prepared(spark, data_dir).users_movies, folds)
    return validation.prediction_errors(TableStore(spark).write("held_out_predictions", predicted), "fold")


def run_factor_model(spark: SparkSession, data_dir: str, **fit) -> DataFrame:
    """(userId, movieId, rating, baseline, predicted): hidden tastes fitted on the export, for ratings that came later."""
    p, store = Prepared(spark, data_dir), TableStore(spark)
    train = _train(p, None)
    mu, bu, bi = item_knn.fit_biases(train)
    users, items = factors.fit_factors(item_knn.residuals(train, mu, bu, bi), **fit)
    store.write("factor_model_biases", item_knn.biases_table(mu, bu, bi))
    store.write("factor_model_users", users)
    store.write("factor_model_movies", items)
    return (factors.predict_by_factors(_later_ratings(p), mu, bu, bi, users, items)
            .select("userId", "movieId", "rating", "baseline", "predicted"))


def run_compare_recommenders(spark: SparkSession, data_dir: str, more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    """(recommender, pos, n, hits): how many movies at each place of the lists their users rated in the end."""
    p = Prepared(spark, data_dir)
    items, scored = _scored_items(p, TableStore(spark))
    relation = user_knn.users_relation(p.stored_ratings, user_knn.DEFAULT_K, more_than)
    users = recommend.recommend_by_users(p.users_movies, p.users_index, p.titles, relation)
    lists = [df.select(F.lit(name).alias("recommender"), "userId", "pos", "movies_ind")
             for name, df in (("items", items), ("items_scored", scored), ("users", users))]
    rated = (feed.upsert_rating_events(p.stored_ratings, p.inputs.rating_events)
             .join(p.movies_index.select("movieId", F.col("ind").alias("movies_ind")), "movieId")
             .select("userId", "movies_ind", F.lit(1).alias("hit")))
    return (lists[0].union(lists[1]).union(lists[2]).join(rated, ["userId", "movies_ind"], "left")
            .groupBy("recommender", "pos").agg(F.count("*").alias("n"), F.count("hit").alias("hits")))


def run_extend_users_index(spark: SparkSession, data_dir: str, previous: DataFrame | None = None) -> DataFrame:
    """Give users who are new in the current ratings ids of their own.

    ``previous`` is the index that the last run returned: no id in it ever
    changes.  The first run starts from the index of the export.
    """
    store = TableStore(spark)
    current = store.write("ratings_current", current_ratings(spark, data_dir))
    known = previous if previous is not None else Prepared(spark, data_dir).users_index
    return store.write("users_index", dense_ids.extend_users_index(known, current))


def refreshed_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current ratings, matrix over them with extended user ids), both written."""
    p = Prepared(spark, data_dir)
    store = TableStore(spark)
    current = store.write("ratings_current", current_ratings(spark, data_dir))
    users = store.write("users_index", dense_ids.extend_users_index(p.users_index, current))
    matrix = store.write("users_movies", users_movies(current, users, p.movies_index))
    return current, matrix


def run_refresh_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshed_matrix(spark, data_dir)[1]


def run_refresh_users_relation(spark: SparkSession, data_dir: str, k: int = user_knn.DEFAULT_K,
                               more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    current = TableStore(spark).write("ratings_current", current_ratings(spark, data_dir))
    return TableStore(spark).write("users_relation", user_knn.users_relation(current, k, more_than))


def run_refresh_item_neighbours(spark: SparkSession, data_dir: str,
                                below: int | None = item_knn.DEFAULT_BELOW) -> DataFrame:
    _, matrix = refreshed_matrix(spark, data_dir)
    model = item_knn.fit_item_model(item_knn.training_slice(matrix, below))
    return write_item_model(TableStore(spark), model)


# ---------------------------------------------------------------- console


def run_parse_console_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every console line; rejected lines are written with their reason."""
    store = TableStore(spark)
    parsed = store.write("console_parsed", console.parse_console_inputs(Inputs(spark, data_dir).rec_requests))
    store.write("console_rejected", parsed.where(F.col("status") == "rejected")
                            .select("request_id", "session_id", "seq", "reason"))
    return parsed.select("request_id", "session_id", "seq", "status", "user_id", "mode")


def serve_requests(p: Prepared, parsed: DataFrame, model_neighbours: DataFrame, relation: DataFrame) -> DataFrame:
    """Answers for the served lines of ``parsed``, computing each requested user's list once."""
    served = console.served_lines(parsed)
    wanted_items = served.where(F.col("mode") == "items").select("userId").distinct()
    wanted_users = served.where(F.col("mode") == "users").select("userId").distinct()
    by_items = recommend.recommend_by_items(p.users_movies, p.users_index, p.titles, model_neighbours,
                                            users=wanted_items)
    by_users = recommend.recommend_by_users(p.users_movies, p.users_index, p.titles, relation, users=wanted_users)
    return console.answer_lines(served, by_items, by_users)


def run_recommend_console_sessions(spark: SparkSession, data_dir: str,
                                   below: int | None = item_knn.DEFAULT_BELOW,
                                   more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    """Every console session replayed as one batch; the item model is fitted once for all lines."""
    p = Prepared(spark, data_dir)
    store = TableStore(spark)
    parsed = store.write("console_parsed", console.parse_console_inputs(Inputs(spark, data_dir).rec_requests))
    store.write("console_rejected", parsed.where(F.col("status") == "rejected")
                .select("request_id", "session_id", "seq", "reason"))
    neighbours = write_item_model(store, fitted_model(p, below))
    relation = store.write("users_relation", user_knn.users_relation(p.stored_ratings, user_knn.DEFAULT_K, more_than))
    return store.write("console_answers", serve_requests(p, parsed, neighbours, relation))


def run_user_neighbours_for_requests(spark: SparkSession, data_dir: str, k: int = user_knn.DEFAULT_K,
                                     more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    p = Prepared(spark, data_dir)
    served = console.served_lines(console.parse_console_inputs(Inputs(spark, data_dir).rec_requests))
    return user_knn.neighbours_for_users(p.stored_ratings, served.select("userId").distinct(), k, more_than)


def run_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each served request's user's ratings as they stood when the line was typed."""
    src = Inputs(spark, data_dir)
    served = console.served_lines(console.parse_console_inputs(src.rec_requests))
    asked = served.join(src.rec_requests.select("request_id", F.col("typed_at").alias("at")), "request_id")
    periods = history.rating_periods(Prepared(spark, data_dir).ratings, src.rating_events)
    store = TableStore(spark)
    return history.ratings_as_of(store.write("served_requests", asked), store.write("rating_periods", periods))


def run_next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which movie users rate next after each movie within one sitting."""
    return history.next_movie_transitions(Prepared(spark, data_dir).ratings)


# ---------------------------------------------------------------- sources, layout and whole runs


def ingest_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Read a raw table from CSV with its declared schema; malformed lines go to a quarantine table."""
    rows, bad = read_table_csv(spark, csv_path, table)
    TableStore(spark).write(f"{table}_csv_quarantine", bad)
    return rows


def database_training_slice(spark: SparkSession, url: str, table: str = "users_movies",
                            below: int | None = item_knn.DEFAULT_BELOW, num_partitions: int = 8,
                            properties: dict | None = None) -> DataFrame:
    """The training slice read from a database table, columns and rows pruned at the source."""
    return read_training_slice(spark, url, table, below, num_partitions, properties)


def run_keyed_matrix_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix clustered by user and by movie; return its rows once."""
    by_user, _ = keyed_matrix_layout(Prepared(spark, data_dir).users_movies, TableStore(spark))
    return by_user


def run_prepare_all(spark: SparkSession, data_dir: str, k: int = user_knn.DEFAULT_K,
                    more_than: int = user_knn.DEFAULT_MORE_THAN, store: TableStore | None = None,
                    resume: bool = False) -> DataFrame:
    """Run the whole preparation; one (table_name, row_count) row per written table."""
    src = Inputs(spark, data_dir)
    return prepare_all(spark, src.movies, src.ratings, src.tags, store or TableStore(spark),
                       k=k, more_than=more_than, resume=resume)


# ---------------------------------------------------------------- approximate neighbours


def run_approx_users_relation(spark: SparkSession, data_dir: str, k: int = user_knn.DEFAULT_K,
                              more_than: int = user_knn.DEFAULT_MORE_THAN) -> DataFrame:
    return approx.approx_users_relation(Prepared(spark, data_dir).ratings, k, more_than)


def run_approx_item_neighbours(spark: SparkSession, data_dir: str, below: int | None = None,
                               k: int = item_knn.DEFAULT_NEIGHBOURS) -> DataFrame:
    return approx.approx_item_neighbours(_train(Prepared(spark, data_dir), below), k)
