"""Test that models outperform their baselines on held-out data without data leakage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladlework.plans import models
from ladlework.plans.activity.sql import PARSED_ROWS, TIMESTAMPED_SESSION_EVENTS
from ladlework.plans.menu.sql import CUSTOMER_TAGS, RECIPE_INGREDIENTS, RECIPE_TAGS
from ladlework.plans.models.forecast import FORECAST_WEEK, forecast_audiences
from ladlework.plans.models.propensity import predict_orders
from ladlework.plans.models.recommender import score_recipes_by_interest
from ladlework.plans.models.returning import predict_returns
from ladlework.plans.models.tagging import NUM_FOLDS, suggest_tags
from ladlework.plans.models.training import TRAINING_CUTOFF, is_before
from ladlework.sources.tables import SCHEMAS, Tables
from tests.support.brute_force import area_under_roc, collect_sets_by_key
from tests.support.compare import (
    assert_same_rows,
    read_metrics,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.plans import only_scalable_steps, recorded_rows
from tests.support.tables import generate_edge_case_tables, write_tables


@pytest.fixture(autouse=True)
def scalable(spark):
    with only_scalable_steps(spark):
        yield


def collect_ranked_lists(result_df):
    """Return each key's items in rank order, asserting consecutive ranks and non-increasing scores."""
    items_by_key = defaultdict(list)
    for key, rank, item, score, *_ in sorted(collect_rows(result_df)):
        assert rank == len(items_by_key[key]) + 1
        assert math.isfinite(score) and all(
            score <= prev_score for _, prev_score in items_by_key[key]
        )
        assert item not in dict(items_by_key[key])
        items_by_key[key].append((item, score))
    return {key: [item for item, _ in entries] for key, entries in items_by_key.items()}


def get_seen_recipes_by_user(data_dir, comparison_op):
    return collect_sets_by_key(
        fetch_sql_rows(
            data_dir,
            f"""SELECT user_id, recipe_id FROM ({PARSED_ROWS}) JOIN recipe USING (recipe_id)
                WHERE user_id IS NOT NULL AND event_day {comparison_op} '{TRAINING_CUTOFF}'""",
        )
    )


def assert_top_ten_unseen(recommendations, history):
    all_recipes = set().union(*history.values())
    assert recommendations.keys() == {
        user for user, seen in history.items() if seen != all_recipes
    }
    for user, recommended in recommendations.items():
        unseen = all_recipes - history[user]
        assert set(recommended) <= unseen and len(recommended) == min(10, len(unseen))


@pytest.mark.parametrize("name", models.__all__)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_rows(getattr(models, name)(spark, empty_dir)) == []


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    recommendations = collect_ranked_lists(
        models.learned_recipe_recommendations(spark, sample_dir, str(tmp_path))
    )
    history = get_seen_recipes_by_user(sample_dir, "<")
    holdout = get_seen_recipes_by_user(sample_dir, ">=")
    assert_top_ten_unseen(recommendations, history)

    viewers = collect_sets_by_key(
        (recipe, user) for user in history for recipe in history[user]
    )
    popular = sorted(viewers, key=lambda recipe: (-len(viewers[recipe]), recipe))
    baseline = {
        user: [r for r in popular if r not in seen][:10]
        for user, seen in history.items()
    }
    hits, baseline_hits = (
        sum(
            len(holdout[user] & set(recommended))
            for user, recommended in rankings.items()
        )
        for rankings in (recommendations, baseline)
    )
    assert hits >= 1.1 * baseline_hits > 0
    assert read_metrics(tmp_path) == {"hits": hits, "baseline_hits": baseline_hits}


def test_recommendations_ignore_holdout_events(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    training_rows = [
        row
        for row in tables["website_activity"]
        if row[3] and row[3].date() < TRAINING_CUTOFF
    ]
    history_dir = write_tables(
        tmp_path, recipe=tables["recipe"], website_activity=training_rows
    )
    result_df = models.learned_recipe_recommendations(spark, awkward_dir)
    assert_top_ten_unseen(
        collect_ranked_lists(result_df), get_seen_recipes_by_user(awkward_dir, "<")
    )
    assert_same_rows(
        result_df,
        collect_rows(models.learned_recipe_recommendations(spark, history_dir)),
    )


def test_taste_segments_are_compact_and_converged(spark, sample_dir):
    tags_by_customer = collect_sets_by_key(fetch_sql_rows(sample_dir, CUSTOMER_TAGS))
    tags = sorted(set().union(*tags_by_customer.values()))
    rows = sorted(collect_rows(models.customer_taste_segments(spark, sample_dir)))
    ids, tag_counts, segments, distances = map(np.array, zip(*rows))
    assert list(ids) == sorted(tags_by_customer)
    assert set(segments) == set(range(8))

    vectors = np.array(
        [[tag in tags_by_customer[key] for tag in tags] for key in ids], dtype=float
    )
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (tag_counts == vectors.sum(axis=1)).all()
    assert np.allclose(
        distances, squared_distances[np.arange(len(ids)), segments], atol=1e-9
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances.sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_taste_segments_with_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        recipe_tags=[(1, "vegan"), (2, "spicy")],
        customer_survey=[(1, 1, True), (2, 1, True), (3, 2, True)],
    )
    first, second, third = sorted(
        models.customer_taste_segments(spark, data_dir).collect()
    )
    assert first.segment_id == second.segment_id != third.segment_id
    assert first.centre_distance == third.centre_distance == 0


def test_tag_suggestions_beat_most_frequent_tags_baseline(spark, sample_dir, tmp_path):
    suggestions = collect_ranked_lists(
        models.recipe_tag_suggestions(spark, sample_dir, str(tmp_path))
    )
    recipes_by_tag = collect_sets_by_key(
        fetch_sql_rows(sample_dir, f"SELECT tag, recipe_id FROM ({RECIPE_TAGS})")
    )
    assert (
        suggestions.keys()
        == collect_sets_by_key(fetch_sql_rows(sample_dir, RECIPE_INGREDIENTS)).keys()
    )
    assert {len(tags) for tags in suggestions.values()} == {3}

    hits = sum(
        recipe in recipes_by_tag[tag]
        for recipe, tags in suggestions.items()
        for tag in tags
    )
    top_tags = sorted(recipes_by_tag, key=lambda tag: (-len(recipes_by_tag[tag]), tag))[
        :3
    ]
    baseline_hits = sum(
        len(recipes_by_tag[tag] & suggestions.keys()) for tag in top_tags
    )
    assert hits >= 1.3 * baseline_hits
    assert read_metrics(tmp_path) == {"hits": hits, "baseline_hits": baseline_hits}


def test_tag_suggestions_have_no_label_leakage(spark, awkward_dir):
    recipes_df = Tables(spark, awkward_dir).recipe
    is_target = (
        F.col("recipe_id") == min(fetch_sql_rows(awkward_dir, RECIPE_INGREDIENTS))[0]
    )
    modified_tags = F.when(is_target, F.lit(["planted", "vegan"])).otherwise(
        F.col("tag_list")
    )
    expected = collect_rows(suggest_tags(recipes_df).filter(is_target))
    assert len(expected) == 3
    assert_same_rows(
        suggest_tags(recipes_df.withColumn("tag_list", modified_tags)).filter(
            is_target
        ),
        expected,
    )


def generate_recipes(spark, num_recipes, words, tags):
    rng = random.Random(0)

    def sample_tokens(prefix, vocab_size):
        return [f"{prefix}{index}" for index in rng.sample(range(vocab_size), 6)]

    rows = [
        (f"r{key}", None, sample_tokens("w", words), sample_tokens("t", tags))
        for key in range(num_recipes)
    ]
    rows.append(("unheard of", None, ["quince"], None))
    return spark.createDataFrame(rows, SCHEMAS["recipe"])


def test_tag_suggestions_match_brute_force_scoring(spark):
    recipes_df = generate_recipes(spark, 300, words=80, tags=200)
    rows = recipes_df.withColumn(
        "fold", F.pmod(F.hash("recipe_id"), F.lit(NUM_FOLDS))
    ).collect()
    expected = []
    for recipe in rows:
        training_rows = [
            row for row in rows if row.fold != recipe.fold and row.tag_list
        ]
        tag_counts = Counter(tag for row in training_rows for tag in row.tag_list)
        priors = {tag: count / len(training_rows) for tag, count in tag_counts.items()}
        boosts = Counter()
        for word in recipe.ingredients:
            word_rows = [row for row in training_rows if word in row.ingredients]
            for tag, joint_count in Counter(
                tag for row in word_rows for tag in row.tag_list
            ).items():
                effect = (joint_count - len(word_rows) * priors[tag]) / (
                    len(word_rows) + 10
                )
                boosts[tag] += max(math.floor(effect * 1e9), 0)
        top_tags = sorted(
            (-prior - boosts[tag] / 1e9, tag) for tag, prior in priors.items()
        )[:3]
        for rank, (neg_score, tag) in enumerate(top_tags, start=1):
            expected.append((recipe.recipe_id, rank, tag, -neg_score))
    assert_same_rows(suggest_tags(recipes_df), expected)


def test_tag_suggestions_do_not_shuffle_every_recipe_tag_pair(spark):
    num_recipes, num_tags = 4000, 100
    with recorded_rows(spark) as row_metrics:
        assert suggest_tags(
            generate_recipes(spark, num_recipes, 20, num_tags)
        ).count() == 3 * (num_recipes + 1)
    assert row_metrics["shuffled"] < num_recipes * num_tags / 2


def get_session_outcomes(data_dir):
    return fetch_sql_rows(
        data_dir,
        f"""SELECT session_id, coalesce(
                max(event_timestamp) FILTER (event_name = 'order_kit') > min(event_timestamp), false
            )
            FROM ({TIMESTAMPED_SESSION_EVENTS}) GROUP BY ALL HAVING min(event_day) >= '{TRAINING_CUTOFF}'""",
    )


def test_order_propensity_meets_auc_and_calibration_thresholds(
    spark, sample_dir, tmp_path
):
    rows = collect_rows(
        models.session_order_propensity(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows([row[:2] for row in rows], get_session_outcomes(sample_dir))
    auc = area_under_roc(row[1:] for row in rows)
    assert auc >= 0.65
    assert (
        abs(np.mean([probability - ordered for _, ordered, probability in rows]))
        <= 0.06
    )
    assert read_metrics(tmp_path) == {"area_under_roc": pytest.approx(auc, abs=1e-3)}


def test_order_propensity_ignores_events_after_session_start(spark, awkward_dir):
    events_df = Tables(spark, awkward_dir).website_activity
    session_start = F.expr("min(event_timestamp) OVER (PARTITION BY session_id)")
    flagged_df = events_df.withColumn(
        "known",
        is_before(TRAINING_CUTOFF) | (F.col("event_timestamp") == session_start),
    )
    predictions_df = predict_orders(events_df)
    assert_same_rows(
        predictions_df.drop("order_probability"), get_session_outcomes(awkward_dir)
    )
    leakage_free_df = predict_orders(flagged_df.filter("known").drop("known"))
    assert_same_rows(
        leakage_free_df.drop("ordered"), collect_rows(predictions_df.drop("ordered"))
    )


def test_return_prediction_meets_auc_threshold_without_leakage(
    spark, sample_dir, tmp_path
):
    result_df = models.user_return_prediction(spark, sample_dir, str(tmp_path))
    rows = collect_rows(result_df)
    expected_sql = f"""
        SELECT user_id, count(DISTINCT event_day) FILTER (event_day < '{TRAINING_CUTOFF}') AS active_days,
               DATE '{TRAINING_CUTOFF}' - max(event_day) FILTER (event_day < '{TRAINING_CUTOFF}'),
               bool_or(event_day BETWEEN '{TRAINING_CUTOFF}' AND DATE '{TRAINING_CUTOFF}' + 13)
        FROM ({PARSED_ROWS}) WHERE user_id IS NOT NULL GROUP BY user_id HAVING active_days > 0"""
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(sample_dir, expected_sql)
    )
    auc = area_under_roc(row[3:] for row in rows)
    assert auc >= 0.72
    assert read_metrics(tmp_path) == {"area_under_roc": pytest.approx(auc, abs=1e-3)}

    leakage_free_df = predict_returns(
        Tables(spark, sample_dir).website_activity.filter(is_before(TRAINING_CUTOFF))
    )
    assert_same_rows(
        leakage_free_df.drop("returned"), collect_rows(result_df.drop("returned"))
    )


def test_return_probability_defaults_to_half_without_training_examples(
    spark, awkward_dir
):
    rows = models.user_return_prediction(spark, awkward_dir).collect()
    assert {row.return_probability for row in rows} == {0.5}


def test_forecast_beats_previous_week_baseline(spark, sample_dir, tmp_path):
    result_df = models.recipe_view_forecast(spark, sample_dir, str(tmp_path))
    rows = collect_rows(result_df)
    expected_sql = f"""
        SELECT recipe_id, count(DISTINCT session_id) FILTER (day BETWEEN -7 AND -1),
               count(DISTINCT session_id) FILTER (day BETWEEN 0 AND 6)
        FROM recipe
        LEFT JOIN (SELECT *, event_day - DATE '{FORECAST_WEEK}' AS day FROM ({PARSED_ROWS}))
            USING (recipe_id)
        GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(sample_dir, expected_sql)
    )
    previous_week, actual, forecast = np.array([row[1:] for row in rows]).T
    mae = abs(forecast - actual).mean()
    baseline_mae = abs(previous_week - actual).mean()
    assert (forecast >= 0).all() and mae <= 0.95 * baseline_mae
    metrics = {"error": mae, "baseline_error": baseline_mae}
    assert read_metrics(tmp_path) == pytest.approx(metrics)

    tables = Tables(spark, sample_dir)
    history_df = tables.website_activity.filter(is_before(FORECAST_WEEK))
    leakage_free_df = forecast_audiences(history_df, tables.recipe)
    assert_same_rows(
        leakage_free_df.drop("actual_sessions"),
        collect_rows(result_df.drop("actual_sessions")),
    )


def test_finds_known_substitutes_in_synthetic_data(spark, tmp_path):
    """Each synthetic cuisine has two staples with unrelated names, and each recipe uses exactly one."""
    rng = random.Random(0)
    staples = {f"first{cuisine}": f"second{cuisine}" for cuisine in range(4)}
    recipes = [
        (
            f"{first}-{index}",
            None,
            [rng.choice([first, second]), *sides, "salt", None, ""],
            None,
        )
        for first, second in staples.items()
        for index in range(60)
        for sides in [rng.sample([f"{first}-side{side}" for side in range(8)], 4)]
    ]
    data_dir = write_tables(tmp_path, recipe=recipes)
    substitutes = collect_ranked_lists(models.ingredient_substitutes(spark, data_dir))
    for first, second in staples.items():
        assert (substitutes[first][0], substitutes[second][0]) == (second, first)
    assert "salt" not in substitutes


def test_substitutes_include_other_forms_but_not_case_or_whitespace_variants(
    spark, tmp_path
):
    names = ["fresh basil", "Fresh Basil\t", "dried basil"] * 3
    recipes = [(str(index), None, [name], None) for index, name in enumerate(names)]
    data_dir = write_tables(tmp_path, recipe=recipes)
    substitutes = collect_ranked_lists(models.ingredient_substitutes(spark, data_dir))
    assert substitutes["fresh basil"] == ["dried basil"]


def test_substitutes_cover_rare_ingredients_without_false_positives(
    spark, sample_dir, tmp_path
):
    substitutes = collect_ranked_lists(
        models.ingredient_substitutes(spark, sample_dir, str(tmp_path))
    )
    names = {
        " ".join(name.lower().split())
        for _, name in fetch_sql_rows(sample_dir, RECIPE_INGREDIENTS)
    }
    by_last_word = collect_sets_by_key(
        (name.split()[-1], name) for name in names if name
    )
    assert substitutes.keys() == {
        name for group in by_last_word.values() if len(group) > 1 for name in group
    }
    assert all(
        set(suggested) <= by_last_word[name.split()[-1]]
        for name, suggested in substitutes.items()
    )
    metrics = read_metrics(tmp_path)
    assert metrics["swaps"] > metrics["hits"] >= 0.95 * metrics["baseline_hits"] > 0


def test_swap_substitutes_beat_last_word_baseline(spark, sample_dir, tmp_path):
    collect_ranked_lists(models.swap_substitutes(spark, sample_dir, str(tmp_path)))
    holdout_count = len(
        fetch_sql_rows(
            sample_dir, f"FROM ingredient_swaps WHERE swapped_at >= '{TRAINING_CUTOFF}'"
        )
    )
    metrics = read_metrics(tmp_path)
    assert (
        holdout_count
        >= metrics["swaps"]
        > metrics["hits"]
        >= 1.2 * metrics["baseline_hits"]
        > 0
    )


def test_tag_suggestions_use_words_seen_once_in_training(spark):
    rows = [(f"plain{n}", None, ["rice"], ["quick"]) for n in range(20)]
    rows += [("tagged", None, ["saffron"], ["festive"])]
    rows += [(f"untagged{n}", None, ["saffron"], None) for n in range(10)]
    recipes_df = spark.createDataFrame(rows, SCHEMAS["recipe"]).coalesce(1)
    folds = dict(
        recipes_df.select(
            "recipe_id", F.pmod(F.hash("recipe_id"), F.lit(NUM_FOLDS))
        ).collect()
    )
    untagged_df = suggest_tags(recipes_df).filter(
        F.col("recipe_id").startswith("untagged")
    )
    scores = dict(
        untagged_df.filter("tag = 'festive'").select("recipe_id", "score").collect()
    )
    other_fold_ids = {
        key
        for key in folds
        if key.startswith("untagged") and folds[key] != folds["tagged"]
    }
    assert scores.keys() == other_fold_ids and min(scores.values()) > 0.12


def test_low_ranked_recipe_is_scored_when_user_has_seen_all_higher_ranked(spark):
    views = [(user, f"r{n:03}") for user in (1, 2) for n in range(119 + user)]
    history_df = spark.createDataFrame(
        views, "user_id bigint, recipe_id string"
    ).coalesce(1)
    recipes_df = history_df.select(
        "recipe_id", F.lit(["vegan"]).alias("tag_list")
    ).distinct()
    assert collect_rows(
        score_recipes_by_interest(history_df, recipes_df).drop("score")
    ) == [(1, "r120")]
