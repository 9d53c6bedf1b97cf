"""Tests for the models using held-out data, reference calculations and empty inputs."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from pawtally import jobs
from pawtally.plans.models import duckdb_sql
from tests.support import (
    write_input_tables,
    query_duckdb,
    collect_rows,
    collect_sorted_rows,
)


def test_slug_classifier_is_accurate_on_held_out_gifs(spark, large_sample_dir):
    predictions = collect_sorted_rows(
        jobs.slug_species_classifier(spark, large_sample_dir)
    )
    _, held_out = query_duckdb(large_sample_dir, duckdb_sql.HELD_OUT_GIF_SPECIES)
    assert [row[:2] for row in predictions] == sorted(held_out)
    assert all(
        (score >= 0.5) == (predicted == "Cat") for _, _, score, predicted in predictions
    )
    assert (
        np.mean([species == predicted for _, species, _, predicted in predictions])
        >= 0.78
    )


def test_slug_scores_depend_only_on_slug(spark, data_dir):
    training = [
        ("Cat", "purr"),
        ("Cat", "purr-nap"),
        ("Dog", "woof"),
        ("Dog", "woof-nap"),
    ]
    held_out = [
        ("Dog", "purr"),
        ("Cat", "purr"),
        ("Cat", "woof"),
        ("Dog", None),
        ("Dog", "new"),
    ]
    store_rows = [
        {
            "gif_id": f"{time}/{n}",
            "species": species,
            "slug": slug,
            "trending_datetime": time,
        }
        for time, gifs in ((None, training), (datetime(2021, 6, 1), held_out))
        for n, (species, slug) in enumerate(gifs)
    ]
    predictions = collect_sorted_rows(
        jobs.slug_species_classifier(
            spark, write_input_tables(data_dir, gif_store=store_rows)
        )
    )
    dog_purr_score, cat_purr_score, woof_score, null_score, unseen_score = (
        score for _, _, score, _ in predictions
    )
    assert (
        0
        < woof_score
        < null_score
        == unseen_score
        == 0.5
        < dog_purr_score
        == cat_purr_score
        < 1
    )


def test_forecast_outperforms_recent_mean_baseline(spark, large_sample_dir):
    forecast_pdf = jobs.listing_volume_forecast(spark, large_sample_dir).toPandas()
    assert len(forecast_pdf) == 56
    nonzero_pdf = forecast_pdf.loc[
        forecast_pdf.actual > 0, ["species", "day", "actual"]
    ]
    _, held_out = query_duckdb(large_sample_dir, duckdb_sql.HELD_OUT_DAILY_LISTINGS)
    assert sorted(nonzero_pdf.itertuples(index=False)) == sorted(held_out)

    _, recent_means = query_duckdb(
        large_sample_dir, duckdb_sql.MEAN_DAILY_LISTINGS_BEFORE_FORECAST
    )
    for species, mean in recent_means:
        species_pdf = forecast_pdf[forecast_pdf.species == species]
        assert (species_pdf.actual - species_pdf.forecast).abs().mean() <= 0.9 * (
            species_pdf.actual - mean
        ).abs().mean()


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark, data_dir):
    first_monday = datetime(2021, 8, 2)
    times = [first_monday - timedelta(weeks=n) for n in range(1, 30)] * 3 + [
        first_monday
    ] * 50
    write_input_tables(
        data_dir,
        listing_store=[{"species": "Cat", "date_published": time} for time in times],
    )
    forecast = collect_rows(jobs.listing_volume_forecast(spark, data_dir))
    assert ("Cat", first_monday.date(), 50, 3.0) in forecast
    for species, day, _, predicted in forecast:
        assert predicted == (3.0 if species == "Cat" and day.weekday() == 0 else 0.0)


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_regression_solves_normal_equations(spark, request, source):
    data_dir = request.getfixturevalue(source)
    coefficients = {
        row[:2]: row[2]
        for row in collect_rows(jobs.gif_effect_regression(spark, data_dir))
    }
    _, daily_rows = query_duckdb(data_dir, duckdb_sql.DAILY_LISTINGS_AND_GIFS)
    counts = {
        (species, day): (listings, gifs) for species, day, listings, gifs in daily_rows
    }
    days = [date(2021, 1, 1) + timedelta(days=n) for n in range(235)]
    terms = ("intercept", "weekend", "gifs_1", "gifs_2", "gifs_3")
    for species in ("Cat", "Dog"):
        lagged_gif_counts = [
            [counts[species, day - timedelta(lag)][1] for day in days]
            for lag in (1, 2, 3)
        ]
        design = np.array(
            [[1] * len(days), [day.weekday() >= 5 for day in days], *lagged_gif_counts]
        )
        outcome = [counts[species, day][0] for day in days]
        expected = np.linalg.solve(design @ design.T, design @ outcome)
        assert [coefficients[species, term] for term in terms] == pytest.approx(
            expected, abs=1e-9
        )


def test_regression_coefficients_are_null_only_for_species_without_unique_solution(
    spark, data_dir
):
    # The constant daily cat GIF count is collinear with the intercept; dog GIF counts vary.
    days = [datetime(2020, 12, 1) + timedelta(days=n) for n in range(270)]
    gifs = [{"species": "Cat", "trending_datetime": day} for day in days]
    gifs += [{"species": "Dog", "trending_datetime": day} for day in days[::5]]
    write_input_tables(data_dir, gif_store=gifs, listing_store=[])
    coefficients = collect_rows(jobs.gif_effect_regression(spark, data_dir))
    assert {(species, value) for species, _, value in coefficients} == {
        ("Cat", None),
        ("Dog", 0.0),
    }


def test_quick_adoption_model_meets_auc_threshold_on_held_out_listings(
    spark, sample_dir
):
    predictions = collect_sorted_rows(jobs.quick_adoption_model(spark, sample_dir))
    _, held_out = query_duckdb(sample_dir, duckdb_sql.HELD_OUT_ADOPTIONS)
    assert [row[:2] for row in predictions] == sorted(held_out)
    positive_scores = np.array([score for _, label, score in predictions if label])
    negative_scores = np.array([score for _, label, score in predictions if not label])
    area_under_curve = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert area_under_curve >= 0.70
    assert all(0 <= score <= 1 for _, _, score in predictions)


def test_adopted_soon_label_requires_adoption_within_two_weeks_after_listing(
    spark, data_dir
):
    listed_at = datetime(2021, 6, 10, 12)
    epsilon = timedelta.resolution
    max_delay = timedelta(days=14)
    delays_by_listing = [
        [max_delay],
        [max_delay + epsilon],
        [timedelta()],
        [-epsilon, epsilon],
        [max_delay, max_delay + epsilon],
        [],
    ]
    records = [
        {
            "id": listing_id,
            "record_id": 0,
            "status": status,
            "fetched_at": listed_at + delay,
        }
        for listing_id, delays in enumerate(delays_by_listing)
        for status, delay in [
            ("adoptable", timedelta()),
            *(("adopted", d) for d in delays),
        ]
    ]
    predictions = collect_sorted_rows(
        jobs.quick_adoption_model(
            spark, write_input_tables(data_dir, listing_feed=records)
        )
    )
    assert [label for _, label, _ in predictions] == [
        True,
        False,
        False,
        True,
        True,
        False,
    ]


def test_adoption_scores_have_no_target_leakage(spark, data_dir):
    def make_records(first_id, count, age, status, fetched_at):
        fields = {
            "record_id": 0,
            "age": age,
            "status": status,
            "fetched_at": fetched_at,
        }
        return [{"id": first_id + n, **fields} for n in range(count)]

    def compute_scores():
        return collect_sorted_rows(
            jobs.quick_adoption_model(spark, data_dir).select("id", "score")
        )

    train_time = datetime(2021, 3, 1)
    test_time = datetime(2021, 6, 5)
    delay = timedelta(days=2)
    listings = make_records(0, 20, "Baby", "adoptable", train_time) + make_records(
        20, 20, None, "adoptable", train_time
    )
    listings += make_records(40, 1, "Baby", "adoptable", test_time) + make_records(
        41, 1, None, "adoptable", test_time
    )
    write_input_tables(
        data_dir,
        listing_feed=listings
        + make_records(5, 17, None, "adopted", train_time + delay),
    )
    (_, baby_score), (_, unknown_age_score) = compute_scores()
    assert baby_score > 0.5 > unknown_age_score

    write_input_tables(
        data_dir, listing_feed=make_records(41, 1, "Baby", "adopted", test_time + delay)
    )
    assert compute_scores() == [
        (40, pytest.approx(baby_score)),
        (41, pytest.approx(unknown_age_score)),
    ]


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_search_centre_clusters_assign_nearest_centroid_with_low_inertia(
    spark, request, source
):
    data_dir = request.getfixturevalue(source)
    assignments_pdf = (
        jobs.search_centre_clusters(spark, data_dir).toPandas().sort_values("id")
    )
    _, expected_positions = query_duckdb(data_dir, duckdb_sql.LISTING_POSITIONS)
    assert list(
        assignments_pdf[["id", "lat", "lon"]].itertuples(index=False)
    ) == sorted(expected_positions)

    centres_pdf = assignments_pdf[
        ["centre_no", "centre_lat", "centre_lon"]
    ].drop_duplicates()
    assert (
        centres_pdf.centre_no.is_unique and centres_pdf.centre_no.between(1, 20).all()
    )
    points = assignments_pdf[["lat", "lon"]].to_numpy()
    assigned_sq_distances = (
        (points - assignments_pdf[["centre_lat", "centre_lon"]].to_numpy()) ** 2
    ).sum(axis=1)
    all_sq_distances = ((points[:, None] - centres_pdf.to_numpy()[:, 1:]) ** 2).sum(
        axis=2
    )
    assert assigned_sq_distances == pytest.approx(all_sq_distances.min(axis=1))
    assert (
        assigned_sq_distances.sum()
        <= 0.05 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_theme_discovery_recovers_synthetic_themes_and_excludes_species_terms(
    spark, data_dir
):
    rng = random.Random(3)
    themes = [
        ["snow", "ski", "ice", "sled", "frost"],
        ["pizza", "taco", "soup", "cake", "rice"],
    ]
    store_rows = []
    for n in range(400):
        species, species_term = rng.choice([("Cat", "meow"), ("Dog", "woof")])
        slug = "-".join([species_term, *rng.sample(themes[n % 2], 3), f"g{n}"])
        gif = {"gif_id": f"g{n}", "slug": slug, "species": species}
        store_rows.append(gif | {"trending_datetime": datetime(2021, 4, 1 + n % 2)})
    write_input_tables(
        data_dir,
        gif_store=store_rows,
        trending_store=[*store_rows[:50], {"gif_id": "blank"}],
    )

    counts_by_theme = defaultdict(list)
    for _, theme, day, count in collect_rows(
        jobs.slug_theme_discovery(spark, data_dir, theme_count=2)
    ):
        counts_by_theme[frozenset(theme.split())].append((day, count))
    assert counts_by_theme == {
        frozenset(themes[0]): [(date(2021, 4, 1), 200)],
        frozenset(themes[1]): [(date(2021, 4, 2), 200)],
        frozenset(["(none)"]): [(None, 1)],
    }


def test_theme_discovery_finds_rare_term_theme_in_large_corpus(spark, data_dir):
    """Each of the 22,000 background terms occurs ten times, while each theme term occurs eight times."""
    terms = [f"w{n}" for n in range(22_000)] * 10
    random.Random(5).shuffle(terms)
    slugs = ["-".join(terms[i : i + 4]) for i in range(0, len(terms), 4)]
    slugs += ["comet-orbit-nebula"] * 8
    store_rows = [{"gif_id": str(n), "slug": slug} for n, slug in enumerate(slugs)]
    write_input_tables(data_dir, gif_store=[], trending_store=store_rows)
    volumes = collect_sorted_rows(
        jobs.slug_theme_discovery(spark, data_dir, theme_count=1)
    )
    assert volumes == [(0, "(none)", None, 55_000), (1, "comet nebula orbit", None, 8)]


def test_imbalanced_subjects_are_separated_despite_common_terms(spark, data_dir):
    """Subject n trends on day n, so the day serves as the ground-truth label for its GIFs."""
    rng, catalog = random.Random(4), []
    for n in range(3000):
        (subject,) = rng.choices(range(1, 5), [8, 4, 2, 1])
        subject_terms = rng.choices(
            [f"s{subject}w{i}" for i in range(12)], range(12, 0, -1), k=3
        )
        terms = rng.sample(
            [*subject_terms, rng.choice(["funny", "cute"]), f"rare{n}"], 5
        )
        gif = {"gif_id": str(n), "trending_datetime": datetime(2021, 4, subject)}
        catalog.append(gif | {"entry_id": n, "slug": "-".join(terms)})
    volumes = collect_rows(
        jobs.catalog_subjects(
            spark, write_input_tables(data_dir, gif_catalog=catalog), 6
        )
    )
    correct_counts = [
        n for _, theme, day, n in volumes if theme.count(f"s{day.day}w") == 5
    ]
    assert len(correct_counts) == 4 and sum(correct_counts) > 0.98 * len(catalog)


def test_each_gif_is_assigned_exactly_one_theme(spark, odd_dir):
    volumes = collect_rows(jobs.slug_theme_discovery(spark, odd_dir))
    _, ids = query_duckdb(
        odd_dir, "SELECT gif_id FROM gif_store UNION SELECT gif_id FROM trending_store"
    )
    assert sum(count for *_, count in volumes) == len(ids)


@pytest.mark.parametrize(
    ("job", "last_column"),
    [
        (jobs.slug_species_classifier, []),
        (jobs.slug_theme_discovery, []),
        (jobs.catalog_subjects, []),
        (jobs.quick_adoption_model, []),
        (jobs.search_centre_clusters, []),
        (jobs.listing_volume_forecast, [0.0] * 56),
        (jobs.gif_effect_regression, [None] * 10),
    ],
)
def test_models_handle_empty_input(spark, empty_dir, job, last_column):
    assert [row[-1] for row in collect_rows(job(spark, empty_dir))] == last_column
