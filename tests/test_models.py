"""Test estimates against reference computations, and predictions against held-out days or sites."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentledger.analytics.queries import approx_rent_quantiles
from rentledger.cleaning.rules import RULES, SELF_CONTAINED_LAYOUTS, clean
from rentledger.cleaning.validation import to_typed_listings, validate
from rentledger.defaults import FORECAST_CUTOFF, PRICING_CUTOFF
from rentledger.extraction.layouts import LAYOUTS, read_listings
from rentledger.extraction.pages import filter_sites_by_layout, start_pages
from rentledger.models import queries
from rentledger.models.bootstrap import bootstrap_mean_rent_intervals
from rentledger.models.fair_rent import price_new_units, pricing_errors
from rentledger.models.forecast import (
    availability_forecast,
    forecast_errors,
    median_rent_forecast,
)
from rentledger.models.lease_up import predict_lease_up, ranking_quality
from rentledger.models.segments import FEATURES
from rentledger.models.unconfigured_sites import infer_listings
from rentledger.plans.queries import approx_distinct_units
from rentledger.sources.history import read_history
from rentledger.sources.inputs import read_catalog, read_pages
from tests.brute_force import Captures, number, remove
from tests.helpers import (
    assert_same_rows,
    append_source_file,
    make_listing,
    read_source_rows,
)

UNIT = ["apartment", "unit"]


def load_history_pdf(input_dir):
    pdf = pd.DataFrame(read_source_rows(input_dir, "availabilities"))
    weeks, months = (
        pdf.retrieved.dt.to_period(period).dt.start_time.dt.date for period in "WM"
    )
    return pdf.assign(day=pdf.retrieved.dt.date, week=weeks, month=months)


@pytest.fixture(scope="module")
def history(sample_tables):
    return load_history_pdf(sample_tables)


def perturb_future_rows(spark, input_dir, cutoff):
    """Return the history with rents tripled and two-bedroom units dropped after the cutoff date."""
    is_future = F.to_date("retrieved") > cutoff
    perturbed_df = read_history(spark, input_dir).withColumn(
        "rent", F.when(is_future, F.col("rent") * 3).otherwise(F.col("rent"))
    )
    return perturbed_df.where(~is_future | (F.col("beds") != 2))


def assert_plausible_interval(row, rents):
    standard_error = rents.std() / np.sqrt(len(rents))
    assert (row.n, row.mean_rent) == (len(rents), pytest.approx(rents.mean()))
    if len(rents) == 1:
        assert row.ci_low is row.ci_high is None
        return
    assert rents.min() <= row.ci_low <= row.ci_high <= rents.max()
    for margin in (row.mean_rent - row.ci_low, row.ci_high - row.mean_rent):
        assert 0.9 * standard_error <= margin <= 3.7 * standard_error
    if len(rents) >= 10:
        assert row.ci_high - row.ci_low == pytest.approx(3.92 * standard_error, rel=0.3)


def test_bootstrap_interval_width_matches_standard_error(spark, sample_tables, history):
    today_pdf = history[
        (history.day == date(2025, 2, 28)) & (history.beds <= 2)
    ].dropna(subset="rent")
    groups = today_pdf.groupby(["apartment", "beds"]).rent
    intervals = queries.bootstrap_mean_ci(spark, sample_tables).collect()
    assert len(intervals) == len(groups)
    for row in intervals:
        assert_plausible_interval(
            row, groups.get_group((row.apartment, row.beds)).to_numpy()
        )
    assert sorted(queries.bootstrap_mean_ci(spark, sample_tables).collect()) == sorted(
        intervals
    )


def test_resampling_in_blocks_preserves_interval_width(spark):
    rents = np.random.default_rng(1).lognormal(7.5, 0.4, 5000)
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(len(rents)), "rent": np.sort(rents), "beds": 1.0})
    )
    (row,) = bootstrap_mean_rent_intervals(df, ["beds"], block_rows=200).collect()
    assert_plausible_interval(row, rents)


def test_approx_quantiles_are_within_rank_error(spark, sample_tables, history):
    priced_pdf = history.dropna(subset="rent")
    estimates = approx_rent_quantiles(spark, sample_tables).collect()
    assert (
        len(estimates) == 1 + priced_pdf.apartment.nunique() + priced_pdf.beds.nunique()
    )
    for row in estimates:
        rents = (
            priced_pdf.rent
            if row.level == "all"
            else priced_pdf.rent[priced_pdf[row.level] == row[row.level]]
        )
        assert row.priced == len(rents)
        for percentile in (10, 25, 50, 75, 90):
            value = row[f"p{percentile}"]
            assert (
                (rents < value).mean() - 0.001
                <= percentile / 100
                <= (rents <= value).mean() + 0.001
            )


def test_approx_distinct_units_are_within_five_percent_after_rerun(
    spark, sample_tables, history, output
):
    expected = {}
    for grain in ("day", "week", "month"):
        for period_start, period_pdf in history.groupby(grain):
            for beds, group in [(None, period_pdf), *period_pdf.groupby("beds")]:
                expected[grain, period_start, beds] = len(group), pytest.approx(
                    len(group.groupby(UNIT)), rel=0.05, abs=2
                )
    approx_distinct_units(spark, sample_tables, output)
    estimates = approx_distinct_units(spark, sample_tables, output).collect()
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_rent_index_matches_dense_least_squares_fit(spark, odd_tables):
    priced_pdf = load_history_pdf(odd_tables).query("rent > 0")
    log_rents = np.log(priced_pdf.groupby([*UNIT, "week"]).rent.median()).reset_index()
    week_dummies = pd.get_dummies(log_rents.week, dtype=float)
    design = np.hstack(
        [
            week_dummies.iloc[:, 1:],
            pd.get_dummies(log_rents.groupby(UNIT).ngroup(), dtype=float),
        ]
    )
    effects = [0.0, *np.linalg.lstsq(design, log_rents.rent)[0]]
    expected = [
        (week, int(week_dummies[week].sum()), 100 * np.exp(effect))
        for week, effect in zip(week_dummies, effects)
    ]
    assert_same_rows(queries.same_unit_rent_index(spark, odd_tables), expected)


def test_rent_index_is_null_for_weeks_disconnected_from_base_week(spark, inputs):
    observations = [
        ("a", 6, 1000.0),
        ("a", 20, 1100.0),
        ("b", 20, 50.0),
        ("b", 27, 100.0),
        ("c", 13, 7.0),
    ]
    rows = [
        make_listing(i, date(2025, 1, day), unit=unit, rent=rent)
        for i, (unit, day, rent) in enumerate(observations)
    ]
    append_source_file(inputs, "availabilities", rows)
    index_df = queries.same_unit_rent_index(spark, inputs).select(
        F.dayofmonth("week_start"), "rent_index"
    )
    assert_same_rows(index_df, [(6, 100.0), (13, None), (20, 110.0), (27, 220.0)])


def test_robust_trend_minimizes_pseudo_huber_loss(spark, odd_tables, inputs):
    rng = random.Random(4)
    outlier_rows = [
        make_listing(
            -i,
            date(2025, 1, 1) + timedelta(days=i % 30),
            beds=9.0,
            rent=rng.choice((0.0, 900.0, 99999.0, 5e5)),
        )
        for i in range(1, 60)
    ]
    append_source_file(
        inputs,
        "availabilities",
        [
            *read_source_rows(odd_tables, "availabilities"),
            *outlier_rows,
            make_listing(0, beds=8.0),
        ],
    )
    groups = load_history_pdf(inputs).dropna(subset="rent").groupby("beds")
    trends = queries.robust_rent_trend(spark, inputs).collect()
    assert len(trends) == len(groups)
    for trend in trends:
        points = groups.get_group(trend.beds)
        assert trend[1:4] == (len(points), points.day.min(), points.day.max())
        if trend.first_day == trend.last_day:
            assert trend.start_rent is trend.end_rent is None
            continue
        scaled_time = np.array(
            [
                (day - trend.first_day) / (trend.last_day - trend.first_day)
                for day in points.day
            ]
        )
        design = np.column_stack([1 - scaled_time, scaled_time])
        residuals = points.rent.to_numpy() - design @ [trend.start_rent, trend.end_rent]
        losses = np.hypot(residuals, 500)
        hessian = design.T @ (design * (500**2 / losses**3)[:, None])
        assert (
            np.abs(np.linalg.solve(hessian, design.T @ (residuals / losses))).max()
            < 1e-4
        )


@pytest.mark.parametrize(
    ("query", "model", "allowed_error"),
    [
        (
            queries.forecast_median_rent,
            median_rent_forecast,
            lambda baseline, mean: 1.5 * baseline + 0.02 * mean,
        ),
        (
            queries.forecast_building_availability,
            availability_forecast,
            lambda baseline, _: 1.25 * baseline + 0.25,
        ),
    ],
    ids=["rent", "availability"],
)
def test_forecasts_meet_holdout_error_bound_without_leakage(
    spark, sample_tables, query, model, allowed_error
):
    forecasts_df = query(spark, sample_tables)
    labeled_pdf = forecasts_df.toPandas().dropna()
    errors = [
        (labeled_pdf[column] - labeled_pdf.actual).abs().mean()
        for column in ("forecast", "baseline")
    ]
    assert errors[0] <= allowed_error(errors[1], labeled_pdf.actual.mean())
    assert_same_rows(
        forecast_errors(forecasts_df),
        [(len(labeled_pdf), labeled_pdf.actual.mean(), *errors)],
    )
    perturbed_forecasts_df = model(
        perturb_future_rows(spark, sample_tables, FORECAST_CUTOFF), FORECAST_CUTOFF
    )
    assert sorted(perturbed_forecasts_df.drop("actual").collect()) == sorted(
        forecasts_df.drop("actual").collect()
    )


def test_forecast_actuals_match_history(spark, sample_tables, history):
    medians = history.groupby(["beds", "day"]).rent.median().dropna()
    for row in queries.forecast_median_rent(spark, sample_tables).collect():
        assert row.actual == medians.get((row.beds, row.day))
    unit_counts = history.groupby(["apartment", "day"]).unit.nunique()
    for row in queries.forecast_building_availability(spark, sample_tables).collect():
        assert row.actual == unit_counts.get((row.apartment, row.day))


@pytest.mark.parametrize("model", [median_rent_forecast, availability_forecast])
def test_forecasts_follow_upward_trend_and_skip_short_series(spark, inputs, model):
    days = [FORECAST_CUTOFF - timedelta(days=offset) for offset in range(30, 2, -1)]
    rising_rows = [
        make_listing(0, day, unit=str(unit), rent=2000.0 + i)
        for i, day in enumerate(days)
        for unit in range(i + 1)
    ]
    append_source_file(
        inputs,
        "availabilities",
        rising_rows
        + [make_listing(0, day, apartment="Short", beds=2.0) for day in days[1:]],
    )
    rows = model(read_history(spark, inputs), FORECAST_CUTOFF).orderBy("day").collect()
    assert [row.day for row in rows] == [
        FORECAST_CUTOFF + timedelta(days=horizon) for horizon in range(1, 15)
    ]
    assert rows[0].baseline in (28, 2027.0)
    assert (np.diff([rows[0].baseline, *(row.forecast for row in rows)]) > 0).all()


def test_new_unit_median_pricing_error_is_within_eight_percent(
    spark, sample_tables, history
):
    priced_df = queries.fair_rent_model(spark, sample_tables)
    new_units_pdf = history[
        history.groupby(UNIT).day.transform("min") >= PRICING_CUTOFF
    ].query("rent > 0 and sqft > 0")
    first_offers_pdf = new_units_pdf.sort_values(["retrieved", "id"]).drop_duplicates(
        UNIT
    )[priced_df.columns[:-1]]
    assert_same_rows(
        priced_df.drop("predicted_rent"), first_offers_pdf.itertuples(index=False)
    )

    errors = priced_df.toPandas().eval("abs(predicted_rent / rent - 1)")
    assert errors.notna().all() and errors.median() <= 0.08
    assert_same_rows(
        pricing_errors(priced_df), [(len(errors), errors.mean(), errors.median())]
    )
    perturbed_df = perturb_future_rows(
        spark, sample_tables, PRICING_CUTOFF - timedelta(days=1)
    )
    assert_same_rows(
        price_new_units(perturbed_df, PRICING_CUTOFF).drop("rent"),
        priced_df.where("beds != 2").drop("rent"),
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], None), ([make_listing(2, "2025-01-05", rent=1500.0)], 1500.0)],
)
def test_pricing_handles_empty_or_single_row_training_set(
    spark, inputs, training, expected
):
    append_source_file(
        inputs, "availabilities", [make_listing(1, apartment="Unseen"), *training]
    )
    assert_same_rows(
        queries.fair_rent_model(spark, inputs).select("predicted_rent"), [(expected,)]
    )


def test_lease_up_probabilities_meet_auc_and_calibration_thresholds(
    spark, sample_tables, history
):
    predictions_df = queries.lease_up_probability(spark, sample_tables)
    second_week_pdf = history[history.day.between(date(2025, 2, 22), date(2025, 2, 28))]
    later_units = second_week_pdf.groupby("apartment").unit.agg(set)
    cutoff_units = history[history.day == FORECAST_CUTOFF].groupby(UNIT).groups
    outcomes = [
        (name, unit, unit not in later_units[name] if name in later_units else None)
        for name, unit in cutoff_units
    ]
    assert_same_rows(predictions_df.drop("probability"), outcomes)

    labeled_pdf = predictions_df.toPandas().dropna().astype({"gone": bool})
    n_pos = labeled_pdf.gone.sum()
    n_neg = (~labeled_pdf.gone).sum()
    roc_auc = (
        labeled_pdf.probability.rank()[labeled_pdf.gone].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.68
    assert labeled_pdf.probability.mean() == pytest.approx(
        labeled_pdf.gone.mean(), abs=0.1
    )
    assert ranking_quality(predictions_df).first().roc_auc == pytest.approx(roc_auc)
    perturbed_df = perturb_future_rows(spark, sample_tables, FORECAST_CUTOFF)
    assert_same_rows(
        predict_lease_up(perturbed_df, FORECAST_CUTOFF).drop("gone"),
        predictions_df.drop("gone"),
    )


def test_lease_up_probability_defaults_to_half_without_training_data(spark, inputs):
    append_source_file(
        inputs,
        "availabilities",
        [make_listing(1, FORECAST_CUTOFF, rent=None, sqft=0.0)],
    )
    assert predict_lease_up(read_history(spark, inputs), FORECAST_CUTOFF).collect() == [
        ("Alder", "101", None, 0.5)
    ]


def test_segments_have_exact_features_and_compact_clusters(
    spark, sample_tables, history
):
    result_df = queries.segment_buildings(spark, sample_tables)
    offers_pdf = history.query("rent > 0 and sqft > 0").eval("ratio = rent / sqft")
    features_pdf = offers_pdf.groupby("apartment")[["ratio", "sqft"]].median()
    features_pdf["days"] = (
        offers_pdf.groupby(UNIT).day.nunique().groupby("apartment").mean()
    )
    assert_same_rows(result_df.drop("segment"), features_pdf.itertuples())

    buildings_pdf = result_df.toPandas()
    log_features = np.log(buildings_pdf[list(FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(buildings_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == buildings_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[buildings_pdf.index, buildings_pdf.segment].sum()
        <= 0.6 * (points**2).sum().sum()
    )


@pytest.mark.parametrize(
    "sizes", [[700.0], [700.0, 700.0, 700.0, 700.001, 700.002, 9000.0]]
)
def test_few_distinct_buildings_each_get_a_segment(spark, inputs, sizes):
    rows = [
        make_listing(i, apartment=str(i), sqft=size, rent=2 * size)
        for i, size in enumerate(sizes)
    ]
    append_source_file(inputs, "availabilities", rows)
    segments = [
        row.segment for row in queries.segment_buildings(spark, inputs).collect()
    ]
    assert (len(segments), set(segments)) == (len(sizes), set(range(len(set(sizes)))))


def test_extracts_listings_from_unconfigured_sites(spark, sample_tables):
    expected = set()
    for _, page, root in Captures(sample_tables).start_pages(None):
        for item in root.first("main").each("li"):
            unit, size, rent = f"{item.text} ".split(", ")
            expected.add(
                (
                    page["page_id"],
                    unit.split()[1],
                    number(size.split()[0]),
                    number(remove(rent, "$", ",")),
                )
            )
    listings_df = queries.extract_unconfigured_sites(spark, sample_tables)
    inferred = listings_df.select("page_id", "unit", "sqft", "rent").collect()
    true_positives = expected.intersection(inferred)
    assert len(true_positives) >= 0.9 * len(expected) and len(
        true_positives
    ) >= 0.95 * len(set(inferred))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_listing_inference_generalizes_to_held_out_layout(spark, sample_tables, layout):
    catalog_df = read_catalog(spark, sample_tables)
    pages_df = read_pages(spark, sample_tables, "site_pages")
    columns = ["page_id", "unit", "beds", "baths", "sqft"]
    raw_df = read_listings(
        start_pages(pages_df, filter_sites_by_layout(catalog_df, [layout])),
        pages_df,
        [layout],
    )
    raw_df = raw_df.selectExpr(
        "*", "rent AS lease_rent", "available AS lease_availability"
    )
    rule_based_df = to_typed_listings(validate(clean(raw_df, RULES)))
    if layout in SELF_CONTAINED_LAYOUTS:
        rule_based_df = rule_based_df.where("loadable")
        columns = [*columns, "rent", "available_date"]
    expected = set(rule_based_df.select(columns).dropna(subset=columns[:5]).collect())
    inferred = (
        infer_listings(catalog_df.replace(layout, "held out", "layout"), pages_df)
        .select(columns)
        .collect()
    )
    # The unit_blocks layout omits baths for studios; only its layout-specific rules default the count to one.
    min_recall = 0.8 if layout == "unit_blocks" else 0.85
    assert len(expected.intersection(inferred)) >= min_recall * len(expected)
