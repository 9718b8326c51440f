"""Tests for results with no SQL reference: sketches, the price model and spelling suggestions."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import isfinite, log
from random import Random
from statistics import mean, median

import pytest

from ratebook.queries import catalog, history, mapping, pending
from ratebook.reports.price_model import PriceModel
from ratebook.reports.spelling import (
    find_candidates_within_edits,
    find_candidates_within_one_edit,
)
from tests.support.compare import assert_same_rows, frame, read_folder, write_folder

LINES_SCHEMA = "service string, destination string, price decimal(10,4)"


def make_records(columns, rows, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in rows]


def test_approx_quantiles_are_input_prices_within_one_percent_rank_error(
    spark, tmp_path
):
    rng = Random(5)
    prices = {
        "*": sorted(Decimal(rng.randrange(-1000, 10**6)) / 100 for _ in range(20_000)),
        "same": [Decimal(0)] * 7,
        "single": [Decimal("1.5")],
    }
    rows = [
        ("calls", name, price)
        for name, sorted_prices in prices.items()
        for price in sorted_prices
    ]
    rows += [("calls", "single", None), ("calls", "unpriced", None)]
    folder = write_folder(
        tmp_path, {"price_lines": make_records("service destination price", rows)}
    )
    estimates = history.approx_price_quantiles(spark, folder).collect()
    assert {row.destination: row.n_prices for row in estimates} == {
        name: len(sorted_prices) for name, sorted_prices in prices.items()
    }
    for row in estimates:
        sorted_prices, n = prices[row.destination], row.n_prices
        for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            assert estimate in sorted_prices
            assert bisect_left(sorted_prices, estimate) <= (quantile + 0.01) * n
            assert bisect_right(sorted_prices, estimate) >= (quantile - 0.01) * n


def test_distinct_counts_are_within_five_percent(spark, tmp_path):
    rows = [(1, n // 2, n % 9000 / 7) for n in range(50_000)]
    rows += [
        (None, 1, None),
        (None, 1, None),
        (2, 1, 0.0),
        (2, 2, -0.0),
        (2, 3, float("nan")),
    ]
    params = make_records("card_id element_id param_value", rows)
    profile_df = catalog.approx_card_profile(
        spark, write_folder(tmp_path, {"card_params": params})
    )
    profile = {row.card_id: tuple(row[1:]) for row in profile_df.collect()}
    large_card_counts = (
        50_000,
        pytest.approx(25_000, rel=0.05),
        pytest.approx(9000, rel=0.05),
    )
    assert profile == {1: large_card_counts, None: (2, 1, 0), 2: (3, 3, 2)}


def test_price_model_beats_median_baseline_on_holdout_set(spark):
    rng = Random(6)
    service_factors = {f"service {n}": rng.lognormvariate(0, 1) for n in range(30)}
    destination_factors = {f"place {n}": rng.lognormvariate(0, 0.7) for n in range(30)}

    def generate_line():
        service = rng.choice([*service_factors])
        destination = rng.choice([*destination_factors])
        price = (
            service_factors[service]
            * destination_factors[destination]
            * rng.lognormvariate(0, 0.1)
        )
        return service, destination, round(Decimal(price), 4)

    training = [generate_line() for _ in range(600)]
    holdout = [generate_line() for _ in range(200)]
    invalid_lines = [
        ("service 0", "place 0", price) for price in (None, Decimal(0), Decimal(-3))
    ]
    model = PriceModel.fit(frame(spark, LINES_SCHEMA, training + invalid_lines))
    outlier = (*holdout[0][:2], holdout[0][2] * 100)
    unseen = ("new", "new", Decimal(1))
    predictions_df = model.predict(
        frame(spark, LINES_SCHEMA, [*holdout, outlier, unseen])
    )
    predictions = {tuple(row[:3]): row for row in predictions_df.collect()}

    median_price = median(price for *_, price in training)
    model_error = mean(
        abs(log(float(row[2]) / predictions[row].expected_price)) for row in holdout
    )
    assert model_error < 0.25 * mean(
        abs(log(price / median_price)) for *_, price in holdout
    )
    assert [row for row in [*holdout, outlier] if predictions[row].is_suspect] == [
        outlier
    ]
    assert (
        isfinite(predictions[unseen].expected_price)
        and predictions[unseen].expected_price > 0
    )


def test_price_model_beats_median_baseline_on_pending_sample_lines(spark, sample):
    tables = read_folder(sample)
    published_ids = {
        batch["batch_id"] for batch in tables["price_batches"] if batch["status"] == 100
    }
    prices = (
        line["price"]
        for line in tables["price_lines"]
        if line["batch_id"] in published_ids
    )
    median_price = median(price for price in prices if price is not None and price > 0)
    predictions = pending.expected_price_model(spark, sample).collect()
    model_error = mean(
        abs(log(float(row.price) / row.expected_price)) for row in predictions
    )
    assert model_error < 0.6 * mean(
        abs(log(row.price / median_price)) for row in predictions
    )


def test_price_model_predicts_with_empty_training_set(spark):
    lines_df = frame(spark, LINES_SCHEMA, [("calls", "Peru", Decimal(2))])
    assert (
        PriceModel.fit(lines_df.where("price < 0"))
        .predict(lines_df)
        .first()
        .expected_price
        == 1
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_suggestions_match_brute_force_search(spark, tmp_path):
    rng = Random(7)

    def generate_keys(services, n):
        words = ("".join(rng.choices("abcAé𝔸 ", k=rng.randrange(12))) for _ in range(n))
        return [(rng.choice(services), word) for word in words]

    mapping_keys = [
        *generate_keys(["calls", "texts"], 120),
        ("stars", "*"),
        ("stars", None),
        (None, "a"),
    ]
    line_keys = [
        *generate_keys(["calls", "texts", "stars", "unknown"], 400),
        *mapping_keys[:5],
    ]
    expected = []
    for service, name in set(line_keys) - set(mapping_keys):
        candidates = [
            candidate
            for mapped_service, candidate in mapping_keys
            if mapped_service == service
        ]
        distances = [
            (
                edit_distance(name.lower().strip(" "), candidate.lower().strip(" ")),
                candidate,
            )
            for candidate in set(candidates) - {None, "", "*"}
        ]
        edits, nearest = min(
            (pair for pair in distances if pair[0] <= 3), default=(None, None)
        )
        n_lines = line_keys.count((service, name))
        expected.append((service, name, n_lines, 1, bool(candidates), nearest, edits))

    tables = {
        "price_batches": [{"batch_id": 1, "status": 0}],
        "price_lines": make_records("service destination", line_keys, batch_id=1),
        "price_mapping": make_records("service destination", mapping_keys),
    }
    assert_same_rows(
        mapping.suggest_mappings(spark, write_folder(tmp_path, tables)), expected
    )


def test_shared_prefix_yields_few_candidate_pairs(spark):
    def compute_pairs_per_name(n_names):
        def make_names_df(prefix, suffix, *columns):
            name_expr = f"concat('{prefix}', left(md5(string(id)), 12), '{suffix}')"
            select_exprs = (f"{name_expr} AS {column}" for column in columns)
            return spark.range(n_names).selectExpr("'calls' AS service", *select_exprs)

        mapped_df = make_names_df("roaming zone ", "", "suggestion", "spelling")
        one_edit_df = make_names_df("roming zone ", "", "destination", "typed")
        two_edits_df = make_names_df("roming zone ", "x", "destination", "typed")
        candidate_dfs = find_candidates_within_one_edit(
            one_edit_df, mapped_df
        ), find_candidates_within_edits(two_edits_df, mapped_df, 2)
        return [df.count() / n_names for df in candidate_dfs]

    assert all(
        1 <= ratio < 4
        for n_names in (500, 2000)
        for ratio in compute_pairs_per_name(n_names)
    )
