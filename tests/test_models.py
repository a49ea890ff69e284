"""Test that models beat their baselines on held-out sales and do not leak future data."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.models import recommendations
from orderloom.models.customer_outlook import churn_prediction, customer_value_forecast
from orderloom.models.deal_sizes import DEAL_SIZES, impute_deal_sizes
from orderloom.models.forecast import sales_forecast
from orderloom.models.pricing import monthly_price_index
from orderloom.models.recommendations import recommend_products
from orderloom.models.segments import MEASURES, customer_segments
from orderloom.models.unusual_orders import unusual_order_scores
from orderloom.sources.datasets import AS_OF, CUTOFF_DATE, read_sales
from tests.support import (
    assert_same_table,
    make_table_df,
    query_rows,
    query_sql,
    sale,
    collect_tuples,
)

JANUARY = date(2021, 1, 1)


@pytest.fixture
def large(spark, data_dirs):
    return read_sales(spark, data_dirs["sf0.1"])


@pytest.fixture(params=["whole", "earlier_cutoff", "one_year", "one_year_and_a_stray"])
def history(request, spark, large):
    """Return a sales DataFrame and its training cutoff date."""
    one_year_df = large.where("order_date >= '2023-01-01'")
    isolated_sale_df = make_table_df(
        spark, "raw_sales", [sale(1, order_date="2022-05-01")]
    )
    return {
        "whole": (large, CUTOFF_DATE),
        "earlier_cutoff": (large, date(2023, 6, 30)),
        "one_year": (one_year_df, CUTOFF_DATE),
        "one_year_and_a_stray": (
            one_year_df.unionByName(isolated_sale_df),
            CUTOFF_DATE,
        ),
    }[request.param]


@pytest.fixture
def odd(spark, data_dirs):
    return read_sales(spark, data_dirs["odd"])


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_beats_recency_and_constant_baselines(history):
    predictions = churn_prediction(*history).toPandas()
    recency_auc = area_under_curve(predictions.recency_days, predictions.churned)
    assert (
        area_under_curve(predictions.churn_probability, predictions.churned)
        >= recency_auc
    )
    assert (
        (predictions.churn_probability - predictions.churned) ** 2
    ).mean() < predictions.churned.var(ddof=0)


def test_customer_value_beats_half_prior_year_revenue_baseline(history):
    predictions = (
        customer_value_forecast(*history).drop("customer_name").toPandas().astype(float)
    )
    mae = (predictions.predicted_revenue - predictions.actual_revenue).abs().mean()
    assert (
        mae
        < (predictions.last_year_revenue / 2 - predictions.actual_revenue).abs().mean()
    )
    assert predictions.predicted_revenue.sum() == pytest.approx(
        predictions.actual_revenue.sum(), rel=0.25
    )


def test_customer_actuals_match_sql_and_predictions_are_in_range(odd, data_dirs):
    churn_df = churn_prediction(odd, CUTOFF_DATE)
    value_df = customer_value_forecast(odd, CUTOFF_DATE)
    joined_df = churn_df.join(value_df, "customer_name")
    actuals_df = joined_df.drop("churn_probability", "predicted_revenue")
    assert collect_tuples(actuals_df) == query_rows(
        data_dirs["odd"], "customer_outcomes"
    )
    for row in joined_df.collect():
        assert 0 <= row.churn_probability <= 1 and 0 <= row.predicted_revenue < np.inf


def error_ratio_to_last_year(forecast_df):
    return forecast_df.selectExpr(
        "sum(abs(forecast_revenue - actual_revenue)) / sum(abs(year_ago_revenue - actual_revenue))"
    ).first()[0]


def test_forecast_beats_prior_year_baseline(history):
    assert error_ratio_to_last_year(sales_forecast(*history)) < 1


def test_forecast_error_is_bounded_on_small_dataset(spark, data_dirs):
    assert (
        error_ratio_to_last_year(
            sales_forecast(read_sales(spark, data_dirs["sf0.01"]), CUTOFF_DATE)
        )
        < 1.1
    )


def make_monthly_sales(years, amount_fn):
    return [
        sale(
            12 * year + month,
            order_date=date(year, month, 9),
            total_amount=amount_fn(year, month),
        )
        for year in years
        for month in range(1, 13)
    ]


def collect_forecast(spark, order_lines):
    forecast_df = sales_forecast(
        make_table_df(spark, "raw_sales", order_lines), CUTOFF_DATE
    ).sort("sales_month")
    return [row.forecast_revenue for row in forecast_df.collect()]


def test_forecast_captures_seasonality_and_growth_trend(spark):
    seasonal_sales = make_monthly_sales(
        [2022, 2023], lambda year, month: 5 if month == 2 else 1000
    )
    assert collect_forecast(spark, seasonal_sales) == pytest.approx(
        [1000, 5, *[1000] * 4], abs=10
    )
    growing_sales = make_monthly_sales(
        [2022, 2023], lambda year, month: 1000 * 5 ** (year - 2022)
    )
    assert min(collect_forecast(spark, growing_sales)) > 2 * 5000


def test_forecasts_use_sales_older_than_three_years(spark):
    recent_sales = make_monthly_sales([2021, 2022, 2023], lambda year, month: 100)
    older_sales = make_monthly_sales([2018, 2019], lambda year, month: 300)
    assert collect_forecast(spark, recent_sales) == pytest.approx([100] * 6)
    assert min(collect_forecast(spark, older_sales + recent_sales)) > 110
    row = customer_value_forecast(
        make_table_df(spark, "raw_sales", older_sales + recent_sales), CUTOFF_DATE
    ).first()
    assert row.predicted_revenue > 6 * 110


def test_forecast_actuals_match_sql_and_predictions_are_in_range(odd, data_dirs):
    forecast_df = sales_forecast(odd, CUTOFF_DATE)
    assert collect_tuples(forecast_df.drop("forecast_revenue")) == query_rows(
        data_dirs["odd"], "series_revenues"
    )
    assert all(0 <= row.forecast_revenue < np.inf for row in forecast_df.collect())


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (churn_prediction, ["churned"]),
        (customer_value_forecast, ["actual_revenue"]),
        (sales_forecast, ["actual_revenue"]),
        (recommend_products, []),
    ],
)
def test_sales_after_cutoff_do_not_affect_predictions(odd, model, outcomes):
    expected_df = model(
        odd.where(F.col("order_date") <= CUTOFF_DATE), CUTOFF_DATE
    ).drop(*outcomes)
    assert_same_table(
        model(odd, CUTOFF_DATE).drop(*outcomes).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize(
    "model",
    [
        churn_prediction,
        customer_value_forecast,
        sales_forecast,
        recommend_products,
        impute_deal_sizes,
        customer_segments,
        monthly_price_index,
    ],
)
def test_models_handle_empty_and_single_row_input(spark, model):
    assert model(make_table_df(spark, "raw_sales", []), CUTOFF_DATE).collect() == []
    rows = model(make_table_df(spark, "raw_sales", [sale(1)]), CUTOFF_DATE).collect()
    assert len(rows) == {sales_forecast: 6, recommend_products: 0}.get(model, 1)


def test_deal_size_accuracy_is_comparable_to_quantile_baseline(large):
    amounts_df = large.selectExpr("id", "double(total_amount) AS amount")
    predictions = (
        impute_deal_sizes(large, CUTOFF_DATE)
        .join(amounts_df, "id")
        .toArrow()
        .to_pandas()
    )
    train, test = (
        predictions[predictions.line_role == role] for role in ("train", "test")
    )
    cumulative_shares = train.deal_size.value_counts(normalize=True)[
        DEAL_SIZES
    ].cumsum()
    thresholds = train.amount.quantile(cumulative_shares.iloc[:2])
    baseline = np.array(DEAL_SIZES)[np.searchsorted(thresholds, test.amount)]
    accuracy = (test.predicted_deal_size == test.deal_size).mean()
    assert accuracy >= (baseline == test.deal_size).mean() - 0.02


def test_deal_size_model_trains_only_on_labels_up_to_cutoff(spark):
    order_lines = [
        *(
            sale(n, total_amount=10**n, deal_size=size)
            for n, size in enumerate(DEAL_SIZES)
        ),
        *(
            sale(n, total_amount=1, deal_size="Large", order_date="2024-01-01")
            for n in (3, 4)
        ),
        sale(5, total_amount=11, deal_size="small"),
        sale(6, total_amount=None),
    ]
    result_df = impute_deal_sizes(
        make_table_df(spark, "raw_sales", order_lines), CUTOFF_DATE
    ).where("id > 2")
    assert collect_tuples(result_df) == [
        (3, "Large", "test", "Small"),
        (4, "Large", "test", "Small"),
        (5, "small", "impute", "Medium"),
    ]
    untrained_df = impute_deal_sizes(
        make_table_df(spark, "raw_sales", order_lines[3:]), CUTOFF_DATE
    )
    assert collect_tuples(untrained_df, "predicted_deal_size") == [(None,)] * 3


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_lower_inertia_than_revenue_quintiles(spark, data_dirs, data):
    segments_df = customer_segments(read_sales(spark, data_dirs[data]), AS_OF)
    customers = segments_df.sort("total_revenue", "customer_name").toPandas()
    log_features = np.log1p(customers[MEASURES].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers.segment).mean()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == customers.segment).mean() >= 0.95
    assert compute_inertia(customers.segment) <= 0.8 * compute_inertia(
        np.arange(len(scaled_features)) * 5 // len(scaled_features)
    )


@pytest.mark.parametrize(
    ("amounts", "used"),
    [
        *((2 * list(range(1, count + 1)), count) for count in (1, 2, 3, 4, 5)),
        ([*(1000 + step / 10 for step in range(60)), 5_000_000], 5),
    ],
)
def test_few_or_near_identical_points_use_as_many_segments_as_possible(
    spark, amounts, used
):
    order_lines = [
        sale(n, customer_name=str(n), total_amount=amount)
        for n, amount in enumerate(amounts)
    ]
    segments_df = customer_segments(
        make_table_df(spark, "raw_sales", order_lines), AS_OF
    )
    assignments = set(collect_tuples(segments_df, "total_revenue", "segment"))
    assert {segment for _, segment in assignments} == set(range(used))
    assert len(assignments) == len(set(amounts))


def test_label_propagation_stops_when_modularity_converges(
    spark, data_dirs, monkeypatch
):
    original_modularity = recommendations.modularity
    scores = []
    monkeypatch.setattr(
        recommendations,
        "modularity",
        lambda groups: scores.append(original_modularity(groups)) or scores[-1],
    )
    recommend_products(
        read_sales(spark, data_dirs["sf0.01"]), CUTOFF_DATE, min_gain=0.005
    )
    *gains, last_gain = np.diff([0, *scores])
    assert len(gains) > 1 and min(gains) >= 0.005 > last_gain >= 0


def load_purchase_split(data_dir):
    """Return training products per customer, products by popularity, and held-out purchases."""
    purchases = query_sql(data_dir, "customer_purchases").to_pandas()
    train = purchases[purchases.is_history]
    holdout = purchases[~purchases.is_history]
    buyer_counts = train.product_code.value_counts()
    return (
        train.groupby("customer_name").product_code.agg(set),
        sorted(buyer_counts.index, key=lambda code: (-buyer_counts[code], code)),
        set(zip(holdout.customer_name, holdout.product_code)),
    )


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_every_customer_gets_full_list_of_unpurchased_products(spark, data_dirs, data):
    products_by_customer, popular_products, _ = load_purchase_split(data_dirs[data])
    result = recommend_products(
        read_sales(spark, data_dirs[data]), CUTOFF_DATE
    ).toPandas()
    assert set(result.customer_name) <= set(products_by_customer.index)
    for customer, purchased in products_by_customer.items():
        rows = result[result.customer_name == customer]
        candidates = set(popular_products) - purchased
        assert sorted(rows.row_position) == list(range(1, min(10, len(candidates)) + 1))
        assert rows.product_code.is_unique and set(rows.product_code) <= candidates


def test_recommendations_beat_popularity_baseline(large, data_dirs):
    products_by_customer, popular_products, holdout = load_purchase_split(
        data_dirs["sf0.1"]
    )
    baseline = {
        (customer, code)
        for customer, purchased in products_by_customer.items()
        for code in [
            code
            for code in popular_products[: len(purchased) + 10]
            if code not in purchased
        ][:10]
    }
    recommended = set(
        collect_tuples(
            recommend_products(large, CUTOFF_DATE), "customer_name", "product_code"
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) >= 1.2 * len(baseline & holdout)


def test_price_index_matches_least_squares_fit(spark):
    rng = Random(8)
    linked_sales = [
        sale(
            n,
            product_code=rng.choice("aaaAbcd"),
            order_date=date(2021, rng.choice([1, 2, 3, 7]), 9),
            unit_price=rng.randint(1, 900),
        )
        for n in range(60)
    ]
    edge_case_sales = [
        sale(60, product_code="alone", order_date="2022-01-01"),
        sale(61, product_code="a", order_date="2022-01-01", unit_price=0),
        sale(62, product_code="a", order_date="2022-02-01", unit_price=None),
    ]
    order_lines = pd.DataFrame(linked_sales)
    month_dummies = pd.get_dummies(order_lines.order_date, drop_first=True)
    design_matrix = month_dummies.join(
        pd.get_dummies(order_lines.product_code)
    ).to_numpy(float)
    coefficients = np.linalg.lstsq(
        design_matrix, np.log(order_lines.unit_price.to_numpy(float))
    )[0]
    sales_df = make_table_df(spark, "raw_sales", linked_sales + edge_case_sales)
    *linked_rows, unlinked_row = monthly_price_index(sales_df, JANUARY).collect()
    assert [row.price_index for row in linked_rows] == pytest.approx(
        [100, *100 * np.exp(coefficients[:3])]
    )
    assert unlinked_row == (date(2022, 1, 1), 1, None)
    assert (
        collect_tuples(monthly_price_index(sales_df, date(2020, 1, 1)), "price_index")
        == [(None,)] * 5
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = Random(9)
    order_lines = [
        sale(
            n,
            customer_name=f"Customer {n % 3}",
            product_code=rng.choice("ab"),
            quantity=rng.randint(8, 12) * 2 ** (n % 3),
            unit_price=rng.randint(95, 105),
        )
        for n in range(300)
    ]
    order_lines[0] |= {"quantity": 48}
    order_lines[1] |= {"unit_price": order_lines[1]["unit_price"] * 10}
    order_lines[2] |= {"product_code": "never again"}
    scores_df = unusual_order_scores(
        make_table_df(spark, "raw_sales", order_lines)
    ).sort(F.desc("score"))
    assert collect_tuples(scores_df.limit(3), "order_number", "main_reason") == [
        (0, "quantity"),
        (1, "price"),
        (2, "product"),
    ]


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_every_order_gets_one_finite_score(spark, data_dirs, data):
    sales_df = read_sales(spark, data_dirs[data])
    scores_df = unusual_order_scores(sales_df)
    assert collect_tuples(scores_df, "order_number") == collect_tuples(
        sales_df.select("order_number").distinct()
    )
    assert all(0 <= row.score < np.inf for row in scores_df.collect())
