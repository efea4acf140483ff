"""Tests for model accuracy on held-out data and on synthetic sales with known ground truth."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from pricedesk import Settings, Sources
from pricedesk.models.cannibalization import (
    pool_effects_by_campaign,
    campaign_net_uplift,
    promo_cannibalization,
    store_campaign_net_uplift,
)
from pricedesk.models.categories import (
    SMOOTHING,
    category_classifier,
    predict_categories,
)
from pricedesk.models.demand_response import demand_models
from pricedesk.models.forecast import weekly_demand_forecast
from pricedesk.models.matches import match_classifier, score_matches
from pricedesk.models.recommendation import (
    PricingRules,
    get_key_assortment_flags,
    price_recommendation,
    recommend_prices,
)
from pricedesk.models.segments import sku_pricing_segments
from pricedesk.plans.promotions.calendar import get_promoted_days
from pricedesk.plans.sales.lines import filter_shelf_lines, with_customer_cluster
from tests.support.compare import simplified_rows, sorted_rows
from tests.support.tables import (
    make_pack_component,
    make_cost_change,
    make_curated_link,
    make_df,
    make_order_line,
    make_match,
    make_promotion,
)


def test_forecast_beats_naive_baseline(spark, sample_dir):
    forecasts = weekly_demand_forecast(spark, sample_dir).collect()
    assert set(Counter(row.sku for row in forecasts).values()) == {4}
    assert min(row.week_start for row in forecasts) == date(2022, 4, 4)
    error = sum(
        abs(row.forecast_quantity - float(row.actual_quantity)) for row in forecasts
    )
    naive_error = sum(
        abs(row.naive_quantity - row.actual_quantity) for row in forecasts
    )
    assert error < 0.9 * float(naive_error)


def test_forecast_uses_planned_promotions_without_leaking_future_sales(
    spark, folder_with
):
    training_days = [date(2022, 4, 3) - timedelta(days_ago) for days_ago in range(140)]
    promo_days = training_days[20:48] + [
        date(2022, 4, 11) + timedelta(offset) for offset in range(7)
    ]
    calendar = [make_promotion("a", day) for day in promo_days]
    training_lines = [
        make_order_line("a", day, 30 if day in promo_days else 10, 1)
        for day in training_days
    ]
    future_lines = [
        make_order_line("a", "2022-04-04", 999, 1),
        make_order_line("new", "2022-04-04", 1, 1),
    ]
    without_future_df, with_future_df = (
        weekly_demand_forecast(
            spark, folder_with(order_lines=lines, promo_calendar=calendar)
        )
        for lines in (training_lines, training_lines + future_lines)
    )
    forecasts = sorted_rows(without_future_df, "week_start", "forecast_quantity")
    assert [quantity for _, quantity in forecasts] == pytest.approx(
        [70, 210, 70, 70], rel=0.05
    )
    assert sorted_rows(with_future_df, "week_start", "forecast_quantity") == forecasts
    assert sorted_rows(
        with_future_df, "week_start", "actual_quantity", "naive_quantity"
    )[0][1:] == (999, 70)


def test_forecasts_are_finite_on_messy_tables(spark, messy_dir):
    forecasts = sorted_rows(
        weekly_demand_forecast(spark, messy_dir), "forecast_quantity"
    )
    assert forecasts and all(0 <= quantity < float("inf") for (quantity,) in forecasts)


def test_true_matches_outscore_false_matches_without_label_leakage(spark, sample_dir):
    pairs = match_classifier(spark, sample_dir).collect()
    assert all(0 <= row.match_probability <= 1 for row in pairs)
    positive_scores, negative_scores = (
        [r.match_probability for r in pairs if r.is_curated == label]
        for label in (1, 0)
    )
    assert (
        np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1) / 2
        >= 0.85
    )

    sku = min(row.sku for row in pairs if row.is_curated == 1)
    sources = Sources.from_folder(spark, sample_dir)
    other_links_df = sources.curated_links.where(col("sku") != sku)
    rescored_df = score_matches(sources.name_matches, other_links_df)
    scores_before = {
        row.product_link: row.match_probability for row in pairs if row.sku == sku
    }
    scores_after = sorted_rows(
        rescored_df.where(col("sku") == sku), "product_link", "match_probability"
    )
    assert dict(scores_after) == pytest.approx(scores_before)


def test_match_probability_is_one_half_without_training_data(spark, folder_with):
    data_dir = folder_with(
        name_matches=[
            make_match("a", "p"),
            make_match("a", "p", None),
            make_match("a", "q"),
            make_match("b", "p"),
        ],
        curated_links=[make_curated_link("a", " p// "), make_curated_link("b", None)],
    )
    scored_rows = sorted_rows(match_classifier(spark, data_dir))
    assert scored_rows == [
        ("a", "p", 1, 0.5),
        ("a", "q", 0, 0.5),
        ("b", "p", None, 0.5),
    ]


def test_category_classifier_beats_majority_class_baseline(spark, sample_dir):
    predictions = category_classifier(spark, sample_dir).collect()
    assert all(0 < row.confidence <= 1 for row in predictions)
    labelled = [row for row in predictions if row.known_category is not None]
    majority_count = max(Counter(row.known_category for row in labelled).values())
    error_count = sum(row.predicted_category != row.known_category for row in labelled)
    assert error_count <= (len(labelled) - majority_count) / 4


def test_category_prediction_excludes_own_label(spark, folder_with):
    rows = [
        ("1", "Dairy", "LECHE ENTERA"),
        ("2", "Dairy", "leche light"),
        ("3", "Only this one", "Léche rara"),
        ("4", None, "!!"),
        ("5", "Undescribed", None),
    ]
    products = [
        dict(zip(("sku", "category", "description"), row, strict=True)) for row in rows
    ]
    predictions_df = category_classifier(spark, folder_with(product_master=products))
    assert sorted_rows(predictions_df, "sku", "predicted_category")[2:] == [
        ("3", "Dairy"),
        ("4", "Dairy"),
    ]
    single_product_df = category_classifier(
        spark, folder_with(product_master=products[:1])
    )
    assert sorted_rows(single_product_df) == [("1", "Dairy", None, None)]


def test_no_category_is_predicted_without_labels(spark, folder_with):
    unlabelled_dir = folder_with(product_master=[{"sku": "1", "description": "LECHE"}])
    assert sorted_rows(category_classifier(spark, unlabelled_dir)) == [
        ("1", None, None, None)
    ]
    assert sorted_rows(category_classifier(spark, folder_with())) == []


def test_category_confidence_matches_brute_force_scoring(spark):
    rng = random.Random(3)
    vocabulary = [first + second for first in "ABCDEFGHI" for second in "ABCDEFGHI"]
    labels = [None, *"aaabbbcdefghij"]
    products = [
        (rng.choice(labels), rng.sample(vocabulary, rng.randrange(4)))
        for _ in range(90)
    ]
    rows = [
        (sku, label, " ".join(words)) for sku, (label, words) in enumerate(products)
    ]
    products_df = make_df(spark, rows, "sku int, category string, description string")
    for sku, _, category, confidence in sorted_rows(predict_categories(products_df)):
        training_set = [
            product for n, product in enumerate(products) if n != sku and product[0]
        ]
        word_counts = Counter(
            (label, word) for label, words in training_set for word in words
        )
        class_counts = Counter(label for label, _ in training_set)
        scores = {}
        for label, class_count in class_counts.items():
            prior = class_count / len(training_set)
            factors = (
                1 + word_counts[label, word] / (SMOOTHING * prior)
                for word in products[sku][1]
            )
            scores[label] = prior * math.prod(factors)
        assert scores[category] == pytest.approx(max(scores.values()))
        assert confidence == pytest.approx(scores[category] / sum(scores.values()))


def test_segments_converge_to_compact_clusters(spark, sample_dir):
    products_pdf = sku_pricing_segments(spark, sample_dir).toPandas()
    volume = products_pdf.total_quantity.astype(float)
    features = np.c_[
        np.log(products_pdf.mean_price), np.log(volume), products_pdf.price_floor_ratio
    ]
    features, labels = (features - features.mean(0)) / features.std(
        0
    ), products_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(distances.argmin(1) == labels) >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_identical_products_share_a_segment(spark, folder_with):
    lines = [make_order_line(sku, "2022-01-01", 2, 7) for sku in "abc" * 20 + "d" * 19]
    segments_df = sku_pricing_segments(spark, folder_with(order_lines=lines))
    assert sorted_rows(segments_df) == [(sku, 3.5, 40, 1, 0) for sku in "abc"]


def test_recommendation_maximizes_margin_on_known_demand_curve(spark, folder_with):
    days = [date(2022, 5, 1) - timedelta(days_ago) for days_ago in range(170)]
    prices = dict(zip(days, [10, 5] * 85, strict=True))
    data_dir = folder_with(
        order_lines=[
            make_order_line("a", day, 1000 / price**2, 1000 / price)
            for day, price in prices.items()
        ],
        promo_calendar=[
            make_promotion("a", day) for day, price in prices.items() if price == 5
        ],
        cost_changes=[make_cost_change("a", "2022-01-01", "5.1")],
    )
    [recommendation] = price_recommendation(spark, data_dir).collect()
    assert recommendation.elasticity == pytest.approx(-2, abs=0.01)
    assert (recommendation.current_price, recommendation.decided_by) == (
        10,
        "margin_peak",
    )
    assert float(recommendation.recommended_price) == pytest.approx(10.2, abs=0.02)
    assert recommendation.weekly_units == pytest.approx(70, rel=0.01)
    assert recommendation.expected_margin_gain > 0


def test_pricing_rules_apply_in_precedence_order(spark):
    cases = {
        "inelastic": ((-0.5, 5, [], 0), (11, "max_step")),
        "near rival": ((-2, 6, [10], 0), (10.5, "competitor")),
        "searched": ((-2, 6, [10, 12], 1), (10, "competitor")),
        "key": ((-2, 6, [10, 12], 0), (10, "competitor")),
        "wrong link": ((-2, 5, [1], 1), (10, "margin_peak")),
        "rival below cost": ((-2, 9, [8], 1), (9.45, "min_markup")),
        "tenfold cost": ((-2, 60, None, 0), (10, "no_cost")),
        "uncosted": ((-2, None, None, 0), (10, "no_cost")),
    }
    rows = [
        (
            sku,
            "any",
            Decimal(10),
            "recent",
            100.0,
            elasticity,
            unit_cost,
            competitor_prices,
            most_searched,
        )
        for sku, (
            (elasticity, unit_cost, competitor_prices, most_searched),
            _,
        ) in cases.items()
    ]
    schema = """sku string, customer_cluster string, current_price decimal(28,2),
        price_basis string, weekly_units double, elasticity double, unit_cost decimal(18,4),
        competitor_prices array<decimal(18,2)>, most_searched int"""
    offers_df = make_df(spark, rows, schema).withColumn(
        "is_nbo", (col("sku") == "key").cast("int")
    )
    recommendations_df = recommend_prices(offers_df, PricingRules(max_step=0.1))
    expected = sorted((sku, *outcome) for sku, (_, outcome) in cases.items())
    assert (
        simplified_rows(recommendations_df, "sku", "recommended_price", "decided_by")
        == expected
    )


def test_key_assortment_flag_uses_latest_home_facility_stock_row_in_lookback_window(
    spark,
):
    rows = [
        ("marked", date(2022, 4, 18), "LIMA", "NBO"),
        ("marked", date(2022, 5, 2), "LIMA", None),
        ("unmarked", date(2022, 4, 30), "LIMA", "NBO"),
        ("unmarked", date(2022, 5, 1), "LIMA", None),
        ("stale", date(2022, 4, 17), "LIMA", "NBO"),
        ("elsewhere", date(2022, 5, 1), "TRUJILLO", "NBO"),
    ]
    stock_df = make_df(
        spark, rows, "sku string, calendar_date date, facility string, nbo string"
    )
    assert sorted_rows(get_key_assortment_flags(stock_df, Settings())) == [
        ("marked", 1),
        ("unmarked", 0),
    ]


def test_products_without_recent_non_promo_sales_use_fallback_price(spark, folder_with):
    sales = [
        ("old", "2022-01-05", 7),
        ("old", "2022-02-05", "0.91"),
        ("old", "2022-04-20", 5),
    ]
    sales += [("declared", "2022-04-20", 8), ("bare", "2022-04-20", 6)]
    regular_prices = {"old": 9, "declared": 10, "bare": None}
    data_dir = folder_with(
        order_lines=[make_order_line(sku, day, 1, price) for sku, day, price in sales],
        promo_calendar=[
            make_promotion(sku, "2022-04-20", price)
            for sku, price in regular_prices.items()
        ],
        cost_changes=[make_cost_change("old", "2022-01-01", "0.9")],
    )
    recommendations_df = price_recommendation(spark, data_dir)
    assert simplified_rows(
        recommendations_df, "sku", "price_basis", "current_price", "recommended_price"
    ) == [
        ("bare", "last_promoted", 6, 6),
        ("declared", "declared_regular", 10, 10),
        ("old", "last_unpromoted", 0.91, 0.95),
    ]


def test_recommendations_cover_all_sample_offers_and_satisfy_pricing_rules(
    spark, sample_dir
):
    sources = Sources.from_folder(spark, sample_dir)
    sales_df = with_customer_cluster(
        filter_shelf_lines(sources.order_lines, Settings()), sources.leader_tiers
    )
    recommendations = price_recommendation(spark, sample_dir).collect()
    offers_df = sales_df.select("sku", "customer_cluster").distinct()
    assert sorted(row[:2] for row in recommendations) == sorted_rows(offers_df)
    for row in recommendations:
        assert abs(row.recommended_price - row.current_price) <= row.current_price / 20
        if row.decided_by != "max_step" and row.unit_cost:
            assert row.recommended_price >= row.unit_cost * Decimal("1.05")
        if row.decided_by not in ("max_step", "min_markup") and row.competitor_price:
            premium = 1 if row.most_searched or row.is_nbo else Decimal("1.05")
            assert row.recommended_price <= row.competitor_price * premium


def test_demand_model_beats_zero_elasticity_baseline_on_held_out_weeks(
    spark, sample_dir
):
    """Score the promo vs. non-promo sales split over the next four weeks by log-likelihood."""
    sources = Sources.from_folder(spark, sample_dir)
    settings = Settings(date(2022, 4, 3))
    in_holdout = col("order_day").between(date(2022, 4, 4), date(2022, 5, 1))
    calendar_df = get_promoted_days(sources.promo_calendar, settings)
    calendar_df = calendar_df.withColumnRenamed("promo_day", "order_day").where(
        in_holdout
    )
    lines_df = filter_shelf_lines(sources.order_lines, settings).where(in_holdout)
    is_promoted = isnotnull("campaign")
    offers_pdf = (
        with_customer_cluster(lines_df, sources.leader_tiers)
        .join(calendar_df, ["sku", "order_day"], "left")
        .groupBy("sku", "customer_cluster")
        .agg(
            count_if(is_promoted).alias("on_offer"),
            count_if(~is_promoted).alias("plain"),
            avg(when(is_promoted, col("gross_value") / col("quantity"))).alias(
                "offer_price"
            ),
        )
        .join(
            calendar_df.groupBy("sku").agg(count("*").alias("days")).where("days < 28"),
            "sku",
        )
        .join(demand_models(sources, settings), ["sku", "customer_cluster"])
        .withColumn("depth", (col("offer_price") / col("current_price")).cast("double"))
        .toPandas()
    )

    def log_likelihood(lift) -> float:
        promo_share = (
            offers_pdf.days * lift / (offers_pdf.days * lift + 28 - offers_pdf.days)
        )
        return (
            offers_pdf.on_offer * np.log(promo_share)
            + offers_pdf.plain * np.log(1 - promo_share)
        ).sum()

    price_ratio = offers_pdf.depth.fillna(offers_pdf.depth.median())
    assert log_likelihood(price_ratio**offers_pdf.elasticity) > log_likelihood(1) + 5


def test_cannibalization_recovers_simulated_losses(spark, folder_with):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(80)]
    promo_days = days[40:45]
    post_promo_days = days[45:48]
    lines = []
    for order_id, day in enumerate(days):
        quantities = {"promoted": 10, "sibling": 8, "stranger": 5, "twin pack": 3}
        if day in promo_days:
            quantities |= {"promoted": 30, "sibling": 4, "stranger": 1, "twin pack": 2}
        if day in post_promo_days:
            quantities["promoted"] = 5
        lines += [
            make_order_line(sku, day, quantity, 1, order_id=order_id)
            for sku, quantity in quantities.items()
        ]
    families = {
        "promoted": "Milk",
        "sibling": "Milk",
        "twin pack": "Milk",
        "stranger": "Soap",
    }
    data_dir = folder_with(
        order_lines=lines,
        promo_calendar=[make_promotion("promoted", day) for day in promo_days],
        product_master=[
            {"sku": sku, "product_family": name} for sku, name in families.items()
        ],
        pack_components=[make_pack_component("twin pack", "promoted", 2)],
    )
    [effect] = promo_cannibalization(spark, data_dir).collect()
    assert (effect.promo_quantity, effect.extra_quantity) == (150, 100)
    cannibalized = (
        effect.taken_from_family,
        effect.taken_from_packs,
        effect.taken_from_later_weeks,
    )
    assert cannibalized == (20, 10, 15)
    assert (effect.net_extra_quantity, effect.cannibalized_share) == (55, 0.45)


def test_promo_period_uplift_is_attributed_to_campaigns_by_day(spark, folder_with):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(80)]
    quantities = (
        {day: 10 for day in days} | dict.fromkeys(days[41:45], 100) | {days[45]: 4}
    )
    data_dir = folder_with(
        order_lines=[
            make_order_line("a", day, quantity, 1)
            for day, quantity in quantities.items()
        ],
        promo_calendar=[
            make_promotion("a", days[40 + n], campaign=c) for n, c in enumerate("XYYYY")
        ],
    )
    columns = ("campaign", "promo_quantity", "extra_quantity", "taken_from_later_weeks")
    uplift_df = campaign_net_uplift(spark, data_dir)
    assert sorted_rows(uplift_df, *columns) == [("X", 10, 0, 0), ("Y", 400, 360, 6)]


def test_confidence_intervals_cover_true_effect_in_noisy_sales(spark, folder_with):
    rng = np.random.default_rng(1)
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(50)]
    means = [20] * 30 + [50] * 5 + [15] * 4 + [20] * 11
    skus = [str(n) for n in range(200)]
    data_dir = folder_with(
        order_lines=[
            make_order_line(sku, day, rng.poisson(mean), 1, order_id=day.toordinal())
            for sku in skus
            for day, mean in zip(days, means, strict=True)
        ],
        promo_calendar=[
            make_promotion(sku, day) for sku in skus for day in days[30:35]
        ],
    )
    effects = promo_cannibalization(spark, data_dir).collect()
    abs_z_scores = [
        abs(row.net_extra_quantity - 130) / row.standard_error for row in effects
    ]
    assert 0.9 <= np.mean(np.less(abs_z_scores, 2)) <= 0.99
    [campaign] = campaign_net_uplift(spark, data_dir).collect()
    assert (
        abs(campaign.net_extra_quantity - 200 * 130)
        < 3 * campaign.standard_error
        < 2000
    )


def test_store_promotions_cannibalize_related_and_future_sales(spark, sample_dir):
    totals = (
        store_campaign_net_uplift(spark, sample_dir).toPandas().sum(numeric_only=True)
    )
    assert 0.05 < totals.taken_from_family / totals.extra_quantity < 0.5
    assert 0 < totals.taken_from_packs / totals.extra_quantity < 0.3
    assert 0.05 < totals.taken_from_later_weeks / totals.extra_quantity < 0.35


def test_cannibalization_shares_are_recovered_from_store_sales_with_noise_and_trend(
    spark, folder_with
):
    rng = np.random.default_rng(2)
    days = [date(2021, 11, 1) + timedelta(offset) for offset in range(180)]
    traffic_index = np.linspace(1, 1.6, 180) * np.resize(
        [0.8, 0.8, 0.9, 1, 1.1, 1.4, 1], 180
    )
    sales, calendar, products, packs = [], [], [], []
    for brand_id, start in enumerate(range(30, 160, 2)):
        # Of the 40-unit daily uplift, 30% comes from a same-family SKU, 20% from a twin pack and 25% from later sales.
        means = {
            "own": np.full(180, 20),
            "sibling": np.full(180, 30),
            "twin": np.full(180, 10),
        }
        for role, delta in {"own": 40, "sibling": -12, "twin": -4}.items():
            means[role][start : start + 5] += delta
        means["own"][start + 5 : start + 10] -= 10
        calendar += [
            make_promotion(f"own {brand_id}", day) for day in days[start : start + 5]
        ]
        packs.append(make_pack_component(f"twin {brand_id}", f"own {brand_id}", 2, 0))
        for role, mean in means.items():
            sku = f"{role} {brand_id}"
            products.append(
                {"sku": sku, "product_family": "Milk", "brand": str(brand_id)}
            )
            daily_quantities = zip(
                days, rng.poisson(mean * traffic_index).tolist(), strict=True
            )
            sales += [
                {"store_id": 1, "sale_day": day, "sku": sku, "quantity": n}
                for day, n in daily_quantities
            ]
    data_dir = folder_with(
        store_sales=sales,
        promo_calendar=calendar,
        product_master=products,
        pack_components=packs,
    )
    [campaign] = store_campaign_net_uplift(spark, data_dir).collect()
    cannibalized = [
        campaign.taken_from_family,
        campaign.taken_from_packs,
        campaign.taken_from_later_weeks,
    ]
    assert campaign.extra_quantity == pytest.approx(65 * 5 * 40 * 1.32, rel=0.04)
    assert np.divide(cannibalized, campaign.extra_quantity) == pytest.approx(
        [0.3, 0.2, 0.25], abs=0.04
    )


def test_campaign_pooling_excludes_promo_periods_without_baseline(spark):
    promo_periods = [
        ("Sale", Decimal(9), 4.0, 2.0, 0.0, 1.0, 3.0),
        ("Sale", Decimal(9), 4.0, -1.0, 0.0, 0.0, 4.0),
        ("Sale", Decimal(9), None, 0.0, 0.0, 0.0, None),
        ("Noise", Decimal(1), 1.0, 9.0, 0.0, 0.0, 20.0),
    ]
    schema = """campaign string, promo_quantity decimal(28,3), extra_quantity double,
        taken_from_family double, taken_from_packs double, taken_from_later_weeks double,
        standard_error double"""
    pooled_df = pool_effects_by_campaign(make_df(spark, promo_periods, schema))
    columns = (
        "measured_spells",
        "net_extra_quantity",
        "standard_error",
        "cannibalized_share",
    )
    assert sorted_rows(pooled_df, *columns) == [(1, -8, 20, None), (2, 6, 5, 0.25)]
