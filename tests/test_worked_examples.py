"""Boundary-case tests for analytical operators, using small inputs and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from starcube.model import Warehouse
from starcube.operators import assortment, feed_quality, history, root_cause, trends
from starcube.operators.cleaning import get_accepted_sales, validate_records
from tests.building import make_feed_record, make_input_table, make_star
from tests.comparing import collect_sorted_rows


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def test_moving_totals_exclude_sales_after_7_and_28_days(spark):
    sales = [(0, "a", 100), (6, "b", 10), (7, "b", -1), (28, "b", 5)]
    facts = [
        {"day": day(n), "article": article, "profit": profit}
        for n, article, profit in sales
    ]
    moving_totals = [
        row[2:]
        for row in collect_sorted_rows(trends.moving_totals(make_star(spark, facts)))
    ]
    assert len(moving_totals) == 29
    assert [moving_totals[n] for n in (1, 6, 7, 27, 28)] == [
        (0, 100, 100, 1),
        (10, 110, 110, 2),
        (-1, 9, 109, 2),
        (0, 0, 109, 2),
        (5, 5, 14, 1),
    ]


def test_period_comparison_is_null_when_prior_month_is_missing(spark):
    profit_by_month = {
        (2022, 1): -10,
        (2022, 3): 0,
        (2022, 12): 4,
        (2023, 1): 5,
        (2023, 3): 7,
    }
    facts = [
        {"day": date(*month, 9), "profit": profit}
        for month, profit in profit_by_month.items()
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(trends.compare_periods(make_star(spark, facts)))
    ] == [
        (2022, 1, -10, -10, None, None, None),
        (2022, 3, 0, -10, None, None, None),
        (2022, 12, 4, -6, None, None, None),
        (2023, 1, 5, 5, 4, -10, 1.5),
        (2023, 3, 7, 12, None, 0, None),
    ]


def test_like_for_like_excludes_shops_with_missing_quarter_or_region_change(spark):
    quarters = [
        date(year, month, 1) for year in (2022, 2023) for month in (1, 4, 7, 10)
    ]
    facts = [{"shop": "steady", "day": d, "profit": d.year - 2020} for d in quarters]
    facts += [{"shop": "paused", "day": d} for d in quarters[:2] + quarters[3:]]
    facts += [{"shop": "moved", "region": str(d.year), "day": d} for d in quarters]
    growth_df = trends.compute_like_for_like_growth(make_star(spark, facts))
    assert collect_sorted_rows(growth_df) == [("L", "R", 2023, 1, 12, 8, 0.5)]


def test_profit_change_splits_into_volume_rate_and_range_effects(spark):
    sales = [("kept", 2022, 10, 20), ("kept", 2023, 15, 45), ("dropped", 2022, 1, 7)]
    sales += [
        ("returned", 2022, 2, 4),
        ("returned", 2023, -1, -2),
        ("kept", 2025, 1, 1),
    ]
    facts = [
        dict(article=a, day=date(y, 1, 1), salesunit=n, profit=p)
        for a, y, n, p in sales
    ]
    bridge_df = trends.compute_price_volume_bridge(make_star(spark, facts))
    assert collect_sorted_rows(bridge_df) == [("C", 2023, 31, 43, 10, 15, -13)]


def test_sales_gap_requires_14_inactive_days(spark):
    active_days = {"a": [0, 14, 29, 43], "b": [29], "c": [30]}
    facts = [
        {"shop": shop, "day": day(n)}
        for shop, days in active_days.items()
        for n in days
    ]
    assert collect_sorted_rows(trends.shop_sales_gaps(make_star(spark, facts))) == [
        ("a", day(15), day(28), 14, False),
        ("b", day(30), day(43), 14, True),
    ]


def test_outlier_requires_deviation_above_five_mads_and_at_least_20_days(spark):
    baseline = [9] * 9 + [11] * 9
    units_by_shop = {
        "a": [16, 5, *baseline],
        "young": [99, *baseline],
        "constant": [99, *[10] * 19],
    }
    facts = [
        {"shop": shop, "day": day(n), "salesunit": units}
        for shop, daily_units in units_by_shop.items()
        for n, units in enumerate(daily_units)
    ]
    outliers_df = trends.find_daily_sales_outliers(make_star(spark, facts))
    assert collect_sorted_rows(outliers_df) == [("a", day(0), 16, 10, 1, 6)]


def test_abc_class_changes_at_exactly_80_and_95_percent(spark):
    profits = {"b": 40, "a": 40, "c": 15, "d": 5, "e": 0, "f": -3}
    facts = [
        {"article": article, "profit": profit} for article, profit in profits.items()
    ]
    assert collect_sorted_rows(
        assortment.abc_classification(make_star(spark, facts))
    ) == [
        ("a", 40, 1, 0.4, "A"),
        ("b", 40, 2, 0.8, "A"),
        ("c", 15, 3, 0.95, "B"),
        ("d", 5, 4, 1.0, "C"),
        ("e", 0, None, None, "C"),
        ("f", -3, None, None, "C"),
    ]


def test_tied_siblings_have_equal_rank_and_zero_parent_total_gives_null_share(spark):
    sales = [("C", "x", 4), ("C", "y", 4), ("C", "z", 2), ("D", "x", 3), ("D", "y", -3)]
    facts = [
        dict(category=c, family=family, profit=profit) for c, family, profit in sales
    ]
    hierarchy_df = assortment.hierarchy_share_of_parent(make_star(spark, facts)).where(
        "depth <= 2"
    )
    assert collect_sorted_rows(
        hierarchy_df.select("category", "family", "share_of_parent", "sibling_rank")
    ) == [
        ("C", "x", 0.4, 1),
        ("C", "y", 0.4, 1),
        ("C", "z", 0.2, 3),
        ("C", None, 1.0, 1),
        ("D", "x", None, 1),
        ("D", "y", None, 2),
        ("D", None, 0.0, 2),
    ]


def test_article_is_dormant_after_90_days_regardless_of_returns(spark, chain_catalogue):
    sales = [
        ("Radio A", 0, 1),
        ("Radio;B", 1, 1),
        ("Radio A", 90, -1),
        ("Kocher C", 5, -1),
    ]
    facts = [
        dict(article=article, day=day(n), salesunit=units)
        for article, n, units in sales
    ]
    dormant_df = assortment.dormant_articles(
        make_star(spark, facts), chain_catalogue.articles
    )
    assert collect_sorted_rows(dormant_df) == [
        ("Kocher C", "Haushalt", 16, None, None, 0),
        ("Radio A", "Elektronik", 20, day(0), 90, 1),
    ]


def test_cohort_age_is_measured_in_calendar_quarters(spark):
    sales = [
        ("a", -1, 2),
        ("a", 0, 3),
        ("b", -92, 1),
        ("b", 0, -1),
        ("b", 181, 4),
        ("c", -200, -1),
    ]
    facts = [
        dict(article=article, day=day(n), salesunit=units)
        for article, n, units in sales
    ]
    assert collect_sorted_rows(
        assortment.article_launch_cohorts(make_star(spark, facts))
    ) == [
        (date(2022, 10, 1), 0, 2, 2, 1.0, 3, 2),
        (date(2022, 10, 1), 1, 2, 1, 0.5, 3, 1),
        (date(2022, 10, 1), 3, 2, 1, 0.5, 4, 1),
    ]


def test_drill_down_follows_largest_change_and_prefers_location_on_ties(spark):
    facts = [
        {"shop": "a", "category": "C", "day": day(-1), "profit": 9},
        {"shop": "a", "category": "D", "profit": 2},
        {"shop": "b", "category": "D", "profit": 6},
        {"shop": "b", "category": "D", "day": day(-400), "profit": 99},
    ]
    steps_df = root_cause.explain_change_by_drilling(make_star(spark, facts))
    expected_path = [
        "category C",
        "region R",
        "state S",
        "shop a",
        "family F",
        "class K",
        "article article",
    ]
    assert collect_sorted_rows(steps_df) == [
        ("L", n, *step.split(), -9) for n, step in enumerate(expected_path, start=1)
    ]


def test_restatement_reassigns_only_members_in_current_catalogue(
    spark, chain_catalogue
):
    table_rows = {
        "productdim": [
            (1, "Alt", "F", "K", 1, "Radio A"),
            (2, "Alt", "F", "K", 1, "gone"),
        ],
        "locationdim": [(1, "Deutschland", "Mitte", "Berlin", "Shop Berlin")],
        "timedim": [(1, day(0), 1, 2023, 1)],
        "salesfact": [(1, 1, 1, 1, Decimal(5)), (2, 1, 1, 1, Decimal(2))],
    }
    warehouse = Warehouse(
        **{
            name: make_input_table(spark, name, rows)
            for name, rows in table_rows.items()
        }
    )
    catalogue_dfs = chain_catalogue.shops, chain_catalogue.articles
    assert collect_sorted_rows(
        history.restate_by_current_hierarchy(warehouse, *catalogue_dfs).drop(
            "land", "year"
        )
    ) == [
        ("Mitte", "Alt", 7, 0, -7),
        ("Ost", "Alt", 0, 2, 2),
        ("Ost", "Elektronik", 0, 5, 5),
    ]


def test_return_matches_latest_sale_as_of_return_date_with_highest_row_id(
    spark, chain_catalogue
):
    sales = [
        (1, 5, 1),
        (2, 5, 1),
        (3, 2, 1),
        (4, 9, 1),
        (5, 1, -1),
        (6, 5, -1),
        (7, 8, -1),
    ]
    rows = [
        make_feed_record(i, date_raw=f"{n}.1.2024", units_raw=str(units))
        for i, n, units in sales
    ]
    accepted_df = get_accepted_sales(
        make_input_table(spark, "feed_rows", rows), chain_catalogue
    )
    matches_df = feed_quality.match_returns_to_sales(accepted_df).drop(
        "shop", "article", "day"
    )
    assert collect_sorted_rows(matches_df) == [(5, None, None), (6, 2, 0), (7, 2, 3)]


def test_batch_reconciliation_counts_resent_and_missing_lines(spark, chain_catalogue):
    rows = [
        make_feed_record(1, line_no=2),
        make_feed_record(2, line_no=5),
        make_feed_record(3, line_no=0),
    ]
    rows.append(
        make_feed_record(4, line_no=2, units_raw="x", received_at=datetime(2024, 1, 3))
    )
    validated_df = validate_records(
        make_input_table(spark, "feed_rows", rows), chain_catalogue
    )
    assert collect_sorted_rows(feed_quality.reconcile_batches(validated_df)) == [
        (1, 4, 1, 3, 3, 1, 3, 60, datetime(2024, 1, 1), datetime(2024, 1, 3))
    ]


def test_lateness_bucket_changes_after_0_and_7_days(spark, chain_catalogue):
    raw_dates = ["9.3.2024", "8.3.2024", "7.3.2024", "1.3.2024", "29.2.2024"]
    received_at = datetime(2024, 3, 8, 23, 59)
    rows = [
        make_feed_record(n, date_raw=raw_date, received_at=received_at)
        for n, raw_date in enumerate(raw_dates)
    ]
    accepted_df = get_accepted_sales(
        make_input_table(spark, "feed_rows", rows), chain_catalogue
    )
    profile_df = feed_quality.profile_late_arrivals(accepted_df)
    assert collect_sorted_rows(profile_df) == [("Shop Berlin", 5, 1, 1, 2, 1, 8, 20)]


def test_only_unsplittable_dates_misalign_positional_load(spark, chain_catalogue):
    raw_dates = [
        "31.02.2024",
        "5.1.24",
        "1.1.2024",
        "2024-01-05",
        "1.1.2024",
        "1.Jan.2024",
        "x.1.2024",
    ]
    rows = [
        make_feed_record(n, line_no=n, date_raw=raw_date)
        for n, raw_date in enumerate(raw_dates, start=1)
    ]
    validated_df = validate_records(
        make_input_table(spark, "feed_rows", rows), chain_catalogue
    )
    assert collect_sorted_rows(
        feed_quality.compute_misalignment_impact(validated_df)
    ) == [(1, 4, 2, 1, 20)]
