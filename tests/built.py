"""Small synthetic input tables with a known signal and many edge cases. All names and values are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foresift.runtime import materialize, small_table
from foresift.sources import tables
from foresift.sources.files import to_ddl

LABELLED_DAYS = 16
CUISINES = {"northern": "grain", "coastal": "fish", "alpine": "сыр"}


def _create_df(
    spark: SparkSession, table: tables.Table, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    rows = ([record.get(name) for name in table.columns] for record in records)
    return materialize(small_table(spark, rows, to_ddl(table.columns)).coalesce(2))


def make_leads_and_events(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build leads whose target correlates with contacts and favourites, and leaks through post-cutoff events.

    The data is skewed: one day has a third of the leads and one lead has a third of the events.
    Most counter columns are entirely null.
    """
    rng, leads, events = np.random.default_rng(1), [], []
    for i, lead_id in enumerate(["", 'ünï,"code"', *(f"lead{n}" for n in range(718))]):
        day = i // 3 % (LABELLED_DAYS + 2) if i % 3 else 2
        assigned_at, target = datetime(2025, 9, 1 + day, i % 24), int(
            rng.random() < 0.3
        )
        is_labelled = day < LABELLED_DAYS
        leads.append(
            {
                "lead_id": lead_id,
                "assignment_ts": assigned_at,
                "assignment_date": assigned_at.date(),
                "channel": ["app", "App", None, "" if is_labelled else "new"][i % 4],
                "item_price_log": rng.normal(),
                "user_contacts_30d": rng.poisson(2 + 3 * target) if i % 7 else None,
                "target": target if is_labelled else None,
            }
        )
        actions = [
            ("favorite", -rng.uniform(0, 20))
            for _ in range(rng.poisson(0.5 + 1.5 * target))
        ]
        actions += [("search", -1)] * (500 if i == 5 else 0) + [
            ("favorite", 0),
            ("search", 1),
        ] * target
        events += [
            {
                "lead_id": lead_id,
                "event_type": kind,
                "event_ts": assigned_at + timedelta(offset),
            }
            for kind, offset in actions
        ]
    events += [
        {"lead_id": "lead1"},
        {"lead_id": "unknown", "event_ts": datetime(2025, 9, 1)},
        {},
    ]
    event_rows = [event | {"event_id": i} for i, event in enumerate(events)]
    return _create_df(spark, tables.LEADS, leads), _create_df(
        spark, tables.LEAD_EVENTS, event_rows + event_rows[::50]
    )


def _month_start(month_index: int) -> date:
    return date(2010 + month_index // 12, month_index % 12 + 1, 1)


def planned_spending(month_index: int) -> float:
    """Return the baseline planned budget for a month, which is higher in the second half of each year."""
    return 1_000.0 + 40 * (month_index % 12) + 800 * (month_index % 12 >= 6)


def projects(spark: SparkSession) -> DataFrame:
    """Build projects where companies 1 to 3 run 10% over budget for four years, at scales spanning about 1000x.

    Company 4 has missing months, 5 never finishes a project, 6 has a refund, 7 a single project and 8 no start date.
    """
    rng = np.random.default_rng(2)

    def make_project(company_id: int, month: int, scale: float = 1.0) -> dict:
        planned = scale * planned_spending(month)
        return {
            "project_id": f"{company_id}-{month}",
            "company_id": company_id,
            "start_date": _month_start(month),
            "end_date": _month_start(month) + timedelta(int(rng.integers(-5, 90))),
            "budget_planned": planned,
            "budget_actual": round(planned * rng.normal(1.1, 0.01), 2),
            "success_rate": rng.random() if month % 9 else None,
        }

    regular = [
        make_project(company_id, month, 32.0**company_id)
        for company_id in (1, 2, 3)
        for month in range(48)
    ]
    sparse = [make_project(4, month) for month in range(0, 40, 3)] * 2
    in_progress = [
        make_project(5, month) | {"budget_actual": None, "success_rate": None}
        for month in range(37)
    ]
    refunded = [
        make_project(6, 0) | {"budget_actual": -50.0},
        make_project(6, 25) | {"budget_planned": 0.0},
    ]
    short_history = [make_project(7, 3), make_project(8, 3) | {"start_date": None}]
    return _create_df(
        spark,
        tables.PROJECT_BUDGETS,
        regular + sparse + in_progress + refunded + short_history,
    )


def true_salary(series_id: int, month_index: int) -> float:
    """Return the noise-free salary: constant monthly growth with a December bonus."""
    return (
        10_000
        * series_id
        * 1.006**month_index
        * (1.25 if month_index % 12 == 11 else 1)
    )


def salary_reports(spark: SparkSession) -> DataFrame:
    """Build salary reports where series 1 to 3 follow :func:`true_salary` for ten years.

    Series 4 is exactly periodic, leaving nothing to fit. Series 5 is short, 6 has a gap, 7 is constant,
    8 contains a zero and 9 has no parseable date.
    """
    rng = np.random.default_rng(3)
    series = {
        key: {t: true_salary(key, t) * rng.normal(1, 0.004) for t in range(120)}
        for key in (1, 2, 3)
    }
    series |= {
        4: {t: 100.0 + t % 12 for t in range(60)},
        5: {t: 100.0 + t for t in range(59)},
        6: {t: 100.0 + t for t in range(70) if t != 30},
        7: dict.fromkeys(range(70), 100.0),
        8: {t: float(t) for t in range(70)},
    }
    superseded = [(1, " 15.01.2010 ", 1.0)]
    reported = [
        (key, f"{_month_start(t):%d.%m.%Y}", salary)
        for key, salaries in series.items()
        for t, salary in salaries.items()
    ]
    invalid = [
        (1, "01.02.2010", None),
        (2, "31.02.2010", 1.0),
        (9, "2010-01-01", 1.0),
        (9, None, 1.0),
    ]
    rows = enumerate(superseded + reported + invalid)
    columns = tables.SALARY_REPORTS.columns
    return _create_df(
        spark, tables.SALARY_REPORTS, (dict(zip(columns, (i, *row))) for i, row in rows)
    )


def make_accounts_and_profiles(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build credit applicants whose class depends on card utilization. One class has a single member.

    Some lack a label, an account row or a profile row. Two columns are perfectly collinear, one is constant,
    and most are null.
    """
    rng = np.random.default_rng(4)
    accounts = []
    profiles = []
    for prospect_id in range(400):
        utilization, active_share = rng.random(2).tolist()
        risk_level = int(np.digitize(utilization + rng.normal(0, 0.02), [0.15, 0.75]))
        accounts.append(
            {
                "prospect_id": prospect_id + 5,
                "active_share": active_share,
                "closed_share": 1 - active_share,
                "report_version": 2,
            }
        )
        profiles.append(
            {
                "prospect_id": prospect_id,
                "card_utilization": utilization if prospect_id % 40 else None,
                "monthly_income": 1e9 if prospect_id == 11 else rng.lognormal(8),
                "housing": ["owner", "Owner ", None][prospect_id % 3],
                "credit_score": 750 - 60 * risk_level,
                "approved_flag": (
                    "P9"
                    if prospect_id == 10
                    else f"P{risk_level + 1}" if prospect_id % 31 else None
                ),
            }
        )
    return _create_df(spark, tables.CREDIT_ACCOUNTS, accounts), _create_df(
        spark, tables.CREDIT_PROFILES, profiles
    )


def images(spark: SparkSession) -> DataFrame:
    """Build noisy copies of three patterns. A third of the rows duplicate one image, and one duplicate is mislabelled."""
    rng = np.random.default_rng(5)
    patterns = rng.integers(0, 17, (3, 64))
    noisy = [
        (
            n % 3,
            (patterns[n % 3] + rng.normal(0, 4, 64)).clip(0, 16) * (np.arange(64) > 1),
        )
        for n in range(120)
    ]
    samples = [*noisy, *[noisy[0]] * 60, (1, noisy[0][1]), (9, np.zeros(64))]
    records = (
        {"image_id": n, "label": label, "pixels": pixels.tolist()}
        for n, (label, pixels) in enumerate(samples)
    )
    return _create_df(spark, tables.DIGIT_IMAGES, records)


def recipes(spark: SparkSession) -> DataFrame:
    """Build recipes where the ``CUISINES`` share no ingredient except salt. The last three recipes have no terms."""
    rng = np.random.default_rng(6)
    rows = [
        (
            cuisine,
            [
                "salt",
                "SALT",
                None,
                *(f"{stem} {n}" for n in rng.choice(12, 7, replace=False)),
            ],
        )
        for cuisine, stem in list(CUISINES.items()) * 60
    ]
    rows += [
        (None, ["fish 1"]),
        ("northern", None),
        ("northern", []),
        ("empty", ["", None, "x"]),
    ]
    records = (
        {"recipe_id": n, "cuisine": cuisine, "ingredients": items}
        for n, (cuisine, items) in enumerate(rows)
    )
    return _create_df(spark, tables.RECIPES, records)


def make_offers_and_sheets(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build pharmacy offers and store price sheets.

    One product has four spellings, another is priced by only one of its two sellers, and some rows have no usable name.
    """
    offers = [
        ("east", "Мирогаптенол таб. 50 мг №20", "1 200,50 руб."),
        ("east", "МИРОГАПТЕНОЛ  таблетки 50мг 20", "по запросу"),
        ("west.ru", "Мирогаптенолл таб. 50 мг №20", "90"),
        *[
            ("west.ru", "Мирогаптенол таб 50 мг 20", price)
            for price in ("100", "0", "100", "1000")
        ],
        ("west.ru", "Сёлвин гель 30 г", "70"),
        ("east", None, "5"),
        ("west.ru", "«»", "5"),
    ]
    sheets = [
        {
            "product_name": "мирогаптенол таб 50 мг 20",
            "store_3": 110.0,
            "store_9": 130.0,
        },
        {"product_name": "Селвин гель 30 г"},
    ]
    offer_rows = (
        dict(zip(("row_id", "pharmacy", "product_name", "price_text"), (n, *offer)))
        for n, offer in enumerate(offers)
    )
    sheet_rows = (
        row | {"row_id": n, "pharmacy": "north"} for n, row in enumerate(sheets)
    )
    return _create_df(spark, tables.PHARMACY_OFFERS, offer_rows), _create_df(
        spark, tables.STORE_PRICE_SHEETS, sheet_rows
    )
