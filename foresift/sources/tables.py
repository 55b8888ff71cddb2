"""Input table definitions: file names and schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foresift.sources.files import Columns, read_table
from foresift.sources.filesystem import exists

_SUFFIXES = ("parquet", "csv", "json", "jsonl")


@dataclass(frozen=True)
class Table:
    """An input table stored in a data folder as ``<name>.parquet``, ``.csv``, ``.json`` or ``.jsonl``."""

    name: str
    columns: Columns
    csv_sep: str = ","

    def find(self, spark: SparkSession, folder: str) -> str | None:
        """Return the table's path in ``folder``, or None if it does not exist."""
        paths = (f"{folder}/{self.name}.{suffix}" for suffix in _SUFFIXES)
        return next((path for path in paths if exists(spark, path)), None)

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared schema, or raise ``FileNotFoundError``."""
        path = self.find(spark, folder)
        if path is None:
            raise FileNotFoundError(
                f"{folder} has no {self.name} table (looked for {', '.join(_SUFFIXES)})"
            )
        return read_table(spark, path, self.columns, sep=self.csv_sep)


COUNTER_DAYS = (1, 3, 7, 14, 30, 90)
COUNTER_FAMILIES = (
    "item_views",
    "item_favorites",
    "user_contacts",
    "chat_opens",
    "call_clicks",
    "leadgen_prev_assigned",
    "leadgen_prev_answered",
    "leadgen_prev_positive",
    "seller_page_views",
)
LEAD_CATEGORIES = ("channel", "item_category", "area_code")
LEAD_NUMBERS = (
    "item_price_log",
    *(f"{family}_{days}d" for family in COUNTER_FAMILIES for days in COUNTER_DAYS),
)
STORES = tuple(f"store_{number}" for number in range(3, 10))
RATINGS = (
    "data_quality",
    "automation_level",
    "analytics_capability",
    "it_infra_rating",
)

LEADS = Table(
    "leads",
    {
        "lead_id": "string",
        "user_id": "string",
        "assignment_ts": "timestamp_ntz",
        "assignment_date": "date",
        **dict.fromkeys(LEAD_CATEGORIES, "string"),
        **dict.fromkeys(LEAD_NUMBERS, "double"),
        "target": "int",
    },
)
LEAD_EVENTS = Table(
    "lead_events",
    {
        "event_id": "bigint",
        "lead_id": "string",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
        "item_price_log": "double",
        "src_slot": "double",
        "ctx_seq": "string",
    },
)
PHARMACY_OFFERS = Table(
    "pharmacy_offers",
    {
        "row_id": "bigint",
        "pharmacy": "string",
        "product_name": "string",
        "price_text": "string",
        "maker": "string",
    },
)
STORE_PRICE_SHEETS = Table(
    "store_price_sheets",
    {
        "row_id": "bigint",
        "pharmacy": "string",
        "product_name": "string",
        **dict.fromkeys(STORES, "double"),
    },
)
PROJECT_BUDGETS = Table(
    "project_budgets",
    {
        "project_id": "string",
        "company_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "department": "string",
        "category": "string",
        "budget_planned": "double",
        "budget_actual": "double",
        "success_rate": "double",
    },
)
PORTFOLIO_PROPOSALS = Table(
    "portfolio_proposals",
    {
        "proposal_id": "bigint",
        "company_id": "bigint",
        "project_name": "string",
        "investment": "double",
        "expected_revenue": "double",
        "risk_score": "int",
        "alignment_score": "int",
        "duration_months": "int",
    },
)
MATURITY_SURVEY = Table(
    "maturity_survey",
    {"company_id": "bigint", "department": "string", **dict.fromkeys(RATINGS, "int")},
)
SALARY_REPORTS = Table(
    "salary_reports",
    {
        "line_id": "bigint",
        "series_id": "bigint",
        "month_text": "string",
        "salary": "double",
    },
    csv_sep=";",
)
CREDIT_ACCOUNTS = Table(
    "credit_accounts",
    {
        "prospect_id": "bigint",
        "loans_total": "int",
        "loans_active": "int",
        "loans_closed": "int",
        "active_share": "double",
        "closed_share": "double",
        "opened_12m": "int",
        "secured_loans": "int",
        "card_loans": "int",
        "missed_payments": "int",
        "oldest_loan_months": "int",
        "newest_loan_months": "int",
        "report_version": "int",
    },
)
CREDIT_PROFILES = Table(
    "credit_profiles",
    {
        "prospect_id": "bigint",
        "delinquencies_12m": "int",
        "max_days_overdue": "int",
        "enquiries_6m": "int",
        "days_since_enquiry": "int",
        "card_utilization": "double",
        "age_years": "int",
        "monthly_income": "double",
        "yearly_income": "double",
        "months_employed": "int",
        "education": "string",
        "employment": "string",
        "housing": "string",
        "last_product": "string",
        "credit_score": "int",
        "approved_flag": "string",
    },
)
RECIPES = Table(
    "recipes",
    {"recipe_id": "bigint", "cuisine": "string", "ingredients": "array<string>"},
)
DIGIT_IMAGES = Table(
    "digit_images", {"image_id": "bigint", "pixels": "array<double>", "label": "int"}
)
DOCUMENTS = Table("documents", {"doc_id": "bigint", "text": "string"})
QUESTIONS = Table("benchmark", {"item_id": "bigint", "text": "string"})
