"""Standard product and province codes, and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provisio.functions.exprs import col, in_map
from provisio.params import PROVINCES

# Keyed-in product text (white space removed, upper case) -> canonical product.
# Canonical codes map to themselves, so cleaning twice changes nothing.
PRODUCT_SYNONYMS = {
    "MORTGAGE": "MORTGAGE", "MORT": "MORTGAGE", "MTG": "MORTGAGE",
    "CREDITCARD": "CREDIT_CARD", "CC": "CREDIT_CARD", "CARD": "CREDIT_CARD", "CREDIT_CARD": "CREDIT_CARD",
    "AUTO": "AUTO_LOAN", "AUTOLOAN": "AUTO_LOAN", "CAR": "AUTO_LOAN", "VEHICLE": "AUTO_LOAN", "AUTO_LOAN": "AUTO_LOAN",
    "PERSONAL": "PERSONAL_LOAN", "PERSONALLOAN": "PERSONAL_LOAN", "PERS": "PERSONAL_LOAN", "PL": "PERSONAL_LOAN",
    "PERSONAL_LOAN": "PERSONAL_LOAN",
    "HELOC": "HELOC", "LOC": "HELOC", "LINEOFCREDIT": "HELOC",
}

# Display labels for codes.
STAGE_LABELS = {1: "Stage 1 - Performing", 2: "Stage 2 - Underperforming", 3: "Stage 3 - Non-performing"}
PRODUCT_LABELS = {
    "MORTGAGE": "Residential Mortgage", "HELOC": "Home Equity Line of Credit", "AUTO_LOAN": "Auto Loan",
    "CREDIT_CARD": "Credit Card", "PERSONAL_LOAN": "Personal Loan", "OTHER": "Other",
}
RISK_TIER_LABELS = {
    "SUPER_PRIME": "Super Prime (740+)", "PRIME": "Prime (680-739)", "NEAR_PRIME": "Near Prime (620-679)",
    "SUBPRIME": "Subprime (<620)", "DEFAULT": "Defaulted",
}
PROVINCE_LABELS = {
    "AB": "Alberta", "BC": "British Columbia", "MB": "Manitoba", "NB": "New Brunswick",
    "NL": "Newfoundland and Labrador", "NS": "Nova Scotia", "NT": "Northwest Territories", "NU": "Nunavut",
    "ON": "Ontario", "PE": "Prince Edward Island", "QC": "Quebec", "SK": "Saskatchewan", "YT": "Yukon",
}


def clean_product(product_type: str | Column) -> Column:
    """Canonical product: white space removed, upper-cased, synonyms mapped, else OTHER."""
    key = F.upper(F.regexp_replace(col(product_type), r"\s", ""))
    return in_map(key, PRODUCT_SYNONYMS, "OTHER")


def clean_province(province: str | Column) -> Column:
    """Upper-cased code with trailing blanks ignored; anything not a valid code (or NULL) is UNKNOWN."""
    p = F.upper(F.rtrim(col(province)))
    return F.when(p.isin(*PROVINCES), p).otherwise(F.lit("UNKNOWN"))


def label(code: Column, mapping: dict) -> Column:
    return in_map(code, mapping)
