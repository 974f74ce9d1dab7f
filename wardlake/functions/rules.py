"""Hospital business rules: category mappings and bucket thresholds. The first matching rule applies."""

from collections.abc import Sequence
from operator import le, lt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.labels import Band, bucketize, classify_by_keyword, map_values
from wardlake.functions.text import strip_and_lower, tidy_upper

OTHER = "OTHER"
UNKNOWN = "UNKNOWN"

# Stock is at risk when it expires in fewer days than this.
EXPIRY_WARNING_DAYS = 30

# Gender codes that pass through unchanged.
GENDERS = ("M", "F")

# Triage colours by numeric level, and by the text labels that staff enter instead of a number.
TRIAGE_BY_LEVEL = {"1": "RED", "2": "ORANGE", "3": "YELLOW", "4": "GREEN", "5": "BLUE"}
TRIAGE_BY_LABEL = {
    "red": "RED",
    "orange": "ORANGE",
    "yellow": "YELLOW",
    "green": "GREEN",
    "blue": "BLUE",
    "critical": "RED",
    "urgent": "ORANGE",
    "semi-urgent": "YELLOW",
    "non-urgent": "GREEN",
}

# Lab result values that are used directly as categories.
RESULT_CATEGORIES = (
    "NORMAL",
    "ABNORMAL",
    "CRITICAL",
    "PENDING",
    "POSITIVE",
    "NEGATIVE",
)

# Maps pharmacy drug classes to reporting categories.
DRUG_CATEGORIES = {
    "analgesic": "PAIN_RELIEF",
    "antibiotic": "ANTIBIOTIC",
    "antidiabetic": "DIABETES",
    "antihypertensive": "BLOOD_PRESSURE",
    "antidepressant": "MENTAL_HEALTH",
    "vitamin": "SUPPLEMENT",
}

# Keywords used to derive the ward type from the ward name.
WARD_KEYWORDS = {
    "ICU": ("icu", "intensive", "critical"),
    "SURGICAL": ("surgical", "surgery"),
    "MEDICAL": ("medical", "medicine"),
    "PEDIATRIC": ("pediatric", "children", "child"),
    "MATERNITY": ("maternity", "obgyn", "labor"),
    "EMERGENCY": ("emergency", "er", "a&e"),
}

# Keywords used to derive the lab test type from the test name.
TEST_KEYWORDS = {
    "BLOOD_TEST": ("blood", "cbc", "hemoglobin"),
    "URINE_TEST": ("urine", "urinalysis"),
    "IMAGING": ("x-ray", "xray", "radiography"),
    "ADVANCED_IMAGING": ("mri", "ct", "scan"),
    "MICROBIOLOGY": ("culture", "microbiology"),
}

# Bucket thresholds for age (years), capacity (beds), stay (days), turnaround (hours) and stock (% of reorder level).
AGE_BANDS = (
    (lt, 18, "0-18"),
    (lt, 30, "19-30"),
    (lt, 45, "31-45"),
    (lt, 60, "46-60"),
    (lt, 75, "61-75"),
    (lt, 100, "75+"),
)
CAPACITY_BANDS = ((le, 10, "SMALL"), (le, 30, "MEDIUM"))
STAY_BANDS = (
    (lt, 1, "LESS_THAN_1_DAY"),
    (le, 3, "1-3_DAYS"),
    (le, 7, "4-7_DAYS"),
    (le, 14, "8-14_DAYS"),
)
TURNAROUND_BANDS = (
    (lt, 0, "PENDING"),
    (le, 1, "UNDER_1_HOUR"),
    (le, 4, "1-4_HOURS"),
    (le, 12, "4-12_HOURS"),
    (le, 24, "12-24_HOURS"),
)
STOCK_BANDS = ((lt, 50, "CRITICAL"), (lt, 80, "LOW"), (lt, 120, "NORMAL"))


def _allowed_or_other(value: Column, allowed_values: Sequence[str]) -> Column:
    return map_values(value, dict(zip(allowed_values, allowed_values)), OTHER)


def gender(text: Column) -> Column:
    """Normalise gender to M or F, ignoring case and padding. All other values, including `male` and null, are OTHER."""
    return _allowed_or_other(tidy_upper(text), GENDERS)


def triage_level(level: Column, accept_words: bool = False) -> Column:
    """Map a triage level such as `3` or `3.0` to a colour. With `accept_words`, also map colour and urgency labels."""
    text = level.cast("string")
    colour_by_level = TRIAGE_BY_LEVEL | {
        f"{digit}.0": colour for digit, colour in TRIAGE_BY_LEVEL.items()
    }
    if accept_words:
        return map_values(
            strip_and_lower(text), colour_by_level | TRIAGE_BY_LABEL, UNKNOWN
        )
    return map_values(text, colour_by_level, UNKNOWN)


def result_category(result: Column) -> Column:
    """Categorise an already trimmed lab result. Numbers, free text and nulls map to OTHER."""
    return _allowed_or_other(F.upper(result), RESULT_CATEGORIES)


def drug_category(category: Column) -> Column:
    """Map a drug class to its reporting category."""
    return map_values(strip_and_lower(category), DRUG_CATEGORIES, OTHER)


def ward_type(name: Column, whole_words: bool = False) -> Column:
    """Classify a ward by name. Without `whole_words`, `Dermatology` is EMERGENCY because it contains `er`."""
    return classify_by_keyword(name, WARD_KEYWORDS, "GENERAL", whole_words)


def lab_test_type(name: Column, whole_words: bool = False) -> Column:
    """Classify a lab test by name. Without `whole_words`, `Lactate` is ADVANCED_IMAGING because it contains `ct`."""
    return classify_by_keyword(name, TEST_KEYWORDS, OTHER, whole_words)


def age_group(age: Column, bands: Sequence[Band] = AGE_BANDS) -> Column:
    """Bucket an age. The default upper bounds are exclusive, so 18 maps to `19-30` and 100 or over maps to null."""
    return bucketize(age, bands, None)


def capacity_category(beds: Column) -> Column:
    """Bucket a ward by bed count."""
    return bucketize(beds, CAPACITY_BANDS, "LARGE")


def stay_category(days: Column) -> Column:
    """Bucket a length of stay in days."""
    return bucketize(days, STAY_BANDS, "OVER_14_DAYS")


def turnaround_category(hours: Column) -> Column:
    """Bucket a lab turnaround time. Negative hours are the sentinel for a missing timestamp and map to PENDING."""
    return bucketize(hours, TURNAROUND_BANDS, "OVER_24_HOURS")


def stock_level_category(percentage: Column) -> Column:
    """Bucket a stock level. Null maps to HIGH because a drug without a reorder level is never understocked."""
    return bucketize(percentage, STOCK_BANDS, "HIGH")
