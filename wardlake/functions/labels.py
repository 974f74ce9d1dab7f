"""Label values by exact lookup, keyword match or bucketing. Rules are plain data, so callers can supply their own."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[Callable[[Column, float], Column], float, str]


def case_when(cases: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition, or `default`."""
    case_expr = F.when(*cases[0])
    for condition, label in cases[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def map_values(value: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map values by exact match. Unmapped values and nulls return `default`."""
    lookup = F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))
    return F.coalesce(F.try_element_at(lookup, value), F.lit(default))


def classify_by_keyword(
    text: Column,
    keywords: Mapping[str, Sequence[str]],
    default: str,
    whole_words: bool = False,
) -> Column:
    """Return the first label with a keyword that occurs in the lowercased text, or `default`.

    Keywords match as substrings by default. With `whole_words`, a match must not be adjacent to a letter or digit.
    """
    lower_text = F.lower(text)

    def contains_any(words: Sequence[str]) -> Column:
        if not whole_words:
            return reduce(or_, map(lower_text.contains, words))
        keyword_pattern = "|".join(map(re.escape, words))
        return lower_text.rlike(
            rf"(?<![\p{{L}}\p{{Nd}}])(?:{keyword_pattern})(?![\p{{L}}\p{{Nd}}])"
        )

    return case_when(
        [(contains_any(words), label) for label, words in keywords.items()], default
    )


def bucketize(value: Column, bands: Sequence[Band], default: str | None) -> Column:
    """Return the label of the first matching `(comparison, threshold, label)` band. Nulls return `default`."""
    return case_when(
        [(compare(value, threshold), label) for compare, threshold, label in bands],
        default,
    )
