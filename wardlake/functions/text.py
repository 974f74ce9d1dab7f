"""String cleaning and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that spreadsheets and data tools use for missing values in CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that `trim` ignores.

    Trimming by a character set is slow, so it is skipped for strings that start and end with visible ASCII.
    """
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def title_case(text: Column) -> Column:
    """Convert to title case, treating any non-letter as a word boundary: `X-Ray`, `D'Arlo`, `75Mg`.

    `initcap` only treats spaces as word boundaries. For strings with other boundaries, a temporary space is
    inserted before each word and removed after applying `initcap`.
    """
    padded = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.when(text.rlike(r"\A[\p{L} ]*+\P{L}*+\z"), F.initcap(text)).otherwise(
        F.regexp_replace(F.initcap(padded), r" (?=\p{L})", "")
    )


def tidy_title(text: Column) -> Column:
    """Trim and convert to title case. Most names are already normalised, and checking costs far less than converting."""
    is_normalized = text.rlike(r"\A(?:[A-Z][a-z]*+(?:[ -@]++|\z))*+(?<! )\z")
    return F.when(is_normalized, text).otherwise(
        title_case(F.btrim(text, F.lit(WHITESPACE)))
    )


def tidy_upper(text: Column) -> Column:
    """Trim whitespace and convert to uppercase."""
    return F.upper(strip(text))


def strip_and_lower(text: Column) -> Column:
    """Trim whitespace and convert to lowercase."""
    return F.lower(strip(text))


def missing_to_null(text: Column) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def base_name(path: Column) -> Column:
    """Return the last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)
