"""Column expressions that clean raw source strings into typed values. None of them raises on malformed input."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

from caudal import vocabulary as words

Cleaner = Callable[[Column], Column]

# Accepted amount formats after stripping currency symbols and spaces: 2740.50, 2740,50 and 2,740.50.
PLAIN_AMOUNT_PATTERN = r"-?(?:\d++\.?\d*+|\.\d++)"
DECIMAL_COMMA_AMOUNT_PATTERN = r"\d++,\d{1,2}"
GROUPED_AMOUNT_PATTERN = r"\d{1,3}(?:,\d{3})++(?:\.\d++)?"

# Regex for each date format token. Year 0000 is invalid.
DATE_PART_PATTERNS = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d\d", "dd": r"\d\d"}


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Unlike ``$``, ``\\z`` rejects a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(value: Column, pattern: str) -> Column:
    """Return whether the entire value matches the regex."""
    return value.rlike(anchor_pattern(pattern))


def text(raw: Column) -> Column:
    """Trim surrounding spaces and convert empty strings and null placeholders to null."""
    trimmed = trim(raw)
    return when(~upper(trimmed).isin("", *words.NULL_PLACEHOLDERS), trimmed)


def identifier(raw: Column) -> Column:
    """Clean an ID column. Hyphenated values skip the null placeholder check, since no placeholder has a hyphen."""
    return when(raw.contains("-"), trim(raw)).otherwise(text(raw))


def lower_text(raw: Column) -> Column:
    """Clean a string and convert it to lowercase."""
    return lower(text(raw))


def upper_text(raw: Column) -> Column:
    """Clean a string and convert it to uppercase."""
    return upper(text(raw))


def make_code_cleaner(valid_codes: Iterable[str], cleaner: Cleaner) -> Cleaner:
    """Build a cleaner for a categorical column. Most values are already valid codes and skip cleaning."""
    return lambda raw: when(raw.isin(*valid_codes), raw).otherwise(cleaner(raw))


def amount(raw: Column) -> Column:
    """Parse a monetary amount, rounded to cents. Return null if the format is ambiguous or the value overflows."""
    stripped = regexp_replace(raw, "[^0-9,.-]+", "")
    normalized = (
        when(matches(stripped, PLAIN_AMOUNT_PATTERN), stripped)
        .when(
            matches(stripped, DECIMAL_COMMA_AMOUNT_PATTERN),
            replace(stripped, lit(","), lit(".")),
        )
        .when(matches(stripped, GROUPED_AMOUNT_PATTERN), replace(stripped, lit(",")))
    )
    return normalized.try_cast(words.MONEY)


def calendar_date(raw: Column) -> Column:
    """Parse a date in any accepted format, returning null if it is invalid.

    The string is rearranged into ISO order and cast once. Trying each format's parser in turn would
    raise and swallow an exception for every format that doesn't match.
    """
    trimmed = trim(raw)
    day = trimmed.substr(1, 2)
    month = trimmed.substr(4, 2)
    year = trimmed.substr(7, 4)
    iso_date = when(
        matches(trimmed, _date_pattern_starting_with("yyyy")),
        replace(trimmed, lit("/"), lit("-")),
    ).when(
        matches(trimmed, _date_pattern_starting_with("dd")),
        concat_ws("-", year, month, day),
    )
    return iso_date.try_cast("date")


def parse_date_strict(raw: Column, date_format: str) -> Column:
    """Parse a date that exactly matches a format of ``yyyy``, ``MM`` and ``dd`` tokens, returning null if invalid."""
    trimmed = trim(raw)
    parts = [
        trimmed.substr(date_format.index(token) + 1, len(token))
        for token in DATE_PART_PATTERNS
    ]
    return when(
        matches(trimmed, _date_pattern(re.escape(date_format))), concat_ws("-", *parts)
    ).try_cast("date")


def phone(raw: Column) -> Column:
    """Normalize a phone number to digits, in international format when the country can be inferred."""
    cleaned = text(raw)
    digits = regexp_replace(cleaned, r"\D+", "")
    prefix = (
        when(
            cleaned.startswith("+") | digits.startswith(words.DEFAULT_CALLING_CODE), "+"
        )
        .when(
            length(digits) == words.NATIONAL_NUMBER_LENGTH,
            "+" + words.DEFAULT_CALLING_CODE,
        )
        .otherwise("")
    )
    return concat(prefix, digits)


def country(raw: Column) -> Column:
    """Normalize a known country to its two-letter code. Unknown countries are uppercased."""
    return normalize_spelling(upper_text(raw), words.COUNTRY_ALIASES)


def merchant_status(raw: Column) -> Column:
    """Normalize a merchant status to its canonical value."""
    return normalize_spelling(lower_text(raw), words.MERCHANT_STATUS_ALIASES)


def risk_level(raw: Column) -> Column:
    """Normalize a merchant risk level, returning null if the merchant is unrated."""
    return normalize_spelling(lower_text(raw), words.RISK_LEVEL_ALIASES)


def segment(raw: Column) -> Column:
    """Normalize a user segment to its canonical value."""
    return normalize_spelling(lower_text(raw), words.SEGMENT_ALIASES)


def normalize_spelling(
    value: Column, alias_map: Mapping[str | None, Sequence[str]]
) -> Column:
    """Map known aliases to their canonical values. Unknown values pass through to the validation rules."""
    lookup = {
        alias: canonical
        for canonical, aliases in alias_map.items()
        for alias in aliases
    }
    lookup_col = map_from_arrays(
        lit(list(lookup)), lit(list(lookup.values())).cast("array<string>")
    )
    return when(value.isin(*lookup), lookup_col[value]).otherwise(value)


def _date_pattern_starting_with(prefix: str) -> str:
    """Build a regex for the accepted date formats that start with ``prefix``."""
    return _date_pattern(
        "|".join(fmt for fmt in words.DATE_FORMATS if fmt.startswith(prefix))
    )


def _date_pattern(date_formats: str) -> str:
    return re.sub(
        "|".join(DATE_PART_PATTERNS),
        lambda match: DATE_PART_PATTERNS[match[0]],
        date_formats,
    )
