"""Column expressions that mask PII. Nulls are preserved so that missing values remain identifiable."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_extract, when

# Placeholders for masked values, and the prefix they all share.
MASK_PREFIX = "***"
MASKED_TEXT = "***MASKED***"
MASKED_LOCAL_PART = "***@"
MASKED_EMAIL = "***MASKED_EMAIL***"
MASKED_DIGITS = "******"
VISIBLE_DIGITS = 4


def hide_all(value: Column) -> Column:
    """Mask the entire value."""
    return when(value.isNotNull(), MASKED_TEXT)


def hide_if_from_users(record: Column) -> Column:
    """Mask the entire record unless the ``source_name`` column identifies a source other than ``users``."""
    return when(col("source_name") != "users", record).otherwise(hide_all(record))


def keep_domain(email: Column) -> Column:
    """Mask an email address, leaving only the domain visible."""
    has_domain = email.contains("@")
    domain = regexp_extract(email, "@([^@]*)", 1)
    return when(has_domain, concat(lit(MASKED_LOCAL_PART), domain)).when(
        ~has_domain, MASKED_EMAIL
    )


def keep_last_digits(phone: Column) -> Column:
    """Mask all but the last ``VISIBLE_DIGITS`` characters of a phone number. Shorter values are fully masked."""
    return concat(
        lit(MASKED_DIGITS), regexp_extract(phone, rf"(?s).{{{VISIBLE_DIGITS}}}\z", 0)
    )


# Masking functions, keyed by the names that stored policies use to reference them.
MASKS = {
    mask.__name__: mask
    for mask in (hide_all, hide_if_from_users, keep_domain, keep_last_digits)
}
