"""Declarations of the three sources: file format, per-column cleaning and validation rules.

Everything downstream is driven by these declarations.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from caudal import vocabulary as words
from caudal.functions import cleaning

DELIMITED, JSON = "delimited", "json"


@dataclass(frozen=True, eq=False)
class Source:
    """Configuration for a single data source.

    ``fields`` maps the business columns, in order and key first, to their cleaning functions. ``derived``
    defines extra columns as SQL expressions over the cleaned ones. ``rules`` maps each rejection message to
    a SQL predicate that valid records must satisfy; a predicate that evaluates to null counts as a failure.
    """

    name: str
    file_format: str
    fields: Mapping[str, cleaning.Cleaner]
    rules: Mapping[str, str]
    folder_column: str
    delimiter: str | None = None
    derived: Mapping[str, str] = field(default_factory=dict)
    active: bool = True

    @property
    def columns(self) -> list[str]:
        """The business column names in the raw input."""
        return list(self.fields)

    @property
    def typed_columns(self) -> list[str]:
        """The business column names after cleaning, including derived columns."""
        return [*self.fields, *self.derived]

    @property
    def key(self) -> str:
        """The business key column, which identifies a record across versions."""
        return self.columns[0]


def _matches_pattern_sql(column: str, pattern: str) -> str:
    return f"{column} RLIKE r'{cleaning.anchor_pattern(pattern)}'"


def _is_in_sql(column: str, allowed_values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, allowed_values))})"


# Rule messages are stored with rejected records and shown to senders verbatim.
TRANSACTIONS = Source(
    name="transactions",
    file_format=DELIMITED,
    delimiter=",",
    folder_column="transaction_date",
    fields={
        "transaction_id": cleaning.identifier,
        "user_id": cleaning.identifier,
        "merchant_id": cleaning.identifier,
        "channel": cleaning.make_code_cleaner(words.CHANNELS, cleaning.lower_text),
        "transaction_type": cleaning.make_code_cleaner(
            words.TRANSACTION_TYPES, cleaning.lower_text
        ),
        "amount": cleaning.amount,
        "currency": cleaning.make_code_cleaner(words.CURRENCIES, cleaning.upper_text),
        "transaction_date": cleaning.calendar_date,
        "status": cleaning.make_code_cleaner(
            words.TRANSACTION_STATUSES, cleaning.lower_text
        ),
        "reference_id": cleaning.identifier,
    },
    derived={"is_reverse": f"transaction_type = '{words.REVERSAL}'"},
    rules={
        "transaction_id inválido o nulo": _matches_pattern_sql(
            "transaction_id", words.TRANSACTION_ID_PATTERN
        ),
        "user_id inválido o nulo": _matches_pattern_sql(
            "user_id", words.USER_ID_PATTERN
        ),
        "merchant_id inválido o nulo": _matches_pattern_sql(
            "merchant_id", words.MERCHANT_ID_PATTERN
        ),
        "channel fuera de catálogo": _is_in_sql("channel", words.CHANNELS),
        "transaction_type fuera de catálogo": _is_in_sql(
            "transaction_type", words.TRANSACTION_TYPES
        ),
        "amount inválido": "amount > 0",
        "currency fuera de catálogo": _is_in_sql("currency", words.CURRENCIES),
        "transaction_date inválida": "transaction_date IS NOT NULL",
        "status fuera de catálogo": _is_in_sql("status", words.TRANSACTION_STATUSES),
        "reference_id obligatorio para reversa": "is_reverse IS NOT TRUE OR reference_id IS NOT NULL",
        "reference_id debe ser nulo si no es reversa": "is_reverse IS NOT FALSE OR reference_id IS NULL",
    },
)

MERCHANTS = Source(
    name="merchants",
    file_format=JSON,
    folder_column="country",
    fields={
        "merchant_id": cleaning.text,
        "merchant_name": cleaning.text,
        "category": cleaning.lower_text,
        "country": cleaning.country,
        "affiliation_date": cleaning.calendar_date,
        "status": cleaning.merchant_status,
        "risk_level": cleaning.risk_level,
    },
    rules={
        "merchant_id inválido o nulo": _matches_pattern_sql(
            "merchant_id", words.MERCHANT_ID_PATTERN
        ),
        "merchant_name vacío o nulo": "merchant_name IS NOT NULL",
        "category fuera de catálogo": _is_in_sql("category", words.MERCHANT_CATEGORIES),
        "affiliation_date inválida": "affiliation_date IS NOT NULL",
        "status fuera de catálogo": _is_in_sql("status", words.MERCHANT_STATUSES),
        "risk_level fuera de catálogo": "risk_level IS NULL OR "
        + _is_in_sql("risk_level", words.RISK_LEVELS),
    },
)

# An invalid country, segment, email, phone or document never causes a user record to be rejected;
# quality.rules.user_soft_rule_audit reports those instead.
USERS = Source(
    name="users",
    file_format=DELIMITED,
    delimiter="|",
    folder_column="country",
    fields={
        "user_id": cleaning.text,
        "full_name": cleaning.text,
        "document_id": cleaning.text,
        "email": cleaning.lower_text,
        "phone": cleaning.phone,
        "country": cleaning.country,
        "segment": cleaning.segment,
        "registration_date": cleaning.calendar_date,
    },
    rules={
        "user_id nulo": "user_id IS NOT NULL",
        "full_name vacío o nulo": "full_name IS NOT NULL",
        "registration_date inválida": "registration_date IS NOT NULL",
    },
)

SOURCES = (TRANSACTIONS, MERCHANTS, USERS)


def get_active_sources(
    names: Iterable[str] | None = None, declared_sources: Sequence[Source] = SOURCES
) -> list[Source]:
    """Return the named sources, or all active ones. Raise ``ValueError`` if a named source is unknown or inactive."""
    sources_by_name = {source.name: source for source in declared_sources}
    if names is None:
        return [source for source in declared_sources if source.active]
    selected_sources = []
    for name in dict.fromkeys(names):
        if name not in sources_by_name:
            raise ValueError(
                f"Unknown source {name!r}; the declared ones are {', '.join(sources_by_name)}."
            )
        if not sources_by_name[name].active:
            raise ValueError(f"Source {name!r} is declared inactive.")
        selected_sources.append(sources_by_name[name])
    return selected_sources
