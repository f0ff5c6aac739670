"""Reference values, codes and risk weights agreed with upstream data producers and the risk team."""

# Placeholders that producers send for missing values, compared in upper case.
NULL_PLACEHOLDERS = (
    "N/A",
    "NA",
    "NULL",
    "NONE",
    "NODISPONIBLE",
    "NO DISPONIBLE",
    "NO_DISPONIBLE",
    "SIN_CORREO",
    "SIN CORREO",
    "SIN NOMBRE",
    "DESCONOCIDO",
)

# Accepted date formats. Leading zeros are required.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd", "dd-MM-yyyy")

# ID patterns. They allow at most 100,000 merchants and 1,000,000 transacting users,
# which bounds the size of every table with one row per merchant or per transacting user.
TRANSACTION_ID_PATTERN = "TXN-[0-9]{8}-[0-9]{5}"
USER_ID_PATTERN = "USR-[0-9]{6}"
MERCHANT_ID_PATTERN = "MCH-[0-9]{5}"

# Allowed values for categorical transaction fields. Each channel maps to (ID, display name, group).
CHANNELS = {
    "web": (1, "Web", "Digital"),
    "app": (2, "App", "Digital"),
    "pos": (3, "POS", "Physical"),
}
UNKNOWN_CHANNEL = (0, "Unknown", "Unknown")
PAYMENT, REVERSAL, WITHDRAWAL = TRANSACTION_TYPES = ("pago", "reversa", "retiro")
APPROVED, DECLINED, PENDING = TRANSACTION_STATUSES = (
    "aprobado",
    "rechazado",
    "pendiente",
)
CURRENCIES = ("PEN", "USD", "COP", "MXN", "CLP", "ARS")

# Allowed values for categorical merchant and user fields.
MERCHANT_CATEGORIES = (
    "retail",
    "restaurante",
    "farmacia",
    "supermercado",
    "tecnologia",
    "transporte",
    "educacion",
    "salud",
    "entretenimiento",
    "moda",
)
ACTIVE, INACTIVE, SUSPENDED = MERCHANT_STATUSES = ("activo", "inactivo", "suspendido")
LOW_RISK, MEDIUM_RISK, HIGH_RISK = RISK_LEVELS = ("bajo", "medio", "alto")
USER_SEGMENTS = ("premium", "estandar", "nuevo")

# Canonical values mapped to the aliases found in source data.
COUNTRY_ALIASES = {
    "PE": ("PER", "PERU", "PERÚ"),
    "CO": ("COL", "COLOMBIA"),
    "MX": ("MEX", "MEXICO", "MÉXICO"),
    "CL": ("CHI", "CHILE"),
    "AR": ("ARG", "ARGENTINA"),
    "EC": ("ECU", "ECUADOR"),
    "BR": ("BRA", "BRASIL", "BRAZIL"),
}
MERCHANT_STATUS_ALIASES = {"activo": ("active",), "suspendido": ("suspended",)}
RISK_LEVEL_ALIASES = {None: ("sin clasificar",)}
SEGMENT_ALIASES = {
    "estandar": ("standard", "std", "regular", "estándar"),
    "premium": ("vip",),
    "nuevo": ("new",),
}

# Phone numbers without a country code default to Peru.
DEFAULT_CALLING_CODE = "51"
NATIONAL_NUMBER_LENGTH = 9

# Points that add up to a transaction's risk score.
RISK_LEVEL_POINTS = {"alto": 60, "medio": 35, "bajo": 15}
UNRATED_POINTS = 25
DECLINE_POINTS = 25
REVERSAL_POINTS = 15
MAX_RISK_SCORE = 100

# Decimal types for individual and aggregated amounts.
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
