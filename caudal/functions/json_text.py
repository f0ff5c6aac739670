"""Strict JSON parsing helpers. They return Spark SQL strings so that persistent views can also use them."""

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"
# Matches the start of a JSON string that begins with an opening brace or bracket, literal or Unicode-escaped.
_JSON_LIKE_STRING_PATTERN = r'"([{\[]|\\u00[57][bB])'


def parse_json_strict_sql(json_sql: str, schema: str) -> str:
    """Build SQL that parses JSON, yielding null unless it is exactly one well-formed value matching the schema.

    ``from_json`` alone ignores trailing content and can return a partial record, so the input is wrapped
    in an envelope whose final sentinel field is only reached after a complete value. A value followed by a comma
    could still inject fields into the envelope, so the input must also be valid as the only element of an array.
    """
    envelope = f"""concat('{{"value":', {json_sql}, ',"reached_end":true}}')"""
    parsed = f"from_json({envelope}, 'value {schema}, reached_end BOOLEAN, error STRING', {_STRICT_OPTIONS})"
    is_valid = f"parsed.reached_end AND parsed.error IS NULL AND json_array_length(concat('[', {json_sql}, ']')) = 1"
    return f"get(filter(array({parsed}), parsed -> {is_valid}), 0).value"


def count_sql(field: str) -> str:
    """Build SQL that casts a JSON field read as a string to BIGINT, yielding null unless it is a 64-bit integer."""
    return (
        rf"CASE WHEN {field} RLIKE r'\A-?[0-9]+\z' THEN try_cast({field} AS BIGINT) END"
    )


def extract_json_field_sql(field: str, document: str, path: str) -> str:
    """Build SQL that recovers the JSON of a field read as a string. ``path`` is its dotted path, such as ``a.b``.

    A parsed string loses its quotes and may look like an object or array. Unless the document has no such strings,
    the field is extracted again using a wildcard path, which preserves the quotes.
    """
    return (
        f"CASE WHEN left({field}, 1) IN ('{{', '[') AND NOT {document} RLIKE r'{_JSON_LIKE_STRING_PATTERN}' "
        f"THEN {field} "
        f"WHEN {field} IS NOT NULL THEN get_json_object(concat('[', {document}, ']'), '$[*].{path}') END"
    )


def extract_json_objects_sql(json_array: str) -> str:
    """Build SQL that extracts the objects of a minified JSON array as strings, yielding null for a non-array."""
    sanitized_array = rf"""regexp_replace({json_array}, r'(?<=[\[,]")[{{]', '')"""
    return f"filter(from_json({sanitized_array}, 'ARRAY<STRING>'), element -> startswith(element, '{{'))"
