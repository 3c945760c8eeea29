"""Strict JSON parsing that accepts exactly one well-formed value.

Spark's parsers ignore trailing content after the first value, and ``from_json`` turns a type
mismatch into a null that is indistinguishable from a missing field. These wrappers detect both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.binding import let

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'
# Matches text enclosed in one pair of braces, with no other braces outside string literals.
_FLAT_OBJECT_PATTERN = rf'\A\{{(?:[^"{{}}]++|{_STRING_PATTERN})*+\}}\z'


def _wrap_in_object(text: Column) -> Column:
    """Return ``{"value": text}``, or null if ``[text]`` is not a single-element array.

    No trailing content is valid inside both an array and an object, so if the returned wrapper
    also parses, ``text`` is a single value.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(is_single_value, F.concat(F.lit('{"value":'), text, F.lit("}")))


def parse_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array; null if malformed or any element does not convert to ``element_type``."""
    parsed = F.from_json(
        _wrap_in_object(text),
        f"value array<{element_type}>, fault string",
        _STRICT_OPTIONS,
    )
    return let(parsed, lambda record: F.when(record["fault"].isNull(), record["value"]))


def parse_objects(text: Column, fields: str) -> Column:
    """Parse ``fields`` from each object in a JSON array, or a single object; null if malformed.

    Each object is parsed separately, so an invalid element does not affect the others. A flat
    object, the common case, cannot have trailing content and needs only one parse.
    """
    schema = f"{fields}, fault string"
    single_object = F.filter(
        F.array(F.from_json(text, schema, _STRICT_OPTIONS)),
        lambda record: record["fault"].isNull(),
    )
    fallback = F.transform(
        _split_objects(text),
        lambda element: F.from_json(element, schema, _STRICT_OPTIONS),
    )
    fast_path = F.when(text.rlike(_FLAT_OBJECT_PATTERN), single_object)
    return F.coalesce(
        let(fast_path, lambda parsed: F.when(F.array_size(parsed) == 1, parsed)),
        fallback,
    )


def _split_objects(text: Column) -> Column:
    """Split a JSON array or single object into one JSON string per object; null if malformed."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    is_single_object = (F.json_array_length(wrapped) == 1) & text.rlike(r"^\s*\{")

    def extract_objects(array_text: Column) -> Column:
        # The parser unquotes strings, so blank their contents to avoid mistaking them for objects.
        blanked_elements = F.from_json(
            F.regexp_replace(array_text, _STRING_PATTERN, '""'), "array<string>"
        )
        elements = parse_array(array_text, "string")
        return F.zip_with(
            elements,
            blanked_elements,
            lambda element, blanked: F.when(blanked.startswith("{"), element),
        )

    return F.array_compact(
        let(F.when(is_single_object, wrapped).otherwise(text), extract_objects)
    )


def json_type(value: Column) -> Column:
    """Return a variant's type, such as ``STRING``, or ``VOID`` for JSON null."""
    return F.schema_of_variant(value)
