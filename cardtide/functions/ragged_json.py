"""SQL expressions for parsing JSON whose values may be of any type.

A malformed value must not affect its siblings. A typed ``from_json`` fails an entire array or map
at the first type mismatch, and VARIANT loses key order and is slow to read. Documents are therefore
parsed one level at a time, and every value is first read as a string.

Once read this way, the string ``"0"`` is indistinguishable from the number 0, and ``"[1]"`` from an
array. :func:`extract_container` therefore prefixes a tilde marker to the few ambiguous strings, and
to those that already start with a tilde. A value's JSON type can then be inferred from its content,
and :func:`text` strips the marker.

Every function takes a SQL expression string, usually a column or field name, and returns one for
``selectExpr``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping

from cardtide.tables import MONEY

FieldReader = Callable[[str], str]

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_SENTINEL = "end of document"

# Spark's string representations of JSON booleans and the number 0.
_BOOLEAN_LITERALS = ("true", "false")
_ZERO_LITERALS = ("0", "0.0", "-0.0")
# Spark uses scientific notation for floating-point numbers at or above 1e7 and below 1e-3.
_SCIENTIFIC_NOTATION_PATTERN = r"-?[0-9]\.[0-9]+E(?:[0-9]+|-[0-9])"
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 25

# Matches only opening quotes: inner quotes are escaped and closing quotes precede punctuation.
_AMBIGUOUS_STRING_PATTERN = (
    rf'"(?<!\\")(?=[\[{{~]|(?:true|false|0|-?0\.0|{_SCIENTIFIC_NOTATION_PATTERN})")'
)

_DECIMAL_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)
_WHOLE_CENTS_PATTERN = r"\A[0-9]{1,10}\.[0-9]{1,2}\z"
_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def parse_document(document: str) -> str:
    """Parse a JSON document strictly, for use with :func:`document_fields`.

    Spark's parser stops after the first value and ignores the rest. Wrapping the document in an
    array that ends with a sentinel makes trailing text either fail to parse or shift the sentinel.
    """
    wrapped = (
        f"""concat('{{"documents":[', {document}, ',{{"{_END_SENTINEL}":0}}]}}')"""
    )
    schema = "documents array<map<string, string>>, _corrupt_record string"
    return f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"


def document_fields(parsed: str) -> str:
    """Return the top-level fields as a string map, or null unless the input is one valid object."""
    is_valid = f"""{parsed}._corrupt_record IS NULL AND array_size({parsed}.documents) = 2
        AND get({parsed}.documents, 1)['{_END_SENTINEL}'] IS NOT NULL"""
    return f"CASE WHEN {is_valid} THEN get({parsed}.documents, 0) END"


def extract_container(fields: str, key: str, document: str) -> str:
    """Return the array or object at ``fields[key]`` with ambiguous strings marked, or null.

    A string that starts with a bracket could be mistaken for a container. Such a string either
    contains no quotes or appears with escaped quotes in ``document``, so only those rare documents
    incur a second, typed parse.
    """
    value = f"{fields}[{key}]"
    is_ambiguous = rf"""NOT contains({value}, '"')
        OR contains({document}, r'\"') AND {document} RLIKE r'"[\[{{]'"""
    variant_value = f"from_json({document}, 'map<string, variant>')[{key}]"
    return f"""CASE
        WHEN {value} IS NULL OR left({value}, 1) NOT IN ('[', '{{') THEN NULL
        WHEN ({is_ambiguous}) AND schema_of_variant({variant_value}) = 'STRING' THEN NULL
        ELSE regexp_replace({value}, r'{_AMBIGUOUS_STRING_PATTERN}', '"~') END"""


def items(value: str) -> str:
    """Return the elements of a JSON array in order, or null for any other type."""
    return f"if(startswith({value}, '['), from_json({value}, 'array<string>'), NULL)"


def get_member(value: str, key: str) -> str:
    """Look up an object member by a key that is evaluated per row."""
    return f"if(startswith({value}, '{{'), from_json({value}, 'map<string, string>')[{key}], NULL)"


def record(value: str, leaf_paths: Iterable[str], map_paths: Iterable[str] = ()) -> str:
    """Parse the given dotted paths of an object into a struct; null if the object has no fields.

    Objects at ``map_paths`` have dynamic keys and are parsed as maps in document order.
    """
    field_types = dict.fromkeys(leaf_paths, "string") | dict.fromkeys(
        map_paths, "map<string, string>"
    )
    return f"""if(startswith({value}, '{{"'), from_json({value}, '{_struct_ddl(field_types)}'), NULL)"""


def parse_records(objects: str, leaf_paths: Iterable[str]) -> str:
    """Parse an array of JSON objects into structs with a single ``from_json`` call."""
    schema = f"array<{_struct_ddl(dict.fromkeys(leaf_paths, 'string'))}>"
    return f"from_json(concat('[', array_join({objects}, ','), ']'), '{schema}')"


def object_entries(map_expr: str, normalize: FieldReader) -> str:
    """Return the normalized ``key`` and ``value`` of each object-valued entry, in reverse order."""
    objects = f"filter(map_entries({map_expr}), entry -> startswith(entry.value, '{{'))"
    key = normalize(_strip_marker("entry.key"))
    return f"reverse(transform({objects}, entry -> struct({key} AS key, entry.value AS value)))"


def deduplicate_keys(entries: str) -> str:
    """Deduplicate an :func:`object_entries` column by key, keeping the last in document order."""
    deduplicated = f"filter({entries}, (entry, i) -> array_position({entries}.key, entry.key) = i + 1)"
    has_unique_keys = (
        f"array_size(array_distinct({entries}.key)) = array_size({entries})"
    )
    return f"if({has_unique_keys}, {entries}, {deduplicated})"


def text(value: str) -> str:
    """Return a string unchanged or a number as decimal text; null for any other type."""
    return _extract_scalar(value, refused=_BOOLEAN_LITERALS)


def present(value: str) -> str:
    """Return the :func:`text` of a value, treating the empty string and the number 0 as null."""
    return _extract_scalar(value, refused=("", *_ZERO_LITERALS, *_BOOLEAN_LITERALS))


def is_blank(value: str) -> str:
    """Check if a value is missing, null, false, numeric 0, or an empty string, array or object."""
    return (
        f"({value} IS NULL OR {value} IN {('', 'false', '[]', '{}', *_ZERO_LITERALS)})"
    )


def number(value: str) -> str:
    """Parse a number or decimal string as a double; null for anything else."""
    return f"double({_extract_first_group(_strip_marker(value), _DECIMAL_PATTERN)})"


def price(value: str) -> str:
    """Parse a :func:`number` and round it to cents; null if it has more than ten integer digits.

    Rounding is half-even on the double's exact binary value, so 2.675 becomes 2.67.
    ``format_number`` does this, whereas ``round`` and ``bround`` use the shortest decimal
    representation. Most prices are already in whole cents and skip rounding.
    """
    rounded = f"format_number({number(value)}, '0.00')"
    return f"try_cast(if({value} RLIKE r'{_WHOLE_CENTS_PATTERN}', {value}, {rounded}) AS {MONEY})"


def integer(value: str) -> str:
    """Parse a number or string with no decimal point or exponent as a 32-bit integer, else null."""
    return f"try_cast({_extract_first_group(_strip_marker(value), _INTEGER_PATTERN)} AS int)"


def integer_field(fields: str, key: str) -> str:
    """Parse one of the :func:`document_fields`, which have no marker, as a 64-bit integer."""
    return f"try_cast({_extract_first_group(f'{fields}[{key}]', _INTEGER_PATTERN)} AS bigint)"


def _struct_ddl(field_types: Mapping[str, str]) -> str:
    children = defaultdict(dict)
    for path, type_name in field_types.items():
        name, _, subpath = path.partition(".")
        children[name][subpath] = type_name
    fields = (
        f"{name}: {nested.get('') or _struct_ddl(nested)}"
        for name, nested in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def _strip_marker(value: str) -> str:
    return f"if(startswith({value}, '~'), substr({value}, 2), {value})"


def _extract_scalar(value: str, refused: tuple[str, ...]) -> str:
    is_rejected = (
        f"{value} IN {refused} OR startswith({value}, '[') OR startswith({value}, '{{')"
    )
    return rf"""CASE WHEN {is_rejected} THEN NULL
        WHEN contains({value}, 'E') AND {value} RLIKE r'\A{_SCIENTIFIC_NOTATION_PATTERN}\z'
        THEN format_number(double({value}), '{_PLAIN_DECIMAL_FORMAT}')
        ELSE {_strip_marker(value)} END"""


def _extract_first_group(value: str, pattern: str) -> str:
    """Return the first capture group, or null on no match to avoid a slow failing cast."""
    return f"get(regexp_extract_all({value}, r'{pattern}'), 0)"
