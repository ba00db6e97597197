"""Extract the structure of a JSON string (its keys and value types) by masking the values."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enumerated characters and atomic groups are deliberate: Java matches this form about twice as fast as ranges.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(0x20))
_UNESCAPED = rf'(?>[^"\\{_CONTROL_CHARS}]*)'
_STRING_BODY = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED})*+'
_NUMBER = rf"-?+(?>0|[{digits}]+)(?>\.[{digits}]+)?+(?>[eE][-+]?[{digits}]+)?+(?![-+.eE{digits}])"
_PUNCTUATION = rf'(?>[^-"{digits}]*)'
# Anchored at the end of the previous match: punctuation, literals and keys (group 1), then one string or number value.
_NEXT_VALUE = rf'\G({_PUNCTUATION}(?:"{_STRING_BODY}"\s*+:{_PUNCTUATION})*+)(?:("){_STRING_BODY}"|{_NUMBER})'


def mask_json_values(json_text: Column) -> Column:
    """Replace string values with `"0"` and numbers with `0`. Malformed values remain, so invalid JSON stays invalid."""
    return F.regexp_replace(json_text, _NEXT_VALUE, r"$1$2\0$2")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant from masked JSON, based on its first character."""
    types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "0": "number",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return F.create_map(*[F.lit(item) for pair in types.items() for item in pair])[
        F.to_json(value).substr(1, 1)
    ]
