"""Convert PostgreSQL's text representations of arrays, ``hstore`` maps and composite values to JSON.

Nested numbers, booleans and JSON are converted as in PostgreSQL's ``to_jsonb``; all other values remain strings.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from restitch.functions import json_text
from restitch.functions.sql import literal, matches
from restitch.plans.spec import JSON_TYPES, NUMERIC_TYPES

# Maps each composite type to its field names and types, in declaration order.
Composites = Mapping[str, Mapping[str, str]]

_NUMBER_TYPES = ("int2", "int4", "int8", "float4", "float8", *NUMERIC_TYPES)
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_QUOTED = r'"(?:[^"\\]++|""|\\[\s\S])*+"'
_ARRAY_TOKEN = literal(rf'{_QUOTED}|[{{}},]|[^{{}},"]++')
_HSTORE_TOKEN = literal(rf"{_QUOTED}|=>|,|NULL")
_COMPOSITE_FIELD = literal(rf'\G[(,]({_QUOTED}|[^,)"]*+)')
_ESCAPE = literal(r'\\([\s\S])|"(")')


def is_nested(type_name: str, composites: Composites) -> bool:
    """Return whether the type is an array, map or composite. Array type names start with an underscore."""
    return (
        type_name in composites
        or type_name.lower() == "hstore"
        or type_name.startswith("_")
    )


def as_json(text: str, type_name: str, composites: Composites) -> str:
    """Convert the PostgreSQL text representation of a ``type_name`` value to JSON; null if ``text`` is null."""
    if type_name in composites:
        json_expr = _composite_to_json(text, composites[type_name], composites)
    elif type_name.startswith("_"):
        json_expr = _array_to_json(text, type_name.removeprefix("_"), composites)
    elif type_name.lower() == "hstore":
        json_expr = _hstore_to_json(text)
    else:
        json_expr = _scalar_to_json(text, type_name.lower())
    return f"IF({text} IS NULL, NULL, {json_expr})"


def _array_to_json(text: str, element_type: str, composites: Composites) -> str:
    element = _element_to_json("nullif(_token, 'NULL')", element_type, composites)
    # Skip any array bounds, such as [0:2]=, before the first brace.
    array_body = f"substr({text}, instr({text}, '{{'))"
    return _rewrite_tokens(
        array_body,
        _ARRAY_TOKEN,
        f"decode(_token, '{{', '[', '}}', ']', ',', ',', {element})",
    )


def _hstore_to_json(text: str) -> str:
    replacement = f"decode(_token, '=>', ':', ',', ',', 'NULL', 'null', {_element_to_json('_token', 'text', {})})"
    return f"concat('{{', {_rewrite_tokens(text, _HSTORE_TOKEN, replacement)}, '}}')"


def _rewrite_tokens(text: str, pattern: str, replacement: str) -> str:
    return f"array_join(transform(regexp_extract_all({text}, {pattern}, 0), _token -> {replacement}), '')"


def _composite_to_json(
    text: str, fields: Mapping[str, str], composites: Composites
) -> str:
    members = []
    for index, (name, type_name) in enumerate(fields.items()):
        value = _element_to_json(
            f"nullif(get(_fields, {index}), '')", type_name, composites
        )
        members.append(f"concat({literal(json.dumps(name))}, ':', {value})")
    json_object = f"concat('{{', array_join(array({', '.join(members)}), ','), '}}')"
    return f"transform(array(regexp_extract_all({text}, {_COMPOSITE_FIELD}, 1)), _fields -> {json_object})[0]"


def _element_to_json(token: str, type_name: str, composites: Composites) -> str:
    """Convert one element of a nested value to JSON. The token may be quoted or null."""
    unquoted = (
        f"regexp_replace(substr({token}, 2, length({token}) - 2), {_ESCAPE}, '$1$2')"
    )
    content = f"""IF(startswith({token}, '"'), {unquoted}, {token})"""
    return f"transform(array({content}), _text -> coalesce({as_json('_text', type_name, composites)}, 'null'))[0]"


def _scalar_to_json(text: str, source_type: str) -> str:
    if source_type in _NUMBER_TYPES:
        return (
            f"IF({matches(text, _JSON_NUMBER)}, {text}, {json_text.json_string(text)})"
        )
    if source_type == "bool":
        return f"IF({text} = 't', 'true', 'false')"
    return text if source_type in JSON_TYPES else json_text.json_string(text)
