"""Strict parsing of JSON response bodies."""

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def parse_json_strict(body: str, data_type: str) -> str:
    """Parse ``body`` as ``data_type``; null unless the entire body is one well-formed JSON value of that type.

    Plain ``from_json`` ignores trailing content and returns partial results for truncated input. To detect both, the
    body is wrapped in an object between two sentinel keys, and the result must contain exactly those keys. They are
    derived from the body's hash, so a body that closes or reopens the object cannot forge them.
    """
    wrapped = f"""concat('{{"entries":{{"', mark, '":', {body}, ',"', mark, ' end":null}}}}')"""
    parsed = f"from_json({wrapped}, 'entries map<string, {data_type}>, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = (
        "doc.broken IS NULL AND map_keys(doc.entries) = array(mark, mark || ' end')"
    )
    validated = (
        f"transform(array({parsed}), doc -> if({is_valid}, doc.entries[mark], null))[0]"
    )
    return f"transform(array(md5({body})), mark -> {validated})[0]"
