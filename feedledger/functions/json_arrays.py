"""SQL expressions for validating JSON arrays and counting their elements."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def is_bracketed(body: str) -> str:
    """Check whether the text starts with ``[`` and ends with ``]``, ignoring surrounding whitespace."""
    trimmed = rf"btrim({body}, ' \t\n\r')"
    return f"(startswith({trimmed}, '[') AND endswith({trimmed}, ']'))"


def element_count(body: str) -> str:
    """Return the element count if the entire text is one well-formed JSON array, otherwise null.

    The result is also null beyond the JVM parser's limits, such as a thousand nesting levels or digits.

    ``json_array_length`` accepts single quotes and raw control characters, and like ``from_json``
    it ignores trailing content, such as an error page. The body is therefore wrapped in an outer
    array and followed by a sentinel, which parses as the second element only if the body is valid.
    """
    sentinel = f"string(xxhash64({body}))"
    parsed = f"""from_json(concat('[', {body}, ',["', {sentinel}, '"]]'), 'array<array<string>>', {_STRICT_JSON_OPTIONS})"""
    count = f"if(array_size(parts) = 2 AND get(parts, 1) = array({sentinel}), array_size(get(parts, 0)), NULL)"
    # Bind the parsed value to a lambda variable so the body is parsed only once.
    return f"bigint(transform(array({parsed}), parts -> {count})[0])"
