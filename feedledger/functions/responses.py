"""SQL expressions for classifying HTTP responses and decoding their bodies."""

FILE_ENCODING = "ISO-8859-1"
FIELD_SEPARATOR = ";"

HAS_FILE = "http_status = 200"


def fetch_status(http_status: str) -> str:
    """Map an HTTP status to ``ok``, ``not_found``, ``transport_error`` (no response) or ``http_error``."""
    return f"""CASE WHEN {http_status} = 200 THEN 'ok'
                    WHEN {http_status} = 404 THEN 'not_found'
                    WHEN {http_status} IS NULL THEN 'transport_error'
                    ELSE 'http_error' END"""


def file_bytes(content: str) -> str:
    """Return the file content, treating null as an empty file."""
    return f"coalesce({content}, X'')"


def file_lines(content: str) -> str:
    """Decode a file and split it on CR or LF, dropping lines that are empty or only spaces."""
    return rf"regexp_extract_all(decode({file_bytes(content)}, '{FILE_ENCODING}'), r'(?<![^\r\n]) *+[^\r\n]++', 0)"
