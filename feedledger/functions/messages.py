"""Formatting and parsing of the audit messages that record a run's outcome."""

from feedledger.functions.fields import matches_pattern

# Audit messages. Existing logs and the people who read them rely on this exact wording.
LOADED_TEMPLATE = "Sucesso: %s registros carregados"
REPLACED_TEMPLATE = "%s registros deletados, %s carregados"
FAILED_PREFIX = "Erro ao carregar: "
MISSING_MESSAGE = "Arquivo não encontrado no Banco Central"
# Parsed as informational, with no run outcome, so a skipped file never masks the outcome of a real load.
SUPERSEDED_MESSAGE = "Ignorado: um arquivo mais recente já foi carregado"

MAX_MESSAGE_LENGTH = 200

_COUNT_PATTERN = r"\d{1,9}"


def truncate_error(error: str) -> str:
    """Truncate error text to fit in a message. Quotes are not escaped and null becomes an empty string."""
    return f"left(coalesce({error}, ''), {MAX_MESSAGE_LENGTH - len(FAILED_PREFIX)})"


def format_audit_message(
    outcome: str, deleted_count: str, loaded_count: str, error: str
) -> str:
    """Format a run's audit message. A load with a null ``deleted_count`` reports only the rows loaded."""
    return f"""CASE {outcome}
        WHEN 'missing' THEN '{MISSING_MESSAGE}'
        WHEN 'superseded' THEN '{SUPERSEDED_MESSAGE}'
        WHEN 'failed' THEN concat('{FAILED_PREFIX}', {truncate_error(error)})
        WHEN 'loaded' THEN if({deleted_count} IS NULL,
                              format_string('{LOADED_TEMPLATE}', {loaded_count}),
                              format_string('{REPLACED_TEMPLATE}', {deleted_count}, {loaded_count}))
    END"""


def parse_outcome(message: str) -> str:
    """Classify a message as ``loaded``, ``failed`` or ``missing``; null for any other text."""
    loaded_pattern = f"{LOADED_TEMPLATE % _COUNT_PATTERN}|{REPLACED_TEMPLATE % (_COUNT_PATTERN, _COUNT_PATTERN)}"
    return f"""CASE WHEN {message} = '{MISSING_MESSAGE}' THEN 'missing'
                    WHEN startswith({message}, '{FAILED_PREFIX}') THEN 'failed'
                    WHEN {matches_pattern(message, loaded_pattern)} THEN 'loaded' END"""


def parse_loaded_count(message: str) -> str:
    """Extract the loaded row count from a load message."""
    return rf"try_cast(regexp_extract({message}, r'({_COUNT_PATTERN})\D*\z') AS bigint)"


def parse_deleted_count(message: str) -> str:
    """Extract the deleted row count from a load message; null if absent."""
    return rf"cast(nullif(regexp_extract({message}, r'\A({_COUNT_PATTERN})'), '') AS bigint)"


def normalize_error(message: str) -> str:
    """Extract the error from a failure message, replacing quoted strings with ``?`` and numbers with ``#``."""
    error = f"substring({message}, {len(FAILED_PREFIX) + 1})"
    return rf"regexp_replace(regexp_replace({error}, r'\x27[^\x27]*+\x27', '?'), r'\d+', '#')"
