"""Parse JSON array responses into rows without a predefined schema.

Bodies are decoded in Arrow batches because Spark's built-in parsers lose information the reports need:
``from_json`` cannot distinguish ``7`` from ``"7"`` or an object from a JSON-encoded string, and
``parse_json`` reorders nested keys and rejects duplicate keys. Both reformat numbers.

A *record* is an array element that is an object; for duplicate keys, the last value is used. A body
that is not a single well-formed array has no records. Columns other than ``body`` pass through.

Python's decoder defines *well-formed* for both counting and reading elements.
It is restricted to standard JSON and has no limit on depth or on the length of numbers, keys and strings.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from json.scanner import py_make_scanner

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from feedledger.functions.json_arrays import element_count, is_bracketed

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A body's records, keyed by their 1-based position among all array elements.
_Records = dict[int, dict]


def count_elements(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``qtd``: its element count if it is a single well-formed array, otherwise null.

    Nearly all bodies are counted in the JVM. Its parser fails on extreme inputs, so rejected bodies
    that start and end with a bracket fall back to a Python UDF. No other bodies are sent to Python.
    """

    def count_in_python(bodies: pa.Array) -> pa.Array:
        arrays = (
            _parse_json_array(body.as_py()) if body.is_valid else None
            for body in bodies
        )
        return pa.array(
            [None if elements is None else len(elements) for elements in arrays],
            pa.int64(),
        )

    other_cols = responses_df.drop("body").columns
    fallback_expr = f"if(qtd IS NULL AND {is_bracketed('body')}, body, NULL) AS body"
    counts_df = responses_df.selectExpr(
        "*", f"{element_count('body')} AS qtd"
    ).selectExpr(*other_cols, "qtd", fallback_expr)
    return counts_df.select(
        *other_cols,
        F.coalesce("qtd", F.arrow_udf(count_in_python, LongType())("body")).alias(
            "qtd"
        ),
    )


def scan_json_records(responses_df: DataFrame, min_elements: int = 0) -> DataFrame:
    """Return one row per record, with ``record_no`` and ``fields``, for bodies with at least ``min_elements`` elements.

    ``fields`` maps keys to text: strings are unquoted and unescaped, nulls stay null, and
    all other values are serialized as compact JSON.
    """
    return (
        scan_json_arrays(responses_df, min_elements)
        .filter("record_no IS NOT NULL")
        .drop("elements")
    )


def scan_json_arrays(responses_df: DataFrame, min_elements: int = 0) -> DataFrame:
    """Like ``scan_json_records``, but add the array length as ``elements``. An array without records still yields a row."""
    return _scan(
        responses_df,
        _build_record_columns,
        "elements bigint, record_no int, fields map<string, string>",
        min_elements,
    )


def scan_json_keys(responses_df: DataFrame) -> DataFrame:
    """Return one row per body and ``field_name``, which sends far less data back to Spark than the records would.

    ``records`` is the body's record count, ``strings`` counts string values for the key, and ``others`` counts
    all other non-null values. A body whose records are all empty yields one row with a null ``field_name``.
    """
    return _scan(
        responses_df,
        _build_key_columns,
        "field_name string, records bigint, strings bigint, others bigint",
    )


def _scan(
    responses_df: DataFrame,
    build_columns: Callable[[list], list],
    added_ddl: str,
    min_elements: int = 0,
) -> DataFrame:
    schema = StructType(
        [*responses_df.drop("body").schema, *StructType.fromDDL(added_ddl)]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("body")
            for row_index, body in enumerate(batch["body"]):
                elements = _parse_json_array(body.as_py())
                if (
                    elements is not None
                    and len(elements) >= min_elements
                    and (columns := build_columns(elements))
                ):
                    repeated = passthrough.take(np.full(len(columns[0]), row_index))
                    yield pa.record_batch([*repeated.columns, *columns], schema.names)

    return responses_df.filter("body IS NOT NULL").mapInArrow(parse_batches, schema)


def _parse_json_array(body: str) -> list | None:
    """Return the body's elements, or None if it is not a single well-formed array."""
    decoder = json.JSONDecoder(
        parse_int=_RawJson, parse_float=_RawJson, parse_constant=_reject_constant
    )
    try:
        try:
            value = decoder.decode(body)
        except RecursionError:
            value = _decode_deeply_nested(decoder, body)
    except json.JSONDecodeError:
        return None
    return value if type(value) is list else None


def _decode_deeply_nested(decoder: json.JSONDecoder, body: str) -> object:
    """Decode with the pure-Python scanner, whose recursive calls use the heap instead of the C stack."""
    decoder.scan_once, original_limit = (
        py_make_scanner(decoder),
        sys.getrecursionlimit(),
    )
    sys.setrecursionlimit(min(original_limit + 2 * len(body), 2**31 - 1))
    try:
        return decoder.decode(body)
    finally:
        sys.setrecursionlimit(original_limit)


def _extract_records(elements: list) -> _Records:
    return {
        position: element
        for position, element in enumerate(elements, 1)
        if type(element) is dict
    }


def _build_record_columns(elements: list) -> list[pa.Array]:
    records = _extract_records(elements) or {None: {}}
    offsets = np.cumsum([0, *map(len, records.values())], dtype=np.int32)
    values = chain.from_iterable(map(dict.values, records.values()))
    texts = [
        value if type(value) is str or value is None else _compact(value)
        for value in values
    ]
    fields = pa.MapArray.from_arrays(
        offsets,
        _to_string_array(list(chain.from_iterable(records.values()))),
        _to_string_array(texts),
    )
    return [
        pa.array(np.full(len(records), len(elements))),
        pa.array(list(records), pa.int32()),
        fields,
    ]


def _build_key_columns(elements: list) -> list[pa.Array]:
    if not (records := _extract_records(elements)):
        return []
    key_counts = Counter(chain.from_iterable(records.values()))
    non_string_fields = [
        field
        for record in records.values()
        for field in record.items()
        if type(field[1]) is not str
    ]
    string_counts = key_counts - Counter(key for key, _ in non_string_fields)
    other_counts = Counter(key for key, value in non_string_fields if value is not None)
    keys = list(key_counts) or [None]
    counts = (
        [len(records)] * len(keys),
        [string_counts[key] for key in keys],
        [other_counts[key] for key in keys],
    )
    return [
        _to_string_array(keys),
        *(pa.array(column, pa.int64()) for column in counts),
    ]


class _RawJson(str):
    """Text written verbatim to JSON output: an original number literal or punctuation."""


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("not a JSON number", constant, 0)


def _compact(value: object) -> str:
    """Serialize a value as JSON without whitespace, using an explicit stack to support any nesting depth."""
    parts, stack = [], [value]
    while stack:
        match value := stack.pop():
            case _RawJson():
                parts.append(value)
            case list() if value:
                tokens = [token for item in value for token in (_RawJson(","), item)]
                stack += [_RawJson("]"), *tokens[:0:-1], _RawJson("[")]
            case dict() if value:
                tokens = [
                    token
                    for key in value
                    for token in (_RawJson(","), key, _RawJson(":"), value[key])
                ]
                stack += [_RawJson("}"), *tokens[:0:-1], _RawJson("{")]
            case bool():
                parts.append("true" if value else "false")
            case _:
                parts.append(json.dumps(value, ensure_ascii=False))
    return "".join(parts)


def _to_string_array(values: list[str | None]) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        # JSON can contain escaped unpaired surrogates, which cannot be encoded as UTF-8.
        return pa.array(
            [value and value.encode(errors="replace") for value in values], pa.string()
        )
