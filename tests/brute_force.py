"""The file format and the loaders in plain Python, one line and one run at a time, to check the jobs against."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from feedledger.schemas import FILE_FIELDS, LABEL_COLUMNS, RATE_COLUMNS
from tests.support import at

BAD = object()
MISSING_MESSAGE = "Arquivo não encontrado no Banco Central"
FAILED_PREFIX = "Erro ao carregar: "


def parse_field(reader, text):
    """The value of a date, code or rate: None if it is blank, BAD if it breaks its rule."""
    text = (text or "").strip(" ")
    try:
        return reader(text) if text else None
    except ValueError:
        return BAD


def require_match(pattern, text):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def read_date(text):
    return date(
        *map(int, reversed(require_match(r"\d\d?/\d\d?/\d{4}", text).split("/")))
    )


def read_code(text):
    code = int(require_match(r"[+-]?\d+", text))
    if not -(2**31) <= code < 2**31:
        raise ValueError(text)
    return code


def read_number(text):
    return Decimal(
        require_match(r"[+-]?(?=[.,]?\d)\d*[.,]?\d*([eE][+-]?\d+)?", text).replace(
            ",", "."
        )
    )


def round_to_eight_places(number):
    if not number.is_finite() or number.copy_abs() >= Decimal("9999999.999999995"):
        return BAD
    return number.quantize(Decimal("1e-8"), ROUND_HALF_UP)


def read_rate(text):
    return round_to_eight_places(read_number(text))


def read_file(content, rate_reader=read_rate):
    readers = {
        "dt_referencia": read_date,
        "co_moeda": read_code,
        **dict.fromkeys(RATE_COLUMNS, rate_reader),
    }
    lines = [
        text
        for text in re.split("[\r\n]", (content or b"").decode("latin-1"))
        if text.strip(" ")
    ]
    return [
        {
            name: (
                parse_field(readers[name], field) if name in readers else field or None
            )
            for name, field in zip(FILE_FIELDS, (text + ";" * 7).split(";"))
        }
        for text in lines
    ]


def too_long(line):
    return any(len(line[label] or "") > 3 for label in LABEL_COLUMNS)


def strict(fetch):
    """The lines that a fetch adds, or None if it fails. So do ``lenient`` and ``loadable``."""
    lines = read_file(fetch["content"])
    if any(
        line[name] is BAD for line in lines for name in ["dt_referencia", *RATE_COLUMNS]
    ):
        return None
    lines = [line for line in lines if None not in line.values()]
    return (
        None
        if any(line["co_moeda"] is BAD or too_long(line) for line in lines)
        else lines
    )


def lenient(fetch):
    lines = read_file(fetch["content"], read_number)
    for line in lines:
        line.update({name: None for name, value in line.items() if value is BAD})
        floats = {
            rate: float(np.float32(line[rate]))
            for rate in RATE_COLUMNS
            if line[rate] is not None
        }
        line.update(
            {
                rate: round_to_eight_places(Decimal(value))
                for rate, value in floats.items()
            }
        )
        if line["co_moeda"] is None or too_long(line) or BAD in line.values():
            return None
    return lines


def loadable(fetch):
    sound = [
        line
        for line in read_file(fetch["content"])
        if not {None, BAD} & {*line.values()} and not too_long(line)
    ]
    return [line for line in sound if line["dt_referencia"] == fetch["run_date"]]


def feed_day(row):
    return row["feed_id"], row["dt_referencia"] and row["dt_referencia"].date()


def replay_fetches(fetches, stored, rules):
    """The target and the audit messages after running each fetch in turn. Failures give only their prefix."""
    target, messages = list(stored), []
    for fetch in sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    ):
        lines = rules(fetch) if fetch["http_status"] == 200 else None
        if lines is None:
            messages.append(
                FAILED_PREFIX
                if fetch["http_status"] in (200, None)
                else MISSING_MESSAGE
            )
            continue
        kept = [
            row
            for row in target
            if feed_day(row) != (fetch["feed_id"], fetch["run_date"])
        ]
        if rules is strict:
            stamp = None
            messages.append(f"Sucesso: {len(lines)} registros carregados")
        else:
            stamp = fetch["fetched_at"] - timedelta(hours=3)
            messages.append(
                f"{len(target) - len(kept)} registros deletados, {len(lines)} carregados"
            )
        for line in lines:
            midnight = line["dt_referencia"] and at(line["dt_referencia"])
            kept.append(
                {
                    **line,
                    "feed_id": fetch["feed_id"],
                    "dt_referencia": midnight,
                    "dt_execucao_dag": stamp,
                }
            )
        target = kept
    return target, messages
