"""Small synthetic test tables with many ties, nulls, duplicates and malformed values."""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from feedledger.schemas import FILE_FIELDS, TABLES
from tests.support import at

FEED_IDS = [1, 1, 1, 2, 3, -4, 2**40]
RUN_DATES = [
    date(2025, 7, 31),
    *(date(2025, 8, day) for day in (1, 2, 13, 14, 15, 26, 29, 31)),
]
CODES = [1, 2, 3, 40, -5, 2**31 - 1]

EDGE_CASE_DATES = [
    "",
    " ",
    "hoje",
    "31/02/2025",
    " 1/8/2025 ",
    "14/08/25",
    "2025-08-14",
    "14/08/2025\t",
]
EDGE_CASE_DATES += ["01/01/0000", "5/5/1500"]
EDGE_CASE_CODES = ["", " ", "x", " +007 ", "-5", "2147483648", "1.0", "1\x85"]
EDGE_CASE_LABELS = ["", " ", "NA", "ÇÃO", "aaa", "LONG", "AB  ", '"A']
EDGE_CASE_RATES = [
    "",
    "  ",
    "s/c",
    "1.234,56",
    " 2.5 ",
    "1,5E-03",
    "-0,000000005",
    ",5",
    "5,",
    "NaN",
    "1f",
]
EDGE_CASE_RATES += ["10000000", "9999999,9"]
EDGE_CASE_FILE_NAMES = [
    None,
    "20250230.csv",
    "20250814.CSV",
    "20250814.csv\n",
    "20250814xcsv",
]
AUDIT_MESSAGES = [
    "Sucesso: 3 registros carregados",
    "Sucesso: 0 registros carregados",
    "002 registros deletados, 5 carregados",
    "Arquivo não encontrado no Banco Central",
    "Erro ao carregar: ",
    "Erro ao carregar: can't read '12' in\nline 34",
    "Erro ao carregar: 7 registros deletados, 5 carregados",
    "Sucesso: 1234567890 registros carregados",
    "Sucesso: 3 registros carregados\n",
    "sucesso: 3 registros carregados",
    "",
    None,
]


def generate_edge_case_tables(seed):
    generator = _TableGenerator(seed)
    return {
        table: [
            dict(zip(columns, row, strict=True)) for row in getattr(generator, table)()
        ]
        for table, columns in TABLES.items()
    }


class _TableGenerator(Random):
    def mostly(self, default, alternatives, probability=0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def moment(self, day):
        return at(day, self.choice([19.5, 20, 20, 21, 21.0001, 30]))

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def fields(self, day):
        return [
            self.mostly(
                f"{self.mostly(day, RUN_DATES, 0.2):%d/%m/%Y}", EDGE_CASE_DATES, 0.04
            ),
            self.mostly(str(self.choice(CODES)), EDGE_CASE_CODES, 0.04),
            self.mostly("A", EDGE_CASE_LABELS, 0.04),
            self.mostly("AAA", EDGE_CASE_LABELS, 0.04),
            *(
                self.mostly(
                    self.mostly("1,5", ["16625,1234", "0"]), EDGE_CASE_RATES, 0.02
                )
                for _ in range(4)
            ),
        ]

    def feeds(self):
        start_dates = {
            1: "2025-05-01",
            2: "2025-08-14",
            -4: "2025-08-15",
            9: "2025-09-01",
            8: "2025-08-01",
        }
        return [
            (feed_id, None, f"https://feed{feed_id}.example/", date.fromisoformat(day))
            for feed_id, day in start_dates.items()
        ]

    def quote_fetches(self):
        bodies = [None, b"", b" \r\n", b"<html>\n<body>fora do ar; tente depois</body>"]
        for fetch_id in self.sample(range(-20, 1000), 220):
            day = self.choice(RUN_DATES)
            rows = [
                (self.fields(day) * 2)[: self.mostly(8, [3, 9], 0.05)]
                for _ in range(self.randint(1, 5))
            ]
            lines = [";".join(row) for row in rows]
            text = self.choice(["\n", "\r\n", "\r", "\n  \n"]).join(
                self.mostly(lines, [lines * 2])
            )
            bodies.append(self.mostly(text.encode("latin-1"), bodies[:8], 0.25))
            status = self.mostly(200, [404, 500, 204, None], 0.35)
            error = self.choice([None, "timed out", "it's 🚲 " * 60])
            feed_id = self.choice(FEED_IDS)
            fetched_at = self.moment(self.choice(RUN_DATES[3:6]))
            yield fetch_id, feed_id, day, fetched_at, status, bodies[-1], error
        for fetch_id, day in enumerate(RUN_DATES[:3], 1000):
            yield fetch_id, 8, day, at(
                day, 20
            ), 200, b"31/07/2025;1;A;AAA;1;1;1;1", None

    def raw_quotes(self):
        rows = []
        for _ in range(500):
            day = self.choice(RUN_DATES)
            fields = dict(
                zip(FILE_FIELDS, self.fields(day)), co_moeda=self.choice(CODES)
            )
            batch_key = self.choice(FEED_IDS), day, self.moment(day)
            rows.append(
                (
                    *batch_key,
                    *(self.mostly(field, [None], 0.01) for field in fields.values()),
                )
            )
        return self.with_repeats(rows)

    def staged_quotes(self):
        edge_case_rates = [
            None,
            float("nan"),
            float("-inf"),
            1e7,
            9999999.0,
            -2.5,
            16625.1234,
            1 / 512,
        ]
        rows = []
        for _ in range(120):
            day = self.choice(RUN_DATES)
            key = (
                self.choice(FEED_IDS),
                day,
                self.mostly(self.choice(CODES), [None, 77], 0.04),
            )
            labels = [
                self.mostly("A", [None, "🚲🚲🚲", *EDGE_CASE_LABELS]) for _ in range(2)
            ]
            rates = [self.mostly(1.5, edge_case_rates, 0.05) for _ in range(4)]
            rows.append(
                (
                    *key,
                    self.mostly(day, [None, *RUN_DATES], 0.3),
                    self.moment(day),
                    *labels,
                    *rates,
                )
            )
        return self.with_repeats(rows)

    def stored_quotes(self):
        rows = []
        for _ in range(1200):
            day = date(2025, 7, 20) + timedelta(
                self.mostly(self.randrange(28), [-50, 40], 0.01)
            )
            code = self.choice(CODES)
            base_rate = Decimal(
                5 if code == 3 else self.mostly("5", ["5.05", "5.1", "5.5", "50"], 0.4)
            )
            rates = [base_rate, base_rate, Decimal(1), Decimal(1)]
            rows.append(
                (
                    self.choice(FEED_IDS),
                    code,
                    self.mostly(at(day), [None, at(day, 23.9999), at(day, 9)]),
                    self.mostly(self.moment(day), [None], 0.4),
                    self.mostly("A", ["B", "a", None]),
                    self.mostly(str(code)[:3], [None, "", " ", "1", "ção"], 0.02),
                    *(
                        self.mostly(rate, [None, Decimal(0), Decimal(-1)], 0.03)
                        for rate in rates
                    ),
                )
            )
        return self.with_repeats(rows)

    def audit_log(self):
        for audit_id in self.sample(range(5000), 400):
            day = self.choice(RUN_DATES)
            file_name = self.mostly(f"{day:%Y%m%d}.csv", EDGE_CASE_FILE_NAMES)
            yield audit_id, self.choice(FEED_IDS), self.mostly(
                self.moment(day), [None]
            ), file_name, self.choice(AUDIT_MESSAGES)

    def api_snapshots(self):
        edge_case_bodies = [
            None,
            "",
            "[]",
            "[{}]",
            "[1, [2]]",
            '{"a": [1]}',
            "<html>",
            '[{"a": 1}] junk',
            '[{"a": 1',
            "null",
        ]
        edge_case_values = [None, 7, "", True, "ç\n🚲", {"z": [1, None], "a": "é"}]
        edge_case_elements = [
            None,
            3,
            '{"report_date": "d1"}',
            {},
            {"report_date": None},
        ]
        edge_case_elements += [{"report_date": "d2", "Final": False}]
        for snapshot_id in self.sample(range(500), 50):
            elements = [
                self.mostly(
                    {
                        "report_date": f"d{day}",
                        "visit_count": self.mostly("7", edge_case_values, 0.004),
                    },
                    edge_case_elements,
                    0.004,
                )
                for day in range(self.choice([3, 999, 1000, 1001]))
            ]
            body = self.mostly(
                json.dumps(elements, indent=self.choice([None, 1])),
                edge_case_bodies,
                0.3,
            )
            polled_at = at(
                date(2025, 8, 28),
                self.choice([0.4999, 0.5, 0.5, 1.5, 4, 23.75, 24.25, 60]),
            )
            yield snapshot_id, self.choice([1, 1, 2, 3]), polled_at, self.choice(
                [200, 500, None]
            ), body

    def endpoints(self):
        hosts = {1: "api", 2: "api", 4: "API", 5: "api", 6: "never-polled"}
        return [
            (endpoint_id, f"https://{host}.example/?q=a%20ç")
            for endpoint_id, host in hosts.items()
        ]
