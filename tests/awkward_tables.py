"""Generate small input tables with a high proportion of edge cases.

All names, addresses and numbers are synthetic, and the malformed CSV and JSON is intentional.
Values are drawn from small pools so that ties, duplicates and overlaps are common.
The data is skewed: one company, name, claim id and file each make up about a third of their table.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

EINS = [f"{number:02d}-{number:07d}" for number in range(1, 13)]
EDGE_CASE_EINS = [
    None,
    "",
    " ",
    "010000001",
    " 02-0000002",
    "03 0000003",
    "04-000004",
    "none",
]
EDGE_CASE_EINS += ["05-0000005\n", "٠٦-0000006", "0-7-0000007"]
PLAN_TYPES = [
    "Health",
    "Health",
    "Health",
    "Dental",
    "Dental",
    "health",
    "Health ",
    "",
    None,
]
CARRIERS = [
    "Alder",
    "Alder",
    "Birch",
    "Cedar",
    "alder",
    "Ébène",
    "😀 Mutual",
    "￦on",
    "",
    None,
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024",
        "2024-1-5",
        "03/04/2024",
        "20240105",
        "2024-02-30",
        "2023-02-29",
    ),
    *(" 2024-01-05", "2024-01-05 ", "2024-01-05\n", "2024-01-05T", "2024-01-05 10:00"),
    *(
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05 10:00:00Z",
        "２０２４-01-05",
    ),
    *("0000-01-01", "1900-01-01", "1582-10-10", "2024-02-29", "2024-03-10 02:30:00"),
]
EDGE_CASE_AMOUNTS = [
    None,
    "0",
    "-0.50",
    "-300",
    "9999999999999999.99",
    "-1234567890123456.78",
]
NAMES = [
    "Ana Bell",
    "ana bell",
    "Anna Bell",
    "Ana  Bell ",
    "Ana Belle",
    "Bo",
    "B",
    "",
    None,
]
NAMES += [
    "Zoë Lind",
    "Zoe\u0308 Lind",
    "ZOË LIND",
    "Ира Лис",
    "Ира Лиса",
    "😀 Ana",
    " N/A ",
]
TITLES = [None, None, None, "Clerk", "Lead  Clerk", "Buyer", " none", ""]
DOMAINS = [f"firm{number}.example" for number in range(10)] + [
    "Firm1.example",
    "",
    "other.test",
]
EDGE_CASE_EMAILS = [
    None,
    "",
    "?",
    "a@b",
    "@a@firm1.example",
    "a@@firm1.example",
    "a@",
    "a@.c",
    "a@b.",
]
EDGE_CASE_EMAILS += [
    "a b@firm2.example",
    "a@firm3.example@x",
    " A1@FIRM1.EXAMPLE ",
    "a\n@firm4.example",
]
NOTES = [
    None,
    "",
    ";;",
    ": x",
    " : x; y:",
    "dept: Lab; DEPT :Field",
    "dept: Lab; dept:",
    "NULL",
]
NOTES += [
    "remote: Yes; at: 10:30; free text",
    'said "a, b"\\; x: "1;2"',
    "a:\tN\n; b: 0",
    "#\r\n",
]
NOTES += ["Büro: 3; ok: TRUE ", "long: " + "word " * 4000]
EDGE_CASE_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    "Bad gateway",
    '{"sample_response": null}',
]
EDGE_CASE_RESPONSES += [
    '{"sample_response": {"industry": "Cut"}',
    '{"sample_response": "text"}',
]
EDGE_CASE_RESPONSES += [
    '{"sample_response": {"industry": "Tail"}} x',
    '[{"sample_response": {}}]',
]
EDGE_CASE_RESPONSES += [
    "{'sample_response': {'industry': 'Quotes'}}",
    ' {"sample_response": {}}\n',
]
EDGE_CASE_LOOKUPS = [
    None,
    "",
    "{}",
    "null",
    '["a"]',
    '{"cut.example": "1"',
    '{"n.example": 5}',
]
EDGE_CASE_LOOKUPS += [
    '{"a.example": "1", "a.example": null}',
    '{"b\\u00fcro.example": "2\\n"}',
]
EDGE_CASE_LOOKUPS += [
    '{"x.example": {"y": "1"}}',
    '{"tail.example": "1"} x',
    '\n{ "": "" }\n',
]
EDGE_CASE_LOOKUPS += [
    '{"büro.example": null, "b\\u00fcro.example": "3"}',
    "{'q.example': '1'}",
]

HEADERS = {
    "claims": ["claim_id", "company_ein", "service_date", "amount", "claim_type"],
    "plans": ["company_ein", "plan_type", "carrier_name", "start_date", "end_date"],
    "employees": [
        "person_id",
        "full_name",
        "title",
        "email",
        "company_ein",
        "start_date",
        "notes",
    ],
    "other": ["Plan Type", "cost ($)", "Région n°²"],
}
EDGE_CASE_FIELDS = [
    "",
    "",
    '""',
    "NA",
    '"NULL"',
    " 7",
    "+7",
    "007",
    "1.",
    ".5",
    "1e3",
    "1.234",
    " ",
]
EDGE_CASE_FIELDS += [
    "1234567890123456789",
    '"$1,200.00"',
    '"say ""hi"""',
    "a\\b",
    "-",
    "2024-02-30",
]
EDGE_CASE_LINES = [
    "",
    ",,",
    '"",""',
    '"open',
    'a"b',
    '"a"b,c',
    '"""',
    "1,2",
    "1,2,3,4,5,6,7,8,9",
    " ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _DataGenerator(seed)
    claims = [generator.claim() for _ in range(900)]
    new_feed = [generator.resent(claim) for claim in claims[::4]] + [
        generator.claim() for _ in range(60)
    ]
    changes = [generator.change(change_id) for change_id in range(150)]
    positions = [*generator.sample(range(-500, 5000), 398), 2**40, 2**62]
    return {
        "claims_raw": generator.with_copies(claims),
        "claims_new_feed": generator.with_copies(new_feed),
        "plans_raw": generator.with_copies([generator.plan() for _ in range(350)]),
        "employees_raw": generator.employees(positions),
        "employee_changes": generator.with_copies(changes),
        "company_lookup": [
            (domain, generator.choice([*EINS, None])) for domain in DOMAINS[:-1]
        ],
        "lookup_files": list(enumerate(generator.lookup_bodies())),
        "expected_counts": generator.expected_counts(),
        "enrichment_replies": generator.replies(),
        "csv_lines": [
            line for file_index in range(48) for line in generator.upload(file_index)
        ],
        "load_marks": [
            ("employees", "2024-09-01"),
            ("claims", generator.date_text()),
            ("x", "never"),
        ],
    }


class _DataGenerator(Random):
    def either(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(rows, len(rows))

    def ein(self) -> str | None:
        return self.either(
            self.either(self.choice(EINS), EINS[:1], 0.33), EDGE_CASE_EINS
        )

    def day(self, step: int = 1) -> date:
        return date(2023, 6, 1) + timedelta(days=self.randrange(0, 940, step))

    def date_text(self, day: date | None = None) -> str | None:
        time_of_day = self.either("", [" 00:00:00", " 12:30:00", "T23:59:59"])
        return self.either(f"{day or self.day()}{time_of_day}", EDGE_CASE_DATES)

    def received_at(self) -> datetime:
        cutoffs = [(2024, 1, 1), (2025, 1, 1), (2025, 7, 1), (2025, 9, 1), (2026, 1, 1)]
        date_parts = self.either(self.day(step=3).timetuple()[:3], cutoffs, 0.05)
        offset_micros = self.choice([0, 0, 0, -1, 1, 9_000_000_000])
        return datetime(*date_parts) + timedelta(microseconds=offset_micros)

    def claim(self) -> tuple:
        claim_id = self.either(self.either(self.randrange(700), [None]), [7], 0.33)
        amount = self.either(
            self.choice(["10", "20", "30", "99.99", "700"]), EDGE_CASE_AMOUNTS, 0.07
        )
        values = (
            self.ein(),
            self.date_text(),
            amount and Decimal(amount),
            self.choice(PLAN_TYPES),
        )
        return claim_id, *values, self.received_at()

    def resent(self, claim: tuple) -> tuple:
        return tuple(
            self.either(old, [new], 0.2) for old, new in zip(claim, self.claim())
        )

    def plan(self) -> tuple:
        start = self.day(step=4)
        end = start + timedelta(
            days=self.choice([-1, 0, 2, 3, 3, 7, 11, 12, 30, 47, 120])
        )
        start_text = self.either(self.date_text(start), ["0001-01-01"], 0.01)
        end_text = self.either(self.date_text(end), ["2099-12-31", "9999-12-31"], 0.02)
        values = (
            self.ein(),
            self.choice(PLAN_TYPES),
            self.choice(CARRIERS),
            start_text,
            end_text,
        )
        return *values, self.received_at()

    def person(self) -> tuple:
        return (
            self.either(self.randrange(260), [None]),
            self.either(
                self.choice([*NAMES, f"Person {self.random()}"]),
                ["Name Withheld"],
                0.33,
            ),
            self.choice(TITLES),
            self.either(
                f"a{self.randrange(60)}@{self.choice(DOMAINS)}", EDGE_CASE_EMAILS
            ),
            self.either(self.ein(), [None]),
            self.date_text(self.day(step=90)),
        )

    def employees(self, positions: list[int]) -> list[tuple]:
        rows = self.with_copies(
            [(*self.person(), self.choice(NOTES)) for _ in positions]
        )
        employees = []
        for position, row in zip(positions, rows):
            # Don't ingest 2025 start dates before 2025, or later runs would find no new rows.
            starts_in_2025 = (row[5] or "").startswith("2025")
            received_at = max(
                self.received_at(), datetime(2025 if starts_in_2025 else 2000, 1, 1)
            )
            employees.append((position, *row, received_at))
        return employees

    def change(self, change_id: int) -> tuple:
        person_id, *values = self.person()
        updated_at = self.choice([None, datetime(2024, 5, 1), self.received_at()])
        is_deleted = self.choice([False, False, True, None])
        person_id = self.either(person_id, [1, 2, 1000], 0.33)
        return change_id, person_id, *values, is_deleted, updated_at, self.received_at()

    def expected_counts(self) -> list[tuple]:
        counts = [None, 0, 1, 8, 10, 12, 15, 16, 20, 32, 40, 160, 2**62]
        return [
            (ein, self.choice(counts)) for ein in [*EINS[:-2], "", "none", "99-9999999"]
        ]

    def lookup_bodies(self) -> list[str | None]:
        updates = [
            {domain: self.ein() for domain in self.sample(DOMAINS, 2)} for _ in range(5)
        ]
        bodies = [*map(json.dumps, updates), *EDGE_CASE_LOOKUPS]
        return self.sample(bodies, len(bodies))

    def replies(self) -> list[tuple]:
        def make_response_body(attempt: int) -> str | None:
            industry = self.choice(["Cafés", 'Say "Cheese"', None])
            payload = {
                "industry": industry,
                "revenue": f"{attempt}M",
                "headcount": "5",
                "x": [1],
            }
            return self.either(
                json.dumps({"sample_response": payload}), EDGE_CASE_RESPONSES, 0.3
            )

        return [
            (
                ein,
                attempt,
                self.choice([200, 200, 503, 404, None]),
                make_response_body(attempt),
            )
            for ein in [*EINS, *EDGE_CASE_EINS[1:]]
            for attempt in self.sample(range(0, 8), 7)
        ]

    def upload(self, file_index: int) -> list[tuple]:
        source = ["employees", "claims", "plans", "claims", "employees", "other"][
            file_index % 6
        ]
        columns = HEADERS[source]
        variants = [
            columns[::-1],
            columns[1:],
            [*columns, columns[1]],
            [*columns, "A b", "a-B"],
            [""],
        ]
        variants += [
            [*columns, '"memo'],
            [f'"{name}"' for name in columns],
            [*columns, '"x,""y"""'],
        ]
        header = self.either(columns, variants, 0.5) if file_index else columns
        edge_case_rate = self.choice([0, 0.15])
        n_records = self.choice([0, 1, 6, 25]) if file_index else 250
        lines = [self.either("", ["\ufeff"], 0.2) + ",".join(header)]
        lines += [
            self.either(self.record(header), EDGE_CASE_LINES, edge_case_rate)
            for _ in range(n_records)
        ]
        first_line_no = self.choice([0, 1, 5])
        return [
            (f"{source}/up {file_index}.csv", first_line_no + 2 * n, text)
            for n, text in enumerate(lines)
        ]

    def record(self, header: list[str]) -> str:
        defaults = {
            "service_date": self.day(),
            "amount": "-12.5",
            "title": '"Clerk, Senior"',
        }
        fields = [defaults.get(name.strip('"'), self.randrange(100)) for name in header]
        return ",".join(self.either(str(field), EDGE_CASE_FIELDS) for field in fields)
