"""Small test tables dominated by edge cases. All names and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

REGIONS = [
    "Alba",
    "Borgo d'Oro",
    "Città",
    "Zeta",
    "eta",
    'Say "so"',
    'back\\slash\'s "x"',
    "",
    "Ａlba",
    "\U0001f600lba",
]
LONG_TEXT = "long " * 150
MISSPELLINGS = [
    "alba",
    " Alba ",
    "Albaa",
    "Citta",
    "CITTÀ",
    "Old Zeta",
    "Loop 1",
    "Self",
    LONG_TEXT,
]
AGE_GROUPS = ["20-29", "20-29 ", "80-89", "90+", "", None]
VACCINES = ["A", "b", "é", "", None]
AREAS = [1, 1, 1, 2, 3, -4, 2**62, None]

# Date ranges covering every period boundary, a DST transition, a leap day and implausible years.
DAYS = [
    date.fromisoformat(start) + timedelta(days=offset)
    for start, n_days in [
        ("1021-03-01", 1),
        ("2020-12-25", 12),
        ("2021-03-25", 10),
        ("2021-04-29", 4),
        ("2021-05-30", 4),
        ("2021-06-24", 10),
        ("2021-12-30", 4),
        ("2024-02-28", 3),
        ("9021-03-01", 1),
    ]
    for offset in range(n_days)
]
ARRIVAL_DELAY_HOURS = [-24, 0, 0, 2.5, 24, 24, 26.5, 48, 72, 96, 24 * 40]

EDGE_CASE_DATES = [
    "2021-02-30",
    "2021-3-5",
    "05/03/2021",
    "",
    " 2021-01-05",
    "0000-01-01",
    "２０２１-01-01",
]
EDGE_CASE_NUMBERS = [
    *(
        " 12 ",
        "+12",
        "0012",
        "-12",
        "-0",
        "0" * 30 + "7",
        str(2**63 - 1),
        str(-(2**63)),
    ),
    *(
        "",
        " ",
        "n/a",
        "12.5",
        "12.",
        "12e2",
        "\t12",
        "12\t",
        "1 2",
        "+",
        "+-1",
        "１２",
        str(2**63),
    ),
]
EDGE_CASE_SITE_NAMES = [
    '"Hall, east"',
    '"The ""Big"" One"',
    '""',
    '"open',
    'mid"dle',
    '"a"b',
    "a\\",
    " ",
]
SITE_NAMES = [
    *(
        "Hall",
        "hall ",
        " HALL",
        "Hal",
        "Halls",
        "Walls",
        "Wells",
        "Clinic",
        "Clinic é",
        "CLINIC É",
    ),
    *(
        "a",
        "b",
        "ab",
        "",
        "  ",
        None,
        "tab\there\r\n",
        'it\'s "both" \\',
        "100% + \x00\x7f",
    ),
    *(
        "\U0001f600 tent",
        "\U0001f601 tent",
        f"{LONG_TEXT}{LONG_TEXT}x",
        f"{LONG_TEXT}y{LONG_TEXT}x",
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every campaign table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_region() -> str | None:
        return choice(REGIONS[:2] * 8 + REGIONS * 2 + MISSPELLINGS + [None])

    def random_count() -> int | None:
        return choice(
            [None, -7, 0, 1, 1, 2, 3, 5, rng.randrange(40), rng.randrange(3000)]
        )

    def make_dose_row() -> dict:
        day = choice(DAYS)
        delay = timedelta(
            hours=choice(ARRIVAL_DELAY_HOURS), microseconds=choice([0, 0, 0, 1, -1])
        )
        count_columns = (
            "total",
            "male",
            "female",
            "first_doses",
            "second_doses",
            "single_doses",
        )
        return {
            "dose_date": choice([day] * 15 + [None]),
            "area_id": choice(AREAS),
            "vaccine": choice(VACCINES),
            "age_group": choice(AGE_GROUPS),
            "region_name": random_region(),
            "received_at": datetime.combine(day, datetime.min.time()) + delay,
            **{name: random_count() for name in count_columns},
        }

    def with_duplicates(rows: list[dict], include_late: bool) -> list[dict]:
        duplicates = [
            dict(row) for row in [rows[0]] * 20 + rng.sample(rows, len(rows) // 10)
        ]
        for row in duplicates[::2] if include_late else []:
            row["received_at"] += timedelta(days=100)
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    def make_date_field() -> str:
        return choice(
            [f"{choice(DAYS)}"] * 8
            + [f"{choice(DAYS)}T10:00:00", choice(EDGE_CASE_DATES)]
        )

    def make_numeric_fields(n: int) -> list[str]:
        return [
            choice([str(rng.randrange(90))] * 12 + [choice(EDGE_CASE_NUMBERS)])
            for _ in range(n)
        ]

    def make_region_fields() -> list[str]:
        return ["c1", "c2", "c3", random_region() or ""]

    def make_file_rows(make_fields) -> list[tuple]:
        def make_line() -> str:
            fields = make_fields()
            complete = ",".join(fields)
            truncated = ",".join(fields[: rng.randrange(len(fields))])
            return choice(
                [complete] * 12
                + [complete + ',"note, long"', truncated, ";".join(fields), "", "  "]
            )

        # Four files: a valid header, data on the first line, an empty first line, and header only.
        headers = {
            "a.csv": "h," * 13,
            "sub/b é.csv": ",".join(make_fields()),
            "c.csv": "",
        }
        rows = [("only header.csv", 7, "lonely")]
        for first_line_no, (file_name, header) in enumerate(headers.items(), start=1):
            body = [make_line() for _ in range(150)]
            body += [header, header, "lonely", *body[:5]]
            rng.shuffle(body)
            rows += [
                (file_name, first_line_no + 2 * i, text)
                for i, text in enumerate([header, *body])
            ]
        return rng.sample(rows, len(rows))

    unmatched_report = {
        "area_id": 9,
        "dose_date": "2021-01-01",
        "total": 1,
        "first_doses": 1,
    }
    return {
        "summary_lines": make_file_rows(
            lambda: [make_date_field(), *make_numeric_fields(7), *make_region_fields()]
        ),
        "detail_lines": make_file_rows(
            lambda: [
                *(
                    make_date_field(),
                    choice(VACCINES) or "",
                    *make_numeric_fields(1),
                    choice(AGE_GROUPS) or "",
                ),
                *make_numeric_fields(5),
                *make_region_fields(),
            ]
        ),
        "site_lines": make_file_rows(
            lambda: [
                "7",
                choice(["Hall"] * 8 + EDGE_CASE_SITE_NAMES),
                "MOBILE",
                *make_region_fields(),
            ]
        ),
        "population_lines": make_file_rows(
            lambda: [random_region() or "", *make_numeric_fields(1)]
        ),
        "dose_summary": [
            *with_duplicates([make_dose_row() for _ in range(700)], include_late=True),
            unmatched_report,
        ],
        "dose_detail": with_duplicates(
            [make_dose_row() for _ in range(1200)], include_late=True
        ),
        "summary_updates": with_duplicates(
            [
                {**make_dose_row(), "update_id": update_id}
                for update_id in range(-5, 150)
            ],
            include_late=False,
        ),
        "vaccination_sites": [
            (
                choice(AREAS),
                choice(SITE_NAMES),
                choice(["MOBILE", "", None]),
                random_region(),
            )
            for _ in range(150)
        ],
        "region_population": [
            *((name, rng.randrange(1, 30_000)) for name in REGIONS[1:]),
            *(
                ("Alba", 20_000),
                ("Alba", 20_000),
                ("Alba", 800),
                ("Citta", 50),
                ("Unheard", 9),
            ),
            *(("alba", 0), ("Albaa", -5), ("Self", None), (None, 10)),
        ],
        "region_zones": [
            *zip(
                REGIONS,
                ["North", "North", "North", "North", "01", "", "a/b=c", "(none)"],
            ),
            ("Albo", "North"),
        ],
        "region_aliases": [
            *(
                ("Citta", "Città"),
                ("Old Zeta", "Mid Zeta"),
                ("Mid Zeta", "Zeta"),
                ("Self", "Self"),
            ),
            *(("Loop 1", "Loop 4"), ("Loop 4", "Loop 3")),
            *(("Loop 3", "Loop 5"), ("Loop 5", "Loop 4")),
        ],
    }
