"""Generate a small random export from edge-case values, with many nulls, ties and duplicate keys.

All data is synthetic, including the deliberately malformed timestamps and lines.
"""

import random
from datetime import UTC, datetime, timedelta

from partyloom.schema import INPUT_COLUMNS
from tests.support import csv_line

CLASSES = (
    ["4410"] * 9 + ["4412"] * 4 + ["0", "00", "-1", " 4410", "NULL", "a|b", "", None]
)
IDS = [str(number) for number in range(1, 19)] + [
    *["0", "-3", "+4", "007", "5.", "6.90", ".5", " 8", "9\n", "TMP1", "٣", "", None],
    *["2147483647", "2147483648", "0" * 30 + "2", "9" * 45],
]
TIMES = [
    *[
        "2009-06-01",
        "2010-01-01",
        "2015-03-01",
        "2015-02-28 23:59:59",
        "2015-03-02",
        "2019-12-31",
        "2020-02-29",
    ],
    *[
        "2020-01-01 00:00:00.000",
        "2020-01-01",
        "2023-10-15 12:00:00",
        "2023-10-15 12:00:00.001",
        "2023-12-01",
    ],
    *[
        "2023-09-24 02:30:00",
        "2024-01-15 12:00:00",
        "2024-01-15 12:00:00.001",
        "2024-01-15 11:59:59.999",
    ],
    *[
        "2024-01-01",
        "2024-02-01 08:00:00",
        "2099-12-31",
        "1582-10-10",
        "1799-12-31",
        "9999-12-31",
    ],
] * 2 + [
    *["NULL"] * 9,
    *[None] * 4,
    *[
        "null",
        "TBD",
        "",
        "03/25/2021",
        "2021-02-30",
        "2021-1-5",
        " 2020-01-01",
        "2020-01-01\n",
        "0000-01-01",
    ],
    *[
        "2020-01-01T00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "2020-01-01 00:00:00.5",
    ],
]
EDGE_CASE_NAMES = [
    *[
        "Acme",
        "ACME ",
        "acme\t co",
        "Acme  Co",
        "Acne Co",
        "Zed",
        "amy",
        "Éva",
        "éva",
        "Straße",
        "STRASSE",
    ],
    *[
        "a|b",
        'say "hi", twice',
        "back\\slash",
        "tail\\",
        "two\nlines",
        "cr\rlf\r\n",
        "～",
        "\U0001f600",
        "#1",
    ],
    *["NULL", " null ", " ", "", None, None],
]
NAMES = EDGE_CASE_NAMES * 3 + [f"Firm {number}" for number in range(300)]
EDGE_CASE_TAX_IDS = ["12-3", "123", "0123", "000-00", "PENDING", "NULL", "٣", "", None]
TAX_IDS = EDGE_CASE_TAX_IDS * 20 + [f"9-{number}" for number in range(500)]
GROUPS = ["G1", "G1", "G2", "G3", "g1", "0G2", "G4", "NULL", "", "4410~1"]
ACCOUNTS = ["1", "1", "01", "2", "A:B", "", "0"]
CODES = [
    *[
        ("1", "Employer"),
        ("2", "Broker"),
        ("3", "Policyholder"),
        ("3", "Policyholder"),
        ("4", "Affiliate"),
    ],
    *[
        ("5", "In Force"),
        ("6", "In Force"),
        ("6", "Lapsed"),
        ("7", None),
        ("8 ", "Padded"),
        ("9", ""),
    ],
    *[(None, "Nothing"), ("", "Empty"), ("10", "Policyholder"), ("10", "Payer")],
]
UNITS = [
    *[
        (" East", "ACTIVE", "1"),
        ("West", "active", "2"),
        ("Twin", "ACTIVE", "3"),
        ("Twin ", "ACTIVE", None),
    ],
    *[
        ("Twin", "INACTIVE", "5"),
        (None, "ACTIVE", "6"),
        ("Tab\t", "ACTIVE", "7"),
        ("", "ACTIVE", "8"),
    ],
    *[("South", "ACTIVE ", "9"), ("South", None, "10")],
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all ten stored tables."""
    rng = random.Random(seed)
    tables = _make_inputs(rng, scale=3)
    tables["organization_updates"] = _make_updates(rng, tables["organizations"])
    tables["landing_lines"], tables["manifests"] = _make_landing_tables(rng)
    return tables


def _make_inputs(rng: random.Random, scale: int) -> dict[str, list[tuple]]:
    pick = rng.choice

    def random_key_variant(key: str) -> str | None:
        return pick([key] * 6 + [f" {key}", f"{key}  ", f"{key}\t", None])

    def make_reference() -> str | None:
        group = pick([*GROUPS, "G9", " G1"])
        account = pick([*ACCOUNTS, " 1", "9"])
        return pick([f"{group}:{account}"] * 8 + [group, None])

    def make_lookup_row() -> tuple:
        row = {
            header: pick(["x", "y", " ", "NULL", "", None])
            for header in INPUT_COLUMNS["group_lookup"]
        }
        group = pick(GROUPS)
        row |= {
            "group_noabc": random_key_variant(group),
            "acct_noabc": random_key_variant(pick(ACCOUNTS)),
            "group_nmabc": (
                None if group == "G4" else pick([pick(EDGE_CASE_NAMES)] * 3 + [None])
            ),
            "curr_cdabc": pick(
                ["East ", "West", "Twin", "Tab", "South", "Nowhere", " ", None]
            ),
            "no_of_lvsabc": pick(
                ["9", "10", "007", "999999999", "1000000000", "12.0", "-1", "n/a", None]
            ),
            "prty_fed_idabc": pick(EDGE_CASE_TAX_IDS),
        }
        return tuple(row.values())

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10)

    orgs = [(pick(CLASSES), pick(IDS)) for _ in range(30 * scale)]
    contracts = [
        (pick(["7"] * 12 + ["07", "", None]), pick([str(n)] * 20 + [None]))
        for n in range(60 * scale)
    ]
    codes = ["2", "2", "3", "3", "4", "7", "8", "9", "10", "99", "", None]
    return {
        "organizations": add_duplicates(
            [
                (
                    *pick(orgs),
                    pick(NAMES),
                    pick(TAX_IDS),
                    pick(TIMES),
                    pick(["1", *codes]),
                )
                for _ in range(40 * scale)
            ]
        ),
        "party_roles": add_duplicates(
            [(*pick(orgs), pick(codes), *pick(contracts)) for _ in range(130 * scale)]
        ),
        "contract_stubs": add_duplicates(
            [
                (
                    *pick(contracts),
                    pick(TIMES),
                    pick(TIMES),
                    pick(["5", "5", "6", "7", "99", None]),
                    make_reference(),
                )
                for _ in range(90 * scale)
            ]
        ),
        "domain_codes": CODES,
        "contacts": add_duplicates(
            [
                (*pick(orgs), pick(EDGE_CASE_NAMES), pick(TIMES), pick(TIMES))
                for _ in range(150 * scale)
            ]
        ),
        "group_lookup": add_duplicates([make_lookup_row() for _ in range(20 * scale)]),
        "master_orgs": UNITS,
    }


def _make_updates(rng: random.Random, organizations: list[tuple]) -> list[tuple]:
    pick = rng.choice
    updates = []
    for update_id in rng.sample(range(-50, 1000), 200):
        organization = pick(organizations)
        org_key = pick([organization[:2]] * 9 + [(pick(CLASSES), pick(IDS))])
        name, tax_id = pick(
            [organization[2:4], (pick(EDGE_CASE_NAMES), organization[3]), (None, None)]
        )
        received_at = datetime(2024, 1, 16, 12, tzinfo=UTC) + timedelta(
            hours=pick([0, 0, 11.999, 12, 30, 400])
        )
        updates.append(
            (
                update_id,
                received_at,
                pick("UUUD"),
                *org_key,
                name,
                tax_id,
                pick(TIMES),
                organization[5],
            )
        )
    return updates + rng.sample(updates, 30)


def _make_landing_tables(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    lines = []
    for region in ("north", "south"):
        for name, rows in _make_inputs(rng, scale=1).items():
            for part in range(2):
                file_lines = _make_file_lines(
                    rng, list(INPUT_COLUMNS[name]), rows[part::2]
                )
                lines += [
                    (f"{region}/{name}", f"{part}.csv", 3 * n + 1, text)
                    for n, text in enumerate(file_lines)
                ]
    lines += [
        ("blank", "0.csv", 1, " "),
        ("bare", "0.csv", 1, ",".join(INPUT_COLUMNS["party_roles"])),
    ]
    lines += [
        ("partial", "0.csv", 1, "CABC, iabc,nameabc"),
        ("partial", "0.csv", 2, "1,2,three"),
    ]

    north, south = (
        [f"{region}/{name}" for name in INPUT_COLUMNS] for region in ("north", "south")
    )
    manifests = {
        "north": north,
        "../south *=%": [*south, "ignored"],
        "007": [*north[:4], *south[4:]],
        "no records": [north[0], "bare", *north[2:]],
        "short": north[:5],
        "swapped": [south[1], south[0], *south[2:]],
        "gaps": ["partial", "", "blank", "absent", *north[4:]],
    }
    manifest_rows = [
        (name, 2 * n + 5, folder)
        for name, folders in manifests.items()
        for n, folder in enumerate(folders)
    ]
    return rng.sample(lines, len(lines)), rng.sample(manifest_rows, len(manifest_rows))


def _make_file_lines(
    rng: random.Random, headers: list[str], rows: list[tuple]
) -> list[str]:
    column_order = rng.sample(range(len(headers)), len(headers))
    quote_all = rng.random() < 0.5
    header = csv_line(
        [
            *(rng.choice([str.upper, str.title])(headers[n]) for n in column_order),
            "",
            headers[0],
        ],
        quote_all,
    )
    lines = ["  "] * rng.randrange(2) + [header]
    for row in rows:
        fields = [
            row[n] and row[n].replace("\n", " ").replace("\r", " ")
            for n in column_order
        ] + ["extra", "second"]
        fields = rng.choice(
            [fields] * 12 + [fields[:-3], [*fields, None], [*fields, "resent"]]
        )
        lines += [
            csv_line(fields, quote_all),
            *rng.choice([[]] * 20 + [[""], ["\t"], [header]]),
        ]
    return lines
