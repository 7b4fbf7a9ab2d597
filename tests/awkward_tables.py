"""Small edge-case datasets with ties, zeros, nulls, duplicates and boundary values.

All rows are synthetic, and the malformed labels and CSV lines are intentional.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

from pyspark.sql import SparkSession

from epitally.plans.inputs import DEFAULT_REGIONS
from epitally.schema import AGE_ORDER, BYTE_ORDER_MARK, SEXES
from tests.support import make_table_df, write_parquet

OFFICIAL_REGIONS = [
    *DEFAULT_REGIONS,
    "KOTA ARVENDRI",
    "PULAU O'VERÉ",
    "A/B, C",
    "*",
    "50% = ~half",
]
REGIONS = [
    *OFFICIAL_REGIONS * 4,
    *(
        None,
        "",
        " ",
        "=*",
        "kota  arvendra",
        "KOTA ARVENDRO",
        "KAB. BELUMIRAZ",
        "PULAU O'VERE",
    ),
    *("KOTA\N{NO-BREAK SPACE}DAVUTAVIR\t", "\N{STETHOSCOPE}", "\N{FULLWIDTH TILDE}"),
]
AGES = [
    *AGE_ORDER * 3,
    None,
    "",
    "  ",
    "14-May",
    "â‰¥50",
    " 25_49",
    "40-44",
    "50+",
    "\t?",
    "0\n4",
]
GENDERS = [*SEXES * 5, None, "", "L", "perempuan"]
COUNTS = [1, 1, 1, 1, 2, 2, 2, 3, 0, 0, -1, -2, None, None, 40]
YEARS = [2019, 2021, 2021, 2022, 2022, 2022, 2023, 2023, 1900, None]
NOTES = [
    None,
    None,
    "",
    " x ",
    'a"b,c',
    "two\r\nlines\n",
    "\\",
    "NULL",
    "#",
    "\N{STETHOSCOPE}",
]

HEADER = "id,nama_kabupaten_kota,kelompok_umur,jenis_kelamin,jumlah_kasus,tahun"
HEADERS = [
    HEADER,
    BYTE_ORDER_MARK + HEADER.upper(),
    ",".join(f'"{name}"' for name in HEADER.split(",")),
    HEADER + ',Year,id,,"a,b.`c"',
    "tahun,jumlah_kasus,jenis_kelamin,kelompok_umur,nama_kabupaten_kota",
    HEADER + ",TAHUN",
    HEADER.replace(",", ";"),
    HEADER.replace("tahun", " tahun"),
    "",
    None,
]
VALID_NUMBERS = [" 7 ", "007", "+4", "-2", "3000000000"]
INVALID_NUMBERS = ["", " ", "-", "n/a", "1,204", "3.0", "9" * 20, "\t5", "٣", "1e3"]


def _random_timestamp(rng: random.Random, year: int, month: int) -> datetime:
    next_month_start = datetime(year + month // 12, month % 12 + 1, 1)
    days = rng.choice([-3, 0, 0, 2, 2, 2, 10, 10, 45, 400])
    minutes = rng.choice([0, 0, 30, 60, 90, 150])
    micros = rng.choice([0, 0, 0, 1, -1])
    return next_month_start + timedelta(days=days, minutes=minutes, microseconds=micros)


def _random_case_values(rng: random.Random) -> tuple:
    return tuple(rng.choice(pool) for pool in (REGIONS, AGES, GENDERS, COUNTS, YEARS))


def _generate_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for report_id in range(-5, 700):
        values = _random_case_values(rng)
        month = rng.choice([1, 2, 3, 3, 7, 11, 12, 12])
        submitted_at = _random_timestamp(rng, max(values[-1] or 2020, 2018), month)
        facility_id = rng.choice([None, 1, 1, 1, 1, 2, 3, 4, 5, 6, 9, 14, 99])
        month = rng.choice([month] * 12 + [None, 0, 13])
        rows.append(
            (report_id, facility_id, *values, month, submitted_at, rng.choice(NOTES))
        )
    return rows + rng.choices(rows[:60], k=80)


def _generate_corrections(rng: random.Random) -> list[tuple]:
    rows = []
    for correction_id in rng.sample(range(1000), 200):
        report_id = rng.choice([7, rng.randrange(40), rng.randrange(800)])
        corrected_at = _random_timestamp(
            rng, rng.choice([2018, 2021, 2022, 2024]), rng.choice([3, 12])
        )
        rows.append(
            (
                correction_id,
                report_id,
                rng.random() < 0.25,
                corrected_at,
                *_random_case_values(rng),
            )
        )
    return rows + rng.choices(rows, k=20)


def _random_csv_field(rng: random.Random, text: str) -> str:
    if set(text) & set(',"') or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _random_csv_line(rng: random.Random, header: str) -> str:
    values_by_column = {
        "nama_kabupaten_kota": [*REGIONS, 'say "so"'],
        "kelompok_umur": AGES[:-1],
        "jenis_kelamin": GENDERS,
        "jumlah_kasus": INVALID_NUMBERS + VALID_NUMBERS * 2 + ["1", "2"] * 5,
        "tahun": ["2022"] * 8 + ["2021", " 2019", "999", "", "2021/2022", "3000000000"],
        "id": ["1", "-2147483648", ""],
    }
    column_names = header.lstrip(BYTE_ORDER_MARK).replace('"', "").lower().split(",")
    fields = [
        rng.choice(values_by_column.get(name, ["", ".5", "1."])) or ""
        for name in column_names
    ]
    fields = rng.choice([fields] * 8 + [fields[:-2], [*fields, "surplus"]])
    line = ",".join(_random_csv_field(rng, text) for text in fields)
    return rng.choice([line] * 20 + ["", "  ", ",", header])


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    rows = [(100, 1, HEADER)]
    for file_id, header in enumerate(HEADERS):
        rows += [] if header is None else [(file_id, 1, header)]
        rows += [
            (file_id, line_no, _random_csv_line(rng, header or HEADER))
            for line_no in range(2, 70)
        ]
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    def random_regions() -> list | None:
        sampled_regions = rng.choices([*REGIONS, "NOWHERE"], k=rng.randrange(7))
        return rng.choice(
            [sampled_regions] * 6 + [None, OFFICIAL_REGIONS[::-1], REGIONS, [None]]
        )

    years = [None, 2020, 2021, 2022, 2023]
    formats = [None, "CSV", "csv", "Excel", "JSON", " CSV"]
    return [
        (
            i,
            _random_timestamp(rng, 2024, 2),
            rng.choice(years),
            random_regions(),
            rng.choice(formats),
        )
        for i in range(150)
    ]


def _generate_facilities(rng: random.Random) -> list[tuple]:
    parent_ids = {1: None, 2: 1, 3: 3, 4: 5, 5: 6, 6: 4, 7: 4, 8: 77}
    parent_ids |= {i: i - 1 for i in range(9, 16)}
    dates = [
        None,
        None,
        date(2021, 3, 1),
        date(2021, 3, 2),
        date(2022, 7, 30),
        date(2022, 7, 31),
    ]
    regions = [None, *OFFICIAL_REGIONS[:3]]
    return [
        (
            i,
            rng.choice([None, "Clinic"]),
            None,
            rng.choice(regions),
            parent_id,
            *rng.sample(dates, 2),
        )
        for i, parent_id in parent_ids.items()
    ]


def write_edge_case_tables(spark: SparkSession, output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    strata = product(
        [*OFFICIAL_REGIONS[:-1], "KOTA ARVENDRO"], (2019, 2020, 2022), AGE_ORDER, SEXES
    )
    border_regions = [*OFFICIAL_REGIONS[1:], "KOTA ARVENDRO", "ELSEWHERE"]
    tables = {
        "case_reports": _generate_reports(rng),
        "case_corrections": _generate_corrections(rng),
        "csv_lines": _generate_csv_lines(rng),
        "dashboard_requests": _generate_requests(rng),
        "facilities": _generate_facilities(rng),
        "region_register": [
            (name, rng.choice("PQR"), "city") for name in OFFICIAL_REGIONS
        ],
        "region_population": [
            (
                *key,
                rng.choice(
                    [None, 0] if key[0] == "*" else [None, 0, -5, 900, 40_000, 300_000]
                ),
            )
            for key in strata
        ],
        "region_borders": sorted(
            {
                (rng.choice(border_regions), rng.choice(border_regions))
                for _ in range(18)
            }
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(make_table_df(spark, name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_tables_without_reports(spark: SparkSession, output_dir: Path) -> str:
    """Write the edge-case tables with no reports, corrections or CSV deliveries."""
    write_edge_case_tables(spark, output_dir)
    for name in ("case_reports", "case_corrections", "csv_lines"):
        write_parquet(make_table_df(spark, name, []), output_dir / f"{name}.parquet")
    return str(output_dir)
