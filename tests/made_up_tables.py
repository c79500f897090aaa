"""Synthetic raw tables for tests. All companies, incidents and corrupted values are fictional."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from breachlake.datasets import (
    DELIVERIES,
    EXTRACTS,
    FINANCIAL,
    INCIDENTS,
    LEAKAGE_CATALOG,
    MARKET,
    SECTORS,
    UPDATES,
    Dataset,
)
from tests.comparison import Record

ALL_DATASETS = (*EXTRACTS, UPDATES, DELIVERIES, SECTORS, LEAKAGE_CATALOG)
FEED_START = datetime(2026, 3, 1, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_MALFORMED_DATES = (
    None,
    "",
    "unknown",
    "2021-02-30",
    "2021-2-3",
    " 2021-02-03",
    "2021-02-03\n",
    "2021-02-03T24:00:00Z",
)
_EDGE_DATES = (
    "1969-12-31T23:00:00Z",
    "1970-01-01T01:00:00Z",
    "2020-02-29",
    "2021-12-31T23:59:59Z",
    "1500-03-01",
)
_FREE_TEXT = (
    None,
    None,
    "",
    " padded ",
    'a "quoted", word',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "São Tomé",
)
_CATEGORIES = {
    "company_name": ("Acme", "Acme", "Acme", "ACME", "Borel", "Çedilla", "", None),
    "country_hq": (
        "US",
        "US",
        "NA",
        "BR",
        "us",
        "USA",
        "BR\n",
        "DE",
        "FR",
        "GB",
        "JP",
        "IN",
        "",
        None,
    ),
    "industry_primary": (
        "52",
        "52",
        "62",
        "31-33",
        "Retail",
        "retail",
        "a.b`c",
        "Banks",
        "",
        None,
    ),
    "attack_vector_primary": (
        "ransomware",
        "ransomware",
        "\u00a0RansomWare\t",
        "apt",
        "ddos",
        "worm",
        " ",
        None,
    ),
    "attribution_confidence": (
        "confirmed",
        "Probable ",
        "suspected",
        "unknown",
        "likely",
        "",
        None,
    ),
    "data_type": (
        "personal",
        "PERSONAL",
        "saúde",
        "it's ${x}",
        "\U0001f600",
        "\uff5e",
        None,
    ),
    "data_source_type": ("press", " Press", "filing", None),
}


def write_tables(
    output_dir: Path, tables: Mapping[str, Sequence[Record]], files: int = 3
) -> str:
    """Write every dataset as Parquet part files. Omitted datasets are empty and omitted columns are null."""
    for dataset in ALL_DATASETS:
        rows = tables.get(dataset.name, [])
        for part_index in range(files):
            write_part(output_dir, dataset, rows[part_index::files], part_index)
    return str(output_dir)


def write_part(
    output_dir: Path, dataset: Dataset, rows: Sequence[Record], number: int
) -> Path:
    columns = (
        {"row_no": "bigint", **dataset.columns} if dataset.extract else dataset.columns
    )
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    part_path = output_dir / f"{dataset.name}.parquet" / f"part-{number}.parquet"
    part_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_path)
    return part_path


def generate_dirty_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate tables with a hot key (a third of the rows), null and empty IDs, and mostly dirty values."""
    rng = random.Random(seed)
    return {
        INCIDENTS.name: _generate_extract(rng, INCIDENTS, 600),
        FINANCIAL.name: _generate_extract(rng, FINANCIAL, 700),
        MARKET.name: _generate_extract(rng, MARKET, 500),
        UPDATES.name: _generate_feed(rng, 200),
        DELIVERIES.name: _generate_deliveries(rng),
        SECTORS.name: [
            {"industry_code": code, "sector_name": "Banks"} for code in ("52", "62")
        ],
        LEAKAGE_CATALOG.name: [
            dict(
                zip(LEAKAGE_CATALOG.columns, (i, "any", name, risk, "Because.", action))
            )
            for i, (name, risk, action) in enumerate(
                [
                    ("downtime_hours", "label_input", "remover_do_ml"),
                    ("downtime_hours", "hindsight", "remover"),
                    ("flag_alto_impacto", "label_input", "remover"),
                    ("notes_fin", "outcome", "remover"),
                    ("employee_count", "none", "manter"),
                    ("NOTES", "curation", "remover"),
                ]
            )
        ],
    }


def _generate_extract(rng: random.Random, dataset: Dataset, count: int) -> list[Record]:
    rows = [_row(rng, dataset) for _ in range(count)]
    rows += rng.choices(rows, k=count // 10)
    row_numbers = rng.sample(range(-50, 3 * count), len(rows))
    return [{**row, "row_no": row_number} for row, row_number in zip(rows, row_numbers)]


def _generate_feed(rng: random.Random, count: int) -> list[Record]:
    messages = [
        {
            **_row(rng, INCIDENTS),
            "update_id": i - 5,
            "sent_at": FEED_START + timedelta(minutes=37 * i),
        }
        for i in range(count)
    ]
    messages += rng.choices(messages, k=count // 5) + [messages[9]] * (count // 2)
    return rng.sample(messages, len(messages))


def _row(rng: random.Random, dataset: Dataset) -> Record:
    return {
        name: _generate_value(rng, name, sql_type)
        for name, sql_type in dataset.columns.items()
    }


def _generate_value(rng: random.Random, column_name: str, sql_type: str) -> Any:
    if column_name == "incident_id":
        return rng.choices(
            [f"INC-{rng.randrange(500)}", "INC-hot", None, "", "inc-1 "],
            [60, 33, 3, 2, 2],
        )[0]
    if column_name.endswith(("_date", "_at")):
        day = f"202{rng.randrange(1, 4)}-{rng.randrange(1, 13):02}-{rng.choice((1, 15, 28)):02}"
        return rng.choices(
            [
                day,
                f"{day}T23:30:00Z",
                rng.choice(_MALFORMED_DATES),
                rng.choice(_EDGE_DATES),
            ],
            [6, 2, 2, 1],
        )[0]
    match sql_type:
        case "double":
            repeated_value = rng.choice((0.0, -0.0, -0.05, -3.0, 100.0, 500.0, 5000.0))
            return rng.choices(
                [rng.lognormvariate(5, 2), repeated_value, None, math.nan],
                [12, 4, 3, 1],
            )[0]
        case "int":
            return rng.choice((1, 2, 3, 4, None))
        case "boolean":
            return rng.choice((True, False, None))
    return rng.choice(_CATEGORIES.get(column_name, _FREE_TEXT))


def _generate_deliveries(rng: random.Random) -> list[Record]:
    long_note = 'a ""long"", note\n' * 20_000
    files = [
        (dataset.name, _generate_csv_text(rng, dataset))
        for dataset in EXTRACTS
        for _ in range(4)
    ]
    files += [files[0]] * 6
    files += [
        (INCIDENTS.name, ""),
        (FINANCIAL.name, ""),
        (INCIDENTS.name, "\ufeff\r\n\n"),
        (MARKET.name, "Incident ID,Is Halted?,only in header"),
        (
            INCIDENTS.name,
            '\ufeff"incident,id",Notes,NOTES,Notes,*,\r\n\r\nA,x,y\n""\n,,,,,,\nB,5" disk,"open""',
        ),
        (
            INCIDENTS.name,
            f'\n\nincident_id,notes,employee.count\nL,"{long_note}",1e3\nM,," 12 "\nN,,30d\nO,,NaN\n',
        ),
        ("other/feed", "id,is_new\n1,TRUE\n2,maybe,3\n"),
    ]
    timestamps = [FEED_START + timedelta(hours=rng.randrange(4)) for _ in files]
    return [
        dict(
            zip(
                DELIVERIES.columns,
                (file_id, dataset, f"file-{file_id}.csv", timestamp, text),
            )
        )
        for file_id, ((dataset, text), timestamp) in enumerate(zip(files, timestamps))
    ]


def _generate_csv_text(rng: random.Random, dataset: Dataset) -> str:
    column_names = rng.sample(list(dataset.columns), len(dataset.columns) - 1)
    format_header = rng.choice(
        (str.upper, lambda name: f" *{name.title().replace('_', ' - ')} (é)", str)
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n")))
    writer.writerow([*map(format_header, column_names), "Is Verified", "Desk nº"])
    for _ in range(12):
        row = _row(rng, dataset)
        fields = [
            rng.choices([row[name], "n/a", "1,200", "1"], [20, 1, 1, 1])[0]
            for name in column_names
        ]
        fields += [rng.choice(("TRUE", "0", " true", "")), "7", "one too many"]
        writer.writerow(fields[: len(column_names) + rng.randint(-2, 3)])
    return buffer.getvalue()
