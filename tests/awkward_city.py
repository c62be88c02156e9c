"""Synthetic incident test data with deliberate skew, boundary values and corrupt records.

Timestamps and coordinates lie on coarse grids with one unit of jitter, so every threshold is both
hit exactly and missed by one. A third of the records share one type, precinct and neighbourhood.
"""

import csv
import io
import json
from random import Random

from sirenlake.schema import INCIDENT_COLUMNS
from tests.records import (
    make_export_lines,
    make_incident,
    make_message,
    make_revision,
    format_timestamp,
)

DAY = 86_400

BOROUGHS = ["NORTH"] * 6 + ["SOUTH"] * 3 + ["north", " NORTH", "É", "É", "～", "🚨"]
TYPES = [
    "ALARM: SHOP",
    "ALARM: HOME",
    "FIRE",
    'SAYS "HELP", TWICE',
    "TWO\n\nLINES",
    "A\\B",
    "\\N",
]
RARE_TYPES = ["～", "🚨", '"', '"\n"', ",", "\n", "x" * 3000]
RESPONSE_SECONDS = [-60, 0, 1, 59, 60, 61, 300, 599, 600, 601, 900, 3600, 7199, 7200]
OPEN_SPANS = [-1, 0, 1, 300, 900, 3600, 3 * 3600, 2 * DAY, 30 * DAY + 1]
EXTREME_DAY_OFFSETS = [-738_000, -19_724, -19_723, -8_766, 2_900_000]
INVALID_VALUES = [
    None,
    None,
    "",
    "",
    " ",
    "  ",
    "\t",
    "n/a",
    "0",
    "007",
    "12345678",
    "24:00:00",
    "7:05:00",
]
BAD_TIMESTAMPS = [
    "02/30/2024 01:00:00 AM",
    "1/2/2024 1:05:00 PM",
    "01/01/2024 00:10:00 AM",
]
BAD_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "{}",
    "[]",
    "null",
    "7",
    '{"cad_evnt_id":"1"} trailing',
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "raw_incidents": _generate_records(rng, 1500, days=90),
        "export_lines": _generate_export_lines(rng),
        "incident_feed": _generate_feed(rng),
        "incident_revisions": _generate_revisions(rng),
    }


def csv_text(records: list[list[str | None]], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(records)
    return buffer.getvalue()


def _random_near_boundary(rng: Random, step: int, num_steps: int) -> int:
    return step * rng.randrange(num_steps) + rng.choice([-1, 0, 0, 0, 1])


def _generate_record(rng: Random, days: int) -> tuple[int, dict]:
    is_hotspot = rng.random() < 1 / 3
    day = (
        0
        if is_hotspot
        else rng.choice(EXTREME_DAY_OFFSETS if rng.random() < 0.02 else range(days))
    )
    entered_at = day * DAY + _random_near_boundary(rng, 300, 288)
    dispatched_at = entered_at + _random_near_boundary(rng, 300, 4)
    grid_size = 20 if is_hotspot else 150
    record = make_incident(
        rng.randrange(3000) if rng.random() < 0.98 else 55,
        entered_at,
        nypd_pct_cd="7" if is_hotspot else rng.choice(["7", "8", "9", "07"]),
        boro_nm=rng.choice(BOROUGHS),
        geo_cd_x=str(400 + _random_near_boundary(rng, 60, grid_size)),
        geo_cd_y=str(400 + _random_near_boundary(rng, 60, grid_size)),
        radio_code=rng.choice(["1A", "1B", "2"]),
        typ_desc=TYPES[0] if is_hotspot else rng.choice(TYPES * 9 + RARE_TYPES),
        cip_jobs=rng.choice(["Routine", "Urgent"]),
        disp_ts=format_timestamp(dispatched_at),
        arrivd_ts=format_timestamp(
            dispatched_at + rng.choice(RESPONSE_SECONDS)
        ).lower(),
        closng_ts=format_timestamp(
            entered_at + rng.choice(OPEN_SPANS * 50 + [30 * DAY])
        ),
    )
    for name in INCIDENT_COLUMNS:
        if rng.random() < 0.04:
            record[name] = rng.choice(
                [*INVALID_VALUES, *BAD_TIMESTAMPS, f"{record[name]}\n"]
            )
    return entered_at, record


def _generate_records(rng: Random, count: int, days: int) -> list[dict]:
    records = [_generate_record(rng, days)[1] for _ in range(count)]
    records += rng.choices(records, k=count // 20)
    records += [
        record | {"latitude": None} for record in rng.choices(records, k=count // 20)
    ]
    rng.shuffle(records)
    return records


def _generate_revisions(rng: Random) -> list[dict]:
    records = _generate_records(rng, 500, days=100)
    rev_ids = rng.sample(range(10_000), len(records))
    return [
        make_revision(n, rng.randrange(3) * DAY, record)
        for n, record in zip(rev_ids, records)
    ]


def _generate_export_lines(rng: Random) -> list[dict]:
    columns = [name.upper() for name in INCIDENT_COLUMNS]
    headers = {
        -3: columns,
        1: [
            " CAD_EVNT_ID\t",
            '"CREATE_DATE"',
            "",
            "",
            *columns[4:],
            "notes, free",
            "LATITUDE ",
        ],
        2: ["CAD\nEVNT\nID", ' " CREATE_DATE', *columns[2:5]],
        5_000_000_000: columns,
    }
    lines = make_export_lines(9, csv_text([columns]))
    for index, (file_id, header) in enumerate(headers.items()):
        rows = [
            list(record.values())
            for record in _generate_records(rng, 200 >> index, days=30)
        ]
        rows += [
            header,
            header,
            [],
            [],
            [""],
            ["  "],
            ["", ""],
            rows[0][:9],
            [*rows[1], "x", "y"],
        ]
        rng.shuffle(rows)
        text = csv_text(
            [header, *rows], csv.QUOTE_ALL if index == 3 else csv.QUOTE_MINIMAL
        )
        lines += make_export_lines(file_id, text, first_no=-7 * index, step=index + 1)
    rng.shuffle(lines)
    return lines


def _generate_feed(rng: Random) -> list[dict]:
    delays = [
        0,
        0,
        0.5,
        300,
        600,
        600.001,
        900,
        7200,
        7200.001,
        -7200,
        -7200.001,
        2 * DAY,
    ]
    messages = []
    for _ in range(500):
        entered_at, record = _generate_record(rng, days=2)
        for omitted_columns in (
            ["disp_ts", "arrivd_ts", "closng_ts"],
            ["arrivd_ts", "closng_ts"],
            [],
        ):
            fields = {
                name: value
                for name, value in record.items()
                if name not in omitted_columns
            }
            if rng.random() < 0.1:
                fields |= {
                    "boro_nm": rng.choice([None, *BOROUGHS]),
                    "extra": {"a": [1]},
                }
            payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
            if rng.random() < 0.08:
                mutated_payloads = [payload[:-1], payload[:40], f" {payload}\n"]
                payload = rng.choice([*BAD_PAYLOADS, *mutated_payloads])
            received_at = min(max(entered_at, 0), 2 * DAY) + rng.choice(delays)
            messages.append(
                make_message(len(messages) * 7919 % 10_007, received_at, payload)
            )
    messages += rng.choices(messages, k=100) + messages[1:2] * 100
    rng.shuffle(messages)
    return messages
