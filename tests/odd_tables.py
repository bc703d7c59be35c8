"""Generate a small test warehouse from seeded random rows and hand-written edge cases.

All patients, records and malformed lines are synthetic.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardline.schemas import WAREHOUSE_TABLES

NAN = float("nan")
CODES = [
    f"{family}{number}" for family in ("DIAG", "DRUG", "LAB") for number in range(1, 13)
]
EDGE_CASE_CODES = [
    "lab1",
    "LAB1 ",
    "PROC7",
    "",
    "DIAGé",
    "DIAG\U0001f600",
    "DIAGＡ",
    'LAB,"x"\\',
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "07/19/2016",
    "2021-02-30T10:00:00Z",
    "2021-02-03T10:00:00",
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def date_from_offset(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def _events(rng: random.Random, patient_ids: range) -> list[tuple]:
    descriptions = [
        "plain",
        'with, a "quote"',
        "ends in \\",
        "two\nlines",
        " ünï ",
        "",
        None,
    ]
    rows = []
    for patient_id in patient_ids:
        predictive_codes = CODES[:6] if patient_id % 5 < 2 else CODES[6:12]
        for _ in range(rng.randint(1, 25)):
            code = rng.choice(
                rng.choices([predictive_codes, CODES, EDGE_CASE_CODES], [4, 5, 1])[0]
            )
            event_date = (
                None if rng.random() < 0.03 else date_from_offset(-rng.randrange(2400))
            )
            value = rng.choices([1.0, 0.0, -2.5, None, NAN], [20, 1, 1, 1, 1])[0]
            rows.append((patient_id, code, rng.choice(descriptions), event_date, value))
    return [
        *rows,
        *rows[:20],
        (None, "DIAG1", "nobody", date_from_offset(0), 1.0),
        (None,) * 5,
    ]


def _generate_hospital_tables(rng: random.Random) -> dict[str, list[tuple]]:
    events = _events(rng, range(1, 121))
    events += [
        (999, "LAB1", "device", date_from_offset(-i % 90), 1.0) for i in range(900)
    ]
    events += [
        (2**40, "DIAG9", None, date_from_offset(-30 - gap), 1.0)
        for gap in (-1, 0, 2000, 2001)
    ]
    events += [
        (-5, "DIAG1", None, date_from_offset(0), 1.0),
        (-5, None, None, date_from_offset(2001), None),
    ]
    events += [
        (500, "DRUG1", None, None, 1.0),
        (501, "DRUG1", None, date_from_offset(0), 1.0),
    ]
    mortality = [
        (p, date_from_offset(rng.randrange(-60, 60)), 1)
        for p in range(1, 121)
        if p % 5 < 2
    ]
    mortality += mortality[:3] + [
        (1, date_from_offset(-400), 1),
        (5, None, 1),
        (2**40, date_from_offset(0), 1),
    ]
    mortality += [
        (2, date_from_offset(0), 0),
        (3, date_from_offset(0), None),
        (501, None, 1),
        (700, date_from_offset(5), 1),
    ]
    mortality += [(None, date_from_offset(0), 1)]
    feature_indices = [0, 3189, *range(5, 3000, 90)]
    return {
        "patient_events": events,
        "mortality": mortality,
        "scoring_events": _events(rng, range(1001, 1031))
        + [(1031, "LAB2", None, None, 1.0)] * 128
        + [(1032, "PROC7", None, date_from_offset(0), 1.0)],
        "event_feature_map": list(zip(feature_indices, [*CODES[:-2], "DRUG404"])),
    }


def _generate_sample_tables(
    rng: random.Random, feature_indices: list[int]
) -> dict[str, list[tuple]]:
    texts = []
    for _ in range(700):
        label = int(rng.random() < 0.4)
        predictive_indices = (
            feature_indices[:6]
            if label == (rng.random() < 0.9)
            else feature_indices[6:12]
        )
        active_indices = {
            *rng.sample(predictive_indices, 2),
            *rng.sample(feature_indices, 5),
        }
        pairs = [f"{idx}:{rng.randint(1, 6) / 6:.6f}" for idx in active_indices]
        texts.append(" ".join([str(label), *pairs]))
    valid = [
        "1",
        " 0\t5:1  0:.5 ",
        "1.0 3189:1e-1",
        "-0 007:+2.",
        "0 95:0",
        "1e0 5:-1",
        texts[0],
    ]
    invalid = [
        "",
        " ",
        "2 5:1",
        "1 5:",
        "1 5:1 05:1",
        "1 3190:1",
        "1 -1:1",
        "0 5:nan",
        "0 5:1e999",
    ]
    invalid += [
        "x",
        "1 5:1:1",
        "1 99999999999:1",
        "1 5:1d",
        "5:1",
        "1 5:0x1p3",
        "1\xa05:1",
    ]
    lines = [
        ("validate" if i % 4 == 0 else "train", text) for i, text in enumerate(texts)
    ]
    lines += [
        (split, text) for split in ("train", "validate") for text in valid + invalid
    ]
    lines += [("holdout", "1 0:1"), ("holdout", "1 5:1e6")]
    rng.shuffle(lines)
    weights = [
        (model_id, idx, rng.gauss(1 if idx in feature_indices[:6] else -0.3, 1))
        for model_id in (10, 2, 7)
        for idx in rng.sample(feature_indices, 28)
    ]
    return {
        "sample_lines": [(3 * i + 1, *line) for i, line in enumerate(lines)],
        "model_weights": [*weights, (11, 1, 0.5)],
    }


def _generate_clinic_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_timestamp() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(INVALID_TIMESTAMPS)
        utc_offset = rng.choice(["Z", "-08", "-0500", "+05:30", "+14:00"])
        return f"{date_from_offset(start_day + rng.randrange(900))}T{rng.randrange(24):02}:15:00{utc_offset}"

    def add_noise(term: str) -> str | None:
        return rng.choices(
            [term, term.upper(), f"  {term} ", " ", None], [20, 4, 4, 1, 1]
        )[0]

    diagnoses, labs, orders = [], [], []
    edge_case_readings = [
        "1,200",
        " 98 ",
        "",
        "NaN",
        "Infinity",
        ">400",
        "1e999",
        "-1e1",
        None,
        "110",
        "6.0",
    ]
    for number in range(150):
        patient_id, group = f"{number:09}-01", number % 3
        start_day = -900 if number % 4 else 10
        codes = [
            ["250.00", "250.3", "401.1"],
            ["401.1", "v70", "272.4"],
            ["250.01", "v18.0"],
        ]
        drugs = [
            ["metformin", "lantus", "aspirin"],
            ["aspirin", "crème", "glucose"],
            ["lantus"],
        ]
        for _ in range(rng.randrange(5)):
            diagnoses.append(
                (patient_id, generate_timestamp(), add_noise(rng.choice(codes[group])))
            )
        for _ in range(rng.randrange(5)):
            orders.append(
                (patient_id, generate_timestamp(), add_noise(rng.choice(drugs[group])))
            )
        for _ in range(rng.randrange(7)):
            lab_name, baseline = rng.choice(
                [("glucose", 95), ("glucose, bedside", 95), ("hba1c", 5.2)]
            )
            reading = f"{baseline * rng.uniform(0.9, 1.1 if group == 1 else 1.6):.1f}"
            reading = rng.choice(edge_case_readings) if rng.random() < 0.15 else reading
            labs.append(
                (patient_id, generate_timestamp(), add_noise(lab_name), reading)
            )

    noon = "2019-05-05T12:00:00Z"
    diagnoses += [
        ("same day", noon, "250.02"),
        ("by zone", noon, "250.92"),
        (None, noon, "250.00"),
    ]
    diagnoses += [("text code", noon, "250.30"), ("", noon, "648.01")]
    orders += [("same day", noon, "lantus"), ("same day", noon, "actos")]
    orders += [
        ("by zone", "2019-05-05T23:00:00-05", "lantus"),
        ("by zone", noon, "actos"),
    ]
    labs += [
        ("all skipped", noon, "glucose", "negative"),
        ("zero", noon, "sérique", "0"),
    ]
    # Patients whose only feature is unique to them would produce repeated eigenvalues and ambiguous PCA axes.
    orders += [("text code", noon, "aspirin"), ("", noon, "metformin")]
    codes_by_kind = {
        "diagnosis": [
            "250.00",
            "250.00 ",
            "V70",
            "401.1",
            "250.01",
            "",
            "never used",
            "250.3",
        ],
        "lab": ["Glucose", "HBA1C", "metformin", "Glucose, Bedside", "SÉRIQUE"],
        "medication": ["Lantus ", "METFORMIN", "CRÈME", " ", "aspirin"],
    }
    return {
        "diagnoses": diagnoses + diagnoses[:5],
        "lab_results": labs + labs[:5],
        "medication_orders": orders,
        "candidate_codes": [
            (kind, code) for kind, codes in codes_by_kind.items() for code in codes
        ],
    }


def _generate_delivery_rows() -> list[tuple]:
    header = "Patient_ID,Date_Resulted,Test_Name,Result_Value"
    files = {
        ("events", 8): [
            "2,DIAG1,moves the window,2024-01-05,1",
            "2,DIAG1,moves the window,2024-01-05,1",
            "+800,LAB1,new patient,2024-01-01,1e2,extra",
            "3,LAB2,no value,2023-12-31",
            "patient_id,event_id,event_description,event_date,event_value",
            "",
            '4,LAB1,"shifted, by a comma",2024-01-02,1',
        ],
        ("events", 15): [
            "6,DRUG2,years late,2018-03-01,-.5",
            "7,LAB3,,2024-01-14,NaN",
            " 8,LAB3,padded,2024-01-14,1",
            "9223372036854775808,LAB3,too large,2024-01-14,1",
            "8,,no code,2024-01-14,1",
            "8,LAB3,short date,2024-1-14,1",
        ],
        ("events", 22): ["8,LAB3,no such day,2023-02-29,1"],
        ("mortality", 8): [
            "4,2018-06-01,1",
            "1,2024-01-01,1",
            "501,2020-03-01,1,",
            "9,,1",
            "",
        ],
        ("mortality", 15): [
            "4,2017-06-01,1",
            "6,2015-01-01,1",
            "8,2024-01-01,0",
            "8,2024-01-01,1 ",
        ],
        ("lab_results", 8): [
            header,
            'p1,2024-01-02T10:00:00Z,"Glucose, ""Rapid""","1,200"',
            'p1,, Sodium ,""',
            "p2,too,short",
            "p2,one,too,many,",
            "",
            header,
            "#p3,a\\,b,c",
            ",,,",
        ],
        ("lab_results", 15): [header],
    }
    return [
        (f"{feed} {delivery_day}.csv", line_no, feed, date(2024, 1, delivery_day), text)
        for (feed, delivery_day), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in WAREHOUSE_TABLES[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")


def write_warehouse(folder: Path) -> str:
    rng = random.Random(7)
    tables = _generate_hospital_tables(rng)
    tables |= _generate_sample_tables(
        rng, [idx for idx, _ in tables["event_feature_map"]]
    )
    tables |= _generate_clinic_tables(rng) | {"export_lines": _generate_delivery_rows()}
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)
