"""Generate a small portal dataset that covers edge cases. All values, including the malformed text, are synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MEASURES = ["east_ft", "north_ft", "ground_ft", "depth_ft", "casing_ft", "flow_gpm"]
NAN, INF = float("nan"), float("inf")
EDGE_CASE_NUMBERS = ["12", "12.0", "12e0", " 12 ", "+.5", "5.", "-0", "0", "1E3", "\t7"]
EDGE_CASE_MISSING_VALUES = [None, "", "NaN", " -nan", "NAN"]
EDGE_CASE_TEXTS = [
    '""',
    " ",
    "N/A",
    "none",
    "NULL",
    "1,000",
    "1_000",
    "12d",
    "0x10",
    "１２",
    "é",
    "é",
    "\U0001f600",
    "￮",
]
EDGE_CASE_NARRATIVES = [
    "a\tb",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    " padded ",
    "${env:HOME}",
    "it's",
    "x" * 30_000,
]
START = dt.datetime(2024, 1, 1)


def write_portal(folder: Path) -> Path:
    rng = random.Random(7)
    wells = _make_wells(rng)
    crashes = _make_raw_export(rng, 240, _make_crash)
    tables = {
        "valuations": _make_raw_export(rng, 130, _make_valuation),
        "donations": _make_raw_export(rng, 150, _make_donation),
        "crashes": crashes,
        "crash_feed": _make_crash_feed(rng, crashes["row_id"].to_pylist()),
        "exam_results": _make_raw_export(rng, 260, _make_exam_result, header=False),
        "meter_reads": _make_raw_export(rng, 420, _make_meter_read, header=False),
        "wells": wells,
        "new_wells": _make_new_wells(rng, wells.to_pylist()),
        "well_centers": _make_well_centers(),
        "embeddings": _make_embeddings(rng),
        **_make_exports(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.sample(range(len(table)), len(table))),
            folder / f"{name}.parquet",
        )
    return folder


def _make_ids(rng, n):
    """Generate sorted, unique, non-contiguous ids, some of which exceed 32 bits."""
    return sorted(rng.sample(range(5 * n), n - 5) + rng.sample(range(2**40, 2**60), 5))


def _value_or_edge_case(rng, value, *edge_case_groups, chance=0.04):
    for edge_cases in edge_case_groups:
        if rng.random() < chance:
            return rng.choice(edge_cases)
    return None if value is None else str(value)


def _make_raw_export(rng, n, make_row, header=True):
    """Generate a skewed raw export in which a third of the rows are duplicates of a single row."""
    rows = [make_row(rng) for _ in range(n)]
    hot_row = min(
        rows,
        key=lambda row: sum(
            cell
            in (
                *EDGE_CASE_MISSING_VALUES,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_NARRATIVES,
                "inf",
                "ERR",
            )
            for cell in row.values()
        ),
    )
    for index in rng.sample(range(n), n // 3):
        rows[index] = hot_row
    for index in range(0, n, 17):
        rows[index] = rows[index - 1]
    names = list(rows[0])
    if header:
        rows[0] = rows[n // 2] = dict(zip(names, names))
    return pa.table(
        {"row_id": _make_ids(rng, n)}
        | {name: pa.array([row[name] for row in rows], pa.string()) for name in names}
    )


def _make_valuation(rng):
    row = {"condo_section": f"S{rng.randrange(999)}"}
    for building in ("comp2", "condo", "comp1"):
        units = rng.randrange(1, 200)
        metrics = {
            "units": units,
            "year_built": rng.choice([0, 1920, 1950, 1999]),
            "gross_sqft": units * rng.randrange(700, 900),
            "gross_income": units * rng.randrange(9_000, 20_000),
            "market_value": _value_or_edge_case(
                rng,
                units * rng.randrange(50_000, 90_000),
                ["inf", "9007199254740992"],
                chance=0.01,
            ),
            "income_per_sqft": round(rng.uniform(5, 40), 2),
            "value_per_sqft": round(rng.uniform(30, 200), 2),
        }
        fields = {
            name: _value_or_edge_case(
                rng, value, EDGE_CASE_NUMBERS, EDGE_CASE_MISSING_VALUES, chance=0.008
            )
            for name, value in metrics.items()
        } | {
            "address": _value_or_edge_case(
                rng, f"{rng.randrange(999)} SOME ROAD", EDGE_CASE_TEXTS
            ),
            "neighborhood": rng.choice(
                ["HILL"] * 12
                + ["hill"] * 4
                + [None, "", "", "DOCKS"]
                + [f"N{rng.randrange(30)}"] * 6
            ),
            "block_lot": f"1-{rng.randrange(9999)}",
            "building_class": rng.choice(["R4-LIFT", "R2 WALK/UP", "r4-lift"]),
        }
        if building != "condo":
            fields["miles"] = (
                "0.1" if building == "comp1" else str(rng.randrange(30) / 10)
            )
        if building == "comp2" and rng.random() < 0.06:
            fields = dict.fromkeys(fields) | {"address": '""'}
        row |= {f"{building}_{name}": value for name, value in fields.items()}
    return row


def _make_donation(rng):
    return {
        "election_year": rng.choice(["2021", "2021.0", "2025"]),
        "office_code": rng.choice(["1", "1.0", "55", "IS", None] + ["5"] * 9),
        "schedule": _value_or_edge_case(
            rng,
            rng.choice(["A", "a", "A.b", "a_2", "x`y z"]),
            [None, "", "é", "é", "it's ${x}"],
            chance=0.12,
        ),
        "donor_name": f"Donor {rng.randrange(500)}",
        "occupation": rng.choice([None, "", "cook"]),
        "amount": _value_or_edge_case(
            rng,
            rng.choice([10, 25, -50, rng.randrange(5000)]),
            EDGE_CASE_NUMBERS,
            EDGE_CASE_MISSING_VALUES,
            ["-inf"],
        ),
        "pay_method": _value_or_edge_case(
            rng,
            rng.choice(["cash", "card"]),
            [None, "Card", "\U0001f600", "￮"],
            chance=0.15,
        ),
    }


def _make_crash(rng):
    invalid_dates = [
        None,
        "2021-02-30",
        "2021-2-03",
        "2021-02-03 ",
        "0000-01-01",
        "2021-13-01",
        "2021-02-03\n",
    ]
    return {
        "crash_date": _value_or_edge_case(
            rng,
            f"2020-0{rng.randrange(1, 4)}-{rng.randrange(10, 30)}",
            invalid_dates,
            chance=0.15,
        ),
        "crash_time": f"{rng.randrange(24)}:30",
        "district": _value_or_edge_case(
            rng, rng.choice(["NORTH", "north", "EAST "]), [None, ""]
        ),
        "postal_code": rng.choice([None, "", "NaN", "70001"]),
        "x_feet": _value_or_edge_case(
            rng, rng.randrange(3000), EDGE_CASE_MISSING_VALUES, ["inf"], chance=0.02
        ),
        "y_feet": _value_or_edge_case(rng, rng.randrange(3000), EDGE_CASE_NUMBERS),
        "on_street": _value_or_edge_case(
            rng, f"STREET {rng.randrange(99)}", EDGE_CASE_TEXTS, chance=0.2
        ),
        "injured": _value_or_edge_case(rng, rng.randrange(3), EDGE_CASE_NUMBERS),
        "killed": "0",
        "speed_limit": _value_or_edge_case(
            rng, rng.choice([25, 40]), EDGE_CASE_MISSING_VALUES
        ),
        "vehicles": rng.choice(["1", "2", "2.0", "5+"]),
        "surface": f"surface {rng.randrange(10)}",
        "factor": f"factor {rng.randrange(11)}",
        "vehicle_type": _value_or_edge_case(
            rng, "CAR", ["car", "NaN", None], chance=0.1
        ),
        "damage_cost": _value_or_edge_case(
            rng, int(rng.lognormvariate(6, 1.5)), EDGE_CASE_MISSING_VALUES
        ),
        "narrative": _value_or_edge_case(
            rng,
            f"note {rng.randrange(99)}",
            EDGE_CASE_NARRATIVES,
            EDGE_CASE_TEXTS,
            chance=0.3,
        ),
    }


def _make_crash_feed(rng, row_ids):
    messages = []
    for msg_id in _make_ids(rng, 150):
        change_kind = rng.choice(["put"] * 8 + ["delete", "delete", "PUT", None])
        payload = _make_crash(rng) | rng.choice(
            [{}] * 8 + [{"surface": "lava"}, {"damage_cost": "ask"}, {"surface": None}]
        )
        messages.append(
            {
                "msg_id": msg_id,
                "row_id": rng.choice(
                    [row_ids[5]] * 10
                    + row_ids[:15]
                    + [None, 10**6, 10**6 + 1, 10**6 + 2]
                ),
                "change_kind": change_kind,
                "edited_at": rng.choice(
                    [
                        START
                        + dt.timedelta(
                            hours=12 * rng.randrange(8), microseconds=-rng.randrange(2)
                        )
                    ]
                    * 15
                    + [None]
                ),
                "sent_at": START + dt.timedelta(days=rng.randrange(30)),
            }
            | (dict.fromkeys(payload) if change_kind == "delete" else payload)
        )
    return pa.Table.from_pylist(messages + rng.sample(messages, 25))


def _make_exam_result(rng):
    scale = rng.choice([300, 600])
    suppressed_values = ["NA", "null", None, "inf", "NAN"]
    metrics = {
        "tested": rng.randrange(200),
        "mean_score": round(rng.gauss(scale, 9), 1),
    }
    metrics |= {f"level{level}_count": rng.randrange(50) for level in range(1, 5)} | {
        "pass_pct": rng.randrange(1000) / 10
    }
    return {
        "district": rng.choice(
            ["D1"] * 30
            + ["D2"] * 20
            + ["d1"] * 8
            + [None, "", f"D{rng.randrange(3, 6)}"]
        ),
        "grade": rng.choice(["3", "4", "All"]),
        "exam_year": "2020",
        "subject": rng.choice(["maths", "Reading"]),
        "student_group": rng.choice(["none", "all", "None", "N/A", None]),
        "withheld": rng.choice(["yes", "NA", ""]),
        "exam_name": "YEARLY",
    } | {
        name: _value_or_edge_case(
            rng, value, suppressed_values, EDGE_CASE_NUMBERS, chance=0.02
        )
        for name, value in metrics.items()
    }


def _make_meter_read(rng):
    names = ["night_wh", "morning_wh", "midday_wh", "evening_wh", "peak_w"]
    if rng.random() < 0.1:
        return {name: rng.choice(["0", "-0", "0.0", "0e0"]) for name in names}
    upper_bound = rng.choice([3] * 10 + [900] * 10 + [50_000])
    return {
        name: _value_or_edge_case(
            rng,
            rng.randrange(upper_bound),
            EDGE_CASE_MISSING_VALUES + ["ERR", "inf"],
            EDGE_CASE_NUMBERS,
            chance=0.02,
        )
        for name in names
    }


def _make_measures(rng):
    draw = rng.random()
    if draw < 0.3:
        vector = [1000.0 * rng.randrange(70), 50_000.0, 0.0, 0.0, 0.0, -0.0]
    elif draw < 0.85:
        vector = [
            rng.gauss(rng.choice([0, 4000]), 900),
            rng.gauss(0, 900),
            *(float(rng.randrange(400)) for _ in range(4)),
        ]
    else:
        vector = [rng.uniform(-1e6, 1e6) for _ in MEASURES]
    if rng.random() < 0.08:
        vector[rng.choice([0, 3, 5, 5, 5])] = rng.choice([None, NAN, INF, -INF])
    return dict(zip(MEASURES, vector))


def _make_wells(rng):
    """Generate a chain of wells spaced exactly 1000 apart, two nearly overlapping clusters and isolated outliers.

    About a third of the wells share identical measures, which skews the data.
    """
    hot_measures = dict(zip(MEASURES, [0.0, 0.0, 100.0, 100.0, 100.0, 100.0]))
    wells = [
        {
            "well_id": well_id,
            "field_id": rng.choice([1, 2, None]),
            "lease_id": rng.choice(
                [None, 1, 1, rng.randrange(40)] + [rng.randrange(40)] * 4
            ),
        }
        | (hot_measures if rng.random() < 1 / 3 else _make_measures(rng))
        for well_id in _make_ids(rng, 400)
    ]
    return pa.Table.from_pylist(wells)


def _make_new_wells(rng, wells):
    filings = [
        {"well_id": well_id, "field_id": 1}
        | (
            {name: source_well[name] for name in MEASURES}
            if rng.random() < 0.3
            else _make_measures(rng)
        )
        | {
            "filed_at": rng.choice(
                [
                    START
                    + dt.timedelta(
                        days=7 * rng.randrange(3),
                        microseconds=rng.choice([-1, 0, 0, 1]),
                    )
                ]
                * 12
                + [None]
            ),
            "sent_at": START + dt.timedelta(days=rng.randrange(60)),
        }
        for well_id, source_well in zip(
            [well["well_id"] for well in wells[::15]] + list(range(10**7, 10**7 + 110)),
            wells,
        )
    ]
    return pa.Table.from_pylist(filings + rng.sample(filings, 20))


def _make_well_centers():
    centers = {
        3: (4000, 0),
        5: (0, 0),
        8: (30_000, 50_000),
        9: (0, 0),
        2**35: (9e9, 9e9),
    }
    return pa.Table.from_pylist(
        [
            {"center_id": id_} | dict(zip(MEASURES, map(float, (*coords, 0, 0, 0, 0))))
            for id_, coords in centers.items()
        ]
    )


def _make_embeddings(rng):
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(90)]
    vectors += (
        [vectors[0]] * 25
        + [None, [], vectors[1][:63], vectors[1] + [0.0]]
        + [[invalid_value] + vectors[2][1:] for invalid_value in (None, NAN, INF)]
    )
    return pa.table(
        {
            "vec_id": _make_ids(rng, len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


_COLUMN_GENERATORS = {
    "count": lambda rng: _value_or_edge_case(
        rng, rng.randrange(500), EDGE_CASE_NUMBERS, ["", "NaN", "-999"]
    ),
    "depth": lambda rng: _value_or_edge_case(
        rng, round(rng.gauss(0, 50), 2), ["-999", "-999.0", "0"], chance=0.3
    ),
    "big": lambda rng: _value_or_edge_case(
        rng, rng.randrange(9), ["9223372036854775807", "9223372036854775808", "inf"]
    ),
    "spoiled": lambda rng: _value_or_edge_case(
        rng, rng.randrange(500), ["ERR", " ", "1,000"], chance=0.05
    ),
    "kind": lambda rng: _value_or_edge_case(
        rng, rng.choice("abc"), ["", "A", " Unknown ", "-", "?", "UNKNOWN"], chance=0.15
    ),
    "note": lambda rng: _value_or_edge_case(
        rng,
        f"note {rng.randrange(99)}",
        EDGE_CASE_TEXTS + ["a\tb", 'a"b', '"a', "b\\"],
        chance=0.4,
    ),
    "": lambda rng: rng.choice(["", "nan", "1"]),
}


def _format_line(rng, cells, sep):
    def format_cell(cell):
        must_quote = sep in cell or cell.startswith('"')
        return (
            '"' + cell.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else cell
        )

    return sep.join(map(format_cell, cells))


def _make_exports(rng):
    """Generate export files with varied schemas and formats.

    One file holds a third of the lines, and some have no header, no data or no catalog row.
    """
    formats = {
        file_id: rng.choice(["tsv", "csv", "csv", "CSV", None])
        for file_id in range(1, 27)
    }
    contents = {
        21: [None, "", '"never closed'],
        22: ["only a header"],
        23: ["a", " ", "1", '""', "2", '"' + '""x' * 10_000 + '"'],
    }
    contents[24] = ["note"] + [f"note {number}" for number in range(12)]
    for file_id in [*range(1, 21), 99]:
        sep = "," if formats.get(file_id) == "csv" else "\t"
        kinds = (
            list(_COLUMN_GENERATORS)
            if file_id == 1
            else rng.choices(list(_COLUMN_GENERATORS), k=rng.randrange(1, 6))
        )
        header = [rng.choice([kind, kind, kind, "value"]) for kind in kinds]
        lines = rng.choice([[], [], [None, "", '"a"b']]) + [
            _format_line(rng, header, sep)
        ]
        for _ in range(220 if file_id == 1 else rng.choice([3, 6, 7, 20, 30, 50])):
            cells = [_COLUMN_GENERATORS[kind](rng) for kind in kinds]
            line = _format_line(
                rng, rng.choice([cells] * 40 + [header, cells[1:], cells + [""]]), sep
            )
            lines.append(
                rng.choice(
                    [line] * 50
                    + [
                        lines[-1],
                        None,
                        "",
                        line + sep + '"open',
                        '"shut" ' + sep + line,
                    ]
                )
            )
        contents[file_id] = lines
    line_file_ids = [file_id for file_id, lines in contents.items() for _ in lines]
    rng.shuffle(line_file_ids)
    line_iters = {file_id: iter(lines) for file_id, lines in contents.items()}
    catalog = [
        {
            "file_id": file_id,
            "dataset_code": rng.choice(["ds-1", "ds-1", "ds-1", "ds-2", "DS-2", None]),
            "publisher": rng.choice(["Roads", "Roads", "roads", "", None]),
            "file_format": file_format,
            "exported_at": rng.choice(
                [START + dt.timedelta(days=rng.randrange(4))] * 9 + [None]
            ),
        }
        for file_id, file_format in formats.items()
    ]
    lines = pa.table(
        {
            "line_id": _make_ids(rng, len(line_file_ids)),
            "file_id": line_file_ids,
            "line": [next(line_iters[file_id]) for file_id in line_file_ids],
        }
    )
    return {"export_files": pa.Table.from_pylist(catalog), "export_lines": lines}
