"""Small study datasets for tests. All rows are synthetic, and some are intentionally corrupt."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_READING_FIELDS = {
    "id": pa.string(),
    "time": pa.timestamp("us"),
    "variable": pa.string(),
    "value": pa.float64(),
}
_SCORED_DAY_FIELDS = {
    "model": pa.string(),
    "split": pa.string(),
    "id": pa.string(),
    "date": pa.date32(),
}
_VECTOR_TYPE = pa.list_(pa.float32())
_SCHEMAS = {
    "observations": {"row_no": pa.int64(), **_READING_FIELDS},
    "late_uploads": {"row_no": pa.int64(), "batch_no": pa.int32(), **_READING_FIELDS},
    "export_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "events": {
        "user_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "event_type": pa.string(),
        "value": pa.float64(),
    },
    "scored_days": {
        **_SCORED_DAY_FIELDS,
        "actual": pa.float64(),
        "predicted": pa.float64(),
    },
    "class_logits": {
        "score_id": pa.int64(),
        **_SCORED_DAY_FIELDS,
        "label": pa.int32(),
        "logits": _VECTOR_TYPE,
    },
    "network_weights": {
        "model": pa.string(),
        "layer": pa.string(),
        "unit": pa.int32(),
        "weights": _VECTOR_TYPE,
        "bias": pa.float32(),
        "state_bias": pa.float32(),
    },
    "id_embeddings": {
        "id": pa.string(),
        "classifier_vector": _VECTOR_TYPE,
        "regressor_vector": _VECTOR_TYPE,
    },
}

HEADER = '"","id","time","variable","value"'

# CSV export lines paired with their expected parse status.
LINES_WITH_EXPECTED_STATUS = [
    (HEADER, "ignored"),
    ("7,id,time,variable,value", "ignored"),
    ("", "ignored"),
    ('"1","ann",2024-03-10 02:30:00.000,"mood",7', "accepted"),
    ('x,ann ,"2024-02-29 23:59:59.999999","a ""b"", c","-1.5e+2"', "accepted"),
    ('"3","NA","","NA",', "accepted"),
    (",,,,", "accepted"),
    ("4,åsa,1969-12-31 23:59:59.5,日記 ,+.5", "accepted"),
    ('5,"""",NA,' + '"' + 'long ""name"" ' * 3000 + '",5.', "accepted"),
    (" ", "bad_shape"),
    ('"6","ann",2024-03-09 18', "bad_shape"),
    ('"7","ann",NA,"mood",12,5', "bad_shape"),
    ('"8","ann,NA,"mood",1', "bad_shape"),
    ('9,an"n,NA,mood,1', "bad_shape"),
    ('10,"ann" ,NA,mood,1', "bad_shape"),
    (HEADER + ",", "bad_shape"),
    ("id,time,variable,value", "bad_shape"),
    ("upload aborted: " + "00ff " * 5000, "bad_shape"),
    ("11,ann,2023-02-29 10:00:00,mood,1", "bad_time"),
    ("12,ann,2024-01-01 24:00:00,mood,1", "bad_time"),
    ("13,ann,2024-01-01 10:00:60,mood,1", "bad_time"),
    ("14,ann,2024-01-01T10:00:00,mood,1", "bad_time"),
    ("15,ann,2024-01-01 10:00:00.1234567,mood,1", "bad_time"),
    ("16,ann,2024-01-01 10:00:00Z,mood,1", "bad_time"),
    ("17,ann,0000-01-01 10:00:00,mood,1", "bad_time"),
    ("18,ann,17/01/2024 08:30,mood,timeout", "bad_time"),
    ('19,ann,NA,mood,"3,5"', "bad_value"),
    ("20,ann,NA,mood,NaN", "bad_value"),
    ("21,ann,NA,mood,1e999", "bad_value"),
    ("22,ann,NA,mood, 7", "bad_value"),
    ("23,ann,NA,mood,7d", "bad_value"),
    ("24,ann,NA,mood,٧", "bad_value"),
]


def make_timestamp(day: int, hour: float = 12) -> datetime:
    """Return a timestamp offset from Monday 2024-03-04. Daylight saving time starts on day 6."""
    return datetime(2024, 3, 4) + timedelta(days=day, hours=hour)


def make_date(day: int) -> date:
    return make_timestamp(day).date()


def write_study(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all study tables as Parquet files. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_study(output_dir: Path) -> str:
    return write_study(
        output_dir, network_weights=_make_network_weights(random.Random(0))
    )


def write_edge_case_study(output_dir: Path) -> str:
    """Write a study with a few typical participants and an example of each kind of invalid row."""
    rng = random.Random(1)
    readings = _make_edge_case_readings() + _make_typical_readings(rng)
    lines = [line for line, _ in LINES_WITH_EXPECTED_STATUS] + [
        format_export_line(row) for row in readings
    ]
    user_ids = {"ann": 10, "Ann": 9, "åsa": -1, "once": 2**40}
    event_types = {
        "mood": "purchase",
        "activity": "view",
        "screen": "click",
        "call": "error",
    }
    return write_study(
        output_dir,
        observations=[(row_no, *row) for row_no, row in enumerate(readings)],
        late_uploads=_make_late_uploads(),
        export_lines=[(n, f"export {n % 3}.csv", line) for n, line in enumerate(lines)],
        events=[
            (user_ids.get(p), time, event_types.get(v, v), x)
            for p, time, v, x in readings
        ],
        scored_days=_make_scored_days(rng),
        class_logits=_make_class_logits(rng),
        network_weights=_make_network_weights(rng),
        id_embeddings=[
            (p, _make_random_vector(rng, 8), _make_random_vector(rng, 8))
            for p in ("ann", "åsa", "stranger")
        ],
    )


def write_predictable_study(output_dir: Path) -> str:
    """Write the edge-case rows plus participants whose mood depends on the previous day's activity."""
    rng, readings = random.Random(2), _make_edge_case_readings()
    for person in range(12):
        activity = rng.random()
        for day in range(50):
            mood = round(3 + person % 2 + 5 * activity + rng.gauss(0, 0.3))
            activity = rng.random()
            values = {
                name: rng.random()
                for name in ("circumplex.arousal", "circumplex.valence")
            }
            values |= {
                "mood": mood,
                "activity": activity,
                "screen": rng.uniform(0, 100),
            }
            readings += [
                (f"person {person}", make_timestamp(day), *reading)
                for reading in values.items()
            ]
    observations = [(row_no, *row) for row_no, row in enumerate(readings)]
    return write_study(
        output_dir, observations=observations, late_uploads=_make_late_uploads()
    )


def format_export_line(reading: tuple) -> str:
    fields = (
        "NA" if x is None else '"' + str(x).replace('"', '""') + '"' for x in reading
    )
    return ",".join(["1", *fields])


def _make_edge_case_readings() -> list[tuple]:
    return [
        ("leaves", make_timestamp(0), "mood", 5.0),
        ("moves", make_timestamp(0), "screen", 1e18),
        ("moves", make_timestamp(0), "screen", 0.25),
        ("moves", make_timestamp(-9), "call", 1.0),
        ("moves", make_timestamp(4), "mood", 4.0),
        (None, make_timestamp(1), "mood", 3.0),
        ("ann", None, "mood", 3.0),
        ("ann", make_timestamp(99), None, 3.0),
        (None, None, None, None),
        ("timeless", None, "sms", 1.0),
        ("once", make_timestamp(6, 2.5), "mood", 6.25),
        ("twice", make_timestamp(0, 0), "mood", 6.75),
        ("twice", make_timestamp(1, 24 - 1e-6), "mood", 1.0),
        *(("thrice", make_timestamp(day), "mood", 7.0) for day in range(3)),
        ("blank", make_timestamp(0), "mood", nan),
        ("blank", make_timestamp(0), "screen", None),
        ("blank", make_timestamp(2), "activity", inf),
        ("blank", make_timestamp(3), "call", -inf),
        ("reset", datetime(2023, 1, 1), "mood", 2.0),
        *(("reset", make_timestamp(day), "mood", 4.0 + day % 3) for day in range(9)),
        *(("steady", make_timestamp(day), "mood", 7.0) for day in range(12)),
        *(
            ("steady", make_timestamp(day, hour), "activity", 0.1)
            for day in range(12)
            for hour in range(day)
        ),
        ("", make_timestamp(0), "", 1.0),
        ("odd names", make_timestamp(0), "Mood", 50.0),
        ("odd names", make_timestamp(1), "screen ", -3.0),
        ("odd names", make_timestamp(2), 'app.`notes`, "beta"', 2.0),
        ("odd names", make_timestamp(3), "debug." * 300, 2.0),
        ("odd names", make_timestamp(5), "sensor.light", None),
    ]


def _make_typical_readings(rng: random.Random) -> list[tuple]:
    """Generate readings for IDs that differ in case or whitespace, or sort differently in UTF-16 and UTF-8."""
    readings = []
    for person, num_days in [
        ("ann", 90),
        ("Ann", 30),
        ("ann ", 8),
        ("åsa", 25),
        ("ｚ", 14),
        ("😀", 9),
    ]:
        for day in (day for day in range(num_days) if rng.random() < 0.9):
            values = {
                "mood": rng.randint(4, 9),
                "activity": rng.random(),
                "circumplex.arousal": rng.randint(-2, 2),
                "circumplex.valence": rng.randint(-2, 2) if day > 2 else None,
                "screen": {20: 1e6, 21: 1e5, 22: 1e4}.get(day, rng.uniform(0, 100)),
                "call": 1,
                "app.chat": rng.uniform(0, 50),
            }
            for variable, value in values.items():
                for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3])):
                    jitter = rng.randint(0, 1) if variable == "mood" else 0
                    observed_value = None if value is None else float(value + jitter)
                    readings.append(
                        (
                            person,
                            make_timestamp(day, rng.randrange(24)),
                            variable,
                            observed_value,
                        )
                    )
    rng.shuffle(readings)
    return readings


def _make_late_uploads() -> list[tuple]:
    """Return late uploads. Those with low row numbers correct the first rows of `_make_edge_case_readings`."""
    return [
        (0, 1, None, None, None, None),
        (1, 1, "moves", make_timestamp(0), "screen", 1.0),
        (1, 1, "moves", make_timestamp(0), "screen", 1.0),
        (3, 1, "moves", make_timestamp(1), "call", 1.0),
        (3, 2, "passes through", make_timestamp(1), "call", 1.0),
        (3, 5, "moves", make_timestamp(2), "sms", nan),
        (5, 2, "ann", make_timestamp(1), "mood", 3.0),
        (10, 2, "once", make_timestamp(6, 2.5), "mood", 6.25),
        (10**6, 2, "new", make_timestamp(3), "mood", 8.0),
        (10**6, 5, "new", make_timestamp(3), "mood", None),
        (10**6 + 1, 5, "åsa", make_timestamp(40), "mood", 2.0),
    ]


def _make_scored_days(rng: random.Random) -> list[tuple]:
    pairs = [
        (None, 5.0),
        (5.0, None),
        (nan, 5.0),
        (5.0, inf),
        (0.0, 1.0),
        (-2.0, 44.0),
        (10, 10),
    ]
    pairs += [(rng.randint(2, 20) / 2, rng.uniform(0, 11)) for _ in range(30)]
    rows = [
        (model, split, "ann", make_date(n % 4), *pair)
        for model in ("twin", "Twin")
        for split in ("train", "val")
        for n, pair in enumerate(pairs)
    ]
    return [
        *rows,
        *[("flat", "val", "ann", make_date(0), 0.1, 0.3)] * 3,
        ("zeros", "train", "ann", make_date(0), 0.0, 1.0),
        ("unscored", "pred", "ann", make_date(0), None, 1.0),
    ]


def _make_class_logits(rng: random.Random) -> list[tuple]:
    outputs = [
        (1, None),
        (1, []),
        (1, [0.0, nan]),
        (1, [0.0, None]),
        (1, [-inf, 0.0]),
        (None, [0.0, 1.0]),
        (0, [3.0]),
        (2, [1.0, 5.0, 5.0]),
        (1, [900.0, -900.0, 899.0]),
        (500, [0.0, 1.0, 2.0]),
        (-3, [0.0, 1.0, 2.0]),
        (0, [0.0] * 120),
        *((rng.randrange(5), _make_random_vector(rng, 6)) for _ in range(30)),
    ]
    rows = [("wide", "val", "ann", make_date(0), *output) for output in outputs]
    rows += [("zero", "train", "ann", make_date(0), 0, [0.0, 1.0])] * 2
    return [(score_id, *row) for score_id, row in enumerate(rows)]


def _make_network_weights(rng: random.Random, hidden_size: int = 4) -> list[tuple]:
    rows = []
    for model, output_size in [("classifier", 21), ("regressor", 1)]:
        for layer in ("reset", "update", "candidate"):
            rows += [
                (
                    model,
                    layer,
                    n,
                    _make_random_vector(rng, 33),
                    *_make_random_vector(rng, 2),
                )
                for n in range(hidden_size)
            ]
        rows += [
            (model, "head", n, _make_random_vector(rng, hidden_size), rng.random(), 0)
            for n in range(output_size)
        ]
    rng.shuffle(rows)
    return rows


def _make_random_vector(rng: random.Random, length: int) -> list[float]:
    return [rng.uniform(-1, 1) for _ in range(length)]
