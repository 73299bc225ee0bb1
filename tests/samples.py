"""Small test datasets and builders. All data, including the malformed lines, is synthetic."""

import gzip
import json
import random
import uuid
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from railstar.schemas import LOAD_DATE
from railstar.sources.exports import EXPORT_SCHEMAS, export_path

MONDAY = date(2025, 3, 3)


def day(offset):
    """Return the date ``offset`` days after Monday, 3 March 2025."""
    return MONDAY + timedelta(offset)


def stop(code, arrival=None, departure=None, **overrides):
    return {
        "tiploc_code": code,
        "public_arrival": arrival,
        "public_departure": departure,
    } | overrides


def schedule(train_uid, stops, start_date=MONDAY, end_date=MONDAY, **overrides):
    """Build a permanent daily passenger schedule, with optional field ``overrides``."""
    return {
        "cif_train_uid": train_uid,
        "cif_stp_indicator": "P",
        "train_status": "P",
        "atoc_code": "KA",
        "schedule_start_date": str(start_date),
        "schedule_end_date": str(end_date),
        "schedule_days_runs": "1111111",
        "schedule_segment": {"schedule_location": stops},
    } | overrides


def schedule_line(fields):
    return json.dumps({"JsonScheduleV1": fields}).replace('"cif_', '"CIF_')


def location_line(code, description, **extra_fields):
    return json.dumps(
        {"TiplocV1": {"tiploc_code": code, "description": description} | extra_fields}
    )


def write_file(path, *lines):
    """Write a local text file, gzip-compressed if the path ends in ``.gz``."""
    path = Path(path)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def land_feed(zone, landing_date, *lines, at="00/04"):
    write_file(f"{zone.feed_folder(landing_date)}/{at}/rail_data.gz", *lines)


def land_uploads(zone, landing_date, statuses=True):
    """Write a Monday-to-Wednesday calendar and, optionally, one status to the landing zone."""
    date_lines = [f"{day(n)},{day(n):%A}" for n in range(3)]
    write_file(
        zone.upload_path("dates.csv", landing_date), "date,day_name", *date_lines
    )
    if statuses:
        write_file(
            zone.upload_path("train_status.csv", landing_date),
            "code,description",
            "P,Passenger",
        )


def land_day(zone, landing_date, statuses=True):
    """Write one day's input files for a single train; the expected counts are ``ONE_DAY_COUNTS``."""
    train_schedule = schedule(
        "T1", [stop("A", None, "0600"), stop("B", "0630")], day(0), day(1)
    )
    locations = location_line("A", "Alder"), location_line("B", "Birch")
    land_feed(
        zone, landing_date, *locations, schedule_line(train_schedule), '{"EOF": true}'
    )
    land_uploads(zone, landing_date, statuses)


ONE_DAY_COUNTS = [(day(n), name, 1) for n in range(2) for name in ("Alder", "Birch")]


def to_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(EXPORT_SCHEMAS[name]))


def table(spark, name, rows):
    """Create a DataFrame with the schema of export ``name``, filling missing columns with null."""
    return spark.createDataFrame(to_arrow_table(name, rows), EXPORT_SCHEMAS[name])


def bronze_schedules(spark, *schedules):
    """Create a bronze schedules DataFrame with Monday's load date and record IDs starting at 1."""
    rows = [
        {"record_id": n, LOAD_DATE: MONDAY} | row
        for n, row in enumerate(schedules, start=1)
    ]
    return table(spark, "schedule_records", rows)


def write_exports(output_dir, tables):
    """Write every export as Parquet, using an empty table for any missing from ``tables``."""
    for name in EXPORT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), export_path(output_dir, name)
        )
    return str(output_dir)


CODES = ["HUB", "HUB", "HUB", "A", "B", "C", "D", "a", " A", "Ü", "", None]
NAMES = ["Central", "Central", "central", "North, Low Level", "Café", "Café", "", None]
TRAINS = ["T10", "T11", "T12", "T15", "t10", "", None]
STATUSES = ["P", "P", "P", "P", "F", "p", "X", None]
GOOD_TIMES = [
    "0000",
    "0600",
    "0604",
    "0605",
    "0610",
    "0615",
    "0640",
    "0705",
    "0710",
    "2359",
]
BAD_TIMES = ["2400", "0660", "600", " 600", "0605H", "٠٦٠٠", "", None, None]
BAD_DATES = ["2025-02-30", "2025-3-4", " 2025-03-04", "2025-03-04T00", "", None]
WEEKDAY_MASKS = [
    "1111111",
    "1111111",
    "1111100",
    "0000111",
    "1",
    "11111111",
    "1x1 1Y1",
    "",
    None,
]
MALFORMED_LINES = [
    "",
    "   ",
    "not json",
    "[1]",
    "null",
    '{"TiplocV1": null}',
    '{"TiplocV1": "withdrawn"}',
    '{"JsonScheduleV1": {}}',
    '{"Other": {"a": 1, "b": null}}',
    '{"tiplocv1": {"tiploc_code": "A"}}',
    "{'TiplocV1': {'tiploc_code': 'A'}}",
    '{"TiplocV1": {"tiploc_code": "A"}',
    '{"TiplocV1": {"tiploc_code": "A"}}{"EOF": true}',
    '{"\\u0054iplocV1": {"tiploc_code": "ESCAPED"}}',
    '{"EOF": false}',
    '{"Other": {"a": "1", "a": null, "c": "3"}, "Quoted": "{\\"d\\": 1}"}',
]
USER_LINES = [
    "1,Ann,1990-01-31",
    "1,Ann,1990-01-31",
    '-2, "Bo" ,2000-02-29',
    "+3,,",
    ",,",
    "",
    "  ",
    "2147483648,Cy,1990-02-30",
    "4.5,Di,1990-1-5",
    "x,Smith, Ed,1990-01-01",
    "6",
    "١٢,n\0ul,0000-01-01",
    "7,Fay,-0001-01-01",
    " 8,Gus,+12345-01-01",
    "\t",
]

# Feed lines for each landing day, simulating upstream field additions and changes.
SCHEMA_EVOLUTION_LINES = [
    [
        location_line(
            "A", "Alder", height=5, rank=1, tags=[], later=None, **{"Old-Name": "x"}
        ),
        location_line("B", "Birch", height=7, rank=2**60 + 1, blank=""),
        location_line(None, "Nameless", height=5),
        schedule_line(schedule("T1", [stop("A"), None])),
    ],
    [
        location_line(
            "A", None, height=5.5, tags=["x", "y", None, "x"], record_id="its own"
        ),
        location_line("C", "Cedar", height=5, zone=1, Zone=True, rank=2**70),
        schedule_line(
            schedule("T1", [stop("A", extra={"doors": [[1, 2], [2]]}), stop("B")])
        ),
        '{"Fleet/Unit": {"cars": [{"seats": 6}, {"seats": 4}]}, "TiplocV1": {"tiploc_code": "D"}}',
    ],
    [
        schedule_line(
            schedule("T2", [stop("A", extra={"doors": [[2.5]], "side": "left"})])
        )
    ],
    [
        location_line("C", "Cedar", height="big"),
        location_line("E", "Elm", height=5),
        *MALFORMED_LINES,
    ],
]
CALENDAR = [day(offset) for offset in range(-3, 6)]
LOAD_DATES = [day(0), day(1), day(4)]


def generate_edge_case_tables(seed):
    """Generate all exports from small value pools so that edge cases combine and keys collide."""
    generator = _RandomDataGenerator(seed)
    dimensions = {
        "stored_dates": [
            generator.member(generator.date_record(date_str))
            for date_str in [*map(str, CALENDAR[:4] + CALENDAR[5:]), "2025-02-30", None]
        ],
        "stored_locations": [
            generator.member(generator.location(code))
            for code in ["HUB", "A", "B", "C", "", "GONE", None]
        ],
        "stored_statuses": [
            generator.member(generator.status(code)) for code in ["P", "F", "OLD", None]
        ],
    }
    stops = [generator.fact_row(*dimensions.values()) for _ in range(400)]
    locations = generator.bronze(
        [generator.location(generator.choice([*CODES, "LATE"])) for _ in range(30)]
    )
    dates = generator.bronze(
        [generator.date_record(generator.date_text()) for _ in range(20)]
    )
    statuses = generator.bronze(
        [generator.status(generator.choice(STATUSES)) for _ in range(15)]
    )
    users = [
        {"exported_on": export_date, "line": line}
        for export_date, lines in zip(
            LOAD_DATES, [USER_LINES[:5], USER_LINES[:9], USER_LINES]
        )
        for line in lines
    ]
    return dimensions | {
        "stored_stops": stops
        + [row for row in stops[:60] if row["schedule_date"] > MONDAY],
        "schedule_records": generator.bronze(
            generator.choices([generator.schedule() for _ in range(50)], k=120)
        ),
        "location_records": locations + locations[:5],
        "date_records": dates + dates[:5],
        "status_records": statuses + statuses[:5],
        "feed_lines": _with_line_ids(generator.feed_lines()),
        "evolving_feed_lines": _with_line_ids(
            {
                "landed_at": datetime(2025, 3, 17 + n),
                "area": "north",
                "file_name": "rail_data.gz",
            }
            | {"line": line}
            for n, lines in enumerate(SCHEMA_EVOLUTION_LINES)
            for line in lines
        ),
        "static_lines": _with_line_ids(generator.static_lines()),
        "user_lines": _with_line_ids(users),
    }


def _with_line_ids(lines):
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)][::-1]


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases):
        return self.choice(edge_cases if self.random() < 0.15 else common_values)

    def date_text(self):
        return self.mostly(
            [str(calendar_date) for calendar_date in CALENDAR], BAD_DATES
        )

    def times(self, *names):
        return {
            name: self.mostly([*GOOD_TIMES, None, None, None], BAD_TIMES)
            for name in names
        }

    def call(self):
        details = {
            "platform": self.choice(["1", "1", "2", "", None]),
            "location_type": "LI",
        }
        return details | self.times("public_arrival", "public_departure", "pass")

    def train(self):
        return {
            "cif_train_uid": self.choice(TRAINS),
            "cif_stp_indicator": self.mostly("PPONC", ["p", "", None]),
            "atoc_code": self.choice(["KA", "KA", "KB", "ka", "", None]),
        }

    def schedule(self):
        stops = [
            self.call() | self.times("arrival", "departure") | {"tiploc_code": code}
            for code in self.choices([*CODES, "LATE", "NEVER"], k=self.randint(1, 5))
        ]
        locations = self.mostly([stops], [[], None, [None, *stops], [stop("ISLAND")]])
        segment = {
            "signalling_id": self.choice(["1A", "6B", None]),
            "schedule_location": locations,
        }
        bounds = [self.date_text(), self.date_text()]
        start_date, end_date = self.mostly([sorted(bounds, key=str)], [bounds])
        return self.train() | {
            "train_status": self.choice(STATUSES),
            "schedule_start_date": start_date,
            "schedule_end_date": end_date,
            "schedule_days_runs": self.choice(WEEKDAY_MASKS),
            "schedule_segment": self.mostly([segment], [segment, None]),
        }

    def location(self, code):
        attrs = {
            "description": self.choice(NAMES),
            "stanox": self.choice(["00123", "04500", None]),
        }
        return {"tiploc_code": code} | self.mostly(
            [attrs, attrs | {"crs_code": "CEN"}], [{}]
        )

    def date_record(self, date_str):
        day_type = self.choice(["workday", "holiday", None])
        week = self.choice(["2025-W10", None])
        return {
            "date": date_str,
            "day_name": "Someday",
            "iso_week": week,
            "day_type": day_type,
        }

    def status(self, code):
        return {
            "code": code,
            "description": self.choice(["Passenger", "Freight", None]),
        }

    def member(self, row):
        return row | {
            "surrogate_key": str(uuid.UUID(bytes=self.randbytes(16))),
            LOAD_DATE: day(-1),
        }

    def bronze(self, rows):
        records = []
        for record_id, row in enumerate(rows):
            load_date = self.choice(LOAD_DATES)
            extracted_at = datetime.combine(load_date, time(0, 4)) - timedelta(
                hours=self.choice([0, 25])
            )
            records.append(
                row
                | {
                    "record_id": record_id,
                    LOAD_DATE: load_date,
                    "extracted_at": extracted_at,
                }
            )
        return records

    def fact_row(self, *dimensions):
        keys = (
            self.mostly([row["surrogate_key"] for row in dim], ["orphan"])
            for dim in dimensions
        )
        foreign_keys = dict(
            zip(["schedule_date_key", "location_key", "train_status_key"], keys)
        )
        schedule_date = self.choices(
            [day(-3), day(-2), day(0), day(1), day(4)], [9, 1, 2, 30, 9]
        )[0]
        return (
            self.train() | self.call() | foreign_keys | {"schedule_date": schedule_date}
        )

    def association_line(self):
        trains = dict(
            zip(["main_train_uid", "assoc_train_uid"], self.choices(TRAINS, k=2))
        )
        return json.dumps(
            {"JsonAssociationV1": trains | {"location": self.choice(CODES)}}
        )

    def feed_lines(self):
        header = '{"JsonTimetableV1": {"timestamp": 1}}'
        trailer = '{"EOF": true}'
        for landed_at, area, name, n_locations, is_complete in [
            ("2025-03-03T00:04", "north", "rail_data.gz", 0, True),
            ("2025-03-04T00:04", "north", "old_rail_data.gz", 5, True),
            ("2025-03-04T00:04", "north", "notes.txt", 5, False),
            ("2025-03-04T00:04", "north", "_old_rail_data.gz", 1, True),
            ("2025-03-04T00:04", "north", "rail_data.gz._COPYING_", 1, False),
            ("2025-03-04T00:04", "north", "rail_data.bz2", 1, True),
            ("2025-03-06T00:04", "_east", "rail_data.gz", 3, True),
            ("2025-03-06T00:04", "north", "rail_data.gz", 12, True),
            ("2025-03-06T00:04", "south [a+b]", "rail_data.gz", 12, True),
            ("2025-03-06T23:59", "north", "rail_data.gz", 5, False),
            ("2025-03-06T23:59", "south [a+b]", "rail_data.gz", 5, True),
        ]:
            lines = [
                location_line(self.choice(CODES), self.choice(NAMES))
                for _ in range(n_locations)
            ]
            lines += [schedule_line(self.schedule()) for _ in range(8)]
            lines += [self.association_line() for _ in range(3)]
            lines += MALFORMED_LINES if n_locations else []
            self.shuffle(lines)
            metadata = {
                "landed_at": datetime.fromisoformat(landed_at),
                "area": area,
                "file_name": name,
            }
            yield from (
                metadata | {"line": line}
                for line in [header, *lines] + [trailer] * is_complete
            )

    def static_lines(self):
        dates = [self.date_text() or "" for _ in range(14)]
        statuses = [
            "code,description",
            'P,"Passenger, parcels"',
            "F",
            " ",
            ",None",
            "P,Again,more",
        ]
        standard_csv = [
            "date,day_name,iso_week,day_type,holiday_name",
            "",
            "\t",
            *dates[:5],
        ]
        reordered_csv = ["holiday_name,date,day_type,iso_week,day_name"]
        reordered_csv += [
            f'"Fair, No. {n}",{date_str},holiday' for n, date_str in enumerate(dates)
        ]
        for upload_date, name, lines in [
            (day(0), "dates.csv", standard_csv),
            (day(1), "dates.csv", standard_csv[:1]),
            (day(1), "train_status.csv", statuses[:3]),
            (day(3), "dates.csv", reordered_csv),
            (day(3), "train_status.csv", statuses),
        ]:
            yield from (
                {"uploaded_on": upload_date, "file_name": name, "line": line}
                for line in lines
            )
