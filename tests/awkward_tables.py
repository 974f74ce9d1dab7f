"""Generate small input tables covering the edge cases their schemas allow.

Values are drawn from low-cardinality domains so that ties, duplicates and boundary values are common. Each key
column is skewed, with one hot key holding about a third of the rows. All names, phone numbers and corrupted files
are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import AS_OF, TODAY, write_table

_INVALID_TIMESTAMPS = [
    "",
    "2026",
    "31/07/1968",
    "2026-02-30",
    "2026-03-01 24:00:00",
    "2026-03-01 10:00",
    "N/A",
    "\t2026-03-01",
]
_NAMES = [
    None,
    "",
    " ",
    "ann",
    " ANN\t",
    "d'arlo",
    "Ølo-ña",
    "岚a",
    'say "hi",\nthen',
    "N/A",
    "\xa0x" * 60,
    "#b\\",
]
_WARD_NAMES = [
    None,
    "",
    " cardiac ICU ",
    "Dermatology",
    "children's unit",
    "A&E",
    "ER2",
    "Day surgery",
    "w" * 101,
]
_TEST_NAMES = [
    None,
    "",
    "CBC",
    " cbc\xa0",
    "Chest X-Ray",
    "Serum Lactate",
    "Head CT, No Contrast",
    "t" * 201,
]
_RESULTS = [
    None,
    "Critical",
    " critical\t",
    "CRITICAL",
    "normal",
    "Pending",
    "14.2",
    "é" * 101,
]
_TRIAGE = [None, "1", "2.0", "5", " 3", "6", "Red", " urgent ", "semi-urgent", ""]
_CATEGORIES = [None, "Analgesic", " vitamin\t", "ANTIBIOTIC", "IV Fluid", ""]
_TIME_GAPS = [
    timedelta(hours=hours)
    for hours in (0, 0, -4, 1, 3, 4, 4, 12, 24, 24, 72, 168, 336, 720)
]
_TIME_JITTER = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 0, 0, 0, 1e-6, -1e-6, 18, 9000)
]


class _EdgeCaseGenerator(random.Random):
    def key(self, cardinality: int) -> int | None:
        """Return null, the hot key 1, or one of `cardinality` other keys, including 0 and a negative id."""
        return self.choices([None, 1, self.randrange(-1, cardinality)], [1, 7, 12])[0]

    def moment(self) -> datetime:
        """Return a timestamp on or just off a four-hour grid: near a cutoff, on a DST change day, or long past."""
        days_ago = self.choice(
            [-1, 0, 0, 1, 2, 7, 7, 8, 30, 30, 31, 45, 60, 61, 70, 90, 730, 731, 735]
        )
        return (
            AS_OF
            - timedelta(days=days_ago, hours=4 * self.randrange(6))
            + self.choice(_TIME_JITTER)
        )

    def span(self) -> tuple[datetime, datetime | None]:
        start = self.moment()
        return start, (
            None
            if self.random() < 0.12
            else start + self.choice(_TIME_GAPS) + self.choice(_TIME_JITTER)
        )

    def text(self, timestamp: datetime | None) -> str | None:
        """Render a timestamp in a random supported format, occasionally returning null or an unparseable string."""
        if timestamp is None or self.random() < 0.08:
            return self.choice([None, None, self.choice(_INVALID_TIMESTAMPS)])
        return self.choice(
            [
                timestamp.isoformat(" "),
                f" {timestamp.isoformat()}Z ",
                f"{(timestamp + timedelta(minutes=330)).isoformat()}+05:30",
                f"{(timestamp - timedelta(minutes=30)).isoformat()}-00:30",
            ]
        )

    def day(self, *days_ago: int) -> date:
        return TODAY - timedelta(days=self.choice(days_ago))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 40
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def numbered(self, rows: list[dict], column: str) -> list[dict]:
        """Add a column of unique, non-contiguous integers that are independent of row order."""
        return [
            {**row, column: n}
            for row, n in zip(rows, self.sample(range(-50, 10 * len(rows)), len(rows)))
        ]

    def patient(self) -> dict:
        phone = self.randrange(150)
        return {
            "patient_id": self.key(120),
            "first_name": self.choice(_NAMES),
            "last_name": self.choice(_NAMES[:6]),
            "gender": self.choice([None, "M", " f ", "male"]),
            "dob": self.choice(
                [
                    None,
                    "1890-01-01",
                    "2008-03-15",
                    "2008-03-16T01:00:00+02:00",
                    "2031-01-01",
                    "x",
                ]
            ),
            "contact_number": self.choice(
                [
                    None,
                    "000-0000000",
                    "55501",
                    f"555-0{phone:03}",
                    f"(555) 0{phone:03}X9",
                ]
            ),
            "snapshot_date": self.day(0, 0, 0, 1, 2, 5),
        }

    def ward(self) -> dict:
        return {
            "ward_id": self.key(6),
            "ward_name": self.choice(_WARD_NAMES),
            "capacity": self.choice(
                [
                    None,
                    "2",
                    "3",
                    " 5\xa0",
                    "10.9",
                    "11",
                    "30",
                    "-4",
                    "2500",
                    "inf",
                    "NaN",
                    "ask",
                ]
            ),
            "snapshot_date": self.day(0, 0, 1),
        }

    def admission(self) -> dict:
        start, end = self.span()
        return {
            "admission_id": self.key(150),
            "patient_id": self.key(60),
            "ward_id": self.key(8),
            "admission_time": self.text(start),
            "discharge_time": self.text(end),
            "triage_level": self.choice(_TRIAGE),
            "snapshot_date": self.day(0, 0, 0, 0, 1, 3),
        }

    def assignment(self) -> dict:
        start, end = self.span()
        return {
            "admission_id": self.key(150),
            "ward_id": self.key(8),
            "bed_id": self.key(90),
            "assigned_at": None if self.random() < 0.03 else start,
            "released_at": end,
        }

    def delivery(self) -> dict:
        file_date = self.day(0, 1, 4, 9)
        folder = self.choice(
            ["north/", "north/annex/", "south/" if file_date < TODAY else ""]
        )
        return {
            "source_file": f"{folder}lab_results_{file_date}.csv",
            "file_date": file_date,
        }

    def lab_result(self) -> dict:
        start, end = self.span()
        return {
            "test_id": self.key(400),
            "patient_id": self.key(60),
            "test_name": self.choice(_TEST_NAMES),
            "result": self.choice(_RESULTS),
            "sample_time": self.text(start),
            "completed_time": self.text(end),
            "lab_technician": self.choice(
                [None, " ", "lt-1", "LT-1\t", "LT-2", "LT-3", "unknown"]
            ),
        }

    def lab_panel(self) -> dict:
        start, end = self.span()
        return {
            "lab_result_id": self.key(9),
            "patient_id": self.key(200),
            "admission_id": self.key(150),
            "test_type": self.choice(_TEST_NAMES),
            "result_value": self.choice([None, -1, 9999]),
            "collected_time": self.text(start),
            "completed_time": self.text(end),
        }

    def lab_file(self, clinic_id: int) -> dict:
        make_record = self.choice([self.lab_result, self.lab_result, self.lab_panel])
        records = [make_record() | {"Bench Note": "NA"} for _ in range(6)]
        columns = self.sample(list(records[0]), self.randrange(4, len(records[0])))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n", "\n\n"]))
        writer.writerow(
            [self.choice([col, col.replace("_", " ").title()]) for col in columns]
            + ["RESULT"]
        )
        for record in records[: self.randrange(7)]:
            fields = [
                self.choice([record[col]] * 6 + ["null", "+7", "7.0", *_NAMES])
                for col in columns
            ] + ["second"]
            writer.writerow(fields[: self.choice([2, 9, 9, 9])])
        file_suffix = self.choice(
            ["2026-03-14.csv"] * 6
            + ["2026-03-15.csv"] * 3
            + ["2026-02-30.csv", "2026-03-14.CSV", ".csv"]
        )
        trailer = self.choice([""] * 8 + ['1,"cut off', "," * 12])
        return {
            "file_path": f"clinic {clinic_id}/lab_results_{file_suffix}",
            "modified_at": AS_OF - timedelta(hours=self.choice([0, 12, 13])),
            "content": self.choice(["", "", "\ufeff", "\n"])
            + (buffer.getvalue() + trailer if clinic_id % 15 else ""),
        }

    def drug(self) -> dict:
        return {
            "drug_id": self.key(25),
            "drug_name": self.choice(
                [None, " lumo 40/8MG", "ñola (slow-release)", "d" * 201]
            ),
            "category": self.choice(_CATEGORIES),
            "current_stock": self.choice([None, -3, 0, 1, 8, 8, 16, 50, 10**9]),
            "threshold": self.choice([None, 0, 10, 16, 16, 400]),
            "expiry_date": self.choice(
                [None, "03/2026", str(self.day(1, 0, -1, -29, -30, -31, -400))]
            ),
            "last_updated": self.text(self.choice([AS_OF, self.moment()])),
        }

    def payload(self) -> dict:
        schema_variants = [
            {},
            {},
            {"current_stock": "8"},
            {"threshold": 1.5},
            {"category": 7},
            {"Drug_Id": 3, "more": {"a": []}},
        ]
        records = [
            self.drug() | self.choice(schema_variants) for _ in range(self.randrange(5))
        ]
        records += self.choice([[], [], [None, 4, "text", [], {}]])
        document = self.choice(
            [{"drugs": records}] * 4
            + [
                records,
                self.drug(),
                {"error": "busy"},
                {"drugs": None},
                {"drugs": {}},
                5,
            ]
        )
        body = json.dumps(document, indent=self.choice([None, 2]))
        raw_body = self.choice(
            [body] * 12
            + [None, "", body[:-1], f"{body} x", f"{body},{body}", "<html></html>"]
        )
        return {
            "fetched_at": AS_OF - timedelta(days=self.randrange(3)),
            "body": raw_body,
        }


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Generate all input tables and write them to `folder`."""
    gen = _EdgeCaseGenerator(seed)
    patients = [gen.patient() for _ in range(400)]
    unchanged_patients = [
        row | {"snapshot_date": gen.day(0, 1, 2, 5)} for row in patients
    ]
    inventory = [
        gen.drug() | {"snapshot_date": gen.day(0, 0, 1, 2, 4, 7, 8, 9, 10, 16, 18)}
        for _ in range(500)
    ]
    tables = {
        "patients": gen.numbered(
            gen.with_repeats(patients + unchanged_patients), "row_seq"
        ),
        "wards": gen.numbered([gen.ward() for _ in range(60)], "row_seq"),
        "admissions": gen.with_repeats([gen.admission() for _ in range(700)]),
        "bed_assignments": gen.numbered(
            gen.with_repeats([gen.assignment() for _ in range(500)]), "assignment_id"
        ),
        "lab_results": gen.with_repeats(
            [gen.lab_result() | gen.delivery() for _ in range(1200)]
        ),
        "lab_panels": gen.with_repeats(
            [gen.lab_panel() | gen.delivery() for _ in range(60)]
        ),
        "lab_files": [gen.lab_file(clinic_id) for clinic_id in range(80)],
        "pharmacy_inventory": gen.numbered(gen.with_repeats(inventory), "row_seq"),
        "pharmacy_payloads": gen.numbered(
            [gen.payload() for _ in range(120)], "payload_id"
        ),
        "lab_deliveries": gen.numbered(
            [gen.lab_file(gen.key(20) or 0) for _ in range(120)], "delivery_id"
        ),
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
