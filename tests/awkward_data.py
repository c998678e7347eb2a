"""Small, low-cardinality datasets with frequent ties, nulls, duplicates and boundary values.

All names, addresses and malformed payloads are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventkeep.schemas import DATASETS, Dataset

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NULL",
    'q"uo,te',
    "two\r\nlines\\",
    "é",
    "é",
    "🙂",
]
EMAILS = [
    None,
    "none",
    "nobody@example.invalid",
    " NOBODY@example.invalid",
    "É@x.test",
    "é@x.test",
]
EVENT_TYPES = ["registration", "login", "purchase", "purchase", "Login", "", "покупка"]
OBJECT_KEYS = [
    "a",
    "A",
    "a ",
    "a/b",
    "a/b/c",
    "_x",
    ".x",
    "..",
    "../up",
    "5%",
    "5_",
    "ж" * 300,
    "",
]
CONTENTS = [b"", b"a", b"b", b"\x00\xff", b"a" * 5000]

# Timestamps that are a cutoff or window boundary for at least one job.
BOUNDARIES = [
    datetime(2024, 2, 4),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 6, 30),
    datetime(2024, 7, 1),
    datetime(2024, 7, 2, 3),
    datetime(2024, 7, 15),
    datetime(2024, 7, 18, 3),
    datetime(2024, 7, 29),
    datetime(2024, 8, 1),
]
SHIFTS = [timedelta(0)] * 4 + [
    sign * shift
    for sign in (1, -1)
    for shift in (
        timedelta(seconds=1),
        timedelta(minutes=30),
        timedelta(minutes=30, seconds=1),
        *(timedelta(days=days) for days in (1, 4, 7, 8, 14, 15)),
    )
]


def write_edge_case_datasets(output_dir: Path, seed: int) -> None:
    """Write each dataset as a directory of three Parquet files."""
    generator = _RowGenerator(seed)
    for dataset in DATASETS:
        rows = getattr(generator, dataset.name)()
        generator.random.shuffle(rows)
        for part in range(3):
            path = output_dir / f"{dataset.name}.parquet" / f"{part}.parquet"
            write_rows(path, rows[part::3], dataset)


def write_rows(path: Path, rows: list[tuple], dataset: Dataset) -> None:
    """Write tuples as one Parquet file with the dataset's schema."""
    schema = to_arrow_schema(StructType.fromDDL(dataset.schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


class _RowGenerator:
    """Generates random rows. Each public method is named after the dataset it generates."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def user_events(self):
        rows = []
        for _ in range(900):
            time = self._sometimes(
                self.pick([datetime(1970, 1, 1), datetime(2036, 2, 7)]), 0.02
            )
            time = time or self._time()
            inserted_at = self.pick(
                [time, self._time(), time.replace(hour=3) + timedelta(days=1)]
            )
            user = self.pick(
                [7, 0, 63, 64, 2**32 - 1, *[self.random.randrange(60)] * 5]
            )
            event_type = self.pick(EVENT_TYPES)
            points = self.pick([0, 5, 2**32 - 1])
            rows.append((user, event_type, points, time, inserted_at))
        return rows + rows[:60]

    def login_outbox(self):
        return [(*self._login(), self.pick([True, False, None])) for _ in range(400)]

    def topic_messages(self):
        positions = {
            (self.pick([0, 0, 1, 5]), 2**31 + self.random.randrange(200))
            for _ in range(400)
        }
        return [
            (*position, self._time(), self._payload()) for position in sorted(positions)
        ]

    def user_docs(self):
        tags = [None, [], ["b", None, "a"]]
        return [(*self._document(f"d{i}"), self.pick(tags)) for i in range(300)]

    def archived_docs(self):
        return [(*self._document(f"d{i}"), self.pick(TEXTS)) for i in range(200, 400)]

    def doc_export_lines(self):
        return [(i * 3, self._export_line()) for i in range(300)]

    def app_users(self):
        ids = self.random.sample(range(-2, 60), 45)
        return [
            (user, *self._user_row(), self._sometimes(self._time())) for user in ids
        ]

    def users_audit(self):
        rows = []
        for audit_id in self.random.sample(range(2000), 600):
            field = self.pick(["name", "email", "role", "role", "Role", None])
            old, new = (
                self._email() if field == "email" else self.pick(TEXTS)
                for _ in range(2)
            )
            user = self._sometimes(self._user())
            time = self._sometimes(self._time(fraction=True))
            rows.append((audit_id, user, time, self.pick(TEXTS[:4]), field, old, new))
        return rows

    def user_updates(self):
        rows = []
        for seq in self.random.sample(range(-5, 500), 120):
            old_id, old_row = self._user(), self._user_row()
            new_id = self.pick([old_id, self._user()])
            new_row = self.pick([old_row, self._user_row()])
            rows.append(
                (
                    seq,
                    self._time(fraction=True),
                    "app",
                    old_id,
                    new_id,
                    old_row,
                    new_row,
                )
            )
        return rows + rows[:20]

    def user_inserts(self):
        omitted_cols = [
            None,
            [],
            [None],
            ["id"],
            ["updated_at"],
            ["updated_at", "id"],
            ["ID"],
        ]
        return [
            (
                seq,
                self._sometimes(self.random.randrange(50, 90)),
                *self._user_row(),
                self._sometimes(self._time()),
                self.pick(omitted_cols),
            )
            for seq in self.random.sample(range(-5, 500), 150)
        ]

    def bucket_objects(self):
        return [
            (seq, self.pick(OBJECT_KEYS), self.pick(CONTENTS), self._time())
            for seq in self.random.sample(range(500), 70)
        ]

    def object_requests(self):
        names = [*OBJECT_KEYS, "new.gz", "new\n", "a\0b", "."]
        return [
            (
                request_id,
                self.pick(["put", "get", "head", "list", "PUT"]),
                self._sometimes(self.pick([*names, "5", "ж"])),
                self._sometimes(self.pick(["", "./", "x/y/"]) + self.pick(names)),
                self._sometimes(self.pick(CONTENTS)),
                self._time(),
            )
            for request_id in self.random.sample(range(-50, 9000), 300)
        ]

    def _sometimes(self, value, probability=0.9):
        return value if self.random.random() < probability else None

    def _time(self, fraction=False):
        micros = self.pick([0, 0, 1, -1]) if fraction else 0
        return (
            self.pick(BOUNDARIES) + self.pick(SHIFTS) + timedelta(microseconds=micros)
        )

    def _user(self):
        return self.pick([7, self.random.randrange(70), self.random.randrange(70)])

    def _email(self):
        address = f"{self.pick('uU')}{self.random.randrange(400)}@x.test{self.pick(['', ' '])}"
        return self._sometimes(address, 0.95) or self.pick(EMAILS)

    def _user_row(self):
        return self.pick(TEXTS), self._email(), self.pick(TEXTS[:5])

    def _login(self):
        timestamps = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            datetime(1970, 1, 1),
            datetime(2024, 3, 10, 2, 30, 0, 1),
            datetime(2024, 3, 10, 2, 30, 0, 999999),
            datetime(2106, 2, 7, 6, 28, 15, 999999),
            datetime(2106, 2, 7, 6, 28, 16),
        ]
        return self.pick(TEXTS), self.pick(TEXTS[:3]), self.pick(timestamps)

    def _payload(self):
        user, event, time = self._login()
        epoch_seconds = time and (time - datetime(1970, 1, 1)).total_seconds()
        message = {"user": user, "event": event, "timestamp": epoch_seconds}
        if self.random.random() < 0.2:
            message[self.pick([*message, "User"])] = self.pick(
                [1, "1", True, [], {"user": "x"}]
            )
        ensure_ascii = self.pick([True, False])
        indent = self.pick([None, 1])
        body = json.dumps(message, ensure_ascii=ensure_ascii, indent=indent).encode()
        malformed = [
            None,
            b"",
            b" ",
            b"null",
            body[:-1],
            body + b"x",
            body + body,
            b"[" + body + b"]",
        ]
        return self._sometimes(body, 0.85) or self.pick(
            [*malformed, body.replace(b"user", b"\xff")]
        )

    def _document(self, doc_id):
        user = self._sometimes(self.pick([7, *[self.random.randrange(120)] * 3]), 0.99)
        user_info = self._sometimes(
            (self.pick(EMAILS[:2]), self._sometimes(self._time()))
        )
        time = self._sometimes(self._time(fraction=True))
        return doc_id, user, self.pick(TEXTS[:2]), time, user_info, self.pick(TEXTS[:2])

    def _export_line(self):
        timestamps = [
            {"$date": "2024-03-10T02:30:00Z"},
            {"$date": "2024-02-29T23:59:59.123456Z"},
            {"$date": "2023-02-29T00:00:00Z"},
            {"$date": "2024-03-10T24:00:00Z"},
            {"$date": "2024-03-10T23:59:60Z"},
            {"$date": "2024-03-10T02:30:00.123456789Z"},
            {"$date": "2024-03-10 02:30:00Z"},
            {"$date": "2024-03-10T02:30:00"},
            {"$date": 1710037800000},
            "2024-03-10T02:30:00Z",
            None,
        ]
        user_info = {
            "email": self.pick([*EMAILS, 1]),
            "registration_date": self.pick(timestamps),
        }
        valid_id = {"$oid": f"d{self.random.randrange(370, 430)}"}
        fields = {
            "_id": self._sometimes(valid_id)
            or self.pick(["d1", {"$oid": 1}, {"oid": "d1"}, None]),
            "user_id": self.pick([1, -(2**63), 2**63 - 1, 2**63, 1.0, "1", True, None]),
            "event_type": self.pick([*TEXTS, 1, ["a"]]),
            "event_time": self.pick(timestamps),
            "user_info": self.pick(
                [user_info, user_info, {}, None, "text", [user_info]]
            ),
            "detail": self.pick(TEXTS),
            "tags": self.pick([["a", None, 1], [], "a", None]),
            "a.b": 1,
            "a": {"b": self.pick([2.5, {"": {"deep": [{"hidden": 1}]}}]), "B": None},
        }
        text = json.dumps(
            {key: fields[key] for key in fields if self.random.random() < 0.8}
        )
        return self._sometimes(f" {text}\t") or self.pick(
            ["", text[:-1], text + "}", f"[{text}]"]
        )
