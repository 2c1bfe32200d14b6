"""Small edge-case datasets, sampled from few values so ties, duplicates and boundary cases are common.

All data here, including the corrupt lines, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from smeltery.sources.datasets import (
    FEED,
    LANDED_FILES,
    EXTERNAL_EVENTS,
    REVISIONS,
    RUNS,
    TOPIC,
    Dataset,
)
from tests.frames import INFINITY, NAN, make_arrow_table, at

IDS = [
    0,
    0,
    0,
    0,
    1,
    2,
    3,
    5,
    63,
    64,
    65,
    130,
    -1,
    -70,
    2**22 - 1,
    2**22,
    2**44,
    2**62,
    -(2**61),
]
LABELS = ["view"] * 5 + ["click", "purchase", "View", " view\t", "", " ", "null"]
LABELS += [
    "\u00e9",
    "e\u0301",
    "\u00c9",
    "a'\"/\n",
    "\uff5e",
    "\U0001f600",
    "rare",
    None,
    None,
]
FINITE_AMOUNTS = [
    1.0,
    1.0,
    2.5,
    10.0,
    0.005,
    0.004,
    1.005,
    33.33,
    5000.0,
    0.0,
    -3.0,
    None,
]
MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "7",
    '"text"',
    "[{}]",
    '{"id":1',
    "WARN",
    '{"id":1} x',
]
MALFORMED_LINES += [
    '{"id":"7","event_type":"view","amount":2}',
    '{"id":7.5,"event_type":5,"amount":2}',
    '{"id":3,"event_type":["view"],"amount":true}',
    '{"id":2,"event_type":"view","amount":"12.5"}',
    '{"id":1,"event_type":"view","Amount":3,"a/b":{"id":9}}',
    '{"id":5,"event_type":"view","amount":1e2,"event_ts":"2025-03-30T10:00:00"}',
]
OBJECT_KEYS = ["incoming/{}.json"] * 6 + [
    "incoming/deep/_{} (1).json",
    "incoming/{}.JSON",
]
OBJECT_KEYS += [
    "incoming/{}.json.tmp",
    "incoming-old/{}.json",
    "staging/incoming/{}.json",
]


def generate_edge_case_tables(seed: int = 1) -> dict[Dataset, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    feed = [rng.delivery() for _ in range(400)]
    bodies = ["", *(rng.body() for _ in range(14))]
    files = [
        (rng.choice(OBJECT_KEYS).format(file_index), rng.arrival(), rng.choice(bodies))
        for file_index in range(40)
    ]
    records = [
        (partition, offset, rng.arrival(), rng.choice(["web", "", None]), rng.payload())
        for partition, count in [(0, 120), (1, 30), (7, 1)]
        for offset in rng.sample(range(50, 220), count)
    ]
    revisions = [
        rng.revision(revision_id) for revision_id in rng.sample(range(1000), 120)
    ]
    return {
        FEED: rng.with_repeats(feed),
        LANDED_FILES: files,
        TOPIC: rng.with_repeats(records),
        REVISIONS: rng.with_repeats(revisions),
        RUNS: [rng.run(run_id) for run_id in range(40)],
        EXTERNAL_EVENTS: [(row[0] or 0, *row[1:4]) for row in feed],
    }


def write_tables(tables: dict[Dataset, list[tuple]], data_dir: Path) -> str:
    for dataset, rows in tables.items():
        pq.write_table(
            make_arrow_table(dataset.schema, rows), data_dir / f"{dataset.name}.parquet"
        )
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def arrival(self) -> datetime:
        """Return a timestamp within a microsecond of a half-hour boundary, near the default cutoff."""
        day_offset = self.choice([-2, 0, 0, 0, 2])
        jitter_micros = self.choice([0, 0, 0, 1, -1])
        return at(
            days=day_offset,
            hours=20,
            minutes=30 * self.randrange(16),
            microseconds=jitter_micros,
        )

    def event_time(self, arrived_ts: datetime) -> datetime | None:
        lag = timedelta(
            hours=self.choice([0, 0.5, 2, -2, 30]), microseconds=self.choice([0, 0, 1])
        )
        edge_cases = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
            at(days=3650),
        ]
        return self.choice([arrived_ts - lag] * 12 + edge_cases)

    def values(self, arrived_ts: datetime) -> tuple:
        event_type = self.choice(LABELS)
        amount = self.choice(
            FINITE_AMOUNTS + ([NAN, INFINITY] * 3 if event_type == "rare" else [])
        )
        return event_type, amount, self.event_time(arrived_ts)

    def delivery(self) -> tuple:
        arrived_ts = self.arrival()
        return self.choice([*IDS, None]), *self.values(arrived_ts), arrived_ts

    def revision(self, revision_id: int) -> tuple:
        event_id = self.choice([*IDS, *range(200, 230)])
        values = self.values(at())
        return (
            revision_id,
            event_id,
            *values,
            self.random() < 0.25,
            self.arrival(),
            self.arrival(),
        )

    def run(self, run_id: int) -> tuple:
        started_ts = self.arrival() - timedelta(hours=2)
        finished_ts = self.choice(
            [None, *(started_ts + timedelta(minutes=m) for m in (0, 30, 30, 150))]
        )
        outcome = self.choice(["success"] * 4 + ["failed", None])
        job_name = self.choice(["hourly", "on_file"] * 3 + ["Hourly"])
        return run_id, job_name, started_ts, finished_ts, outcome

    def line(self) -> str:
        if self.random() < 0.3:
            return self.choice(MALFORMED_LINES)
        event_ts = self.event_time(self.arrival())
        record = {
            "id": self.choice([*IDS, None]),
            "event_type": self.choice(LABELS),
            "amount": self.choice(FINITE_AMOUNTS),
            "event_ts": event_ts and event_ts.isoformat(),
            "channel": self.choice(["web", "", None, 3]),
        }
        return json.dumps(record, ensure_ascii=self.random() < 0.5)

    def payload(self) -> str | None:
        return self.line() if self.random() < 0.95 else None

    def body(self) -> str:
        line_ending = self.choice(["\n", "\r\n"])
        return line_ending.join(self.line() for _ in range(20)) + self.choice(
            [line_ending, ""]
        )
