"""Test tables with skewed keys and edge cases. All rows, including the malformed lines, are synthetic.

Ride id, driver, taxi and arrival time each have a hot value shared by a third of the records. Timestamps
fall on window and timeout boundaries, or one microsecond to either side.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.tables import at

NUM_RECORDS = 900
EDGE_CASE_RIDE_IDS = [0, -1000, 2000, -7, -(2**63), 2**63 - 1]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1500, 3, 1),
    datetime(2000, 1, 1),
]
EDGE_CASE_COORDINATES = [0.0, -999.0, 180.0, -90.0, 91.0, float("inf")]
AMOUNTS = [
    Decimal(text) for text in "10 10 10 20 30 30.01 3.33 0 -10 9999999999.99".split()
]
VOCABULARY = "a a a b B b_1 42 café cafe\u0301 don't 中文 \U0001f695 x\u00a0y \t".split(
    " "
)
BAD_FIELDS = [
    "",
    " ",
    "x",
    " 1",
    "1.5",
    "+7",
    "NaN",
    "1e2",
    "2024-02-30 00:00:00",
    "END",
    "9" * 20,
]
FILE_NAMES = ["a.csv.gz", "B.csv.gz", "_hidden", "two words+100%.gz", "dépôt=1:2.txt"]


def generate_tables(seed=1):
    """Return generated rows for every table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "taxi_fares": [
            generator.fare(fare_id) for fare_id in generator.ids(NUM_RECORDS)
        ],
        "ride_events": [
            generator.event(event_id) for event_id in generator.ids(2 * NUM_RECORDS)
        ],
        "fare_lines": generator.files(generator.fare_fields),
        "ride_lines": generator.files(generator.ride_fields),
        "text_lines": generator.text_lines(),
        "documents": [
            {"doc_id": doc_id, "text": generator.or_null(generator.text("\n"))}
            for doc_id in range(30)
        ],
    }


class _RandomDataGenerator(random.Random):
    def ids(self, count):
        return self.sample(range(-count, count), count)

    def or_null(self, value):
        return None if self.random() < 0.04 else value

    def or_odd(self, value, edge_cases):
        return self.or_null(self.choice(edge_cases) if self.random() < 0.03 else value)

    def or_hot(self, value, hot_value):
        return hot_value if self.random() < 1 / 3 else value

    def near(self, timestamp, *minute_offsets):
        jitter = self.choice([0, 0, 0, 0, 1, -1])
        return timestamp + timedelta(
            minutes=self.choice(minute_offsets), microseconds=jitter
        )

    def record(self):
        ride_id = self.randrange(1, 400)
        start_time = at(hours=-20, minutes=5 * ride_id)
        return {
            "ride_id": self.or_odd(self.or_hot(ride_id, 77), EDGE_CASE_RIDE_IDS),
            "arrived_at": self.or_hot(
                self.near(start_time, 0, 0, 0, 10, 30, 60, 120), at(14)
            ),
            "start_time": self.or_odd(
                self.near(start_time, 0, 0, 0, 0, 5, 60), EDGE_CASE_TIMESTAMPS
            ),
            "taxi_id": self.or_null(self.or_hot(ride_id % 7, 3)),
            "driver_id": self.or_null(self.or_hot(ride_id % 24, 3)),
        }

    def fare(self, fare_id):
        row = {"fare_id": fare_id, **self.record()}
        if self.random() < 0.1:
            return {
                "fare_id": fare_id,
                "arrived_at": row["arrived_at"],
                "taxi_id": fare_id % 3,
            }
        amounts = {
            name: self.or_null(self.choice(AMOUNTS))
            for name in ("tip", "tolls", "total_fare")
        }
        return {
            **row,
            **amounts,
            "payment_type": self.choice(["CSH", "csh", "CSH ", "", None]),
        }

    def event(self, event_id):
        row = self.record()
        end_time = self.near(
            row["start_time"] or at(), 5, 5, 10, 35, 120, 0, -5, 24 * 60
        )
        base_coordinates = {
            "start_lon": -37.0,
            "start_lat": 36.0,
            "end_lon": -37.0,
            "end_lat": 36.0,
        }
        return {
            **row,
            **{
                name: self.or_odd(
                    coordinate + self.randrange(-4, 4) / 256, EDGE_CASE_COORDINATES
                )
                for name, coordinate in base_coordinates.items()
            },
            "event_id": event_id,
            "is_start": self.random() < 0.5,
            "end_time": self.or_null(end_time),
            "passenger_cnt": self.choice([1, 2, 0, 255, None]),
        }

    def fare_fields(self):
        ride_id = self.choice([self.randrange(60), self.randrange(60), 7, 1000])
        start_time = at(minutes=10 * self.randrange(24))
        total_fare = self.choice(["10", "20.005", " 1e1 ", "-7.125"])
        return [
            ride_id,
            1,
            self.randrange(5),
            start_time,
            self.choice(["CSH", "", "券"]),
            "",
            "0",
            total_fare,
        ]

    def ride_fields(self):
        ride_id = self.choice([self.randrange(80), self.randrange(80), 7, 1000])
        event_type = self.choice(["START", "END"])
        start_time = at(minutes=10 * self.randrange(-6, 18))
        return [
            ride_id,
            event_type,
            start_time,
            at(3),
            "-37.5",
            "",
            " 1e1",
            "400",
            "+01",
            1,
            2,
        ]

    def files(self, fields):
        rows = []
        for file_name in FILE_NAMES:
            for line_no in range(1, 61):
                values = [str(value) for value in fields()]
                if file_name != FILE_NAMES[0] and self.random() < 0.3:
                    values[self.randrange(len(values))] = self.choice(BAD_FIELDS)
                    values = self.choice(
                        [values, values, values, values[:3], [], [*values, "", ""]]
                    )
                rows.append(
                    {
                        "file_name": file_name,
                        "line_no": line_no,
                        "line": ",".join(values),
                    }
                )
        self.shuffle(rows)
        return rows

    def text(self, separator=" "):
        return separator.join(self.choices(VOCABULARY, k=self.choice([0, 1, 2, 9])))

    def text_lines(self):
        rows = [
            {
                "line_id": line_id,
                "arrived_at": self.or_hot(
                    self.near(at(2, 0, 5 * self.randrange(30)), -2, 4), at(2)
                ),
                "sender": self.or_hot(self.choice(["x", "X", "", None]), "relay"),
                "line": self.or_null(self.text()),
            }
            for line_id in range(300)
        ]
        spike_rows = [
            {"line_id": -minute, "arrived_at": at(2, minute), "line": "surge " * 9}
            for minute in (10, 11, 13)
        ]
        return rows + rows[:10] + spike_rows
