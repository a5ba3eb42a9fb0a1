"""Generate a small synthetic market dataset with edge cases: nulls, duplicates, ties and malformed values.

All names, addresses, passwords and malformed strings are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from roomnights import schemas
from roomnights.market import CITY_CENTRE, SNAPSHOTS
from roomnights.sources.weather_responses import SERVICE_FIELDS
from tests.support import append_table_file

_IDS = [*range(1, 41), -5, 2**53 + 1, 2**53 + 2, 2**63 - 1]
_STORED_SNAPSHOTS = [
    date(2025, 3, 9),
    date(2025, 6, 12),
    date(2025, 9, 14),
    date(2026, 1, 1),
]
_DATE_RANGE_STARTS = [
    date(2025, 6, 10),
    date(2025, 10, 29),
    date(2025, 12, 29),
    date(2026, 3, 13),
    date(2026, 4, 27),
]
_DAYS = [
    start + timedelta(days=offset)
    for start in _DATE_RANGE_STARTS
    for offset in range(6)
]
_TIMESTAMPS = [
    datetime(2026, 3, 15, 23, 30, tzinfo=timezone.utc) + timedelta(hours=hours)
    for hours in (0, 2, 3, 30, 400)
]
_AMENITIES = ["[]", '["Wifi", "wifi", "Wifi"]', '["Caf\\u00e9", "Wifi", ""]']
_BAD_AMENITIES = ['["Wifi", "Kit', '["Wifi", 1]', "[null]", "{}"]
_BAD_CELLS = [
    None,
    "",
    " ",
    "NA",
    "nan",
    "Nan",
    "12d",
    "1.5",
    "0x1F",
    "inf",
    "4,5",
    "1e999",
    "2026-02-30",
    "T",
]


def write_edge_case_market(folder: Path, seed: int = 0) -> Path:
    """Write all cleaned and raw tables to ``folder``, adding duplicate rows to the tables that allow them."""
    generator = _RowGenerator(seed)
    tables_with_duplicates = [
        (schemas.LISTINGS, generator.listing, 150),
        (schemas.CALENDAR, generator.calendar_row, 3000),
        (schemas.WEATHER, generator.weather_row, 40),
        (schemas.EVENTS, generator.event_row, 120),
        (schemas.HOLIDAYS, generator.holiday_row, 12),
        (schemas.RAW_LISTINGS, lambda: generator.cells(generator.listing()), 500),
        (schemas.RAW_CALENDAR, lambda: generator.cells(generator.calendar_row()), 1500),
        (schemas.RAW_REVIEWS, lambda: generator.cells(generator.review()), 400),
    ]
    for table, make_row, count in tables_with_duplicates:
        rows = [make_row() for _ in range(count)]
        append_table_file(folder, table, rows + generator.sample(rows, count // 8))
    append_table_file(
        folder, schemas.RAW_WEATHER, map(generator.weather_response, range(40))
    )
    append_table_file(
        folder, schemas.RAW_EVENT_PAGES, map(generator.event_page, range(50))
    )
    append_table_file(
        folder,
        schemas.RAW_HOLIDAYS,
        map(generator.holiday_answer, (2023, 2024, 2026, 2027, 2028, 2029, 2030)),
    )
    append_table_file(folder, schemas.SIGNUPS, map(generator.signup, range(120)))
    append_table_file(
        folder, schemas.PAGE_ARRIVALS, [generator.page_arrival() for _ in range(60)]
    )
    append_table_file(
        folder, schemas.PRICE_TRIALS, map(generator.price_trial, range(700))
    )
    return folder


class _RowGenerator(Random):
    def any_of(self, *values):
        return self.choice([*values, None])

    def position(self, stddev: float) -> dict:
        lat_offset, lon_offset = (
            self.choice([0, self.gauss(0, stddev)]) for _ in range(2)
        )
        latitude = None if self.random() < 0.05 else CITY_CENTRE[0] + lat_offset
        return {
            "latitude": latitude,
            "longitude": CITY_CENTRE[1] + lon_offset + self.choice([0, 0, 0.002]),
        }

    def listing(self) -> dict:
        return {
            "id": self.choice(_IDS[2:]),
            "name": self.any_of("Flat", "flat ", "Ático", "\U0001f3e0", "Ａ"),
            "host_id": self.any_of(*range(200)),
            "neighbourhood_cleansed": self.any_of("Port", "port", "Hill"),
            **self.position(0.0004),
            "room_type": self.any_of("Entire home", "Entire home", "Private room"),
            "accommodates": self.any_of(0, 1, 2, 2, 4, 6),
            "bedrooms": self.any_of(1.0, 2.0),
            "bathrooms_text": self.any_of("1 bath"),
            "amenities": self.any_of(*_AMENITIES, *_BAD_AMENITIES),
            "price": self.any_of(0.0, 50.0, 80.5, 120.0, 9000.0),
            "minimum_nights": self.any_of(0, 1, 2, 3, 31),
            "number_of_reviews": self.any_of(-1, 0, 3, 40, 200),
            "review_scores_rating": self.any_of(3.5, 4.5, 5.0),
            "instant_bookable": self.any_of(True, False),
            "snapshot_date": self.choice(_STORED_SNAPSHOTS),
        }

    def calendar_row(self) -> dict:
        return {
            "listing_id": self.choice([_IDS[5], self.choice(_IDS), self.choice(_IDS)]),
            "date": self.choice(_DAYS),
            "available": self.any_of(True, True, True, False, False),
            "price": self.any_of(0.0, 25000.0, *(80 + step / 4 for step in range(6))),
            "adjusted_price": self.any_of(70.0),
            "minimum_nights": self.any_of(1, 3, 4),
            "maximum_nights": self.any_of(2, 3, 365),
            "snapshot_date": self.choice(_STORED_SNAPSHOTS),
        }

    def review(self) -> dict:
        return {
            "listing_id": self.choice(_IDS[:10]),
            "id": self.randrange(15),
            "date": self.choice(_DAYS)
            - timedelta(days=self.choice([0, 1, 29, 30, 31, 400])),
            "reviewer_id": self.randrange(90),
            "comments": self.any_of('Fine, "really"\n', "None"),
        }

    def cells(self, row: dict) -> dict:
        def format_raw_value(name: str, value):
            if value is None or self.random() < 0.08:
                return self.choice(_BAD_CELLS)
            if isinstance(value, bool):
                return "t" if value else "f"
            if isinstance(value, int):
                return self.choice(["{}", "{}", " {} ", "{}.0"]).format(value)
            return f"${value:,.2f}" if "price" in name else str(value)

        raw_row = {name: format_raw_value(name, value) for name, value in row.items()}
        return {
            **raw_row,
            "snapshot_date": self.choice([*SNAPSHOTS, date(2025, 6, 12)]),
        }

    def weather_row(self) -> dict:
        return {
            "date": self.choice(_DAYS),
            **{name: self.any_of(0, 3, 17) for name in schemas.WEATHER_MEASURES},
            "source": self.choice(["historical", "forecast", "forecast", "manual"]),
            "ingested_at": self.any_of(*_TIMESTAMPS),
        }

    def event_row(self) -> dict:
        start = self.choice(_DAYS)
        return {
            "event_id": f"e{self.randrange(70)}",
            "title": self.any_of("Gig", "Match"),
            "category": self.any_of(
                "concerts", "Concerts", "sports", "festivals", "expos"
            ),
            "start_date": start,
            "end_date": self.any_of(
                start, start - timedelta(days=20), start + timedelta(days=200)
            ),
            **self.position(self.choice([0.002, 0.3])),
            "phq_attendance": self.any_of(0, 100, 100, 25000),
            "ingested_at": self.any_of(*_TIMESTAMPS),
        }

    def holiday_row(self) -> dict:
        return {
            "date": self.choice(_DAYS[8:22]),
            "local_name": self.any_of("Festa", "Diada"),
            "name": self.any_of("Feast"),
            "applies_to_region": self.any_of(True, True, False),
            "ingested_at": self.any_of(*_TIMESTAMPS),
        }

    def damaged(self, payload, corruption_rate: float) -> str | None:
        text = json.dumps(payload)
        return (
            self.any_of(text[:-2], text + " x", "", "7")
            if self.random() < corruption_rate
            else text
        )

    def weather_response(self, response_id: int) -> tuple:
        days = [str(self.choice(_DAYS[14:])) for _ in range(self.randrange(5))]
        days += self.choice([[]] * 8 + [["2026-02-30"], [None]])
        daily = {
            field: self.any_of(*[[self.any_of(1, 2, 9) for _ in days]] * 5)
            for field in SERVICE_FIELDS.values()
        }
        daily.update(self.choice([{}] * 9 + [{"rain_sum": [0] * 9}]), time=days)
        mode = self.any_of("historical", "historical", "forecast", "Historical")
        return (
            response_id,
            self.choice(_TIMESTAMPS),
            mode,
            self.damaged({"daily": daily}, 0.1),
        )

    def event_page(self, page_id: int) -> tuple:
        def generate_timestamp():
            parts = _DAYS, ["00:30", "23:30"], ["Z", "+02:00", "-05:30", ""]
            timestamp = "{}T{}:00{}".format(*map(self.choice, parts))
            return self.any_of(*[timestamp] * 12, "", "soon", "2026-02-30T10:00:00Z")

        results = [
            {
                "id": self.any_of(*(f"e{number}" for number in range(55, 85))),
                "category": self.any_of("concerts", "sports", "markets"),
                "start": generate_timestamp(),
                "end": generate_timestamp(),
                "location": self.any_of([], [2.1], [2.1, 41.3]),
                "labels": self.any_of([], ["a", "b"]),
                "phq_attendance": self.any_of(5, 700),
            }
            for _ in range(self.randrange(7))
        ]
        window = self.choice(
            [(None, None)] * 3
            + [(_DAYS[3], None), (_DAYS[3], _DAYS[14]), (_DAYS[14], _DAYS[3])]
        )
        mode = self.any_of("historical", "upcoming")
        return (
            page_id,
            self.choice(_TIMESTAMPS),
            mode,
            *window,
            self.damaged({"results": results}, 0.06),
        )

    def holiday_answer(self, year: int) -> tuple:
        holidays = [
            {
                "date": f"{year}-02-{self.choice([10] * 12 + [30])}",
                "localName": self.any_of("Festa"),
                "countryCode": self.any_of("AD"),
                "fixed": self.any_of(True),
                "counties": self.any_of([], ["ES-CT", "ES-XD"], ["ES-CTX"]),
                "types": self.any_of([], ["Public", "Bank"]),
            }
            for _ in range(self.randrange(6))
        ]
        return year, self.choice(_TIMESTAMPS), self.damaged(holidays, 0.15)

    def signup(self, request_id: int) -> tuple:
        local_part = self.choice(["ana", "Ana", "bo", "cy", " cy", "a b", "a@b", ""])
        domain = self.choice(
            [
                "mail.example",
                "MAIL.Example ",
                "mail..example",
                "example",
                "mail.example\n",
            ]
        )
        password = self.any_of(
            "not-a-real-password", "another-made-up-one", " padded ", "\U0001f511" * 7
        )
        return (
            request_id,
            self.choice(_TIMESTAMPS),
            self.any_of("Ana", "", "Bo"),
            f"{local_part}@{domain}",
            password,
        )

    def page_arrival(self) -> tuple:
        return self.randrange(55), _TIMESTAMPS[0] + timedelta(
            days=self.choice([0, 10, 45])
        )

    def price_trial(self, trial_id: int) -> tuple:
        offered_price = self.any_of(0.0, 40.0, 70.0, 100.0, 100.0, 160.0, 290.0)
        is_booked = self.any_of(*[self.random() * 250 > (offered_price or 0)] * 9)
        return (
            trial_id,
            self.choice(_IDS),
            self.choice(_DAYS),
            self.any_of(0.0, *[100.0] * 9),
            offered_price,
            is_booked,
        )
