"""Generate a synthetic snapshot with a high rate of edge cases that are rare in real data.

Responses, files and readings are deliberately corrupted with nulls, malformed strings, tied timestamps,
duplicate rows and keys, a skewed station key, and zone names that need escaping in a path.
"""

import json
import random

from gridweather.schemas import BALANCE_DATASET, CLIMATE_DATASET, CLIMATE_FIELDS
from tests.building import make_timestamp, day, make_raw_path

ZONES = ["z1", "Z 2+%", "año=3"]
DATASETS = [BALANCE_DATASET, CLIMATE_DATASET]
GROUPS = [
    "Renovable",
    "Renovable",
    "No-Renovable",
    "Almacenamiento",
    "Demanda",
    "renovable",
]
TITLES = ["Eólica", "Solar fotovoltaica", "Nuclear", "Bombeo", "Eólica", "Eólica "]
MALFORMED_VALUES = [
    "Ip",
    "ip",
    "Ip ",
    "Acum",
    "",
    " ",
    "1.234,5",
    " 7,5 ",
    "+3",
    "58.0",
    "NaN",
    "1e2",
    "1d",
]
MALFORMED_DATES = [
    "",
    "sin fecha",
    "2024-13-02",
    "2025-02-30",
    "17/08/2024",
    "2024",
    "2024-1-5",
]

# Fetched days span 11 December 2024 to 9 January 2025; the bronze and silver ranges overlap them.
FETCHED_DAYS = range(346, 376)
BRONZE_DAYS = range(340, 368)
SILVER_DAYS = [*range(-25, 5), *range(325, 358)]


def make_edge_case_tables(seed, null_ids=True):
    """Generate all ten tables. If ``null_ids`` is false, response entries never have a null ID."""
    return _SnapshotGenerator(random.Random(seed), null_ids).tables()


class _SnapshotGenerator:
    def __init__(self, rng, null_ids):
        self.rng = rng
        self.null_ids = null_ids

    def tables(self):
        lags = iter([1, 3, 0, -1, 5, 2])
        return {
            "feeds": [
                (
                    zone,
                    dataset,
                    next(lags),
                    self.maybe(day(self.rng.randint(340, 380)), 0.3),
                )
                for zone in ZONES
                for dataset in DATASETS
            ],
            "backfill_requests": [self.request(request_id) for request_id in range(25)],
            "raw_listing": list(self.listing()),
            "feed_payloads": [
                (payload_id, *row) for payload_id, row in enumerate(self.responses())
            ],
            "bronze_balance": self.with_copies(
                [self.balance_row(n) for n in range(900)]
            ),
            "bronze_climate": self.with_copies(
                [self.climate_row(n) for n in range(900)]
            ),
            "silver_technologies": list(self.technologies()),
            "silver_generation": list(self.generation()),
            "silver_stations": [
                (
                    f"{zone}-S{n}",
                    self.maybe("ALTO"),
                    self.pick(["León", "LEÓN", None]),
                    n,
                )
                for zone in ZONES
                for n in range(4)
            ],
            "silver_weather": list(self.weather()),
        }

    def pick(self, options):
        return self.rng.choice(options)

    def happens(self, probability):
        return self.rng.random() < probability

    def maybe(self, value, null_probability=0.1):
        return None if self.happens(null_probability) else value

    def number(self, low, high):
        return self.rng.randint(low * 4, high * 4) / 4

    def with_copies(self, rows):
        rows += self.rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
        self.rng.shuffle(rows)
        return rows

    def date_text(self, day_number, time_suffixes):
        if self.happens(0.05):
            return self.maybe(self.pick(MALFORMED_DATES), 0.3)
        return f"{day(day_number - self.pick([0, 0, 0, 0, 1, 2, 20, -1]))}{self.pick(time_suffixes)}"

    def balance_time(self, day_number):
        return self.date_text(
            day_number, ["T00:00:00.000+01:00"] * 4 + ["T23:30:00.000-08:00", ""]
        )

    def request(self, request_id):
        start = self.rng.randint(335, 375)
        bounds = self.maybe(day(start)), self.maybe(
            day(start + self.rng.randint(-2, 20))
        )
        dataset = self.pick([*DATASETS * 4, "precios"])
        return (
            request_id,
            self.pick(ZONES),
            dataset,
            *bounds,
            self.pick([True, False, None]),
        )

    def listing(self):
        for zone in ZONES[:2]:
            for dataset in DATASETS:
                yield f"{zone}/{dataset}/year=2024/month=02/day=30/data.json", 5, make_timestamp(
                    1
                ), None
                yield f"old/{make_raw_path(zone, dataset, 374)}", 5, make_timestamp(
                    1
                ), None
                for day_number in range(335, self.rng.randint(360, 374)):
                    padded_dir = make_raw_path(zone, dataset, day_number).removesuffix(
                        "/data.json"
                    )
                    for partition_dir in sorted(
                        {padded_dir, padded_dir.replace("=0", "=")}
                    ):
                        yield from self.folder(partition_dir, zone, dataset, day_number)

    def folder(self, partition_dir, zone, dataset, day_number):
        size = self.pick([0, 70, 70, 70, 70, 70])
        metadata = {
            "source": self.maybe(zone),
            "dataset": dataset,
            "requested_date": str(day(day_number + self.happens(0.1))),
            "content_length": self.maybe(70),
        }
        sidecar = self.pick([json.dumps(metadata)] * 8 + ["{", "[]", None, "{} {}"])
        if self.happens(0.8):
            yield f"{partition_dir}/data.json", size, make_timestamp(day_number), None
        if self.happens(0.8):
            yield f"{partition_dir}/metadata.json", 99, make_timestamp(
                day_number
            ), sidecar
        if self.happens(0.1):
            yield f"{partition_dir}/data.json.tmp", 1, make_timestamp(day_number), None

    def responses(self):
        invalid_bodies = [
            None,
            "",
            "<html>",
            "{}",
            "[]",
            "7",
            '{"data": null, "included": null}',
            "[] x",
        ]
        for zone in [*ZONES, "unlisted"]:
            for dataset in [*DATASETS, "precios"]:
                for day_number in FETCHED_DAYS:
                    for _ in range(self.pick([0, 1, 1, 2, 3])):
                        make_body = (
                            self.balance_body
                            if dataset == BALANCE_DATASET
                            else self.climate_body
                        )
                        json_options = {
                            "indent": self.pick([None, 1]),
                            "ensure_ascii": self.happens(0.5),
                        }
                        body = f" {json.dumps(make_body(zone, day_number), **json_options)}\r\n"
                        if self.happens(0.2):
                            body = self.pick([*invalid_bodies, body[: len(body) // 2]])
                        yield zone, dataset, day(day_number), make_timestamp(
                            day_number + 1, self.pick([7, 7, 23])
                        ), body

    def some(self, make_item, max_items):
        return self.maybe(
            [make_item() for _ in range(self.rng.randint(0, max_items))], 0.05
        )

    def entry_id(self, value):
        return self.maybe(value, 0.05) if self.null_ids else value

    def balance_body(self, zone, day_number):
        def make_measurement():
            value = self.maybe(self.pick([1, 1.0, 2.5, -3]))
            return {
                "datetime": self.balance_time(day_number),
                "value": value,
                "percentage": 0.25,
            }

        def make_series():
            attributes = {
                "title": self.maybe(self.pick(TITLES)),
                "composite": self.pick([False, False, False, True, None]),
                "total": 4,
                "values": self.some(make_measurement, 3),
            }
            technology_id = self.entry_id(f"{zone}-T{self.rng.randint(0, 6)}")
            return {"id": technology_id, "groupId": "other", "attributes": attributes}

        def make_group():
            attributes = {
                "title": self.maybe("Grupo"),
                "content": self.some(make_series, 4),
            }
            return {"id": self.maybe(self.pick(GROUPS)), "attributes": attributes}

        return {
            "data": self.maybe({"id": "b", "type": "t"}),
            "included": self.some(make_group, 3),
        }

    def station_record(self, zone, day_number):
        fields = {
            name: (
                self.pick(MALFORMED_VALUES)
                if self.happens(0.2)
                else str(self.rng.randint(-5, 40))
            )
            for name in CLIMATE_FIELDS
        }
        fields |= {
            "fecha": self.date_text(day_number, [""] * 5 + ["T00:00:00"]),
            "nombre": self.pick(["ALTO"] * 5 + ["Alto", 'EL "ALTO" 🌧']),
            "provincia": self.pick(["León"] * 5 + ["LEÓN"]),
            "altitud": self.pick(["12"] * 5 + [" 12 ", "99999999999"]),
            "tmed": self.pick(
                [fields["tmed"], str(self.number(-5, 30)).replace(".", ",")]
            ),
        }
        station_id = self.pick(["HOT", "HOT", "", *(f"{zone}-S{n}" for n in range(4))])
        return {name: self.maybe(text) for name, text in fields.items()} | {
            "indicativo": station_id
        }

    def climate_body(self, zone, day_number):
        def make_record():
            fields = self.station_record(zone, day_number)
            station_id = self.entry_id(fields["indicativo"])
            fields |= {"nieve": None, "loaded_at": "x"}
            if day_number > 366:
                fields |= {"presMax": "1", "presmax": "2", "pres max": self.maybe("3")}
            sampled_fields = {
                name: text for name, text in fields.items() if self.happens(0.9)
            }
            return sampled_fields | {"indicativo": station_id}

        return [make_record() for _ in range(self.rng.randint(0, 6))]

    def lineage(self, row_id, zone, dataset, day_number):
        loaded_at = make_timestamp(
            day_number + self.pick([-1, 1, 3, 3, 4, 17]), self.pick([0, 7, 23])
        )
        source_file = (
            make_raw_path(zone, dataset, day_number) if self.happens(0.98) else zone
        )
        return {"row_id": row_id, "source_file": source_file, "loaded_at": loaded_at}

    def balance_row(self, row_id):
        zone = self.pick(ZONES)
        day_number = self.pick(BRONZE_DAYS)
        return self.lineage(row_id, zone, BALANCE_DATASET, day_number) | {
            "group_id": self.maybe(self.pick(GROUPS[:3])),
            "group_title": self.maybe("Grupo"),
            "technology_id": self.maybe(f"{zone}-T{self.rng.randint(0, 6)}"),
            "technology_title": self.maybe(self.pick(TITLES)),
            "is_composite": self.pick([False, False, False, True, None]),
            "datetime": self.balance_time(day_number),
            "value": self.maybe(self.number(-1, 2)),
            "percentage": self.maybe(0.5),
        }

    def climate_row(self, row_id):
        zone = self.pick(ZONES)
        day_number = self.pick(BRONZE_DAYS)
        fields = {
            name.lower(): text
            for name, text in self.station_record(zone, day_number).items()
        }
        return self.lineage(row_id, zone, CLIMATE_DATASET, day_number) | fields

    def technologies(self):
        for zone in ZONES:
            for n, (title, group) in enumerate(zip(TITLES, GROUPS)):
                group = self.maybe(group)
                flags = (
                    (group == "Renovable", group == "Almacenamiento")
                    if group
                    else (None, None)
                )
                yield f"{zone}-T{n}", self.maybe(title), group, self.maybe(
                    group
                ), *flags

    def stored_days(self):
        return [day_number for day_number in SILVER_DAYS if self.happens(0.93)]

    def generation(self):
        for day_number in self.stored_days():
            is_low_output = day_number % 12 < 5
            row_probability = self.pick([0.9] * 8 + [0.05])
            for zone in ZONES:
                for n in range(7):
                    if self.happens(row_probability):
                        value = self.maybe(self.number(-2, 4 if is_low_output else 60))
                        lineage = make_raw_path(
                            zone, BALANCE_DATASET, day_number
                        ), make_timestamp(day_number + 1)
                        yield day(day_number), f"{zone}-T{n}", value, 0.5, *lineage

    def weather(self):
        for day_number in self.stored_days():
            null_probability = self.pick([0.15] * 12 + [1])
            for station_zone in ZONES:
                for n in range(6):
                    if self.happens(0.8):
                        source_zone = self.pick(ZONES) if n == 0 else station_zone
                        decimals = [
                            self.maybe(self.number(-2, 30), null_probability)
                            for _ in range(7)
                        ]
                        humidities = [
                            self.maybe(self.rng.randint(-2, 102)) for _ in range(3)
                        ]
                        readings = *decimals[:6], "99", *humidities, decimals[6]
                        lineage = make_raw_path(
                            source_zone, CLIMATE_DATASET, day_number
                        ), make_timestamp(day_number + 3)
                        yield day(
                            day_number
                        ), f"{station_zone}-S{n}", *readings, *lineage
