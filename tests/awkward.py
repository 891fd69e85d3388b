"""Generate a synthetic extract of edge cases that still conform to the table schemas.

Values are sampled from short lists, so ties, half cents, duplicate keys and boundary values are common.
The landing lines are deliberately corrupted.
"""

import csv
import io
import random
from datetime import timedelta

from kickstand import tables
from tests import builders as build

NAMES = [
    "Mill",
    "Mill",
    "mill",
    "Mill ",
    'The "Old", Quay',
    "Пристань",
    "back\\slash",
    "#1",
    "",
    "😀",
]
STATUSES = ["available"] * 6 + ["ride", "maintenance", "Available", "available "]
FARES = [None, 0.0, -1.5, 0.005, 0.015, 0.125, 1.005, 2.675, 2.0, 2.0, 3.3333]
DURATIONS = [None, 0, -30, 3, 9, 15, 45, 600, 603, 86_400]
DAY_OFFSETS = [-90, -45, -31, -30, -29, *range(-20, 2), -2, -1, -1, -1, 0, 0]
MALFORMED_VALUES = [
    "",
    " 7",
    "7 ",
    "+7",
    "-",
    "7.",
    ".7",
    "7.0",
    "1e3",
    "NaN",
    "٧",
    "3000000000",
    "9" * 20,
    "9" * 400,
    "2025-02-29",
    "2024-02-29",
    "2025-3-1",
    "2025-03-01T23:59:59.999",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01 10:00",
    "2025-03-01 10:00:00Z",
    "0000-01-01",
    'say "hi", ok\\',
]


def write(folder, seed):
    chance = random.Random(seed)
    return build.write_extract(
        folder,
        **_random_dimensions(chance),
        rides=_add_duplicates(chance, [_random_ride(chance) for _ in range(1200)]),
        scooter_status=_add_duplicates(
            chance,
            [
                *(_random_snapshot(chance) for _ in range(2500)),
                *_random_idle_snapshots(chance),
            ],
        ),
        maintenance=_add_duplicates(
            chance, [_random_repair(chance) for _ in range(250)]
        ),
        landing_lines=[
            line
            for delivery_id in range(40)
            for line in _random_delivery(chance, delivery_id)
        ],
    )


def _random_dimensions(chance):
    return {
        "dim_market": [
            build.market(
                1, city="Twin", timezone="America/Denver", per_minute_local=0.1
            ),
            build.market(
                2, city="Twin", timezone="Asia/Kathmandu", base_fare_local=1.25
            ),
            build.market(3, country_code="XB", city="Twin", per_minute_local=0.27),
            build.market(
                4, country_code="XC", city="Irvelo d'Oss", per_minute_local=1750.0
            ),
            build.market(5, country_code="XG"),
        ],
        "usd_rates": [
            {"market_id": market_id, "usd_rate": rate}
            for market_id, rate in ((1, 0.025), (2, 0.81), (4, 0.000063), (99, 1.0))
        ],
        "dim_zone": [
            build.zone(
                zone_id,
                market_id=1 + zone_id % 4,
                zone_name=name,
                zone_type="suburb" if zone_id > 4 else "downtown",
                center_lat=zone_id * 0.002 - 0.01,
                center_lon=0.0,
            )
            for zone_id, name in enumerate(NAMES)
        ],
        "dim_scooter": [
            build.scooter(
                f"s{n}",
                market_id=chance.choice([1, 2, 4]),
                model=chance.choice([None, "A", "a"]),
            )
            for n in range(1, 30)
        ],
        "dim_user": [
            build.user(
                f"u{n}",
                market_id=chance.choice([1, 2, 4, 99]),
                segment=chance.choice(
                    [None, "new", "returning", "returning", "Returning"]
                ),
                first_ride_date=chance.choice([None, build.day(-100), build.day(-3)]),
                last_ride_date=chance.choice([None, build.day(-50), build.day(5)]),
            )
            for n in range(1, 400)
        ],
    }


def _random_common_fields(chance):
    return {
        "scooter_id": f"s{chance.choice([0, 1, 1, 1, *range(2, 25)])}",
        "market_id": chance.choice([1, 1, 1, 2, 3, 4, 99]),
        "delivered_on": build.day(chance.choice([-40, -16, -7, -2, -1, 0, 1])),
    }


def _random_zone_id(chance):
    return chance.choice([None, 77, 0, 0, *range(len(NAMES))])


def _random_ride(chance):
    offset = chance.choice(DAY_OFFSETS)
    return build.ride(
        **_random_common_fields(chance),
        ride_id=f"r{chance.randrange(900)}",
        user_id=chance.choice(
            [None, "u1", *(f"u{chance.randrange(450)}" for _ in range(3))]
        ),
        start_zone_id=_random_zone_id(chance),
        end_zone_id=_random_zone_id(chance),
        started_at=build.at(
            offset,
            hours=3 * chance.randint(-1, 8),
            microseconds=chance.choice([0, 0, 1]),
        ),
        ended_at=chance.choice([None, build.at(offset)]),
        distance_m=chance.choice([None, 0, 1, 2, 1500]),
        duration_sec=chance.choice(DURATIONS),
        fare_local=chance.choice([None, 0.0, -4.0, 4.0, 4.01, 5.0]),
        fare_usd=chance.choice(FARES),
        ride_date=build.day(offset),
    )


def _random_snapshot(chance):
    offset = chance.choice(DAY_OFFSETS)
    return build.snapshot(
        **_random_common_fields(chance),
        snapshot_at=build.at(offset, hours=3 * chance.randint(0, 8)),
        zone_id=_random_zone_id(chance),
        lat=chance.choice(
            [None, 0.0, *(chance.randint(-30, 30) / 2000 for _ in range(4))]
        ),
        lon=chance.choice(
            [None, 0.0, *(chance.randint(-12, 12) / 2000 for _ in range(4))]
        ),
        battery_pct=chance.choice([None, 0, 1, 50, 255]),
        status=chance.choice(STATUSES),
        snapshot_date=build.day(offset),
    )


def _random_idle_snapshots(chance):
    """Yield snapshots for one mostly idle scooter, with gaps below, at and just above seven hours."""
    snapshot_at = build.at(-40)
    for _ in range(200):
        snapshot_at += timedelta(
            seconds=chance.choice([10_800] * 12 + [25_200, 25_200, 25_201])
        )
        status = "ride" if chance.random() < 0.04 else "available"
        yield build.snapshot(
            scooter_id="s28",
            snapshot_at=snapshot_at,
            snapshot_date=snapshot_at.date(),
            status=status,
        )


def _random_repair(chance):
    offset = chance.choice(DAY_OFFSETS)
    start_hour = 3 * chance.randint(0, 8)
    duration_hours = chance.choice([None, -3, 0, 3, 3, 6, 24, 75])
    return build.repair(
        **_random_common_fields(chance),
        event_id=f"e{chance.randrange(200)}",
        zone_id=_random_zone_id(chance),
        started_at=build.at(offset, hours=start_hour),
        ended_at=(
            None
            if duration_hours is None
            else build.at(offset, hours=start_hour + duration_hours)
        ),
        downtime_hours=chance.choice([None, 0.0, 0.1, 0.2, 0.25, 3.0]),
        issue_type=chance.choice([None, "brake", " brake", 'worn, "badly"\\']),
        event_date=build.day(offset),
    )


def _add_duplicates(chance, rows):
    rows = rows + chance.choices(rows, k=len(rows) // 10)
    chance.shuffle(rows)
    return rows


def _random_delivery(chance, delivery_id):
    error_rate = chance.choice([0, 0.02, 0.3])
    yield from build.landed(delivery_id, "Rides.csv", 'not, "a feed')
    for feed, make_row in (
        (tables.RIDES, _random_ride),
        (tables.SNAPSHOTS, _random_snapshot),
        (tables.REPAIRS, _random_repair),
    ):
        if chance.random() < error_rate / 4:
            continue
        header = feed.fact.columns + chance.choice(
            [[], ["note, free", ""], ["market_id"], ["x", "x"]]
        )
        chance.shuffle(header)
        if chance.random() < error_rate / 2:
            header[0] = header[0].upper()
        lines = [_random_csv_text(chance, header)]
        for _ in range(chance.choice([0, 5, 40])):
            row = make_row(chance)
            fields = [build.as_text(row.get(name)) for name in header]
            if chance.random() < error_rate * 2:
                fields[chance.randrange(len(fields))] = chance.choice(MALFORMED_VALUES)
            if chance.random() < error_rate / 3:
                fields = chance.choice([fields[:-1], [*fields, ""], []])
            lines.append(_random_csv_text(chance, fields))
        yield from build.landed(delivery_id, feed.file_name, *lines)[
            chance.random() < error_rate / 4 :
        ]


def _random_csv_text(chance, fields):
    buffer = io.StringIO()
    quoting = chance.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()
