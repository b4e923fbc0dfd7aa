"""Generators for a small set of synthetic raw tables that cover edge cases.

The data includes nulls in every optional column, duplicate rows and keys, text with quotes, line
breaks and null tokens, timestamps within DST transitions and with fractional seconds, ties, loops,
a skewed trip with hundreds of duplicates of one row, and deliberately malformed CSV lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from railclock import schemas
from tests.rows import make_arrival, make_departure, make_event

NAMES = (
    "Paris-Essai",
    'Paris, "Nord"',
    "Lyon\nligne",
    "Lille\r\n",
    "Nantes\\",
    " Marseille ",
    "NA",
    "",
    "été",
    "\U0001f686 gare",
    "～",
    "paris",
)
ACTIVITIES = ("TAGV un", "TAGV deux", "TAGV ?", "TAGV sans axe", "Régional", "null")
DAYS = (
    date(2019, 1, 1),
    date(2020, 12, 31),
    date(2021, 5, 14),
    *(date(2022, 7, day) for day in (13, 14, 15)),
    *(date(2023, 10, day) for day in (1, 29, 30)),
    date(2024, 3, 31),
    date(2024, 12, 30),
)
DELAYS = (
    -600,
    -300.000001,
    -30,
    0,
    0,
    0.25,
    61,
    299.999999,
    300,
    600,
    900,
    1800,
    3600,
    40_000,
)


def _generate_trip(rng, trip_number):
    day = rng.choice(DAYS)
    origin, dest = (
        (0, 2) if trip_number % 3 == 0 else (rng.randrange(12), rng.randrange(14))
    )
    trip_fields = {
        "service": rng.choice(("slo", "slo", "ter")),
        "file_year": day.year + (rng.random() < 0.05),
        "trip_id": f"{7 if trip_number % 10 == 0 else trip_number:08d}",
        "service_date": day,
        "train_number": rng.choice(("01", "1", "10", "9", str(trip_number))),
        "origin_code": f"{origin:06d}",
        "origin_name": NAMES[origin],
        "dest_code": f"{dest:06d}",
        "dest_name": NAMES[dest % len(NAMES)],
        "operator_name": rng.choice(("Rail Essai", "rail essai")),
        "activity": rng.choice(ACTIVITIES),
    }
    junction = rng.randrange(100, 104)
    points = [origin, *range(junction, junction + rng.choice((0, 1, 5))), dest]
    start_time = datetime(
        day.year, day.month, day.day, rng.choice((1, 2, 2, 8, 23)), 30
    )
    step = timedelta(minutes=rng.choice((-10, 0, 45, 90, 180))) / (len(points) - 1)
    rows = []
    for rank, point in enumerate(points):
        event_types = (
            "D"
            if rank == 0
            else "A" if rank == len(points) - 1 else rng.choice(("AD", "P"))
        )
        for event_type in event_types:
            event_type = event_type if rng.random() < 0.9 else rng.choice("PPIdX")
            point_fields = {
                "point_rank": rank + (1021 if trip_number % 7 == 0 else 1),
                "point_name": NAMES[point % len(NAMES)],
                "distance_m": rank * rng.choice((-0.5, 1000.9, 25_000.0, 2e6)),
            }
            scheduled = start_time + rank * step
            rows.append(
                make_event(
                    event_type,
                    f"{point:06d}",
                    scheduled,
                    rng.choice(DELAYS),
                    **trip_fields,
                    **point_fields,
                )
            )
    return rows


def _generate_stop_events(rng, trips):
    rows = [row for trip in trips for row in trip]
    for row in [*rng.sample(rows, 200), *[trips[3][-1]] * 400]:
        observed_at = row["observed_at"] + timedelta(seconds=rng.choice((0, 120)))
        rows.append({**row, "observed_at": observed_at, "engine": rng.choice("XXY")})
    rows += [
        make_event("P", code, trip_id="99999999", point_rank=int(code))
        for code in ("901", "902")
    ]
    rows.append({"service": "tet", "file_year": 2020})
    rows = _inject_duplicates_and_nulls(
        rng, rows, keep=schemas.PARTITION_COLUMNS, rate=0.004
    )
    for row in rng.sample(rows, 100):
        row["observed_at"] = None
    source_orders = [
        *rng.sample(range(10 * len(rows)), len(rows)),
        10 * len(rows),
        11 * len(rows),
    ]
    rows += [
        make_departure(trip_id="99999998", file_year=2023),
        make_arrival(60, trip_id="99999998"),
    ]
    return [{**row, "source_order": order} for row, order in zip(rows, source_orders)]


def _format_csv_field(rng, value):
    return (
        value.isoformat(rng.choice(" T"), "seconds")
        if isinstance(value, datetime)
        else value
    )


def _format_csv_record(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_observations(rng):
    coordinates = [(45 + step / 4, 2 + step % 3 / 4) for step in range(16)]
    coordinates += [(46.5, 2.0), (-30.0, 170.0), (99.99, 2.0)]
    return [
        {
            "site_id": str(site),
            "site_name": rng.choice(NAMES),
            "obs_date": day,
            "lat": lat,
            "lon": lon,
            "elevation_m": rng.choice((-2.0, 35.0, 120.0, 499.9, 499.9, 500.0, 99.99)),
            "gust_kn": rng.choice((5.0, 12.0, 20.0, 30.0, 50.0, 999.9, 999.9)),
            "max_f": rng.choice((20.0, 32.0, 41.0, 70.0, 95.0, 9999.9)),
            "min_f": rng.choice((0.0, 5.0, 23.0, 50.0, 60.0)),
            "rain_in": rng.choice((0.0, 0.25, 1.5, 99.99)),
            "snow_in": rng.choice((2.0, 999.9, 999.9, 999.9)),
            "visibility_mi": rng.choice((3.0, 7.0, 12.0)),
            "flags": rng.choice(
                ("000000", "000000", "010010", "10000", "1", "", "101101")
            ),
        }
        for site, (lat, lon) in enumerate(coordinates)
        for day in DAYS
        if rng.random() < 0.7
    ]


def _generate_hourly_readings(rng):
    coordinates = [
        (45.0, 2.0),
        (45.0, 2.5),
        (47.0, 2.25),
        (47.0, 2.25),
        (-30.0, 170.0),
        (99.99, 2.0),
    ]
    return [
        {
            "site_id": str(site),
            "read_at": datetime(
                day.year, day.month, day.day, hour, rng.choice((0, 0, 59))
            ),
            "lat": lat,
            "lon": lon,
            "elevation_m": rng.choice((35.0, 35.0, 499.9, 500.0, 99.99)),
            "temp_f": rng.choice((20.0, 41.0, 95.0, 9999.9)),
            "rain_in": rng.choice((0.0, 0.25, 99.99)),
            "gust_kn": rng.choice((5.0, 30.0, 999.9)),
        }
        for site, (lat, lon) in enumerate(coordinates)
        for day in DAYS
        for hour in range(24)
        if rng.random() < 0.5
    ]


def _generate_stations(rng):
    position_overrides = {4: "inconnue", 5: "46.5", 6: " 46.25 ,2.5, 9", 7: "NaN, 2"}
    return [
        {
            "station_name": name,
            "short_code": "NA",
            "segments": rng.choice(("A", "B;A", "C;C", ";B", "")),
            "geo_position": position_overrides.get(code, f"{45 + code * 3 / 8}, 2.25"),
            "commune_code": rng.choice(("01001", "01002", "2A004", "03", "9", "99999")),
            "uic_codes": rng.choice(
                ("87{0:06d}", "87{0:06d}", "87{0:06d};", "{0:06d};1")
            ).format(code),
        }
        for code, name in enumerate(NAMES[:11])
    ]


def _generate_places():
    return [
        (5, "Un", 46.0, 2.0, "north"),
        (2, "Un bis", 46.0, 2.0, "coast"),
        (1, "Deux", 47.0, 2.0, "north"),
        (3, "Trois", 48.0, 2.5, "south"),
        (4, "Quatre", 49.0, 2.0, "abroad"),
        (6, "Cinq", 44.5, 2.0, None),
        (7, "Nulle part", None, 2.0, "north"),
    ]


def _generate_label_maps():
    return [
        ("area", "north", "Nord"),
        ("area", "coast", "Côte"),
        ("area", "south", "sud"),
        ("area", "abroad", None),
        ("corridor", "TAGV un", "Un"),
        ("corridor", "TAGV deux", None),
        ("corridor", "TAGV ?", "Inconnu"),
        ("corridor_override", "Nord", "Nord (concurrent)"),
        ("corridor_override", "Côte", None),
    ]


def _generate_regularity(rng):
    rows = [
        {
            "month_start": rng.choice(DAYS).replace(day=1),
            "planned": rng.choice((0, 10, 300)),
            "cancelled": rng.choice((0, 10, 20)),
            "late_arrivals": rng.randrange(30),
            **{f"pct_{cause}": rng.uniform(0, 33) for cause in schemas.CAUSES},
            "arrival_comment": rng.choice(('un ; "deux"\ntrois', "", None)),
        }
        for _ in range(40)
    ]
    return [*rows, {"month_start": date(2018, 1, 1), "planned": 5, "cancelled": 5}]


def _generate_register(rng):
    return [
        {
            "activity": activity,
            "operator_name": "Rail Essai",
            "ref_year": year,
            "activity_family": rng.choice(("TAGV", "TER")),
            "category": rng.choice(("Accès libre", "Conventionné")),
        }
        for activity in ACTIVITIES
        for year in (2022, 2023, 2023, 2024)
    ]


def _inject_duplicates_and_nulls(rng, rows, keep=(), rate=0.04):
    """Duplicate a few rows, then null values with probability ``rate`` in columns not in ``keep``."""
    with_duplicates = rows + rng.sample(rows, 1 + len(rows) // 30)
    return [
        {
            name: value
            for name, value in row.items()
            if name in keep or rng.random() >= rate
        }
        for row in with_duplicates
    ]
