"""Helpers for writing test input tables and generating an edge-case dataset.

All names, emails and payloads here, including the malformed ones, are synthetic test data.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_POINT = pa.struct([("lon", _NUMBER), ("lat", _NUMBER)])
_TEXT_LIST = pa.list_(_TEXT)

COLUMNS = {
    "us_cities": dict(
        city_name=_TEXT, state_abbr=_TEXT, lat=_NUMBER, lon=_NUMBER, geo_location=_POINT
    ),
    "supplier_info": dict(
        supplier_id=_ID, supplier_name=_TEXT, supplier_city=_TEXT, supplier_state=_TEXT
    ),
    "customer_data": dict(
        customer_id=_ID, first_name=_TEXT, last_name=_TEXT, email=_TEXT
    ),
    "customer_address": dict(
        customer_id=_ID, customer_city=_TEXT, customer_state=_TEXT
    ),
    "customer_survey": dict(customer_id=_ID, tag_id=_ID, is_active=pa.bool_()),
    "recipe_tags": dict(tag_id=_ID, tag_property=_TEXT),
    "recipe": dict(
        recipe_id=_TEXT, recipe_name=_TEXT, ingredients=_TEXT_LIST, tag_list=_TEXT_LIST
    ),
    "website_activity": dict(
        event_id=_ID,
        session_id=_TEXT,
        user_id=_ID,
        event_timestamp=_TIME,
        event_details=_TEXT,
        loaded_at=_TIME,
    ),
    "ingredient_swaps": dict(
        swap_id=_ID, swapped_at=_TIME, ingredient=_TEXT, substitute=_TEXT
    ),
    "customer": dict(c_custkey=_ID, c_mktsegment=_TEXT),
    "orders": dict(
        o_orderkey=_ID,
        o_custkey=_ID,
        o_totalprice=_NUMBER,
        o_orderdate=_TIME,
        o_orderpriority=_TEXT,
    ),
    "lineitem": dict(
        l_orderkey=_ID,
        l_partkey=_ID,
        l_linenumber=pa.int32(),
        l_quantity=_NUMBER,
        l_extendedprice=_NUMBER,
    ),
}


def append_rows(data_dir: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Atomically append one Parquet file to a table, so a stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(COLUMNS[table_name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    staging_path = table_dir / "_draft"
    pq.write_table(table, staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all input tables. Omitted tables are written with no rows."""
    for table_name in COLUMNS:
        append_rows(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def make_city(
    name: str | None, state: str | None, lat: float | None, lon: float | None
) -> tuple:
    return name, state, lat, lon, {"lon": lon, "lat": lat}


def event(
    event_id: int,
    session_id: str | None,
    timestamp: str,
    name: str,
    user=None,
    **fields,
) -> tuple:
    """Build a website activity row whose load time equals its event time."""
    event_time = datetime.fromisoformat(timestamp)
    return (
        event_id,
        session_id,
        user,
        event_time,
        json.dumps({"event": name, **fields}),
        event_time,
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many ties and duplicates, and nulls where allowed."""
    rng = _RandomSampler(seed)
    cities = _generate_cities(rng)
    return {
        "us_cities": cities,
        "supplier_info": _SUPPLIERS,
        "customer_data": [_generate_account(rng, key) for key in range(80)],
        "customer_address": rng.with_repeats(
            [_generate_address(rng, cities) for _ in range(130)]
        ),
        "recipe_tags": list(enumerate(_TAGS)),
        "customer_survey": rng.with_repeats(
            [_generate_survey_answer(rng) for _ in range(400)]
        ),
        "recipe": [_generate_recipe(rng, key) for key in range(60)],
        "website_activity": _generate_activity(rng),
        "customer": [
            (key, rng.one_of(*["AUTOMOBILE"] * 4, "automobile")) for key in range(30)
        ],
        "orders": [_generate_order(rng, key) for key in range(200)],
        "lineitem": rng.with_repeats([_generate_line_item(rng) for _ in range(350)]),
    }


class _RandomSampler(random.Random):
    def one_of(self, *values):
        """Return a randomly chosen value, or None with 6% probability."""
        return None if self.random() < 0.06 else self.choice(values)

    def skewed_key(self, num_keys: int):
        """Sample a key that is 0 about a third of the time, and sometimes null or out of range."""
        return self.one_of(*[0] * (num_keys // 2), *range(num_keys + 2))

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)


_CUSTOMER_ID_OFFSET = 5_000_000_000
_TAGS = [
    "vegan",
    '"vegan"',
    "Vegan",
    " zesty",
    '" hot"',
    "easy\t",
    "辛口",
    "",
    '""',
    None,
    "rare",
]
_INGREDIENTS = [
    "salt",
    '"salt"',
    "Salt",
    " egg",
    "oil",
    "rice",
    "lime",
    "miso",
    "kale",
    "crème",
]
_SUPPLIERS = [
    (1, "Unplaced", "Nowhere", "KY"),
    (2, "No point", "Blank", "KY"),
    (3, "Two points", "concord", "KY"),
    (4, None, "Gary", "IN"),
    (5, "Same city", "GARY", "IN"),
    (6, "Padded", " Oakland", "CA"),
    (7, "Lower-case state", "Oakland", "ca"),
    (8, "Accented", "Peñasco", "TX"),
    (9, "Across the date line", "Eastedge", "AK"),
    (10, "Null city", None, "KY"),
]


def _generate_cities(rng: _RandomSampler) -> list[tuple]:
    places = [
        *[("CHICAGO", "IL")] * 2,
        *[("CONCORD", "KY")] * 3,
        ("GARY", "IN"),
        (" Gary ", "in"),
        ("CONCORD", "CA"),
        ("OAKLAND", "CA"),
        ("OAKLANE", "CA"),
        ("PLEASANT HILL", "CA"),
        ("WEST ARLINGTON", "TX"),
        ("PEÑASCO", "TX"),
        ("AB", "TX"),
        ("", "TX"),
        (None, "ZZ"),
        ("STATELESS", None),
        *[(f"TOWN {i % 25}", "OH") for i in range(35)],
    ]
    random_cities = [
        make_city(*place, rng.uniform(38, 40), rng.uniform(-88, -85))
        for place in places
    ]
    return rng.with_repeats(random_cities) + [
        make_city("BLANK", "KY", None, None),
        make_city("ASHLAND", "KY", 30.0, None),
        make_city("ASHLAND", "KY", 31.0, -80.0),
        make_city("GEORGETOWN", "KY", 33.0, -81.0),
        ("GEORGETOWN", "KY", 33.0, -82.0, None),
        make_city("EASTEDGE", "AK", 52.0, 179.95),
        make_city("WESTEDGE", "AK", 52.0, -179.95),
        make_city("POLE", "AK", 89.95, 0.0),
        make_city("OVER THE POLE", "AK", 89.95, 180.0),
        make_city("FAR SOUTH", "TX", -33.0, 97.0),
    ]


def _customer_id(key: int | None) -> int | None:
    return None if key is None else _CUSTOMER_ID_OFFSET + key


def _generate_account(rng: _RandomSampler, key: int) -> tuple:
    email = f"user{rng.randrange(150)}@example.com"
    return (
        _customer_id(key),
        rng.one_of("Ann", "ann", "", "Émile"),
        rng.one_of("Oak", " Oak", "Zed"),
        rng.one_of(email, email, f" {email.upper()}", "", " "),
    )


def _generate_address(rng: _RandomSampler, cities: list[tuple]) -> tuple:
    name, state = (text or "" for text in rng.choice(cities)[:2])
    spellings = [name, name.title(), f" {name.lower()} "] * 4
    misspellings = [
        name[1:],
        f"{name}\t",
        name[:2][::-1] + name[2:],
        f"😀{name}😀",
        "x" * 300,
    ]
    return (
        _customer_id(rng.one_of(*range(83))),
        rng.one_of(*spellings, *misspellings),
        rng.one_of(*[state] * 12, state.lower(), f"{state} ", "QQ", "ZZ"),
    )


def _generate_survey_answer(rng: _RandomSampler) -> tuple:
    tag_id = rng.one_of(*range(len(_TAGS) + 1))
    return _customer_id(rng.skewed_key(80)), tag_id, rng.one_of(True, True, True, False)


def _generate_recipe(rng: _RandomSampler, key: int) -> tuple:
    extras = ['Fresh "Parsley" leaves', "", " "]
    ingredients = [rng.one_of(*_INGREDIENTS, *extras) for _ in range(rng.randrange(16))]
    tags = [rng.one_of(*_TAGS[:-1], "unlisted") for _ in range(rng.randrange(5))]
    name = rng.one_of("Noodle soup", 'The "best" pie', "Toast 🍞")
    return str(key), name, rng.one_of(ingredients), rng.one_of(tags)


def _payload(rng: _RandomSampler) -> str | None:
    common_events = ["search", "view_recipe", "add_to_box", "order_kit"] * 3
    fields = {
        "event": rng.one_of(*common_events, "page_view", "Search", "search "),
        "device": rng.one_of("phone", "app", "unknown"),
        "query": rng.one_of("soup", " Soup", 'the "best"', "crème", " ", "search"),
        "banner": {"event": "search", "recipe_id": "0"},
        "results": rng.one_of(0, 12, 1.5, True, "12", []),
    }
    fields = {
        key: fields[key] for key in fields if key == "event" or rng.random() < 0.6
    }
    if rng.random() < (0.1 if fields["event"] == "search" else 0.8):
        recipe_id = rng.skewed_key(60)
        fields["recipe_id"] = rng.one_of(*[str(recipe_id)] * 8, recipe_id, "")
    text = json.dumps(
        fields, indent=rng.choice([None, None, 1]), ensure_ascii=rng.random() < 0.5
    )
    escaped = text.replace("order_kit", "order\\u005fkit").replace(
        "recipe_id", "recipe\\u005fid"
    )
    return rng.one_of(
        *[text] * 40, escaped, escaped, text[:-1], f"{text} x", f"[{text}]", "", "7"
    )


def _generate_activity(rng: _RandomSampler) -> list[tuple]:
    """Generate sessions spanning midnight and a DST change, with event gaps at the thresholds."""
    event_gaps = [
        0,
        0,
        0.000001,
        0.9,
        1,
        20,
        60,
        60,
        599.999999,
        600,
        600.000001,
        1800,
        1800.000001,
    ]
    load_delays = [0, 0, 5, -5, 3600, 3600.000001, 86_400, 86_401, 4 * 86_400]
    start_times = [
        datetime(2024, 3, day, *time)
        for day in (5, 9, 10, 18)
        for time in ((1, 50), (23, 50))
    ]
    sessions = [("kiosk", 450, [*event_gaps, 20_000]), ("robot", 90, [0, 2, 4])]
    sessions += [(f"s{i}", rng.randrange(1, 30), event_gaps) for i in range(60)]
    rows = []
    for session_id, num_events, gaps in sessions:
        event_time = rng.choice(start_times)
        user_id = _customer_id(rng.skewed_key(80))
        for _ in range(num_events):
            event_time += timedelta(seconds=rng.choice(gaps))
            user_id = (
                user_id if rng.random() < 0.97 else _customer_id(rng.one_of(*range(83)))
            )
            loaded_at = event_time + timedelta(seconds=rng.choice(load_delays))
            event_id = rng.randrange(5000)
            row = (
                event_id,
                rng.one_of(session_id),
                user_id,
                rng.one_of(event_time),
                _payload(rng),
                loaded_at,
            )
            rows.append(row)
            if rng.random() < 0.15:
                duplicate_time = rng.choice(
                    [row[3], row[3], event_time + timedelta(hours=2)]
                )
                reloaded_at = loaded_at + timedelta(days=rng.choice([0, 3]))
                rows.append(
                    (
                        *row[:2],
                        rng.choice([user_id, None]),
                        duplicate_time,
                        row[4],
                        reloaded_at,
                    )
                )
    return rows


def _generate_order(rng: _RandomSampler, key: int) -> tuple:
    placed_at = datetime(
        rng.choice([1995, 1996]), 12, rng.choice([30, 31]), rng.choice([0, 23])
    )
    return (
        key,
        rng.skewed_key(30),
        rng.one_of(100.0, 100.0, 250.25, 0.1, -5.5, 500_000.0),
        rng.one_of(placed_at),
        rng.one_of("1-URGENT", "1-URGENT", "1-URGENT", "1-urgent", "5-LOW"),
    )


def _generate_line_item(rng: _RandomSampler) -> tuple:
    return (
        rng.skewed_key(200) or 0,
        rng.skewed_key(12),
        rng.one_of(1, 2, 3),
        rng.one_of(1.0, 2.5, 40.0),
        rng.one_of(10.0, 10.0, 0.125, 99.99, -20.0),
    )
