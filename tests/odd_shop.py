"""Generate a small random shop dataset for tests, covering the edge cases the schemas allow.

It includes nulls and empty strings throughout, ids that differ only in case, whitespace or Unicode
form, hot keys, duplicate rows, ties, timestamps on window boundaries, and a week with no data loads.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import json
import random

from tests.helpers import day

EDGE_CASE_IDS = [
    "",
    " ",
    "p1 ",
    "P1",
    "p10",
    'a,"b"',
    "a\\",
    "café",
    "cafe\u0301",
    "Ｌ",
    "🎁",
]
PRODUCTS = [*(f"p{number}" for number in range(1, 10)), *EDGE_CASE_IDS]
USERS = [*(f"u{number}" for number in range(40)), "guest", *EDGE_CASE_IDS]
EVENT_TYPES = [
    *["view"] * 9,
    *["cart"] * 5,
    *["purchase"] * 6,
    "Cart",
    "purchase ",
    "",
    None,
]
CATEGORIES = [*["toys", "books", "tools"] * 4, *EDGE_CASE_IDS, None]

# Gaps in seconds, at and around the one-minute, 30-minute, one-hour and one-week thresholds.
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.000001,
    1,
    59.999999,
    60,
    1800,
    1800.000001,
    3600,
    3600.000001,
]
RESPONSE_TIMES = [-5, 0, 0.5, 900, 900, 604_800, 604_800.000001]

# The last second before daylight saving time starts in New York and clocks skip an hour.
BEFORE_DST_CHANGE = dt.datetime(2025, 3, 9, 1, 59, 59)

SENTINEL_TIMESTAMPS = [
    dt.datetime(1, 1, 8),
    dt.datetime(1969, 12, 31, 23, 59, 59, 500_000),
    dt.datetime(9999, 12, 1),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    log = _generate_log(rng)
    return {
        "shop_log": log,
        "log_lines": _generate_log_lines(rng, log),
        "stored_profiles": [
            (user, _generate_top_products(rng)) for user in rng.sample(USERS, 40)
        ],
        "stored_pairs": _generate_stored_pairs(rng),
        "profile_files": _generate_profile_files(rng),
        "pair_rows": _generate_pair_rows(rng),
        "lookup_requests": _generate_requests(rng),
        "campaign_sends": _generate_sends(rng, log),
        "discount_trial": _generate_trial(rng, log),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.07 else value


def _generate_log(rng: random.Random) -> list[tuple]:
    rows = []
    for session in [
        *(f"s{number}" for number in range(90)),
        *EDGE_CASE_IDS,
        *["hot"] * 30,
    ]:
        user = rng.choice(
            ["guest", *rng.sample(USERS[:9] if session == "hot" else USERS, 3)]
        )
        products = rng.sample(PRODUCTS, 4)
        can_purchase = rng.random() >= 0.3
        event_types = [
            name for name in EVENT_TYPES if can_purchase or name != "purchase"
        ]
        time = BEFORE_DST_CHANGE + dt.timedelta(
            days=rng.choice([-6, 0, 0, 1, 7, 16, 22, 28])
        )
        for _ in range(rng.randint(1, 12)):
            time += dt.timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
            event_user = rng.choice(USERS) if rng.random() < 0.04 else user
            values = (
                session,
                event_user,
                rng.choice(products),
                rng.choice(event_types),
                time,
            )
            event = (
                *(_maybe_null(rng, value) for value in values),
                rng.choice(CATEGORIES),
            )
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                rows.append((*event, _generate_load_date(rng, time)))
    for number in range(70):
        time = BEFORE_DST_CHANGE + dt.timedelta(seconds=number // 2 * 5)
        rows.append(
            ("crawler", "u1", rng.choice(PRODUCTS), "view", time, "toys", day(6))
        )
    for number, days in itertools.product(range(3), (0, 7)):
        time = BEFORE_DST_CHANGE + dt.timedelta(days=days)
        rows.append(
            (
                f"again{number}-{days}",
                f"u{number}",
                "p9",
                "purchase",
                time,
                "toys",
                day(6),
            )
        )
    for time in SENTINEL_TIMESTAMPS:
        rows += [
            ("hot", "u2", "p1", event_type, time, "toys", day(0))
            for event_type in ("view", "purchase")
        ]
    rng.shuffle(rows)
    return rows


def _generate_load_date(rng: random.Random, event_time: dt.datetime) -> dt.date:
    date = event_time.date() + dt.timedelta(days=rng.choice([0, 0, 0, 0, 1, 9, -2]))
    return date + dt.timedelta(days=7) if day(14) <= date < day(21) else date


def _generate_log_lines(rng: random.Random, log: list[tuple]) -> list[tuple]:
    header = "session_id,user_id,product_id,event_type,timestamp,category"
    first_lines = [header, header.replace("product", "item"), header + " ", "", None]
    timestamps = ["2025-03-09", "2025-03-09 02:30:00"]
    timestamps += ["2025-02-30", "2025-3-9", "2025-03-09 24:00:00", ""]
    malformed_lines = ["", " ", header, ",,,,,", ",,,,", ",,,,,,"]
    malformed_lines += ['a"b,,,,,', '"a" ,,,,,', ',,,,,"', '"",,,,,""""']
    rows = []
    for number, first_line in enumerate(first_lines):
        lines = list(malformed_lines)
        for event in rng.sample(log, 30):
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            csv.writer(buffer, quoting=quoting).writerow(
                [*event[:4], rng.choice(timestamps), event[5]]
            )
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        numbered = enumerate([first_line, *lines], start=1)
        rows += [
            (f"file-{number}", line_no, line)
            for line_no, line in numbered
            if line is not None
        ]
    return rows


def _generate_top_products(rng: random.Random) -> list[dict] | None:
    entries = [
        {
            "product_id": _maybe_null(rng, product),
            "score": _maybe_null(rng, rng.randint(-1, 4)),
        }
        for product in rng.choices(PRODUCTS, k=rng.choice([0, 1, 3, 5, 5, 5, 8, 16]))
    ]
    return _maybe_null(rng, entries)


def _generate_stored_pairs(rng: random.Random) -> list[tuple]:
    pairs = {(rng.choice(PRODUCTS), rng.choice(PRODUCTS)) for _ in range(60)}
    pairs |= {("p1", "p1"), ("p1", "p2"), ("p2", "p1")}
    return [(*pair, rng.randint(0, 3)) for pair in sorted(pairs)]


def _generate_profile_files(rng: random.Random) -> list[tuple]:
    rows = []
    for export in range(6):
        users = rng.sample([*USERS, None], 12)
        profiles = [
            {"user_id": u, "top_products": _generate_top_products(rng), "x": [1]}
            for u in users
        ]
        lines = "\r\n \n".join(
            json.dumps(profile, ensure_ascii=False) for profile in profiles[6:]
        )
        texts = [json.dumps(profiles[:6], indent=2), lines, "", "[]"]
        extras = {0: [lines[:-1], '{"user_id": 7}'], 3: ["{}\n{}", lines]}
        for number, text in enumerate(texts + extras.get(export, [])):
            rows.append((f"export-{export}-{number}", day(export), text))
    return [*rows, ("export-of-nobody", day(9), "[]")]


def _generate_pair_rows(rng: random.Random) -> list[tuple]:
    valid = ["1", " 2 ", "+3", "-4", "0" * 25 + "5", str(2**63 - 1), str(-(2**63))]
    invalid = [None, "", " ", "1.0", "1,204", "1e3", "\t1", "1\n", "+", "١", str(2**63)]
    rows = [("p1", "p2", count, day(2)) for count in invalid]
    for export in range(1, 8):
        rows += [
            (a, b, rng.choice(valid), day(export))
            for a, b, _ in _generate_stored_pairs(rng)
        ]
        rows += [(None, "p1", "many", day(export)), (None, "p1", "many", day(export))]
    return [*rows, ("p1", "p2", "1", day(7))]


def _generate_requests(rng: random.Random) -> list[tuple]:
    request_types = [
        *["recommend", "discount", "together", "interested"] * 3,
        "Discount",
        None,
    ]
    requests = [
        (
            number,
            rng.choice(request_types),
            _maybe_null(rng, rng.choice(USERS)),
            _maybe_null(rng, rng.choice([*PRODUCTS, "unknown"])),
            BEFORE_DST_CHANGE + dt.timedelta(minutes=number),
        )
        for number in range(250)
    ]
    return requests + rng.sample(requests, 40)


def _generate_sends(rng: random.Random, log: list[tuple]) -> list[tuple]:
    events = [
        row for row in log if row[3] in ("cart", "purchase") and None not in row[1:5]
    ]
    return [
        (
            number,
            user,
            product,
            rng.choice(
                ["High_Discount", "Standard_Reminder", "Standard_Reminder", "other"]
            ),
            _maybe_null(rng, time - dt.timedelta(seconds=rng.choice(RESPONSE_TIMES))),
        )
        for number, (_, user, product, _, time, *_) in enumerate(
            rng.choices(events, k=200)
        )
    ]


def _generate_trial(rng: random.Random, log: list[tuple]) -> list[tuple]:
    def generate_order_time(sent_at: dt.datetime | None) -> dt.datetime | None:
        delay = dt.timedelta(seconds=rng.choice(RESPONSE_TIMES))
        return _maybe_null(rng, (sent_at or BEFORE_DST_CHANGE) + delay)

    non_sentinel_rows = [row for row in log if row[4] not in SENTINEL_TIMESTAMPS]
    return [
        (*message, generate_order_time(message[-1]))
        for message in _generate_sends(rng, non_sentinel_rows)
    ]
