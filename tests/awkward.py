"""A small synthetic dataset made up mostly of edge cases.

Texts are built from a few fragments and timestamps fall on a coarse grid, so near matches,
ties and boundary values are frequent.
"""

import json
import random

from tests.support import timestamp_at, make_post

NAMES = [
    "Milk",
    "MILK!",
    "Oat Milk",
    "Velmora Oat Milk",
    "Milk Bar",
    "Bon Bon",
    "Nubi-Crunch",
    "Café",
    "Salt & Pepper",
    "Sea Salt ",
    " Pan",
    "¡Ñamo! Galletas",
    "Krunzelo™",
    "The Other",
    "The, Pie",
    "Snack_Box",
    "Té\tVerde",
    "Pi",
    "☕",
    "&",
    "",
    None,
]
FRAGMENTS = [
    "milk",
    "Milk",
    "oat milk",
    "VELMORA OAT MILK",
    "oat milk bar",
    "bon bon bon",
    "abon bon bon",
    "nubicrunch",
    "nubi-crunch",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "salt  pepper",
    "sea salt",
    "pan",
    "¡ñamo galletas",
    "krunzelo™",
    "the",
    "the pie",
    "snack_box",
    "té\tverde",
    "piña",
    "☕",
    "~",
    "zenda",
    "Zenda Go",
    "#Zenda",
    "zneda",
    "zendá",
    "zenda_fan",
    "#deal",
    "https://shop.example/milk",
    "\N{MATHEMATICAL BOLD SMALL A}",
]
SEPARATORS = [" "] * 8 + [
    "",
    "",
    ", ",
    "\n",
    "\N{LINE SEPARATOR}",
    "\N{NO-BREAK SPACE}",
]
WHOLE_TEXTS = [
    "zenda",
    "ZENDA",
    "zenda GO",
    "ZendaGo",
    "Zenda!",
    "zenda\n",
    "!!!",
    "",
    None,
]
LANGUAGES = ["en"] * 6 + ["es"] * 3 + ["fr", "EN", "", None]
THRESHOLDS = [-1.0, 0.0, 1e-4, 0.01, 0.5, 0.5, 10.0, float("inf"), float("nan"), None]
RULE_TYPES = ["BrandRule"] * 2 + ["ProductRule"] * 4 + ["productrule", None]

# Start offsets of the post bursts, in seconds. The second burst crosses midnight.
BURST_START_SECONDS = [39_000, 42_600, 45_000]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    products = [
        (product_id, name, rng.choice(["a", "b", None]))
        for product_id, name in enumerate(NAMES)
    ]
    return {
        "posts": _posts(rng),
        "products": products,
        "product_edits": _edits(
            rng, range(len(NAMES) + 3), lambda: (rng.choice(NAMES), "c")
        ),
        "alert_rules": [
            ("always", "BrandRule", 0.0, None),
            *((f"r{i}", *_random_rule(rng)) for i in range(20)),
        ],
        "rule_edits": _edits(
            rng, [f"r{i}" for i in range(24)], lambda: _random_rule(rng)
        ),
        "stop_words": [
            ("en", "the"),
            ("en", "the"),
            ("en", "other"),
            ("en", "Bar"),
            ("es", "the"),
            ("es", "pan"),
            ("es", ""),
            ("es", "tal vez"),
            ("fr", "bon"),
        ],
        "post_deletions": [
            (rng.randrange(500), _random_timestamp(rng)) for _ in range(60)
        ],
        "post_reviews": [
            (
                post_id,
                rng.choice([True, False, None]),
                rng.choice(["positive", "Bad", None]),
                False,
            )
            for post_id in range(0, 500, 9)
        ],
        "feed_lines": [
            (i, _random_timestamp(rng), _random_feed_payload(rng)) for i in range(150)
        ],
        "store_documents": [
            (i, rng.choice(["products", "rules", "Rules"]), _random_document(rng))
            for i in range(200)
        ],
    }


def with_long_outage(tables: dict[str, list]) -> dict[str, list]:
    """Add a few posts after an outage that covers one whole day and parts of two more."""
    texts = ["zenda", "milk", "zenda", "oat milk"]
    posts_after_outage = [
        make_post(900 + i, text, 140_000 + 4 * i) for i, text in enumerate(texts)
    ]
    return tables | {"posts": tables["posts"] + posts_after_outage}


def _random_second(rng: random.Random) -> float:
    return (
        rng.choice(BURST_START_SECONDS)
        + 30 * rng.randrange(45)
        + rng.choice([0, 0, 0, 5, 4.999999])
    )


def _random_timestamp(rng: random.Random):
    return timestamp_at(_random_second(rng))


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(WHOLE_TEXTS)
    parts = [
        rng.choice(SEPARATORS) + rng.choice(FRAGMENTS) for _ in range(rng.randrange(4))
    ]
    return rng.choice(FRAGMENTS) + "".join(parts)


def _posts(rng: random.Random) -> list[tuple]:
    deliveries = {}
    for _ in range(700):
        post_id = rng.randrange(300)
        arrival_second = _random_second(rng)
        delay = rng.choice([0, 0, 1, 1, 600, 601, -600, -601, None])
        deliveries[post_id, arrival_second] = (
            post_id,
            _text(rng),
            None if delay is None else timestamp_at(arrival_second - delay),
            rng.choice(LANGUAGES),
            timestamp_at(arrival_second),
            rng.choice([None, 0, 0, 0, rng.randrange(30)]),
            rng.choice([None, 5, 5, 70]),
            rng.choice([None, post_id, rng.randrange(330), rng.randrange(330)]),
            rng.choice([None] * 5 + [rng.randrange(330)]),
            rng.choice([None, rng.randrange(30)]),
        )
    unique_deliveries = list(deliveries.values())
    return unique_deliveries + rng.sample(unique_deliveries, 60)


def _random_rule(rng: random.Random) -> tuple:
    rule_type = rng.choice(RULE_TYPES)
    thresholds = THRESHOLDS[2:] if rule_type == "ProductRule" else THRESHOLDS
    return rule_type, rng.choice(thresholds), rng.choice([None, 99, *range(len(NAMES))])


def _edits(rng: random.Random, keys, row_factory) -> list[tuple]:
    edits = []
    for edit_id in range(40):
        edited_at = rng.choice(
            [
                timestamp_at(0),
                timestamp_at(BURST_START_SECONDS[0]),
                timestamp_at(BURST_START_SECONDS[1]),
                _random_timestamp(rng),
                _random_timestamp(rng),
            ]
        )
        change = ("delete",) if rng.random() < 0.25 else ("upsert", *row_factory())
        edits.append((edit_id, rng.choice(keys), edited_at, *change))
    return rng.sample(edits + edits[:5], 45)


def _random_feed_payload(rng: random.Random) -> str | None:
    fields = {
        "id": [rng.randrange(350)] * 8 + ["7", 7.5, 2**70, None],
        "text": [_text(rng)] * 6 + [5],
        "lang": ["en", "es", 3, None],
        "created_at": [
            "Fri Mar 08 21:05:06 +0000 2024",
            "Fri Feb 30 21:05:06 +0000 2024",
            "soon",
        ],
        "user": [{"id": 4, "followers_count": 9}, {"id": "4"}, "nobody", [1], None],
        "retweeted_status": [{"id": 3, "user": {"id": 8}}, {"user": 8}, None],
        "in_reply_to_status_id": [12, True, None],
        "delete": [{"status": {"id": 1}}, None],
        "limit": [0, None],
    }
    return _random_payload(rng, fields)


def _random_document(rng: random.Random) -> str | None:
    keys = [7, "7", "+7", "007", 8, "-8", 7.0, " 7", "", 2**70, True, None]
    fields = {
        "_id": [*keys, {"$oid": "7"}, {"$oid": 7}],
        "name": ["Milk", " Café ", "", 1965, 2.5, ["Milk"], None],
        "_type": RULE_TYPES,
        "increaseRate": [5, -0.25, 1e30, "5", None],
        "product_id": keys,
    }
    return _random_payload(rng, fields)


def _random_payload(rng: random.Random, fields: dict[str, list]) -> str | None:
    """Return a JSON object with most of `fields`, or a deliberately malformed payload."""
    record = {
        name: rng.choice(values)
        for name, values in fields.items()
        if rng.random() < 0.9
    }
    payload = json.dumps(record)
    malformed = [
        payload[: rng.randrange(len(payload))],
        payload + payload,
        f"[{payload}]",
        " \r\n",
        None,
    ]
    return payload if rng.random() < 0.8 else rng.choice(malformed)
