"""Small synthetic test tables with hot keys, duplicates and edge-case rows."""

import json
import random
from datetime import datetime, timedelta, timezone

NAN = float("nan")

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_IDS = ["", " u1", "U1", "b1", "é", "x" * 264, "\uff21", "\U0001f35c"]
USERS = [f"u{n}" for n in range(60)] + EDGE_CASE_IDS
BUSINESSES = [f"b{n}" for n in range(45)] + ["", "b1 ", "\uff21", "\U0001f35c"]
VALID_STARS = [1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 5.0, 5.0]
INVALID_STARS = [None, NAN, 0.0, 5.5, -1.0, float("inf")]


def tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "train_ratings": _add_random_keys(_generate_train_ratings(rng), rng),
        "test_ratings": _add_random_keys(_generate_test_ratings(rng), rng),
        "rating_feed": _generate_rating_feed(rng),
        "rating_lines": [
            (10 * n - 50, *line) for n, line in enumerate(_generate_rating_lines(rng))
        ],
        "catalog_lines": _add_random_keys(
            [(line,) for line in _generate_catalog_lines(rng)], rng
        ),
        "pair_requests": _add_random_keys(_generate_pair_requests(rng), rng),
    }


def _add_random_keys(rows, rng):
    """Prepend a unique 64-bit key to each row. Keys may be negative and do not follow row order."""
    keys = rng.sample(range(-(2**40), 2**40), len(rows))
    return [(key, *row) for key, row in zip(keys, rows)]


def _ratings(rng, count, users=USERS, businesses=BUSINESSES, stars=VALID_STARS):
    return [
        (rng.choice(users), rng.choice(businesses), rng.choice(stars))
        for _ in range(count)
    ]


def _generate_invalid_ratings(rng):
    return [
        *_ratings(rng, 12, stars=INVALID_STARS),
        *_ratings(rng, 3, users=[None]),
        *_ratings(rng, 3, businesses=[None]),
        (None, None, 3.0),
    ]


def _generate_train_ratings(rng):
    long_tail_users = [f"p{n}" for n in range(30)]
    long_tail_businesses = [f"stall{n}" for n in range(40)]
    return [
        *_ratings(rng, 260),
        *_ratings(rng, 160, users=USERS + long_tail_users, businesses=["hot"]),
        *_ratings(rng, 60, users=USERS + long_tail_users, businesses=["warm"]),
        *_ratings(
            rng,
            200,
            users=["critic"],
            businesses=BUSINESSES + long_tail_businesses + ["hot"],
        ),
        *_ratings(
            rng, 50, users=["scout"], businesses=BUSINESSES + long_tail_businesses
        ),
        *_ratings(rng, 40, users=["u3"], businesses=["b3"]),
        *_ratings(rng, 8, users=["fan"], stars=[5.0]),
        *[("owner", f"listing{n}", rng.choice(VALID_STARS)) for n in range(14)],
        ("owner", "listing_without_stars", None),
        ("owner", "cafe", 4.0),
        ("guest", "cafe", 2.0),
        *[
            (f"bot{n}", *rating)
            for n in range(15)
            for rating in [("hot", 5.0), ("warm", 1.0)]
        ],
        *[
            (f"u{n}", business, rng.choice(VALID_STARS))
            for n in range(12)
            for business in ("twin1", "twin2")
        ],
        *[(f"u{n}", "half_twin", rng.choice(VALID_STARS)) for n in range(6)],
        *[
            (f"w{n + k}", f"shop{n}", rng.choice(VALID_STARS))
            for n in range(12)
            for k in range(3)
        ],
        *_generate_invalid_ratings(rng),
    ]


def _generate_test_ratings(rng):
    extra_businesses = [
        "listing1",
        "listing_without_stars",
        "twin1",
        "half_twin",
        "shop4",
        "stall3",
        "new",
    ]
    extra_users = ["owner", "w3", "w4", "bot1", "fan", "p1", "p2", "stranger"]
    return [
        *_ratings(rng, 120, USERS + extra_users, BUSINESSES + extra_businesses),
        *_ratings(rng, 40, USERS[:12] + extra_users, extra_businesses),
        *_ratings(rng, 60, USERS + extra_users, ["hot", "warm"]),
        *_ratings(
            rng, 60, ["critic", "scout"], BUSINESSES + extra_businesses + ["hot"]
        ),
        *[("u1", "b1", 4.0)] * 3,
        ("stranger", "new", 5.0),
        *_generate_invalid_ratings(rng),
    ]


def _generate_rating_feed(rng):
    ratings = [
        *_ratings(rng, 70, USERS + ["stranger", "tourist"], BUSINESSES[:25] + ["hot"]),
        *_ratings(
            rng, 40, USERS[:5], ["new", "newer", "listing2", "shop3", "twin1", "stall1"]
        ),
        ("tourist", "half_twin", 3.0),
        ("guest", "listing5", None),
        *_generate_invalid_ratings(rng),
    ]
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    delays = [0, 1, 3600, 3601, 86_400, 9 * 86_400, -500, None]
    rows = []
    for row in _add_random_keys(ratings, rng):
        received_at = start + timedelta(hours=12 * rng.randrange(20))
        delay = rng.choice(delays)
        rated_at = None if delay is None else received_at - timedelta(seconds=delay)
        rows.append((*row, rated_at, received_at))
    rows.append(
        (1, "u1", "b1", 2.0, datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc), start)
    )
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_rating_lines(rng):
    header = "user_id, business_id, stars"
    valid = [
        f"{user},{business},{stars}" for user, business, stars in _ratings(rng, 60)
    ]
    # These lines are intentionally malformed.
    malformed = [
        None,
        "",
        " \t\r",
        "u1",
        "u1,short",
        ",b1,4",
        "u1, ,4",
        "u1,b1,",
        "u1,b1,five",
        ",,",
    ]
    malformed += [
        f"u2,b2,{stars}"
        for stars in ("NaN", "45", "'4.0'", "4.", ".5", "+4", "4e0", "4\n")
    ]
    edge_cases = [
        '"u1",b1,4',
        " u1\t, b2 , 04.50\r",
        "u1,b3,5,more,fields",
        "u1,b4,\u0664",
    ]
    files = {
        "first.csv": [header, *valid[:30], header, *malformed, *edge_cases],
        "second.csv": [
            "\ufeffuser_id,business_id,stars\r",
            *valid[30:],
            header,
            valid[0],
        ],
        "headless.csv": ["u7,b7,3", "u8,b7,2", "u7,b7,3"],
        "unreadable.csv": [None, None, "u9,b9,1"],
    }
    return [(name, line) for name, lines in files.items() for line in lines]


def _generate_catalog_lines(rng):
    business_ids = BUSINESSES + ["new", "listing1", "stall3", "shop4", "never_rated"]
    valid = [
        json.dumps(
            {
                "extras": {"stars": 1},
                "stars": rng.choice([1, 2.5, 5]),
                "business_id": id_,
            }
        )
        for id_ in business_ids + rng.choices(business_ids, k=40)
    ]
    # These lines are intentionally malformed.
    malformed = [None, "", "null", "[]", "4", '{"business_id": "b1", "stars": 4']
    malformed += [
        f'{{"business_id": "b2", "stars": {stars}}}'
        for stars in ('"4"', "null", "0", "true")
    ]
    malformed += [
        '{"business_id": 7, "stars": 4}',
        '{"business_id": {"id": "b3"}, "stars": 4}',
        '{"stars": 4}',
        '{"business_id": "b3", "attributes": {"stars": 4}}',
        '{"business_id": "b3", "Stars": 4}',
        '{"business_id": "b3", "stars": 4} trailing',
        '{"business_id": "b3", "stars": 4}]',
        '{"business_id": "b3", "stars": 4},{"business_id": "b4", "stars": 4}',
        '[{"business_id": "b3", "stars": 4}]',
        "{'business_id': 'b3', 'stars': 4}",
    ]
    edge_cases = [
        ' { "stars" : 45e-1 , "business_id" : "\\u00e9\\"" } \r',
        '{"business_id": "b5", "stars": 3, "end_of_line": "text"}',
    ]
    cities = ["Ulm", " Ulm ", "Ulm", "ulm", "Ulm", "", 7]
    categories = ["Pub, Books", "Pub,Pub , ,", " Pub", "Pub", ["Pub"]]
    is_open_values = [1, 1.0, 1, 1, 1, 1, 1, 0, "1", True, None]
    detailed = [
        json.dumps(
            {
                "business_id": id_,
                "stars": 1 + n % 3,
                "review_count": [n, -1, "many"][n % 3],
            }
            | {
                "city": cities[n % 7],
                "categories": categories[n % 5],
                "is_open": is_open_values[n % 11],
            }
        )
        for n, id_ in enumerate(
            [*business_ids[10:], *(f"stall{n}" for n in range(10, 30))]
        )
    ]
    return valid + malformed + edge_cases + detailed


def _generate_pair_requests(rng):
    ids = BUSINESSES[:12] + [
        "hot",
        "warm",
        "twin1",
        "twin2",
        "listing1",
        "listing2",
        "new",
        None,
    ]
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(150)] + [("new", "newer")]
