"""Synthetic edge-case traffic with many ties, window boundaries, duplicates, nulls and near-identical IDs."""

import random

from tests.support import timestamp_at, make_tombstone, user, view

CRAWLER_USER_ID = "crawler"
USERS = [
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "tab\tbed",
    "line\nbreak",
    "it's",
    *(f"viewer{n}" for n in range(22)),
]
PAGES = [
    "",
    "/A",
    "/a",
    "/a ",
    "/café",
    "/café",
    "/Ａ",
    "/\U0001f3ac",
    "/" + "x" * 3_000,
]
PAGES += [
    f"/{section}/{number}" for section in ("news", "sport") for number in range(6)
]
GENDERS = ["FEMALE"] * 5 + ["MALE"] * 3 + ["", "female", "MALE ", "NÃO DITO", None]
VIEWTIMES = [0, 1_000, 1_000, 2_000, 3_000, -4_000, 2**33]
# Start offsets of page view bursts: around a DST transition, around midnight and on later days.
BURST_OFFSETS_SECONDS = [0, 1_740, 3_660, 80_940, 90_000, 180_000]


def generate_edge_case_views(seed: int = 1) -> list[dict]:
    """Generate skewed page views in event-time order. A third come from the crawler, and a third hit one page."""
    rng, views = random.Random(seed), []
    event_times = [
        burst + rng.randrange(0, 150, 5) + rng.choice([0, 0, 1e-6, -1e-6])
        for burst in BURST_OFFSETS_SECONDS * 150
    ]
    for index, seconds in enumerate(sorted(event_times)):
        record = view(
            rng.choice([CRAWLER_USER_ID, *rng.choices(USERS, k=2)]),
            rng.choice(["/home", *rng.choices(PAGES, k=2)]),
            rng.choice(VIEWTIMES),
            seconds,
            msg_key=rng.choice([None, *USERS]),
            arrived_at=timestamp_at(
                seconds + rng.choice([0, 0, 0, -5, 60, 90, 120, 90_000])
            ),
            log_partition=50 + index % 2,
            log_offset=2**33 + 4 * index + rng.choice([0, 0, 0, 401, 2_802]),
        )
        record |= {
            name: None
            for name in ("ts", "userid", "pageid", "viewtime")
            if rng.random() < 0.02
        }
        views += [record] * rng.choices([1, 2, 60], [200, 10, 1])[0]
    return views


def generate_edge_case_users(seed: int = 1) -> list[dict]:
    """Generate user changes in arrival order, which differs from log order. The crawler has the most updates."""
    rng, changes = random.Random(seed), []
    for offset, key in enumerate(
        rng.choices([None, *USERS[:-2], *[CRAWLER_USER_ID] * 12], k=130)
    ):
        seconds = rng.choice([-3_600, -3_600, *BURST_OFFSETS_SECONDS]) + rng.choice(
            [0, 30, 600]
        )
        log_position = {"log_partition": 50 + offset % 2, "log_offset": offset // 2}
        record = user(
            key,
            rng.choice(GENDERS),
            seconds,
            regionid=rng.choice(["north", "north", "", None]),
            names=rng.choice([key, key, "stranger", rng.choice(USERS)]),
            registertime=rng.choice(
                [None, 0, 1_743_211_800_000, 1_743_000_000_000, 2**63 - 1, -(2**63)]
            ),
            **log_position,
        )
        changes += [
            (
                make_tombstone(key, seconds, **log_position)
                if rng.random() < 0.12
                else record
            )
        ] * rng.choice([1, 1, 2])
    changes.append(
        user(
            CRAWLER_USER_ID,
            "FEMALE",
            BURST_OFFSETS_SECONDS[-1],
            log_partition=50,
            log_offset=1_000,
        )
    )
    return sorted(changes, key=lambda change: change["arrived_at"])
