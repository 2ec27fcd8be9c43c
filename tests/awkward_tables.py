"""Small synthetic input tables with a high density of edge cases.

Values have low cardinality and timestamps are coarse-grained, so ties, boundary values and key collisions are frequent.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_tables

DAYS = [
    date(2024, 1, 30) + timedelta(offset) for offset in (0, 2, 3, 9, 13, 27, 30, 39, 40)
]
OLD_DAYS = [date(2023, 7, 8) + timedelta(offset) for offset in (0, 1, 4, 8)]
DELAYS = [timedelta(seconds=2)] * 12 + [
    timedelta(hours=hours) for hours in (-200, -0.1, 24, 24.001, 70)
]

LONG_TITLE = "one two three four five six seven eight nine"
PAGES = [
    *[("Home - Example", "example.org/")] * 5,
    *[("Home", "www.example.org/?a=1")] * 4,
    *[('Q&A, "水路" 🌱 - Example', "example.org/qa")] * 4,
    *[("Left - Example Right - Example", "exampleXorg/both")] * 4,
    *[("Headless - Example", "example.org/headless")] * 4,
    *[("Map - Atlas", "atlas.example/map")] * 4,
    ("Home - Example", "example.org/qa#top"),
    (" home  - EXAMPLE", "example.org/"),
    ("Page not found - Example", "example.org/gone"),
    ("Page not found", "example.org/gone"),
    ("(not set)", "(not set)"),
    ("", "?only=query"),
    (" - Example", "example.org/bare"),
    ("Ada - Example", "example.org/people/ada"),
    (f"{LONG_TITLE} - Example", "other.test/long"),
]
SOURCES = ["news.test"] * 6 + [
    "NEWS.test",
    "blog.test",
    "example.org",
    "t.co",
    "lnkd\nin",
    "mail-google.com",
    "",
]
MEDIUMS = ["referral"] * 8 + [
    "organic",
    "transfer",
    "social",
    "email",
    "fbdvby",
    "Referral",
]
CHANNELS = ["Referral", "Referral", "Direct", "Unassigned", "(none)", ""]
REFERRERS = [
    *["https://news.test/a"] * 3,
    "HTTP://WWW.News.Test:80/",
    "https://example.org/",
    "https://a.test/?u=https://example.org/x",
    "https://t.co/x",
    "no scheme",
    "",
]
EVENTS = [
    *["page_view"] * 14,
    *["form_start", "emailFormSubmit"] * 2,
    *[
        "downloadThankYou",
        "donationComplete",
        "eventRegistration",
        "scroll",
        "Page_View",
    ],
]
OUTLETS = [
    ("News", "news.test", "News", "Local", 'says "hi", twice\r\nand C:\\ too'),
    ("News", "news.test", "News", "Local", None),
    (None, "news.test", "", None, ""),
    (" Blog ", " Blog.test", "Blog", "", "#1"),
    ("Nobody", None, "Other", "x\ny", None),
    ("", None, "", None, "only a note"),
]


def _page_html(title: str, script: str) -> str:
    scripts = f"<script>schema.org</script><!-- <script>schema.org</script> --><script>schema-org {script}</script>"
    return f"<html><head>{title}</head><body><svg><title>Logo</title></svg>{scripts}<p>Some text</p></body>"


SNAPSHOTS = [
    (
        "http://example.org/",
        _page_html(
            "<title>Home - Example</title>",
            '"articleSection":"A","keywords":[" Report","a, b",""]',
        ),
        None,
    ),
    (
        "http://example.org/qa",
        _page_html(
            "<TITLE x=1>Q&amp;A, &quot;水&#36335;&#34; &#x1F331; - Example</TITLE>",
            '"@type":"NewsArticle"',
        ),
        None,
    ),
    (
        "http://exampleXorg/both",
        _page_html(
            "<title>Left - Example Right - Example</title>", 'keywords":["REPORT"'
        ),
        None,
    ),
    (
        "http://example.org/headless",
        _page_html("", '"articleSection":["A"]'),
        "http://example.org/old",
    ),
    ("http://atlas.example/map", "<title>Map - Atlas</title>", None),
    ("http://www.example.org/?a=1", None, "http://example.org/qa"),
    ("http://example.org/gone", None, None),
    ("http://example.org/old", None, "http://example.org/"),
    ("http://example.org/self", None, "http://example.org/self"),
    ("http://example.org/lost", "", "http://nowhere.test/"),
]
DIMENSION = [
    (-4, "Home", "http://example.org/", "Article", 4),
    (2, "Home", None, None, None),
    (5, "Left Right", "http://exampleXorg/both", "Report", 1),
    (9, LONG_TITLE.replace("nine", "ten"), "http://example.org/old", "", 5),
]
ENGAGEMENT_LINES = [
    "",
    "# a comment,20230708,1,1,1",
    "pageTitle,date,views,users,seconds",
    "Home - Example,20230708,1,2,3",
    "Home - Example,20230708,7,0,999999999999999999",
    "Home,20230708,5,3,10",
    '"Left - Example Right - Example",20230709,3,1,1',
    '"Q&A, ""水路""",20230709,007,1,1',
    '"",20230712,1,1,1',
    ",20230712,2,2,2",
    "back\\slash,19000101,1,1,1",
    "Home,18991231,1,1,1",
    "Home,20230229,1,1,1",
    "Home,20230708,1,1,1\n",
    "Home,20230708, 1,1,1",
    "Home,20230708,1,1,1234567890123456789",
    "Home,20230708,1,1,١",
    'Ho"me,20230708,1,1,1',
    "Home,20230708,1,1",
    "a,Home,20230708,1,1,1",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write the tables to `folder`, and return its path."""
    rng = Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_timestamp(day: date) -> datetime:
        minutes = rng.choice([0, 0, 30, 30, 31, 60, 150, 180, 1439])
        since_midnight = timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1]))
        return datetime(day.year, day.month, day.day) + since_midnight

    def random_attribution() -> tuple:
        return pick_or_null(SOURCES), pick_or_null(MEDIUMS), pick_or_null(CHANNELS)

    def random_hit(event_id: int) -> tuple:
        session = rng.choice([0, rng.randrange(500), rng.randrange(500)])
        day = (
            DAYS[session % len(DAYS)]
            if session and rng.random() < 0.95
            else rng.choice(DAYS)
        )
        event_time, (title, url) = random_timestamp(day), rng.choice(PAGES)
        return (
            *(
                event_id,
                pick_or_null([day] * 9 + [DAYS[1]]),
                event_time,
                event_time + rng.choice(DELAYS),
            ),
            *(
                pick_or_null([session % 140 - 3] * 9 + [7]),
                pick_or_null([f"s{session}"]),
                rng.choice(EVENTS),
            ),
            *(
                pick_or_null([-70, 0, 1, 9, 10, 59, 60, 10**12]),
                pick_or_null([title]),
                pick_or_null([url]),
                pick_or_null(REFERRERS),
            ),
            *random_attribution(),
            *random_attribution(),
            *(
                pick_or_null(["N", "N", "N", ""]),
                pick_or_null(["Coast", "Coast", "(not set)"]),
                pick_or_null(["Port"]),
            ),
            pick_or_null(["desktop", "mobile"]),
        )

    def make_fact_rows(*column_values: list) -> list[tuple]:
        load_dates = [date(2023, 8, 7), date(2024, 1, 29)]
        rows = [
            (
                rng.choice([-4, 2, 5, 77]),
                rng.choice(OLD_DAYS),
                *map(rng.choice, column_values),
                rng.choice(load_dates),
            )
            for _ in range(60)
        ]
        return rows + rows[:5]

    def make_stale_rows(*values: object) -> list[tuple]:
        return [
            (5, day, *values, date(2024, 2, 5))
            for day in (date(2024, 1, 30), date(2024, 1, 31))
        ]

    def make_export_rows(*measures: list) -> list[tuple]:
        def make_row(row_id: int) -> tuple:
            source = pick_or_null(SOURCES[5:10])
            medium = pick_or_null(MEDIUMS[6:10])
            channel = pick_or_null(CHANNELS[:4])
            page_day = pick_or_null([title for title, _ in PAGES[:17]]), pick_or_null(
                OLD_DAYS[:2]
            )
            extracted_at = random_timestamp(rng.choice(OLD_DAYS))
            return (
                row_id,
                extracted_at,
                *page_day,
                source,
                medium,
                pick_or_null([""]),
                channel,
                *map(pick_or_null, measures),
            )

        return [make_row(row_id) for row_id in range(300)]

    def random_retry(delivery_id: int) -> tuple:
        original = rng.choice(
            [hits[0], rng.choice(hits), random_hit(9000 + delivery_id % 20)]
        )
        event_id, day, event_time, _, *rest = random_hit(original[0])
        return (
            delivery_id,
            event_id,
            day,
            event_time,
            original[3] + timedelta(rng.choice([0, 0, 1, 9])),
            *rest,
        )

    def random_archived_hit(event_id: int) -> tuple:
        _, day, event_time, received_at, user_id, *rest = random_hit(event_id)
        age = timedelta(rng.choice([20, 60]))
        return (
            event_id,
            day and day - age,
            event_time - age,
            received_at - age,
            user_id and user_id * 2,
            *rest,
        )

    hits = [random_hit(event_id) for event_id in rng.sample(range(-5000, 5000), 2500)]
    fetched_at = datetime(2024, 3, 1)
    return write_tables(
        folder,
        hits=hits + hits[:80] + hits[:1] * 200,
        page_snapshots=[
            (url, html, 200, redirect, fetched_at) for url, html, redirect in SNAPSHOTS
        ],
        referral_sites=OUTLETS,
        campaign_pages=[
            (pick_or_null(["a", "b", ""]), pick_or_null([url for url, *_ in SNAPSHOTS]))
            for _ in range(30)
        ],
        dim_pages=DIMENSION,
        traffic_all=make_fact_rows(
            ["Direct", ""],
            ["Sessions", "Downloads", "x"],
            [0.0, 1.5],
            [None, 2],
            [None],
            [None, 0.25],
        ),
        traffic_social=make_fact_rows([None, "", "twitter"], [0, 3], [1])
        + make_stale_rows("twitter", 99, 99),
        traffic_geography=make_fact_rows([None, "Coast"], [None, "N", "S"], [5])
        + make_stale_rows("Coast", "N", 99),
        referrals_media=make_fact_rows(
            [None, "news.test", "x"], [None, "News"], ["News"], [None, "Local"], [3, 4]
        ),
        session_export=make_export_rows([0, 1, 5], [0, 2]),
        conversion_export=make_export_rows([0.0, 0.25, 1.0], [0.0, 0.03125, 0.75]),
        engagement_lines=[
            (line_number, "report.csv", line)
            for line_number, line in enumerate(ENGAGEMENT_LINES)
        ],
        hit_retries=[random_retry(delivery_id) for delivery_id in range(400)],
        archived_hits=[random_archived_hit(event_id) for event_id in range(300)] * 2,
    )
