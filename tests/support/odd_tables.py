"""Generate a small CRM dataset with edge-case rows and skewed keys.

All data here is synthetic, including the people, addresses and phone numbers, and the deliberately
malformed pages, images and JSON strings.
"""

import json
from pathlib import Path
from random import Random

import numpy as np

from tests.support import png_files
from tests.support.rows import add_rows, timestamp_at_day

CUSTOMER_IDS = ["", "C1", "é", "￮", "\U0001f600", *(f"c{n}" for n in range(115))]
FIRST_NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Anne",
    "Ann\tLee",
    "Ａnn",
    "Zoé",
    "Zoé",
    "A" * 300,
]
LAST_NAMES = [
    None,
    "",
    "Lee",
    "Lee ",
    "Le",
    "Lea",
    "Le\U0001f600",
    'O"Lee\\',
    "A" * 299,
]
EMAILS = [
    None,
    "",
    " ",
    "none",
    " Ann@A.test ",
    "ann@a.test",
    "x@y@b.test",
    "@",
    "z@www.a.test",
]
PHONES = [None, "", "123456", "+999 000-0001", "(999) 0000001", "٩٩٩٠٠٠٠٠٠١"]
WEBSITES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "a.test",
        " a.test ",
        "HTTP://WWW.A.TEST",
        "https://a.test:8/x/y?q#f",
    ),
    *(
        "nohttp.test",
        "www.test",
        "https://www.www.b.test",
        "http://b.test",
        "b.test/../p/",
    ),
    *(f"https://site{n}.test/a/b" for n in range(14)),
]
ICON_TAGS = [
    "",
    "<link rel='shortcut icon'>",
    '<link rel="Shortcut Icon" href="/wrong-case.ico">',
    '<LINK HREF=/plain.ico?a=1&amp;b=2 REL=" shortcut\n icon">',
    '<!-- <link rel="shortcut icon" href="/commented.ico"> -->',
    *(
        f'<link rel="shortcut icon" href="{href}"/>'
        for href in (
            "",
            "i.ico",
            "../../i.ico",
            "//cdn.test/i.png",
            "data:image/png;base64,A//A",
        )
    ),
]
META_TAGS = [
    "",
    '<meta property="{0}">',
    '<meta property="{0}" content="">',
    '<meta property="{0}" content="">',
    "<meta content='a > \"b\" &amp;amp; &#x2014;&eacute;' property={0}>",
    '<meta property="{0}" content=" two\nlines \\ \U0001f600 "><meta property="{0}" content="2nd">',
    '<script>"<meta property="{0}" content="no">"</script><META property = "{0}" content = yes>',
]
MALFORMED_JSON = [
    None,
    "",
    "[]",
    '"text"',
    "null",
    '{"_id":"c1"',
    '{"_id":"c1"} x',
    '{"_id":"c1"},{}',
]
EDGE_CASE_VALUES = [None, "", "7", 7, -1, 7.0, 2**31, True]
EDGE_CASE_VALUES += [[], [None], ["a", 1], {}, {"a": None}, {"a": 1}]


def _skewed_choice(rng: Random, values: list):
    """Return the last value with probability 1/3; otherwise sample uniformly from all values."""
    return values[-1] if rng.random() < 1 / 3 else rng.choice(values)


def _make_avatar_files(seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    contents = [None, b"", b"<html>", png_files.encode(np.zeros((4, 6, 3)))]
    for _ in range(4):
        image = rng.integers(10, 200, (4, 6, 3))
        with_alpha = np.dstack([image, np.full((4, 6), 9)])
        noisy = image + rng.integers(-8, 9, image.shape)
        upscaled = image.repeat(2, axis=0).repeat(2, axis=1)
        reshaped = image.reshape(2, 12, 3)
        contents.append(png_files.encode(image)[:-20])
        for variant in (
            image + 9,
            image + 8,
            noisy,
            upscaled,
            reshaped,
            with_alpha,
            image,
        ):
            contents.append(
                png_files.encode(variant, first_filter=int(rng.integers(5)))
            )
    return [{"url": f"u{n}", "content": content} for n, content in enumerate(contents)]


def _make_customer(rng: Random, _id: str, avatar_urls: list[str]) -> dict:
    name = rng.choice(FIRST_NAMES), rng.choice(LAST_NAMES)
    first_name, last_name = rng.choice(
        [name, name, ("Guest", "Visitor"), ("Ann", "Lee")]
    )
    email = f"p{rng.randrange(60)}@c.test"
    phone = f"999{rng.randrange(90):07}"
    return {
        "_id": _id,
        "profileScore": rng.choice([None, None, -5, 0, 10, 15, 20, 65]),
        "firstName": first_name,
        "lastName": last_name,
        "primaryPhone": rng.choice([None, phone, rng.choice(PHONES)]),
        "primaryEmail": rng.choice([email, rng.choice(EMAILS)]),
        "visitorContactInfo": rng.choice(
            [
                None,
                None,
                {},
                {"email": None},
                {"phone": phone, "email": email},
                {"note": ""},
            ]
        ),
        "avatar": _skewed_choice(rng, [None] * 8 + ["", "gone", *avatar_urls]),
        "status": rng.choice(["Active"] * 8 + [None, "", "Deleted", "deleted"]),
    }


def _make_link(rng: Random, _id: str) -> dict:
    def make_endpoint(entity_type: str | None) -> tuple:
        ids = (
            CUSTOMER_IDS[:50]
            if entity_type == "customer"
            else [f"r{n}" for n in range(4)]
        )
        return entity_type, _skewed_choice(rng, [None, "", "gone", *ids, *ids])

    entity_types = ["deal", "ticket", "task", "company"] * 3 + [
        "customer",
        None,
        "",
        "Deal",
        "a\0",
        "a",
    ]
    owner = make_endpoint(
        "customer" if rng.random() < 0.9 else rng.choice(entity_types)
    )
    endpoints = [owner, make_endpoint(rng.choice(entity_types))]
    main, rel = endpoints if rng.random() < 0.8 else endpoints[::-1]
    return {
        "_id": _id,
        **dict(zip(["mainType", "mainTypeId", "relType", "relTypeId"], main + rel)),
    }


def _make_company(rng: Random, _id: str) -> dict:
    links = rng.choice(
        [None, {}, *[{"website": _skewed_choice(rng, WEBSITES), "blog": None}] * 14]
    )
    return {"_id": _id, "avatar": rng.choice([None] * 8 + ["", "logo"]), "links": links}


def _make_channel(rng: Random, _id: str) -> dict:
    def make_ids(prefix: str) -> list | None:
        ids = [
            _skewed_choice(rng, [None, *(f"{prefix}{n}" for n in range(24, 0, -1))])
            for _ in range(5)
        ]
        return rng.choice([None, [], [None], ids, ids])

    return {"_id": _id, "integrationIds": make_ids("i"), "memberIds": make_ids("m")}


def _make_integration(rng: Random, _id: str) -> dict:
    brand_id = _skewed_choice(
        rng, [None, "", "B1", *(f"b{n}" for n in range(16, 0, -1))]
    )
    return {"_id": _id, "name": rng.choice([None, "", "x"]), "brandId": brand_id}


def _make_site_pages(rng: Random) -> list[dict]:
    urls = [
        "http://a.test",
        "http:// a.test ",
        "http://b.test/../p/",
        *filter(None, WEBSITES),
    ]
    pages = []
    for fetch_id in range(110):
        meta_tags = [
            rng.choice(META_TAGS).format(name)
            for name in ("og:description", "og:title")
        ]
        tags = rng.sample([rng.choice(ICON_TAGS), *meta_tags], 3)
        html = rng.choice(
            [None, "", "<<>&#;<a b='", *[f"<html>{''.join(tags)}<p>1 < 2"] * 14]
        )
        if pages and rng.random() < 0.3:
            html = pages[-1]["html"]
        page = {"fetch_id": fetch_id, "url": _skewed_choice(rng, urls), "html": html}
        status = rng.choice([200] * 6 + [None, 299, 300, 404])
        pages.append(
            page
            | {
                "fetched_at": timestamp_at_day(rng.randint(358, 364)),
                "http_status": status,
            }
        )
    return pages + rng.choices(pages, k=10)


def _make_job_results(rng: Random) -> list[dict]:
    rows = []

    def add_result(job_type: str, data: object, parent_id: str | None = None) -> None:
        payload = (
            rng.choice(MALFORMED_JSON[1:]) if rng.random() < 0.05 else json.dumps(data)
        )
        row = {
            "_id": f"j{len(rows)}",
            "parent_id": parent_id,
            "type": job_type,
            "data": payload,
        }
        is_notified = rng.choice(
            [None, None, False] if parent_id else [True, True, False, False, None]
        )
        rows.append(
            row
            | {
                "is_notified": is_notified,
                "created_at": timestamp_at_day(rng.randint(268, 276)),
            }
        )

    for _ in range(40):
        job_type = _skewed_choice(
            rng, ["mergeCustomers", "fillCompanyInfo", "retired", "customerScoring"]
        )
        add_result(
            job_type,
            {"count": rng.choice([0, 2, 3, 3, 4, rng.choice(EDGE_CASE_VALUES)])},
        )
    for message in "notUsingKb", "notUsingKb", "notUsingDeals", None, 7:
        add_result("suggestion", {"message": message})
    for message in rng.choices(
        ["channelsWithoutMembers", "brandsWithoutIntegration"], k=3
    ):
        field = rng.choice(["channelIds", "brandIds"])
        add_result(
            "suggestion",
            {"message": message, field: rng.choice([["z", None, "a"], [], None])},
        )
    for _ in range(200):
        score = rng.choice([10, 15, 20, 2**40, rng.choice(EDGE_CASE_VALUES)])
        data = {
            "_id": _skewed_choice(rng, [7, "gone", *CUSTOMER_IDS[:25]]),
            "score": score,
        }
        parent_id = _skewed_choice(
            rng, ["", "gone", *(f"j{n}" for n in range(50, -1, -1))]
        )
        add_result(rng.choice(["customerScoring"] * 5 + ["retired"]), data, parent_id)
    return rows


def _make_api_requests(rng: Random) -> list[dict]:
    requests = []
    for request_id in range(160):
        args = {
            "_id": _skewed_choice(
                rng, [None, "", "gone", *(f"j{n}" for n in range(60, -1, -1))]
            ),
            "type": _skewed_choice(
                rng, [None, "", "suggestion", "retired", "customerScoring"]
            ),
            "isNotified": rng.choice([None, "", "true", "false", "True", "any"]),
            "limit": rng.choice(
                [None, "", "0", "1", "03", "3", "8", "3\n", "-1", "1" * 10]
            ),
        }
        sampled_args = {key: value for key, value in args.items() if rng.random() < 0.9}
        route = rng.choice(["/get-jobs", "/get-job-detail"] * 4 + ["/get-job-detail/"])
        request = {
            "request_id": request_id,
            "requested_at": timestamp_at_day(rng.uniform(268, 290)),
        }
        requests.append(
            request
            | {"route": route, "args": sampled_args if request_id % 20 else None}
        )
    return requests + rng.choices(requests, k=20)


def _make_raw_document(rng: Random, document: dict) -> str | None:
    corruption_draw = rng.random()
    if corruption_draw < 0.1:
        return rng.choice(MALFORMED_JSON)
    if corruption_draw < 0.4:
        document = document | {
            rng.choice([*document, "Name", "a.b"]): rng.choice(EDGE_CASE_VALUES)
        }
    sampled_fields = {
        key: value for key, value in document.items() if rng.random() < 0.9
    }
    return json.dumps(
        sampled_fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every collection, keyed by collection name."""
    rng = Random(seed)
    avatar_files = _make_avatar_files(seed)
    avatar_urls = [file["url"] for file in avatar_files]
    collection_specs = {
        "customers": (CUSTOMER_IDS, lambda _id: _make_customer(rng, _id, avatar_urls)),
        "conformities": (
            [f"l{n}" for n in range(400)],
            lambda _id: _make_link(rng, _id),
        ),
        "companies": (
            [f"r{n}" for n in range(70)],
            lambda _id: _make_company(rng, _id),
        ),
        "channels": ([f"h{n}" for n in range(40)], lambda _id: _make_channel(rng, _id)),
        "brands": (
            ["", *(f"b{n}" for n in range(14))],
            lambda _id: {"_id": _id, "name": None},
        ),
        "integrations": (
            [f"i{n}" for n in range(20)],
            lambda _id: _make_integration(rng, _id),
        ),
    }
    tables = {
        name: list(map(make_row, ids))
        for name, (ids, make_row) in collection_specs.items()
    }
    for link in tables["conformities"]:
        link["createdAt"] = rng.choice(
            [
                None,
                timestamp_at_day(30.9999),
                timestamp_at_day(31),
                timestamp_at_day(rng.randrange(90)),
            ]
        )
    change_feed = []
    for change_id in range(420):
        name, (ids, make_row) = rng.choice(list(collection_specs.items()))
        document = make_row(_skewed_choice(rng, ["new", "b15", *ids[:25]]))
        change = {
            "change_id": change_id,
            "changed_at": timestamp_at_day(365 + rng.randrange(4)),
        }
        change["op"] = rng.choice(["insert", "update", "Delete", "delete"])
        change["collection_name"] = name if change_id % 15 else name.title()
        change_feed.append(change | {"doc": _make_raw_document(rng, document)})
    features = [
        "deals",
        "tickets",
        "tasks",
        "scripts",
        "Tags",
        "knowledgebase_articles",
    ]
    feature_records = [
        {"_id": f"r{n}", "collection_name": name}
        for name in features
        for n in range(1, 7)
    ]
    return tables | {
        "avatar_files": avatar_files,
        "site_pages": _make_site_pages(rng),
        "feature_records": [*feature_records, {"_id": "", "collection_name": "deals"}],
        "job_results": _make_job_results(rng),
        "api_requests": _make_api_requests(rng),
        "document_feed": change_feed + rng.choices(change_feed, k=40),
    }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write each collection as two Parquet files with rows in random order."""
    for name, rows in make_edge_case_tables(seed).items():
        shuffled = Random(seed).sample(rows, len(rows))
        add_rows(folder, **{name: shuffled[::2]})
        add_rows(folder, **{name: shuffled[1::2]})
    return str(folder)
