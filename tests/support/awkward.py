"""A small dataset with a high proportion of edge cases. All data, including the corrupt text, is synthetic."""

import json
import random

from tests.support.tables import customer, item, record, refund

VALID_TIMESTAMPS = [
    *(
        f"2025-{month:02d}-{day:02d} 10:0{day % 7}:00"
        for month in (3, 4, 5, 6)
        for day in (1, 2, 8, 15, 29)
    ),
    *(
        "2025-03-01 10:06:00",
        "2025-03-01 10:06:01",
        "2025-03-01",
        "2025-3-2 10:1:0",
        "2025-03-02 10:01:01",
    ),
    *(
        "2025-03-30 02:30:00",
        "2025-03-29 10:00:59",
        "2025-03-30 10:01:00",
        "2025-03-31 10:01:00",
        "2025-04-05",
    ),
    *(
        "2024-02-29 23:59:59",
        "2024-12-31",
        "1500-01-01",
        "2025-05-31 23:59:59",
        "2025-06-01",
        "2025-04-12",
    ),
]
MALFORMED_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2025",
        "2025-03",
        "2025-03 10:00",
        "2025-02-30",
        "2025-13-01",
        "0000-01-01",
        "01/03/2025",
    ),
    *(
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01 10:00",
        "2025-03-01T10:00:00.5Z",
        "2025-03-01\n",
    ),
    *(" 2025-03-01", "2025-03-01 \u00a0", "2025-03-01x", "12025-03-01", "2025-003-01"),
    "\u0662\u0660\u0662\u0665-03-01",
]
EDGE_CASE_PRICES = [
    *(
        None,
        0.0,
        -0.0,
        -3.5,
        -3.5,
        -4e-7,
        -5e-7,
        4e-7,
        5e-7,
        0.125,
        0.135,
        2.675,
        1.0000005,
        50.0,
        2.0,
        1e7,
    ),
    *(1e12, -1e12, float("nan"), float("inf"), float("-inf")),
]
AMOUNTS = [
    *(
        "-4.00",
        "-4.00",
        "-4",
        "-25.5",
        "-120",
        "-0.005",
        "-0.015",
        "+3.5",
        " -2.5 ",
        "-.5",
        "-5.",
        "-125e-2",
        "-1E1",
    ),
    *("-0.0000005", "0", "1e-400", "1e12", "1e400"),
    *(None, "", "error", "NaN", "Infinity", "-1,5", "-3 €", "\t-1", "-1d"),
]
FLAGS = [
    *["true"] * 12,
    *(
        " YES ",
        "T",
        "1",
        "y",
        "\u00a0true\t",
        "\u2003t\n",
        "2",
        "1.0",
        "oui",
        "false",
        "",
        None,
        None,
    ),
]
CITIES = [
    *["Avonlea", "Port Élise", "Brig"] * 4,
    *(
        "AVONLEA",
        "Avonlea ",
        "Avonleah",
        "Avonleahs",
        "Avomlea",
        "Avonl",
        "Port E\u0301lise",
        "port-elise",
        "Brog",
    ),
    *(
        "Up; Down",
        'The "Top"',
        "Two\nLines",
        "Two\r\nLines",
        "\uff21",
        "\U0001d400",
        "?",
        "",
        None,
        None,
    ),
]

ORDER_FILES = {
    "a/orders_2025-03-02.json": "",
    "a/orders_2025-03-03.json": " \n\t",
    "a/orders_2025-03-04.json": " [ ] ",
    "a/orders_2025-03-05.json": '[{"order_id": "J1"}, {"order_id": ',
    "a/orders_2025-03-06.json": '[{"order_id": "J2"}] trailing',
    "a/orders_2025-03-07.json": '[{"order_id": "J3"}]]',
    "a/orders_2025-03-08.json": '[{"order_id": "J4"}],[0]',
    "a/orders_2025-03-09.json": '{"order_id": "J5"}',
    "a/orders_2025-03-10.json": "null",
    "a/orders_2025-03-11.json": "[{'order_id': 'J6'}]",
    "a/orders_2025-03-12.json": '[{"items": [{"unit_price": NaN}]}]',
    "a/orders_2025-03-13.json": '[{"order_id": "J7"},]',
    "a/orders_2025-03-14.json": '[{"order_id": "J8"}]\n[{"order_id": "J9"}]',
    "a/orders_2025-03-32.json": '[{"order_id": "J10"}]',
    "a/orders_2025-03-01.json.tmp": '[{"order_id": "J11"}]',
    "a/Orders_2025-03-01.json": '[{"order_id": "J12"}]',
    "orders_x/notes.json": '[{"order_id": "J13"}]',
    "orders_.json": '[{"order_id": "J14"}]',
}
JSON_ELEMENTS = [
    *(
        "null",
        "7",
        '"text"',
        '"{\\"channel\\": \\"web\\"}"',
        "true",
        "[]",
        "[{}]",
        "{}",
    ),
    *(
        '{"customer_id": 5}',
        '{"payment_status": true}',
        '{"created_at": {}}',
        '{"created_at": []}',
        '{"channel": 1}',
    ),
    *(
        '{"items": {}}',
        '{"items": "[]"}',
        '{"items": [1]}',
        '{"items": [[]]}',
        '{"items": ["{}"]}',
        '{"items": []}',
    ),
    *(
        '{"items": [null, {}]}',
        '{"items": null}',
        '{"items": [{"qty": 2.0}]}',
        '{"items": [{"qty": "2"}]}',
    ),
    *(
        '{"items": [{"qty": 1e2}]}',
        '{"items": [{"qty": true}]}',
        '{"items": [{"qty": 9223372036854775808}]}',
    ),
    *(
        '{"items": [{"sku": 1}]}',
        '{"items": [{"unit_price": "1.5"}]}',
        '{"items": [{"unit_price": 1e400}]}',
    ),
    '{"items": [{"unit_price": 3}, {"unit_price": -2E-1}], "payment_status": "paid"}',
    '{"items": [{"unit_price": 0.1234567890123456789}]}',
    '{"customer_\\u0069d": "C\\u00e9\\ud83d\\ude00\\n", "Customer_id": 1, "a.b": {"c": [[1, {"d": null}]]}}',
    '{"customer_id": "first", "customer_id": "last"}',
    *('{"order_id": 12}', '{"order_id": "12"}', '{"order_id": 1.5}'),
]
PAYLOAD_TEXTS = [
    None,
    "",
    " ",
    '{"order_id": 1',
    '{"order_id": 1} x',
    '{"order_id": 1}]',
    " {} ",
    "{},{}",
]
CSV_FILES = {
    "b/customers.csv": (
        '\ufeff"is_active","extra","customer_id","city"\r\n\r\n"2",x,"C21","Up, ""Down"""\r\n0,,C22,Brig\r\n,,C23'
    ),
    "c d+%/customers.csv": (
        '\ncustomer_id,city\nC24,"Two\n\nLines"\n \n,\n""\nC25,5" wide,surplus\n\n#C26, back\\slash \n'
    ),
    "d/customers.csv": "",
    "e/customers.csv": "customer_id,city,is_active",
    "e/old_customers.csv": (
        "whole,large,number,flag,tabbed,none,\n +1 ,9223372036854775808, NaN,TRUE ,1\t,,1\n-2,1,.5e3,false,2,\n"
    ),
    "b/refunds.csv": 'amount,order_id\n" -1.5 ",O1\n"-1,5",O2\n,O3\n',
}


def _random_item(rng: random.Random) -> dict | None:
    if rng.random() < 0.03:
        return None
    price = (
        rng.choice(EDGE_CASE_PRICES)
        if rng.random() < 0.25
        else rng.choice([5.0, 9.99, 10.0, 10.0, 12.5, 20.0])
    )
    sku = (
        rng.choice([None, "", "a", "é", "x,y"])
        if rng.random() < 0.1
        else f"S{int(rng.expovariate(0.25)):02d}"
    )
    return item(rng.choice([1, 1, 1, 2, 3, 5, 0, -1, None]), price, sku)


def _random_items(rng: random.Random) -> list | None:
    draw = rng.random()
    if draw < 0.05:
        return rng.choice([None, []])
    if draw < 0.25:
        return rng.sample([item(1, 10.0, "S00"), item(None, 5.0, None)], 2)
    if draw < 0.265:
        return [
            item(1, 10.0, f"S{number:02d}")
            for number in rng.sample(range(90), rng.randint(26, 60))
        ]
    return [_random_item(rng) for _ in range(rng.randint(1, 6))]


def _random_timestamp(rng: random.Random) -> str | None:
    return rng.choice(MALFORMED_TIMESTAMPS if rng.random() < 0.15 else VALID_TIMESTAMPS)


def _random_order_id(rng: random.Random) -> str | None:
    number = rng.randrange(900)
    return (
        rng.choice([None, "", "hot", "hot", "hot"])
        if rng.random() < 0.2
        else f"O20250{number % 4}0{number}"
    )


def _random_customer_id(rng: random.Random) -> str | None:
    return (
        rng.choice([None, "", "c1"]) if rng.random() < 0.08 else f"C{rng.randrange(60)}"
    )


def _make_order_records(rng: random.Random, count: int) -> list[dict]:
    files = [
        f"orders_2025-{day}.json"
        for day in ("03-01", "03-02", "03-09", "05-01", "06-01", "06-30", "02-30")
    ]
    return [
        record(
            _random_order_id(rng),
            customer_id="guest" if rng.random() < 0.33 else _random_customer_id(rng),
            channel=rng.choice([*["web", "app"] * 8, "Web", "a;b", "", None]),
            created_at=_random_timestamp(rng),
            payment_status=rng.choice(
                [*["paid"] * 14, *["pending"] * 4, "PAID", "paid ", None]
            ),
            items=_random_items(rng),
            source_file=rng.choice([*files, "upload.json"]),
            record_pos=position,
        )
        for position in rng.sample(range(2 * count), count)
    ]


def _make_customers(rng: random.Random) -> list[dict]:
    rows = [
        customer(_random_customer_id(rng), rng.choice(CITIES), rng.choice(FLAGS))
        for _ in range(110)
    ]
    return [
        *rows,
        *rows[:10],
        *(customer(None, city) for city in CITIES),
        customer("guest"),
        customer("guest", "Brig"),
    ]


def _make_landing_files(rng: random.Random) -> list[dict]:
    def to_json(rows: list[dict]) -> str:
        texts = [
            json.dumps({key: row[key] for key in list(row)[:6]}, indent=1)
            for row in rows
        ]
        return (
            "["
            + ",".join(
                text for text in texts if "NaN" not in text and "Infinity" not in text
            )
            + "]"
        )

    def to_csv(rows: list[dict]) -> str:
        lines = [
            ",".join(
                '"{}"'.format((value or "").replace('"', '""'))
                for value in row.values()
            )
            for row in rows
        ]
        return "\n".join([",".join(rows[0]), *lines])

    files = {
        **ORDER_FILES,
        **CSV_FILES,
        "a/orders_2025-03-01.json": to_json(_make_order_records(rng, 150)),
        "b/orders_2025-03-31.json": to_json(_make_order_records(rng, 150)),
        "b/orders_2025-04-01.json": to_json(_make_order_records(rng, 20)),
        "b/deep/orders_2025-03-15.json": "[" + ",\n".join(JSON_ELEMENTS) + "]",
        "f/orders_2025-03-01.json": to_json(_make_order_records(rng, 60)),
        "a/customers.csv": to_csv(_make_customers(rng)),
        "f/customers.csv": to_csv(_make_customers(rng)),
        "a/refunds.csv": to_csv(
            [
                refund(
                    _random_order_id(rng), rng.choice(AMOUNTS), _random_timestamp(rng)
                )
                for _ in range(150)
            ]
        ),
    }
    return [{"path": path, "content": content} for path, content in files.items()]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    refunds = [
        refund(_random_order_id(rng), rng.choice(AMOUNTS), _random_timestamp(rng))
        for _ in range(600)
    ]
    customers = _make_customers(rng)
    payloads = [*JSON_ELEMENTS, *PAYLOAD_TEXTS]
    only_record_in_file = record(
        "lonely", items=None, source_file="no_items.json", record_pos=0
    )
    return {
        "order_records": [*_make_order_records(rng, 1500), only_record_in_file],
        "customer_records": [*customers, customer("leaver")],
        "customer_refresh": [
            *customers[20:],
            *_make_customers(rng)[:25],
            customer("newcomer"),
        ],
        "refund_records": [*refunds, *refunds[:80]],
        "landing_files": _make_landing_files(rng),
        "order_payloads": [
            {"payload_id": payload_id, "payload": text}
            for payload_id, text in enumerate(payloads)
        ],
    }
