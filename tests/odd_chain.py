"""Edge-case test data for a small retail chain. All data is synthetic, including the malformed JSON.

Keys are sampled from small pools to produce key collisions, orphaned rows, duplicates and cyclic key
updates. The data is skewed: till 1 has about half of all rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.helpers import JSON_CONTENT_TYPE

_KEY_COLUMNS = {
    "APP.RECEIPTS": "ID",
    "APP.TICKETS": "ID",
    "APP.PAYMENTS": "ID",
    "APP.TICKETLINES": "TICKET",
    "APP.CLOSEDCASH": "MONEY",
    "APP.RECEIPTS_PURPOSES": "RECEIPT_ID",
    "APP.RECEIPT_PURPOSES": "ID",
}
_SIZES = {1: 8, 2: 2, 3: 2, 4: 1, 5: 1, -6: 1, 99: 1}
_IDS = ["a", "A", "b", "c", "d", "e", "f", " a", "", "ключ", 'q"\\']
_TEXTS = [
    None,
    "",
    "plain",
    'say "hi"\\',
    "two\r\nlines\t",
    "Ünï ключ 😀 ",
    " padded ",
    "x" * 3000,
]
_LINE_NUMBERS = [
    "0",
    "1",
    "2",
    " 1  ",
    "01",
    "-0",
    "-1",
    "+1",
    "1.0",
    "",
    "x",
    "1\n",
    "\t1",
    "٣",
    "2147483648",
    None,
]
_AMOUNTS = [
    "1.50",
    "2",
    "-3.1",
    "9999999999.99",
    "12345678901",
    "4.995",
    "12,50",
    " 1",
    "1.",
    ".5",
    "1e2",
    "",
    None,
    7,
]
_TIMESTAMP_STRINGS = [
    *(
        "2024-03-31 02:30:00",
        "2024-03-20 10:00:00.5",
        "2024-03-21 23:59:59.999999",
        "2024-03-22 08:00:00.000",
    ),
    *(
        "",
        None,
        "2024-02-30 10:00:00",
        "2024-03-20T10:00:00",
        "2024-03-20",
        "2024-03-20 24:00:00",
    ),
    *("2024-03-20 10:00:00.1234567", "2024-03-20 10:00:00\n", "n/a", 20240320),
]
_INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"ID":"a"}]',
        '{"ID":"a"',
        '{"ID":"a"} x',
        '{"ID":"a"}}',
    ),
    *(
        '{"ID":"a"},{"ID":"b"}',
        '{"ID":"a"}]',
        "{'ID':'a'}",
        '{"ID":"a",}',
        '{"ID":NaN}',
        '{"ID":"\\q"}',
    ),
    *('{"ID":"a\tb"}', '{"ID":01}', "<html>busy</html>"),
]


class _ChainDataGenerator(Random):
    def mostly(
        self, default: object, *edge_cases: object, rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < rate else default

    def time(self) -> datetime:
        day = self.choice(
            [
                (2023, 12, 20),
                (2024, 3, 2),
                (2024, 3, 3),
                (2024, 3, 20),
                (2024, 3, 25),
                (2024, 3, 31),
            ]
        )
        return datetime(*day) + timedelta(
            seconds=self.choice([0, 0, 9000, 9000.000999, 40000.5, 86399.999999])
        )

    def json_text(self, value: dict) -> str:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, 1)
        )
        return self.mostly(text, f" \n{text}\r\n")

    def image(self, table: str, key: str | None = None) -> str | None:
        fields = {
            _KEY_COLUMNS.get(table, "ID"): self.mostly(
                self.choice(_IDS) if key is None else key, None, 5, rate=0.06
            )
        }
        if table == "APP.TICKETLINES":
            fields["LINE"] = self.mostly(self.choice("01"), *_LINE_NUMBERS, 1, rate=0.3)
        optional_fields = {
            "RECEIPT": _IDS,
            "TOTAL": _AMOUNTS,
            "NOTE": _TEXTS,
            "ATTRIBUTES": ["00ff", None],
            "note": ["x", True],
        }
        if table == "APP.PRODUCTS":
            optional_fields = {"PRICESELL": _AMOUNTS, "TITLE": _TEXTS}
        fields |= {
            name: self.choice(pool)
            for name, pool in optional_fields.items()
            if self.random() < 0.7
        }
        return self.mostly(
            self.json_text(fields), "{}", '{"ID":"a","ID":"a"}', *_INVALID_JSON_OBJECTS
        )

    def numbers(self, count: int) -> list[int]:
        start = self.choice([-5, 1, 1000, 2**40])
        return sorted(self.sample(range(start, start + count + count // 12 + 1), count))

    def state(self, statuses: list[int | None]) -> dict:
        timestamps = {
            name: self.mostly(self.time(), None)
            for name in ("created_at", "updated_at", "applied_at")
        }
        return {
            **timestamps,
            "status": self.choice(statuses),
            "attempts": self.choice([0, 1, 2, 10]),
            "msg": self.choice(_TEXTS[:5]),
        }

    def money(self) -> Decimal | None:
        return self.choice(
            [
                None,
                Decimal("0.00"),
                Decimal("0.50"),
                Decimal("1.50"),
                Decimal("-2"),
                Decimal("9999999999.99"),
            ]
        )

    def business_rows(self) -> dict[str, list[dict]]:
        def sample_ids() -> list[str]:
            return self.sample(_IDS, 8)

        def sample_foreign_key() -> str | None:
            return self.mostly(self.choice(_IDS), None, "gone")

        def sample_text() -> str | None:
            return self.choice(_TEXTS)

        side_tables = [
            "APP.CLOSEDCASH",
            "APP.RECEIPTS_PURPOSES",
            "APP.RECEIPT_PURPOSES",
            "APP.RECEIPTS",
            "APP.OTHER",
        ]
        units = [None, Decimal("1"), Decimal("-2"), Decimal("0.125")]
        return {
            "receipts": [
                {
                    "id": key,
                    "money": sample_foreign_key(),
                    "datenew": self.mostly(self.time(), None),
                    "attributes": self.choice([None, b"", b"\xff"]),
                }
                for key in sample_ids()
            ],
            "tickets": [
                {
                    "id": key,
                    "ticketid": self.choice([None, 60000, 60001, 2**40]),
                    "tickettype": 0,
                    "person": sample_text(),
                }
                for key in sample_ids()
            ],
            "ticketlines": [
                {
                    "ticket": key,
                    "line": line,
                    "product": sample_foreign_key(),
                    "units": self.choice(units),
                    "price": self.money(),
                }
                for key in sample_ids()
                for line in self.sample(range(-1, 6), 5)
            ],
            "payments": [
                {
                    "id": key,
                    "receipt": sample_foreign_key(),
                    "tender": sample_text(),
                    "total": self.money(),
                    "note": sample_text(),
                }
                for key in sample_ids()
            ],
            "taxlines": [
                {
                    "receipt": sample_foreign_key(),
                    "taxid": "std",
                    "amount": Decimal("1"),
                }
                for _ in range(14)
            ],
            "side_rows": [
                {
                    "table_name": name,
                    "row_key": key,
                    "image": self.image(name, key),
                }
                for name in side_tables
                for key in sample_ids()
            ],
            "products": [
                {
                    "id": key,
                    "is_current": is_current,
                    "title": self.mostly("Tea", *_TEXTS, rate=0.4),
                    "pricesell": self.money(),
                }
                for is_current in (False, True)
                for key in sample_ids()
            ],
        }

    def outbox_entry(self, entry_id: int) -> dict:
        table = self.choice([*_KEY_COLUMNS, "APP.PAYMENTS", "APP.TICKETLINES"])
        has_composite_key = self.mostly(
            table == "APP.TICKETLINES", True, False, rate=0.06
        )
        return {
            "id": entry_id,
            "table_name": self.mostly(table, table.lower(), "APP.TAXLINES", rate=0.06),
            "op": self.mostly(self.choice("IIUD"), "i", "", rate=0.06),
            "key1_name": self.mostly(_KEY_COLUMNS[table], "OLDKEY", "id", rate=0.06),
            "key1_val": self.choice(_IDS),
            "key2_name": "LINE" if has_composite_key else None,
            "key2_val": self.mostly(
                self.choice("01") if has_composite_key else None,
                *_LINE_NUMBERS,
                rate=0.3,
            ),
            **self.state([None, None, None, 0, -1, -2, 1, 1, 1, 2]),
        }

    def inbox_entry(self, entry_id: int) -> dict:
        target = {
            "table_name": self.mostly("APP.PRODUCTS", "APP.OTHER"),
            "key_name": self.mostly("ID", "CODE"),
        }
        return {
            "id": entry_id,
            "chid": str(self.randrange(30)),
            "key_val": self.choice(_IDS),
            **target,
            **self.state([None, 0, -1, 1, 1, 2]),
        }

    def change(self, seq: int) -> dict:
        table = self.choice(
            [
                *_KEY_COLUMNS,
                "APP.PAYMENTS",
                "APP.PAYMENTS",
                "APP.TICKETLINES",
                "APP.PRODUCTS",
            ]
        )
        key = self.choice([None, self.choice(_IDS)])
        return {
            "seq": seq,
            "table_name": self.mostly(table, table.lower(), rate=0.03),
            "op": self.mostly(self.choice("IIUUUD"), "u", "T", rate=0.04),
            "changed_at": self.mostly(self.time(), None),
            "changed_by": self.mostly(
                "APP",
                None,
                "APPSYNCSRV",
                "AppSyncSrv",
                "APPSYNCSRV ",
                "APPſYNCSRV",
                rate=0.25,
            ),
            "old_row": self.image(table, key),
            "new_row": self.image(table, key),
        }

    def poll_body(self) -> dict:
        pools = {
            "TITLE": [*_TEXTS, 12, {"a": [1, "b"]}],
            "PRICESELL": _AMOUNTS[:3] * 4 + _AMOUNTS,
            "PACKSIZE": _LINE_NUMBERS[:3] * 4 + _LINE_NUMBERS,
            "ONSALE": ["true", "FALSE", True, "", None, "yes", "falſe", " true"],
        }
        fields = {
            name: self.choice(pools[name])
            for name in self.sample(list(pools), self.randint(1, 2))
        }
        message = {
            "CHID": self.mostly(str(self.randrange(40)), None, 7),
            "TABLENAME": self.mostly("APP.PRODUCTS", "app.products", None, rate=0.06),
            "KEYNAME": self.mostly("ID", "CODE", rate=0.04),
            "KEYVAL": self.mostly(self.choice(_IDS[:5]), None, "new", *_IDS),
            "VALUES": self.mostly(
                fields,
                None,
                {},
                [],
                "x",
                '{"TITLE":"quoted"}',
                {"title": "x"},
                {"ID": "a"},
                [fields],
            ),
            "CRDATE": self.mostly(
                self.choice(_TIMESTAMP_STRINGS[:4]), *_TIMESTAMP_STRINGS
            ),
        }
        edge_cases = [
            {},
            {"item": None},
            {"item": 5},
            {"item": ""},
            {"item": [message]},
            {"item": json.dumps(message)},
        ]
        edge_cases += [
            {"Item": message},
            {"error": "", "item": message},
            {"item": message, "resultItem": 1},
        ]
        return self.mostly({"item": message}, *edge_cases, rate=0.15)

    def ack_body(self, phase: str) -> dict:
        edge_case_states = [
            "0",
            "1",
            1,
            0,
            "-1",
            "2",
            " 1",
            "01",
            1.0,
            "ok",
            None,
            "",
            True,
        ]
        state = self.mostly(
            "0" if phase == "store" else "1", *edge_case_states, rate=0.25
        )
        message = self.choice(
            [*_TEXTS[:6], "Lock  wait 15ms\tOVER", "lock WAIT #7 over ", "İ K x"]
        )
        ack = {
            "STATE": state,
            "MSG": message,
            "APPLIED_DATE": self.mostly(
                self.choice(_TIMESTAMP_STRINGS[:6]), *_TIMESTAMP_STRINGS
            ),
        }
        edge_cases = [
            {},
            {"error": ""},
            {"error": {"code": 5}},
            {"error": "No", "resultItem": ack},
            {"resultitem": ack},
        ]
        edge_cases += [
            {"resultItem": value}
            for value in (None, {}, [], "", 0, [ack], json.dumps(ack))
        ]
        return self.mostly({"error": None, "resultItem": ack}, *edge_cases)

    def replies(self, outbox: list[dict], num_polls: int) -> list[dict]:
        """Generate replies mostly in queue order, including outages, duplicates and unmatched replies."""
        requests = [("poll", None)] * num_polls
        for phase, pending_statuses in (
            ("store", [None]),
            ("apply", [None, 0, -1, -2]),
        ):
            for row in outbox:
                if row["status"] in pending_statuses:
                    requests += [(phase, row["id"])] * self.mostly(
                        3, 1, 14, 25, rate=0.05
                    )
        rows, run_id, outage_remaining = [], 1, 0
        replied_at = datetime(2024, 3, self.choice([17, 17, 31]))
        for seq, (phase, entry_id) in zip(
            self.numbers(len(requests)), requests, strict=True
        ):
            outage_remaining = max(outage_remaining - 1, 0) or self.mostly(
                0, 2, 12, 30, rate=0.006
            )
            run_id += self.random() < 0.02
            replied_at += timedelta(seconds=self.mostly(45.25, -4000, 20000, rate=0.03))
            body = self.poll_body() if phase == "poll" else self.ack_body(phase)
            rows.append(
                {
                    "seq": seq,
                    "run_id": run_id,
                    "phase": self.mostly(phase, "ping", rate=0.01),
                    "entry_id": self.mostly(
                        entry_id, None, -77, outbox[0]["id"], rate=0.03
                    ),
                    "replied_at": replied_at,
                    "content_type": self.mostly(
                        JSON_CONTENT_TYPE,
                        None,
                        "text/html",
                        "Application/JSON",
                        rate=0.03,
                    ),
                    "body": (
                        None
                        if outage_remaining
                        else self.mostly(
                            self.json_text(body), *_INVALID_JSON_OBJECTS, rate=0.06
                        )
                    ),
                }
            )
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _ChainDataGenerator(seed)

    def make_resource(content: bytes | None, name: str = "POS.clientSyncName") -> dict:
        return {"name": name, "content": content}

    tables: dict[str, list[dict]] = {
        "tills": [
            {
                "source_id": 1,
                "host": "one.invalid",
                "resources": [
                    None,
                    make_resource(' Каса "1"\n'.encode()),
                    make_resource(b"later"),
                ],
            },
            {"source_id": 2, "host": None, "resources": [make_resource(b"twin")]},
            {
                "source_id": -6,
                "host": "",
                "resources": [
                    make_resource(b"x", "pos.clientsyncname"),
                    make_resource(b"twin"),
                ],
            },
            {
                "source_id": 3,
                "host": "three.invalid",
                "resources": [make_resource(b"three")],
            },
            {"source_id": 4, "resources": [make_resource(b"\xff\xfe")]},
            {
                "source_id": 5,
                "resources": [make_resource(b""), make_resource(b"later")],
            },
            {"source_id": 7, "resources": [make_resource(None)]},
            {"source_id": 8, "resources": None},
            {"source_id": 9, "resources": [make_resource(b"\xed\xa0\x80")]},
            {"source_id": 10, "resources": [make_resource(b"idle")]},
        ]
    }
    for source_id, size in _SIZES.items():
        till_tables = generator.business_rows()
        till_tables["outbox"] = [
            generator.outbox_entry(entry_id)
            for entry_id in generator.numbers(35 * size)
        ]
        till_tables["inbox"] = [
            generator.inbox_entry(entry_id) for entry_id in generator.numbers(12 * size)
        ]
        till_tables["change_feed"] = [
            generator.change(seq) for seq in generator.numbers(70 * size)
        ]
        till_tables["service_replies"] = generator.replies(
            till_tables["outbox"], 30 * size
        )
        for name, rows in till_tables.items():
            if not (source_id == 5 and name in ("outbox", "inbox")):
                tables.setdefault(name, []).extend(
                    {"source_id": source_id, **row} for row in rows
                )
    for name in ("change_feed", "service_replies"):
        tables[name] += generator.choices(tables[name], k=200)
        generator.shuffle(tables[name])
    return tables
