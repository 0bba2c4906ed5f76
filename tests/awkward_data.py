"""A small random data set made of hard cases. Everything in it is made up for the tests.

Values come from tiny pools, so ties, shared ids and exact boundaries are the rule. One email, one
user, one callback id and one message id each hold about a third of their table.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from mailtrail.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tests.builders import (
    STATUSES,
    at,
    delivery,
    make_message_body,
    message_id,
    make_payload,
    write_table,
)

_ANCHOR_DATES = [
    "2023-07-10",
    "2023-08-01",
    "2023-11-03",
    "2024-01-02",
    "2024-01-25",
    "2024-01-31",
]
_TIME_OFFSETS = [0 * DAY] * 3 + [
    20 * SECOND,
    MINUTE,
    30 * MINUTE,
    HOUR,
    23 * HOUR,
    DAY,
    7 * DAY,
    30 * DAY,
]
_BOUNDARY_JITTER = [0 * DAY] * 3 + [MICROSECOND, -MICROSECOND]
_EVENT_TYPES = [
    "opened",
    "clicked",
    "delivered",
    "bounced",
    "complained",
    "delivery_delayed",
    "sent",
]
_EDGE_CASE_VALUES = [None, "", " ", "0", 0, 0.0, False, True, 7, [], {}, "é\n"]
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    '"x"',
    "{",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,}',
]
_ADDRESSES = [f"p{n}@d{n % 3}.example" for n in range(60)]
_EDGE_CASE_ADDRESSES = [
    " P1@D1.example ",
    "a@b@ C.example",
    "nobody",
    "x@",
    5,
    None,
    {"a": "b@c"},
]
_LINKS = [
    f"https://l.example/{n}{tail}" for n in range(14) for tail in ("", "?a#b", "#c?d")
]


def write_edge_case_data(folder: Path, seed: int) -> str:
    maker = _EdgeCaseGenerator(seed)
    messages = [maker.message(number) for number in range(400)]
    tables = {
        "email_statuses": STATUSES,
        "email_queue": [maker.email(number) for number in maker.ids(400)],
        "email_events": [maker.event() for _ in range(1200)],
        "campaign_members": [maker.member(number) for number in maker.ids(70)],
        "unsubscribes": [
            maker.opt_out(number) for number in maker.sample(range(1, 330), 35)
        ],
        "webhook_deliveries": [maker.delivery(number) for number in maker.ids(500)],
        "event_messages": messages + messages[:40],
        "message_batches": [maker.batch(number) for number in maker.ids(80)],
        "unsubscribe_requests": [maker.request(number) for number in maker.ids(500)],
    }
    for number in range(1000, 1090):
        tables["email_queue"].append(maker.quiet_email(number))
        tables["email_events"].append(maker.quiet_event(number))
    asking = [row["user_id"] for row in tables["email_queue"][:12]] + [
        None,
        "",
        " u1",
        "unknown",
    ]
    tables["erasure_requests"] = [
        {"request_id": number, "received_at": at("2024-01-15"), "user_id": user}
        for number, user in enumerate(asking)
    ]
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


class _EdgeCaseGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, 2 * count), count)

    def sometimes(self, usual: object, odd: list, share: float = 0.1) -> object:
        return self.choice(odd) if self.random() < share else usual

    def or_null(self, value: object) -> object:
        return self.sometimes(value, [None], 0.07)

    def skewed(self, count: int) -> int:
        return self.sometimes(self.randrange(count), [0], 1 / 3)

    def time(self, near: int | None = None) -> datetime:
        landmark = self.choice(_ANCHOR_DATES)
        if near is not None:
            landmark = self.sometimes(
                _ANCHOR_DATES[near % len(_ANCHOR_DATES)], [landmark], 0.2
            )
        return at(landmark) + self.choice(_TIME_OFFSETS) + self.choice(_BOUNDARY_JITTER)

    def time_text(self, near: int) -> object:
        zone = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        text = self.time(near).astimezone(zone).isoformat().replace("+00:00", "Z")
        return self.sometimes(
            text, [*_EDGE_CASE_VALUES, "2024", "2023-02-30T00:00:00Z", text + "\n"]
        )

    def link_id(self) -> str:
        text = message_id(self.skewed(300))
        return self.sometimes(text, [text.upper()], 0.2)

    def email(self, number: int) -> dict:
        provider = self.skewed(250)
        return {
            "id": number,
            "message_id": self.or_null(self.link_id()),
            "provider_email_id": self.sometimes(
                f"e{provider}", [None, None, "", "E1", "7"]
            ),
            "user_id": self.sometimes(f"u{self.skewed(70)}", [None, None, "", "Ü"]),
            "status_id": self.or_null(self.randrange(1, 13)),
            "category_id": self.choice([43, 43, 1, 2, 3, 4, 5, None]),
            "last_email_sent_at": self.sometimes(self.time(), [None], 0.3),
            "created_at": self.or_null(self.time(provider)),
            "updated_at": self.or_null(self.time()),
        }

    def event(self) -> dict:
        provider = self.skewed(270)
        return {
            "provider_email_id": self.sometimes(
                f"e{provider}", [None, "", "e1 "], 0.05
            ),
            "status_id": self.choice(
                [3, 4, 4, 4, 5, 5, 6, 7, 7, 8, 9, 9, 10, 2**40, None]
            ),
            "webhook_received_at": self.or_null(self.time(provider)),
            "created_at": self.or_null(self.time(provider)),
            "updated_at": self.time(),
        }

    def quiet_email(self, number: int) -> dict:
        """Mail to users with few events, all about 90 days old: on the edge of being at risk."""
        ids = {"provider_email_id": f"e{number}", "user_id": f"u{80 + number % 20}"}
        return (
            self.email(number)
            | ids
            | {"created_at": self.time(near=self.choice([2, 3]))}
        )

    def quiet_event(self, number: int) -> dict:
        time = at("2023-11-03") - self.choice([0 * DAY, MICROSECOND, DAY])
        return self.event() | {
            "provider_email_id": f"e{number}",
            "webhook_received_at": time,
        }

    def member(self, number: int) -> dict:
        sent = self.time()
        window = [sent, sent, sent + 7 * DAY] if self.random() < 0.5 else [None] * 3
        window = [
            self.sometimes(time, [None, self.time(), sent], 0.25) for time in window
        ]
        return {
            "id": number,
            "user_id": self.or_null(f"u{self.skewed(90)}"),
            **dict(
                zip(["email_sent_at", "bonus_start_at", "bonus_expires_at"], window)
            ),
            "updated_at": self.or_null(self.time()),
        }

    def opt_out(self, number: int) -> dict:
        text = self.sometimes(message_id(number), [message_id(number).upper()], 0.3)
        return {
            "message_id": text,
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def spoiled(self, body: str, repeated_key: str) -> str | None:
        damage = [body + " x", body + "]", body[:-3], f"{body},{body}", f"\n {body}\t"]
        repeats = [
            f'{{"{repeated_key}":"first",{body[1:]}',
            f'{body[:-1]},"{repeated_key}":"last"}}',
        ]
        return self.sometimes(body, _INVALID_PAYLOADS + damage + repeats, 0.15)

    def delivery(self, number: int) -> dict:
        provider = self.skewed(270)
        recipient = self.sometimes(_ADDRESSES[provider % 60], _EDGE_CASE_ADDRESSES)
        kind = self.choice([*_EVENT_TYPES, "clicked", "clicked"])
        body = make_payload(
            self.sometimes(
                f"email.{kind}",
                [*_EDGE_CASE_VALUES, kind, "email.", f"email.email.{kind}"],
            ),
            email_id=self.sometimes(f"e{provider}", _EDGE_CASE_VALUES),
            created_at=self.time_text(provider),
            to=self.sometimes(
                [recipient], [[], recipient, [recipient, self.choice(_ADDRESSES)]]
            ),
            click={"link": self.sometimes(self.choice(_LINKS), ["?only", 5, None])},
            bounce=self.choice(
                [{"type": "Permanent"}, {"type": "Transient"}, "Permanent"]
            ),
        )
        bare = [
            json.dumps({"type": "email.sent", "data": data})
            for data in (None, {}, 0, [])
        ]
        body = self.spoiled(self.sometimes(body, bare, 0.05), "type")
        age = self.sometimes(0, [300, 301, -300, -301])
        row = delivery(number, body, self.time(), age, f"w{self.skewed(300)}")
        return row | {"headers": self.headers(list(row["headers"].items()))}

    def headers(self, signed: list[tuple]) -> list[tuple] | None:
        name, value = self.choice(signed)
        others = [header for header in signed if header[0] != name]
        variants = [
            others,
            [*others, (name, ""), (name.replace("svix", "Webhook"), value)],
            [*others, (name, "9" * 19)],
            [*signed, (name.upper(), None)],
            [*signed, (name.upper(), "wrong")],
            [(name.upper(), "wrong"), *signed],
            [*signed[:2], (signed[2][0], f"v1,AAAA  {signed[2][1]}")],
        ]
        source = (
            "X-Forwarded-For",
            self.choice(["192.0.2.1", " 192.0.2.2 , x", " ,x", "", None]),
        )
        return self.sometimes(
            [*self.sometimes(signed, variants, 0.2), source], [None, []], 0.02
        )

    def body(self) -> str | None:
        provider = self.skewed(270)
        body = make_message_body(
            self.sometimes(f"e{provider}", _EDGE_CASE_VALUES),
            self.time_text(provider),
            self.sometimes(
                self.choice(_EVENT_TYPES),
                [*_EDGE_CASE_VALUES, " Email.Opened ", "new"],
                0.2,
            ),
        )
        return self.spoiled(body, "eventType")

    def message(self, number: int) -> dict:
        received_at = self.time() + number * SECOND
        return {
            "record_id": f"r{self.skewed(200)}",
            "received_at": received_at,
            "body": self.body(),
        }

    def batch(self, number: int) -> dict:
        records = [
            self.or_null(
                {"record_id": self.or_null(f"b{self.skewed(50)}"), "body": self.body()}
            )
            for _ in range(self.choice([0, 1, 1, 3, 12]))
        ]
        return {"batch_id": number, "received_at": self.time(), "records": records}

    def request(self, number: int) -> dict:
        def given() -> str:
            text = self.link_id()
            mangled = [
                "",
                text + "\n",
                f"x{text}{self.link_id()}",
                text.replace("-4", "-7"),
            ]
            return self.sometimes(text, mangled, 0.25)

        body = json.dumps(
            {"messageId": self.sometimes(given(), _EDGE_CASE_VALUES, 0.2)}
        )
        carriers = {
            "path_parameters": {"messageId": self.or_null(given())},
            "raw_path": self.choice(
                ["/v1/UNSUBSCRIBE/", "/unsubscribe/", "/other/", ""]
            )
            + given(),
            "query_parameters": {
                self.choice(["messageId", "messageId", "messageid"]): given()
            },
            "body": self.spoiled(body, "messageId"),
            "message_id": given(),
        }
        present = {
            name: value for name, value in carriers.items() if self.random() < 0.35
        }
        return {"request_id": number, "received_at": self.time(), **present}
