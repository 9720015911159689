"""Generate small random input tables with every data quality issue the jobs must handle.

All names, addresses and tax ids are synthetic, and many are deliberately malformed.
Keys are skewed: one partner, contract, address, tax id and event each account for about a third
of their table's rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections.abc import Sequence

RUN_AT = dt.datetime(2024, 1, 31, 8, 20)
PLACEHOLDER_ADDRESS = "sin.correo@relleno.example"
DOMAINS = ["post.example"] * 12 + [
    "mail.example",
    "pots.example",
    "post.exampel",
    "pst.example",
]
PRODUCTS = [
    "PLAN STANDARD",
    "STANDARD",
    "X PROMO",
    "STANDARD + PROMO",
    "standard",
    "OTHER",
    None,
]
EVENT_TYPES = ["unsubscribe", "hardbounce", "softbounce", "HardBounce"]
CATALOGUE = {
    "daily": "nl_primary",
    "extra": "nl_secondary",
    "club": "nl_member",
    "food & drink: 100% ñam/ñam": "nl_food",
    "007": "nl_sport",
    "Sport again": "nl_sport",
    "retired?": "nl_gone",
    "shouting": "NL_FREE",
    "not a newsletter": "hard_bounce",
}
ADDRESS_VARIANTS = [
    str.upper,
    str.capitalize,
    " {} ".format,
    "{}\t".format,
    "{}\n".format,
    "{}\r\n".format,
    "{}\xa0".format,
    "{0},home.{0}".format,
    '"home"<{}>'.format,
    "\\{}\\".format,
    lambda address: address.replace("@", "."),
    lambda address: address.replace("@", "@@"),
    lambda address: "ñ" * 500 + address,
    lambda _: "",
    lambda _: " ",
]


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int, n_partners: int) -> None:
        super().__init__(seed)
        self.ids = list(range(1, n_partners + 1))
        templates = ["T{}-1"] * 12 + [
            "t{}-1",
            "T{} 1",
            "T{}-1@x",
            "RESERVED{}",
            "T1-1",
            "",
        ]
        self.tax_ids = [
            "T1-1",
            *(self.choice(templates).format(i) for i in self.ids[1:]),
        ]
        mailboxes = [f"pérez{i}@{self.choice(DOMAINS)}" for i in self.ids]
        self.mailboxes = [*mailboxes, PLACEHOLDER_ADDRESS]

    def key(self, values: Sequence, null_rate: float = 0.04) -> object:
        """Sample a skewed, nullable key, picking the first value about a third of the time."""
        return self.or_null(
            values[0] if self.random() < 1 / 3 else self.choice(values), null_rate
        )

    def or_null(self, value: object, null_rate: float = 0.04) -> object:
        return None if self.random() < null_rate else value

    def code(self, default: str, *others: str) -> str | None:
        return (
            default
            if self.random() < 0.85
            else self.choice([*others, default.lower(), None])
        )

    def address(self, null_rate: float = 0.04, hot: bool = True) -> str | None:
        mailbox = (
            self.key(self.mailboxes, 0) if hot else self.choice(self.mailboxes[1:])
        )
        variant = (
            self.choice(ADDRESS_VARIANTS)(mailbox) if self.random() < 0.3 else mailbox
        )
        return self.or_null(variant, null_rate)

    def day(self, min_days: int, max_days: int) -> dt.date | None:
        return self.or_null(
            RUN_AT.date() + dt.timedelta(days=self.randint(min_days, max_days))
        )

    def moment(self, *days_ago: int) -> dt.datetime:
        """Sample a timestamp for one of the given days, often right at a day boundary."""
        midnight = RUN_AT.replace(hour=0, minute=0) - dt.timedelta(
            days=self.choice(days_ago)
        )
        micros = self.choice(
            [0, 0, -1, 1, 30_000_000_000, self.randrange(86_400_000_000)]
        )
        return midnight + dt.timedelta(microseconds=micros)

    def flag(self, true_weight: int = 2) -> bool | None:
        return self.choice([True] * true_weight + [False, False, None, None])

    def partner(self, tax_id_null_rate: float = 0.04) -> dict:
        partner_id = self.key([*self.ids, -1])
        use_own_tax_id = partner_id in self.ids and self.random() < 0.9
        tax_id = (
            self.tax_ids[partner_id - 1]
            if use_own_tax_id
            else self.choice(self.tax_ids)
        )
        return {
            "partner_id": partner_id,
            "partner_tax_id": self.or_null(tax_id, tax_id_null_rate),
        }


def generate_messy_tables(
    seed: int, *, blocking_nulls: bool = False, n: int = 90
) -> dict[str, list[dict]]:
    """Generate all input tables. ``blocking_nulls`` allows nulls that empty an entire cohort."""
    rng = _RandomDataGenerator(seed, n)
    blocking_null_rate = 0.02 if blocking_nulls else 0
    return {
        **_generate_crm_tables(rng, n, blocking_null_rate),
        **_generate_suppression_sources(rng, n, blocking_null_rate),
        **_generate_campaign_tables(rng, n, blocking_nulls),
        "run_ledger": _generate_ledger(rng),
    }


def _generate_crm_tables(
    rng: _RandomDataGenerator, n: int, blocking_null_rate: float
) -> dict[str, list[dict]]:
    return {
        "partners": [
            {
                "id": partner_id,
                "tax_id": rng.or_null(tax_id),
                "person_type": rng.code("N", "M", "J"),
            }
            for partner_id, tax_id in zip(rng.ids, rng.tax_ids)
        ],
        "contacts": [
            {
                **rng.partner(),
                "email": rng.address(),
                "is_active": rng.code("Y", "N"),
                "is_default": rng.code("Y", "N"),
                "contact_type": rng.code("03", "3", "01"),
            }
            for _ in range(4 * n)
        ],
        "subscription_headers": [
            {
                "id": header_id,
                "contractor_id": rng.key([*rng.ids, -1]),
                "doc_state": rng.code("CO", "DR"),
                "status": rng.code("ACTIVO", "TERMINADO"),
                "subscription_type": rng.code("PAID", "EXCLUDED", "GIFT"),
                "activated_at": rng.or_null(rng.moment(0, 1, 1, 2, 3, 7, 8, 300)),
            }
            for header_id in rng.ids
        ],
        "subscription_lines": [
            {
                **rng.partner(blocking_null_rate),
                "header_id": rng.key([*rng.ids, -1]),
                "product": rng.choice(PRODUCTS),
                "valid_from": rng.day(*rng.choice([(-3, 1), (-90, 12), (-368, -362)])),
                "valid_to": rng.day(
                    *rng.choice([(-2, 2), (-80, 30), (0, 16), (-367, -360)])
                ),
            }
            for _ in range(6 * n)
        ],
        "partner_relations": [
            {
                "holder_tax_id": rng.key(rng.tax_ids),
                "related_tax_id": rng.or_null(rng.choice([*rng.tax_ids, "UNKNOWN"])),
                "is_beneficiary": rng.code("Y", "N"),
            }
            for _ in range(n)
        ],
    }


def _generate_suppression_sources(
    rng: _RandomDataGenerator, n: int, blocking_null_rate: float
) -> dict[str, list[dict]]:
    events = []
    for event_id in range(2 * n):
        event_time = rng.moment(0, 1, 2, 14, 15, 16, 28, 61, 62, 75)
        delay = dt.timedelta(
            seconds=rng.choice([-5, 0, 0.5, 3600, 3600.000001, 90_000])
        )
        events.append(
            {
                "event_id": event_id,
                "event_type": rng.choice(EVENT_TYPES),
                "destination": rng.address(),
                "app_id": rng.choice(["app0", "app1", "unknown", None]),
                "event_timestamp": rng.or_null(event_time),
                "arrived_at": event_time + delay,
            }
        )
    for day in (3, 9, 16, 17, 19, 22):
        bounce = {"event_type": "softbounce", "destination": "Full.Mailbox@x.example"}
        timestamps = dict.fromkeys(
            ("event_timestamp", "arrived_at"), dt.datetime(2024, 1, day)
        )
        events.append(
            {"event_id": len(events), **bounce, "app_id": "app0", **timestamps}
        )
    null_rates = {
        "crm_bounced": blocking_null_rate,
        "crm_blocked": blocking_null_rate,
        "unsubscribed": 0.1,
        "hard_bounced": 0.1,
        "do_not_contact": 0.1,
        "Unsubscribed": 0.1,
    }
    return {
        "mail_events": [rng.key(events, 0) for _ in range(4 * n)],
        "address_lists": [
            {"list_name": name, "email": rng.address(null_rate, hot=False)}
            for name, null_rate in null_rates.items()
            for _ in range(n // 9)
        ],
        "dnc_sheet": [
            {
                "workbook": rng.key(["a.xlsx", "b c.xlsx", "_d/ñ.xlsx"], 0),
                "sheet_name": rng.choice(
                    ["Correos", "Correos", "Correos <2023>", "Pendientes"]
                ),
                "row_no": 2 + 3 * i,
                "email": rng.address(hot=False),
                "note": rng.choice([None, "", "a & b", "_x0041_\x01"]),
            }
            for i in range(n // 3)
        ],
    }


def _generate_campaign_tables(
    rng: _RandomDataGenerator, n: int, blocking_nulls: bool
) -> dict[str, list[dict]]:
    topics = "primary secondary member free sport markets politics culture food science".split()
    segments = []
    for _ in range(3 * n // 2):
        email = rng.address()
        member_changed = (email is not None or blocking_nulls) and rng.random() < 0.1
        segments.append(
            {
                "email": email,
                **{f"nl_{topic}": rng.flag() for topic in topics},
                "member_changed_date": rng.day(-30, -1) if member_changed else None,
                "signup_date": rng.day(-900, 0),
                "hard_bounce": rng.flag(1),
                "opted_out": rng.flag(1),
            }
        )
    newsletters = [
        {
            "name": name,
            "flag_column": flag,
            "app_id": f"app{i}",
            "segment_id": f"seg{i}",
            "attribute": f' edition "{i}", ',
        }
        for i, (name, flag) in enumerate(CATALOGUE.items())
    ]
    batch_suffixes = {
        newsletter["app_id"]: newsletter["name"] for newsletter in newsletters
    }
    batch_suffixes |= {"app_editorial": "base", "app_retired": "daily"}
    endpoints = []
    for _ in range(6 * n):
        app_id = rng.key(list(batch_suffixes), 0)
        batch_key = (
            f"2024-01-{rng.choice([29, 30, 30])} 08:20:00{batch_suffixes[app_id]}"
        )
        endpoints.append(
            {
                "app_id": app_id,
                "address": rng.address(),
                "include_id": rng.or_null(
                    hashlib.md5(batch_key.encode()).hexdigest(), 0.2
                ),
                "imported_at": rng.moment(1, 30, 31),
            }
        )
    return {
        "segments": segments + segments[:9],
        "newsletters": newsletters,
        "endpoints": endpoints,
    }


def _generate_ledger(rng: _RandomDataGenerator) -> list[dict]:
    jobs = [f"job{i}" for i in range(25)]
    rows = [
        {
            "job": rng.choice(jobs),
            "lang": "SQL",
            "last_run_at": rng.or_null(
                rng.moment(-1, 0, 0, 0, 1) + dt.timedelta(hours=3), 0.2
            ),
            "upstream_job": rng.or_null(rng.choice(jobs)),
        }
        for _ in range(40)
    ]
    yesterday = RUN_AT - dt.timedelta(days=1)
    refresh_row = {
        "job": "audience_refresh",
        "last_run_at": yesterday,
        "upstream_job": "crm_load",
    }
    return [
        *rows,
        refresh_row,
        {**refresh_row, "last_run_at": None},
        {"job": "crm_load", "last_run_at": RUN_AT},
    ]
