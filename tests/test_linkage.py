"""Tests for linking mistyped records to persons. All typos and identities are synthetic."""

import random

import pytest

from listwright.queries.base import open_tables
from listwright.reports.linkage import link_records
from tests.support import (
    RUN,
    to_multiset,
    make_customer,
    connect_duckdb,
    make_relations,
    rows,
    settings,
    get_shuffle_write_bytes,
    table,
    warehouse,
)

PLACEHOLDER_ADDRESS = RUN.rules.placeholder_address


@pytest.fixture(scope="module")
def linked(spark):
    orphan_contacts = [
        ("t11111111.1", None),
        ("T22222292-2", None),
        ("T33333330-3", '"Carla" <CARLA@x.example>'),
        ("T33333339-3", None),
        (None, "ana.x.example"),
        (None, "family@x.example"),
        (None, PLACEHOLDER_ADDRESS),
        ("T98765432-1", "ana@x.example"),
    ]
    tables = warehouse(
        spark,
        make_customer(1, " Ana@@x.example\t", tax_id="T11111111-1"),
        make_customer(
            2,
            "spare@x.example",
            tax_id="RESERVEDt11111111 1@alta.example",
            is_default="N",
        ),
        make_customer(3, "family@x.example", tax_id="T22222222-2"),
        make_customer(4, "family@x.example", tax_id="T55555556-5"),
        make_customer(5, "family@x.example", tax_id="T55555565-5"),
        make_customer(6, "carla@x.example", tax_id="T33333333-3"),
        make_customer(7, PLACEHOLDER_ADDRESS, tax_id="T33333334-3"),
        make_customer(8, PLACEHOLDER_ADDRESS, tax_id="T33333335-3"),
        make_customer(9, "nine@x.example", tax_id="UNKNOWN"),
        make_customer(10, "ten@x.example", tax_id="UNKNOWN"),
        make_relations(("T222222222", "T2222222-2"), (None, "T00000000-0")),
        contacts=[
            {"partner_tax_id": tax_id, "email": email}
            for tax_id, email in orphan_contacts
        ],
    )
    return link_records(tables, RUN.rules).collect()


def test_partners_are_merged_only_on_strong_matches(linked):
    person_by_partner = {
        row.partner_id: row.person_id for row in linked if row.source == "partner"
    }
    assert person_by_partner == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        8: 8,
        9: 9,
        10: 10,
    }


def test_orphan_records_are_linked_only_on_unambiguous_matches(linked):
    matches = {
        (r.tax_id, r.email): (r.person_id, r.matched_by)
        for r in linked
        if not r.partner_id
    }
    assert matches == {
        ("t11111111.1", None): (1, "tax_id"),
        ("T222222222", None): (3, "tax_id"),
        ("T22222292-2", None): (3, "near_tax_id"),
        ("T2222222-2", None): (3, "near_tax_id"),
        ("T33333330-3", '"Carla" <CARLA@x.example>'): (6, "near_tax_id_and_mailbox"),
        (None, "ana.x.example"): (1, "mailbox"),
        ("T33333339-3", None): (None, None),
        ("T00000000-0", None): (None, None),
        ("T98765432-1", "ana@x.example"): (None, None),
        (None, "family@x.example"): (None, None),
        (None, PLACEHOLDER_ADDRESS): (None, None),
    }


def test_records_of_same_person_resolve_to_one_valid_mailbox(linked):
    details = {(row.person_id, row.person_tax_id, row.mailbox) for row in linked}
    assert {detail for detail in details if detail[0] in (1, 7)} == {
        (1, "T11111111-1", "ana@x.example"),
        (7, "T33333334-3", None),
    }


def test_each_match_rule_resolves_mailbox_and_unmatched_records_get_null(spark):
    long_id = "T" + "1234567890" * 3 + "123"
    # (partner tax ID, inactive partner email, orphan contact tax ID, orphan contact email)
    cases = [
        ("T10000001-1", "old@x.example", "t10000001.1", "ana@x.example"),
        ("T22000022-2", "beto@x.example", "T22000023-2", "Beto@x.example"),
        ("T33300333-3", "carla@x.example", "T3330033-3", "calra@x.example"),
        ("T44440444-4", "older@x.example", "T44404444-4", "dora@x.example"),
        ("T55555555-5", "eva@x.example", None, "eva@x.example"),
        ("T123-4", "short@x.example", "T129-4", "short@x.example"),
        (long_id, "oldest@x.example", f"{long_id}4", "long@x.example"),
        ("T876-5", "hugo@x.example", "T877-5", "stranger@x.example"),
        ("T99999999-9", "family@x.example", "T60606060-6", "family@x.example"),
    ]
    valid_contact = {"is_active": "Y", "is_default": "Y", "contact_type": "03"}
    tables = warehouse(
        spark,
        *(
            make_customer(n, case[1], tax_id=case[0], is_active="N")
            for n, case in enumerate(cases)
        ),
        contacts=[
            {**valid_contact, "partner_tax_id": case[2], "email": case[3]}
            for case in cases
        ],
        typed_contacts=[
            {**valid_contact, "partner_id": 0, "email": "a.form@x.example"}
        ],
        typed_relations=[{"holder_tax_id": "T5555555-5", "related_tax_id": None}],
    )
    linked_df = link_records(tables, RUN.rules, forms=True).filter("partner_id IS NULL")
    assert rows(
        linked_df, "source", "person_id", "matched_by", "mailbox"
    ) == to_multiset(
        ("contact", 0, "tax_id", "ana@x.example"),
        ("contact", 1, "near_tax_id_and_mailbox", "beto@x.example"),
        ("contact", 2, "near_tax_id_and_near_mailbox", "calra@x.example"),
        ("contact", 3, "near_tax_id", "dora@x.example"),
        ("contact", 4, "mailbox", "eva@x.example"),
        ("contact", 5, "near_tax_id_and_mailbox", "short@x.example"),
        ("contact", 6, "near_tax_id", "long@x.example"),
        *[("contact", None, None, None)] * 2,
        ("relation_form", 4, "near_tax_id", "eva@x.example"),
    )


def test_fuzzy_matching_with_shared_mailboxes_stays_within_shuffle_budget(spark):
    rng, customers, forms = random.Random(3), [], []
    for i, digits in enumerate(rng.sample(range(10**10, 10**11), 2000)):
        email = f"the.shared.mailbox.of.the.family.with.number.{i // 2}@x.example"
        customers.append(make_customer(i, email, tax_id=f"T{digits}"))
        forms.append({"partner_tax_id": f"T{digits}K", "email": email[1:]})
    tables = warehouse(spark, *customers, typed_contacts=forms)

    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        linked_df = link_records(tables, RUN.rules, forms=True).filter(
            "source = 'contact_form'"
        )
        links = rows(linked_df, "person_id", "matched_by")
    assert links == to_multiset(
        *((i, "near_tax_id_and_near_mailbox") for i in range(2000))
    )
    assert 0 < (get_shuffle_write_bytes(spark) - bytes_before) / len(customers) < 2500


def test_returns_one_row_per_distinct_record(spark, messy_folder, as_if_large):
    sql = """
        SELECT 'partner', id, tax_id, NULL FROM partners
        UNION SELECT 'contact', partner_id, partner_tax_id, email FROM contacts
        UNION SELECT 'relation', NULL, tax_id, NULL
        FROM (SELECT unnest([holder_tax_id, related_tax_id]) AS tax_id FROM partner_relations)
        WHERE tax_id IS NOT NULL
    """
    linked_df = link_records(open_tables(spark, messy_folder), RUN.rules)
    with connect_duckdb(messy_folder) as connection:
        expected = dict.fromkeys(connection.sql(sql).fetchall(), 1)
    assert rows(linked_df, "source", "partner_id", "tax_id", "email") == expected


def test_mistyped_holdout_contacts_are_linked_with_high_precision_and_recall(
    spark, medium_folder
):
    sql = """
        SELECT DISTINCT id, tax_id, email FROM contacts JOIN partners ON id = partner_id
        WHERE regexp_full_match(tax_id, 'T[0-9]+-.') AND contains(email, '@') ORDER BY ALL
    """
    with connect_duckdb(medium_folder) as connection:
        ground_truth = connection.sql(sql).fetchall()
    rng, noisy_contacts = random.Random(5), []
    for partner_id, tax_id, email in rng.sample(ground_truth, 600):
        pos = rng.randrange(1, 9)
        typo = rng.choice(["", "7", tax_id[pos] * 2])
        noisy_tax_id = rng.choice(
            [tax_id[:pos] + typo + tax_id[pos + 1 :], tax_id.lower(), None]
        )
        if noisy_tax_id and rng.random() < 0.3:
            email = email[1:]
        # Negate the ID so it matches no partner but still encodes the expected match.
        contact = {
            "partner_id": -partner_id,
            "partner_tax_id": noisy_tax_id,
            "email": email.upper(),
        }
        noisy_contacts.append(contact)

    tables = open_tables(spark, medium_folder)
    contacts_df = tables["contacts"].unionByName(
        table(spark, "contacts", *noisy_contacts)
    )
    links = link_records(tables.replacing(contacts=contacts_df), RUN.rules).collect()

    person_by_partner = {
        row.partner_id: row.person_id for row in links if row.source == "partner"
    }
    matches = [
        row for row in links if (row.partner_id or 0) < 0 and row.person_id is not None
    ]
    n_correct = sum(
        row.person_id == person_by_partner[-row.partner_id] for row in matches
    )
    assert n_correct / len(matches) > 0.99
    assert n_correct / len(noisy_contacts) > 0.9
