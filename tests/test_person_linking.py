"""Tests for customer record linkage. All names and contact details are synthetic."""

import random
from itertools import combinations

from martwright.plans.dining import queries
from martwright.plans.dining.people import link_people
from tests import samples
from tests.support import rows


def get_linked_record_groups(spark, visits, calls=()):
    """Return one set of linked (name, phone, email) records per person."""
    visit_columns = ("customer_name", "customer_phone", "customer_email")
    call_columns = ("cust_name", "cust_phone", "cust_email")
    linked_df = link_people(
        samples.make_input_df(
            spark,
            "raw_visits",
            [dict(zip(visit_columns, r, strict=True)) for r in visits],
        ),
        samples.make_input_df(
            spark,
            "new_visit_calls",
            [dict(zip(call_columns, r, strict=True)) for r in calls],
        ),
    )
    groups = {}
    for person_id, *record in rows(linked_df, "person_id", *call_columns):
        groups.setdefault(person_id, set()).add(tuple(record))
    return list(groups.values())


def test_links_person_across_spellings_contacts_and_sources(spark):
    visits = [
        ("Marta Velsen", "555-0100", "marta@example.com"),
        ("VELSEN, Märta", "(555) 0100", "new@example.com"),
        ('Marta Vlesen "sits by the window"', "555-0199", " NEW@example.com"),
        ("n/a", "555-0199", None),
    ]
    calls = [("Marta Velsenn", "5550199", None)]
    assert get_linked_record_groups(
        spark, visits, [("Marta Velsen", "555-0199", None), *calls]
    ) == [{*visits, *calls, ("Marta Velsen", "555-0199", None)}]


def test_shared_contact_or_name_alone_does_not_link_records(spark):
    records = [
        ("Marta Velsen", "555-0100", "home@example.com"),
        ("Jan Velsen", "555-0100", "home@example.com"),
        ("Jon Velsen", "555-0100", "home@example.com"),
        (None, "555-0100", "home@example.com"),
        ("Marta Velsen", "555-0777", None),
        ("Marta Velsen", None, None),
    ]
    assert get_linked_record_groups(spark, records) == [{record} for record in records]


def test_household_members_with_similar_or_annotated_names_are_not_linked(spark):
    records = [
        ("Maria Lopez", "555-0101", "maria@example.com"),
        ("Mario Lopez", "555-0101", "mario@example.com"),
        ("Daniel Kim", "555-0102", "daniel@example.com"),
        ("Daniela Kim", "555-0102", "daniela@example.com"),
        ('Robert "Bob" Smith', "555-0103", None),
        ("Robert (Rob) Jones", "555-0103", None),
        ("Robert\nMiller", "555-0103", None),
        ("Ann Lee", "555-0104", None),
        ("(Mr) Tom Lee", "555-0104", None),
    ]
    ambiguous = ("Marioa Lopez", "555-0101", None)
    duplicate = ('"Tom Lee"', "555-0104", None)
    groups = get_linked_record_groups(spark, [*records, ambiguous, duplicate])
    assert [group - {ambiguous, duplicate} for group in groups] == [
        {record} for record in records
    ]
    assert duplicate in groups[-1]


def test_linkage_is_precise_for_similar_given_names(spark):
    rng, true_groups = random.Random(9), []
    name_pairs = "Maria Mario, Daniel Daniela, Paul Paula, Julia Julian, Louis Louise, Carla Carlo"
    for household in range(240):
        surname = "".join(rng.choices("bdglmnrst", k=3)) + rng.choice(
            ["son", "ez", "ini"]
        )
        for given_name in rng.choice(name_pairs.split(", ")).split():
            name = f"{given_name} {surname}"
            phone = f"555-3{household:03}"
            email = rng.choice([None, f"{len(true_groups)}@example.com"])
            typo = f"{given_name} {surname[:2]}{rng.choice('xyzqw')}{surname[3:]}"
            true_groups.append(
                {(name, phone, email), (rng.choice([typo, name.upper()]), phone, None)}
            )
    predicted_groups = get_linked_record_groups(
        spark, [record for group in true_groups for record in group]
    )
    assert sum(group in true_groups for group in predicted_groups) >= 0.99 * max(
        len(predicted_groups), len(true_groups)
    )


def test_linkage_has_high_pairwise_precision_and_recall(spark):
    rng = random.Random(8)

    def make_word():
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(4)
        )

    def add_typo(name):
        position = rng.choice(
            [index for index, letter in enumerate(name) if letter != " "]
        )
        return (
            name[:position]
            + rng.choice(["", "x", name[position] * 2])
            + name[position + 1 :]
        )

    true_groups = []
    for household in range(150):
        surname = make_word()
        phone = "555-0000" if household % 3 == 0 else f"555-1{household:03}"
        for _ in range(rng.randint(1, 4)):
            name, email = f"{make_word()} {surname}", f"{make_word()}@example.com"
            variants = [
                (add_typo(name), phone, None),
                (name.upper(), f"555-2{len(true_groups):03}", email),
                (name, phone, f"{make_word()}@example.com"),
            ]
            true_groups.append(
                {(name, phone, email), *rng.sample(variants, rng.randint(0, 3))}
            )

    def get_pairs(groups):
        return {frozenset(pair) for group in groups for pair in combinations(group, 2)}

    predicted_pairs = get_pairs(
        get_linked_record_groups(
            spark, [record for group in true_groups for record in group]
        )
    )
    true_positives = predicted_pairs & get_pairs(true_groups)
    assert len(true_positives) >= 0.99 * max(
        len(predicted_pairs), len(get_pairs(true_groups))
    )


def test_each_record_has_one_person_id_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir
):
    links = rows(
        queries.link_similar_customers(spark, awkward_dir), "record_id", "person_id"
    )
    assert [record_id for record_id, _ in links] == list(range(1, len(links) + 1))
    assert all(dict(links)[person_id] == person_id for _, person_id in links)
    assert queries.link_similar_customers(spark, empty_dir).isEmpty()
