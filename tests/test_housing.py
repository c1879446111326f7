"""Tests for housing classification rules, household link validation and query plans."""

import csv
import math
from dataclasses import replace
from pathlib import Path

import pytest

from tallyward.plans.housing import classification, estimates, queries
from tallyward.plans.housing.links import household_link_check
from tallyward.plans.settings import DEFAULTS
from tallyward.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_input_table,
    get_physical_plan,
    table,
)

# Baseline: a household head in poverty, renting an uncrowded home in an area at the national rent.
HOUSEHOLD_HEAD = {
    **dict.fromkeys(SCHEMAS["persons"], 0),
    **dict.fromkeys(["age_mom", "age_pop", "related_mom", "related_pop"]),
    **{
        "survey_year": 2021,
        "ownershp": 2,
        "bedrooms": 3,
        "numprec": 4,
        "relate": 1,
        "age": 40,
    },
}
CROWDED = {"numprec": 5}
SIBLING = {"relate": 7}
GRANDCHILD = {"relate": 9, "age": 10}
LODGER = {"relate": 12, "related": 1260}

# Each case is (overrides for HOUSEHOLD_HEAD, column to check, expected value).
RULE_CASES = [
    ({}, "doubledup", 0),
    ({"relate": 3, "sftype": 4, "age": 18}, "du1", 1),
    ({"relate": 4, "sftype": 3, "age": 17}, "du1", 0),
    ({"relate": 5, "age": 64}, "du2", 1),
    ({"relate": 5, "age": 65}, "doubledup", 0),
    ({"relate": 10, "age": 65, **CROWDED}, "du7", 1),
    ({**SIBLING}, "du2", 0),
    ({**SIBLING, "age": 17, "sploc_head": 2}, "du2", 0),
    ({**SIBLING, "age": 18, "sploc_head": 2}, "du2", 1),
    ({**SIBLING, "age": 17, "momloc": 3}, "du2", 1),
    ({**SIBLING, "nchild_head": None}, "du2", None),
    ({**SIBLING, "nchild_head": None, "age": 70}, "du2", None),
    ({**SIBLING, "nchild_head": None, "age": 70, **CROWDED}, "doubledup", 1),
    ({**SIBLING, "nchild_head": None, "nchild": 1}, "du2", 1),
    ({**GRANDCHILD}, "du3", 1),
    ({**GRANDCHILD, "gcrespon_head": 2}, "du3", 0),
    ({**GRANDCHILD, "gcrespon_head": 2, "age": 18}, "du3", 1),
    ({**GRANDCHILD, "sftype": 4, "age_mom": 17}, "du3", 0),
    ({**GRANDCHILD, "sftype": 4, "age_mom": 18}, "du3", 1),
    ({**GRANDCHILD, "sftype": 3, "age_pop": 17}, "du3", 0),
    ({**GRANDCHILD, "sftype": 3}, "du3", None),
    ({**GRANDCHILD, "gcrespon_head": None, "sftype": 4, "age_mom": 17}, "du3", None),
    ({"relate": 4, "sftype": 2, "age": 16}, "du4", 1),
    ({**LODGER}, "du5", 1),
    ({**LODGER, "related_pop": 1114}, "du5", 0),
    ({**LODGER, "related_mom": 1114, **CROWDED}, "du5", 1),
    ({**LODGER, "related_mom": 1114, "age": 17, **CROWDED}, "du5", 0),
    ({"relate": 3, "age": 18, **CROWDED}, "du6", 1),
    ({"relate": 3, "age": 18}, "du6", 0),
    ({"poverty": 125, "poverty_head": 125}, "poor", 1),
    ({"poverty": 126}, "poor", 0),
    ({"poverty_head": 126}, "poor", 0),
    ({"poverty_head": None}, "poor", None),
    ({"poverty_head": None, "poverty": 200}, "poor", 0),
    ({"puma": 404}, "doubledup", 0),
    ({"puma": 404, "relate": 5}, "doubledup", None),
    ({"puma": 2, "ownershp": 1, "mortgage": 1}, "adjustment", 1.402),
    ({"puma": 2, "ownershp": 1, "mortgage": 2}, "adjustment", 1.504),
    ({"puma": 2, "ownershp": 2, "mortgage": 4}, "adjustment", 1.504),
    ({"puma": 2, "ownershp": 2, "mortgage": 2}, "adjustment", None),
    ({"puma": 2, "poverty": 189}, "poverty_adj", 125),
    *[
        ({"age": age}, "student_aged", flag)
        for age, flag in {4: 0, 5: 1, 17: 1, 18: 0}.items()
    ],
    ({"hispan": 1, "race": 2}, "race_comb", "Latino"),
    *[
        ({"race": code}, "race_comb", group)
        for code, group in {3: "AIAN", 6: "AAPI", 7: "Other", 8: "Two or More"}.items()
    ],
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [
        {**overrides, "person_id": index}
        for index, (overrides, _, _) in enumerate(RULE_CASES)
    ]
    rents = table(
        spark,
        "survey_year int, statefip int, puma int, amgr double",
        (2021, 0, 0, 1150.0),
        (2021, 0, 2, 2300.0),
    )
    persons = create_input_table(spark, "persons", *rows, **HOUSEHOLD_HEAD)
    return sorted(classification.classify_doubled_up(persons, rents=rents).collect())


@pytest.mark.parametrize("number", range(len(RULE_CASES)))
def test_classification_rule(classified, number):
    overrides, column, expected = RULE_CASES[number]
    assert classified[number][column] == pytest.approx(expected), overrides


def test_broken_household_links_are_counted_by_type(spark):
    mother_link = {"momloc": 1, "age_mom": 40, "related_mom": 0}
    members = [
        {"pernum": 1},
        {"pernum": 2, **mother_link},
        {"pernum": 3, **mother_link, "age_mom": 41},
        {"pernum": 4, **mother_link, "related_mom": None},
        {"pernum": 5, **mother_link, "momloc": 9},
    ]
    assert_rows_equal(
        household_link_check(
            create_input_table(spark, "persons", *members, **HOUSEHOLD_HEAD)
        ),
        [(2021, "head", 5, 0, 0, 0), (2021, "mom", 4, 1, 1, 1)],
    )


def test_poverty_threshold_and_national_rents_are_configurable(spark):
    renter = {
        **classification.STANDARD_RENTAL,
        "hhwt": 1,
        "rentgrs": 900,
        "poverty": 150,
    }
    persons = create_input_table(spark, "persons", renter, **HOUSEHOLD_HEAD)
    settings = replace(DEFAULTS, poverty_threshold=150, national_rents={2021: 900})
    classified = classification.classify_doubled_up(persons, settings)
    assert_rows_equal(classified.select("poverty_adj", "poor"), [(150, 1)])


def test_plans_avoid_shuffling_persons_and_prune_replicate_weights(spark):
    input_dir = data_dir("sf0.001")
    plan = get_physical_plan(queries.classify_doubled_up(spark, input_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    moments = estimates.county_moments(
        estimates.classified_design(read_table(spark, input_dir, "persons"))
    )
    assert "repwtp" not in get_physical_plan(moments)
