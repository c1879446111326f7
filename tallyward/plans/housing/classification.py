"""Classify persons as *doubled up*: poor and living in a household they would not normally share.

Flags use three-valued logic, so a rule that cannot be evaluated returns null rather than false.
The first scan computes each area's rent from the household heads of standard rental units, and the
second joins the rents to persons. The rent lookup is broadcast for up to a million areas. Above
that, the join shuffles persons; for estimates, only those whose status can depend on the rent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import (
    case_when,
    convert,
    decode_levels,
    if_else,
    padded_key,
    round_half_even,
)
from tallyward.operators.columns import derive_columns, filter_rows
from tallyward.operators.distributions import weighted_median
from tallyward.operators.joins import join_left
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint_measured,
    apply_join_hint,
)

AREA = ("survey_year", "statefip", "puma")

# Selects household heads of two-bedroom rentals with a complete kitchen and plumbing. The bedrooms
# code is the number of bedrooms plus one.
STANDARD_RENTAL = {
    "pernum": 1,
    "ownershp": 2,
    "bedrooms": 3,
    "kitchen": 4,
    "plumbing": 20,
}

# The (housing, non-housing) shares of the poverty line by tenure. Mortgage codes 3 and 4 count as
# mortgaged regardless of the ownership code.
BUDGET_SHARES = {
    "ownershp = 1 AND mortgage = 1": (0.402, 0.598),
    "(ownershp = 1 AND mortgage = 2) OR mortgage IN (3, 4)": (0.504, 0.496),
    "ownershp = 2 AND mortgage = 0": (0.514, 0.486),
}

# Race codes for each non-Hispanic group; any other code maps to "Other".
RACE_CODES = {
    "White": (1,),
    "Black": (2,),
    "AIAN": (3,),
    "AAPI": (4, 5, 6),
    "Two or More": (8, 9),
}
RACE_GROUPS = ("Latino", *RACE_CODES, "Other")
SCHOOL_AGES = (5, 17)

# Relationship to the household head: child or child-in-law; parent, sibling or other relative.
_CHILD = "relate IN (3, 4)"
_RELATIVE = "relate IN (5, 6, 7, 8, 10)"

# Conventional living arrangements, which are exempt from the doubled-up classification.
_SIBLING_IN_CARE_OR_HOUSEMATE = """
    relate = 7 AND momloc = 0 AND poploc = 0 AND (age < 18 OR (
        sploc = 0 AND nchild = 0
        AND momloc_head = 0 AND poploc_head = 0 AND sploc_head = 0 AND nchild_head = 0))"""
_CHILD_OF_HEADS_PARTNER = """
    (related_mom <=> 1114 OR related_pop <=> 1114) AND (age < 18 OR NOT overcrowded)"""
_GRANDCHILD_IN_CARE = (
    "gcrespon_head = 2 AND age < 18",
    "sftype = 4 AND age_mom < 18",
    "sftype = 3 AND age_pop < 18",
)


def _short_circuit_or(first: str, *rest: str) -> str:
    """Build a SQL OR that stops at the first null condition, even if a later one is true."""
    return (
        f"IF(({first}) IS FALSE, {_short_circuit_or(*rest)}, {first})"
        if rest
        else first
    )


# The seven relationship categories that can qualify as doubled up, in flag order (du1 to du7).
CATEGORIES = {
    "middle_generation": f"{_CHILD} AND sftype IN (3, 4) AND age >= 18",
    "younger_relative": f"{_RELATIVE} AND age < 65",
    "grandchild": f"relate = 9 AND NOT {_short_circuit_or(*_GRANDCHILD_IN_CARE)}",
    "married_child": f"{_CHILD} AND sftype IN (1, 2)",
    "non_relative": f"related = 1260 AND NOT ({_CHILD_OF_HEADS_PARTNER})",
    "single_adult_child": f"{_CHILD} AND sftype = 0 AND age >= 18 AND overcrowded",
    "older_relative": f"{_RELATIVE} AND age >= 65 AND overcrowded",
}
CATEGORY_FLAGS = {
    f"du{number}": name for number, name in enumerate(CATEGORIES, start=1)
}


def area_median_rent(persons: DataFrame) -> DataFrame:
    """Compute the household-weighted median rent ``amgr`` of standard rentals per survey area."""
    rentals = filter_rows(persons, **STANDARD_RENTAL)
    return weighted_median(rentals, AREA, "rentgrs", "hhwt", many_values=False).select(
        *AREA,
        padded_key({"statefip": 2, "puma": 5}).alias("geoid"),
        F.col("row_count").alias("households"),
        F.col("median").alias("amgr"),
    )


def rent_lookup(persons: DataFrame) -> DataFrame:
    """Eagerly compute the area rent lookup, with a broadcast hint if it is small enough."""
    return broadcast_if_small(area_median_rent(persons).select(*AREA, "amgr"))


def adjusted_poverty(
    persons: DataFrame, rents: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``poverty_adj`` and ``poverty_head_adj``, poverty ratios adjusted for local housing cost.

    The housing share of the poverty line is scaled by the ratio of area rent to national rent. All
    results are null if either rent is missing or the tenure codes are inconsistent.
    """
    rent_level = F.try_divide(
        "amgr", decode_levels("survey_year", settings.national_rents)
    )
    adjustment = case_when(
        [
            (F.expr(tenure), F.expr(f"{housing_share}D * rent_level + {other_share}D"))
            for tenure, (housing_share, other_share) in BUDGET_SHARES.items()
        ]
    )
    factor = F.try_divide(F.lit(1.0), "adjustment")
    return derive_columns(
        join_left(persons, rents.select(*AREA, "amgr"), AREA),
        {"rent_level": rent_level},
        {"adjustment": adjustment},
        {
            f"{ratio}_adj": convert(round_half_even(F.col(ratio) * factor), "bigint")
            for ratio in ("poverty", "poverty_head")
        },
        consume=["amgr", "rent_level"],
    )


def is_poor(threshold: int | str) -> Column:
    """Test whether both adjusted poverty ratios are at most ``threshold`` (a value or column)."""
    return F.expr(f"poverty_adj <= {threshold} AND poverty_head_adj <= {threshold}")


def overcrowding(persons: DataFrame) -> DataFrame:
    """Add the ``overcrowded`` flag for households with more than two persons per bedroom."""
    return persons.withColumn("overcrowded", F.expr("numprec / 2 > bedrooms - 1D"))


def doubled_up_categories(persons: DataFrame) -> DataFrame:
    """Add ``overcrowded`` and one flag per relationship in ``CATEGORIES``, applying exemptions."""
    flags = {name: F.expr(rule) for name, rule in CATEGORIES.items()}
    flags["younger_relative"] = if_else(
        F.col("exempt_sibling"), False, flags["younger_relative"]
    )
    exemptions = {"exempt_sibling": F.expr(_SIBLING_IN_CARE_OR_HOUSEMATE)}
    return derive_columns(overcrowding(persons), exemptions, flags, consume=exemptions)


def demographic_groups(persons: DataFrame) -> DataFrame:
    """Add ``race_comb`` (Hispanic origin takes precedence over race) and ``student_aged``."""
    race_cases = [
        (F.col("race").isin(*codes), group) for group, codes in RACE_CODES.items()
    ]
    return persons.withColumns(
        {
            "race_comb": case_when(
                [(F.col("hispan") != 0, "Latino"), *race_cases], "Other"
            ),
            "student_aged": F.col("age").between(*SCHOOL_AGES).cast("int"),
        }
    )


def classify_doubled_up(
    persons: DataFrame, settings: Settings = DEFAULTS, rents: DataFrame | None = None
) -> DataFrame:
    """Add the 0/1 flags ``poor``, ``du1`` to ``du7`` and ``doubledup``, plus intermediate columns.

    ``rents`` is computed from ``persons`` by default; streaming callers must pass a static table.
    If poverty is unknown, ``doubledup`` is 0 for a person in no category and null otherwise.
    """
    rents = rent_lookup(persons) if rents is None else rents
    flags = {
        "poor": "is_poor",
        **{
            flag: f"is_poor AND {category}" for flag, category in CATEGORY_FLAGS.items()
        },
        "doubledup": "is_poor AND in_category",
    }
    # Join the rents last. If the lookup is too large to broadcast, this shuffles a few flags
    # instead of the twenty columns they are derived from.
    return (
        demographic_groups(doubled_up_categories(persons))
        .withColumn("in_category", F.expr(" OR ".join(CATEGORIES)))
        .transform(adjusted_poverty, rents, settings)
        .withColumn("is_poor", is_poor(settings.poverty_threshold))
        .selectExpr("*", *[f"int({rule}) AS {flag}" for flag, rule in flags.items()])
        .drop("is_poor")
    )


def classify_for_estimates(
    persons: DataFrame,
    settings: Settings = DEFAULTS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run :func:`classify_doubled_up`, omitting ``poor`` so that most rows avoid a shuffle.

    Persons in no category are never doubled up regardless of rent, so their adjustment and adjusted
    ratios are always null. They bypass the join when the rent lookup is too large to broadcast.
    """
    rents = area_median_rent(persons).select(*AREA, "amgr")
    rents, metrics = checkpoint_measured(rents, rows=F.count("*"))
    lookup = apply_join_hint(rents, metrics["rows"], max_broadcast_rows)
    classified = classify_doubled_up(persons, settings, lookup)
    if metrics["rows"] > max_broadcast_rows:
        ineligible = classify_doubled_up(persons, settings, rents.limit(0)).filter(
            "NOT in_category"
        )
        classified = classified.filter("in_category IS NOT FALSE").unionByName(
            ineligible
        )
    adjusted_cols = ("adjustment", "poverty_adj", "poverty_head_adj")
    masked = {
        name: F.expr(f"IF(in_category IS FALSE, NULL, {name})")
        for name in adjusted_cols
    }
    return classified.withColumns(masked).drop("poor")
