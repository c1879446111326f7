"""Validate the relatives' attributes that an extract denormalizes onto each person record.

The classification relies on these values. This check catches extracts that were subset by person
instead of by household, or joined on the wrong key, before they bias an estimate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each relative to a SQL expression for their person number and the attributes copied from
# them. Copied columns are suffixed with the relative, e.g. age_mom for the mother's age.
RELATIVE_LINKS = {
    "head": ("1", ("poverty", "momloc", "poploc", "sploc", "nchild")),
    "mom": ("momloc", ("age", "related")),
    "pop": ("poploc", ("age", "related")),
}


def household_link_check(persons: DataFrame) -> DataFrame:
    """Count links to relatives and their integrity violations by year and relative type.

    ``absent`` counts links whose relative has no row. Among the rest, ``incomplete`` counts those
    with a null copied value and ``mismatched`` those with a value that differs from the relative's
    record. Group quarters have no relatives and are excluded.
    """
    link_structs, map_entries = [], []
    for relative, (pernum_expr, attributes) in RELATIVE_LINKS.items():
        copied_cols = ", ".join(f"{name}_{relative}" for name in attributes)
        link_structs.append(
            f"('{relative}' AS relative, {pernum_expr} AS pernum, array({copied_cols}) AS copied)"
        )
        map_entries.append(f"'{relative}', array({', '.join(attributes)})")
    links = (
        persons.filter("ownershp != 0")
        .selectExpr(
            "survey_year", "serial", f"inline(array({', '.join(link_structs)}))"
        )
        .filter("pernum > 0")
    )
    members = persons.selectExpr(
        "serial", "pernum", f"map({', '.join(map_entries)}) AS own"
    )
    mismatches = F.zip_with(
        "copied", F.expr("own[relative]"), lambda copied, actual: copied != actual
    )
    is_matched = F.col("own").isNotNull()
    # Force a sort-merge join: the planner underestimates the size of a narrow projection of a wide
    # table and could otherwise broadcast it.
    return (
        links.join(members.hint("merge"), ["serial", "pernum"], "left")
        .groupBy("survey_year", "relative")
        .agg(
            F.count("*").alias("links"),
            F.count_if(~is_matched).alias("absent"),
            F.count_if(is_matched & F.exists("copied", F.isnull)).alias("incomplete"),
            F.count_if(F.array_contains(mismatches, True)).alias("mismatched"),
        )
    )
