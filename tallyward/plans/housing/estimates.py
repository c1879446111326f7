"""Weighted estimates of the doubled-up population and student-to-population multipliers.

Each survey year is a separate sample. Unless documented otherwise, a single unclassified person
makes their group's estimate null, so missing data is never mistaken for a low estimate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import divide, finite_or_null, strip_pattern, sum_or_zero
from tallyward.operators.aggregates import (
    group_sum,
    deduplicate_by_key,
    with_total_rows,
)
from tallyward.operators.estimation import (
    SurveyDesign,
    moment_rollup_aggregates,
    ratio_estimate,
    replicate_estimate,
    survey_design,
    survey_domain,
    survey_moments,
    survey_ratio,
    survey_total,
    total_estimate,
)
from tallyward.operators.reshape import pivot_longer
from tallyward.operators.shares import with_group_summary
from tallyward.plans.housing.classification import (
    CATEGORY_FLAGS,
    SCHOOL_AGES,
    classify_for_estimates,
    demographic_groups,
    is_poor,
    overcrowding,
)
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.sources.tables import REPLICATE_WEIGHTS

# Z-score that converts a standard error to a 90 percent margin of error.
MARGIN_90 = 1.645
SWEEP_THRESHOLDS = (50, 100, 125, 150, 200)

# County code used when a person's county is suppressed.
UNIDENTIFIED_COUNTY = 0


def person_design(persons: DataFrame) -> SurveyDesign:
    """Build a survey design from the person weights and any available replicate weights."""
    replicate_cols = [name for name in REPLICATE_WEIGHTS if name in persons.columns]
    return survey_design(persons, "perwt", ["survey_year"], replicate_cols)


def classified_design(
    persons: DataFrame, settings: Settings = DEFAULTS
) -> SurveyDesign:
    """Build the person-level survey design with the doubled-up classification applied."""
    return person_design(persons).transform(
        lambda df: classify_for_estimates(df, settings)
    )


def short_county_name() -> Column:
    return strip_pattern("county_name", " County").alias("county")


def label_geography(
    df: DataFrame,
    counties: DataFrame,
    keep_unmatched: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the short ``county`` name by looking up ``countyfip`` in the gazetteer.

    If several states share a county code, the state configured in ``settings`` takes precedence.
    """
    in_state = F.col("state_name").eqNullSafe(settings.state_name).alias("is_own")
    lookup = counties.select("countyfip", short_county_name(), in_state)
    lookup = deduplicate_by_key(lookup, ["countyfip"], ["is_own", "county"]).drop(
        "is_own"
    )
    return df.join(lookup, "countyfip", "left" if keep_unmatched else "inner")


def _doubled_up_student() -> Column:
    return F.col("doubledup") * F.col("student_aged")


def county_moments(
    design: SurveyDesign, county: Sequence[str] = ("countyfip",)
) -> DataFrame:
    """Compute the moments by year, county and race used for the counts and both multipliers.

    The design must contain complete samples, because the sample size ``n`` is the sum of the group
    sizes.
    """
    keys = ["survey_year", *county, "race_comb"]
    moments = survey_moments(
        design.rows, keys, design.weight, "doubledup", _doubled_up_student()
    )
    sample_sizes = {"n": F.sum("sample_size")}
    return with_group_summary(moments, ["survey_year"], sample_sizes, small_groups=True)


def doubled_up_counts(
    moments: DataFrame, counties: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate doubled-up totals by year, county and race, with statewide rollup rows.

    County rows require a county name and a nonzero total. State rows include all persons and are
    labelled with the state name.
    """
    keys = ["survey_year", "n", "race_comb"]
    rollup = with_total_rows(
        moments, keys, {"countyfip": None}, moment_rollup_aggregates(moments)
    )
    return (
        label_geography(
            rollup.withColumns(total_estimate("total")), counties, True, settings
        )
        .transform(reportable_rows, F.lit(settings.state_name))
        .select("survey_year", "countyfip", "county", "race_comb", "total", "total_se")
    )


def reportable_rows(totals: DataFrame, state_name: Column) -> DataFrame:
    """Keep state rows, labelled ``state_name``, and named counties with a nonzero ``total``."""
    is_statewide = F.col("countyfip").isNull()
    has_county_name = (F.col("countyfip") != UNIDENTIFIED_COUNTY) & F.col(
        "county"
    ).isNotNull()
    filtered = totals.filter(is_statewide | (has_county_name & (F.col("total") != 0)))
    return filtered.withColumn(
        "county", F.when(is_statewide, state_name).otherwise(F.col("county"))
    )


def student_multipliers(moments: DataFrame) -> DataFrame:
    """Estimate doubled-up persons per doubled-up school-age child, by year and race."""
    statewide = moments.groupBy("survey_year", "n", "race_comb").agg(
        *moment_rollup_aggregates(moments)
    )
    return statewide.withColumns(ratio_estimate("mult")).select(
        "survey_year", "race_comb", "mult", "mult_se"
    )


def county_multipliers(moments: DataFrame) -> DataFrame:
    """Estimate multipliers for each identified county, preserving infinite and undefined values."""
    identified = moments.filter(F.col("countyfip") != UNIDENTIFIED_COUNTY)
    return identified.withColumns(ratio_estimate("mult")).select(
        "survey_year", "countyfip", "race_comb", "mult", "mult_se"
    )


def replicate_totals(design: SurveyDesign) -> DataFrame:
    """Estimate doubled-up totals by year, county and race, with replicate and linearized SEs."""
    totals = replicate_estimate(design, ["countyfip", "race_comb"], "doubledup")
    return totals.withColumnRenamed("estimate", "total").drop("empty_replicates")


def replicate_multipliers(design: SurveyDesign) -> DataFrame:
    """Estimate student multipliers with standard errors from the replicate weights."""
    ratios = replicate_estimate(
        design, ["race_comb"], "doubledup", _doubled_up_student()
    )
    return ratios.withColumnRenamed("estimate", "mult").drop("linear_se")


def household_design_effects(
    persons: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate doubled-up totals by year and race, with person-level and household-clustered SEs.

    The published standard errors assume persons are independent, but whole households are sampled
    and families double up together. ``design_effect`` is the resulting variance inflation.
    """
    design = classified_design(persons, settings)
    keys = ["survey_year", "race_comb"]
    households = survey_moments(
        design.rows, [*keys, "serial"], design.weight, "doubledup"
    )
    sum_squares = F.expr("sum(double(sum_z) * sum_z) AS household_squares")
    sample_sizes = persons.groupBy("survey_year").agg(
        F.countDistinct("serial").alias("households")
    )
    return (
        design.with_sizes(
            households.groupBy(*keys).agg(
                *moment_rollup_aggregates(households), sum_squares
            )
        )
        .withColumns(total_estimate("total"))
        .join(sample_sizes, "survey_year")
        # Reapply the estimator with households as the sampling unit.
        .withColumns({"n": F.col("households"), "sum_zz": F.col("household_squares")})
        .withColumns(total_estimate("household"))
        .select(*keys, "total", F.col("total_se").alias("person_se"), "household_se")
        .withColumn("design_effect", F.try_divide("household_se", "person_se") ** 2)
    )


def weighted_population_totals(design: SurveyDesign) -> DataFrame:
    """Estimate yearly population by race and age group, with "All" totals over either or both."""
    age_group = F.when(F.col("student_aged") == 1, "school_age").otherwise("other_age")
    keys = ["survey_year", "race_comb", age_group.alias("age_group")]
    moments = design.with_sizes(
        survey_moments(demographic_groups(design.rows), keys, design.weight, F.lit(1))
    )
    total_labels = {"race_comb": "All", "age_group": "All"}
    return (
        with_total_rows(
            moments,
            ["survey_year", "n"],
            total_labels,
            moment_rollup_aggregates(moments),
        )
        .withColumns(total_estimate("total"))
        .select("survey_year", *total_labels, "sample_size", "total", "total_se")
    )


def overcrowding_rate(design: SurveyDesign) -> DataFrame:
    """Estimate the share of household members living in overcrowded homes per survey area."""
    members = survey_domain(design, "bedrooms > 0").transform(overcrowding)
    rates = survey_ratio(
        members,
        ["statefip", "puma"],
        F.col("overcrowded").cast("int"),
        F.lit(1),
        "rate",
    )
    return rates.withColumn("rate", finite_or_null("rate"))


def doubled_up_children(
    design: SurveyDesign, counties: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate doubled-up school-age children by county, treating nulls as not doubled up."""
    children = survey_domain(design, F.col("age").between(*SCHOOL_AGES))
    totals = survey_total(children, ["countyfip"], "doubledup", skip_nulls=True)
    return label_geography(
        totals, counties, keep_unmatched=True, settings=settings
    ).select(
        "survey_year",
        "countyfip",
        "county",
        "sample_size",
        "unknown_count",
        "total",
        "total_se",
        (MARGIN_90 * F.col("total_se")).alias("margin_90"),
    )


def doubled_up_by_category(design: SurveyDesign) -> DataFrame:
    """Estimate category totals by year and race, with the total weight of unclassified persons."""

    def unpivot_categories(persons: DataFrame) -> DataFrame:
        flags = persons.select(
            "survey_year", "race_comb", design.weight, *CATEGORY_FLAGS
        )
        return pivot_longer(
            flags, *CATEGORY_FLAGS, names_to="category", values_to="flag"
        )

    unknown_weight = sum_or_zero(F.when(F.col("flag").isNull(), F.col(design.weight)))
    totals = survey_total(
        design.transform(unpivot_categories),
        ["race_comb", "category"],
        "flag",
        skip_nulls=True,
        also=[unknown_weight.alias("unknown_weight")],
    )
    keys = ["survey_year", "race_comb"]
    share = F.try_divide("total", F.sum("total").over(Window.partitionBy(*keys))).alias(
        "share"
    )
    return totals.select(
        *keys, "category", "total", "total_se", "unknown_weight", share
    )


def doubled_up_households(classified: DataFrame) -> DataFrame:
    """Estimate total households and those with a doubled-up member by year, county and tenure.

    Household attributes come from the head's record. Group quarters and households without a head
    are excluded. ``undetermined`` households have no confirmed doubled-up member but at least one
    unclassified member.
    """
    keys = ["survey_year", "countyfip", "ownershp"]
    households = classified.groupBy("serial").agg(
        *[
            F.expr(f"max(IF(pernum = 1, {name}, NULL)) AS {name}")
            for name in (*keys, "hhwt")
        ],
        F.expr("any(doubledup <=> 1) AS hosts"),
        F.expr("any(doubledup <=> 1 AND student_aged = 1) AS hosts_child"),
        F.expr("any(doubledup IS NULL) AS has_unknown"),
    )
    return (
        households.filter("ownershp != 0")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS sample_size"),
            F.expr("sum(hhwt) AS households"),
            F.expr("sum(IF(hosts, hhwt, 0)) AS hosting"),
            F.expr("sum(IF(hosts_child, hhwt, 0)) AS hosting_children"),
            F.expr("sum(IF(has_unknown AND NOT hosts, hhwt, 0)) AS undetermined"),
        )
    )


def poverty_threshold_sweep(
    classified: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute doubled-up totals and multipliers by year, race and poverty threshold in one pass."""
    weight = (is_poor("threshold") & F.col("in_category")).cast("bigint") * F.col(
        "perwt"
    )
    exploded = classified.withColumn("threshold", F.explode(F.lit(list(thresholds))))
    totals = group_sum(
        exploded,
        ["survey_year", "race_comb", "threshold"],
        {"total": weight, "school_age_total": weight * F.col("student_aged")},
    )
    return totals.withColumn("mult", divide("total", "school_age_total"))
