"""Entry points for the housing analyses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.distributions import weighted_quantiles
from tallyward.operators.estimation import SurveyDesign
from tallyward.plans.housing import classification, estimates, links, models
from tallyward.plans.outputs import Outputs
from tallyward.plans.reports import counts
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.runtime import checkpoint, run_concurrently, create_small_dataframe
from tallyward.sources.tables import REPLICATE_WEIGHTS, read_table, read_tables

log = logging.getLogger(__name__)


def household_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each person's household head and parent attributes against those relatives' rows."""
    return links.household_link_check(read_table(spark, data_dir, "persons"))


def area_median_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the household-weighted median rent of standard two-bedroom homes per survey area."""
    return classification.area_median_rent(read_table(spark, data_dir, "persons"))


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household-weighted rent quartiles per year, county and bedroom count.

    Rents are whole dollars, so each group's weighted rent histogram is as compact and mergeable as
    a quantile sketch. The rank error is therefore 0.
    """
    renters = read_table(spark, data_dir, "persons").filter(
        "pernum = 1 AND ownershp = 2"
    )
    group_cols = ["survey_year", "countyfip", "bedrooms"]
    quartiles = {"rent_p25": 0.25, "rent_p50": 0.5, "rent_p75": 0.75}
    rents = weighted_quantiles(
        renters, group_cols, "rentgrs", "hhwt", quartiles, many_values=False
    )
    return rents.select(
        *group_cols, F.col("total_weight").alias("households"), *quartiles
    )


def adjusted_poverty(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Adjust each person's and household head's poverty ratio for local rents and tenure."""
    persons = read_table(spark, data_dir, "persons")
    rents = classification.rent_lookup(persons)
    adjusted = classification.adjusted_poverty(persons, rents, settings)
    return adjusted.select("person_id", "adjustment", "poverty_adj", "poverty_head_adj")


def doubled_up_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each person for overcrowding and the seven doubled-up relationship categories."""
    flagged = classification.doubled_up_categories(
        read_table(spark, data_dir, "persons")
    )
    flag_cols = [
        F.col(name).cast("int") for name in ("overcrowded", *classification.CATEGORIES)
    ]
    return flagged.select("person_id", *flag_cols)


def classify_doubled_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each person's doubled-up status, reason flags, race group and school-age flag."""
    person_cols = ["person_id", "survey_year", "race_comb", "student_aged"]
    flag_cols = ["poor", *classification.CATEGORY_FLAGS, "doubledup"]
    persons = read_table(spark, data_dir, "persons").drop(*REPLICATE_WEIGHTS)
    return classification.classify_doubled_up(persons, settings).select(
        *person_cols, *flag_cols
    )


def weighted_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weighted population by race and school age, with totals and standard errors."""
    design = estimates.person_design(read_table(spark, data_dir, "persons"))
    return estimates.weighted_population_totals(design)


def overcrowding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of people in homes with over two persons per bedroom, by survey area."""
    design = estimates.person_design(read_table(spark, data_dir, "persons"))
    return estimates.overcrowding_rate(design)


def smoothed_county_multipliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Smooth county multipliers by shrinking them towards the pooled estimate for each race."""
    moments = estimates.county_moments(
        _load_classified_design(spark, data_dir, settings)
    )
    return models.smoothed_county_multipliers(estimates.county_multipliers(moments))


def replicate_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate doubled-up totals with both replicate-weight and linearised standard errors."""
    return estimates.replicate_totals(
        _load_classified_design(spark, data_dir, settings)
    )


def replicate_multipliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate student multipliers with replicate-weight standard errors."""
    return estimates.replicate_multipliers(
        _load_classified_design(spark, data_dir, settings)
    )


def household_design_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the design effects of household clustering on doubled-up totals."""
    return estimates.household_design_effects(
        read_table(spark, data_dir, "persons"), settings
    )


def doubled_up_children(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate doubled-up school-age children per county, with 90 percent margins of error."""
    counties = read_table(spark, data_dir, "counties")
    return estimates.doubled_up_children(
        _load_classified_design(spark, data_dir, settings), counties, settings
    )


def doubled_up_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the doubled-up population by race and household relationship category."""
    return estimates.doubled_up_by_category(
        _load_classified_design(spark, data_dir, settings)
    )


def doubled_up_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of households with a doubled-up member, by county and tenure."""
    return estimates.doubled_up_households(
        _load_classified_design(spark, data_dir, settings).rows
    )


def poverty_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute doubled-up totals and student multipliers across a range of poverty thresholds."""
    return estimates.poverty_threshold_sweep(
        _load_classified_design(spark, data_dir, settings).rows
    )


def doubled_up_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the doubled-up probability per covariate profile and save the model coefficients."""
    predictions, coefficients = models.doubled_up_propensity(
        _load_classified_design(spark, data_dir, settings).rows
    )
    Outputs(spark, output_dir).replace("models/doubled_up_propensity", coefficients)
    return predictions


def _load_classified_design(
    spark: SparkSession, data_dir: str, settings: Settings
) -> SurveyDesign:
    return estimates.classified_design(read_table(spark, data_dir, "persons"), settings)


def _load_homeless_counts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    pages = counts.read_county_pages(
        read_table(spark, data_dir, "report_pages"), settings
    )
    return counts.compute_homeless_counts(pages, settings)


def _load_estimate_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> list[DataFrame]:
    """Load the county moments, homeless student counts and county gazetteer concurrently."""

    def load_county_moments() -> DataFrame:
        # Each survey year is a separate sample, so only the configured year needs to be read.
        persons = read_table(spark, data_dir, "persons")
        sample = persons.filter(F.col("survey_year") == settings.survey_year)
        return checkpoint(
            estimates.county_moments(estimates.classified_design(sample, settings))
        )

    return run_concurrently(
        spark,
        load_county_moments,
        lambda: checkpoint(_load_homeless_counts(spark, data_dir, settings)),
        lambda: read_table(spark, data_dir, "counties"),
    )
