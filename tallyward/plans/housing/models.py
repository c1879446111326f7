"""Weight calibration, multiplier smoothing and a doubled-up propensity model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import case_when
from tallyward.operators.calibration import RakingResult, rake_weights, shrink_estimates
from tallyward.operators.regression import fit_logistic, logistic_probability
from tallyward.plans.housing.classification import RACE_GROUPS, demographic_groups
from tallyward.plans.housing.estimates import label_geography
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.runtime import broadcast_if_small, checkpoint, create_small_dataframe

# Minimum age of each age band.
AGE_BANDS = {"under_5": 0, "5_to_17": 5, "18_to_64": 18, "65_and_up": 65}
PROPENSITY_PENALTY = 0.0005


def rake_person_weights(
    persons: DataFrame,
    counties: DataFrame,
    population: DataFrame,
    settings: Settings = DEFAULTS,
) -> RakingResult:
    """Rake one survey year's weights to the census county and race margins.

    Targets include only (county, race) pairs that have both sampled persons and a census total, so
    they are always feasible. Persons outside those pairs are excluded from the result.
    """
    sample = persons.filter(
        (F.col("survey_year") == settings.survey_year) & (F.col("perwt") > 0)
    )
    sample = label_geography(demographic_groups(sample), counties, settings=settings)
    keys = ["county", "race_comb"]
    census = population.filter("total > 0").withColumnRenamed("race", "race_comb")
    cell_totals = broadcast_if_small(census.join(sample.select(*keys).distinct(), keys))
    margins = {
        name: cell_totals.groupBy(name).agg(F.sum("total").alias("target"))
        for name in keys
    }
    result = rake_weights(sample.join(cell_totals, keys, "left_semi"), "perwt", margins)
    return replace(result, rows=result.rows.select("person_id", *keys, "raked_weight"))


def smoothed_county_multipliers(multipliers: DataFrame) -> DataFrame:
    """Stabilize county multipliers by shrinking them towards the pooled year and race estimate."""
    return (
        shrink_estimates(multipliers, ["survey_year", "race_comb"], "mult", "mult_se")
        .withColumnsRenamed({"pooled": "pooled_mult", "smoothed": "smoothed_mult"})
        .drop("mult", "mult_se")
    )


def doubled_up_propensity(
    classified: DataFrame, penalty: float = PROPENSITY_PENALTY
) -> tuple[DataFrame, DataFrame]:
    """Fit a weighted logistic regression of doubled-up status on race, age, tenure and crowding.

    Returns two DataFrames: the observed share and predicted probability for each observed feature
    combination, and the coefficients. All years are pooled and unclassified persons are excluded.
    """
    youngest_band, *older_bands = AGE_BANDS
    age_band = case_when(
        [(F.col("age") >= AGE_BANDS[band], band) for band in reversed(older_bands)],
        youngest_band,
    )
    # Skip unclassified persons in the aggregates. A filter would re-evaluate every classification
    # rule.
    weight_sql = "sum(IF(doubledup IS NULL, NULL, perwt))"
    grouped = checkpoint(
        classified.filter("perwt > 0")
        .groupBy(
            "race_comb",
            age_band.alias("age_band"),
            F.expr("int(ownershp = 2) AS renter"),
            F.expr("int(overcrowded) AS overcrowded"),
        )
        .agg(
            F.expr("count(doubledup) AS sample_size"),
            F.expr(f"sum(perwt * doubledup) / {weight_sql} AS observed_share"),
            F.expr(f"{weight_sql} AS weight"),
        )
        .filter("sample_size > 0")
    )
    indicators = {
        f"{column}={level}": (F.col(column) == level).cast("int")
        for column, levels in (("race_comb", RACE_GROUPS), ("age_band", AGE_BANDS))
        for level in levels
    }
    encoded = grouped.withColumns(indicators)
    features = [*indicators, "renter", "overcrowded"]
    coefficients = fit_logistic(encoded, features, "observed_share", "weight", penalty)
    scored = encoded.withColumn(
        "probability", logistic_probability(coefficients, features)
    )
    terms = zip(["intercept", *features], coefficients, strict=True)
    return (
        scored.drop("weight", *indicators),
        create_small_dataframe(
            grouped.sparkSession, terms, {"term": "string", "coefficient": "double"}
        ),
    )
