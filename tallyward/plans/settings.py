"""Configuration for the state and years covered by the analyses."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# National median gross rent for a two-bedroom home, in dollars per month, by survey year.
NATIONAL_RENTS = {2019: 1086, 2021: 1150, 2022: 1294}

# School codes are hierarchical: 2 digits identify the county, 7 the district and 14 the school.
STATE_CODE = "00"
COUNTY_DIGITS = 2
DISTRICT_DIGITS = 7


@dataclass(frozen=True)
class Settings:
    """Parameters for the housing and report jobs."""

    # Label for statewide rows, which appear alongside county rows in most tables.
    state_name: str = "Marovia"
    county_count: int = 58
    survey_year: int = 2021
    school_year: str = "2022-23"
    # Poverty cutoff as a percentage of the poverty line, after adjusting for local rents.
    poverty_threshold: int = 125
    national_rents: Mapping[int, int] = field(default_factory=NATIONAL_RENTS.copy)
    # Homelessness is only estimated for groups whose county population exceeds this threshold.
    min_population: int = 1000


DEFAULTS = Settings()
