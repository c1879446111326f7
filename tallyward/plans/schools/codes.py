"""Code lists and key expressions for the school datasets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.plans.settings import COUNTY_DIGITS, DISTRICT_DIGITS

# Labels indexed by ethnic code (0 to 9).
ETHNIC_LABELS = (
    "Unknown",
    "AIAN",
    "Asian",
    "PI",
    "Filipino",
    "Latino",
    "Black",
    "White",
    "None",
    "Bi/Multiracial",
)
LATINO = ETHNIC_LABELS.index("Latino")
WHITE = ETHNIC_LABELS.index("White")

# Code 8 is retired, so it has no label in multi-year trends.
CURRENT_ETHNIC_LABELS = {
    code: label for code, label in enumerate(ETHNIC_LABELS) if label != "None"
}

# Column names for kindergarten and grades 1 to 12, in order.
GRADES = ("kdgn", *(f"gr_{grade}" for grade in range(1, 13)))

# Reporting category codes in the absence files.
ALL_STUDENTS = "TA"
HOMELESS_STUDENTS = "SH"
RACE_CATEGORIES = ("RB", "RI", "RA", "RF", "RH", "RD", "RP", "RT", "RW")
GRADE_CATEGORIES = ("GRKN", "GR13", "GR46", "GR78", "GR912")
RENAMED_CATEGORIES = {"GRK": "GRKN"}

# Columns that make up a school's CDS code in the absence files, with their zero-padded widths.
CODE_PART_WIDTHS = {"county_code": 2, "district_code": 5, "school_code": 7}


def extract_county_code() -> Column:
    return F.substring("cds_code", 1, COUNTY_DIGITS).alias("county_cds")


def extract_district_code() -> Column:
    return F.substring("cds_code", 1, DISTRICT_DIGITS).alias("cd_code")


def extract_start_year(year_col: str) -> Column:
    """Extract a school year's start year as a string, for use as a join key across sources."""
    year_str = F.col(year_col).cast("string")
    return (year_str if year_col == "file_year" else year_str.substr(1, 4)).alias(
        "start_year"
    )
