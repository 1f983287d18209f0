"""Canonical workout schema, naming aliases and shared constants."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 canonical workout columns, in canonical order.
CANONICAL_COLUMNS = [
    "workout_id",
    "source",
    "athlete_id",
    "activity_type",
    "date",
    "duration_hours",
    "distance_m",
    "calories",
    "hr_avg",
    "hr_max",
    "elev_gain_m",
    "elev_avg_m",
    "training_stress",
    "sex",
    "age",
    "weight_kg",
]

# The ten numeric measures of the canonical table (sex excluded).
MEASURE_COLUMNS = [
    "duration_hours",
    "distance_m",
    "calories",
    "hr_avg",
    "hr_max",
    "elev_gain_m",
    "elev_avg_m",
    "training_stress",
    "age",
    "weight_kg",
]

STRING_COLUMNS = ["workout_id", "source", "athlete_id", "activity_type", "sex"]

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DateType()
            if c == "date"
            else (T.DoubleType() if c in MEASURE_COLUMNS else T.StringType()),
        )
        for c in CANONICAL_COLUMNS
    ]
)

# Training-time upper-case aliases of the canonical names.
TRAINING_ALIASES = {
    "DURATION_ACTUAL": "duration_hours",
    "DISTANCE_ACTUAL": "distance_m",
    "CALORIES": "calories",
    "HRAVG": "hr_avg",
    "HRMAX": "hr_max",
    "ELEVATIONGAIN": "elev_gain_m",
    "ELEVATIONAVG": "elev_avg_m",
    "TRAININGSTRESSSCOREACTUAL": "training_stress",
    "SEX": "sex",
    "AGE": "age",
    "WEIGHT": "weight_kg",
    "ATHLETE_ID": "athlete_id",
    "DATE": "date",
}

# Header names that may carry the activity type, in order of preference.
ACTIVITY_ALIASES = ["ACTIVITY_TYPE", "ACTIVITYTYPE", "TYPE", "SPORT"]

# Demographic defaults applied when no profile value is known.
DEFAULT_SEX = "f"
DEFAULT_AGE = 33.0
DEFAULT_WEIGHT_KG = 57.6

# Weight used when an athlete has no weigh-in series at all.
DEFAULT_SERIES_WEIGHT_KG = 58.5

# Activity-type vocabularies used by the three categorisation rules.
# Exact (case-sensitive) distance sports used by the plain cleaning rule.
CLEANING_DISTANCE_TYPES = ["Run", "Ride", "Walk", "Hike", "Swim"]
# Exact (case-sensitive) lists of the ensemble categorisation.
EXACT_DISTANCE_TYPES = ["Run", "Ride", "Walk", "Hike", "Swim", "VirtualRide"]
EXACT_STATIONARY_TYPES = ["WeightTraining", "Yoga", "Workout", "StairStepper", "Elliptical"]
# Lower-case substrings of the segmented categorisation.
SUBSTRING_DISTANCE_TERMS = ["run", "ride", "walk", "hike", "swim"]
SUBSTRING_NON_DISTANCE_TERMS = ["weighttraining", "yoga", "workout", "elliptical"]
# Lower-case keyword lists of the fuzzy routing rule.
FUZZY_DISTANCE_KEYWORDS = ["run", "ride", "walk", "hike", "swim", "cycle", "bike"]
FUZZY_NON_DISTANCE_KEYWORDS = ["weight", "strength", "yoga", "gym", "lift", "cross", "elliptical"]

# Plausible inclusive ranges of the cleaning rules: (rule, column, low, high).
RANGE_RULES = [
    ("calories_range", "calories", 5.0, 2000.0),
    ("duration_range", "duration_hours", 0.0167, 5.0),
    ("distance_range", "distance_m", 100.0, 100000.0),
    ("hr_avg_range", "hr_avg", 30.0, 250.0),
    ("hr_max_range", "hr_max", 30.0, 250.0),
    ("age_range", "age", 18.0, 100.0),
    ("weight_range", "weight_kg", 20.0, 200.0),
]

# Pounds to kilograms.
LBS_TO_KG = 0.453592
