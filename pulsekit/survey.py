"""Names and layouts of the health-survey data model.

The survey has 22 numeric indicator columns.  ``HeartDiseaseorAttack`` is the
outcome label and ``CholCheck`` the cohort flag; the others are risk factors.
Vector layouts follow case-sensitive name order, as the survey's LibSVM exports do.
"""

from __future__ import annotations

LABEL = "HeartDiseaseorAttack"
COHORT_FLAG = "CholCheck"
KEY = "respondent_id"

# The 22 survey indicators, in the order the survey tables store them.
INDICATORS = [
    "HeartDiseaseorAttack", "HighBP", "HighChol", "CholCheck", "BMI", "Smoker",
    "Stroke", "Diabetes", "PhysActivity", "Fruits", "Veggies",
    "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost", "GenHlth", "MentHlth",
    "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income",
]

# The 21 non-label indicators in case-sensitive name order: the all-features
# vector layout (slot i holds ALL_FEATURES[i], LibSVM index i + 1).
ALL_FEATURES = sorted(c for c in INDICATORS if c != LABEL)

# The 20 risk factors screened against the label (label and cohort flag excluded).
FACTORS = [c for c in INDICATORS if c not in (LABEL, COHORT_FLAG)]

# The two-feature diseases layout: slot 0 Diabetes, slot 1 Stroke.
DISEASES = ["Diabetes", "Stroke"]

# The hashed ridge model's four inputs and the width of its hashed vector.
HASHED_INPUTS = ["Diabetes", "BMI", "Smoker", "Stroke"]
HASHED_WIDTH = 262144


def standard_layout(num_features: int | None) -> list[str] | None:
    """Feature names by slot for a model saved without names, or None."""
    if num_features == len(ALL_FEATURES):
        return list(ALL_FEATURES)
    if num_features == len(DISEASES):
        return list(DISEASES)
    return None
