"""Label vocabulary and fixed category names used across the jobs."""

from __future__ import annotations

# The chest X-ray finding vocabulary; the position in this tuple is the label id.
LABELS: tuple[str, ...] = (
    "No Finding",
    "Atelectasis",
    "Cardiomegaly",
    "Effusion",
    "Infiltration",
    "Mass",
    "Nodule",
    "Pneumonia",
    "Pneumothorax",
    "Consolidation",
    "Edema",
    "Emphysema",
    "Fibrosis",
    "Pleural_Thickening",
    "Hernia",
)

# Age groups for bias slices, from lowest to highest age z-score; right-closed at -1, 0, 1.
AGE_GROUPS: tuple[str, ...] = ("Younger", "Middle-Aged", "Older", "Senior")
AGE_EDGES: tuple[float, ...] = (-1.0, 0.0, 1.0)

# Text that decode_predictions emits for an all-zero prediction (not the class "No Finding").
NO_FINDINGS = "No Findings"

# Model versions present in the score log: the older and the current one.
OLD_MODEL_VERSION = "v20260301_101500"
CURRENT_MODEL_VERSION = "v20260415_093000"
