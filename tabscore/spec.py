"""Column roles and request rules of the cardiac exam data set.

A :class:`FeatureSpec` names the key, the numeric and categorical feature columns and the
label. Every operator takes a spec, so the same code runs on any table whose roles are
declared; :data:`EXAM_SPEC` is the configuration for exam records.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The thirteen exam features in their published (request and file) order.
FEATURE_ORDER = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
                 "thalach", "exang", "oldpeak", "slope", "ca", "thal")
# Numeric features; the remaining eight are categorical codes.
NUMERIC = ("age", "trestbps", "chol", "thalach", "oldpeak")
CATEGORICAL = ("sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal")
# Raw severity column (0-4) and the binary target derived from it.
RAW_TARGET = "num"
TARGET = "target"
# Fields that a request must send as whole numbers.
INTEGER_FIELDS = ("sex", "cp", "fbs", "restecg", "exang", "slope")
# Inclusive request bounds per field: (lower, upper); None means unbounded on that side.
BOUNDS = {
    "age": (0.0, 120.0),
    "sex": (0.0, 1.0),
    "cp": (1.0, 4.0),
    "trestbps": (0.0, None),
    "chol": (0.0, None),
    "fbs": (0.0, 1.0),
    "restecg": (0.0, 2.0),
    "thalach": (0.0, None),
    "exang": (0.0, 1.0),
    "oldpeak": (0.0, None),
    "slope": (1.0, 3.0),
    "ca": (0.0, 3.0),
    "thal": (None, None),
}
# Display names of the binary classes.
CLASS_NAMES = {0: "No disease", 1: "Disease"}
# Columns of a landed exam file: the features in file order, then the raw target.
FILE_COLUMNS = FEATURE_ORDER + (RAW_TARGET,)


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns of a labelled table."""

    key: str = "exam_id"
    numeric: tuple[str, ...] = NUMERIC
    categorical: tuple[str, ...] = CATEGORICAL
    label: str = TARGET
    raw_label: str = RAW_TARGET
    extra: tuple[str, ...] = field(default_factory=tuple)

    @property
    def features(self) -> tuple[str, ...]:
        """Model input columns: numeric first, then categorical."""
        return self.numeric + self.categorical


EXAM_SPEC = FeatureSpec()
