"""Clinical preset: cohort schema, record domains, draw weights and rules.

Everything that knows the clinical vocabulary lives here; operators take
column names and specs.  The values below define the cohort contract and the
distributions used to fill columns a source lacks.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEED = 29

# Cohort feature columns in schema order: 7 numeric, 15 categorical interleaved.
FEATURES = [
    "Age", "Sex", "Athleticity", "BMI", "Smoking_Alcohol_History", "Cancer_Type",
    "Tumor_Stage", "Tumor_Grade", "Tumor_Size_cm", "Lymph_Nodes_Involved", "Metastasis",
    "Tumor_Type", "Hormone_Receptor", "Gene_Mutations", "Surgery_Type", "Chemotherapy",
    "Radiation_Therapy", "Hormone_Therapy", "Immunotherapy", "Time_Since_Treatment_Months",
    "Follow_Up_Visits", "Previous_Reoccurrence",
]

# The model's numeric features, in encoding order.
NUMERIC_FEATURES = [
    "Age", "BMI", "Tumor_Stage", "Tumor_Grade", "Tumor_Size_cm",
    "Time_Since_Treatment_Months", "Follow_Up_Visits",
]

# The model's categorical features, in encoding order.
CATEGORICAL_FEATURES = [
    "Sex", "Athleticity", "Smoking_Alcohol_History", "Cancer_Type", "Lymph_Nodes_Involved",
    "Metastasis", "Tumor_Type", "Hormone_Receptor", "Gene_Mutations", "Surgery_Type",
    "Chemotherapy", "Radiation_Therapy", "Hormone_Therapy", "Immunotherapy",
    "Previous_Reoccurrence",
]

INT_FEATURES = ["Age", "Tumor_Stage", "Tumor_Grade", "Time_Since_Treatment_Months", "Follow_Up_Visits"]
DOUBLE_FEATURES = ["BMI", "Tumor_Size_cm"]

LABEL = "Relapse"
SOURCE_TAG = "Data_Source"


def feature_type(name: str) -> T.DataType:
    if name in INT_FEATURES:
        return T.IntegerType()
    if name in DOUBLE_FEATURES:
        return T.DoubleType()
    return T.StringType()


COHORT_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, feature_type(c)) for c in FEATURES]
    + [T.StructField(LABEL, T.StringType()), T.StructField(SOURCE_TAG, T.StringType())]
)

# Harmonised source rows carry source_id instead of record_id.
HARMONISED_COLUMNS = ["source_id"] + FEATURES + [LABEL]

# Source tags of the three real sources; generated cohorts are Clinical_Synthetic_<Type>.
REAL_SOURCES = ["UCI_Breast_Ljubljana", "WPBC", "UCI_Thyroid_Recurrence"]

# Model families in report order; ties in selection go to the earlier one.
FAMILY_ORDER = ["Logistic Regression", "Random Forest", "Gradient Boosting", "XGBoost"]
# Our fourth family is an MLlib analogue of the stored reports' XGBoost family.
TRAINED_FAMILIES = ["Logistic Regression", "Random Forest", "Gradient Boosting", "Regularized Boosting"]

# Inclusive ranges of the numeric record fields.
RANGES = {
    "Age": (18, 100),
    "BMI": (10, 60),
    "Tumor_Stage": (1, 4),
    "Tumor_Grade": (1, 3),
    "Tumor_Size_cm": (0.1, 30),
    "Time_Since_Treatment_Months": (0, 240),
    "Follow_Up_Visits": (0, 100),
}

YES_NO = ["Yes", "No"]

# Allowed values of the enumerated record fields (case-sensitive, untrimmed).
DOMAINS = {
    "Sex": ["Male", "Female"],
    "Athleticity": ["Low", "Medium", "High"],
    "Smoking_Alcohol_History": ["None", "Occasional", "Frequent", "Heavy"],
    "Cancer_Type": ["Breast", "Lung", "Colon", "Prostate", "Liver", "Mouth", "Thyroid"],
    "Lymph_Nodes_Involved": YES_NO,
    "Metastasis": YES_NO,
    "Tumor_Type": ["Malignant", "Benign"],
    "Hormone_Receptor": ["Positive", "Negative", "Not Applicable"],
    "Gene_Mutations": ["None", "TP53", "BRCA1/2", "Other"],
    "Chemotherapy": YES_NO,
    "Radiation_Therapy": YES_NO,
    "Hormone_Therapy": YES_NO,
    "Immunotherapy": YES_NO,
    "Previous_Reoccurrence": YES_NO,
}

# Form defaults for partial records, as text.
FORM_DEFAULTS = {
    "Age": "50", "Sex": "Female", "Athleticity": "Medium", "BMI": "25.0",
    "Smoking_Alcohol_History": "None", "Cancer_Type": "Breast", "Tumor_Stage": "2",
    "Tumor_Grade": "1", "Tumor_Size_cm": "2.5", "Lymph_Nodes_Involved": "No",
    "Metastasis": "No", "Tumor_Type": "Malignant", "Hormone_Receptor": "Not Applicable",
    "Gene_Mutations": "None", "Surgery_Type": "None", "Chemotherapy": "No",
    "Radiation_Therapy": "No", "Hormone_Therapy": "No", "Immunotherapy": "No",
    "Time_Since_Treatment_Months": "12", "Follow_Up_Visits": "3", "Previous_Reoccurrence": "No",
}

# Surgeries offered per cancer type ('None' is always offered); other types get Excision.
SURGERIES_BY_TYPE = {
    "Breast": ["Lumpectomy", "Mastectomy"],
    "Lung": ["Lobectomy"],
    "Colon": ["Resection"],
    "Prostate": ["Prostatectomy"],
    "Liver": ["Excision"],
    "Mouth": ["Excision"],
    "Thyroid": ["Excision", "Thyroidectomy"],
}
SURGERY_FALLBACK = ["Excision"]

# Additive relapse probability of generated cohorts: base rate per cancer type.
RISK_BASE = {"Lung": 0.38, "Colon": 0.30, "Prostate": 0.25, "Liver": 0.55, "Mouth": 0.40}
RISK_BASE_DEFAULT = 0.20
RISK_BOUNDS = (0.03, 0.95)

# Generated cohorts: cancer type, base relapse rate and the one surgery besides None.
SYNTHETIC_COHORTS = [
    ("Lung", 0.38, "Lobectomy"),
    ("Colon", 0.30, "Resection"),
    ("Prostate", 0.25, "Prostatectomy"),
    ("Liver", 0.55, "Excision"),
    ("Mouth", 0.40, "Excision"),
]
SYNTHETIC_ROWS = 350

# Risk tiers on the unrounded percentage: above 60 High, above 35 Medium.
RISK_TIERS = (60.0, 35.0)

# Dashboard severity thresholds (high, elevated) per chart.
SEVERITY_CUTS = {"stage": (50.0, 35.0), "smoking": (45.0, 35.0)}

SMOKING_ORDER = ["None", "Occasional", "Frequent", "Heavy"]
THERAPIES = ["Chemotherapy", "Radiation_Therapy", "Hormone_Therapy", "Immunotherapy"]

# Thyroid roman-numeral stages.
THYROID_STAGES = {"I": 1, "II": 2, "III": 3, "IVA": 4, "IVB": 4}

# Search spaces per family, in family order.
SEARCH_SPACES = {
    "Logistic Regression": {"C": [0.01, 0.1, 0.5, 1, 5, 10], "penalty": ["l1", "l2"]},
    "Random Forest": {
        "n_estimators": [100, 200, 300, 500],
        "max_depth": [5, 10, 15, 20, None],
        "min_samples_leaf": [1, 2, 4],
        "max_features": ["sqrt", "log2"],
    },
    "Gradient Boosting": {
        "n_estimators": [100, 200, 300],
        "max_depth": [3, 5, 7],
        "learning_rate": [0.01, 0.05, 0.1, 0.2],
        "subsample": [0.8, 0.9, 1.0],
    },
    "Regularized Boosting": {
        "n_estimators": [100, 200, 300, 500],
        "max_depth": [3, 5, 7, 9],
        "learning_rate": [0.01, 0.05, 0.1, 0.2],
        "subsample": [0.7, 0.8, 0.9, 1.0],
        "colsample_bytree": [0.7, 0.8, 0.9, 1.0],
        "gamma": [0, 0.1, 0.3],
        "min_child_weight": [1, 3, 5],
    },
}

# Default parameters per family.
DEFAULT_PARAMS = {
    "Logistic Regression": {"C": 0.1, "penalty": "l1"},
    "Random Forest": {"n_estimators": 100, "max_depth": 5, "min_samples_leaf": 2, "max_features": "log2"},
    "Gradient Boosting": {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.01, "subsample": 0.8},
    "Regularized Boosting": {
        "n_estimators": 100, "max_depth": 3, "learning_rate": 0.01, "subsample": 0.8,
        "colsample_bytree": 0.7, "gamma": 0.1, "min_child_weight": 1,
    },
}
