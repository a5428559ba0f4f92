"""Column names and settings of the food-access tract analysis.

The operators take column names as parameters; these presets hold the names
used by the census-tract food-access data so that the query plans stay short.
"""

KEY = "CensusTract"
STATE = "State"
COUNTY = "County"
LABEL = "is_desert"

# Inputs of the food-desert rule: (halfAnd10 OR 1And20) AND HUNVFlag.
DESERT_ACCESS_FLAGS = ("LILATracts_halfAnd10", "LILATracts_1And20")
DESERT_VEHICLE_FLAG = "HUNVFlag"

# The 27 one-mile columns dropped after labelling: count and share for each
# population group, then the tract's low-income count.
ONE_MILE_GROUPS = (
    "pop", "lowi", "kids", "seniors", "white", "black", "asian",
    "nhopi", "aian", "omultir", "hisp", "hunv", "snap",
)
ONE_MILE_COLUMNS = tuple(
    name for g in ONE_MILE_GROUPS for name in (f"la{g}1", f"la{g}1share")
) + ("TractLOWI",)

# The 11 redundant access columns dropped after labelling.
REDUNDANT_ACCESS_COLUMNS = (
    "LILATracts_1And10", "LILATracts_1And20", "LA1and10", "LA1and20",
    "LATracts1", "LATracts10", "LATracts20",
    "LAPOP1_10", "LAPOP1_20", "LALOWI1_10", "LALOWI1_20",
)

IDENTIFIERS = (KEY, STATE, COUNTY)

# Flags kept in the table but left out of the model features.
NON_FEATURE_FLAGS = (
    "Urban", "GroupQuartersFlag", "LILATracts_halfAnd10", "LILATracts_Vehicle",
    "HUNVFlag", "LowIncomeTracts", "LAhalfand10", "LATracts_half", "LATractsVehicle_20",
)

# Model features, in order.
FEATURES = (
    "Pop2010", "OHU2010", "NUMGQTRS", "PCTGQTRS", "PovertyRate", "MedianFamilyIncome",
    "lawhitehalfshare", "lablackhalfshare", "lahisphalfshare", "laasianhalfshare",
    "laaianhalfshare", "laomultirhalfshare", "lanhopihalfshare",
    "lahunvhalfshare", "lasnaphalfshare",
)

# Demographic groups: display name and half-mile low-access share column.
DEMOGRAPHIC_GROUPS = (
    ("White", "lawhitehalfshare"),
    ("Black", "lablackhalfshare"),
    ("Latino", "lahisphalfshare"),
    ("Asian", "laasianhalfshare"),
    ("Native", "laaianhalfshare"),
    ("Multi", "laomultirhalfshare"),
    ("Pacific", "lanhopihalfshare"),
)

# Measures compared between the two classes.
CLASS_MEASURES = ("MedianFamilyIncome", "lahunvhalfshare", "lasnaphalfshare")

POVERTY = "PovertyRate"
INCOME = "MedianFamilyIncome"

# Tract codes are 11 digits: state (2), county (3), tract (6).
GEOID_WIDTH = 11

# Workbook sheets that the export skips (the second has a leading space).
SKIPPED_SHEETS = ("Read_Me", " Variable List")

# Boosted-tree settings of the analysis.
BOOST_SETTINGS = {
    "max_iter": 130,
    "max_depth": 4,
    "step_size": 0.1,
    "subsampling_rate": 0.5,
    "feature_subset": "0.5",
}

# Tuning grid of the boosted trees: 4 x 3 x 3 x 3 x 5 = 540 settings.
BOOST_GRID = {
    "max_depth": (1, 2, 3, 4),
    "subsample": (0.6, 0.8, 1.0),
    "colsample": (0.6, 0.8, 1.0),
    "min_child_weight": (1.0, 5.0, 10.0),
    "gamma": (0.5, 1.0, 1.5, 2.0, 5.0),
}

#: Store kinds of the workbook, as their columns are named before the year.
STORE_KINDS = ("GROC", "SUPERC", "CONVS", "SPECS", "WICS")
