"""Constants that every job must share for results to be comparable."""

SEED = 42

# The study covers English articles in one field. Later years have no complete citation window yet.
YEARS = (2019, 2020, 2021, 2022, 2023)
FIELD_ID_SUFFIX = "/17"
WORK_TYPE = "article"
LANGUAGE = "en"

TARGET = "cites_2yr"

# Inclusive upper bounds of all bands except the last, and the band labels: 0, 1-2, 3-7, 8+ citations.
BAND_EDGES = (0, 2, 7)
BAND_LABELS = ("Uncited", "Low", "Medium", "High")
BANDS = tuple(range(len(BAND_LABELS)))

SPLITS = ("train", "val", "test")
DEV_SPLITS = ("train", "val")
N_FOLDS = 5

VECTOR_DIM = 384

LOGGED_DECIMALS = 4
