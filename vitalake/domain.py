"""Domain codes and reporting periods shared by all jobs."""

# Cause codes start with the letter of their ICD chapter.
CIRCULATORY_PREFIX = "I"
ILL_DEFINED_PREFIX = "R"
ANY_CAUSE_PREFIX = ""

# The first three characters of a cause code identify its category.
CATEGORY_LENGTH = 3

# Entities 1 to 32 are the country's states; higher codes mean abroad or unknown.
MAX_ENTITY_CODE = 32
UNKNOWN_ENTITY = 99

# Sex labels used in all published tables.
MEN = "HOMBRES"
WOMEN = "MUJERES"
UNKNOWN_SEX = "DESCONOCIDO"

# Common grain for joining deaths, stays and population: entity, year, sex and age band.
STRATUM_COLUMNS = ("entidad", "anio", "sexo", "rango_edad")

# Discharge reason codes: 1 to 6 are the known outcomes, 4 is a transfer and 5 is death.
TRANSFERRED = 4
DIED_IN_HOSPITAL = 5
MAX_KNOWN_OUTCOME_CODE = 6

# Inclusive range of years for which counts and rates are published.
FIRST_YEAR = 2015
LAST_YEAR = 2024
PERIOD = (FIRST_YEAR, LAST_YEAR)
