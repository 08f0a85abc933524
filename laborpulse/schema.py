"""Survey schema and the category labels the analyses compare against.

Categories are text of the form ``code - label`` and are always compared
whole and exactly: a variant with another case or an extra space is a
different value.  Every figure is an unweighted sample count unless a
function says it uses ``factor_expansion``, the sampling weight.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 survey columns in their declared order.  The declared schema binds
# by position.  ``id`` is 64-bit here: delivered record ids do not fit 32 bits.
SURVEY_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("anio", T.IntegerType()),
    ("mes", T.IntegerType()),
    ("provincia", T.IntegerType()),
    ("canton", T.IntegerType()),
    ("area", T.StringType()),
    ("genero", T.StringType()),
    ("edad", T.IntegerType()),
    ("estado", T.StringType()),
    ("nivel_de_instruccion", T.StringType()),
    ("etnia", T.StringType()),
    ("ingreso_laboral", T.IntegerType()),
    ("condicion_actividad", T.StringType()),
    ("sectorizacion", T.StringType()),
    ("grupo_ocupacion", T.StringType()),
    ("rama_actividad", T.StringType()),
    ("factor_expansion", T.DoubleType()),
]

SURVEY_COLUMNS: list[str] = [name for name, _ in SURVEY_FIELDS]

SURVEY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SURVEY_FIELDS])

# Delivered rows also carry where and when they arrived.
DELIVERY_COLUMNS: list[str] = ["source_file", "received_at"]

# Employment status labels (condicion_actividad).
ADEQUATE = "1 - Empleo Adecuado/Pleno"
TIME_UNDEREMPLOYED = "2 - Subempleo por insuficiencia de tiempo de trabajo"
INCOME_UNDEREMPLOYED = "3 - Subempleo por insuficiencia de ingresos"
OTHER_NOT_FULL = "4 - Otro empleo no pleno"
OPEN_UNEMPLOYED = "5 - Desempleo abierto"
UNCLASSIFIED = "6 - Empleo no clasificado"
UNPAID = "7 - Empleo no remunerado"
HIDDEN_UNEMPLOYED = "8 - Desempleo oculto"

# The six named employment cohorts, in the order they are reported.
COHORTS: list[str] = [
    ADEQUATE,
    TIME_UNDEREMPLOYED,
    INCOME_UNDEREMPLOYED,
    OTHER_NOT_FULL,
    UNCLASSIFIED,
    HIDDEN_UNEMPLOYED,
]

# Statuses that describe someone in work (everything but the two unemployed).
EMPLOYED_STATUSES: list[str] = [
    ADEQUATE,
    TIME_UNDEREMPLOYED,
    INCOME_UNDEREMPLOYED,
    OTHER_NOT_FULL,
    UNCLASSIFIED,
    UNPAID,
]

# The two underemployed statuses: short of working time, short of income.
UNDEREMPLOYED_STATUSES: list[str] = [TIME_UNDEREMPLOYED, INCOME_UNDEREMPLOYED]

# The two unemployed statuses.
UNEMPLOYED_STATUSES: list[str] = [OPEN_UNEMPLOYED, HIDDEN_UNEMPLOYED]

# Occupation, education and industry labels used by the research questions.
ARMED_FORCES = "10 - Fuerzas Armadas"
SECONDARY = "06 - Secundaria"
AGRICULTURE = "01 - A. Agricultura, ganadería caza y silvicultura y pesca"

# Gender labels (genero).
MAN = "1 - Hombre"
WOMAN = "2 - Mujer"

# Informal sector label (sectorizacion).
INFORMAL_SECTOR = "2 - Sector Informal"

# Ethnicity labels (etnia), codes 1 to 8.
ETHNICITIES: list[str] = [
    "1 - Indigena",
    "2 - Afrodescendiente",
    "3 - Negro",
    "4 - Mulato",
    "5 - Montubio",
    "6 - Mestizo",
    "7 - Blanco",
    "8 - Otro",
]

# Marital status labels (estado), codes 1 to 6.
MARITAL_STATUSES: list[str] = [
    "1 - Casado(a)",
    "2 - Separado(a)",
    "3 - Divorciado(a)",
    "4 - Viudo(a)",
    "5 - Union libre",
    "6 - Soltero(a)",
]

# Income thresholds: the basic wage, the share bands and the outlier cut.
BASIC_WAGE = 400
INCOME_BANDS = (1000, 10000, 147000)
OUTLIER_INCOME = 147000
# Age below which a respondent counts as a minor.
ADULT_AGE = 18
# Province codes run from 1 to 24.
PROVINCE_CODES: list[int] = list(range(1, 25))
# Default province codes of the fixed seven-province ranking.
SELECTED_PROVINCE_CODES: list[int] = [1, 5, 7, 9, 13, 17, 18]
# Default province code whose name the SQL province count looks for.
SQL_PROVINCE_CODE = 9
