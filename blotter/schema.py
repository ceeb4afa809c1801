"""Column layout of the incident tables."""

from pyspark.sql import types as T

# The 22 columns of a yearly extract, in file order, with their load types.
RAW_FIELDS = [
    ("ID", T.LongType()),
    ("Case_Number", T.StringType()),
    ("Date", T.StringType()),
    ("Block", T.StringType()),
    ("IUCR", T.StringType()),
    ("Primary_Type", T.StringType()),
    ("Description", T.StringType()),
    ("Location_Description", T.StringType()),
    ("Arrest", T.StringType()),
    ("Domestic", T.StringType()),
    ("Beat", T.StringType()),
    ("District", T.StringType()),
    ("Ward", T.StringType()),
    ("Community_Area", T.StringType()),
    ("FBI_Code", T.StringType()),
    ("X_Coordinate", T.StringType()),
    ("Y_Coordinate", T.StringType()),
    ("Year", T.LongType()),
    ("Updated_On", T.StringType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Location", T.StringType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# The dated table puts the two derived calendar columns ahead of the raw ones.
DATED_COLUMNS = ["New_Date", "Month"] + RAW_COLUMNS

DATED_SCHEMA = T.StructType(
    [T.StructField("New_Date", T.DateType(), True), T.StructField("Month", T.DateType(), True)]
    + list(RAW_SCHEMA.fields)
)

# Change-feed rows: arrival time and kind of change ahead of the 22 columns.
REVISION_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("change_kind", T.StringType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

# Header names as yearly extract files print them (underscores as spaces).
HEADER_NAMES = [c.replace("_", " ") for c in RAW_COLUMNS]
