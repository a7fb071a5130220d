"""Schemas of the feed, the recipe table and the price history."""

from pyspark.sql import types as T

# The nine fields of a recipe record in the JSON-lines feed.
FEED_FIELDS = (
    "name",
    "ingredients",
    "url",
    "image",
    "cookTime",
    "recipeYield",
    "datePublished",
    "prepTime",
    "description",
)

# Fields that must be present and non-null for a record to be valid, in the
# order in which a missing one is reported.
REQUIRED_FIELDS = ("name", "url", "image", "recipeYield", "ingredients", "description")

# A mark that the decoder puts after each line, to see that the line ended there.
END_MARK = "_end"

# Explicit schema used to decode each feed line.  Every field is read as text;
# a JSON number or boolean arrives as its literal text.
FEED_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in (*FEED_FIELDS, END_MARK)])

# Landed feed lines, one row per line of a delivered JSON-lines file.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Rows a recipe load produces (before the table's extra summary column).
RECIPE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("ingredients", T.StringType(), True),
        T.StructField("difficulty", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("image", T.StringType(), True),
        T.StructField("preparation_time", T.IntegerType(), True),
        T.StructField("cooking_time", T.IntegerType(), True),
        T.StructField("date_of_execution", T.StringType(), True),
    ]
)
RECIPE_ROW_COLUMNS = tuple(f.name for f in RECIPE_ROW_SCHEMA.fields)

# The stored recipe table: the load's rows plus an always-NULL summary column.
RECIPE_TABLE_SCHEMA = T.StructType(
    RECIPE_ROW_SCHEMA.fields + [T.StructField("summary", T.StringType(), True)]
)
RECIPE_TABLE_COLUMNS = tuple(f.name for f in RECIPE_TABLE_SCHEMA.fields)

# Ingredient price history with soft deletes.
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ingredient_name", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("time_stamp", T.TimestampNTZType(), True),
        T.StructField("deleted", T.IntegerType(), True),
    ]
)

# Rows of the reject table.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
    ]
)

# Load attempts per feed file.
LOAD_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

DIFFICULTY_LABELS = ("EASY", "MEDIUM", "HARD", "UNKNOWN")
