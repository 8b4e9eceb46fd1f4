"""Declared schemas of the inputs and of the stored clean table.

Nothing is inferred at read time: a declared schema keeps the job stable
when a daily file happens to hold only nulls in a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_EVALUATIONS = T.StructType([
    T.StructField("Evaluation_ID", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Agent", T.StringType()),
    T.StructField("Team", T.StringType()),
    T.StructField("Supervisor", T.StringType()),
    T.StructField("Process", T.StringType()),
    T.StructField("Evaluation_Score", T.DoubleType()),
    T.StructField("Errors", T.LongType()),
    T.StructField("Critical_Error", T.StringType()),
    T.StructField("Customer_Satisfaction", T.DoubleType()),
    T.StructField("Resolution_Time_Min", T.DoubleType()),
    T.StructField("Status", T.StringType()),
    T.StructField("_row_order", T.LongType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("_ingested_at", T.TimestampNTZType()),
])

# The twelve export columns as a CSV file delivers them (no load metadata).
RAW_CSV = T.StructType(RAW_EVALUATIONS.fields[:12])

CLEAN_EVALUATIONS = T.StructType([
    T.StructField("Evaluation_ID", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Agent", T.StringType()),
    T.StructField("Team", T.StringType()),
    T.StructField("Supervisor", T.StringType()),
    T.StructField("Process", T.StringType()),
    T.StructField("Evaluation_Score", T.DoubleType()),
    T.StructField("Errors", T.LongType()),
    T.StructField("Critical_Error", T.StringType()),
    T.StructField("Customer_Satisfaction", T.DoubleType()),
    T.StructField("Resolution_Time_Min", T.DoubleType()),
    T.StructField("Status", T.StringType()),
    T.StructField("data_valid", T.BooleanType()),
    T.StructField("Week", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Month_Name", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Day_of_Week", T.StringType()),
    T.StructField("QA_Category", T.StringType()),
    T.StructField("Critical_Error_Flag", T.IntegerType()),
    T.StructField("Pass_Flag", T.IntegerType()),
])

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_EVALUATIONS.fields)

ROSTER = T.StructType([
    T.StructField("Agent_ID", T.LongType()),
    T.StructField("Agent", T.StringType()),
    T.StructField("Team", T.StringType()),
    T.StructField("Supervisor", T.StringType()),
    T.StructField("Site", T.StringType()),
    T.StructField("Hire_Date", T.DateType()),
    T.StructField("Valid_From", T.DateType()),
    T.StructField("Valid_To", T.DateType()),
])

KPI_TARGETS = T.StructType([
    T.StructField("KPI", T.StringType()),
    T.StructField("Target", T.DoubleType()),
    T.StructField("Comparison", T.StringType()),
    T.StructField("Unit", T.StringType()),
    T.StructField("Green_From", T.DoubleType()),
    T.StructField("Amber_From", T.DoubleType()),
])
