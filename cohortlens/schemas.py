"""Declared schemas of the input tables and a check run when a table is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DOB = T.StructType([
    T.StructField("pers_id", T.LongType()),
    T.StructField("dob_derv", T.DateType()),
    T.StructField("mult_dob", T.IntegerType()),
    T.StructField("dobs", T.ArrayType(T.DateType())),
])

MEDICAL_ADJ = T.StructType([
    T.StructField("pers_id", T.LongType()),
    T.StructField("clm_id", T.LongType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("dos_from", T.DateType()),
    T.StructField("dos_thru", T.DateType()),
    T.StructField("admit_dt", T.DateType()),
    T.StructField("discharge_dt", T.DateType()),
    T.StructField("claim_type", T.StringType()),
    T.StructField("proc_cd", T.StringType()),
    T.StructField("payor_code", T.IntegerType()),
])

MED_DX = T.StructType([
    T.StructField("pers_id", T.LongType()),
    T.StructField("clm_id", T.LongType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("dos", T.DateType()),
    T.StructField("dx", T.StringType()),
    T.StructField("payor_code", T.IntegerType()),
])

AGG_YRMON_PLAN = T.StructType([
    T.StructField("pers_id", T.LongType()),
    T.StructField("yrmon", T.LongType()),
    T.StructField("prim_med_plan", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

AGG_YR_PLAN = T.StructType([
    T.StructField("pers_id", T.LongType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("prim_med_plan", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

CODE_SHEETS = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("tab", T.StringType()),
    T.StructField("code_type", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("baby_count", T.StringType()),
])

CODE_LIST = T.StructType([
    T.StructField("tab", T.StringType()),
    T.StructField("code_type", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("baby_count", T.IntegerType()),
    T.StructField("source_sheet", T.StringType()),
])

SUBMITTERS = T.StructType([
    T.StructField("payor_code", T.StringType()),
    T.StructField("medicaid_plan", T.StringType()),
    T.StructField("commercial_plan", T.StringType()),
])

VITAL_STATS = T.StructType([
    T.StructField("year", T.IntegerType(), nullable=False),
    T.StructField("medicaid", T.IntegerType()),
    T.StructField("private_insurance", T.IntegerType()),
    T.StructField("self_pay", T.IntegerType()),
    T.StructField("other", T.IntegerType()),
    T.StructField("unknown_or_not_stated", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
])

INPUTS = {
    "dob": DOB,
    "medical_adj": MEDICAL_ADJ,
    "med_dx": MED_DX,
    "agg_yrmon_plan": AGG_YRMON_PLAN,
    "agg_yr_plan": AGG_YR_PLAN,
    "code_sheets": CODE_SHEETS,
    "submitters": SUBMITTERS,
    "vital_stats": VITAL_STATS,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or mistyped one.

    Extra columns are dropped (so the scan reads only what the study uses).
    Integer widths may differ from the declaration only by a widening cast.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        got = have[field.name]
        if got != field.dataType:
            widening = isinstance(field.dataType, T.LongType) and isinstance(got, (T.IntegerType, T.ShortType, T.ByteType))
            widening = widening or (isinstance(field.dataType, T.IntegerType) and isinstance(got, (T.ShortType, T.ByteType)))
            if not widening:
                raise SchemaMismatch(f"{name}: column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(df[field.name])
    return df.select(*cols)
