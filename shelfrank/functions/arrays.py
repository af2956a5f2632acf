"""Column expressions for arrays, maps and sparse ML vectors."""

import json

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from one constant-folded JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def merge_count_maps(left: Column, right: Column) -> Column:
    """Merge two count maps, summing the values for each key."""
    return F.map_zip_with(left, right, lambda _, a, b: F.coalesce(a + b, a, b))


def sparse_vector(size: int, counts: Column) -> Column:
    """Build a sparse ML vector from an index-to-value map. JSON is the only built-in way to do this in the JVM."""
    vector_struct = F.transform(
        F.array(F.sort_array(F.map_entries(counts))),
        lambda entries: F.struct(
            F.lit(0).alias("type"),
            F.lit(size).alias("size"),
            entries["key"].alias("indices"),
            entries["value"].alias("values"),
        ),
    )[0]
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))), wrapper_schema
    )["vector"]


def vector_indices(vector: Column | str) -> Column:
    """Return the indices of a sparse ML vector in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def vector_values(vector: Column | str) -> Column:
    """Return the values of a sparse ML vector in index order."""
    return F.unwrap_udt(vector)["values"]


def explode_vector(vector: Column | str, index_col: str, value_col: str) -> Column:
    """Explode a sparse ML vector into one row per stored entry, using the given column names."""
    return F.inline(F.arrays_zip(vector_indices(vector), vector_values(vector))).alias(
        index_col, value_col
    )


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(values: Column) -> Column:
    """Return the sum of squares of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def dot(vector: Column | str, coefficients: Column) -> Column:
    """Return the dot product of a sparse ML vector and a dense array of the same size."""
    return total(
        F.zip_with(
            vector_indices(vector),
            vector_values(vector),
            lambda index, value: value * coefficients[index],
        )
    )
