"""Select full document rows from an operator's results, even with null or duplicate ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from footfall.schemas import BOOLEAN, LONG, build_schema


class DocumentSelector:
    """Exposes ``docs`` to an operator under surrogate keys and selects rows from its results.

    In :attr:`view`, ``doc_id`` is a non-null surrogate key that sorts like the original id, with
    nulls last. It distinguishes rows that share an id but differ in the operator's ``inputs``.
    """

    def __init__(self, docs: DataFrame, inputs: Sequence[str] = ("text",)):
        # Cast the key to its exact stored type; otherwise joining on it causes an extra shuffle.
        id_type = docs.schema["doc_id"].dataType
        key = struct(col("doc_id").isNull(), "doc_id", xxhash64(*inputs))
        key = key.cast(build_schema(missing=BOOLEAN, id=id_type, content=LONG)).alias(
            "doc_id"
        )
        self.view = docs.select(key, *inputs)
        self._rows = docs.select(key, struct("*").alias("row"))

    def one_each(self, selected: DataFrame) -> DataFrame:
        """Return one row of ``docs`` for each distinct key in ``selected``."""
        return self._once(selected.select("doc_id").distinct()).select("row.*")

    def without(self, rejected: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose key is not in ``rejected``."""
        return self._rows.join(rejected, "doc_id", "left_anti").select("row.*")

    def repeated(self, plan: DataFrame, copies: Column) -> DataFrame:
        """Replicate rows per ``plan``, numbering them from 1 in a new or replaced ``copy``."""
        counts = (
            plan.groupBy("doc_id")
            .agg(F.sum(copies).alias("copies"))
            .filter("copies > 0")
        )
        return (
            self._once(counts)
            .select("row", explode(sequence(lit(1), "copies")).alias("copy"))
            .select(col("row").withField("copy", col("copy")).alias("row"))
            .select("row.*")
        )

    def _once(self, decisions: DataFrame) -> DataFrame:
        """Deduplicate by key, breaking ties on the non-text columns, and join to ``decisions``."""
        tiebreaker = to_json(col("row").dropFields("text"))
        rank = row_number().over(Window.partitionBy("doc_id").orderBy(tiebreaker))
        return (
            self._rows.withColumn("rank", rank)
            .filter("rank = 1")
            .join(decisions, "doc_id")
        )
