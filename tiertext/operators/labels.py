"""Label dictionaries: numbering labels by falling frequency, and decoding indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiertext.operators.features import SCOPE


def index_labels(class_counts: DataFrame) -> DataFrame:
    """Number the classes of every scope: 0 is the most frequent class.

    Ties go to ``(label_parent, label)`` in ascending code-point order.  The
    input has one row per (scope, class) with ``n_docs``; it is small (one row
    per class), so the per-scope window is cheap.
    """
    order = Window.partitionBy(SCOPE).orderBy(F.col("n_docs").desc(),
                                              F.col("label_parent").asc_nulls_first(),
                                              F.col("label").asc_nulls_first())
    return class_counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


def decode_labels(df: DataFrame, dictionary: DataFrame, index_col: str, scope: str,
                  parent_out: str = "decoded_parent",
                  label_out: str = "decoded_child") -> DataFrame:
    """Attach the label strings of ``index_col`` from one scope of a dictionary.

    The dictionary holds one row per class (Spark broadcasts it when its
    measured size allows); an index that is not in it decodes to nulls.
    """
    d = (dictionary.where(F.col(SCOPE) == scope)
         .select(F.col("label_index").alias("__idx"), F.col("label_parent").alias(parent_out),
                 F.col("label").alias(label_out)))
    joined = df.join(d, df[index_col] == d["__idx"], "left")
    return joined.drop("__idx")
