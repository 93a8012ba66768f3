"""Write an intermediate result once to the session's shared folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.workspace import new_folder


def stored(df: DataFrame, stem: str) -> DataFrame:
    """``df`` as a Parquet table below the session's checkpoint folder.

    Later steps read the files instead of computing ``df`` again, also after an
    executor is lost. The files stay until the folder's owner clears it.
    """
    spark: SparkSession = df.sparkSession
    folder = new_folder(spark, stem)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
