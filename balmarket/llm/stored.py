"""Tables written to the shared folder, so that work before them is never done twice."""

import uuid

from pyspark.sql import DataFrame

from balmarket.session import checkpoint_root


def stored(table: DataFrame) -> DataFrame:
    """``table``, written below ``spark.checkpoint.dir`` and read back.

    Lost executors cost nothing of it, and its size on disk tells the planner
    whether to broadcast it.
    """
    spark = table.sparkSession
    path = f"{checkpoint_root(spark)}/stored-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
