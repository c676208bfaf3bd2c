"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tillroll
from tillroll.session import shared_dir

_made: list[str] = []


def stored(df: DataFrame, as_it_is: bool = False, by: str | None = None) -> DataFrame:
    """Write a table that is read more than once, and return the written copy.

    Later reads start from the files, so losing an executor never repeats the work behind them. Small
    partitions are joined into a few files first; ``as_it_is`` keeps them, for tables too large to shuffle again.
    ``by`` names a column whose values get folders of their own, so a filter on it reads only these.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tillroll-llm/{uuid.uuid4().hex}"
    _made.append(path)
    columns = [by] if by else []
    (df if as_it_is else df.hint("rebalance", *columns)).write.partitionBy(*columns).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_alone(make: Callable[[], DataFrame], before: DataFrame | None = None) -> DataFrame:
    """Write the table that ``make`` describes, then delete the ones that were stored on the way, and ``before``.

    Only folders that :func:`stored` has made in this process are deleted.
    """
    first = len(_made)
    result = stored(make(), as_it_is=True)
    old = [f for f in _made[:first] if before is not None and any(f in file for file in before.inputFiles()[:1])]
    for path in [*old, *_made[first:-1]]:
        folder = result.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(result.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
        _made.remove(path)
    return result


_shipped: set[str] = set()


def ready_for_python(spark: SparkSession) -> None:
    """Let tasks run this package's Python code.

    The package is sent to the executors once for each application, so it needn't be installed there. Texts reach
    Python in batches of 16 MB at most, so a worker's memory doesn't depend on their length.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5000")
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(tillroll.__file__).parent
        archive = f"{tempfile.mkdtemp(prefix='tillroll-')}/tillroll-package.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for module in sorted(package.rglob("*.py")):
                out.write(module, module.relative_to(package.parent))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
