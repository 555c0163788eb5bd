"""Output folders for jobs that write tables as part of their work.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh folder per run, unless the caller names
another. The log says which.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

from mentorloom.session import checkpoint_dir


def job_folder(spark: SparkSession, name: str) -> str:
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    folder = f"{root.rstrip('/')}/mentorloom-jobs/{name}/{uuid.uuid4().hex}"
    logging.getLogger(__name__).info("%s writes to %s", name, folder)
    return folder
