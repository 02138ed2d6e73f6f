"""How a job stops on invalid input."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from impactband.errors import InvalidData, MissingColumns
from impactband.runtime import create_local_df

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def return_empty_if_invalid(schema: str) -> Callable[[Job], Job]:
    """Make a job log invalid values and return no rows of ``schema``. Missing inputs or columns still raise.

    ``job.strict`` is the same job, but raising :class:`InvalidData`. The command line runs that one
    and ends with a failure status.
    """

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def guarded(spark: SparkSession, *args, **options) -> DataFrame:
            try:
                return job(spark, *args, **options)
            except MissingColumns:
                raise
            except InvalidData as problem:
                log.error("%s refused its input: %s", job.__name__, problem)
                return create_local_df(spark, [], schema)

        guarded.strict = job
        return guarded

    return decorate
