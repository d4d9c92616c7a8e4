"""Daily equity bar pipeline on Spark: ingest, validate, deduplicate, add indicators, publish.

The jobs most callers start from::

    from barlake import bronze_job, full_refresh, ingest_job, publish_staging, silver_job
"""

from barlake.plans.bronze import bronze_job
from barlake.plans.ingest import ingest_job
from barlake.plans.refresh import full_refresh
from barlake.plans.silver import silver_job
from barlake.plans.staging import publish_staging

__version__ = "0.1.0"

__all__ = ["bronze_job", "full_refresh", "ingest_job", "publish_staging", "silver_job"]
